"""Detection and normalisation of spellings that differ only in case or whitespace."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threshery.functions.columns import column, most_frequent
from threshery.functions.text import fold_spelling
from threshery.operators.joins import Lookup
from threshery.operators.reshaping import unpivot_columns
from threshery.runtime.scratch import checkpoint


def find_spelling_variants(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Return the spellings that have a variant in the same column, with their frequencies.

    ``usual_spelling`` is the canonical form: the most frequent variant, or the smallest on a tie.
    Case and whitespace are folded once per distinct spelling rather than once per row.
    """
    spellings = checkpoint(
        unpivot_columns(df, {name: column(name) for name in cols})
        .groupBy("column_name", F.col("value").alias("spelling"))
        .agg(F.count("*").alias("frequency"))
        .withColumn("folded", fold_spelling(F.col("spelling")))
    )
    group_keys = ["column_name", "folded"]
    canonical_df = spellings.groupBy(group_keys).agg(
        F.count("*").alias("variants"),
        most_frequent("spelling", "frequency").alias("usual_spelling"),
    )
    variants = Lookup.of(canonical_df.where("variants > 1"), group_keys).join(spellings)
    return variants.select("column_name", "spelling", "frequency", "usual_spelling")


def normalize_spellings(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Replace each spelling variant with its canonical form."""
    corrections = find_spelling_variants(df, cols).where("spelling != usual_spelling")
    for name in cols:
        col_corrections = corrections.where(F.col("column_name") == name)
        lookup = Lookup.of(
            col_corrections.select("spelling", "usual_spelling").toDF(name, "_usual"),
            [name],
        )
        df = lookup.join(df, "left").withColumn(
            name, F.coalesce("_usual", column(name))
        )
        df = df.drop("_usual")
    return df
