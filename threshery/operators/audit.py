"""Data quality audits: value counts, duplicates, rule violations and period coverage."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threshery.functions.columns import column, quote_identifiers
from threshery.functions.numeric import count_rows, percentage, missing_to_null
from threshery.operators.joins import null_safe_join
from threshery.operators.numbering import with_position
from threshery.operators.profile import distinct_counts


def value_counts(df: DataFrame, col: str) -> DataFrame:
    """Return the frequency of each distinct value, including null, numbered in ascending order."""
    frequencies = df.groupBy(column(col)).agg(count_rows(df).alias("frequency"))
    return with_position(frequencies, [column(col)], "int")


def audit_padding(df: DataFrame, col: str) -> DataFrame:
    """Return ``value_counts`` with each value's byte length, to detect whitespace padding."""
    length = F.octet_length(column(col)).alias("length")
    return value_counts(df, col).select("position", column(col), length, "frequency")


def count_with_percentage(df: DataFrame, key: str) -> DataFrame:
    """Return the row count per key and its percentage of the total, rounded to two decimals."""
    counts = df.groupBy(column(key)).agg(count_rows(df).alias("record_count"))
    # The subquery reuses the shuffled counts, so the table is scanned once.
    total = counts.agg(F.sum("record_count")).scalar()
    percent = F.round(percentage(F.col("record_count"), total), 2).cast("decimal(5,2)")
    return counts.withColumn("percentage", percent)


def mark_duplicates(
    df: DataFrame, order_by: str, cols: Sequence[str] | None = None
) -> DataFrame:
    """Add ``is_duplicate``, true if a row with a smaller ``order_by`` key matches on all ``cols``.

    ``order_by`` must be unique. By default all other columns are compared, and missing values
    compare equal. Duplicates are reduced to their minimum key before the shuffle and joined back
    on that key, so a heavily duplicated row does not cause data skew.
    """
    compare_cols = cols or [name for name in df.columns if name != order_by]
    first_occurrences = (
        df.groupBy(_comparison_columns(df, compare_cols))
        .agg(F.min(column(order_by)).alias(order_by))
        .select(column(order_by), F.lit(True).alias("_is_first"))
    )
    joined_df = null_safe_join(df, first_occurrences.hint("merge"), [order_by], "left")
    return joined_df.withColumn("is_duplicate", F.col("_is_first").isNull()).drop(
        "_is_first"
    )


def duplicate_count(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Count total and duplicate rows. Three identical rows count as two duplicates."""
    counts = df.groupBy(_comparison_columns(df, cols or df.columns)).agg(
        F.count("*").alias("copies")
    )
    return counts.agg(
        F.expr("coalesce(sum(copies), 0)").alias("total_records"),
        F.expr("coalesce(sum(copies - 1), 0)").alias("duplicate_count"),
    )


def duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return keys that occur more than once with their total row count, most frequent first."""
    counts = df.groupBy(quote_identifiers(keys)).agg(
        F.count("*").alias("duplicate_count")
    )
    # Most keys tie on a low count; sorting on the key as well spreads them across partitions.
    sort_keys = [F.desc("duplicate_count"), *quote_identifiers(keys)]
    return counts.where("duplicate_count > 1").orderBy(sort_keys)


def count_rule_violations(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Count total rows and the rows that match each named violation condition."""
    violation_counts = [
        count_rows(df, rule).alias(name) for name, rule in rules.items()
    ]
    return df.agg(count_rows(df).alias("total_records"), *violation_counts)


def period_coverage(df: DataFrame, period: str, dims: Mapping[str, str]) -> DataFrame:
    """Count rows and distinct values per period, sorted. ``dims`` maps output names to columns."""
    agg_exprs = [count_rows(df).alias("records"), *distinct_counts(dims)]
    return df.groupBy(column(period)).agg(*agg_exprs).orderBy(column(period))


def find_period_gaps(df: DataFrame, keys: Sequence[str], period: str) -> DataFrame:
    """Return each range of missing integer periods between two observed periods of a series."""
    observed_df = (
        df.where(column(period).isNotNull())
        .select(quote_identifiers([*keys, period]))
        .distinct()
    )
    window = Window.partitionBy(*quote_identifiers(keys)).orderBy(column(period))
    lagged_df = observed_df.withColumn("_previous", F.lag(column(period)).over(window))
    gap_length = column(period).cast("bigint") - F.col("_previous") - 1
    return lagged_df.where(gap_length > 0).select(
        *quote_identifiers(keys),
        (F.col("_previous") + 1).alias("gap_start"),
        (column(period) - 1).alias("gap_end"),
        gap_length.alias("missing_periods"),
    )


def _comparison_columns(df: DataFrame, cols: Sequence[str]) -> list[Column]:
    return [
        missing_to_null(df, name).alias(f"_compared_{index}")
        for index, name in enumerate(cols)
    ]
