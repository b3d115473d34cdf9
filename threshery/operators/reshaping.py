"""Column selection, renaming and reshaping."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType, StringType

from threshery.functions.columns import array_literal, column, quote_identifiers
from threshery.functions.numeric import ROW_COUNT_COLUMN, Measure
from threshery.functions.text import normalise_column_names

ColumnKind = Literal["number", "text", "other"]


def project(
    df: DataFrame, cols: Sequence[str] | None = None, label: str | None = None
) -> DataFrame:
    """Select columns, adding any ``label`` as ``analysis_type``, first or after ``position``."""
    names = list(df.columns if cols is None else cols)
    selected: list[str | Column] = [*quote_identifiers(names)]
    if label is not None:
        selected.insert(
            int(names[:1] == ["position"]), F.lit(label).alias("analysis_type")
        )
    return df.select(selected)


def kind_of(data_type: DataType) -> ColumnKind:
    """Classify a data type for profiling. Booleans are not treated as numeric."""
    if isinstance(data_type, NumericType):
        return "number"
    return "text" if isinstance(data_type, StringType) else "other"


def get_columns_by_kind(df: DataFrame, kind: ColumnKind) -> list[str]:
    """Return the names of the columns of the given kind, in schema order."""
    return [
        field.name
        for field in df.drop(ROW_COUNT_COLUMN).schema
        if kind_of(field.dataType) == kind
    ]


def select_by_type(df: DataFrame, kind: ColumnKind) -> DataFrame:
    """Select the columns of the given kind: numeric, text or other."""
    return project(df, get_columns_by_kind(df, kind))


def normalize_names(df: DataFrame) -> DataFrame:
    """Normalise all column names."""
    return df.toDF(*normalise_column_names(df.columns))


def create_literal_df(
    spark: SparkSession, rows: Iterable[Mapping[str, object]], schema: str
) -> DataFrame:
    """Create a small DataFrame from literal rows without using a Python worker."""
    rows_literal = array_literal(rows, f"struct<{schema}>")
    return spark.range(1, numPartitions=1).select(F.inline(rows_literal))


def unpivot_columns(
    df: DataFrame, values: Mapping[str, Column], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot named expressions into rows of ``keep``, ``column_name`` and non-null ``value``."""
    if not values:
        raise ValueError("Need at least one column")
    keep = [*keep, ROW_COUNT_COLUMN] if ROW_COUNT_COLUMN in df.columns else keep
    # Temporary aliases allow a column to be both kept and unpivoted.
    aliases = {name: f"_stacked_{index}" for index, name in enumerate(values)}
    wide_df = df.select(
        *quote_identifiers(keep),
        *[values[name].alias(aliases[name]) for name in values],
    )
    value_cols = [F.col(alias).alias(name) for name, alias in aliases.items()]
    return wide_df.unpivot(
        quote_identifiers(keep), value_cols, "column_name", "value"
    ).where("value IS NOT NULL")


def unpivot_numeric(
    df: DataFrame, cols: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot the finite values of numeric columns as doubles."""
    return unpivot_columns(
        df, {name: Measure.of(df, name).double for name in cols}, keep
    )


def expand_grouping_sets(
    df: DataFrame, groupings: Sequence[Sequence[str]]
) -> DataFrame:
    """Replicate each row per zero-based ``_grouping``, nulling keys outside that grouping set.

    Unlike SQL's grouping sets, this supports any number of keys and needs no immediate aggregation.
    """
    expanded_df = df.withColumn(
        "_grouping", F.explode(array_literal(range(len(groupings)), "int"))
    )
    return nullify_ungrouped_keys(expanded_df, groupings)


def nullify_ungrouped_keys(
    df: DataFrame, groupings: Sequence[Sequence[str]]
) -> DataFrame:
    """Set key columns to null where they are not part of the row's ``_grouping``."""
    groupings_by_key: dict[str, list[int]] = {}
    for index, grouping in enumerate(groupings):
        for key in grouping:
            groupings_by_key.setdefault(key, []).append(index)
    masked_keys = {
        key: F.when(F.col("_grouping").isin(groupings_by_key[key]), column(key))
        for key in groupings_by_key
    }
    return df.withColumns(masked_keys)


def summarize_columns(
    df: DataFrame,
    cols: Sequence[str],
    statistics: Callable[[str], Mapping[str, Column]],
) -> DataFrame:
    """Return one row per column with ``column_name`` and the aggregates from ``statistics``.

    All columns are aggregated in a single scan, and each gets a row even if the input is empty.
    """
    if not cols:
        raise ValueError("Need at least one column")

    def build_summary(name: str) -> Column:
        fields = {"column_name": F.lit(name), **statistics(name)}
        return F.struct(*[value.alias(label) for label, value in fields.items()])

    return df.agg(F.array(*map(build_summary, cols)).alias("summaries")).select(
        F.inline("summaries")
    )


def fill_missing_column_rows(
    summary: DataFrame, cols: Sequence[str], zero: Sequence[str]
) -> DataFrame:
    """Add rows for the ``cols`` missing from a summary with at most one row per ``column_name``.

    In the added rows, the count columns listed in ``zero`` are 0 and all other statistics are null.
    """
    name_rows = [{"column_name": name} for name in cols]
    all_columns_df = create_literal_df(
        summary.sparkSession, name_rows, "column_name string"
    )
    return all_columns_df.join(F.broadcast(summary), "column_name", "left").fillna(
        0, list(zero)
    )
