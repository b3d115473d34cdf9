"""Table profiling: shape, data types, missing values and descriptive statistics.

The number of scans does not grow with the number of columns.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threshery.functions.columns import (
    array_literal,
    column,
    level_ordinal,
    most_frequent,
)
from threshery.functions.numeric import (
    Measure,
    count_rows,
    missing_to_null,
    round_half_even,
)
from threshery.operators.ordering import top_rows
from threshery.operators.quantiles import QUARTILES, exact_quantiles
from threshery.operators.reshaping import (
    get_columns_by_kind,
    fill_missing_column_rows,
    kind_of,
    select_by_type,
    unpivot_columns,
    summarize_columns,
)


def table_shape(df: DataFrame) -> DataFrame:
    """Return the row and column counts."""
    return df.agg(
        F.count("*").alias("total_rows"), F.lit(len(df.columns)).alias("total_columns")
    )


def null_counts(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Count non-missing and missing (null or NaN) values per column, by default for all columns."""

    def build_counts(name: str) -> dict[str, Column]:
        non_missing = count_rows(df, missing_to_null(df, name).isNotNull())
        return {"non_missing": non_missing, "missing": count_rows(df) - non_missing}

    return summarize_columns(df, cols or df.columns, build_counts)


def column_info(df: DataFrame, counts: DataFrame | None = None) -> DataFrame:
    """Return each column's position, type, kind and missing count, along with the table's shape.

    Pass precomputed ``null_counts`` as ``counts`` to avoid scanning the table.
    """
    position = level_ordinal(F.col("column_name"), df.columns)
    types = [field.dataType for field in df.schema]
    return (counts or null_counts(df)).select(
        position.alias("position"),
        "column_name",
        array_literal((t.simpleString() for t in types), "string")[position - 1].alias(
            "data_type"
        ),
        array_literal(map(kind_of, types), "string")[position - 1].alias("kind"),
        "non_missing",
        "missing",
        F.expr("non_missing + missing").alias("total_rows"),
        F.lit(len(types)).alias("total_columns"),
    )


def missing_summary(df: DataFrame) -> DataFrame:
    """Rank columns by descending missing count, breaking ties by schema order."""
    return rank_by_missing_count(null_counts(df), df.columns)


def rank_by_missing_count(counts: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Compute ``missing_summary`` from the output of ``null_counts`` or ``column_info``."""
    missing_counts = counts.selectExpr(
        "column_name AS variable", "missing AS missing_count"
    )
    sort_keys = [F.desc("missing_count"), level_ordinal(F.col("variable"), cols)]
    return top_rows(missing_counts, sort_keys, len(cols))


def column_moments(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Compute ``count``, ``missing``, ``mean``, sample ``sd``, ``min`` and ``max`` per column."""

    def build_statistics(name: str) -> dict[str, Column]:
        measure = Measure.of(df, name)
        return {
            "count": measure.count(),
            "missing": count_rows(df) - measure.count(),
            "mean": measure.mean(),
            "sd": measure.sample_sd(),
            "min": measure.min().cast("double"),
            "max": measure.max().cast("double"),
        }

    return summarize_columns(df, cols, build_statistics)


def column_statistics(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Compute ``column_moments`` and exact ``q25``, ``median`` and ``q75`` over finite values."""
    return add_quartiles(column_moments(df, cols), exact_quantiles(df, cols, QUARTILES))


def add_quartiles(moments: DataFrame, quartiles: DataFrame) -> DataFrame:
    """Join precomputed moments and quartiles to produce ``column_statistics``."""
    column_quartiles = quartiles.selectExpr(
        "column_name",
        "double(q1) AS q25",
        "double(median) AS median",
        "double(q3) AS q75",
    )
    return moments.join(F.broadcast(column_quartiles), "column_name", "left")


def describe_numeric(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Compute count, mean, sample std, range and quartiles, by default for all numeric columns."""
    return format_description(
        column_statistics(df, cols or select_by_type(df, "number").columns)
    )


def format_description(statistics: DataFrame) -> DataFrame:
    """Convert ``column_statistics`` output to the ``describe_numeric`` schema."""
    return statistics.selectExpr(
        "column_name",
        "count",
        "mean",
        "sd AS std",
        "min",
        "q25",
        "median",
        "q75",
        "max",
    )


def six_number_summary(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Return each column's minimum, quartiles, mean, maximum and missing count."""
    return column_statistics(df, cols).selectExpr(
        "column_name AS variable",
        "min",
        "q25",
        "median",
        "mean",
        "q75",
        "max",
        "missing",
    )


def wide_stats(
    df: DataFrame, cols: Sequence[str], stats: Sequence[str], digits: int = 2
) -> DataFrame:
    """Return the selected ``column_statistics`` as a single row; see ``pivot_to_wide_row``."""
    return pivot_to_wide_row(column_statistics(df, cols), cols, stats, digits)


def pivot_to_wide_row(
    statistics: DataFrame, cols: Sequence[str], stats: Sequence[str], digits: int = 2
) -> DataFrame:
    """Pivot column statistics into one row of ``<column>_<statistic>``, rounded half to even."""
    rounded = F.struct(
        [round_half_even(F.col(stat), digits).alias(stat) for stat in stats]
    )
    stats_map = F.map_from_entries(
        F.collect_list(F.struct("column_name", rounded))
    ).alias("of")
    stats_by_column = {name: F.col("of")[name] for name in cols}
    return statistics.agg(stats_map).select(
        [
            stats_by_column[name][stat].alias(f"{name}_{stat}")
            for stat in stats
            for name in cols
        ]
    )


def describe_text(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Return each text column's count, distinct count and mode (the smallest value on ties)."""
    names = cols or get_columns_by_kind(df, "text")
    grouped_values = unpivot_columns(
        df, {name: column(name) for name in names}
    ).groupBy("column_name", "value")
    column_stats = (
        grouped_values.agg(count_rows(df).alias("frequency"))
        .groupBy("column_name")
        .agg(
            F.sum("frequency").alias("count"),
            F.count("*").alias("unique_count"),
            most_frequent("value", "frequency").alias("top_value"),
            F.max("frequency").alias("top_frequency"),
        )
    )
    return fill_missing_column_rows(column_stats, names, zero=["count", "unique_count"])


def table_overview(df: DataFrame, dims: Mapping[str, str], year_col: str) -> DataFrame:
    """Return the row count, distinct non-null counts and year range.

    ``dims`` maps output names to the columns whose distinct values are counted.
    """
    return df.agg(
        count_rows(df).alias("total_records"),
        *distinct_counts(dims),
        F.min(column(year_col)).alias("earliest_year"),
        F.max(column(year_col)).alias("latest_year"),
    )


def cardinalities(df: DataFrame, dims: Mapping[str, str], year_col: str) -> DataFrame:
    """Return the table's shape, distinct counts and year range.

    Null counts as a distinct value, and ``year_range`` is "NA to NA" if any year is null.
    """
    min_year = F.min(column(year_col))
    max_year = F.max(column(year_col))
    year_range = F.when(
        F.every(column(year_col).isNotNull()), F.concat_ws(" to ", min_year, max_year)
    )
    return df.agg(
        count_rows(df).alias("total_records"),
        F.lit(len(df.columns)).alias("total_columns"),
        *distinct_counts(dims, count_null=True),
        min_year.alias("first_year"),
        max_year.alias("last_year"),
        year_range.otherwise("NA to NA").alias("year_range"),
    )


def distinct_counts(dims: Mapping[str, str], count_null: bool = False) -> list[Column]:
    """Build exact distinct count aggregates. ``dims`` maps output names to column names."""

    def count_distinct_values(value: Column) -> Column:
        non_null_count = F.count_distinct(value)
        return (
            non_null_count + F.least(F.count_if(value.isNull()), F.lit(1))
            if count_null
            else non_null_count
        )

    return [
        count_distinct_values(column(name)).alias(alias) for alias, name in dims.items()
    ]


def measure_aggregates(df: DataFrame, col: str) -> list[Column]:
    """Build min, max, mean and population standard deviation aggregates, suffixed with ``col``."""
    measure = Measure.of(df, col)
    return [
        measure.min().alias(f"min_{col}"),
        measure.max().alias(f"max_{col}"),
        measure.mean().alias(f"avg_{col}"),
        measure.population_sd().alias(f"std_dev_{col}"),
    ]


def measure_profile(
    df: DataFrame, col: str, conditions: Mapping[str, Column]
) -> DataFrame:
    """Return a measure's range, mean and standard deviation, and a row count per condition."""
    return df.agg(
        count_rows(df).alias("total_records"),
        *measure_aggregates(df, col),
        *[
            count_rows(df, condition).alias(name)
            for name, condition in conditions.items()
        ],
    )


def clean_profile(df: DataFrame, col: str, dims: Mapping[str, str]) -> DataFrame:
    """Return the row count, distinct counts and one measure's statistics for cleaned data."""
    return df.agg(
        count_rows(df).alias("clean_records"),
        *distinct_counts(dims),
        *measure_aggregates(df, col),
    )
