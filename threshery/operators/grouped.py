"""Grouped summaries and top-k rankings."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threshery.functions.columns import SortKeys, column, quote_identifiers
from threshery.functions.numeric import Measure, count_rows
from threshery.operators.joins import Lookup, null_safe_join, find_large_groups
from threshery.operators.numbering import with_position
from threshery.operators.ordering import top_rows
from threshery.operators.quantiles import exact_quantiles
from threshery.operators.reshaping import get_columns_by_kind, expand_grouping_sets
from threshery.runtime.scratch import checkpoint
from threshery.runtime.session import get_shuffle_partitions

# Groups of up to about this many rows get their median by sorting; larger ones by counting.
SMALL_GROUP_ROWS = 20_000
# Approximate number of expanded rows (one per row and grouping set) a task sorts without spilling.
_EXPANDED_ROWS_PER_TASK = 2_500_000


def summarize_groups(
    df: DataFrame, keys: Sequence[str], aggregates: Mapping[str, Column]
) -> DataFrame:
    """Return the row ``count`` and the named aggregates per group, including null keys."""
    agg_exprs = [expr.alias(name) for name, expr in aggregates.items()]
    return df.groupBy(quote_identifiers(keys)).agg(
        count_rows(df).alias("count"), *agg_exprs
    )


def summarize_with_median(
    df: DataFrame, keys: Sequence[str], aggregates: Mapping[str, Column], col: str
) -> DataFrame:
    """Return ``summarize_groups`` plus the exact ``median_<col>``, for many groups of any size.

    Only small groups are sorted. Large groups are partially aggregated to sums and counts per task.
    """
    large_keys = _find_large_group_keys(df, keys)
    median_col = f"median_{col}"
    small_summary = _summarize_by_sorting(
        large_keys.join(df, "left_anti"), keys, aggregates, col
    )
    if not large_keys.size_in_bytes:
        return small_summary

    large_groups_df = large_keys.join(df, "left_semi")
    quantiles = exact_quantiles(large_groups_df, [col], {median_col: 0.5}, keys)
    medians = quantiles.select(
        *quote_identifiers(keys), column(median_col).cast("double")
    )
    large_summary = null_safe_join(
        summarize_groups(large_groups_df, keys, aggregates), medians, keys, "left"
    )
    return small_summary.unionByName(large_summary)


def subtotals_with_median(
    df: DataFrame,
    groupings: Sequence[Sequence[str]],
    aggregates: Mapping[str, Column],
    col: str,
    widest: str,
) -> DataFrame:
    """Return ``summarize_with_median`` for each grouping set, indexed from 0 by ``_grouping``.

    Keys outside a grouping set are null. ``widest`` is the highest-cardinality key; the choice only
    affects performance. Rows are partitioned by it once for all grouping sets that contain it. Only
    its skewed values, and the grouping sets without it, are shuffled by group.
    """
    keys = [
        "_grouping",
        *dict.fromkeys(key for grouping in groupings for key in grouping),
    ]
    has_widest = F.col("_grouping").isin(
        [i for i, grouping in enumerate(groupings) if widest in grouping]
    )
    num_partitions = max(
        get_shuffle_partitions(df),
        math.ceil(df.count() * len(groupings) / _EXPANDED_ROWS_PER_TASK),
    )
    large_keys = _find_large_group_keys(df, [widest])

    # Including the partitioning column in the grouping keys avoids another shuffle.
    small_groups_df = large_keys.join(df, "left_anti").withColumn(
        "_part", F.xxhash64(column(widest))
    )
    colocated_df = expand_grouping_sets(
        small_groups_df.repartition(num_partitions, "_part"), groupings
    ).where(has_widest)
    colocated_summary = _summarize_by_sorting(
        colocated_df, ["_part", *keys], aggregates, col
    ).drop("_part")

    flag_lookup = Lookup(
        large_keys.table.withColumn("_large", F.lit(True)),
        large_keys.keys,
        large_keys.size_in_bytes,
    )
    flagged_df = flag_lookup.join(df, "left").withColumn(
        widest, F.when(F.col("_large"), column(widest))
    )
    expanded_df = expand_grouping_sets(
        checkpoint(flagged_df.repartition(num_partitions)), groupings
    )
    remaining_df = expanded_df.where(F.col("_large") | ~has_widest)
    return colocated_summary.unionByName(
        summarize_with_median(remaining_df, keys, aggregates, col)
    )


def _find_large_group_keys(df: DataFrame, keys: Sequence[str]) -> Lookup:
    large_groups = find_large_groups(df, keys, most=2**62, min_rows=SMALL_GROUP_ROWS)
    return Lookup.of(large_groups.select(quote_identifiers(keys)), keys)


def _summarize_by_sorting(
    df: DataFrame, keys: Sequence[str], aggregates: Mapping[str, Column], col: str
) -> DataFrame:
    # Spark sorts by the group keys for collect_list. A leading hash short-circuits most comparisons.
    hashed_df = df.withColumn("_hash", F.xxhash64(*quote_identifiers(keys)))
    sorted_values = F.sort_array(F.collect_list(Measure.of(df, col).double))
    median_sql = "(get(_sorted, (size(_sorted) - 1) >> 1) + get(_sorted, size(_sorted) >> 1)) / 2"
    summary = summarize_groups(
        hashed_df, ["_hash", *keys], {**aggregates, "_sorted": sorted_values}
    )
    return summary.withColumn(f"median_{col}", F.expr(median_sql)).drop(
        "_hash", "_sorted"
    )


def top_k_groups(
    df: DataFrame,
    key: str,
    aggregates: Mapping[str, Column],
    order_by: SortKeys,
    k: int,
    min_count: int = 1,
) -> DataFrame:
    """Return the top ``k`` group summaries among groups with at least ``min_count`` rows."""
    eligible_groups = summarize_groups(df, [key], aggregates).where(
        F.col("count") >= min_count
    )
    return top_rows(eligible_groups, order_by, k)


def order_by_score_desc(score: str, key: str) -> list[Column]:
    """Return sort keys for ``score`` descending, then ``key`` ascending, with nulls last."""
    return [column(score).desc_nulls_last(), column(key).asc_nulls_last()]


def add_axis_position(top_k_df: DataFrame, key: str, by: str) -> DataFrame:
    """Add a bar chart ``axis_position`` to a top-k table, in ascending order of ``by``."""
    window = Window.orderBy(column(by).asc_nulls_last(), column(key).asc_nulls_last())
    return top_k_df.withColumn("axis_position", F.row_number().over(window))


def group_means(
    df: DataFrame, key: str, cols: Sequence[str] | None = None
) -> DataFrame:
    """Return the mean of each column per non-null key. Defaults to all other numeric columns."""
    col_names = cols or [
        name for name in get_columns_by_kind(df, "number") if name != key
    ]
    means = [Measure.of(df, name).mean().alias(name) for name in col_names]
    return (
        df.where(column(key).isNotNull())
        .groupBy(column(key))
        .agg(*means)
        .orderBy(column(key))
    )


def sorted_group_mean(df: DataFrame, key: str, col: str) -> DataFrame:
    """Rank non-null keys by ``avg_<col>`` in ascending order."""
    means = group_means(df, key, [col]).withColumnRenamed(col, f"avg_{col}")
    return with_position(
        means, [column(f"avg_{col}").asc_nulls_last(), column(key)], "int"
    )


def group_distribution(
    df: DataFrame, key: str, col: str, quantiles: DataFrame | None = None
) -> DataFrame:
    """Return the row count, mean, exact median, sample standard deviation, min and max per key.

    ``quantiles`` may supply a precomputed ``median`` for each key.
    """
    measure = Measure.of(df, col)
    aggregates = {
        f"avg_{col}": measure.mean(),
        f"sd_{col}": measure.sample_sd(),
        f"min_{col}": measure.min(),
        f"max_{col}": measure.max(),
    }
    quantiles = quantiles or exact_quantiles(df, [col], {"median": 0.5}, [key])
    medians = quantiles.select(column(key), F.col("median").alias(f"median_{col}"))
    summary = null_safe_join(
        summarize_groups(df, [key], aggregates), medians, [key], "left"
    )
    stat_cols = [
        column(f"{stat}_{col}") for stat in ("avg", "median", "sd", "min", "max")
    ]
    return summary.select(
        column(key), "count", *[stat_col.cast("double") for stat_col in stat_cols]
    )


def seasonal_summary(
    df: DataFrame, key: str, col: str, quantiles: DataFrame | None = None
) -> DataFrame:
    """Return ``group_distribution`` with the groups ranked by mean in descending order."""
    summary = group_distribution(df, key, col, quantiles)
    return with_position(summary, order_by_score_desc(f"avg_{col}", key), "int")


def yearly_trend(
    df: DataFrame, period: str, col: str, quantiles: DataFrame | None = None
) -> DataFrame:
    """Return the mean, median and row count for each observed period, sorted by period."""
    output_cols = quote_identifiers([period, f"avg_{col}", f"median_{col}", "count"])
    return (
        group_distribution(df, period, col, quantiles)
        .select(output_cols)
        .orderBy(column(period))
    )
