"""Single-pass approximations using mergeable sketches, for when exact results are too expensive.

Each input task builds a sketch of up to a few hundred kilobytes. Sketches are merged in two stages,
so that no single task has to read one from each of a million input tasks.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from threshery.functions.columns import any_of, array_literal, column, quote_identifiers
from threshery.functions.numeric import Measure
from threshery.operators.joins import Lookup
from threshery.operators.outliers import is_outside_fences, with_fences
from threshery.operators.reshaping import fill_missing_column_rows, unpivot_columns
from threshery.runtime.scratch import checkpoint_with_metrics

# With this k, a KLL sketch has a rank error of at most 0.04% with 99% confidence.
QUANTILE_SKETCH_SIZE = 8192
# 2**15 registers give HyperLogLog's distinct counts a relative standard error of 0.6%.
DISTINCT_REGISTER_BITS = 15
NUM_MERGE_SHARDS = 1024


def approx_quantiles(
    df: DataFrame, cols: Sequence[str], percents: Sequence[int]
) -> DataFrame:
    """Return the count ``n`` and an ``estimate`` (an observed value) per column and ``percent``."""
    per_shard = _group_by_shard(df).agg(
        *[_quantile_sketch(Measure.of(df, name).double).alias(name) for name in cols]
    )
    sketches = unpivot_columns(per_shard, {name: column(name) for name in cols})
    merged = _merge_quantile_sketches(
        sketches, ["column_name"], [percent / 100 for percent in percents]
    )
    exploded_percents = F.posexplode(array_literal(percents, "int")).alias(
        "index", "percent"
    )
    return (
        fill_missing_column_rows(merged, cols, zero=["n"])
        .select("*", exploded_percents)
        .selectExpr("column_name", "percent", "n", "estimates[index] AS estimate")
    )


def approx_fences(df: DataFrame, col: str, keys: Sequence[str]) -> DataFrame:
    """Compute each group's fences from approximate quartiles and its exact count outside them."""
    points = df.select(
        *quote_identifiers(keys), Measure.of(df, col).double.alias("value")
    )
    points = points.where("value IS NOT NULL")
    sketches = _group_by_shard(points, keys).agg(
        _quantile_sketch(F.col("value")).alias("value")
    )
    quartiles = _merge_quantile_sketches(sketches, keys, [0.25, 0.75]).selectExpr(
        *quote_identifiers(keys), "n", "estimates[0] AS q1", "estimates[1] AS q3"
    )
    fences = with_fences(quartiles)
    outlier_count = F.count_if(is_outside_fences(F.col("value"))).alias("outlier_count")
    joined_df = Lookup.of(fences, keys).join(points)
    return joined_df.groupBy(quote_identifiers(fences.columns)).agg(outlier_count)


def approx_distinct_counts(
    df: DataFrame, keys: Sequence[str], key_hashes: Mapping[str, Column]
) -> DataFrame:
    """Count each group's ``records`` and estimate distinct counts per ``composite_key_hash``."""
    sketches = [
        F.hll_sketch_agg(value, DISTINCT_REGISTER_BITS).alias(name)
        for name, value in key_hashes.items()
    ]
    counts = [
        F.hll_sketch_estimate(F.hll_union_agg(column(name))).alias(name)
        for name in key_hashes
    ]
    per_shard = _group_by_shard(df, keys).agg(F.count("*").alias("records"), *sketches)
    return per_shard.groupBy(quote_identifiers(keys)).agg(
        F.sum("records").alias("records"), *counts
    )


def composite_key_hash(cols: Sequence[str], count_null: bool = False) -> Column:
    """Hash a composite key. The result is null if any column is null, unless ``count_null``."""
    values = [column(name) for name in cols]
    null_flags = [value.isNull() for value in values]
    # xxhash64 skips nulls and the sketch skips empty strings, so hash the values with null flags.
    key_hash = F.xxhash64(*null_flags, *values)
    return key_hash if count_null else F.when(~any_of(null_flags), key_hash)


def approx_frequent_values(df: DataFrame, col: str, min_support: float) -> DataFrame:
    """Return frequent values with their ``estimated_frequency``.

    The result includes every value in at least a ``min_support`` fraction of the non-null rows,
    and none in less than half that fraction. The error is under ``min_support / 4`` of those rows.
    """
    # A shard's count error is at most 5.25 / max_items of its rows; the same bound holds for sums.
    max_items = F.lit(math.ceil(24 / min_support))
    top_k = F.call_function("approx_top_k", column(col), max_items, max_items).alias(
        "top"
    )
    per_shard, metrics = checkpoint_with_metrics(
        _group_by_shard(df.where(column(col).isNotNull())).agg(
            F.count("*").alias("n"), top_k
        ),
        total=F.coalesce(F.sum("n"), F.lit(0)),
    )
    return (
        per_shard.select(F.inline("top"))
        .groupBy(F.col("item").alias(col))
        .agg(F.sum("count").alias("estimated_frequency"))
        .where(F.col("estimated_frequency") >= 0.75 * min_support * metrics.total)
    )


def _group_by_shard(df: DataFrame, keys: Sequence[str] = ()) -> GroupedData:
    sharded = df.withColumn("_shard", F.spark_partition_id() % NUM_MERGE_SHARDS)
    return sharded.groupBy(*quote_identifiers(keys), "_shard")


def _quantile_sketch(value: Column) -> Column:
    return F.kll_sketch_agg_double(value, QUANTILE_SKETCH_SIZE)


def _merge_quantile_sketches(
    sketches: DataFrame, keys: Sequence[str], probabilities: Sequence[float]
) -> DataFrame:
    """Merge the sketches in ``value`` and return each group's ``n`` and ``estimates`` array."""
    merged = F.kll_merge_agg_double("value", QUANTILE_SKETCH_SIZE)
    n = F.kll_sketch_get_n_double(merged)
    estimates = F.kll_sketch_get_quantile_double(merged, F.lit(list(probabilities)))
    return sketches.groupBy(quote_identifiers(keys)).agg(
        n.alias("n"), F.when(n > 0, estimates).alias("estimates")
    )
