"""Rank-based statistics.

Rows are first aggregated to counts per distinct value, and a single range-partitioned sort of those
counts yields every rank. This avoids data skew from large groups or frequent values.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threshery.functions.columns import array_literal, column, quote_identifiers
from threshery.functions.numeric import Measure
from threshery.operators.cleaning import filter_complete_rows
from threshery.operators.joins import Lookup
from threshery.operators.moments import pearson_r
from threshery.operators.numbering import with_preceding_sums
from threshery.operators.reshaping import expand_grouping_sets, fill_missing_column_rows
from threshery.runtime.scratch import checkpoint, checkpoint_with_metrics


def spearman_correlations(df: DataFrame, target: str, cols: Sequence[str]) -> DataFrame:
    """Compute each ``variable``'s Spearman ``r`` with the target over the ``n`` complete rows.

    Ties get their average rank. ``r`` is null if either column is constant.
    """
    complete_df = filter_complete_rows(df, [target, *cols])
    counts, metrics = checkpoint_with_metrics(
        complete_df.groupBy(column(target)).agg(F.count("*").alias("_n")),
        n=F.coalesce(F.sum("_n"), F.lit(0)),
    )
    centred_rank = F.col("_before") % max(metrics.n, 1) + (F.col("_n") - metrics.n) / 2
    sum_of_squares = F.sum(F.col("_n") * centred_rank**2)
    cumulative_counts = with_preceding_sums(counts, [column(target)], {"_before": "_n"})
    target_ranks = Lookup.of(
        cumulative_counts.withColumn("_rank", centred_rank), [target]
    )

    # Sum the target's ranks per value to avoid joining the other columns' ranks back to the rows.
    value_keys = ["_grouping", *quote_identifiers(cols)]
    per_value = expand_grouping_sets(
        target_ranks.join(complete_df), [[name] for name in cols]
    ).groupBy(value_keys)
    rank_sums = per_value.agg(F.count("*").alias("_n"), F.sum("_rank").alias("_ranks"))
    moments = (
        with_preceding_sums(rank_sums, value_keys, {"_before": "_n"})
        .groupBy(array_literal(cols, "string")[F.col("_grouping")].alias("column_name"))
        .agg(
            sum_of_squares.alias("sxx"),
            F.sum(centred_rank * F.col("_ranks")).alias("sxy"),
        )
        .withColumn("syy", target_ranks.table.agg(sum_of_squares).scalar())
    )
    return fill_missing_column_rows(moments, cols, zero=[]).select(
        F.col("column_name").alias("variable"),
        pearson_r().alias("r"),
        F.lit(metrics.n).cast("bigint").alias("n"),
    )


def compare_samples(
    old_df: DataFrame, new_df: DataFrame, col: str, keys: Sequence[str]
) -> DataFrame:
    """Return each sample's ``records`` and exact ``median``, and their ``distance``, per group.

    The distance is the Kolmogorov-Smirnov statistic: the maximum absolute difference between the
    samples' empirical CDFs. It is null if either sample is empty.
    """
    samples = {"old": old_df, "new": new_df}
    old_values, new_values = (
        df.select(*quote_identifiers(keys), Measure.of(df, col).double, F.lit(name))
        .toDF(*keys, "_value", "_sample")
        .where("_value IS NOT NULL")
        for name, df in samples.items()
    )
    sort_keys = [*quote_identifiers(keys), "_value"]
    counts = old_values.union(new_values).groupBy(sort_keys)
    counts = counts.agg(
        *[F.count_if(F.col("_sample") == s).alias(f"_{s}") for s in samples]
    )
    cumulative_counts = checkpoint(
        with_preceding_sums(counts, sort_keys, {f"{s}_sum": f"_{s}" for s in samples})
    )

    sizes = [F.sum(f"_{name}").alias(f"{name}_records") for name in samples]
    offsets = [F.min(f"{name}_sum").alias(f"{name}_start") for name in samples]
    group_stats = Lookup.of(
        cumulative_counts.groupBy(quote_identifiers(keys)).agg(*sizes, *offsets), keys
    )
    return (
        group_stats.join(cumulative_counts)
        .groupBy(*quote_identifiers(keys), "old_records", "new_records")
        .agg(
            *[_median(name).alias(f"{name}_median") for name in samples],
            F.max(F.abs(_empirical_cdf("old") - _empirical_cdf("new"))).alias(
                "distance"
            ),
        )
    )


def _count_values_below(sample: str) -> Column:
    return F.col(f"{sample}_sum") - F.col(f"{sample}_start")


def _empirical_cdf(sample: str) -> Column:
    return F.try_divide(
        _count_values_below(sample) + F.col(f"_{sample}"), f"{sample}_records"
    )


def _median(sample: str) -> Column:
    offset = (F.col(f"{sample}_records") - 1) / 2 - _count_values_below(sample)
    frequency = F.col(f"_{sample}")
    middle_value = F.when(
        (frequency > 0) & (offset > -1) & (offset < frequency), F.col("_value")
    )
    return (F.min(middle_value) + F.max(middle_value)) / 2
