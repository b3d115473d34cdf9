"""Outlier detection with interquartile range (IQR) fences. Values on a fence are not outliers."""

from collections.abc import Sequence
from decimal import Decimal
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threshery.functions.numeric import Measure, count_rows, percentage, round_half_even
from threshery.operators.joins import attach_stats
from threshery.operators.quantiles import exact_quantiles, with_group_quantiles

IQR_MULTIPLIER = 1.5
FENCE_COLUMNS = ["q1", "q3", "lower_bound", "upper_bound"]

_QUARTILES = {"q1": 0.25, "q3": 0.75}


def with_fences(quartiles: DataFrame, k: float = IQR_MULTIPLIER) -> DataFrame:
    """Add bounds ``k`` IQRs below ``q1`` and above ``q3``, and cast all four columns to double.

    Decimal quartiles give exact bounds. The cast to double happens last, as it does for the values
    being compared, so a value equal to a bound stays equal to it.
    """
    q1, q3 = F.col("q1"), F.col("q3")
    margin = (q3 - q1) * F.lit(Decimal(str(k)))
    fence_cols = {
        "q1": q1,
        "q3": q3,
        "lower_bound": q1 - margin,
        "upper_bound": q3 + margin,
    }
    return quartiles.withColumns(
        {name: expr.cast("double") for name, expr in fence_cols.items()}
    )


def fit_fences(
    df: DataFrame, col: str, keys: Sequence[str] = (), k: float = IQR_MULTIPLIER
) -> DataFrame:
    """Compute ``n``, exact ``q1`` and ``q3``, and both bounds for each group that has values."""
    quartiles = exact_quantiles(df, [col], _QUARTILES, keys)
    return with_fences(quartiles.drop("column_name"), k)


def is_outside_fences(value: Column) -> Column:
    """Check whether a double is outside its row's bounds; null if the value or bounds are null."""
    return (value < F.col("lower_bound")) | (value > F.col("upper_bound"))


def with_quartiles(
    df: DataFrame, col: str, fit_where: Column | None = None, k: float = IQR_MULTIPLIER
) -> DataFrame:
    """Add global quartiles and bounds to every row, fitted on the rows matching ``fit_where``."""
    fences = fit_fences(df if fit_where is None else df.where(fit_where), col, k=k)
    return attach_stats(df, fences.drop("n"))


def flag_iqr(
    df: DataFrame, col: str, fit_where: Column | None = None, k: float = IQR_MULTIPLIER
) -> DataFrame:
    """Add the ``with_quartiles`` columns and ``is_outlier``, which is null for missing values."""
    is_outlier = is_outside_fences(Measure.of(df, col).double)
    return with_quartiles(df, col, fit_where, k).withColumn("is_outlier", is_outlier)


def flag_iqr_by(
    df: DataFrame, col: str, keys: Sequence[str], k: float = IQR_MULTIPLIER
) -> DataFrame:
    """Flag outliers like ``flag_iqr``, with quartiles and bounds per group, including null keys."""
    with_bounds = with_group_quantiles(
        df, col, _QUARTILES, keys, partial(with_fences, k=k)
    )
    return with_bounds.withColumn(
        "is_outlier", is_outside_fences(Measure.of(df, col).double)
    )


def iqr_fences(
    df: DataFrame, col: str, fit_where: Column | None = None, k: float = IQR_MULTIPLIER
) -> DataFrame:
    """Return one row of quartiles and bounds fitted on ``fit_where``, and the outlier count.

    Outliers are counted over all rows, not only those used for fitting.
    """
    return summarize_fences(flag_iqr(df, col, fit_where, k))


def summarize_fences(flagged_df: DataFrame) -> DataFrame:
    """Compute ``iqr_fences`` from the output of ``flag_iqr``, or its pre-aggregated counts."""
    fence_cols = [F.max(name).alias(name) for name in FENCE_COLUMNS]
    return flagged_df.agg(
        *fence_cols, count_rows(flagged_df, F.col("is_outlier")).alias("outlier_count")
    )


def outlier_summary(
    df: DataFrame, col: str, quartiles: DataFrame | None = None
) -> DataFrame:
    """Return the count, percentage of all rows, range and mean of a column's IQR outliers.

    Pass ``quartiles`` to reuse precomputed ``q1`` and ``q3`` values.
    """
    fences = fit_fences(df, col) if quartiles is None else with_fences(quartiles)
    outliers = Measure.of(df, col).where(is_outside_fences(Measure.of(df, col).double))
    return attach_stats(df, fences.select("lower_bound", "upper_bound")).agg(
        F.count("*").alias("total_records"),
        outliers.count().alias("outlier_count"),
        round_half_even(percentage(outliers.count(), F.count("*")), 2).alias(
            "outlier_percentage"
        ),
        outliers.min().cast("double").alias(f"min_{col}"),
        outliers.max().cast("double").alias(f"max_{col}"),
        outliers.mean().alias(f"avg_{col}"),
    )


def outlier_rate(df: DataFrame, col: str) -> DataFrame:
    """Return the row count, outlier count and outlier percentage from ``outlier_summary``."""
    return outlier_summary(df, col).select(
        "total_records", "outlier_count", "outlier_percentage"
    )
