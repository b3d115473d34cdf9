"""Least-squares regression computed from aggregated moments."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threshery.functions.columns import column, quote_identifiers
from threshery.functions.numeric import Measure
from threshery.functions.student_t import t_critical
from threshery.operators.cleaning import filter_complete_rows
from threshery.operators.moments import pair_moments, pearson_r, target_moments
from threshery.operators.reshaping import create_literal_df

LINE_COLUMNS = ["predictor", "n", "slope", "intercept", "r_squared"]

# Predictors are treated as collinear if their correlation matrix has an eigenvalue below this.
_COLLINEARITY_TOLERANCE = 1e-13


def line_moments(df: DataFrame, y: str, xs: Sequence[str]) -> DataFrame:
    """Return ``target_moments`` and the fitted line (null if x is constant) per ``predictor``."""
    moments = target_moments(df, xs, y).withColumnRenamed("column_name", "predictor")
    slope = F.try_divide("sxy", "sxx")
    return moments.withColumns(
        {
            "slope": slope,
            "intercept": F.col("mean_y") - slope * F.col("mean_x"),
            "r_squared": pearson_r() ** 2,
        }
    )


def linear_fit(df: DataFrame, y: str, xs: Sequence[str]) -> DataFrame:
    """Fit a simple linear regression of ``y`` on each predictor in a single scan."""
    return line_moments(df, y, xs).select(LINE_COLUMNS)


def linear_fit_band(
    df: DataFrame, y: str, xs: Sequence[str], level: float = 0.95, points: int = 80
) -> DataFrame:
    """Compute ``confidence_bands`` for the lines fitted by ``linear_fit``."""
    return confidence_bands(line_moments(df, y, xs), level, points)


def confidence_bands(
    lines: DataFrame, level: float = 0.95, points: int = 80
) -> DataFrame:
    """Evaluate each ``line_moments`` fit and the confidence band of its mean on a uniform grid.

    The band is null for a line fitted to only two rows.
    """
    fits_with_t = [
        {**line.asDict(), "t": t_critical(level, line.n - 2) if line.n > 2 else None}
        for line in lines.where("slope IS NOT NULL").collect()
    ]
    schema = ", ".join(
        f"{name} {dtype}" for name, dtype in [*lines.dtypes, ("t", "double")]
    )
    grid = create_literal_df(lines.sparkSession, fits_with_t, schema).withColumn(
        "point", F.explode(F.sequence(F.lit(0), F.lit(points - 1)))
    )
    residual_variance = "try_divide(syy * (1 - coalesce(r_squared, 0)), n - 2)"
    return grid.selectExpr(
        "predictor",
        "point",
        f"min_x + (max_x - min_x) * point / {points - 1} AS x",
        "mean_y + slope * (x - mean_x) AS fit",
        f"sqrt({residual_variance} * (1 / n + pow(x - mean_x, 2) / sxx)) AS std_error",
        "fit - t * std_error AS lower_bound",
        "fit + t * std_error AS upper_bound",
    )


def multiple_regression(df: DataFrame, y: str, xs: Sequence[str]) -> DataFrame:
    """Fit a multiple linear regression on complete rows and return one row per ``term``.

    ``coefficient`` and ``r_squared`` are null if the least-squares solution is not unique.
    """
    cols = [*xs, y]
    moments = pair_moments(filter_complete_rows(df, cols), cols).collect()
    moments_by_pair = {(row.col_x, row.col_y): row for row in moments}
    scatter = np.array(
        [[moments_by_pair[a, b].sxy for b in cols] for a in cols], dtype=float
    )
    means = np.array([moments_by_pair[name, name].mean_x for name in cols], dtype=float)

    coefficients, r_squared = [None] * len(cols), None
    slopes = _solve_normal_equations(scatter[:-1, :-1], scatter[:-1, -1])
    if slopes is not None:
        coefficients = [means[-1] - slopes @ means[:-1], *slopes]
        if scatter[-1, -1] > 0:
            r_squared = min(slopes @ scatter[:-1, -1] / scatter[-1, -1], 1.0)
    terms = [
        {
            "term": term,
            "coefficient": value,
            "n": moments_by_pair[y, y].n,
            "r_squared": r_squared,
        }
        for term, value in zip(["intercept", *xs], coefficients, strict=True)
    ]
    schema = "term string, coefficient double, n bigint, r_squared double"
    return create_literal_df(df.sparkSession, terms, schema)


def _solve_normal_equations(
    scatter: np.ndarray, cross_products: np.ndarray
) -> np.ndarray | None:
    """Solve the normal equations on standardised predictors, so that their units don't matter."""
    scale = np.sqrt(np.diag(scatter))
    if not np.all(np.isfinite(scale) & (scale > 0)):
        return None
    correlation = scatter / np.outer(scale, scale)
    if np.linalg.eigvalsh(correlation)[0] < _COLLINEARITY_TOLERANCE:
        return None
    return np.linalg.solve(correlation, cross_products / scale) / scale


def series_trends(
    df: DataFrame, keys: Sequence[str], period: str, col: str
) -> DataFrame:
    """Compute the linear trend of each time series that has at least two periods.

    Rows are averaged per period first, so that all periods have equal weight.
    """
    period_means = (
        filter_complete_rows(df, [period, col])
        .groupBy(*quote_identifiers(keys), column(period).alias("_period"))
        .agg(Measure.of(df, col).mean().alias("_level"))
    )
    trends = period_means.groupBy(quote_identifiers(keys)).agg(
        F.count("*").alias("periods"),
        F.min("_period").alias("first_period"),
        F.max("_period").alias("last_period"),
        F.avg("_level").alias(f"avg_{col}"),
        F.expr("if(min(_level) < max(_level), regr_slope(_level, _period), 0D)").alias(
            "slope"
        ),
    )
    return trends.where("periods >= 2")
