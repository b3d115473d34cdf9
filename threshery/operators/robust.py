"""Robust linear regression with the Huber loss, which limits the influence of outliers.

The loss is convex and piecewise quadratic. Each pass over the data scores a few candidate lines per
predictor, ranging from the safe iteratively reweighted least-squares (IRLS) step to the fast Newton
step, and the next pass starts from the best one. A fit has converged once its duality gap is within
the tolerance.
"""

import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from threshery.operators.moments import stack_points
from threshery.operators.regression import line_moments
from threshery.operators.reshaping import create_literal_df

# Weight of the outliers' curvature in each candidate step: 1 never overshoots; 0 is a Newton step.
_DAMPING_FACTORS = (1.0, 0.2, 0.02, 1e-7)
_MAX_ITERATIONS = 200
# A mean loss below this is treated as the rounding error of a perfect fit.
_LOSS_EPSILON = 1e-18

# Averaged over rows. u is the standardised predictor, r the residual and psi the clipped residual.
_SCORE_EXPRESSIONS = {
    "loss": "psi * (r - psi / 2)",
    "psi": "psi",
    "psi_u": "psi * u",
    "psi_psi": "psi * psi",
    "inlier": "inlier",
    "inlier_u": "inlier * u",
    "inlier_uu": "inlier * u * u",
    "outlier": "outlier",
    "outlier_u": "outlier * u",
    "outlier_uu": "outlier * u * u",
}


class _Line(NamedTuple):
    """A line on a standardised predictor: y = level + tilt * (x - centre) / spread."""

    column_name: str
    centre: float
    spread: float
    level: float
    tilt: float


class _ScoredLine(NamedTuple):
    line: _Line
    score: Row


def huber_fit(
    df: DataFrame,
    y: str,
    xs: Sequence[str],
    threshold: float = 1.0,
    tolerance: float = 5e-5,
) -> DataFrame:
    """Fit a line per ``predictor`` with ``mean_loss`` within relative ``tolerance`` of the minimum.

    The loss is half the squared residual up to the threshold and grows linearly beyond it. The fit
    is null for a predictor with fewer than two distinct values.
    """
    moments = {row.predictor: row for row in line_moments(df, y, xs).collect()}
    best = _minimize_loss(stack_points(df, xs, y), moments, threshold, tolerance)
    fits = {name: {"predictor": name, "n": row.n} for name, row in moments.items()}
    for name, (line, score) in best.items():
        slope = line.tilt / line.spread
        intercept = line.level - slope * line.centre
        fits[name].update(slope=slope, intercept=intercept, mean_loss=score.loss)
    schema = (
        "predictor string, n bigint, slope double, intercept double, mean_loss double"
    )
    return create_literal_df(df.sparkSession, fits.values(), schema)


def _minimize_loss(
    points: DataFrame, moments: Mapping[str, Row], threshold: float, tolerance: float
) -> dict[str, _ScoredLine]:
    """Optimise all predictors' lines together, one scan per iteration, until each converges.

    If no candidate improves on a line, its step size is reduced for the next iteration.
    """
    best: dict[str, _ScoredLine] = {}
    lower_bounds, step_sizes = dict.fromkeys(moments, _LOSS_EPSILON), dict.fromkeys(
        moments, 1.0
    )
    lines = [
        line for row in moments.values() if row.sxx for line in _initial_lines(row)
    ]
    for _ in range(_MAX_ITERATIONS):
        if not lines:
            return best
        step_sizes = {name: step_size / 4 for name, step_size in step_sizes.items()}
        for candidate in _score_lines(points, lines, threshold):
            name = candidate.line.column_name
            lower_bounds[name] = max(
                lower_bounds[name],
                _loss_lower_bound(*candidate, moments[name], threshold),
            )
            if name not in best or candidate.score.loss < best[name].score.loss:
                best[name], step_sizes[name] = candidate, 1.0
        unconverged = [
            name
            for name in best
            if lower_bounds[name] < best[name].score.loss * (1 - tolerance)
        ]
        lines = [
            line
            for name in unconverged
            for line in _propose_next_lines(*best[name], step_sizes[name])
        ]
    raise RuntimeError(f"The robust fit did not settle in {_MAX_ITERATIONS} passes")


def _least_squares_line(moments: Row) -> _Line:
    sd = math.sqrt(moments.sxx / moments.n)
    return _Line(
        moments.predictor, moments.mean_x, sd, moments.mean_y, moments.slope * sd
    )


def _initial_lines(moments: Row) -> list[_Line]:
    """Return the least-squares line, plus horizontal lines in case outliers have distorted it."""
    line = _least_squares_line(moments)
    return [
        line,
        *[
            line._replace(level=line.level * factor, tilt=0.0)
            for factor in (1, 0.3, 0.1)
        ],
    ]


def _score_lines(
    points: DataFrame, lines: Sequence[_Line], threshold: float
) -> list[_ScoredLine]:
    """Compute the loss, gradient and curvature of each candidate line in a single scan."""
    candidates_df = create_literal_df(
        points.sparkSession,
        [{"trial": index, **line._asdict()} for index, line in enumerate(lines)],
        "trial int, column_name string, centre double, spread double, level double, tilt double",
    )
    residuals = (
        points.join(F.broadcast(candidates_df), "column_name")
        .withColumn("k", F.lit(float(threshold)))
        .selectExpr(
            "trial",
            "(x - centre) / spread AS u",
            "y - level - tilt * u AS r",
            "greatest(-k, least(r, k)) AS psi",
            "if(abs(r) <= k, 1D, 0D) AS inlier",
            "if(abs(r) <= k, 0D, k / abs(r)) AS outlier",
        )
    )
    means = [
        F.expr(f"sum({term}) / count(*) AS {name}")
        for name, term in _SCORE_EXPRESSIONS.items()
    ]
    scores = sorted(residuals.groupBy("trial").agg(*means).collect())
    return [_ScoredLine(lines[score.trial], score) for score in scores]


def _propose_next_lines(line: _Line, score: Row, step_size: float) -> list[_Line]:
    def curvature(kind: str) -> np.ndarray:
        cross_term = score[f"{kind}_u"]
        return np.array([[score[kind], cross_term], [cross_term, score[f"{kind}_uu"]]])

    damped_hessians = [
        curvature("inlier") + damping * curvature("outlier")
        for damping in _DAMPING_FACTORS
    ]
    steps = [
        step_size * np.linalg.pinv(hessian) @ [score.psi, score.psi_u]
        for hessian in damped_hessians
    ]
    return [
        line._replace(level=line.level + d_level, tilt=line.tilt + d_tilt)
        for d_level, d_tilt in steps
    ]


def _loss_lower_bound(line: _Line, score: Row, moments: Row, threshold: float) -> float:
    """Return a dual lower bound on the loss, which equals the line's own loss at the optimum.

    Any values v within the threshold that have mean 0 and are uncorrelated with u give the lower
    bound mean(v * r - v * v / 2). Here v is the residual of psi regressed on u, scaled down to stay
    within the threshold.
    """
    ols_line = _least_squares_line(moments)
    u_bounds = [(x - line.centre) / line.spread for x in (moments.min_x, moments.max_x)]
    shrinkage = threshold / (
        threshold + max(abs(score.psi + score.psi_u * u) for u in u_bounds)
    )
    v_r = (
        score.loss
        + score.psi_psi / 2
        - score.psi * (ols_line.level - line.level)
        - score.psi_u * (ols_line.tilt - line.tilt)
    )
    v_v = score.psi_psi - score.psi**2 - score.psi_u**2
    return shrinkage * v_r - shrinkage**2 * v_v / 2
