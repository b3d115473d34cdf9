"""An additive model: linear in a few numeric covariates, plus one effect per categorical key value.

Keys may have any cardinality, since their effects are joined as lookup tables rather than held in
memory as coefficients. Fitting takes two scans; the remaining steps use sums per key combination.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threshery.functions.columns import quote_identifiers
from threshery.functions.numeric import Measure
from threshery.operators.cleaning import filter_complete_rows
from threshery.operators.joins import Lookup
from threshery.operators.zscores import ColumnScale, fit_scales
from threshery.runtime.scratch import checkpoint

# Clip standardised covariates to this bound, so that outliers cannot cause extreme predictions.
_MAX_ABS_ZSCORE = 4.0
# L2 penalty that shrinks the slopes towards 0, with the weight of this many rows.
_RIDGE_PENALTY = 1.0


@dataclass(frozen=True)
class AdditiveModel:
    """A fitted model. Slopes are per standard deviation of their covariate."""

    intercept: float
    scales: Mapping[str, ColumnScale]
    slopes: Mapping[str, float]
    effects: Sequence[Lookup]

    def predict(self, df: DataFrame) -> DataFrame:
        """Add a finite ``prediction``. Missing covariates and unseen keys are treated as average."""
        terms = (
            _standardise_and_clip(df, name, self.scales) * self.slopes[name]
            for name in self.slopes
        )
        predictions = df.withColumn("prediction", sum(terms, F.lit(self.intercept)))
        for effect in self.effects:
            with_effect = F.expr("prediction + coalesce(effect, 0D)")
            predictions = effect.join(predictions, "left").withColumn(
                "prediction", with_effect
            )
            predictions = predictions.drop("effect")
        return predictions


def fit_additive_model(
    df: DataFrame,
    target: str,
    covariates: Sequence[str],
    levels: Mapping[tuple[str, ...], float],
) -> AdditiveModel:
    """Fit the slopes within key combinations, then fit each level's effects on the residuals.

    ``levels`` maps key columns to a shrinkage pseudo-count: an effect is the mean residual over its
    rows plus that many zero-residual rows, which prevents overfitting on rare keys.
    """
    labelled_df = filter_complete_rows(df, [target])
    keys = list(dict.fromkeys(key for level in levels for key in level))
    scales = fit_scales(labelled_df, covariates)
    x_cols = [f"_x{index}" for index in range(len(covariates))]
    training_df = labelled_df.select(
        *quote_identifiers(keys),
        *[_standardise_and_clip(df, name, scales) for name in covariates],
        Measure.of(df, target).double,
    ).toDF(*keys, *x_cols, "_y")
    cell_sums = checkpoint(_aggregate_cell_sums(training_df, keys, x_cols))
    intercept, slopes = _fit_slopes(cell_sums, x_cols)

    linear_part = sum(
        F.col(f"_sum{x}") * slope for x, slope in zip(x_cols, slopes, strict=True)
    )
    residual = F.col("_sum_y") - F.col("_n") * intercept - linear_part
    effects = _fit_effects(cell_sums.withColumn("_residual", residual), levels)
    return AdditiveModel(
        intercept, scales, dict(zip(covariates, slopes, strict=True)), effects
    )


def _aggregate_cell_sums(
    df: DataFrame, keys: Sequence[str], x_cols: Sequence[str]
) -> DataFrame:
    """Aggregate the row count, sums and cross-product sums per cell (key combination)."""
    variables = [*x_cols, "_y"]
    return df.groupBy(quote_identifiers(keys)).agg(
        F.expr("count(*) AS _n"),
        *[F.expr(f"sum({a}) AS _sum{a}") for a in variables],
        *[
            F.expr(f"sum({a} * {b}) AS _sum{a}{b}")
            for a, b in product(x_cols, variables)
        ],
    )


def _fit_slopes(
    cell_sums: DataFrame, x_cols: Sequence[str]
) -> tuple[float, list[float]]:
    """Return the intercept and the slopes of a ridge regression on deviations from cell means."""
    variables = [*x_cols, "_y"]
    mean_exprs = [f"try_divide(sum(_sum{a}), sum(_n))" for a in variables]
    scatter_exprs = [
        f"sum(_sum{a}{b} - _sum{a} * _sum{b} / _n)"
        for a, b in product(x_cols, variables)
    ]
    totals = np.array(
        cell_sums.selectExpr(*mean_exprs, *scatter_exprs).first(), dtype=float
    )
    # For empty input the totals are null, and the model predicts 0.
    matrix = np.nan_to_num(totals).reshape(len(x_cols) + 1, len(variables))
    means, scatter = matrix[0], matrix[1:]
    slopes = np.linalg.solve(
        scatter[:, :-1] + _RIDGE_PENALTY * np.eye(len(x_cols)), scatter[:, -1]
    )
    return float(means[-1] - means[:-1] @ slopes), slopes.tolist()


def _fit_effects(
    cell_sums: DataFrame, levels: Mapping[tuple[str, ...], float]
) -> list[Lookup]:
    effects = []
    for keys, shrinkage in levels.items():
        shrunk_mean = (F.sum("_residual") / (F.sum("_n") + shrinkage)).alias("effect")
        effects.append(
            Lookup.of(cell_sums.groupBy(quote_identifiers(keys)).agg(shrunk_mean), keys)
        )
        joined = effects[-1].join(cell_sums)
        cell_sums = joined.withColumn(
            "_residual", F.expr("_residual - _n * effect")
        ).drop("effect")
    return effects


def _standardise_and_clip(
    df: DataFrame, col_name: str, scales: Mapping[str, ColumnScale]
) -> Column:
    zscore = F.coalesce(scales[col_name].z(Measure.of(df, col_name).double), F.lit(0.0))
    return F.greatest(F.lit(-_MAX_ABS_ZSCORE), F.least(zscore, F.lit(_MAX_ABS_ZSCORE)))
