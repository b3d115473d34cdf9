import math

import numpy as np
import pytest

from tests.brute_force import huber_loss, min_huber_loss
from tests.helpers import assert_same_rows, rows, table, values
from threshery.operators import regression
from threshery.operators.robust import huber_fit


def make_points_df(spark, **columns):
    records = zip(
        *(np.asarray(column).tolist() for column in columns.values()), strict=True
    )
    return table(spark, records, ", ".join(f"{name} double" for name in columns))


def test_linear_fit_drops_missing_values_per_predictor(spark):
    x = np.array([1e9 + 1, 1e9 + 2, 1e9 + 4, 1e9 + 7])
    y = np.array([2, 1, 5, 6])
    df = make_points_df(
        spark, x=x, gappy=[0, None, math.nan, 2], flat=[3] * 4, none=[None] * 4, y=y
    )
    slope = np.polyfit(x - 1e9, y, 1)[0]
    result_df = regression.linear_fit(df, "y", ["x", "gappy", "flat", "none"])
    expected_fit = (
        "x",
        4,
        slope,
        y.mean() - slope * x.mean(),
        np.corrcoef(x, y)[0, 1] ** 2,
    )
    assert rows(result_df) == [
        pytest.approx(expected_fit),
        ("gappy", 2, 2, 2, 1),
        ("flat", 4, None, None, None),
        ("none", 0, None, None, None),
    ]


def test_confidence_bands_match_coefficient_covariance(spark):
    x = np.array([0, 1, 2, 4, 5, 7, 8])
    y = np.array([1, 3, 2, 6, 4, 9, 7])
    coefficients, covariance = np.polyfit(x, y, 1, cov=True)
    grid = np.vander(np.linspace(0, 8, 5), 2)
    fit = grid @ coefficients
    std_error = np.sqrt(np.diag(grid @ covariance @ grid.T))
    t_critical_5_dof = 2.570581836

    result_df = regression.linear_fit_band(
        make_points_df(spark, x=x, y=y), "y", ["x"], points=5
    )
    margin = t_critical_5_dof * std_error
    expected = np.column_stack(
        [range(5), grid[:, 0], fit, std_error, fit - margin, fit + margin]
    )
    np.testing.assert_allclose(rows(result_df.drop("predictor")), expected, atol=1e-8)


def test_two_rows_have_null_band_and_constant_predictor_has_no_fit(spark):
    df = make_points_df(spark, x=[0, 2], flat=[1, 1], y=[1, 5])
    result_df = regression.linear_fit_band(df, "y", ["x", "flat"], points=2)
    assert rows(result_df) == [
        ("x", 0, 0, 1, None, None, None),
        ("x", 1, 2, 5, None, None, None),
    ]


def test_multiple_regression_matches_numpy_regardless_of_feature_scale(spark):
    a, b, noise = np.random.default_rng(4).normal(size=(3, 100))
    y = 3 + a - 2 * b + noise
    coefficients, (residual_ss,), *_ = np.linalg.lstsq(
        np.column_stack([np.ones(100), a, b]), y
    )
    df = make_points_df(spark, a=[*a * 1e9, None], b=[*b / 1e6, 1], y=[*y, 1e6])
    expected = zip(["intercept", "a", "b"], coefficients * [1, 1e-9, 1e6], strict=True)
    r_squared = 1 - residual_ss / (100 * y.var())
    assert rows(regression.multiple_regression(df, "y", ["a", "b"])) == [
        pytest.approx((term, coefficient, 100, r_squared))
        for term, coefficient in expected
    ]


@pytest.mark.parametrize(
    "b", [[0.3, 0.6, 0.9, 1.5], [7] * 4], ids=["collinear", "constant"]
)
def test_rank_deficient_fit_has_null_coefficients(spark, b):
    result_df = regression.multiple_regression(
        make_points_df(spark, a=[1, 2, 3, 5], b=b, y=b), "y", ["a", "b"]
    )
    assert rows(result_df) == [
        (term, None, 4, None) for term in ("intercept", "a", "b")
    ]


def test_series_trends_weights_periods_equally(spark):
    records = [
        ("a", 1, 0.0),
        ("a", 1, 2.0),
        ("a", 1, 1.0),
        ("a", 3, 5.0),
        ("a", None, 9.0),
    ]
    df = table(spark, [*records, ("once", 1, 1.0)], "key string, year int, x double")
    result_df = regression.series_trends(df, ["key"], "year", "x")
    assert_same_rows(rows(result_df), [("a", 2, 1, 3, 3.0, 2.0)])


@pytest.mark.parametrize("spread", [0.01, 1, 300])
def test_huber_fit_converges_to_minimum_loss(spark, spread):
    rng = np.random.default_rng(5)
    predictors = {
        "even": rng.uniform(0, 10, 300),
        "skewed": rng.lognormal(8, 3, 300),
        "binary": rng.integers(0, 2, 300).astype(float),
    }
    y = 2 + predictors["even"] + spread * rng.lognormal(0, 2, 300)
    for fit in huber_fit(
        make_points_df(spark, **predictors, y=y), "y", list(predictors)
    ).collect():
        x = predictors[fit.predictor]
        assert fit.mean_loss == pytest.approx(
            huber_loss(y - fit.intercept - fit.slope * x)
        )
        assert fit.mean_loss <= min_huber_loss(x, y) * 1.0001


def test_huber_fit_requires_two_distinct_predictor_values(spark):
    df = make_points_df(spark, x=[1, 3, None], flat=[2, 2, 2], y=[10, 500, 7])
    result_df = huber_fit(df, "y", ["x", "flat"]).orderBy("n")
    assert values(result_df, "slope") == [pytest.approx(245), None]
    assert values(result_df, "mean_loss") == [pytest.approx(0), None]
