import math

import numpy as np
import pandas as pd
import pytest

from tests.helpers import rows, table, values
from threshery.operators import correlation

COLUMNS = ["a", "b", "c", "d", "flat"]


@pytest.fixture
def frame():
    """Return data where ``c`` correlates strongly with ``a`` and ``d`` less strongly with ``b``.

    ``a``, ``b`` and ``d`` each have a different pattern of missing values.
    """
    a, b, c_noise, d_noise = np.random.default_rng(3).normal(size=(4, 200))
    data = pd.DataFrame(
        {"a": a, "b": b, "c": a + c_noise / 9 + 1e6, "d": b + d_noise, "flat": 0.1}
    )
    data.loc[::5, "a"] = data.loc[::7, "b"] = data.loc[::11, "d"] = math.nan
    return data


@pytest.fixture
def df(spark, frame):
    return table(
        spark, frame.values.tolist(), ", ".join(f"{name} double" for name in COLUMNS)
    )


def to_matrix(corr_df, value_col="r"):
    return corr_df.toPandas().pivot(index="col_x", columns="col_y", values=value_col)


def test_pairwise_correlations_match_pandas(df, frame):
    result = correlation.corr_pairwise(df)
    np.testing.assert_allclose(to_matrix(result), frame.corr(), atol=1e-9)
    non_null = frame.notna().astype(int)
    np.testing.assert_array_equal(to_matrix(result, "n"), non_null.T @ non_null)


def test_complete_case_correlations_match_pandas(df, frame):
    result = correlation.corr_complete(df, COLUMNS)
    np.testing.assert_allclose(to_matrix(result), frame.dropna().corr(), atol=1e-9)


def test_outlier_in_excluded_row_does_not_reduce_pairwise_precision(spark):
    records = [(1.0, 1.0, 7.0), (2.0, 3.0, 7.0), (3.0, 2.0, 7.0), (1e18, None, 8.0)]
    r = to_matrix(
        correlation.corr_pairwise(table(spark, records, "x double, y double, z double"))
    )
    assert r.x.y == pytest.approx(0.5, abs=1e-12)
    assert math.isnan(r.z.y)


def test_variables_are_ranked_by_absolute_correlation_with_nulls_last(df, frame):
    expected = frame.dropna().corr().a.sort_values(key=abs, ascending=False).round(3)
    ranked = correlation.corr_with_target(df, "a", COLUMNS)
    assert values(ranked, "variable") == expected.index.tolist()
    assert values(ranked, "r") == [*expected.dropna(), None]


def test_heatmap_orders_correlated_variables_adjacently(df, frame):
    order = ["a", "c", "b", "d"]
    expected = frame.dropna().corr()
    cells = rows(correlation.corr_heatmap(df, COLUMNS[:4]))
    assert [cell[:2] for cell in cells] == [
        (x, y) for x in range(1, 5) for y in range(x, 5)
    ]
    for pos_x, pos_y, col_x, col_y, r in cells:
        assert (col_x, col_y) == (order[pos_x - 1], order[pos_y - 1])
        assert r == pytest.approx(expected[col_x][col_y])


@pytest.mark.parametrize(
    ("known", "expected"),
    [
        ({}, "abcd"),
        ({"ad": 0.9, "bd": 0.8, "ab": 0.1, "ac": 0.5, "cd": 0.4}, "adcb"),
        ({"bd": 0.9, "ab": -0.9}, "acbd"),
    ],
    ids=["ties keep the order", "the farthest members decide", "negative is distant"],
)
def test_complete_linkage(known, expected):
    r = {(x, y): known.get(x + y, known.get(y + x)) for x in "abcd" for y in "abcd"}
    assert correlation.linkage_order("abcd", r) == list(expected)
