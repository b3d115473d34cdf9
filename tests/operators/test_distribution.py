import math
from decimal import Decimal

import numpy as np
import pytest

from tests.helpers import make_column_df, rows, table, values
from threshery.operators import distribution

POINTS = np.random.default_rng(2).normal(size=(300, 2))


def to_grid(cells_df, bins):
    grid = np.zeros((bins, bins))
    for cell in cells_df.collect():
        grid[cell.bin_x, cell.bin_y] += cell.frequency
    return grid.tolist()


def test_histogram_matches_numpy(spark):
    result = distribution.histogram(
        make_column_df(spark, [*POINTS[:, 0], None, math.inf]), ["x"]
    )
    expected_counts, edges = np.histogram(POINTS[:, 0], bins=30)
    _, _, lower, upper, counts = zip(*sorted(rows(result)), strict=True)
    assert list(counts) == expected_counts.tolist()
    assert [*lower, upper[-1]] == pytest.approx(edges)


def test_decimal_on_inner_bin_edge_falls_in_upper_bin(spark):
    df = make_column_df(
        spark, [Decimal(tenths) / 10 for tenths in range(1, 12)], "decimal(3,1)"
    )
    assert values(distribution.histogram(df, ["x"], bins=10), "frequency") == [
        *[1] * 9,
        2,
    ]


def test_constant_column_is_centered_in_unit_width_range(spark):
    result = distribution.histogram(make_column_df(spark, [4, 4]), ["x"], bins=2)
    assert rows(result) == [("x", 0, 3.5, 4, 0), ("x", 1, 4, 4.5, 2)]


def test_centered_bins_include_upper_edge(spark):
    result = distribution.histogram_centered(
        make_column_df(spark, [0, 1, 1.5, 4]), "x", bins=3
    )
    assert rows(result) == [(0, -1, 1, 2), (1, 1, 3, 1), (2, 3, 5, 1)]


def test_log_histogram_excludes_values_with_undefined_log(spark):
    result = distribution.histogram_log(
        make_column_df(spark, [-2, -1, 0, math.e - 1]), "x", bins=2
    )
    assert rows(result) == [
        pytest.approx(row) for row in [(0, -0.5, 0.5, 1), (1, 0.5, 1.5, 1)]
    ]


def test_scatter_grids_match_numpy(spark):
    df = table(spark, POINTS.tolist(), "x double, y double")
    expected = np.histogram2d(*POINTS.T, bins=6)[0]
    assert (
        to_grid(distribution.scatter_density(df, ["x"], "y", bins=6), 6)
        == expected.tolist()
    )

    pairs = distribution.pair_grid(df, ["x", "y"], bins=6)
    assert to_grid(pairs.where("col_x = 'y' AND col_y = 'x'"), 6) == expected.T.tolist()
    diagonal = np.diag(expected.sum(axis=1))
    assert to_grid(pairs.where("col_x = 'x' AND col_y = 'x'"), 6) == diagonal.tolist()
