import math
from decimal import Decimal

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.helpers import (
    assert_same_rows,
    make_column_df,
    largest_partition_share,
    rows,
    table,
)
from threshery.operators import quantiles
from threshery.operators.quantiles import exact_quantiles, with_group_quantiles

PROBABILITIES = {
    "least": 0,
    "q1": 0.25,
    "third": 1 / 3,
    "median": 0.5,
    "p99": 0.99,
    "most": 1,
}


def expected_row(numbers):
    return (
        "x",
        len(numbers),
        *np.quantile(numbers, list(PROBABILITIES.values())).tolist(),
    )


@given(st.lists(st.floats(-1e12, 1e12) | st.sampled_from([0.0, -0.0, 5.0]), min_size=1))
def test_exact_quantiles_match_numpy(spark, numbers):
    result_df = exact_quantiles(make_column_df(spark, numbers), ["x"], PROBABILITIES)
    assert_same_rows(rows(result_df), [expected_row(numbers)])


def test_ranges_above_sort_limit_are_narrowed_in_extra_passes(spark, monkeypatch):
    monkeypatch.setattr(quantiles, "SORT_LIMIT", 20)
    monkeypatch.setattr(quantiles, "SLICES", 16)
    rng = np.random.default_rng(0)
    groups = {
        "crowded": 1e6 + rng.random(3000),
        "tied": np.append(np.full(2000, 7.0), rng.normal(7, 0.01, 500)),
        "signed": rng.standard_cauchy(1000),
        None: np.array([4.0]),
    }
    records = [(key, number) for key, numbers in groups.items() for number in numbers]
    df = table(spark, records, "g string, x double")
    result_df = exact_quantiles(df, ["x"], PROBABILITIES, ["g"])
    assert_same_rows(
        rows(result_df), [(key, *expected_row(xs)) for key, xs in groups.items()]
    )


def test_group_quantiles_are_added_to_rows_without_partition_skew(
    spark, all_partitions
):
    df = spark.range(0, 30_000, numPartitions=8).selectExpr(
        "if(id % 2 = 0, NULL, id % 1000) AS g",
        "if(g = 1 OR id % 7 = 0, NULL, sqrt(id)) AS x",
    )
    result_df = with_group_quantiles(df, "x", {"q1": 0.25}, ["g"])
    result_pdf = result_df.toPandas()
    assert len(result_pdf) == 30_000
    expected = result_pdf.groupby("g", dropna=False).x.transform("quantile", 0.25)
    np.testing.assert_allclose(result_pdf.q1, expected)
    assert largest_partition_share(result_df.where("q1 > 0")) < 0.15


def test_null_and_non_finite_values_are_ignored(spark):
    records = [(x, None) for x in (1.0, 2.0, 3.0, 4.0, None, math.nan, math.inf)]
    result_df = exact_quantiles(
        table(spark, records, "x double, y double"), ["x", "y"], {"q1": 0.25}
    )
    assert rows(result_df) == [("x", 4, 1.75)]


def test_decimals_are_interpolated_without_rounding_error(spark):
    df = make_column_df(spark, [Decimal("0.10"), Decimal("0.31")], "decimal(5,2)")
    assert exact_quantiles(df, ["x"], {"q1": 0.25}).first().q1 == Decimal("0.1525")


def test_out_of_range_probability_is_rejected(spark):
    with pytest.raises(ValueError, match="between 0 and 1"):
        exact_quantiles(make_column_df(spark, [1]), ["x"], {"p": 25})
