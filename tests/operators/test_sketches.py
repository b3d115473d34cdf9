import math
from collections import Counter

import numpy as np

from tests.brute_force import assert_approx_outlier_bounds, assert_within_rank_error
from tests.helpers import assert_same_rows, make_column_df, rows, table
from threshery.operators import sketches


def test_approx_quantiles_are_within_rank_error(spark):
    numbers = np.random.default_rng(6).lognormal(size=150_000)
    df = make_column_df(spark, [*numbers, None, math.nan, math.inf]).selectExpr(
        "x", "double(NULL) AS y"
    )
    estimates = sketches.approx_quantiles(df, ["x", "y"], [25, 50, 75]).collect()
    assert estimates[3:] == [("y", percent, 0, None) for percent in (25, 50, 75)]
    for row in estimates[:3]:
        assert row.n == len(numbers)
        assert_within_rank_error(numbers, row.estimate, row.percent / 100)


def test_outliers_are_counted_exactly_against_approx_fences(spark):
    rng = np.random.default_rng(7)
    groups = {
        "large": rng.lognormal(size=90_000),
        None: np.array([1.0] * 5 + [9]),
        "": np.ones(1),
    }
    records = [(key, x) for key, numbers in groups.items() for x in numbers]
    df = table(spark, [*records, ("no values", None)], "key string, x double")
    fences = sketches.approx_fences(df, "x", ["key"]).collect()
    assert {row.key: row.n for row in fences} == {
        key: len(xs) for key, xs in groups.items()
    }
    for row in fences:
        assert_approx_outlier_bounds(groups[row.key], row)


def test_approx_distinct_counts_are_within_tolerance(spark):
    df = spark.range(600_000).selectExpr("0 AS key", "string(id % 200000) AS name")
    result_df = sketches.approx_distinct_counts(
        df, ["key"], {"names": sketches.composite_key_hash(["name"])}
    )
    ((_, row_count, distinct_count),) = rows(result_df)
    assert row_count == 600_000
    assert abs(distinct_count - 200_000) < 0.03 * 200_000


def test_approx_distinct_counts_distinguish_null_from_empty_string(spark):
    pairs = [("x", None), (None, "x"), (None, None), ("", "x"), ("x", ""), ("x", "")]
    df = table(spark, [(None, *pair) for pair in pairs], "key int, a string, b string")
    pair_hash = sketches.composite_key_hash(["a", "b"], count_null=True)
    hashes = {"a": sketches.composite_key_hash(["a"]), "both": pair_hash}
    assert_same_rows(
        rows(sketches.approx_distinct_counts(df, ["key"], hashes)), [(None, 6, 2, 5)]
    )


def test_approx_frequent_values_include_all_heavy_hitters_and_no_rare_values(spark):
    names = [*map(str, np.random.default_rng(8).zipf(1.15, 60_000)), *[""] * 900]
    exact_counts, min_share = Counter(names), 0.01
    df = make_column_df(spark, [*names, *[None] * 5000], "string")
    estimates = dict(rows(sketches.approx_frequent_values(df, "x", min_share)))
    assert {
        name for name, count in exact_counts.items() if count >= min_share * len(names)
    } <= estimates.keys()
    for name, estimate in estimates.items():
        assert exact_counts[name] >= min_share / 2 * len(names)
        assert abs(estimate - exact_counts[name]) <= min_share / 4 * len(names)


def test_all_null_column_has_no_estimates(spark, all_partitions):
    df = spark.range(9).selectExpr("0 AS key", "if(id < 0, id, NULL) AS x")
    assert rows(sketches.approx_frequent_values(df, "x", 0.1)) == []
    assert rows(sketches.approx_fences(df, "x", ["key"])) == []
    assert rows(sketches.approx_quantiles(df.dropna(), ["x"], [50])) == [
        ("x", 50, 0, None)
    ]
    counts_df = sketches.approx_distinct_counts(
        df, ["key"], {"x": sketches.composite_key_hash(["x"])}
    )
    assert rows(counts_df) == [(0, 9, 0)]
