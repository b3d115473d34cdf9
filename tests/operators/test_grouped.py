import math
import re

import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows, physical_plan, rows, table, values
from threshery.operators import grouped

VALUES = {"b": [1.0, 3.0], "a": [2.0], None: [2.0], "c": [None, math.nan], "d": [9.0]}


@pytest.fixture
def df(spark):
    records = [(key, x) for key, xs in VALUES.items() for x in xs]
    return table(spark, records, "key string, x double")


def test_top_k_groups_counts_missing_values_towards_min_count(df):
    def get_top_keys(min_count):
        order = grouped.order_by_score_desc("count", "key")
        return values(grouped.top_k_groups(df, "key", {}, order, 4, min_count), "key")

    assert get_top_keys(1) == ["b", "c", "a", "d"]
    assert get_top_keys(2) == ["b", "c"]
    assert get_top_keys(3) == []


def test_axis_positions_follow_ascending_value_order(df):
    top_groups = grouped.top_k_groups(
        df.dropna(), "key", {"x": F.max("x")}, [F.desc("x")], 3
    )
    result = grouped.add_axis_position(top_groups, "key", by="x")
    assert rows(result.select("key", "axis_position")) == [("a", 1), ("b", 2), ("d", 3)]


def test_group_means_exclude_null_key(df):
    assert rows(grouped.group_means(df, "key")) == [
        ("a", 2),
        ("b", 2),
        ("c", None),
        ("d", 9),
    ]
    assert values(grouped.sorted_group_mean(df, "key", "x"), "key") == [
        "a",
        "b",
        "d",
        "c",
    ]


def test_seasonal_summary_keeps_null_key_and_ranks_it_last_on_ties(df):
    assert rows(grouped.seasonal_summary(df, "key", "x")) == [
        (1, "d", 1, 9, 9, None, 9, 9),
        (2, "a", 1, 2, 2, None, 2, 2),
        (3, "b", 2, 2, 2, math.sqrt(2), 1, 3),
        (4, None, 1, 2, 2, None, 2, 2),
        (5, "c", 2, None, None, None, None, None),
    ]


def test_yearly_trend_is_sorted_by_period(df):
    assert values(grouped.yearly_trend(df, "key", "x"), "key") == [
        None,
        "a",
        "b",
        "c",
        "d",
    ]


def test_medians_are_exact_for_small_and_large_groups(spark, monkeypatch):
    monkeypatch.setattr("threshery.operators.grouped.SMALL_GROUP_ROWS", 500)
    df = spark.range(4004).selectExpr(
        "if(id < 4000, NULL, id % 2) AS k", "id * id AS x"
    )
    result = grouped.summarize_with_median(df, ["k"], {}, "x")
    middle_ids = {None: (1999, 2000), 0: (4000, 4002), 1: (4001, 4003)}
    expected = {key: (a * a + b * b) / 2 for key, (a, b) in middle_ids.items()}
    assert dict(rows(result.drop("count"))) == expected


def test_subtotals_are_exact_for_rare_frequent_and_null_values(spark, monkeypatch):
    monkeypatch.setattr("threshery.operators.grouped.SMALL_GROUP_ROWS", 500)
    df = spark.range(6000).selectExpr(
        "CASE WHEN id < 4000 THEN -1 WHEN id % 50 > 0 THEN id % 50 END AS wide",
        "nullif(id % 3, 0) AS narrow",
        "if(id % 7 = 0, NULL, double(id * id)) AS x",
    )
    grouping_sets = [("wide", "narrow"), ("wide",), ("narrow",), ()]
    result = grouped.subtotals_with_median(
        df, grouping_sets, {"sum": F.sum("x")}, "x", "wide"
    )
    expected = df.cube("wide", "narrow").agg(
        F.grouping_id(), F.count("*"), F.sum("x"), F.median("x")
    )
    result = result.select("wide", "narrow", "_grouping", "count", "sum", "median_x")
    assert_same_rows(rows(result), rows(expected))


def test_subtotals_by_highest_cardinality_key_share_one_shuffle(spark):
    df = spark.range(600).selectExpr(
        "id % 200 AS wide", "id % 3 AS narrow", "double(id) AS x"
    )
    grouping_sets = [("wide", "narrow"), ("wide",), ()]
    plan = physical_plan(
        grouped.subtotals_with_median(df, grouping_sets, {}, "x", "wide")
    )
    assert re.findall(r" (Exchange|Generate) ", plan)[:2] == ["Generate", "Exchange"]
