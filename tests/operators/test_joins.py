import pytest
from pyspark.sql import functions as F

from tests.helpers import (
    assert_same_rows,
    largest_partition_share,
    physical_plan,
    rows,
    table,
)
from threshery.operators.joins import (
    BROADCAST_LIMIT_SETTING,
    Lookup,
    attach_stats,
    find_hot_keys,
    null_safe_join,
    spread_join,
)


@pytest.fixture
def facts(spark):
    records = [(None, "unknown"), (1, "one"), (4, "four"), (-1, "unused")]
    return table(spark, records, "k int, f string")


@pytest.fixture
def skewed(spark):
    """Return skewed data: 50% null join keys and 25% a single key with no match in `facts`."""
    key_expr = "CASE WHEN id % 2 = 0 THEN NULL WHEN id % 4 = 1 THEN 999 ELSE int(id % 101) END AS k"
    return spark.range(0, 40_000, numPartitions=16).selectExpr("id", key_expr)


def test_attach_stats_adds_global_stats_without_join(spark):
    df = spark.range(3)
    with_total_df = attach_stats(df, df.agg(F.sum("id").alias("total")))
    assert rows(with_total_df) == [(0, 3), (1, 3), (2, 3)]
    assert "Join" not in physical_plan(with_total_df)


def test_attach_stats_adds_nulls_when_stats_are_empty(spark):
    assert rows(attach_stats(spark.range(1), spark.range(0).toDF("total"))) == [
        (0, None)
    ]


def test_attach_stats_rejects_multi_row_stats(spark):
    with pytest.raises(ValueError, match="single row"):
        attach_stats(spark.range(1), spark.range(2).toDF("total"))


def test_lookup_is_broadcast_only_below_size_limit(spark, skewed, set_conf):
    def get_join_plan(text):
        lookup = Lookup.of(table(spark, [(1, text)], "k int, f string"), ["k"])
        return physical_plan(lookup.join(skewed))

    set_conf(BROADCAST_LIMIT_SETTING, "1000")
    assert "SortMergeJoin" not in get_join_plan("short")
    assert "SortMergeJoin" in get_join_plan("long" * 1000)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(facts, skewed, no_broadcasts, how):
    salted_df = Lookup.of(facts, ["k"]).join(skewed, how)
    assert_same_rows(rows(salted_df), rows(null_safe_join(skewed, facts, ["k"], how)))


def test_hot_keys_are_spread_over_partitions(
    facts, skewed, no_broadcasts, all_partitions, set_conf
):
    set_conf("spark.sql.shuffle.partitions", "32")
    joined_df = Lookup.of(facts, ["k"]).join(skewed, "left")
    assert largest_partition_share(joined_df) < 0.2


def test_uniform_keys_are_joined_without_salting(spark, facts):
    uniform_df = spark.range(40_000).selectExpr("int(id) AS k")
    joined_df = spread_join(uniform_df, facts, ["k"], find_hot_keys(uniform_df, ["k"]))
    assert "_salt" not in physical_plan(joined_df) and "Broadcast" not in physical_plan(
        joined_df
    )
    assert_same_rows(rows(joined_df), [(1, "one"), (4, "four")])


def test_find_hot_keys_ignores_keys_below_min_rows(skewed):
    assert rows(find_hot_keys(skewed, ["k"], min_rows=15_000).select("k")) == [(None,)]
    assert find_hot_keys(skewed, ["k"], min_rows=30_000) is None
