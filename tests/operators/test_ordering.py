import math

import numpy as np
from pyspark.sql import functions as F

from tests.helpers import make_column_df, physical_plan, rows, values
from threshery.operators import ordering


def test_last_rows_preserves_order(spark):
    assert rows(ordering.last_rows(spark.range(100), 2, ["id"])) == [(1, 98), (2, 99)]


def test_top_n_sorts_missing_values_last_and_breaks_ties_by_row_order(spark):
    df = make_column_df(spark, [math.nan, 5, None, math.inf, 5, -1])
    assert values(ordering.n_largest(df, "x", ["id"], n=9), "id") == [3, 1, 4, 5, 0, 2]
    assert values(ordering.n_smallest(df, "x", ["id"], n=3), "id") == [5, 1, 4]


def test_top_per_group_applies_limit_before_shuffle(spark):
    df = spark.range(100).selectExpr("id", "id < 98 AS is_low")
    top_df = ordering.top_per_group(df, ["is_low"], [F.desc("id")], 1)
    assert sorted(rows(top_df)) == [(97, True, 1), (99, False, 1)]
    assert "1, Partial" in physical_plan(top_df)


def test_sample_is_uniform_and_independent_of_partitioning(spark):
    df = spark.range(50_000)
    sample = sorted(values(ordering.uniform_sample(df, "id", 1000), "id"))
    assert len(set(sample)) == 1000
    assert np.abs(np.array(sample) / 50_000 - np.arange(1000) / 1000).max() < 0.05
    assert (
        sorted(values(ordering.uniform_sample(df.repartition(5), "id", 1000), "id"))
        == sample
    )
    assert (
        sorted(values(ordering.uniform_sample(df, "id", 1000, seed=1), "id")) != sample
    )


def test_sample_larger_than_table_returns_all_rows(spark):
    assert sorted(
        values(ordering.uniform_sample(spark.range(7), "id", 1000), "id")
    ) == [*range(7)]
