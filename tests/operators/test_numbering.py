import random
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from tests.helpers import make_column_df, largest_partition_share, rows, table, values
from threshery.operators.numbering import (
    with_position,
    with_surrogate_key,
    with_preceding_sums,
)

pytestmark = pytest.mark.usefixtures("all_partitions")


def test_positions_are_consecutive_across_partitions(spark):
    numbers = [*random.Random(0).sample(range(10_000), 500), None]
    numbered_df = with_position(
        make_column_df(spark, numbers, "int"), [F.desc_nulls_last("x")]
    )
    assert values(numbered_df, "position") == list(range(1, 502))
    assert values(numbered_df, "x") == [*sorted(numbers[:-1], reverse=True), None]
    assert largest_partition_share(numbered_df) < 0.25


def test_running_totals_accumulate_across_partitions(spark):
    sizes = random.Random(0).choices(range(100), k=200)
    sums_df = with_preceding_sums(
        make_column_df(spark, sizes, "bigint"), ["id"], {"before": "x"}
    )
    assert values(sums_df.orderBy("id"), "before") == list(
        accumulate(sizes[:-1], initial=0)
    )


def test_surrogate_keys_are_consecutive_for_sparse_ids(spark):
    ids = [
        -(2**63),
        -4097,
        -4096,
        -1,
        0,
        4095,
        4096,
        *range(10**6, 2 * 10**6, 999),
        2**63 - 1,
    ]
    shuffled_ids = random.Random(0).sample(ids, len(ids))
    numbered_df = with_surrogate_key(
        make_column_df(spark, shuffled_ids, "bigint"), ["x"], start=11
    )
    assert sorted(rows(numbered_df)) == list(enumerate(ids, start=11))


def test_surrogate_keys_follow_composite_key_in_code_point_order(spark):
    sorted_keys = [("B", 9), ("a", 5), ("a", 70_000), ("é", 1), ("\U0001f33e", 0)]
    df = table(spark, sorted_keys[::-1], "file string, line int")
    numbered_df = with_surrogate_key(df, ["file", "line"], name="n")
    assert sorted(rows(numbered_df)) == [
        (n, *key) for n, key in enumerate(sorted_keys, start=1)
    ]


def test_single_large_file_is_numbered_in_parallel(spark):
    lines_df = spark.range(400_000).selectExpr("'huge' AS file", "id AS line")
    numbered_df = with_surrogate_key(lines_df, ["file", "line"])
    assert numbered_df.where("id != line + 1").isEmpty()
    assert largest_partition_share(numbered_df.where("id > 0")) < 0.25


def test_numbering_handles_empty_input(spark):
    empty_df = make_column_df(spark, [], "int")
    assert (
        rows(with_position(empty_df, ["x"]))
        == rows(with_surrogate_key(empty_df, ["x"]))
        == []
    )


def test_null_key_raises_instead_of_dropping_row(spark):
    with pytest.raises(Exception, match="Cannot number rows with a null"):
        with_surrogate_key(make_column_df(spark, [1, None], "int"), ["x"]).collect()


def test_last_key_column_must_be_integer(spark):
    with pytest.raises(TypeError, match="must hold integers"):
        with_surrogate_key(make_column_df(spark, ["a"], "string"), ["x"])
