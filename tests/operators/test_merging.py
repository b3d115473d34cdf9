import pytest

from tests.helpers import assert_same_rows, rows, table
from threshery.operators.joins import BROADCAST_LIMIT_SETTING
from threshery.operators.merging import get_latest_per_key, get_rows_to_upsert

SCHEMA = "key string, version int, value string"


def test_latest_per_key_keeps_entire_row_including_nulls(spark):
    versions = [
        ("a", None, "undated"),
        ("a", 1, "old"),
        ("a", 2, None),
        (None, None, "only"),
    ]
    latest_df = get_latest_per_key(table(spark, versions, SCHEMA), ["key"], ["version"])
    assert_same_rows(rows(latest_df), [("a", 2, None), (None, None, "only")])


@pytest.mark.parametrize("broadcast_limit", ["1000000", "-1"])
def test_upsert_inserts_updates_and_ignores_stale_changes(
    spark, set_conf, broadcast_limit
):
    set_conf(BROADCAST_LIMIT_SETTING, broadcast_limit)
    existing = [("kept", 5, "stored"), ("newer", 5, "stored"), (None, 5, "stored")]
    changes = [
        existing[0],
        ("newer", 4, "late"),
        (None, 6, "revised"),
        *[("added", 1, "new")] * 2,
    ]
    input_dfs = table(spark, existing, SCHEMA), table(spark, changes, SCHEMA)
    upserts_df = get_rows_to_upsert(*input_dfs, ["key"], ["version"])
    assert_same_rows(rows(upserts_df), [(None, 6, "revised"), ("added", 1, "new")])
