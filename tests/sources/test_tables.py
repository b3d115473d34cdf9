from decimal import Decimal
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, LongType, StringType

from tests.helpers import (
    make_failing_df,
    physical_plan,
    rows,
    read_latest_version_rows,
    table,
    values,
)
from threshery.runtime.files import write_text
from threshery.sources import tables, versions
from threshery.sources.datasets import build_schema
from threshery.sources.versions import list_current_folders, list_superseded_folders

SCHEMA = build_schema(
    {"id": LongType(), "amount": DecimalType(5, 2), "note": StringType()}
)


@pytest.fixture
def path(tmp_path):
    return str(tmp_path / "table")


def read_stored_ids(spark, path):
    return sorted(values(tables.read_table(spark, path), "id"))


def test_columns_are_matched_to_schema_by_name(spark, path):
    df = table(spark, [(1.005, 7)], "amount double, id int")
    stored_df = tables.replace_table(df, path, SCHEMA)
    assert (stored_df.schema, rows(stored_df)) == (SCHEMA, [(7, Decimal("1.01"), None)])


def test_unknown_columns_are_rejected(spark, path):
    with pytest.raises(ValueError, match="no columns named"):
        tables.append_table(spark.range(1).toDF("typo"), path, SCHEMA)


def test_defaults_fill_omitted_columns_but_not_nulls(spark):
    defaults = {"note": F.lit("none"), "id": F.lit(0)}
    df = table(spark, [(None,)], "id int")
    assert rows(tables.with_defaults(df, defaults)) == [(None, "none")]


def test_append_adds_rows_and_replace_overwrites_them(spark, path):
    tables.replace_table(spark.range(2), path)
    appended_df = tables.append_table(spark.range(2, 3), path)
    assert read_stored_ids(spark, path) == [0, 1, 2]

    tables.replace_table(appended_df.selectExpr("id * 10 AS id"), path)
    assert read_stored_ids(spark, path) == [0, 10, 20]
    assert sorted(values(appended_df, "id")) == [0, 1, 2]


@pytest.mark.parametrize("write", [tables.replace_table, tables.append_table])
def test_failed_write_leaves_table_unchanged(spark, path, write):
    tables.replace_table(spark.range(2), path)
    with pytest.raises(Exception, match="stopped"):
        write(make_failing_df(spark.range(9)), path)
    assert read_stored_ids(spark, path) == [0, 1]

    tables.append_table(spark.range(2, 3), path)
    assert read_stored_ids(spark, path) == [0, 1, 2]


def test_files_without_success_marker_are_ignored(spark, path):
    no_marker_options = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": False}
    spark.range(5).write.options(**no_marker_options).parquet(f"{path}/v00000001-full")
    assert not tables.table_exists(spark, path)
    with pytest.raises(FileNotFoundError, match="No write"):
        tables.read_table(spark, path)


def test_superseded_folders_exclude_current_and_in_progress_versions(spark, path):
    tables.replace_table(spark.range(1), path)
    tables.replace_table(spark.range(1), path)
    Path(path, "v00000003-added").mkdir()
    tables.append_table(spark.range(1), path)
    Path(path, "v00000005-full").mkdir()
    assert list_superseded_folders(spark, path) == [
        f"{path}/v00000001-full",
        f"{path}/v00000003-added",
    ]


def test_unversioned_parquet_is_read_directly(spark, path):
    spark.range(2).write.parquet(path)
    assert read_stored_ids(spark, path) == [0, 1]


def test_partitioned_table_supports_pruning_appends_and_empty_writes(spark, path):
    notes_df = table(spark, [(1, "a"), (2, "b")], "id int, note string")
    tables.replace_table(notes_df, path, SCHEMA, partition_by="note")
    result_df = tables.append_table(
        notes_df.selectExpr("id + 2 AS id", "note"), path, SCHEMA
    )
    result_df = result_df.where("note = 'b'")
    assert sorted(values(result_df, "id")) == [2, 4]
    assert "PartitionFilters: [isnotnull(note" in physical_plan(result_df)

    tables.replace_table(notes_df.where("id < 0"), path, SCHEMA, partition_by="note")
    assert read_stored_ids(spark, path) == []


def test_small_upserts_are_compacted_without_rewriting_base_table(
    spark, path, monkeypatch
):
    monkeypatch.setattr(tables, "MOST_CHANGE_FOLDERS", 2)
    tables.replace_table(spark.range(20_000).selectExpr("id", "'old' AS note"), path)
    for changes in ([(0, "a"), (None, "a")], [(0, "b"), (-1, "b")], [(None, "c")]):
        tables.update_table(
            table(spark, changes, "id bigint, note string"), path, ["id"]
        )

    assert list_current_folders(spark, path) == [
        f"{path}/v00000001-full",
        f"{path}/v00000005-merged",
    ]
    assert read_latest_version_rows(spark, path) == 3
    stored_df = tables.read_table(spark, path)
    assert stored_df.count() == 20_002
    assert set(rows(stored_df.where("note != 'old'"))) == {
        (-1, "b"),
        (0, "b"),
        (None, "c"),
    }


def test_update_and_read_do_not_list_version_history(spark, path, monkeypatch):
    for _ in range(2):
        tables.replace_table(spark.range(1), path)
    monkeypatch.setattr(
        versions, "list_names", Mock(side_effect=AssertionError("listed"))
    )
    tables.update_table(spark.range(1, 2), path, ["id"])
    assert read_stored_ids(spark, path) == [0, 1]


@pytest.mark.parametrize("pointer", ['["v00000001-full"]', '["v0000'])
def test_stale_or_truncated_version_pointer_is_ignored(spark, path, pointer):
    tables.replace_table(spark.range(1), path)
    tables.append_table(spark.range(1, 2), path)
    write_text(spark, f"{path}/_current", pointer)
    assert read_stored_ids(spark, path) == [0, 1]
