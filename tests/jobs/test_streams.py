import shutil
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.helpers import assert_matches_sql, rows, write_parquet
from threshery.sources.datasets import CROP_DELIVERIES, CROP_YIELD_RAW
from threshery.sources.versions import list_current_folders
from threshery.streaming import crop_feeds, queries, tables
from threshery.streaming.jobs import FEEDS, run_feed, run_yield_alerts
from threshery.streaming.tables import read_parquet_stream

QUERY_BY_FEED = {
    "cleaned_reports": queries.stream_crop_cleaning,
    "repeated_keys": queries.stream_duplicate_key_watch,
    "daily_flag_counts": queries.stream_daily_flag_counts,
    "crop_yield_stats": queries.stream_crop_yield_stats,
}


def write_rye_records(path, dataset, id_yield_pairs):
    id_column = dataset.schema.names[0]
    records = [
        {id_column: i, "crop": "Rye", "yield": Decimal(y)} for i, y in id_yield_pairs
    ]
    write_parquet(path, dataset, records)


@pytest.mark.parametrize("keep", FEEDS)
def test_restarted_stream_matches_sql_over_all_files(
    spark, awkward_dir, tmp_path, keep
):
    first_file, *remaining_files = sorted(
        Path(FEEDS[keep][0].path(awkward_dir)).iterdir()
    )
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    for new_files in ([first_file], remaining_files):
        for file in new_files:
            shutil.copy(file, input_dir)
        result = run_feed(spark, str(input_dir), str(tmp_path / "output"), keep)
    assert_matches_sql(result.toArrow(), QUERY_BY_FEED[keep], awkward_dir)


def test_batch_replayed_after_failure_is_not_double_counted(
    spark, tmp_path, monkeypatch
):
    def update_then_fail(*args):
        original_update(*args)
        raise RuntimeError("stopped")

    input_dir = tmp_path / "inbox"
    output = str(tmp_path / "output")
    original_update = tables.update_table
    write_rye_records(input_dir / "1.parquet", CROP_YIELD_RAW, [(1, 1), (2, 3)])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(tables, "update_table", update_then_fail)
        run_feed(spark, str(input_dir), output, "crop_yield_stats")
    assert rows(run_feed(spark, str(input_dir), output, "crop_yield_stats")) == [
        ("Rye", 2, 1, 3, 2, 1)
    ]


def test_running_stream_processes_new_files_and_compacts_table(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("threshery.sources.tables.MOST_CHANGE_FOLDERS", 1)
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    observations = read_parquet_stream(spark, str(input_dir), CROP_YIELD_RAW.schema)
    stats_table = crop_feeds.crop_yield_stats(observations, str(tmp_path / "output"))
    query = stats_table.start(every="100 milliseconds")
    try:
        for file_number in (1, 2, 3):
            write_rye_records(tmp_path / "upload", CROP_YIELD_RAW, [(file_number, 1)])
            (tmp_path / "upload").rename(input_dir / f"{file_number}.parquet")
            query.processAllAvailable()
            assert stats_table.read().first().records == file_number
    finally:
        query.stop()
    assert len(list_current_folders(spark, stats_table.path)) == 1


def test_stream_config_is_isolated_from_caller_session(spark, tmp_path, set_conf):
    set_conf("spark.sql.shuffle.partitions", "3")
    original_conf = spark.conf.getAll
    stream_conf = read_parquet_stream(
        spark, str(tmp_path), CROP_YIELD_RAW.schema
    ).sparkSession.conf.getAll
    assert (
        stream_conf
        == original_conf | tables.STATE_SETTINGS
        != original_conf
        == spark.conf.getAll
    )


def test_reports_are_deduplicated_before_shuffle(spark, tmp_path):
    write_rye_records(
        tmp_path / "inbox" / "1.parquet", CROP_DELIVERIES, [(1, 1)] * 5000 + [(2, 1)]
    )
    deliveries = read_parquet_stream(
        spark, str(tmp_path / "inbox"), CROP_DELIVERIES.schema
    )
    reports = crop_feeds.cleaned_reports(deliveries, str(tmp_path / "output"))
    query = reports.start()
    query.awaitTermination()
    assert reports.read().count() == 2
    assert (
        query.lastProgress.stateOperators[0].customMetrics["numDroppedDuplicateRows"]
        == 0
    )


def test_restarted_alert_stream_reuses_outlier_bounds_and_emits_no_duplicates(
    spark, tmp_path
):
    input_dir = tmp_path / "inbox"
    history_dir = tmp_path / "history"
    output = tmp_path / "output"

    def run_alerts():
        return sorted(
            rows(run_yield_alerts(spark, str(input_dir), str(output), str(history_dir)))
        )

    write_rye_records(
        history_dir / "1.parquet", CROP_YIELD_RAW, enumerate([3, 4, 5, 6, 7])
    )
    write_rye_records(input_dir / "1.parquet", CROP_DELIVERIES, [(1, 9), (2, 10)])
    assert run_alerts() == [(2, "Rye", 10, 1, 9)]

    write_rye_records(
        history_dir / "2.parquet", CROP_YIELD_RAW, enumerate([500] * 5, start=5)
    )
    write_rye_records(input_dir / "2.parquet", CROP_DELIVERIES, [(2, 10), (3, 0)])
    assert run_alerts() == [(2, "Rye", 10, 1, 9), (3, "Rye", 0, 1, 9)]
