"""Check history merges against a pure-Python reference and verify their shuffle volume.

All reports are synthetic.
"""

import random
from datetime import UTC, datetime
from decimal import Decimal
from itertools import groupby

import pytest

from tests.helpers import assert_same_rows, make_dataset_df, rows, work_done
from threshery.plans.crop import history
from threshery.sources.datasets import CROP_DELIVERIES, CROP_YIELD_RAW
from threshery.sources.versions import list_current_folders


def start(spark, path, initial_yields):
    records = [
        {"id": i, "crop": crop, "yield": y}
        for i, (crop, y) in enumerate(initial_yields.items())
    ]
    history.init_history_table(
        make_dataset_df(spark, CROP_YIELD_RAW, records), str(path)
    )


def merge(spark, path, reports):
    records = [
        {
            "crop": crop,
            "reported_at": day and datetime(2022, 1, day, tzinfo=UTC),
            "report_id": report_id,
            "yield": yield_value,
        }
        for crop, day, report_id, yield_value in reports
    ]
    history.merge_into_history(
        make_dataset_df(spark, CROP_DELIVERIES, records), str(path)
    )


def random_reports(crops):
    rng = random.Random(0)
    days = [None, *range(1, 29)]
    yield_values = [None, Decimal(1), Decimal(2)]
    return [
        (crop, rng.choice(days), i, rng.choice(yield_values))
        for i, crop in enumerate(crops)
    ]


def read_stored_versions(spark, path):
    select_exprs = [
        "version",
        "yield",
        "report_id",
        "day(valid_from)",
        "day(valid_to)",
        "is_current",
    ]
    return rows(
        history.read_history(spark, str(path)).selectExpr("crop", *select_exprs)
    )


def reference_versions(initial_yields, reports):
    entries_by_crop = {
        crop: [(None, None, yield_value)]
        for crop, yield_value in initial_yields.items()
    }
    for crop, *entry in sorted(
        set(reports), key=lambda report: (report[1] or 0, report[2])
    ):
        entries_by_crop.setdefault(crop, []).append(entry)
    for crop, sorted_entries in entries_by_crop.items():
        version_starts = [
            next(group)
            for _, group in groupby(sorted_entries, key=lambda entry: entry[2])
        ]
        for version, (day, report_id, yield_value) in enumerate(version_starts, 1):
            is_current = version == len(version_starts)
            valid_to = None if is_current else version_starts[version][0]
            yield crop, version, yield_value, report_id, day, valid_to, is_current


def test_merge_shuffles_each_record_once(spark, tmp_path):
    initial_yields = {f"crop {i}": Decimal(1) for i in range(200)}
    reports = random_reports([*initial_yields] * 20)
    start(spark, tmp_path, initial_yields)
    with work_done(spark) as metrics:
        merge(spark, tmp_path, reports)
    assert len(reports) <= metrics["rows_shuffled"] < 2 * len(reports)


@pytest.mark.parametrize("hot_crop", ["Rye", None])
def test_merge_handles_nulls_duplicates_and_late_reports_with_key_skew(
    spark, tmp_path, all_partitions, hot_crop
):
    initial_yields = {
        "Rye": Decimal(1),
        None: None,
        "": Decimal(2),
        "never reported": Decimal(1),
    }
    crops = [hot_crop] * 50_000 + ["long"] * 4_500 + ["Rye", None, "", "new"] * 30
    reports = random_reports(crops)
    start(spark, tmp_path, initial_yields)
    merge(spark, tmp_path, reports[::9])
    merge(spark, tmp_path, reports + reports[-100:])
    assert_same_rows(
        read_stored_versions(spark, tmp_path),
        list(reference_versions(initial_yields, reports)),
    )

    written_df = spark.read.parquet(list_current_folders(spark, str(tmp_path))[-1])
    rows_per_file_df = written_df.groupBy("_metadata.file_name").count()
    assert max(row_count for _, row_count in rows(rows_per_file_df)) < len(reports) / 4
