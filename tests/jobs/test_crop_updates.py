from datetime import UTC, datetime
from decimal import Decimal

import pytest

from tests.helpers import (
    make_dataset_df,
    make_failing_df,
    rows,
    read_latest_version_rows,
)
from threshery.plans.crop import deliveries, history, reviews
from threshery.plans.crop.cleaning_job import store_cleaned
from threshery.sources.datasets import CROP_DELIVERIES, CROP_REVIEWS, CROP_YIELD_RAW
from threshery.sources.tables import read_table


def day_timestamp(day):
    return None if day is None else datetime(2022, 1, day, tzinfo=UTC)


def make_deliveries_df(spark, *reports):
    records = [
        {
            "report_id": report_id,
            "crop": crop,
            "yield": Decimal(yield_value),
            "reported_at": day_timestamp(day),
        }
        for report_id, crop, yield_value, day in reports
    ]
    return make_dataset_df(spark, CROP_DELIVERIES, records)


def make_reviews_df(spark, *review_rows):
    columns = ["review_id", "raw_id", "verdict", "corrected_yield", "reviewed_at"]
    records = [
        dict(zip(columns, [*fields, day_timestamp(day)], strict=True))
        for *fields, day in review_rows
    ]
    return make_dataset_df(spark, CROP_REVIEWS, records)


@pytest.fixture
def raw(spark):
    observations = [(10, "Rye ", 1), (20, "Rye", 2), (30, None, 0)]
    records = [
        {"id": raw_id, "crop": crop, "yield": Decimal(y)}
        for raw_id, crop, y in observations
    ]
    return make_dataset_df(spark, CROP_YIELD_RAW, records)


def test_cleaning_is_idempotent_after_failed_write(spark, raw, tmp_path):
    def comparable_rows(cleaned_df):
        return sorted(rows(cleaned_df.drop("created_at")))

    path = str(tmp_path)
    initial_df = store_cleaned(raw, path)
    with pytest.raises(Exception, match="stopped"):
        store_cleaned(make_failing_df(raw), path, renumber=False)
    assert comparable_rows(read_table(spark, path)) == comparable_rows(initial_df)
    assert comparable_rows(store_cleaned(initial_df, path)) == comparable_rows(
        initial_df
    )


def test_append_continues_id_sequence_and_deduplicates_reports(spark, raw, tmp_path):
    path = str(tmp_path)
    store_cleaned(raw, path)
    first_batch = [(7, "Oat ", 0, 1), (5, "Oat", 3, 1), (7, "Oat ", 0, 1)]
    late_report = (6, "Oat", 3, None)
    rows_before = sorted(
        rows(
            deliveries.append_deliveries(make_deliveries_df(spark, *first_batch), path)
        )
    )
    result_df = deliveries.append_deliveries(
        make_deliveries_df(spark, *first_batch, late_report), path
    )

    assert sorted(rows(result_df))[:5] == rows_before
    appended_df = result_df.where("id > 3 AND created_at IS NOT NULL")
    assert sorted(
        rows(appended_df.select("id", "report_id", "crop", "data_quality_flag"))
    ) == [
        (4, 5, "Oat", "clean"),
        (5, 7, "Oat", "zero_yield"),
        (6, 6, "Oat", "clean"),
    ]


def test_upsert_is_order_independent_and_recovers_from_failure(spark, raw, tmp_path):
    newer_df = make_deliveries_df(spark, (1, "Rye", 5, 9), (2, "Oat", 6, 2))
    older_df = make_deliveries_df(
        spark, (3, " Rye", 7, 8), (4, "Oat", 8, None), (5, None, 2000, None)
    )
    expected = {
        ("Rye", 5, "clean", 1),
        ("Oat", 6, "clean", 2),
        (None, 2000, "extreme_value", 5),
    }
    for scenario, batches in {
        "in_order": [older_df, newer_df],
        "late": [newer_df, older_df, older_df],
    }.items():
        path = str(tmp_path / scenario)
        initial_rows = set(rows(deliveries.init_current_table(raw, path)))
        with pytest.raises(Exception, match="stopped"):
            deliveries.upsert_deliveries(make_failing_df(newer_df), path)
        assert set(rows(read_table(spark, path))) == initial_rows
        for batch_df in batches:
            current_df = deliveries.upsert_deliveries(batch_df, path)
        result_df = current_df.select("crop", "yield", "data_quality_flag", "origin_id")
        assert set(rows(result_df)) == expected


def test_merge_applies_latest_review_regardless_of_batch_order(spark, raw, tmp_path):
    def merge_and_collect(*review_rows):
        merged_df = reviews.merge_reviews(
            make_reviews_df(spark, *review_rows), str(tmp_path)
        )
        return sorted(
            rows(merged_df.select("raw_id", "crop", "yield", "data_quality_flag"))
        )

    reviews.store_for_review(raw, str(tmp_path))
    unchanged_rows = [(20, "Rye", 2, "clean"), (30, None, 0, "zero_yield")]
    correction = (2, 10, "clean", Decimal(4), 1)
    retraction = (1, 10, "outlier", None, 2)
    assert merge_and_collect(correction) == [(10, "Rye", 4, "clean"), *unchanged_rows]
    with pytest.raises(Exception, match="stopped"):
        reviews.merge_reviews(
            make_failing_df(make_reviews_df(spark, retraction)), str(tmp_path)
        )
    assert merge_and_collect(retraction) == [(10, "Rye", 1, "outlier"), *unchanged_rows]
    assert merge_and_collect(correction) == [(10, "Rye", 1, "outlier"), *unchanged_rows]


def test_invalid_reviews_are_quarantined_with_reason(spark, raw, tmp_path):
    id_verdict_pairs = [
        (10, "clean"),
        (None, "clean"),
        (99, "clean"),
        (10, None),
        (10, "Clean"),
    ]
    reviews_df = make_reviews_df(
        spark,
        *[
            (review_id, *review, None, 1)
            for review_id, review in enumerate(id_verdict_pairs)
        ]
    )
    reviews.store_for_review(raw, str(tmp_path))
    reviews.merge_reviews(reviews_df, str(tmp_path))
    quarantined_df = read_table(spark, str(tmp_path / "unusable_reviews")).select(
        "review_id", "reason"
    )
    expected_reasons = [
        "missing_raw_id",
        "unknown_raw_id",
        "missing_verdict",
        "invalid_verdict",
    ]
    assert sorted(rows(quarantined_df)) == list(enumerate(expected_reasons, start=1))
    with pytest.raises(Exception, match="not: Clean"):
        reviews.validate_verdicts(reviews_df, strict=True).collect()


def test_single_row_change_writes_one_row_and_replay_writes_none(spark, raw, tmp_path):
    current_path = tmp_path / "current"
    reviewed_path = tmp_path / "reviewed"
    deliveries.init_current_table(raw, str(current_path))
    reviews.store_for_review(raw, str(tmp_path))
    for expected_count in (1, 0):
        upserted_df = deliveries.upsert_deliveries(
            make_deliveries_df(spark, (1, "Rye", 5, 9)), str(current_path)
        )
        merged_df = reviews.merge_reviews(
            make_reviews_df(spark, (1, 10, "outlier", None, 1)), str(tmp_path)
        )
        assert (upserted_df.count(), merged_df.count()) == (2, 3)
        assert (
            read_latest_version_rows(spark, current_path)
            == read_latest_version_rows(spark, reviewed_path)
            == expected_count
        )


def test_late_arriving_report_is_merged_into_history_in_event_time_order(
    spark, raw, tmp_path
):
    def merge_and_collect(*reports):
        history.merge_into_history(make_deliveries_df(spark, *reports), str(tmp_path))
        rye_history_df = history.read_history(spark, str(tmp_path)).where(
            "crop = 'Rye'"
        )
        return sorted(
            rows(
                rye_history_df.selectExpr(
                    "version", "yield", "day(valid_to)", "is_current"
                )
            )
        )

    history.init_history_table(raw, str(tmp_path))
    assert merge_and_collect((1, "Rye", 5, 3), (2, "Rye", 5, 9)) == [
        (1, 2, 3, False),
        (2, 5, None, True),
    ]
    with pytest.raises(Exception, match="stopped"):
        history.merge_into_history(
            make_failing_df(make_deliveries_df(spark, (4, "Rye", 8, 4))), str(tmp_path)
        )
    expected = [
        (1, 2, 3, False),
        (2, 5, 6, False),
        (3, 7, 9, False),
        (4, 5, None, True),
    ]
    assert (
        merge_and_collect((3, " Rye", 7, 6))
        == merge_and_collect((3, " Rye", 7, 6), (1, "Rye", 5, 3))
        == expected
    )

    snapshot_df = history.get_snapshot_as_of(
        history.read_history(spark, str(tmp_path)), day_timestamp(6)
    )
    assert set(rows(snapshot_df.select("crop", "yield"))) == {("Rye", 7), (None, 0)}
