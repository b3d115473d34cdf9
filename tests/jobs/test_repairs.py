"""Tests for audits and repairs, using synthetic records and hand-computed expected results."""

from decimal import Decimal

import pytest

from tests.helpers import make_dataset_df, rows, work_done, write_parquet
from threshery.plans.crop import repair_job, repairs, reviews, rules
from threshery.plans.menu.labels import summarize_label_consistency
from threshery.plans.outputs import read_report
from threshery.sources.datasets import CROP_REVIEWS, CROP_YIELD_RAW, MENU_ITEMS
from threshery.sources.tables import read_table

DECIMAL_COLUMNS = ("area", "annual_rainfall", "yield")


def make_harvest_records(columns, *records):
    def cast_value(name, value):
        return (
            Decimal(str(value))
            if name in DECIMAL_COLUMNS and value is not None
            else value
        )

    return [
        {"id": row_id}
        | {
            name: cast_value(name, x)
            for name, x in zip(columns.split(), record, strict=True)
        }
        for row_id, record in enumerate(records)
    ]


def make_cleaned_df(spark, columns, *records):
    return rules.trim_and_flag(
        make_dataset_df(spark, CROP_YIELD_RAW, make_harvest_records(columns, *records))
    )


def test_invalid_rainfall_is_reported_even_without_suggested_value(spark):
    valid = [("North", 2001, 800), ("North ", 2001, 800)]
    invalid = [
        ("North", 2001, 80),
        ("North", 2001, None),
        ("North", 2002, -999),
        (None, 2001, None),
    ]
    observations = make_cleaned_df(
        spark, "state crop_year annual_rainfall", *valid, *invalid, ("", 2001, 5)
    )
    result = repairs.suggest_rainfall_repairs(observations).drop(
        "state", "crop_year", "annual_rainfall"
    )
    assert sorted(rows(result)) == [
        (2, 800, 2),
        (3, 800, 2),
        (4, None, 0),
        (5, None, 0),
    ]


def test_only_yields_off_by_about_a_power_of_ten_are_unit_errors(spark):
    records = [(10, 20, y) for y in (2, 2000, 0.21, 6, 0)]
    observations = make_cleaned_df(
        spark, "area production yield", *records, (0, 20, 2000)
    )
    result = repairs.find_unit_errors(observations).select(
        "id", "power_of_ten", "suggested_yield"
    )
    assert sorted(rows(result)) == [(1, 3, 2), (2, -1, pytest.approx(2.1))]


def test_latest_valid_review_confirms_or_overrides_flag(spark):
    review_rows = [
        (0, "zero_yield", None),
        (0, "clean", 3),
        (1, "zero_yield", None),
        (2, "Clean", 1),
    ]
    records = [
        {
            "review_id": review_id,
            "raw_id": raw_id,
            "verdict": verdict,
            "corrected_yield": corrected,
        }
        for review_id, (raw_id, verdict, corrected) in enumerate(review_rows)
    ]
    observations = make_cleaned_df(spark, "yield", (0,), (0,), (0,), (5,))
    result = reviews.summarize_rule_agreement(
        observations, make_dataset_df(spark, CROP_REVIEWS, records)
    )
    assert sorted(rows(result)) == [
        ("clean", 1, 0, 0, 0, 0),
        ("zero_yield", 3, 2, 1, 1, 1),
    ]


def test_counts_each_nutrition_label_inconsistency(spark):
    valid_item = {
        "calories": 100,
        "total_fat": 4.0,
        "protein": 6,
        "carbohydrates": 10,
        "sugars": 10,
    }
    overrides = [
        {"calories": 140},
        {"calories": 141},
        {"sugars": 11},
        {"sugars": 11, "sodium": -1},
    ]
    menu = make_dataset_df(
        spark,
        MENU_ITEMS,
        [valid_item, {}, *(valid_item | override for override in overrides)],
    )
    assert rows(summarize_label_consistency(menu)) == [(6, 1, 2, 1)]


def test_repair_job_logs_all_changes_and_dropped_rows(spark, tmp_path):
    records = make_harvest_records(
        "crop state crop_year area production annual_rainfall yield",
        ("Rye", "North", 2001, 10, 30, 800, 3),
        ("RYE", "North ", 2001, 10, 30, 800, 3),
        ("Rye", "North", 2001, 10, 30, -999, 3600),
        ("Rye", "North", 2001, 10, 30, None, 3600.000001),
        ("Rye", "North", 2002, 10, 30, -1, 0),
        ("Rye", "North", 2002, 10, 30, None, 0.24),
    )
    raw_path = tmp_path / "raw.parquet"
    output = str(tmp_path / "output")
    write_parquet(raw_path, CROP_YIELD_RAW, records)
    repaired_df = repair_job.run_repairs(spark, str(raw_path), output)
    assert sorted(
        rows(repaired_df.select("id", "annual_rainfall", "yield", "copies"))
    ) == [
        (0, 800, 3, 2),
        (2, 800, 3.6, 1),
        (3, 800, 3600.000001, 1),
        (4, None, 3, 1),
        (5, None, 2.4, 1),
    ]
    assert rows(read_table(spark, f"{output}/repair_dropped_rows")) == [(1, 0)]
    assert sorted(rows(read_table(spark, f"{output}/repair_changes"))) == [
        (1, "crop", "RYE", "Rye", "usual_spelling"),
        (1, "state", "North ", "North", "trim"),
        (2, "annual_rainfall", "-999.00", "800.00", "usual_rainfall"),
        (2, "yield", "3600.000000", "3.6", "unit_slip"),
        (3, "annual_rainfall", None, "800.00", "usual_rainfall"),
        (4, "annual_rainfall", "-1.00", None, "usual_rainfall"),
        (4, "yield", "0.000000", "3.0", "production_per_area"),
        (5, "yield", "0.240000", "2.4", "unit_slip"),
    ]
    flag_counts = sorted(rows(read_report(spark, output, "repair_flags")))
    assert flag_counts == [
        ("clean", 3, 4),
        ("extreme_value", 2, 1),
        ("zero_yield", 1, 0),
    ]


def run_repair(spark, base_dir, records):
    """Run the repair job and return its repaired rows, dropped rows, change log and flag counts."""
    raw_path = base_dir / "raw.parquet"
    output = str(base_dir / "output")
    write_parquet(raw_path, CROP_YIELD_RAW, records)
    return (
        repair_job.run_repairs(spark, str(raw_path), output).select(
            "id", "yield", "copies"
        ),
        read_table(spark, f"{output}/repair_dropped_rows"),
        read_table(spark, f"{output}/repair_changes"),
        read_report(spark, output, "repair_flags"),
    )


def test_repair_job_scans_rows_at_most_eight_times(spark, tmp_path):
    valid = [("North", 2001, 1, i, 800, i) for i in range(1, 1000)]
    columns = "state crop_year area production annual_rainfall yield"
    records = make_harvest_records(
        columns, *valid, valid[0], ("north", 2001, 1, 5, None, 0)
    )
    with work_done(spark) as metrics:
        run_repair(spark, tmp_path, records)
    assert len(records) <= metrics["rows_read"] < 9 * len(records)


def test_duplicates_of_null_and_repaired_rows_are_logged(spark, tmp_path):
    all_null = (None, None, None, None)
    negative = ("", 2, 6, -1)
    records = make_harvest_records(
        "crop area production yield", all_null, all_null, negative, (" ", 2, 6, -1)
    )
    assert [
        sorted(rows(output)) for output in run_repair(spark, tmp_path, records)
    ] == [
        [(0, None, 2), (2, 3, 2)],
        [(1, 0), (3, 2)],
        [
            (2, "yield", "-1.000000", "3.0", "production_per_area"),
            (3, "crop", " ", "", "trim"),
        ],
        [("clean", 2, 2), ("outlier", 2, 0)],
    ]


def test_empty_input_returns_empty_tables(spark, tmp_path):
    assert [rows(output) for output in run_repair(spark, tmp_path, [])] == [[]] * 4


def test_duplicate_row_with_same_id_fails_job_before_table_is_written(spark, tmp_path):
    with pytest.raises(Exception, match="Kept and dropped rows"):
        run_repair(spark, tmp_path, make_harvest_records("crop yield", ("Rye", 3)) * 2)
    assert not (tmp_path / "output" / repair_job.REPAIRED_TABLE).exists()
