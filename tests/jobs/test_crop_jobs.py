"""Integration tests for the crop jobs, using files on disk. All input data and errors are synthetic."""

from datetime import datetime, timedelta
from decimal import Decimal
from unittest.mock import Mock

import pytest

from tests.awkward_tables import CROP_HEADER
from tests.helpers import (
    assert_matches_sql,
    read_export,
    list_visible_names,
    rows,
    table,
    values,
    write_lines,
)
from threshery.plans.crop import (
    cleaning_job,
    end_to_end,
    exploration_job,
    loading,
    queries,
)
from threshery.plans.crop.exports import export_clean
from threshery.plans.crop.rules import BUSINESS_COLUMNS, trim_and_flag
from threshery.plans.outputs import read_report
from threshery.plans.progress import RowCountMismatch
from threshery.sources.datasets import CROP_YIELD_RAW
from threshery.sources.tables import read_table

EDGE_CASE_LINES = [
    '"Bean, ""Tall""",2001,Dry  ,South, 1.005 ,NA,,"NA",3,0',
    "",
    "Oat,2003,Dry,South,1,1,1,1,1,1000.5",
    "Oat,2002,Dry,South,1,1,1,1,1,-2",
    "Oat,1999,Dry\t,,1,1,1,1,1,30",
    CROP_HEADER,
    "Oat,2002,Dry",
    f"Oat,2002,{'x' * 51},South,1,1,1,1,1,1",
    "Oat, Wild,2002,Dry,South,1,1,1,1,1,1",
]
VALID_LINES = [
    f"Rye,{2000 + n % 3},Wet ,North,{n},{n * n},{n % 7},1,2,{1 + n % 2}"
    for n in range(50)
]
EXPECTED_SUMMARY = (61, 3, 4, 3, 51, pytest.approx(105 / 51), "Rye", "North")


def write_input_files(input_dir):
    write_lines(input_dir / "b.csv", [CROP_HEADER, *VALID_LINES])
    write_lines(input_dir / "a.csv", [CROP_HEADER, *EDGE_CASE_LINES])
    return str(input_dir)


def is_recent(timestamp):
    return abs(datetime.now() - timestamp) < timedelta(minutes=30)


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    return write_input_files(tmp_path_factory.mktemp("source"))


@pytest.fixture(scope="module")
def loaded(spark, source, tmp_path_factory):
    """Load the same source files twice and return the output directory."""
    output_dir = str(tmp_path_factory.mktemp("output"))
    for _ in range(2):
        loading.load_raw_table(spark, source, output_dir)
    return output_dir


@pytest.fixture(scope="module")
def cleaned(spark, loaded):
    cleaning_job.run_cleaning(spark, f"{loaded}/raw", loaded)
    return loaded


@pytest.fixture(scope="module")
def explored(spark, cleaned):
    output_dir = f"{cleaned}/not/there/yet"
    exploration_job.run_exploration(spark, f"{cleaned}/clean_export", output_dir)
    return output_dir


def test_load_assigns_sequential_ids_and_timestamps_to_valid_lines(spark, loaded):
    raw_rows = sorted(rows(loading.read_raw_table(spark, loaded)))
    assert [row[0] for row in raw_rows] == list(range(1, 55))
    *first_row, created_at = raw_rows[0]
    assert first_row == [
        1,
        'Bean, "Tall"',
        2001,
        "Dry  ",
        "South",
        Decimal("1.01"),
        *[None] * 3,
        3,
        0,
    ]
    assert is_recent(created_at)


def test_load_quarantines_invalid_lines_with_file_and_reason(spark, loaded):
    rejected_df = read_table(spark, f"{loaded}/rejected_lines").orderBy("line_id")
    assert set(values(rejected_df, "file_name")) == {"a.csv"}
    assert rows(rejected_df.select("line", "reason", "bad_column")) == [
        (EDGE_CASE_LINES[5], "bad_number", "crop_year"),
        (EDGE_CASE_LINES[6], "field_count", None),
        (EDGE_CASE_LINES[7], "text_too_long", "season"),
        (EDGE_CASE_LINES[8], "field_count", None),
    ]


def test_permissive_read_keeps_parseable_data_and_reports_malformed_lines(
    spark, source, tmp_path
):
    assert loading.read_csv_permissive(spark, source, str(tmp_path)).count() == 57
    malformed_df = read_report(spark, str(tmp_path), "problem_lines").orderBy("line_id")
    assert values(malformed_df, "line") == [
        EDGE_CASE_LINES[5],
        EDGE_CASE_LINES[6],
        EDGE_CASE_LINES[8],
    ]


def test_cleaning_writes_all_rows_and_reports_on_raw_and_cleaned_tables(spark, cleaned):
    cleaned_df = read_table(spark, f"{cleaned}/cleaned")
    assert [is_recent(timestamp) for timestamp in values(cleaned_df, "created_at")] == [
        True
    ] * 54
    assert list_visible_names(f"{cleaned}/reports") == {
        *(
            "raw_overview",
            "season_padding",
            "raw_yield_profile",
            "raw_yield_fences",
            "zero_yields",
        ),
        *("flag_shares", "clean_profile", "season_counts", "crop_leaderboard"),
        *("state_productivity", "duplicate_keys", "consistency", "year_coverage"),
    }
    flag_counts_df = read_report(spark, cleaned, "flag_shares").select(
        "data_quality_flag", "record_count"
    )
    assert rows(flag_counts_df) == [
        ("clean", 51),
        ("outlier", 1),
        ("zero_yield", 1),
        ("extreme_value", 1),
    ]


def test_clean_and_flagged_rows_are_exported_separately_and_sorted(spark, cleaned):
    header, clean_records = read_export(f"{cleaned}/clean_export")
    assert (header, len(clean_records)) == (BUSINESS_COLUMNS, 51)
    assert clean_records[0][:4] == ["Oat", "1999", "Dry\t", ""]
    assert clean_records == sorted(
        clean_records, key=lambda record: (record[1], float(record[4]))
    )

    header, flagged_records = read_export(f"{cleaned}/flagged_export")
    assert header == [*BUSINESS_COLUMNS, "data_quality_flag", "cleaning_notes"]
    assert [record[10] for record in flagged_records] == [
        "outlier",
        "zero_yield",
        "extreme_value",
    ]
    assert flagged_records[1][0] == 'Bean, "Tall"'


def test_quality_flag_defaults_to_clean_and_rejects_unknown_values(spark):
    assert (
        cleaning_job.apply_defaults_and_constraints(spark.range(1))
        .first()
        .data_quality_flag
        == "clean"
    )
    with pytest.raises(
        Exception, match="must be one of clean, outlier, zero_yield, extreme_value"
    ):
        cleaning_job.apply_defaults_and_constraints(
            table(spark, [("fine",)], "data_quality_flag string")
        ).collect()


def test_exploration_writes_findings_summaries_and_chart_tables(spark, explored):
    findings_df = read_report(spark, explored, "key_findings")
    assert rows(findings_df) == [(51, 2.06, 1, 30, "Dry", "North", "Rye")]
    assert list_visible_names(f"{explored}/summaries") == {
        "seasonal_summary",
        "top_states",
        "top_crops",
    }
    header, season_records = read_export(f"{explored}/summaries/seasonal_summary")
    assert header[:3] == ["season", "count", "avg_yield"]
    assert season_records[0] == ["Dry", "1", "30.0", "30.0", "NA", "30.0", "30.0"]
    assert list_visible_names(f"{explored}/reports") == {
        *(
            "key_findings",
            "dataset_info",
            "column_types",
            "head_and_tail",
            "missing_values",
        ),
        *(
            "duplicate_count",
            "numeric_summary",
            "detailed_statistics",
            "yield_outliers",
        ),
        *("yield_histogram", "log_yield_histogram", "yield_by_crop", "yield_by_state"),
        *(
            "season_boxes",
            "season_box_fliers",
            "yearly_trend",
            "scatter_density",
            "linear_fits",
        ),
        *(
            "fit_bands",
            "correlation_matrix",
            "correlation_heatmap",
            "yield_correlations",
        ),
    }


def test_shared_scan_cleaning_reports_match_standalone_queries(
    spark, awkward_dir, tmp_path
):
    cleaning_job.run_cleaning(spark, CROP_YIELD_RAW.path(awkward_dir), str(tmp_path))
    query_by_report = {
        "raw_overview": queries.crop_raw_overview,
        "season_padding": queries.crop_season_padding_audit,
        "raw_yield_profile": queries.crop_raw_yield_profile,
        "raw_yield_fences": queries.crop_raw_yield_fences,
        "flag_shares": queries.crop_flag_shares,
        "season_counts": queries.crop_season_counts,
        "consistency": queries.crop_consistency_counts,
        "year_coverage": queries.crop_year_coverage,
        "clean_profile": queries.crop_clean_profile,
        "crop_leaderboard": queries.crop_clean_leaderboard,
        "state_productivity": queries.crop_state_productivity,
    }
    for report_name, query in query_by_report.items():
        assert_matches_sql(
            read_report(spark, str(tmp_path), report_name).toArrow(), query, awkward_dir
        )


def test_external_csv_read_preserves_row_order_across_splits(spark, tmp_path, set_conf):
    set_conf("spark.sql.files.maxPartitionBytes", "500")
    write_lines(
        tmp_path / "all.csv", [CROP_HEADER, *VALID_LINES, '"Two\nlines",2001,,NA,50']
    )
    result_df = exploration_job.read_clean_export(spark, str(tmp_path)).orderBy(
        "row_counter"
    )
    assert values(result_df, "area") == list(range(51))
    assert rows(result_df.select("crop", "season", "state"))[-2:] == [
        ("Rye", "Wet", "North"),
        ("Two\nlines", None, None),
    ]


def test_load_reports_mismatched_headers(spark, tmp_path):
    swapped_header = CROP_HEADER.replace("area,production", "production,area")
    write_lines(tmp_path / "source" / "a.csv", [CROP_HEADER.title(), *VALID_LINES[:1]])
    write_lines(tmp_path / "source" / "b.csv", [swapped_header, *VALID_LINES[:1]])
    assert (
        loading.load_raw_table(spark, f"{tmp_path}/source", str(tmp_path)).count() == 2
    )
    assert rows(read_table(spark, f"{tmp_path}/odd_headers")) == [
        ("b.csv", swapped_header)
    ]


def test_padded_na_is_treated_as_null_and_can_rank_first(spark, tmp_path):
    null_name_lines = [
        f"{name},2001,Wet,{name},1,1,1,1,1,9" for name in [" NA ", ""] * 25
    ]
    write_lines(
        tmp_path / "source" / "a.csv", [CROP_HEADER, *VALID_LINES, *null_name_lines]
    )
    summary_df = end_to_end.run_files_to_findings(
        spark, f"{tmp_path}/source", f"{tmp_path}/output"
    )
    assert rows(summary_df) == [(101, 1, 0, 0, 100, 5.25, None, None)]


def test_pipeline_resumes_from_failed_stage(spark, source, tmp_path, monkeypatch):
    original_export = end_to_end.export_clean
    with monkeypatch.context() as patch:
        patch.setattr(
            end_to_end, "export_clean", lambda df: original_export(df.where("id != 9"))
        )
        with pytest.raises(
            RowCountMismatch, match="clean_export: expected 51, found 50"
        ):
            end_to_end.run_files_to_findings(spark, source, str(tmp_path))

    for completed_stage in ("store_raw", "store_cleaned"):
        monkeypatch.setattr(
            end_to_end, completed_stage, Mock(side_effect=AssertionError("ran again"))
        )
    assert rows(end_to_end.run_files_to_findings(spark, source, str(tmp_path))) == [
        EXPECTED_SUMMARY
    ]
