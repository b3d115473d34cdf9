"""Tests for the physical plan properties that determine whether a query scales."""

import re

import pytest

from tests.helpers import physical_plan
from threshery.catalog import get_named_queries
from threshery.plans.crop.cleaning_job import store_cleaned
from threshery.plans.crop.exports import export_clean, export_flagged
from threshery.plans.crop.rules import (
    MAX_NAME_LENGTHS,
    get_clean_observations,
    get_flagged_observations,
    trim_and_flag,
)
from threshery.sources.csv_records import (
    PLAIN_DIALECT,
    validate_records,
    get_rejected_lines,
)
from threshery.sources.datasets import (
    CROP_CSV_LINES,
    CROP_YIELD_RAW,
    HARVEST_COLUMNS,
    build_schema,
)

QUERIES = get_named_queries()


@pytest.fixture
def plan_of(spark, small_dir, set_conf):
    set_conf("spark.sql.adaptive.enabled", "false")
    set_conf("spark.sql.maxMetadataStringLength", "1000")
    return lambda name: physical_plan(QUERIES[name](spark, small_dir))


def test_leaderboard_uses_predicate_pushdown_and_column_pruning(plan_of):
    plan = plan_of("crop_clean_leaderboard")
    assert "PushedFilters: [Or(IsNull(yield),And(GreaterThan(yield,0.000000)," in plan
    assert "ReadSchema: struct<crop:string,yield:decimal(15,6)>" in plan
    assert "TakeOrderedAndProject(limit=15" in plan
    assert plan.count("Exchange") == 1


def test_exports_use_predicate_pushdown_or_partition_pruning(
    spark, small_dir, tmp_path, plan_of
):
    raw_df = CROP_YIELD_RAW.read(spark, small_dir)
    raw_exports = [export_clean(trim_and_flag(get_clean_observations(raw_df)))]
    for export in [*raw_exports, export_flagged(get_flagged_observations(raw_df))]:
        assert re.search(
            r"PushedFilters: [^\]]*GreaterThan\(yield", physical_plan(export.rows)
        )
    cleaned_df = store_cleaned(raw_df, str(tmp_path))
    for export in (export_clean(cleaned_df), export_flagged(cleaned_df)):
        assert re.search(
            r"PartitionFilters: [^\]]* = clean", physical_plan(export.rows)
        )


@pytest.mark.parametrize(
    "name",
    [
        "crop_flag_shares",
        "crop_state_quality_scorecard",
        "crop_yield_linear_fits",
        "menu_column_profile",
        "menu_text_summary",
    ],
)
def test_table_is_scanned_once(plan_of, name):
    assert plan_of(name).count("FileScan") == 1


@pytest.mark.parametrize(
    "name",
    [
        "crop_yield_outlier_flags",
        "crop_season_box_fliers",
        "menu_zscores",
        "menu_csv_read",
    ],
)
def test_applying_summary_statistics_avoids_shuffle(plan_of, name):
    assert not re.search(r"\bExchange|NestedLoop|Cartesian|Python", plan_of(name))


@pytest.mark.parametrize("name", ["crop_duplicate_count", "menu_duplicate_marks"])
def test_duplicates_are_partially_aggregated_before_shuffle(plan_of, name):
    plan = plan_of(name)
    assert "Window" not in plan and "Broadcast" not in plan
    partial_agg_shuffles = re.findall(r" Exchange.*\n.*Aggregate.*partial_", plan)
    unique_key_shuffles = re.findall(
        r" Exchange hashpartitioning\(coalesce\((row_id|_right_key)", plan
    )
    assert partial_agg_shuffles
    assert len(partial_agg_shuffles) + len(unique_key_shuffles) == plan.count(
        " Exchange"
    )


def test_csv_is_parsed_once_and_codegen_fits_jit_limit(spark, small_dir, capsys):
    lines_df = CROP_CSV_LINES.read(spark, small_dir)
    rejected_df = get_rejected_lines(
        validate_records(
            lines_df, build_schema(HARVEST_COLUMNS), PLAIN_DIALECT, MAX_NAME_LENGTHS
        )
    )
    assert physical_plan(rejected_df).count("from_csv") == 1
    rejected_df.explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert 0 < max(map(int, method_sizes)) < 8000
