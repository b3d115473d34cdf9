"""Cleaning job: audit the raw table, then write, validate and export the cleaned table."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, TimestampType

from threshery.operators.cleaning import enforce_domain
from threshery.operators.numbering import with_surrogate_key
from threshery.operators.outliers import FENCE_COLUMNS
from threshery.operators.tallies import GroupedCounts
from threshery.plans.crop import audits, rules
from threshery.plans.crop.exports import export_clean, export_flagged
from threshery.plans.outputs import read_report, build_report_steps, build_section_steps
from threshery.plans.progress import require_equal_counts
from threshery.runtime.concurrency import run_concurrently
from threshery.runtime.files import join_path
from threshery.sources.datasets import CROP_YIELD_RAW, HARVEST_COLUMNS, build_schema
from threshery.sources.tables import read_table, replace_table, with_defaults

CLEANED_TABLE = "cleaned"
CLEANED_SCHEMA = build_schema(
    {
        "id": LongType(),
        "report_id": LongType(),
        **HARVEST_COLUMNS,
        "data_quality_flag": StringType(),
        "cleaning_notes": StringType(),
        "created_at": TimestampType(),
    }
)

# Reports that need row-level data. All others share a single pre-aggregation of each table.
RAW_ROW_REPORTS = {"zero_yields": audits.zero_yield_inspection}
CLEANED_ROW_REPORTS = {"duplicate_keys": audits.repeated_keys}


def run_cleaning(spark: SparkSession, raw_table: str, output_dir: str) -> DataFrame:
    """Clean a raw table, write the results to ``output_dir`` and return the stored cleaned table."""
    raw = read_table(spark, raw_table, CROP_YIELD_RAW.schema)
    steps = [
        partial(_write_table_and_outputs, raw, output_dir),
        *build_section_steps(raw, [_build_raw_summaries], output_dir),
        *build_report_steps(raw, RAW_ROW_REPORTS, output_dir),
    ]
    cleaned, *_ = run_concurrently(spark, steps)
    reports = (
        read_report(spark, output_dir, name) for name in ("raw_overview", "consistency")
    )
    require_equal_counts(
        "Cleaned rows", *(report.first().total_records for report in reports)
    )
    return cleaned


def store_cleaned(raw: DataFrame, table_path: str, renumber: bool = True) -> DataFrame:
    """Overwrite the cleaned table with all raw rows, trimmed, flagged and partitioned by flag.

    Reassigning ids from 1 requires a shuffle. Pass ``renumber=False`` to skip it when the raw ids
    have no gaps.
    """
    numbered = with_surrogate_key(raw, ["id"]) if renumber else raw
    cleaned = rules.trim_and_flag(numbered.drop("created_at"))
    return replace_table(
        apply_defaults_and_constraints(cleaned),
        table_path,
        CLEANED_SCHEMA,
        "data_quality_flag",
    )


def apply_defaults_and_constraints(df: DataFrame) -> DataFrame:
    """Apply the cleaned table's column defaults and enforce the four allowed quality flags."""
    defaults = {
        "data_quality_flag": F.lit(rules.CLEAN.flag),
        "created_at": F.current_timestamp(),
    }
    return enforce_domain(with_defaults(df, defaults), "data_quality_flag", rules.FLAGS)


def _write_table_and_outputs(raw: DataFrame, output_dir: str) -> DataFrame:
    cleaned = store_cleaned(raw, join_path(output_dir, CLEANED_TABLE))
    steps = [
        partial(export_clean(cleaned).write, output_dir),
        partial(export_flagged(cleaned).write, output_dir),
        *build_section_steps(cleaned, [_build_cleaned_summaries], output_dir),
        *build_report_steps(cleaned, CLEANED_ROW_REPORTS, output_dir),
    ]
    run_concurrently(raw.sparkSession, steps)
    return cleaned


def _build_raw_summaries(raw: DataFrame) -> dict[str, DataFrame]:
    audit_keys = [
        "crop_year",
        "season",
        *rules.suspect_yield_checks(),
        "is_outlier",
        *FENCE_COLUMNS,
    ]
    grouped_counts = GroupedCounts.of(
        audits.add_yield_audit_columns(raw),
        [audit_keys, ["crop"], ["state"]],
        ["yield"],
    )
    return {
        "raw_overview": audits.raw_overview(grouped_counts.with_all_keys(*audit_keys)),
        "season_padding": audits.season_padding(grouped_counts.by(*audit_keys)),
        "raw_yield_profile": audits.raw_yield_profile(grouped_counts.by(*audit_keys)),
        "raw_yield_fences": audits.raw_yield_fences(grouped_counts.by(*audit_keys)),
    }


def _build_cleaned_summaries(cleaned: DataFrame) -> dict[str, DataFrame]:
    crop_keys, state_keys = (
        ["data_quality_flag", "crop_year", name] for name in ("crop", "state")
    )
    audit_keys = ["season", *rules.consistency_checks()]
    with_checks = cleaned.withColumns(rules.consistency_checks())
    grouped_counts = GroupedCounts.of(
        with_checks, [audit_keys, crop_keys, state_keys], ["yield", "production"]
    )
    all_key_counts = grouped_counts.with_all_keys(*crop_keys)
    is_clean = rules.is_clean()
    return {
        "flag_shares": audits.flag_shares(grouped_counts.by(*crop_keys)),
        "season_counts": audits.season_counts(grouped_counts.by(*audit_keys)),
        "consistency": audits.consistency_violations(grouped_counts.by(*audit_keys)),
        "year_coverage": audits.year_coverage(
            all_key_counts.dropna(subset="data_quality_flag")
        ),
        "clean_profile": audits.clean_statistics(all_key_counts.where(is_clean)),
        "crop_leaderboard": audits.top_crops_clean(
            grouped_counts.by(*crop_keys).where(is_clean)
        ),
        "state_productivity": audits.state_productivity(
            grouped_counts.by(*state_keys).where(is_clean)
        ),
    }
