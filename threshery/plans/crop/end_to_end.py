"""Restartable load, clean, export and explore pipeline with row count reconciliation."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threshery.functions.numeric import Measure, count_rows
from threshery.operators.quantiles import exact_quantiles
from threshery.plans.crop import rules
from threshery.plans.crop.cleaning_job import (
    CLEANED_SCHEMA,
    CLEANED_TABLE,
    store_cleaned,
)
from threshery.plans.crop.exploration_job import (
    read_clean_export,
    summarize,
    tally_by_key,
)
from threshery.plans.crop.exports import (
    CLEAN_EXPORT,
    ExportSpec,
    export_clean,
    export_flagged,
)
from threshery.plans.crop.loading import QUARANTINE_TABLE, read_raw_table, store_raw
from threshery.plans.outputs import read_report, save_report
from threshery.plans.progress import (
    Counts,
    JobProgress,
    fingerprint_input,
    require_equal_counts,
)
from threshery.runtime.concurrency import run_concurrently
from threshery.runtime.files import join_path
from threshery.sources.csv_lines import count_lines, read_lines
from threshery.sources.tables import read_table

RUN_REPORT = "run_summary"

_LINE_COUNT_METRICS = [
    "lines_read",
    "lines_skipped",
    "lines_rejected",
    "rows_flagged",
    "rows_clean",
]


def run_files_to_findings(
    spark: SparkSession, source: str, output_dir: str
) -> DataFrame:
    """Run the full pipeline on a directory of crop CSV files and return a one-row summary.

    The summary holds the line counts, the mean yield, and the top crop and state.
    Rerunning with the same input and output resumes from the first incomplete stage.
    Raises ``RowCountMismatch`` if a stage's row counts don't reconcile with the previous stage's.
    """
    progress = JobProgress(
        spark, join_path(output_dir, "progress.json"), fingerprint_input(spark, source)
    )
    counts: Counts = {}
    counts |= progress.run("load", partial(_load, spark, source, output_dir))
    counts |= progress.run(
        "clean", partial(_run_cleaning_stage, spark, output_dir, counts)
    )
    counts |= progress.run(
        "export", partial(_run_export_stage, spark, output_dir, counts)
    )
    counts |= progress.run(
        "explore", partial(_run_exploration_stage, spark, output_dir, counts)
    )
    return read_report(spark, output_dir, RUN_REPORT)


def _load(spark: SparkSession, source: str, output_dir: str) -> Counts:
    lines = read_lines(spark, source)
    (read_count, skipped_count), raw = run_concurrently(
        spark, [count_lines(lines).first, partial(store_raw, lines, output_dir)]
    )
    loaded_count = raw.count()
    rejected_count = read_table(spark, join_path(output_dir, QUARANTINE_TABLE)).count()
    require_equal_counts(
        "Skipped, rejected and loaded lines",
        read_count,
        skipped_count + rejected_count + loaded_count,
    )
    return {
        "lines_read": read_count,
        "lines_skipped": skipped_count,
        "lines_rejected": rejected_count,
        "rows_loaded": loaded_count,
    }


def _run_cleaning_stage(spark: SparkSession, output_dir: str, so_far: Counts) -> Counts:
    raw = read_raw_table(spark, output_dir)
    # The load stage already assigned consecutive ids starting at 1, so skip renumbering.
    cleaned = store_cleaned(raw, join_path(output_dir, CLEANED_TABLE), renumber=False)
    is_clean = rules.is_clean()
    flagged_count, clean_count = cleaned.agg(
        F.count_if(~is_clean), F.count_if(is_clean)
    ).first()
    require_equal_counts(
        "Clean and flagged rows", so_far["rows_loaded"], clean_count + flagged_count
    )
    return {"rows_flagged": flagged_count, "rows_clean": clean_count}


def _run_export_stage(spark: SparkSession, output_dir: str, so_far: Counts) -> Counts:
    def write_and_count(export: ExportSpec, expected_count: int) -> int:
        written_count = export.write(output_dir)
        require_equal_counts(f"Rows in {export.name}", expected_count, written_count)
        return written_count

    cleaned = read_table(spark, join_path(output_dir, CLEANED_TABLE), CLEANED_SCHEMA)
    steps = [
        partial(write_and_count, export_clean(cleaned), so_far["rows_clean"]),
        partial(write_and_count, export_flagged(cleaned), so_far["rows_flagged"]),
    ]
    return {"rows_exported": sum(run_concurrently(spark, steps))}


def _run_exploration_stage(
    spark: SparkSession, output_dir: str, so_far: Counts
) -> Counts:
    clean = read_clean_export(spark, join_path(output_dir, CLEAN_EXPORT))
    compute_medians = partial(
        exact_quantiles, clean, ["yield"], {"median": 0.5}, ["season"]
    )
    grouped_counts, medians = run_concurrently(
        spark, [partial(tally_by_key, clean), compute_medians]
    )
    by_season = grouped_counts.by("season")
    explored_count, mean_yield = by_season.agg(
        count_rows(by_season), Measure.of(by_season, "yield").mean()
    ).first()
    require_equal_counts("Explored rows", so_far["rows_clean"], explored_count)
    summary = summarize(grouped_counts, medians, output_dir).select(
        *[
            F.lit(so_far[name]).cast("bigint").alias(name)
            for name in _LINE_COUNT_METRICS
        ],
        F.lit(mean_yield).cast("double").alias("avg_yield"),
        "top_crop",
        "top_state",
    )
    save_report(summary, output_dir, RUN_REPORT)
    return {"rows_explored": explored_count}
