"""Streaming jobs exposed as named queries over a folder of input tables.

Each query streams the available files into a new scratch folder and returns the stored result.
Queries with exact results have SQL equivalents in ``sql/``.
"""

from pyspark.sql import DataFrame, SparkSession

from threshery.runtime.scratch import create_scratch_folder
from threshery.sources.datasets import CROP_DELIVERIES, CROP_YIELD_RAW
from threshery.streaming.jobs import run_feed, run_yield_alerts


def stream_crop_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and deduplicate incoming reports, storing each one exactly once."""
    source = CROP_DELIVERIES.path(data_dir)
    return run_feed(spark, source, create_scratch_folder(spark), keep="cleaned_reports")


def stream_daily_flag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incoming observations per load day and quality flag."""
    source = CROP_YIELD_RAW.path(data_dir)
    return run_feed(
        spark, source, create_scratch_folder(spark), keep="daily_flag_counts"
    )


def stream_crop_yield_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update yield statistics per crop from incoming clean observations."""
    source = CROP_YIELD_RAW.path(data_dir)
    return run_feed(
        spark, source, create_scratch_folder(spark), keep="crop_yield_stats"
    )


def stream_duplicate_key_watch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect duplicate business keys in incoming reports, ignoring redeliveries."""
    source = CROP_DELIVERIES.path(data_dir)
    return run_feed(spark, source, create_scratch_folder(spark), keep="repeated_keys")


def stream_yield_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert for each report whose yield is an outlier for its crop."""
    source = CROP_DELIVERIES.path(data_dir)
    history_path = CROP_YIELD_RAW.path(data_dir)
    return run_yield_alerts(spark, source, create_scratch_folder(spark), history_path)
