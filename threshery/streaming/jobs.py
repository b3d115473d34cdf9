"""Streaming jobs that read from a source folder and write to an output folder."""

from pyspark.sql import DataFrame, SparkSession

from threshery.sources.datasets import CROP_DELIVERIES, CROP_YIELD_RAW
from threshery.sources.tables import read_table
from threshery.streaming import crop_feeds
from threshery.streaming.tables import read_parquet_stream

# Maps each streaming table's name to its source dataset and the function that builds it.
FEEDS = {
    "cleaned_reports": (CROP_DELIVERIES, crop_feeds.cleaned_reports),
    "repeated_keys": (CROP_DELIVERIES, crop_feeds.repeated_keys),
    "daily_flag_counts": (CROP_YIELD_RAW, crop_feeds.daily_flag_counts),
    "crop_yield_stats": (CROP_YIELD_RAW, crop_feeds.crop_yield_stats),
}


def run_feed(
    spark: SparkSession,
    source: str,
    output_dir: str,
    keep: str,
    every: str | None = None,
) -> DataFrame:
    """Incrementally update the table named by ``keep`` from Parquet files arriving in ``source``.

    Without a trigger interval, process the files added since the last run and stop.
    """
    dataset, build_table = FEEDS[keep]
    return build_table(
        read_parquet_stream(spark, source, dataset.schema), output_dir
    ).run(every)


def run_yield_alerts(
    spark: SparkSession,
    source: str,
    output_dir: str,
    raw_table: str,
    every: str | None = None,
) -> DataFrame:
    """Write an alert for each incoming report whose yield is an outlier for its crop.

    Without a trigger interval, process the files added since the last run and stop.
    """
    reports_df = read_parquet_stream(spark, source, CROP_DELIVERIES.schema)
    history_df = read_table(spark, raw_table, CROP_YIELD_RAW.schema)
    return crop_feeds.yield_alerts(reports_df, history_df, output_dir).run(every)
