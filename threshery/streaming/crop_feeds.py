"""Streaming tables derived from crop observations and reports.

No watermarks are used: reports can be redelivered and rows can arrive months late, and both must
still be counted exactly once.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threshery.operators.joins import Lookup
from threshery.operators.outliers import fit_fences, is_outside_fences
from threshery.operators.profile import measure_aggregates
from threshery.plans.crop import rules
from threshery.runtime.files import join_path
from threshery.sources.tables import read_table, replace_table, table_exists
from threshery.streaming.resends import deduplicate_stream
from threshery.streaming.tables import AppendedTable, UpdatedTable

_SECONDS_PER_DAY = 86_400


def cleaned_reports(deliveries: DataFrame, output_dir: str) -> AppendedTable:
    """Deduplicate reports by ``report_id``, trim their names and add quality flags."""
    return AppendedTable(
        rules.trim_and_flag(deduplicate_stream(deliveries, "report_id")), output_dir
    )


def daily_flag_counts(observations: DataFrame, output_dir: str) -> UpdatedTable:
    """Count observations and missing yields per UTC load day and quality flag."""
    epoch_days = F.floor(F.unix_seconds("created_at") / _SECONDS_PER_DAY).cast("int")
    keys = ["load_day", "data_quality_flag"]
    counts_df = (
        rules.trim_and_flag(observations.where("created_at IS NOT NULL"))
        .withColumn("load_day", F.date_from_unix_date(epoch_days))
        .groupBy(keys)
        .agg(
            F.count("*").alias("record_count"),
            F.count_if(F.col("yield").isNull()).alias("missing_yield_count"),
        )
    )
    return UpdatedTable(counts_df, output_dir, keys)


def crop_yield_stats(observations: DataFrame, output_dir: str) -> UpdatedTable:
    """Compute the record count and yield summary statistics per crop over clean observations."""
    clean_df = rules.get_clean_observations(observations)
    stats_df = clean_df.groupBy("crop").agg(
        F.count("*").alias("records"), *measure_aggregates(clean_df, "yield")
    )
    return UpdatedTable(stats_df, output_dir, ["crop"])


def repeated_keys(deliveries: DataFrame, output_dir: str) -> UpdatedTable:
    """Find business keys with multiple distinct reports, and their first and last report times."""
    reports_df = deliveries.select("report_id", "reported_at", *rules.BUSINESS_KEY)
    grouped_by_key = rules.trim_names(
        deduplicate_stream(reports_df, "report_id")
    ).groupBy(rules.BUSINESS_KEY)
    counts_df = grouped_by_key.agg(
        F.count("*").alias("reports"),
        F.min("reported_at").alias("first_reported_at"),
        F.max("reported_at").alias("last_reported_at"),
    )
    return UpdatedTable(counts_df.where("reports > 1"), output_dir, rules.BUSINESS_KEY)


def yield_alerts(
    deliveries: DataFrame, raw_history_df: DataFrame, output_dir: str
) -> AppendedTable:
    """Emit an alert for each report whose yield is outside its crop's historical IQR fences.

    The fences are fitted on the first run and stored, so a restarted stream uses the same bounds.
    """
    spark = deliveries.sparkSession
    fences_path = join_path(output_dir, "fences")
    history_df = rules.get_measured_observations(raw_history_df).where(
        "crop IS NOT NULL"
    )
    if not table_exists(spark, fences_path):
        replace_table(fit_fences(history_df, "yield", ["crop"]), fences_path)
    reports_df = rules.trim_names(deliveries).where("crop IS NOT NULL")
    alerts_df = (
        Lookup.of(read_table(spark, fences_path), ["crop"])
        .join(reports_df, typical_rows=history_df)
        .where(is_outside_fences(F.col("yield").cast("double")))
        .select("report_id", "crop", "yield", "lower_bound", "upper_bound")
    )
    return AppendedTable(deduplicate_stream(alerts_df, "report_id"), output_dir)
