"""Incremental loads of delivered reports. Delivery is at-least-once and may be out of order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, TimestampType

from threshery.operators.merging import get_latest_per_key, get_rows_to_upsert
from threshery.operators.numbering import with_surrogate_key
from threshery.plans.crop import rules
from threshery.plans.crop.cleaning_job import (
    CLEANED_SCHEMA,
    CLEANED_TABLE,
    apply_defaults_and_constraints,
    store_cleaned,
)
from threshery.plans.crop.loading import read_raw_table
from threshery.runtime.files import join_path
from threshery.runtime.scratch import stage
from threshery.sources.datasets import CROP_DELIVERIES, HARVEST_COLUMNS, build_schema
from threshery.sources.tables import (
    append_table,
    conform_to_schema,
    read_table,
    replace_table,
    table_exists,
    update_table,
)

CURRENT_TABLE = "current"
CURRENT_SCHEMA = build_schema(
    {
        **HARVEST_COLUMNS,
        "data_quality_flag": StringType(),
        "origin": StringType(),
        "origin_id": LongType(),
        "reported_at": TimestampType(),
    }
)


def run_append(
    spark: SparkSession, source: str, output_dir: str, raw_table: str | None = None
) -> DataFrame:
    """Append delivered reports to the cleaned table, deduplicating by ``report_id``.

    If ``output_dir`` has no cleaned table yet, it is first built from the raw table.
    """
    table_path = join_path(output_dir, CLEANED_TABLE)
    if not table_exists(spark, table_path):
        store_cleaned(read_raw_table(spark, output_dir, raw_table), table_path)
    return append_deliveries(
        read_table(spark, source, CROP_DELIVERIES.schema), table_path
    )


def run_upsert(
    spark: SparkSession, source: str, output_dir: str, raw_table: str | None = None
) -> DataFrame:
    """Upsert delivered reports into the current table, which has one row per business key.

    If ``output_dir`` has no current table yet, it is initialized from the raw table.
    """
    table_path = join_path(output_dir, CURRENT_TABLE)
    if not table_exists(spark, table_path):
        init_current_table(read_raw_table(spark, output_dir, raw_table), table_path)
    return upsert_deliveries(
        read_table(spark, source, CROP_DELIVERIES.schema), table_path
    )


def append_deliveries(deliveries: DataFrame, cleaned_table: str) -> DataFrame:
    """Append new reports to the cleaned table, continuing its id sequence in ``report_id`` order."""
    existing = read_table(deliveries.sparkSession, cleaned_table, CLEANED_SCHEMA)
    existing_report_ids = (
        existing.where("report_id IS NOT NULL").select("report_id").hint("merge")
    )
    new_reports = stage(
        deliveries.dropDuplicates(["report_id"]).join(
            existing_report_ids, "report_id", "left_anti"
        )
    )
    max_id = existing.agg(F.max("id")).first()[0] or 0
    numbered = with_surrogate_key(
        new_reports.drop("reported_at"), ["report_id"], start=max_id + 1
    )
    cleaned = apply_defaults_and_constraints(rules.trim_and_flag(numbered))
    return append_table(cleaned, cleaned_table, CLEANED_SCHEMA)


def init_current_table(raw: DataFrame, current_table: str) -> DataFrame:
    """Initialize the current table with the latest raw row (highest id) per business key."""
    current = get_latest_per_key(
        _to_current_schema(raw, "raw", "id"), rules.BUSINESS_KEY, ["origin_id"]
    )
    return replace_table(current, current_table)


def upsert_deliveries(deliveries: DataFrame, current_table: str) -> DataFrame:
    """Merge reports into the current table: insert new keys, and update those they are newer for.

    A report beats a raw row, a later report an earlier or undated one, and then the higher id.
    Only the rows that change are written.
    """
    existing = read_table(deliveries.sparkSession, current_table, CURRENT_SCHEMA)
    incoming = _to_current_schema(deliveries, "delivery", "report_id")
    precedence = [F.col("origin") == "delivery", "reported_at", "origin_id"]
    changed = get_rows_to_upsert(existing, incoming, rules.BUSINESS_KEY, precedence)
    update_table(changed, current_table, rules.BUSINESS_KEY)
    return read_table(deliveries.sparkSession, current_table, CURRENT_SCHEMA)


def _to_current_schema(
    observations: DataFrame, origin: str, id_column: str
) -> DataFrame:
    with_origin = rules.trim_and_flag(observations).withColumns(
        {"origin": F.lit(origin), "origin_id": F.col(id_column)}
    )
    return conform_to_schema(
        with_origin.drop(id_column, "cleaning_notes", "created_at"), CURRENT_SCHEMA
    )
