"""SCD Type 2 history of crop observations, used to reproduce past results.

The table stores every record for a business key: its latest raw row and each delivered report. A
record with the same values as the previous one does not start a new version, but it is retained
because a late-arriving report may fall between the two. A merge is therefore a single update to a
single table, and only touches the keys in the delivery.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, TimestampType

from threshery.operators.joins import Lookup, null_safe_join, find_large_groups
from threshery.operators.merging import get_latest_per_key
from threshery.operators.numbering import with_position
from threshery.plans.crop.loading import read_raw_table
from threshery.plans.crop.rules import BUSINESS_COLUMNS, BUSINESS_KEY, trim_names
from threshery.runtime.files import join_path
from threshery.runtime.scratch import checkpoint
from threshery.runtime.session import get_shuffle_partitions
from threshery.sources.datasets import CROP_DELIVERIES, HARVEST_COLUMNS, build_schema
from threshery.sources.tables import (
    conform_to_schema,
    read_table,
    replace_table,
    table_exists,
    update_table,
)

HISTORY_TABLE = "history"

_VALUE_COLUMNS = [name for name in BUSINESS_COLUMNS if name not in BUSINESS_KEY]
_ENTRY_COLUMNS = [*BUSINESS_COLUMNS, "report_id", "valid_from"]
_TIME_ORDER_COLUMNS = ["valid_from", "report_id"]
_SORT_COLUMNS = [*BUSINESS_KEY, *_TIME_ORDER_COLUMNS]
_HISTORY_SCHEMA = build_schema(
    {
        **{name: HARVEST_COLUMNS[name] for name in BUSINESS_KEY},
        "version": LongType(),
        **{name: HARVEST_COLUMNS[name] for name in _VALUE_COLUMNS},
        "report_id": LongType(),
        "valid_from": TimestampType(),
        "valid_to": TimestampType(),
        "is_current": BooleanType(),
    }
)


def run_history(
    spark: SparkSession, source: str, output_dir: str, raw_table: str | None = None
) -> DataFrame:
    """Merge delivered reports into the history table and return all versions.

    If the output directory has no history table yet, it is initialized from the raw table.
    """
    table_path = join_path(output_dir, HISTORY_TABLE)
    if not table_exists(spark, table_path):
        init_history_table(read_raw_table(spark, output_dir, raw_table), table_path)
    merge_into_history(read_table(spark, source, CROP_DELIVERIES.schema), table_path)
    return read_history(spark, table_path)


def init_history_table(raw_df: DataFrame, table_path: str) -> None:
    """Write the latest raw row for each business key as version 1."""
    latest_df = get_latest_per_key(
        trim_names(raw_df).select("id", *BUSINESS_COLUMNS), BUSINESS_KEY, ["id"]
    )
    initial_versions_df = latest_df.selectExpr(
        *BUSINESS_COLUMNS, "1 AS version", "true AS is_current"
    )
    replace_table(initial_versions_df, table_path, _HISTORY_SCHEMA)


def merge_into_history(deliveries_df: DataFrame, table_path: str) -> None:
    """Merge reports by event time. Idempotent, and independent of arrival order and batching."""
    reports_df = (
        trim_names(deliveries_df)
        .withColumnRenamed("reported_at", "valid_from")
        .select(_ENTRY_COLUMNS)
    )
    reported_keys = Lookup.of(reports_df.select(BUSINESS_KEY).distinct(), BUSINESS_KEY)
    existing_df = reported_keys.join(
        read_table(deliveries_df.sparkSession, table_path, _HISTORY_SCHEMA), "left_semi"
    )
    entries_df = checkpoint(existing_df.select(_ENTRY_COLUMNS).unionByName(reports_df))
    update_table(
        conform_to_schema(_with_versions(entries_df), _HISTORY_SCHEMA),
        table_path,
        [*BUSINESS_KEY, "report_id"],
    )


def read_history(spark: SparkSession, table_path: str) -> DataFrame:
    """Read all versions. A null ``valid_from`` means the validity period has no lower bound."""
    return read_table(spark, table_path, _HISTORY_SCHEMA).where("version IS NOT NULL")


def get_snapshot_as_of(history_df: DataFrame, as_of: datetime) -> DataFrame:
    """Return the version of each observation that was valid at the given timestamp."""
    has_started = F.col("valid_from").isNull() | (F.col("valid_from") <= as_of)
    return history_df.where(
        has_started & (F.col("is_current") | (F.col("valid_to") > as_of))
    )


def _with_versions(entries_df: DataFrame) -> DataFrame:
    """Deduplicate entries and set ``version``, ``valid_to`` and ``is_current`` on version starts.

    Hot keys, which have too many rows for one partition, are handled separately. There are always
    fewer hot keys than partitions, so they are safe to broadcast.
    """
    hot_keys_df = F.broadcast(
        find_large_groups(entries_df, BUSINESS_KEY, get_shuffle_partitions(entries_df))
    )
    skewed_df = null_safe_join(
        entries_df, hot_keys_df, BUSINESS_KEY, "left_semi"
    ).distinct()
    non_skewed_df = null_safe_join(entries_df, hot_keys_df, BUSINESS_KEY, "left_anti")
    # Repartition by key so that deduplication and the window share a single shuffle.
    non_skewed_df = non_skewed_df.repartition(*BUSINESS_KEY).distinct()
    return _assign_versions_by_window(non_skewed_df).unionByName(
        _assign_versions_by_position(skewed_df)
    )


def _assign_versions_by_window(entries_df: DataFrame) -> DataFrame:
    key_window = Window.partitionBy(BUSINESS_KEY).orderBy(_TIME_ORDER_COLUMNS)
    running_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    values = F.struct(_VALUE_COLUMNS)
    is_new_version = F.col("opens")
    flagged_df = entries_df.withColumn(
        "opens", ~values.eqNullSafe(F.lag(values).over(key_window))
    )
    next_version_start = F.expr(
        "lead(if(opens, struct(valid_from), NULL)) IGNORE NULLS"
    )
    with_next_df = flagged_df.withColumns(
        {
            "number": F.count_if(is_new_version).over(running_window),
            "next": next_version_start.over(key_window),
        }
    )
    return with_next_df.select(
        *_ENTRY_COLUMNS,
        F.when(is_new_version, F.col("number")).alias("version"),
        F.when(is_new_version, F.col("next.valid_from")).alias("valid_to"),
        F.when(is_new_version, F.isnull("next")).alias("is_current"),
    )


def _assign_versions_by_position(entries_df: DataFrame) -> DataFrame:
    """Assign versions with range sorts and position joins, as hot keys would skew a window."""
    ordered_df = with_position(entries_df, _SORT_COLUMNS)
    business_values = F.struct(BUSINESS_COLUMNS)
    with_previous_df = _join_adjacent_row(ordered_df, -1, business_values)
    is_unchanged = business_values.eqNullSafe(F.col("neighbour"))

    changes_df = with_position(
        with_previous_df.where(~is_unchanged).select(_ENTRY_COLUMNS), _SORT_COLUMNS
    )
    first_positions_df = changes_df.groupBy(BUSINESS_KEY).agg(
        F.min("position").alias("first")
    )
    key = F.struct(BUSINESS_KEY)
    with_next_df = _join_adjacent_row(
        changes_df, 1, F.struct(key.alias("key"), "valid_from")
    )
    has_next = key.eqNullSafe(F.col("neighbour.key"))
    versions_df = (
        Lookup.of(first_positions_df, BUSINESS_KEY)
        .join(with_next_df)
        .select(
            *_ENTRY_COLUMNS,
            (F.col("position") - F.col("first") + 1).alias("version"),
            F.when(has_next, F.col("neighbour.valid_from")).alias("valid_to"),
            (~has_next).alias("is_current"),
        )
    )
    return versions_df.unionByName(
        with_previous_df.where(is_unchanged).select(_ENTRY_COLUMNS),
        allowMissingColumns=True,
    )


def _join_adjacent_row(ordered_df: DataFrame, offset: int, value: Column) -> DataFrame:
    shifted_df = ordered_df.select(F.col("position") - offset, value).toDF(
        "position", "neighbour"
    )
    return ordered_df.join(shifted_df, "position", "left")
