"""Read and write typed Parquet tables. Writes are atomic; see ``versions`` for the protocol."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from threshery.functions.columns import column, quote_identifiers
from threshery.operators.joins import Lookup
from threshery.operators.merging import get_latest_per_key
from threshery.runtime.files import get_size_bytes, list_names
from threshery.sources import versions

# Change folders are compacted once their count exceeds the limit. The full table is rewritten only
# when they also reach the threshold fraction of its size, which bounds write amplification.
MOST_CHANGE_FOLDERS = 20
REWRITE_THRESHOLD = 0.25

# Column metadata property that marks the upsert key columns.
_KEY_PROPERTY = "threshery.key"
# Column metadata property that stores the column order, since Spark reads partition columns last.
_ORDER_PROPERTY = "threshery.order"


def with_defaults(df: DataFrame, defaults: Mapping[str, Column]) -> DataFrame:
    """Add missing columns with their default values. Nulls in existing columns are not filled."""
    missing_columns = [
        value.alias(name) for name, value in defaults.items() if name not in df.columns
    ]
    return df.select("*", *missing_columns)


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Match columns to the schema by name and cast them, filling missing columns with null."""
    unknown_columns = [name for name in df.columns if name not in schema.names]
    if unknown_columns:
        raise ValueError(f"The table has no columns named {unknown_columns}")
    filled_df = with_defaults(df, dict.fromkeys(schema.names, F.lit(None)))
    return filled_df.select(
        [column(field.name).cast(field.dataType) for field in schema]
    )


def replace_table(
    df: DataFrame,
    path: str,
    schema: StructType | None = None,
    partition_by: str | None = None,
) -> DataFrame:
    """Overwrite the table with ``df`` and return the stored table.

    ``partition_by`` names a string column; filters on it benefit from partition pruning.
    """
    spark = df.sparkSession
    rows = df if schema is None else conform_to_schema(df, schema)
    if partition_by is None:
        folder = versions.publish(spark, rows.write.format("parquet"), path)
    else:
        folder = _publish_partitions(rows, path, partition_by)
    return (
        spark.read.schema(rows.schema)
        .parquet(folder)
        .select(quote_identifiers(rows.columns))
    )


def append_table(
    df: DataFrame, path: str, schema: StructType | None = None
) -> DataFrame:
    """Append ``df`` to the table and return the full stored table."""
    rows = df if schema is None else conform_to_schema(df, schema)
    versions.publish(df.sparkSession, rows.write.format("parquet"), path, "added")
    return read_table(df.sparkSession, path, rows.schema)


def update_table(changed: DataFrame, path: str, keys: Sequence[str]) -> None:
    """Upsert ``changed`` into the table. Its rows must be unique on ``keys``.

    Uses merge-on-read: only the changed rows are written, and readers filter out the rows they
    replace. Key matching is null-safe.
    """
    spark = changed.sparkSession
    if not table_exists(spark, path):
        replace_table(changed, path)
        return
    _publish_changes(changed, path, keys, "changed")

    folders = versions.list_current_folders(spark, path)
    change_folders = list(filter(versions.holds_changes, folders))
    if len(change_folders) > MOST_CHANGE_FOLDERS:
        folder_sizes = {folder: get_size_bytes(spark, folder) for folder in folders}
        if sum(map(folder_sizes.get, change_folders)) >= REWRITE_THRESHOLD * sum(
            folder_sizes.values()
        ):
            replace_table(read_table(spark, path), path)
        else:
            _publish_changes(
                _read_changes(spark, change_folders)[0], path, keys, "merged"
            )


def read_table(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read a versioned table, or any plain Parquet file or folder."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    base_path, *incremental_folders = versions.resolve_read_paths(spark, path)
    table_df = reader.parquet(base_path)
    if append_folders := [
        folder for folder in incremental_folders if not versions.holds_changes(folder)
    ]:
        table_df = table_df.unionByName(reader.parquet(*append_folders))
    if change_folders := list(filter(versions.holds_changes, incremental_folders)):
        changes_df, keys = _read_changes(spark, change_folders)
        changed_keys = Lookup.of(changes_df.select(quote_identifiers(keys)), keys)
        table_df = changed_keys.join(table_df, "left_anti").unionByName(
            changes_df.to(table_df.schema)
        )
    column_order = (
        table_df.schema[0].metadata.get(_ORDER_PROPERTY, [])
        if schema is None
        else schema.names
    )
    return (
        table_df.select(quote_identifiers(column_order))
        if set(column_order) == set(table_df.columns)
        else table_df
    )


def table_exists(spark: SparkSession, path: str) -> bool:
    """Return whether the table has a committed version."""
    return bool(versions.list_current_folders(spark, path))


def _publish_partitions(rows: DataFrame, path: str, partition_by: str) -> str:
    first_data_column = rows.drop(partition_by).columns[0]
    annotated_df = rows.withMetadata(first_data_column, {_ORDER_PROPERTY: rows.columns})
    writer = annotated_df.write.format("parquet").partitionBy(partition_by)
    folder = versions.publish(rows.sparkSession, writer, path)
    if not list_names(rows.sparkSession, folder, "*=*"):
        # An empty DataFrame produces no partitions, so write an empty file to preserve the schema.
        rows.limit(0).write.parquet(folder, mode="append")
    return folder


def _publish_changes(
    rows: DataFrame, path: str, keys: Sequence[str], kind: versions.VersionKind
) -> None:
    key_metadata = {key: {_KEY_PROPERTY: True} for key in keys}
    annotated_df = rows.select(
        [
            column(name).alias(name, metadata=key_metadata.get(name))
            for name in rows.columns
        ]
    )
    versions.publish(
        rows.sparkSession, annotated_df.write.format("parquet"), path, kind
    )


def _read_changes(
    spark: SparkSession, folders: Sequence[str]
) -> tuple[DataFrame, list[str]]:
    """Return the latest row per key across the change folders, and the key column names."""
    changes_df = spark.read.parquet(*folders)
    keys = [
        field.name for field in changes_df.schema if _KEY_PROPERTY in field.metadata
    ]
    if len(folders) > 1:
        with_file_path_df = changes_df.withColumn("_file", F.col("_metadata.file_path"))
        changes_df = get_latest_per_key(with_file_path_df, keys, ["_file"]).drop(
            "_file"
        )
    return changes_df, keys
