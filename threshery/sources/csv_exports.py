"""Write and read CSV exports, with header rows, for external consumers.

An export is a plain directory of CSV files. A new export is fully staged in a hidden sibling
directory before it is swapped in, so an interrupted write leaves the previous export intact. Old
files are archived in that hidden directory; ``list_superseded_exports`` returns the paths that a
retention job can delete.
"""

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from threshery.functions.columns import column
from threshery.runtime import files
from threshery.runtime.files import join_path
from threshery.sources.datasets import build_schema
from threshery.sources.versions import SUCCESS_MARKER, WRITE_MARKER_OPTION

# Values may contain newlines, so files are not splittable. Cap their size to keep read tasks short.
ROWS_PER_FILE = 2_000_000

_CSV_OPTIONS = {"header": True, "escape": '"'}
# Lists the files that belong to an export, so unrelated files in its directory are left untouched.
_MANIFEST = "_MANIFEST"


def write_csv(df: DataFrame, path: str, null: str = "NA") -> None:
    """Overwrite the export at ``path``. Reading its files in name order preserves row order."""
    spark = df.sparkSession
    history_dir = _history_folder(df.sparkSession, path)
    versions = [
        int(name.partition("-")[0])
        for name in files.list_names(spark, history_dir, "*-*")
    ]
    prefix = join_path(history_dir, f"{max(versions, default=0) + 1:08d}")
    staging_dir = f"{prefix}-staged"
    archive_dir = f"{prefix}-replaced"
    df.write.option(WRITE_MARKER_OPTION, True).options(
        **_CSV_OPTIONS,
        nullValue=null,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        maxRecordsPerFile=ROWS_PER_FILE,
    ).csv(staging_dir)
    new_files = [
        _MANIFEST,
        *files.list_names(spark, staging_dir, "part-*"),
        SUCCESS_MARKER,
    ]
    files.write_text(spark, join_path(staging_dir, _MANIFEST), "\n".join(new_files))

    existing_files = set(files.list_names(spark, path, "*"))
    old_files = [
        name for name in reversed(_read_manifest(spark, path)) if name in existing_files
    ]
    if not files.exists(spark, path):
        moves = [(staging_dir, path)]
    elif len(old_files) == len(existing_files):
        moves = [(path, archive_dir), (staging_dir, path)]
    else:
        # Remove the success marker first and add it last, so a partial export never looks complete.
        moves = [
            (join_path(path, name), join_path(archive_dir, name)) for name in old_files
        ]
        moves += [
            (join_path(staging_dir, name), join_path(path, name)) for name in new_files
        ]
    _move_with_rollback(spark, moves)


def is_export(spark: SparkSession, path: str) -> bool:
    """Return whether the directory contains an export written by ``write_csv``."""
    return files.exists(spark, join_path(path, _MANIFEST))


def list_superseded_exports(spark: SparkSession, path: str) -> list[str]:
    """List previous exports and leftovers from interrupted writes, excluding writes in progress."""
    history_dir = _history_folder(spark, path)
    names = files.list_names(spark, history_dir, "*-*")
    latest_archive = max(
        (name for name in names if name.endswith("replaced")), default=""
    )
    return [join_path(history_dir, name) for name in names if name <= latest_archive]


def read_export(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read well-formed CSV files, such as ``write_csv`` output. A header mismatch fails the job.

    ``NA`` and empty fields are read as null, but quoted empty strings are not. Sort by
    ``file_name`` and ``row_counter`` to restore row order.
    """
    # Casting strings is faster than the CSV reader's type conversion and accepts padded numbers.
    string_schema = build_schema(dict.fromkeys(schema.names, StringType()))
    reader = spark.read.options(
        **_CSV_OPTIONS, multiLine=True, enforceSchema=False, nullValue="NA"
    )
    return reader.csv(path, string_schema).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.monotonically_increasing_id().alias("row_counter"),
        *[
            column(field.name).try_cast(field.dataType).alias(field.name)
            for field in schema
        ],
    )


def _history_folder(spark: SparkSession, path: str) -> str:
    parent, _, name = files.qualify_path(spark, path).rpartition("/")
    return f"{parent}/.{name}.history"


def _read_manifest(spark: SparkSession, path: str) -> list[str]:
    if not is_export(spark, path):
        return []
    return files.read_text(spark, join_path(path, _MANIFEST)).splitlines()


def _move_with_rollback(spark: SparkSession, moves: list[tuple[str, str]]) -> None:
    with ExitStack() as rollback:
        for source, target in moves:
            files.move(spark, source, target)
            rollback.callback(files.move, spark, target, source)
        rollback.pop_all()
