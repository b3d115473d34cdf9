"""Ingest crop CSV files into tables, recording a reason for every rejected line."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from threshery.operators.numbering import with_surrogate_key
from threshery.plans.crop.rules import (
    BUSINESS_COLUMNS,
    MAX_NAME_LENGTHS,
    NUMERIC_COLUMNS,
)
from threshery.plans.outputs import save_report
from threshery.runtime.concurrency import run_concurrently
from threshery.runtime.files import join_path
from threshery.runtime.scratch import stage
from threshery.sources.csv_headers import report_mismatched_headers
from threshery.sources.csv_lines import (
    get_file_headers,
    read_lines,
    filter_record_lines,
)
from threshery.sources.csv_records import (
    PLAIN_DIALECT,
    TRIMMED_DIALECT,
    validate_records,
    get_rejected_lines,
)
from threshery.sources.datasets import CROP_YIELD_RAW, HARVEST_COLUMNS, build_schema
from threshery.sources.tables import read_table, replace_table

RAW_TABLE = "raw"
QUARANTINE_TABLE = "rejected_lines"
UNEXPECTED_HEADERS_TABLE = "odd_headers"

_LENIENT_SCHEMA = build_schema(
    {**HARVEST_COLUMNS, **dict.fromkeys(NUMERIC_COLUMNS, DoubleType())}
)


def load_raw_table(spark: SparkSession, source: str, output_dir: str) -> DataFrame:
    """Load a directory of CSV files with headers into the raw table and return the table."""
    return store_raw(read_lines(spark, source), output_dir)


def read_raw_table(
    spark: SparkSession, output_dir: str, raw_table: str | None = None
) -> DataFrame:
    """Read the raw table from ``raw_table`` if given, otherwise from the output directory."""
    return read_table(
        spark, raw_table or join_path(output_dir, RAW_TABLE), CROP_YIELD_RAW.schema
    )


def store_raw(lines: DataFrame, output_dir: str) -> DataFrame:
    """Overwrite the raw table with schema-valid lines and the quarantine table with the rest.

    IDs are assigned by file name, then line order. Fields are mapped by position, and files whose
    header does not match the expected columns are listed in ``odd_headers``.
    """
    validated_df = _materialize_validated(_validate_lines(lines, output_dir))
    write_tasks = [
        partial(write_fn, validated_df, output_dir)
        for write_fn in (_write_accepted, _write_rejected)
    ]
    raw_df, _ = run_concurrently(lines.sparkSession, write_tasks)
    return raw_df


def quarantine_rejects(spark: SparkSession, source: str, output_dir: str) -> DataFrame:
    """Dry-run the load: overwrite and return the quarantine table without writing the raw table."""
    return _write_rejected(
        _validate_lines(read_lines(spark, source), output_dir), output_dir
    )


def read_csv_permissive(spark: SparkSession, source: str, output_dir: str) -> DataFrame:
    """Read crop CSV files for ad hoc analysis: trim fields, parse doubles and enforce no limits.

    Unparseable numbers and missing trailing fields become null, and lines with extra fields are
    dropped. All such lines are listed in the ``problem_lines`` report.
    """
    records_df = _extract_records(read_lines(spark, source), output_dir)
    validated_df = _materialize_validated(
        validate_records(records_df, _LENIENT_SCHEMA, TRIMMED_DIALECT)
    )
    save_report(get_rejected_lines(validated_df), output_dir, "problem_lines")
    return validated_df.where("is_readable").select("file_name", *BUSINESS_COLUMNS)


def _extract_records(lines: DataFrame, output_dir: str) -> DataFrame:
    headers = get_file_headers(lines)
    report_mismatched_headers(
        headers, BUSINESS_COLUMNS, join_path(output_dir, UNEXPECTED_HEADERS_TABLE)
    )
    return filter_record_lines(lines, headers)


def _validate_lines(lines: DataFrame, output_dir: str) -> DataFrame:
    records_df = _extract_records(lines, output_dir)
    return validate_records(
        records_df, build_schema(HARVEST_COLUMNS), PLAIN_DIALECT, MAX_NAME_LENGTHS
    )


def _materialize_validated(checked: DataFrame) -> DataFrame:
    """Stage validated records for their two consumers, keeping raw text only for invalid lines."""
    return stage(
        checked.withColumn("line", F.when(F.col("fault").isNotNull(), F.col("line")))
    )


def _write_accepted(checked: DataFrame, output_dir: str) -> DataFrame:
    accepted_df = with_surrogate_key(
        checked.where("fault IS NULL"), ["file_name", "line_id"]
    )
    raw_df = accepted_df.select(
        "id", *BUSINESS_COLUMNS, F.current_timestamp().alias("created_at")
    )
    return replace_table(
        raw_df, join_path(output_dir, RAW_TABLE), CROP_YIELD_RAW.schema
    )


def _write_rejected(checked: DataFrame, output_dir: str) -> DataFrame:
    return replace_table(
        get_rejected_lines(checked), join_path(output_dir, QUARANTINE_TABLE)
    )
