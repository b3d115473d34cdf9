"""Read menu CSV files and normalize their column names."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from threshery.functions.columns import array_literal, level_ordinal
from threshery.functions.text import tidy_name, normalise_column_names
from threshery.plans.menu.nutrition import NUTRIENTS
from threshery.plans.outputs import save_report
from threshery.runtime.files import join_path
from threshery.sources.csv_headers import (
    get_first_header,
    read_layouts,
    report_mismatched_headers,
)
from threshery.sources.csv_lines import (
    get_file_headers,
    read_lines,
    filter_record_lines,
)
from threshery.sources.csv_records import (
    SPREADSHEET_DIALECT,
    field,
    infer_types,
    split_by_name,
    split_records,
    cast_records,
)
from threshery.sources.datasets import MENU_COLUMNS

logger = logging.getLogger(__name__)

QUARANTINE_TABLE = "rejected_menu_lines"
MISMATCHED_HEADERS_TABLE = "odd_menu_headers"
LAYOUTS_REPORT = "menu_layouts"
REQUIRED_COLUMNS = ["item", *NUTRIENTS]


def read_menu(
    spark: SparkSession,
    source: str,
    output_dir: str,
    column_types: Mapping[str, DataType] = MENU_COLUMNS,
) -> DataFrame:
    """Read CSV files that share a header into ``file_name``, ``line_id`` and typed columns.

    Column names come from the first file, and files with a different header are listed in a table.
    Types are inferred for columns not in ``column_types``. The quarantine table is overwritten with
    lines that have extra fields. Short lines are padded, and values that fail to cast become null.
    """
    lines = read_lines(spark, source, quoted_breaks=True)
    headers = get_file_headers(lines)
    columns = {
        name: column_types.get(name) for name in column_names(get_first_header(headers))
    }
    report_mismatched_headers(
        headers, list(columns), join_path(output_dir, MISMATCHED_HEADERS_TABLE)
    )
    records = split_records(
        filter_record_lines(lines, headers), len(columns), SPREADSHEET_DIALECT
    )
    return cast_records(
        records, columns, SPREADSHEET_DIALECT, join_path(output_dir, QUARANTINE_TABLE)
    )


def read_mixed_menus(
    spark: SparkSession,
    source: str,
    output_dir: str,
    column_types: Mapping[str, DataType] = MENU_COLUMNS,
) -> DataFrame:
    """Read menu CSV files with differing schemas, matching columns by each file's own header.

    The output is like that of ``read_menu``, with nulls for the columns missing from a file. A
    report lists each file's header and missing columns. The job fails if a header lacks a required
    column or has duplicate names after normalization.
    """
    lines = read_lines(spark, source, quoted_breaks=True)
    headers = get_file_headers(lines)
    layouts = [
        raw_layout._replace(names=list(map(tidy_name, raw_layout.names)))
        for raw_layout in read_layouts(headers)
    ]
    for layout in layouts:
        layout.require(REQUIRED_COLUMNS)
    header_names = [name for layout in layouts for name in layout.names]
    columns = {
        name: column_types.get(name) for name in header_names or REQUIRED_COLUMNS
    }

    missing_by_layout = [
        [name for name in columns if name not in layout.names] for layout in layouts
    ]
    layout_index = (
        level_ordinal(F.col("header"), [layout.header for layout in layouts]) - 1
    )
    absent_columns = array_literal(missing_by_layout, "array<string>")[
        layout_index
    ].alias("absent_columns")
    save_report(
        headers.table.select("header", "file_name", absent_columns),
        output_dir,
        LAYOUTS_REPORT,
    )

    records = split_by_name(lines, headers, layouts, list(columns), SPREADSHEET_DIALECT)
    return cast_records(
        records, columns, SPREADSHEET_DIALECT, join_path(output_dir, QUARANTINE_TABLE)
    )


def column_names(header: list[str]) -> list[str]:
    """Return the header's normalized column names, which must include ``REQUIRED_COLUMNS``.

    If any are missing, fall back to the standard menu columns when the header is blank or has the
    standard number of fields. Otherwise raise ``ValueError``.
    """
    missing_columns = [
        name for name in REQUIRED_COLUMNS if name not in map(tidy_name, header)
    ]
    if not missing_columns:
        return normalise_column_names(header)
    if len(header) != len(MENU_COLUMNS) and "".join(header).strip():
        raise ValueError(f"The header {header} lacks {missing_columns}")
    logger.warning(
        "The header lacks %s; reading the standard menu columns", missing_columns
    )
    return list(MENU_COLUMNS)


def describe_files(spark: SparkSession, source: str) -> DataFrame:
    """Return each header field with its normalized name, inferred type and non-null count."""
    lines = read_lines(spark, source)
    headers = get_file_headers(lines)
    header = get_first_header(headers)
    num_fields = max(len(header), 1)
    records = split_records(
        filter_record_lines(lines, headers), num_fields, SPREADSHEET_DIALECT
    ).where("is_readable")
    # Key fields by index because a header may contain duplicate names.
    inferred_types = infer_types(
        records, {str(index): field(index) for index in range(num_fields)}
    )
    index = F.col("column_name").cast("int")
    return inferred_types.where(index < len(header)).select(
        (index + 1).alias("position"),
        array_literal(header, "string")[index].alias("raw_name"),
        array_literal(map(tidy_name, header), "string")[index].alias("column_name"),
        "data_type",
        "non_missing",
    )
