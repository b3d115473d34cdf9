"""Parse lines from CSV files with headers into typed records, with a reason for each rejection."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructType,
)

from threshery.functions.columns import (
    array_literal,
    column,
    case_when,
    quote_identifiers,
    level_ordinal,
)
from threshery.functions.parsing import parse_as
from threshery.functions.text import trim_blanks
from threshery.operators.joins import Lookup
from threshery.operators.reshaping import fill_missing_column_rows, unpivot_columns
from threshery.runtime.scratch import stage
from threshery.sources.csv_headers import Layout, read_layouts
from threshery.sources.csv_lines import (
    get_file_headers,
    has_unbalanced_quotes,
    read_lines,
    filter_record_lines,
)
from threshery.sources.datasets import build_schema
from threshery.sources.tables import replace_table

# Candidate types for inference, narrowest first. Columns that match none fall back to string.
INFERRED_TYPES = {
    "bigint": LongType(),
    "double": DoubleType(),
    "boolean": BooleanType(),
}

# Spark's CSV parser silently pads short lines and truncates long ones. Appending a sentinel field
# of control characters and Unicode noncharacters marks where a record actually ends.
_END_SENTINEL = "\n\x1e\ufdd0"
_PARSER_OPTIONS = {"escape": '"', "maxColumns": "250000"}


@dataclass(frozen=True)
class Dialect:
    """Options for parsing CSV fields.

    ``missing`` lists the strings treated as null, ``trim`` strips leading and trailing whitespace
    before any other processing, and ``integer_type`` is the type inferred for integer columns.
    """

    missing: tuple[str, ...]
    trim: bool = False
    integer_type: DataType = LongType()

    def apply(self, df: DataFrame, cols: Sequence[str]) -> DataFrame:
        """Trim columns of unquoted fields if configured, and replace missing values with null."""
        if self.trim:
            df = df.withColumns({name: trim_blanks(column(name)) for name in cols})
        null_values = array_literal([*self.missing, _END_SENTINEL], "string")
        return df.withColumns(
            {
                name: F.when(~F.array_contains(null_values, column(name)), column(name))
                for name in cols
            }
        )


PLAIN_DIALECT = Dialect(missing=("", "NA"))
TRIMMED_DIALECT = Dialect(missing=("", "NA"), trim=True, integer_type=DoubleType())
# Null markers commonly written by spreadsheets and DataFrame libraries.
SPREADSHEET_DIALECT = Dialect(
    missing=("", "NA", "N/A", "n/a", "#N/A", "NaN", "nan", "null", "NULL", "None")
)


def split_records(records: DataFrame, num_fields: int, dialect: Dialect) -> DataFrame:
    """Add the first ``num_fields`` fields of each ``line`` as columns, accessible via ``field``.

    ``is_complete`` is true if a line has exactly that many fields. ``is_readable`` also allows
    fewer, but not extra fields or unbalanced quotes, since both make field boundaries ambiguous.
    """
    return dialect.apply(_parse_fields(records, num_fields), _field_names(num_fields))


def split_by_name(
    lines: DataFrame,
    headers: Lookup,
    layouts: Sequence[Layout],
    names: Sequence[str],
    dialect: Dialect,
) -> DataFrame:
    """Split all record lines like ``split_records``, ordering each file's fields by ``names``.

    ``layouts`` gives the column names for each header. Columns missing from a file are null.
    """
    mappings = [
        {
            "width": len(file_cols),
            "places": [
                file_cols.index(name) if name in file_cols else -1 for name in names
            ],
        }
        for _, file_cols, _ in layouts
    ]
    layout_index = (
        level_ordinal(F.col("header"), [layout.header for layout in layouts]) - 1
    )
    file_layouts = headers.table.select("file_name", layout_index.alias("_layout"))
    records = Lookup(file_layouts, ["file_name"], headers.size_in_bytes).join(
        filter_record_lines(lines, headers)
    )

    max_fields = max((mapping["width"] for mapping in mappings), default=0)
    mapping = array_literal(mappings, "struct<width int, places array<int>>")[
        F.col("_layout")
    ]
    split_df = _parse_fields(records, max_fields).withColumn(
        "_fields", F.array(_field_names(max_fields + 1))
    )
    fits_layout = F.array_position("_fields", _END_SENTINEL) <= mapping["width"] + 1
    aligned_cols = {
        _field_name(i): F.get("_fields", mapping["places"][i])
        for i in range(len(names))
    }
    aligned_df = split_df.withColumns(
        {**aligned_cols, "is_readable": F.col("is_readable") & fits_layout}
    )
    return dialect.apply(aligned_df, list(aligned_cols))


def field(index: int) -> Column:
    """Return a split record's string field by 0-based index; null if missing or out of range."""
    return F.col(_field_name(index))


def cast_fields(schema: StructType) -> list[Column]:
    """Cast a split record's fields to the schema by position. Invalid values become null."""
    return [
        parse_as(field(index), schema_field.dataType).alias(schema_field.name)
        for index, schema_field in enumerate(schema)
    ]


def validate_records(
    records: DataFrame,
    schema: StructType,
    dialect: Dialect,
    max_lengths: Mapping[str, int] | None = None,
) -> DataFrame:
    """Validate record lines against a schema of string and numeric columns.

    ``fault`` holds each line's first error, or null if the line is valid. Its ``reason`` is
    ``field_count``, ``bad_number`` or ``text_too_long``, checked in that order, and its
    ``bad_column`` is the leftmost column with that error.
    """
    limits = max_lengths or {}
    error_cases = [(~F.col("is_complete"), _error_struct("field_count", None))]
    error_cases += [
        (
            field(index).isNotNull() & column(schema_field.name).isNull(),
            _error_struct("bad_number", schema_field.name),
        )
        for index, schema_field in enumerate(schema)
        if schema_field.dataType != StringType()
    ]
    error_cases += [
        (F.length(column(name)) > limits[name], _error_struct("text_too_long", name))
        for name in schema.names
        if name in limits
    ]
    typed_df = split_records(records, len(schema), dialect).select(
        "*", *cast_fields(schema)
    )
    output_cols = quote_identifiers([*records.columns, *schema.names, "is_readable"])
    return typed_df.select(*output_cols, case_when(error_cases).alias("fault"))


def get_rejected_lines(validated_df: DataFrame) -> DataFrame:
    """Return the raw lines that failed ``validate_records``, with the rejection reason."""
    # The generator blocks predicate pushdown, which would otherwise repeat the parsing.
    flattened_df = validated_df.select(
        "line_id", "file_name", "line", F.inline(F.array("fault"))
    )
    return flattened_df.where("reason IS NOT NULL")


def infer_types(df: DataFrame, string_cols: Mapping[str, Column]) -> DataFrame:
    """Return the narrowest matching ``data_type`` and ``non_missing`` count per ``column_name``."""
    type_cases = [
        (parse_as(F.col("value"), data_type).isNotNull(), type_name)
        for type_name, data_type in INFERRED_TYPES.items()
    ]
    observed_types = (
        unpivot_columns(df, string_cols)
        .groupBy("column_name", case_when(type_cases, "string").alias("type"))
        .count()
        .groupBy("column_name")
        .agg(F.sum("count").alias("non_missing"), F.collect_set("type").alias("types"))
    )
    common_type = F.expr("""CASE WHEN size(types) = 1 THEN types[0]
                WHEN arrays_overlap(types, array('boolean', 'string')) THEN 'string'
                ELSE 'double' END""")
    return fill_missing_column_rows(
        observed_types, list(string_cols), zero=["non_missing"]
    ).select("column_name", common_type.alias("data_type"), "non_missing")


def cast_records(
    split_df: DataFrame,
    column_types: Mapping[str, DataType | None],
    dialect: Dialect,
    quarantine: str | None = None,
) -> DataFrame:
    """Cast split records to typed columns by position, keeping ``file_name`` and ``line_id``.

    Undeclared types are inferred from all of a column's values. Short lines are padded, and values
    that fail to cast become null. Malformed lines overwrite the table at ``quarantine``, or fail
    the job if it is not set. Each line is parsed only once, regardless of the options.
    """
    untyped_cols = {
        name: field(i)
        for i, name in enumerate(column_types)
        if column_types[name] is None
    }
    if quarantine is None:
        error_message = F.format_string(
            "Too many fields or an open quote in %s: %s", "file_name", "line"
        )
        split_df = split_df.where(F.assert_true("is_readable", error_message).isNull())
    if quarantine is not None or untyped_cols:
        reason_cases = [
            (F.col("is_readable"), "read"),
            (F.col("is_torn"), "open_quote"),
        ]
        parsed_df = split_df.select(
            "line_id",
            "file_name",
            F.when(~F.col("is_readable"), F.col("line")).alias("line"),
            *_field_names(len(column_types)),
            case_when(reason_cases, "field_count").alias("reason"),
        )
        parsed_df = stage(parsed_df, partition_by=["reason"])
        split_df = parsed_df.where("reason = 'read'")
        rejected_df = parsed_df.where("reason != 'read'")
        if quarantine is not None:
            replace_table(
                rejected_df.drop(*_field_names(len(column_types))), quarantine
            )

    types_by_name = {
        **INFERRED_TYPES,
        "bigint": dialect.integer_type,
        "string": StringType(),
    }
    inferred_rows = (
        infer_types(split_df, untyped_cols).collect() if untyped_cols else []
    )
    inferred_types = {
        row.column_name: types_by_name[row.data_type] for row in inferred_rows
    }
    return split_df.select(
        "file_name",
        "line_id",
        *cast_fields(build_schema({**column_types, **inferred_types})),
    )


def scan_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    dialect: Dialect = SPREADSHEET_DIALECT,
    quarantine: str | None = None,
    with_origin: bool = False,
) -> DataFrame:
    """Read CSV files with headers via ``cast_records``, supporting multiline quoted fields.

    Columns are resolved from each file's own header. If given, ``schema`` selects and types the
    columns, which every file must contain (matched case-insensitively). Otherwise all columns are
    read, and those missing from a file are null. ``with_origin`` prepends each record's
    ``file_name`` and ``line_id``.
    """
    lines = read_lines(spark, path, quoted_breaks=True)
    headers = get_file_headers(lines)
    declared_types = (
        {}
        if schema is None
        else {schema_field.name: schema_field.dataType for schema_field in schema}
    )
    canonical_names = {name.casefold(): name for name in declared_types}
    layouts = [
        layout._replace(
            names=[canonical_names.get(name.casefold(), name) for name in layout.names]
        )
        for layout in read_layouts(headers)
    ]
    for layout in layouts:
        layout.require(declared_types)
    column_types = declared_types or {
        name: None for layout in layouts for name in layout.names
    }

    # Use positional names so that CSV columns cannot collide with internal ones such as line_id.
    positional_types = {
        str(index): data_type for index, data_type in enumerate(column_types.values())
    }
    split_df = split_by_name(lines, headers, layouts, list(column_types), dialect)
    origin_cols = ["file_name", "line_id"] if with_origin else []
    records = cast_records(split_df, positional_types, dialect, quarantine)
    return records.select(*origin_cols, *positional_types).toDF(
        *origin_cols, *column_types
    )


def scan_csv_trimmed(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    quarantine: str | None = None,
) -> DataFrame:
    """Run ``scan_csv`` with trimmed fields, only empty and NA as null, and numbers as doubles."""
    return scan_csv(spark, path, schema, TRIMMED_DIALECT, quarantine)


def _parse_fields(records: DataFrame, num_fields: int) -> DataFrame:
    names = _field_names(num_fields + 1)
    line_with_sentinel = F.concat("line", F.lit(f",{_END_SENTINEL}"))
    parsed = F.from_csv(
        line_with_sentinel,
        ", ".join(f"{name} string" for name in names),
        _PARSER_OPTIONS,
    )
    is_unclosed = F.col("unclosed") if "unclosed" in records.columns else F.lit(False)
    has_open_quote = (is_unclosed | has_unbalanced_quotes()).alias("is_torn")
    # A generator parses each line once. With a projection, every pushed-down filter would reparse.
    return (
        records.select("*", has_open_quote)
        .select("*", F.inline(F.array(parsed)))
        .withColumns(
            {
                "is_complete": ~F.col("is_torn")
                & field(num_fields).eqNullSafe(_END_SENTINEL),
                "is_readable": ~F.col("is_torn")
                & F.coalesce(*reversed(names)).eqNullSafe(_END_SENTINEL),
            }
        )
    )


def _field_names(num_fields: int) -> list[str]:
    return [_field_name(index) for index in range(num_fields)]


def _field_name(index: int) -> str:
    return f"_field_{index}"


def _error_struct(reason: str, column_name: str | None) -> Column:
    return F.struct(
        F.lit(reason).alias("reason"),
        F.lit(column_name).cast("string").alias("bad_column"),
    )
