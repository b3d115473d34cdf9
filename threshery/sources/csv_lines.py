"""Read input CSV files as a DataFrame of raw lines, so that every line can be accounted for.

Each row has a ``file_name``, the raw ``line`` and a unique ``line_id`` that orders lines within a
file. Large files are split across tasks, even if they contain multiline records.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threshery.functions.text import trim_blanks
from threshery.operators.joins import Lookup
from threshery.operators.numbering import with_position, with_preceding_sums
from threshery.runtime.files import is_file, list_names, qualify_path
from threshery.runtime.scratch import checkpoint, stage
from threshery.sources.datasets import LINES_SCHEMA
from threshery.sources.tables import read_table

# A quoted field that stays open for more lines than this is treated as malformed.
MAX_LINES_PER_RECORD = 100_000

# Spark skips files whose names start with a dot or an underscore, even if they contain data.
_HIDDEN_DATA_FILES = "[._]*.{csv,CSV,txt,gz,bz2,zst}"
_OPENING_QUOTE_PATTERN = r'(?:\A|,)"(?:[^"]++|"")*+\z'
_CLOSING_QUOTE_PATTERN = r'\A(?:[^"]++|"")*+"(?:,|\r?\z)'


def read_lines(
    spark: SparkSession, source: str, quoted_breaks: bool = False
) -> DataFrame:
    """Read the lines of a text file or directory, numbered from 1 in file name order.

    File names are relative to the directory. With ``quoted_breaks``, newlines inside quoted fields
    do not split a record, and lines following an unterminated quote are flagged as ``unclosed``.

    A ``*.parquet`` source is read as an existing table of lines, as stored in a landing zone.
    """
    if source.rstrip("/").endswith(".parquet"):
        return read_table(spark, source, LINES_SCHEMA)
    if hidden_files := list_names(spark, source, _HIDDEN_DATA_FILES):
        raise ValueError(
            f"Spark cannot read {hidden_files} in {source}; rename or move these files"
        )
    # Stage the scan to pin the input splits, which the row counter depends on.
    raw_lines = stage(
        spark.read.text(source, lineSep="\n" if quoted_breaks else None).select(
            _relative_file_name(spark, source).alias("file_name"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("counter"),
            F.col("value").alias("line"),
        )
    )
    block_keys = ["file_name", "block"]
    block_sizes = raw_lines.groupBy(block_keys).agg(
        F.count("*").alias("lines"), F.min("counter").alias("first")
    )
    block_offsets = with_preceding_sums(
        block_sizes, block_keys, {"lines_before": "lines"}
    )
    joined = Lookup.of(block_offsets, block_keys).join(raw_lines)
    lines = joined.selectExpr(
        "lines_before + counter - first + 1 AS line_id", "file_name", "line"
    )
    return _merge_multiline_records(lines) if quoted_breaks else lines


def get_file_headers(lines: DataFrame) -> Lookup:
    """Return a lookup of each file's first line, with ``file_name``, ``line_id`` and ``header``."""
    header_aggs = [
        F.min("line_id").alias("line_id"),
        F.min_by("line", "line_id").alias("header"),
    ]
    return Lookup.of(lines.groupBy("file_name").agg(*header_aggs), ["line_id"])


def filter_record_lines(lines: DataFrame, headers: Lookup) -> DataFrame:
    """Drop header and blank lines, keeping only the lines that contain records."""
    return headers.join(lines.where(~_is_blank()), "left_anti")


def count_lines(lines: DataFrame) -> DataFrame:
    """Return one row with ``lines_read`` and the ``lines_skipped`` by ``filter_record_lines``."""
    header_count = F.min_by(~_is_blank(), "line_id").cast("int")
    per_file = lines.groupBy("file_name").agg(
        F.count("*").alias("lines_read"),
        (F.count_if(_is_blank()) + header_count).alias("lines_skipped"),
    )
    return per_file.agg(
        *[F.sum(name).alias(name) for name in per_file.columns[1:]]
    ).fillna(0)


def has_unbalanced_quotes() -> Column:
    """Return whether a line opens a quoted field without closing it, or vice versa."""
    line = F.col("line")
    quote_count = F.octet_length(line) - F.octet_length(F.replace(line, F.lit('"')))
    return (quote_count % 2 == 1) & line.rlike(
        f"{_CLOSING_QUOTE_PATTERN}|{_OPENING_QUOTE_PATTERN}"
    )


def _is_blank() -> Column:
    return trim_blanks(F.col("line")) == ""


def _relative_file_name(spark: SparkSession, source: str) -> Column:
    qualified_path = qualify_path(spark, source)
    base_dir = (
        qualified_path.rpartition("/")[0] if is_file(spark, source) else qualified_path
    )
    # Spark reports a URI. Escape plus signs, which url_decode would otherwise turn into spaces.
    path = F.url_decode(
        F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))
    )
    path = F.replace(path, F.lit(":///"), F.lit(":/"))
    relative_path = F.substr(path, F.lit(len(base_dir) + 2))
    return F.when(path.startswith(f"{base_dir}/"), relative_path).otherwise(path)


def _merge_multiline_records(lines: DataFrame) -> DataFrame:
    """Merge the lines of each multiline record into a single row.

    Within a file, lines with unbalanced quotes alternately open and close a record, so only those
    lines need to be sorted.
    """
    boundaries = with_position(
        lines.where(has_unbalanced_quotes()).drop("line"), ["line_id"]
    )
    first_positions = boundaries.groupBy("file_name").agg(
        F.min("position").alias("first")
    )
    file_lookup = Lookup.of(first_positions, ["file_name"])
    if file_lookup.size_in_bytes:
        span_index = F.expr("(position - first) DIV 2")
        spans = file_lookup.join(boundaries).groupBy(
            "file_name", span_index.alias("turn")
        )
        spans = spans.agg(
            F.min("line_id").alias("start"), F.max("line_id").alias("end")
        )
        lines = _merge_line_spans(lines, checkpoint(spans))
    line = F.col("line")
    without_cr = F.when(
        line.endswith("\r"), F.left(line, F.length(line) - 1)
    ).otherwise(line)
    return lines.withColumn("line", without_cr)


def _merge_line_spans(lines: DataFrame, spans: DataFrame) -> DataFrame:
    is_closed = (F.col("end") - F.col("start")).between(1, MAX_LINES_PER_RECORD)
    first_unclosed = (
        spans.where(~is_closed).groupBy("file_name").agg(F.min("start").alias("cut"))
    )
    span_line_ids = spans.where(is_closed).selectExpr(
        "explode(sequence(start, end)) AS line_id", "start"
    )
    span_lookup = Lookup.of(span_line_ids, ["line_id"])

    sorted_lines = F.sort_array(F.collect_list(F.struct("line_id", "line")))["line"]
    merged = (
        span_lookup.join(lines)
        .groupBy("start", "file_name")
        .agg(F.array_join(sorted_lines, "\n"))
    )
    records = span_lookup.join(lines, "left_anti").union(merged)
    is_unclosed = F.coalesce(F.col("line_id") >= F.col("cut"), F.lit(False))
    joined = Lookup.of(first_unclosed, ["file_name"]).join(records, "left")
    return joined.withColumn("unclosed", is_unclosed).drop("cut")
