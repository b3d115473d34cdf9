"""Deduplicate lines across documents to remove boilerplate such as menus, footers and licences.

Only hashes are sorted, never text. The result is one small bitmap per document, which can be
stored and applied whenever the corpus is read.
"""

import string
import zlib
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threshery.llm.batches import to_utf8_bytes
from threshery.llm.corpus import WHITESPACE, with_row_key, row_key, text_or_empty
from threshery.llm.groups import find_hot_row_keys, join_by_row_key
from threshery.runtime.scratch import stage

MIN_KEY_CHARS = 10

# Sort by the line's 128-bit hash, then by document key and position within the document.
_LINE_HASH_COLUMNS = ["hash_high", "hash_low"]
_SORT_COLUMNS = [*_LINE_HASH_COLUMNS, "rank", "content", "position"]
_RAW_DEFLATE_WBITS = -15


def build_keep_bitmaps(docs: DataFrame, min_chars: int = MIN_KEY_CHARS) -> DataFrame:
    """Return ``key``, ``n_dropped`` and ``keep_bitmap`` for each document with lines to drop.

    Texts are split on line feeds. Lines are compared after trimming ASCII whitespace and
    lowercasing A to Z. A line of at least ``min_chars`` code points is kept only in the document
    with the smallest id that contains it, including any repeats within that document. Shorter lines
    are always kept, as is the single empty line of a null or empty text.

    Rows that share an id count as one document, as do all rows with a null id, which rank last.
    A bitmap has one bit per line, set if the line is kept, and is compressed with raw DEFLATE.
    """
    # The range key includes the document, so a very common line spans many partitions. It also
    # includes the input partition (origin), which spreads the lines of a heavily duplicated row.
    occurrences = stage(
        _explode_line_occurrences(docs, min_chars).withColumn(
            "origin", F.spark_partition_id()
        )
    )
    partitioned = occurrences.repartitionByRange(*_SORT_COLUMNS, "origin").drop(
        "origin"
    )
    ordered = partitioned.sortWithinPartitions(*_SORT_COLUMNS)
    candidates = stage(
        ordered.mapInArrow(
            _find_repeated_lines, f"{ordered.schema.toDDL()}, sure boolean"
        )
    )

    # Each partition has at most two unresolved lines, which bounds the broadcast table's size.
    unresolved = candidates.where(~F.col("sure"))
    min_ranks = F.broadcast(
        unresolved.groupBy(_LINE_HASH_COLUMNS).agg(F.min("rank").alias("owner"))
    )
    boundary_dups = (
        unresolved.join(min_ranks, _LINE_HASH_COLUMNS)
        .where(F.col("rank") > F.col("owner"))
        .drop("owner")
    )
    dropped = candidates.where("sure").unionByName(boundary_dups)

    by_document = dropped.groupBy("rank", "content", "n_lines")
    return by_document.agg(F.collect_set("position").alias("positions")).select(
        F.struct("rank", "content").alias("key"),
        F.size("positions").cast("bigint").alias("n_dropped"),
        F.arrow_udf(_pack_bitmaps, "binary")("n_lines", "positions").alias(
            "keep_bitmap"
        ),
    )


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Return each row's ``doc_id``, original ``n_lines``, ``n_dropped`` and filtered ``text``."""
    projected = docs.select("doc_id", text_or_empty().alias("text"))
    return _join_bitmaps(projected, bitmaps).select(
        "row.doc_id",
        F.size(F.split("row.text", "\n")).cast("bigint").alias("n_lines"),
        F.coalesce("n_dropped", F.lit(0)).alias("n_dropped"),
        _filtered_text().alias("text"),
    )


def drop_repeated_lines(
    docs: DataFrame, min_chars: int = MIN_KEY_CHARS, length_column: str | None = None
) -> DataFrame:
    """Remove cross-document duplicate lines from ``text``, preserving all rows and columns.

    A text with no dropped lines is unchanged, even if null; one with all lines dropped is empty.
    For texts that change, ``length_column`` is set to the new length in code points.
    """
    joined = _join_bitmaps(docs, build_keep_bitmaps(docs, min_chars))
    row = F.col("row").withField("text", F.col("remaining"))
    if length_column is not None:
        length = F.when(F.col("keep_bitmap").isNull(), F.col("row")[length_column])
        row = row.withField(length_column, length.otherwise(F.length("remaining")))
    return (
        joined.withColumn("remaining", _filtered_text())
        .select(row.alias("r"))
        .select("r.*")
    )


def _join_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    hot_keys = find_hot_row_keys(docs.select("doc_id", row_key().alias("key")))
    return join_by_row_key(with_row_key(docs), bitmaps, hot_keys, "left")


def _explode_line_occurrences(docs: DataFrame, min_chars: int) -> DataFrame:
    split_docs = docs.select(
        row_key().alias("key"), F.split(text_or_empty(), "\n").alias("lines")
    )
    lines = split_docs.select(
        "key.*", "lines", F.size("lines").alias("n_lines")
    ).select(
        "rank", "content", "n_lines", F.posexplode("lines").alias("position", "line")
    )
    stripped = F.btrim("line", F.lit(WHITESPACE))
    lowercased = F.translate(stripped, string.ascii_uppercase, string.ascii_lowercase)
    return (
        lines.where(F.length(stripped) >= min_chars)
        .withColumn("line", lowercased)
        .withColumns(
            {"hash_high": F.xxhash64("line"), "hash_low": F.xxhash64(F.lit(1), "line")}
        )
        .select(*_SORT_COLUMNS, "n_lines")
    )


def _find_repeated_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield occurrences that sort after the same line in another document, with ``sure`` true.

    A partition's first and last lines may also occur in adjacent partitions. Their first
    occurrences are yielded too, with ``sure`` false, to be resolved across partitions.
    """
    carry_over, lines_seen = None, 0
    for batch in filter(len, batches):
        # Prepend the current line's first occurrence so its remaining rows are compared against it.
        if carry_over is not None:
            batch, lines_seen = pa.concat_batches([carry_over, batch]), lines_seen - 1
        hash_high, hash_low, rank = (
            batch[name].to_numpy() for name in _SORT_COLUMNS[:3]
        )
        is_group_start = np.concatenate(
            [
                [True],
                (hash_high[1:] != hash_high[:-1]) | (hash_low[1:] != hash_low[:-1]),
            ]
        )
        group_starts = np.flatnonzero(is_group_start)
        group_idx = np.cumsum(is_group_start) - 1
        is_duplicate = rank != rank[group_starts][group_idx]
        yield batch.append_column("sure", pa.array(is_duplicate)).filter(
            is_duplicate | (lines_seen + group_idx == 0)
        )
        carry_over = batch.take(group_starts[-1:])
        lines_seen = lines_seen + len(group_starts)
    if carry_over is not None:
        yield carry_over.append_column("sure", pa.array([False]))


def _pack_bitmaps(line_counts: pa.Array, dropped: pa.Array) -> pa.Array:
    def pack_bitmap(n_lines: int, positions: np.ndarray) -> bytes:
        keep_mask = np.ones(n_lines, bool)
        keep_mask[positions] = False
        return zlib.compress(np.packbits(keep_mask), wbits=_RAW_DEFLATE_WBITS)

    positions = dropped.to_numpy(zero_copy_only=False)
    return pa.array(map(pack_bitmap, line_counts.to_numpy(), positions), pa.binary())


def _select_lines(texts: pa.Array, bitmaps: pa.Array) -> pa.Array:
    def apply_bitmap(text: bytes | None, bitmap: bytes | None) -> bytes | None:
        if text is None:
            return None
        keep_mask = np.unpackbits(
            np.frombuffer(zlib.decompress(bitmap, _RAW_DEFLATE_WBITS), np.uint8)
        )
        return b"\n".join(compress(text.split(b"\n"), keep_mask))

    return pa.array(
        map(apply_bitmap, to_utf8_bytes(texts), to_utf8_bytes(bitmaps)), texts.type
    )


def _filtered_text() -> Column:
    """Return the text without its dropped lines. Only texts with a bitmap are sent to Python."""
    text_to_filter = F.when(F.col("keep_bitmap").isNotNull(), F.col("row.text"))
    return F.coalesce(
        F.arrow_udf(_select_lines, "string")(text_to_filter, "keep_bitmap"), "row.text"
    )
