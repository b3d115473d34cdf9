"""Rule-based filtering of texts whose compression ratio is too low or too high for prose.

Repetitive text compresses far better than prose, and encoded or random data far worse. The
compression ratio of prose depends on its length, so the thresholds do too. Fixed-size chunks are
also checked, because a repetitive half and a random half can average out to a normal ratio.
"""

from bisect import bisect_right
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threshery.functions.columns import quote_identifiers
from threshery.llm.batches import TokenizedTexts, split_words, text_udf, to_utf8_bytes
from threshery.llm.corpus import WHITESPACE, text_or_empty


class CompressionBand(NamedTuple):
    """The accepted range of compressed-to-original size for texts of at least ``min_bytes``."""

    min_bytes: int
    lowest: float
    highest: float


# Prose compresses to about 0.7 at 256 bytes, 0.55 at 1 KB and 0.4 at 64 KB. Base64 stays above
# 0.75. The thresholds allow for alphabets with two bytes per letter; other scripts need their own.
PROSE_COMPRESSION_BANDS = (
    CompressionBand(0, 0.45, float("inf")),
    CompressionBand(128, 0.42, 1.0),
    CompressionBand(256, 0.38, 0.86),
    CompressionBand(512, 0.34, 0.77),
    CompressionBand(1024, 0.30, 0.72),
    CompressionBand(4096, 0.26, 0.64),
    CompressionBand(16384, 0.22, 0.58),
    CompressionBand(65536, 0.18, 0.55),
)

SYMBOLS = b"#*$%&|<>"
_UTF8_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))

_COUNT_METRICS = ("word_chars", "n_symbols", "n_dup_lines")
_COMPRESSION_METRICS = (
    "n_bytes",
    "compressed_bytes",
    "n_chunks",
    "repetitive_chunks",
    "incompressible_chunks",
)
_ALL_METRICS = ("n_words", *_COUNT_METRICS, "n_repeat_words", *_COMPRESSION_METRICS)


@dataclass(frozen=True)
class QualityRules:
    """The thresholds that a text must meet. ``bands`` must start at 0 bytes and ascend."""

    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30
    bands: tuple[CompressionBand, ...] = PROSE_COMPRESSION_BANDS
    chunk_bytes: int = 1024
    max_odd_chunk_percent: int = 30
    compression_level: int = 3

    def __post_init__(self) -> None:
        starts = [band.min_bytes for band in self.bands]
        if starts[:1] != [0] or starts != sorted(set(starts)):
            raise ValueError("Bands must start at 0 bytes and ascend")

    def band_for(self, n_bytes: int) -> CompressionBand:
        """Return the compression band for a text of ``n_bytes`` bytes."""
        return self.bands[
            bisect_right(self.bands, n_bytes, key=lambda band: band.min_bytes) - 1
        ]


def assess_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Compute quality metrics and apply the rules to each row, in one pass without a shuffle.

    Besides ``doc_id``, ``compression_ratio`` and its underlying sizes, the result has ``n_words``,
    ``word_chars``, ``n_symbols``, ``n_dup_lines`` (non-blank lines that duplicate an earlier line)
    and ``n_repeat_words`` (words in a window that occurs more than once). ``base_failed`` flags too
    few words or too many repeated ones, ``reason`` names the first failed rule, and ``kept`` is
    true if all rules pass.

    Rows are evaluated independently, so null and duplicate ids have no effect. A null or empty text
    has zero counts and a null ratio, and fails as too short. Ratio thresholds are inclusive.
    """
    metrics_df = docs.select("doc_id", _compute_metrics(rules).alias("m")).select(
        "doc_id", "m.*"
    )
    return _apply_quality_rules(metrics_df, rules)


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass ``assess_quality``, preserving duplicates and all columns."""
    row = F.struct(*quote_identifiers(docs.columns)).alias("row")
    metrics_df = docs.select(row, _compute_metrics(rules).alias("m")).select(
        "row", "m.*"
    )
    return _apply_quality_rules(metrics_df, rules).where("kept").select("row.*")


def _apply_quality_rules(metrics_df: DataFrame, rules: QualityRules) -> DataFrame:
    ratio = F.try_divide("compressed_bytes", "n_bytes")
    min_ratio, max_ratio = F.lit(None), F.lit(None)
    for band in rules.bands:
        band_applies = F.col("n_bytes") >= band.min_bytes
        min_ratio = F.when(band_applies, band.lowest).otherwise(min_ratio)
        max_ratio = F.when(band_applies, band.highest).otherwise(max_ratio)

    too_short = F.col("n_words") < rules.min_words
    too_many_repeats = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col(
        "n_words"
    )
    n_outlier_chunks = F.col("repetitive_chunks") + F.col("incompressible_chunks")
    reason = (
        F.when(too_short, "too_short")
        .when(ratio < min_ratio, "repetitive")
        .when(ratio > max_ratio, "incompressible")
        .when(
            100 * n_outlier_chunks > rules.max_odd_chunk_percent * F.col("n_chunks"),
            "odd_chunks",
        )
        .when(too_many_repeats, "repeated_words")
    )
    return metrics_df.withColumns(
        {
            "compression_ratio": ratio,
            "base_failed": too_short | too_many_repeats,
            "reason": reason,
            "kept": reason.isNull(),
        }
    )


def _compute_metrics(rules: QualityRules) -> Column:
    def compute_batch_metrics(texts: pa.Array) -> pa.StructArray:
        compressor = zstandard.ZstdCompressor(
            rules.compression_level, write_content_size=False
        )
        utf8_texts = to_utf8_bytes(texts)
        words = split_words(texts)
        counts = np.array(
            [_compute_count_metrics(text) for text in utf8_texts], np.int64
        )
        sizes = np.array(
            [
                _compute_compression_metrics(text, compressor, rules)
                for text in utf8_texts
            ],
            np.int64,
        )
        repeat_rows = words.rows[_repeated_window_mask(words, rules.repeat_window)]
        n_words, n_repeated = (
            np.bincount(r, minlength=len(texts)) for r in (words.rows, repeat_rows)
        )
        return pa.StructArray.from_arrays(
            [n_words, *counts.T, n_repeated, *sizes.T], _ALL_METRICS
        )

    return text_udf(
        compute_batch_metrics, ", ".join(f"{name} bigint" for name in _ALL_METRICS)
    )(text_or_empty())


def _compute_count_metrics(text: bytes) -> tuple[int, int, int]:
    word_chars = len(
        text.translate(None, WHITESPACE.encode() + _UTF8_CONTINUATION_BYTES)
    )
    n_symbols = len(text) - len(text.translate(None, SYMBOLS))
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return word_chars, n_symbols, len(lines) - len(set(lines))


def _compute_compression_metrics(
    text: bytes, compressor: zstandard.ZstdCompressor, rules: QualityRules
) -> tuple:
    """Return the ``_COMPRESSION_METRICS`` values for one text.

    The last chunk is aligned to the end of the text and may overlap the previous one, so that all
    chunks have the same size.
    """
    size = rules.chunk_bytes
    band = rules.band_for(rules.chunk_bytes)
    starts = (
        [*range(0, len(text) - size, size), len(text) - size]
        if len(text) > size
        else []
    )
    ratios = [
        len(compressor.compress(text[start : start + size])) / size for start in starts
    ]
    n_repetitive = sum(ratio < band.lowest for ratio in ratios)
    n_incompressible = sum(ratio > band.highest for ratio in ratios)
    return (
        len(text),
        len(compressor.compress(text)),
        len(ratios),
        n_repetitive,
        n_incompressible,
    )


def _repeated_window_mask(words: TokenizedTexts, window_size: int) -> np.ndarray:
    """Return a mask of the words covered by a window that occurs more than once in their text.

    Equal windows get equal ids by prefix doubling, which rules out hash collisions. The ids depend
    on the row, so every window that crosses a text boundary is unique.
    """
    window_ids = _dictionary_encode_pairs(words.rows, words.codes)
    length = 1
    while length < window_size:
        step = min(length, window_size - length)
        window_ids = _dictionary_encode_pairs(window_ids[:-step], window_ids[step:])
        length = length + step
    starts = np.flatnonzero(np.bincount(window_ids)[window_ids] > 1)
    mask = np.zeros(len(words.codes), bool)
    for offset in range(window_size):
        mask[starts + offset] = True
    return mask


def _dictionary_encode_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return (
        pa.array(first.astype(np.int64) << 32 | second)
        .dictionary_encode()
        .indices.to_numpy()
    )
