"""Helpers for running vectorized text functions on size-bounded slices of Spark's Arrow batches."""

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

SLICE_BYTES = 1 << 20
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words in text order, each with a ``vocabulary`` index and a row index."""

    vocabulary: pa.Array
    codes: np.ndarray
    rows: np.ndarray


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts on ASCII whitespace."""
    tokens = pc.ascii_split_whitespace(texts)
    is_word = pc.not_equal(pc.binary_length(tokens.flatten()), 0)
    words = tokens.flatten().filter(is_word).dictionary_encode()
    row_indices = pc.list_parent_indices(tokens).filter(is_word)
    return TokenizedTexts(
        words.dictionary, words.indices.to_numpy(), row_indices.to_numpy()
    )


def to_utf8_bytes(texts: pa.Array) -> np.ndarray:
    """Convert texts to ``bytes``, whose ``lower``, ``split`` and ``strip`` are ASCII-only."""
    return texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Split values into consecutive lists of the given lengths."""
    offsets = np.concatenate([[0], np.cumsum(lengths)])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def slice_rows_by_size(sizes: pa.Array, limit: int = SLICE_BYTES) -> list[slice]:
    """Return row slices whose sizes sum to about ``limit``. Oversized rows are never split."""
    end_offsets = np.cumsum(sizes.fill_null(0).to_numpy().astype(np.int64) + 1)
    boundaries = np.flatnonzero(np.diff(end_offsets // limit)) + 1
    return [
        slice(start, end)
        for start, end in pairwise([0, *boundaries.tolist(), len(sizes)])
    ]


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches into slices of about ``limit`` bytes of ``text``."""
    for batch in batches:
        for row_slice in slice_rows_by_size(pc.binary_length(batch["text"]), limit):
            yield batch[row_slice]


@contextmanager
def bounded_batches(spark: SparkSession, limit: int) -> Iterator[None]:
    """Limit Arrow batches to about ``limit`` bytes for jobs in the block. Rows are never split.

    Both the JVM and the Python worker hold a full batch outside the executor's heap.
    """
    previous_limit = spark.conf.get(BATCH_BYTES_SETTING)
    spark.conf.set(BATCH_BYTES_SETTING, limit)
    try:
        yield
    finally:
        spark.conf.set(BATCH_BYTES_SETTING, previous_limit)


def text_udf(
    kernel: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies ``kernel`` to one slice of texts at a time."""

    def apply_in_slices(texts: pa.Array) -> pa.Array:
        slices = slice_rows_by_size(pc.binary_length(texts))
        return pa.concat_arrays([kernel(texts[row_slice]) for row_slice in slices])

    return F.arrow_udf(apply_in_slices, return_type)
