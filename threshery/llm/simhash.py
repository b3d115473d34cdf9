"""Near-duplicate detection with SimHash: similar texts get fingerprints that differ in few bits.

The texts are read once, and later stages shuffle only a few integers per document. Fingerprints are
deduplicated before the search, so a large group of duplicates costs no more than a small one.
"""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threshery.llm.batches import text_udf, to_utf8_bytes
from threshery.llm.corpus import with_row_key, row_key, text_or_empty
from threshery.llm.groups import connected_components, salted_join
from threshery.llm.trie_join import FINGERPRINT_BITS, find_spanning_edges
from threshery.runtime.scratch import checkpoint, stage

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42

_SHINGLE_BATCH_SIZE = (1 << 16) - 1


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash of a text column as a bigint.

    A bit is set if it is set in the XXH64 of more than half of the text's word shingles. ASCII
    letters are lower-cased, and repeated shingles count each time. A text with fewer words than a
    shingle is treated as one shingle. A null text, or one with no words, has fingerprint 0.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        fingerprints = [
            _compute_fingerprint(text, shingle_words)
            for text in to_utf8_bytes(texts.fill_null(""))
        ]
        return pa.array(fingerprints, pa.int64())

    return text_udf(compute_fingerprints, "bigint")(text)


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``.

    Fingerprints within Hamming distance ``max_distance`` are linked, and ``component_id`` is the
    smallest ``doc_id`` in the connected component. Null texts and texts with no words are grouped
    like any other duplicates. Duplicate rows are all returned. Rows with a null id are linked like
    the rest, and a component containing only such rows has a null ``component_id``.
    """
    grouped_df = _assign_groups(docs, shingle_words, max_distance)
    component_ids = grouped_df.groupBy("leader").agg(
        F.min("doc_id").alias("component_id")
    )
    joined_df = salted_join(grouped_df, component_ids, ["leader"], spread_by="slot")
    return joined_df.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per group of ``near_duplicate_groups``, with all its columns.

    The row with the smallest id is kept, and ties are broken by a hash of the text.
    """
    grouped_df = _assign_groups(docs, shingle_words, max_distance)
    keys_to_keep = grouped_df.groupBy("leader").agg(F.min("key").alias("key"))
    keyed_df = with_row_key(docs).dropDuplicates(["key"])
    return keyed_df.join(keys_to_keep, "key", "left_semi").select("row.*")


def _assign_groups(docs: DataFrame, shingle_words: int, max_distance: int) -> DataFrame:
    """Return each row's keys, fingerprint and ``leader``, its group's representative fingerprint."""
    fingerprints_df = stage(
        docs.select(
            "doc_id",
            row_key().alias("key"),
            simhash(text_or_empty(), shingle_words).alias("fingerprint"),
        ).withColumn("slot", F.monotonically_increasing_id())
    )
    distinct_fingerprints = checkpoint(fingerprints_df.select("fingerprint").distinct())
    components = connected_components(
        find_spanning_edges(distinct_fingerprints, max_distance)
    )
    joined_df = salted_join(
        fingerprints_df,
        components.toDF("fingerprint", "leader"),
        ["fingerprint"],
        "slot",
    )
    return checkpoint(
        joined_df.withColumn("leader", F.coalesce("leader", "fingerprint"))
    )


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted_words = (
        islice(words, start, None) for start in range(min(shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted_words, strict=False))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
    )
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, FINGERPRINT_BITS).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view(np.int64)[0])
