"""Exact text deduplication by a tree merge of sorted digest runs. No Python runs in tasks.

Each input partition is a run. Runs are merged ``fan_in`` at a time, as in a binomial tree of that
radix, until one remains. Every merge keeps one entry per text, holding the best row so far and the
number of copies, so large duplicate groups do not skew the shuffle. Each run is split into digest
ranges that are merged in parallel, so the root has the same parallelism as the leaves.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threshery.llm.corpus import WHITESPACE, with_row_key, row_key, text_or_empty
from threshery.llm.groups import salted_join
from threshery.runtime.scratch import stage_with_metrics

TextFunction = Callable[[Column], Column]

FAN_IN = 8

# Guard against digest collisions: entries with the same digest are merged only if their byte
# lengths and an independent checksum also match.
_DEDUP_KEY_COLUMNS = ["digest", "n_bytes", "checksum"]
_RANGE_PREFIX_BYTES = 3


def without_whitespace(text: Column) -> Column:
    """Remove all ASCII whitespace from the text."""
    for character in WHITESPACE:
        text = F.replace(text, F.lit(character))
    return text


def sha256(text: Column) -> Column:
    """Return the 32-byte SHA-256 digest of the UTF-8 encoded text."""
    return F.unhex(F.sha2(text, 256))


def exact_duplicate_groups(
    docs: DataFrame,
    normalise: TextFunction = without_whitespace,
    digest: TextFunction = sha256,
    fan_in: int = FAN_IN,
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``digest`` for every row.

    Rows with equal normalised text form a group, with null treated as empty. The row with the most
    code points in its original text is kept, with ties broken by smallest id, nulls last. Exactly
    one row per group is ``kept``, even among identical rows, which all count toward ``group_size``.
    """
    row_digests, root_run = _merge_digest_runs(docs, normalise, digest, fan_in)
    return salted_join(
        row_digests, root_run, _DEDUP_KEY_COLUMNS, spread_by="entry.slot"
    ).select(
        "entry.doc_id",
        F.col("best.doc_id").alias("keep_id"),
        F.col("copies").alias("group_size"),
        (F.col("entry.slot") == F.col("best.slot")).alias("kept"),
        "digest",
    )


def drop_exact_duplicates(
    docs: DataFrame, normalise: TextFunction = without_whitespace, fan_in: int = FAN_IN
) -> DataFrame:
    """Return the rows that ``exact_duplicate_groups`` marks as kept, with all their columns."""
    _, root_run = _merge_digest_runs(docs, normalise, sha256, fan_in)
    keyed_docs = with_row_key(docs).dropDuplicates(["key"])
    return keyed_docs.join(root_run.select("best.key"), "key", "left_semi").select(
        "row.*"
    )


def _merge_digest_runs(
    docs: DataFrame, normalise: TextFunction, digest: TextFunction, fan_in: int
) -> tuple[DataFrame, DataFrame]:
    """Return the staged per-row digests and the root run, with one entry per distinct text."""
    if fan_in < 2:
        raise ValueError("A merge needs at least two runs")
    # Structs compare field by field, so the minimum entry is the row to keep.
    entry = F.struct(
        (-F.length(text_or_empty())).alias("brevity"),
        row_key().alias("key"),
        F.monotonically_increasing_id().alias("slot"),
        "doc_id",
    )
    normalised = docs.select(
        entry.alias("entry"), normalise(text_or_empty()).alias("text")
    )
    row_digests, metrics = stage_with_metrics(
        normalised.select(
            F.spark_partition_id().alias("run"),
            digest(F.col("text")).alias("digest"),
            F.octet_length("text").alias("n_bytes"),
            F.xxhash64("text").alias("checksum"),
            "entry",
        ),
        last_run=F.max("run"),
    )

    runs = row_digests.groupBy("run", *_DEDUP_KEY_COLUMNS).agg(
        F.min("entry").alias("best"), F.count("*").alias("copies")
    )
    last_run = metrics.last_run or 0
    while last_run:
        runs = _merge_level(runs, fan_in)
        last_run = last_run // fan_in
    return row_digests.drop("run"), runs.drop("run")


def _merge_level(runs: DataFrame, fan_in: int) -> DataFrame:
    """Repartition by parent run and digest range, then merge the entries in digest order."""
    partition_keys = {
        "run": F.floor(F.col("run") / fan_in),
        "range": F.substring("digest", 1, _RANGE_PREFIX_BYTES),
    }
    return (
        runs.withColumns(partition_keys)
        .repartition(*partition_keys)
        .sortWithinPartitions(*partition_keys, *_DEDUP_KEY_COLUMNS)
        .groupBy(*partition_keys, *_DEDUP_KEY_COLUMNS)
        .agg(F.min("best").alias("best"), F.sum("copies").alias("copies"))
        .drop("range")
    )
