"""Score texts with a word-level probabilistic suffix tree (Ron, Singer and Tishby, 1996).

The tree holds variable-length contexts. A context is retained only if its next-word distribution
diverges from that of its shorter suffix, and each word is predicted from the longest matching
context. The root is a unigram model over the whole corpus, with add-one smoothing.

Training counts all text, one n-gram length per pass, and keys n-grams by 64-bit hashes. The minimum
count does not scale with corpus size, so the tree and the vocabulary are unbounded and both remain
DataFrames. Their most frequent entries are broadcast and the rest are scored through joins; both
paths give the same score. An entry that was rare in training may be very common in the scored
texts, so those joins salt hot keys. The larger the tree, the more n-grams miss the broadcast, so
they are shuffled as arrays instead of being exploded into one row each.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threshery.llm.batches import (
    TokenizedTexts,
    bounded_batches,
    to_list_array,
    slice_rows_by_size,
    split_words,
    slice_text_batches,
    to_utf8_bytes,
)
from threshery.llm.corpus import text_or_empty
from threshery.operators.joins import (
    BROADCAST_LIMIT_SETTING,
    DEFAULT_BROADCAST_LIMIT,
    Lookup,
    find_hot_keys,
    spread_join,
)
from threshery.runtime.scratch import stage, stage_with_metrics
from threshery.runtime.session import get_shuffle_partitions

# Words are never empty, so the empty string can mark the start and end of every text.
BOUNDARY_TOKEN = ""

_NOT_FOUND = -1
_SLICE_BYTES = 2 << 20
# Just under two slices, so that a batch of texts rarely produces a tiny third slice.
_BATCH_BYTES = 4_000_000
_ID_BITS = 32
# Longer words get their counts from the join. The tree still identifies them by hash key.
_BROADCAST_WORD_BYTES = 64
# The seed of Spark's ``xxhash64``, so that a word has the same key in DataFrames and in arrays.
_WORD_SEED = 42
# Approximate number of n-grams that a task aggregates or looks up at a time.
_BUCKET_ROWS = 1 << 19
_MAX_BLOOM_FILTER_CELLS = 1 << 21
_MOST_NUMBERED_KEYS = 1 << 20
_BUCKET_SCHEMA = "bucket bigint, key array<bigint>"
_NGRAM_PARTS = ["context", "suffix"]
_PARTIAL_COUNTS_SCHEMA = (
    "bucket bigint, count array<int>, "
    "context array<int>, context_key array<bigint>, suffix array<int>, suffix_key array<bigint>"
)
_NGRAMS_SCHEMA = "key bigint, context bigint, suffix bigint, count bigint"
_SCORE_SUMS_SCHEMA = "n_tokens bigint, n_known bigint, base_score double, score double"
_RARE_WORDS_SCHEMA = "rare_words array<struct<word: string, times: bigint>>"
_RARE_NGRAMS_SCHEMA = "rare_ngrams array<struct<key: bigint, times: bigint>>"


@dataclass(frozen=True, eq=False)
class SuffixTree:
    """A trained model. ``vocabulary`` holds every training ``word`` with its ``count``.

    ``states`` has one row per retained context. ``weights`` maps each n-gram ``key`` to the amount
    that one occurrence adds to a text's log10 probability under the root model.
    """

    vocabulary: DataFrame
    train_tokens: int
    distinct_tokens: int
    frequent_words: pa.Array
    frequent_counts: np.ndarray
    max_context: int
    states: DataFrame
    weights: DataFrame

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for each row.

        The tokens are the ASCII-lowercased words plus one end token; a null or empty text has only
        the end token. ``score`` is their log10 probability, and ``base_score`` is the same under
        the root model alone. Rows are scored independently, so null and duplicate ids are allowed.
        """
        texts = docs.select(
            F.col("doc_id").cast("bigint"), text_or_empty().alias("text")
        )
        row_id = F.monotonically_increasing_id()
        is_broadcast = _in_broadcast_set(self.weights, 16)
        with bounded_batches(docs.sparkSession, _BATCH_BYTES):
            partial_scores = stage(
                self._score_frequent(texts, is_broadcast).withColumn("slot", row_id)
            )

        rare_words = _skew_join(
            partial_scores.select("slot", F.inline("rare_words")),
            self.vocabulary,
            "word",
        )
        ngram_scores = _score_rare_ngrams(
            partial_scores.select("slot", "rare_ngrams"),
            self.weights.where(~is_broadcast),
        )
        sum_cols = ["known", "gain", "in_context"]
        rare_scores = (
            rare_words.selectExpr(
                "slot", "times AS known", "times * log10(count + 1) AS gain"
            )
            .unionByName(ngram_scores, allowMissingColumns=True)
            .groupBy("slot")
            .agg(*(F.sum(name).alias(name) for name in sum_cols))
        )
        return (
            partial_scores.join(rare_scores, "slot", "left")
            .fillna(0, sum_cols)
            .select(
                "doc_id",
                "n_tokens",
                (F.col("n_known") + F.col("known")).alias("n_known"),
                (F.col("base_score") + F.col("gain")).alias("base_score"),
                (F.col("score") + F.col("gain") + F.col("in_context")).alias("score"),
            )
        )

    def _score_frequent(self, texts: DataFrame, is_broadcast: Column) -> DataFrame:
        """Score texts using the broadcast entries, and list the words and n-grams needing a join."""
        root_total = self.train_tokens + self.distinct_tokens + 1
        max_context = self.max_context
        top_weights = (
            self.weights.where(is_broadcast)
            .select("key", "weight")
            .toArrow()
            .sort_by("key")
        )
        model_bc = texts.sparkSession.sparkContext.broadcast(
            (
                self.frequent_words,
                np.append(self.frequent_counts, 0),
                *(column.to_numpy() for column in top_weights.columns),
                _build_bloom_filter(self.weights),
            )
        )

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            words, counts, top_keys, weights, bloom_filter = model_bc.value
            for batch in slice_text_batches(batches, _SLICE_BYTES):
                tokens, is_target = _tokenize(batch["text"])
                word_ids = _find_indices(tokens.vocabulary, words)[tokens.codes]
                is_known, is_rare = (word_ids != _NOT_FOUND), (
                    word_ids == _NOT_FOUND
                ) & is_target
                n_tokens, n_known, base_score = (
                    np.bincount(tokens.rows, values * is_target)
                    for values in (
                        1,
                        is_known,
                        np.log10((counts[word_ids] + 1) / root_total),
                    )
                )
                ngrams = _bloom_filter_ngrams(
                    tokens, is_target, max_context, bloom_filter
                )
                indices = _find_sorted_indices(ngrams.vocabulary.to_numpy(), top_keys)[
                    ngrams.codes
                ]
                found = indices != _NOT_FOUND
                context_score = np.bincount(
                    ngrams.rows[found], weights[indices[found]], len(batch)
                )
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "n_tokens": n_tokens.astype(np.int64),
                        "n_known": n_known.astype(np.int64),
                        "base_score": base_score,
                        "score": base_score + context_score,
                        "rare_words": _count_tokens_by_text(
                            tokens, is_rare, "word", len(batch)
                        ),
                        "rare_ngrams": _count_tokens_by_text(
                            ngrams, ~found, "key", len(batch)
                        ),
                    }
                )

        return texts.mapInArrow(
            score_batches,
            f"doc_id bigint, {_SCORE_SUMS_SCHEMA}, {_RARE_WORDS_SCHEMA}, {_RARE_NGRAMS_SCHEMA}",
        )


def train_suffix_tree(
    docs: DataFrame,
    max_context: int = 3,
    min_count: int = 5,
    min_divergence: float = 0.01,
    discount: float = 0.75,
) -> SuffixTree:
    """Train on the full text of every row. Duplicate rows all count, and null is treated as empty.

    An n-gram is frequent if it occurs at least ``min_count`` times. A context is retained if the
    Kullback-Leibler divergence of its next-word distribution from its suffix's is at least
    ``min_divergence`` nats, or if a longer context backs off to it. ``discount`` is subtracted from
    the count of each frequent successor, and the remaining probability mass is distributed over
    all other words in proportion to their probability after the suffix.

    Empty input yields a model that treats every token as the unknown word, with probability 1.
    """
    if not 0 < discount < 1:
        raise ValueError("The discount must lie between 0 and 1")
    texts = docs.select(text_or_empty().alias("text"))
    with bounded_batches(docs.sparkSession, _BATCH_BYTES):
        vocabulary, metrics = stage_with_metrics(
            _sum_partial_counts(
                texts.mapInArrow(_count_words, "word string, count bigint")
            ),
            tokens=F.coalesce(F.sum("count"), F.lit(0)),
            distinct=F.count("*"),
        )
    frequent_words = vocabulary.where(F.col("count") >= min_count)
    short_words = frequent_words.where(F.octet_length("word") <= _BROADCAST_WORD_BYTES)
    words, counts = (
        short_words.where(_in_broadcast_set(short_words, _BROADCAST_WORD_BYTES + 16))
        .toArrow()
        .columns
    )

    unigrams = stage(frequent_words.selectExpr("xxhash64(word) AS key", "count"))
    levels = [unigrams]
    for length in range(1, max_context + 1):
        with bounded_batches(docs.sparkSession, _BATCH_BYTES):
            next_level = stage(
                _extend_frequent_ngrams(
                    texts, levels[-1], length, metrics.tokens, min_count
                )
            )
        levels.append(next_level.withColumn("is_longest", F.lit(length == max_context)))
    empty_ngrams = docs.sparkSession.createDataFrame(
        [], f"{_NGRAMS_SCHEMA}, is_longest boolean"
    ).limit(0)
    ngrams = reduce(DataFrame.union, levels[1:], empty_ngrams)

    smoothing = _Smoothing(discount, metrics.tokens + metrics.distinct + 1)
    unigrams = unigrams.withColumn("suffix_count", F.lit(metrics.tokens))
    successors = stage(_with_suffix_counts(unigrams, ngrams))
    contexts = stage(
        _evaluate_context_divergence(unigrams, successors, smoothing, min_divergence)
    )
    states = stage(_prune_contexts(contexts, max_context))
    return SuffixTree(
        vocabulary,
        metrics.tokens,
        metrics.distinct,
        words.combine_chunks(),
        counts.to_numpy(),
        max_context,
        states.select("context", "total", "log_backoff"),
        stage(_compute_ngram_weights(successors, states, smoothing)),
    )


def _tokenize(texts: pa.Array) -> tuple[TokenizedTexts, np.ndarray]:
    """Return each text's words padded with boundary tokens, and a mask excluding start tokens."""
    vocabulary, word_codes, word_rows = split_words(pc.ascii_lower(texts))
    rows = np.repeat(
        np.arange(len(texts)), np.bincount(word_rows, minlength=len(texts)) + 2
    )
    codes = np.full(len(rows), len(vocabulary))
    codes[np.arange(len(word_codes)) + 2 * word_rows + 1] = word_codes
    vocabulary = pa.concat_arrays(
        [vocabulary, pa.array([BOUNDARY_TOKEN], vocabulary.type)]
    )
    return TokenizedTexts(vocabulary, codes, rows), np.diff(rows, prepend=-1) == 0


def _count_tokens_by_text(
    tokens: TokenizedTexts, mask: np.ndarray, field_name: str, n_texts: int
) -> pa.ListArray:
    """List each text's distinct tokens selected by ``mask``, with their counts in ``times``."""
    packed_ids = tokens.rows[mask] << _ID_BITS | tokens.codes[mask]
    unique_ids, counts = np.unique(packed_ids, return_counts=True)
    rows, codes = np.divmod(unique_ids, 1 << _ID_BITS)
    token_counts = pa.StructArray.from_arrays(
        [tokens.vocabulary.take(codes), counts], [field_name, "times"]
    )
    return to_list_array(token_counts, np.bincount(rows, minlength=n_texts))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches, _SLICE_BYTES):
        tokens, is_target = _tokenize(batch["text"])
        counts = np.bincount(tokens.codes[is_target])
        yield pa.record_batch({"word": tokens.vocabulary, "count": counts})


def _extend_frequent_ngrams(
    texts: DataFrame,
    frequent_ngrams: DataFrame,
    length: int,
    n_tokens: int,
    min_count: int,
) -> DataFrame:
    """Find the frequent n-grams of ``length + 1`` words, given those of ``length`` words.

    ``context`` is the key of an n-gram without its last word, and ``suffix`` without its first.
    An n-gram can only be frequent if both parts are, so no others need counting. Partial counts are
    shuffled as arrays, one per key bucket, which is far cheaper than one row per n-gram. The most
    frequent parts are dictionary-encoded as indices, which are half the width of their keys.
    """
    broadcast = texts.sparkSession.sparkContext.broadcast
    bloom_filter_bc = broadcast(_build_bloom_filter(frequent_ngrams))
    top_keys_bc = broadcast(_collect_top_keys(frequent_ngrams))
    n_buckets = max(get_shuffle_partitions(texts), math.ceil(n_tokens / _BUCKET_ROWS))

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, _SLICE_BYTES):
            part_keys, pairs = _count_adjacent_pairs(
                batch["text"], length, bloom_filter_bc.value
            )
            yield _encode_partial_counts(part_keys, pairs, top_keys_bc.value, n_buckets)

    def aggregate_bucket(bucket: pa.Table) -> pa.Table:
        part_keys = {
            part: _decode_part_keys(bucket, part, top_keys_bc.value)
            for part in _NGRAM_PARTS
        }
        partial_counts = pa.table(
            {**part_keys, "count": pc.list_flatten(bucket["count"])}
        )
        sums = partial_counts.group_by(_NGRAM_PARTS, use_threads=False).aggregate(
            [("count", "sum")]
        )
        sums = sums.filter(pc.greater_equal(sums["count_sum"], min_count))
        context, suffix, counts = (
            sums[name].to_numpy() for name in (*_NGRAM_PARTS, "count_sum")
        )
        keys = _combine_keys(context, suffix)
        return pa.table(
            [keys, context, suffix, counts], ["key", *_NGRAM_PARTS, "count"]
        )

    return (
        texts.mapInArrow(count_pairs, _PARTIAL_COUNTS_SCHEMA)
        .groupBy("bucket")
        .applyInArrow(aggregate_bucket, _NGRAMS_SCHEMA)
    )


def _collect_top_keys(frequent_ngrams: DataFrame) -> np.ndarray:
    """Collect a bounded number of the most frequent keys, sorted by key."""
    top_ngrams = frequent_ngrams.where(
        _in_broadcast_set(frequent_ngrams, 8, _MOST_NUMBERED_KEYS)
    )
    return np.sort(top_ngrams.select("key").toArrow()["key"].to_numpy())


def _count_adjacent_pairs(
    texts: pa.Array, length: int, bloom_filter: np.ndarray
) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Return the n-gram keys that pass the Bloom filter, and the ``count`` of each adjacent pair.

    A pair's ``context`` and ``suffix`` are indices into those keys. Pairs are sorted by both.
    """
    keys, rows = next(islice(_iter_ngram_keys(_tokenize(texts)[0]), length - 1, None))
    candidates = np.flatnonzero(_might_contain(keys, bloom_filter))
    is_adjacent = (np.diff(candidates) == 1) & (np.diff(rows[candidates]) == 0)
    keys, codes = np.unique(keys[candidates], return_inverse=True)
    pairs, counts = np.unique(
        (codes[:-1] << _ID_BITS | codes[1:])[is_adjacent], return_counts=True
    )
    context, suffix = (
        part.astype(np.int32) for part in np.divmod(pairs, 1 << _ID_BITS)
    )
    return keys, {
        "context": context,
        "suffix": suffix,
        "count": counts.astype(np.int32),
    }


def _encode_partial_counts(
    keys: np.ndarray, pairs: dict[str, np.ndarray], top_keys: np.ndarray, n_buckets: int
) -> pa.RecordBatch:
    """Pack pairs into one row per bucket. Only parts missing from ``top_keys`` store a full key.

    Pairs keep their order within a bucket, so equal contexts form runs, which compress well.
    """
    bucket_ids = (
        _combine_keys(keys[pairs["context"]], keys[pairs["suffix"]]) % n_buckets
    )
    buckets, sizes = np.unique(bucket_ids, return_counts=True)
    order = pc.sort_indices(bucket_ids).to_numpy()
    rows = np.repeat(np.arange(len(sizes)), sizes)
    indices = _find_sorted_indices(keys, top_keys).astype(np.int32)
    columns = {"bucket": buckets, "count": to_list_array(pairs["count"][order], sizes)}
    for part in _NGRAM_PARTS:
        codes = pairs[part][order]
        missing = indices[codes] == _NOT_FOUND
        n_missing = np.bincount(rows[missing], minlength=len(sizes))
        columns[part] = to_list_array(indices[codes], sizes)
        columns[f"{part}_key"] = to_list_array(keys[codes[missing]], n_missing)
    return pa.record_batch(columns)


def _decode_part_keys(
    partial_counts: pa.Table, part: str, top_keys: np.ndarray
) -> np.ndarray:
    """Decode each pair's context or suffix key, whether stored as an index or in full."""
    indices = pc.list_flatten(partial_counts[part]).to_numpy()
    keys = np.empty(len(indices), np.int64)
    missing = indices == _NOT_FOUND
    keys[~missing] = top_keys[indices[~missing]]
    keys[missing] = pc.list_flatten(partial_counts[f"{part}_key"]).to_numpy()
    return keys


def _iter_ngram_keys(tokens: TokenizedTexts) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For n = 1, 2, ..., yield all n-gram keys in text order, with the row index of each."""
    hashes = map(
        xxhash.xxh64_intdigest, to_utf8_bytes(tokens.vocabulary), repeat(_WORD_SEED)
    )
    keys = np.fromiter(hashes, np.uint64).view(np.int64)[tokens.codes]
    rows = tokens.rows
    while True:
        yield keys, rows
        same_text = rows[:-1] == rows[1:]
        keys = _combine_keys(keys[:-1], keys[1:])[same_text]
        rows = rows[1:][same_text]


def _combine_keys(contexts: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """Hash context and suffix keys into n-gram keys, using SplitMix64-style mixing."""
    keys = contexts.view(np.uint64) * 0x9E3779B97F4A7C15
    keys = (keys ^ keys >> 32) + suffixes.view(np.uint64)
    keys = (keys ^ keys >> 30) * 0xBF58476D1CE4E5B9
    keys = (keys ^ keys >> 27) * 0x94D049BB133111EB
    return (keys ^ keys >> 31).view(np.int64)


def _build_bloom_filter(df: DataFrame) -> np.ndarray:
    """Build a size-capped Bloom filter over ``key``. False positives only cost extra work."""
    cells = np.zeros(min(df.count() // 2 + 1, _MAX_BLOOM_FILTER_CELLS), np.int64)
    cell_index = F.pmod(F.shiftright("key", 12), F.lit(len(cells)))
    bits = F.expr(
        "shiftleft(1L, int(key & 63)) | shiftleft(1L, int(shiftright(key, 6) & 63))"
    )
    indices, values = df.groupBy(cell_index).agg(F.bit_or(bits)).toArrow().columns
    cells[indices.to_numpy()] = values.to_numpy()
    return cells


def _might_contain(keys: np.ndarray, bloom_filter: np.ndarray) -> np.ndarray:
    bits = 1 << (keys & 63) | 1 << (keys >> 6 & 63)
    return bloom_filter[(keys >> 12) % len(bloom_filter)] & bits == bits


def _bloom_filter_ngrams(
    tokens: TokenizedTexts,
    is_target: np.ndarray,
    max_context: int,
    bloom_filter: np.ndarray,
) -> TokenizedTexts:
    """Return n-grams of all lengths that pass the Bloom filter, with their keys as the vocabulary.

    The start and end tokens share a key, so the end token accounts for the start-of-text context.
    """
    keys_by_length = _iter_ngram_keys(tokens)
    keys, rows = next(keys_by_length)
    is_candidate = _might_contain(keys, bloom_filter) & is_target
    candidates = [(keys[is_candidate], rows[is_candidate])]
    for keys, rows in islice(keys_by_length, max_context):
        is_candidate = _might_contain(keys, bloom_filter)
        candidates.append((keys[is_candidate], rows[is_candidate]))
    keys, rows = map(np.concatenate, zip(*candidates, strict=True))
    unique_keys, codes = np.unique(keys, return_inverse=True)
    return TokenizedTexts(pa.array(unique_keys), codes, rows)


def _find_indices(values: pa.Array, lookup: pa.Array) -> np.ndarray:
    """Find each distinct value's index in ``lookup``, hashing only the smaller ``values`` array."""
    value_indices = pc.index_in(lookup, values).fill_null(len(values)).to_numpy()
    indices = np.full(len(values) + 1, _NOT_FOUND)
    indices[value_indices] = np.arange(len(lookup))
    return indices[:-1]


def _find_sorted_indices(values: np.ndarray, sorted_lookup: np.ndarray) -> np.ndarray:
    if not len(sorted_lookup):
        return np.full(len(values), _NOT_FOUND)
    indices = np.searchsorted(sorted_lookup, values)
    return np.where(
        sorted_lookup.take(indices, mode="clip") == values, indices, _NOT_FOUND
    )


def _sum_partial_counts(partial_counts: DataFrame) -> DataFrame:
    return partial_counts.groupBy(partial_counts.columns[0]).agg(
        F.sum("count").alias("count")
    )


def _skew_join(df: DataFrame, lookup_df: DataFrame, join_key: str) -> DataFrame:
    return spread_join(df, lookup_df, [join_key], find_hot_keys(df, [join_key]))


def _score_rare_ngrams(texts: DataFrame, weights: DataFrame) -> DataFrame:
    """Return partial ``in_context`` sums of the weights of each ``slot``'s ``rare_ngrams``.

    N-grams are joined to weights by key bucket. A skewed bucket, such as one with a hot key, is
    salted and its weights are replicated, so each copy serves about ``_BUCKET_ROWS`` lookups.
    """
    bucket_size = _BUCKET_ROWS
    n_buckets = weights.count() // bucket_size + 1

    def bucket_occurrences(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_rows_by_size(
                pc.list_value_length(batch["rare_ngrams"]), bucket_size // 4
            ):
                row_ids, ngrams = batch[row_slice].columns
                keys, counts = ngrams.flatten().flatten()
                row_ids = np.repeat(
                    row_ids.to_numpy(), ngrams.value_lengths().to_numpy()
                )
                occurrences = pa.record_batch(
                    {"key": keys, "times": counts, "slot": row_ids}
                )
                yield _bucket_by_key(occurrences, n_buckets)

    def bucket_weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_bucket_by_key(batch, n_buckets) for batch in batches)

    occurrences = texts.mapInArrow(
        bucket_occurrences, f"{_BUCKET_SCHEMA}, times array<long>, slot array<long>"
    )
    weight_lookup = weights.select("key", "weight")
    weight_lookup = weight_lookup.mapInArrow(
        bucket_weights, f"{_BUCKET_SCHEMA}, weight array<double>"
    )
    salt_counts = occurrences.groupBy("bucket").agg(
        F.ceil(F.sum(F.size("key")) / bucket_size).alias("copies")
    )
    combined = occurrences.unionByName(
        weight_lookup.withColumnRenamed("key", "known"), allowMissingColumns=True
    )
    salt_expr = "if(slot IS NULL, sequence(0L, copies - 1), array(pmod(xxhash64(slot[0]), copies)))"
    salted = (
        Lookup.of(salt_counts, ["bucket"])
        .join(combined)
        .withColumn("_salt", F.explode(F.expr(salt_expr)))
    )
    return salted.groupBy("bucket", "_salt").applyInArrow(
        _sum_bucket_weights, "slot long, in_context double"
    )


def _bucket_by_key(entries: pa.RecordBatch, n_buckets: int) -> pa.RecordBatch:
    """Group entries into one row per key ``bucket``, collecting each column into an array."""
    bucket_ids = entries["key"].to_numpy() % n_buckets
    buckets, sizes = np.unique(bucket_ids, return_counts=True)
    sorted_entries = entries.take(bucket_ids.argsort(stable=True))
    list_columns = [to_list_array(values, sizes) for values in sorted_entries.columns]
    return pa.record_batch([buckets, *list_columns], ["bucket", *entries.column_names])


def _sum_bucket_weights(bucket: pa.Table) -> pa.Table:
    names = ("key", "times", "slot", "known", "weight")
    keys, counts, row_ids, weight_keys, weights = (
        pc.list_flatten(bucket[n]).to_numpy() for n in names
    )
    order = weight_keys.argsort()
    indices = _find_sorted_indices(keys, weight_keys[order])
    found = indices != _NOT_FOUND
    row_ids, codes = np.unique(row_ids[found], return_inverse=True)
    sums = np.bincount(codes, counts[found] * weights[order[indices[found]]])
    return pa.table({"slot": row_ids, "in_context": sums.astype(np.float64)})


def _in_broadcast_set(
    df: DataFrame, row_bytes: int, max_rows: float = math.inf
) -> Column:
    """Return a predicate for the rows with the highest ``count`` that fit the broadcast limit."""
    limit = df.sparkSession.conf.get(BROADCAST_LIMIT_SETTING, None)
    capacity = min(int(limit or DEFAULT_BROADCAST_LIMIT) // row_bytes, max_rows)
    # Safe to collect: counts that sum to n have fewer than sqrt(2n) distinct values.
    histogram = df.groupBy("count").agg(F.count("*").alias("rows")).toArrow()
    counts, n_rows = histogram.sort_by([("count", "descending")]).columns
    excluded_counts = counts.to_numpy()[np.cumsum(n_rows.to_numpy()) > capacity]
    return F.col("count") > int(excluded_counts.max(initial=0))


@dataclass(frozen=True)
class _Smoothing:
    """Smoothed total probability of ``n`` frequent successors, given their summed counts."""

    discount: float
    root_total: int

    def after_context(self, n: Column | int = 1) -> Column:
        return (F.col("count") - n * self.discount) / F.col("total")

    def after_suffix(self, n: Column | int = 1) -> Column:
        count = F.col("suffix_count")
        discounted = (count - n * self.discount) / F.col("suffix_total")
        return F.when(F.col("is_word"), (count + n) / self.root_total).otherwise(
            discounted
        )


def _get_extendable_ngrams(unigrams: DataFrame, ngrams: DataFrame) -> DataFrame:
    """Return the unigrams and n-grams that can be the context or suffix of a longer n-gram."""
    return ngrams.where("NOT is_longest").unionByName(
        unigrams, allowMissingColumns=True
    )


def _with_suffix_counts(unigrams: DataFrame, ngrams: DataFrame) -> DataFrame:
    """Add each n-gram's ``suffix_count``."""
    suffixes = _get_extendable_ngrams(unigrams, ngrams).selectExpr(
        "key AS suffix", "count AS suffix_count"
    )
    return _skew_join(ngrams, suffixes, "suffix")


def _evaluate_context_divergence(
    unigrams: DataFrame,
    successors: DataFrame,
    smoothing: _Smoothing,
    min_divergence: float,
) -> DataFrame:
    """Test each context's KL divergence over its frequent successors, pooling all other words.

    Successors are aggregated before the join with their context's ``total``, so the join is
    one-to-one and frequent contexts cause no skew.
    """
    count = F.col("count")
    suffix_count = F.col("suffix_count")
    total = F.col("total")
    suffix_total = F.col("suffix_total")
    sums = successors.groupBy("context").agg(
        F.count("*").alias("n"),
        F.sum(count * F.log(count / suffix_count)).alias("log_ratios"),
        F.sum(count).alias("count"),
        F.sum(suffix_count).alias("suffix_count"),
    )
    totals = _get_extendable_ngrams(unigrams, successors).selectExpr(
        "key AS context",
        "suffix AS parent",
        "count AS total",
        "suffix_count AS suffix_total",
    )

    frequent_term = (F.col("log_ratios") - count * F.log(total / suffix_total)) / total
    other_prob = (total - count) / total
    suffix_other_prob = (suffix_total - suffix_count) / suffix_total
    other_term = F.when(
        total > count, other_prob * F.log(other_prob / suffix_other_prob)
    ).otherwise(0)
    # Clamp at zero, since rounding errors can make a zero divergence slightly negative.
    divergence = F.greatest(frequent_term + other_term, F.lit(0))
    backoff = (1 - smoothing.after_context(F.col("n"))) / (
        1 - smoothing.after_suffix(F.col("n"))
    )
    return sums.join(totals.hint("merge"), "context").select(
        *totals.columns,
        F.isnull("parent").alias("is_word"),
        (divergence >= min_divergence).alias("diverges"),
        F.log10(backoff).alias("log_backoff"),
    )


def _prune_contexts(contexts: DataFrame, max_context: int) -> DataFrame:
    """Keep the contexts that diverge, and the shorter contexts that they back off to."""
    retained = diverging = contexts.where("diverges")
    for _ in range(max_context - 1):
        parent_keys = retained.select(F.col("parent").alias("context")).distinct()
        parents = contexts.where("NOT diverges").join(parent_keys, "context")
        retained = diverging.unionByName(parents)
    return retained.drop("parent", "diverges")


def _compute_ngram_weights(
    successors: DataFrame, states: DataFrame, smoothing: _Smoothing
) -> DataFrame:
    """Compute weights that express longest-context prediction as a sum over a text's n-grams.

    Each occurrence of a state adds its back-off weight. A frequent successor cancels that weight
    and replaces the probability given the state's suffix with the probability given the state.
    """
    gain = F.log10(smoothing.after_context() / smoothing.after_suffix()) - F.col(
        "log_backoff"
    )
    successor_weights = _skew_join(successors, states, "context").select(
        "key", "count", gain.alias("weight")
    )
    terms = successor_weights.union(states.select("context", "total", "log_backoff"))
    return terms.groupBy("key").agg(
        F.max("count").alias("count"), F.sum("weight").alias("weight")
    )
