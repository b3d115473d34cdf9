"""Text quality scoring with logistic regression on hashed word n-grams.

The model is trained with FTRL-Proximal (McMahan et al., 2013), an online method with per-feature
learning rates, whose L1 penalty leaves most weights at exactly zero. Training runs on shards of
the examples in parallel, and Spark averages their updates after each epoch.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threshery.llm.batches import (
    split_words,
    slice_text_batches,
    text_udf,
    to_utf8_bytes,
)
from threshery.llm.corpus import text_or_empty
from threshery.runtime.scratch import checkpoint, checkpoint_with_metrics

_BIAS_BUCKET = 0
_REPEATED_WORD_HASH = np.uint64(1)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class HashedNgramVectorizer:
    """Converts texts to sparse vectors of their hashed 1- to ``max_order``-grams.

    Words are lower-cased, and a run of punctuation counts as a separate word. A word equal to the
    previous one maps to a special token, so consecutive repeats are detected whatever the word.
    """

    bucket_bits: int = 18
    max_order: int = 2

    @property
    def buckets(self) -> int:
        """The number of hash buckets, which is the vector dimension."""
        return 1 << self.bucket_bits

    def vectors(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the row, bucket and value of every non-zero entry (COO format), sorted by row.

        Each value is the square root of the bucket's relative n-gram frequency, so vectors have
        unit L2 norm. The exception is the bias bucket, which is set to the constant 1.
        """
        normalised = pc.replace_substring_regex(
            pc.ascii_lower(texts), "[[:punct:]]+", r" \0 "
        )
        vocabulary, codes, rows = split_words(normalised)
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, to_utf8_bytes(vocabulary)), np.uint64
        )[codes]
        word_hashes[1:][
            (codes[1:] == codes[:-1]) & (rows[1:] == rows[:-1])
        ] = _REPEATED_WORD_HASH

        entry_keys = [np.arange(len(texts)) << self.bucket_bits | _BIAS_BUCKET]
        ngram_hashes = np.zeros(len(word_hashes) + 1, np.uint64)
        for offset in range(self.max_order):
            ngram_hashes = (ngram_hashes[:-1] + word_hashes[offset:]) * _HASH_MULTIPLIER
            buckets = (ngram_hashes >> np.uint64(64 - self.bucket_bits)).astype(
                np.int64
            )
            within_text = rows[offset:] == rows[: len(ngram_hashes)]
            entry_keys.append(
                (rows[offset:] << self.bucket_bits | buckets)[within_text]
            )

        unique_keys, counts = np.unique(np.concatenate(entry_keys), return_counts=True)
        rows = unique_keys >> self.bucket_bits
        buckets = unique_keys & (self.buckets - 1)
        values = np.sqrt(counts / np.bincount(rows, counts)[rows])
        return rows, buckets, np.where(buckets == _BIAS_BUCKET, 1.0, values)


@dataclass(frozen=True)
class FtrlOptimiser:
    """FTRL-Proximal optimiser.

    Each feature's state is its adjusted gradient sum ``z`` and its sum of squared gradients ``n``.
    The learning rate ``alpha`` is high because the entries of a unit-norm n-gram vector are small.
    """

    alpha: float = 20.0
    beta: float = 1.0
    l1: float = 0.1
    l2: float = 0.001

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Return the weights that minimise the cumulative regularised loss."""
        thresholded_z = np.sign(z) * np.maximum(np.abs(z) - self.l1, 0)
        return -thresholded_z / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)

    def learn(
        self, state: np.ndarray, buckets: np.ndarray, values: np.ndarray, label: int
    ) -> None:
        """Update ``state``, an array of ``z`` and ``n``, in place with one training example."""
        z, n = state[:, buckets]
        weights = self.weights(z, n)
        gradient = (_sigmoid((weights * values).sum()) - label) * values
        new_n = n + gradient**2
        sigma = (np.sqrt(new_n) - np.sqrt(n)) / self.alpha
        state[:, buckets] = z + gradient - sigma * weights, new_n


@dataclass(frozen=True, eq=False)
class QualityClassifier:
    """A trained model with one weight per hash bucket, regardless of corpus size."""

    features: HashedNgramVectorizer
    weights: np.ndarray

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id`` and ``score``, the predicted probability of label 1.

        Rows are scored independently on their full text without a shuffle, so null and duplicate
        ids have no effect. A null or empty text is scored by the bias term alone.
        """
        vectorizer = self.features
        broadcast_weights = docs.sparkSession.sparkContext.broadcast(self.weights)

        def predict(texts: pa.Array) -> pa.Array:
            rows, buckets, values = vectorizer.vectors(texts)
            return pa.array(
                _sigmoid(np.bincount(rows, broadcast_weights.value[buckets] * values))
            )

        return docs.select(
            "doc_id", text_udf(predict, "double")(text_or_empty()).alias("score")
        )


def train_classifier(
    docs: DataFrame,
    labels: DataFrame,
    vectorizer: HashedNgramVectorizer = HashedNgramVectorizer(),
    optimiser: FtrlOptimiser = FtrlOptimiser(),
    max_examples: int = 40_000,
    shard_examples: int = 5_000,
    epochs: int = 3,
    seed: int = 0,
) -> QualityClassifier:
    """Train a classifier on the documents that ``labels`` (``doc_id``, ``label``) marks as 0 or 1.

    At most ``max_examples`` labels are used, sampled by a hash of the id. This bounds the broadcast
    size, so the corpus is read once and never shuffled. The model does not depend on the input
    partitioning.

    Labels with any other value, a null id or no matching document are ignored. Duplicate labels
    count once, and an id with both labels is an example of each class. Each label yields one
    example: if several rows share its id, the last text in code point order is used. With no
    examples, every score is 0.5.
    """
    valid_labels = labels.where(F.col("doc_id").isNotNull() & F.col("label").isin(0, 1))
    distinct_labels = valid_labels.select(
        "doc_id", F.col("label").cast("int")
    ).distinct()
    distinct_labels = distinct_labels.withColumn(
        "draw", F.xxhash64(F.lit(seed), "doc_id")
    )
    sampled_labels, metrics = checkpoint_with_metrics(
        distinct_labels.orderBy("draw", "label").limit(max_examples),
        examples=F.count("*"),
    )
    shards = checkpoint(
        _build_training_examples(docs, sampled_labels)
        .repartition(max(math.ceil(metrics.examples / shard_examples), 1), "draw")
        .sortWithinPartitions("draw", "label")
        .select("text", "label")
    )

    state = np.zeros((2, vectorizer.buckets))
    for _ in range(epochs):
        state = state + _compute_mean_update(shards, state, vectorizer, optimiser)
    return QualityClassifier(vectorizer, optimiser.weights(*state))


def _build_training_examples(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Join one text to each label, so duplicate ids cannot skew a shard or exceed the limit."""
    examples = docs.select("doc_id", text_or_empty().alias("text")).join(
        F.broadcast(labels), "doc_id"
    )
    grouped = examples.groupBy("draw", "label")
    # The duplicate check reads only the ids, and usually avoids shuffling the texts.
    if grouped.count().where(F.col("count") > 1).isEmpty():
        return examples
    return grouped.agg(F.max("text").alias("text"))


def _compute_mean_update(
    shards: DataFrame,
    state: np.ndarray,
    vectorizer: HashedNgramVectorizer,
    optimiser: FtrlOptimiser,
) -> np.ndarray:
    """Train for one epoch on each shard and return the state delta, averaged over the shards."""
    broadcast_state = shards.sparkSession.sparkContext.broadcast(state)

    def train_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_state = broadcast_state.value.copy()
        for batch in slice_text_batches(batches):
            rows, buckets, values = vectorizer.vectors(batch["text"])
            bounds = pairwise(np.searchsorted(rows, np.arange(len(batch) + 1)))
            for (start, end), label in zip(
                bounds, batch["label"].to_numpy(), strict=True
            ):
                optimiser.learn(
                    local_state, buckets[start:end], values[start:end], label
                )
        z, n = local_state - broadcast_state.value
        changed = np.flatnonzero((z != 0) | (n != 0))
        yield pa.record_batch({"bucket": changed, "z": z[changed], "n": n[changed]})

    delta_sums = (
        shards.mapInArrow(train_shard, "bucket bigint, z double, n double")
        .groupBy("bucket")
        .agg(F.sum("z"), F.sum("n"), F.count("*"))
        .toArrow()
    )
    broadcast_state.destroy()
    buckets, z, n, shard_counts = (column.to_numpy() for column in delta_sums.columns)
    update = np.zeros_like(state)
    # Every non-empty shard updates the bias, so the maximum count is the number of such shards.
    update[:, buckets] = np.stack([z, n]) / shard_counts.max(initial=1)
    return update


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margin / 2)
