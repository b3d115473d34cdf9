"""Mix sources according to target weights using weighted fair queueing.

Each source is a queue of its documents, reshuffled for each epoch. A document's virtual finish
time is the queue's cumulative word count through that document, divided by the source's target.
Ordering by finish time keeps the sources in proportion throughout the mix, which is truncated at
the word budget.

Planning uses only document sizes. Running totals are computed with range sorts, so a source may
hold any share of the corpus, and there may be any number of sources.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threshery.functions.columns import array_literal, case_when
from threshery.llm.corpus import WORD_PATTERN, with_row_key, row_key, text_or_empty
from threshery.llm.groups import find_hot_row_keys, join_by_row_key
from threshery.operators.joins import Lookup
from threshery.operators.numbering import with_position, with_preceding_sums
from threshery.runtime.scratch import checkpoint_with_metrics, stage
from threshery.runtime.session import get_shuffle_partitions

# Adds a ``weight`` column to a DataFrame with one ``(source, source_size)`` row per source.
Weighting = Callable[[DataFrame], DataFrame]


def named_weights(weights: Mapping[str | None, float]) -> Weighting:
    """Assign weights by source name. Unlisted sources are excluded from the mix."""
    _validate_weights(list(weights.values()))

    def assign_weights(sources: DataFrame) -> DataFrame:
        cases = [
            (F.col("source").eqNullSafe(name), F.lit(w)) for name, w in weights.items()
        ]
        return sources.withColumn("weight", case_when(cases, F.lit(0)).cast("double"))

    return assign_weights


def cyclic_weights(cycle: Sequence[float]) -> Weighting:
    """Assign weights round-robin to sources in code point order, with the null source last."""
    _validate_weights(cycle)

    def assign_weights(sources: DataFrame) -> DataFrame:
        numbered = with_position(sources, [F.asc_nulls_last("source")])
        cycle_idx = ((F.col("position") - 1) % len(cycle)).cast("int")
        return numbered.withColumn(
            "weight", array_literal(cycle, "double")[cycle_idx]
        ).drop("position")

    return assign_weights


@dataclass(frozen=True, eq=False)
class Mix:
    """A sampling plan specifying which corpus rows are included, how often and in what order."""

    docs: DataFrame
    sizes: DataFrame
    targets: Lookup
    schedule: DataFrame
    budget: float

    def usage(self) -> DataFrame:
        """Return each input row's ``size``, source statistics and number of words ``taken``."""
        sample_counts = self.schedule.groupBy("slot").agg(F.count("*").alias("served"))
        copies = F.coalesce("served", F.lit(0))
        return self.targets.join(self.sizes.join(sample_counts, "slot", "left")).select(
            "doc_id",
            "size",
            "source_size",
            "target",
            (copies * F.col("size")).alias("taken"),
            copies.alias("copies"),
            "source",
        )

    def documents(self) -> DataFrame:
        """Return the sampled rows in schedule order, once per time sampled, with all columns."""
        keyed_docs = with_row_key(self.docs, "source").dropDuplicates(["key"])
        scheduled_keys = self.schedule.select("key", "words_before")
        sampled_docs = join_by_row_key(
            scheduled_keys, keyed_docs, find_hot_row_keys(self.sizes)
        )
        # The range bounds are known, which avoids a global sort's sampling pass over the texts.
        num_partitions = get_shuffle_partitions(sampled_docs)
        partition_id = (
            F.col("words_before") / max(self.budget, 1) * num_partitions
        ).cast("int")
        partitioned = sampled_docs.repartitionById(num_partitions, partition_id)
        return partitioned.sortWithinPartitions("words_before").select("row.*")


def mix_sources(
    docs: DataFrame,
    weighting: Weighting,
    budget_share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> Mix:
    """Plan a mix with a budget of ``budget_share`` times the corpus word count.

    The budget is allocated by weight. Each target is capped at ``max_epochs`` times its source's
    size, and the excess is redistributed to the other sources. Documents are never split, so the
    mix ends less than one document short of the budget. The result depends on the seed, but not on
    the input's partitioning.

    A null ``source`` is treated like any other source. Rows without words are never sampled. Each
    row is queued independently, even if its id is null or duplicated; rows with the same id, source
    and text are interchangeable in ``documents``.
    """
    if budget_share < 0 or max_epochs < 1:
        raise ValueError("Need a budget that is not negative, and at least one epoch")
    sizes = stage(
        docs.select(
            "doc_id",
            F.col("source").cast("string"),
            row_key("source").alias("key"),
            F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN))
            .cast("bigint")
            .alias("size"),
            F.monotonically_increasing_id().alias("slot"),
        )
    )
    sources, corpus_metrics = checkpoint_with_metrics(
        sizes.groupBy("source").agg(F.sum("size").alias("source_size")),
        size=F.sum("source_size"),
    )
    budget = (corpus_metrics.size or 0) * budget_share
    targets = Lookup.of(
        _with_source_targets(weighting(sources), budget, max_epochs), ["source"]
    )

    finish_times = _compute_finish_times(targets.join(sizes), max_epochs, seed)
    timeline = with_preceding_sums(
        finish_times, ["finish", "place"], {"words_before": "size"}
    )
    schedule = timeline.where(
        F.col("words_before") + F.col("size") <= math.floor(budget)
    )
    return Mix(
        docs, sizes, targets, schedule.select("slot", "key", "words_before"), budget
    )


def _with_source_targets(
    sources: DataFrame, budget: float, max_epochs: int
) -> DataFrame:
    """Add each source's ``target`` and its ``queue_start`` offset in the concatenated queues.

    Sources are exhausted in order of supply per unit weight. Each source gives a candidate rate of
    words per unit weight by assuming that all earlier sources are exhausted and the rest share the
    remaining budget. The correct rate is the largest candidate.
    """
    weight = F.col("weight")
    supply = F.when(weight > 0, F.col("source_size") * max_epochs).otherwise(0)
    sort_keys = [F.try_divide("supply", "weight"), "source"]
    sum_columns = {"queue_start": "supply", "weight_before": "weight"}
    ordered, totals = checkpoint_with_metrics(
        with_preceding_sums(
            sources.withColumn("supply", supply), sort_keys, sum_columns
        ),
        weight=F.sum("weight"),
    )
    remaining_weight = F.greatest((totals.weight or 0) - F.col("weight_before"), weight)
    candidate_rate = F.when(
        weight > 0, (budget - F.col("queue_start")) / remaining_weight
    )
    words_per_weight = ordered.agg(F.max(candidate_rate)).first()[0] or 0.0
    target = F.least(weight * words_per_weight, F.col("supply"))
    return ordered.select(
        "source", "source_size", "queue_start", target.alias("target")
    )


def _compute_finish_times(df: DataFrame, max_epochs: int, seed: int) -> DataFrame:
    """Return one entry per row and epoch, with a virtual ``finish`` time and a unique ``place``."""
    entries = (
        df.where((F.col("size") > 0) & (F.col("target") > 0))
        .select("slot", "key", "size", "queue_start", "target")
        .withColumn("epoch", F.explode(F.sequence(F.lit(1), F.lit(max_epochs))))
    )
    sort_keys = [
        "queue_start",
        "epoch",
        F.xxhash64(F.lit(seed), "epoch", "key"),
        "key",
        "slot",
    ]
    queued = with_preceding_sums(entries, sort_keys, {"place": "size"})
    finish_time = (F.col("place") - F.col("queue_start") + F.col("size")) / F.col(
        "target"
    )
    return queued.select("slot", "key", "size", "place", finish_time.alias("finish"))


def _validate_weights(weights: Sequence[float]) -> None:
    if not weights or not all(0 <= weight < math.inf for weight in weights):
        raise ValueError("Need weights that are finite and not negative")
