import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows, physical_plan, rows, table, values
from tests.llm.texts import split_into_words
from threshery.llm import queries
from threshery.llm.corpus import row_key
from threshery.llm.mixing import cyclic_weights, mix_sources, named_weights


def make_corpus_df(spark, sizes_by_source):
    source_size_pairs = [
        (source, size) for source, sizes in sizes_by_source.items() for size in sizes
    ]
    records = [
        (i, "w " * size, source) for i, (source, size) in enumerate(source_size_pairs)
    ]
    return table(spark, records, "doc_id bigint, text string, source string")


def reference_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, capped = {source: i % 3 + 1 for i, source in enumerate(sorted_sources)}, {}
    while True:
        remaining_budget = sum(sizes.values()) - sum(capped.values())
        shares = {
            s: remaining_budget * w / sum(weights.values()) for s, w in weights.items()
        }
        newly_capped = {
            s: 3.0 * sizes[s] for s, share in shares.items() if share > 3 * sizes[s]
        }
        if not newly_capped:
            return capped | shares
        capped, weights = capped | newly_capped, {
            s: w for s, w in weights.items() if s not in newly_capped
        }


def assert_near_targets(usage):
    sizes, sampled_sizes = Counter(), Counter()
    for row in usage:
        sizes[row.source] += row.size
        sampled_sizes[row.source] += row.taken
    targets = reference_targets(sizes)
    max_doc_size = max(row.size for row in usage)
    for row in usage:
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert row.taken == row.copies * row.size and 0 <= row.copies <= 3
        assert abs(sampled_sizes[row.source] - row.target) <= max_doc_size
    assert sizes.total() - max_doc_size < sampled_sizes.total() <= sizes.total()


def test_sample_source_sizes_are_close_to_targets(spark, sample_dir, sample_texts):
    usage = queries.source_mix(spark, sample_dir).collect()
    sizes = [
        (doc_id, len(split_into_words(text))) for doc_id, text in sample_texts.items()
    ]
    assert_same_rows([(row.doc_id, row.size) for row in usage], sizes)
    assert_near_targets(usage)


def test_unused_budget_of_small_sources_is_redistributed_iteratively(spark):
    docs = make_corpus_df(
        spark, {"Z": [5] * 200, "a": [2] * 5, "é": [10] * 11, None: [3] * 90, "b": [0]}
    )
    usage = mix_sources(docs, cyclic_weights([1, 2, 3])).usage().collect()
    assert_near_targets(usage)
    assert {row.copies for row in usage if row.source in ("a", "é")} == {3}


def test_order_matches_weighted_fair_queuing_regardless_of_partitioning(
    spark, all_partitions
):
    rng = random.Random(0)
    weights = {"hot": 1, "cold": 2.5}
    counts = {"hot": 300, "cold": 150, "unweighted": 20}
    docs = make_corpus_df(
        spark, {s: [rng.randint(1, 40) for _ in range(n)] for s, n in counts.items()}
    )
    epoch_hashes = [
        F.xxhash64(F.lit(7), F.lit(epoch), row_key("source")) for epoch in (1, 2, 3)
    ]
    records = docs.withColumn("draws", F.array(epoch_hashes)).collect()

    entries = []
    for source, weight in weights.items():
        queue, cumulative_size = [row for row in records if row.source == source], 0
        for epoch in range(3):
            for _, row in sorted((row.draws[epoch], row) for row in queue):
                cumulative_size += len(split_into_words(row.text))
                entries.append(
                    (
                        cumulative_size / weight,
                        row.doc_id,
                        len(split_into_words(row.text)),
                    )
                )
    budget = sum(len(split_into_words(row.text)) for row in records)
    expected = []
    for finish_time, doc_id, size in sorted(entries):
        if (budget := budget - size) >= 0:
            expected.append((finish_time, doc_id))

    mix = mix_sources(docs.repartition(5), named_weights(weights), seed=7)
    finish_times = [finish_time for finish_time, _ in expected]
    actual_ids = values(mix.documents(), "doc_id")
    assert sorted(zip(finish_times, actual_ids, strict=True)) == expected


def test_budget_exceeding_available_data_selects_all_documents(spark):
    docs = make_corpus_df(spark, {"a": [1, 2], None: [4]})
    mix = mix_sources(
        docs, named_weights({"a": 1, None: 9}), budget_share=5, max_epochs=2
    )
    assert sorted(rows(mix.usage().select("target", "taken"))) == [
        (6, 2),
        (6, 4),
        (8, 8),
    ]
    with pytest.raises(ValueError, match="not negative"):
        named_weights({"a": -1})


def test_mixes_edge_case_rows_without_broadcast_joins(
    odd_docs, odd_records, no_broadcasts
):
    mix = mix_sources(odd_docs, cyclic_weights([1, 2, 3]))
    usage = mix.usage().collect()
    mixed_df = mix.documents()
    assert len(usage) == len(odd_records) and mixed_df.columns == odd_docs.columns
    assert_near_targets(usage)
    expected = [(row.doc_id, row.size) for row in usage for _ in range(row.copies)]
    assert_same_rows(
        [(r.doc_id, len(split_into_words(r.text))) for r in mixed_df.collect()],
        expected,
    )


def test_hot_key_is_salted(repeating_docs, wide_shuffles):
    mixed_df = mix_sources(
        repeating_docs, named_weights({"web": 1}), budget_share=2
    ).documents()
    assert "_salt" in physical_plan(mixed_df)
    assert Counter(rows(mixed_df)) == Counter(2 * rows(repeating_docs))


def test_empty_input_returns_no_rows(no_docs):
    assert rows(mix_sources(no_docs, cyclic_weights([1])).usage()) == []
