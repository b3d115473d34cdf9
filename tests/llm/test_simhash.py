import random
from itertools import combinations, pairwise

import numpy as np
import pytest
import xxhash

from tests.helpers import assert_same_rows, largest_partition_share, rows, table
from tests.llm.texts import (
    ascii_lower,
    reference_connected_components,
    documents,
    random_prose,
    split_into_words,
)
from threshery.llm import queries
from threshery.llm.groups import connected_components, salted_join
from threshery.llm.simhash import drop_near_duplicates, near_duplicate_groups, simhash
from threshery.llm.trie_join import find_spanning_edges


def fingerprint(text):
    words = split_into_words(ascii_lower(text))
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def find_pairs_within_distance(fingerprints, max_distance=3):
    pairs = combinations(fingerprints.items(), 2)
    return [(a, b) for (a, x), (b, y) in pairs if (x ^ y).bit_count() <= max_distance]


def test_sample_groups_match_all_pairs_comparison(spark, sample_dir, sample_texts):
    fingerprints = {doc_id: fingerprint(text) for doc_id, text in sample_texts.items()}
    component_ids = reference_connected_components(
        fingerprints, find_pairs_within_distance(fingerprints)
    )
    expected = [
        (doc_id, f"{value:016x}", component_ids[doc_id])
        for doc_id, value in fingerprints.items()
    ]
    assert_same_rows(rows(queries.near_duplicates(spark, sample_dir)), expected)


def test_near_duplicates_are_grouped_transitively(spark):
    rng, texts = random.Random(0), []
    words = random_prose(rng, 3_000).split()
    for edit in range(150):
        words[rng.randrange(len(words))] = f"edit{edit}"
        texts.append(" ".join(words))
    fingerprints = dict(enumerate(map(fingerprint, texts)))
    component_ids = reference_connected_components(
        fingerprints, find_pairs_within_distance(fingerprints)
    )
    assert any(
        (fingerprints[doc_id] ^ fingerprints[component_ids[doc_id]]).bit_count() > 3
        for doc_id in fingerprints
    )
    result = near_duplicate_groups(documents(spark, texts))
    assert dict(rows(result.select("doc_id", "component_id"))) == component_ids


def test_simhash_handles_short_texts_and_tied_bit_counts(spark):
    texts = [None, "", "One", "one  TWO", "É two three", "a b c d", "a a a a a b"]
    docs = documents(spark, texts).orderBy("doc_id")
    assert rows(docs.select(simhash(docs.text))) == [
        (to_signed_int64(fingerprint(t)),) for t in texts
    ]


@pytest.mark.parametrize(
    ("distance", "task_size"), [(0, 9_999), (3, 9_999), (5, 9_999), (3, 60)]
)
def test_trie_join_components_match_all_pairs_comparison(spark, distance, task_size):
    rng = random.Random(distance)
    unsigned_values = {0, 1, 2**63, 2**64 - 1}
    for _ in range(150):
        value = rng.getrandbits(64)
        for _ in range(5):
            value ^= sum(
                1 << bit for bit in rng.sample(range(64), rng.randint(1, distance + 2))
            )
            unsigned_values.add(value)
    fingerprints = {to_signed_int64(value): value for value in unsigned_values}
    fingerprints_df = table(
        spark, [(value,) for value in fingerprints], "fingerprint bigint"
    )
    edges = rows(find_spanning_edges(fingerprints_df, distance, task_size))
    assert reference_connected_components(
        fingerprints, edges
    ) == reference_connected_components(
        fingerprints, find_pairs_within_distance(fingerprints, distance)
    )


def test_dense_cluster_is_connected_without_emitting_all_pairs(spark):
    edges = rows(find_spanning_edges(spark.range(4096).toDF("fingerprint"), 3))
    assert set(reference_connected_components(range(4096), edges).values()) == {0}
    assert len(edges) < 3 * 4096


def test_connected_components_of_path_and_star_graphs(spark):
    path_nodes = random.Random(0).sample(range(1000), 60)
    edges = [
        *pairwise(path_nodes),
        *((2000, 2001 + i) for i in range(50)),
        (-1, -2),
        (-2, -1),
        (-5, -5),
    ]
    leaders = dict(
        rows(connected_components(table(spark, edges, "a bigint, b bigint")))
    )
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert len(set(leaders.values())) == 4
    assert {node: expected[leader] for node, leader in leaders.items()} == expected


def test_long_path_graph_is_one_component(spark):
    components = connected_components(
        spark.range(20_000).selectExpr("id AS a", "id + 1 AS b")
    )
    assert [size for _, size in rows(components.groupBy("leader").count())] == [20_001]


def test_high_degree_node_does_not_cause_partition_skew(
    spark, set_conf, all_partitions
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    set_conf("spark.sql.adaptive.skewJoin.enabled", "false")
    components = connected_components(
        spark.range(1, 4000).selectExpr("0L AS a", "id AS b")
    )
    assert [size for _, size in rows(components.groupBy("leader").count())] == [4000]
    assert largest_partition_share(components) < 0.4


def test_salted_join_spreads_hot_key_across_partitions(spark, set_conf, all_partitions):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    skewed_df = spark.range(4000).selectExpr("id", "if(id < 3000, 0, id) AS k")
    joined = salted_join(
        skewed_df, table(spark, [(0, "hot")], "k bigint, fact string"), ["k"], "id"
    )
    assert dict(rows(joined.groupBy("fact").count())) == {"hot": 3000, None: 1000}
    assert largest_partition_share(joined) < 0.4


def test_edge_case_rows_are_grouped_and_deduplicated(odd_docs, odd_records):
    fingerprints = [(doc_id, fingerprint(text)) for doc_id, text, _ in odd_records]
    component_ids = {
        value: min(
            (i for i, other in fingerprints if other == value and i is not None),
            default=None,
        )
        for _, value in fingerprints
    }
    expected = [
        (doc_id, to_signed_int64(value), component_ids[value])
        for doc_id, value in fingerprints
    ]
    assert_same_rows(rows(near_duplicate_groups(odd_docs)), expected)
    deduplicated = drop_near_duplicates(odd_docs)
    assert deduplicated.columns == odd_docs.columns
    assert_same_rows(
        [(fingerprint(r.text), r.doc_id) for r in deduplicated.collect()],
        component_ids.items(),
    )


def test_empty_input_returns_no_rows(no_docs):
    assert rows(near_duplicate_groups(no_docs)) == []
