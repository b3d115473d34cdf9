import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_matches_sql, assert_same_rows, physical_plan, rows
from tests.llm.texts import documents, split_into_words
from threshery.llm import queries
from threshery.llm.corpus import DOCUMENTS
from threshery.llm.exact_dedup import drop_exact_duplicates, exact_duplicate_groups


def reference_duplicate_groups(records):
    groups = defaultdict(list)
    for doc_id, text, *_ in records:
        groups["".join(split_into_words(text))].append(
            (-len(text or ""), doc_id is None, doc_id)
        )
    return [
        (member[-1], min(group)[-1], len(group), rank == 0)
        for group in groups.values()
        for rank, member in enumerate(sorted(group))
    ]


def random_whitespace_texts(count):
    rng = random.Random(0)
    return [
        "".join(rng.choices("ab \n\x0b ", k=rng.randint(0, 6))) for _ in range(count)
    ]


def test_sample_matches_sql_without_python_udfs(spark, sample_dir):
    result = queries.exact_duplicates(spark, sample_dir)
    assert not re.search("Python|Arrow|Pandas", physical_plan(result))
    assert_matches_sql(
        result.toArrow(), queries.exact_duplicates, sample_dir, [DOCUMENTS]
    )


@pytest.mark.parametrize(
    ("runs", "fan_in", "levels"), [(1, 2, 0), (7, 2, 3), (9, 3, 2)]
)
def test_groups_are_independent_of_merge_tree_shape(spark, runs, fan_in, levels):
    texts = random_whitespace_texts(500)
    result = exact_duplicate_groups(
        documents(spark, texts).repartition(runs), fan_in=fan_in
    )
    assert physical_plan(result).count("REPARTITION_BY_COL") == levels
    assert_same_rows(
        rows(result.drop("digest")), reference_duplicate_groups(enumerate(texts))
    )


def test_hash_collisions_do_not_merge_distinct_texts(spark):
    texts = random_whitespace_texts(200)
    result = exact_duplicate_groups(
        documents(spark, texts), digest=lambda _: F.lit(b"same")
    )
    assert_same_rows(
        rows(result.drop("digest")), reference_duplicate_groups(enumerate(texts))
    )


def test_keeps_one_row_per_duplicate_group_for_edge_cases(odd_docs, odd_records):
    expected = reference_duplicate_groups(odd_records)
    assert_same_rows(rows(exact_duplicate_groups(odd_docs).drop("digest")), expected)
    deduplicated_df = drop_exact_duplicates(odd_docs)
    assert deduplicated_df.columns == odd_docs.columns
    assert_same_rows(
        rows(deduplicated_df.select("doc_id")), [row[:1] for row in expected if row[-1]]
    )


def test_empty_input_returns_no_rows(no_docs):
    assert (
        rows(exact_duplicate_groups(no_docs))
        == rows(drop_exact_duplicates(no_docs))
        == []
    )
