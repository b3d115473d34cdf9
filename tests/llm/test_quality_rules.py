import base64
import random
from collections import Counter

import pytest

from tests.helpers import assert_same_rows, physical_plan, rows, values
from tests.llm.texts import documents, random_prose, split_into_words
from threshery.llm import queries
from threshery.llm.quality_rules import (
    CompressionBand,
    QualityRules,
    assess_quality,
    drop_low_quality,
)

BASE_METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def reference_base_metrics(text, window=8):
    words = split_into_words(text)
    lines = [line for line in (text or "").split("\n") if split_into_words(line)]
    ngrams = [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + k
        for i, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for k in range(window)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words),
    )


def test_sample_metrics_match_reference(spark, sample_dir, sample_texts):
    result = queries.quality_verdicts(spark, sample_dir).collect()
    expected = [
        (doc_id, *reference_base_metrics(text)) for doc_id, text in sample_texts.items()
    ]
    assert_same_rows([row[: len(BASE_METRIC_COLUMNS) + 1] for row in result], expected)
    assert not any(row.kept for row in result if row.base_failed)
    assert sum(row.kept for row in result) > 0.95 * sum(
        not row.base_failed for row in result
    )


@pytest.mark.parametrize("window", [1, 5, 8])
def test_repeated_ngrams_do_not_cross_document_boundaries(spark, window):
    rng = random.Random(window)
    texts = [" ".join(rng.choices("ab", k=rng.randint(0, 24))) for _ in range(200)]
    result = assess_quality(documents(spark, texts), QualityRules(repeat_window=window))
    assert rows(result.orderBy("doc_id").select(BASE_METRIC_COLUMNS)) == [
        reference_base_metrics(t, window) for t in texts
    ]


def test_compression_rules_reject_junk_that_passes_base_rules(spark):
    rng = random.Random(0)

    # Synthetic junk: a template with an incrementing counter, and random base64-encoded words.
    def make_templated_text(n):
        return " ".join(
            f"product-listing-page-number {i} of the catalogue" for i in range(n)
        )

    def make_noise(n):
        return " ".join(base64.b64encode(rng.randbytes(30)).decode() for _ in range(n))

    texts = [random_prose(rng, n) for n in (25, 200, 3_000, 40_000)]
    texts += [
        make_templated_text(100),
        make_noise(100),
        f"{make_templated_text(90)} {make_noise(100)}",
    ]
    result = assess_quality(documents(spark, texts)).orderBy("doc_id")
    assert not any(values(result, "base_failed"))
    assert values(result, "reason") == [
        *[None] * 4,
        "repetitive",
        "incompressible",
        "odd_chunks",
    ]


def test_compression_thresholds_depend_on_text_length(spark):
    rng = random.Random(0)
    rules = QualityRules(
        bands=(CompressionBand(0, 0.0, 2.0), CompressionBand(500, 0.9, 1.0))
    )
    result = assess_quality(
        documents(spark, [random_prose(rng, 99)[:499], random_prose(rng, 99)[:500]]),
        rules,
    )
    assert values(result.orderBy("doc_id"), "kept") == [True, False]
    with pytest.raises(ValueError, match="start at 0"):
        QualityRules(bands=(CompressionBand(10, 0.0, 1.0),))


def test_edge_case_rows_are_assessed_independently_without_shuffle(
    odd_docs, odd_records
):
    expected = [
        (doc_id, *reference_base_metrics(text)) for doc_id, text, _ in odd_records
    ]
    assert_same_rows(
        rows(assess_quality(odd_docs).select("doc_id", *BASE_METRIC_COLUMNS)), expected
    )
    filtered = drop_low_quality(odd_docs)
    assert filtered.columns == odd_docs.columns and "Exchange" not in physical_plan(
        filtered
    )
    assert_same_rows(
        rows(filtered),
        [row for row in rows(odd_docs) if len(split_into_words(row[1])) >= 20],
    )


def test_empty_input_returns_no_rows(no_docs):
    assert rows(assess_quality(no_docs)) == rows(drop_low_quality(no_docs)) == []
