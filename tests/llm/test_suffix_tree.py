import math
import random
import re
import zlib
from collections import Counter, defaultdict
from functools import cache

import pytest

from tests.helpers import assert_same_rows, physical_plan, rows, work_done
from tests.llm.texts import ascii_lower, documents, split_into_words
from threshery.llm import queries
from threshery.llm.suffix_tree import train_suffix_tree
from threshery.operators.joins import BROADCAST_LIMIT_SETTING


class ReferenceSuffixTree:
    """In-memory reference implementation of the suffix tree model that counts every n-gram."""

    def __init__(self, texts, max_context=3, min_count=5, min_divergence=0.01):
        self.max_context = max_context
        self.min_count = min_count
        self.after = defaultdict(Counter)
        for text in texts:
            for history, token in self.predictions(text):
                for start in range(len(history) + 1):
                    self.after[history[start:]][token] += 1
        self.total = cache(lambda context: self.after[context].total())
        self.backoff = cache(self.backoff)
        divergent_contexts = [
            c for c in self.after if c and self.divergence(c) >= min_divergence
        ]
        self.states = {
            context[start:]
            for context in divergent_contexts
            for start in range(len(context))
        }

    def predictions(self, text):
        tokens = ("", *split_into_words(ascii_lower(text)), "")
        positions = range(1, len(tokens))
        return [
            (tokens[max(i - self.max_context, 0) : i], tokens[i]) for i in positions
        ]

    def listed(self, context):
        return [
            token for token, n in self.after[context].items() if n >= self.min_count
        ]

    def divergence(self, context):
        def next_token_distribution(history):
            counts = [self.after[history][token] for token in self.listed(context)]
            return [
                n / self.total(history)
                for n in (*counts, self.total(history) - sum(counts))
            ]

        pairs = zip(
            next_token_distribution(context),
            next_token_distribution(context[1:]),
            strict=True,
        )
        return sum(p * math.log(p / q) for p, q in pairs if p)

    def backoff(self, context):
        remaining_mass, parent_remaining_mass = (
            1 - sum(self.probability(history, token) for token in self.listed(context))
            for history in (context, context[1:])
        )
        return remaining_mass / parent_remaining_mass

    def probability(self, context, token):
        if not context:
            return (self.after[()][token] + 1) / (
                self.total(()) + len(self.after[()]) + 1
            )
        if context not in self.states:
            return self.probability(context[1:], token)
        if self.after[context][token] >= self.min_count:
            return (self.after[context][token] - 0.75) / self.total(context)
        return self.backoff(context) * self.probability(context[1:], token)

    def scores(self, text):
        ngrams = self.predictions(text)
        return (
            len(ngrams),
            sum(token in self.after[()] for _, token in ngrams),
            sum(math.log10(self.probability((), token)) for _, token in ngrams),
            sum(math.log10(self.probability(*ngram)) for ngram in ngrams),
        )


def random_patterned_text(rng):
    """Generate random letters and rare words, with "a b" always followed by "c"."""
    words = []
    for _ in range(rng.randint(0, 60)):
        choice = rng.choice([*"abdeA", f"rare{rng.randrange(900)}"])
        words.append(
            "c" if [word.lower() for word in words[-2:]] == ["a", "b"] else choice
        )
    return " ".join(words)


def test_sample_scores_match_reference(spark, sample_dir, sample_texts):
    held_out = {
        doc_id: zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id in sample_texts
    }
    reference = ReferenceSuffixTree(
        text for doc_id, text in sample_texts.items() if not held_out[doc_id]
    )
    expected = []
    for doc_id, text in sample_texts.items():
        n_tokens, n_known, *scores = reference.scores(text)
        expected.append(
            (doc_id, held_out[doc_id], n_tokens, n_known, reference.total(()), *scores)
        )
    result = queries.language_model_scores(spark, sample_dir).collect()
    assert_same_rows([tuple(row) for row in result], expected)
    assert sum(row.score - row.base_score for row in result if row.held_out) > 0


def test_low_divergence_contexts_are_pruned(spark):
    rng = random.Random(0)
    texts = [random_patterned_text(rng) for _ in range(400)]
    reference = ReferenceSuffixTree(texts[:300], min_divergence=0.3)
    assert ("a", "b") in reference.states and ("d",) not in reference.states
    for context in [(), *reference.states]:
        tokens = [*reference.after[()], "never seen"]
        assert sum(
            reference.probability(context, token) for token in tokens
        ) == pytest.approx(1)

    model = train_suffix_tree(documents(spark, texts[:300]), min_divergence=0.3)
    assert model.states.count() == len(reference.states)
    expected = [(doc_id, *reference.scores(text)) for doc_id, text in enumerate(texts)]
    assert_same_rows(rows(model.score(documents(spark, texts))), expected)


def test_phrase_at_min_count_is_retained_in_large_corpus(spark):
    filler = spark.range(5_100).selectExpr("id AS doc_id", "repeat('a ', 1000) AS text")
    model = train_suffix_tree(filler.union(documents(spark, ["green tea"] * 5)))
    assert model.train_tokens > 5_000_000
    first_word_prob = 6 / (model.train_tokens + model.distinct_tokens + 1)
    expected = math.log10(first_word_prob) + 2 * math.log10(4.25 / 5)
    assert model.score(documents(spark, ["green tea"])).first().score == pytest.approx(
        expected
    )


@pytest.mark.parametrize("limit", ["-1", "400"])
def test_states_over_broadcast_limit_use_salted_join(spark, set_conf, limit):
    set_conf(BROADCAST_LIMIT_SETTING, limit)
    rng = random.Random(0)
    train_texts = [random_patterned_text(rng) for _ in range(300)] + ["z z"] * 5
    eval_texts = train_texts + ["z z"] * 20_000
    result = train_suffix_tree(documents(spark, train_texts)).score(
        documents(spark, eval_texts)
    )
    assert "_salt" in physical_plan(result)
    reference_scores = cache(ReferenceSuffixTree(train_texts).scores)
    assert_same_rows(
        rows(result),
        [(i, *reference_scores(text)) for i, text in enumerate(eval_texts)],
    )


def test_ngrams_over_broadcast_limit_are_not_exploded(
    spark, no_broadcasts, monkeypatch
):
    rng = random.Random(0)
    train_texts = [random_patterned_text(rng) for _ in range(300)]
    model = train_suffix_tree(documents(spark, train_texts))
    monkeypatch.setattr("threshery.llm.suffix_tree._BUCKET_ROWS", 128)
    assert model.weights.count() > 2 * 128
    eval_texts = [*train_texts, *["a b c"] * 300, None, "never seen"]
    result = model.score(documents(spark, eval_texts))
    assert not re.search(r"Generate \w+\(rare_ngrams", physical_plan(result))
    reference_scores = cache(ReferenceSuffixTree(train_texts).scores)
    assert_same_rows(
        rows(result),
        [(i, *reference_scores(text)) for i, text in enumerate(eval_texts)],
    )


def test_bigram_of_frequent_words_shuffles_fewer_bytes_than_its_two_keys(spark):
    rng = random.Random(0)
    texts = [
        " ".join(f"w{rng.randrange(3000)}" for _ in range(1000)) for _ in range(300)
    ]
    with work_done(spark) as metrics:
        model = train_suffix_tree(documents(spark, texts), max_context=1)
    assert 0 < metrics["bytes_shuffled"] < 11 * model.train_tokens


def test_counts_are_exact_when_only_some_keys_are_dictionary_encoded(
    spark, monkeypatch
):
    monkeypatch.setattr("threshery.llm.suffix_tree._MOST_NUMBERED_KEYS", 4)
    rng = random.Random(0)
    texts = [*(random_patterned_text(rng) for _ in range(300)), *[None, "", " "] * 3]
    docs = documents(spark, texts)
    reference = ReferenceSuffixTree(texts * 2)
    expected = [(i, *reference.scores(text)) for i, text in enumerate(texts)]
    duplicated_docs = docs.union(docs)
    assert_same_rows(
        rows(train_suffix_tree(duplicated_docs).score(duplicated_docs)), expected * 2
    )


def test_training_shuffles_fewer_than_four_rows_per_ngram(spark):
    rng = random.Random(0)
    texts = [" ".join(f"w{rng.randrange(30)}" for _ in range(1000)) for _ in range(300)]
    with work_done(spark) as metrics:
        model = train_suffix_tree(
            documents(spark, texts), max_context=2, min_divergence=0
        )
    assert 0 < metrics["rows_shuffled"] < 4 * model.weights.count()


@pytest.mark.parametrize("max_context", [0, 2])
def test_zero_divergence_context_is_retained_when_threshold_is_zero(spark, max_context):
    endings = ["x"] * 5 + ["y"] * 7 + ["z"] * 11
    texts = [f"{first} m {last}" for first in "abbccc" for last in endings]
    docs = documents(spark, texts)
    reference = ReferenceSuffixTree(texts, max_context, min_divergence=0)
    model = train_suffix_tree(docs, max_context, min_divergence=0)
    assert model.states.count() == len(reference.states)
    assert_same_rows(
        rows(model.score(docs)),
        [(i, *reference.scores(t)) for i, t in enumerate(texts)],
    )


def test_words_below_min_count_keep_exact_counts(spark):
    texts = ["a b a", "b c", None]
    model = train_suffix_tree(documents(spark, texts), min_count=4)
    assert len(model.frequent_words) == 0
    expected = [
        (i, *ReferenceSuffixTree(texts).scores(text))
        for i, text in enumerate(["c a z", ""])
    ]
    assert_same_rows(rows(model.score(documents(spark, ["c a z", ""]))), expected)


def test_long_frequent_word_is_counted_but_not_broadcast(spark):
    texts = ["x" * 65] * 6
    model = train_suffix_tree(documents(spark, texts))
    assert model.frequent_words.to_pylist() == [""]
    assert model.score(documents(spark, texts)).first()[1:4] == pytest.approx(
        ReferenceSuffixTree(texts).scores(texts[0])[:3]
    )


def test_long_words_are_predicted_and_used_as_contexts(spark):
    texts = [
        f"see {'x' * 64}a now",
        f"try {'x' * 64}b later",
        f"or {'é' * 5_000} never",
    ] * 6
    docs = documents(spark, texts)
    reference = ReferenceSuffixTree(texts)
    expected = [(i, *reference.scores(text)) for i, text in enumerate(texts)]
    assert_same_rows(rows(train_suffix_tree(docs).score(docs)), expected)


def test_rare_word_that_is_a_hot_key_at_scoring_uses_salted_join(spark):
    train_texts = ["a a a a a seldom", "a once"]
    eval_texts = [f"seldom a {'seldom ' * (i % 4)}once new{i}" for i in range(2000)]
    result = train_suffix_tree(documents(spark, train_texts)).score(
        documents(spark, eval_texts)
    )
    assert "_salt" in physical_plan(result)
    reference = ReferenceSuffixTree(train_texts)
    assert_same_rows(
        rows(result),
        [(i, *reference.scores(text)) for i, text in enumerate(eval_texts)],
    )


def test_trains_on_and_scores_edge_case_rows(odd_docs, odd_records):
    reference = ReferenceSuffixTree(text for _, text, _ in odd_records)
    expected = [(doc_id, *reference.scores(text)) for doc_id, text, _ in odd_records]
    assert_same_rows(rows(train_suffix_tree(odd_docs).score(odd_docs)), expected)


def test_empty_training_set_gives_zero_scores(spark, no_docs):
    model = train_suffix_tree(no_docs)
    assert rows(model.score(no_docs)) == []
    assert rows(model.score(documents(spark, ["two words"]))) == [(0, 3, 0, 0.0, 0.0)]
