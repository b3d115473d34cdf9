import hashlib
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import assert_same_rows, physical_plan, rows, table, write_parquet
from tests.llm.texts import ascii_lower, documents
from threshery.llm import queries
from threshery.llm.corpus import DOCUMENTS
from threshery.llm.secret_scan import (
    DEFAULT_RULES,
    FORMAT_RULES,
    SecretRule,
    scan_secrets,
)
from threshery.llm.trigrams import MATCH_ALL, build_index, build_trigram_query

ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
REFERENCE_RULES = (
    SecretRule("assign", f"(?i){ASSIGNMENT_PATTERN}", group=2, min_length=6),
    SecretRule("access", "AKIA[A-Z0-9]+", min_length=20),
    SecretRule("hex", "[0-9a-f]+", min_length=24),
)

# All credentials in this file are fake test data.
FRAGMENTS = [
    *[
        "Password",
        "passwd",
        "SECRET",
        "token",
        "api_key",
        "ApiKey",
        "toKen",
        "=",
        " = ",
        ":",
    ],
    *[
        "'",
        '"',
        " ",
        "\n",
        "😀",
        "é",
        "abc",
        "made-up",
        "AKIA",
        "X" * 8,
        "0a" * 6,
        "f" * 23,
    ],
    *[
        " ghp_" + "x" * 36,
        " xoxb-" + "0" * 10,
        " AIza" + "x" * 35,
        " sk_live_" + "x" * 16,
    ],
    *[
        "-----BEGIN FAKE PRIVATE KEY-----",
        " eyJmadeup00.eyJmadeup00.madeup00",
        "db://me:fake@host",
    ],
]


def reference_secret_spans(text, rules):
    matches = sorted(
        (match.start(), precedence, match.end(), rule.kind)
        for precedence, rule in enumerate(rules)
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if len(match[rule.group]) >= rule.min_length
    )
    return [(start, end, kind) for start, _, end, kind in matches]


def summary(doc_id, text):
    def format_spans(spans):
        return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)

    base_spans = reference_secret_spans(text, REFERENCE_RULES)
    counts = [
        sum(kind == rule.kind for *_, kind in base_spans) for rule in REFERENCE_RULES
    ]
    digest = hashlib.sha256(format_spans(base_spans).encode()).hexdigest()
    return (
        doc_id,
        *counts,
        digest,
        format_spans(reference_secret_spans(text, REFERENCE_RULES + FORMAT_RULES)),
    )


def collect_spans(df):
    return [(row.doc_id, [tuple(span) for span in row.spans]) for row in df.collect()]


def matches_query(query, text):
    term_matches = (
        t in ascii_lower(text) if isinstance(t, str) else matches_query(t, text)
        for t in query.terms
    )
    return all(term_matches) if query.needs_all else any(term_matches)


def test_indexed_scan_matches_full_scan(spark, sample_texts, tmp_path):
    rng = random.Random(0)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randint(0, 25))) for _ in range(1500)]
    texts += [
        *sample_texts.values(),
        None,
        "token=token = made-up",
        "token=made-up " * 5_000,
    ]
    texts += ["é" * 500 + " " * shift + "token=made-up" for shift in range(16, 28)]
    records = [{"doc_id": doc_id, "text": text} for doc_id, text in enumerate(texts)]
    write_parquet(DOCUMENTS.path(str(tmp_path)), DOCUMENTS, records)
    result = queries.secret_spans(spark, str(tmp_path))
    assert not re.search("Python|Arrow|Pandas", physical_plan(result))
    expected = [summary(doc_id, text) for doc_id, text in enumerate(texts)]
    assert_same_rows(rows(result), expected)
    assert all(
        any(f"{rule.kind}:" in row[-1] for row in expected) for rule in DEFAULT_RULES
    )


def test_query_contains_required_trigrams():
    assert build_trigram_query("AKIA[A-Z0-9]+").trigrams == {"aki", "kia"}
    query = build_trigram_query("(?i)api_?key|secret")
    assert (
        matches_query(query, "APIKEY")
        and matches_query(query, "api_key")
        and matches_query(query, "secret")
    )
    assert not matches_query(query, "api key") and not matches_query(query, "secre")


@pytest.mark.parametrize(
    "pattern", ["[0-9a-f]+", "ab|long", "(abc)*", r"\p{L}abc", "[a[b]]cde"]
)
def test_pattern_without_required_trigrams_falls_back_to_full_scan(pattern):
    assert build_trigram_query(pattern) == MATCH_ALL


ATOMS = st.sampled_from(["a", "B", "abc", "Cab", "[ab]", "[^a]", "[a-c]", ".", "é"])
PATTERNS = st.recursive(
    ATOMS,
    lambda inner: st.lists(inner, min_size=2, max_size=4).map("".join)
    | st.builds("({}|{})".format, inner, inner)
    | st.builds(
        "({}){}".format, inner, st.sampled_from(["?", "{0,2}", "{1,2}", "{2}"])
    ),
    max_leaves=8,
)


@settings(max_examples=200)
@given(PATTERNS, st.data())
def test_every_regex_match_satisfies_trigram_query(pattern, data):
    assert matches_query(
        build_trigram_query(pattern), data.draw(st.from_regex(pattern, fullmatch=True))
    )


def test_prebuilt_index_supports_new_rules_and_limits_scan_to_candidates(spark):
    docs = documents(spark, ["the PIN is 1234", "a pin", "pin is 99"])
    rules = [SecretRule("pin", r"(?i)pin is \d+")]
    index = build_index(docs.where("doc_id < 2"))
    result = collect_spans(scan_secrets(docs, rules, index))
    assert sorted(result) == [(0, [(4, 15, "pin")]), (1, []), (2, [])]


def test_edge_case_rows_are_scanned_independently_without_broadcast(
    spark, odd_docs, no_broadcasts
):
    secret_records = [
        (4, "secret: made-up"),
        *[(None, "token=made-up")] * 2,
        (-1, "a" * 24),
    ]
    secret_docs = table(spark, secret_records, "doc_id bigint, text string")
    docs = odd_docs.unionByName(secret_docs, allowMissingColumns=True)
    expected = [
        (row.doc_id, reference_secret_spans(row.text, REFERENCE_RULES))
        for row in docs.collect()
    ]
    assert_same_rows(collect_spans(scan_secrets(docs, REFERENCE_RULES)), expected)


def test_empty_input_returns_no_rows(no_docs):
    assert rows(scan_secrets(no_docs, REFERENCE_RULES)) == []
