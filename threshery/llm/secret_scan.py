"""Credential scanning with a trigram index. No Python code runs on the executors.

A rule's regex is evaluated only on texts whose trigrams allow a match, so rules for rare formats
with distinctive literals are very cheap. A rule without required trigrams runs on every text.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threshery.llm import trigrams
from threshery.llm.corpus import cumulative_sums, text_or_empty
from threshery.operators.joins import Lookup

_SPANS_TYPE = "array<struct<start: int, precedence: int, end: int, kind: string>>"


@dataclass(frozen=True)
class SecretRule:
    """A detection rule defined by a Java regex, which must not match the empty string.

    Its leftmost non-overlapping matches are reported if capture group ``group`` has at least
    ``min_length`` code points.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)

# The published formats of widely used keys and tokens.
FORMAT_RULES = (
    SecretRule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    SecretRule("github", r"\bgh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("google", r"\bAIza[A-Za-z0-9_-]{35}"),
    SecretRule("stripe", r"\b[rs]k_live_[A-Za-z0-9]{16,}"),
    SecretRule("jwt", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    SecretRule("url_password", r"://[\w.%-]+:[^\s:@/]{3,}@"),
)

DEFAULT_RULES = BASE_RULES + FORMAT_RULES


def scan_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = DEFAULT_RULES,
    index: DataFrame | None = None,
) -> DataFrame:
    """Return each row's ``doc_id`` and secret ``spans``, with ``kind``, ``start`` and ``end``.

    Offsets are zero-based code point positions, with an exclusive end. Spans of different kinds may
    overlap; they are sorted by start, then by rule order. A null or empty text has no spans. Every
    row gets the spans of its own text, even if ids are null or duplicated.

    ``index`` is a persisted result of ``trigrams.build_index`` for the same rows, which is useful
    if rules change often. If omitted, an index of the trigrams these rules need is built on demand.
    """
    queries = {
        f"rule_{i}": trigrams.build_trigram_query(rule.pattern)
        for i, rule in enumerate(rules)
    }
    index_queries = {
        name: query for name, query in queries.items() if query != trigrams.MATCH_ALL
    }
    texts_df = docs.select(
        "doc_id", text_or_empty().alias("text"), trigrams.row_block_id().alias("block")
    )
    if index_queries:
        if index is None:
            index = trigrams.build_index(
                docs, set().union(*(q.trigrams for q in index_queries.values()))
            )
        texts_df = Lookup.of(
            trigrams.find_candidate_blocks(index, index_queries), ["block"]
        ).join(texts_df, "left")

    empty_spans = F.array().cast(_SPANS_TYPE)
    spans_by_rule = [empty_spans]
    for precedence, (name, rule) in enumerate(zip(queries, rules, strict=True)):
        has_match = F.col("text").rlike(rule.pattern)
        if name in index_queries:
            candidate_bitmap = F.coalesce(name, F.lit(0))
            has_match = (
                candidate_bitmap.bitwiseAND(trigrams.row_bitmap()) != 0
            ) & has_match
        spans_by_rule.append(
            F.when(has_match, _find_spans(rule, precedence)).otherwise(empty_spans)
        )

    sorted_spans = F.sort_array(F.concat(*spans_by_rule))
    spans = F.transform(sorted_spans, lambda span: span.dropFields("precedence"))
    return texts_df.select("doc_id", spans.alias("spans"))


def _find_spans(rule: SecretRule, precedence: int) -> Column:
    """Return the spans matched by one rule.

    Spark does not report the offsets of all matches, so they are computed as a cumulative sum of
    the lengths of the matches and the gaps before them.
    """
    pattern = F.lit(rule.pattern)
    matches = F.regexp_extract_all("text", pattern, 0)
    offset_deltas = F.zip_with(
        F.split("text", pattern),
        matches,
        lambda gap, match: F.length(gap) + F.length(match),
    )
    hits = F.arrays_zip(
        matches.alias("match"),
        F.regexp_extract_all("text", pattern, rule.group).alias("secret"),
        cumulative_sums(offset_deltas).alias("end"),
    )
    return F.transform(
        F.filter(hits, lambda hit: F.length(hit["secret"]) >= rule.min_length),
        lambda hit: F.struct(
            (hit["end"] - F.length(hit["match"])).alias("start"),
            F.lit(precedence).alias("precedence"),
            hit["end"].alias("end"),
            F.lit(rule.kind).alias("kind"),
        ),
    )
