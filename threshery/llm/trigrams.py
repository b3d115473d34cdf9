"""An inverted index of character trigrams, and Boolean queries over it derived from regexes.

Every match of ``api_?key`` contains "api" and "key", and "pik" and "ike" or "pi_", "i_k" and "_ke".
Texts without them can skip the regex search. Based on Cox, "Regular Expression Matching with a
Trigram Index" (2012). The index and queries both lowercase ASCII letters, so one index supports
case-sensitive and case-insensitive patterns.
"""

import re
import string
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import reduce
from itertools import chain, product
from re import _parser as regex_syntax

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threshery.functions.columns import any_of
from threshery.llm.corpus import id_sort_key, text_or_empty

_BLOCK_BITS = 6
_CHUNK_BYTES = 1024
_MAX_STRING_VARIANTS = 16
_PRINTABLE_ASCII = range(0x20, 0x7F)
# Nested classes, class intersections and the comments flag, which Java and Python parse differently.
_AMBIGUOUS_SYNTAX = re.compile(r"\[(\\.|[^\]\\])*\[|&&|\(\?[a-zA-Z]*x")


@dataclass(frozen=True)
class TrigramQuery:
    """An AND (if ``needs_all``) or OR of terms. Each term is a trigram or a nested query."""

    needs_all: bool
    terms: tuple["str | TrigramQuery", ...]

    @property
    def trigrams(self) -> set[str]:
        """All trigrams referenced by the query."""
        return {
            t
            for term in self.terms
            for t in ([term] if isinstance(term, str) else term.trigrams)
        }

    def as_sql(self) -> str:
        """Render the query as bitwise SQL over ``postings``, a map from trigram to bitmap."""
        bitmaps = [
            (
                f"coalesce(postings[{_sql_string_literal(term)}], 0)"
                if isinstance(term, str)
                else term.as_sql()
            )
            for term in self.terms
        ]
        return f"({(' & ' if self.needs_all else ' | ').join(bitmaps)})"


MATCH_ALL = TrigramQuery(needs_all=True, terms=())


def build_trigram_query(pattern: str) -> TrigramQuery:
    """Build a query that every matching text satisfies, or ``MATCH_ALL`` if no trigram is required.

    Patterns with Java-only syntax also fall back to ``MATCH_ALL``, which is slower but correct.
    """
    if _AMBIGUOUS_SYNTAX.search(pattern):
        return MATCH_ALL
    try:
        return _build_sequence_query(regex_syntax.parse(pattern))
    except re.error:
        return MATCH_ALL


def build_index(docs: DataFrame, trigrams: Iterable[str] | None = None) -> DataFrame:
    """Build postings ``(trigram, block, bitmap)`` marking which of a block's 64 ids have a trigram.

    If ``trigrams`` is omitted, all printable ASCII trigrams are indexed, which supports any later
    query. Rows with the same id share a bit, which can only cause false positives.
    """
    utf8 = text_or_empty().cast("binary").alias("bytes")
    texts = docs.select(row_block_id().alias("block"), row_bitmap().alias("bit"), utf8)
    # Split in two stages to keep every array small, regardless of text length.
    chunks = _split_into_chunks(texts, step=_CHUNK_BYTES, width=_CHUNK_BYTES + 2)
    occurrences = _split_into_chunks(chunks, step=1, width=3).withColumn(
        "found", F.col("bytes").cast("string")
    )
    if trigrams is None:
        occurrences = occurrences.where(F.col("found").rlike("[ -~]{3}"))
    else:
        case_combinations = (
            product(*zip(trigram, trigram.upper(), strict=True)) for trigram in trigrams
        )
        case_variants = sorted(
            {"".join(letters) for letters in chain.from_iterable(case_combinations)}
        )
        occurrences = occurrences.where(
            f"found IN ({', '.join(map(_sql_string_literal, case_variants)) or 'NULL'})"
        )

    trigram = F.translate("found", string.ascii_uppercase, string.ascii_lowercase)
    return occurrences.groupBy(trigram.alias("trigram"), "block").agg(
        F.bit_or("bit").alias("bitmap")
    )


def find_candidate_blocks(
    index: DataFrame, queries: Mapping[str, TrigramQuery]
) -> DataFrame:
    """Return each ``block`` that may contain a match, with one candidate bitmap column per query.

    A block has at most one posting per trigram, so frequent trigrams cause no skew.
    """
    query_trigrams = sorted(
        set().union(*(query.trigrams for query in queries.values()))
    )
    blocks = (
        index.where(F.col("trigram").isin(query_trigrams))
        .groupBy("block")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("trigram", "bitmap"))).alias(
                "postings"
            )
        )
    )
    bitmap_cols = [
        F.expr(query.as_sql()).alias(name) for name, query in queries.items()
    ]
    has_candidates = any_of(F.col(name) != 0 for name in queries)
    return blocks.select("block", *bitmap_cols).where(has_candidates)


def row_block_id() -> Column:
    """Return the postings block that a row's id belongs to."""
    return F.shiftright(id_sort_key(), _BLOCK_BITS)


def row_bitmap() -> Column:
    """Return a bitmap with only the row's bit set."""
    bit_position = id_sort_key().bitwiseAND((1 << _BLOCK_BITS) - 1).cast("int")
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_position)


def _sql_string_literal(text: str) -> str:
    return f"string(X'{text.encode().hex()}')"


def _split_into_chunks(df: DataFrame, step: int, width: int) -> DataFrame:
    """Explode ``bytes`` into sliding windows. Unlike strings, bytes are sliced in constant time."""
    starts = F.sequence(
        F.lit(1), F.greatest(F.length("bytes") - 2, F.lit(1)), F.lit(step)
    )
    exploded = df.withColumn("start", F.explode(starts))
    return exploded.withColumn("bytes", F.substr("bytes", "start", F.lit(width)))


def _build_sequence_query(nodes: Iterable[tuple]) -> TrigramQuery:
    """Expand runs of nodes into strings up to the variant limit, and require each run's trigrams."""
    required, run_variants = [], {""}
    for node in nodes:
        node_variants = _expand_node(*node)
        if node_variants is None:
            required += [
                _build_strings_query(run_variants),
                _build_subpattern_query(*node),
            ]
            run_variants = {""}
        elif (extended := _concat_product(run_variants, node_variants)) is None:
            required.append(_build_strings_query(run_variants))
            run_variants = node_variants
        else:
            run_variants = extended
    return _combine_terms(True, [*required, _build_strings_query(run_variants)])


def _build_subpattern_query(opcode: object, value: tuple) -> TrigramQuery:
    match str(opcode):
        case "SUBPATTERN":
            return _build_sequence_query(value[-1])
        case "BRANCH":
            return _combine_terms(
                False, [_build_sequence_query(branch) for branch in value[-1]]
            )
        case "MAX_REPEAT" | "MIN_REPEAT" | "POSSESSIVE_REPEAT" if value[0] > 0:
            return _build_sequence_query(value[-1])
    return MATCH_ALL


def _expand_node(opcode: object, value: object) -> set[str] | None:
    """Return the lowercased strings a node matches; ``None`` if too many or not printable ASCII."""
    match str(opcode):
        case "LITERAL" if value in _PRINTABLE_ASCII:
            return {chr(value).lower()}
        case "AT" | "ASSERT" | "ASSERT_NOT":
            return {""}
        case "SUBPATTERN":
            return _expand_sequence(value[-1])
        case "IN":
            return _union_alternatives([_expand_node(*member) for member in value])
        case "BRANCH":
            return _union_alternatives(
                [_expand_sequence(branch) for branch in value[-1]]
            )
        case "MAX_REPEAT" | "MIN_REPEAT" if value[:2] == (0, 1):
            return _union_alternatives([{""}, _expand_sequence(value[-1])])
    return None


def _expand_sequence(nodes: Iterable[tuple]) -> set[str] | None:
    return reduce(_concat_product, (_expand_node(*node) for node in nodes), {""})


def _concat_product(heads: set[str] | None, tails: set[str] | None) -> set[str] | None:
    if heads is None or tails is None or len(heads) * len(tails) > _MAX_STRING_VARIANTS:
        return None
    return {head + tail for head in heads for tail in tails}


def _union_alternatives(alternatives: list[set[str] | None]) -> set[str] | None:
    return (
        None
        if None in alternatives
        else _concat_product({""}, set().union(*alternatives))
    )


def _build_strings_query(strings: set[str]) -> TrigramQuery:
    """Build a query for any of the strings. Those containing another are dropped as redundant."""
    minimal_strings = [
        s for s in sorted(strings) if not any(t in s for t in strings - {s})
    ]
    trigram_lists = [[s[i : i + 3] for i in range(len(s) - 2)] for s in minimal_strings]
    return _combine_terms(
        False, [_combine_terms(True, trigrams) for trigrams in trigram_lists]
    )


def _combine_terms(needs_all: bool, terms: list) -> TrigramQuery:
    if not needs_all and MATCH_ALL in terms:
        return MATCH_ALL
    terms = tuple(dict.fromkeys(term for term in terms if term != MATCH_ALL))
    if len(terms) == 1 and isinstance(terms[0], TrigramQuery):
        return terms[0]
    return TrigramQuery(needs_all, terms)
