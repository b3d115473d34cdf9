import os
import random

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows, rows, table, values
from tests.llm.texts import documents, random_prose
from threshery.llm import pieces, queries

EDGE_CASE_TEXTS = [
    "",
    " ",
    "  a  b ",
    " " * 99,
    "a" * 300,
    "then" * 50,
    "1 23\n\t<s>",
    "😀 梦\x00é",
    "x",
]


@pytest.fixture(scope="module")
def model():
    return pieces.PieceModel.load()


@pytest.fixture(scope="module")
def library():
    path = os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL_FILE)
    return sentencepiece.SentencePieceProcessor(model_file=path)


def collect_token_ids(docs, model, **options):
    return values(pieces.encode(docs, model, **options).orderBy("doc_id"), "token_ids")


def reference_bpe_encode(text, dropout_key, dropout, library, model):
    """Encode with naive BPE-dropout, rescanning the whole text for the best merge at each step."""
    symbols = list(enumerate(f" {text}".replace(" ", "▁"))) if text else []
    skipped = set()
    while candidates := [
        (-library.get_score(library[left + right]), i, (start, left, right))
        for i, ((start, left), (_, right)) in enumerate(
            zip(symbols, symbols[1:], strict=False)
        )
        if library[left + right] and (start, left, right) not in skipped
    ]:
        _, i, (start, left, right) = min(candidates)
        pair = model.find_pair(library[left], library[right])
        if pieces._dropout_hash((dropout_key + start) % 2**64, pair) < dropout * 2**32:
            skipped.add((start, left, right))
        else:
            symbols[i : i + 2] = [(start, left + right)]
    piece_groups = (
        [s] if library[s] else [f"<0x{b:02X}>" for b in s.encode()] for _, s in symbols
    )
    return [library[piece] for group in piece_groups for piece in group]


def test_token_ids_match_sentencepiece_without_dropout(
    spark, model, library, sample_texts
):
    texts = [*sample_texts.values(), *EDGE_CASE_TEXTS]
    assert collect_token_ids(
        documents(spark, texts), model, dropout=0
    ) == library.encode(texts)


def test_sample_is_encoded_with_dropout_and_decodes_losslessly(
    spark, sample_dir, sample_texts, library
):
    encoded_rows = queries.piece_encodings(spark, sample_dir).collect()
    assert {
        row.doc_id: library.decode(row.token_ids) for row in encoded_rows
    } == sample_texts
    assert all(
        row.lossless and row.n_tokens == len(row.token_ids) for row in encoded_rows
    )
    baseline_count = sum(map(len, library.encode(list(sample_texts.values()))))
    assert (
        1.05 * baseline_count
        < sum(row.n_tokens for row in encoded_rows)
        < 1.5 * baseline_count
    )


@pytest.mark.parametrize("dropout", [0.25, 1.0])
def test_dropout_matches_reference_implementation(spark, model, library, dropout):
    rng = random.Random(0)
    docs = documents(
        spark, [*EDGE_CASE_TEXTS, *(random_prose(rng, 30) for _ in range(10))]
    )
    keyed_texts = rows(
        docs.orderBy("doc_id").select("text", F.xxhash64(F.lit(5), "doc_id"))
    )
    expected = [
        reference_bpe_encode(text, key, dropout, library, model)
        for text, key in keyed_texts
    ]
    assert collect_token_ids(docs, model, dropout=dropout, seed=5) == expected


def test_segmentation_varies_only_with_seed_and_doc_id(spark, model):
    docs = documents(spark, [random_prose(random.Random(0), 100)] * 6)
    baseline_ids = collect_token_ids(docs, model)
    assert collect_token_ids(docs.coalesce(1), model) == baseline_ids
    assert (
        len(set(map(tuple, baseline_ids + collect_token_ids(docs, model, seed=1))))
        == 12
    )


def test_chunking_long_text_does_not_change_token_ids(model, monkeypatch):
    texts = pa.array(
        [
            random_prose(random.Random(0), 300),
            *EDGE_CASE_TEXTS,
            "".join(EDGE_CASE_TEXTS),
        ]
    )
    keys = np.arange(len(texts)) * 2**59
    unchunked = model.encode(texts, keys, dropout=0.3)
    monkeypatch.setattr(pieces, "_CHARACTERS_AT_ONCE", 7)
    assert model.encode(texts, keys, dropout=0.3) == unchunked


def test_edge_case_rows_round_trip(odd_docs, odd_records, model):
    encoded_df = pieces.encode(odd_docs, model)
    expected = [(doc_id, text or "") for doc_id, text, _ in odd_records]
    assert_same_rows(rows(pieces.decode(encoded_df, model)), expected)
    assert all(values(encoded_df, "lossless"))


def test_decode_handles_nulls_control_tokens_and_invalid_utf8(spark, model, library):
    records = [
        (0, None),
        (1, [1, *library.encode("hi"), None, 2]),
        (2, [library["<0xFF>"]]),
    ]
    decoded_df = pieces.decode(
        table(spark, records, "doc_id int, token_ids array<int>"), model
    )
    assert sorted(rows(decoded_df)) == [(0, ""), (1, "hi"), (2, "�")]


def test_empty_input_returns_no_rows(no_docs, model):
    assert rows(pieces.decode(pieces.encode(no_docs, model), model)) == []
