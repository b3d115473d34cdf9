import random
from collections import Counter

import pytest

import corpus_pipeline
from tests.helpers import assert_same_rows, rows, write_parquet
from tests.llm.texts import random_prose
from threshery.llm import pieces
from threshery.llm.corpus import DOCUMENTS
from threshery.runtime.scratch import stage

STAGE_NAMES = [name for name, _ in corpus_pipeline.STAGES]


def test_tokenized_output_reflects_every_stage(spark, tmp_path):
    rng = random.Random(0)
    footer = "All rights are reserved here"
    clean_texts = {doc_id: random_prose(rng, 50) for doc_id in range(8)}
    texts = clean_texts | {
        0: f"{clean_texts[0]}\n{footer}",
        1: f"{clean_texts[1]}\n{footer}",
        -1: f"too short\n{footer}",
        20: "spam " * 100,
        21: clean_texts[2].upper().replace(" ", "  "),
    }
    records = [
        {
            "doc_id": i,
            "text": text,
            "source": "b" if i < 2 else "a",
            "n_chars": len(text),
        }
        for i, text in texts.items()
    ]
    write_parquet(DOCUMENTS.path(str(tmp_path)), DOCUMENTS, records)

    docs, stage_outputs = DOCUMENTS.read(spark, str(tmp_path)), []
    for _, apply_stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(apply_stage(spark, docs, str(tmp_path)))
        assert docs.dtypes == DOCUMENTS.read(spark, str(tmp_path)).dtypes
        assert all(row.n_chars == len(row.text) for row in docs.collect())
        stage_outputs.append(rows(docs.select("doc_id", "text")))
    filtered, line_deduplicated, doc_deduplicated, mixed = stage_outputs
    assert set(dict(filtered)) == {*clean_texts, 21}
    assert dict(line_deduplicated) == dict(filtered) | {1: clean_texts[1]}
    assert dict(doc_deduplicated) == clean_texts | {0: texts[0]}
    doc_counts = Counter(doc_id for doc_id, _ in mixed)
    assert doc_counts[0] + doc_counts[1] == 5 and doc_counts.total() == 7

    tokens = corpus_pipeline.run(spark, str(tmp_path))
    assert_same_rows(rows(pieces.decode(tokens, pieces.PieceModel.load())), mixed)


@pytest.mark.parametrize("name", STAGE_NAMES)
def test_stage_handles_edge_case_rows_and_empty_input(spark, name, odd_docs, no_docs):
    apply_stage = dict(corpus_pipeline.STAGES)[name]
    result = stage(apply_stage(spark, odd_docs, "unused"))
    assert result.count() > 0
    assert result.dtypes == odd_docs.dtypes or name == STAGE_NAMES[-1]
    assert rows(stage(apply_stage(spark, no_docs, "unused"))) == []
