import math
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from tests.helpers import rows, table, values
from tests.llm.texts import documents, random_prose
from threshery.llm import queries
from threshery.llm.corpus import LABELS
from threshery.llm.quality_classifier import (
    FtrlOptimiser,
    HashedNgramVectorizer,
    train_classifier,
)


def make_labels_df(spark, records):
    return table(spark, list(records), "doc_id bigint, label int")


def vectorize(text):
    _, buckets, feature_values = HashedNgramVectorizer().vectors(pa.array([text]))
    return dict(zip(buckets.tolist(), feature_values.tolist(), strict=True))


def test_predicts_held_out_labels(spark, sample_dir, sample_texts):
    labels = dict(rows(LABELS.read(spark, sample_dir).select("doc_id", "quality")))
    result = queries.quality_scores(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in result) == sorted(sample_texts)
    for row in result:
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
    for label in (0, 1):
        predictions = [
            r.predicted for r in result if r.held_out and labels.get(r.doc_id) == label
        ]
        assert predictions.count(label) >= 0.9 * len(predictions) > 0


def test_ftrl_updates_match_published_algorithm():
    rng = random.Random(0)
    ftrl = FtrlOptimiser(alpha=0.5, beta=1.0, l1=0.3, l2=0.1)
    state = np.zeros((2, 6))
    z = [0.0] * 6
    n = [0.0] * 6

    def weight(i):
        if abs(z[i]) <= ftrl.l1:
            return 0.0
        denominator = (ftrl.beta + math.sqrt(n[i])) / ftrl.alpha + ftrl.l2
        return -(z[i] - math.copysign(ftrl.l1, z[i])) / denominator

    for _ in range(100):
        x = {i: rng.random() for i in rng.sample(range(6), 3)}
        label, w = int(0 in x), {i: weight(i) for i in x}
        p = 1 / (1 + math.exp(-sum(w[i] * x[i] for i in x)))
        for i in x:
            g = (p - label) * x[i]
            z[i] += g - (math.sqrt(n[i] + g * g) - math.sqrt(n[i])) / ftrl.alpha * w[i]
            n[i] += g * g
        ftrl.learn(state, np.array(list(x)), np.array(list(x.values())), label)
    assert ftrl.weights(*state) == pytest.approx([weight(i) for i in range(6)])


def test_feature_vector_is_independent_of_other_texts_in_batch():
    texts = ["One two!!", "", "two one", "one", "one one"]
    row_ids, buckets, feature_values = HashedNgramVectorizer().vectors(pa.array(texts))
    for row, text in enumerate(texts):
        assert dict(
            zip(buckets[row_ids == row], feature_values[row_ids == row], strict=True)
        ) == vectorize(text)
    assert vectorize("One two!!") == vectorize("one\ttwo !!") != vectorize("two one !!")
    assert [len(vectorize(text)) for text in texts] == [6, 1, 4, 2, 4]


def test_sharded_training_learns_word_order_regardless_of_partitioning(spark):
    rng = random.Random(0)
    texts = [
        f"{random_prose(rng, 5)} {'now buy' if i % 2 else 'buy now'}"
        for i in range(400)
    ]
    docs = documents(spark, texts)
    labels = make_labels_df(spark, ((i, i % 2) for i in range(300)))
    settings = {"shard_examples": 70, "max_examples": 280, "epochs": 2}
    model = train_classifier(docs, labels, **settings)
    repartitioned_model = train_classifier(docs.repartition(3), labels, **settings)
    assert np.allclose(model.weights, repartitioned_model.weights)
    for doc_id, score in rows(model.score(docs.where("doc_id >= 300"))):
        margin = sum(model.weights[i] * x for i, x in vectorize(texts[doc_id]).items())
        assert score == pytest.approx(1 / (1 + math.exp(-margin)))
        assert round(score) == doc_id % 2


def test_scores_every_row_with_edge_case_documents_and_labels(
    spark, odd_docs, odd_records
):
    edge_case_labels = [
        (1, 0),
        (4, 1),
        (4, 1),
        (5, 0),
        (5, 1),
        (6, None),
        (None, 1),
        (9, 7),
        (99, 1),
    ]
    model = train_classifier(
        odd_docs, make_labels_df(spark, edge_case_labels), epochs=1
    )
    scores = rows(model.score(odd_docs))
    assert len(scores) == len(odd_records) and all(0 < score < 1 for _, score in scores)
    assert dict(scores)[1] == dict(scores)[2] == dict(scores)[3]


def test_training_deduplicates_documents_by_id(spark):
    labels = make_labels_df(spark, [(0, 0), (1, 1)])
    docs = documents(spark, ["buy now", "some fine words"])
    duplicates = table(
        spark, [(0, "buy now"), (1, None), (1, "other")] * 200, docs.schema.toDDL()
    )
    expected = train_classifier(docs, labels, epochs=1).weights
    assert np.array_equal(
        train_classifier(docs.union(duplicates), labels, epochs=1).weights, expected
    )


def test_empty_training_set_gives_scores_of_one_half(spark, no_docs):
    model = train_classifier(no_docs, make_labels_df(spark, []), epochs=1)
    assert rows(model.score(no_docs)) == []
    assert values(model.score(documents(spark, ["any text", None])), "score") == [
        0.5,
        0.5,
    ]
