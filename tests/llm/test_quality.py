from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from seamwise.llm.networks import TwoLayerNetwork, fit_temperature, sigmoid
from seamwise.llm.quality import (
    ConstantModel,
    drop_low_quality,
    score_quality,
    train_quality_model,
)
from seamwise.llm.random_indexing import (
    N_BUCKETS,
    N_DIMENSIONS,
    add_contexts,
    learn_word_vectors,
    pool_documents,
    contexts_to_word_vectors,
)
from tests.comparing import rows
from tests.llm.corpus import EDGE_CASE_TEXTS, random_prose, table, words

LABELS_SCHEMA = "doc_id BIGINT, quality BIGINT"


def compute_local_word_vectors(texts: list[str]) -> np.ndarray:
    contexts = np.zeros((N_BUCKETS, N_DIMENSIONS), np.int64)
    add_contexts(contexts, pa.array(texts))
    return contexts_to_word_vectors(contexts)


def junk(rng: Random) -> str:
    if rng.random() < 0.5:
        return " ".join(word for word in words(rng, 8) for _ in range(12))
    return rng.choice([" | ", "!!! "]).join(words(rng, 80))


def test_words_with_identical_contexts_get_identical_vectors():
    vectors = compute_local_word_vectors(["a red car", "a blue car", "we swim daily"])
    red, blue, swim = pool_documents(pa.array(["red", "blue", "swim"]), vectors)[
        :, :N_DIMENSIONS
    ]
    assert (red == blue).all() and red @ swim < 0.5


def test_distributed_word_vectors_match_local_computation(spark):
    texts = [random_prose(Random(seed), 50) for seed in range(40)]
    assert (
        learn_word_vectors(table(spark, enumerate(texts)).repartition(3))
        == compute_local_word_vectors(texts)
    ).all()


def test_pooling_is_batch_independent_and_does_not_truncate_long_texts():
    texts = [
        random_prose(Random(1), 3000),
        "go " * 9000,
        "",
        random_prose(Random(2), 7),
    ]
    vectors = compute_local_word_vectors(texts)
    batch_features = pool_documents(pa.array(texts), vectors)
    assert (
        batch_features
        == np.vstack([pool_documents(pa.array([text]), vectors) for text in texts])
    ).all()
    assert batch_features[1, N_DIMENSIONS:] == pytest.approx(
        [1, 1, 1, np.log(9001)], abs=0.02
    )
    assert not batch_features[2].any()


def test_network_learns_nonlinear_decision_boundary():
    features = np.random.default_rng(8).normal(size=(1500, 2))
    targets = (features[:, 0] * features[:, 1] > 0) * 1.0
    network = TwoLayerNetwork.fit(features[:1000], targets[:1000])
    assert np.mean((network.logits(features[1000:]) > 0) == targets[1000:]) > 0.95


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(9)
    logits = rng.normal(0, 2, 20_000)
    assert fit_temperature(
        3 * logits, 1.0 * (rng.random(20_000) < sigmoid(logits))
    ) == pytest.approx(3, rel=0.07)


def test_classifies_held_out_documents_and_scores_edge_case_rows(spark):
    rng = Random(10)
    true_labels = [int(doc_id % 4 > 0) for doc_id in range(500)]
    texts = [
        random_prose(rng, rng.randint(40, 200)) if label else junk(rng)
        for label in true_labels
    ]
    docs_df = table(
        spark, [*enumerate(texts + EDGE_CASE_TEXTS), (None, texts[1]), (1, texts[1])]
    )
    labels_df = table(
        spark,
        [
            *enumerate(true_labels[:400]),
            (1, 1),
            (2, None),
            (3, 7),
            (None, 0),
            (9999, 0),
        ],
        LABELS_SCHEMA,
    )
    model = train_quality_model(docs_df, labels_df, max_examples=300)

    name_collision_df = docs_df.withColumn("quality_score", F.lit("mine"))
    scores = dict(
        rows(score_quality(name_collision_df, model), "doc_id", "quality_score")
    )
    assert (
        np.mean(
            [
                (scores[doc_id] >= 0.7) == true_labels[doc_id]
                for doc_id in range(400, 500)
            ]
        )
        >= 0.95
    )
    assert all(0 <= score <= 1 for score in scores.values())
    assert scores[None] == scores[1] and scores[500] == scores[501]
    retained_rows = set(
        rows(drop_low_quality(name_collision_df, model), "doc_id", "quality_score")
    )
    assert retained_rows == {
        (doc_id, "mine") for doc_id, score in scores.items() if score >= 0.7
    }


@pytest.mark.parametrize("labels, score", [([], 1.0), ([(0, 0), (1, 0)], 0.0)])
def test_empty_or_single_class_labels_yield_constant_model(spark, labels, score):
    assert train_quality_model(
        table(spark, enumerate("ab")), table(spark, labels, LABELS_SCHEMA)
    ) == ConstantModel(score)
