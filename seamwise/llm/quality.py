"""Quality classifier built from pooled random-indexing word vectors, a two-layer network and temperature scaling."""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seamwise.llm.arrays import pack_lists, unpack_lists
from seamwise.llm.networks import TwoLayerNetwork, fit_temperature, sigmoid
from seamwise.llm.random_indexing import N_FEATURES, learn_word_vectors, pool_documents
from seamwise.llm.sampling import collect_bounded
from seamwise.llm.workers import apply_in_slices, sanitize_text

MIN_SCORE = 0.7
# Every Nth example is held out from network training and used to fit the temperature.
CALIBRATION_STEP = 5


@dataclass(frozen=True)
class QualityModel:
    vectors: np.ndarray
    network: TwoLayerNetwork
    temperature: float

    def __call__(self, texts: pa.Array) -> pa.Array:
        logits = self.network.logits(pool_documents(texts, self.vectors))
        return pa.array(sigmoid(logits / self.temperature).round(9))


@dataclass(frozen=True)
class ConstantModel:
    """Fallback model that returns a fixed score, used when the training labels are identical or missing."""

    score: float

    def __call__(self, texts: pa.Array) -> pa.Array:
        return pa.array(np.full(len(texts), self.score))


def train_quality_model(
    documents: DataFrame, labels: DataFrame, max_examples: int = 20_000
) -> QualityModel | ConstantModel:
    """Train a classifier that predicts the binary label in `labels` (doc_id, quality) from `text` alone.

    Word vectors are learned unsupervised from all documents. The network and temperature are fitted on at most
    `max_examples` labelled documents, sampled by a hash of doc_id.

    Labels other than 0 or 1 and labels with no matching document are ignored. Multiple labels for a document are
    averaged, and rows with the same doc_id are deduplicated to one example. If all labels are identical, the model
    always predicts that value. If there are no labels, it always predicts 1, as there is no evidence of low quality.
    """
    targets = (
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("target"))
        .join(documents.select("doc_id").distinct(), "doc_id")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    vectors = learn_word_vectors(documents)
    extract_features = partial(_extract_feature_lists, vectors=vectors)
    features = apply_in_slices(
        documents.sparkSession, extract_features, sanitize_text("text"), "ARRAY<DOUBLE>"
    )
    examples = collect_bounded(
        documents.select("doc_id", "text")
        .join(F.broadcast(targets), "doc_id")
        .withColumn("features", features)
        .groupBy(F.xxhash64("doc_id").alias("draw"), "target")
        .agg(F.min("features").alias("features"))
    )
    order = np.argsort(examples["draw"].to_numpy())
    feature_matrix = unpack_lists(examples["features"].combine_chunks())[0].reshape(
        -1, N_FEATURES
    )
    return fit_quality_model(
        vectors, feature_matrix[order], examples["target"].to_numpy()[order]
    )


def fit_quality_model(
    vectors: np.ndarray, features: np.ndarray, targets: np.ndarray
) -> QualityModel | ConstantModel:
    """Fit and calibrate the model. The examples must already be in random order."""
    if len(np.unique(targets)) < 2:
        return ConstantModel(float(targets[0]) if len(targets) else 1.0)
    is_holdout = np.zeros(len(targets), bool)
    for class_mask in (targets < 0.5, targets >= 0.5):
        is_holdout[
            np.flatnonzero(class_mask)[CALIBRATION_STEP - 1 :: CALIBRATION_STEP]
        ] = True
    network = TwoLayerNetwork.fit(features[~is_holdout], targets[~is_holdout])
    return QualityModel(
        vectors,
        network,
        fit_temperature(network.logits(features[is_holdout]), targets[is_holdout]),
    )


def score_quality(
    documents: DataFrame, model: QualityModel | ConstantModel
) -> DataFrame:
    """Add `quality_score`, the predicted probability that the label is 1, based only on the full `text`.

    Null text is treated as empty, and empty text is scored normally. Identical texts get identical scores, and empty
    input gives empty output. Other columns are preserved, but an existing `quality_score` is overwritten.
    """
    score = apply_in_slices(
        documents.sparkSession, model, sanitize_text("text"), "DOUBLE"
    )
    return documents.withColumn("quality_score", score)


def drop_low_quality(
    documents: DataFrame,
    model: QualityModel | ConstantModel,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Return the documents that score at least `min_score`, with their columns unchanged."""
    scored = score_quality(
        documents.select("text", F.struct("*").alias("document")), model
    )
    return scored.filter(F.col("quality_score") >= min_score).select("document.*")


def _extract_feature_lists(texts: pa.Array, vectors: np.ndarray) -> pa.Array:
    return pack_lists(
        pool_documents(texts, vectors).ravel(), np.arange(len(texts) + 1) * N_FEATURES
    )
