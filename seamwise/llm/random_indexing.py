"""Random-indexing word vectors (Kanerva et al., 2000) and pooled document features.

Every word has a fixed, sparse index vector with a few +1 and -1 entries. Its word vector is the sum of the index
vectors of its neighbours across the corpus. Runs of symbols count as words. Words are hashed into `N_BUCKETS` rows,
so the table size is independent of the corpus and there are no out-of-vocabulary words. All sums are over integers,
so the results don't depend on how the corpus is partitioned.
"""

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seamwise.llm.arrays import mix64, offsets_to_row_indices, run_offsets
from seamwise.llm.sampling import collect_bounded
from seamwise.llm.words import ALPHANUMERIC_OR_SYMBOLS, hash_words
from seamwise.llm.workers import row_slices, ship_package_to_executors, sanitize_text

N_BUCKETS = 2**14
N_DIMENSIONS = 48
N_NONZEROS = 4
# Word distances at which pooling computes the cosine similarity between a document's word vectors.
LAGS = (1, 2)
N_FEATURES = N_DIMENSIONS + len(LAGS) + 2

_DIMENSION_COLUMNS = [f"d{dimension}" for dimension in range(N_DIMENSIONS)]
_QUANTIZATION_SCALE = 127
_WORDS_PER_BATCH = 2**12


def learn_word_vectors(documents: DataFrame) -> np.ndarray:
    """Learn word vectors from the `text` of all documents, returning one row per hash bucket.

    Each task computes partial context sums, which Spark then aggregates.
    """
    ship_package_to_executors(documents.sparkSession)
    schema = ", ".join(f"{name} BIGINT" for name in ["bucket", *_DIMENSION_COLUMNS])
    partial_sums = documents.select(sanitize_text("text").alias("text")).mapInArrow(
        _sum_contexts, schema
    )
    totals = collect_bounded(
        partial_sums.groupBy("bucket").agg(
            *(F.sum(name).alias(name) for name in _DIMENSION_COLUMNS)
        )
    )
    contexts = np.zeros((N_BUCKETS, N_DIMENSIONS))
    contexts[totals["bucket"].to_numpy()] = np.column_stack(
        [totals[name].to_numpy() for name in _DIMENSION_COLUMNS]
    )
    return contexts_to_word_vectors(contexts)


def contexts_to_word_vectors(contexts: np.ndarray) -> np.ndarray:
    """Normalize and quantize context sums, subtracting the mean to offset neighbours common to all words."""
    directions = _normalize_rows(contexts)
    is_nonzero = directions.any(axis=1)
    directions[is_nonzero] -= directions.sum(axis=0) / (is_nonzero.sum() + 1)
    return np.rint(_QUANTIZATION_SCALE * _normalize_rows(directions)).astype(np.float32)


def add_contexts(contexts: np.ndarray, texts: pa.Array) -> None:
    """Add the index vectors of the previous and next words to each word's row of `contexts`, in place.

    The previous word's vector is rotated by one position to distinguish left from right context (Sahlgren et al., 2008).
    """
    buckets, offsets = _hash_words_to_buckets(texts)
    has_previous = np.ones(len(buckets) + 1, bool)
    has_previous[offsets] = False
    right_indices = np.flatnonzero(has_previous)
    left = buckets[right_indices - 1]
    right = buckets[right_indices]
    flat_contexts = contexts.reshape(-1)
    for rotation, (word, neighbour) in enumerate([(left, right), (right, left)]):
        row_starts = word * N_DIMENSIONS
        for band, positions in enumerate(
            (_nonzero_positions() + rotation) % N_DIMENSIONS
        ):
            np.add.at(
                flat_contexts, row_starts + positions.take(neighbour), (-1) ** band
            )


def pool_documents(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Pool word vectors into one row of `N_FEATURES` features per text.

    The features are the mean word vector, the mean cosine similarity between words at each of the `LAGS`, the norm
    of the mean vector, and log1p of the word count. A text with no words yields all zeros.
    """
    buckets, offsets = _hash_words_to_buckets(texts)
    word_to_row = offsets_to_row_indices(offsets)
    sums = np.zeros((len(texts), N_DIMENSIONS + len(LAGS)))
    for batch_start in range(0, len(buckets), _WORDS_PER_BATCH):
        window = slice(batch_start, batch_start + _WORDS_PER_BATCH + max(LAGS))
        word_vecs = vectors.take(buckets[window], axis=0)
        row_ids = word_to_row[window]
        starts = run_offsets(row_ids[:_WORDS_PER_BATCH])[:-1]
        is_member = (row_ids[starts, None] == row_ids[:_WORDS_PER_BATCH]).astype(
            np.float32
        )
        sums[row_ids[starts], :N_DIMENSIONS] += is_member @ word_vecs[:_WORDS_PER_BATCH]
        for column, lag in enumerate(LAGS, N_DIMENSIONS):
            products = (
                np.einsum("ij,ij->i", word_vecs[:-lag], word_vecs[lag:])
                * (row_ids[:-lag] == row_ids[lag:])
            )[:_WORDS_PER_BATCH]
            sums[:, column] += np.bincount(
                row_ids[: len(products)], products, len(texts)
            )
    n_words = np.diff(offsets)[:, None]
    mean = sums[:, :N_DIMENSIONS] / _QUANTIZATION_SCALE / np.maximum(n_words, 1)
    cosines = (
        sums[:, N_DIMENSIONS:] / _QUANTIZATION_SCALE**2 / np.maximum(n_words - LAGS, 1)
    )
    return np.hstack(
        [mean, cosines, np.linalg.norm(mean, axis=1, keepdims=True), np.log1p(n_words)]
    )


def _sum_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    contexts = np.zeros((N_BUCKETS, N_DIMENSIONS), np.int64)
    for batch in batches:
        for rows in row_slices(batch["text"]):
            add_contexts(contexts, batch["text"][rows])
    nonzero_buckets = np.flatnonzero(contexts.any(axis=1))
    yield pa.record_batch(
        [nonzero_buckets, *contexts[nonzero_buckets].T],
        names=["bucket", *_DIMENSION_COLUMNS],
    )


def _hash_words_to_buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = hash_words(texts, ALPHANUMERIC_OR_SYMBOLS)
    return words.values.view(np.int64) & (N_BUCKETS - 1), words.offsets


@cache
def _nonzero_positions() -> np.ndarray:
    """Return each index vector's nonzero positions: one in each of `N_NONZEROS` bands, whose signs alternate."""
    band_width = N_DIMENSIONS // N_NONZEROS
    band_offsets = mix64(
        np.arange(1, N_NONZEROS * N_BUCKETS + 1, dtype=np.uint64)
    ).reshape(N_NONZEROS, N_BUCKETS) % np.uint64(band_width)
    return (
        band_offsets.astype(np.uint8)
        + np.arange(0, N_DIMENSIONS, band_width, dtype=np.uint8)[:, None]
    )


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-12)
