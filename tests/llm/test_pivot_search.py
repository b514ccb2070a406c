import numpy as np
import pytest
from pyspark.sql import functions as F

from seamwise.llm import annuli
from seamwise.llm.pivot_search import PivotIndex, quantize
from tests.comparing import rows
from tests.llm.corpus import table

VECTORS_SCHEMA = "vec_id BIGINT, vector ARRAY<BIGINT>"


def brute_force_knn(
    vectors: dict[int, list[int]], queries: dict[int, list[int]], k: int
) -> list[tuple]:
    neighbors = []
    for query_id, query in sorted(queries.items()):
        scores = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        ]
        neighbors += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(sorted(scores)[:k], 1)
        ]
    return neighbors


def test_search_is_exact_with_clusters_ties_and_many_duplicate_vectors(spark):
    rng = np.random.default_rng(7)
    matrix = rng.integers(-200, 200, (12, 6))[
        rng.integers(12, size=1500)
    ] + rng.integers(-3, 4, (1500, 6))
    matrix[::3] = matrix[0]
    matrix[1:200:3] = rng.integers(-400, 400, (67, 6))
    vectors = dict(enumerate(matrix.tolist(), -20))
    queries = {
        vec_id: vector for vec_id, vector in vectors.items() if vec_id % 20 == 0
    } | {9000: [0] * 6, 9001: [1] * 9}
    index = PivotIndex.build(
        table(spark, vectors.items(), VECTORS_SCHEMA), shard_vectors=150, n_pivots=8
    )
    assert index.shards.agg(F.max(F.size("ids"))).first()[0] < 200
    assert rows(
        index.search(table(spark, queries.items(), VECTORS_SCHEMA), 5)
    ) == brute_force_knn(vectors, queries, 5)


def test_search_drops_invalid_rows_and_deduplicates_ids(spark):
    valid_vectors = {
        1: [1, 2],
        2: [3],
        3: [],
        4: [2**30 + 1, 2**30 + 1],
        5: [2**30 + 3, -1],
        6: [0, 5],
    }
    dirty_rows = [
        (None, [1, 1]),
        (7, None),
        (8, [1, None]),
        (9, [2**40, 0]),
        (6, [0, 5]),
        (6, [9, 9]),
    ]
    vectors_df = table(
        spark, [*valid_vectors.items(), *dirty_rows], VECTORS_SCHEMA
    ).withColumn("score", F.lit("mine"))
    assert rows(PivotIndex.build(vectors_df).search(vectors_df, 9)) == brute_force_knn(
        valid_vectors, valid_vectors, 9
    )
    assert PivotIndex.build(vectors_df.limit(0)).search(vectors_df, 3).collect() == []


def test_quantize_floors_values_and_returns_null_for_non_finite_or_overflow(spark):
    embedding = [0.5, -0.001, float("nan"), float("-inf"), None, 1e30]
    quantized_df = table(spark, [(embedding,)], "embedding ARRAY<FLOAT>").select(
        quantize(F.col("embedding"))
    )
    assert quantized_df.first()[0] == [128, -1, None, None, None, None]


@pytest.mark.parametrize("reach", [0, 1000])
def test_bounds_prune_most_annuli(reach, monkeypatch):
    angles = np.linspace(0, np.pi, 6400)
    vectors = np.rint(
        10_000 * np.column_stack([np.cos(angles), np.sin(angles)])
    ).astype(np.int64)
    calls = []
    original_inner_products = annuli.inner_products
    monkeypatch.setattr(
        annuli,
        "inner_products",
        lambda *args: calls.append(1) or original_inner_products(*args),
    )
    pivot = vectors[0] * 1.0
    query_ids = np.array([reach])
    min_scores = np.array([annuli.NO_SCORE])
    _, ids, scores = annuli.search_annuli(
        pivot, np.arange(6400), vectors, query_ids, vectors[query_ids], min_scores, 5
    )
    expected = brute_force_knn(
        dict(enumerate(vectors.tolist())), {reach: vectors[reach].tolist()}, 5
    )
    assert list(zip(ids, scores)) == [row[2:] for row in expected]
    assert len(calls) <= 3
