"""Top-k inner product search within one shard of a pivot-distance index, and the bounds used for pruning."""

import numpy as np

VECTORS_PER_ANNULUS = 128
NO_SCORE = -(2**63) + 1

_ROUNDING_TOLERANCE = 1e-6


def squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.square(vectors, dtype=np.float64).sum(axis=-1)


def pairwise_distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Return the Euclidean distance from every vector to every pivot."""
    sq_dists = (
        squared_norms(vectors)[:, None]
        + squared_norms(pivots)
        - 2 * (vectors.astype(np.float64) @ pivots.T)
    )
    return np.sqrt(np.maximum(sq_dists, 0))


def score_upper_bounds(
    queries: np.ndarray, pivot: np.ndarray, inner_radii, outer_radii, max_sq_norms
) -> np.ndarray:
    """Return an upper bound on each query's score against the vectors in each annulus.

    An annulus holds vectors between `inner_radii` and `outer_radii` from the pivot, with squared norms up to
    `max_sq_norms`. By the triangle inequality they are at least `min_dists` from the query, and
    2 q.x = |q|^2 + |x|^2 - |q - x|^2.
    """
    query_sq_norms = squared_norms(queries)[:, None]
    pivot_dists = np.sqrt(squared_norms(queries - pivot))[:, None]
    min_dists = np.maximum(
        0, np.maximum(pivot_dists - outer_radii, inner_radii - pivot_dists)
    )
    triangle_bound = (query_sq_norms + max_sq_norms - min_dists**2) / 2
    ball_bound = (queries @ pivot)[:, None] + np.sqrt(query_sq_norms) * outer_radii
    return np.minimum(triangle_bound, ball_bound) + _ROUNDING_TOLERANCE * (
        query_sq_norms + max_sq_norms + squared_norms(pivot)
    )


def inner_products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Compute exact integer inner products, using much faster float64 math when every partial sum stays exact."""
    if squared_norms(queries).max() * squared_norms(vectors).max() < 2.0**104:
        return (queries.astype(np.float64) @ vectors.astype(np.float64).T).astype(
            np.int64
        )
    return queries @ vectors.T


def search_annuli(
    pivot: np.ndarray,
    ids: np.ndarray,
    vectors: np.ndarray,
    query_ids: np.ndarray,
    queries: np.ndarray,
    floors: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (query id, id, score) arrays for each query's top `k` matches in `vectors`.

    `vectors` must be sorted by distance from `pivot`. Scores below a query's minimum in `floors` are discarded.
    Annuli are scanned in descending order of mean upper bound, each only for the queries whose bound is at least
    their current k-th best score. The search stops early once no query's results can improve.
    """
    starts = np.arange(0, len(ids), VECTORS_PER_ANNULUS)
    radii = np.sqrt(squared_norms(vectors - pivot))
    inner_radii = np.minimum.reduceat(radii, starts)
    outer_radii = np.maximum.reduceat(radii, starts)
    bounds = score_upper_bounds(
        queries,
        pivot,
        inner_radii,
        outer_radii,
        np.maximum.reduceat(squared_norms(vectors), starts),
    )
    order = np.argsort(-bounds.mean(axis=0), kind="stable")
    remaining_bounds = np.maximum.accumulate(bounds[:, order[::-1]], axis=1)[:, ::-1]

    best_scores = np.full((len(queries), k), NO_SCORE)
    best_ids = np.zeros((len(queries), k), np.int64)
    for step, annulus in enumerate(order):
        thresholds = np.maximum(floors, best_scores[:, -1])
        if (remaining_bounds[:, step] < thresholds).all():
            break
        if not len(rows := np.flatnonzero(bounds[:, annulus] >= thresholds)):
            continue
        members = slice(starts[annulus], starts[annulus] + VECTORS_PER_ANNULUS)
        scores = inner_products(queries[rows], vectors[members])
        scores[
            (query_ids[rows, None] == ids[members]) | (scores < thresholds[rows, None])
        ] = NO_SCORE
        has_candidates = (scores > NO_SCORE).any(axis=1)
        rows = rows[has_candidates]
        scores = scores[has_candidates]
        candidate_ids = np.hstack(
            [best_ids[rows], np.broadcast_to(ids[members], scores.shape)]
        )
        candidate_scores = np.hstack([best_scores[rows], scores])
        top_k = np.lexsort((candidate_ids, -candidate_scores))[:, :k]
        best_ids[rows] = np.take_along_axis(candidate_ids, top_k, 1)
        best_scores[rows] = np.take_along_axis(candidate_scores, top_k, 1)
    row, rank = np.nonzero(best_scores > NO_SCORE)
    return query_ids[row], best_ids[row, rank], best_scores[row, rank]
