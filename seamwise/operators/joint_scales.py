"""Fit one scale per chunk jointly across all overlaps and terms.

With chained scaling, one bad overlap shifts every later chunk. Here, any two chunks that share a date are
linked by their median ratio, and the scales are fitted to all links at once by solving a weighted
least-squares problem in log space.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seamwise.functions.arrays import array_median
from seamwise.keys import CHUNK_KEY, DATASET_KEY, SERIES_KEY
from seamwise.operators.joins import join_per_series
from seamwise.operators.readings import chunk_cells
from seamwise.operators.stitching import merge_mean
from seamwise.scratch import materialize
from seamwise.tasks import travels

_RELATIVE_RESIDUAL = 1e-14
_STEPS_PER_CHUNK = 50


def chunk_links(chunks: DataFrame) -> DataFrame:
    """Compute the valid pair count and median earlier / later ratio for overlapping chunks, adjacent or not.

    Readings are paired only within the same series and date, so non-overlapping chunks are never compared. Every
    chunk has at least one row; rows with null `earlier_idx` and `ratio` are placeholders, not links.
    """
    preceding = (
        Window.partitionBy(*SERIES_KEY, "obs_date")
        .orderBy("chunk_idx")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    reading = F.struct(
        F.col("chunk_idx").alias("earlier_idx"),
        F.col("index_value").alias("earlier_value"),
    )
    ratio = F.col("earlier_value") / F.col("index_value")
    return (
        chunk_cells(_overlapping_readings(chunks))
        .withColumn(
            "earlier",
            F.collect_list(F.when(F.col("obs_date").isNotNull(), reading)).over(
                preceding
            ),
        )
        .select(*CHUNK_KEY, "index_value", F.inline_outer("earlier"))
        .groupBy(*CHUNK_KEY, "earlier_idx")
        .agg(
            F.count("earlier_idx").alias("n_pairs"),
            array_median(F.collect_list(ratio)).alias("ratio"),
        )
    )


def joint_chunk_scales(chunks: DataFrame) -> DataFrame:
    """Fit each chunk's `scale` relative to `base_chunk_idx`, the lowest chunk index in its connected component.

    In most datasets only adjacent chunks are linked, so the optimal scales are a cumulative product. The remaining
    datasets use a solver, which receives only the links and never the readings.
    """
    links = materialize(chunk_links(chunks))
    chunk_window = Window.partitionBy(*DATASET_KEY).orderBy("chunk_idx")
    earliest_idx = F.col("earliest_idx")
    per_chunk = (
        links.groupBy(*CHUNK_KEY)
        .agg(
            F.min("earlier_idx").alias("earliest_idx"),
            F.coalesce(F.min("ratio"), F.lit(1.0)).alias("ratio"),
        )
        .withColumn(
            "skips",
            F.coalesce(
                earliest_idx < F.lag("chunk_idx").over(chunk_window), F.lit(False)
            ),
        )
        .withColumn(
            "needs_solver", F.bool_or("skips").over(Window.partitionBy(*DATASET_KEY))
        )
    )
    chain_window = Window.partitionBy(*DATASET_KEY, "base_chunk_idx").orderBy(
        "chunk_idx"
    )
    chained_scales = (
        per_chunk.filter("NOT needs_solver")
        .withColumn(
            "base_chunk_idx",
            F.max(F.when(earliest_idx.isNull(), F.col("chunk_idx"))).over(chunk_window),
        )
        .select(
            *CHUNK_KEY,
            "base_chunk_idx",
            F.product("ratio").over(chain_window).alias("scale"),
        )
    )
    solver_links = links.join(
        per_chunk.filter("needs_solver").select(*DATASET_KEY).distinct(),
        DATASET_KEY,
        "left_semi",
    )
    schema = "dataset_id BIGINT, chunk_idx INT, base_chunk_idx INT, scale DOUBLE"
    return chained_scales.unionByName(
        solver_links.groupBy(*DATASET_KEY).applyInArrow(_fit_dataset_scales, schema)
    )


def stitch_jointly(chunks: DataFrame) -> DataFrame:
    """Stitch series using the jointly fitted scales, so sparse terms benefit from the other terms' overlaps."""
    scale_map = F.map_from_entries(
        F.collect_list(F.struct("chunk_idx", "scale"))
    ).alias("by_chunk")
    # Join the scales on the series key so the readings stay in the partitions that were sized for them.
    scales = (
        chunks.select(*CHUNK_KEY, "term")
        .join(joint_chunk_scales(chunks), CHUNK_KEY)
        .groupBy(*SERIES_KEY)
        .agg(scale_map)
    )
    scale_columns = {
        "scale": F.col("by_chunk")[F.col("chunk_idx")],
        "has_run_away": F.lit(False),
    }
    return merge_mean(join_per_series(chunks, scales).withColumns(scale_columns))


@travels
def fit_scales(
    chunk_ids: np.ndarray,
    earlier_ids: np.ndarray,
    later_ids: np.ndarray,
    weights: np.ndarray,
    ratios: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Minimise sum(weight * (ln(scale[later] / scale[earlier]) - ln(ratio))^2) with base chunks fixed at scale 1.

    Returns each chunk's base chunk and scale. The conjugate gradient method runs directly on the edge list, so
    memory is linear in the number of links. In exact arithmetic it needs at most one iteration per chunk;
    `ArithmeticError` is raised if it has not converged after `_STEPS_PER_CHUNK` iterations per chunk.
    """
    n_chunks = len(chunk_ids)
    earlier_pos = np.searchsorted(chunk_ids, earlier_ids)
    later_pos = np.searchsorted(chunk_ids, later_ids)
    roots = _find_component_roots(n_chunks, earlier_pos, later_pos)
    is_free = roots != np.arange(n_chunks)

    def sum_per_chunk(link_values: np.ndarray) -> np.ndarray:
        weighted = weights * link_values
        return is_free * (
            np.bincount(later_pos, weighted, n_chunks)
            - np.bincount(earlier_pos, weighted, n_chunks)
        )

    log_scales = np.zeros(n_chunks)
    direction = residual = sum_per_chunk(np.log(ratios))
    residual_sq = residual @ residual
    tolerance = residual_sq * _RELATIVE_RESIDUAL**2
    for _ in range(_STEPS_PER_CHUNK * n_chunks):
        if residual_sq <= tolerance:
            return chunk_ids[roots], np.exp(log_scales)
        laplacian_product = sum_per_chunk(direction[later_pos] - direction[earlier_pos])
        step_size = residual_sq / (direction @ laplacian_product)
        log_scales = log_scales + step_size * direction
        residual = residual - step_size * laplacian_product
        prev_residual_sq = residual_sq
        residual_sq = residual @ residual
        direction = residual + residual_sq / prev_residual_sq * direction
    raise ArithmeticError(
        f"the scales of {n_chunks} chunks did not converge; the squared residual is {residual_sq}"
    )


def _overlapping_readings(chunks: DataFrame) -> DataFrame:
    """Keep only positive readings dated on or before an earlier chunk's end, or on or after a later chunk's start."""
    earlier_window, later_window = (
        Window.partitionBy(*SERIES_KEY)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, -1)
        for order in (F.asc("chunk_idx"), F.desc("chunk_idx"))
    )

    def is_overlap_candidate(day: Column, value: Column) -> Column:
        return (value > 0) & (
            (day <= F.col("earlier_end")) | (day >= F.col("later_start"))
        )

    return (
        chunks.withColumn(
            "earlier_end",
            F.max(F.array_max(F.map_keys("readings"))).over(earlier_window),
        )
        .withColumn(
            "later_start", F.min(F.array_min(F.map_keys("readings"))).over(later_window)
        )
        .withColumn("readings", F.map_filter("readings", is_overlap_candidate))
    )


def _fit_dataset_scales(rows: pa.Table) -> pa.Table:
    """Fit the scales for one dataset from its `chunk_links` rows."""
    chunk_ids = np.unique(rows["chunk_idx"])
    links = rows.drop_null().sort_by(
        [("chunk_idx", "ascending"), ("earlier_idx", "ascending")]
    )
    columns = (
        links[name].to_numpy()
        for name in ("earlier_idx", "chunk_idx", "n_pairs", "ratio")
    )
    base_ids, scales = fit_scales(chunk_ids, *columns)
    dataset_ids = pa.repeat(rows["dataset_id"][0], len(chunk_ids))
    return pa.table(
        {
            "dataset_id": dataset_ids,
            "chunk_idx": chunk_ids,
            "base_chunk_idx": base_ids,
            "scale": scales,
        }
    )


def _find_component_roots(
    n_chunks: int, earlier_pos: np.ndarray, later_pos: np.ndarray
) -> np.ndarray:
    """Return the lowest position in each chunk's connected component."""
    roots = np.arange(n_chunks)
    while (roots[earlier_pos] != roots[later_pos]).any():
        np.minimum.at(roots, later_pos, roots[earlier_pos])
        np.minimum.at(roots, earlier_pos, roots[later_pos])
        roots = roots[roots]
    return roots
