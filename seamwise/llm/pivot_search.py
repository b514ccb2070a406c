"""Exact top-k search by inner product over a pivot-distance index.

The index follows Jagadish et al., "iDistance" (ACM TODS 2005): every vector is keyed by its nearest pivot and its
distance from it. Each pivot's vectors are hash-partitioned into shards of bounded size, so skew from a dense
cluster or duplicate vectors is spread over many tasks. A query first searches its home shard, one of the shards of
its nearest pivot. The k-th score found there is then used to prune pivots and annuli by the triangle inequality.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seamwise.llm.annuli import (
    NO_SCORE,
    pairwise_distances,
    score_upper_bounds,
    search_annuli,
    squared_norms,
)
from seamwise.llm.arrays import (
    mix64,
    offsets_to_row_indices,
    make_struct_array,
    unpack_lists,
)
from seamwise.llm.sampling import bounded_sample
from seamwise.llm.workers import apply_in_slices
from seamwise.scratch import materialize

QUERY_BLOCK_SIZE = 2048
PIVOT_SAMPLE_SIZE = 4096
MAX_PIVOTS = 1024

_VECTORS_PER_PIVOT = 512
_PIVOT_ITERATIONS = 8
_BLOCK_SCHEMA = "pivot INT, shard INT, query_ids ARRAY<BIGINT>, queries ARRAY<BIGINT>, floors ARRAY<BIGINT>"
_RESULT_SCHEMA = "query_id BIGINT, vec_id BIGINT, score BIGINT"


def quantize(embedding: Column, scale: int = 256) -> Column:
    """Return floor(scale * x) for each component, or null where it is null, non-finite, or overflows 64 bits."""

    def quantize_component(x: Column) -> Column:
        scaled = x.cast("double") * scale
        return F.when(F.abs(scaled) < 2.0**63, F.floor(scaled))

    return F.transform(embedding, quantize_component)


@dataclass(frozen=True)
class Directory:
    """Per-pivot metadata: pivot vector, shard count, and the maximum distance and squared norm of its vectors."""

    pivots: np.ndarray
    n_shards: np.ndarray
    radii: np.ndarray
    longest: np.ndarray


@dataclass(frozen=True)
class PivotIndex:
    """An index over (vec_id, vector) rows with integer components.

    Input and query rows are dropped if the id, the vector or any component is null, or if the squared norm is at
    least 2^62, since scores could overflow 64 bits. Rows are deduplicated by id, keeping the lexicographically
    smallest vector. Shorter vectors, including empty ones, are zero-padded. Other columns are ignored.
    """

    directory: Directory
    shards: DataFrame

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        shard_vectors: int = 16_384,
        n_pivots: int | None = None,
    ) -> "PivotIndex":
        """Index all valid rows. Pivots come from a sample of `PIVOT_SAMPLE_SIZE` rows and affect speed, not results."""
        spark = vectors.sparkSession
        valid_df = _filter_valid_vectors(vectors)
        n_rows, n_dimensions = valid_df.agg(
            F.count("*"), F.max(F.size("vector"))
        ).first()
        sample = (
            bounded_sample(valid_df, "vec_id", PIVOT_SAMPLE_SIZE, n_rows)
            .toArrow()["vector"]
            .combine_chunks()
        )
        n_pivots = min(MAX_PIVOTS, n_pivots or 1 + n_rows // _VECTORS_PER_PIVOT)
        pivots = _choose_pivots(_to_matrix(sample, n_dimensions or 1), n_pivots)

        key_type = "STRUCT<pivot: INT, distance: DOUBLE, squared_norm: DOUBLE>"
        key = apply_in_slices(
            spark, partial(_assign_pivots, pivots=pivots), F.col("vector"), key_type
        )
        keyed_df = materialize(
            _deduplicate_by_id(valid_df)
            .withColumn("key", key)
            .select("vec_id", "vector", "key.*")
        )
        pivot_stats = np.zeros((3, len(pivots)))
        stats_df = keyed_df.groupBy("pivot").agg(
            F.count("*"), F.max("distance"), F.max("squared_norm")
        )
        for pivot, *values in stats_df.collect():
            pivot_stats[:, pivot] = values
        directory = Directory(
            pivots,
            np.ceil(pivot_stats[0] / shard_vectors).astype(np.int32),
            *pivot_stats[1:],
        )

        shard = F.pmod(
            F.hash("vec_id"), F.get(F.lit(directory.n_shards), F.col("pivot"))
        ).alias("shard")
        padding = F.array_repeat(
            F.lit(0).cast("bigint"), pivots.shape[1] - F.size("vector")
        )
        member = F.struct(
            "distance", "vec_id", F.concat("vector", padding).alias("vector")
        )
        shards_df = keyed_df.groupBy("pivot", shard).agg(
            F.sort_array(F.collect_list(member)).alias("members")
        )
        columns = F.col("members.vec_id").alias("ids"), F.flatten(
            "members.vector"
        ).alias("vectors")
        return cls(directory, materialize(shards_df.select("pivot", "shard", *columns)))

    def search(self, queries: DataFrame, k: int) -> DataFrame:
        """Return (query_id, rank, vec_id, score) for the top `k` inner products of each (vec_id, vector) query.

        The vector with the query's own id is excluded. Ties go to the smaller vec_id. A query with fewer than `k`
        candidates returns all of them, so an empty index or query set produces no rows.
        """
        if k < 1:
            raise ValueError("k must be at least 1")
        queries = _deduplicate_by_id(_filter_valid_vectors(queries)).withColumnRenamed(
            "vec_id", "query_id"
        )
        home_results = materialize(
            self._visit(queries.withColumn("floor", F.lit(NO_SCORE)), k, home=True)
        )
        thresholds = home_results.groupBy("query_id").agg(
            F.when(F.count("*") == k, F.min("score")).alias("floor")
        )
        bounded_queries = queries.join(thresholds, "query_id", "left").withColumn(
            "floor", F.coalesce("floor", F.lit(NO_SCORE))
        )
        candidates = home_results.unionByName(
            self._visit(bounded_queries, k, home=False)
        )
        rank = F.row_number().over(
            Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        )
        return candidates.select(
            "query_id", rank.alias("rank"), "vec_id", "score"
        ).filter(F.col("rank") <= k)

    def _visit(self, queries: DataFrame, k: int, home: bool) -> DataFrame:
        """Search query blocks against their home shards if `home` is true, or else all other unpruned shards."""
        blocks_df = queries.mapInArrow(
            partial(_route_queries, directory=self.directory, home=home), _BLOCK_SCHEMA
        )
        joined_df = blocks_df.join(self.shards.hint("merge"), ["pivot", "shard"])
        return joined_df.mapInArrow(
            partial(_search_shards, pivots=self.directory.pivots, k=k), _RESULT_SCHEMA
        )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    squared_norm = F.aggregate(
        "vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    typed_df = vectors.select(
        F.col("vec_id").cast("bigint"), F.col("vector").cast("array<bigint>")
    )
    return typed_df.filter(F.col("vec_id").isNotNull() & (squared_norm < 2.0**62))


def _deduplicate_by_id(vectors: DataFrame) -> DataFrame:
    return vectors.groupBy("vec_id").agg(F.min("vector").alias("vector"))


def _to_matrix(vectors: pa.Array, n_dimensions: int) -> np.ndarray:
    """Stack vectors as zero-padded or truncated rows. Truncated components would only be multiplied by zero."""
    values, offsets = unpack_lists(vectors)
    row = offsets_to_row_indices(offsets)
    column = np.arange(len(values)) - offsets[row]
    in_bounds = column < n_dimensions
    matrix = np.zeros((len(vectors), n_dimensions), np.int64)
    matrix[row[in_bounds], column[in_bounds]] = values[in_bounds]
    return matrix


def _choose_pivots(sample: np.ndarray, n_pivots: int) -> np.ndarray:
    """Return approximate k-means centroids of the sample, which must be in random order."""
    pivots = (
        sample[:n_pivots].astype(np.float64)
        if len(sample)
        else np.zeros((1, sample.shape[1]))
    )
    for _ in range(_PIVOT_ITERATIONS):
        nearest = pairwise_distances(sample, pivots).argmin(axis=1)
        for pivot in np.unique(nearest):
            pivots[pivot] = sample[nearest == pivot].mean(axis=0)
    return pivots


def _assign_pivots(vectors: pa.Array, pivots: np.ndarray) -> pa.Array:
    matrix = _to_matrix(vectors, pivots.shape[1])
    nearest = pairwise_distances(matrix, pivots).argmin(axis=1)
    distance = np.sqrt(squared_norms(matrix - pivots[nearest]))
    return make_struct_array(
        pivot=nearest, distance=distance, squared_norm=squared_norms(matrix)
    )


def _route_queries(
    batches: Iterator[pa.RecordBatch], directory: Directory, home: bool
) -> Iterator[pa.RecordBatch]:
    active_pivots = np.flatnonzero(directory.n_shards)
    for batch in batches if len(active_pivots) else ():
        for start in range(0, batch.num_rows, QUERY_BLOCK_SIZE):
            block = batch.slice(start, QUERY_BLOCK_SIZE)
            ids = block["query_id"].to_numpy()
            thresholds = block["floor"].to_numpy()
            queries = _to_matrix(block["vector"], directory.pivots.shape[1])
            # Compute row-wise, not by matrix product, so both passes get bit-identical distances and the same pivot.
            home_pivot = active_pivots[
                np.argmin(
                    [
                        squared_norms(queries - directory.pivots[pivot])
                        for pivot in active_pivots
                    ],
                    axis=0,
                )
            ]
            home_shard = mix64(ids.view(np.uint64)) % directory.n_shards[
                home_pivot
            ].astype(np.uint64)
            for pivot in active_pivots:
                cell = (
                    directory.pivots[pivot],
                    0,
                    directory.radii[pivot],
                    directory.longest[pivot],
                )
                is_candidate = score_upper_bounds(queries, *cell)[:, 0] >= thresholds
                for shard in range(directory.n_shards[pivot]):
                    is_home = (home_pivot == pivot) & (home_shard == shard)
                    if (route_mask := is_candidate & (is_home == home)).any():
                        yield _block(
                            pivot,
                            shard,
                            ids[route_mask],
                            queries[route_mask],
                            thresholds[route_mask],
                        )


def _block(
    pivot: int, shard: int, ids: np.ndarray, queries: np.ndarray, thresholds: np.ndarray
) -> pa.RecordBatch:
    shard_key = {"pivot": np.int32([pivot]), "shard": np.int32([shard])}
    return pa.record_batch(
        shard_key
        | {"query_ids": [ids], "queries": [queries.ravel()], "floors": [thresholds]}
    )


def _search_shards(
    batches: Iterator[pa.RecordBatch], pivots: np.ndarray, k: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, pivot in enumerate(batch["pivot"].to_pylist()):
            flat_arrays = {
                name: batch[name][row].values.to_numpy()
                for name in batch.schema.names[2:]
            }
            matrices = {
                name: flat_arrays[name].reshape(-1, pivots.shape[1])
                for name in ("vectors", "queries")
            }
            results = search_annuli(pivots[pivot], k=k, **(flat_arrays | matrices))
            yield pa.record_batch(list(results), names=["query_id", "vec_id", "score"])
