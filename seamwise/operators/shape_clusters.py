"""Cluster series by their day-of-week profile (shape) using MLlib's k-means.

A single run often converges to a poor local optimum, so the best of several restarts is kept. Each run uses all
rows and iterates until convergence. Rows are first hash-partitioned and sorted by content, so that seeded
initialization is deterministic regardless of the input partitioning.
"""

from functools import partial
from itertools import count

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seamwise.functions.arrays import array_sum, let
from seamwise.keys import SERIES_KEY
from seamwise.operators.delivery_checks import sparse_terms
from seamwise.operators.joins import join_per_series
from seamwise.operators.patterns import weekday_profile
from seamwise.operators.stitching import scale_chunks, scaled_readings
from seamwise.operators.weeks import DAYS_PER_WEEK
from seamwise.scratch import cached, materialize
from seamwise.sinks.tables import run_concurrently

N_CLUSTERS = 4
RESTARTS = 16

_ROWS_PER_TASK = 200_000
_NO_LIMIT = 2**31 - 1
# A run has converged once no centre moves farther than this.
_TOLERANCE = 1e-6
# Round shapes and centres to this precision so that floating-point summation order can't make equal shapes differ.
_DECIMALS = 11


def weekday_shapes(chunks: DataFrame) -> DataFrame:
    """Return each non-sparse series' `shape`, an array of its seven relative day-of-week means."""
    mean = F.round("mean_relative", _DECIMALS).alias("mean")
    weekday_means = F.sort_array(F.collect_list(F.struct("iso_weekday", mean)))
    profiles = weekday_profile(scaled_readings(scale_chunks(chunks)))
    shapes = profiles.groupBy(*SERIES_KEY).agg(weekday_means["mean"].alias("shape"))
    return join_per_series(
        shapes, sparse_terms(chunks).filter("NOT is_sparse").select(*SERIES_KEY)
    )


def cluster_shapes(shapes: DataFrame, n_clusters: int = N_CLUSTERS) -> DataFrame:
    """Add `cluster_id`, `centre` and `centre_distance`. No cluster is empty, so k is capped at the distinct shape count."""
    shapes = materialize(shapes)
    n_rows, n_distinct = shapes.agg(F.count("*"), F.count_distinct("shape")).first()
    k = min(n_clusters, n_distinct)
    clustered = shapes.withColumn(
        "cluster_id",
        (
            _nearest_centre_index(_fit_best_centres(shapes, n_rows, k))
            if k > 1
            else F.lit(0)
        ),
    )
    mean_shape = F.array(
        *[
            F.round(F.avg(F.col("shape")[day_idx]), _DECIMALS)
            for day_idx in range(DAYS_PER_WEEK)
        ]
    )
    centres = [
        centre
        for _, centre in sorted(
            clustered.groupBy("cluster_id").agg(mean_shape).collect()
        )
    ]
    return clustered.withColumn(
        "centre", F.get(_centres_literal(centres), "cluster_id")
    ).withColumn("centre_distance", F.sqrt(_squared_distance(F.col("centre"))))


def cluster_sizes(clustered: DataFrame) -> DataFrame:
    return clustered.groupBy("cluster_id", "centre").agg(F.count("*").alias("n_series"))


def _fit_best_centres(shapes: DataFrame, n_rows: int, k: int) -> list[list[float]]:
    """Return the sorted centres of the lowest-cost run with no empty cluster, retrying with new seeds if none qualifies."""
    partitioned = shapes.repartition(
        1 + n_rows // _ROWS_PER_TASK, *shapes.columns
    ).sortWithinPartitions("shape")
    with cached(
        partitioned.select(array_to_vector(F.col("shape")).alias("features"))
    ) as points:

        def fit_kmeans(seed: int) -> tuple[float, list[list[float]]] | None:
            model = KMeans(
                k=k, seed=seed, initSteps=k, maxIter=_NO_LIMIT, tol=_TOLERANCE
            ).fit(points)
            centres = sorted(
                centre.round(_DECIMALS).tolist() for centre in model.clusterCenters()
            )
            return (
                (float(f"{model.summary.trainingCost:.9e}"), centres)
                if all(model.summary.clusterSizes)
                else None
            )

        for first_seed in count(0, RESTARTS):
            runs = [
                partial(fit_kmeans, first_seed + restart) for restart in range(RESTARTS)
            ]
            if valid_results := list(
                filter(None, run_concurrently(shapes.sparkSession, *runs))
            ):
                return min(valid_results)[1]


def _nearest_centre_index(centres: list[list[float]]) -> Column:
    distances = F.transform(_centres_literal(centres), _squared_distance)
    return (
        let(distances, lambda dists: F.array_position(dists, F.array_min(dists))).cast(
            "int"
        )
        - 1
    )


def _squared_distance(centre: Column) -> Column:
    return array_sum(F.zip_with("shape", centre, lambda a, b: (a - b) * (a - b)))


def _centres_literal(centres: list[list[float]]) -> Column:
    return F.lit(centres).cast("array<array<double>>")
