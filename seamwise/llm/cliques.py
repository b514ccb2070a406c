"""Infer edges from the triangle inequality for near-duplicate groups too large for pairwise comparison.

Jaccard distance is a metric, so shingle sets within half the distance threshold of the same core set form a clique,
and membership takes one comparison per set. This holds for any core: a poorly chosen one leaves more pairs to
search but never changes the resulting edges.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seamwise.llm.shingles import JaccardSimilarity
from seamwise.llm.workers import row_slices, ship_package_to_executors
from seamwise.operators.joins import join_skewed


def find_cores(texts_df: DataFrame, similarity: JaccardSimilarity) -> DataFrame:
    """Return (group, core) rows, where `core` holds the shingles present in a majority of the group's texts.

    Each group's (group, text) input rows must fit in a single task's memory.
    """
    ship_package_to_executors(texts_df.sparkSession)

    def compute_core(table: pa.Table) -> pa.Table:
        shingles, counts = np.unique(
            similarity.shingle_sets(table["text"].combine_chunks()).values,
            return_counts=True,
        )
        return pa.table(
            {
                "group": table["group"][:1],
                "core": [shingles[2 * counts > len(table)].tobytes()],
            }
        )

    return (
        texts_df.select("group", "text")
        .groupBy("group")
        .applyInArrow(compute_core, "group BIGINT, core BINARY")
    )


def filter_near_core(
    texts_df: DataFrame, cores_df: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Return the `node` of each (node, group, text) row within half the distance threshold of its group's core."""
    ship_package_to_executors(texts_df.sparkSession)

    def is_near_core(shingles: np.ndarray, core: np.ndarray) -> bool:
        overlap = len(np.intersect1d(shingles, core, assume_unique=True))
        return 200 * overlap >= (100 + similarity.percent) * (
            len(shingles) + len(core) - overlap
        )

    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[row_slice]
            for batch in batches
            for row_slice in row_slices(batch["text"])
        ):
            shingle_sets = similarity.shingle_sets(chunk["text"])
            cores = (
                np.frombuffer(core.as_py(), shingle_sets.values.dtype)
                for core in chunk["core"]
            )
            yield chunk.select(["node"]).filter(
                [is_near_core(shingle_sets.of(i), core) for i, core in enumerate(cores)]
            )

    return join_skewed(texts_df, cores_df, ["group"], "inner").mapInArrow(
        filter_batches, texts_df.select("node").schema
    )


def build_clique_edges(members_df: DataFrame) -> DataFrame:
    """Build (node, other, n_links) edges from (node, group, copies) rows.

    `other` is the smallest node in the clique, and `n_links` is the total row count of the node's neighbors in it.
    """
    totals_df = members_df.groupBy("group").agg(
        F.min("node").alias("other"), F.sum("copies").alias("n_rows")
    )
    joined_df = join_skewed(members_df, totals_df, ["group"], "inner")
    return joined_df.selectExpr("node", "other", "n_rows - copies AS n_links")
