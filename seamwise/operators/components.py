"""Connected components using alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). It converges in a
few iterations even on long chains, and the edge list never grows. Each node's minimum neighbour comes from a
salted aggregation rather than an adjacency list, so a high-degree node's edges are never collected in one task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seamwise.operators.hot_groups import with_group_totals
from seamwise.scratch import iterate


def connected_components(edges: DataFrame) -> DataFrame:
    """Compute (node, root) rows from (node, other) edges, where `root` is the minimum node in the component.

    Root nodes have no row of their own.
    """
    stars = iterate(
        _canonicalize_edges(edges),
        lambda df: _small_star(_large_star(df)),
        _is_star_forest,
    )
    return stars.withColumnRenamed("other", "root")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood, including itself."""
    symmetric_edges = edges.unionByName(
        edges.select(F.col("other").alias("node"), F.col("node").alias("other"))
    )
    larger_neighbours = _with_min_neighbour(symmetric_edges).filter("other > node")
    return _canonicalize_edges(
        larger_neighbours.select(
            F.col("other").alias("node"), F.least("node", "least").alias("other")
        )
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    node = F.when(F.col("other") == F.col("least"), F.col("node")).otherwise(
        F.col("other")
    )
    return _canonicalize_edges(
        _with_min_neighbour(edges).select(
            node.alias("node"), F.col("least").alias("other")
        )
    )


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    return with_group_totals(
        edges, ["node"], "other", {"least": (F.min, F.col("other"))}
    )


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops, orient each edge from its larger node to its smaller, and deduplicate."""
    endpoints = F.greatest("node", "other").alias("node"), F.least(
        "node", "other"
    ).alias("other")
    return edges.filter("node != other").select(*endpoints).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("node", "other")).alias("side", "node")
    )
    nodes = endpoints.groupBy("node").agg(
        F.bool_or(F.col("side") == 0).alias("goes_down"), F.count("*").alias("degree")
    )
    return nodes.filter("goes_down AND degree > 1").isEmpty()
