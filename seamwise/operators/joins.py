"""Helpers for many-to-one joins.

In other modules, a `merge` hint marks a join where one side is exploded from a compact table. Spark estimates that
side's size from its source files, and might broadcast it without the hint.
"""

from pyspark.sql import DataFrame

from seamwise.keys import SERIES_KEY


def join_per_series(
    df: DataFrame, series_stats: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join one row of statistics per series to `df` with a sort-merge join, which can spill and never broadcasts."""
    return df.join(series_stats.hint("merge"), SERIES_KEY, how)


def join_skewed(
    df: DataFrame, lookup: DataFrame, keys: list[str], how: str
) -> DataFrame:
    """Join a lookup with one row per key so that adaptive query execution (AQE) can split skewed partitions.

    AQE only handles skew when both sides come directly from a shuffle. A side just aggregated on the join keys
    needs no further shuffle, so the `rebalance` hint deliberately discards its partitioning.
    """
    return df.join(lookup.hint("rebalance"), keys, how)
