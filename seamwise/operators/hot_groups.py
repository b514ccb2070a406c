"""Exact aggregations for skewed groups that may be too large for a single task."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

NUM_SALTS = 1024

# Buckets per unit of log(1 + |value|) in the successive histograms of `exact_median`.
_RESOLUTIONS = (2.0**14, 2.0**34)


def with_group_totals(
    df: DataFrame,
    keys: list[str],
    id_col: str,
    aggregations: dict[str, tuple[Callable[[Column], Column], Column]],
) -> DataFrame:
    """Add group aggregates to each row, like a window function, without moving a whole group to one partition.

    `aggregations` maps each output column to an aggregate function and its input. The function must be able to
    merge its own partial results (sum, min, max). Each group is salted on `id_col` into at most `NUM_SALTS`
    subgroups, and only their partial aggregates are combined.
    """
    salted = df.withColumn("salt", F.pmod(F.xxhash64(id_col), F.lit(NUM_SALTS)))
    group_window = Window.partitionBy(*keys)
    group_totals = (
        salted.groupBy(*keys, "salt")
        .agg(
            *[
                agg_fn(value).alias(name)
                for name, (agg_fn, value) in aggregations.items()
            ]
        )
        .withColumns(
            {
                name: agg_fn(F.col(name)).over(group_window)
                for name, (agg_fn, _) in aggregations.items()
            }
        )
    )
    return salted.join(group_totals, [*keys, "salt"]).drop("salt")


def exact_median(
    df: DataFrame, keys: list[str], value_col: str, output_col: str
) -> DataFrame:
    """Compute the exact median of `value_col` per group as `output_col`, ignoring nulls. Keys must not be null.

    The built-in `median` holds a group's distinct values in one task's memory. Instead, a coarse histogram
    locates the median's bucket, a finer one narrows it, and only the remaining candidates are sorted.
    """
    value = F.col(value_col)
    candidates = (
        df.filter(value.isNotNull())
        .groupBy(*keys, value_col)
        .agg(F.count("*").alias("n"), F.lit(0).cast("bigint").alias("excess"))
    )
    signed_log = F.signum(value) * F.log1p(F.abs(value))
    for resolution in _RESOLUTIONS:
        bucketed = candidates.withColumn("bucket", F.rint(signed_log * resolution))
        histogram = bucketed.groupBy(*keys, "excess", "bucket").agg(
            F.sum("n").alias("n")
        )
        median_buckets = _find_median_buckets(histogram, keys, "bucket").drop("n")
        candidates = (
            bucketed.drop("excess")
            .join(median_buckets, [*keys, "bucket"])
            .drop("bucket")
        )
    return (
        _find_median_buckets(candidates, keys, value_col)
        .groupBy(*keys)
        .agg(F.avg(value_col).alias(output_col))
    )


def _find_median_buckets(
    histogram: DataFrame, keys: list[str], bucket_col: str
) -> DataFrame:
    """Return the one or two buckets per group that contain a middle value.

    `excess` is the number of values already excluded below minus the number excluded above. A bucket contains
    a middle value if and only if its count `n` is at least the absolute value of that difference.
    """
    bucket_window = Window.partitionBy(*keys, "excess").orderBy(bucket_col)
    cumulative_count = F.sum("n").over(
        bucket_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    total_count = F.sum("n").over(
        bucket_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    n_below = cumulative_count - F.col("n")
    n_above = total_count - cumulative_count
    return histogram.withColumn("excess", F.col("excess") + n_below - n_above).filter(
        "abs(excess) <= n"
    )
