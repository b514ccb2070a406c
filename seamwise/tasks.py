"""Partition sizing, and serialization support for the few steps that run Python on executors."""

import sys
from collections.abc import Callable
from functools import reduce

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seamwise.session import PERFORMANCE_DEFAULTS

ROWS_PER_TASK = 500_000
ROWS_PER_TASK_SETTING = "spark.seamwise.rowsPerTask"

# Rows-per-task multiplier for tasks that process only the keys of packed rows, not their values.
_KEY_TASK_SIZE_FACTOR = 10
# Rows-per-task multiplier for tasks that pack raw cells, relative to tasks that unpack them.
_PACKING_TASK_SIZE_FACTOR = 2
# Maximum multiplier when the input can't be split that finely. Above it, several tasks share an input partition.
_MAX_PACKING_TASK_SIZE_FACTOR = 6
# Approximate size of a packed cell in a compressed shuffle.
_SHUFFLED_CELL_BYTES = 8
_MAX_PARTITIONS = 2**31 - 1

_MIN_SCAN_PARTITIONS_SETTING = "spark.sql.files.minPartitionNum"
_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
_FILE_OPEN_COST_SETTING = "spark.sql.files.openCostInBytes"
_ADVISORY_PARTITION_SIZE_SETTING = "spark.sql.adaptive.advisoryPartitionSizeInBytes"


def travels(function: Callable) -> Callable:
    """Register `function`'s module for pickling by value, so executors don't need this package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[function.__module__])
    return function


def full_parallelism(spark: SparkSession) -> int:
    """Return the task count for work that is expensive relative to its input size, such as opening files."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get(_SHUFFLE_PARTITIONS_SETTING)),
    )


def spread(df: DataFrame, keys: list[str], n_rows: int) -> DataFrame:
    """Repartition by `keys`, scaling the partition count with the estimated number of daily rows, `n_rows`.

    Spark sizes tasks by compressed shuffle bytes, up to a fixed partition count. Packed readings grow to many
    times that size when unpacked for sorting or aggregation. `n_rows` affects only performance, not results.
    """
    spark = df.sparkSession
    return df.repartition(
        max(spark.sparkContext.defaultParallelism, _base_task_count(spark, n_rows)),
        *keys,
    )


def repartition_keys(df: DataFrame, keys: list[str], n_rows: int) -> DataFrame:
    """Repartition like `spread`, for a key-only projection of packed rows representing about `n_rows` daily rows.

    Keys compress so well that Spark would otherwise coalesce an entire table's keys into one partition.
    """
    spark = df.sparkSession
    n_extra_partitions = -(-_base_task_count(spark, n_rows) // _KEY_TASK_SIZE_FACTOR)
    return df.repartition(
        spark.sparkContext.defaultParallelism + n_extra_partitions, *keys
    )


def get_packing_session(spark: SparkSession, n_rows: int) -> SparkSession:
    """Return a session configured to scan and pack `n_rows` raw cells with a bounded number of rows per task.

    `spread` can't size those stages, as session config sets the parallelism of scans and aggregation shuffles.
    If `spark` has too few partitions, return a copy configured with more. `spark` itself is never modified.
    """
    n_tasks = -(-_base_task_count(spark, n_rows) // _PACKING_TASK_SIZE_FACTOR)
    partition_counts = {
        _MIN_SCAN_PARTITIONS_SETTING: int(
            spark.conf.get(_MIN_SCAN_PARTITIONS_SETTING, None)
            or spark.sparkContext.defaultParallelism
        ),
        _SHUFFLE_PARTITIONS_SETTING: int(spark.conf.get(_SHUFFLE_PARTITIONS_SETTING)),
    }
    if n_tasks <= min(partition_counts.values()):
        return spark
    # With Spark's default size thresholds, partitions this small would be coalesced again.
    size_settings = {
        _FILE_OPEN_COST_SETTING: PERFORMANCE_DEFAULTS[_FILE_OPEN_COST_SETTING],
        _ADVISORY_PARTITION_SIZE_SETTING: _PACKING_TASK_SIZE_FACTOR
        * _rows_per_task(spark)
        * _SHUFFLED_CELL_BYTES,
    }
    settings = {
        **size_settings,
        **spark.conf.getAll,
        **{name: max(count, n_tasks) for name, count in partition_counts.items()},
    }
    session = spark.newSession()
    for name, value in settings.items() - session.conf.getAll.items():
        session.conf.set(name, value)
    return session


def split_large_partitions(
    df: DataFrame, keys: list[str], n_rows: int | None = None
) -> DataFrame:
    """Split partitions by a hash of `keys`, without a shuffle, if any is too large for a packing task.

    Spark assigns each Parquet row group to one task, and a row group can hold tens of millions of readings. Here
    several tasks scan it, which is cheap compared with packing, and each keeps one hash bucket. If `n_rows` is
    within the limit, the per-partition count is skipped.
    """
    max_rows_per_task = _MAX_PACKING_TASK_SIZE_FACTOR * _rows_per_task(df.sparkSession)
    if n_rows is not None and n_rows <= max_rows_per_task:
        return df
    largest_partition_rows = (
        df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0] or 0
    )
    if largest_partition_rows <= max_rows_per_task:
        return df
    n_buckets = -(-largest_partition_rows // max_rows_per_task)
    bucket = F.pmod(F.xxhash64(*keys), F.lit(n_buckets))
    # This coalesce merges nothing, but hides any known partitioning so the union can't recombine the buckets.
    coalesced = df.coalesce(_MAX_PARTITIONS)
    return reduce(
        DataFrame.union,
        [coalesced.filter(bucket == bucket_id) for bucket_id in range(n_buckets)],
    )


def _base_task_count(spark: SparkSession, n_rows: int) -> int:
    return -(-n_rows // _rows_per_task(spark))


def _rows_per_task(spark: SparkSession) -> int:
    return int(spark.conf.get(ROWS_PER_TASK_SETTING, str(ROWS_PER_TASK)))
