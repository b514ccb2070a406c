"""Overwrite or append to the outputs in a job's folder.

Each output is a subfolder named by the job. Nothing is ever deleted from the folder.
"""

import logging
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime, timezone
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seamwise.filesystem import HadoopPath, join_path

REPLACED_FOLDER = "_replaced"

_log = logging.getLogger(__name__)


@contextmanager
def replacing(spark: SparkSession, folder: str, name: str) -> Iterator[str]:
    """Yield a staging path and promote it to output `name` if the block succeeds.

    Readers never see partial output, and a failed run leaves the previous output in place. Replaced
    outputs are archived in `folder/_replaced` for rollback.
    """
    attempt_id = (
        f"{name}-{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    )
    staging_path = join_path(folder, f"_draft-{attempt_id}")
    output_path = join_path(folder, name)
    yield staging_path
    previous_output = HadoopPath(spark, output_path)
    if previous_output.exists():
        previous_output.move_to(join_path(folder, REPLACED_FOLDER, attempt_id))
    HadoopPath(spark, staging_path).move_to(output_path)
    _log.info("Wrote %s", output_path)


def write_table(rows: DataFrame, folder: str, name: str) -> DataFrame:
    """Write `rows` to Parquet table `name`, replacing any existing table, and read it back."""
    with replacing(rows.sparkSession, folder, name) as path:
        rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(join_path(folder, name))


def write_tables(folder: str, **tables: DataFrame) -> dict[str, DataFrame]:
    """Write independent tables concurrently with `write_table` and return them by name."""
    spark = next(iter(tables.values())).sparkSession
    writes = [partial(write_table, rows, folder, name) for name, rows in tables.items()]
    return dict(zip(tables, run_concurrently(spark, *writes)))


def run_concurrently(spark: SparkSession, *steps: Callable) -> list:
    """Run independent steps in a thread pool, since small sequential writes would underutilize the cluster."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]


def repartition_and_sort_by_key(
    rows: DataFrame, key: str, *sort_cols: str
) -> DataFrame:
    """Repartition and sort `rows` so that a single task writes all rows for a key, in order.

    Partition by a hash of the key: Spark optimizes away a shuffle on the key itself after a join on that key,
    and adaptive query execution could then split the key across partitions before the write.
    """
    return rows.repartition(F.xxhash64(key)).sortWithinPartitions(key, *sort_cols)


def exclude_existing_keys(
    rows: DataFrame, folder: str, name: str, key: list[str]
) -> DataFrame:
    """Return the rows whose `key` is not in table `name`, or all rows if the table does not exist."""
    path = join_path(folder, name)
    if not HadoopPath(rows.sparkSession, path).exists():
        return rows
    existing_keys = (
        rows.sparkSession.read.schema(rows.select(*key).schema).parquet(path).distinct()
    )
    return rows.join(
        existing_keys,
        [rows[column].eqNullSafe(existing_keys[column]) for column in key],
        "left_anti",
    )


def append_new(
    rows: DataFrame, folder: str, name: str, key: list[str] | None = None
) -> DataFrame:
    """Append rows whose `key` is not yet in table `name`, and read the table back. `key` defaults to all columns.

    Keys are checked against the target table itself, so retried or resumed calls are idempotent.
    """
    path = join_path(folder, name)
    new_rows = exclude_existing_keys(
        rows if key else rows.distinct(), folder, name, key or rows.columns
    )
    new_rows.write.mode("append").parquet(path)
    _log.info("Added to %s", path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
