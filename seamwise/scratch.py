"""Checkpointing and caching of intermediate results, to avoid recomputation and tolerate executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from seamwise.filesystem import HadoopPath, join_path

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It must be configured except in local mode."""
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.startswith("local"):
        return f"file://{tempfile.gettempdir()}"
    raise RuntimeError(
        f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
    )


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty temporary folder in the checkpoint directory. It is deleted when the application exits."""
    return _new_folder(spark, purpose)[0]


def materialize(frame: DataFrame) -> DataFrame:
    """Write `frame` to the checkpoint directory and read it back.

    This truncates the lineage and gives the optimizer accurate size statistics for downstream joins.
    """
    return _new_table(frame)[0]


def iterate(
    start: DataFrame,
    step: Callable[[DataFrame], DataFrame],
    is_done: Callable[[DataFrame], bool],
) -> DataFrame:
    """Apply `step` until `is_done` returns true, materializing each iteration.

    Each checkpoint is deleted once the next is fully written, so at most two exist at a time.
    """
    current, cleanup = _new_table(start)
    while not is_done(current):
        cleanup_previous = cleanup
        current, cleanup = _new_table(step(current))
        cleanup_previous()
    return current


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache `frame` for reuse across multiple writes, and unpersist it on exit.

    Partitioning and lineage are preserved, so shuffles are not repeated and lost blocks can be recomputed.
    """
    frame.persist()
    try:
        frame.select().write.format("noop").mode("append").save()
        yield frame
    finally:
        frame.unpersist()


def _new_folder(spark: SparkSession, purpose: str) -> tuple[str, Callable[[], bool]]:
    folder = join_path(shared_folder(spark), f"seamwise-{purpose}-{uuid.uuid4().hex}")
    return folder, HadoopPath(spark, folder).create_temporary_folder()


def _new_table(frame: DataFrame) -> tuple[DataFrame, Callable[[], bool]]:
    folder, cleanup = _new_folder(frame.sparkSession, "table")
    path = join_path(folder, "rows")
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path), cleanup
