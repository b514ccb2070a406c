"""Helpers for running this package's vectorized code in Spark tasks."""

import io
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path
from weakref import WeakSet

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from seamwise.filesystem import HadoopPath, join_path
from seamwise.llm.arrays import slices_by_size, unpack_bytes, unpack_lists
from seamwise.scratch import scratch_folder

SLICE_SIZE = 2**19
BATCH_BYTES = 2**22
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

_shipped_contexts = WeakSet()


def limit_arrow_batches(spark: SparkSession) -> None:
    """Cap the Arrow batches sent to Python at `BATCH_BYTES`, unless the user has already configured a limit.

    By default a batch holds 10,000 documents, and each task keeps several copies of it off-heap. The setting does
    not affect results. This function is meant for the job that owns the session, so operators never call it.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)


def ship_package_to_executors(spark: SparkSession) -> None:
    """Make seamwise importable in tasks, including on executors that are added later and don't have it installed."""
    if spark.sparkContext in _shipped_contexts:
        return
    package_path = Path(__file__).parents[1]
    # If the package is not a directory, it was loaded from an archive that Spark already distributes.
    if package_path.is_dir():
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for module in sorted(package_path.rglob("*.py")):
                archive.writestr(
                    module.relative_to(package_path.parent).as_posix(),
                    module.read_bytes(),
                )
        archive_path = HadoopPath(
            spark, join_path(scratch_folder(spark, "code"), "seamwise-tasks.zip")
        )
        archive_path.create_file(zip_buffer.getvalue())
        spark.sparkContext.addPyFile(archive_path.qualified())
    _shipped_contexts.add(spark.sparkContext)


def sanitize_text(column: str) -> Column:
    """Cast the column to string, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def row_slices(values: pa.Array, size: int = SLICE_SIZE) -> Iterator[slice]:
    """Split a task's batch of texts or lists into slices of about `size` bytes or elements.

    Arrow's default allocator would retain several times the memory the slices need, so this switches the worker to
    the system allocator, which NumPy also uses, and releases unused memory after each batch.
    """
    pa.set_memory_pool(pa.system_memory_pool())
    _, offsets = (
        unpack_lists(values) if pa.types.is_list(values.type) else unpack_bytes(values)
    )
    yield from slices_by_size(offsets, size)
    pa.system_memory_pool().release_unused()


def apply_in_slices(
    spark: SparkSession,
    func: Callable[[pa.Array], pa.Array | list],
    column: Column,
    return_type: str,
    slice_size: int = SLICE_SIZE,
) -> Column:
    """Apply `func` to a column of texts or lists, about `slice_size` bytes or elements at a time.

    Working memory therefore depends on the longest value rather than Spark's batch size. `func` is broadcast with
    any model it is bound to, so each Python worker loads it once and reuses it across tasks.
    """
    ship_package_to_executors(spark)
    broadcast_func = spark.sparkContext.broadcast(func)
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in row_slices(batch, slice_size):
                result = broadcast_func.value(batch[row_slice])
                yield (
                    result.cast(arrow_type)
                    if isinstance(result, pa.Array)
                    else pa.array(result, arrow_type)
                )

    # The UDF is deterministic. It is marked nondeterministic only to stop Spark from re-evaluating it for a filter.
    return F.arrow_udf(process_batches, spark_type).asNondeterministic()(column)
