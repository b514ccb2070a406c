"""List, read and write whole files by their exact names, in parallel.

Spark's built-in readers skip files that are empty or start with an underscore or a dot, and its writers generate
file names. Here tasks open files directly with PyArrow, which supports shared file systems, HDFS and object stores.
"""

import posixpath
import uuid
from collections.abc import Iterator
from functools import partial
from itertools import islice
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seamwise.filesystem import HadoopPath, join_path
from seamwise.tasks import full_parallelism, travels

_FILE_BATCH_SIZE = 256
_IN_PROGRESS = "_unfinished"


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return (path, modified_at) for every file under `folder`, with relative paths and UTC timestamps.

    The driver lists only the folder's direct children. Tasks list the subdirectories recursively.
    """
    uri = HadoopPath(spark, folder).qualified()
    filesystem, root = _resolve_filesystem(uri)
    children = pa.array(
        [child.base_name for child in filesystem.get_file_info(fs.FileSelector(root))],
        pa.string(),
    )
    children_df = spark.createDataFrame(pa.table({"name": children})).repartition(
        _n_tasks(spark, len(children)), "name"
    )
    return children_df.mapInArrow(
        partial(_walk, uri), "path STRING, modified_at TIMESTAMP_NTZ"
    )


def with_content(files: DataFrame, folder: str) -> DataFrame:
    """Add a `content` column with the bytes of the file at each `path`, relative to `folder`."""
    uri = HadoopPath(files.sparkSession, folder).qualified()

    def read_contents(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return _read(uri, batches)

    # Marked nondeterministic so Spark never re-evaluates it for a filter, since a file may change between reads.
    return files.withColumn(
        "content", F.arrow_udf(read_contents, "binary").asNondeterministic()("path")
    )


def write_files(files: DataFrame, folder: str) -> None:
    """Write each (path, content) row as a file under a new `folder`. Text is written as UTF-8.

    Each file is written to a temporary path and renamed once complete, so tasks can safely fail or run twice.
    """
    spark = files.sparkSession
    uri = HadoopPath(spark, folder).qualified()
    partitioned_df = files.select("path", F.col("content").cast("binary")).repartition(
        full_parallelism(spark), "path"
    )
    with HadoopPath(spark, join_path(folder, _IN_PROGRESS)).as_temporary_folder():
        partitioned_df.mapInArrow(partial(_write, uri), "path STRING").write.format(
            "noop"
        ).mode("append").save()


def _n_tasks(spark: SparkSession, n_children: int) -> int:
    return max(1, min(n_children, full_parallelism(spark)))


@travels
def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop URI to a PyArrow file system and path. Hadoop URIs are unescaped and use `s3a` for S3."""
    scheme, _, location = uri.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), location
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(location, safe='/:@')}"
    )


def _walk(uri: str, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    filesystem, root = _resolve_filesystem(uri)
    children = (
        filesystem.get_file_info(f"{root}/{name}")
        for batch in batches
        for name in batch["name"].to_pylist()
    )
    entries = (
        entry
        for child in children
        for entry in (
            [child]
            if child.is_file
            else filesystem.get_file_info(fs.FileSelector(child.path, True, True))
        )
        if entry.is_file
    )
    while entry_batch := list(islice(entries, _FILE_BATCH_SIZE)):
        mtimes = pa.array([entry.mtime for entry in entry_batch], pa.timestamp("us"))
        yield pa.record_batch(
            {
                "path": [entry.path[len(root) + 1 :] for entry in entry_batch],
                "modified_at": mtimes,
            }
        )


def _read(uri: str, batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    filesystem, root = _resolve_filesystem(uri)

    def read_file(path: str) -> bytes:
        with filesystem.open_input_file(f"{root}/{path}") as file:
            return file.read()

    paths = (path for batch in batches for path in batch.to_pylist())
    while path_batch := list(islice(paths, _FILE_BATCH_SIZE)):
        yield pa.array(map(read_file, path_batch), pa.binary())


def _write(uri: str, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    filesystem, root = _resolve_filesystem(uri)
    temp_path = f"{root}/{_IN_PROGRESS}/{uuid.uuid4().hex}"
    for batch in batches:
        for path, content in zip(batch["path"].to_pylist(), batch["content"]):
            with filesystem.open_output_stream(temp_path) as file:
                file.write(content.as_buffer())
            filesystem.create_dir(posixpath.dirname(f"{root}/{path}"))
            filesystem.move(temp_path, f"{root}/{path}")
        yield batch.select(["path"])
