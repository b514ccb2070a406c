"""Hadoop FileSystem helpers for the small files that jobs manage directly, on any storage Spark supports."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def join_path(folder: str, *parts: str) -> str:
    """Join path components onto `folder`, which may be a URI."""
    if not folder:
        raise ValueError("a folder must be named")
    return "/".join([folder.rstrip("/"), *parts])


class HadoopPath:
    """A file or directory accessed with the session's Hadoop configuration and credentials."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark.sparkContext._jvm
        self._path = self._jvm.org.apache.hadoop.fs.Path(path)
        self._fs = self._path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def qualified(self) -> str:
        """Return the fully qualified path, including the scheme, as reported by file scans."""
        return self._fs.makeQualified(self._path).toString()

    def absolute(self) -> str:
        """Return the absolute path without the scheme or host."""
        return self._fs.makeQualified(self._path).toUri().getPath()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def matches_any(self) -> bool:
        """Return whether this path, treated as a glob pattern, has any matches."""
        return bool(self._fs.globStatus(self._path))

    def child_names(self) -> list[str]:
        """Return the sorted names of this directory's direct children, or an empty list if it doesn't exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )

    def size(self) -> int:
        """Return the total size of this file or directory tree in bytes."""
        return self._fs.getContentSummary(self._path).getLength()

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        self.create_file(text.encode("utf-8"))

    def create_file(self, content: bytes) -> None:
        """Create this file atomically by renaming a temporary file. Raise FileExistsError if it already exists."""
        temp_path = self._jvm.org.apache.hadoop.fs.Path(
            self._path.getParent(), f"_draft-{uuid.uuid4().hex}"
        )
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()
        if self.exists() or not self._fs.rename(temp_path, self._path):
            raise FileExistsError(f"{self.qualified()} was written by another run")

    def move_to(self, destination: str) -> None:
        """Rename this path to `destination`, which must not already exist."""
        target = self._jvm.org.apache.hadoop.fs.Path(destination)
        self._fs.mkdirs(target.getParent())
        if self._fs.exists(target) or not self._fs.rename(self._path, target):
            raise OSError(f"could not move {self.qualified()} to {destination}")

    def create_temporary_folder(self) -> Callable[[], bool]:
        """Create this directory, which must not already exist, and mark it for deletion on application exit.

        Return a cleanup callback that can be used to delete it earlier.
        """
        self._create_new_folder()
        self._fs.deleteOnExit(self._path)
        return lambda: self._fs.delete(self._path, True)

    @contextmanager
    def as_temporary_folder(self) -> Iterator[None]:
        """Create this directory, which must not already exist, and delete it when the context exits."""
        self._create_new_folder()
        try:
            yield
        finally:
            self._fs.delete(self._path, True)

    def _create_new_folder(self) -> None:
        if self.exists():
            raise FileExistsError(f"{self.qualified()} already exists")
        self._fs.mkdirs(self._path)
