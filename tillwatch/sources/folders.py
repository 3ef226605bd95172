"""Path operations on any Hadoop-compatible file system: HDFS, an object store or a local disk."""

from __future__ import annotations

import contextlib
import uuid
from collections.abc import Iterator
from functools import cached_property

from pyspark.sql import SparkSession


class HadoopPath:
    """A file or directory path, accessed using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> HadoopPath:
        return HadoopPath(self.spark, f"{self.path}/{name}")

    def __repr__(self) -> str:
        return f"Location({self.path!r})"

    @property
    def name(self) -> str:
        """The last segment of the path."""
        return self.path.rpartition("/")[2]

    @cached_property
    def _hadoop_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def unique_child(self, prefix: str = "") -> HadoopPath:
        """Return a new, unique path under this directory."""
        return self / f"{prefix}{uuid.uuid4().hex}"

    @contextlib.contextmanager
    def temporary_child(self, prefix: str) -> Iterator[HadoopPath]:
        """Yield a `unique_child` path and delete it recursively on exit."""
        child = self.unique_child(prefix)
        try:
            yield child
        finally:
            self._file_system.delete(child._hadoop_path, True)

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._file_system.exists(self._hadoop_path)

    def make_folder(self) -> HadoopPath:
        """Create the directory and its parents if they do not exist."""
        self._file_system.mkdirs(self._hadoop_path)
        return self

    def names(self) -> list[str]:
        """Return the directory's sorted entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        statuses = self._file_system.listStatus(self._hadoop_path)
        return sorted(status.getPath().getName() for status in statuses)

    def size(self) -> int:
        """Return the size in bytes of the file or directory tree, or 0 if it does not exist."""
        return self.signature()[1] if self.exists() else 0

    def signature(self) -> list[int]:
        """Return [file count, total bytes, modification time], or [] if the path does not exist."""
        if not self.exists():
            return []
        summary = self._file_system.getContentSummary(self._hadoop_path)
        mtime = self._file_system.getFileStatus(self._hadoop_path).getModificationTime()
        return [summary.getFileCount(), summary.getLength(), mtime]

    def publish_as(self, target: HadoopPath) -> None:
        """Publish a completed file or directory by renaming it. `target` must not exist."""
        if target.exists():
            raise FileExistsError(target.path)
        self._file_system.mkdirs(target._hadoop_path.getParent())
        if not self._file_system.rename(self._hadoop_path, target._hadoop_path):
            raise OSError(f"Could not publish {self.path} as {target.path}")

    def write_text(self, text: str) -> None:
        """Write a small text file atomically. Fail if it already exists."""
        temp_path = HadoopPath(self.spark, self.path.rpartition("/")[0]).unique_child(
            ".draft-"
        )
        stream = self._file_system.create(temp_path._hadoop_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_path.publish_as(self)

    def read_text(self) -> str:
        """Read a small UTF-8 file."""
        stream = self._file_system.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()
