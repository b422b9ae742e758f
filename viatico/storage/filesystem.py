"""Minimal file operations used by tables, on any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class HadoopPath:
    """A path on a Hadoop file system. ``str()`` returns the fully qualified path and ``/`` joins a child path."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        raw_path = self._hadoop_path(str(path))
        self._files = raw_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._files.makeQualified(raw_path)

    def __str__(self) -> str:
        return self._path.toString()

    def __truediv__(self, child: str) -> HadoopPath:
        return HadoopPath(self._spark, f"{self}/{child}")

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        return self.exists() and self._files.getFileStatus(self._path).isFile()

    def matches_anything(self) -> bool:
        """Return whether the path, treated as a glob pattern, matches any file or directory."""
        return bool(self._files.globStatus(self._path))

    def children(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it does not exist."""
        return [status.getPath().getName() for status in self._glob("*")]

    def has_child(self, name: str) -> bool:
        return self._files.exists(self._hadoop_path(self._path, name))

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._files.getContentSummary(self._path).getLength()

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Atomically create a small text file. Raise ``FileExistsError`` rather than overwrite an existing one."""
        temp_path = self._hadoop_path(
            self._path.getParent(), f".draft-{uuid.uuid4().hex}"
        )
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists() or not self._files.rename(temp_path, self._path):
            self._files.delete(temp_path, False)
            raise FileExistsError(str(self))

    def _glob(self, pattern: str):
        return self._files.globStatus(self._hadoop_path(self._path, pattern)) or []


class ManagedFolder(HadoopPath):
    """A directory with a newly generated unique name. The library only deletes directories of this type."""

    def __init__(self, spark: SparkSession, parent: HadoopPath | str, prefix: str):
        self.name = f"{prefix}-{uuid.uuid4().hex}"
        super().__init__(spark, f"{parent}/{self.name}")

    def remove(self) -> None:
        self._files.cancelDeleteOnExit(self._path)
        self._files.delete(self._path, True)

    @contextmanager
    def removed_on_error(self) -> Iterator[None]:
        try:
            yield
        except Exception:
            self.remove()
            raise

    def remove_at_exit(self) -> None:
        self._files.mkdirs(self._path)
        self._files.deleteOnExit(self._path)
