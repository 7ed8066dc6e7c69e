"""Lightweight metadata operations on any file system accessible to the Spark session."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class Folder:
    """A directory on a Hadoop-compatible file system. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        sc = spark.sparkContext
        self._new_path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._new_path(path)
        self._system = self._path.getFileSystem(sc._jsc.hadoopConfiguration())

    def _child(self, name: str):
        return self._new_path(self._path, name)

    def holds(self, name: str) -> bool:
        return self._system.exists(self._child(name))

    def names(self) -> list[str]:
        if not self._system.exists(self._path):
            return []
        return sorted(
            entry.getPath().getName() for entry in self._system.listStatus(self._path)
        )

    def last_name(self, pattern: str) -> str | None:
        """Return the lexicographically last name matching the glob pattern, or None."""
        matches = self._system.globStatus(self._child(pattern))
        return matches[-1].getPath().getName() if matches else None

    def read_text(self, name: str) -> str:
        stream = self._system.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def read_bytes(self, name: str, offset: int, size: int) -> bytes:
        stream = self._system.open(self._child(name))
        try:
            stream.seek(offset)
            return bytes(stream.readNBytes(size))
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically. Raise ``FileExistsError`` if it already exists."""
        temp_path = self._child(f"_draft-{uuid.uuid4().hex}")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.holds(name) or not self._system.rename(temp_path, self._child(name)):
            raise FileExistsError(self._child(name).toString())

    def _create_random_child(self, prefix: str):
        child = self._child(f"{prefix}-{uuid.uuid4().hex}")
        self._system.mkdirs(child)
        return child

    def subfolder_until_exit(self, prefix: str) -> str:
        """Create a randomly named subdirectory that is deleted when the application exits."""
        child = self._create_random_child(prefix)
        self._system.deleteOnExit(child)
        return child.toString()

    @contextmanager
    def temporary_subfolder(self, prefix: str) -> Iterator[str]:
        """Create a randomly named subdirectory that is deleted when the context exits."""
        child = self._create_random_child(prefix)
        try:
            yield child.toString()
        finally:
            self._system.delete(child, True)
