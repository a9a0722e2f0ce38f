"""Hadoop file system operations that Spark's readers and writers do not provide."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import SparkSession


def generate_folder_name() -> str:
    """Return a unique folder name that sorts chronologically."""
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:16]}"


class SharedPath:
    """A file or folder on shared storage accessible to all executors."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        raw_path = self._hadoop_path(str(path))
        self._fs = raw_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._fs.makeQualified(raw_path)
        self._text = self._path.toString()

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> SharedPath:
        return SharedPath(self._spark, f"{self}/{name}")

    def is_folder(self) -> bool:
        return self._fs.isDirectory(self._path)

    def names(self) -> list[str]:
        """Return this folder's sorted entry names, or an empty list if it does not exist."""
        if not self._fs.exists(self._path):
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )

    def stamp(self) -> tuple[int, int]:
        """Return the total size and last modification time, for change detection."""
        size_bytes = self._fs.getContentSummary(self._path).getLength()
        return size_bytes, self._fs.getFileStatus(self._path).getModificationTime()

    def last_match(self, pattern: str) -> SharedPath | None:
        """Return the last entry by name that matches a glob pattern, or ``None`` if none match."""
        matches = self._fs.globStatus(self._hadoop_path(self._path, pattern))
        return self / matches[-1].getPath().getName() if matches else None

    @contextmanager
    def temporary_subfolder(self) -> Iterator[SharedPath]:
        """Create a uniquely named subfolder and delete it on exit."""
        temp_folder = self / generate_folder_name()
        self._fs.mkdirs(temp_folder._path)
        try:
            yield temp_folder
        finally:
            self._fs.delete(temp_folder._path, True)

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create this file atomically, raising ``FileExistsError`` if it already exists."""
        temp_path = self._hadoop_path(
            self._path.getParent(), f"_draft-{generate_folder_name()}"
        )
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._fs.exists(self._path) or not self._fs.rename(temp_path, self._path):
            raise FileExistsError(f"{self} was written by another job in the meantime")
