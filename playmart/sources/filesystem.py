"""Lightweight metadata operations on any file system that Spark supports."""

from __future__ import annotations

import json
import re
import uuid
from typing import Any

from pyspark.sql import SparkSession


class Folder:
    """A directory on local disk, HDFS or an object store, accessed via Hadoop's FileSystem API."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    def uri(self) -> str:
        """Return the escaped, absolute URI that PyArrow uses to access the directory in a task."""
        fs, path = self._resolve()
        return re.sub("^s3[an]:", "s3:", fs.makeQualified(path).toUri().toASCIIString())

    def exists(self) -> bool:
        fs, path = self._resolve()
        return fs.exists(path)

    def is_file(self) -> bool:
        fs, path = self._resolve()
        return fs.getFileStatus(path).isFile()

    def size_and_time(self) -> list[int]:
        """Return a file's size in bytes and modification time, used to detect rewrites."""
        fs, path = self._resolve()
        status = fs.getFileStatus(path)
        return [status.getLen(), status.getModificationTime()]

    def has_match(self, pattern: str) -> bool:
        """Return whether any path under the directory matches a glob pattern."""
        return len(self._glob(pattern)) > 0

    def names(self, pattern: str = "*") -> list[str]:
        """Return the names of the entries that match a glob pattern, sorted by path."""
        return [entry.getPath().getName() for entry in self._glob(pattern)]

    def last_name(self, pattern: str) -> str | None:
        """Return the last matching entry's name, or None, without fetching the other names."""
        entries = self._glob(pattern)
        return entries[len(entries) - 1].getPath().getName() if len(entries) else None

    def read_json(self, name: str) -> Any:
        """Parse a JSON file in the directory, or return None if it does not exist."""
        fs, path = (self / name)._resolve()
        if not fs.exists(path):
            return None
        stream = fs.open(path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def create_json(self, name: str, content: Any) -> None:
        """Create a JSON file atomically. An existing file is never overwritten."""
        fs, path = (self / name)._resolve()
        _, temp_path = (self / f".{uuid.uuid4().hex}.partial")._resolve()
        stream = fs.create(temp_path, False)
        try:
            stream.write(json.dumps(content).encode())
        finally:
            stream.close()
        if fs.exists(path) or not fs.rename(temp_path, path):
            raise FileExistsError(f"{self.path}/{name} was written by someone else")

    def remove(self) -> None:
        """Delete the directory recursively. Use only on directories this application created."""
        fs, path = self._resolve()
        fs.delete(path, True)

    def new_temporary(self, prefix: str) -> Folder:
        """Create a uniquely named subdirectory that is deleted when this application exits."""
        temp_dir = self / f"{prefix}-{uuid.uuid4().hex}"
        fs, path = temp_dir._resolve()
        fs.mkdirs(path)
        fs.deleteOnExit(path)
        return temp_dir

    def _glob(self, pattern: str) -> Any:
        fs, path = (self / pattern)._resolve()
        return fs.globStatus(path) or []

    def _resolve(self) -> tuple[Any, Any]:
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path
