"""Helpers for marker files and folders on any Hadoop-compatible file system."""

import json
from typing import Any
from uuid import uuid4

from pyspark.sql import SparkSession


class HadoopPath:
    """A path on any Hadoop file system."""

    def __init__(self, spark: SparkSession, location: str):
        self.location = location
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
        self._file_system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def absolute(self) -> str:
        """Return the fully qualified path. The catalog would resolve a relative one differently."""
        return self._file_system.makeQualified(self._path).toString()

    def uri(self) -> str:
        """Return the fully qualified, percent-encoded URI that non-Hadoop libraries expect."""
        return self._file_system.makeQualified(self._path).toUri().toASCIIString()

    def exists(self) -> bool:
        return self._file_system.exists(self._path)

    def is_file(self) -> bool:
        return self._file_system.getFileStatus(self._path).isFile()

    def size(self) -> int:
        """Return the total size in bytes of all files at or under this path."""
        return self._file_system.getContentSummary(self._path).getLength()

    def read_json(self) -> Any:
        """Read a small JSON file. Return None if missing or left empty by an interrupted write."""
        if not self.exists():
            return None
        stream = self._file_system.open(self._path)
        try:
            return json.loads(bytes(stream.readAllBytes()) or "null")
        finally:
            stream.close()

    def write_json(self, content: Any) -> None:
        stream = self._file_system.create(self._path)
        try:
            stream.write(json.dumps(content).encode())
        finally:
            stream.close()

    def clear(self) -> None:
        """Reset an existing file to JSON null without deleting it."""
        if self.exists():
            self.write_json(None)


class ManagedFolder(HadoopPath):
    """A new, uniquely named folder. It is the only kind of path that this library deletes."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        super().__init__(spark, f"{parent}/{label}-{uuid4().hex}")
        self._file_system.mkdirs(self._path)

    def remove(self) -> None:
        self._file_system.delete(self._path, True)

    def remove_at_exit(self) -> None:
        self._file_system.deleteOnExit(self._path)
