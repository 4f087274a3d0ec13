"""Hadoop FileSystem helpers for directory listings and small JSON metadata files."""

from __future__ import annotations

import json
import uuid

from pyspark.sql import SparkSession


class Folder:
    """A folder on HDFS, an object store or a local disk."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._path_class = self._jvm.org.apache.hadoop.fs.Path
        self._path = self._path_class(path)
        self._files = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def address(self) -> str:
        """Return the folder's fully qualified URI, for use with other file system clients."""
        return self._files.makeQualified(self._path).toUri().toASCIIString()

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden entries, or an empty list if the folder does not exist."""
        if not self._files.exists(self._path):
            return []
        names = (
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        )
        return sorted(name for name in names if not name.startswith((".", "_")))

    def has(self, name: str) -> bool:
        return self._files.exists(self._path_class(self._path, name))

    def total_bytes(self) -> int:
        """Return the total size of all files under the path, which may be a glob pattern."""
        matches = self._files.globStatus(self._path) or []
        return sum(
            self._files.getContentSummary(match.getPath()).getLength()
            for match in matches
        )

    def remove(self) -> None:
        self._files.delete(self._path, True)

    def read_json(self, name: str) -> dict:
        stream = self._files.open(self._path_class(self._path, name))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def create_json(self, name: str, content: dict) -> None:
        """Create a JSON file atomically, failing if it already exists."""
        temp_path = self._path_class(self._path, f".{name}.{uuid.uuid4().hex}")
        final_path = self._path_class(self._path, name)
        stream = self._files.create(temp_path, False)
        try:
            stream.write(json.dumps(content).encode())
        finally:
            stream.close()
        if self._files.exists(final_path) or not self._files.rename(
            temp_path, final_path
        ):
            raise FileExistsError(f"{final_path.toString()} was written by another run")
