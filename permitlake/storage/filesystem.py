"""Hadoop FileSystem helpers for marker files, directory listings and cleanup."""

import re

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class Folder:
    """A folder on shared storage, accessed using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path_class = spark._jvm.org.apache.hadoop.fs.Path
        unqualified_path = self._path_class(path)
        self._fs = unqualified_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.uri: str = self._fs.makeQualified(unqualified_path).toString()

    def _child(self, name: str) -> JavaObject:
        return self._path_class(f"{self.uri}/{name}")

    def create(self) -> None:
        self._fs.mkdirs(self._path_class(self.uri))

    def create_temporary(self) -> None:
        """Create the folder, which must not already exist, and mark it for deletion on application exit."""
        path = self._path_class(self.uri)
        if self._fs.exists(path):
            raise FileExistsError(self.uri)
        self._fs.mkdirs(path)
        self._fs.deleteOnExit(path)

    def has(self, name: str) -> bool:
        return self._fs.exists(self._child(name))

    def matching(self, pattern: str) -> list[str]:
        """Return the paths that match a glob pattern, relative to this folder."""
        statuses = (
            self._fs.globStatus(self._path_class(f"{escape_glob(self.uri)}/{pattern}"))
            or []
        )
        return [
            status.getPath().toString().removeprefix(f"{self.uri}/")
            for status in statuses
        ]

    def write_note(self, name: str, text: str = "") -> None:
        """Create or overwrite a small text file."""
        stream = self._fs.create(self._child(name), True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_note(self, name: str) -> str | None:
        """Return the contents of a small text file, or None if it does not exist."""
        if not self.has(name):
            return None
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()
