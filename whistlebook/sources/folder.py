"""File system operations not provided by Spark's readers and writers."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A directory on any Hadoop-compatible file system. Intended for small marker files, not data."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        location = self._hadoop_path(str(path))
        self._files = location.getFileSystem(spark._jsc.hadoopConfiguration())
        self._location = self._files.makeQualified(location)
        self.uri: str = self._location.toString()

    def names(self) -> list[str]:
        """Return the entry names in the directory, or an empty list if it does not exist."""
        if not self._files.exists(self._location):
            return []
        return [
            entry.getPath().getName()
            for entry in self._files.listStatus(self._location)
        ]

    def read(self, name: str) -> str:
        """Read a file as text."""
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, name: str, content: str = "") -> None:
        """Write a new file, failing if it already exists."""
        stream = self._files.create(self._child(name), False)
        try:
            stream.write(content.encode())
        finally:
            stream.close()

    def publish(self, name: str, content: str) -> None:
        """Write a new file atomically by creating a temporary file and renaming it."""
        temp_name = f"{name}.draft"
        self.create(temp_name, content)
        self.rename(temp_name, name)

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file within this directory."""
        if not self._files.rename(self._child(name), self._child(new_name)):
            raise OSError(f"Could not rename {self.uri}/{name} to {new_name}")

    def _child(self, name: str):
        return self._hadoop_path(self._location, name)


class TemporaryFolder(Folder):
    """A new, randomly named directory under `parent`, deleted on application exit unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        super().__init__(spark, f"{parent}/whistlebook-{uuid4().hex}")
        self._files.mkdirs(self._location)
        self._files.deleteOnExit(self._location)

    def remove(self) -> None:
        """Delete the directory recursively."""
        self._files.delete(self._location, True)
        self._files.cancelDeleteOnExit(self._location)
