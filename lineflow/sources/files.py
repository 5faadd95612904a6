"""Hadoop FileSystem operations that Spark's readers and writers do not provide."""

from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A directory on a file system with atomic renames, such as HDFS. Object stores lack them."""

    def __init__(self, spark: SparkSession, location: str):
        sc = spark.sparkContext
        self._path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")
        root = self._path(str(location))
        self._system = root.getFileSystem(sc._jsc.hadoopConfiguration())
        self.location: str = self._system.makeQualified(root).toString()

    def has(self, name: str) -> bool:
        """Return whether a file or subdirectory called ``name`` exists in this directory."""
        return self._system.exists(self._child(name))

    def has_file(self, name: str) -> bool:
        """Return whether ``name`` is a regular file in this directory."""
        return self._system.isFile(self._child(name))

    def matching(self, pattern: str) -> list[str]:
        """Return the relative paths that match a glob pattern, in ascending order."""
        return [self._relative(status) for status in self._glob(pattern)]

    def last_matching(self, pattern: str) -> str | None:
        """Return the lexicographically last relative path matching a glob pattern, or None."""
        statuses = self._glob(pattern)
        return self._relative(statuses[len(statuses) - 1]) if len(statuses) else None

    def read_text(self, name: str) -> str:
        """Read the contents of a small text file."""
        stream = self._system.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> bool:
        """Create a text file atomically. Return False if it already exists."""
        temp_path = self._child(f"{name}.{uuid4().hex}.draft")
        target_path = self._child(name)
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        return not self._system.exists(target_path) and self._system.rename(
            temp_path, target_path
        )

    def _child(self, name: str):
        return self._path(f"{self.location}/{name}")

    def _glob(self, pattern: str):
        return self._system.globStatus(self._child(pattern)) or []

    def _relative(self, status) -> str:
        return status.getPath().toString().removeprefix(f"{self.location}/")
