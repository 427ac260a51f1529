"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

import re
from collections.abc import Sequence

from pyspark.sql import SparkSession


class HadoopFolder:
    """A folder on HDFS or an object store, accessed through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._path = self._hadoop_path(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def names(self) -> list[str]:
        """Return the folder's sorted entry names, or an empty list if it does not exist."""
        if not self._system.exists(self._path):
            return []
        return sorted(
            status.getPath().getName() for status in self._system.listStatus(self._path)
        )

    def names_like(self, pattern: str) -> list[str]:
        """Return the entry names matching a glob ``pattern``, without fetching the others from the JVM."""
        return [status.getPath().getName() for status in self._matches(pattern)]

    def last_name_like(self, pattern: str) -> str | None:
        """Return the lexicographically last name matching ``pattern``, or ``None`` if nothing matches."""
        matches = self._matches(pattern)
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def is_file(self) -> bool:
        """Return whether the path is a file."""
        return self._system.getFileStatus(self._path).isFile()

    def modified_at(self) -> int:
        """Return the path's modification time in epoch milliseconds."""
        return self._system.getFileStatus(self._path).getModificationTime()

    def size_in_bytes(self) -> int:
        """Return the total size of all files under the path."""
        return self._system.getContentSummary(self._path).getLength()

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._system.open(self._hadoop_path(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str, temp_name: str) -> None:
        """Create a small file atomically by writing to ``temp_name`` and renaming it."""
        temp_path = self._hadoop_path(self._path, temp_name)
        target_path = self._hadoop_path(self._path, name)
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._system.exists(target_path) or not self._system.rename(
            temp_path, target_path
        ):
            raise FileExistsError(
                f"{target_path.toString()} was written by another job"
            )

    def create_until_exit(self) -> None:
        """Create the folder, which must not already exist, and mark it for deletion on application exit."""
        if self._system.exists(self._path):
            raise FileExistsError(self._path.toString())
        self._system.mkdirs(self._path)
        self._system.deleteOnExit(self._path)

    def _matches(self, pattern: str) -> Sequence:
        escaped_path = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", self._path.toString())
        return (
            self._system.globStatus(self._hadoop_path(f"{escaped_path}/{pattern}"))
            or []
        )
