"""File system utilities for any storage backend that Spark supports."""

from __future__ import annotations

from functools import cached_property

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrameWriter, SparkSession

SUCCESS_MARKER = "_SUCCESS"


def with_success_marker(writer: DataFrameWriter) -> DataFrameWriter:
    """Enable the ``_SUCCESS`` marker for a write, even if the cluster disables it."""
    return writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")


class Folder:
    """A path accessed through the session's Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path).rstrip("/")
        self._spark = spark

    @cached_property
    def _location(self) -> JavaObject:
        return getattr(self._spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _store(self) -> JavaObject:
        return self._location.getFileSystem(self._spark._jsc.hadoopConfiguration())

    @cached_property
    def uri(self) -> str:
        """The fully qualified URI, which resolves independently of the session's configuration."""
        return self._store.makeQualified(self._location).toUri().toASCIIString()

    def __truediv__(self, name: str) -> Folder:
        return Folder(self._spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._store.exists(self._location)

    def is_complete(self) -> bool:
        """Return whether the folder has a ``_SUCCESS`` marker from a completed Spark write."""
        return self._store.exists(self._location.suffix(f"/{SUCCESS_MARKER}"))

    def names(self) -> list[str]:
        """Return the sorted names of direct children, or an empty list if the folder is missing."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._store.listStatus(self._location)
        )

    def create(self) -> None:
        """Create the folder and any missing parents."""
        if not self._store.mkdirs(self._location):
            raise OSError(f"cannot create {self.path}")

    def write_file(self, content: bytes) -> None:
        """Write a small file to this path, which must not already exist."""
        stream = self._store.create(self._location, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def rename(self, target: Folder) -> None:
        """Rename the folder to ``target``, which must not already exist."""
        if not self._store.rename(self._location, target._location):
            raise OSError(f"cannot rename {self.path} to {target.path}")

    def remove_at_exit(self) -> None:
        """Mark the folder for deletion on JVM exit. Use only for folders created in this run."""
        self._store.deleteOnExit(self._location)
