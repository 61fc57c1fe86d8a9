"""Path utilities for marker files and directories on Spark's configured file system."""

import re
from copy import copy

from pyarrow import fs
from pyspark.sql import SparkSession


def resolve_arrow_path(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified location to an Arrow file system and path for use in tasks."""
    location = re.sub(r"^file:(//)?", "", location).rstrip("/")
    if "://" in location:
        return fs.FileSystem.from_uri(re.sub(r"^s3a://", "s3://", location))
    return fs.LocalFileSystem(), location


class SharedPath:
    """A path resolved through the session's Hadoop configuration, as Spark's writers resolve it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._text = path.rstrip("/")
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._new_path(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> "SharedPath":
        child = copy(self)
        child._text = f"{self._text}/{name}"
        child._path = self._new_path(child._text)
        return child

    def qualified(self) -> str:
        """Return the absolute path, including its scheme."""
        return self._system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_file(self) -> bool:
        return self._system.isFile(self._path)

    def holds(self, pattern: str) -> bool:
        """Return whether any entry in this directory matches the glob pattern."""
        return bool(self._system.globStatus((self / pattern)._path))

    def make_folder(self) -> None:
        self._system.mkdirs(self._path)

    def touch(self) -> None:
        """Create an empty file, overwriting any existing one and updating its modification time."""
        self._system.create(self._path, True).close()

    def rename(self, target: "SharedPath") -> None:
        if not self._system.rename(self._path, target._path):
            raise OSError(f"Could not rename {self} to {target}.")

    def remove(self) -> None:
        """Recursively delete this path. Intended for paths created by the running job."""
        self._system.delete(self._path, True)

    def names(self, pattern: str) -> list[str]:
        """Return the names of the directory entries that match the glob pattern."""
        statuses = self._system.globStatus((self / pattern)._path) or []
        return [status.getPath().getName() for status in statuses]

    def entries(self, pattern: str = "*") -> dict[str, float]:
        """Map each entry name matching the glob to its modification time in epoch seconds."""
        statuses = self._system.globStatus((self / pattern)._path) or []
        return {
            status.getPath().getName(): status.getModificationTime() / 1000
            for status in statuses
        }
