"""Folder-level access to any file system that Spark can read (HDFS, object stores, local disk)."""

from __future__ import annotations

import re
import uuid
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Folder:
    """A folder on a Hadoop-compatible file system. It may not exist yet."""

    spark: SparkSession
    path: str

    @cached_property
    def _hadoop_path(self):
        return self.spark._jvm.org.apache.hadoop.fs.Path(self.path)

    @cached_property
    def _file_system(self):
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._file_system.exists(self._hadoop_path)

    def create(self) -> None:
        """Create the folder and its parents if they do not exist."""
        self._file_system.mkdirs(self._hadoop_path)

    def names(self) -> list[str]:
        """Return the sorted names of direct children, or an empty list if the folder is missing."""
        if not self.exists():
            return []
        entries = self._file_system.listStatus(self._hadoop_path)
        return sorted(entry.getPath().getName() for entry in entries)

    def markers(self, prefix: str) -> list[str]:
        """Return the entry names that start with ``prefix``, with the prefix removed."""
        return [
            entry.getName().removeprefix(prefix) for entry in self._glob(f"{prefix}*")
        ]

    def markers_below(self, prefix: str) -> dict[str, str]:
        """Map each subfolder containing a marker that starts with ``prefix`` to the marker's suffix."""
        matches = (
            entry.toString().split("/")[-2:] for entry in self._glob(f"*/{prefix}*")
        )
        return {folder: name.removeprefix(prefix) for folder, name in matches}

    def _glob(self, pattern: str) -> list:
        escaped_path = re.sub(r"([*?\[\]{}\\])", r"\\\1", self.path.rstrip("/"))
        entries = self._file_system.globStatus(
            Folder(self.spark, f"{escaped_path}/{pattern}")._hadoop_path
        )
        return [entry.getPath() for entry in entries or []]

    def mark(self, name: str) -> None:
        """Create an empty marker file in the folder."""
        self._file_system.createNewFile(self._hadoop_path.suffix(f"/{name}"))

    def new_child(self, prefix: str) -> ManagedFolder:
        """Create a uniquely named subfolder."""
        child = ManagedFolder(self.spark, (self / f"{prefix}-{uuid.uuid4().hex}").path)
        child.create()
        return child


class ManagedFolder(Folder):
    """A folder created by the current run. Only these folders may be deleted."""

    def unmark(self, name: str) -> None:
        """Delete a marker file."""
        self._file_system.delete(self._hadoop_path.suffix(f"/{name}"), False)

    def remove(self) -> None:
        """Recursively delete the folder."""
        self._file_system.delete(self._hadoop_path, True)

    def remove_on_exit(self) -> None:
        """Delete the folder when the application exits."""
        self._file_system.deleteOnExit(self._hadoop_path)
