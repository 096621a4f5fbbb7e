"""Utilities for directories and small metadata files on any file system that Spark supports."""

import json
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property
from typing import Any

from pyspark.sql import SparkSession

_SPARK_OUTPUT_PREFIXES = ("part-", "_SUCCESS", "_temporary", "spark-staging-")


@dataclass(frozen=True)
class Location:
    """A path on a Hadoop-compatible file system. This class never reads or writes table data."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    @cached_property
    def _handle(self):
        return self.spark._jvm.org.apache.hadoop.fs.Path(self.path)

    @cached_property
    def _file_system(self):
        return self._handle.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._file_system.exists(self._handle)

    def names(self) -> list[str]:
        """Return the sorted names of this directory's direct children, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName()
            for status in self._file_system.listStatus(self._handle)
        )

    def first_match(self, pattern: str) -> "Location":
        """Return the first entry in this directory that matches a glob pattern. A match must exist."""
        return (
            self
            / self._file_system.globStatus((self / pattern)._handle)[0]
            .getPath()
            .getName()
        )

    def size(self) -> int:
        """Return the size in bytes of this file or directory tree."""
        return self._file_system.getContentSummary(self._handle).getLength()

    def create(self) -> None:
        """Create this directory and its parents if they do not exist."""
        self._file_system.mkdirs(self._handle)

    def create_removable(self) -> Callable[..., None]:
        """Create this directory, which must not exist, and return the only callback for deleting it or a child."""
        if self.exists():
            raise FileExistsError(self.path)
        self.create()
        return lambda child="": self._file_system.delete((self / child)._handle, True)

    def create_temporary(self) -> None:
        """Create this directory, which must not exist, and mark it for deletion on application exit."""
        self.create_removable()
        self._file_system.deleteOnExit(self._handle)

    @contextmanager
    def temporary(self) -> Iterator["Location"]:
        """Create this directory, which must not exist, and delete it when the `with` block exits."""
        delete = self.create_removable()
        try:
            yield self
        finally:
            delete()

    def require_replaceable(self) -> None:
        """Raise if this path contains anything but Spark output, to prevent accidentally overwriting other files."""
        non_spark_files = [
            name
            for name in self.names()
            if not name.lstrip(".").startswith(_SPARK_OUTPUT_PREFIXES)
        ]
        if non_spark_files:
            raise FileExistsError(
                f"Refusing to overwrite {self.path}, which holds {non_spark_files[0]}"
            )

    def move_to(self, target: "Location") -> None:
        """Rename this file or directory. Raise instead of overwriting an existing target."""
        if target.exists():
            raise FileExistsError(target.path)
        if not self._file_system.rename(self._handle, target._handle):
            raise OSError(f"Could not move {self.path} to {target.path}")

    def read_json(self) -> Any:
        """Read and parse the small JSON file at this path."""
        stream = self._file_system.open(self._handle)
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write a small UTF-8 text file to this path."""
        stream = self._file_system.create(self._handle)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def publish_json(self, value: Any) -> None:
        """Atomically create a small JSON file at this path, so readers never see a partial write."""
        parent_dir, name = self.path.rsplit("/", 1)
        temp_file = Location(self.spark, f"{parent_dir}/.{name}.{uuid.uuid4().hex}")
        temp_file.write_text(json.dumps(value, sort_keys=True))
        temp_file.move_to(self)


@dataclass(frozen=True)
class CommitLog:
    """A directory of JSON files numbered sequentially from 1. Publishing the next file commits a write."""

    folder: Location

    def __getitem__(self, number: int) -> Location:
        return self.folder / f"{number:010d}.json"

    def last(self) -> int:
        """Return the latest commit number, or 0. Exponential search avoids listing a long history."""
        low, high = 0, 1
        while self[high].exists():
            low, high = high, high * 2
        while high - low > 1:
            mid = (low + high) // 2
            low, high = (mid, high) if self[mid].exists() else (low, mid)
        return low

    def latest(self) -> Any:
        """Return the latest committed value, or None if the log is empty."""
        number = self.last()
        return self[number].read_json() if number else None

    def add(self, value: Any) -> None:
        """Append `value` as the next commit."""
        self[self.last() + 1].publish_json(value)
