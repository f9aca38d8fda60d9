"""Paths on any file system accessible to Spark, for directory listings and small JSON metadata files."""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from functools import cached_property
from typing import Any

from pyspark.sql import SparkSession


class Location:
    """A file or directory, accessed through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str, parent: Location | None = None):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._parent = parent

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}", parent=self)

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    @cached_property
    def hadoop_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def file_system(self):
        if self._parent:
            return self._parent.file_system
        return self.hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self.file_system.exists(self.hadoop_path)

    def absolute(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self.file_system.makeQualified(self.hadoop_path).toString()

    def names(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self.file_system.listStatus(self.hadoop_path)
        )

    def read_note(self, name: str) -> Any:
        """Read and parse the JSON file `name` in this directory."""
        stream = self.file_system.open((self / name).hadoop_path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_note(self, name: str, value: Any) -> None:
        """Atomically create the JSON file `name` in this directory.

        Raises `FileExistsError` if the file already exists, which lets concurrent writers detect a conflict.
        """
        temp_path = (self / f".draft-{uuid.uuid4().hex}").hadoop_path
        stream = self.file_system.create(temp_path, False)
        try:
            stream.write(json.dumps(value).encode())
        finally:
            stream.close()
        target = self / name
        if target.exists() or not self.file_system.rename(
            temp_path, target.hadoop_path
        ):
            self.file_system.delete(temp_path, False)
            if target.exists():
                raise FileExistsError(
                    f"Another writer has already created {target.path}"
                )
            raise OSError(f"Could not create {target.path}")

    def last_number(self) -> int:
        """Return the highest entry number in this directory, or 0 if there is none. Entries count from 1 without gaps.

        A stream adds an entry with every batch, so this uses binary search instead of listing the directory.
        """

        def is_missing(number: int) -> bool:
            return not (self / format_entry_name(number)).exists()

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )


def format_entry_name(number: int) -> str:
    """Return the zero-padded JSON file name for an entry number."""
    return f"{number:08d}.json"
