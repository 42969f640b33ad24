"""Path utilities for listings and small marker files on any file system Spark is configured for."""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce
from typing import Any
from urllib.parse import quote

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, regexp_extract, timestamp_add

# Captures the name, directory flag, size and modification time from a Hadoop FileStatus string.
_FILE_STATUS_PATTERN = (
    r"(.*); isDirectory=(true|false)(?:; length=(\d+))?;.*? modification_time=(\d+)"
)


def path_depth(location: object) -> int:
    """Count the segments of a qualified path, including its scheme."""
    return len(re.findall("[^/]+", str(location)))


def to_arrow_path(location: str) -> str:
    """Convert a qualified path for Arrow's file systems, which tasks use to open single files."""
    if location.startswith("file:"):
        return location.removeprefix("file:")
    return quote(re.sub("^s3a:", "s3:", location), safe=":/@")


def escape_glob(path: object) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", str(path))


class StoragePath:
    """A file or folder, accessed with the same configuration and credentials as Spark's tasks."""

    def __init__(self, context: SparkContext, location: str):
        self._context = context
        path = getattr(context._jvm, "org.apache.hadoop.fs.Path")(str(location))
        self._system = path.getFileSystem(context._jsc.hadoopConfiguration())
        self._path = self._system.makeQualified(path)
        self._location = self._path.toString()

    def __str__(self) -> str:
        return self._location

    def __truediv__(self, name: str) -> StoragePath:
        return StoragePath(self._context, f"{self}/{name}")

    def exists(self) -> bool:
        """Return whether a file or folder exists at this path."""
        return self._system.exists(self._path)

    def files(self, spark: SparkSession, recursive: bool = False) -> DataFrame:
        """List the relative ``name``, ``size`` and UTC ``modified_at`` of the files in this folder.

        Unlike Spark's file sources, this includes empty and hidden files. The listing is converted
        to a DataFrame inside the JVM, so file entries never pass through Python.
        """
        listings, folders = [], [self]
        while folders:
            listings.append(self._entries(spark, folders))
            subfolders = listings[-1].filter("is_folder").collect() if recursive else []
            folders = [self / entry.name for entry in subfolders]
        return (
            reduce(DataFrame.union, listings).filter("NOT is_folder").drop("is_folder")
        )

    def _entries(self, spark: SparkSession, folders: list[StoragePath]) -> DataFrame:
        jvm = self._context._jvm
        commons = jvm.org.apache.commons.collections4
        statuses = jvm.java.util.ArrayList()
        to_string = commons.TransformerUtils.stringValueTransformer()
        for folder in folders:
            entries = commons.IteratorUtils.arrayIterator(
                self._system.listStatus(folder._path)
            )
            statuses.addAll(commons.CollectionUtils.collect(entries, to_string))
        encoder = getattr(jvm, "org.apache.spark.sql.Encoders").STRING()
        status_df = DataFrame(
            spark._jsparkSession.createDataset(statuses, encoder).toDF(), spark
        )
        pattern = (
            rf"(?s)\{{path=(?:[^/]+/+){{{path_depth(self)}}}{_FILE_STATUS_PATTERN}"
        )
        name, is_folder, size, mtime_ms = (
            regexp_extract("value", pattern, n) for n in (1, 2, 3, 4)
        )
        epoch = lit("1970-01-01").cast("timestamp_ntz")
        return status_df.select(
            name.alias("name"),
            is_folder.cast("boolean").alias("is_folder"),
            size.try_cast("bigint").alias("size"),
            timestamp_add("MILLISECOND", mtime_ms.cast("bigint"), epoch).alias(
                "modified_at"
            ),
        )

    def subfolders(self) -> list[str]:
        """Return the sorted names of this folder's immediate subfolders."""
        entries = self._system.listStatus(self._path)
        return sorted(
            entry.getPath().getName() for entry in entries if entry.isDirectory()
        )

    def last_matching(self, pattern: str) -> StoragePath | None:
        """Return this folder's last entry, in sort order, that matches a glob pattern, if any."""
        glob_path = StoragePath(self._context, f"{escape_glob(self)}/{pattern}")
        matches = self._system.globStatus(glob_path._path)
        if not matches:
            return None
        return self / matches[len(matches) - 1].getPath().getName()

    def make_temporary_child(self, prefix: str) -> StoragePath:
        """Create a uniquely named subfolder. Only that subfolder is deleted on application exit."""
        child = self / f"{prefix}-{uuid.uuid4().hex}"
        self._system.mkdirs(child._path)
        self._system.deleteOnExit(child._path)
        return child

    @contextmanager
    def short_lived_child(self, prefix: str) -> Iterator[StoragePath]:
        """Yield a new, uniquely named subfolder. Only that subfolder is deleted on context exit."""
        child = self / f"{prefix}-{uuid.uuid4().hex}"
        self._system.mkdirs(child._path)
        try:
            yield child
        finally:
            child.remove_scratch()

    def remove_scratch(self) -> None:
        """Recursively delete this folder, which the running application must have created."""
        self._system.delete(self._path, True)

    def rename(self, target: StoragePath) -> None:
        """Move this file or folder to ``target``, which must not exist."""
        if target.exists():
            raise FileExistsError(str(target))
        self._system.mkdirs(target._path.getParent())
        if not self._system.rename(self._path, target._path):
            raise OSError(f"could not move {self} to {target}")

    def read_json(self) -> Any:
        """Read a small JSON file."""
        stream = self._system.open(self._path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def create_json(self, value: Any) -> None:
        """Atomically create a small JSON file; fail if it already exists."""
        temp_file = StoragePath(self._context, f"{self}.{uuid.uuid4().hex}.draft")
        stream = self._system.create(temp_file._path, False)
        try:
            stream.write(json.dumps(value, indent=1, default=str).encode())
        finally:
            stream.close()
        temp_file.rename(self)
