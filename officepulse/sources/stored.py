"""Parquet tables that jobs update incrementally through atomic commits.

A write puts its rows in a new part folder, then adds a small numbered file under ``_commits``
that lists the active parts. Until that file exists readers see the previous snapshot, so an
interrupted job can simply be rerun. A commit also stores job metadata (``notes``), such as a
high-water mark, which is therefore always consistent with the data. A table supports only one
writer at a time.
"""

from __future__ import annotations

import math
import uuid
from bisect import bisect_left
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from datetime import date
from functools import partial
from typing import Any

from pyspark.sql import (
    DataFrame,
    DataFrameReader,
    DataFrameWriter,
    Observation,
    SparkSession,
)
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, pmod, struct, xxhash64
from pyspark.sql.types import StructType

from officepulse.functions.dates import on_days
from officepulse.operators.ranking import last_per_key
from officepulse.sources.storage import StoragePath, escape_glob
from officepulse.workspace import (
    limit_listing_parallelism,
    parallelism,
    run_concurrently,
)

MAIN_SECTION = "rows"

# Number of similarly sized appended parts that are compacted into one.
COMPACTION_INTERVAL = 16

Notes = Mapping[str, Any]


class TableExistsError(FileExistsError):
    """Raised when a table that must be new already exists."""


@dataclass(frozen=True)
class Commit:
    """A table snapshot. Commit number 0 represents a table that does not exist yet."""

    number: int = 0
    parts: Sequence[str] = ()
    notes: Notes = field(default_factory=dict)
    schemas: Mapping[str, Any] = field(default_factory=dict)


class StoredTable:
    """A table that can be created, replaced or appended to.

    A write may include extra sections, such as a quarantine, that are committed with its rows.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self._root = StoragePath(spark.sparkContext, folder)
        self._own_parts: set[str] = set()

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return self._head().number > 0

    def notes(self) -> Notes:
        """Return the job metadata stored with the commits, with the latest value for each key."""
        return self._head().notes

    def read(self, section: str = MAIN_SECTION) -> DataFrame:
        """Read a snapshot of the main or an extra section. Later commits do not affect it."""
        return self._scan(self._head(), section)

    def unused_parts(self) -> list[str]:
        """List the superseded and uncommitted parts, which new readers never open."""
        active_parts = {part.partition("/")[0] for part in self._head().parts}
        return [
            part
            for part in (self._root / MAIN_SECTION).subfolders()
            if part not in active_parts
        ]

    def free_own_parts(self) -> list[str]:
        """Delete the unused parts written by this instance and return the remaining unused paths.

        Parts written by earlier runs are never deleted; that is left to the table's owner.
        """
        for part in self.unused_parts():
            if part.partition("/")[0] in self._own_parts:
                for section in self._head().schemas:
                    (self._root / f"{section}/{part}").remove_scratch()
        return [f"{self._root}/{MAIN_SECTION}/{part}" for part in self.unused_parts()]

    def require_new(self) -> None:
        """Raise :class:`TableExistsError` if the table exists."""
        if self.exists():
            raise TableExistsError(f"a table already exists at {self._root}")

    def create(self, rows: DataFrame) -> None:
        """Create the table, committing only if the row count read back matches what was written."""
        self.require_new()
        observation = Observation()
        pending = self._write(
            Commit(), rows.observe(observation, count("*").alias("rows"))
        )
        stored_count = self._scan(pending).count()
        if stored_count != observation.get["rows"]:
            raise OSError(
                f"{self._root} holds {stored_count} rows of the {observation.get['rows']} written"
            )
        self.commit(pending)

    def replace(self, rows: DataFrame, **extra_sections: DataFrame) -> None:
        """Overwrite the table. The new contents may be derived from the current ones."""
        self.commit(
            self._write(replace(self._head(), parts=()), rows, **extra_sections)
        )

    def append(
        self, rows: DataFrame, notes: Notes | None = None, **extra_sections: DataFrame
    ) -> None:
        """Append rows in a single commit."""
        self.commit(self.stage(rows, notes, **extra_sections))

    def stage(
        self, rows: DataFrame, notes: Notes | None = None, **extra_sections: DataFrame
    ) -> Commit:
        """Stage an append. Readers do not see it until the result is passed to :meth:`commit`.

        Compaction is tiered: every 16th append merges in the previous 15 parts, every 256th also
        the 15 compacted parts before those, and so on. Both the number of parts and the write
        amplification therefore grow only logarithmically with the number of appends.
        """
        head, sections = self._head(), {MAIN_SECTION: rows, **extra_sections}
        counter, num_to_compact = head.number + 1, 0
        while counter % COMPACTION_INTERVAL == 0:
            counter = counter // COMPACTION_INTERVAL
            num_to_compact = num_to_compact + COMPACTION_INTERVAL - 1
        if num_to_compact:
            to_compact = replace(head, parts=head.parts[-num_to_compact:])
            head = replace(head, parts=head.parts[:-num_to_compact])
            sections = {
                name: df.unionByName(self._scan(to_compact, name))
                for name, df in sections.items()
            }
        return self._write(head, sections.pop(MAIN_SECTION), notes, **sections)

    def commit(self, pending: Commit) -> None:
        """Publish a pending commit; fail if another commit was made since it was staged."""
        self._commit_file(pending.number).create_json(asdict(pending))

    def _commit_file(self, number: int) -> StoragePath:
        return self._root / f"_commits/{number:012d}.json"

    def _head(self) -> Commit:
        """Binary search for the latest commit. Numbers are contiguous, so no listing is needed."""

        def is_missing(number: int) -> bool:
            return not self._commit_file(number).exists()

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        latest = (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )
        return Commit(**self._commit_file(latest).read_json()) if latest else Commit()

    def _write(
        self,
        base: Commit,
        rows: DataFrame,
        notes: Notes | None = None,
        **extra_sections: DataFrame,
    ) -> Commit:
        """Write a new part and return a pending commit that appends it to the parts of ``base``."""
        part = f"part={uuid.uuid4()}"
        sections = {MAIN_SECTION: rows, **extra_sections}
        writes = (
            partial(self._writer(df).parquet, f"{self._root}/{name}/{part}")
            for name, df in sections.items()
        )
        self._own_parts.add(part)
        run_concurrently(self.spark, *writes)
        return Commit(
            number=base.number + 1,
            parts=[*base.parts, part],
            notes={**base.notes, **(notes or {})},
            schemas={name: df.schema.jsonValue() for name, df in sections.items()},
        )

    def _scan(self, snapshot: Commit, section: str = MAIN_SECTION) -> DataFrame:
        if section not in snapshot.schemas:
            raise FileNotFoundError(f"no {section} have been committed to {self._root}")
        schema = StructType.fromJson(snapshot.schemas[section])
        paths = (
            escape_glob(f"{self._root}/{section}/{part}") for part in snapshot.parts
        )
        with limit_listing_parallelism(self.spark):
            return self._reader().schema(schema).parquet(*paths).to(schema.toNullable())

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        return rows.write

    def _reader(self) -> DataFrameReader:
        return self.spark.read


class PartitionedTable(StoredTable):
    """A table partitioned by one column, whose partitions can be overwritten independently."""

    def __init__(self, spark: SparkSession, folder: str, column: str):
        super().__init__(spark, folder)
        self.column = column

    def unused_parts(self) -> list[str]:
        """List the unused parts, plus the unused partition folders within active parts."""
        active_folders = set(self._head().parts)
        parts = sorted({folder.partition("/")[0] for folder in active_folders})
        folders = (folder for part in parts for folder in self._folders_of(part))
        return [
            *super().unused_parts(),
            *(folder for folder in folders if folder not in active_folders),
        ]

    def _swap(
        self,
        base: Commit,
        rows: DataFrame,
        partition_values: Collection[str],
        notes: Notes | None = None,
    ) -> Commit:
        """Write ``rows`` and return a pending commit that overwrites the given partitions."""
        pending = self._write(base, rows, notes)
        retained_folders = (
            folder
            for folder in base.parts
            if self._value_of(folder) not in partition_values
        )
        return replace(
            pending, parts=[*retained_folders, *self._folders_of(pending.parts[-1])]
        )

    def _folders_of(self, part: str) -> list[str]:
        return [
            f"{part}/{folder}"
            for folder in (self._root / f"{MAIN_SECTION}/{part}").subfolders()
        ]

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        return rows.write.partitionBy(self.column)

    def _reader(self) -> DataFrameReader:
        return self.spark.read.option("basePath", str(self._root / MAIN_SECTION))

    @staticmethod
    def _value_of(folder: str) -> str:
        return folder.rpartition("=")[2]


class DailyTable(PartitionedTable):
    """A date-partitioned table where each day is overwritten in full without rewriting others."""

    def days(self) -> set[date]:
        """Return the partition dates that have rows."""
        return {
            date.fromisoformat(self._value_of(folder)) for folder in self._head().parts
        }

    def replace_days(
        self, rows: DataFrame, days: Collection[date], notes: Notes
    ) -> None:
        """Overwrite the partitions for ``days`` with ``rows``."""
        num_tasks = parallelism(self.spark)
        # Split each day into only as many files as are needed to keep every task busy.
        bucket = pmod(xxhash64(*rows.columns), math.ceil(num_tasks / max(len(days), 1)))
        repartitioned = rows.repartition(num_tasks, self.column, bucket)
        self.commit(self._swap(self._head(), repartitioned, set(map(str, days)), notes))


class KeyedTable(StoredTable):
    """A merge-on-read table with one row per key, updated by upserts. Null is a valid key value.

    An upsert writes only the changed rows, and reads keep each key's latest version. Once
    ``max_parts`` parts have accumulated, they are compacted into one.
    """

    def __init__(
        self, spark: SparkSession, folder: str, keys: Sequence[str], max_parts: int = 24
    ):
        super().__init__(spark, folder)
        self.keys = list(keys)
        self.max_parts = max_parts

    def read(self, section: str = MAIN_SECTION) -> DataFrame:
        """Read the latest version of every key. Key filters are pushed down to the Parquet scan."""
        return self._latest(super().read(section))

    def read_some(self, key_filter: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Read the latest version of the keys selected by ``key_filter``, merging only those."""
        return self._latest(key_filter(super().read()))

    def upsert(
        self, rows: DataFrame, notes: Notes, removed: DataFrame | None = None
    ) -> None:
        """Insert or replace ``rows``, and delete keys in ``removed`` that are not in ``rows``."""
        base = self._head()
        changes = _with_version(rows, base, present=True)
        if removed is not None:
            tombstones = _with_version(removed.select(*self.keys), base, present=False)
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        if len(base.parts) >= self.max_parts:
            merged = self._latest(self._scan(base).unionByName(changes))
            changes = _with_version(merged, base, present=True)
            base = replace(base, parts=())
        self.commit(self._write(base, changes.sortWithinPartitions(*self.keys), notes))

    def add(self, increments: DataFrame, days: Collection[date], notes: Notes) -> None:
        """Add one row of increments per key to the stored totals, and upsert the new totals.

        The first key column must be a date in ``days``; stored rows for other days are not read.
        """
        if not self.exists():
            self.upsert(increments, notes)
            return
        measures = [name for name in increments.columns if name not in self.keys]
        stored_totals = self.read().filter(on_days(col(self.keys[0]), days))
        totals = (
            increments.withColumn("changed", lit(True))
            .unionByName(stored_totals.withColumn("changed", lit(False)))
            .groupBy(*self.keys)
            .agg(
                F.max("changed").alias("changed"),
                *(F.sum(m).alias(m) for m in measures),
            )
        )
        self.upsert(totals.filter("changed").select(*increments.columns), notes)

    def _latest(self, versions: DataFrame) -> DataFrame:
        latest = last_per_key(versions, self.keys, "_version")
        return latest.filter(col("_version.present")).drop("_version")


def _with_version(rows: DataFrame, base: Commit, present: bool) -> DataFrame:
    """Add a ``_version`` newer than ``base``. Within one commit, a row overrides its tombstone."""
    version = struct(
        lit(base.number + 1).alias("commit"), lit(present).alias("present")
    )
    return rows.withColumn("_version", version)
