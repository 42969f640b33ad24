"""Load a new database table atomically, even when tasks fail or are retried.

Spark commits each task's rows in a separate transaction. An interrupted job therefore leaves a
partial table, and a task that is lost after its commit writes duplicates on retry. Here rows are
written to a staging table, tagged with their partition ID. Partitions with the wrong row count are
deleted and rewritten, and the staging table is renamed to the target only once it is complete.
"""

from __future__ import annotations

import uuid
from collections.abc import Collection, Sequence
from typing import TYPE_CHECKING, Self

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, monotonically_increasing_id, pmod

from officepulse.sources.dialects import split_table_name
from officepulse.workspace import materialize, release

if TYPE_CHECKING:
    from officepulse.sources.database import Database

MAX_WRITES = 4
STAGING_PREFIX = "draft_"

_PARTITION_COLUMN = "_load_part"


class TableExistsError(AnalysisException):
    """Raised when the target table of a load already exists."""


class IncompleteLoadError(RuntimeError):
    """Raised when the staging table fails row count validation and is not promoted."""


class TableLoad:
    """Context manager for a single attempt to load ``rows`` into a new ``table``.

    The rows are first materialized to shared storage, so a partition has the same rows on every
    retry. An unfinished staging table is dropped on exit. A killed process leaves its staging table
    behind, but that does not block later attempts.
    """

    def __init__(self, database: Database, rows: DataFrame, table: str):
        if database.has_table(table):
            raise TableExistsError(f"the table {table} already exists")
        self._schema, self._name = split_table_name(table)
        self._database = database
        self._draft_name = f"{STAGING_PREFIX}{uuid.uuid4().hex[:16]}"
        self._draft = self._schema + self._draft_name
        partition_id = pmod(
            F.hash(monotonically_increasing_id()), lit(database.connections)
        )
        self._rows = materialize(rows.withColumn(_PARTITION_COLUMN, partition_id))
        self._sizes = dict(self._rows.groupBy(_PARTITION_COLUMN).count().collect())

    def __enter__(self) -> Self:
        self._database.append(self._rows.limit(0), self._draft)
        return self

    def __exit__(self, *_: object) -> None:
        release(self._rows)
        if self._database.has_table(self._draft):
            self._database.execute(f"DROP TABLE {self._draft}")

    def unfinished_parts(self) -> list[int]:
        """Return the IDs of partitions whose staged row count differs from the expected count."""
        partition_column = self._database.quote(_PARTITION_COLUMN)
        count_expr = self._database.dialect.count
        query = f"SELECT {partition_column}, {count_expr} AS held FROM {self._draft} GROUP BY {partition_column}"
        staged_counts = dict(self._database.fetch(query))
        return sorted(
            partition_id
            for partition_id, size in self._sizes.items()
            if staged_counts.get(partition_id) != size
        )

    def write(self, partition_ids: Collection[int]) -> None:
        """Overwrite the given partitions of the staging table, using one connection for each."""
        if partition_ids:
            predicate = f"{self._database.quote(_PARTITION_COLUMN)} IN ({', '.join(map(str, partition_ids))})"
            self._database.execute(f"DELETE FROM {self._draft} WHERE {predicate}")
            rows = self._rows.filter(col(_PARTITION_COLUMN).isin(list(partition_ids)))
            repartitioned = rows.repartitionById(
                self._database.connections, _PARTITION_COLUMN
            )
            self._database.append(repartitioned, self._draft)

    def finish(
        self, expected_rows: int | None = None, indexed: Sequence[str] = ()
    ) -> None:
        """Write unfinished partitions, validate row counts and promote the staging table.

        Args:
            expected_rows: the row count reported by the source.
            indexed: the columns to index, one index per column.
        """
        for _ in range(MAX_WRITES):
            self.write(self.unfinished_parts())
            if not self.unfinished_parts():
                break
        else:
            raise IncompleteLoadError(
                f"{self._name} is still not whole after {MAX_WRITES} writes"
            )
        # Dropping the partition column stops zombie tasks from inserting into the staging table.
        quote = self._database.quote
        execute = self._database.execute
        execute(f"ALTER TABLE {self._draft} DROP COLUMN {quote(_PARTITION_COLUMN)}")
        staged_count = self._database.count(self._draft)
        input_count = sum(self._sizes.values())
        for expected in (input_count, expected_rows):
            if expected not in (staged_count, None):
                raise IncompleteLoadError(
                    f"{self._name} would hold {staged_count} rows instead of {expected}"
                )
        for i, column in enumerate(indexed):
            execute(
                f"CREATE INDEX {self._draft_name}_{i} ON {self._draft} ({quote(column)})"
            )
        rename_template = self._database.dialect.rename
        execute(
            rename_template.format(old=self._draft, schema=self._schema, new=self._name)
        )
