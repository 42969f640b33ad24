"""Uniform access to a deployment's source tables, regardless of where they are stored."""

from __future__ import annotations

import os
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass, field, replace
from datetime import date
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from officepulse.functions.dates import during_days, on_days
from officepulse.operators.shaping import conform_to_schema
from officepulse.rules import Conventions, ReportRules
from officepulse.sources.database import DatabaseView
from officepulse.sources.drop_folder import DropFolder
from officepulse.sources.schemas import DAY, SCHEMAS
from officepulse.sources.storage import escape_glob
from officepulse.workspace import run_concurrently

MAX_EMAIL_LIST_ROWS = 100


class MissingColumnsError(ValueError):
    """Raised when a source table is missing columns declared in its schema."""


@dataclass
class Tables:
    """Lazily loads source tables and validates each against its declared schema.

    Attributes:
        load: returns the raw DataFrame for a table name.
        landing: a folder containing ``exports/`` and ``contacts/``. If unset, those files are
            read from the ``landing_files`` table.
        known_rules: the business rules. If unset, they are read from ``report_rules``.
        paths: the locations of plain Parquet tables, for use as streaming sources.
        views: the database-backed tables. Rows are fetched only when a job requests them.
        email_totals: email counts per close date, location name and code, if pre-aggregated by
            the case database. They are then attributed to offices instead of the task rows.
    """

    spark: SparkSession
    load: Callable[[str], DataFrame]
    landing: str | None = None
    known_rules: ReportRules | None = None
    conventions: Conventions = Conventions()
    paths: Mapping[str, str] = field(default_factory=dict)
    views: Mapping[str, DatabaseView] = field(default_factory=dict)
    email_totals: DataFrame | None = None
    _opened: dict[str, DataFrame] = field(default_factory=dict, init=False, repr=False)
    _settings: dict[str, Any] = field(default_factory=dict, init=False, repr=False)

    @classmethod
    def from_folder(
        cls, spark: SparkSession, folder: str | os.PathLike[str], **options
    ) -> Tables:
        """Open tables stored as ``<folder>/<name>.parquet``, each a file or a folder of files."""
        paths = {name: f"{escape_glob(folder)}/{name}.parquet" for name in SCHEMAS}
        return cls(
            spark, lambda name: spark.read.parquet(paths[name]), paths=paths, **options
        )

    def replacing(self, **overrides: DataFrame) -> Tables:
        """Return a copy with the named tables overridden by the given DataFrames."""
        tables = replace(
            self,
            load=lambda name: overrides[name] if name in overrides else self[name],
            paths={
                name: path for name, path in self.paths.items() if name not in overrides
            },
            views={
                name: view for name, view in self.views.items() if name not in overrides
            },
        )
        tables._settings = {
            name: self._settings[name] for name in self._settings.keys() - overrides
        }
        return tables

    def matching(self, mode: str | None) -> Tables:
        """Return these sources with ``exact`` or ``loose`` matching of statuses and list titles."""
        if mode in (None, self.conventions.matching):
            return self
        return replace(self, conventions=replace(self.conventions, matching=mode))

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            raw_df = (
                self.views[name].all_rows if name in self.views else self.load(name)
            )
            self._opened[name] = _apply_declared_schema(name, raw_df)
        return self._opened[name]

    def of_days(self, name: str, column: str, days: Collection[date]) -> DataFrame:
        """Return rows whose ``column`` falls on ``days``, pushing the filter down to the source."""
        if name in self.views:
            return _apply_declared_schema(
                name, self.views[name].fetch_days(column, days)
            )
        date_filter = on_days if SCHEMAS[name][column].dataType == DAY else during_days
        return self[name].filter(date_filter(col(column), days))

    @property
    def rules(self) -> ReportRules:
        """The deployment's business rules."""
        return self.known_rules or self._setting("report_rules", ReportRules.from_table)

    @property
    def email_list_rows(self) -> list[int] | None:
        """The IDs of the email task lists, or ``None`` if there are too many to collect."""

        def collect_ids(task_lists: DataFrame) -> list[int] | None:
            email_lists = task_lists.filter(self.conventions.is_email_list())
            rows = email_lists.select("id").take(MAX_EMAIL_LIST_ROWS + 1)
            return (
                [row.id for row in rows] if len(rows) <= MAX_EMAIL_LIST_ROWS else None
            )

        return self._setting("task_lists", collect_ids)

    def require(self, *names: str) -> Tables:
        """Eagerly open and validate the named tables, so a job fails before writing anything."""

        def validate_table(name: str) -> object:
            if name in self.views:
                return _apply_declared_schema(name, self.views[name].without_rows())
            if name == "report_rules":
                return self.rules
            if name == "task_lists":
                return self.email_list_rows
            return (name == "landing_files" and self.landing) or self[name]

        run_concurrently(
            self.spark, *(partial(validate_table, name) for name in sorted({*names}))
        )
        return self

    def drop_folder(self, name: str = "", with_subfolders: bool = False) -> DropFolder:
        """Open a landing subfolder, such as ``exports``, or the landing root by default."""
        if self.landing is not None:
            return DropFolder.open(self.spark, self.landing, name, with_subfolders)
        return DropFolder.unpack(self["landing_files"], name, with_subfolders)

    def _setting(self, table: str, loader: Callable[[DataFrame], Any]) -> Any:
        """Load a value from one of the two small settings tables and cache it on the driver."""
        if table not in self._settings:
            self._settings[table] = loader(self[table])
        return self._settings[table]


def _apply_declared_schema(name: str, raw_df: DataFrame) -> DataFrame:
    missing = [column for column in SCHEMAS[name].names if column not in raw_df.columns]
    if missing:
        raise MissingColumnsError(f"{name} lacks the columns {', '.join(missing)}")
    return conform_to_schema(raw_df, SCHEMAS[name])


Source = str | os.PathLike[str] | Tables


def open_tables(spark: SparkSession, source: Source, *required_tables: str) -> Tables:
    """Accept a folder of Parquet tables or a :class:`Tables`, and validate ``required_tables``."""
    tables = source if isinstance(source, Tables) else Tables.from_folder(spark, source)
    return tables.require(*required_tables)
