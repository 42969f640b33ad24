"""Tests for table loads and copies that fail, are retried or target an existing table."""

from __future__ import annotations

from decimal import Decimal

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql.functions import raise_error, spark_partition_id, when

from officepulse.sources.database import Database, in_process_database
from officepulse.sources.dialects import split_table_name
from officepulse.sources.table_load import IncompleteLoadError, TableLoad
from tests.support import create_df, collect_sorted_rows

CHARGE = Decimal("1234567890123.123456789012345678")
ORIGINAL_APPEND = Database.append


@pytest.fixture
def database(spark):
    with in_process_database(spark) as embedded_db:
        yield embedded_db


@pytest.fixture
def rows(spark):
    """Return data with duplicates, so a row written twice cannot be identified by its values."""
    values = [
        (f" é{n % 7} " if n % 9 else None, CHARGE if n % 2 else None)
        for n in range(400)
    ]
    return create_df(spark, "code string, charge decimal(31,18)", values)


def list_table_names(database):
    catalog_rows = database.fetch(
        "SELECT tablename FROM sys.systables WHERE tabletype = 'T'"
    )
    return sorted(name for (name,) in catalog_rows)


def test_failed_load_leaves_no_tables_and_can_be_rerun(database, rows, monkeypatch):
    def append_with_last_task_failure(self, df, table):
        fail_on_last_partition = when(
            spark_partition_id() == 3, raise_error("lost")
        ).otherwise(True)
        ORIGINAL_APPEND(self, df.filter(fail_on_last_partition), table)

    with monkeypatch.context() as patch, pytest.raises(Exception, match="lost"):
        patch.setattr(Database, "append", append_with_last_task_failure)
        database.create_table(rows, "calls")
    assert list_table_names(database) == []
    database.create_table(rows, "calls")
    assert collect_sorted_rows(database.read_table("calls")) == collect_sorted_rows(
        rows
    )
    assert list_table_names(database) == ["CALLS"]


def test_interrupted_load_neither_creates_target_nor_blocks_new_load(database, rows):
    with TableLoad(database, rows, "kept.calls") as interrupted_load:
        interrupted_load.write(interrupted_load.unfinished_parts()[:1])
        assert len(interrupted_load.unfinished_parts()) == 3 and not database.has_table(
            "kept.calls"
        )
        database.create_table(rows, "kept.calls")
        with pytest.raises(Py4JJavaError, match="already exists"):
            interrupted_load.finish()
    assert collect_sorted_rows(
        database.read_table("kept.calls")
    ) == collect_sorted_rows(rows)


def test_task_that_commits_twice_does_not_duplicate_rows(database, rows, monkeypatch):
    row_counts = []

    def append_with_one_retry(self, df, table):
        row_counts.append(df.count())
        ORIGINAL_APPEND(self, df, table)
        if row_counts[-1] == rows.count():
            ORIGINAL_APPEND(self, df.filter(spark_partition_id() == 1), table)

    monkeypatch.setattr(Database, "append", append_with_one_retry)
    database.create_table(rows, "calls")
    assert collect_sorted_rows(database.read_table("calls")) == collect_sorted_rows(
        rows
    )
    assert row_counts[:2] == [0, 400] and 0 < sum(row_counts[2:]) < 200


def test_incomplete_load_raises_after_exhausting_retries(database, rows, monkeypatch):
    monkeypatch.setattr(
        Database,
        "append",
        lambda self, df, table: ORIGINAL_APPEND(self, df.limit(5), table),
    )
    with pytest.raises(IncompleteLoadError):
        database.create_table(rows, "calls")
    assert list_table_names(database) == []


def test_empty_input_creates_empty_table_with_same_schema(database, rows):
    database.create_table(rows.limit(0), '"My schema"."a.b"')
    loaded_df = database.read_table('"My schema"."a.b"', split_by="code")
    assert loaded_df.dtypes == rows.dtypes and loaded_df.isEmpty()


@pytest.mark.parametrize(
    "parts",
    [("", "a"), ("a.", "b"), ("a.b.", "[c.d]"), ("", '"a.b"'), ('"a.b".', '"c"".d"')],
)
def test_table_name_is_split_at_last_unquoted_dot(parts):
    assert split_table_name("".join(parts)) == parts
