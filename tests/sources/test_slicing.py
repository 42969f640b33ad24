"""Tests for balanced, partitioned reads of skewed database tables."""

from __future__ import annotations

from collections import Counter
from datetime import datetime, timedelta
from decimal import Decimal
from random import Random

import pytest

from officepulse.sources.database import in_process_database
from officepulse.sources.dialects import get_dialect
from tests.support import CASE_INSENSITIVE_OPTIONS, create_df, collect_sorted_rows

SCHEMA = "id long, name string, cost decimal(31,18), share double, at timestamp_ntz, flag boolean"


@pytest.fixture(scope="module")
def rows(spark):
    """Return skewed data with no date column, a hot name in about half the rows and an outlier ID."""
    rng = Random(1)
    names = ["", " ", "O'Neil", "a\\", "é", "E", "e ", "😟", "\uffff", None]

    def make_row(index):
        skewed_value = rng.paretovariate(0.5) % 10**6
        name = rng.choice(
            ["hot", "hot", rng.choice(names), f"{rng.choice('aAbBzZ')}{index}"]
        )
        timestamp = datetime(2022, 1, 1) + timedelta(seconds=skewed_value)
        cost = Decimal(int(skewed_value * 1000)).scaleb(-18)
        return (
            index or 10**15,
            name,
            cost,
            skewed_value,
            timestamp,
            rng.choice([True, False, None]),
        )

    return create_df(spark, SCHEMA, [make_row(index) for index in range(1200)])


@pytest.fixture(
    scope="module",
    params=[(), CASE_INSENSITIVE_OPTIONS],
    ids=["by code point", "any case"],
)
def database(request, spark, rows):
    with in_process_database(spark, *request.param) as embedded_db:
        embedded_db.create_table(rows, "skewed")
        yield embedded_db


def read_partitioned(database, table, split_by):
    df = database.read_table(table, split_by, slices=8, slice_column="slice")
    assert df.rdd.getNumPartitions() <= database.connections
    return df.toArrow()


@pytest.mark.parametrize("key", ["id", "name", "cost", "share", "at", "flag"])
def test_partitioned_read_returns_each_row_once_and_colocates_equal_keys(
    database, rows, key
):
    result = read_partitioned(database, "skewed", key)
    assert collect_sorted_rows(result.drop_columns("slice")) == collect_sorted_rows(
        rows
    )
    key_counts, partition_sizes = (
        Counter(result[name].to_pylist()) for name in (key, "slice")
    )
    assert len(set(collect_sorted_rows(result, key, "slice"))) == len(key_counts)
    assert max(partition_sizes) <= 8 and max(
        partition_sizes.values()
    ) <= 1200 / 8 + max(key_counts.values())


def test_second_partition_column_splits_hot_key(database, rows):
    result = read_partitioned(database, "skewed", ["name", "id"])
    assert collect_sorted_rows(result.drop_columns("slice")) == collect_sorted_rows(
        rows
    )
    partition_sizes = Counter(result["slice"].to_pylist())
    assert max(partition_sizes) <= 8 and max(partition_sizes.values()) < 1.5 * 1200 / 8


@pytest.mark.parametrize("condition", ['"name" IS NULL', '"id" < 3', "1 = 0"])
def test_reads_all_rows_with_null_keys_or_fewer_rows_than_partitions(
    database, condition
):
    query = f"(SELECT * FROM skewed WHERE {condition}) chosen"
    result = read_partitioned(database, query, ["name", "id"])
    assert collect_sorted_rows(result.drop_columns("slice")) == collect_sorted_rows(
        database.read_table(query)
    )


@pytest.mark.parametrize(
    ("url", "written"),
    [
        ("jdbc:any:", r"'a''\'"),
        ("jdbc:mysql:", r"'a''\\'"),
        ("jdbc:sqlserver:", r"N'a''\'"),
    ],
)
def test_string_literals_are_escaped_per_dialect(url, written):
    assert get_dialect(url).literal("a'\\") == written


def test_binary_key_produces_balanced_partitions(database):
    keys = [Random(seed).randbytes(16) for seed in range(80)]
    values = ", ".join(f"(X'{key.hex()}')" for key in keys)
    database.execute('CREATE TABLE keyed ("uuid" CHAR(16) FOR BIT DATA)')
    database.execute(f"INSERT INTO keyed VALUES {values}")
    result = read_partitioned(database, "keyed", "uuid")
    assert collect_sorted_rows(result) == [
        (key, 1 + index // 10) for index, key in enumerate(sorted(keys))
    ]
