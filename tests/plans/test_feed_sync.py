"""Tests for database aggregate pushdown and the feed sync that relies on it."""

from __future__ import annotations

from dataclasses import replace
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from officepulse.sources.database import Database, DatabaseView, in_process_database
from officepulse.sources.dialects import normalize_table_identifiers
from tests.support import (
    CASE_INSENSITIVE_OPTIONS,
    get_final_plan,
    create_df,
    collect_sorted_rows,
    make_tables,
)

LOADED_AT = datetime(2022, 4, 1, 2)


@pytest.fixture
def database(spark):
    with in_process_database(spark, *CASE_INSENSITIVE_OPTIONS) as embedded_db:
        yield replace(embedded_db, connections=2)


def march(day):
    return day and date(2022, 3, day)


def calls(*days_and_counts):
    return [
        {"answered_date": march(day), "number_of_calls": count, "loaded_at": LOADED_AT}
        for day, count in days_and_counts
    ]


def load_feed_tables(spark, database, feed, rows):
    tables = make_tables(spark, **{feed: rows})
    database.create_table(tables[feed], f"feeds.{feed}")
    return replace(tables, views={feed: DatabaseView(database, f"feeds.{feed}")})


def test_string_operations_are_not_pushed_down_to_case_insensitive_database(
    spark, database
):
    names_df = create_df(
        spark, "name string, n long", [("Oak", 1), ("OAK", 2), ("Oak ", 4), ("Oak", 8)]
    )
    database.create_table(names_df, '"Odd.Names"')
    jdbc_df = database.in_place('"Odd.Names"', "name", "n")
    assert collect_sorted_rows(jdbc_df.groupBy("name").sum("n")) == [
        ("OAK", 2),
        ("Oak", 9),
        ("Oak ", 4),
    ]
    assert jdbc_df.filter("name = 'Oak'").count() == 2
    total_df = database.in_place('"Odd.Names"', "n").filter("n > 1").agg(F.sum("n"))
    assert collect_sorted_rows(total_df) == [
        (14,)
    ] and "PushedAggregates: [SUM(n)]" in get_final_plan(total_df)


def test_catalog_does_not_leak_connection_settings_into_session_conf(spark, database):
    database.create_table(spark.range(3), "numbers")
    assert Database(spark, database.options).in_place("numbers", "id").count() == 3
    assert database.options["url"] not in spark.conf.getAll.values()


def test_only_unquoted_identifiers_are_case_folded():
    assert normalize_table_identifiers("calls", str.upper) == ["CALLS"]
    assert normalize_table_identifiers('Live."a.""b"""', str.lower) == ["live", 'a."b"']
    assert normalize_table_identifiers("[My Data].calls", str.upper) == [
        "My Data",
        "CALLS",
    ]
