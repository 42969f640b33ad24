"""Tests for loading source tables, rules and drop folders."""

from __future__ import annotations

import os
from datetime import UTC, datetime

import pytest
from pyspark.sql.functions import lit

from officepulse import ReportRules, Tables
from officepulse.rules import DEFAULT_MAX_RULES, MAX_RULES_SETTING
from officepulse.sources.drop_folder import DropFolder
from officepulse.sources.tables import MissingColumnsError
from tests.support import collect_sorted_rows, settings, make_tables


def test_missing_column_error_includes_column_name(spark, awkward):
    tables = Tables.from_folder(spark, awkward)
    with pytest.raises(MissingColumnsError, match="tasks lacks the columns closed_at"):
        tables.replacing(tasks=tables["tasks"].drop("closed_at")).require(
            "offices", "tasks"
        )


def test_source_is_cast_to_declared_schema(spark):
    raw_df = spark.range(1).selectExpr(
        "'x' AS extra", "'7' AS location_id", "int(id) AS id"
    )
    staff_df = make_tables(spark).replacing(staff_users=raw_df)["staff_users"]
    assert staff_df.dtypes == [("id", "bigint"), ("location_id", "bigint")]


def test_rejects_rule_table_exceeding_max_rules(spark):
    rule_columns = {
        "kind": lit("time_layout"),
        "match_text": lit("yyyyMMdd"),
        "result_text": lit(""),
    }
    rules_df = (
        spark.range(int(DEFAULT_MAX_RULES) + 1)
        .toDF("rule_id")
        .withColumns(rule_columns)
    )
    with pytest.raises(ValueError, match="more than"):
        ReportRules.from_table(rules_df)
    with settings(spark, {MAX_RULES_SETTING: "20000"}):
        assert ReportRules.from_table(rules_df).time_layouts == ("yyyyMMdd",)


def test_drop_folder_reads_only_completed_top_level_files(spark, tmp_path):
    (tmp_path / "exports/n=1").mkdir(parents=True)
    mtime = datetime(2022, 7, 1, 2, tzinfo=UTC).timestamp()
    for name, text in {
        "a %41.gz": "é",
        "empty": "",
        "_upload": "x",
        "n=1/b": "x",
    }.items():
        (tmp_path / "exports" / name).write_text(text, encoding="utf-8")
        os.utime(tmp_path / "exports" / name, (mtime, mtime))
    folder = DropFolder.open(spark, str(tmp_path), "exports")
    assert collect_sorted_rows(folder.read().whole) == [
        ("exports/a %41.gz", "é"),
        ("exports/empty", ""),
    ]
    assert (
        collect_sorted_rows(folder.listing, "modified_at")
        == [(datetime(2022, 7, 1, 2),)] * 2
    )


def test_unpacking_landing_files_prevents_path_traversal(spark, tmp_path):
    traversal_path = f"exports/{'../' * 30}{tmp_path}/escaped"
    files = [
        {"file_path": path, "file_text": "x"} for path in (traversal_path, "exports/.")
    ]
    folder = make_tables(spark, landing_files=files).drop_folder("exports")
    assert collect_sorted_rows(folder.read().whole) == [("exports/.", "x")]
    assert list(tmp_path.iterdir()) == []
