"""Tests for export job output. All chat data is synthetic."""

from __future__ import annotations

import json
from dataclasses import replace
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from officepulse import ReportRules, Tables
from officepulse.plans.exports.incremental import IncrementalExportTable
from officepulse.plans.exports.quality import export_file_audit, export_header_drift
from tests.support import (
    PREAMBLE,
    to_delimited_text,
    get_file_mtimes,
    collect_sorted_rows,
    make_tables,
)

TOPIC = 'Pre-Chat Survey - A - "Why",\nthen?'
UNANSWERED = "Exit Survey - B - Rate us"
FILES = {
    "a.csv": [
        ["Engagement ID", "Start (UTC)", TOPIC, TOPIC, "MCS", "Transcript"],
        ["002", "03/05/2022 10:00:00", 'say "a"\t', "b", "-07", "one\ntwo"],
        ["003", "", "", "", "1.5"],
        ["004", "2022-02-30 10:00:00"],
    ],
    "b.txt": [
        [
            "Start (UTC)",
            UNANSWERED,
            UNANSWERED.replace("Rate", "RATE"),
            "Engagement ID",
        ],
        *[["2022-03-04 10:00:00", "", "", "001"]] * 2,
    ],
    "failed.csv": [["No report"]],
}


@pytest.fixture
def tables(spark, tmp_path):
    (tmp_path / "exports").mkdir()
    for name, records in FILES.items():
        (tmp_path / "exports" / name).write_bytes(
            (PREAMBLE + to_delimited_text(records)).encode()
        )
    rules = ReportRules(
        answer_fields={f"{TOPIC}.1": "advice_topic", TOPIC: "advice_topic"}
    )
    return Tables.from_folder(spark, tmp_path, landing=str(tmp_path), known_rules=rules)


def make_export_tables(spark, *files):
    rows = [
        {
            "file_path": f"exports/{index}",
            "file_text": PREAMBLE + to_delimited_text(records),
        }
        for index, records in enumerate(files)
    ]
    return make_tables(spark, landing_files=rows)


def test_suffixed_header_collision_keeps_columns_separate(spark):
    tables = make_export_tables(
        spark, [["Start (UTC)", "Q", "Q", "Q.1"], ["", "a", "b", "c"]]
    )
    drift = collect_sorted_rows(
        export_header_drift(spark, tables), "header_name", "filled_cells"
    )
    assert drift == [("Q", 1), ("Q.1", 1), ("Q.1.1", 1), ("Start (UTC)", 0)]


def test_audit_reports_partial_uploads_as_skipped(spark, tables, tmp_path):
    for name in ("_upload=1", ".part"):
        (tmp_path / "exports" / name).write_text(
            PREAMBLE + to_delimited_text(FILES["b.txt"])
        )
    assert collect_sorted_rows(
        export_file_audit(spark, tables), "file_path", "status", "running_total"
    ) == [
        ("exports/.part", "skipped", 0),
        ("exports/_upload=1", "skipped", 0),
        ("exports/a.csv", "read", 2),
        ("exports/b.txt", "read", 4),
        ("exports/failed.csv", "rejected", 4),
    ]


def test_new_timestamp_format_recovers_quarantined_chats_idempotently(spark, tmp_path):
    tables = make_export_tables(
        spark, [["Start (UTC)", "Skill"], ["05.03.2022 10.15", '"a"'], ["never"]]
    )
    IncrementalExportTable(spark, str(tmp_path), tables.rules).ingest(
        tables.drop_folder("exports")
    )
    rules = replace(tables.rules, time_layouts=("dd.MM.yyyy HH.mm",))
    export_table = IncrementalExportTable(spark, str(tmp_path), rules)
    export_table.retry_quarantine()
    mtimes_before = get_file_mtimes(tmp_path)
    export_table.retry_quarantine()
    assert get_file_mtimes(tmp_path) == mtimes_before
    assert collect_sorted_rows(export_table.chats(), "start_utc", "skill") == [
        (datetime(2022, 3, 5, 10, 15), '"a"')
    ]
    assert collect_sorted_rows(export_table.quarantine(), "record_no", "bad_value") == [
        (2, "never")
    ]
