"""Tests for job crash recovery and idempotent reruns."""

from __future__ import annotations

from datetime import date, datetime

import pytest
from pyspark.sql.functions import col

from officepulse import ReportRules, Tables
from officepulse.plans.directory.history import office_history_merge
from officepulse.plans.exports.incremental import (
    IncrementalExportTable,
    chat_archive_upsert,
)
from officepulse.plans.joint import nightly
from officepulse.plans.joint.feeds import filter_feeds, is_loaded_by
from officepulse.plans.joint.refresh import refresh_joint_record
from officepulse.sources.drop_folder import DropFolder
from officepulse.sources.stored import StoredTable
from officepulse.sources.tables import MissingColumnsError
from tests.support import (
    PREAMBLE,
    assert_matches_reference_sql,
    get_file_mtimes,
    collect_sorted_rows,
    make_tables,
)


class SimulatedCrash(Exception):
    """Raised to simulate a crash of the job process."""


def stop(*_, **__):
    raise SimulatedCrash


def test_export_files_are_ingested_exactly_once_after_interruption(spark, tmp_path):
    def write_export(file_name: str, text: str) -> DropFolder:
        (tmp_path / "exports").mkdir(exist_ok=True)
        (tmp_path / "exports" / file_name).write_bytes(text.encode())
        return DropFolder.open(spark, str(tmp_path), "exports")

    def open_export_table() -> IncrementalExportTable:
        return IncrementalExportTable(spark, str(tmp_path / "out"), ReportRules())

    header = f"{PREAMBLE}Start (UTC),Engagement ID\n"
    open_export_table().ingest(write_export("a", f"{header},a"))
    write_export("a", f"{header},changed after it was done")
    write_export("b", f"{header},b")
    write_export("c", "")
    drop_folder = write_export("d", f"{header},d")

    batches = open_export_table().write_batches(drop_folder, files_per_commit=1)
    next(batches)()
    next(batches)
    assert collect_sorted_rows(open_export_table().files(), "file_path") == [
        ("exports/a",),
        ("exports/b",),
    ]

    open_export_table().ingest(drop_folder)
    assert collect_sorted_rows(
        open_export_table().chats(), "engagement_id", "run_no"
    ) == [("a", 1), ("b", 2), ("d", 2)]
    assert collect_sorted_rows(
        open_export_table().quarantine(), "file_path", "reason"
    ) == [("exports/c", "no_header")]
    mtimes_before = get_file_mtimes(tmp_path)
    open_export_table().ingest(drop_folder)
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_refresh_is_restartable_idempotent_and_incremental(
    spark, awkward, tmp_path, monkeypatch
):
    tables = Tables.from_folder(spark, awkward)
    output_path = str(tmp_path)
    first_run_date = date(2022, 6, 1)
    refresh_joint_record(
        spark,
        filter_feeds(tables, is_loaded_by(first_run_date)),
        output_path,
        first_run_date,
    )
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(StoredTable, "commit", stop)
        refresh_joint_record(spark, tables, output_path)
    assert_matches_reference_sql(
        refresh_joint_record(spark, tables, output_path),
        "joint_record_refresh",
        awkward,
    )

    mtimes_before = get_file_mtimes(tmp_path)
    refresh_joint_record(spark, tables, output_path)
    assert get_file_mtimes(tmp_path) == mtimes_before

    late_row = {"answered_date": date(2022, 3, 9), "loaded_at": datetime(2022, 9, 1)}
    phone_df = tables["phone_daily"].union(
        make_tables(spark, phone_daily=[late_row])["phone_daily"]
    )
    next_run_date = date(2022, 7, 2)
    joint_df = refresh_joint_record(
        spark, tables.replacing(phone_daily=phone_df), output_path, next_run_date
    )
    rewritten_dates_df = (
        joint_df.filter(col("refreshed_on") == next_run_date)
        .select("answered_date")
        .distinct()
    )
    assert collect_sorted_rows(rewritten_dates_df) == [
        (date(2022, 3, 9),),
        (date(2022, 7, 1),),
    ]


def test_nightly_run_reruns_only_incomplete_steps(
    spark, awkward, tmp_path, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(nightly, "email_sla_extract", stop)
        nightly.run_nightly(spark, awkward, str(tmp_path))
    mtimes_after_crash = get_file_mtimes(tmp_path)
    assert len(list(tmp_path.glob("runs/*/finished/*.json"))) == 3

    manifest_df = nightly.run_nightly(spark, awkward, str(tmp_path))
    assert_matches_reference_sql(manifest_df, "nightly_reporting_run", awkward)
    mtimes_after_recovery = get_file_mtimes(tmp_path)
    assert mtimes_after_crash.items() < mtimes_after_recovery.items()
    nightly.run_nightly(spark, awkward, str(tmp_path))
    assert get_file_mtimes(tmp_path) == mtimes_after_recovery


def test_nightly_run_validates_source_schemas_before_writing(spark, awkward, tmp_path):
    tables = Tables.from_folder(spark, awkward)
    invalid_tables = tables.replacing(call_origins=tables["call_origins"].drop("lca"))
    with pytest.raises(MissingColumnsError):
        nightly.run_nightly(spark, invalid_tables, str(tmp_path))
    assert list(tmp_path.iterdir()) == []


@pytest.mark.parametrize("merge", [chat_archive_upsert, office_history_merge])
def test_merge_is_idempotent(spark, awkward, tmp_path, merge):
    first_run_rows = collect_sorted_rows(
        merge(spark, awkward, str(tmp_path)).drop("outcome")
    )
    rerun_df = merge(spark, awkward, str(tmp_path))
    assert collect_sorted_rows(rerun_df.drop("outcome")) == first_run_rows
    assert rerun_df.filter(col("outcome").isin("inserted", "closed")).isEmpty()


def test_upsert_quarantines_chats_without_engagement_id(spark, tmp_path):
    tables = make_tables(
        spark, chat_records=[{"pk_id": 1}, {"pk_id": 2, "engagement_id": "a"}]
    )
    assert collect_sorted_rows(
        chat_archive_upsert(spark, tables, str(tmp_path)), "engagement_id"
    ) == [("a",)]
    quarantined_df = StoredTable(spark, tmp_path / "chat_archive").read("set_aside")
    assert collect_sorted_rows(quarantined_df, "pk_id") == [(1,)]


def test_refresh_includes_late_arriving_rows_with_same_load_timestamp(spark, tmp_path):
    chat_date = date(2022, 3, 1)
    loaded_at = datetime(2022, 3, 2)
    base_row = {
        "chat_date": chat_date,
        "lca": "Oak",
        "source_view": "online",
        "loaded_at": loaded_at,
    }

    def run_refresh(*chat_counts: int):
        feed_rows = [{**base_row, "chats": chat_count} for chat_count in chat_counts]
        tables = make_tables(
            spark, offices=[{"office_id": 1, "lca": "Oak"}], chat_daily=feed_rows
        )
        joint_df = refresh_joint_record(
            spark, tables, str(tmp_path), date(2022, 3, 2), chat_date
        )
        return collect_sorted_rows(joint_df, "no_of_chats")

    assert (run_refresh(1), run_refresh(1, 10)) == ([(1,)], [(11,)])
    mtimes_before = get_file_mtimes(tmp_path)
    assert (run_refresh(1, 10), get_file_mtimes(tmp_path)) == ([(11,)], mtimes_before)
