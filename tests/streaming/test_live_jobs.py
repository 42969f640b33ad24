"""Streaming job tests for late data, failures and restarts. All chat data is synthetic."""

from __future__ import annotations

import os
from dataclasses import replace
from datetime import date, datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from officepulse import ReportRules, Tables
from officepulse.sources.drop_folder import DropFolder
from officepulse.sources.stored import StoredTable
from officepulse.streaming import sessions
from officepulse.streaming.alerts import BreachAlerts
from officepulse.streaming.backfill import backfill
from officepulse.streaming.chats import (
    DroppedChatReturns,
    LatestChats,
    SlidingWindowChatLoad,
)
from officepulse.streaming.exports import ExportIngest
from officepulse.streaming.job import make_idempotent_batch_writer, watch_table
from officepulse.streaming.sessions import VisitorSessions
from officepulse.streaming.totals import EmailServiceLevels, GroupCalls, JointActivity
from tests.support import (
    PREAMBLE,
    make_arrow_table,
    assert_matches_reference_sql,
    collect_sorted_rows,
    make_tables,
)

DEFINITIONS = {
    ExportIngest: "stream_chat_export_ingest",
    JointActivity: "stream_joint_activity",
    GroupCalls: "stream_group_calls",
    EmailServiceLevels: "stream_email_sla_daily",
    BreachAlerts: "stream_sla_breach_alerts",
    LatestChats: "stream_chat_latest",
    SlidingWindowChatLoad: "stream_chat_sliding_load",
    VisitorSessions: "stream_visitor_sessions",
    DroppedChatReturns: "stream_dropped_chat_returns",
}


def write_input_batch(folder, table):
    folder.mkdir(exist_ok=True)
    pq.write_table(table, folder / f"{len(list(folder.iterdir()))}.parquet")


@pytest.mark.parametrize("job_type", DEFINITIONS)
def test_batch_replay_after_restart_is_idempotent(spark, awkward, tmp_path, job_type):
    def run_with_half(half: int):
        for feed in job_type.feeds:
            table = pq.read_table(awkward / f"{feed}.parquet")
            write_input_batch(
                tmp_path / feed, table.take(list(range(half, len(table), 2)))
            )
        job = job_type(Tables.from_folder(spark, awkward), str(tmp_path / "out"))
        job.catch_up(
            {feed: watch_table(spark, feed, str(tmp_path / feed)) for feed in job.feeds}
        )
        return job

    run_with_half(1)
    # Simulate a crash after the sink write but before Spark commits the batch to the checkpoint.
    for commit_file in tmp_path.glob("out/progress/*/commits/*"):
        commit_file.unlink()
    assert_matches_reference_sql(
        run_with_half(0).read(), DEFINITIONS[job_type], awkward
    )


def test_late_chat_merges_two_sessions_on_retry_after_failed_commit(
    spark, tmp_path, monkeypatch
):
    def ts(minute: int) -> datetime:
        return datetime(2022, 3, 1) + timedelta(minutes=minute)

    def run_with_chats(*minutes: int):
        chats = [
            {"visitor_id": "v", "engagement_id": str(m), "start_utc": ts(m)}
            for m in minutes
        ]
        write_input_batch(
            tmp_path / "chat_records.parquet", make_arrow_table("chat_records", chats)
        )
        job = VisitorSessions(
            Tables.from_folder(spark, tmp_path), str(tmp_path / "out")
        )
        job.catch_up(job.source_streams())
        return collect_sorted_rows(job.read(), "session_start", "session_end", "chats")

    def fail_commit(*_):
        raise OSError("storage is away")

    isolated_session = (ts(500), ts(500), 1)
    assert run_with_chats(0, 20, 80, 100, 500) == [
        (ts(0), ts(20), 2),
        (ts(80), ts(100), 2),
        isolated_session,
    ]
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(StoredTable, "commit", fail_commit)
        run_with_chats(50)
    assert run_with_chats() == [(ts(0), ts(100), 5), isolated_session]


def test_export_ingest_accepts_late_files_with_new_columns(spark, tmp_path):
    tables = Tables.from_folder(
        spark, tmp_path, landing=str(tmp_path), known_rules=ReportRules()
    )
    job = ExportIngest(tables, str(tmp_path / "out"))
    exports_dir = tmp_path / "exports"
    (exports_dir / "set-aside").mkdir(parents=True)
    (exports_dir / "set-aside/x").write_text(f"{PREAMBLE}Start (UTC),Engagement ID\n,x")
    (exports_dir / "a").write_text(f"{PREAMBLE}Start (UTC),Engagement ID\n,a\nnever,b")
    job.catch_up(job.source_streams())
    (exports_dir / "late").write_text(f"{PREAMBLE}Engagement ID,New,Start (UTC)\nc,,")
    os.utime(exports_dir / "late", (1e9, 1e9))
    job.catch_up(job.source_streams())
    chats = collect_sorted_rows(job.read(), "file_path", "engagement_id")
    assert chats == [("exports/a", "a"), ("exports/late", "c")]
    assert collect_sorted_rows(job.quarantine(), "record_no", "reason") == [
        (2, "bad_start_time")
    ]


def test_stream_resumes_after_in_place_backfill_of_multi_file_table(spark, tmp_path):
    source_dir = tmp_path / "chat_records.parquet"
    output_dir = str(tmp_path / "out")
    for pk_id, engagement_id in [(9, "a"), (2, "a"), (3, None)]:
        write_input_batch(
            source_dir,
            make_arrow_table(
                "chat_records", [{"pk_id": pk_id, "engagement_id": engagement_id}]
            ),
        )
    assert collect_sorted_rows(
        backfill(LatestChats, spark, tmp_path, output_dir), "pk_id", "versions"
    ) == [(9, 2)]
    with pytest.raises(FileExistsError):
        backfill(LatestChats, spark, tmp_path, output_dir)

    write_input_batch(
        source_dir,
        make_arrow_table("chat_records", [{"pk_id": 4, "engagement_id": "a"}]),
    )
    job = LatestChats(Tables.from_folder(spark, tmp_path), output_dir)
    job.catch_up(job.source_streams())
    assert collect_sorted_rows(job.read(), "pk_id", "versions") == [(9, 3)]
    assert collect_sorted_rows(job.set_aside(), "pk_id") == [(3,)]


def test_lost_checkpoint_raises_instead_of_skipping_rows(spark, tmp_path):
    table = StoredTable(spark, tmp_path)
    write_batch = make_idempotent_batch_writer(table, table.append)
    for batch_id in (0, 1, 1):
        write_batch(spark.range(1), batch_id)
    assert table.read().count() == 2
    with pytest.raises(RuntimeError, match="ahead of its progress"):
        write_batch(spark.range(1), 0)


def test_export_ingest_handles_empty_and_large_files_like_batch_job(
    spark, tmp_path, monkeypatch
):
    original_open = DropFolder.open
    monkeypatch.setattr(
        DropFolder,
        "open",
        lambda *args: replace(original_open(*args), whole_file_bytes=10),
    )
    tables = Tables.from_folder(
        spark, tmp_path, landing=str(tmp_path), known_rules=ReportRules()
    )
    job = ExportIngest(tables, str(tmp_path / "out"))
    exports_dir = tmp_path / "exports"
    exports_dir.mkdir()
    for name, text in {
        "large": f"{PREAMBLE}Start (UTC),Engagement ID\n,a",
        "empty": "",
    }.items():
        (exports_dir / name).write_text(text)
        job.catch_up(job.source_streams())
    assert job.source_streams()["landing_files"].columns == ["file_path"]
    assert collect_sorted_rows(job.read(), "engagement_id") == [("a",)]
    assert collect_sorted_rows(job.quarantine(), "file_path", "reason") == [
        ("exports/empty", "no_header")
    ]


def test_alerts_once_when_email_becomes_overdue_after_ingestion(spark, tmp_path):
    tables = make_tables(
        spark, task_lists=[{"id": 1, "title": "National - Email task list"}]
    )
    email = {
        "task_list_id": 1,
        "created_at": datetime(2022, 3, 4),
        "task_status": "open",
    }

    def run_on_day(day: int, *tasks: dict):
        if tasks:
            write_input_batch(
                tmp_path / "tasks",
                make_arrow_table("tasks", [email | task for task in tasks]),
            )
        job = BreachAlerts(
            tables, str(tmp_path / "out"), today=lambda: date(2022, 3, day)
        )
        job.catch_up({"tasks": watch_table(spark, "tasks", str(tmp_path / "tasks"))})
        return collect_sorted_rows(job.read(), "task_id", "alert", "age_days")

    assert run_on_day(4, {"id": 1}, {"id": 2}) == []
    closed_within_sla = {
        "id": 2,
        "task_status": "completed",
        "closed_at": datetime(2022, 3, 9),
    }
    assert run_on_day(10, closed_within_sla) == []
    assert run_on_day(11) == run_on_day(14, {"id": 1}) == [(1, "overdue", 5)]


def test_late_chat_reads_only_affected_day(spark, tmp_path, monkeypatch):
    def run_with_chats(*start_times: datetime):
        chats = [
            {"visitor_id": "v", "engagement_id": str(ts), "start_utc": ts}
            for ts in start_times
        ]
        write_input_batch(
            tmp_path / "chat_records.parquet", make_arrow_table("chat_records", chats)
        )
        job = VisitorSessions(
            Tables.from_folder(spark, tmp_path), str(tmp_path / "out")
        )
        job.catch_up(job.source_streams())
        return [
            chat_count
            for _, chat_count in collect_sorted_rows(
                job.read(), "session_start", "chats"
            )
        ]

    def make_spy(build_predicate):
        def spy(*args):
            days_read.append(list(args[-1]))
            return build_predicate(*args)

        return spy

    days_read = []
    run_with_chats(*(datetime(2022, 3, day, 12) for day in (1, 2, 3, 4)))
    for name in ("touches_days", "on_days"):
        monkeypatch.setattr(sessions, name, make_spy(getattr(sessions, name)))
    assert run_with_chats(datetime(2022, 3, 2, 12, 10)) == [1, 2, 1, 1]
    assert days_read == [[date(2022, 3, 2)]] * 2
