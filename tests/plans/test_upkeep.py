"""Tests for compaction and erasure of the stored chat archive. All chats are synthetic."""

from __future__ import annotations

import json
import shutil
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from officepulse.plans.chat.upkeep import (
    CONSENT_QUESTION,
    ChatArchive,
    IncompleteErasureError,
    chat_archive_compaction,
    chat_consent_erasure,
)
from tests.support import get_file_mtimes, collect_sorted_rows, make_tables

REFUSAL = {"question": f"Pre-Chat Survey - A - {CONSENT_QUESTION}", "answer": "No"}
RATING = {"question": "Exit Survey - A - Overall", "answer": "Very good"}


def chat(pk_id: int, month: int | None, load_day: int, **extra_fields) -> dict:
    start_utc = datetime(2022, month, 2) if month else None
    return {
        "pk_id": pk_id,
        "start_utc": start_utc,
        "loaded_at": datetime(2022, 6, load_day),
        **extra_fields,
    }


def read_column_by_file(output_dir, column: str) -> list[list]:
    files = output_dir.glob("chat_records/rows/*/*/*.parquet")
    return sorted(
        [value for (value,) in collect_sorted_rows(pq.read_table(path), column)]
        for path in files
    )


def test_compaction_writes_one_file_per_month_and_is_idempotent(spark, tmp_path):
    chats = [
        chat(1, 1, 1),
        chat(2, 2, 1),
        chat(3, 1, 2),
        chat(4, None, 2),
        chat(5, None, 3),
    ]
    tables = make_tables(spark, chat_records=[*chats, chat(6, 1, 4)])
    chat_archive_compaction(spark, tables, str(tmp_path), target_file_bytes=15_000)
    assert read_column_by_file(tmp_path, "pk_id") == [[1, 3, 6], [2], [4, 5]]
    assert json.loads((tmp_path / "compaction/current/figures.json").read_text()) == {
        "before": {"files": 4, "rows": 6},
        "after": {"files": 3, "rows": 6},
        "left_to_remove": [],
    }
    mtimes_before = get_file_mtimes(tmp_path / "chat_records")
    assert chat_archive_compaction(spark, tables, str(tmp_path)).count() == 6
    assert get_file_mtimes(tmp_path / "chat_records") == mtimes_before


def test_compaction_is_atomic_and_rewrites_only_partitions_with_late_data(
    spark, tmp_path, monkeypatch
):
    def fail_commit(*_):
        raise OSError("storage is away")

    archive = ChatArchive(spark, str(tmp_path))
    initial_tables = make_tables(spark, chat_records=[chat(1, 1, 1), chat(2, 2, 1)])
    archive.load(initial_tables["chat_records"], by_month=True)
    [february_file] = (
        path for path in archive.read().inputFiles() if "2022-02" in path
    )
    archive.load(make_tables(spark, chat_records=[chat(3, 1, 9)])["chat_records"])
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(ChatArchive, "commit", fail_commit)
        archive.compact()
    assert collect_sorted_rows(archive.read(), "pk_id") == [(1,), (2,), (3,)]
    archive.compact()
    assert collect_sorted_rows(archive.read(), "pk_id") == [(1,), (2,), (3,)]
    assert (
        len(archive.read().inputFiles()) == 2
        and february_file in archive.read().inputFiles()
    )


def test_erasure_covers_all_versions_and_leaves_no_copies(spark, tmp_path):
    chats = [
        chat(
            1, 1, 1, engagement_id="a", transcript="private", answers=[REFUSAL, RATING]
        ),
        chat(2, 2, 2, engagement_id="a", transcript="private"),
        chat(3, 1, 1, transcript="private", answers=[None, REFUSAL]),
        chat(4, 1, 1, transcript="kept", answers=[{**REFUSAL, "answer": "no"}]),
    ]
    tables = make_tables(spark, chat_records=chats)
    archive_df = chat_consent_erasure(spark, tables, str(tmp_path))
    assert collect_sorted_rows(
        archive_df, "pk_id", "erased", "transcript", "answers"
    ) == [
        (1, True, None, [RATING]),
        (2, True, None, None),
        (3, True, None, []),
        (4, False, "kept", chats[3]["answers"]),
    ]
    assert read_column_by_file(tmp_path, "pk_id") == [[1, 3, 4], [2]]
    mtimes_before = get_file_mtimes(tmp_path / "chat_records")
    chat_consent_erasure(spark, tables, str(tmp_path))
    assert get_file_mtimes(tmp_path / "chat_records") == mtimes_before


def test_erasure_fails_until_stale_files_are_removed(spark, tmp_path):
    tables = make_tables(
        spark, chat_records=[chat(1, 1, 1, transcript="private", answers=[REFUSAL])]
    )
    chat_archive_compaction(spark, tables, str(tmp_path))
    for _ in range(2):
        with pytest.raises(IncompleteErasureError):
            chat_consent_erasure(spark, tables, str(tmp_path))
    metrics = json.loads((tmp_path / "erasure/current/figures.json").read_text())
    for stale_path in metrics["left_to_remove"]:
        shutil.rmtree(tmp_path / "chat_records/rows" / stale_path.rpartition("/")[2])
    assert collect_sorted_rows(
        chat_consent_erasure(spark, tables, str(tmp_path)), "erased"
    ) == [(True,)]
    assert read_column_by_file(tmp_path, "transcript") == [[None]]
