"""Tests for dumping and restoring tables with nested columns. All chat data is synthetic."""

from __future__ import annotations

import json
from datetime import UTC, date, datetime
from decimal import Decimal

import pytest

from officepulse.plans.chat.archive import chat_archive_dump
from officepulse.sources.dumps import dump_rows, restore_rows
from tests.support import (
    read_delivered_records,
    create_df,
    collect_sorted_rows,
    settings,
    make_tables,
)


def test_dump_preserves_null_empty_and_special_character_answers(spark, tmp_path):
    texts = [
        "NULL",
        "",
        " ",
        "a\r\nb\r",
        '"',
        "\\",
        '\\"',
        "a,b",
        "é😟",
        "\0",
        "\ufeff",
        "null",
    ]
    answer_lists = [
        *(None, [], [None], [{"question": None, "answer": None}]),
        [{"question": text, "answer": text} for text in texts * 2],
    ]
    chats = [
        {"pk_id": pk_id, "answers": answers, "transcript": ' one,\n"two"\\ '}
        for pk_id, answers in enumerate(answer_lists)
    ]
    tables = make_tables(spark, chat_records=chats)
    restored_df = chat_archive_dump(spark, tables, str(tmp_path))
    assert restored_df.dtypes == tables["chat_records"].dtypes
    assert collect_sorted_rows(restored_df) == collect_sorted_rows(
        tables["chat_records"]
    )
    dumped_records = read_delivered_records(tmp_path / "chat_records")
    answers_by_id = {
        int(record["pk_id"]): record["answers"] for record in dumped_records
    }
    assert answers_by_id.pop(0) == "NULL"
    assert [
        json.loads(answers_by_id[pk_id]) for pk_id in sorted(answers_by_id)
    ] == answer_lists[1:]


def test_nested_types_round_trip_across_time_zones(spark, tmp_path):
    schema = (
        "id int, `a.b` struct<`c d`: timestamp_ntz, days: array<array<date>>>, "
        "keyed map<struct<n: int>, binary>, named map<string, array<timestamp>>, "
        "numbers struct<exact: decimal(38,18), rough: array<double>, whole: bigint>, "
        "raw binary, instant timestamp"
    )
    dst_gap_ts = datetime(2022, 3, 27, 1, 30, 0, 1)
    dst_overlap_ts = datetime(2022, 10, 30, 1, 30, 0, 7, UTC)
    decimal_value = Decimal("12345678901234567890.123456789012345678")
    doubles = [0.1, -1e-320, float("inf")]
    populated_row = (
        1,
        {"c d": dst_gap_ts, "days": [[date(1, 1, 1), None], [], None]},
        [({"n": 1}, bytes(range(256))), ({"n": None}, None)],
        [("", [dst_overlap_ts, None]), ("b", None)],
        {"exact": decimal_value, "rough": doubles, "whole": 2**63 - 1},
        b"\xff\r\n" * 50,
        dst_overlap_ts,
    )
    df = create_df(spark, schema, [populated_row, (2,), (3, {}, [], [], {}, b"")])
    dump_rows(df, str(tmp_path))
    with settings(spark, {"spark.sql.session.timeZone": "America/St_Johns"}):
        restored_df = restore_rows(spark, str(tmp_path))
        assert restored_df.dtypes == df.dtypes and collect_sorted_rows(
            restored_df
        ) == collect_sorted_rows(df)
