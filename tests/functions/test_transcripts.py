"""Tests for message parsing and reply delays. All chat messages here are synthetic."""

from __future__ import annotations

from pyspark.sql.functions import col

from officepulse.functions.transcripts import (
    reply_delays,
    split_messages,
    visitor_messages,
)
from tests.support import evaluate

TRANSCRIPT = "\n".join(
    [
        "dropped line",
        "23:59:00 Adviser: welcome",
        "23:59:50 Visitor: two things:",
        "24:00:00 Visitor: not a message",
        "23:59:55 System: moved",
        "00:00:01 Visitor: ",
        "00:00:20 Adviser: first reply ",
        "00:00:30 Adviser: no reply",
        "00:01:00 Visitor: more",
        "00:00:58 Adviser: clock behind",
        "00:02:00 Visitor: never answered\n",
    ]
)


def of(spark, function, *transcripts):
    return evaluate(
        spark, function(col("transcript")), "transcript string", transcripts
    )


def test_message_extends_to_next_valid_header(spark):
    expected = [
        "two things:\n24:00:00 Visitor: not a message",
        "",
        "more",
        "never answered\n",
    ]
    assert of(spark, visitor_messages, TRANSCRIPT) == [expected]


def test_transcript_without_valid_header_has_no_messages(spark):
    assert of(spark, split_messages, "", "10:00:00 visitor: x", None) == [[], [], None]


def test_reply_delay_is_measured_from_first_unanswered_message_across_midnight(spark):
    assert of(spark, reply_delays, TRANSCRIPT) == [
        {"replies": 2, "total": 28, "longest": 30}
    ]
