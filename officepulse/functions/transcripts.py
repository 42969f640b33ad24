"""Chat message parsing and reply delay metrics, computed per row to avoid a shuffle."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    concat,
    greatest,
    instr,
    lit,
    pmod,
    split,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    when,
)

from officepulse.functions.dates import SECONDS_PER_DAY

_TIME_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"
_MESSAGE_START = rf"{_TIME_PATTERN} (?:Visitor|Adviser|System): "
_UNBOUNDED_LENGTH = 2**30


def split_messages(transcript: Column) -> Column:
    """Split a transcript into an array of raw messages.

    A message starts at a line such as ``09:06:53 Visitor: hello`` and runs to the next such line.
    Lines before the first message are dropped.
    """
    segments = split(concat(lit("\n"), transcript), rf"\n(?={_MESSAGE_START})")
    return F.slice(segments, 2, _UNBOUNDED_LENGTH)


def extract_message_time(message: Column) -> Column:
    """Extract a message's time as seconds since midnight."""
    hours, minutes, seconds = (
        substring(message, pos, 2).cast("bigint") for pos in (1, 4, 7)
    )
    return hours * 3600 + minutes * 60 + seconds


def extract_speaker(message: Column) -> Column:
    """Extract a message's speaker: ``Visitor``, ``Adviser`` or ``System``."""
    return substring_index(
        substring(message, len("00:00:00 ") + 1, len("Visitor:")), ":", 1
    )


def text_of(message: Column) -> Column:
    """Extract the untrimmed message body that follows the time and speaker prefix."""
    return substr(message, instr(message, ": ") + 2)


def seconds_into_chat(message_time: Column, start_time: Column) -> Column:
    """Return the seconds since the chat's first message, handling midnight rollover."""
    return pmod(message_time - start_time, SECONDS_PER_DAY)


def visitor_messages(transcript: Column) -> Column:
    """Return the bodies of the visitor's messages, in order."""
    messages = F.filter(
        split_messages(transcript),
        lambda message: extract_speaker(message) == "Visitor",
    )
    return transform(messages, text_of)


def reply_delays(transcript: Column) -> Column:
    """Return a struct with a chat's count of ``replies`` and their ``total`` and ``longest`` delay.

    Each delay is measured from the earliest unanswered visitor message. System messages neither
    count as replies nor reset the wait.
    """
    null = lit(None).cast("bigint")
    zero = lit(0).cast("bigint")

    def make_struct(**fields: Column) -> Column:
        return struct(*(value.alias(name) for name, value in fields.items()))

    def update_state(acc: Column, message: Column) -> Column:
        start_time = coalesce(acc["first_clock"], message["clock"])
        elapsed = seconds_into_chat(message["clock"], start_time)
        speaker = message["speaker"]
        delay = when(speaker == "Adviser", elapsed - acc["waiting_since"])
        wait_start = coalesce(acc["waiting_since"], when(speaker == "Visitor", elapsed))
        return make_struct(
            first_clock=start_time,
            waiting_since=when(speaker != "Adviser", wait_start),
            replies=acc["replies"] + delay.isNotNull().cast("int"),
            total=acc["total"] + coalesce(delay, zero),
            longest=greatest(acc["longest"], delay),
        )

    def finalize(acc: Column) -> Column:
        return make_struct(
            replies=acc["replies"], total=acc["total"], longest=acc["longest"]
        )

    initial = make_struct(
        first_clock=null, waiting_since=null, replies=zero, total=zero, longest=null
    )
    messages = transform(
        split_messages(transcript),
        lambda m: make_struct(
            clock=extract_message_time(m), speaker=extract_speaker(m)
        ),
    )
    return aggregate(messages, initial, update_state, finalize)
