"""Tests for parsing timestamp layouts. The session's DST time zone must not affect results."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta, timezone
from random import Random

import pytest
from pyspark.sql.functions import col

from officepulse.functions.time_layouts import (
    OTHER_TIME_LAYOUTS,
    detect_layout,
    parse_timestamp,
)
from tests.support import evaluate, settings


def parse_timestamps(spark, texts, layouts=OTHER_TIME_LAYOUTS):
    return evaluate(spark, parse_timestamp(col("t"), layouts), "t string", list(texts))


def test_timestamps_are_parsed_strictly(spark):
    valid = {
        "2022-03-27 01:30:00": datetime(2022, 3, 27, 1, 30),
        "02/29/2024 23:59:59": datetime(2024, 2, 29, 23, 59, 59),
    }
    invalid = [
        *(
            "2022-02-30 10:00:00",
            "2022-03-04 24:00:00",
            "2022-03-04 10:00:60",
            "2022-03-04",
        ),
        *("2022-3-4 10:00:00", "2022-03-04 10:00:00\n", "2022-03-04 10:00:00.5", None),
        *("13/01/2022 10:00:00", "0000-01-01 00:00:00", "2022-03-04T10:00:00"),
    ]
    texts = [*valid, *invalid]
    parsed = evaluate(spark, parse_timestamp(col("t")), "t string", texts)
    assert parsed == [*valid.values(), *[None] * len(invalid)]


@pytest.mark.parametrize("zone", ["Europe/London", "Asia/Kathmandu"])
def test_fractions_offsets_month_names_and_am_pm_parse_to_utc(spark, zone):
    cases = {
        "2022-03-01T14:05:09.250+01:00": datetime(2022, 3, 1, 13, 5, 9, 250_000),
        "2022-03-27 01:30:00.000125Z": datetime(2022, 3, 27, 1, 30, 0, 125),
        "2022-01-01T00:00:00.123456789+14:00": datetime(
            2021, 12, 31, 10, 0, 0, 123_456
        ),
        "1 March 2022 14:05:09 -0530": datetime(2022, 3, 1, 19, 35, 9),
        "29 FEBRUARY 2024 23:45:00 -0030": datetime(2024, 3, 1, 0, 15),
        "Mar 27, 2022 1:30:09 AM": datetime(2022, 3, 27, 1, 30, 9),
        "dec 31, 2022 12:05 am": datetime(2022, 12, 31, 0, 5),
        "3/1/2022 12:05 PM": datetime(2022, 3, 1, 12, 5),
        "03/01/2022 02:05 PM": datetime(2022, 3, 1, 14, 5),
    }
    spark_conf = {
        "spark.sql.session.timeZone": zone,
        "spark.sql.legacy.timeParserPolicy": "LEGACY",
    }
    with settings(spark, spark_conf):
        assert parse_timestamps(spark, cases) == list(cases.values())


def test_invalid_timestamps_are_null_in_every_layout(spark):
    invalid = [
        *(
            "Feb 30, 2022 1:00:00 PM",
            "29 February 2023 10:00:00 +0000",
            "1 Mar 2022 10:00:00",
        ),
        *(
            "3/1/2022 13:05 PM",
            "3/1/2022 0:05 AM",
            "13/1/2022 1:05 AM",
            "3/1/2022 1:05",
        ),
        *(
            "2022-03-01T14:05:09+18:01",
            "2022-03-01T14:05:09+01:60",
            "2022-03-01T14:05:09+0100",
        ),
        *(
            "2022-03-01T14:05:09.Z",
            "2022-03-01T14:05:09.1234567890",
            "٢٠٢٢-03-01T14:05:09",
            "",
        ),
    ]
    assert parse_timestamps(spark, invalid) == [None] * len(invalid)


@pytest.mark.parametrize(
    ("layout", "python_layout"),
    [
        ("yyyyMMdd'T'HHmmss,SSSSSSX", "%Y%m%dT%H%M%S,%f%z"),
        ("hh.mm.ss.SSSSSS a 'on' dd MMM yyyy ($Z)", "%I.%M.%S.%f %p on %d %b %Y ($%z)"),
        ("MMMM d yyyy[TH:mm[:ss[.SSSSSS]]] '['XXX']'", "%B %d %YT%H:%M:%S.%f [%:z]"),
    ],
)
def test_python_formatted_timestamps_round_trip(spark, layout, python_layout):
    rng = Random(1)
    start = datetime(1900, 1, 1, tzinfo=UTC)
    timestamps = [start + timedelta(days=rng.uniform(0, 1e5)) for _ in range(500)]
    zones = (timezone(timedelta(minutes=15 * rng.randint(-48, 56))) for _ in timestamps)
    texts = [
        f"{ts.astimezone(zone):{python_layout}}" for ts, zone in zip(timestamps, zones)
    ]
    assert parse_timestamps(spark, texts, [layout]) == [
        ts.replace(tzinfo=None) for ts in timestamps
    ]


def test_uses_first_layout_that_yields_valid_timestamp(spark):
    layouts = ["M/d/yyyy", "d/M/yyyy"]
    texts = ["1/2/2022", "13/2/2022", "13/13/2022"]
    assert parse_timestamps(spark, texts, layouts) == [
        datetime(2022, 1, 2),
        datetime(2022, 2, 13),
        None,
    ]
    assert evaluate(spark, detect_layout(col("t"), layouts), "t string", texts) == [
        *layouts,
        None,
    ]


@pytest.mark.parametrize(
    "layout",
    [
        "MM-dd",
        "yy-MM-dd",
        "yyyy-MM-dd d",
        "yyyy-MM-dd h",
        "yyyy-MM-dd HH a",
        "yyyy-MM-dd[ HH",
    ],
)
def test_ambiguous_or_malformed_layout_is_rejected(spark, layout):
    with pytest.raises(ValueError, match="time layout"):
        parse_timestamp(col("t"), [layout])
