"""Tests for string matching on case system data, in Spark and in the database."""

from __future__ import annotations

import json
from datetime import date, datetime, timedelta

import pytest

from officepulse.plans.email.collation import email_collation_audit
from officepulse.plans.email.service_levels import (
    email_location_daily,
    email_sla_extract,
)
from tests.support import get_all_plans, collect_sorted_rows, settings, make_tables

TITLE = "National - Email task list"
TITLES = [
    TITLE,
    TITLE.upper(),
    f"{TITLE}  ",
    f" {TITLE}",
    TITLE.replace(" - ", "  - "),
    None,
]
STATUSES = [
    "completed",
    "Completed",
    "completed ",
    " completed",
    "completed\t",
    "complèted",
    None,
]
NAMES = ["Oak", "Oak ", "OAK", "Öak", "Oak|", "", " ", "😟", None]
MONDAY = datetime(2022, 3, 21, 23, 59)


def make_case_tables(spark, tasks):
    """Build tables with one user and location per name, under a duplicated head office row."""
    locations = [
        {"id": n, "name": name, "office_group_id": 99} for n, name in enumerate(NAMES)
    ]
    defaults = {
        "task_list_id": 0,
        "user_id": 0,
        "task_status": "completed",
        "created_at": MONDAY,
    }
    return make_tables(
        spark,
        tasks=[{"id": n, **defaults, **task} for n, task in enumerate(tasks)],
        task_lists=[{"id": n, "title": title} for n, title in enumerate(TITLES)],
        staff_users=[{"id": n, "location_id": n} for n in range(len(NAMES))],
        locations=[*locations, *[{"id": 99, "member_number": "10/1"}] * 2],
    )


def make_task_spelling_variants():
    closed_at = MONDAY + timedelta(days=3)
    return [
        {"task_list_id": task_list_id, "task_status": status, "closed_at": closed_at}
        for task_list_id in range(len(TITLES))
        for status in STATUSES
    ]


def test_loose_matching_ignores_only_case_and_trailing_spaces(spark):
    tables = make_case_tables(spark, make_task_spelling_variants())
    assert email_sla_extract(spark, tables).count() == 2
    assert email_sla_extract(spark, tables, matching="loose").count() == 2 * 3 * 3
    audit = collect_sorted_rows(email_collation_audit(spark, tables))
    assert audit == [(date(2022, 3, 1), "10/1", 2, 2, 0, 18, 18, 0)]
    with pytest.raises(ValueError):
        tables.matching("roughly")


def test_exact_match_filter_is_pushed_down_to_scan(spark, awkward):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        assert "EqualTo(task_status,completed)" in get_all_plans(
            email_location_daily, spark, awkward
        )
