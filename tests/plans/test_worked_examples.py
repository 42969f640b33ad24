"""Tests for reports on small synthetic inputs with hand-calculated expected results."""

from __future__ import annotations

from datetime import date, datetime, timedelta

import pyarrow.parquet as pq
from pytest import approx

from officepulse import Period
from officepulse.catalog import reports
from officepulse.plans.phone.calls import CALL_MEASURES
from tests.support import PREAMBLE, collect_sorted_rows, make_tables

REPORTS = reports()

MARCH = date(2022, 3, 1)
CALL = {
    "answered_date": MARCH,
    "member_number": "1",
    "outbound_any": False,
    "within_office_hours": True,
    "duration_greater_than_31": True,
}
OAK = {"office_id": 1, "lca": "Oak", "member_number": "1"}
CASE_SYSTEM_TABLES = {
    "task_lists": [{"id": 1, "title": "National - Email task list"}],
    "staff_users": [
        {"id": 1, "location_id": 1},
        *[{"id": 2, "location_id": 2}] * 2,
        {"id": 3},
    ],
    "locations": [
        {"id": 1, "member_number": "1"},
        {"id": 2, "name": "Desk", "office_group_id": 1},
    ],
}
SHEETS = {
    "contacts/east": (
        'Title\nNote\tRD Name\n\t Oak, \n\n\t\n"a\nb"\tFir\n\tFir\n\tGap\n\tConsortia\n\tAsh'
    ),
    "contacts/draft": "Title\nRD Name\nElm",
    "contacts/other": "Title\nName\nElm\nGap\nConsortia",
    "contacts/marker first": "Title\nRD Name\nConsortia\nElm",
}


def run_report(spark, name: str, *args, **tables):
    return collect_sorted_rows(
        REPORTS[name](spark, make_tables(spark, **tables), *args)
    )


def march(day: int, hour: int = 0) -> datetime:
    return datetime(2022, 3, day, hour)


def email(
    task_id: int, created_day: int, closed_day: int | None, user_id: int = 2
) -> dict:
    timestamps = {
        "created_at": march(created_day),
        "closed_at": closed_day and march(closed_day),
    }
    return {
        "id": task_id,
        "task_list_id": 1,
        "user_id": user_id,
        "task_status": "completed",
    } | timestamps


def make_landing_file_rows(text_by_path: dict[str, str]) -> list[dict]:
    return [
        {"file_path": path, "file_text": text, "modified_at": march(day)}
        for day, (path, text) in enumerate(text_by_path.items(), start=1)
    ]


def test_contact_sheet_parsing_stops_two_records_before_end_marker(spark, tmp_path):
    assert run_report(
        spark,
        "contact_sheet_read",
        str(tmp_path),
        landing_files=make_landing_file_rows(SHEETS),
    ) == [
        ("contacts/east", 1, " Oak, ", "Oak"),
        ("contacts/east", 3, "Fir", "Fir"),
        ("contacts/east", 4, "Fir", "Fir"),
    ]
    assert collect_sorted_rows(pq.read_table(tmp_path / "rejected_sheets/current")) == [
        ("contacts/draft", "no_end_marker"),
        ("contacts/other", "no_name_column"),
    ]


def test_reconciliation_keeps_duplicates_and_never_matches_office_names_with_commas(
    spark,
):
    tables = {
        "landing_files": make_landing_file_rows(SHEETS),
        "offices": [OAK, {"office_id": 2, "lca": "Oak,"}, {"office_id": 3}],
        "call_origins": [{"lca": name} for name in ("Oak", "OAK", "OAK", None)],
    }
    assert run_report(spark, "office_reconciliation", **tables) == [
        *(("not_in_contacts", None), ("not_in_contacts", "Oak,")),
        *[("not_in_offices", "Fir")] * 2,
        ("unmapped_origin", "OAK"),
    ]


def test_backlog_counts_email_until_close_date(spark):
    tasks = [email(1, 1, 3), email(1, 1, 3), email(2, 2, 4), email(3, 2, 2)]
    assert run_report(
        spark, "email_backlog_daily", tasks=tasks, **CASE_SYSTEM_TABLES
    ) == [
        ("1", date(2022, 3, 1), 1, march(1)),
        ("1", date(2022, 3, 2), 2, march(1)),
        ("1", date(2022, 3, 3), 1, march(2)),
    ]


def test_email_age_percentiles_use_nearest_rank(spark):
    tasks = [
        email(n, 1, closed_day)
        for n, closed_day in enumerate([1, 1, 1, 1, 2, 3, 3, 3, 7, 15])
    ]
    actual = run_report(
        spark,
        "email_age_percentiles",
        tasks=tasks + tasks[-1:] * 9,
        **CASE_SYSTEM_TABLES,
    )
    assert actual == [("1", MARCH, 10, 1, 4, 10, 10)]


def test_closure_curve_censors_open_email_at_current_age(spark):
    open_email = email(4, 3, 3) | {"task_status": "open"}
    tasks = [email(1, 1, 1), email(2, 1, 3), email(3, 1, 4), open_email] * 2
    assert run_report(
        spark,
        "email_closure_curve",
        date(2022, 3, 4),
        tasks=tasks,
        **CASE_SYSTEM_TABLES,
    ) == [
        ("1", 0, 1, 0, 4, 0.25),
        ("1", 1, 0, 1, 3, 0.25),
        ("1", 2, 1, 0, 2, 0.625),
        ("1", 3, 1, 0, 1, 1.0),
    ]


def test_each_completed_email_has_one_outcome_and_counts_reconcile_with_extract(spark):
    tasks = [
        email(9, 1, None),
        *(email(user_id, 1, 2, user_id) for user_id in (1, 2, 2, 3, 4)),
    ]
    assert run_report(
        spark, "email_task_accounting", tasks=tasks, **CASE_SYSTEM_TABLES
    ) == [
        (None, "no_close_date", 1, 2),
        (MARCH, "extracted", 1, 4),
        *(
            (MARCH, outcome, 1, 1)
            for outcome in ("no_assignee", "no_location", "no_parent")
        ),
    ]
    assert (
        len(run_report(spark, "email_sla_extract", tasks=tasks, **CASE_SYSTEM_TABLES))
        == 4
    )


def test_routing_audit_reports_miscounts_from_shared_or_missing_member_numbers(spark):
    offices = [OAK, OAK | {"office_id": 2}]
    tasks = [email(1, 1, 2), email(2, 1, 2, 3)]
    actual = run_report(
        spark, "email_routing_audit", offices=offices, tasks=tasks, **CASE_SYSTEM_TABLES
    )
    assert actual == [(None, None, 1, 0, -1), ("Desk", "1", 1, 2, 1)]


def test_back_to_back_chats_are_not_concurrent(spark):
    intervals = [
        ("a", 9, 3600),
        ("a", 10, 60),
        ("b", 9, 7200),
        ("b", 10, 60),
        ("b", 23, 7200),
    ]
    chats = [
        {"pk_id": n, "engagement_id": str(n), "start_utc": march(1, hour)}
        | {"agent_login_name": agent, "length_seconds": seconds}
        for n, (agent, hour, seconds) in enumerate(intervals)
    ]
    assert run_report(spark, "agent_peak_concurrency", chat_records=chats) == [
        ("a", MARCH, 2, 3660, 1, 3660),
        ("b", MARCH, 3, 14_460, 2, 14_400),
    ]


def test_idle_streaks_span_weekends_and_require_five_weekdays(spark):
    active_dates = [date(2022, 2, 18), date(2022, 2, 28), date(2022, 3, 5)]
    phone_rows = [
        CALL | {"answered_date": day, "number_of_calls": 1} for day in active_dates
    ]
    full_period_streak = (date(2022, 2, 14), date(2022, 6, 30), 99, True)
    assert run_report(
        spark, "office_idle_streaks", offices=[OAK], phone_daily=phone_rows
    ) == [
        *((1, "chat", *full_period_streak), (1, "email", *full_period_streak)),
        (1, "phone", date(2022, 2, 21), date(2022, 2, 25), 5, False),
        (1, "phone", MARCH, date(2022, 6, 30), 88, True),
    ]


HISTORY = [
    {"seq": n, "old_membership_number": "1", "old_ops_group": group}
    | {"start_date": start, "end_date": end}
    for n, (group, start, end) in enumerate(
        [
            ("A", march(1), march(10)),
            ("B", march(2), march(3)),
            ("A", march(12, 9), march(31)),
        ]
    )
]


def test_history_gap_includes_start_date_of_interval_starting_after_midnight(spark):
    gaps = run_report(spark, "history_gaps", office_history=HISTORY * 2)
    assert gaps == [("1", date(2022, 3, 11), date(2022, 3, 12), 2)]


def test_rollup_totals_match_across_levels(spark):
    phone_rows = [
        CALL | {"answered_date": date(2022, 3, n), "number_of_calls": n}
        for n in (5, 11)
    ]
    tables = {"offices": [OAK], "office_history": HISTORY, "phone_daily": phone_rows}
    rollup = [row[:6] for row in run_report(spark, "group_monthly_rollup", **tables)]
    assert [row for row in rollup if row[1] in (MARCH, None)] == [
        *(
            ("group", MARCH, "A", None, 29, 5),
            ("group", MARCH, "Unassigned", None, 2, 11),
        ),
        *(("month", MARCH, None, None, 31, 16), ("network", None, None, None, 137, 16)),
        *(("office", MARCH, "A", 1, 29, 5), ("office", MARCH, "Unassigned", 1, 2, 11)),
    ]
    assert sum(row[4] for row in rollup) == 4 * 137


def test_anomalies_exceed_six_mads_from_weekday_median(spark):
    phone_rows = [
        CALL
        | {
            "answered_date": MARCH + timedelta(weeks=week),
            "number_of_calls": call_count,
        }
        for week, call_count in enumerate([18, 17, 10, 10, 10, 12, 12, 10])
    ]
    anomalies = run_report(spark, "call_volume_anomalies", phone_daily=phone_rows)
    assert anomalies == [("1", MARCH, 18, 11.0, 1.0)]
    assert run_report(spark, "call_volume_anomalies", phone_daily=phone_rows[:7]) == []


def test_rolling_average_includes_zero_call_days_and_excludes_days_before_period(spark):
    calls_by_date = {date(2021, 5, 31): 900, date(2021, 6, 1): 28}
    phone_rows = [
        CALL | {"answered_date": day, "number_of_calls": call_count}
        for day, call_count in calls_by_date.items()
    ]
    averages = run_report(
        spark, "calls_rolling_average", offices=[OAK], phone_daily=phone_rows
    )
    measures = [row[2:] for row in averages]
    assert measures[:8] == [
        (28, None, None),
        *[(0, None, None)] * 5,
        (0, 4.0, None),
        (0, 0.0, None),
    ]
    assert measures[27:] == [(0, 0.0, 1.0), *[(0, 0.0, 0.0)] * 367]


def test_each_phone_row_has_one_outcome_and_counts_reconcile_with_call_buckets(spark):
    row_overrides = [
        *({}, {"member_number": "2"}, {"outbound_any": None}, {"member_number": "3"}),
        *(
            {"member_number": None},
            {"answered_date": None},
            {"answered_member": "Debt"},
        ),
    ]
    tables = {
        "phone_daily": [
            CALL | override | {"number_of_calls": 2**n}
            for n, override in enumerate(row_overrides)
        ],
        "offices": [
            OAK | {"member_number": "1|2"},
            {"office_id": 2, "member_number": "2"},
        ],
        "report_rules": [{"rule_id": 1, "kind": "excluded_line", "match_text": "Debt"}],
    }
    assert run_report(spark, "phone_call_accounting", **tables) == [
        (None, "no_date", 1, 32, 0),
        (MARCH, "counted", 1, 1, 1),
        (MARCH, "excluded_line", 1, 64, 0),
        (MARCH, "no_code", 1, 16, 0),
        (MARCH, "null_flag", 1, 4, 0),
        (MARCH, "shared", 1, 2, 4),
        (MARCH, "unknown_code", 1, 8, 0),
    ]
    buckets_df = REPORTS["phone_call_buckets"](spark, make_tables(spark, **tables))
    assert sum(map(sum, collect_sorted_rows(buckets_df, *CALL_MEASURES))) == 1 + 4


def test_satisfaction_rate_is_within_wilson_interval(spark):
    feed_rows = [
        {"chat_date": date(2021, month, 9), "lca": "Oak", "source_view": "online"}
        | {"post_chat_surveys": 10, "csat_satisfied": satisfied_count}
        for month, satisfied_count in {1: 0, 4: 5, 7: 10, 10: 11}.items()
    ]
    actual = run_report(
        spark, "office_satisfaction_intervals", offices=[OAK], chat_daily=feed_rows
    )
    assert [row[4:] for row in actual] == [
        (0.0, 0.0, approx(0.2775, abs=1e-4)),
        (0.5, approx(0.2366, abs=1e-4), approx(0.7634, abs=1e-4)),
        (1.0, approx(0.7225, abs=1e-4), 1.0),
    ]


def test_later_export_adds_only_new_chats_and_extends_date_coverage(spark):
    header = f"{PREAMBLE}Engagement ID,Start (UTC)\n"
    exports = {
        "exports/z": f"{header}a,2022-03-02 00:00:00\na,",
        "exports/a": f"{header}a,\nb,03/04/2022 00:00:00\nc,never",
        "exports/empty": "",
    }
    overlaps = run_report(
        spark, "export_overlaps", landing_files=make_landing_file_rows(exports)
    )
    assert overlaps == [("exports/a", 2, 2, 1, 1), ("exports/z", 2, 1, 1, 1)]
    coverage = run_report(
        spark, "export_date_coverage", landing_files=make_landing_file_rows(exports)
    )
    assert coverage == [(3, 4, march(2), march(4))]


def test_concatenated_and_truncated_answers_are_counted(spark):
    rules = [
        {
            "rule_id": 1,
            "kind": "answer",
            "match_text": "Q",
            "result_text": "would_recommend",
        }
    ]
    answers_per_chat = [["Yes"], ["Yes", "No"], ["x" * 52], []]
    chats = [
        {"answers": [{"question": "Q", "answer": text} for text in texts]}
        for texts in answers_per_chat
    ]
    losses = run_report(
        spark, "chat_answer_losses", chat_records=chats, report_rules=rules
    )
    assert losses == [("would_recommend", 3, 1, 1, 3)]


def test_load_gaps_flag_days_below_half_of_weekday_median_row_count(spark):
    phone_rows = [
        {"answered_date": date(2022, 3, day)} for day in (1, 1, 1, 8, 15, 15, 15, 15)
    ]
    gaps = run_report(
        spark,
        "feed_load_gaps",
        Period(MARCH, date(2022, 3, 21)),
        phone_daily=phone_rows,
    )
    assert gaps == [("phone_daily", date(2022, 3, 8), 1, 3.0)]
