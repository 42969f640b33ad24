"""Additional report tests on small synthetic datasets with hand-calculated expected results."""

from __future__ import annotations

import math
from datetime import date, datetime, timedelta
from fractions import Fraction
from itertools import count

from pyspark.sql.functions import col
from pytest import approx, mark

from officepulse.functions.queueing import seats_needed
from tests.plans.test_worked_examples import (
    CALL,
    CASE_SYSTEM_TABLES,
    MARCH,
    OAK,
    email,
    make_landing_file_rows,
    march,
    run_report,
)
from tests.support import PREAMBLE, evaluate

RULES = [
    {
        "rule_id": 1,
        "kind": "answer",
        "match_text": "Overall",
        "result_text": "overall_experience",
    },
    {
        "rule_id": 2,
        "kind": "answer",
        "match_text": "Resolved",
        "result_text": "problem_resolved",
    },
    {"rule_id": 3, "kind": "null_token", "match_text": "N/A"},
]
ONLINE = {"source_view": "online", "chat_date": MARCH}


def chats(*rows: dict) -> list[dict]:
    """Build archive rows in load order, each with a unique engagement ID unless overridden."""
    return [{"pk_id": n, "engagement_id": str(n), **row} for n, row in enumerate(rows)]


def answered(**answers: str) -> dict:
    return {
        "answers": [
            {"question": name, "answer": text} for name, text in answers.items()
        ]
    }


def test_staging_counts_empty_lines_only_in_skipped_preamble(spark):
    files = {
        "contacts/a.bz2": 'title\n\n\n x\t\tN/A\t"d\r\ne"\tsurplus',
        "exports/b": PREAMBLE + "MCS,Q,Q\n-07,,1\n\n1.5",
        "exports/set-aside/c": PREAMBLE + "MCS\n1",
    }
    actual = run_report(
        spark,
        "delimited_folder_read",
        landing_files=make_landing_file_rows(files),
        report_rules=RULES,
    )
    assert actual == [
        *(
            ("contacts/a.bz2", 1, "c1", " x", None),
            ("contacts/a.bz2", 1, "c4", "d\ne", None),
        ),
        *(("exports/b", 1, "MCS", "-07", -7), ("exports/b", 1, "Q.1", "1", None)),
        ("exports/b", 2, "MCS", "1.5", None),
    ]


def test_rejected_record_reports_only_first_error(spark):
    records = 'never,never,\n"not\nnow",never\n\nN/A\n,2022-02-30 10:00:00'
    files = {
        "exports/a": f"{PREAMBLE}Start (UTC),Chat Requested Time (UTC)\n{records}",
        "exports/b": "",
    }
    tables = {"landing_files": make_landing_file_rows(files), "report_rules": RULES}
    assert run_report(spark, "export_rejected_records", **tables) == [
        ("exports/a", 1, "too_many_cells", None),
        ("exports/a", 2, "bad_start_time", "not\nnow"),
        ("exports/a", 4, "bad_requested_time", "2022-02-30 10:00:00"),
        ("exports/b", 0, "no_header", None),
    ]


def test_daily_ratings_use_latest_load_per_chat_regardless_of_survey_flag(spark):
    oak_chat = {"start_utc": march(1), "agent_group": "Oak"}
    archive = chats(
        {**oak_chat, **answered(Overall="Very poor")},
        {**oak_chat, **answered(Overall="Fairly good"), "engagement_id": "0"},
        {**oak_chat, **answered(Overall="very good"), "post_chat_survey_exists": "Yes"},
        {"start_utc": march(1), **answered(Overall="Fairly poor")},
        {"agent_group": "Oak"},
    )
    assert run_report(
        spark, "chat_daily_rebuild", chat_records=archive, report_rules=RULES
    ) == [
        (MARCH, None, 1, 0, 0, 0, 0, 1, 0, 0),
        (MARCH, "Oak", 2, 1, 0, 1, 0, 0, 0, 1),
    ]


def test_reply_time_is_measured_from_first_unanswered_message(spark):
    turns = [
        *(
            "23:59:00 Adviser",
            "23:59:30 Visitor",
            "23:59:40 System",
            "23:59:50 Visitor",
        ),
        *(
            "00:00:20 Adviser",
            "00:00:25 Adviser",
            "00:01:00 Visitor",
            "00:01:10 Adviser",
        ),
        "00:02:00 Visitor",
    ]
    transcript = "\n".join(f"{turn}: hello" for turn in turns)
    chat = {"start_utc": datetime(2022, 3, 1, 23, 59), "skill": "debt"}
    archive = chats(
        *({**chat, "transcript": text} for text in (transcript, "23:59:00 Visitor: x"))
    )
    assert run_report(spark, "chat_reply_times", chat_records=archive) == [
        (None, "debt", 1, 2, 30, 50)
    ]


def test_chat_name_matches_every_office_whose_stem_it_contains(spark):
    chat_counts = [("Oakham", 3), ("Oakham", None), ("oak", 2), (None, 5)]
    tables = {
        "offices": [
            {"office_id": 2, "lca": "Oak (East)"},
            {"office_id": 1, "lca": "Oakham"},
        ],
        "chat_daily": [
            *(
                {**ONLINE, "lca": name, "chats": chat_count}
                for name, chat_count in chat_counts
            ),
            {**ONLINE, "source_view": "offline", "lca": "Oak", "chats": 9},
        ],
    }
    assert run_report(spark, "chat_name_match_audit", **tables) == [
        *(
            (None, 5, [], 0, 0, -5),
            ("Oakham", 3, [1, 2], 2, 1, 3),
            ("oak", 2, [], 0, 0, -2),
        )
    ]
    online = run_report(spark, "chat_office_measures", **tables)
    assert [row[:3] for row in online] == [(1, MARCH, 3), (2, MARCH, 3)]
    offline = run_report(spark, "offline_chat_office_measures", **tables)
    assert [row[:3] for row in offline] == [(2, MARCH, 9)]


def test_overlaps_include_shared_endpoints_and_exclude_reversed_periods(spark):
    periods = [
        *((5, 9, "A", "1"), (1, 5, "a", "1"), (6, 7, "A", "1")),
        *((9, 1, "A", "1"), (1, 9, "A", "2")),
    ]
    columns = (
        "seq",
        "start_date",
        "end_date",
        "old_ops_group",
        "old_membership_number",
    )
    history = [
        dict(zip(columns, (seq, march(start), march(end), *rest)))
        for seq, (start, end, *rest) in enumerate(periods)
    ]
    assert run_report(spark, "history_overlaps", office_history=history) == [
        (0, 1, "1", march(5), march(5), True),
        (0, 2, "1", march(6), march(7), False),
    ]


def test_arrival_lag_uses_calendar_days_and_can_be_negative(spark):
    calls = [{**CALL, "loaded_at": march(day)} for day in (2, 2, 2, 9)] + [
        {"loaded_at": march(2)}
    ]
    tasks = [{"id": 1, "closed_at": march(3), "loaded_at": march(2, 23)}]
    assert run_report(
        spark, "late_arrival_profile", phone_daily=calls, tasks=tasks
    ) == [
        *(
            ("phone_daily", 1, 3, 0.75),
            ("phone_daily", 8, 1, 1.0),
            ("tasks", -1, 1, 1.0),
        )
    ]


def test_office_code_coverage_reports_first_applicable_finding(spark):
    tables = {
        "offices": [OAK, {"office_id": 2, "member_number": "1|2|2||3"}],
        "phone_daily": [CALL, CALL, {**CALL, "member_number": " 1"}],
        "locations": [{"id": 1, "member_number": "2"}] * 2,
        "office_history": [{"seq": 1, "old_membership_number": "3"}],
    }
    assert run_report(spark, "office_code_coverage", **tables) == [
        *((" 1", 0, 1, 0, 0, "unlisted"), ("1", 2, 2, 0, 0, "shared")),
        *(("2", 1, 0, 1, 0, "ok"), ("3", 1, 0, 0, 1, "unused")),
    ]


def test_tied_offices_share_rank_and_inactive_month_resets_previous_rank(spark):
    def make_closed_email(month: int, task_id: int, user_id: int = 2) -> dict:
        day = datetime(2022, month, 1)
        return {**email(task_id, 1, 1, user_id), "created_at": day, "closed_at": day}

    self_parent_location = {"id": 3, "office_group_id": 3, "member_number": "3"}
    tables = {
        "offices": [
            OAK,
            {**OAK, "office_id": 2},
            {"office_id": 3, "member_number": "3"},
        ],
        "task_lists": CASE_SYSTEM_TABLES["task_lists"],
        "staff_users": [
            *CASE_SYSTEM_TABLES["staff_users"],
            {"id": 4, "location_id": 3},
        ],
        "locations": [*CASE_SYSTEM_TABLES["locations"], self_parent_location],
        "tasks": [
            make_closed_email(1, 1),
            make_closed_email(1, 2, 4),
            make_closed_email(2, 3, 4),
            email(4, 1, 20),
        ],
    }
    january = date(2022, 1, 1)
    february = date(2022, 2, 1)
    assert run_report(spark, "office_sla_league", **tables) == [
        *((1, january, 1, 2, 2.0, 1, None), (1, MARCH, 1, 0, 0.0, 1, None)),
        *((2, january, 1, 2, 2.0, 1, None), (2, MARCH, 1, 0, 0.0, 1, None)),
        *((3, january, 1, 1, 1.0, 3, None), (3, february, 1, 1, 1.0, 1, 3)),
    ]


def test_channel_mix_includes_every_week_and_only_headline_calls(spark):
    calls = [
        {**CALL, "number_of_calls": 6},
        {**CALL, "outbound_any": True, "number_of_calls": 9},
    ]
    feeds = {"phone_daily": calls, "chat_daily": [{**ONLINE, "lca": "Oak", "chats": 1}]}
    tables = {
        "offices": [OAK],
        "tasks": [email(1, 1, 6)],
        **feeds,
        **CASE_SYSTEM_TABLES,
    }
    weeks = run_report(spark, "office_weekly_channel_mix", **tables)
    assert len(weeks) == 20 and weeks[:4] == [
        (1, date(2022, 2, 14), 0, 0, 0, 0, None, None),
        (1, date(2022, 2, 21), 0, 0, 0, 0, None, 0),
        (1, date(2022, 2, 28), 6, 1, 1, 8, 0.25, 8),
        (1, date(2022, 3, 7), 0, 0, 0, 0, None, -8),
    ]


def test_repeat_contact_requires_strictly_later_chat_within_one_week(spark):
    visitor = {"visitor_id": "v", "skill": "debt"}
    archive = chats(
        {**visitor, "start_utc": march(1), **answered(Resolved="Yes")},
        *[{**visitor, "start_utc": march(8)}] * 2,
        {**visitor, "start_utc": march(15) + timedelta(seconds=1)},
        {"visitor_id": "v", "start_utc": march(16)},
        {"skill": "debt", "start_utc": march(2)},
    )
    assert run_report(
        spark, "repeat_contact_rate", chat_records=archive, report_rules=RULES
    ) == [
        *((None, "", 1, 0, 0.0), ("debt", "", 3, 1, 1 / 3), ("debt", "Yes", 1, 1, 1.0))
    ]


def test_cube_distinguishes_null_values_from_subtotals(spark):
    chat = {"start_utc": march(9), "device": "phone", "post_chat_survey_exists": "Yes"}
    rated_chat = {**chat, **answered(Overall="Very good")}
    archive = chats(
        {**rated_chat, "skill": "debt", "pre_chat_survey_exists": "Yes"}, rated_chat
    )
    cube = run_report(
        spark, "survey_completion_cube", chat_records=archive, report_rules=RULES
    )
    assert len(cube) == 12 and [row for row in cube if row[0] in (0, 2, 5, 7)] == [
        *(
            (0, MARCH, None, "phone", 1, 0, 0, 0),
            (0, MARCH, "debt", "phone", 1, 1, 1, 1),
        ),
        (2, MARCH, None, "phone", 2, 1, 1, 1),
        *((5, None, None, None, 1, 0, 0, 0), (5, None, "debt", None, 1, 1, 1, 1)),
        (7, None, None, None, 2, 1, 1, 1),
    ]


def test_resume_and_replay_report_which_run_ingested_each_record(spark):
    text = f"{PREAMBLE}Start (UTC)\n2022-03-01 00:00:00\nnever\n03/02/2022 00:00:00"
    files = make_landing_file_rows({"exports/early": text, "exports/late": text})
    resumed = run_report(
        spark, "chat_ingest_resume", None, date(2022, 3, 2), landing_files=files
    )
    assert [row[:3] for row in resumed] == [
        *(("exports/early", 1, 1), ("exports/early", 3, 1)),
        *(("exports/late", 1, 2), ("exports/late", 3, 2)),
    ]
    replayed = run_report(spark, "export_quarantine_replay", landing_files=files[:1])
    assert [row[1:5] for row in replayed] == [
        (1, "accepted", None, march(1)),
        (2, "quarantined", None, None),
        (3, "recovered", None, march(2)),
    ]


def test_multiline_message_continues_until_next_valid_prefix(spark):
    transcript = "lost\n23:59:59 Visitor: a \n24:00:00 Adviser: b\n00:00:01 System: "
    assert run_report(
        spark, "transcript_messages", chat_records=chats({"transcript": transcript})
    ) == [
        ("0", 1, "Visitor", 0, "a \n24:00:00 Adviser: b"),
        ("0", 2, "System", 2, ""),
    ]


def test_answers_are_concatenated_in_rule_order_then_truncated(spark):
    postcode_rules = [
        {
            "rule_id": rule_id,
            "kind": "answer",
            "match_text": question,
            "result_text": "postcode",
        }
        for rule_id, question in [(9, "Inward"), (8, "Outward")]
    ]
    archive = chats(
        answered(Inward="1 zz", Outward="ß1", Overall="nan", Resolved="😟" * 50), {}
    )
    rules = RULES + postcode_rules
    assert run_report(
        spark, "chat_answer_cleanup", chat_records=archive, report_rules=rules
    ) == [
        (0, "0", "", "", "SS1 1ZZ", "", "", "", "😟" * 49, ""),
        (1, "1", "", "", " ", "", "", "", "", ""),
    ]


def test_preview_sorts_null_dates_last_and_any_row_marks_day_active(spark):
    archive = chats({}, *({"start_utc": march(day)} for day in (3, 2, 2, 1)), {})
    preview = run_report(spark, "chat_earliest_preview", chat_records=archive)
    assert [row[:2] for row in preview] == [(1, 4), (2, 2), (3, 3), (4, 1), (5, 0)]
    offline = {"source_view": "offline", "chat_date": date(2022, 3, 2)}
    feed = [ONLINE, ONLINE, offline, {**ONLINE, "chat_date": date(2022, 7, 2)}]
    assert run_report(spark, "chat_active_days", chat_daily=feed) == [(MARCH,)]


def test_email_matches_subsidiary_by_name_and_parent_by_code(spark):
    codes = ["9|1|1", "1-1", "1|1-2"]
    tables = {
        "offices": [
            {"office_id": n, "member_number": code} for n, code in enumerate(codes)
        ],
        "report_rules": [
            {"kind": "email_name", "match_text": "1-1", "result_text": "esk"}
        ],
        "tasks": [email(1, 1, 4)],
    }
    assert run_report(
        spark, "email_office_measures", **tables, **CASE_SYSTEM_TABLES
    ) == [(office_id, date(2022, 3, 4), 1, 2, 0) for office_id in (0, 1)]


def test_suggestions_cap_edit_distance_at_two_and_count_transposition_as_two(spark):
    offices = [{"office_id": 2, "lca": "Oakham"}, {"office_id": 1, "lca": "Oakhal"}]
    origins = [
        {"lca": name} for name in ("Oakham", " OAKHAM", "Oakha", "Aokham", "Aokhax")
    ]
    assert run_report(
        spark, "office_name_suggestions", offices=offices, call_origins=origins
    ) == [
        *((" OAKHAM", 2, "Oakham", 0), ("Aokham", 2, "Oakham", 2)),
        *(("Aokhax", None, None, None), ("Oakha", 1, "Oakhal", 1)),
    ]


def test_cycle_descendants_have_no_root_and_cycle_members_share_subtree(spark):
    edges = [
        (1, 99, "A"),
        (2, 1, "0"),
        (3, 2, None),
        (4, 5, "B"),
        (5, 4, None),
        (6, 5, "C"),
    ]
    tables = {
        "locations": [
            dict(zip(("id", "office_group_id", "member_number"), row)) for row in edges
        ],
        "staff_users": [
            {"id": location_id, "location_id": location_id} for location_id in (3, 6)
        ],
        "task_lists": CASE_SYSTEM_TABLES["task_lists"],
        "tasks": [email(1, 1, 1, 3), email(1, 1, 1, 3), email(2, 1, None, 6)],
    }
    assert run_report(spark, "location_root_office", **tables) == [
        *((location_id, 1, location_id - 1, "A", False) for location_id in (1, 2, 3)),
        *((location_id, None, None, None, True) for location_id in (4, 5, 6)),
    ]
    assert run_report(spark, "location_subtree_emails", **tables) == [
        *(
            (1, 3, 0, 1),
            (2, 2, 0, 1),
            (3, 1, 1, 1),
            (4, 3, 0, 1),
            (5, 3, 0, 1),
            (6, 1, 1, 1),
        )
    ]


def test_office_clusters_link_former_names_without_matching_names_to_codes(spark):
    offices = [
        {"office_id": 7, "lca": "Oak", "member_number": "1|"},
        {"office_id": 8, "lca": "1"},
    ]
    history_rows = [(1, "Acorn", "1"), (2, "Acorn", "0"), (3, "", "")]
    history = [
        dict(zip(("seq", "old_lca_name", "old_membership_number"), row))
        for row in history_rows
    ]
    assert run_report(
        spark, "office_identity_clusters", offices=offices, office_history=history
    ) == [
        *((None, 1, 7, 1, 3), (None, 2, 7, 1, 3), (None, 3, None, 3, 1)),
        *((7, None, 7, 1, 3), (8, None, 8, None, 1)),
    ]


def test_visitors_are_clustered_transitively_by_valid_identifiers(spark):
    identifiers = {
        "c": (" A@x ", "none"),
        "b": ("a@x", "CS-1"),
        "a": ("no", "cs-1"),
        "d": ("no", "none"),
    }
    questions = ("Form - Contact email", "Form - Case reference")
    archive = chats(
        *(
            {
                "visitor_id": visitor,
                **answered(**dict(zip(questions, identifiers[visitor]))),
            }
            for visitor in identifiers
        )
    )
    assert run_report(spark, "visitor_identity_clusters", chat_records=archive) == [
        *(("a", "a", 3), ("b", "a", 3), ("c", "a", 3), ("d", "d", 1))
    ]


def test_raking_weights_respondents_to_chat_totals_per_skill(spark):
    debt, work, unrated = (
        {"skill": name, "device": "phone"} for name in ("debt", "work", "tax")
    )
    satisfied = answered(Overall="Very good")
    dissatisfied = answered(Overall="Very poor")
    archive = chats(
        {**debt, **satisfied},
        {**debt, **dissatisfied},
        *[debt] * 3,
        {**work, **satisfied},
        unrated,
    )
    assert run_report(
        spark, "survey_weight_raking", chat_records=archive, report_rules=RULES
    ) == [
        ("debt", "phone", 2, 1, approx(2.5), approx(2.5)),
        ("work", "phone", 1, 1, approx(1), approx(1)),
    ]


def test_staffing_plan_includes_idle_days_in_average_shift_workload(spark):
    requests = [(8, 7200), (8, 3600), (16, 60), (30, 0)]
    archive = chats(
        *(
            {"chat_requested_time_utc": march(day, 9), "length_seconds": s}
            for day, s in requests
        ),
        {
            "chat_requested_time_utc": march(1, 23),
            "length_seconds": 5400,
            "skill": "debt",
        },
    )
    # The Erlang C wait probability equals the workload for one seat, and 1/11 for 1 erlang on 3 seats.
    assert run_report(spark, "chat_staffing_plan", chat_records=archive) == [
        (None, 2, 9, 2, 5400, 1, 3, approx(1 - math.exp(-2 / 90) / 11)),
        (None, 3, 9, 1, 60, approx(1 / 180), 1, approx(1 - math.exp(-179 / 180) / 180)),
        ("debt", 2, 23, 1, 5400, 0.5, 2, approx(1 - math.exp(-1.5 / 90) / 10)),
    ]
    assert run_report(spark, "chat_staffing_plan") == []


@mark.parametrize("share", [0.8, 0.9999])
def test_seats_needed_matches_erlang_c_without_overflow(spark, share):
    def compute_erlang_c_staffing(workload: Fraction, mean_seconds: float) -> dict:
        term, partial_sum = Fraction(1), 0
        for seats in count(1):
            term, partial_sum = term * workload / seats, partial_sum + term
            if seats > workload:
                wait_probability = 1 / (
                    1 + float(partial_sum / term) * (1 - workload / seats)
                )
                service_level = 1 - wait_probability * math.exp(
                    -(seats - workload) * 60 / mean_seconds
                )
                if service_level >= share:
                    return {
                        "seats": seats,
                        "service_level": approx(service_level, rel=1e-12),
                    }

    cases = [(2**-20, 1.0), (3.0, 1e9), (150.25, 600.0), (2000.0, 900.0)]
    seats_expr = seats_needed(col("workload"), col("mean"), 60, share)
    actual = evaluate(spark, seats_expr, "workload double, mean double", cases)
    assert actual == [
        compute_erlang_c_staffing(Fraction(workload), mean) for workload, mean in cases
    ]
