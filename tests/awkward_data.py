"""Small random source tables, sampled from a narrow set of values so that edge cases overlap.

All names, chat messages, addresses and malformed files here are synthetic.
"""

from __future__ import annotations

from datetime import datetime, timedelta
from random import Random

from officepulse.functions.answers import RATINGS
from officepulse.plans.chat.office_measures import CHAT_MEASURES
from officepulse.sources.schemas import CHAT_CORE_HEADERS
from tests.support import PREAMBLE, to_delimited_text

EMAIL_LIST = "National - Email task list"
CODES = ["10/1", "10/2", "10/3", "10/1-1", "10/1 ", "TRUNK", "0", "", None]
CODE_CELLS = [
    *CODES,
    "10/1|10/2",
    "10/2|10/2",
    "10/3|",
    "10/2|10/1-1",
    "20/1",
    "20/2",
    "20/2-1",
]
NAMES = [
    *(
        "Oak",
        "Oak (East)",
        "Oakham",
        "oak",
        "OAKHAM ",
        "Oakhma",
        "\u00a0Elm\t(",
        "Elm, Ash",
        "Elm",
    ),
    *(
        "Elm Ash",
        "Oak Oak",
        "Côte 😟",
        "Cote",
        "(Annex)",
        "A.h",
        'The "Firs"\\',
        "",
        None,
    ),
]
GROUPS = ["North", "north", "South", "None", "NULL", "", None]

TOPIC = "Pre-Chat Survey - Intake - Topic?"
POSTCODE = "Pre-Chat Survey - Intake - Postcode\n"
OVERALL = "Exit Survey - Closing - Overall"
RESOLVED = 'Exit Survey - Closing - "Done", now?'
ANSWERS = {
    TOPIC: [
        "rent rise",
        "na",
        "n",
        "😟" * 360,
        "N/A",
        " ",
        'two\nlines, "quoted"',
        None,
    ],
    POSTCODE: [
        "zz1 1zz",
        "zz23",
        "z1",
        "a1\t1aa",
        "ß1 1aa",
        "zz1 1zz\n",
        "NA",
        "q" * 50,
        None,
    ],
    OVERALL: [*RATINGS, "very good", "nan", ""],
    RESOLVED: ["Yes", "No", "x" * 60],
    "Pre-Chat Survey - Intake - Contact email": [
        "a@x.example",
        " A@X.example\u00a0",
        "b@x",
        "-",
    ],
    "Pre-Chat Survey - Intake - Case reference": [
        "CS-1",
        "cs-1\n",
        "CS-2",
        "cs-3",
        "1",
        None,
    ],
}
RULES = [
    ("phone_alias", "10/3", "TRUNK"),
    ("phone_alias", "20/1", "10/1|10/3"),
    ("phone_alias", "0", None),
    ("excluded_line", "Specialist", None),
    ("email_name", "10/1-1", "Elm"),
    ("email_name", "20/2-1", None),
    ("group_override", "20/1", "Border"),
    ("group_override", "20/2", None),
    ("null_token", "N/A", None),
    ("null_token", "NA", None),
    ("answer", f"{TOPIC}.1", "advice_topic"),
    ("answer", TOPIC, "advice_topic"),
    ("answer", POSTCODE, "postcode"),
    ("answer", f"{POSTCODE}.1", "postcode"),
    ("answer", "Visitor Name", "survey_name"),
    ("answer", OVERALL, "overall_experience"),
    ("answer", RESOLVED, "problem_resolved"),
    ("answer", "Exit Survey - Closing - Never asked", "ease_of_use"),
]

# Reporting period boundaries, a weekend, and both UK daylight saving transitions.
DAYS = [
    datetime.fromisoformat(day)
    for day in (
        *(
            "2021-05-31",
            "2021-06-01",
            "2021-10-31",
            "2022-02-13",
            "2022-02-14",
            "2022-03-26",
        ),
        *(
            "2022-03-27",
            "2022-04-01",
            "2022-04-03",
            "2022-05-31",
            "2022-06-30",
            "2022-07-01",
        ),
    )
]
SECONDS = [0, 0, 0.5, 1800, 3599.999999, 3600, 5400, 7200, 7200.25, 32400, 86399.5]
LOAD_TIMES = [
    datetime(2022, 3, 1),
    datetime(2022, 6, 1, 23),
    datetime(2022, 6, 2),
    datetime(2022, 8, 9),
]
EXPORT_TIMES = [
    *["2022-03-27 01:30:00", "03/04/2022 23:59:59", "2021-10-31 01:30:00"] * 6,
    *(
        "2022-02-30 10:00:00",
        "2022-03-04 24:00:00",
        "2022-3-4 10:00:00",
        "2022-03-04T10:00:00",
    ),
    *(
        " 2022-03-04 10:00:00",
        "2022-03-04 10:00:00\n",
        "13/01/2022 10:00:00",
        "N/A",
        "",
    ),
]
TRANSCRIPT_LINES = [
    *("23:59:58 Visitor: the bailiffs came", "00:00:03 Adviser: a default notice?", ""),
    *(
        "10:00:00 Visitor: ",
        "09:00:00 Adviser: Visitor: see above ",
        "10:00:01 System: moved",
    ),
    *(
        "24:00:00 Visitor: no time",
        "10:00:02 visitor: no speaker",
        "10:00:03 Adviser:",
        "Bailiff",
    ),
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate every source table as a list of rows, keyed by table name."""
    rng = Random(seed)
    return {
        "report_rules": [
            {
                "rule_id": rule_id,
                "kind": kind,
                "match_text": match,
                "result_text": result,
            }
            for rule_id, (kind, match, result) in reversed(list(enumerate(RULES)))
        ],
        **_generate_directory_tables(rng),
        **_generate_case_tables(rng),
        **_generate_daily_feeds(rng),
        "chat_records": [
            _generate_chat_record(rng, pk_id)
            for pk_id in rng.sample(range(-50, 950), 400)
        ],
        "landing_files": _generate_landing_files(rng),
    }


def _moment(rng: Random) -> datetime | None:
    if rng.random() < 0.06:
        return None
    return rng.choice(DAYS) + timedelta(seconds=rng.choice(SECONDS))


def _random_row(rng: Random, **choices: list) -> dict:
    return {column: rng.choice(values) for column, values in choices.items()}


def _with_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    return rows + rng.choices(rows, k=len(rows) // 3)


def _generate_directory_tables(rng: Random) -> dict[str, list[dict]]:
    offices = [
        {
            "office_id": office_id,
            "member_number": cell,
            **_random_row(rng, lca=NAMES, service_group=GROUPS),
        }
        for office_id, cell in enumerate([*CODE_CELLS, "10/1", "10/2"], start=-3)
    ]
    history = [
        {
            "seq": seq,
            "start_date": _moment(rng),
            "end_date": _moment(rng),
            **_random_row(
                rng,
                old_membership_number=CODES,
                old_lca_name=NAMES,
                old_ops_group=GROUPS,
            ),
        }
        for seq in range(-5, 35)
    ]
    nine_hours = timedelta(hours=9)
    nested_and_disjoint_intervals = [
        (DAYS[0], DAYS[3]),
        (DAYS[1], DAYS[2]),
        (DAYS[4] + nine_hours, DAYS[5]),
        (DAYS[7] + nine_hours, DAYS[7] + nine_hours),
        (DAYS[9], DAYS[11]),
    ]
    history += [
        {
            "seq": seq,
            "old_membership_number": "20/1",
            "start_date": start,
            "end_date": end,
        }
        for seq, (start, end) in enumerate(nested_and_disjoint_intervals, start=100)
    ]
    origins = [
        {
            "origin_id": origin_id,
            "source_list": "national",
            "lca": rng.choice([*NAMES, "Elmer", "Y"]),
        }
        for origin_id in range(60)
    ]
    return {"offices": offices, "office_history": history, "call_origins": origins}


def _generate_case_tables(rng: Random) -> dict[str, list[dict]]:
    ids = [*range(-1, 22), None]
    titles = [EMAIL_LIST, EMAIL_LIST, f"{EMAIL_LIST} ", EMAIL_LIST.lower(), None]
    statuses = [
        *["completed"] * 6,
        "Completed",
        "open",
        "in_progress",
        "cancelled",
        None,
    ]
    tables = {
        "task_lists": [
            {"id": list_id, "title": title} for list_id, title in enumerate(titles)
        ],
        "staff_users": [
            {"id": user_id, "location_id": rng.choice(ids)} for user_id in range(20)
        ],
        "locations": [
            {
                "id": location_id,
                **_random_row(
                    rng, name=NAMES, office_group_id=ids, member_number=CODES
                ),
            }
            for location_id in range(20)
        ],
        "tasks": [
            {
                "id": task_id,
                "created_at": _moment(rng),
                "closed_at": _moment(rng),
                **_random_row(
                    rng, task_list_id=[0, 0, 0, 1, 1, 2, 3, 4, 9, None], user_id=ids
                ),
                **_random_row(
                    rng,
                    task_status=statuses,
                    priority=["low", "", None],
                    loaded_at=LOAD_TIMES,
                ),
            }
            for task_id in range(700)
        ],
    }
    return {name: _with_duplicates(rng, rows) for name, rows in tables.items()}


def _generate_daily_feeds(rng: Random) -> dict[str, list[dict]]:
    days = [*(day.date() for day in DAYS), None]
    counts = [0, 1, 1, 2, 5, -1, None]
    flags = [True, False, False, True, False, None]
    mondays = [DAYS[4].date() + timedelta(weeks=week) for week in range(12)]
    phone = [
        {
            **_random_row(
                rng, answered_date=days + mondays, member_number=CODES, lca=NAMES
            ),
            **_random_row(
                rng,
                answered_member=["Specialist", "Specialist ", "specialist", "", None],
            ),
            **_random_row(
                rng, outbound_any=flags, within_office_hours=flags, loaded_at=LOAD_TIMES
            ),
            **_random_row(
                rng,
                duration_greater_than_31=flags,
                number_of_calls=[*counts * 3, 2**33],
            ),
        }
        for _ in range(700)
    ]
    chat = [
        {
            **_random_row(rng, chat_date=days, lca=NAMES, loaded_at=LOAD_TIMES),
            **_random_row(rng, source_view=["online", "online", "offline", "Online"]),
            **_random_row(rng, **dict.fromkeys(CHAT_MEASURES.values(), counts)),
        }
        for _ in range(250)
    ]
    chat += [
        {**chat[0], "chat_date": days[1] + timedelta(weeks=week)} for week in range(40)
    ]
    return {
        "phone_daily": _with_duplicates(rng, phone),
        "chat_daily": _with_duplicates(rng, chat),
    }


def _generate_chat_labels(rng: Random) -> dict:
    return _random_row(
        rng,
        engagement_id=[
            *(f"{number:03}" for number in range(300)),
            *["1", "", None] * 5,
        ],
        visitor_id=[
            *["kiosk", "Kiosk", "😟", "\uff5e", "", None] * 8,
            *map(str, range(60)),
        ],
        skill=["Debt", "Debt", "debt", "Work", "", None],
        agent_group=NAMES[-5:],
        agent_login_name=["a", "A", None],
        device=["Mobile", "Desktop", "", None],
        chat_end_reason=["Connection lost", "connection lost", "Left", None],
        chat_start_url=[
            "/a",
            "/a//?x/",
            "/a#?",
            "/A/",
            "/b",
            "/c",
            "/é",
            "/😟",
            "/",
            "?",
            None,
        ],
        pre_chat_survey_exists=["Yes", "Yes", "yes", "No", None],
        post_chat_survey_exists=["Yes", "Yes", "No", None],
        transcript=["\n".join(rng.choices(TRANSCRIPT_LINES, k=rng.randrange(12)))] * 9
        + [None],
    )


def _generate_chat_record(rng: Random, pk_id: int) -> dict:
    start = _moment(rng)
    wait = timedelta(seconds=rng.choice([-0.5, 0, 0.5, 60, 60.75, 61, 4000]))
    answers = [
        {
            "question": question + rng.choice(["", "", ".1"]),
            "answer": rng.choice(ANSWERS[question]),
        }
        for question in rng.choices(
            list(ANSWERS), [6, 6, 9, 6, 1, 1], k=rng.randrange(5)
        )
    ]
    return {
        **_generate_chat_labels(rng),
        **_random_row(
            rng,
            length_seconds=[-1, 0, 1, 1800, 3600, 4000, None],
            mcs=[-100, 0, 40, None],
        ),
        "pk_id": pk_id,
        "start_utc": start,
        "chat_requested_time_utc": (
            start - wait if start and rng.random() < 0.9 else None
        ),
        "answers": rng.choice(
            [*[answers] * 6, [None, {"answer": "x"}, *answers], None]
        ),
        "loaded_at": rng.choice(LOAD_TIMES),
    }


def _generate_export_text(rng: Random) -> str:
    optional_headers = [
        *list(CHAT_CORE_HEADERS.values())[1:],
        "Transcript",
        *ANSWERS,
        TOPIC,
        POSTCODE,
    ]
    edge_case_headers = [
        "Skill",
        "",
        "",
        "NA",
        "Exit Survey",
        OVERALL.replace("Overall", "OVERALL"),
    ]
    header = ["Start (UTC)", *rng.sample(optional_headers + edge_case_headers, 36)]
    rng.shuffle(header)
    records = [header]
    for _ in range(rng.randrange(10, 40)):
        labels = _generate_chat_labels(rng)
        cells = {
            **{
                CHAT_CORE_HEADERS.get(name, "Transcript"): text
                for name, text in labels.items()
            },
            **{question: rng.choice(answers) for question, answers in ANSWERS.items()},
            "Start (UTC)": rng.choice(EXPORT_TIMES),
            "Chat Requested Time (UTC)": rng.choice(EXPORT_TIMES),
        }
        fallback_values = [
            "007",
            "-5",
            "+5",
            "1.0",
            " 5",
            "9" * 19,
            '"',
            '""a',
            ",",
            "\\",
            "N/A",
            "",
        ]
        record = [
            cells[name] if name in cells else rng.choice(fallback_values)
            for name in header
        ]
        records.append(
            rng.choice([*[record] * 12, record[:9], [*record, ""], [], [""], [" "]])
        )
    text = PREAMBLE + to_delimited_text(records, line_end=rng.choice(["\n", "\r\n"]))
    return rng.choice([text, "\ufeff" + text, text.rstrip("\r\n")])


def _generate_contact_text(rng: Random, header: str, trailing_names: list[str]) -> str:
    names = [
        *rng.choices([*NAMES, "N/A", " , ", "consortia", "Fir"], k=12),
        *trailing_names,
    ]
    records = [rng.choice([["a\nb", name], ["", name, "x", "y"]]) for name in names]
    return "Contacts\n" + to_delimited_text(
        [[], ["Notes", header, header], ["short"], [], *records], "\t"
    )


def _generate_landing_files(rng: Random) -> list[dict]:
    trailing_names = ["Spacer", "Consortia", "Oak", "Consortia"]
    file_names = [
        "a.csv",
        "B (1).TXT",
        "_c",
        ".d.gz",
        "é+%41[*]:{x}.csv",
        "set-aside/e.csv",
    ]
    text_by_path = {
        **{f"exports/{name}": _generate_export_text(rng) for name in file_names},
        "exports/empty.csv": "",
        "exports/failed.csv": "The report timed out.\r\n",
        "exports/header-only.csv": PREAMBLE
        + "Start (UTC),Exit Survey - Old - Unanswered",
        "exports/other.csv": PREAMBLE + "start (utc),Skill\n2022-03-04 10:00:00,Debt\n",
        "exports-old/f.csv": _generate_export_text(rng),
        "contacts/a.tsv": _generate_contact_text(rng, "RD Name", trailing_names),
        "contacts/b.tsv": _generate_contact_text(rng, "RD Name", trailing_names),
        "contacts/draft.tsv": _generate_contact_text(rng, "RD Name", []),
        "contacts/renamed.tsv": _generate_contact_text(rng, "Name", trailing_names),
        "contacts/marker-first.tsv": "Contacts\nRD Name\nConsortia\nOak\n",
        "contacts/empty.tsv": "",
    }
    modified_times = [
        datetime(2021, 12, 31, 23, 59, 59, 999999),
        datetime(2022, 1, 1),
        LOAD_TIMES[0],
    ]
    return [
        {
            "file_path": path,
            "modified_at": rng.choice(modified_times),
            "file_text": text,
        }
        for path, text in text_by_path.items()
    ]
