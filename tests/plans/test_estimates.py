"""Tests for estimates and samples against exact counts, with inputs that saturate the sketches."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import rand

from officepulse import Tables
from officepulse.operators.shaping import conform_to_schema
from officepulse.plans.chat.archive import chat_review_sample
from officepulse.plans.chat.estimates import (
    approx_distinct_visitors,
    approx_skill_visitor_overlap,
)
from officepulse.plans.email.estimates import (
    approx_email_turnaround,
    approx_heavy_assignees,
)
from officepulse.sources.schemas import SCHEMAS
from tests.support import collect_sorted_rows


@pytest.fixture(scope="module", params=["awkward", "large"])
def tables(request, spark, awkward):
    base_tables = Tables.from_folder(spark, awkward)
    if request.param == "awkward":
        return base_tables
    chats_df = spark.range(450_000).selectExpr(
        "string(id div 2) AS visitor_id",
        "if(id < 10, 'rare', string(id % 3)) AS skill",
        "timestamp_ntz '2022-01-20' + make_dt_interval(int(id % 20)) AS start_utc",
    )
    tasks_df = spark.range(450_000).selectExpr(
        "id",
        "0 AS task_list_id",
        "if(id % 4 = 0, -floor(sqrt(id) / 3), id) AS user_id",
        "timestamp_ntz '2022-01-01' AS created_at",
        "created_at + make_dt_interval(0, 0, 0, pmod(hash(id), 4000000)) AS closed_at",
        "'completed' AS task_status",
    )
    return base_tables.replacing(
        chat_records=conform_to_schema(chats_df, SCHEMAS["chat_records"]),
        tasks=conform_to_schema(tasks_df, SCHEMAS["tasks"]),
    )


def values(df, *columns):
    return zip(*df.select(*columns).toArrow().to_pydict().values())


def test_approx_distinct_visitors_within_tolerance_at_every_grain(spark, tables):
    exact = defaultdict(set)
    for visitor, start, skill in values(
        tables["chat_records"], "visitor_id", "start_utc", "skill"
    ):
        if visitor is not None and start is not None:
            day = start.date()
            for period in (("day", day), ("month", day.replace(day=1)), ("all", None)):
                exact[*period, skill].add(visitor)
    estimates = {
        row[:3]: row[3]
        for row in collect_sorted_rows(approx_distinct_visitors(spark, tables))
    }
    assert estimates == pytest.approx(
        {key: len(ids) for key, ids in exact.items()}, rel=0.05
    )


def test_approx_overlap_within_tolerance_for_every_skill_pair(spark, tables):
    visitors = defaultdict(set)
    for visitor, skill in values(tables["chat_records"], "visitor_id", "skill"):
        if visitor is not None and skill is not None:
            visitors[skill].add(visitor)
    pairs = collect_sorted_rows(approx_skill_visitor_overlap(spark, tables))
    assert [p[:2] for p in pairs] == sorted(
        (a, b) for a in visitors for b in visitors if a < b
    )
    for a, b, approx_union, approx_overlap in pairs:
        union_size = len(visitors[a] | visitors[b])
        assert approx_union == pytest.approx(union_size, rel=0.05)
        assert approx_overlap == pytest.approx(
            len(visitors[a] & visitors[b]), abs=0.02 * union_size
        )


def test_heavy_hitters_include_frequent_and_exclude_infrequent_assignees(spark, tables):
    exact = Counter(
        user for (user,) in values(tables["tasks"], "user_id") if user is not None
    )
    estimates = dict(collect_sorted_rows(approx_heavy_assignees(spark, tables)))
    margin = exact.total() / 1000
    heavy_hitters = {
        user for user, task_count in exact.items() if task_count >= 2 * margin
    }
    assert heavy_hitters and heavy_hitters <= estimates.keys()
    for user, estimate in estimates.items():
        assert exact[user] >= margin and abs(estimate - exact[user]) <= margin


def test_turnaround_percentiles_within_rank_error_bound(spark, tables):
    emails_df = tables["tasks"].filter(
        "task_list_id IN (0, 1) AND task_status = 'completed'"
    )
    closed_df = emails_df.filter("closed_at >= created_at").distinct()
    exact = defaultdict(list)
    for start, end, priority in values(
        closed_df, "created_at", "closed_at", "priority"
    ):
        exact[end.date().replace(day=1), priority].append(
            int((end - start).total_seconds())
        )
    estimates = collect_sorted_rows(approx_email_turnaround(spark, tables))
    assert {row[:2]: row[2] for row in estimates} == {
        k: len(v) for k, v in exact.items()
    }
    for month, priority, count, *quantiles in estimates:
        seconds = sorted(exact[month, priority])
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = max(math.floor((probability - 0.005) * count), 1)
            max_rank = min(math.ceil((probability + 0.005) * count), count)
            assert seconds[min_rank - 1] <= estimate <= seconds[max_rank - 1]


def test_sample_has_exact_stratum_sizes_and_is_deterministic_per_seed(spark, awkward):
    tables = Tables.from_folder(spark, awkward)
    sample = collect_sorted_rows(chat_review_sample(spark, tables, size=3, seed=7))
    stratum_counts = Counter(row[1:4] for row in sample)
    assert all(count == min(3, stratum[2]) for stratum, count in stratum_counts.items())
    assert len({row[0] for row in sample}) == len(sample)
    chat_count = (
        tables["chat_records"].select("engagement_id").dropna().distinct().count()
    )
    assert sum(row[4] for row in sample) == pytest.approx(chat_count)

    reordered = tables.replacing(
        chat_records=tables["chat_records"].repartition(5, rand(1))
    )
    assert (
        collect_sorted_rows(chat_review_sample(spark, reordered, size=3, seed=7))
        == sample
    )
    assert (
        collect_sorted_rows(chat_review_sample(spark, tables, size=3, seed=8)) != sample
    )


def test_sampling_is_not_biased_by_chat_id_or_duplicates(spark, awkward):
    chats_df = spark.range(20_000).selectExpr(
        "string(id) AS engagement_id",
        "string(id div 10) AS agent_group",
        "explode(sequence(id * 10, id * 10 + id % 10)) AS pk_id",
    )
    records_df = conform_to_schema(chats_df, SCHEMAS["chat_records"])
    tables = Tables.from_folder(spark, awkward).replacing(chat_records=records_df)
    last_digit_counts = Counter(
        row[0][-1] for row in collect_sorted_rows(chat_review_sample(spark, tables))
    )
    assert last_digit_counts == pytest.approx(
        dict.fromkeys("0123456789", 1000), rel=0.1
    )
