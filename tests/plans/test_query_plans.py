"""Tests for physical plan properties that affect performance on a large cluster."""

from __future__ import annotations

import re

import pytest
from pyspark.sql.functions import col, lit, nullif, when, xxhash64

from officepulse import Tables
from officepulse.catalog import reports
from officepulse.plans.email.tasks import with_assignee
from officepulse.plans.joint.feeds import FEED_DATE_COLUMNS
from officepulse.plans.models import breach_risk
from officepulse.workspace import materialize
from tests.support import (
    LARGE_DATA_CONF,
    get_all_plans,
    get_final_plan,
    collect_sorted_rows,
    settings,
)

REPORTS = reports()

NO_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.maxMetadataStringLength": "2000",
}


def find_file_scans(plan: str, table_name: str) -> list[str]:
    return re.findall(rf"FileScan.*/{table_name}\.parquet.*", plan)


def test_restatements_scan_each_feed_once(spark, awkward):
    with settings(spark, NO_BROADCAST_CONF):
        plan = get_all_plans(REPORTS["joint_record_restatements"], spark, awkward)
    assert [len(find_file_scans(plan, feed)) for feed in FEED_DATE_COLUMNS] == [1, 1, 1]


def test_breach_scoring_does_not_shuffle_by_priority_or_weekday(spark, monkeypatch):
    factor_columns = {
        factor: nullif(col("id") % 7, lit(0)) for factor in breach_risk.PRIOR_EMAILS
    }
    emails_df = materialize(
        spark.range(100).withColumns({**factor_columns, "breached": col("id") % 3 == 0})
    )
    breach_counts_df = materialize(breach_risk.count_breaches(emails_df))
    with settings(spark, NO_BROADCAST_CONF):
        scores_df = breach_risk.score_breaches(emails_df, breach_counts_df).select(
            "id", "risk"
        )
        plan = get_final_plan(scores_df)
    assert plan.count("Join") == 3 and not re.search(
        "Exchange.*(priority|weekday)", plan
    )
    monkeypatch.setattr(breach_risk, "MAX_CONSTANT_LEVELS", 1)
    assert collect_sorted_rows(
        breach_risk.score_breaches(emails_df, breach_counts_df), "id", "risk"
    ) == collect_sorted_rows(scores_df)


def test_assignee_lookup_uses_skew_join_for_skewed_user_id(spark, awkward):
    user_id = when(col("id") % 3 == 0, 1).otherwise(col("id")).alias("user_id")
    tasks_df = spark.range(0, 60_000, 1, 8).select(
        user_id, xxhash64("id").alias("task")
    )
    with settings(spark, LARGE_DATA_CONF):
        plan = get_final_plan(
            with_assignee(tasks_df, Tables.from_folder(spark, awkward))
        )
    assert re.search(r"Join\(skew=true\).*user_id", plan)


@pytest.mark.parametrize(
    "name", ["chat_wait_by_hour", "top_start_pages", "chat_review_sample"]
)
def test_archive_reports_scan_once_and_prune_large_text_columns(spark, awkward, name):
    with settings(spark, NO_BROADCAST_CONF):
        scans = find_file_scans(
            get_all_plans(REPORTS[name], spark, awkward), "chat_records"
        )
    assert len(scans) == 1 and not any(
        re.search("transcript|answers", scan) for scan in scans
    )


@pytest.mark.parametrize(
    "name", ["assignee_workload_leaders", "top_start_pages", "chat_review_sample"]
)
def test_top_n_reports_apply_window_group_limit_before_shuffle(spark, awkward, name):
    assert re.search(
        r"WindowGroupLimit .*Partial", get_final_plan(REPORTS[name](spark, awkward))
    )
