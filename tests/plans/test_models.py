"""Tests for model holdout performance and data leakage. All chat text is synthetic."""

from __future__ import annotations

import json
from dataclasses import replace
from datetime import date, datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, when

from officepulse import Tables
from officepulse.periods import FORECAST_START, HOLDOUT_START
from officepulse.plans.models.breach_risk import sla_breach_risk
from officepulse.plans.models.call_forecast import call_volume_forecast
from officepulse.plans.models.call_segments import SHARES, office_call_segments
from officepulse.plans.models.dissatisfaction import chat_dissatisfaction_risk
from officepulse.plans.models.evaluation import before
from officepulse.plans.models.question_mapping import survey_question_mapping
from officepulse.plans.models.skill_routing import chat_skill_routing
from officepulse.plans.models.topics import advice_topic_discovery
from tests.support import collect_sorted_rows, make_tables

MARCH = datetime(2022, 3, 1)
APRIL = datetime(2022, 4, 1)


@pytest.fixture
def sample(spark, samples):
    return Tables.from_folder(spark, samples / "sf0.01")


def quality(output_dir):
    return json.loads((output_dir / "quality/current/figures.json").read_text())


def area_under_roc(scores):
    positives = [risk for _, label, risk in scores if label is True]
    negatives = [risk for _, label, risk in scores if label is False]
    u_statistic = sum((p > n) + (p == n) / 2 for p in positives for n in negatives)
    return u_statistic / (len(positives) * len(negatives))


def test_forecast_beats_seasonal_naive_baseline_without_leakage(
    spark, sample, tmp_path
):
    forecast_df = call_volume_forecast(spark, sample, str(tmp_path))
    assert quality(tmp_path)["error_ratio"] <= 0.9
    history_df = sample["phone_daily"].where(col("answered_date") < FORECAST_START)
    history_only_forecast_df = call_volume_forecast(
        spark, sample.replacing(phone_daily=history_df)
    )
    assert collect_sorted_rows(
        history_only_forecast_df.drop("actual_calls")
    ) == collect_sorted_rows(forecast_df.drop("actual_calls"))


def test_forecast_captures_weekly_seasonality_and_ignores_outliers(spark):
    call_counts = {
        ("old", -900): 5,
        ("new", 3): 5,
        ("a", 1): 2,
        ("a", -9): 999,
        ("b", -1): -4,
    }
    call_counts.update({("a", -7 * week): 10 for week in range(1, 11)})
    rows = [
        {
            "member_number": member_number,
            "answered_date": FORECAST_START + timedelta(days=day_offset),
            "outbound_any": False,
            "number_of_calls": call_count,
        }
        for (member_number, day_offset), call_count in call_counts.items()
    ]
    forecasts = collect_sorted_rows(
        call_volume_forecast(spark, make_tables(spark, phone_daily=rows))
    )
    assert [row[0] for row in forecasts] == ["a"] * 28 + ["b"] * 28 + ["old"] * 28
    assert [row[2] for row in forecasts] == [0, 2] + [0] * 82
    assert [row[3] for row in forecasts] == [10, 0, 0, 0, 0, 0, 0] * 4 + [0] * 56


def test_breach_risk_meets_auc_threshold_without_close_time_leakage(
    spark, sample, tmp_path
):
    scores_df = sla_breach_risk(spark, sample, str(tmp_path))
    auc = area_under_roc(collect_sorted_rows(scores_df))
    assert auc >= 0.7 and quality(tmp_path)["area_under_roc"] == pytest.approx(
        auc, abs=1e-3
    )
    masked_closed_at = when(before("created_at", HOLDOUT_START), col("closed_at"))
    masked_tables = sample.replacing(
        tasks=sample["tasks"].withColumn("closed_at", masked_closed_at)
    )
    rescored_df = sla_breach_risk(spark, masked_tables)
    assert collect_sorted_rows(rescored_df, "task_id", "risk") == collect_sorted_rows(
        scores_df, "task_id", "risk"
    )


def test_dissatisfaction_risk_meets_auc_threshold_without_exit_survey_leakage(
    spark, sample, tmp_path
):
    scores = collect_sorted_rows(
        chat_dissatisfaction_risk(spark, sample, str(tmp_path))
    )
    auc = area_under_roc(scores)
    assert auc >= 0.75 and quality(tmp_path)["area_under_roc"] == pytest.approx(
        auc, abs=1e-3
    )
    masked_answers = when(before("start_utc", HOLDOUT_START), col("answers"))
    masked_df = sample["chat_records"].withColumn("answers", masked_answers)
    masked_scores = collect_sorted_rows(
        chat_dissatisfaction_risk(spark, sample.replacing(chat_records=masked_df))
    )
    assert [row[2] for row in masked_scores] == pytest.approx(
        [row[2] for row in scores]
    )


@pytest.mark.parametrize("model", [sla_breach_risk, chat_dissatisfaction_risk])
def test_edge_case_rows_get_valid_probabilities(spark, awkward, model):
    scores = collect_sorted_rows(model(spark, awkward))
    assert {label for _, label, _ in scores} == {True, False, None}
    assert len({key for key, _, _ in scores}) == len(scores)
    assert all(0 <= risk <= 1 for _, _, risk in scores)


def test_routing_meets_holdout_accuracy_threshold(spark, sample, tmp_path):
    predictions = [
        row
        for row in collect_sorted_rows(chat_skill_routing(spark, sample, str(tmp_path)))
        if row[1]
    ]
    accuracy = sum(skill == predicted for _, skill, predicted in predictions) / len(
        predictions
    )
    assert accuracy >= 0.65 and quality(tmp_path)["accuracy"] == pytest.approx(accuracy)


@pytest.mark.parametrize("known", [["Debt", "Work"], ["Debt"], [""], []])
def test_routing_uses_only_opening_message_and_predicts_known_skill(spark, known):
    openings = [
        *((MARCH, s, f"my {s}") for s in known),
        (MARCH, None, "debt"),
        (None, "X", "debt"),
    ]
    openings += [(APRIL, "New", text) for text in ("debt", "DEBT", "unseen words", "")]
    chats = [
        {
            "pk_id": pk_id,
            "engagement_id": str(pk_id),
            "start_utc": start,
            "skill": skill,
            "transcript": f"10:00:00 Visitor: {opening}\n10:00:05 Visitor: work work work",
        }
        for pk_id, (start, skill, opening) in enumerate(openings)
    ]
    predictions = collect_sorted_rows(
        chat_skill_routing(spark, make_tables(spark, chat_records=chats))
    )
    valid_skills = known or [None]
    assert [row[2] for row in predictions[:2]] == [valid_skills[0]] * 2
    assert len(predictions) == 4 and all(row[2] in valid_skills for row in predictions)


def test_segments_have_low_within_cluster_variance_and_ignore_row_order(spark, sample):
    segmented_df = office_call_segments(spark, sample)
    offices = segmented_df.toPandas()
    shares = offices[list(SHARES)]
    squared_errors = (shares - shares.groupby(offices.segment).transform("mean")) ** 2
    assert (
        squared_errors.to_numpy().sum()
        <= 0.2 * ((shares - shares.mean()) ** 2).to_numpy().sum()
    )
    assert set(offices.segment) == {0, 1, 2, 3}
    repartitioned_tables = sample.replacing(
        phone_daily=sample["phone_daily"].repartition(7)
    )
    assert collect_sorted_rows(
        office_call_segments(spark, repartitioned_tables)
    ) == collect_sorted_rows(segmented_df)


def test_offices_with_identical_features_share_one_segment(spark):
    offices = [
        {"office_id": n, "member_number": member_number}
        for n, member_number in enumerate("aab")
    ]
    flags = {
        "outbound_any": True,
        "within_office_hours": True,
        "duration_greater_than_31": False,
    }
    phone_rows = [
        {
            "member_number": member_number,
            "answered_date": MARCH.date(),
            "number_of_calls": call_count,
            **flags,
        }
        for member_number, call_count in (("a", 100), ("b", 99))
    ]
    segmented_df = office_call_segments(
        spark, make_tables(spark, offices=offices, phone_daily=phone_rows)
    )
    assert collect_sorted_rows(segmented_df) == [
        (0, 100, 1.0, 0.0, 1.0, 0),
        (1, 100, 1.0, 0.0, 1.0, 0),
    ]


def test_themes_exclude_filler_words_and_match_anywhere_in_text(spark):
    texts = [
        *["Rent rise"] * 3,
        *["I asked last week about the rent rise, again"] * 4,
        "so " * 200 + "the steep rent rise letter",
        *("a lost passport", "None", "?", None),
    ]
    chats = [
        {
            "pk_id": pk_id,
            "engagement_id": str(pk_id),
            "start_utc": APRIL if pk_id else MARCH,
            "answers": [{"question": "Topic", "answer": text}],
        }
        for pk_id, text in enumerate(texts)
    ]
    rules = [
        {
            "rule_id": 1,
            "kind": "answer",
            "match_text": "Topic",
            "result_text": "advice_topic",
        }
    ]
    themes_df = advice_topic_discovery(
        spark, make_tables(spark, chat_records=chats, report_rules=rules)
    )
    assert collect_sorted_rows(themes_df, "theme", "month_start", "chats", "share") == [
        (None, date(2022, 4, 1), 1, 1 / 8),
        ("rent rise", date(2022, 3, 1), 1, 1.0),
        ("rent rise", date(2022, 4, 1), 7, 7 / 8),
    ]


def test_question_mapping_recovers_held_out_rules(spark, sample):
    rules = sample.rules
    held_out_fields = {
        question: field
        for field in ("postcode", "advice_topic")
        for question in rules.questions_for(field)[1::2]
    }
    training_fields = {
        q: field for q, field in rules.answer_fields.items() if q not in held_out_fields
    }
    tables = replace(sample, known_rules=replace(rules, answer_fields=training_fields))
    proposals_df = survey_question_mapping(spark, tables)
    proposed_fields = dict(
        collect_sorted_rows(proposals_df, "header_name", "proposed_field")
    )
    eval_questions = held_out_fields.keys() & {
        row[0] for row in collect_sorted_rows(proposals_df.where("answers >= 5"))
    }
    assert len(eval_questions) >= 3
    assert {q: proposed_fields[q] for q in eval_questions} == {
        q: held_out_fields[q] for q in eval_questions
    }
    assert {field for q, field in proposed_fields.items() if "Contact email" in q} == {
        None
    }
    assert {field for q, field in proposed_fields.items() if "Untitled item" in q} == {
        None
    }


def test_theme_is_assigned_regardless_of_length(spark):
    theme = "universal credit housing element delay"
    question = "Pre-Chat Survey - A - Topic"
    answers = [{"question": question, "answer": theme}]
    chats = [
        {"pk_id": n, "engagement_id": str(n), "answers": answers} for n in range(50)
    ]
    rule = {
        "rule_id": 1,
        "kind": "answer",
        "match_text": question,
        "result_text": "advice_topic",
    }
    tables = make_tables(spark, chat_records=chats, report_rules=[rule])
    themes_df = advice_topic_discovery(spark, tables)
    assert collect_sorted_rows(themes_df, "theme", "chats") == [(theme, 50)]


def test_forecast_uses_history_older_than_one_year(spark):
    def make_phone_row(weeks_back: int) -> dict:
        answered_date = (
            FORECAST_START
            - timedelta(weeks=weeks_back)
            + timedelta(days=weeks_back > 52)
        )
        inbound_fields = {"member_number": "a", "outbound_any": False}
        return {"answered_date": answered_date, "number_of_calls": 9, **inbound_fields}

    tables = make_tables(
        spark, phone_daily=[make_phone_row(weeks_back) for weeks_back in range(1, 121)]
    )
    forecast_df = call_volume_forecast(spark, tables, days=2)
    assert [
        call_count
        for _, call_count in collect_sorted_rows(
            forecast_df, "forecast_date", "forecast_calls"
        )
    ] == [0, 9]


@pytest.mark.parametrize("outbound", [(2, 12, 22, 32), (2, 12, 22, 1000)])
def test_segmentation_separates_four_closely_spaced_clusters(spark, tmp_path, outbound):
    flags = {"within_office_hours": True, "duration_greater_than_31": True}
    phone_rows = [
        {"answered_date": date(2022, 1, 1), "member_number": str(n), **flags}
        | {"outbound_any": is_outbound, "number_of_calls": call_count}
        for n in range(40)
        for is_outbound, call_count in (
            (True, outbound[n % 4]),
            (False, 1000 - outbound[n % 4]),
        )
    ]
    offices = [{"office_id": n, "member_number": str(n)} for n in range(40)]
    office_call_segments(
        spark,
        make_tables(spark, offices=offices, phone_daily=phone_rows),
        str(tmp_path),
    )
    segments = collect_sorted_rows(
        pq.read_table(tmp_path / "segments/current"), "outbound_share", "offices"
    )
    assert segments == [
        (pytest.approx(call_count / 1000), 10) for call_count in outbound
    ]
    assert json.loads((tmp_path / "fit/current/figures.json").read_text())["settled"]
