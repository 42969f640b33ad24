"""Tests for survey answer cleaning. All answers here are synthetic."""

from __future__ import annotations

from pyspark.sql.functions import col

from officepulse import ReportRules
from officepulse.functions.answers import clean_answer, postcode_district
from tests.support import evaluate

ANSWERS_SCHEMA = "answers array<struct<question:string,answer:string>>"
RULES = ReportRules(
    null_tokens=("N/A",),
    answer_fields={
        "T.1": "advice_topic",
        "T": "advice_topic",
        "P": "postcode",
        "Q": "postcode",
    },
)


def cleaned(spark, field, *chats):
    return evaluate(spark, clean_answer(field, RULES), ANSWERS_SCHEMA, chats)


def test_answers_are_concatenated_in_rule_order_then_array_order(spark):
    chat = [("T", "debt"), ("P", "x"), ("T", "bill"), ("T.1", "rent")]
    assert cleaned(spark, "advice_topic", chat) == ["rentdebtbill"]


def test_missing_answers_become_empty_strings(spark):
    chats = [
        None,
        [],
        [None],
        [("T", None)],
        [("T", "N/A")],
        [("T.1", "na"), ("T", "n")],
    ]
    assert cleaned(spark, "advice_topic", *chats) == [""] * len(chats)


def test_non_missing_answers_are_not_trimmed_or_blanked(spark):
    texts = ["Nancy", "nan\n", " N/A", " "]
    assert cleaned(spark, "advice_topic", *([("T", text)] for text in texts)) == texts


def test_field_without_rules_is_empty(spark):
    assert cleaned(spark, "survey_name", [("T", "debt")]) == [""]


def test_truncation_counts_code_points(spark):
    assert cleaned(spark, "advice_topic", [("T", "😟" * 355)]) == ["😟" * 354]


def test_postcodes_are_formatted_but_not_validated(spark):
    cases = {
        "zz1 1zz": "ZZ1 1ZZ",
        "zz23": "Z Z23",
        "z1": " Z1",
        "": " ",
        "a\tß1": "A\t SS1",
    }
    assert cleaned(spark, "postcode", *([("P", text)] for text in cases)) == list(
        cases.values()
    )
    assert cleaned(spark, "postcode", [("Q", "zz22zz"), ("P", "zz11zz")]) == [
        "ZZ11ZZZZ2 2ZZ"
    ]


def test_postcode_district_requires_well_formed_postcode(spark):
    postcodes = ["Z1 1ZZ", "ZZ1A 1ZZ", "Z Z23", "ZZ1 1ZZ\n", "ÉZ1 1ZZ"]
    districts = evaluate(
        spark, postcode_district(col("code")), "code string", postcodes
    )
    assert districts == ["Z1", "ZZ1A", None, None, None]
