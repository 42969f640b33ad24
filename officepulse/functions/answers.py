"""Mapping of the many, evolving chat survey questions to eight standard answer fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_position,
    array_sort,
    coalesce,
    concat_ws,
    lit,
    regexp_replace,
    regexp_substr,
    replace,
    substring,
    upper,
    when,
)

from officepulse.functions.literals import STRING_ARRAY_TYPE, typed_literal
from officepulse.rules import ReportRules

# Maximum length in characters of each cleaned field, in output column order.
ANSWER_WIDTHS = {
    "advice_topic": 354,
    "survey_name": 99,
    "postcode": 40,
    "overall_experience": 99,
    "ease_of_use": 99,
    "found_way_forward": 49,
    "problem_resolved": 49,
    "would_recommend": 49,
}

# The overall rating scale, from best to worst. The first two count as satisfied.
RATINGS = (
    "Very good",
    "Fairly good",
    "Neither good nor poor",
    "Fairly poor",
    "Very poor",
)
SATISFIED_RATINGS = RATINGS[:2]

# Question names are prefixed with the chat stage at which they are asked.
SURVEY_STAGES = ("Pre-Chat Survey", "Exit Survey")


def survey_stage(question: Column) -> Column:
    """Return a question's survey stage, or null if the header is not a survey question."""
    return coalesce(*(when(question.startswith(f"{s} - "), s) for s in SURVEY_STAGES))


def get_field_answers(answer_field: str, rules: ReportRules) -> Column:
    """Return the chat's ``answers`` that map to a standard field, in the order set by ``rules``."""
    questions = rules.questions_for(answer_field)
    questions_lit = typed_literal(questions, STRING_ARRAY_TYPE)
    null_tokens = typed_literal(rules.null_tokens, STRING_ARRAY_TYPE)

    def is_relevant(entry: Column) -> Column:
        is_mapped = array_contains(questions_lit, entry["question"])
        return is_mapped & ~array_contains(null_tokens, entry["answer"])

    def compare_question_order(left: Column, right: Column) -> Column:
        left_pos, right_pos = (
            array_position(questions_lit, x["question"]) for x in (left, right)
        )
        return (left_pos - right_pos).cast("int")

    # The sort is stable, so multiple answers to the same question keep their order.
    relevant = F.filter("answers", is_relevant)
    ordered = (
        array_sort(relevant, compare_question_order) if len(questions) > 1 else relevant
    )
    return ordered["answer"]


def compact_upper(text: Column) -> Column:
    """Uppercase a string and remove its spaces, preserving other whitespace."""
    return replace(upper(text), lit(" "))


def format_postcode(text: Column) -> Column:
    """Format a postcode with one space before its last three characters, without validating it."""
    return regexp_replace(compact_upper(text), r"(?s)\A(.*?)(.{0,3})\z", "$1 $2")


def postcode_district(postcode: Column) -> Column:
    """Extract the district (the part before the space), or null if the postcode is malformed."""
    return regexp_substr(postcode, lit(r"(?i)\A[A-Z]{1,2}\d[A-Z\d]?(?= \d[A-Z]{2}\z)"))


def truncate(text: Column, max_length: int) -> Column:
    """Truncate a string to ``max_length`` code points."""
    return substring(text, 1, max_length)


def fill_missing_text(text: Column) -> Column:
    """Replace null and the exact string ``nan`` with an empty string."""
    return coalesce(regexp_replace(text, r"\Anan\z", ""), lit(""))


def clean_answer(answer_field: str, rules: ReportRules) -> Column:
    """Concatenate, format and truncate the answers for one standard field. Never returns null."""
    text = concat_ws("", get_field_answers(answer_field, rules))
    if answer_field == "postcode":
        text = format_postcode(text)
    return fill_missing_text(truncate(text, ANSWER_WIDTHS[answer_field])).alias(
        answer_field
    )


def clean_answers(rules: ReportRules) -> list[Column]:
    """Return cleaned columns for all eight standard fields."""
    return [clean_answer(answer_field, rules) for answer_field in ANSWER_WIDTHS]
