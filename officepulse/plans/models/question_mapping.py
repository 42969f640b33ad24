"""Suggest cleaned answer fields for survey questions that have no mapping rule yet.

Each question and field is represented by the character trigrams of its wording and of its answers.
Similarity is the Bhattacharyya coefficient, which is 1 for identical trigram distributions and 0
for disjoint ones. It is computed with an equi-join on the trigram.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    get,
    inline_outer,
    isnull,
    length,
    lit,
    regexp_replace,
    sequence,
    sort_array,
    sqrt,
    struct,
    substr,
    transform,
    when,
)

from officepulse.functions.answers import survey_stage
from officepulse.functions.literals import is_one_of, map_lookup
from officepulse.functions.statistics import total
from officepulse.functions.text import normalize_text
from officepulse.operators.joins import skew_aware_join
from officepulse.plans.exports.parsing import (
    EXPORT_TABLES,
    ParsedExports,
    mapped_questions,
)
from officepulse.sources.tables import Source, open_tables
from officepulse.workspace import materialize

# Question wording varies between forms, so the answers are the stronger signal.
ANSWER_WEIGHT = 0.65


def survey_question_mapping(
    spark: SparkSession,
    source: Source,
    min_score: float = 0.35,
    min_margin: float = 0.15,
) -> DataFrame:
    """Return each unmapped question's ``closest_field`` in its survey stage, with match scores.

    That field is also the ``proposed_field`` if it scores at least ``min_score`` and beats the
    runner-up by ``min_margin``. A yes/no question that matches several fields gets no proposal.
    """
    tables = open_tables(spark, source, *EXPORT_TABLES)
    answer_counts = materialize(_count_answers(ParsedExports.of(tables)))
    trigrams = materialize(_count_trigrams(answer_counts))
    question = col("question")
    mapping = tables.rules.answer_fields
    is_unmapped = ~is_one_of(question, mapping)
    field_trigrams = (
        trigrams.groupBy(
            map_lookup(question, mapping).alias("field"), "stage", "aspect", "triple"
        )
        .agg(F.sum("count").alias("count"))
        .dropna()
    )
    question_trigrams = trigrams.filter(is_unmapped)
    ranked = _rank_candidate_fields(
        _normalize_trigram_counts(question_trigrams, "question"),
        _normalize_trigram_counts(field_trigrams, "field"),
    )
    answer_totals = (
        answer_counts.filter(is_unmapped)
        .groupBy("question")
        .agg(total(when(col("answer").isNotNull(), col("count"))).alias("answers"))
    )
    best_match = get("fields", 0)
    margin = best_match["score"] - coalesce(get("fields", 1)["score"], lit(0.0))
    is_confident = (best_match["score"] >= min_score) & (margin >= min_margin)
    return answer_totals.join(ranked, "question", "left").select(
        question.alias("header_name"),
        "answers",
        when(is_confident, best_match["field"]).alias("proposed_field"),
        best_match["field"].alias("closest_field"),
        *(
            best_match[name].alias(name)
            for name in ("score", "wording_similarity", "answer_similarity")
        ),
    )


def _count_answers(exports: ParsedExports) -> DataFrame:
    """Count each answer per question, adding a null-answer row for every known question."""
    header_questions = transform(
        "header", lambda name: struct(name.alias("question"), lit(None).alias("answer"))
    )
    observed = exports.records.filter(isnull("reason")).select(
        inline_outer(coalesce(header_questions, "answers"))
    )
    expected = mapped_questions(observed.sparkSession, exports.rules)
    return (
        observed.unionByName(expected, allowMissingColumns=True)
        .filter(survey_stage(col("question")).isNotNull())
        .groupBy("question", "answer")
        .count()
    )


def _count_trigrams(answer_counts: DataFrame) -> DataFrame:
    """Count the character trigrams in each question's ``wording`` and in its ``answers``."""
    is_wording = isnull("answer")
    # Strip the stage and form name prefixes, markup and any duplicate-column suffix.
    wording = regexp_replace("question", r"(?s)\A(?:.*? - ){1,2}|<[^>]*>|\.\d+\z", "")
    text = regexp_replace(normalize_text(coalesce("answer", wording)), r"\d", "9")
    return (
        answer_counts.withColumn("text", concat(lit("  "), text, lit(" ")))
        .withColumn("at", explode(sequence(lit(1), length("text") - 2)))
        .groupBy(
            "question",
            survey_stage(col("question")).alias("stage"),
            when(is_wording, "wording").otherwise("answers").alias("aspect"),
            substr("text", "at", lit(3)).alias("triple"),
        )
        .agg(F.sum(when(is_wording, 1).otherwise(col("count"))).alias("count"))
    )


def _normalize_trigram_counts(trigrams: DataFrame, key_col: str) -> DataFrame:
    """Convert each count to ``<key_col>_weight``, the square root of its relative frequency."""
    trigram_totals = trigrams.groupBy(key_col, "aspect").agg(
        F.sum("count").alias("size")
    )
    weight = sqrt(col("count") / col("size")).alias(f"{key_col}_weight")
    with_totals = skew_aware_join(trigrams, trigram_totals, [key_col, "aspect"])
    return with_totals.select(key_col, "stage", "aspect", "triple", weight)


def _rank_candidate_fields(questions: DataFrame, fields: DataFrame) -> DataFrame:
    """Collect the few ``fields`` that share a trigram with each question, highest score first."""

    def compute_similarity(aspect: str) -> Column:
        overlap = col("question_weight") * col("field_weight")
        return bround(total(when(col("aspect") == aspect, overlap)), 6)

    wording_score = compute_similarity("wording")
    answer_score = compute_similarity("answers")
    candidate = struct(
        (ANSWER_WEIGHT * answer_score + (1 - ANSWER_WEIGHT) * wording_score).alias(
            "score"
        ),
        "field",
        wording_score.alias("wording_similarity"),
        answer_score.alias("answer_similarity"),
    )
    return (
        skew_aware_join(questions, fields, ["stage", "aspect", "triple"])
        .groupBy("question", "field")
        .agg(candidate.alias("candidate"))
        .groupBy("question")
        .agg(sort_array(collect_list("candidate"), asc=False).alias("fields"))
    )
