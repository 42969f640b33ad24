"""Discover recurring themes in visitors' free-text advice topics.

Themes are key phrases extracted from the visitors' own text by splitting on punctuation and stop
words. A phrase that tends to make up most of its text, such as "rent rise", has high salience; one
that only appears alongside other phrases, such as "last week", has low salience.
"""

from __future__ import annotations

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_set,
    concat_ws,
    count,
    explode,
    lit,
    lower,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from officepulse.functions.answers import get_field_answers
from officepulse.functions.literals import typed_literal
from officepulse.operators.joins import skew_aware_join, join_exploded_rows
from officepulse.plans.chat.archive import ARCHIVE_TABLES, chat_month, get_latest_chats
from officepulse.sources.tables import Source, open_tables
from officepulse.workspace import materialize, materialize_measured

# Non-answers carry no topic, so they are treated as additional stop words.
NON_ANSWERS = ("none", "nothing", "unsure")

# Default stop words that are valid topics for an advice office.
STOP_WORD_EXCEPTIONS = ("will",)

_WORD_PATTERN = r"[\p{L}\p{M}]++(?:['-][\p{L}\p{M}]++)*+"
_PHRASE_DELIMITER = "|"


def advice_topic_discovery(
    spark: SparkSession, source: Source, min_chats: int = 3
) -> DataFrame:
    """Count chats per ``theme`` and month, with their monthly ``share`` and ``main_skill``.

    A theme is a key phrase found in at least ``min_chats`` chats. Each chat with a topic is counted
    once, under the most salient theme in its full text, or under a null theme if none matches.
    """
    tables = open_tables(spark, source, *ARCHIVE_TABLES)
    # Unlike the cleaned field, this preserves answer boundaries and does not truncate.
    topic = concat_ws(". ", get_field_answers("advice_topic", tables.rules)).alias(
        "topic"
    )
    texts = materialize(
        get_latest_chats(tables, chat_month(), "skill", topic)
        .groupBy(
            _extract_key_phrases(col("topic")).alias("phrases"), "month_start", "skill"
        )
        .agg(count("*").alias("chats"))
    ).filter(size("phrases") > 0)
    with_themes = skew_aware_join(
        texts, _assign_themes(texts, _find_themes(texts, min_chats)), "phrases", "left"
    )
    theme_counts = (
        with_themes.groupBy("theme", "month_start", "skill")
        .agg(F.sum("chats").alias("chats"))
        .groupBy("theme", "month_start")
        .agg(
            F.sum("chats").alias("chats"), F.max(struct("chats", "skill")).alias("main")
        )
    )
    monthly_totals = texts.groupBy("month_start").agg(
        F.sum("chats").alias("month_chats")
    )
    return skew_aware_join(
        theme_counts, monthly_totals, "month_start", nulls_match=True
    ).select(
        "theme",
        "month_start",
        "chats",
        (col("chats") / col("month_chats")).alias("share"),
        col("main.skill").alias("main_skill"),
    )


def _extract_key_phrases(text: Column) -> Column:
    """Return the sorted, distinct key phrases (runs of consecutive content words) in a text."""
    default_stop_words = StopWordsRemover.loadDefaultStopWords("english")
    stop_words = sorted({*default_stop_words, *NON_ANSWERS} - {*STOP_WORD_EXCEPTIONS})
    tokens = regexp_extract_all(lower(text), lit(rf"({_WORD_PATTERN})|[^ ]"), 1)
    delimited = transform(
        tokens, lambda t: when(t.isin("", *stop_words), _PHRASE_DELIMITER).otherwise(t)
    )
    phrases = regexp_extract_all(
        concat_ws(" ", delimited), lit(rf"{_WORD_PATTERN}(?: {_WORD_PATTERN})*+"), 0
    )
    return sort_array(array_distinct(phrases))


def _find_themes(texts: DataFrame, min_chats: int) -> DataFrame:
    """Return each recurring phrase and its ``salience``, its mean share of the texts it occurs in.

    Smoothing penalizes rare phrases, so a variant never outranks the theme it contains.
    """
    chat_count = F.sum("chats")
    salience = F.sum(col("chats") / size("phrases")) / (chat_count + min_chats)
    return (
        texts.withColumn("theme", explode("phrases"))
        .groupBy("theme")
        .agg(salience.alias("salience"), chat_count.alias("chats"))
        .filter(col("chats") >= min_chats)
        .drop("chats")
    )


def _assign_themes(texts: DataFrame, themes: DataFrame) -> DataFrame:
    """Assign each distinct text the most salient theme among the word n-grams of its phrases.

    N-grams are generated only for lengths that match at least one theme.
    """
    theme_lengths = collect_set(size(split("theme", " ")))
    themes, metrics = materialize_measured(themes, lengths=theme_lengths)
    start, length = col("start"), col("length")
    last_start = size("words") - length + 1
    ngrams = (
        texts.select("phrases")
        .distinct()
        .withColumn("words", explode(transform("phrases", lambda p: split(p, " "))))
        .withColumn(
            "length", explode(typed_literal(sorted(metrics["lengths"]), "array<int>"))
        )
        .filter(last_start >= 1)
        .withColumn("start", explode(sequence(lit(1), last_start)))
        .select(
            "phrases", concat_ws(" ", F.slice("words", start, length)).alias("theme")
        )
    )
    top_theme = F.max(struct("salience", "theme"))["theme"].alias("theme")
    return join_exploded_rows(ngrams, themes, "theme").groupBy("phrases").agg(top_theme)
