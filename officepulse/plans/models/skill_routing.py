"""Predict which skill to route a chat to from the visitor's first message."""

from __future__ import annotations

from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, StringIndexer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    count_if,
    get,
    lit,
    try_divide,
)

from officepulse.functions.literals import STRING_ARRAY_TYPE, typed_literal
from officepulse.functions.text import words
from officepulse.functions.transcripts import visitor_messages
from officepulse.periods import HOLDOUT_START
from officepulse.plans.chat.archive import repartition_archive, get_latest_chats
from officepulse.plans.models.evaluation import before, fit_and_save_model
from officepulse.sources.outputs import publish_metrics, publish_table
from officepulse.sources.tables import Source, open_tables
from officepulse.workspace import materialize_measured, resolve_output_folder

NUM_HASH_FEATURES = 2**15


def chat_skill_routing(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    since: date = HOLDOUT_START,
) -> DataFrame:
    """Predict each chat's skill from ``since`` onward, using naive Bayes on its opening message.

    Writes ``<output>/model``, ``predictions`` and their ``quality`` metrics. Chats with no visitor
    message are excluded. If there is no training data, every prediction is null.
    """
    tables = repartition_archive(open_tables(spark, source))
    folder = resolve_output_folder(spark, output)
    first_message = get(visitor_messages(col("transcript")), 0).alias("opening")
    is_before_cutoff = before("start_utc", since).alias("earlier")
    is_training = col("earlier") & col("skill").isNotNull()
    chats, metrics = materialize_measured(
        get_latest_chats(tables, "skill", is_before_cutoff, first_message).dropna(
            subset=["earlier", "opening"]
        ),
        examples=count_if(is_training),
    )
    chats = chats.withColumn("words", array_distinct(words(col("opening"))))
    holdout = chats.filter(~col("earlier"))
    predicted_skill = lit(None).cast("string")
    if metrics["examples"]:
        training = chats.filter(is_training).withColumnRenamed("skill", "known_skill")
        model = fit_and_save_model(_build_pipeline(), training, folder)
        skills = typed_literal(model.stages[0].labels, STRING_ARRAY_TYPE)
        holdout = model.transform(holdout)
        predicted_skill = get(skills, col("prediction").cast("int"))
    predictions = publish_table(
        holdout.select(
            "engagement_id", "skill", predicted_skill.alias("predicted_skill")
        ),
        f"{folder}/predictions",
    )
    correct_count = count_if(col("skill") == col("predicted_skill"))
    quality_metrics = predictions.agg(
        count("skill").alias("labelled_rows"),
        try_divide(correct_count, count("skill")).alias("accuracy"),
    )
    publish_metrics(spark, f"{folder}/quality", **quality_metrics.first().asDict())
    return predictions


def _build_pipeline() -> Pipeline:
    return Pipeline(
        stages=[
            StringIndexer(inputCol="known_skill", outputCol="label"),
            HashingTF(
                inputCol="words", outputCol="features", numFeatures=NUM_HASH_FEATURES
            ),
            NaiveBayes(smoothing=0.01),
        ]
    )
