"""Predict the probability of visitor dissatisfaction for each chat, including unrated chats."""

from __future__ import annotations

from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.feature import FeatureHasher, HashingTF, VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    col,
    concat_ws,
    count_if,
    lit,
    log,
    try_element_at,
    when,
    zeroifnull,
)

from officepulse.functions.answers import RATINGS, SATISFIED_RATINGS, clean_answer
from officepulse.functions.literals import typed_literal
from officepulse.functions.text import words
from officepulse.functions.transcripts import visitor_messages
from officepulse.periods import HOLDOUT_START
from officepulse.plans.chat.archive import ARCHIVE_TABLES, get_latest_chats
from officepulse.plans.chat.staffing import queue_wait_seconds
from officepulse.plans.models.evaluation import (
    RISK_BINS,
    before,
    publish_risk_scores,
    fit_and_save_model,
)
from officepulse.sources.tables import Source, open_tables
from officepulse.workspace import materialize_measured, resolve_output_folder

CATEGORICAL_FEATURES = ("chat_end_reason", "skill", "device")

# L2 regularization strength. It is divided by the training set size, so it weakens with more data.
SHRINKAGE = 40.0


def chat_dissatisfaction_risk(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    since: date = HOLDOUT_START,
    hashed_features: int = 256,
    tolerance: float = 0.02,
    risk_steps: int = RISK_BINS,
) -> DataFrame:
    """Score chats from ``since`` onward with a logistic regression trained on earlier rated chats.

    Features are the sentiment score, queue wait, duration, end reason, skill, device and all of the
    visitor's words, but no survey answers. Writes ``<output>/model``, ``scores`` and ``quality``.
    If the training data lacks either class, no model is fitted and every chat gets the base rate.

    Categorical features and words are each hashed into ``hashed_features`` buckets (at most 2,046),
    so the model size is independent of the data. Training stops once every coefficient changes by
    less than ``tolerance``. ROC AUC uses ``risk_steps`` bins and treats scores in a bin as tied.
    """
    tables = open_tables(spark, source, *ARCHIVE_TABLES)
    folder = resolve_output_folder(spark, output)
    rating_to_label = typed_literal(
        {r: r not in SATISFIED_RATINGS for r in RATINGS}, "map<string,boolean>"
    )
    rating = clean_answer("overall_experience", tables.rules)
    visitor_text = concat_ws("\n", visitor_messages(col("transcript")))
    is_training = col("earlier") & col("dissatisfied").isNotNull()
    chats, metrics = materialize_measured(
        get_latest_chats(
            tables,
            before("start_utc", since).alias("earlier"),
            try_element_at(rating_to_label, rating).alias("dissatisfied"),
            "transcript",
            *(
                zeroifnull(value).alias(name)
                for name, value in _numeric_features().items()
            ),
            *CATEGORICAL_FEATURES,
        )
        .filter(is_training | ~col("earlier"))
        .withColumn("words", array_distinct(words(visitor_text)))
        .drop("transcript"),
        examples=count_if(is_training),
        dissatisfied=count_if(is_training & col("dissatisfied")),
    )
    holdout = chats.filter(~col("earlier"))
    if 0 < metrics["dissatisfied"] < metrics["examples"]:
        training = chats.filter(is_training).withColumn(
            "label", col("dissatisfied").cast("int")
        )
        pipeline = _build_pipeline(metrics["examples"], hashed_features, tolerance)
        scored = fit_and_save_model(pipeline, training, folder).transform(holdout)
    else:
        base_rate = (metrics["dissatisfied"] + 1) / (metrics["examples"] + 2)
        scored = holdout.withColumn("risk", lit(base_rate))
    scores = scored.select("engagement_id", "dissatisfied", "risk")
    return publish_risk_scores(scores, "dissatisfied", folder, risk_steps)


def _numeric_features() -> dict[str, Column]:
    """Return numeric features scaled so that 0, the value imputed for nulls, is typical."""
    return {
        "mood": when(col("mcs").between(-100, 100), col("mcs") / 25),
        "wait": log((queue_wait_seconds() + 1) / 60),
        "length": log(col("length_seconds") / 600),
    }


def _build_pipeline(
    num_examples: int, hashed_features: int, tolerance: float
) -> Pipeline:
    regression = GeneralizedLinearRegression(
        family="binomial",
        regParam=SHRINKAGE / num_examples,
        tol=tolerance,
        predictionCol="risk",
    )
    feature_cols = [*_numeric_features(), "labels", "wording"]
    return Pipeline(
        stages=[
            FeatureHasher(
                inputCols=[*CATEGORICAL_FEATURES],
                outputCol="labels",
                numFeatures=hashed_features,
            ),
            HashingTF(
                inputCol="words", outputCol="wording", numFeatures=hashed_features
            ),
            VectorAssembler(inputCols=feature_cols, outputCol="features"),
            regression,
        ]
    )
