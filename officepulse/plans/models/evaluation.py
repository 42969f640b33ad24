"""Time-based holdout evaluation: train on data before a cutoff date and test on the rest."""

from __future__ import annotations

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, floor

from officepulse.functions.dates import timestamp_ntz_literal
from officepulse.periods import start_of_day
from officepulse.sources.outputs import publish, publish_metrics, publish_table

RISK_BINS = 10_000


def before(timestamp_col: str, cutoff_date: date) -> Column:
    """Return whether a timestamp column is earlier than the start of ``cutoff_date``."""
    return col(timestamp_col) < timestamp_ntz_literal(start_of_day(cutoff_date))


def fit_and_save_model(
    pipeline: Pipeline, training: DataFrame, folder: str
) -> PipelineModel:
    """Fit the pipeline, save it to ``<folder>/model``, and return the reloaded model."""
    model = pipeline.fit(training)
    return PipelineModel.load(
        publish(training.sparkSession, f"{folder}/model", model.save)
    )


def evaluate_risk_scores(
    scored: DataFrame, label_col: str, num_bins: int = RISK_BINS
) -> dict[str, float | None]:
    """Return the labelled row count and the ROC AUC of ``risk`` (None unless both classes occur).

    Scores are grouped into ``num_bins`` equal-width bins to bound the rows sorted on the driver.
    """
    bin_counts = (
        scored.dropna(subset=[label_col])
        .groupBy(floor(col("risk") * num_bins))
        .agg(count_if(col(label_col)), count_if(~col(label_col)))
    )
    positives = negatives = concordant_pairs = 0
    for _, bin_positives, bin_negatives in sorted(bin_counts.collect()):
        concordant_pairs += bin_positives * (negatives + bin_negatives / 2)
        positives += bin_positives
        negatives += bin_negatives
    auc = (
        concordant_pairs / (positives * negatives) if positives and negatives else None
    )
    return {"labelled_rows": positives + negatives, "area_under_roc": auc}


def publish_risk_scores(
    scored: DataFrame, label_col: str, folder: str, num_bins: int
) -> DataFrame:
    """Write ``<folder>/scores`` and their ``quality`` metrics, and return the published scores."""
    published = publish_table(scored, f"{folder}/scores")
    quality_metrics = evaluate_risk_scores(published, label_col, num_bins)
    publish_metrics(scored.sparkSession, f"{folder}/quality", **quality_metrics)
    return published
