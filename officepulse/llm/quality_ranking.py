"""Document quality scoring with a Bradley-Terry pairwise ranking model.

Each document's strength is a linear function of its text features, and document A is preferred to
B with probability ``sigmoid(strength_a - strength_b)``. The weights minimise the logistic loss on
the feature differences of preference pairs. Strengths are only defined up to a constant, so the
decision threshold is set at a quantile of the corpus-wide strength distribution.
"""

from __future__ import annotations

import math
import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, exp, floor, greatest, least, lit

from officepulse.llm.arrays import (
    distinct_counts,
    list_array,
    parent_indices,
    raw_bytes,
    run_starts,
    sigmoid,
    window_hashes,
    word_hashes,
)
from officepulse.llm.corpus import stored, select_texts
from officepulse.llm.training import binary_labels, map_texts, training_sample

# Character classes whose relative frequencies are used as features.
_CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    ".,;:",
    "!?",
    "#*$%&@^~_+=\\",
    "|<>[]{}",
    " \t",
    "\n",
)
# Smoothing terms added to the denominators to avoid extreme ratios on short texts.
_PRIOR_BYTES, _PRIOR_WORDS = 60, 10
# Strengths (log-odds) are clipped and binned in steps of 0.01 to bound the histogram size.
_STEPS_PER_UNIT, _MAX_STRENGTH = 100, 100


@dataclass(frozen=True)
class RankingConfig:
    """Settings for training the ranking model and choosing its decision threshold.

    Attributes:
        max_examples: maximum number of labelled documents used to build preference pairs.
        pairs_per_example: number of opposite-label documents paired with each example.
        penalty: L2 penalty on the standardised weights, relative to the mean loss.
        poor_share: quantile below which documents are classified as poor. Defaults to the quantile
            with the lowest misclassification cost on the training examples.
        passing_score: score of a document exactly at the threshold. This is also the cost of
            accepting a poor example; rejecting a good one costs ``1 - passing_score``.
    """

    max_examples: int = 20_000
    pairs_per_example: int = 8
    penalty: float = 1e-4
    poor_share: float | None = None
    passing_score: float = 0.3


def text_features(texts: pa.Array) -> np.ndarray:
    """Return one feature row per text: character-class ratios, repetition ratios and length."""
    data, text_offsets = raw_bytes(texts)
    byte_counts = np.diff(text_offsets)
    byte_histogram = np.bincount(
        parent_indices(byte_counts) << 8 | data, minlength=len(texts) << 8
    ).reshape(-1, 256)
    class_counts = [
        byte_histogram[:, list(chars.encode())].sum(axis=1)
        for chars in _CHARACTER_CLASSES
    ]

    words, word_counts = word_hashes(texts)
    trigrams, trigram_counts = window_hashes(words, word_counts, 3)
    rows = parent_indices(word_counts)
    repeat_counts = [
        word_counts - distinct_counts(words, word_counts),
        trigram_counts - distinct_counts(trigrams, trigram_counts),
        np.bincount(rows[~run_starts(words) & ~run_starts(rows)], minlength=len(texts)),
    ]
    class_ratios = class_counts / (byte_counts + _PRIOR_BYTES)
    repeat_ratios = repeat_counts / (word_counts + _PRIOR_WORDS)
    ratios = np.vstack([class_ratios, repeat_ratios])
    return np.vstack(
        [ratios, np.sqrt(ratios), np.log1p(word_counts), 1 / np.sqrt(1 + word_counts)]
    ).T


def preference_pairs(
    is_good: np.ndarray, pairs_per_example: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pair each example with random opposite-label examples and return winner and loser indices."""
    good = np.flatnonzero(is_good)
    poor = np.flatnonzero(~is_good)
    if not len(good) or not len(poor):
        return good[:0], poor[:0]
    rng = np.random.default_rng(0)
    repeated_good = good.repeat(pairs_per_example)
    repeated_poor = poor.repeat(pairs_per_example)
    winners = np.concatenate([repeated_good, rng.choice(good, len(repeated_poor))])
    return winners, np.concatenate(
        [rng.choice(poor, len(repeated_good)), repeated_poor]
    )


def fit_bradley_terry(differences: np.ndarray, penalty: float) -> np.ndarray:
    """Fit weights to winner-minus-loser feature differences using damped Newton steps."""

    def loss(weights: np.ndarray) -> float:
        return (
            np.logaddexp(0, -differences @ weights).mean()
            + penalty / 2 * weights @ weights
        )

    weights = np.zeros(differences.shape[1])
    while len(differences):
        misrank_prob = sigmoid(-differences @ weights)
        gradient = penalty * weights - misrank_prob @ differences / len(misrank_prob)
        hessian = (
            (differences.T * misrank_prob * (1 - misrank_prob))
            @ differences
            / len(misrank_prob)
        )
        step = np.linalg.solve(hessian + penalty * np.eye(len(weights)), gradient)
        if gradient @ step < 1e-10:
            break
        while loss(weights - step) > loss(weights):
            step /= 2
        weights -= step
    return weights


def score_quality(
    docs: DataFrame, labels: DataFrame, config: RankingConfig = RankingConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, quality ``score`` from 0 to 1, and underlying ``strength``.

    The score increases with strength and equals ``passing_score`` at the chosen quantile. Features
    come only from the text, which is never truncated; null text is scored as an empty string.
    Identical texts get the same score and classification. Duplicate rows and null ids are
    preserved, and empty input gives empty output. Unless both labels occur outside the held-out
    fold, all strengths are 0, and all documents pass except when every example is poor.

    Args:
        labels: ``doc_id`` and ``quality``, which is 1 for good documents and 0 for poor ones.
    """

    def extract_features(texts: pa.Array) -> dict[str, pa.Array]:
        matrix = text_features(texts)
        return {
            "features": list_array(
                matrix.ravel(), np.full(len(matrix), matrix.shape[1])
            )
        }

    sample = training_sample(
        docs, binary_labels(labels, "quality"), config.max_examples
    )
    examples = (
        map_texts(sample, extract_features, "features array<double>")
        .toArrow()
        .sort_by("rank")
    )
    num_features = text_features(pa.array([""])).size
    features = (
        pc.list_flatten(examples["features"]).to_numpy().reshape(-1, num_features)
    )
    is_good = examples["label"].to_numpy() == 1
    weights, feature_means = _fit_strength(features, is_good, config)

    def predict_strength(texts: pa.Array) -> dict[str, np.ndarray]:
        return {"strength": ((text_features(texts) - feature_means) @ weights).round(9)}

    strengths = stored(
        map_texts(select_texts(docs, "doc_id"), predict_strength, "strength double")
    )
    fractions, quantiles = _quantiles(strengths)
    poor_fraction = config.poor_share
    if poor_fraction is None:
        train_strengths = (features - feature_means) @ weights
        poor_fraction = _select_min_cost_fraction(
            fractions, quantiles, train_strengths, is_good, config.passing_score
        )
    threshold = float(quantiles[np.abs(fractions - poor_fraction).argmin()])
    passing_logit = math.log(config.passing_score / (1 - config.passing_score))
    score = 1 / (1 + exp(threshold - passing_logit - col("strength")))
    return strengths.select("doc_id", score.alias("score"), "strength")


def _fit_strength(
    features: np.ndarray, is_good: np.ndarray, config: RankingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the weights for unscaled features and the feature means, which map to strength 0."""
    winners, losers = preference_pairs(is_good, config.pairs_per_example)
    if not len(winners):
        return np.zeros(features.shape[1]), np.zeros(features.shape[1])
    scale = features.std(axis=0) + 0.01
    differences = (features[winners] - features[losers]) / scale
    return fit_bradley_terry(differences, config.penalty) / scale, features.mean(axis=0)


def _quantiles(strengths: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return cumulative corpus fractions and their strength thresholds from a histogram."""
    clipped = least(greatest("strength", lit(-_MAX_STRENGTH)), lit(_MAX_STRENGTH))
    histogram = strengths.groupBy(
        floor(clipped * _STEPS_PER_UNIT).alias("step")
    ).count()
    bins, counts = (
        column.to_numpy() for column in histogram.toArrow().sort_by("step").columns
    )
    if not len(bins):
        return np.zeros(1), np.zeros(1)
    edges = np.concatenate(
        [bins[:1] - 1, (bins[:-1] + 1 + bins[1:]) / 2, bins[-1:] + 1]
    )
    return np.append(0, np.cumsum(counts)) / counts.sum(), edges / _STEPS_PER_UNIT


def _select_min_cost_fraction(
    fractions: np.ndarray,
    quantiles: np.ndarray,
    strengths: np.ndarray,
    is_good: np.ndarray,
    passing_score: float,
) -> float:
    """Return the fraction with the lowest misclassification cost, breaking ties by largest margin."""
    if is_good.all():
        return 0.0
    good = np.sort(strengths[is_good])
    poor = np.sort(strengths[~is_good])
    false_rejects = np.searchsorted(good, quantiles)
    false_accepts = len(poor) - np.searchsorted(poor, quantiles)
    costs = (1 - passing_score) * false_rejects + passing_score * false_accepts
    best = np.flatnonzero(costs == costs.min())
    padded = np.concatenate([[-np.inf], np.sort(strengths), [np.inf]])
    thresholds = quantiles[best]
    upper_idx = np.searchsorted(padded, quantiles[best])
    return fractions[
        best[
            np.minimum(
                padded[upper_idx] - thresholds, thresholds - padded[upper_idx - 1]
            ).argmax()
        ]
    ]
