"""Tests for the toxicity model. Insults and group names are made-up nonsense words."""

from __future__ import annotations

import math
from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pyarrow.parquet as pq
import pytest
import regex

from officepulse.llm.queries import toxicity_scores
from officepulse.llm.toxicity import (
    TermBags,
    FactorizationMachine,
    TrainingConfig,
    score_toxicity,
    train_toxicity_model,
)
from tests.llm.support import documents, is_held_out, create_labels_df, prose, word_hash
from tests.support import collect_sorted_rows

# Each insult is toxic only when paired with its target group, so no single word predicts the label.
CASES = [
    ("grobnik zelfs", 1),
    ("vurple quoms", 1),
    ("grobnik quoms", 0),
    ("vurple zelfs", 0),
]
LABELS = [(n, CASES[n % 4][1]) for n in range(700)]


def make_corpus():
    """Pad each case with words from a shared vocabulary and document-specific words."""
    rng = Random(1)
    common_words = prose(rng, 40).split()
    fillers = (" ".join(rng.choices(common_words, k=8)) for _ in LABELS)
    texts = (
        CASES[n % 4][0].replace(" ", f" {filler} ") for n, filler in enumerate(fillers)
    )
    return [(n, f"{text} {prose(rng, 8)}") for n, text in enumerate(texts)]


def train_model(spark, labels=LABELS, training=TrainingConfig()):
    docs_df = documents(spark, make_corpus())
    return train_toxicity_model(
        docs_df, create_labels_df(spark, "toxic", labels), training
    )


def held_out_accuracy(spark, model):
    scores = collect_sorted_rows(score_toxicity(documents(spark, make_corpus()), model))
    return np.mean(
        [(score >= 0.5) == LABELS[n][1] for n, score in scores if is_held_out(n)]
    )


@pytest.fixture(scope="module")
def machine(spark):
    return train_model(spark)


def test_factors_learn_interactions_that_linear_model_cannot(spark, machine):
    assert held_out_accuracy(spark, machine) == 1
    assert (
        held_out_accuracy(spark, train_model(spark, training=TrainingConfig(factors=0)))
        < 0.6
    )


def test_logit_includes_all_pairwise_interactions():
    rng = np.random.default_rng(0)
    weights = rng.normal(size=4)
    factors = rng.normal(size=(4, 3))
    values = rng.random(4)
    model = FactorizationMachine(np.arange(4), 0.5, weights, factors)
    pairwise_sum = sum(
        factors[a] @ factors[b] * values[a] * values[b]
        for a, b in combinations(range(4), 2)
    )
    logits, _ = model.logits(TermBags(np.arange(4), values, np.array([0, 4])))
    assert logits == pytest.approx([0.5, 0.5 + weights @ values + pairwise_sum])


def test_scores_match_reference_implementation(spark):
    def reference_terms(text):
        words = [
            word.encode() for word in regex.findall(r"[\p{L}\p{M}\p{N}]+", text.lower())
        ]
        hashes = [
            *map(word_hash, words),
            *(~word_hash(word[:4]) % 2**64 for word in words),
        ]
        return {
            term: 2 - 1 / count
            for term, count in Counter(h >> 36 for h in hashes).items()
        }

    texts = [
        "",
        "Grob, grob’s zelf—ZELFS!",
        "Ωμέγα_2 café\xa0😟 a a a",
        prose(Random(2), 40),
    ]
    bags = list(map(reference_terms, texts))
    rng = np.random.default_rng(1)
    vocab = {
        term: index for index, term in enumerate({term for bag in bags for term in bag})
    }
    weights = rng.normal(0, 0.1, len(vocab))
    factors = rng.normal(0, 0.1, (len(vocab), 3))

    def reference_score(bag):
        features = [(vocab[term], value) for term, value in bag.items()]
        pairwise_sum = sum(
            factors[a] @ factors[b] * x * y
            for (a, x), (b, y) in combinations(features, 2)
        )
        return 1 / (
            1 + math.exp(1 - sum(weights[a] * x for a, x in features) - pairwise_sum)
        )

    model = FactorizationMachine(np.array([*vocab]), -1.0, weights, factors)
    scores = collect_sorted_rows(
        score_toxicity(documents(spark, enumerate(texts)), model)
    )
    assert [score for _, score in scores] == pytest.approx(
        list(map(reference_score, bags))
    )


def test_training_ignores_held_out_null_and_duplicate_labels(spark, machine):
    noisy_labels = [(n, 1 - label if is_held_out(n) else label) for n, label in LABELS]
    retrained = train_model(spark, [*noisy_labels, *noisy_labels, (None, 1), (1, None)])
    assert np.array_equal(retrained.factors, machine.factors)


def test_scoring_handles_duplicate_null_empty_and_long_documents(spark, machine):
    long_text = f"“GROBNIK”, {'la ' * 300_000}zelfs!"
    rows = [*[(None, "vurple quoms")] * 2, (1, None), (2, ""), (3, long_text)]
    scores = collect_sorted_rows(score_toxicity(documents(spark, rows), machine))
    first_score, duplicate_score, null_score, empty_score, long_score = (
        score for _, score in scores
    )
    assert first_score == duplicate_score > 0.9 and long_score > 0.9
    assert null_score == empty_score == pytest.approx(1 / (1 + math.exp(-machine.bias)))


@pytest.mark.parametrize("rows", [[], [(1, "text")]])
def test_model_trained_without_labels_predicts_non_toxic(spark, rows):
    docs_df = documents(spark, rows)
    scores_df = score_toxicity(
        docs_df, train_toxicity_model(docs_df, create_labels_df(spark, "toxic", []))
    )
    assert collect_sorted_rows(scores_df) == [(1, pytest.approx(1 / 3))] * len(rows)


def test_held_out_sample_meets_recall_and_precision_thresholds(spark, samples):
    scores = toxicity_scores(spark, samples / "sf0.1").toArrow().to_pandas()
    labels = pq.read_table(samples / "sf0.1/labels.parquet").to_pandas()
    held_out = scores[scores["held_out"]].merge(labels)
    true_pos = (held_out["predicted"] & held_out["toxic"]).sum()
    assert (
        true_pos / held_out["toxic"].sum() >= 0.9
        and true_pos / held_out["predicted"].sum() >= 0.95
    )
