"""Tests for language identification, using synthetic languages with different alphabets."""

from __future__ import annotations

from collections import Counter
from itertools import pairwise
from math import exp, hypot, log
from random import Random

import numpy as np
import pyarrow.parquet as pq
import pytest

from officepulse.llm.language import (
    TrainingConfig,
    SparseVectors,
    fit_temperature,
    fit_ftrl,
    identify_languages,
    filter_by_language,
    log_softmax,
    train_language_model,
)
from officepulse.llm.queries import document_languages
from tests.llm.support import (
    GOLDEN_GAMMA,
    documents,
    is_held_out,
    splitmix64_finalize,
    prose,
)
from tests.support import collect_sorted_rows

ALPHABETS = {"aa": "aaaeeklmnst", "bb": "ooouuklmnst", "cc": "абвгдежз"}


def make_corpus():
    rng = Random(1)
    languages = [rng.choice([*ALPHABETS]) for _ in range(150)]
    return [
        (n, prose(rng, 30, ALPHABETS[lang]), lang) for n, lang in enumerate(languages)
    ]


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(documents(spark, make_corpus()))


def test_training_ignores_held_out_and_unlabelled_rows(spark, model):
    noisy_rows = [
        (n, "zzz", "xx") if is_held_out(n) else (n, *rest) for n, *rest in make_corpus()
    ]
    noisy_rows += [
        (None, "zzz", "xx"),
        (1001, "zzz", None),
        (1002, None, "xx"),
        (1003, "1 2", "xx"),
    ]
    retrained = train_language_model(documents(spark, noisy_rows[::-1]).repartition(3))
    assert retrained.languages == [*ALPHABETS]
    assert np.array_equal(retrained.idf, model.idf) and np.array_equal(
        retrained.weights, model.weights
    )


def test_identify_languages_handles_edge_case_rows(spark, model):
    rng = Random(2)
    long_text = (
        f"{prose(rng, 5_000, ALPHABETS['aa'])} {prose(rng, 100_000, ALPHABETS['bb'])}"
    )
    rows = [
        (1, None),
        (2, ""),
        (3, "12 !? 😟"),
        *[(None, "ВЕЗДЕ ГДЕ", "aa")] * 2,
        (4, long_text),
    ]
    actual = collect_sorted_rows(identify_languages(documents(spark, rows), model))
    assert [row[:2] for row in actual] == [
        *[(None, "cc")] * 2,
        *((1, "und"), (2, "und"), (3, "und"), (4, "bb")),
    ]
    assert all(
        score == 0 if lang == "und" else 0.5 < score <= 1 for _, lang, score in actual
    )


def test_filter_rejects_unknown_scripts_and_unwanted_languages(spark, model):
    docs = documents(
        spark, [*make_corpus(), (-1, "日本語の文章"), (-2, None), (-3, "123")]
    )
    filtered_df = filter_by_language(docs, model)
    assert filtered_df.dtypes == docs.dtypes
    assert collect_sorted_rows(filtered_df, "doc_id", "text", "lang") == make_corpus()
    assert {
        *collect_sorted_rows(filter_by_language(docs, model, wanted=["bb"]), "lang")
    } == {("bb",)}


@pytest.mark.parametrize("rows", [[], [(1, "no label")]])
def test_language_is_undetermined_without_training_data(spark, rows):
    docs = documents(spark, rows)
    predictions_df = identify_languages(docs, train_language_model(docs))
    assert collect_sorted_rows(predictions_df) == [(1, "und", 0.0)] * len(rows)


def test_filter_without_training_data_keeps_texts_containing_letters(spark):
    docs = documents(spark, [(1, "no label"), (2, "12"), (3, None)])
    model = train_language_model(docs)
    assert collect_sorted_rows(filter_by_language(docs, model), "doc_id") == [(1,)]
    with pytest.raises(ValueError, match="no language"):
        filter_by_language(docs, model, wanted=["aa"])


def reference_ngram_counts(text):
    """Count the hashed character n-grams of length one to three."""
    code_points = list(map(ord, text.lower()))
    multipliers = [splitmix64_finalize(n * GOLDEN_GAMMA) | 1 for n in (1, 2)]
    bigrams = [
        first * multipliers[0] + second for first, second in pairwise(code_points)
    ]
    trigrams = [first * multipliers[1] + second for first, second in pairwise(bigrams)]
    return Counter(
        splitmix64_finalize(ngram) >> 46 for ngram in code_points + bigrams + trigrams
    )


def test_predictions_match_reference_tf_idf_and_softmax(spark, model):
    train_counts = [
        reference_ngram_counts(text)
        for doc_id, text, _ in make_corpus()
        if not is_held_out(doc_id)
    ]
    doc_freqs = Counter(feature for counts in train_counts for feature in counts)

    def reference_predict(text):
        vector = {
            feature: (1 + log(term_freq))
            * (1 + log((1 + len(train_counts)) / (1 + doc_freqs[feature])))
            for feature, term_freq in reference_ngram_counts(text).items()
        }
        scale = hypot(*vector.values()) * model.temperature
        exp_logits = [
            exp(
                sum(
                    weights[model.columns[feature]] * value
                    for feature, value in vector.items()
                )
                / scale
            )
            for weights in model.weights
        ]
        return model.languages[exp_logits.index(max(exp_logits))], pytest.approx(
            max(exp_logits) / sum(exp_logits), 1e-4
        )

    texts = [
        "Kaele NUT где",
        "mouse and stone",
        "klm nst",
        *(text for _, text, _ in make_corpus()[:9]),
    ]
    actual = collect_sorted_rows(
        identify_languages(documents(spark, enumerate(texts)), model)
    )
    assert actual == [
        (doc_id, *reference_predict(text)) for doc_id, text in enumerate(texts)
    ]


def test_language_ties_are_broken_by_sort_order(spark, model):
    tied_model = model._replace(weights=model.weights[[2, 0, 0]])
    [(_, lang, score)] = collect_sorted_rows(
        identify_languages(documents(spark, [(1, "kaele ane")]), tied_model)
    )
    assert lang == "bb" and 1 / 3 < score <= 0.5


def test_l1_penalty_zeroes_weights_of_uninformative_features():
    classes = np.arange(200) % 2
    features = np.column_stack([classes, 2 + np.arange(200) // 2]).ravel()
    vectors = SparseVectors(features, np.ones(400), np.full(200, 2))
    weights = fit_ftrl(vectors, np.eye(2)[classes], 102, TrainingConfig(l1=1.0))
    assert weights[0, 0] > 1 and weights[1, 1] > 1 and not weights[:, 2:].any()


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(size=(4_000, 3))
    targets = rng.multinomial(1, np.exp(log_softmax(logits)))
    assert fit_temperature(3 * logits, targets) == pytest.approx(3, rel=0.1)


def test_held_out_sample_predictions_are_accurate_and_calibrated(spark, samples):
    predictions = document_languages(spark, samples / "sf0.01").toArrow().to_pandas()
    assert predictions["held_out"].tolist() == [
        *map(is_held_out, predictions["doc_id"])
    ]
    ground_truth = pq.read_table(samples / "sf0.01/documents.parquet").to_pandas()
    held_out = predictions[predictions["held_out"]].merge(ground_truth)
    accuracy = (held_out["lang_pred"] == held_out["lang"]).mean()
    assert accuracy >= 0.98 and held_out["score"].mean() == pytest.approx(
        accuracy, abs=0.05
    )
