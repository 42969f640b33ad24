"""Tests for risk-controlled quality rules, using deliberately corrupted text as junk."""

from __future__ import annotations

import re
from collections import Counter
from fractions import Fraction
from math import comb
from random import Random
from statistics import fmean, pstdev

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from officepulse.llm.quality_rules import (
    COUNTS,
    RiskBudget,
    apply_quality_rules,
    binomial_cdf,
    certify_cutoffs,
    measure_texts,
    rule_values,
)
from officepulse.llm.queries import quality_rule_verdicts
from tests.llm.support import (
    documents,
    is_held_out,
    create_labels_df,
    prose,
    split_words,
)
from tests.support import evaluate, get_final_plan, collect_sorted_rows


def counted(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        n + k
        for n, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for k in range(3)
    }
    num_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 50 or 2 * len(repeated_positions) > len(words)
    repeated_lines = len(lines) - len({*lines})
    return (
        len(words),
        len("".join(words)),
        num_symbols,
        repeated_lines,
        len(repeated_positions),
        base_failed,
    )


def test_counts_match_reference_without_python_udfs(spark):
    rng = Random(1)
    fragments = [
        "a ",
        "a ",
        "b ",
        "b\n",
        "é😟 ",
        "\n",
        "\r\n",
        "\t",
        "\x0b",
        "\xa0",
        "#<|",
        "A ",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(130))) for _ in range(300)]
    texts += [None, "", "a a a", "a a a a", prose(rng, 100_000, "ab"), "x " * 100_000]
    metrics_df = measure_texts(documents(spark, enumerate(texts)))
    expected = [(n, *counted(text)) for n, text in enumerate(texts)]
    assert collect_sorted_rows(metrics_df, "doc_id", *COUNTS, "base_failed") == expected
    assert not re.search("Python|Pandas|Arrow", get_final_plan(metrics_df))


def test_binomial_cdf_is_accurate_when_terms_underflow(spark):
    cases = [(0, 0), (0, 59), (3, 100), (100, 100), (950, 20_000)]
    cdf = binomial_cdf(col("hits"), col("trials"), 0.05)
    expected = [
        float(Fraction(sum(comb(n, k) * 19 ** (n - k) for k in range(hits + 1)), 20**n))
        for hits, n in cases
    ]
    assert evaluate(spark, cdf, "hits long, trials long", cases) == pytest.approx(
        expected, rel=1e-9
    )


def make_labelled_corpus():
    """Return rows and labels where symbols appear in junk and in some clean ``code`` documents."""
    rng, rows, labels = Random(2), [], []
    for stratum, num_docs in {
        "prose": 1_500,
        None: 250,
        "code": 200,
        "rare": 20,
    }.items():
        for n in range(num_docs):
            is_junk = n % 10 == 0
            text = prose(rng, rng.randint(50, 120))
            has_symbols = is_junk or (stratum == "code" and n % 10 == 1)
            rows.append(
                (len(rows), text.replace(" ", "## ") if has_symbols else text, stratum)
            )
            labels.append((len(labels), int(not is_junk)))
    return rows, labels


def test_each_stratum_applies_only_cutoffs_certified_by_its_own_labels(spark):
    rows, labels = make_labelled_corpus()
    docs = documents(spark, rows)
    labels_df = create_labels_df(spark, "quality", labels)
    certified = certify_cutoffs(measure_texts(docs), labels_df).toArrow()
    assert collect_sorted_rows(certified, "stratum", "false_rejections", "missed")[
        ::2
    ] == [
        (None, 0, 0),
        ("prose", 0, 0),
    ]
    assert max(certified["p_value"].to_pylist()) <= 0.05 / (4 * 8)
    rejected = collect_sorted_rows(
        apply_quality_rules(docs, labels_df).where("NOT kept"), "doc_id"
    )
    assert rejected == [
        (n,) for n, is_clean in labels if not is_clean and rows[n][2] in ("prose", None)
    ]


def reference_quality_rules(rows, labels):
    """Compute per-stratum cutoffs and per-document verdicts in plain Python with exact p-values."""
    is_clean, metrics_by_doc = dict(labels), {}
    for doc_id, text, _ in rows:
        (
            num_words,
            num_chars,
            num_symbols,
            repeated_lines,
            repeated_words,
            base_failed,
        ) = counted(text)
        if not base_failed:
            ratios = (
                num_symbols / num_chars,
                repeated_lines / len(text.split("\n")),
                repeated_words / num_words,
            )
            metrics_by_doc[doc_id] = (
                *ratios,
                num_chars / num_words,
                -num_chars / num_words,
            )
    baseline_metrics = [
        metrics
        for doc_id, metrics in metrics_by_doc.items()
        if is_held_out(doc_id) and is_clean[doc_id]
    ]
    moments = [
        (round(fmean(values), 6), round(pstdev(values), 6))
        for values in zip(*baseline_metrics)
    ]

    def exceeds_limits(doc_id, limits):
        return any(
            value > limit for value, limit in zip(metrics_by_doc[doc_id], limits)
        )

    strata = {stratum for *_, stratum in rows}
    leniencies = RiskBudget().leniencies
    cutoffs = {}
    for stratum in strata:
        calibration_ids = [
            n
            for n, _, doc_stratum in rows
            if doc_stratum == stratum and n in metrics_by_doc and not is_held_out(n)
        ]
        trials, certified = sum(is_clean[n] for n in calibration_ids), []
        for leniency in leniencies:
            limits = [mean + leniency * max(stddev, 0.005) for mean, stddev in moments]
            false_rejections = sum(
                exceeds_limits(n, limits) for n in calibration_ids if is_clean[n]
            )
            false_acceptances = sum(
                not exceeds_limits(n, limits)
                for n in calibration_ids
                if not is_clean[n]
            )
            cdf_numerator = sum(
                comb(trials, k) * 19 ** (trials - k)
                for k in range(false_rejections + 1)
            )
            if Fraction(cdf_numerator, 20**trials) * len(strata) * len(
                leniencies
            ) <= Fraction(1, 20):
                certified.append(
                    (false_rejections + false_acceptances, -leniency, limits)
                )
        if certified:
            cutoffs[stratum] = min(certified)[2]
    verdicts = [
        (n, n in metrics_by_doc and not exceeds_limits(n, cutoffs.get(doc_stratum, [])))
        for n, _, doc_stratum in rows
    ]
    return cutoffs, verdicts


def test_cutoffs_and_verdicts_match_reference(spark):
    rng, (rows, labels) = Random(4), make_labelled_corpus()
    rows = [
        (n, text + "#" * int(rng.paretovariate(0.9)), doc_stratum)
        for n, text, doc_stratum in rows
    ]
    docs = documents(spark, rows)
    labels_df = create_labels_df(spark, "quality", labels)
    cutoffs, verdicts = reference_quality_rules(rows, labels)
    cutoff_columns = ["stratum", *(f"max_{name}" for name in rule_values())]
    certified = collect_sorted_rows(
        certify_cutoffs(measure_texts(docs), labels_df), *cutoff_columns
    )
    assert (
        {stratum: pytest.approx(limits) for stratum, *limits in certified}
        == cutoffs
        != {}
    )
    assert (
        collect_sorted_rows(apply_quality_rules(docs, labels_df), "doc_id", "kept")
        == verdicts
    )


def test_distinct_texts_with_equal_metrics_each_count_against_risk_budget(spark):
    def make_fixed_format_text():
        return " ".join(
            f"#{''.join(rng.choices('abcdefghijk', k=6))}" for _ in range(60)
        )

    rng = Random(5)
    texts = [
        make_fixed_format_text() if n % 10 < 3 else prose(rng, rng.randint(50, 300))
        for n in range(2_000)
    ]
    texts += [make_fixed_format_text() for _ in range(20)]
    labels_df = create_labels_df(
        spark, "quality", [(n, int(n < 2_000)) for n in range(len(texts))]
    )
    verdicts_df = apply_quality_rules(documents(spark, enumerate(texts)), labels_df)
    assert verdicts_df.where("doc_id < 2000 AND NOT kept").count() <= 0.05 * 2_000


def test_value_equal_to_cutoff_passes(spark):
    def make_text_with_symbols(num_symbols):
        chars = "#" * num_symbols + "".join(
            rng.choices("abcdefghijk", k=400 - num_symbols)
        )
        return " ".join(chars[start : start + 5] for start in range(0, 400, 5))

    rng = Random(6)
    rows = [
        (n, make_text_with_symbols({-1: 4, -2: 5}.get(n, 0))) for n in range(-2, 200)
    ]
    labels_df = create_labels_df(spark, "quality", [(n, 1) for n in range(200)])
    one_percent_cutoff_budget = RiskBudget(leniencies=[2])
    verdicts_df = apply_quality_rules(
        documents(spark, rows), labels_df, budget=one_percent_cutoff_budget
    )
    assert collect_sorted_rows(verdicts_df.where("NOT kept"), "doc_id") == [(-2,)]


def test_only_base_checks_apply_without_usable_labels(spark):
    fifty_words = prose(Random(3), 50)
    forty_nine_words = fifty_words.split(" ", 1)[1]
    rows = [
        *[(None, f"### {fifty_words}")] * 2,
        (1, None),
        (2, ""),
        (3, fifty_words),
        (4, forty_nine_words),
    ]
    labels_df = create_labels_df(
        spark, "quality", [(3, 0), (3, 1), (4, None), (None, 1)]
    )
    assert collect_sorted_rows(
        apply_quality_rules(documents(spark, rows), labels_df), "doc_id", "kept"
    ) == [
        *[(None, True)] * 2,
        *((1, False), (2, False), (3, True), (4, False)),
    ]
    assert apply_quality_rules(documents(spark, []), labels_df).isEmpty()


def test_rejects_junk_and_keeps_clean_documents_in_sample_corpus(spark, samples):
    verdicts = quality_rule_verdicts(spark, samples / "sf0.1").toArrow().to_pandas()
    labels = pq.read_table(samples / "sf0.1/labels.parquet").to_pandas()
    pass_rates = (
        verdicts[~verdicts["base_failed"]]
        .merge(labels)
        .groupby("quality")["kept"]
        .mean()
    )
    assert pass_rates[0] < 0.05 and pass_rates[1] > 0.99
