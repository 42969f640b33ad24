"""Rule-based quality filtering in pure Spark SQL, with a bound on the false rejection rate.

Cutoffs are calibrated with Learn then Test (Angelopoulos et al., 2021). Clean labelled documents
are split in two. The proposal split gives a candidate cutoff per rule and leniency level: the mean
plus that many standard deviations. On the calibration split, each level is tested per stratum with
an exact binomial test. A Bonferroni correction makes all passing levels valid simultaneously, so
each stratum can use the one with the fewest errors on its labels.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    arrays_zip,
    avg,
    col,
    concat_ws,
    count_if,
    crc32,
    desc,
    exp,
    explode,
    flatten,
    greatest,
    least,
    length,
    lit,
    log,
    log1p,
    regexp_count,
    regexp_extract_all,
    row_number,
    sequence,
    size,
    sort_array,
    split,
    stddev_pop,
    struct,
    try_divide,
    when,
    zip_with,
)

from officepulse.llm.corpus import (
    WORD_PATTERN,
    stored,
    materialize_with_count,
    text_or_empty,
)
from officepulse.operators.joins import skew_aware_join
from officepulse.workspace import ensure_parallelism

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
SYMBOLS = r"[#*$%&|<>]"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Floor on the standard deviation; otherwise a metric that barely varies would get no tolerance.
_MIN_DEVIATION = 0.005
_PROPOSAL_SPLIT = 5


@dataclass(frozen=True)
class RiskBudget:
    """Maximum ``false_rejection`` rate per stratum, guaranteed at the given ``confidence``.

    The rate is over clean documents that pass the base checks. ``leniencies`` are the levels to
    test, in standard deviations above the mean. With these defaults and four strata, a stratum needs
    126 clean documents in the calibration split (about 160 labelled ones) to certify any level.
    """

    false_rejection: float = 0.05
    confidence: float = 0.95
    leniencies: Sequence[float] = (2.0, 3.0, 4.0, 6.0, 8.0, 12.0, 16.0, 24.0)


def rule_values() -> dict[str, Column]:
    """Return each rule's metric over the output of :func:`measure_texts`; higher is worse."""
    mean_word_length = try_divide("word_chars", "n_words")
    return {
        "symbols": try_divide("n_symbols", "word_chars"),
        "repeated_lines": try_divide("n_dup_lines", "n_lines"),
        "repeated_words": try_divide("n_repeat_words", "n_words"),
        "long_words": mean_word_length,
        "short_words": -mean_word_length,
    }


def measure_texts(docs: DataFrame, stratum: str = "lang") -> DataFrame:
    """Return each row's ``doc_id``, ``stratum``, :data:`COUNTS`, ``n_lines`` and ``base_failed``.

    ``n_dup_lines`` counts lines that contain a word and duplicate an earlier line.
    ``n_repeat_words`` counts the words covered by any trigram that occurs more than once.
    """
    texts = ensure_parallelism(
        docs.select(
            "doc_id", docs[stratum].alias("stratum"), text_or_empty().alias("t")
        )
    )
    tokenized = texts.select(
        "doc_id",
        "stratum",
        regexp_extract_all("t", lit(WORD_PATTERN), 0).alias("words"),
        F.filter(split("t", "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
        regexp_count("t", lit(SYMBOLS)).alias("symbols"),
    ).withColumn("windows", _sorted_windows(col("words")))
    counts = {
        "n_words": size("words"),
        "word_chars": length(concat_ws("", "words")),
        "n_symbols": col("symbols"),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(col("windows")),
        "n_lines": size("lines"),
    }
    text_stats = tokenized.select(
        "doc_id",
        "stratum",
        *(count.cast("long").alias(name) for name, count in counts.items()),
    )
    n_words = col("n_words")
    n_repeat_words = col("n_repeat_words")
    return text_stats.withColumn(
        "base_failed",
        (n_words < MIN_WORDS) | (100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words),
    )


def _sorted_windows(words: Column) -> Column:
    """Return all word trigrams with their start positions, sorted so duplicates are adjacent."""
    num_windows = greatest(size(words) - 2, lit(0))
    shifted_words = [
        F.slice(words, n, num_windows).alias(f"word{n}") for n in (1, 2, 3)
    ]
    starts = F.slice(sequence(lit(0), num_windows), 1, num_windows).alias("start")
    return sort_array(arrays_zip(*shifted_words, starts))


def _count_repeated_words(windows: Column) -> Column:
    def get_repeated_positions(left: Column, right: Column) -> Column:
        first_equal, second_equal, third_equal = (
            left[f"word{n}"] == right[f"word{n}"] for n in (1, 2, 3)
        )
        positions = (
            window["start"] + offset for window in (left, right) for offset in range(3)
        )
        return when(third_equal & second_equal & first_equal, array(*positions))

    repeated_positions = zip_with(
        windows, F.slice(windows, 2, size(windows)), get_repeated_positions
    )
    return size(array_distinct(flatten(array_compact(repeated_positions))))


def binomial_cdf(successes: Column, trials: Column, probability: float) -> Column:
    """Return the exact probability of at most ``successes`` in ``trials``, summed in log space."""

    def add_term(acc: Column, k: Column) -> Column:
        log_term = acc["term"] + log(
            (trials - k + 1) / k * (probability / (1 - probability))
        )
        larger = greatest(acc["total"], log_term)
        smaller = least(acc["total"], log_term)
        log_total = larger + log1p(exp(smaller - larger))
        return struct(log_term.alias("term"), log_total.alias("total"))

    log_prob_zero = trials * log1p(lit(-probability))
    k_values = F.slice(sequence(lit(0), successes), 2, successes.cast("int"))
    initial = struct(log_prob_zero.alias("term"), log_prob_zero.alias("total"))
    return aggregate(k_values, initial, add_term, lambda acc: exp(acc["total"]))


def certify_cutoffs(
    text_stats: DataFrame, labels: DataFrame, budget: RiskBudget = RiskBudget()
) -> DataFrame:
    """Return one row of ``max_<rule>`` cutoffs for each ``stratum`` that meets the risk budget.

    Each row also reports the ``leniency``, the counts of ``clean`` documents, ``false_rejections``
    and ``missed`` poor documents in the calibration split, and the ``p_value``.
    Every labelled document is one observation, even if others have the same counts, and its split
    depends only on its id. Null labels and ids with conflicting labels are ignored.
    """
    valid_labels = (
        labels.filter("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(avg("quality").alias("quality"))
        .filter("quality IN (0, 1)")
    )
    examples = stored(
        skew_aware_join(
            text_stats.filter("NOT base_failed"), valid_labels, "doc_id"
        ).distinct()
    )
    is_clean = col("quality") == 1
    in_proposal_split = (
        crc32(col("doc_id").cast("string").cast("binary")) % _PROPOSAL_SPLIT == 0
    )
    cutoffs = _propose_cutoffs(examples.filter(in_proposal_split & is_clean))
    is_rejected = _violates_any_rule()
    candidates, num_tests = materialize_with_count(
        examples.filter(~in_proposal_split)
        .withColumn("leniency", explode(lit(list(map(float, budget.leniencies)))))
        .withColumns(cutoffs)
        .groupBy("stratum", *cutoffs, "leniency")
        .agg(
            count_if(is_clean).alias("clean"),
            count_if(is_clean & is_rejected).alias("false_rejections"),
            count_if(~is_clean & ~is_rejected).alias("missed"),
        )
    )
    p_value = binomial_cdf(
        col("false_rejections"), col("clean"), budget.false_rejection
    )
    error_count = col("false_rejections") + col("missed")
    rank_window = Window.partitionBy("stratum").orderBy(error_count, desc("leniency"))
    return (
        candidates.filter(
            col("false_rejections") < budget.false_rejection * col("clean")
        )
        .withColumn("p_value", p_value)
        .filter(col("p_value") * num_tests <= 1 - budget.confidence)
        .withColumn("choice", row_number().over(rank_window))
        .filter("choice = 1")
        .drop("choice")
    )


def _propose_cutoffs(clean_examples: DataFrame) -> dict[str, Column]:
    """Return each rule's cutoff as a function of ``leniency``; infinite if there are no examples."""
    moments = clean_examples.agg(
        *(
            array(avg(metric), stddev_pop(metric)).alias(n)
            for n, metric in rule_values().items()
        )
    ).first()
    cutoffs = {}
    for name, (mean, stddev) in moments.asDict().items():
        centre = float("inf") if mean is None else round(mean, 6)
        scale = max(round(stddev or 0.0, 6), _MIN_DEVIATION)
        cutoffs[f"max_{name}"] = centre + scale * col("leniency")
    return cutoffs


def _violates_any_rule() -> Column:
    violations = (metric > col(f"max_{name}") for name, metric in rule_values().items())
    return greatest(*violations, lit(False))


def apply_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    budget: RiskBudget = RiskBudget(),
) -> DataFrame:
    """Evaluate each row and return its ``doc_id``, :data:`COUNTS`, ``base_failed`` and ``kept``.

    A text fails the base checks if it has fewer than 50 words or more than half of them are in
    repeated trigrams. Otherwise it is kept unless it exceeds a cutoff for its stratum. Strata with
    too few labels to certify cutoffs use only the base checks. Texts are measured once and never
    shuffled.

    Null or empty texts have no words and so fail, and long texts are not truncated. Null is treated
    as its own stratum. Duplicate rows and null ids are each evaluated, a value equal to a cutoff
    passes, and empty input gives empty output.

    Args:
        labels: ``doc_id`` and ``quality``, which is 1 for clean documents and 0 for poor ones.
        stratum: column to stratify by. The guarantee holds for each of its values.
    """
    text_stats = stored(measure_texts(docs, stratum))
    cutoffs = stored(certify_cutoffs(text_stats, labels, budget))
    passes_rules = ~col("base_failed") & ~_violates_any_rule()
    return skew_aware_join(
        text_stats, cutoffs, "stratum", "left", nulls_match=True
    ).select("doc_id", *COUNTS, "base_failed", passes_rules.alias("kept"))
