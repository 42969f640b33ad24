"""Queries that run each operator with production settings on the full tables in a directory.

The directory holds ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality,
toxic), ``pages`` (page_id, url, html) and ``benchmark`` (item_id, text) as Parquet.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, sha2, size, trim, when

from officepulse.llm import bpe
from officepulse.llm.alignment import align_tokens
from officepulse.llm.corpus import read_table, collapse_whitespace
from officepulse.llm.exact_dedup import find_exact_duplicates
from officepulse.llm.html_text import extract_main_text
from officepulse.llm.language import identify_languages, train_language_model
from officepulse.llm.lexical_search import build_index, search
from officepulse.llm.line_dedup import dedup_lines
from officepulse.llm.mixing import MixConfig, mix_sources
from officepulse.llm.near_dedup import find_near_copies
from officepulse.llm.quality_ranking import RankingConfig, score_quality
from officepulse.llm.quality_rules import apply_quality_rules
from officepulse.llm.substring_dedup import dedup_substrings
from officepulse.llm.toxicity import score_toxicity, train_toxicity_model
from officepulse.llm.training import is_held_out
from officepulse.llm.word_encoders import ByteLevelEncoder, PieceEncoder

TOKENIZER_FILE = "byte_bpe_50k.json"
PIECE_MODEL_FILE = "piece_bpe_32k.model"
STANDARD_MIX_CONFIG = MixConfig(weights=(5, 2, 1), volume=1.0, max_epochs=3)
QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.5


def standard_vocabulary(tokenizer_dir: str | None = None) -> bpe.Vocabulary:
    """Load the production vocabulary from ``tokenizer_dir``, defaulting to ``$TOKENIZER_DIR``."""
    return bpe.Vocabulary.from_file(_tokenizer_path(TOKENIZER_FILE, tokenizer_dir))


def standard_encoders(
    tokenizer_dir: str | None = None,
) -> tuple[ByteLevelEncoder, PieceEncoder]:
    """Load the production tokenizer and the SentencePiece model it is aligned with."""
    piece_encoder = PieceEncoder.from_file(
        _tokenizer_path(PIECE_MODEL_FILE, tokenizer_dir)
    )
    return ByteLevelEncoder(standard_vocabulary(tokenizer_dir)), piece_encoder


def token_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    vocabulary = standard_vocabulary()
    encoded = bpe.encode(read_table(spark, sf_dir, "documents"), vocabulary)
    ids_csv = array_join(col("ids").cast("array<string>"), ",")
    return bpe.decode(encoded, vocabulary).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(ids_csv, 256).alias("ids_sha256"),
        sha2("text", 256).alias("decoded_sha256"),
    )


def exact_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Map each document to the canonical document among its exact duplicates."""
    return find_exact_duplicates(read_table(spark, sf_dir, "documents"))


def page_main_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the article text from each web page."""
    return extract_main_text(read_table(spark, sf_dir, "pages"))


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's word contribution to the standard mix, with its source's target."""
    return mix_sources(
        read_table(spark, sf_dir, "documents"), STANDARD_MIX_CONFIG
    ).ledger()


def texts_without_repeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's text with near-duplicates of earlier corpus lines removed."""
    return dedup_lines(read_table(spark, sf_dir, "documents"))


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality score and predicted label."""
    docs, labels = (read_table(spark, sf_dir, name) for name in ("documents", "labels"))
    scores = score_quality(docs, labels, RankingConfig(passing_score=QUALITY_THRESHOLD))
    return _with_prediction(scores, QUALITY_THRESHOLD)


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether it is the canonical document."""
    return find_near_copies(read_table(spark, sf_dir, "documents"))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's predicted language and its probability."""
    docs = read_table(spark, sf_dir, "documents")
    predictions = identify_languages(docs, train_language_model(docs))
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's toxicity score and predicted label."""
    docs, labels = (read_table(spark, sf_dir, name) for name in ("documents", "labels"))
    return _with_prediction(
        score_toxicity(docs, train_toxicity_model(docs, labels)), TOXICITY_THRESHOLD
    )


def quality_rule_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's counts and whether it passes the cutoffs certified for its language."""
    docs, labels = (read_table(spark, sf_dir, name) for name in ("documents", "labels"))
    return apply_quality_rules(docs, labels)


def tokenizer_alignment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarise each document's alignment between the two tokenizers, with a digest of its groups."""
    summary = align_tokens(
        read_table(spark, sf_dir, "documents"), *standard_encoders()
    ).summary()
    digest = when(col("n_groups") > 0, sha2("groups", 256)).otherwise("")
    return summary.withColumn("groups_sha256", digest).drop("groups")


def benchmark_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 20 matching documents for each benchmark item."""
    index = build_index(read_table(spark, sf_dir, "documents"))
    return search(index, read_table(spark, sf_dir, "benchmark"))


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's words duplicated from earlier documents and hash the remaining text."""
    deduplicated = dedup_substrings(read_table(spark, sf_dir, "documents"))
    digest = sha2(trim(collapse_whitespace("text")), 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_words", "n_removed", digest)


def _tokenizer_path(filename: str, tokenizer_dir: str | None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def _with_prediction(scores: DataFrame, threshold: float) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scores.select("doc_id", is_held_out().alias("held_out"), "score", predicted)
