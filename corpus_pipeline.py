"""Five-stage pipeline from raw documents to token ids. Each stage reads the previous one's output.

A stage takes the SparkSession, the documents and the source table directory. All but the last
preserve the document schema. Each result is materialized as Parquet in the shared scratch
directory, so losing an executor recomputes at most part of one stage.

Every stage processes texts of any length without truncation, reads only the columns it references,
and returns empty output for empty input.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, size

from officepulse.llm import bpe
from officepulse.llm.corpus import read_table, materialize_with_cleanup
from officepulse.llm.language import filter_by_language, train_language_model
from officepulse.llm.line_dedup import drop_duplicate_lines
from officepulse.llm.mixing import mix_sources
from officepulse.llm.near_dedup import drop_near_duplicates
from officepulse.llm.queries import STANDARD_MIX_CONFIG, standard_vocabulary
from officepulse.workspace import release


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Filter out documents that have no letters or are unlikely to be in any trained language.

    The model is trained on the ``lang`` labels. Without labels, every document containing a letter
    is kept. Null and empty texts are dropped, duplicate rows are preserved, and a document with two
    languages tied at probability 0.5 passes the filter.
    """
    return filter_by_language(docs, train_language_model(docs))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate similar lines, drop documents that lose every word, and recompute ``n_chars``.

    The first occurrence is kept, ordered by document id (nulls last) and then by text hash.
    Duplicate rows count as one document, and null and empty texts pass through unchanged. A
    near-duplicate keeps its substantially rewritten lines, so it no longer resembles the original.
    """
    return drop_duplicate_lines(docs).withColumn("n_chars", length("text").cast("long"))


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster.

    The smallest id is kept (nulls last), and duplicate rows collapse to one. Ties are broken by
    text hash, then by the remaining columns. Null and empty texts never count as duplicates.
    """
    return drop_near_duplicates(docs)


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Resample sources to the standard mix. Oversampled documents are repeated with the same id.

    Null counts as a separate source, null and empty texts are never sampled, and no text is
    truncated. Duplicate rows are sampled together, and ties are broken by a seeded ordering.
    """
    return mix_sources(docs, STANDARD_MIX_CONFIG).documents()


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's ``doc_id``, token ``ids``, decoded ``text`` and ``n_tokens``.

    Null and empty texts have no tokens. Duplicate rows and rows with null ids are preserved.
    """
    vocabulary = standard_vocabulary()
    decoded_df = bpe.decode(bpe.encode(docs, vocabulary), vocabulary)
    return decoded_df.withColumn("n_tokens", size("ids").cast("long"))


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_copies),
    ("source_mixing", mix_to_target_weights),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, releasing intermediate results."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs, previous_docs = (
            materialize_with_cleanup(spark, partial(stage, spark, docs, sf_dir)),
            docs,
        )
        release(previous_docs)
    return docs
