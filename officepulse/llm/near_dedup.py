"""Near-duplicate document detection using b-bit MinHash (Li and König, 2010).

LSH bands over the full MinHash values generate candidates. Two bits from each of the 384 values
(96 bytes per document) then estimate each candidate's similarity by popcount, and the remaining
candidates are verified against their full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, min_by

from officepulse.llm.arrays import distinct_counts, slices, window_hashes, word_hashes
from officepulse.llm.corpus import (
    shuffle_hash_join,
    corpus_order,
    document_key,
    has_word,
    keyed_rows,
    materialize_with_metrics,
    select_texts,
)
from officepulse.llm.minhash import MinHash
from officepulse.llm.similarity import cluster_similar_texts
from officepulse.operators.joins import skew_aware_join


def word_shingles(texts: pa.Array, width: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hash the ``width``-word shingles of ASCII-lowercased texts; a shorter text is one shingle."""
    return window_hashes(*word_hashes(pc.ascii_lower(texts)), width)


# About four in a million pairs exactly at the threshold share no band (false negatives).
DOCUMENT_MINHASH = MinHash(word_shingles, percent=75, bands=64, rows=6, bits=2)


def find_near_copies(docs: DataFrame, minhash: MinHash = DOCUMENT_MINHASH) -> DataFrame:
    """Cluster documents that are connected, directly or transitively, by similar shingle sets.

    Returns one row per input row: ``doc_id``, ``n_shingles`` (distinct shingle count),
    ``component_id`` (the smallest id in its component) and ``kept`` (whether that is its own id).

    Null texts and texts without words have an empty shingle set and match nothing. Long texts are
    shingled in full. Duplicate rows get the same result, rows that only share an id are evaluated
    independently, and null ids sort last. Empty input produces no rows.
    """

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in slices(batches):
            counts = distinct_counts(*minhash.shingles(chunk["text"]))
            yield chunk.drop_columns("text").append_column(
                "n_shingles", pa.array(counts)
            )

    texts = select_texts(docs, document_key(), "doc_id")
    shingle_counts = texts.mapInArrow(
        count_shingles, texts.drop("text").schema.add("n_shingles", "long")
    )
    representatives = _find_group_representatives(docs, minhash).selectExpr(
        "key", "first.doc_id AS first"
    )
    component_id = coalesce("first", "doc_id")
    return shuffle_hash_join(shingle_counts, representatives, "key", "left").select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, minhash: MinHash = DOCUMENT_MINHASH
) -> DataFrame:
    """Keep exactly one row, with all its columns, per cluster found by :func:`find_near_copies`.

    The row with the smallest id is kept. Ties are broken by a hash of the text, then by the other
    columns. This requires sorting texts only if some rows have both the same id and the same text.
    """
    clustered, metrics = materialize_with_metrics(
        _find_group_representatives(docs, minhash), most=F.max("count")
    )
    duplicate_keys = clustered.filter(col("key") != col("first.key")).select("key")
    deduplicated = shuffle_hash_join(
        keyed_rows(docs), duplicate_keys, "key", "left_anti"
    )
    if (metrics["most"] or 0) > 1:
        tie_breaker = col("row").dropFields("text").cast("string")
        deduplicated = deduplicated.groupBy("key").agg(
            min_by("row", tie_breaker).alias("row")
        )
    return deduplicated.select("row.*")


def _find_group_representatives(docs: DataFrame, minhash: MinHash) -> DataFrame:
    """Return each candidate duplicate ``key``, its row ``count`` and its cluster's ``first``."""
    texts = select_texts(docs, document_key(), "doc_id").filter(has_word("text"))
    clustered = cluster_similar_texts(texts, docs.count(), minhash)
    representatives = clustered.groupBy("component").agg(
        F.min(corpus_order()).alias("first")
    )
    return skew_aware_join(
        clustered.groupBy("key", "component").count(), representatives, "component"
    )
