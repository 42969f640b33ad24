"""Remove exact and near-duplicate lines across a corpus.

Lines are compared as sets of character shingles. MinHash LSH finds candidate pairs, exact Jaccard
similarity verifies them, and a distributed union-find groups them into connected components. One
line is kept per component.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    collect_set,
    isnull,
    lit,
    posexplode,
    sequence,
    size,
    split,
    transform,
    when,
)

from officepulse.llm.arrays import code_points, window_hashes
from officepulse.llm.corpus import (
    shuffle_hash_join,
    corpus_order,
    document_key,
    has_word,
    keyed_rows,
    select_texts,
)
from officepulse.llm.minhash import MinHash
from officepulse.llm.similarity import cluster_similar_texts
from officepulse.operators.joins import skew_aware_join


def character_shingles(
    lines: pa.Array, width: int = 7
) -> tuple[np.ndarray, np.ndarray]:
    """Hash the ``width``-character shingles of each trimmed, lowercased line.

    A line shorter than ``width`` forms a single shingle.
    """
    return window_hashes(
        *code_points(pc.utf8_lower(pc.ascii_trim_whitespace(lines))), width
    )


# LSH recall is 99.8% at the threshold, and only one pair in a million is missed at 90% similarity.
LINE_MINHASH = MinHash(character_shingles, percent=80, bands=16, rows=5, bits=0)


def find_duplicate_lines(docs: DataFrame, minhash: MinHash = LINE_MINHASH) -> DataFrame:
    """Find duplicate lines, pairing each with the first line of its component, which is kept.

    Returns the document's ``key`` and ``doc_id``, the zero-based ``line_no``, ``first_doc_id`` and
    ``first_line_no``. Texts are split on line feeds, and lines without a word are never duplicates.
    """
    lines = (
        select_texts(docs, document_key(), "doc_id")
        .select(
            "key", "doc_id", posexplode(split("text", "\n")).alias("line_no", "text")
        )
        .filter(has_word("text"))
    )
    line_count = docs.agg(F.sum(array_size(split("text", "\n")))).first()[0]
    members = cluster_similar_texts(lines, line_count or 0, minhash)
    first_lines = members.groupBy("component").agg(
        F.min(corpus_order("line_no")).alias("first")
    )
    return (
        skew_aware_join(members, first_lines, "component")
        .filter("key != first.key OR line_no != first.line_no")
        .select(
            "key",
            "doc_id",
            "line_no",
            col("first.doc_id").alias("first_doc_id"),
            col("first.line_no").alias("first_line_no"),
        )
    )


def dedup_lines(docs: DataFrame, minhash: MinHash = LINE_MINHASH) -> DataFrame:
    """Return ``doc_id``, the deduplicated ``text``, ``n_lines`` and ``n_removed`` per input row.

    Among similar lines, the first one in the document with the smallest ID is kept; null IDs sort
    last. Remaining lines keep their order and exact bytes. Null and empty texts are unchanged, and
    long lines are compared without truncation. Rows with the same ID and text count as one document
    and get the same result. Empty input returns no rows.
    """
    return _with_deduplicated_lines(docs, minhash).select(
        "row.doc_id", "row.text", "n_lines", "n_removed"
    )


def drop_duplicate_lines(docs: DataFrame, minhash: MinHash = LINE_MINHASH) -> DataFrame:
    """Deduplicate like :func:`dedup_lines`, keeping all columns and dropping rows that lost every word."""
    deduplicated = _with_deduplicated_lines(docs, minhash)
    return deduplicated.filter((col("n_removed") == 0) | has_word("row.text")).select(
        "row.*"
    )


def _with_deduplicated_lines(docs: DataFrame, minhash: MinHash) -> DataFrame:
    duplicates = find_duplicate_lines(docs, minhash)
    removals = duplicates.groupBy("key").agg(collect_set("line_no").alias("removed"))
    joined = shuffle_hash_join(keyed_rows(docs), removals, "key", "left")
    lines = col("lines")
    retained_indices = array_except(sequence(lit(0), size(lines) - 1), "removed")
    deduplicated_text = array_join(
        transform(retained_indices, lambda i: lines[i]), "\n"
    )
    text = when(isnull("removed"), col("row.text")).otherwise(deduplicated_text)
    return joined.withColumn("lines", split("row.text", "\n")).select(
        col("row").withField("text", text).alias("row"),
        coalesce(array_size(lines), lit(0)).cast("long").alias("n_lines"),
        coalesce(array_size("removed"), lit(0)).cast("long").alias("n_removed"),
    )
