"""Shared classifier utilities: the held-out fold, bounded training samples and batch scoring."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from itertools import accumulate
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    crc32,
    lit,
    make_valid_utf8,
    octet_length,
    shiftrightunsigned,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from officepulse.llm.arrays import slices
from officepulse.llm.corpus import text_or_empty
from officepulse.operators.joins import skew_aware_join

FOLDS = 5
MAX_SAMPLE_BYTES = 96 << 20


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the 20% fold excluded from training. Null ids always are."""
    fold = crc32(col("doc_id").cast("string").cast("binary")) % FOLDS
    return coalesce(fold, lit(0)) == 0


def binary_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Select ``doc_id`` and ``label_col`` as ``label``, keeping only rows labelled 0 or 1."""
    return labels.select("doc_id", col(label_col).cast("int").alias("label")).filter(
        "label IN (0, 1)"
    )


def training_sample(
    docs: DataFrame, labels: DataFrame, max_examples: int, balanced: bool = False
) -> DataFrame:
    """Sample up to ``max_examples`` rows of ``rank``, ``label`` and ``text`` for training.

    Documents are sampled by a hash of their id, so the sample is deterministic, and ``rank`` is its
    sort key. Duplicate texts count as one example. Held-out documents, null labels and ids with
    conflicting labels are excluded.

    Args:
        labels: DataFrame with ``doc_id`` and ``label`` columns.
        balanced: whether to sample each label equally, as far as its examples allow.
    """
    consistent_labels = (
        labels.filter(~is_held_out())
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"), F.max("label").alias("other"))
        .filter("label = other")
    )
    if balanced:
        consistent_labels = skew_aware_join(
            consistent_labels, consistent_labels.groupBy("label").count(), "label"
        )
    # Estimate each document's rank from its hash so rows far past the limit skip the final sort.
    population_size = col("count") if balanced else consistent_labels.count()
    expected_rank = (
        shiftrightunsigned(xxhash64("doc_id"), 1) / 2.0**63 * population_size
    )
    candidates = consistent_labels.filter(expected_rank < 2 * max_examples + 100)
    sampled_labels = (
        candidates.orderBy(expected_rank, "doc_id")
        .limit(max_examples)
        .select("doc_id", "label")
    )
    return (
        docs.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.min(make_valid_utf8(text_or_empty())).alias("text"))
        .select(xxhash64("text", "label").alias("rank"), "label", "text")
        .distinct()
    )


def limit_sample_bytes(sample: DataFrame, max_bytes: int) -> DataFrame:
    """Drop the longest texts from a materialized :func:`training_sample` to fit ``max_bytes``."""
    size_key = struct(octet_length("text").alias("bytes"), "rank")
    sizes = sorted(size for (size,) in sample.select(size_key).collect())
    for row, cumulative_bytes in zip(sizes, accumulate(size.bytes for size in sizes)):
        if cumulative_bytes > max_bytes:
            cutoff = struct(lit(row.bytes), lit(row.rank).cast("long"))
            return sample.filter(size_key < cutoff)
    return sample


def map_texts(
    texts: DataFrame, func: Callable[[pa.Array], Mapping[str, Any]], output_ddl: str
) -> DataFrame:
    """Apply ``func`` to batches of texts, replacing ``text`` with the columns in ``output_ddl``."""

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            passthrough = {
                name: batch[name] for name in batch.column_names if name != "text"
            }
            yield pa.record_batch({**passthrough, **func(batch["text"])})

    fields = [*texts.drop("text").schema, *StructType.fromDDL(output_ddl)]
    return texts.mapInArrow(map_batches, StructType(fields))
