"""Exact deduplication by a 128-bit content hash, verified by byte comparison within each group."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, md5, sha2, unhex, xxhash64

from officepulse.llm.corpus import (
    prefilter_by_hash,
    collapse_whitespace,
    stored,
    materialize_with_count,
    text_or_empty,
)
from officepulse.operators.joins import skew_aware_join
from officepulse.workspace import release, ensure_parallelism


def hash_128(text: Column) -> Column:
    """Return the 16-byte MD5 digest of a text."""
    return unhex(md5(text))


def find_exact_duplicates(
    docs: DataFrame, content_hash: Callable[[Column], Column] = hash_128
) -> DataFrame:
    """Group documents whose texts are identical after collapsing whitespace.

    Returns one row per input row: ``doc_id``, ``keep_id`` (the group's smallest id), ``group_size``,
    ``kept`` and the ``text_sha256`` of the normalized text.

    Ids and hashes are grouped first. Only texts with a duplicate hash are reread and compared byte
    for byte, so a hash collision produces separate groups. Map-side aggregation runs before that
    shuffle, so even a text that makes up a third of the corpus is shuffled only once per task.

    Null texts are treated as empty, and texts of any length are compared in full. Duplicate rows
    are all counted, and all rows with the smallest id are ``kept``. A null id is kept only if its
    group has no other id. Empty input returns no rows.
    """

    def normalize_and_hash(df: DataFrame) -> DataFrame:
        normalized_df = df.select(
            "doc_id", collapse_whitespace(text_or_empty()).alias("text")
        )
        return normalized_df.withColumn("hash", content_hash(col("text")))

    id_hash = xxhash64("doc_id").alias("marker")
    digest = sha2("text", 256).alias("text_sha256")
    texts_df = ensure_parallelism(docs.select("doc_id", "text", id_hash))
    digests_df = stored(normalize_and_hash(texts_df).select("doc_id", "hash", digest))
    candidate_keys_df = stored(
        skew_aware_join(
            digests_df, _find_duplicate_hashes(digests_df), "hash", "left_semi"
        ).select(id_hash)
    )
    candidates_df = normalize_and_hash(
        prefilter_by_hash(texts_df, candidate_keys_df, "marker")
    )
    groups_df = stored(_aggregate_duplicate_groups(candidates_df).drop("text"))
    collisions_df, collision_count = materialize_with_count(
        _find_duplicate_hashes(groups_df)
    )
    if collision_count:
        colliding_df = skew_aware_join(
            candidates_df, collisions_df, "hash", "left_semi"
        )
        resolved_df = skew_aware_join(
            colliding_df, _aggregate_duplicate_groups(colliding_df), ["hash", "text"]
        ).select("*", digest)
        non_colliding_df = skew_aware_join(
            digests_df, collisions_df, "hash", "left_anti"
        )
        members_df = skew_aware_join(
            non_colliding_df, groups_df, "hash", "left"
        ).unionByName(resolved_df.drop("text"))
    else:
        release(candidate_keys_df, collisions_df)
        members_df = skew_aware_join(digests_df, groups_df, "hash", "left")
    keep_id = coalesce("keep_id", "doc_id")
    return members_df.select(
        "doc_id",
        keep_id.alias("keep_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        keep_id.eqNullSafe(col("doc_id")).alias("kept"),
        "text_sha256",
    )


def _find_duplicate_hashes(df: DataFrame) -> DataFrame:
    return df.groupBy("hash").count().filter("count > 1").select("hash")


def _aggregate_duplicate_groups(hashed_df: DataFrame) -> DataFrame:
    agg_exprs = F.min("doc_id").alias("keep_id"), count("*").alias("group_size")
    return hashed_df.groupBy("hash", "text").agg(*agg_exprs)
