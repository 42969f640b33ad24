"""Prune candidate pairs in oversized LSH buckets, in time linear in the number of shingles.

Texts that only share a passage, and families of near-duplicates of two versions of one template,
collide in the same buckets without being similar. Pairwise comparison would be quadratic. However,
a text's intersection with any family member is at most its intersection with the whole family, and
shingles unique to either side count toward their union. This gives one upper bound on the Jaccard
similarity between the text and every member of the family.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    getbit,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from officepulse.llm.arrays import distinct_units, list_array, slices
from officepulse.llm.corpus import shuffle_hash_join, stored
from officepulse.llm.minhash import MinHash

FAMILY_NODES = 16

# Each family maps to one bit of a bitmask, and components below FAMILY_NODES share bit 0. Collisions
# only loosen the bound: a shingle that occurs in a single component is not counted for any bit.
_BITS = 63


def narrow_groups(nodes: DataFrame, minhash: MinHash, members: DataFrame) -> DataFrame:
    """Regroup ``members`` by family pair, dropping rows that cannot reach the similarity threshold.

    Args:
        nodes: each ``node`` with its ``text``.
        members: materialized rows with a ``group``, a ``node`` and the node's component ``label``.
    """
    node_labels = members.select("node", "label").distinct()
    family_bit = when(
        count("*") >= FAMILY_NODES, 1 + pmod(F.hash("label"), lit(_BITS - 1))
    )
    families = node_labels.groupBy("label").agg(family_bit.otherwise(0).alias("family"))
    texts = shuffle_hash_join(
        nodes.select("node", "text"),
        shuffle_hash_join(node_labels, families, "label"),
        "node",
    )
    overlaps = stored(
        shuffle_hash_join(members, _find_shared_family_shingles(texts, minhash), "node")
    )
    reverse_pairs = overlaps.groupBy(
        "group", expr("other AS family"), expr("family AS other")
    )
    min_sizes = F.min("size").alias("least_size"), expr(
        "min(size - shared) AS least_own"
    )
    min_union_size = expr("size + greatest(least_own, least_size - shared)")
    pair_key = xxhash64("group", least("family", "other"), greatest("family", "other"))
    return (
        shuffle_hash_join(
            overlaps, reverse_pairs.agg(*min_sizes), ["group", "family", "other"]
        )
        .filter(100 * col("shared") >= minhash.percent * min_union_size)
        .withColumn("group", pair_key)
        .select(*members.columns)
    )


def _find_shared_family_shingles(texts: DataFrame, minhash: MinHash) -> DataFrame:
    """Count the shingles each node shares with other components, per ``other`` family."""

    def extract_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in slices(batches):
            hashes, sizes = distinct_units(*minhash.shingles(chunk["text"]))
            with_size = chunk.drop_columns("text").append_column(
                "size", pa.array(sizes)
            )
            yield with_size.append_column(
                "shingle", list_array(hashes.view(np.int64), sizes)
            )

    schema = f"{texts.drop('text').schema.toDDL()}, size long, shingle array<long>"
    shingle_sets = stored(texts.mapInArrow(extract_shingles, schema))
    shingles = shingle_sets.withColumn("shingle", explode("shingle"))
    family_masks = (
        shingles.groupBy("shingle")
        .agg(
            expr("bit_or(1L << family) AS holders"),
            expr("min(label) < max(label) AS common"),
        )
        .filter("common")
    )
    set_bits = F.filter(
        sequence(lit(0), lit(_BITS - 1)), lambda n: getbit("holders", n) == 1
    )
    return (
        shuffle_hash_join(shingles, family_masks, "shingle")
        .groupBy("node", "family", "size", "holders")
        .count()
        .withColumn("other", explode(set_bits))
        .groupBy("node", "family", "size", "other")
        .agg(F.sum("count").alias("shared"))
    )
