"""Mix sources to target weights using a multivariate hypergeometric splitting tree.

Each source's documents are concatenated in a seeded random order and split into blocks. Its target
is converted to an exact block quota, spanning as many epochs as needed. A binary tree over the
output shards splits all quotas at each node with one hypergeometric draw. Each shard therefore gets
the blocks a global shuffle would give it, and computes them independently by descending from the
root. It takes them from a permutation of each source's blocks and shuffles its documents locally.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate, cycle

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    lit,
    regexp_count,
    row_number,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from officepulse.llm.arrays import parent_indices, concat_ranges
from officepulse.llm.corpus import (
    WORD_PATTERN,
    shuffle_hash_join,
    document_key,
    keyed_rows,
    stored,
    text_or_empty,
)
from officepulse.operators.joins import skew_aware_join
from officepulse.operators.ordering import with_running_total

# Weights keyed by source name, or a sequence of weights cycled over the sources in sorted order.
Weights = Mapping[str | None, float] | Sequence[float]

# NumPy's hypergeometric sampler takes fewer than a billion items; blocks grow to stay below this.
_MAX_BLOCKS = 500_000_000


@dataclass(frozen=True)
class MixConfig:
    """Configuration for mixing sources. Sizes are measured in words.

    Attributes:
        weights: sources missing from a mapping are excluded. A null source sorts last.
        volume: the size of the mix, as a multiple of the corpus size.
        max_epochs: the maximum number of times a document may be sampled.
        block_words, shard_words, min_shards: control the sizes of blocks and output shards.
        max_sources: the plan has one row per source; exceeding this limit raises an error.
    """

    weights: Weights
    volume: float = 1.0
    max_epochs: int = 3
    seed: int = 0
    block_words: int = 2048
    shard_words: int = 16_000_000
    min_shards: int = 256
    max_sources: int = 100_000


@dataclass(frozen=True)
class Mix:
    """Result of mixing ``docs``: per-row ``sizes``, a per-source ``plan`` and sampled ``draws``."""

    docs: DataFrame
    sizes: DataFrame
    plan: DataFrame
    draws: DataFrame

    def documents(self, shard_column: str | None = None) -> DataFrame:
        """Return the sampled rows with all their columns, partitioned by shard and shuffled."""
        sampled = shuffle_hash_join(keyed_rows(self.docs, "source"), self.draws, "key")
        sharded = sampled.repartition("shard").sortWithinPartitions(
            "shard", "order", "key"
        )
        row = (
            col("row").withField(shard_column, col("shard"))
            if shard_column
            else col("row")
        )
        return sharded.select(row.alias("row")).select("row.*")

    def ledger(self) -> DataFrame:
        """Return a sampling report with one row per input row.

        The columns are ``doc_id``, ``size``, ``source_size``, ``target``, ``taken`` (words
        sampled), ``source`` and ``places``, which lists the ``shard`` of each draw and its
        zero-based ``position`` in that shard.
        """
        position = (
            row_number().over(Window.partitionBy("shard").orderBy("order", "key")) - 1
        )
        locations = self.draws.select(
            "key", struct("shard", position.alias("position")).alias("at")
        )
        locations_by_key = locations.groupBy("key").agg(
            sort_array(collect_list("at")).alias("places")
        )
        with_plan = skew_aware_join(
            self.sizes, broadcast(self.plan), "source", nulls_match=True
        )
        places = coalesce("places", array())
        sampled_words = (col("size") * F.size(places)).alias("taken")
        return shuffle_hash_join(with_plan, locations_by_key, "key", "left").select(
            "doc_id",
            "size",
            "source_size",
            "target",
            sampled_words,
            "source",
            places.alias("places"),
        )


def mix_sources(docs: DataFrame, config: MixConfig) -> Mix:
    """Sample whole documents to bring each ``source`` as close to its target as their sizes allow.

    The sample depends only on the rows and the config, not on row order or partitioning. A null
    source is treated as a separate source. Null and empty texts have size 0 and are never sampled,
    and long texts are never truncated. Duplicate rows all count and are sampled together, and ids
    may be null. Ties between documents that would fill the gap to a target equally well are broken
    by the seeded order. Empty input produces an empty mix.
    """
    size = regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("long").alias("size")
    sizes = stored(docs.select(document_key("source"), "doc_id", "source", size))
    totals = sizes.groupBy("source").sum("size").take(config.max_sources + 1)
    if len(totals) > config.max_sources:
        raise ValueError(f"there are more than {config.max_sources} sources")
    totals = dict(sorted(totals, key=lambda row: (row[0] is None, row[0])))
    target_words = math.ceil(config.volume * sum(totals.values()))
    block_words = max(config.block_words, math.ceil(target_words / _MAX_BLOCKS))
    num_shards = max(config.min_shards, math.ceil(target_words / config.shard_words))

    plan_table = _build_mix_plan(totals, config, block_words)
    plan = docs.sparkSession.createDataFrame(plan_table)
    block_shards = stored(
        assign_blocks_to_shards(
            docs.sparkSession, plan_table["quota"].to_numpy(), num_shards, config.seed
        )
    )
    draws = shuffle_hash_join(
        _assign_documents_to_blocks(sizes, plan, block_words, config.seed),
        block_shards,
        ["number", "block"],
    )
    sort_key = xxhash64(lit(config.seed), "key", "block").alias("order")
    return Mix(docs, sizes, plan, stored(draws.select("key", "shard", sort_key)))


def capped_targets(
    sizes: Sequence[int], weights: Sequence[float], budget: Fraction, max_epochs: int
) -> list[Fraction]:
    """Allocate a budget by weight, capping sources at ``max_epochs`` and redistributing excess."""
    shares = {
        index: Fraction(weight) for index, weight in enumerate(weights) if weight > 0
    }
    targets = [Fraction(0)] * len(sizes)
    remaining_weight = sum(shares.values())
    for index in sorted(shares, key=lambda index: sizes[index] / shares[index]):
        cap = Fraction(max_epochs * sizes[index])
        targets[index] = min(budget * shares[index] / remaining_weight, cap)
        budget -= targets[index]
        remaining_weight -= shares[index]
    return targets


def _build_mix_plan(
    totals: Mapping[str | None, int], config: MixConfig, block_words: int
) -> pa.Table:
    """Compute each source's block quota and its target as full ``epochs`` plus ``rest`` words."""
    sizes = list(totals.values())
    if isinstance(config.weights, Mapping):
        weights = [config.weights.get(source, 0) for source in totals]
    else:
        weights = [weight for weight, _ in zip(cycle(config.weights), totals)]
    budget = Fraction(config.volume) * sum(sizes)
    targets = capped_targets(sizes, weights, budget, config.max_epochs)
    source_size = np.array(sizes, np.int64)
    rounded_targets = np.array([round(target) for target in targets], np.int64)
    epochs, remainder = np.divmod(rounded_targets, np.maximum(source_size, 1))
    epoch_blocks = -(-source_size // block_words)
    return pa.table(
        {
            "source": pa.array(list(totals), pa.string()),
            "number": np.arange(len(sizes)),
            "source_size": source_size,
            "target": np.array(targets, float),
            "source_start": np.array(list(accumulate(sizes, initial=0))[:-1], np.int64),
            "epochs": epochs,
            "rest": remainder,
            "epoch_blocks": epoch_blocks,
            "quota": epochs * epoch_blocks - (-remainder // block_words),
        }
    )


def _assign_documents_to_blocks(
    sizes: DataFrame, plan: DataFrame, block_words: int, seed: int
) -> DataFrame:
    """Return the ``key`` of each document in each ``block`` of each source ``number``'s quota.

    A document belongs to the block where it starts. The final, partial epoch includes the documents
    that fit, plus the remaining document that best fills the gap to the target.
    """
    word_counts = (
        sizes.filter("size > 0")
        .groupBy("key", "source")
        .agg(F.sum("size").alias("words"))
    )
    with_plan = skew_aware_join(
        word_counts, broadcast(plan), "source", nulls_match=True
    )
    shuffled = with_plan.withColumn("place", xxhash64(lit(seed), "key"))
    with_offsets = with_running_total(
        shuffled, ["number", "place", "key"], "words", "through"
    )
    with_offsets = with_offsets.withColumn(
        "start", expr("through - words - source_start")
    )
    fits_remainder = expr("start + words <= rest")
    num_epochs = col("epochs") + fits_remainder.cast("long")
    doc_epochs = with_offsets.filter(num_epochs > 0).withColumn(
        "epoch", explode(sequence(lit(1), num_epochs))
    )
    block = expr(f"(epoch - 1) * epoch_blocks + start div {block_words}").alias("block")

    gaps = (
        with_offsets.filter(~fits_remainder)
        .groupBy("number")
        .agg(F.max(expr("rest - start")).alias("gap"))
    )
    abs_error = F.abs(col("words") - col("gap"))
    best_fit_docs = (
        with_offsets.filter(~fits_remainder)
        .join(broadcast(gaps), "number")
        .filter(abs_error < col("gap"))
        .groupBy("number", (col("quota") - 1).alias("block"))
        .agg(F.min(struct(abs_error, "place", "key"))["key"].alias("key"))
    )
    return doc_epochs.select("number", block, "key").union(best_fit_docs)


def compute_shard_allocation(
    quotas: np.ndarray, num_shards: int, shard: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the per-source block counts allocated to all preceding shards and to this shard.

    Each tree node seeds its own draw, so all shards below it compute the same split.
    """
    total_blocks = int(quotas.sum())
    block_offsets = np.zeros_like(quotas)
    low = 0
    high = num_shards
    while high - low > 1:
        middle = (low + high) // 2
        left_capacity = (
            total_blocks * middle // num_shards - total_blocks * low // num_shards
        )
        left_quotas = np.random.default_rng(
            [seed, low, high]
        ).multivariate_hypergeometric(quotas, left_capacity)
        if shard < middle:
            quotas, high = left_quotas, middle
        else:
            block_offsets = block_offsets + left_quotas
            quotas = quotas - left_quotas
            low = middle
    return block_offsets, quotas


def assign_blocks_to_shards(
    spark: SparkSession, quotas: np.ndarray, num_shards: int, seed: int
) -> DataFrame:
    """Assign a ``shard`` to each ``block`` within the quota of each source ``number``.

    Shard sizes differ by at most one block. Each shard takes a contiguous range of an affine
    permutation of a source's blocks, so every block is assigned exactly once.
    """
    strides, shifts = np.random.default_rng(seed).integers(
        np.maximum([quotas, quotas], 1)
    )
    while (has_common_factor := np.gcd(strides, np.maximum(quotas, 1)) > 1).any():
        strides += has_common_factor

    def assign_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch["id"].to_pylist():
                block_offsets, counts = compute_shard_allocation(
                    quotas, num_shards, shard, seed
                )
                source_ids = parent_indices(counts)
                positions = concat_ranges(block_offsets, counts)
                block_ids = (
                    strides[source_ids] * positions + shifts[source_ids]
                ) % quotas[source_ids]
                assignments = {
                    "number": source_ids,
                    "block": block_ids,
                    "shard": np.full(len(block_ids), shard),
                }
                yield pa.record_batch(assignments)

    shard_ids = spark.range(num_shards if quotas.any() else 0)
    return shard_ids.mapInArrow(assign_blocks, "number long, block long, shard long")
