"""Tests for the helpers that reduce shuffle size in the corpus operators."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import xxhash64

from officepulse.llm.corpus import (
    DEFAULT_FILTER_WORDS,
    FILTER_WORDS_SETTING,
    join_with_prefilter,
    prefilter_by_hash,
)
from officepulse.llm.similarity import _RunCodec
from tests.support import get_final_plan, collect_sorted_rows, settings


@pytest.mark.parametrize(
    ("words", "most_passing"), [(DEFAULT_FILTER_WORDS, 501), ("2", 5000)]
)
def test_prefilter_has_no_false_negatives_even_when_saturated(
    spark, words, most_passing
):
    df = spark.range(5000).withColumn("hash", xxhash64("id"))
    matching_df = df.filter("id % 10 = 0")
    with settings(spark, {FILTER_WORDS_SETTING: words}):
        candidates_df = prefilter_by_hash(df, matching_df.select("hash"), "hash")
    assert {*collect_sorted_rows(matching_df)} <= {
        *collect_sorted_rows(candidates_df)
    } and candidates_df.count() <= most_passing
    assert get_final_plan(candidates_df).count("Exchange hashpartitioning") == 1
    assert collect_sorted_rows(
        join_with_prefilter(df, matching_df.select("hash"), "hash")
    ) == collect_sorted_rows(matching_df)


@pytest.mark.parametrize("marker_bytes", [2, 5, 8])
def test_packing_band_keys_preserves_shard_upper_32_bits_and_marker(marker_bytes):
    keys, markers = np.random.default_rng(0).integers(-(2**63), 2**63 - 1, (2, 2000))
    markers = (markers.view(np.uint64) >> np.uint64(64 - 8 * marker_bytes)).view(
        np.int64
    )
    codec = _RunCodec(shards=300, marker_bytes=marker_bytes)
    packed = pa.table(codec.pack(np.column_stack([keys, markers])))
    unpacked = [
        (shard, *entry)
        for row_index, shard in enumerate(packed["shard"].to_pylist())
        for entry in codec.unpack(packed.slice(row_index, 1))
    ]
    assert sorted(unpacked) == sorted(zip(keys % 300, keys >> 32 << 32, markers))
