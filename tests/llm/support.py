"""Small synthetic corpora and naive reference implementations of the corpus operators."""

from __future__ import annotations

import re
import zlib
from collections.abc import Mapping, Sequence
from itertools import combinations
from pathlib import Path
from random import Random
from string import ascii_lowercase

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from officepulse.definitions import definition
from tests.support import create_df

# The increment of the SplitMix64 generator.
GOLDEN_GAMMA = 0x9E3779B97F4A7C15

# Column names the operators use internally, for testing name collisions.
CLASHING_COLUMNS = (
    "key row hash kept score size target label component node lines removed words guess strength "
    "n_words shard order quality toxic stratum ids first count a.b term query batch doc_no "
    "fingerprint word offset anchor matches steps groups".split()
)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add columns with colliding names that operators must ignore and preserve."""
    return df.select("*", *(lit("extra").alias(name) for name in CLASHING_COLUMNS))


def documents(spark: SparkSession, rows: Sequence[Sequence]) -> DataFrame:
    """Create a DataFrame of doc_id, text and optional lang and source, plus clashing columns."""
    schema = "doc_id long, text string, lang string, source string"
    return with_clashing_columns(create_df(spark, schema, list(rows)))


def create_labels_df(
    spark: SparkSession, label_col: str, rows: Sequence[Sequence]
) -> DataFrame:
    """Create a labels DataFrame with a dummy text column that must not be read as document text."""
    return create_df(spark, f"doc_id long, {label_col} int", list(rows)).withColumn(
        "text", lit("extra")
    )


def prose(rng: Random, num_words: int, alphabet: str = ascii_lowercase) -> str:
    """Generate a string of random space-separated words."""
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 9))) for _ in range(num_words)
    )


def split_words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def is_held_out(doc_id: int) -> bool:
    """Return whether the document is held out from model training."""
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def splitmix64_finalize(value: int) -> int:
    """Apply the SplitMix64 finalizer."""
    value %= 2**64
    for shift, multiplier in (
        (30, 0xBF58476D1CE4E5B9),
        (27, 0x94D049BB133111EB),
        (31, 1),
    ):
        value = (value ^ value >> shift) * multiplier % 2**64
    return value


def word_hash(word: bytes) -> int:
    """Hash a word in eight-byte chunks."""
    chunks = (
        (word[offset : offset + 8], len(word) - offset)
        for offset in range(0, len(word), 8)
    )
    values = (
        (int.from_bytes(chunk.rjust(8, b"\0"), "little"), remaining)
        for chunk, remaining in chunks
    )
    return (
        sum(
            splitmix64_finalize(splitmix64_finalize(value) + remaining * GOLDEN_GAMMA)
            for value, remaining in values
        )
        % 2**64
    )


def windows(items: Sequence, width: int) -> set[tuple]:
    """Return the set of shingles in a sequence."""
    starts = range(max(len(items) - width + 1, 1) if items else 0)
    return {tuple(items[start : start + width]) for start in starts}


def reference_components(sets: Mapping, threshold_percent: int) -> dict:
    """Map each key to the smallest key in its connected component, by all-pairs Jaccard similarity."""
    components = {key: key for key in sets}
    for (key_a, a), (key_b, b) in combinations(sets.items(), 2):
        if (
            a
            and components[key_a] != components[key_b]
            and 100 * len(a & b) >= threshold_percent * len(a | b)
        ):
            low, high = sorted([components[key_a], components[key_b]])
            components = {
                key: low if label == high else label
                for key, label in components.items()
            }
    return components


def run_reference_sql(query_name: str, data_dir: Path) -> pa.Table:
    """Run a query's SQL definition in DuckDB and return the result."""
    with duckdb.connect() as conn:
        for table in ("documents", "benchmark"):
            conn.read_parquet(str(data_dir / f"{table}.parquet")).create_view(table)
        return conn.sql(definition(query_name)).to_arrow_table()
