"""Document, text, join and materialization helpers shared by all operators."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from contextvars import copy_context
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    concat_ws,
    count,
    getbit,
    isnull,
    lit,
    ltrim,
    make_valid_utf8,
    pmod,
    regexp_replace,
    shiftright,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from officepulse.operators.joins import skew_aware_join
from officepulse.sources.storage import escape_glob
from officepulse.workspace import (
    default_setting,
    materialize,
    materialize_measured,
    parallelism,
    scratch_folder,
    scratch_for_block,
    ensure_parallelism,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Matches any whitespace run except a single space, which is already normalized.
IRREGULAR_SPACE = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"

# Number of 64-bit words in the broadcast bitset, about 25 bytes each. One per lookup key is plenty.
FILTER_WORDS_SETTING = "spark.officepulse.llm.filterWords"
DEFAULT_FILTER_WORDS = str(1 << 20)

# Shuffle files are not needed after materialization, and long texts require small Arrow batches.
_MATERIALIZE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


def read_table(spark: SparkSession, folder: object, name: str) -> DataFrame:
    """Read the table at ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{escape_glob(folder)}/{name}.parquet")


def text_or_empty(column: str = "text") -> Column:
    """Return a text column with nulls replaced by empty strings."""
    return coalesce(column, lit(""))


def collapse_whitespace(text: Column | str) -> Column:
    """Replace each run of whitespace with a single space."""
    return regexp_replace(text, IRREGULAR_SPACE, " ")


def has_word(text: Column | str) -> Column:
    """Check whether a text contains any non-whitespace character."""
    return ltrim(text, lit(" \t\n\v\f\r")) != ""


def select_texts(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select ``extra_cols`` and a non-null, valid UTF-8 ``text`` column."""
    return ensure_parallelism(
        docs.select(*extra_cols, make_valid_utf8(text_or_empty()).alias("text"))
    )


def schema_with_doc_id(docs: DataFrame, ddl: str) -> StructType:
    """Build a schema with the ``doc_id`` field of ``docs`` followed by the fields in ``ddl``."""
    return StructType([docs.schema["doc_id"], *StructType.fromDDL(ddl)])


def document_key(*extra_cols: str) -> Column:
    """Build a non-null key for joining results back to rows, even with null or duplicate ids.

    Rows share a key when their id, text and ``extra_cols`` are all equal.
    """
    return concat_ws(
        ":", "doc_id", F.hex(xxhash64(text_or_empty(), *extra_cols))
    ).alias("key")


def keyed_rows(docs: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the :func:`document_key`, nesting all columns in ``row`` to avoid name collisions."""
    return docs.select(document_key(*extra_cols), struct("*").alias("row"))


def corpus_order(*tiebreakers: str) -> Column:
    """Build the sort key that ranks duplicates: smallest id first, null ids last."""
    return struct(isnull("doc_id").alias("lacks_id"), "doc_id", "key", *tiebreakers)


def shuffle_hash_join(
    rows: DataFrame, build_df: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join wide rows, such as texts, to a narrow ``build_df`` that grows with the corpus.

    The build side is never broadcast, so the plan is the same at any scale. Hashing each of its
    partitions avoids sorting the texts, and skewed keys are split at runtime.
    """
    return skew_aware_join(rows, build_df.hint("shuffle_hash"), on, how)


def prefilter_by_hash(rows: DataFrame, keys_df: DataFrame, on: str) -> DataFrame:
    """Keep ``rows`` whose hash column ``on`` is in ``keys_df``, plus a few false positives.

    The hashes are aggregated into a bitset bounded by :data:`FILTER_WORDS_SETTING`, so it can be
    broadcast and ``rows`` is not shuffled. A fuller bitset only raises the false positive rate.
    """
    num_words = int(
        rows.sparkSession.conf.get(FILTER_WORDS_SETTING, DEFAULT_FILTER_WORDS)
    )
    word = pmod(shiftright(on, 6), lit(num_words))
    bit = pmod(on, lit(64)).cast("int")
    bits = bit_or(call_function("shiftleft", lit(1).cast("long"), bit)).alias("_bits")
    bitset_df = broadcast(keys_df.groupBy(word.alias("_word")).agg(bits))
    candidates_df = (
        rows.withColumn("_word", word)
        .join(bitset_df, "_word")
        .filter(getbit("_bits", bit) == 1)
    )
    return candidates_df.drop("_word", "_bits")


def join_with_prefilter(
    rows: DataFrame, build_df: DataFrame, on: str, *extra_keys: str
) -> DataFrame:
    """Prefilter on the hash ``on`` so a selective :func:`shuffle_hash_join` shuffles fewer rows."""
    return shuffle_hash_join(
        prefilter_by_hash(rows, build_df, on), build_df, [on, *extra_keys]
    )


def stored(rows: DataFrame) -> DataFrame:
    """Materialize rows to the shared scratch folder so that they survive executor loss."""
    with storing(rows.sparkSession):
        return materialize(rows)


def materialize_with_cleanup(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Like :func:`stored`, also releasing the intermediate results that ``compute`` materializes."""
    outer_context = copy_context()
    with scratch_for_block(spark):
        return outer_context.run(stored, compute())


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like :func:`stored`, also computing the named aggregates in the same pass."""
    with storing(rows.sparkSession):
        return materialize_measured(rows, **metrics)


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Like :func:`stored`, also counting the rows in the same pass."""
    materialized_df, metrics = materialize_with_metrics(rows, rows_written=count("*"))
    return materialized_df, metrics["rows_written"]


def materialize_bucketed(rows: DataFrame, key: str) -> DataFrame:
    """Like :func:`stored`, but bucketed so that a join on ``key`` need not shuffle the result.

    Bucketing metadata requires a catalog, so a table is registered and dropped once it is loaded.
    """
    spark = rows.sparkSession
    table_name = f"officepulse_{uuid.uuid4().hex}"
    with storing(spark):
        writer = rows.write.bucketBy(parallelism(spark), key)
        writer.saveAsTable(table_name, "parquet", path=scratch_folder(spark, "buckets"))
    try:
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")


@contextmanager
def storing(spark: SparkSession) -> Iterator[None]:
    """Apply the default Spark settings for materialization within this context."""
    with ExitStack() as stack:
        for name, value in _MATERIALIZE_CONF.items():
            stack.enter_context(default_setting(spark, name, value))
        yield
