"""Ranked lexical search using integer BM25 over a document-sharded inverted index.

Each task indexes its own partition, so no text is shuffled and posting lists stay short even for
the most frequent terms. Each shard evaluates a batch of queries with Block-Max MaxScore, using
corpus-wide weights and bounds, and the per-shard top-k results are merged. A few shards are searched
first to set the score threshold for the rest. Results are identical to exhaustive scoring.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import partial
from itertools import pairwise
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    collect_list,
    count,
    desc,
    explode,
    floor,
    isnotnull,
    isnull,
    lit,
    log,
    monotonically_increasing_id,
    pmod,
    regexp_extract_all,
    row_number,
    sequence,
    shiftright,
    size,
    struct,
    translate,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from officepulse.llm.arrays import (
    byte_strings,
    group_slices,
    is_in_term,
    list_array,
    offsets,
    raw_bytes,
    run_starts,
    slices,
    spans,
)
from officepulse.llm.corpus import (
    stored,
    materialize_with_metrics,
    storing,
    select_texts,
    schema_with_doc_id,
)
from officepulse.llm.postings import BLOCKS, Impacts, PostingLists, compress_lists
from officepulse.operators.joins import skew_aware_join
from officepulse.sources.outputs import get_published_path, publish
from officepulse.sources.storage import StoragePath, escape_glob

SHARD_BYTES = 32 << 20
TERMS_PER_BATCH = 16_384
TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

_SCORING_FILE = "scoring.json"
_OCCURRENCES_PER_CHUNK = 1 << 17
# Shards from one in this many indexing tasks are searched first to seed the score thresholds.
_LEADING_SHARE = 16


@dataclass(frozen=True)
class BM25Scorer:
    """BM25 scorer, given the count of ``documents`` with any term and the total count of ``terms``.

    All arithmetic except the logarithm uses integers, so scores do not depend on summation order.

    Attributes:
        saturation: term frequency saturation (k1), in tenths.
        length_share: document length normalization (b), in percent.
    """

    documents: int
    terms: int
    saturation: int
    length_share: int

    def weight(self, doc_freq: Column) -> Column:
        """Return the IDF weight of a term with the given document frequency."""
        return floor(1000 * log(lit(2.0 * self.documents + 2) / (2 * doc_freq + 1)))

    def impacts(self, lengths: np.ndarray) -> Impacts:
        """Return a function giving a term's score per unit of weight, for these document lengths."""
        scaled_lengths = (
            self.length_share
            * self.documents
            * lengths.astype(object)
            // max(self.terms, 1)
        )
        norms = self.saturation * (
            100 - self.length_share + scaled_lengths.astype(np.int64)
        )
        return (
            lambda positions, term_freqs: 10**9
            * term_freqs
            // (1000 * term_freqs + norms[positions])
        )


@dataclass(frozen=True)
class InvertedIndex:
    """A materialized index that can be reused across searches.

    Attributes:
        lists: one posting list per ``shard`` and ``term``, with its document frequency
            (``holders``), maximum impact (``bound``) and ``blocks``.
        shards: per ``shard``, its ``doc_ids`` in ascending order and their ``lengths`` in terms.
    """

    lists: DataFrame
    shards: DataFrame
    scoring: BM25Scorer

    def save(self, path: str) -> None:
        """Save the index for later applications, replacing the previous one only once complete."""
        spark = self.lists.sparkSession
        scoring_params = asdict(self.scoring)

        def write(staging_path: str) -> None:
            self.lists.write.parquet(f"{staging_path}/lists")
            self.shards.write.parquet(f"{staging_path}/shards")
            (StoragePath(spark.sparkContext, staging_path) / _SCORING_FILE).create_json(
                scoring_params
            )

        with storing(spark):
            publish(spark, path, write)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> InvertedIndex:
        """Load the latest index saved to ``path``. Searching does not need the source documents."""
        index_path = StoragePath(spark.sparkContext, get_published_path(path))
        tables = (
            spark.read.parquet(escape_glob(index_path / name))
            for name in ("lists", "shards")
        )
        return cls(*tables, BM25Scorer(**(index_path / _SCORING_FILE).read_json()))


def build_index(
    docs: DataFrame,
    saturation: int = 12,
    length_share: int = 25,
    shard_bytes: int = SHARD_BYTES,
) -> InvertedIndex:
    """Index every :data:`TERM_PATTERN` match in each full ``text``, with ASCII lowercasing.

    Null and empty texts have no terms and never match. Duplicate rows and null IDs each count as a
    document. A shard holds about ``shard_bytes`` of text, or a single longer text.
    """
    texts = select_texts(docs, "doc_id")
    with storing(docs.sparkSession):
        lengths = (
            texts.select("text")
            .mapInArrow(_count_terms, "length long")
            .where("length > 0")
        )
        totals = lengths.agg(count("*"), zeroifnull(F.sum("length"))).first()
    scoring = BM25Scorer(*totals, saturation, length_share)

    # One task writes both posting lists and shard metadata, so they stay consistent on retries.
    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = StructType.fromDDL(
        f"shard long, term string, holders long, bound long, blocks {BLOCKS}, "
        f"doc_ids array<{id_type}>, lengths array<long>"
    )
    index_partition = partial(
        _index_shards, scoring, shard_bytes, to_arrow_schema(schema)
    )
    index_rows = stored(texts.mapInArrow(index_partition, schema))
    lists = index_rows.where(isnotnull("term")).drop("doc_ids", "lengths")
    # Re-alias the shard column to avoid an ambiguous reference when the two sides are cogrouped.
    shards = index_rows.where(isnull("term")).selectExpr(
        "shard AS shard", "doc_ids", "lengths"
    )
    return InvertedIndex(lists, shards, scoring)


def search(
    index: InvertedIndex,
    queries: DataFrame,
    depth: int = 20,
    terms_per_batch: int = TERMS_PER_BATCH,
) -> DataFrame:
    """Return the top ``depth`` documents per query: ``item_id``, ``rank``, ``doc_id``, ``score``.

    A query is a row with an ``item_id`` and a ``text`` of any length, in which every occurrence of
    a term counts. Only positive scores are returned, so a null or empty text or an empty index
    gives no results. Ties are broken by ascending ``doc_id``, nulls last. Each row is evaluated
    independently, even if it is a duplicate or its ID is null.

    Args:
        terms_per_batch: approximate number of query terms one task evaluates against one shard.
    """
    lowercase_text = translate("text", ascii_uppercase, ascii_lowercase)
    tokenized_queries, metrics = materialize_with_metrics(
        select_texts(queries, "item_id").select(
            "item_id",
            monotonically_increasing_id().alias("query"),
            regexp_extract_all(lowercase_text, lit(TERM_PATTERN), 0).alias("terms"),
        ),
        terms=F.sum(size("terms")),
    )
    batches = math.ceil((metrics["terms"] or 1) / terms_per_batch)
    tokenized_queries = tokenized_queries.withColumn(
        "batch", pmod(F.hash("query"), lit(batches))
    )
    query_terms = _weight_query_terms(index, tokenized_queries)
    is_seed_shard = shiftright("shard", 32) % _LEADING_SHARE == 0
    seed_hits = _top_k_per_shard(
        index, is_seed_shard, query_terms.withColumn("floor", lit(0)), batches, depth
    )
    seed_hits = stored(_merge_top_k(seed_hits, depth))
    # Subtract 1 because a document that ties the k-th score may still rank higher on doc_id.
    thresholds = seed_hits.where(col("rank") == depth).selectExpr(
        "query", "score - 1 AS floor"
    )
    terms_with_threshold = skew_aware_join(
        query_terms, thresholds, "query", "left"
    ).fillna({"floor": 0})
    remaining_hits = _top_k_per_shard(
        index, ~is_seed_shard, terms_with_threshold, batches, depth
    )
    merged = _merge_top_k(remaining_hits.unionByName(seed_hits.drop("rank")), depth)
    return skew_aware_join(merged, tokenized_queries, "query").select(
        "item_id", "rank", "doc_id", "score"
    )


def _weight_query_terms(
    index: InvertedIndex, tokenized_queries: DataFrame
) -> DataFrame:
    """Return each ``term`` of each ``query`` with its query ``weight`` and corpus-wide ``bound``."""
    terms = tokenized_queries.select("batch", "query", explode("terms").alias("term"))
    term_stats = (
        skew_aware_join(
            index.lists, stored(terms.select("term").distinct()), "term", "left_semi"
        )
        .groupBy("term")
        .agg(
            index.scoring.weight(F.sum("holders")).alias("weight"),
            F.max("bound").alias("bound"),
        )
    )
    return stored(
        skew_aware_join(terms, term_stats.where("weight > 0"), "term")
        .groupBy("batch", "query", "term", "bound")
        .agg(F.sum("weight").alias("weight"))
    )


def _top_k_per_shard(
    index: InvertedIndex,
    shard_filter: Column,
    query_terms: DataFrame,
    batches: int,
    depth: int,
) -> DataFrame:
    """Return the top hits per selected shard, shuffling a posting list once per batch that uses it."""
    term_queries = collect_list(struct("query", "weight", "bound", "floor")).alias(
        "uses"
    )
    queries_by_term = stored(query_terms.groupBy("batch", "term").agg(term_queries))
    lists = skew_aware_join(
        index.lists.where(shard_filter).drop("holders", "bound"),
        queries_by_term,
        "term",
    )
    batch_ids = explode(sequence(lit(0), lit(batches - 1)))
    shards = index.shards.where(shard_filter).withColumn("batch", batch_ids)
    schema = schema_with_doc_id(
        shards.selectExpr("doc_ids[0] AS doc_id"), "query long, score long"
    )
    cogrouped = lists.groupBy("shard", "batch").cogroup(
        shards.groupBy("shard", "batch")
    )
    return cogrouped.applyInArrow(partial(_search_shard, index.scoring, depth), schema)


def _merge_top_k(hits: DataFrame, depth: int) -> DataFrame:
    window = Window.partitionBy("query").orderBy(
        desc("score"), asc_nulls_last("doc_id")
    )
    return hits.withColumn("rank", row_number().over(window)).where(
        col("rank") <= depth
    )


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in slices(batches):
        data, bounds = raw_bytes(chunk["text"])
        yield pa.record_batch({"length": spans(is_in_term(data), bounds)[2]})


def _extract_terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    data, bounds = raw_bytes(pc.ascii_lower(texts))
    term_mask = is_in_term(data)
    _, sizes, counts = spans(term_mask, bounds)
    return byte_strings(data[term_mask], sizes), counts


def _index_shards(
    scoring: BM25Scorer,
    shard_bytes: int,
    schema: pa.Schema,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    first_shard = TaskContext.get().partitionId() << 32
    for shard, chunks in enumerate(group_slices(batches, shard_bytes), first_shard):
        for batch in _index_shard(chunks, scoring):
            arrays = dict(
                zip(batch.column_names, batch.columns), shard=np.full(len(batch), shard)
            )
            columns = [
                arrays.get(field.name, pa.nulls(len(batch), field.type))
                for field in schema
            ]
            yield pa.record_batch(columns, schema=schema)


def _index_shard(
    chunks: list[pa.RecordBatch], scoring: BM25Scorer
) -> Iterator[pa.RecordBatch]:
    """Yield the shard's document metadata row, followed by its posting lists sorted by term."""
    terms, lengths = zip(*(_extract_terms(chunk["text"]) for chunk in chunks))
    terms, lengths = pa.concat_arrays(terms).dictionary_encode(), np.concatenate(
        lengths
    )
    ids = pa.concat_arrays([chunk["doc_id"] for chunk in chunks])
    id_order, term_order = (
        pc.sort_indices(values).to_numpy() for values in (ids, terms.dictionary)
    )
    metadata = {"doc_ids": ids.take(id_order), "lengths": lengths[id_order]}
    yield pa.record_batch(
        {name: list_array(column, [len(ids)]) for name, column in metadata.items()}
    )

    occurrences = np.argsort(term_order)[terms.indices.to_numpy()] * len(ids)
    occurrences += np.repeat(np.argsort(id_order), lengths)
    occurrences.sort()
    impacts = scoring.impacts(metadata["lengths"])
    chunk_starts = np.unique(
        np.searchsorted(
            occurrences, occurrences[::_OCCURRENCES_PER_CHUNK] // len(ids) * len(ids)
        )
    )
    for start, end in pairwise([*chunk_starts, len(occurrences)]):
        posting_starts = start + np.flatnonzero(run_starts(occurrences[start:end]))
        term_ids, positions = np.divmod(occurrences[posting_starts], len(ids))
        doc_freqs = np.bincount(term_ids - term_ids[0])
        blocks = compress_lists(
            doc_freqs, positions, np.diff(posting_starts, append=end), impacts
        )
        block_maxima = blocks.values.field("maximum").to_numpy()
        list_starts = blocks.offsets.to_numpy()[:-1]
        chunk_terms = terms.dictionary.take(
            term_order[term_ids[offsets(doc_freqs)[:-1]]]
        ).view(pa.string())
        bound = np.maximum.reduceat(block_maxima, list_starts)
        yield pa.record_batch(
            {
                "term": chunk_terms,
                "holders": doc_freqs,
                "bound": bound,
                "blocks": blocks,
            }
        )


def _search_shard(
    scoring: BM25Scorer, depth: int, lists: pa.Table, shard: pa.Table
) -> pa.Table:
    """Return the shard's top hits for each query in the ``uses`` column of ``lists``."""
    ids = shard["doc_ids"][0].values
    lengths = shard["lengths"][0].values.to_numpy()
    postings = PostingLists(
        lists["blocks"].combine_chunks(), len(ids), scoring.impacts(lengths)
    )
    query_terms = lists["uses"].combine_chunks()
    list_indices = query_terms.value_parent_indices().to_numpy()
    queries, weights, bounds, thresholds = (
        field.to_numpy() for field in query_terms.flatten().flatten()
    )
    order, hits = np.argsort(queries), []
    for start, end in pairwise(
        [*np.flatnonzero(run_starts(queries[order])), len(order)]
    ):
        rows = order[start:end]
        top_k = postings.best(
            list_indices[rows], weights[rows], bounds[rows], depth, thresholds[rows[0]]
        )
        hits += [(position, queries[rows[0]], score) for position, score in top_k]
    positions, query_ids, scores = np.array(hits, np.int64).reshape(-1, 3).T
    return pa.table(
        {"doc_id": ids.take(positions), "query": query_ids, "score": scores}
    )
