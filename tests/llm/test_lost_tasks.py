"""Tests for operator determinism when tasks fail midway and are retried, as on executor loss."""

from __future__ import annotations

from random import Random

import pytest
from pyspark import TaskContext

from officepulse.llm import bpe
from officepulse.llm.lexical_search import build_index, search
from officepulse.llm.mixing import mix_sources
from officepulse.llm.near_dedup import find_near_copies
from officepulse.llm.queries import STANDARD_MIX_CONFIG, standard_vocabulary
from officepulse.llm.substring_dedup import dedup_substrings
from tests.llm.support import documents, prose
from tests.support import collect_sorted_rows

QUERY_COLUMNS = ("item_id", "text", "source")

# These operators number, pack or sample rows, so a task retry could change their output.
OPERATORS = {
    "encoding": lambda docs: bpe.encode(docs, standard_vocabulary()),
    "mixing": lambda docs: mix_sources(docs, STANDARD_MIX_CONFIG).ledger(),
    "near copies": find_near_copies,
    "search": lambda docs: search(
        build_index(docs, shard_bytes=900), docs.toDF(*QUERY_COLUMNS)
    ),
    "passages": lambda docs: dedup_substrings(docs, min_words=20),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_task_retry_with_reordered_rows_produces_same_output(spark, name):
    def reorder_and_fail_first_attempt(batches):
        for batch in batches:
            yield batch.take(Random().sample(range(len(batch)), len(batch)))
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("executor lost")

    rows = [
        (n, f"{prose(Random(n % 9), 40)} {n}", None, "xyz"[n % 3]) for n in range(40)
    ]
    docs = documents(spark, rows).select("doc_id", "text", "source").repartition(2)
    flaky_df = docs.mapInArrow(reorder_and_fail_first_attempt, docs.schema)
    assert collect_sorted_rows(OPERATORS[name](flaky_df)) == collect_sorted_rows(
        OPERATORS[name](docs)
    )
