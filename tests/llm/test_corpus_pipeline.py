"""Integration tests that run the corpus pipeline stages in sequence."""

from __future__ import annotations

from collections import Counter
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from officepulse.llm.corpus import stored
from officepulse.llm.queries import standard_vocabulary
from tests.llm.support import documents, prose, split_words
from tests.support import collect_sorted_rows

ALPHABETS = {"aa": "aeiklmnst", "bb": "oupqrvwxz", "cc": "абвгдежз"}


def make_corpus() -> list[tuple]:
    """Build 90 documents with a shared footer per language, plus rows the stages should drop."""
    rng, rows = Random(1), []
    footers = {lang: prose(rng, 12, alphabet) for lang, alphabet in ALPHABETS.items()}
    for doc_id, lang in enumerate([*ALPHABETS] * 30):
        body = "\n".join(prose(rng, 20, ALPHABETS[lang]) for _ in range(3))
        rows.append((doc_id, f"{body}\n{footers[lang]}", lang, "xyz"[doc_id % 9 // 3]))
    words = split_words(rows[9][1])[:60]
    rewrapped = "\n".join(
        " ".join(words[start : start + 6]) for start in range(0, 60, 6)
    )
    return [
        *rows,
        rows[1],
        *((100, None, None, None), (101, "", "aa", "x"), (102, "12 34", "aa", "x")),
        (103, rows[0][1], "aa", "x"),
        (104, rewrapped, "aa", "x"),
    ]


def test_each_stage_transforms_previous_stage_output(spark):
    docs_df = documents(spark, make_corpus())
    docs_df = docs_df.withColumn("n_chars", docs_df.doc_id)
    input_dtypes, outputs = docs_df.dtypes, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = stored(stage(spark, docs_df, "unused"))
        outputs[name] = docs_df.toArrow()
    id_counts = {
        name: Counter(table["doc_id"].to_pylist()) for name, table in outputs.items()
    }
    assert id_counts["language_id"] == Counter([*range(90), 1, 103, 104])
    assert id_counts["line_dedup"] == Counter([*range(90), 1, 104])
    assert id_counts["near_dedup"] == Counter(range(90))
    for doc_id, text, n_chars in collect_sorted_rows(
        outputs["near_dedup"], "doc_id", "text", "n_chars"
    ):
        assert (len(split_words(text)), n_chars) == (
            72 if doc_id < 3 else 60,
            len(text),
        )
    assert Counter(outputs["source_mixing"]["source"].to_pylist()) == {
        "x": 56,
        "y": 23,
        "z": 11,
    }
    mixed, tokenized = (
        collect_sorted_rows(outputs[name], "doc_id", "text")
        for name in ("source_mixing", "bpe")
    )
    assert tokenized == mixed
    text, token_ids = collect_sorted_rows(outputs["bpe"], "text", "ids")[0]
    assert token_ids == standard_vocabulary().tokenizer().encode(text).ids


def test_preserves_corpus_with_null_languages_and_very_long_text(spark, tmp_path):
    rng = Random(2)
    long_text = "\n".join(prose(rng, 10_000) for _ in range(12))
    texts = [long_text, *(prose(rng, 30) for _ in range(20))]
    null_columns = dict.fromkeys(["lang", "source"], pa.nulls(len(texts), pa.string()))
    table = pa.table({"doc_id": range(len(texts)), "text": texts, **null_columns})
    pq.write_table(table, tmp_path / "documents.parquet")
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    checkpoints_before = set(checkpoint_dir.glob("*/*"))
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert collect_sorted_rows(result_df, "doc_id", "text") == list(enumerate(texts))
    assert len(set(checkpoint_dir.glob("*/*")) - checkpoints_before) == 1


def test_dedup_keeps_only_rewritten_lines_of_near_duplicate(spark):
    rng = Random(3)
    lines = [prose(rng, 40) for _ in range(12)]
    rewritten = prose(rng, 40)
    versions = [lines, [f"{lines[0]} too", *lines[1:]], [rewritten, *lines[1:]]]
    docs_df = documents(spark, enumerate(map("\n".join, versions)))
    for name in ("line_dedup", "near_dedup"):
        docs_df = stored(dict(corpus_pipeline.STAGES)[name](spark, docs_df, "unused"))
    assert collect_sorted_rows(docs_df, "doc_id", "text") == [
        (0, "\n".join(lines)),
        (2, rewritten),
    ]


def test_empty_table_passes_through_all_stages(spark, tmp_path):
    string_fields = dict.fromkeys(["text", "lang", "source"], pa.string())
    schema = pa.schema({"doc_id": pa.int64(), **string_fields, "n_chars": pa.int64()})
    pq.write_table(schema.empty_table(), tmp_path / "documents.parquet")
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert (result_df.columns, result_df.count()) == (
        ["doc_id", "ids", "text", "n_tokens"],
        0,
    )
