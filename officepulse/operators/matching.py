"""Substring and fuzzy name matching, implemented as equi-joins to avoid a cross join."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate, combinations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    concat,
    count,
    explode,
    floor,
    greatest,
    instr,
    least,
    length,
    levenshtein,
    lit,
    octet_length,
    sequence,
    struct,
    substr,
    to_json,
    xxhash64,
)

from officepulse.functions.literals import typed_literal
from officepulse.operators.joins import skew_aware_join, join_exploded_rows
from officepulse.operators.shaping import union_by_name
from officepulse.workspace import (
    materialize,
    materialize_measured,
    repartition_for_explode,
)

# More segments mean more signatures per name, but fewer false positives to verify.
_SEGMENTS_PER_EDIT = 4

# Signatures shared by more reference names than this are refined before generating candidates.
MAX_NAMES_PER_SIGNATURE = 16


def substring_join(
    names_df: DataFrame, name_col: str, stems_df: DataFrame, stem_col: str
) -> DataFrame:
    """Join each row of ``names_df`` once to every row of ``stems_df`` whose stem is in its name.

    Matching is literal and case-sensitive; null matches nothing and an empty stem matches any name.
    Names are exploded only into substrings of the lengths found in ``stems_df``, so cost scales
    with the names and actual matches rather than the cross product. Deduplicate names first.
    """
    row_bytes = octet_length(to_json(struct(*stems_df.columns)))
    lengths, stem_bytes = stems_df.agg(
        collect_set(length(stem_col)), F.sum(row_bytes)
    ).first()
    last_start = length(name_col) - col("_length") + 1
    substrings_df = (
        repartition_for_explode(names_df)
        .withColumn("_length", explode(typed_literal(sorted(lengths), "array<int>")))
        .filter(last_start >= 1)
        .withColumn("_start", explode(sequence(lit(1), last_start)))
        .withColumn(stem_col, substr(name_col, "_start", "_length"))
        .filter(instr(name_col, col(stem_col)) == col("_start"))
        .drop("_length", "_start")
    )
    return join_exploded_rows(substrings_df, stems_df, stem_col, stem_bytes)


def fuzzy_join(
    names_df: DataFrame,
    name_col: str,
    reference_df: DataFrame,
    reference_col: str,
    max_distance: int,
) -> DataFrame:
    """Return distinct row pairs within ``max_distance`` edits, with their edit ``distance``."""
    return (
        generate_fuzzy_candidates(
            names_df, name_col, reference_df, reference_col, max_distance
        )
        .withColumn("distance", levenshtein(name_col, reference_col, max_distance))
        .filter(col("distance") >= 0)
        .distinct()
    )


def generate_fuzzy_candidates(
    names_df: DataFrame,
    name_col: str,
    reference_df: DataFrame,
    reference_col: str,
    max_distance: int,
) -> DataFrame:
    """Return a superset of the row pairs within ``max_distance`` edits, possibly with duplicates.

    When a reference name is split into segments, *k* edits change at most *k* of them and only
    shift the others. Each reference name gets one signature per choice of *k* omitted segments,
    each input name gets one per choice and possible shift, and the two are joined on signature.

    Names with a long common substring produce a few hot signatures that omit everything else.
    Their edits must be in the omitted segments, so that shorter remainder is hashed the same way,
    until the signature is rare or its names differ in at most *k* characters.
    """
    deltas = product(range(-max_distance, max_distance + 1), repeat=max_distance)
    shifts = [
        list(accumulate(d, initial=0))
        for d in deltas
        if sum(map(abs, d)) <= max_distance
    ]
    names_df = names_df.withColumns({"_signature": lit(0), "_rest": col(name_col)})
    reference_df = reference_df.withColumns(
        {"_signature": lit(0), "_rest": col(reference_col)}
    )
    candidate_dfs = []
    while True:
        probe_df, index_df = _expand_signatures(names_df, shifts), _expand_signatures(
            reference_df, [[0] * (max_distance + 1)]
        )
        hot_keys_df, metrics = materialize_measured(
            index_df.filter(length("_rest") > max_distance)
            .groupBy("_signature")
            .count()
            .filter(col("count") > MAX_NAMES_PER_SIGNATURE),
            signatures=count("*"),
        )
        rare_df = skew_aware_join(index_df, hot_keys_df, "_signature", "left_anti")
        candidate_dfs.append(
            join_exploded_rows(
                probe_df.drop("_rest"), rare_df.drop("_rest"), "_signature"
            )
        )
        if not metrics["signatures"]:
            return union_by_name(*candidate_dfs).drop("_signature")
        names_df, reference_df = (
            materialize(
                skew_aware_join(
                    signatures_df, hot_keys_df, "_signature", "left_semi"
                ).distinct()
            )
            for signatures_df in (probe_df, index_df)
        )


def _expand_signatures(df: DataFrame, shifts: Sequence[Sequence[int]]) -> DataFrame:
    """Refine ``_signature`` and ``_rest`` for each combination of omitted segments and shifts.

    Short strings are split into single characters to avoid unnecessary empty segments.
    """
    max_edits = len(shifts[0]) - 1
    text = col("_rest")
    max_segments = max(_SEGMENTS_PER_EDIT * max_edits, 1)
    layouts = [
        {"cuts": [-1, *omitted, max_segments], "shifts": shift}
        for omitted in combinations(range(max_segments), max_edits)
        for shift in shifts
    ]
    cuts = col("_layout.cuts")
    shift = col("_layout.shifts")
    reference_length = length(text) - shift[max_edits]
    num_segments = least(
        greatest(reference_length, lit(max(max_edits, 1))), lit(max_segments)
    )

    def segment_offset(segment: Column, span: int) -> Column:
        return (
            floor(least(segment, num_segments) * reference_length / num_segments)
            + shift[span]
        )

    def slice_text(start: Column, end: Column) -> Column:
        return substr(text, start + 1, end - start)

    starts = [segment_offset(cuts[span] + 1, span) for span in range(max_edits + 1)]
    ends = [segment_offset(cuts[span + 1], span) for span in range(max_edits + 1)]
    signature = xxhash64(
        "_signature", reference_length, cuts, *map(slice_text, starts, ends)
    )
    remainder = concat(*map(slice_text, ends, starts[1:]))
    layout = explode(
        typed_literal(layouts, "array<struct<cuts:array<int>,shifts:array<int>>>")
    )
    return (
        repartition_for_explode(df)
        .withColumn("_layout", layout)
        .filter((reference_length >= 0) & (cuts[max_edits] < num_segments))
        .withColumns({"_signature": signature, "_rest": remainder})
        .drop("_layout")
    )
