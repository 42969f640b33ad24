"""Helpers for embedding small Python collections in a query plan as literals."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import from_json, lit, try_element_at

STRING_ARRAY_TYPE = "array<string>"


def typed_literal(value: object, data_type: str) -> Column:
    """Build a typed literal from a nested list or dict, which may be empty or contain nulls."""
    return from_json(lit(json.dumps(value, default=str)), data_type)


def is_one_of(value: Column, choices: Iterable[object]) -> Column:
    """Check whether a value is in ``choices``, returning false rather than null for null input."""
    return value.isNotNull() & value.isin(list(choices))


def map_lookup(key: Column, mapping: Mapping[str, str | None]) -> Column:
    """Look up a key in ``mapping``, returning null if it is missing."""
    return try_element_at(typed_literal(dict(mapping), "map<string,string>"), key)
