"""Cleaning and splitting of names, codes and free text."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    concat,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substring_index,
    transform,
    when,
)

from officepulse.functions.literals import is_one_of, map_lookup

# The lookbehind keeps matching linear-time on strings with long runs of internal whitespace.
_OUTER_WHITE_SPACE = r"(?U)\A\s++|(?<!\s)\s++\z"


def strip_white_space(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace, such as tabs and non-breaking spaces."""
    return regexp_replace(text, _OUTER_WHITE_SPACE, "")


def normalize_text(text: Column) -> Column:
    """Trim and lowercase a string for lenient comparisons."""
    return lower(strip_white_space(text))


def words(text: Column) -> Column:
    """Tokenize text into lowercase words (runs of letters), preserving order."""
    return regexp_extract_all(lower(text), lit(r"[\p{L}\p{M}]+"), 0)


def parse_integer(text: Column) -> Column:
    """Parse an optional minus sign and 1 to 18 ASCII digits as an integer, or return null."""
    return when(text.rlike(r"\A-?[0-9]{1,18}\z"), text.try_cast("bigint"))


def name_stem(name: Column) -> Column:
    """Strip the parenthesized branch from an office name: ``Oak (East)`` becomes ``Oak``."""
    return strip_white_space(substring_index(name, "(", 1))


def clean_name(name: Column) -> Column:
    """Remove commas and surrounding whitespace from a manually entered office name."""
    return strip_white_space(replace(name, lit(",")))


def split_codes(cell: Column) -> Column:
    """Split a cell into distinct codes (empty if null). Merged offices delimit codes with ``|``."""
    return coalesce(array_distinct(split(cell, r"\|")), array())


def alias_code(cell: Column, aliases: Mapping[str, str | None]) -> Column:
    """Replace an entire code cell with its alias, if it has one."""
    return when(is_one_of(cell, aliases), map_lookup(cell, aliases)).otherwise(cell)


def is_subsidiary(cell: Column) -> Column:
    """Check whether a code cell contains a hyphen, which marks a subsidiary service."""
    return cell.contains("-")


def tag_with_kind(kind: str, values: Column) -> Column:
    """Prefix each array element with ``kind`` so that names and codes cannot collide."""
    return transform(values, lambda text: concat(lit(f"{kind}:"), text))


def page_of(url: Column) -> Column:
    """Strip the query string, fragment and trailing slashes from a URL."""
    base_url = substring_index(substring_index(url, "?", 1), "#", 1)
    return regexp_replace(base_url, r"(?<!/)/++\z", "")
