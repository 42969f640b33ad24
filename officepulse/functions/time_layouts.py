"""Strict parsing of timestamps in multiple formats, normalized to UTC.

A layout is a format pattern such as ``d MMMM yyyy h:mm[:ss] a XX``, built from these fields:

===============  ==========================================================================
yyyy             year
MM, dd, HH, hh   two-digit month, day, hour (0-23) or hour (1-12)
M, d, H, h       as above, with one or two digits
MMM, MMMM        three-letter or full English month name, case-insensitive
mm, ss           minute and second
S to SSSSSSSSS   fractional seconds of up to that many digits, at microsecond precision
a                AM or PM, case-insensitive
X, XX, XXX       Z or a UTC offset: +01 or +0130, only +0130, only +01:30. Z aliases XX
===============  ==========================================================================

Single-quoted text and all other characters are literals, and bracketed sections are optional.
Missing time components default to 0, and timestamps without an offset are treated as UTC. Results
do not depend on the session's time zone or time parser policy.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    coalesce,
    concat,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    rpad,
    substring,
    timestamp_add,
    translate,
    when,
)

# The usual timestamp formats in exports.
EXPORT_TIME_LAYOUTS = ("yyyy-MM-dd HH:mm:ss", "MM/dd/yyyy HH:mm:ss")

# Other common English-language formats. Ambiguous numeric dates are parsed month-first.
OTHER_TIME_LAYOUTS = (
    "yyyy-MM-dd'T'HH:mm:ss[.SSSSSSSSS][XXX]",
    "yyyy-MM-dd HH:mm:ss[.SSSSSSSSS][XXX]",
    "d MMMM yyyy HH:mm:ss[ XX]",
    "MMM d, yyyy h:mm[:ss] a",
    "M/d/yyyy h:mm[:ss] a",
)

_MONTHS = (
    *("january", "february", "march", "april", "may", "june"),
    *("july", "august", "september", "october", "november", "december"),
)
_SHORT_MONTHS = [name[:3] for name in _MONTHS]
_MAX_OFFSET_MINUTES = 18 * 60

# Maps each layout field to its timestamp component and the regex it must match.
_FIELDS = {
    "yyyy": ("year", r"(?!0000)\d{4}"),
    "M": ("month", r"\d\d?"),
    "MM": ("month", r"\d\d"),
    "MMM": ("month", f"(?i:{'|'.join(_SHORT_MONTHS)})"),
    "MMMM": ("month", f"(?i:{'|'.join(_MONTHS)})"),
    "d": ("day", r"\d\d?"),
    "dd": ("day", r"\d\d"),
    "H": ("hour", r"\d\d?"),
    "HH": ("hour", r"\d\d"),
    "h": ("hour", "1[0-2]|0?[1-9]"),
    "hh": ("hour", "1[0-2]|0[1-9]"),
    "mm": ("minute", r"\d\d"),
    "ss": ("second", r"\d\d"),
    **{"S" * digits: ("fraction", rf"\d{{1,{digits}}}") for digits in range(1, 10)},
    "a": ("half", "(?i:[ap]m)"),
    "X": ("offset", r"Z|[-+]\d\d(?:[0-5]\d)?"),
    "XX": ("offset", r"Z|[-+]\d\d[0-5]\d"),
    "XXX": ("offset", r"Z|[-+]\d\d:[0-5]\d"),
    "Z": ("offset", r"Z|[-+]\d\d[0-5]\d"),
}
_FIELD_LETTERS = {field[0] for field in _FIELDS}
_TOKEN = re.compile(r"'[^']*'|([A-Za-z])\1*|.", re.DOTALL)


def parse_timestamp(
    text: Column, layouts: Sequence[str] = EXPORT_TIME_LAYOUTS
) -> Column:
    """Parse with the first layout that matches exactly and gives a valid timestamp, else null."""
    variants = (
        tokens
        for layout in layouts
        for tokens in _expand_optional_parts([t[0] for t in _TOKEN.finditer(layout)])
    )
    return coalesce(*(_parse_with_layout(text, tokens) for tokens in variants))


def detect_layout(text: Column, layouts: Sequence[str]) -> Column:
    """Return the layout that :func:`parse_timestamp` would use, or null if none matches."""
    return coalesce(
        *(when(parse_timestamp(text, [fmt]).isNotNull(), fmt) for fmt in layouts)
    )


def _expand_optional_parts(tokens: list[str]) -> Iterator[list[str]]:
    """Yield layout variants with and without each optional section. Sections may be nested."""
    if "[" not in tokens and "]" not in tokens:
        yield tokens
        return
    end = tokens.index("]") if "]" in tokens else 0
    if "[" not in tokens[:end]:
        raise ValueError(
            f"the brackets of the time layout {''.join(tokens)!r} do not match"
        )
    start = end - tokens[end::-1].index("[")
    for section in (tokens[start + 1 : end], []):
        yield from _expand_optional_parts(tokens[:start] + section + tokens[end + 1 :])


def _get_layout_fields(tokens: list[str]) -> dict[str, str]:
    """Validate a layout and map each timestamp component to its field, in layout order."""
    field_tokens = [token for token in tokens if token[0] in _FIELD_LETTERS]
    fields = {_FIELDS[token][0]: token for token in field_tokens if token in _FIELDS}
    if len(fields) < len(field_tokens):
        error = "has an unknown or repeated field"
    elif not {"year", "month", "day"} <= fields.keys():
        error = "lacks the year, month or day"
    elif ("half" in fields) != fields.get("hour", "").startswith("h"):
        error = "needs both an hour from 1 to 12 and AM or PM, or neither"
    else:
        return fields
    raise ValueError(f"the time layout {''.join(tokens)!r} {error}")


def _parse_with_layout(text: Column, tokens: list[str]) -> Column:
    """Rewrite a matching string in canonical form and cast it, so Spark validates the date."""
    fields = _get_layout_fields(tokens)
    regexes = (
        f"({_FIELDS[t][1]})" if t in _FIELDS else re.escape(t[1:-1] or t[0])
        for t in tokens
    )
    pattern = rf"\A{''.join(regexes)}\z"
    groups = {part: index for index, part in enumerate(fields, start=1)}

    def reformat(template: str) -> Column:
        defaults = dict.fromkeys(("hour", "minute", "second", "fraction"), "0")
        replacement = template.format_map(
            defaults | {part: f"${n}" for part, n in groups.items()}
        )
        return regexp_replace(text, pattern, replacement)

    def extract(part: str) -> Column:
        return lower(regexp_extract(text, pattern, groups[part]))

    day_time_fmt = "-{day} {hour}:{minute}:{second}.{fraction}"
    if fields["month"].startswith("MMM"):
        month = array_position(lit(_SHORT_MONTHS), substring(extract("month"), 1, 3))
        canonical = concat(
            reformat("{year}-"), month.cast("string"), reformat(day_time_fmt)
        )
    else:
        canonical = reformat("{year}-{month}" + day_time_fmt)
    timestamp = canonical.try_cast("timestamp_ntz")
    if "half" in fields:
        am_pm_shift = (extract("half") == "pm").cast("int") - (
            extract("hour") == "12"
        ).cast("int")
        timestamp = timestamp_add("HOUR", 12 * am_pm_shift, timestamp)
    if "offset" in fields:
        timestamp = timestamp_add(
            "MINUTE", -_offset_minutes(extract("offset")), timestamp
        )
    return when(text.rlike(pattern), timestamp)


def _offset_minutes(offset: Column) -> Column:
    """Convert a UTC offset to signed minutes, or null if it is out of range."""
    digits = rpad(translate(offset, "z+-:", ""), 4, "0")
    minutes = 60 * substring(digits, 1, 2).cast("int") + substring(digits, 3, 2).cast(
        "int"
    )
    sign = when(offset.startswith("-"), -1).otherwise(1)
    return when(minutes <= _MAX_OFFSET_MINUTES, sign * minutes)
