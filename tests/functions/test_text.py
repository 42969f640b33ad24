"""Tests for cleaning and parsing names, codes, integers and URLs."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col

from officepulse.functions import text
from tests.support import evaluate

CASES = {
    text.strip_white_space: {"\u00a0\t a  b\u2003\n": "a  b", " ": "", None: None},
    text.name_stem: {
        "Oak (East) (Old)": "Oak",
        " Elm\u00a0": "Elm",
        "(Annex)": "",
        None: None,
    },
    text.clean_name: {" Elm, Ash, ": "Elm Ash", ",": ""},
    text.split_codes: {"1|2|1": ["1", "2"], "1|": ["1", ""], None: []},
    text.is_subsidiary: {"10/5|10/5-1": True, "10/5": False},
    text.page_of: {"/a//?x/": "/a", "/a#b?c": "/a", "///": "", "/A/%20": "/A/%20"},
    text.words: {"My fiancée's RENT, £240": ["my", "fiancée", "s", "rent"]},
    text.parse_integer: {
        **{"007": 7, "-0": 0, "9" * 18: 10**18 - 1},
        **dict.fromkeys(["9" * 19, "+5", " 5", "5\n", "1.0", "٥", "-", ""]),
    },
}


@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
def test_text_function_returns_expected_values(spark, function):
    cases = CASES[function]
    assert evaluate(spark, function(col("text")), "text string", cases) == list(
        cases.values()
    )


def test_alias_code_replaces_only_exact_matches(spark):
    aliased = text.alias_code(col("cell"), {"10/1": "TRUNK", "10/2": None})
    cells = ["10/1", "10/1|10/3", "10/2", None]
    assert evaluate(spark, aliased, "cell string", cells) == [
        "TRUNK",
        "10/1|10/3",
        None,
        None,
    ]


def test_strip_handles_long_internal_whitespace(spark):
    expected = "a" + " " * 500_000 + "b"
    assert evaluate(
        spark, text.strip_white_space(col("t")), "t string", [f"{expected} "]
    ) == [expected]
