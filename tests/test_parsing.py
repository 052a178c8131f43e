"""Test date and amount parsing against Python reference implementations of the feed format rules."""

import re
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st

from claimtally.functions.parsing import parse_column
from tests.support import settings

_WHITESPACE = " \t\n\r\f\v"

DATE_CASES = {
    "2024-03-14": date(2024, 3, 14),
    " 2024-3-4\n": date(2024, 3, 4),
    "2024-03": date(2024, 3, 1),
    "2024": date(2024, 1, 1),
    "2024-02-29T23:59:59-08:00": date(2024, 2, 29),
    "2024-03-14 any tail 5": date(2024, 3, 14),
    "2023-02-29": None,
} | dict.fromkeys(
    [
        "03/14/2024",
        "20240314",
        "2024-03-14x",
        "2024-",
        "2024-03-14\0",
        "-024-1-1",
        "",
        None,
    ]
)

AMOUNT_CASES = {
    "1.005": Decimal("1.01"),
    "-1.005": Decimal("-1.01"),
    " +.5\t": Decimal("0.50"),
    "7.": Decimal("7.00"),
    "12345E-2": Decimal("123.45"),
    "1e-999999999": Decimal("0.00"),
    "0e999999999": Decimal("0.00"),
    "0" * 50 + "1": Decimal("1.00"),
    "9" * 16: Decimal("9" * 16),
} | dict.fromkeys(
    [
        "9" * 16 + ".995",
        "1e999999999",
        "$5",
        "1,200.00",
        "1d",
        "NaN",
        "1\u06632",
        "\x015",
        ".",
        "",
        None,
    ]
)


def _parse_values(spark, texts, sql_type):
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    return [row[0] for row in df.select(parse_column("text", sql_type)).collect()]


def _reference_parse_date(text):
    match = re.fullmatch(
        r"(\d{4})(?:-(\d\d?)(?:-(\d\d?)(?:[T ].*)?)?)?",
        text.strip(_WHITESPACE),
        re.ASCII | re.DOTALL,
    )
    try:
        return match and date(*map(int, match.groups("1")))
    except ValueError:
        return None


def _reference_parse_amount(text):
    if not re.fullmatch(
        r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", text.strip(_WHITESPACE), re.ASCII
    ):
        return None
    amount = Decimal(text)
    return (
        amount.quantize(Decimal("0.01"), ROUND_HALF_UP)
        if amount.copy_abs() < Decimal("9" * 16 + ".995")
        else None
    )


def _string_lists_strategy(*token_choices):
    return st.lists(
        st.tuples(*map(st.sampled_from, token_choices)).map("".join),
        min_size=100,
        max_size=200,
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    ("sql_type", "expected"), [("date", DATE_CASES), ("decimal(18,2)", AMOUNT_CASES)]
)
def test_parses_known_formats(spark, ansi, sql_type, expected):
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert (
            dict(zip(expected, _parse_values(spark, expected, sql_type), strict=True))
            == expected
        )


_PADDING = ["", "", " ", "\t", "\x1f", "\xa0"]
_DATE_PARTS = ["-2", "-02", "-12", "-30", "-0", "-002", "-", "/1", ""]


@examples(max_examples=10, deadline=None, database=None)
@given(
    _string_lists_strategy(
        _PADDING,
        ["2024", "1900", "224"],
        _DATE_PARTS,
        _DATE_PARTS,
        ["", "T1", " 1", "x1"],
        _PADDING,
    )
)
def test_date_parsing_matches_reference(spark, texts):
    assert _parse_values(spark, texts, "date") == list(
        map(_reference_parse_date, texts)
    )


@examples(max_examples=10, deadline=None, database=None)
@given(
    _string_lists_strategy(
        _PADDING,
        ["", "-", "+", "--", "/"],
        ["", "0", "12", "9" * 16, "1 2", "1\u06632"],
        ["", ".", ".5", ".995", ".004" + "9" * 40, "..1"],
        ["", "e2", "E-3", "e+30", "e", "f"],
        _PADDING,
    )
)
def test_amount_parsing_matches_reference(spark, texts):
    assert _parse_values(spark, texts, "decimal(18,2)") == list(
        map(_reference_parse_amount, texts)
    )
