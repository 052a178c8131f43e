"""Test fiscal periods, aging buckets, exact rounding and strict JSON parsing."""

from datetime import UTC, date, datetime
from decimal import Decimal
from fractions import Fraction
from math import floor
from random import Random

from pyspark.sql import functions as F

from claimtally.functions.dates import (
    aging_bucket,
    fiscal_period,
    fiscal_quarter,
    fiscal_year,
    utc_date,
)
from claimtally.functions.json_text import (
    json_object,
    preserve_number_literals,
    parse_variant_fields,
    value_type,
)
from claimtally.functions.money import percent
from tests.support import settings


def _apply_to_values(spark, column_fn, sql_type, values):
    df = spark.createDataFrame([(value,) for value in values], f"value {sql_type}")
    return dict(
        zip(
            values,
            (row[0] for row in df.select(column_fn(F.col("value"))).collect()),
            strict=True,
        )
    )


def _record(line):
    return json_object(preserve_number_literals(line))


def _field_types(line):
    return F.transform_values(
        parse_variant_fields(line), lambda _name, value: value_type(value)
    )


def test_fiscal_year_starts_in_july_and_is_labeled_by_end_year(spark):
    expected = {
        date(2024, 6, 30): [2024, 12, 4],
        date(2024, 7, 1): [2025, 1, 1],
        date(2024, 8, 31): [2025, 2, 1],
        date(2024, 12, 31): [2025, 6, 2],
        date(1900, 1, 1): [1900, 7, 3],
        date(9999, 12, 31): [10000, 6, 2],
    }

    def build_fiscal_fields(date_col):
        return F.array(
            fiscal_year(date_col), fiscal_period(date_col), fiscal_quarter(date_col)
        )

    assert _apply_to_values(spark, build_fiscal_fields, "date", expected) == expected


def test_aging_bucket_upper_bounds_are_inclusive(spark):
    expected = {
        -1: "0-30",
        30: "0-30",
        31: "31-60",
        60: "31-60",
        61: "61-90",
        91: "91-120",
        120: "91-120",
        121: "120+",
    }
    assert _apply_to_values(spark, aging_bucket, "int", expected) == expected


def test_utc_date_ignores_session_time_zone(spark):
    timestamps = [
        datetime(2025, 1, 1, 23, 59, 59, 999999, UTC),
        datetime(1969, 12, 31, 23, 59, 59, 500000, UTC),
    ]
    with settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        assert _apply_to_values(spark, utc_date, "timestamp", timestamps) == {
            ts: ts.date() for ts in timestamps
        }


def test_percent_rounds_exact_quotient_once(spark):
    rng = Random(1)
    cents = [
        (rng.randint(-(10**9), 10**9), rng.randint(-(10**6), 10**6)) for _ in range(300)
    ]
    cents += [(1, 20_000), (-1, 20_000), (10**15, 2 * 10**19 + 1), (10**24, 3), (5, 0)]

    def compute_expected_percent(part, whole):
        quotient = Fraction(part * 10_000, whole)
        return Decimal(
            floor(abs(quotient) + Fraction(1, 2)) * (-1 if quotient < 0 else 1)
        ).scaleb(-2)

    amounts = [
        (Decimal(part).scaleb(-2), Decimal(whole).scaleb(-2)) for part, whole in cents
    ]
    df = spark.createDataFrame(amounts, "part decimal(38,2), whole decimal(38,2)")
    actual = [
        row[0] for row in df.select(percent(F.col("part"), F.col("whole"))).collect()
    ]
    assert actual == [
        compute_expected_percent(part, whole) if whole else None
        for part, whole in cents
    ]


def test_json_parsing_preserves_literal_values(spark):
    expected = {
        "{}": [{}],
        ' {"a": 1.50, "b": 1E+2, "c": -0, "d": 12345678901234567890123}\t': [
            {"a": "1.50", "b": "1E+2", "c": "-0", "d": "12345678901234567890123"}
        ],
        r'{"a": "x\": 1.50,", "b": "\u00e9\n", "A": true, "c": null}': [
            {"a": 'x": 1.50,', "b": "\u00e9\n", "A": "true", "c": None}
        ],
        '{"long": "'
        + "x\\\\" * 50_000
        + '", "a": 2.0}': [{"long": "x\\" * 50_000, "a": "2.0"}],
    }
    assert _apply_to_values(spark, _record, "string", expected) == expected


def test_rejects_input_that_is_not_a_single_json_object(spark):
    # These lines are intentionally malformed.
    malformed = [
        '{"a": 1',
        '{"a": 1} x',
        "{} {}",
        "{},{}",
        '{"a": 1,}',
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": 01.5}',
        "{a: 1}",
    ]
    edge_cases = [
        "[{}]",
        '"text"',
        "1",
        "null",
        '{"a": "\t"}',
        '{"a": [1}',
        '{},{"seal":1}]}',
        "",
        None,
    ]
    for parser in (json_object, _record):
        assert _apply_to_values(
            spark, parser, "string", malformed + edge_cases
        ) == dict.fromkeys(malformed + edge_cases, [])


def test_field_types_are_inferred_from_json_types_not_string_contents(spark):
    line = '{"i": -3, "d": 1.0, "e": 1e3, "b": false, "a": [], "o": {"i": "x"}, "n": null, "s": "true", "t": "[1]"}'
    assert _apply_to_values(spark, _field_types, "string", [line])[line] == {
        "i": "bigint",
        "d": "double",
        "e": "double",
        "b": "boolean",
        "a": "array",
        "o": "struct",
        "n": None,
        "s": "string",
        "t": "string",
    }
