"""Test the column functions against Python's arithmetic and date handling.

The malformed strings are synthetic test data.
"""

import datetime
import math
import random
from contextlib import suppress
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation
from fractions import Fraction

import pytest
from pyspark.sql.functions import col, dayofweek, lit, lpad, month

from countinghouse.functions import dates, numbers, text
from tests.support import parse_date, parse_datetime


@pytest.fixture
def check(table):
    """Return a helper that asserts the result of an expression on column ``x`` for each input."""

    def assert_results(expression, cases: dict, data_type: str = "string"):
        input_df = table(f"x {data_type}", *((value,) for value in cases))
        assert dict(input_df.select("x", expression).collect()) == cases

    return assert_results


def test_blank_to_null_handles_blank_and_null_strings(check):
    null_cases = dict.fromkeys([None, "", "   ", "null", " NuLL "])
    check(
        text.blank_to_null("x"),
        null_cases | {" 4, 1 ": "4, 1", "\t": "\t", "nulls": "nulls"},
    )


def test_parse_leading_decimal_ignores_units_and_rounds_half_up(check):
    numeric = {
        "7.5 km": "7.5",
        "7,5": "7",
        " .5": "0.5",
        "-2.675": "-2.68",
        "1e3": "1",
        "3.": "3",
    }
    invalid = dict.fromkeys(
        [None, "", "about 5", "- 4", "\t4", "４", "999999.995", "9" * 60]
    )
    cases = {raw: Decimal(value) for raw, value in numeric.items()} | invalid
    check(text.parse_leading_decimal("x", 8, 2), cases)


def test_parse_leading_integer_truncates_fraction(check):
    cases = {
        "21mins": 21,
        "2.9": 2,
        "-2.9": -2,
        ".9": 0,
        "+007": 7,
        "2147483648": None,
        "?": None,
    }
    check(text.parse_leading_integer("x"), cases)


def test_starts_with_nonzero_supports_arbitrary_precision(check):
    true_cases = dict.fromkeys(
        ["17/03/2021", "-.5", "0." + "0" * 60 + "1", "9" * 60], True
    )
    false_cases = dict.fromkeys(
        ["", "null", "0000-00-00", "0,5", "-0.0 km", "0e5"], False
    )
    check(text.starts_with_nonzero("x"), true_cases | false_cases | {None: None})


def test_parse_leading_id_coerces_list_to_number(check):
    check(
        text.parse_leading_id("x"),
        {"4, 12": 4, "04.00": 4, "4.5": None, "none": 0, None: None},
    )


def test_parse_strict_timestamp_rejects_other_formats_and_invalid_times(check):
    invalid = [
        "2021-02-30 19:05:00",
        "2021-03-14",
        "2021-03-14T02:30:00",
        "2021-03-14 24:00:00",
    ]
    dst_gap_case = {" 2021-03-14 02:30:00 ": parse_datetime("2021-03-14 02:30")}
    check(text.parse_strict_timestamp("x"), dict.fromkeys(invalid) | dst_gap_case)


def test_parse_id_list_preserves_order_and_duplicates_at_any_length(check):
    cases = {
        None: [],
        " 4 ,4,,01,": [4, 4, 1],
        "1 2, x, -3, 4.0": [],
        "1" * 19 + ",2": [2],
    }
    check(
        text.parse_id_list("x"),
        cases | {", ".join(map(str, range(5000))): list(range(5000))},
    )


def test_parsers_match_python_reference_on_random_strings(table):
    def parse_number(raw):
        raw = raw.lstrip(" ")
        for end in range(len(raw), 0, -1):
            if set(raw[:end]) <= set("+-.0123456789") and raw[end - 1] != ".":
                with suppress(InvalidOperation):
                    return Decimal(raw[:end])
        return None

    def parse_ids(raw):
        entries = [entry.strip(" ") for entry in raw.split(",")]
        return [int(entry) for entry in entries if entry.isascii() and entry.isdigit()]

    rng = random.Random(0)
    alphabet = "00145599..,,  -+e\n\t٣k"
    input_rows = [
        ("".join(rng.choices(alphabet, k=rng.randrange(10))),) for _ in range(30_000)
    ]
    parsed_df = table("x string", *input_rows).select(
        "x",
        text.parse_leading_decimal("x", 12, 2),
        text.parse_leading_integer("x"),
        text.starts_with_nonzero("x"),
        text.parse_leading_id("x"),
        text.parse_id_list("x"),
    )
    for raw, *actual in parsed_df.collect():
        value = parse_number(raw)
        if value is None:
            expected = [None, None, False, 0]
        else:
            rounded = value.quantize(Decimal("0.01"), ROUND_HALF_UP)
            truncated = int(value)
            expected = [
                rounded,
                truncated,
                value != 0,
                truncated if truncated == value else None,
            ]
        assert actual == [*expected, parse_ids(raw)], repr(raw)


@pytest.mark.parametrize("digits", [0, 2])
def test_rounded_ratio_is_exact(table, digits):
    def exact_ratio(numerator, denominator):
        ratio = Fraction(numerator, denominator) * 10**digits
        return (
            math.copysign(math.floor(abs(ratio) + Fraction(1, 2)), ratio) / 10**digits
        )

    pairs = [
        (numerator, denominator)
        for numerator in range(-300, 301)
        for denominator in (-8, 0, 2, 3, 200, 1000)
    ]
    ratio = numbers.rounded_ratio(col("a"), col("b"), digits)
    for numerator, denominator, actual in (
        table("a bigint, b bigint", *pairs).select("*", ratio).collect()
    ):
        assert actual == (exact_ratio(numerator, denominator) if denominator else None)


def test_format_dollars_uses_fixed_point_notation(check):
    cases = {
        120450: "$1204.50",
        -75: "$-0.75",
        0: "$0.00",
        10**15: "$10000000000000.00",
    }
    check(
        numbers.format_dollars(numbers.cents_to_dollars(col("x"))),
        cases | {None: None},
        "bigint",
    )


@pytest.mark.parametrize(
    ("expression", "code"),
    [
        (lambda: lpad(dates.sunday_week_of_year("x"), 2, "0"), "%U"),
        (lambda: dates.month_name(month("x")), "%B"),
        (lambda: dates.weekday_name(dayofweek("x")), "%A"),
    ],
)
def test_date_functions_match_strftime(check, expression, code):
    days = [
        parse_date("2016-12-20") + datetime.timedelta(offset) for offset in range(3000)
    ]
    check(
        expression(), {day: day.strftime(code) for day in days} | {None: None}, "date"
    )


def test_whole_months_between_clamps_to_month_end(check):
    cases = {
        parse_date("2020-02-28"): 0,
        parse_date("2020-02-29"): 1,
        parse_date("2020-03-30"): 1,
        parse_date("2020-03-31"): 2,
    }
    check(
        dates.whole_months_between(lit(parse_date("2020-01-31")), col("x")),
        cases,
        "date",
    )


def test_timestamp_functions_ignore_daylight_saving(check):
    start = parse_datetime("2021-03-14 01:30")
    dst_gap_time = parse_datetime("2021-03-14 02:45")
    check(
        dates.truncate_to_hour(col("x")),
        {dst_gap_time: parse_datetime("2021-03-14 02:00")},
        "timestamp_ntz",
    )
    minutes = dates.whole_minutes_between(
        lit(str(start)).cast("timestamp_ntz"), col("x")
    )
    cases = {
        parse_datetime("2021-03-14 03:30:59"): 120,
        parse_datetime("2021-03-14 01:28:01"): -1,
        None: None,
    }
    check(minutes, cases, "timestamp_ntz")
