"""Tests for column cleaning and casting functions, with ANSI mode on and off."""

import math
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from starloom.functions import cleaning, dates
from starloom.functions.casting import try_cast_value
from tests.support.frames import create_df, settings


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def check(spark, request):
    def assert_cases(function, data_type, cases):
        input_df = create_df(
            spark, f"value {data_type}", [[value] for value, _ in cases]
        )
        with settings(spark, {"spark.sql.ansi.enabled": request.param}):
            results = (
                input_df.select(function(F.col("value")))
                .toArrow()
                .column(0)
                .to_pylist()
            )
        assert results == [expected for _, expected in cases]

    return assert_cases


def test_parse_count_extracts_ascii_digits(check):
    cases = [
        ("7pcs", 7),
        ("-3", 3),
        ("1.5kg", 15),
        ("007", 7),
        ("３pcs", None),
        ("none", None),
    ]
    check(
        cleaning.parse_count,
        "string",
        [*cases, ("", None), ("9" * 19, None), (None, None)],
    )


def test_parse_count_preserves_sign_of_numeric_input(check):
    check(cleaning.parse_count, "bigint", [(-3, -3), (None, None)])
    check(cleaning.parse_count, "double", [(3.0, 3), (-2.0, -2), (math.nan, None)])


def test_parse_number_accepts_only_decimal_notation(check):
    valid_cases = [("1.5", 1.5), (" -2 ", -2.0), (".5", 0.5), ("1e3", 1000.0)]
    invalid_cases = [
        (text, None) for text in ("Infinity", "NaN", "1d", "0x10", "1,5", "")
    ]
    check(cleaning.parse_number, "string", valid_cases + invalid_cases)


def test_discount_number_extracts_digits_and_decimal_point(check):
    valid_cases = [
        ("10%%", "10"),
        ("12.5pct", "12.5"),
        ("-5%", "5"),
        ("7,5%", "75"),
        (".5%", ".5"),
    ]
    invalid_cases = [(text, None) for text in ("1.2.3", "free", ".", "", None)]
    check(cleaning.discount_number, "string", valid_cases + invalid_cases)


def test_to_cents_rounds_shortest_decimal_representation(check):
    half_cent_cases = [
        (1.005, Decimal("1.01")),
        (-1.005, Decimal("-1.01")),
        (2.675, Decimal("2.68")),
    ]
    invalid_cases = [
        (price, None) for price in (99999999.995, math.inf, math.nan, None)
    ]
    check(cleaning.to_cents, "double", half_cent_cases + invalid_cases)


def test_to_boolean_uses_truthiness(check):
    check(cleaning.to_boolean, "int", [(0, False), (2, True), (-1, True), (None, True)])
    check(cleaning.to_boolean, "double", [(0.0, False), (math.nan, True)])
    check(
        cleaning.to_boolean,
        "string",
        [("false", True), ("0", True), ("", False), (None, False)],
    )
    check(cleaning.to_boolean, "boolean", [(True, True), (False, False), (None, False)])


def test_parse_timestamp_defaults_to_iso_and_us_formats(check):
    valid_cases = [
        ("2021-03-04", datetime(2021, 3, 4)),
        (" 03/04/2021 ", datetime(2021, 3, 4)),
        ("03/04/2021T05:06:07", datetime(2021, 3, 4, 5, 6, 7)),
        ("2023-03-12 02:30:00", datetime(2023, 3, 12, 2, 30)),
        ("0001-01-01", datetime(1, 1, 1)),
    ]
    invalid_inputs = [
        "2021-02-30",
        "31/12/2021",
        "0000-01-01",
        "2021-3-4",
        "2021",
        "2021-03-04\n",
        "",
    ]
    invalid_inputs += [
        "2021-03-04 05:06",
        "2021-03-04 24:00:00",
        "2021-03-04T05:06:07Z",
        "10days",
        None,
    ]
    check(
        dates.parse_timestamp,
        "string",
        valid_cases + [(text, None) for text in invalid_inputs],
    )


def test_parse_timestamp_uses_first_matching_format(check):
    valid_cases = [
        (" 2021-3-4T05:06 ", datetime(2021, 3, 4, 5, 6)),
        ("3/4/2021", datetime(2021, 3, 4)),
        ("31/12/2021 23:59:59.999999999", datetime(2021, 12, 31, 23, 59, 59, 999999)),
        ("1/1/0001 00:00:00.5", datetime(1, 1, 1, microsecond=500000)),
    ]
    invalid_inputs = [
        "2022-2-30",
        "0000-1-1",
        "3/4/21",
        "2021-3-4 24:00",
        "2021-3-4 05:06:60",
        "",
        None,
    ]
    invalid_inputs += [
        "2021-3-4 5:06",
        "2021-3-4 05:06Z",
        "2021-3-4 05:06:07.",
        "２021-3-4",
        "2021-3-4\n",
    ]
    cases = valid_cases + [(text, None) for text in invalid_inputs]
    check(
        lambda value: dates.parse_timestamp(value, list(dates.DATE_FORMATS)),
        "string",
        cases,
    )


def test_date_and_timestamp_types_pass_through(check):
    timestamp = datetime(2021, 3, 4, 5, 6, 7, 890000)
    check(dates.parse_timestamp, "timestamp_ntz", [(timestamp, timestamp)])
    check(dates.parse_date, "date", [(timestamp.date(), timestamp.date())])


def test_add_days_returns_null_when_out_of_range(check):
    start = dates.parse_timestamp(F.lit("9999-12-01 08:00:00"))
    cases = [
        (30, datetime(9999, 12, 31, 8)),
        (31, None),
        (2**62, None),
        (-(2**30), None),
    ]
    check(lambda days: dates.add_days(start, days), "bigint", [*cases, (None, None)])


@pytest.mark.parametrize(
    ("source", "target", "cases"),
    [
        ("double", "int", [(2.5, 3), (-2.5, -3), (2.0**31, None)]),
        ("string", "int", [("3.0", 3), ("soon", None)]),
        ("bigint", "int", [(2**31 - 1, 2**31 - 1), (2**31, None)]),
        ("double", "string", [(1234567890123456.0, "1234567890123456"), (1.5, "1.5")]),
        ("string", "date", [("03/04/2021 23:00:00", date(2021, 3, 4)), ("soon", None)]),
        ("string", "boolean", [("no", False), ("1", True), ("maybe", None)]),
    ],
)
def test_try_cast_value_converts_or_returns_null(spark, check, source, target, cases):
    types = DataType.fromDDL(source), DataType.fromDDL(target)
    check(lambda value: try_cast_value(value, *types), source, cases)
