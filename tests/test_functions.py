"""Test that the strict parsers accept exactly their documented formats."""

from datetime import date, datetime
from decimal import Decimal

from pyspark.sql.functions import col, isnotnull

from siltworks.functions.categories import CATEGORIES
from siltworks.functions.json_values import (
    VARIANT_LEAF_TYPE,
    TEXT_LEAF_TYPE,
    as_boolean,
    as_integer,
    as_number,
    as_text,
    json_type,
)
from siltworks.functions.numbers import MONEY_TYPE, parse_integer, parse_money
from siltworks.functions.text import apply_corrections, fuzzy_match, match_ignore_case
from siltworks.functions.times import parse_day, parse_instant, utc_day, utc_hour
from siltworks.operators.documents import with_parsed_json
from tests.helpers import assert_rows, create_df


def assert_parses(parser, expected: dict) -> None:
    input_df = create_df(zip(expected), "text string")
    assert_rows(input_df.select("text", parser(col("text"))), expected.items())


def test_parse_day_returns_utc_date_for_supported_formats(spark):
    assert_parses(
        parse_day,
        {
            "2024-02-29": date(2024, 2, 29),
            "2024-01-05 10:11": date(2024, 1, 5),
            "2024-01-05T23:59Z": date(2024, 1, 5),
            "2024-01-05T23:59:59.9999999999": date(2024, 1, 5),
            "2024-01-05 21:00-03:00": date(2024, 1, 6),
            "2024-01-05 20:59:59.5-03:00": date(2024, 1, 5),
            "2024-01-01 05:29:59+05:30": date(2023, 12, 31),
            "2024-01-01 05:30+05:30": date(2024, 1, 1),
            "1500-03-01": date(1500, 3, 1),
        },
    )


def test_parse_day_returns_null_for_invalid_input(spark):
    invalid_dates = [
        None,
        "",
        "n/a",
        "2024-1-5",
        "05/01/2024",
        "2023-02-29",
        "2024-13-01",
        "0000-01-01",
        "２０２４-01-05",
    ]
    edge_cases = [
        " 2024-01-05",
        "2024-01-05 ",
        "2024-01-05\n",
        "2024-01-05Z",
        "9999-12-31 23:59-03:00",
    ]
    invalid_times = [
        "10",
        "24:00",
        "10:60",
        "10:11:60",
        "10:11.5",
        "10:11:12.",
        "10:11+0300",
        "10:11:12 Z",
        "1:11",
    ]
    assert_parses(
        parse_day,
        dict.fromkeys(
            [
                *invalid_dates,
                *edge_cases,
                *(f"2024-01-05 {time}" for time in invalid_times),
            ]
        ),
    )


def test_parse_instant_requires_seconds_and_timezone(spark):
    invalid_inputs = [
        "2024-01-05T10:11:12",
        "2024-01-05 10:11:12Z",
        "2024-01-05T10:11Z",
        "2024-02-30T10:11:12Z",
        "now",
    ]
    valid_cases = {
        "2024-01-05T10:11:12Z": datetime(2024, 1, 5, 10, 11, 12),
        "2024-01-05T22:00:00.25-03:00": datetime(2024, 1, 6, 1, 0, 0, 250000),
    }
    assert_parses(
        parse_instant,
        valid_cases | dict.fromkeys([*invalid_inputs, "9999-12-31T23:59:59-03:00"]),
    )


def test_truncates_timestamps_to_utc_day_and_hour(spark):
    timestamps_df = create_df(
        [
            (datetime(2024, 1, 5, 23, 59, 59, 999999),),
            (datetime(1969, 12, 31, 23, 59, 59, 5),),
        ],
        "ts timestamp",
    )
    expected = [
        (date(2024, 1, 5), datetime(2024, 1, 5, 23)),
        (date(1969, 12, 31), datetime(1969, 12, 31, 23)),
    ]
    assert_rows(timestamps_df.select(utc_day(col("ts")), utc_hour(col("ts"))), expected)


def test_numeric_parsers_validate_format_and_range(spark):
    invalid_inputs = [None, "", "+1", " 1", "1\n", "1e2", "1.", ".5", "1,5", "two"]
    integers = {"007": 7, "-2147483648": -(2**31), "2147483648": None, "1.0": None}
    assert_parses(parse_integer, integers | dict.fromkeys(invalid_inputs))
    amounts = {
        "-4.5": Decimal("-4.50"),
        "9" * 16: Decimal("9" * 16),
        "1" + "0" * 16: None,
        "1.500": None,
    }
    assert_parses(parse_money, amounts | dict.fromkeys(invalid_inputs))


def test_text_matching_ignores_ascii_case_only(spark):
    kelvin_sign = "Boo\N{KELVIN SIGN}s"
    assert_parses(
        lambda text: match_ignore_case(text, CATEGORIES),
        {"tOYS": "Toys", kelvin_sign: None, "Toys ": None},
    )
    fuzzy_cases = {
        "Clothng": "Clothing",
        "Boys": "Toys",
        "Bokys": "Books",
        "Toys\t": "Toys",
        "Garden": None,
        None: None,
    }
    assert_parses(lambda text: fuzzy_match(text, CATEGORIES, 2), fuzzy_cases)
    assert_parses(
        lambda text: apply_corrections(text, {"a": "b", "b": "c"}),
        {"a": "b", "A": "A", None: None},
    )
    assert_parses(lambda text: apply_corrections(text, {}), {"a": "a"})


def test_json_parsing_requires_single_complete_object(spark):
    valid_objects = ["{}", ' \n{"a": 1}\r\n', '{"a": 1, "a": 2}', '{"_seal": 1}']
    # Synthetic payloads that are deliberately malformed or are not JSON objects.
    invalid_inputs = [
        None,
        "",
        "[]",
        "null",
        "7",
        '"{}"',
        '{"a": 1',
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": 1,}',
        "<html>",
    ]
    with_trailing_data = ["{} x", "{}{}", "{},{}", "{}]", "{}}", '{},{"_seal": 0}]']
    expected = dict.fromkeys(valid_objects, True) | dict.fromkeys(
        invalid_inputs + with_trailing_data, False
    )
    for schema in ({}, {"a": VARIANT_LEAF_TYPE}, None):
        parsed_df = with_parsed_json(
            create_df(zip(expected), "text string"), col("text"), schema
        )
        assert_rows(parsed_df.select("text", isnotnull("json")), expected.items())


def test_json_values_are_never_coerced(spark):
    expected = {
        '"5"': ("string", "5", "5", None, None, None),
        "5": ("number", None, None, 5, None, Decimal(5)),
        "5.0": ("number", None, None, None, None, Decimal(5)),
        "-1.005": ("number", None, None, None, None, Decimal("-1.01")),
        "1e30": ("number", None, None, None, None, None),
        "3000000000": ("number", None, None, None, None, Decimal(3_000_000_000)),
        "true": ("boolean", None, None, None, True, None),
        "null": ("null", None, None, None, None, None),
        "[5]": ("array", None, None, None, None, None),
        "{}": ("object", None, None, None, None, None),
    }
    input_df = create_df(
        [(value, f'{{"a": {value}, "b": {value}}}') for value in expected],
        "value string, body string",
    )
    value = col("json.a")
    typed_columns = [
        json_type(value),
        as_text(value),
        as_text(col("json.b")),
        as_integer(value),
        as_boolean(value),
    ]
    parsed_df = with_parsed_json(
        input_df, col("body"), {"a": VARIANT_LEAF_TYPE, "b": TEXT_LEAF_TYPE}
    ).select("value", *typed_columns, as_number(value, MONEY_TYPE))
    assert_rows(parsed_df, [(value, *results) for value, results in expected.items()])
