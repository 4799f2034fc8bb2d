"""Test parsing and formatting of stock codes, dates and numbers. The malformed values are synthetic."""

import math
import re
from datetime import date, datetime
from decimal import Decimal

import pytest
from hypothesis import given
from hypothesis import strategies as st

from factorloom.functions import text
from factorloom.functions.numbers import finite


def apply(spark, function, inputs, data_type="string"):
    df = spark.createDataFrame([(value,) for value in inputs], f"x {data_type}")
    return [row[0] for row in df.select(function("x")).collect()]


def assert_cases(spark, function, cases, data_type="string"):
    assert dict(zip(cases, apply(spark, function, cases, data_type))) == cases


def test_only_short_codes_are_zero_padded(spark):
    assert_cases(
        spark,
        text.padded_code,
        {
            "1": "000001",
            "": "000000",
            " 7": "0000 7",
            "股票": "0000股票",
            "1234567": "1234567",
        },
    )


def test_numeric_codes_are_cast_to_strings(spark):
    assert_cases(spark, text.padded_code, {1: "000001", 600519: "600519"}, "int")


def test_stock_code_is_extracted_from_file_name(spark):
    assert_cases(
        spark,
        text.code_of_file,
        {"42.v2.csv": "000042", "600519": "600519", ".csv": "000000"},
    )


def test_parse_date_accepts_only_valid_dates_in_supported_formats(spark):
    accepted = dict.fromkeys(
        ["2024-02-29", "20240229", "2024-02-29 23:59:59"], date(2024, 2, 29)
    )
    rejected = [
        "2025-02-29",
        "2025-6-3",
        "2025-06",
        "2025-06-03 24:00:00",
        "2025-06-03T10:00:00",
        "2025-06-03\n",
    ]
    assert_cases(
        spark,
        text.parse_date,
        accepted
        | dict.fromkeys([*rejected, "20250603 10:00:00", "00000101", "", None]),
    )


def test_parse_number_accepts_only_finite_decimals(spark):
    accepted = {"1": 1.0, "-1.5": -1.5, "+.5e1": 5.0, "12.": 12.0, "1E-2": 0.01}
    rejected = [
        "",
        ".",
        "--",
        "nan",
        "Infinity",
        "1e999",
        " 1",
        "1d",
        "0x1p3",
        "1e",
        "1.2.3",
        "１２",
        None,
    ]
    assert_cases(spark, text.parse_number, accepted | dict.fromkeys(rejected))


def test_integers_are_parsed_without_precision_loss(spark):
    accepted = {
        "12.0": 12,
        "1.2e1": 12,
        "1200e-2": 12,
        "-.0": 0,
        "0e99999999999": 0,
        f"{2**63 - 1}.0": 2**63 - 1,
    }
    rejected = [
        "12.5",
        str(2**63),
        "1e19",
        "1e-400",
        "1e99999999999",
        f"12.{'0' * 40}1",
        "many",
        None,
    ]
    assert_cases(
        spark,
        text.parse_whole,
        accepted | {"-9.223372036854775808e18": -(2**63)} | dict.fromkeys(rejected),
    )


@given(
    st.lists(
        st.from_regex(
            re.compile(r"[+-]?\d{1,20}(\.\d?0*)?([eE][+-]?\d)?", re.A), fullmatch=True
        ),
        min_size=60,
    )
)
def test_numeric_parsing_matches_python_decimal(spark, numeric_strings):
    decimals = [Decimal(value) for value in numeric_strings]
    expected_ints = [
        int(value) if value == int(value) and -(2**63) <= value < 2**63 else None
        for value in decimals
    ]
    assert apply(spark, text.parse_whole, numeric_strings) == expected_ints
    assert apply(spark, text.parse_number, numeric_strings) == [
        float(value) for value in decimals
    ]


def test_non_finite_numbers_become_null(spark):
    assert apply(
        spark, finite, [1.5, math.nan, math.inf, -math.inf, None], "double"
    ) == [1.5, None, None, None, None]


@pytest.mark.parametrize(
    ("function", "kind", "cases"),
    [
        (
            text.money_text,
            "double",
            {1e7: "10,000,000.00", -1234.567: "-1,234.57", 0.0: "0.00"},
        ),
        (
            text.percent_text,
            "double",
            {-3.251: "-3.25%", 1234.5: "1234.50%", 0.004: "0.00%", None: None},
        ),
        (text.date_text, "timestamp_ntz", {datetime(2025, 6, 3, 23, 59): "2025-06-03"}),
    ],
)
def test_formats_values_for_display(spark, function, kind, cases):
    assert_cases(spark, function, cases, kind)
