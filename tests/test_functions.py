"""Tests for column functions: hand-computed examples and property tests against plain Python."""

import decimal
from datetime import date, datetime, timezone
from decimal import Decimal

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerwatch.functions import codes, dates, json_values, money, text
from tests.helpers import evaluate_column_function

LONG_CODE = "1234567890" * 5

CASES = {
    "trimmed": (
        text.trimmed,
        {"\xa0\t a b\N{IDEOGRAPHIC SPACE}\n": "a b", " ": "", None: None},
    ),
    "clean_text": (
        text.clean_text,
        {"nan": "", " nan ": "nan", "<NA>": "", None: "", "NaN": "NaN"},
    ),
    "zero_pad": (
        lambda c: text.zero_pad(c, 4),
        {"42": "0042", "12345": "12345", None: "0000"},
    ),
    "escape_html": (
        text.escape_html,
        {"<b>&lt;\"'": "&lt;b&gt;&amp;lt;&quot;&#x27;", None: ""},
    ),
    "item_code": (
        codes.item_code,
        {" 7.0 ": "7", "7.0.0": "7.0", "007": "007", None: ""},
    ),
    "canonical_code": (
        codes.canonical_code,
        {
            **{
                " 00123 ": "123",
                "123.0": "123",
                "1.234": "1",
                ".5": "0",
                "000": "0",
                "5.": "5",
            },
            **{f"0{LONG_CODE}.9": LONG_CODE, None: None},
            **{value: value for value in ("1.234.567", "-5.0", "A1", ".", "", "٣.0")},
        },
    ),
    "mask_case": (
        codes.mask_case,
        {
            "1234202400000011": "1234.2024/0000001-1",
            "1234.2024/0000001-1": "1234.2024/0000001-1",
            "n. 123": "0000.0000/0000012-3",
            None: "0000.0000/0000000-0",
            "1-2342024000000112": "1-2342024000000112",
        },
    ),
    "unmask_case": (codes.unmask_case, {" 1234.2024/0000001-1": " 1234202400000011"}),
    "agency_and_project": (
        lambda c: F.array(*codes.agency_and_project(c)),
        {
            "7.b.c.d.e.20.g": ["7", "20"],
            "7.b": ["7", None],
            "": [None, None],
            ".": ["", None],
        },
    ),
    "parse_brl": (
        money.parse_brl,
        {
            " R$\xa0-1.234,505": Decimal("-1234.50"),
            "1234.56": Decimal(123456),
            **dict.fromkeys(["R$ R$ 1", "1,2,3", "-", "", "1e3", "9" * 17, None]),
        },
    ),
    "display_brl": (
        money.display_brl,
        {
            **{
                "1.234,56": "R$ 1.234,56",
                "1234.56": "R$ 123.456,00",
                "-0,004": "R$ 0,00",
            },
            **{"-100": "R$ -100,00", "9" * 39 + ",995": "R$ 1" + ".000" * 13 + ",00"},
            **dict.fromkeys([None, "", " nan ", "None", "-"], "-"),
            **{value: value for value in ("R$ 1", " abc ", "R$ 1.234,56")},
        },
    ),
    "parse_day": (
        dates.parse_day,
        {
            "29/02/2024": date(2024, 2, 29),
            **dict.fromkeys(
                ["29/02/2025", "1/3/2025", "01/03/2025\n", "01/01/0000", "2025-03-01"]
            ),
        },
    ),
    "report_day": (
        dates.report_day,
        {
            **dict.fromkeys(
                ["03/02/2024 10:00:00", " 3/2/2024", "2024-02-03 x"], "03/02/2024"
            ),
            **{
                "junk text": "junk",
                "31/02/2024 10:00": "31/02/2024",
                " ": None,
                None: None,
            },
        },
    ),
}


@pytest.mark.parametrize("name", CASES)
def test_text_function(spark, name):
    function, expected = CASES[name]
    assert (
        dict(zip(expected, evaluate_column_function(spark, function, [*expected])))
        == expected
    )


def test_format_brl(spark):
    amounts = [
        Decimal("1234.5"),
        Decimal("-1234.5"),
        Decimal(0),
        Decimal("9" * 16 + ".99"),
        None,
    ]
    assert evaluate_column_function(
        spark, money.format_brl, amounts, pa.decimal128(18, 2)
    ) == [
        "R$ 1.234,50",
        "R$ -1.234,50",
        "R$ 0,00",
        "R$ 9.999.999.999.999.999,99",
        "-",
    ]


def test_local_time_uses_sao_paulo_timezone_with_historical_dst(spark):
    timestamps = [
        datetime(2026, 1, 1, 1, 30, 5, 999_999, timezone.utc),
        datetime(2018, 1, 1, 2, 30, tzinfo=timezone.utc),
    ]
    formatted = evaluate_column_function(
        spark, dates.local_time_text, timestamps, pa.timestamp("us", "UTC")
    )
    assert formatted == ["31/12/2025 22:30:05", "01/01/2018 00:30:00"]
    assert dates.get_fiscal_period(timestamps[0]) == ("2025", "12")


def test_naive_datetime_is_rejected():
    with pytest.raises(ValueError, match="time zone"):
        dates.to_local_date(datetime(2025, 3, 5))


def _round_half_even(number: str) -> Decimal:
    with decimal.localcontext(prec=200):
        return Decimal(number).quantize(Decimal("0.01"), decimal.ROUND_HALF_EVEN) + 0


PLAIN_NUMBERS = st.from_regex(
    r"[+-]?([0-9]|[019]{1,45})(\.[0-9]{0,2}|\.[0-9]{2}[45][09]{0,40}[01])?",
    fullmatch=True,
)


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(st.lists(PLAIN_NUMBERS, min_size=60, max_size=60))
def test_rounds_half_even_using_full_input_precision(spark, numbers):
    numbers = [*numbers, "2.665", "2.675", ".005", "-.015", "9" * 16 + ".995"]
    rounded = [_round_half_even(number) for number in numbers]
    assert evaluate_column_function(spark, money.two_decimals, numbers) == [
        f"{value:f}" for value in rounded
    ]
    expected_amounts = [value if abs(value) < 10**16 else None for value in rounded]
    assert (
        evaluate_column_function(spark, money.plain_amount, numbers) == expected_amounts
    )


def test_amount_at_parses_only_json_numbers_and_plain_decimal_strings(spark):
    valid_cases = {
        "2.665": "2.66",
        "2.66500000000000000000001": "2.67",
        "9007199254740993.01": "9007199254740993.01",
        "1.2345675E4": "12345.68",
        "2.5e8": "250000000",
        "1e-9": "0",
        '"-12.5"': "-12.5",
    }
    invalid_cases = [
        '"1e3"',
        '"1,5"',
        '" 1"',
        '""',
        "true",
        "null",
        "[1]",
        "1e16",
        "1e999",
        "1" * 50,
    ]
    expected = {
        **{
            f'{{"v":{literal}}}': Decimal(value)
            for literal, value in valid_cases.items()
        },
        **{f'{{"v":{literal}}}': None for literal in invalid_cases},
    }
    actual = evaluate_column_function(
        spark, lambda c: json_values.amount_at(F.parse_json(c), "$.v"), [*expected]
    )
    assert dict(zip(expected, actual)) == expected
