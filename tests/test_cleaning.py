"""Tests for field-level cleaning and parsing. The corrupted values are synthetic."""

import re
from datetime import date
from decimal import ROUND_DOWN, ROUND_HALF_UP, Decimal, localcontext

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.odd_tables import create_df
from tillstar import CUSTOMERS, SALES
from tillstar.functions.cleaning import (
    clean_text,
    sanitize_numeric_text,
    parse_date,
    stored_value,
)
from tillstar.functions.csv_fields import split_fields
from tillstar.operators.screening import MissingColumnsError, raw_columns, validate_rows

_, _, CLIENT_ID, _, QUANTITY, AMOUNT = SALES.fields


def apply_cleaning_steps(spark, texts, *steps) -> list:
    df = create_df(spark, [(text,) for text in texts], "x string")
    for step in steps:
        df = df.select(step.alias("x"))
    return [row.x for row in df.collect()]


def assert_cleaned_values(spark, expected: dict, *steps) -> None:
    assert (
        dict(zip(expected, apply_cleaning_steps(spark, expected, *steps))) == expected
    )


def test_clean_text_trims_whitespace_and_converts_na_tokens_to_null(spark):
    expected = {
        "\t 007\xa0\u2028": "007",
        "É  b": "É  b",
        "été\u3000": "été",
        "\u200bx\x1f": "\u200bx\x1f",
        "~": "~",
        " NA": "NA",
        "na": "na",
        **dict.fromkeys([None, "", "\u202f\n", "NA", "None", "-1.#IND"]),
    }
    assert_cleaned_values(spark, expected, clean_text("x"))


def test_parse_date_accepts_only_valid_dates_in_supported_formats(spark):
    invalid_dates = [
        "2023-02-29",
        "0000-01-01",
        "2023",
        "2023-1-01",
        "2023-01-01 24:00:00",
        "2023-01-01T10:00:00",
    ]
    expected = {
        "2024-02-29": date(2024, 2, 29),
        "2023-12-31 23:59:59": date(2023, 12, 31),
    }
    assert_cleaned_values(
        spark, expected | dict.fromkeys(invalid_dates), parse_date("x")
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_numbers_are_rounded_or_truncated_exactly_once(spark, settings, ansi):
    rounded = {
        "2.5": 3,
        "-2.5": -3,
        "2.49999999999999999999": 2,
        ".5": 1,
        "5.": 5,
        "25E-1": 3,
        "2147483647.5": None,
    }
    truncated = {
        "17.99999999999999": 17,
        "-1.9": -1,
        "-.5": 0,
        "1.79999999999999e1": 17,
        "+1E18": 10**18,
    }
    edge_cases = {
        "1e-999999999": 0,
        "0e999999999": 0,
        **dict.fromkeys(["1e999999999", "inf", "12,5", "1d", "1e", "٣"]),
    }
    with settings({"spark.sql.ansi.enabled": ansi}):
        assert_cleaned_values(
            spark,
            rounded | edge_cases,
            sanitize_numeric_text("x"),
            stored_value(QUANTITY, "x"),
        )
        assert_cleaned_values(
            spark,
            truncated | edge_cases,
            sanitize_numeric_text("x"),
            stored_value(CLIENT_ID, "x"),
        )
        assert_cleaned_values(
            spark,
            {"1.005": Decimal("1.01")} | edge_cases,
            sanitize_numeric_text("x"),
            stored_value(AMOUNT, "x"),
        )


@settings(max_examples=6, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.from_regex(
            r"[+-]?[0459]{0,12}\.?[0459]{0,16}([eE][+-]?[0-2]?[0-9])?", fullmatch=True
        ),
        min_size=60,
    )
)
def test_numeric_parsing_matches_python_decimal(spark, texts):
    def parse_decimal(
        text: str, quantum: str, rounding: str, bound: int
    ) -> Decimal | None:
        if not re.match(r"[+-]?\.?\d", text):
            return None
        with localcontext(prec=100):
            value = Decimal(text).quantize(Decimal(quantum), rounding)
        return value if abs(value) < bound else None

    for field, *parse_args in [
        (CLIENT_ID, "1", ROUND_DOWN, 2**63),
        (QUANTITY, "1", ROUND_HALF_UP, 2**31),
        (AMOUNT, "0.01", ROUND_HALF_UP, 10**10),
    ]:
        assert_cleaned_values(
            spark,
            {text: parse_decimal(text, *parse_args) for text in texts},
            sanitize_numeric_text("x"),
            stored_value(field, "x"),
        )


def test_csv_lines_split_into_fields(spark):
    expected = {
        "": [""],
        "a,, b ,": ["a", "", " b ", ""],
        '"a,b","""",""': ["a,b", '"', ""],
        '"😀",é\u2028': ["😀", "é\u2028"],
        '"' + 'x""' * 50_000 + '"' + ",y" * 20_000: ['x"' * 50_000, *["y"] * 20_000],
        **dict.fromkeys(['"a', 'a"b', '"a"b', ' "a"', '"a" ,b', '"""']),
    }
    assert_cleaned_values(spark, expected, split_fields("x"))


def test_validation_reports_all_reject_reasons_and_preserves_raw_values(spark):
    rows = [
        (" 1.9", " Ann ", "25.9", "", "particulier"),
        ("2", "NA", "-1", "Pau", " vip"),
        ("9223372036854775808", "x" * 256, "-0.5", None, "VIP"),
        ("1e28", "Ben", "30", None, None),
    ]
    feed_df = create_df(
        spark, rows, ", ".join(f"{name} string" for name in CUSTOMERS.columns)
    )
    validated_rows = validate_rows(feed_df, CUSTOMERS).collect()
    assert [(row.verdict, row.reasons) for row in validated_rows] == [
        ("valid", None),
        ("incomplete", "limit:age,limit:categorie_client,missing:nom"),
        ("over_limit", "limit:client_id,limit:nom"),
        ("incomplete", "missing:categorie_client,missing:client_id"),
    ]
    assert validated_rows[0][:5] == (1, "Ann", 25, None, "Particulier")
    assert (
        validate_rows(feed_df, CUSTOMERS).select(raw_columns(CUSTOMERS)).collect()
        == rows
    )


def test_validation_reports_all_missing_columns_case_sensitively(spark):
    with pytest.raises(MissingColumnsError) as exc_info:
        validate_rows(
            create_df(spark, [], "client_id string, NOM string, ville string"),
            CUSTOMERS,
        )
    assert exc_info.value.missing == ["nom", "age", "categorie_client"]
