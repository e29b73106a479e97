import datetime
import ipaddress
import re
from itertools import product

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    make_edge_case_rows,
    with_conflicting_columns,
)
from tillstar.llm.pseudonyms import apply_feistel, pseudonymize, restore

# The key and all PII below are synthetic test data.
KEY = "a key for tests"
VALUES = {
    "ada.l14@mail0.example.com": "email",
    "ADA.L14@MAIL0.EXAMPLE.COM": "email",
    "josé+x@example.org": "email",
    "4111111111111111": "card",
    "4111 1111 1111 1111": "card",
    "3782-822463-10005": "card",
    "GB82 WEST 1234 5698 7654 32": "iban",
    "DE89370400440532013000": "iban",
    "+1 (877) 555-5242": "phone",
    "877.555.5242": "phone",
    "+33 1 99 00 12 34": "phone",
    "01 99 00 12 34": "phone",
    "+44 (0)20 7946 0958": "phone",
    "020 7946 0958": "phone",
    "+49 (30) 23125123": "phone",
    "667-12-3456": "ssn",
    "192.0.2.44": "ip",
    "1984-02-29": "date",
    "29.02.1984": "date",
    "02/29/1984": "date",
    "2099/12/31": "date",
    "25/12/1980": "date",
    "29/02/1984": "date",
    "1984-02-29T10": "date",
    "2001:db8::8a2e:370:7334": "ip",
    "00:1B:44:11:3A:B7": "mac",
}
ENGLISH_DATES_TEXT = "Born on 29 February 1984, that is February 29, 1984 or 2/29/1984."
NON_ENGLISH_DATES_TEXT = (
    "le 29 février 1984; am 29. Februar 1984; el 29 de febrero de 1984"
)
NON_PII_TEXT = (
    "4111111111111112 DE88370400440532013000 666-12-3456 192.0.2.256 1.2.3.4.5 1983-02-29 13/13/1984 "
    "version 4.0. a4111111111111111f 12345 @home user@host 12:30:45 std::abs 31 April 2001 31/04/2001 "
    "29/02/1900 29/02/1983 30 février 1984 31. Juni 2001"
)


def luhn_valid(number: str) -> bool:
    digits = [int(digit) for digit in re.findall(r"\d", number)][::-1]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


def iban_valid(iban: str) -> bool:
    return (
        int(
            "".join(
                str(int(char, 36)) for char in (iban[4:] + iban[:4]).replace(" ", "")
            )
        )
        % 97
        == 1
    )


def shape(text: str) -> str:
    return re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub(r"\d", "9", text)))


@pytest.fixture(scope="module")
def rewritten(spark):
    texts = [
        *VALUES,
        " ".join(VALUES),
        f"({'), see '.join(VALUES)}.",
        NON_PII_TEXT,
        ENGLISH_DATES_TEXT,
        NON_ENGLISH_DATES_TEXT,
    ]
    texts.append("filler " * 50_000 + "192.0.2.44")
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    df = df.select(
        "text",
        pseudonymize("text", KEY).alias("new"),
        pseudonymize("text", "other").alias("other"),
    )
    return {
        row.text: row
        for row in df.withColumn("back", restore("new.text", KEY)).collect()
    }


def test_pseudonymize_changes_values_and_preserves_format(rewritten):
    validators = {"card": luhn_valid, "iban": iban_valid, "ip": ipaddress.ip_address}
    for value, pii_type in VALUES.items():
        result = rewritten[value].new
        assert result.replacements == [(pii_type, result.text)]
        assert len({value, result.text, rewritten[value].other.text}) == 3
        assert shape(result.text) == shape(value)
        assert validators.get(pii_type, bool)(result.text)


def test_pseudonyms_are_consistent_across_documents_and_formats(rewritten):
    pseudonymized = {text: row.new.text for text, row in rewritten.items()}
    assert pseudonymized[" ".join(VALUES)] == " ".join(
        pseudonymized[value] for value in VALUES
    )
    assert (
        pseudonymized[f"({'), see '.join(VALUES)}."]
        == f"({'), see '.join(pseudonymized[value] for value in VALUES)}."
    )
    assert (
        pseudonymized["filler " * 50_000 + "192.0.2.44"]
        == "filler " * 50_000 + pseudonymized["192.0.2.44"]
    )
    assert (
        pseudonymized["4111 1111 1111 1111"].replace(" ", "")
        == pseudonymized["4111111111111111"]
    )
    assert (
        pseudonymized["ADA.L14@MAIL0.EXAMPLE.COM"].lower()
        == pseudonymized["ada.l14@mail0.example.com"]
    )
    assert re.sub(r"\D", "", pseudonymized["+1 (877) 555-5242"]) == "1" + pseudonymized[
        "877.555.5242"
    ].replace(".", "")
    day = datetime.date.fromisoformat(pseudonymized["1984-02-29"])
    assert (pseudonymized["29.02.1984"], pseudonymized["02/29/1984"]) == (
        f"{day:%d.%m.%Y}",
        f"{day:%m/%d/%Y}",
    )
    expected_dates = f"{day.day} {day:%B %Y}, that is {day:%B} {day.day}, {day.year} or {day.month}/{day.day}/{day.year}"
    assert pseudonymized[ENGLISH_DATES_TEXT] == f"Born on {expected_dates}."


def test_localized_dates_keep_locale_and_map_to_same_date(spark, rewritten):
    parts = rewritten[NON_ENGLISH_DATES_TEXT].new.text.split("; ")
    date_formats = {
        "fr": "'le' d MMMM yyyy",
        "de": "'am' d. MMMM yyyy",
        "es": "'el' d 'de' MMMM 'de' yyyy",
    }
    date_cols = (
        F.from_csv(
            F.lit(part), "day date", {"dateFormat": date_format, "locale": locale}
        )["day"]
        for part, (locale, date_format) in zip(parts, date_formats.items(), strict=True)
    )
    assert {str(day) for day in spark.range(1).select(*date_cols).first()} == {
        rewritten["1984-02-29"].new.text
    }


def test_detects_pii_next_to_words_and_years(spark):
    cases = [
        ("since 2020 ", "4111 1111 1111 1111", " 2031"),
        ("", "BE68 5390 0754 7034", " BIC ABCD"),
    ]
    df = spark.createDataFrame(cases, "before string, value string, after string")
    standalone_col, embedded_col = (
        pseudonymize(text, KEY)["text"]
        for text in ("value", F.concat("before", "value", "after"))
    )
    for before, value, after, standalone, embedded in df.select(
        "*", standalone_col, embedded_col
    ).collect():
        assert standalone != value and embedded == before + standalone + after


def test_restore_recovers_original_text(rewritten):
    assert all(
        row.back == text
        for text, row in rewritten.items()
        if text != ENGLISH_DATES_TEXT
    )
    assert rewritten[ENGLISH_DATES_TEXT].back in (
        ENGLISH_DATES_TEXT,
        ENGLISH_DATES_TEXT.replace("2/29", "02/29"),
    )


def test_invalid_values_are_unchanged(rewritten):
    assert rewritten[NON_PII_TEXT].new == (NON_PII_TEXT, [])


def test_feistel_network_permutes_entire_domain(spark):
    domain = [list(symbols) for symbols in product(range(3), range(10), range(7))]
    df = spark.createDataFrame([(symbols,) for symbols in domain], "symbols array<int>")
    outputs = [
        output
        for (output,) in df.select(
            apply_feistel(F.col("symbols"), F.lit([3, 10, 7]), F.lit(KEY))
        ).collect()
    ]
    assert sorted(outputs) == domain
    assert sum(output == symbols for output, symbols in zip(outputs, domain)) < 8


def test_edge_case_rows_pass_through_without_python_udf_or_shuffle(spark):
    docs = with_conflicting_columns(
        spark.createDataFrame(make_edge_case_rows(), DOCUMENTS_SCHEMA),
        "value",
        "kind",
        "x",
        "symbols",
    )
    result = docs.select("text", pseudonymize("text", KEY).alias("new"))
    assert [row.new for row in result.collect()] == [
        (text, []) for _, text in make_edge_case_rows()
    ]
    assert not re.search(
        "EvalPython|InArrow|Exchange",
        result._jdf.queryExecution().executedPlan().toString(),
    )
    assert (
        spark.createDataFrame([], DOCUMENTS_SCHEMA)
        .select(pseudonymize("text", KEY))
        .collect()
        == []
    )
