"""Format-preserving pseudonymization of PII using only Spark SQL functions.

A value that passes its format's validation is parsed into an array of symbols, each with a radix:
the digits of a card number, the octets of an IP address, or the two mixed-radix digits of a day
offset. A keyed Feistel network maps this array to another, which is rendered in the original layout
with recomputed check digits. Equal values get the same pseudonym in every document, distinct values
never collide, and only the key is needed to restore them, so there is no lookup table or shuffle.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from functools import partial

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillstar.functions.dates import MONTH_NAMES

FEISTEL_ROUNDS = 10

# Country codes from the IBAN registry, keyed by IBAN length.
_IBAN_COUNTRIES_BY_LENGTH = {
    15: "NO",
    16: "BE",
    18: "DK|FI|FK|FO|GL|NL|SD",
    19: "MK|SI",
    20: "AT|BA|EE|KZ|LT|LU|MN|XK",
    21: "CH|HR|LI|LV",
    22: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA",
    23: "AE|GI|IL|IQ|OM|SO|TL",
    24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    25: "LY|PT|ST",
    26: "IS|TR",
    27: "BI|DJ|FR|GR|IT|MC|MR|SM",
    28: "AL|AZ|BY|CY|DO|GT|HN|HU|LB|NI|PL|SV",
    29: "BR|EG|PS|QA|UA",
    30: "JO|KW|MU|YE",
    31: "MT|SC",
    32: "LC",
    33: "RU",
}

# Localized month names.
_FRENCH_MONTHS = "janvier février mars avril mai juin juillet août septembre octobre novembre décembre".split()
_GERMAN_MONTHS = "Januar Februar März April Mai Juni Juli August September Oktober November Dezember".split()
_SPANISH_MONTHS = "enero febrero marzo abril mayo junio julio agosto septiembre octubre noviembre diciembre".split()

# Supported dates run from 1900 through 2099, which is exactly 17 * 4297 days.
_MIN_DATE = "1900-01-01"
_DAY_RADICES = (17, 4297)
# The dd/MM dates in a non-leap year that cannot be parsed as MM/dd.
_UNAMBIGUOUS_DAY_FIRST_DATES = [
    f"{day:%d/%m}"
    for n in range(365)
    if (day := date(2001, 1, 1) + timedelta(n)).day > 12
]
_YEAR = r"(?:19|20)\d\d"
_HEX = r"[\dA-Fa-f]"
_IPV6 = rf"{_HEX}{{4}}(?:(?::{_HEX}{{1,4}}){{7}}|(?::{_HEX}{{1,4}}){{0,5}}:(?::{_HEX}{{1,4}}){{1,6}})"
_MAC = rf"{_HEX}{{2}}(?::{_HEX}{{2}}){{5}}"
_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_EMAIL = r"[\p{IsLatin}\d._%+-]{1,64}+@(?:[A-Za-z\d-]{1,63}\.){1,8}[A-Za-z]{2,24}"
# A match that included the word after an IBAN or the year before a card number would fail validation and miss the PII.
_LISTED_IBAN = "|".join(
    rf"(?:{codes})\d\d(?: ?[A-Z\d]){{{size - 4}}}"
    for size, codes in _IBAN_COUNTRIES_BY_LENGTH.items()
)
_OTHER_IBAN = r"[A-Z]{2}\d\d(?:[A-Z\d]{11,30}|(?: [A-Z\d]{4}){2,7}(?: [A-Z\d]{1,3})?)"
_IBAN = rf"(?=[A-Z]{{2}}\d)(?:{_LISTED_IBAN}|{_OTHER_IBAN})"
_CARD = r"(?:2[2-7]|[3-6]\d)\d\d(?:\d{9,15}|(?:[ -]\d{4}){3}|[ -]\d{6}[ -]\d{4,5})"
_NORTH_AMERICAN_PHONE = (
    r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}|\+1 ?\d{10}"
)
# French, Spanish and British numbers have a fixed length, which keeps trailing digits out of the match.
_INTERNATIONAL_PHONE = (
    r"\+3[34](?: ?\(0\))?(?:[ .-]?\d){9}|\+44(?: ?\(0\))?(?:[ .-]?\d){10}"
    r"|\+[2-9](?:(?:[ .-]| ?\(|\)[ .-]?)?\d){7,14}(?![-/]\d)"
)
_FRENCH_OR_BRITISH_PHONE = (
    r"0(?:\d(?:[ .]\d\d){4}|\d\d \d{4} \d{4}|\d{3} \d{3} \d{4}|\d{4} \d{6})"
)
_SSN = r"(?!000|666)[0-8]\d\d-(?!00)\d\d-(?!0000)\d{4}"
# A match must not start or end inside a word or a longer number.
_LEFT_BOUNDARY = r"(?<![A-Za-z\d])(?<!\d\.(?=\d))"
_RIGHT_BOUNDARY = r"(?![A-Za-z\d]|\.\d)"


@dataclass(frozen=True)
class PiiFormat:
    """The regex, parser and formatter for one PII format. Every match must contain a digit or an at sign.

    `read` parses a match into a struct of `symbols` and their `radices`, or null if it fails validation.
    `write` renders replacement symbols in the layout of the match.
    """

    kind: str
    pattern: str
    read: Callable[[Column], Column]
    write: Callable[[Column, Column], Column]


def pseudonymize(
    text: Column | str, key: str, formats: Sequence[PiiFormat] | None = None
) -> Column:
    """Return a struct of the pseudonymized `text` and its `replacements`, the `kind` and `value` of each pseudonym.

    The rest of the text is unchanged, including values that fail validation. Null and empty text are
    returned as is, with no `replacements`. Text is searched without truncation. Rows are processed
    independently, so duplicate rows, extra columns and empty tables need no special handling.
    The query plan is as sensitive as the key: anyone who can read it can recover the original values.
    """
    return _replace_pii(text, key, formats or build_standard_formats(), 1)


def restore(
    text: Column | str, key: str, formats: Sequence[PiiFormat] | None = None
) -> Column:
    """Reverse `pseudonymize` and return the original text. A day or month may gain or lose a leading zero."""
    return _replace_pii(text, key, formats or build_standard_formats(), -1)["text"]


def build_standard_formats(day_first: bool = False) -> list[PiiFormat]:
    """Build the formats for email, IP and MAC addresses, IBANs, card and phone numbers, SSNs and dates.

    `day_first` controls how ambiguous dates such as 03/05/1980 are parsed. The first format that validates is used.
    """
    slash_formats = (
        ("dd/MM/yyyy", "d/M/yyyy") if day_first else ("MM/dd/yyyy", "M/d/yyyy")
    )
    return [
        PiiFormat("email", _EMAIL, _parse_email, _format_email),
        PiiFormat("iban", _IBAN, _parse_iban, _format_iban),
        PiiFormat("card", _CARD, _parse_card, _format_card),
        PiiFormat(
            "phone",
            f"{_NORTH_AMERICAN_PHONE}|{_INTERNATIONAL_PHONE}",
            _parse_phone,
            _format_phone,
        ),
        PiiFormat(
            "phone", _FRENCH_OR_BRITISH_PHONE, _parse_domestic_phone, _format_phone
        ),
        PiiFormat("ssn", _SSN, _parse_ssn, _format_ssn),
        PiiFormat("ip", rf"{_OCTET}(?:\.{_OCTET}){{3}}", _parse_ipv4, _format_ipv4),
        PiiFormat(
            "ip", _IPV6, partial(_parse_alphanumerics, letters=6), _format_alphanumerics
        ),
        PiiFormat(
            "mac", _MAC, partial(_parse_alphanumerics, letters=6), _format_alphanumerics
        ),
        _build_date_format(rf"{_YEAR}-\d\d-\d\d(?:T\d\d)?", "yyyy-MM-dd"),
        _build_date_format(rf"{_YEAR}/\d\d/\d\d", "yyyy/MM/dd"),
        _build_date_format(rf"\d\d\.\d\d\.{_YEAR}", "dd.MM.yyyy"),
        _build_date_format(rf"\d\d/\d\d/{_YEAR}", slash_formats[0]),
        _build_date_format(rf"\d\d?/\d\d?/{_YEAR}", slash_formats[1]),
        _build_date_format(rf"\d\d? MMMM {_YEAR}", "d MMMM yyyy"),
        _build_date_format(rf"MMMM \d\d?, {_YEAR}", "MMMM d, yyyy"),
        _build_date_format(rf"\d\d? MMMM {_YEAR}", "d MMMM yyyy", _FRENCH_MONTHS),
        _build_date_format(rf"\d\d?\. MMMM {_YEAR}", "d. MMMM yyyy", _GERMAN_MONTHS),
        _build_date_format(
            rf"\d\d? de MMMM de {_YEAR}", "d 'de' MMMM 'de' yyyy", _SPANISH_MONTHS
        ),
        PiiFormat(
            "date", rf"\d\d/\d\d/{_YEAR}", _parse_day_first_date, _format_day_first_date
        ),
        PiiFormat("date", f"29/02/{_YEAR}", _parse_leap_day, _format_leap_day),
    ]


def apply_feistel(
    symbols: Column, radices: Column, key: Column, direction: int = 1
) -> Column:
    """Apply a keyed bijection on arrays whose entries are below `radices`. Pass `direction=-1` to invert it.

    The Feistel halves are the even and odd positions. Each round shifts one half by SHA-256 hashes of the other.
    """

    def run_round(state: Column, round_index: Column) -> Column:
        fixed_half = F.filter(state, lambda _, index: index % 2 != round_index % 2)

        def shift_symbol(symbol: Column, index: Column) -> Column:
            digest = F.sha2(
                F.concat_ws(
                    ",",
                    key,
                    F.size(state),
                    round_index,
                    index,
                    fixed_half.cast("array<string>"),
                ),
                256,
            )
            offset = F.conv(F.substring(digest, 1, 14), 16, 10).cast("long")
            shifted = F.pmod(symbol + direction * offset, radices[index]).cast("int")
            return F.when(index % 2 == round_index % 2, shifted).otherwise(symbol)

        return F.transform(state, shift_symbol)

    return F.aggregate(
        F.lit(list(range(FEISTEL_ROUNDS))[::direction]),
        symbols.cast("array<int>"),
        run_round,
    )


def _replace_pii(
    text: Column | str, key: str, formats: Sequence[PiiFormat], direction: int
) -> Column:
    if not key:
        raise ValueError("pseudonyms need a key")
    text = F.col(text) if isinstance(text, str) else text
    secret = hashlib.sha256(key.encode()).hexdigest()
    pattern = f"{_LEFT_BOUNDARY}(?:{'|'.join(fmt.pattern for fmt in formats)}){_RIGHT_BOUNDARY}"

    def replace_match(match: Column) -> Column:
        return _let(
            _detect_format(match, formats),
            lambda detected: _replace(match, detected, formats, secret, direction),
        )

    def build_result(entries: Column) -> Column:
        parts = F.zip_with(
            F.split(text, pattern),
            entries,
            lambda segment, entry: F.concat_ws("", segment, entry["value"]),
        )
        rewritten = F.when(F.size(entries) > 0, F.array_join(parts, "")).otherwise(text)
        replacements = F.filter(entries, lambda entry: entry["kind"].isNotNull())
        return F.struct(rewritten.alias("text"), replacements.alias("replacements"))

    # Every format contains a digit or an at sign, and prefiltering on those is much cheaper than the full regex.
    matches = F.when(
        text.rlike(r"[\d@]"), F.regexp_extract_all(text, F.lit(pattern), 0)
    ).otherwise(F.array())
    return _let(F.transform(matches, replace_match), build_result)


def _detect_format(match: Column, formats: Sequence[PiiFormat]) -> Column:
    """Return the index (`number`), `kind` and parsed `value` for the first format that validates, or null."""

    def try_parse(index: int, fmt: PiiFormat) -> Column:
        value = F.when(match.rlike(f"^(?:{fmt.pattern})$"), fmt.read(match))
        return F.struct(
            F.lit(index).alias("number"),
            F.lit(fmt.kind).alias("kind"),
            value.alias("value"),
        )

    candidates = F.array(
        *(try_parse(*indexed_format) for indexed_format in enumerate(formats))
    )
    return F.get(
        F.filter(candidates, lambda candidate: candidate["value"].isNotNull()), 0
    )


def _replace(
    match: Column,
    detected: Column,
    formats: Sequence[PiiFormat],
    secret: str,
    direction: int,
) -> Column:
    def format_symbols(symbols: Column) -> Column:
        cases = (
            F.when(detected["number"] == index, fmt.write(match, symbols))
            for index, fmt in enumerate(formats)
        )
        return F.coalesce(*cases, match)

    key = F.concat_ws(",", F.lit(secret), detected["kind"])
    symbols = apply_feistel(
        detected["value"]["symbols"], detected["value"]["radices"], key, direction
    )
    return F.struct(
        detected["kind"].alias("kind"), _let(symbols, format_symbols).alias("value")
    )


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to `value`, evaluating `value` only once however often `func` references it."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def _build_symbol_struct(symbols: Column, radices: Column) -> Column:
    return F.struct(
        symbols.cast("array<int>").alias("symbols"),
        radices.cast("array<int>").alias("radices"),
    )


def _extract_digits(match: Column) -> Column:
    return F.regexp_extract_all(match, F.lit(r"\d"), 0).cast("array<int>")


def _to_decimal_symbols(digits: Column) -> Column:
    return _let(
        digits,
        lambda symbols: _build_symbol_struct(
            symbols, F.array_repeat(F.lit(10), F.size(symbols))
        ),
    )


def _fill_template(
    template: Column, placeholder_pattern: str, values: Column
) -> Column:
    """Replace successive matches of `placeholder_pattern` in `template` with `values`."""
    parts = F.zip_with(
        F.split(template, placeholder_pattern),
        values,
        lambda segment, value: F.concat_ws("", segment, value),
    )
    return F.array_join(parts, "")


def _luhn_remainder(digits: Column) -> Column:
    weighted = F.transform(
        F.reverse(digits),
        lambda digit, index: F.when(
            (index % 2 == 1) & (digit < 9), digit * 2 % 9
        ).otherwise(digit),
    )
    return F.aggregate(weighted, F.lit(0), lambda acc, digit: acc + digit) % 10


def _parse_card(match: Column) -> Column:
    """Parse a Luhn-valid card number, excluding the two-digit network prefix and the check digit."""
    digits = _extract_digits(match)
    return F.when(
        _luhn_remainder(digits) == 0,
        _to_decimal_symbols(F.slice(digits, 3, F.size(digits) - 3)),
    )


def _format_card(match: Column, symbols: Column) -> Column:
    payload = F.concat(F.slice(_extract_digits(match), 1, 2), symbols)
    return _fill_template(
        match,
        r"\d",
        F.array_append(
            payload, (10 - _luhn_remainder(F.array_append(payload, 0))) % 10
        ),
    )


def _compute_iban_check_digits(match: Column, account: Column) -> Column:
    """Compute the ISO 13616 check digits for `account`, using the country code from `match`."""
    characters = F.regexp_extract_all(
        F.concat(account, F.left(match, F.lit(2)), F.lit("00")), F.lit(r"\w"), 0
    )
    values = F.transform(
        characters, lambda character: F.conv(character, 36, 10).cast("int")
    )
    remainder = F.aggregate(
        values,
        F.lit(0),
        lambda acc, value: (acc * F.when(value > 9, 100).otherwise(10) + value) % 97,
    )
    return F.lpad((98 - remainder).cast("string"), 2, "0")


def _parse_iban(match: Column) -> Column:
    account = F.substr(match, F.lit(5))
    return F.when(
        _compute_iban_check_digits(match, account) == F.substring(match, 3, 2),
        _to_decimal_symbols(_extract_digits(account)),
    )


def _format_iban(match: Column, symbols: Column) -> Column:
    account = _fill_template(F.substr(match, F.lit(5)), r"\d", symbols)
    return F.concat(
        F.left(match, F.lit(2)), _compute_iban_check_digits(match, account), account
    )


def _count_phone_prefix_digits(match: Column) -> Column:
    """Count the prefix digits to preserve: two if international, three for forms like +44 (0), or a North American 1."""
    prefix_length = F.when(match.rlike(r"^\+[2-9]\d ?\(\d\)"), 3).when(
        match.rlike(r"^\+[2-9]"), 2
    )
    return prefix_length.otherwise(F.size(_extract_digits(match)) - 10)


def _parse_phone(match: Column) -> Column:
    return _to_decimal_symbols(
        F.slice(_extract_digits(match), _count_phone_prefix_digits(match) + 1, 15)
    )


def _parse_domestic_phone(match: Column) -> Column:
    """Parse the digits after the leading 0, which are those that follow the country code in international format."""
    return _to_decimal_symbols(F.slice(_extract_digits(match), 2, 15))


def _format_phone(match: Column, symbols: Column) -> Column:
    digits = _extract_digits(match)
    return _fill_template(
        match,
        r"\d",
        F.concat(F.slice(digits, 1, F.size(digits) - F.size(symbols)), symbols),
    )


def _parse_ssn(match: Column) -> Column:
    """Parse an SSN into zero-based symbols. A valid SSN has no zero part and an area from 1 to 899, excluding 666."""
    area, group, serial = (F.split(match, "-")[index].cast("int") for index in range(3))
    return _build_symbol_struct(
        F.array(area - 1 - (area > 666).cast("int"), group - 1, serial - 1),
        F.lit([898, 99, 9999]),
    )


def _format_ssn(_: Column, symbols: Column) -> Column:
    area = symbols[0] + 1 + (symbols[0] >= 665).cast("int")
    return F.format_string("%03d-%02d-%04d", area, symbols[1] + 1, symbols[2] + 1)


def _lookup_by_octet_length(match: Column, values_by_length: list[int]) -> Column:
    return F.transform(
        F.split(match, r"\."),
        lambda octet: F.element_at(F.lit(values_by_length), F.length(octet)),
    )


def _parse_ipv4(match: Column) -> Column:
    """Parse an IPv4 address, choosing radices that preserve each octet's digit count."""
    octets = F.split(match, r"\.").cast("array<int>")
    symbols = F.zip_with(
        octets,
        _lookup_by_octet_length(match, [0, 10, 100]),
        lambda octet, minimum: octet - minimum,
    )
    return _build_symbol_struct(symbols, _lookup_by_octet_length(match, [10, 90, 156]))


def _format_ipv4(match: Column, symbols: Column) -> Column:
    octets = F.zip_with(
        symbols,
        _lookup_by_octet_length(match, [0, 10, 100]),
        lambda symbol, minimum: symbol + minimum,
    )
    return F.array_join(octets.cast("array<string>"), ".")


def _extract_alphanumerics(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(r"[A-Za-z\d]"), 0)


def _get_base_code_point(character: Column) -> Column:
    return (
        F.when(character >= "a", ord("a"))
        .when(character >= "A", ord("A"))
        .otherwise(ord("0"))
    )


def _parse_alphanumerics(text: Column, letters: int) -> Column:
    """Parse digits with radix 10 and letters with radix `letters`. Case is formatting and does not affect symbols."""
    symbols = F.transform(
        _extract_alphanumerics(text),
        lambda character: F.ascii(character) - _get_base_code_point(character),
    )
    radices = F.transform(
        _extract_alphanumerics(text),
        lambda character: F.when(character >= "A", letters).otherwise(10),
    )
    return _build_symbol_struct(symbols, radices)


def _format_alphanumerics(text: Column, symbols: Column) -> Column:
    characters = F.zip_with(
        _extract_alphanumerics(text),
        symbols,
        lambda character, symbol: F.char(_get_base_code_point(character) + symbol),
    )
    return _fill_template(text, r"[A-Za-z\d]", characters)


def _parse_email(match: Column) -> Column:
    return _parse_alphanumerics(F.substring_index(match, "@", 1), letters=26)


def _format_email(match: Column, symbols: Column) -> Column:
    local_part = _format_alphanumerics(F.substring_index(match, "@", 1), symbols)
    return F.concat_ws("@", local_part, F.substring_index(match, "@", -1))


def _build_date_format(
    pattern: str, date_format: str, month_names: Sequence[str] = MONTH_NAMES
) -> PiiFormat:
    """Build a `PiiFormat` for dates. A date maps to the same pseudonym in every format and language.

    In both `pattern` and `date_format`, MMMM stands for one of `month_names`. An hour suffix such as T09 is preserved.
    """
    min_date = F.lit(_MIN_DATE).cast("date")
    radix = _DAY_RADICES[1]
    field_order = sorted("yMd", key=date_format.index)

    def parse_date(match: Column) -> Column:
        parts = F.split(match, " de |[-/., T]+")
        year, month, day = (parts[field_order.index(field)] for field in "yMd")
        if "MMMM" in date_format:
            month = F.array_position(_to_array_literal(month_names), month)
        day_offset = F.datediff(
            F.concat_ws("-", year, month, day).try_cast("date"), min_date
        )
        symbols = F.array(F.floor(day_offset / radix), day_offset % radix)
        return F.when(
            day_offset.isNotNull(),
            _build_symbol_struct(symbols, F.lit(list(_DAY_RADICES))),
        )

    def format_date(match: Column, symbols: Column) -> Column:
        new_date = F.date_add(min_date, symbols[0] * radix + symbols[1])
        if "MMMM" in date_format:
            month = F.element_at(_to_array_literal(month_names), F.month(new_date))
            return F.replace(
                F.date_format(new_date, date_format.replace("MMMM", "_")),
                F.lit("_"),
                month,
            )
        return F.concat(
            F.date_format(new_date, date_format), F.regexp_extract(match, r"T\d\d", 0)
        )

    return PiiFormat(
        "date",
        pattern.replace("MMMM", f"(?:{'|'.join(month_names)})"),
        parse_date,
        format_date,
    )


def _to_array_literal(words: Sequence[str]) -> Column:
    return F.split(F.lit(" ".join(words)), " ")


def _parse_day_first_date(match: Column) -> Column:
    """Parse an unambiguous day-first date, such as 25/12/1980, when month-first dates are expected.

    It maps only to other such dates, so the pseudonym is still detected as day-first.
    """
    day_index = (
        F.array_position(
            _to_array_literal(_UNAMBIGUOUS_DAY_FIRST_DATES), F.left(match, F.lit(5))
        )
        - 1
    )
    year_offset = F.right(match, F.lit(4)).cast("int") - 1900
    return F.when(
        day_index >= 0,
        _build_symbol_struct(
            F.array(day_index, year_offset),
            F.lit([len(_UNAMBIGUOUS_DAY_FIRST_DATES), 200]),
        ),
    )


def _format_day_first_date(_: Column, symbols: Column) -> Column:
    return F.concat_ws(
        "/",
        _to_array_literal(_UNAMBIGUOUS_DAY_FIRST_DATES)[symbols[0]],
        symbols[1] + 1900,
    )


def _parse_leap_day(match: Column) -> Column:
    """Parse 29/02 when month-first dates are expected. It maps within the 7 * 7 leap years from 1904 to 2096."""
    year_offset = F.right(match, F.lit(4)).cast("int") - 1904
    return F.when(
        (year_offset >= 0) & (year_offset % 4 == 0),
        _build_symbol_struct(
            F.array(year_offset / 28, year_offset / 4 % 7), F.lit([7, 7])
        ),
    )


def _format_leap_day(_: Column, symbols: Column) -> Column:
    return F.format_string("29/02/%d", 1904 + 28 * symbols[0] + 4 * symbols[1])
