"""Column expressions that parse raw feed strings into typed values.

A field is parsed in three steps, each consuming the output column of the previous one:
`clean_text` (null if missing), `prepare_for_cast` (null if malformed) and `stored_value` (null if it
overflows its type). None of them raises on bad input, regardless of the session's ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillstar.schema import BIGINT, DATE, INT, TEXT, Field

# The code points with the Unicode White_Space property.
WHITESPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    + "".join(map(chr, range(0x2000, 0x200B)))
    + "\u2028\u2029\u202f\u205f\u3000"
)

# Placeholders that spreadsheets and export tools write for missing values.
NULL_MARKERS = (
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "null",
    "NULL",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

_NUMBER_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
_SHORT_NUMBER_PATTERN = r"\A[0-9]{1,14}+\.?[0-9]{0,14}+\z"
_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}(?: (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?\z"


def _format_sql_list(values: tuple[str, ...]) -> str:
    return ", ".join(f"'{value}'" for value in values)


def clean_text(raw_col: str) -> Column:
    """Trim surrounding whitespace and convert blank strings and null markers to null.

    Trimming a set of characters is slow, so it is skipped when both ends are visible ASCII.
    """
    return F.expr(f"""
        CASE WHEN {raw_col} IN ({_format_sql_list(NULL_MARKERS)}) THEN NULL
             WHEN {raw_col} >= '!' AND {raw_col} < '~' AND substr({raw_col}, -1) BETWEEN '!' AND '~' THEN {raw_col}
             ELSE nullif(btrim({raw_col}, '{WHITESPACE}'), '')
        END""")


def parse_date(text_col: str, fallback_formats: tuple[str, ...] = ()) -> Column:
    """Parse a date from `yyyy-MM-dd` or `yyyy-MM-dd HH:mm:ss`, then try the fallback formats in order."""
    iso_date = F.expr(
        f"CASE WHEN {text_col} RLIKE r'{_DATE_PATTERN}' THEN try_cast(left({text_col}, 10) AS date) END"
    )
    return F.coalesce(
        iso_date, *[F.try_to_date(text_col, pattern) for pattern in fallback_formats]
    )


def sanitize_numeric_text(text_col: str) -> Column:
    """Return the string if it is a valid number with at most 28 integer digits, otherwise null.

    Near-zero values become '0', because input such as `1e-999999999` stalls a decimal cast.
    """
    return F.expr(f"""
        CASE WHEN {text_col} RLIKE r'{_SHORT_NUMBER_PATTERN}' THEN {text_col}
             WHEN NOT {text_col} RLIKE r'{_NUMBER_PATTERN}' OR abs(double({text_col})) > 1e29 THEN NULL
             WHEN abs(double({text_col})) < 1e-20 THEN '0'
             WHEN try_cast({text_col} AS decimal(38, 10)) IS NOT NULL THEN {text_col}
        END""")


def normalize_spelling(raw_col: str, canonical_values: tuple[str, ...]) -> Column:
    """Map a string to its canonical value, ignoring case. Unmatched strings are uppercased."""
    when_clauses = " ".join(
        f"WHEN '{value.upper()}' THEN '{value}'" for value in canonical_values
    )
    return F.expr(f"CASE upper({raw_col}) {when_clauses} ELSE upper({raw_col}) END")


def prepare_for_cast(field: Field, raw_col: str, text_col: str) -> Column:
    """Normalize a field for `stored_value` to cast, given its raw and cleaned text columns."""
    if field.allowed:
        return F.when(F.isnotnull(text_col), normalize_spelling(raw_col, field.allowed))
    if field.type == TEXT:
        return F.col(text_col)
    return (
        parse_date(text_col, field.date_formats)
        if field.type == DATE
        else sanitize_numeric_text(text_col)
    )


def stored_value(field: Field, value_col: str) -> Column:
    """Cast a prepared value to the field's type, either truncating or rounding half away from zero.

    Numbers are cast directly to their final scale. An intermediate cast to double or a wider decimal
    would round twice and turn 2.49999999999999999 into 3.
    """
    if field.type in (TEXT, DATE):
        return F.col(value_col)
    target_type = field.type.simpleString()
    if field.type not in (INT, BIGINT):
        return F.expr(f"try_cast({value_col} AS {target_type})")
    digits = _build_integer_digits_sql(value_col) if field.truncated else value_col
    return F.expr(f"""
        CASE WHEN contains({value_col}, '.') OR contains({value_col}, 'e') OR contains({value_col}, 'E')
             THEN try_cast(try_cast({digits} AS decimal(38, 0)) AS {target_type})
             ELSE try_cast({value_col} AS {target_type})
        END""")


def _build_integer_digits_sql(value_col: str) -> str:
    """Build SQL that extracts the integer part of a numeric string after applying its exponent."""
    mantissa = f"regexp_extract({value_col}, '^([^eE]*)')"
    exponent = f"coalesce(try_cast(regexp_extract({value_col}, '[eE](.*)') AS int), 0)"
    decimal_position = f"length(substring_index({mantissa}, '.', 1)) + {exponent}"
    return f"concat(rpad(replace({mantissa}, '.'), {decimal_position}, '0'), '.0')"


def build_check_constraints(
    field: Field, value_col: str, length_function: str = "length"
) -> list[str]:
    """Build portable SQL CHECK conditions for a typed value, given the dialect's string length function."""
    conditions = [
        field.max_length is not None
        and f"{length_function}({value_col}) <= {field.max_length}",
        field.allowed and f"{value_col} IN ({_format_sql_list(field.allowed)})",
        field.minimum is not None and f"{value_col} >= {field.minimum}",
        field.maximum is not None and f"{value_col} <= {field.maximum}",
    ]
    return [condition for condition in conditions if condition]


def violates_constraints(field: Field, value_col: str) -> Column:
    """Check whether a typed value is too long, out of range or not allowed. Nulls are not violations."""
    return F.expr(
        f"({' AND '.join(['true', *build_check_constraints(field, value_col)])}) IS FALSE"
    )
