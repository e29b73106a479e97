"""Column expressions for parsing CSV lines whose schema is not known in advance."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Match a field and its trailing comma. Possessive quantifiers avoid a stack overflow on long lines.
_QUOTED_TEXT_PATTERN = '(?:[^"]++|"")*+'
_FIELD_PATTERN = f'(?:"{_QUOTED_TEXT_PATTERN}"|[^",]*+),'


def split_fields(line: str) -> Column:
    """Split a line into unquoted fields, or return null if its quoting is malformed.

    A field must either contain no quotes, or be enclosed in quotes with embedded quotes doubled.
    """
    return F.expr(f"""
        CASE WHEN NOT contains({line}, '"') THEN split({line}, ',')
             WHEN concat({line}, ',') RLIKE r'\\A(?:{_FIELD_PATTERN})++\\z' THEN transform(
                 regexp_extract_all(concat({line}, ','), r'{_FIELD_PATTERN}', 0),
                 field -> if(startswith(field, '"'),
                             replace(substr(field, 2, length(field) - 3), '""', '"'),
                             left(field, length(field) - 1)))
        END""")


def is_complete_record(line: str) -> Column:
    """Check whether the SQL expression `line` is a complete CSV record with valid quoting."""
    return F.expr(f"concat({line}, ',') RLIKE r'\\A(?:{_FIELD_PATTERN})++\\z'")


def ends_inside_quotes(line: str) -> Column:
    """Check whether the SQL expression `line` is valid CSV except for an unclosed quote in its last field."""
    return F.expr(
        f"""{line} RLIKE r'\\A(?:{_FIELD_PATTERN})*+"{_QUOTED_TEXT_PATTERN}\\z'"""
    )


def strip_trailing_cr(line: str) -> str:
    """Build SQL that strips a trailing carriage return from a line."""
    return f"if(endswith({line}, chr(13)), left({line}, length({line}) - 1), {line})"


def identifier(name: str) -> str:
    """Quote a header name as a column identifier, since it may contain dots or spaces."""
    return f"`{name.replace('`', '``')}`"
