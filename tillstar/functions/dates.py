"""Date expressions. Timestamps are evaluated in UTC, regardless of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Month names as stored in the calendar table.
MONTH_NAMES = (
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)


def month_start(date_col: str = "date_id") -> Column:
    return F.expr(f"trunc({date_col}, 'month') AS month_start")


def month_name(date_col: str = "date_id") -> Column:
    return F.element_at(F.lit(list(MONTH_NAMES)), F.month(date_col))


def month_ordinal(name_col: str) -> Column:
    """Return the month number (1-12) for an exact month name, otherwise null."""
    return F.nullifzero(
        F.array_position(F.lit(list(MONTH_NAMES)), F.col(name_col))
    ).cast("int")


def calendar_months_between(end_date: str, start_date: str) -> Column:
    """Return the number of calendar months between two dates, ignoring the day of the month."""
    return F.expr(
        f"12 * (year({end_date}) - year({start_date})) + month({end_date}) - month({start_date})"
    )


def explode_date_range(start_date: str, end_date: str) -> Column:
    """Generate one row per day from `start_date` to `end_date` inclusive. Both are SQL expressions."""
    return F.expr(
        f"explode(transform(sequence(0, datediff({end_date}, {start_date})), n -> date_add({start_date}, n)))"
    )


def to_utc_date(timestamp_col: str) -> Column:
    return F.expr(
        f"date_from_unix_date(int(floor(unix_seconds({timestamp_col}) / 86400)))"
    )
