"""Helpers for calendar months as ``YYYY-MM`` labels and sequential month numbers."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from earnwatch import columns as c

PERIOD_PATTERN = "[0-9]{4}-(?:0[1-9]|1[0-2])"
SECONDS_PER_DAY = 86_400


def parse_period(period: str) -> int:
    """Parse a ``YYYY-MM`` period into the number of months since January of year 0."""
    if not re.fullmatch(PERIOD_PATTERN, period):
        raise ValueError(f"a period must be YYYY-MM, not {period!r}")
    return int(period[:4]) * 12 + int(period[5:]) - 1


def is_valid_period(column: str = c.PERIOD) -> Column:
    """Check whether the value matches ``YYYY-MM`` exactly; null for null input."""
    return F.col(column).rlike(rf"\A{PERIOD_PATTERN}\z")


def month_number(column: str = c.PERIOD) -> Column:
    """Convert a valid period to its month number, consistent with :func:`parse_period`.

    Spark may evaluate this before a validity filter, so malformed input must not raise.
    """
    year = F.substring(column, 1, 4).try_cast("int")
    return year * 12 + F.substring(column, 6, 2).try_cast("int") - 1


def period_label(month_no: Column) -> Column:
    """Format a month number as ``YYYY-MM``."""
    return _format_period(F.floor(month_no / 12), month_no % 12 + 1)


def period_of(date: Column | str) -> Column:
    """Return the ``YYYY-MM`` period of a date."""
    return _format_period(F.year(date), F.month(date))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_month_start(month_no: int) -> Column:
    """Return the start of a month in UTC, as a timestamp literal that allows predicate pushdown."""
    year, month = divmod(month_no, 12)
    return F.lit(f"{year:04d}-{month + 1:02d}-01T00:00:00Z").cast("timestamp")


def _format_period(year: Column, month: Column) -> Column:
    return F.concat(
        F.lpad(year.cast("string"), 4, "0"),
        F.lit("-"),
        F.lpad(month.cast("string"), 2, "0"),
    )
