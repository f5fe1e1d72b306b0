"""Convert between epoch seconds, dates and months using arithmetic that is independent of the session time zone."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, when

# Timestamps are stored as seconds since midnight UTC on this date.
EPOCH = date(2001, 1, 1)
UNIX_EPOCH = date(1970, 1, 1)
SECONDS_PER_DAY = 86_400


def seconds_to_date(seconds_col: str, epoch: date = EPOCH) -> Column:
    """Convert seconds since ``epoch`` to a UTC date. Values may be negative or fractional."""
    return expr(
        f"date_add(DATE '{epoch}', try_cast(floor({seconds_col} / {SECONDS_PER_DAY}) AS int))"
    )


def date_to_seconds(day: date) -> int:
    """Return midnight UTC on ``day`` as seconds since ``EPOCH``."""
    return (day - EPOCH).days * SECONDS_PER_DAY


def in_date_range(
    start: date | None, end: date, seconds_col: str = "entered_secs"
) -> Column:
    """Return a predicate for the inclusive date range, with no lower bound if ``start`` is None.

    Compares the raw seconds rather than the derived date to allow predicate pushdown to the Parquet scan.
    """
    end_predicate = f"{seconds_col} < {date_to_seconds(end) + SECONDS_PER_DAY}"
    return expr(
        f"{seconds_col} >= {date_to_seconds(start)} AND {end_predicate}"
        if start
        else end_predicate
    )


def month_number(day: date) -> int:
    """Return the number of months since ``EPOCH``, used to group, compare and count months."""
    return (day.year - EPOCH.year) * 12 + day.month - 1


def month_number_col(date_col: str) -> Column:
    """Compute ``month_number`` for a date column."""
    return expr(f"(year({date_col}) - {EPOCH.year}) * 12 + month({date_col}) - 1")


def month_end(month_col: str = "month_no") -> Column:
    """Return the month-end date for a month number."""
    return expr(f"last_day(add_months(DATE '{EPOCH}', {month_col}))")


def format_month(month_col: str = "month_no") -> Column:
    """Format a month number as yyyy-MM."""
    return expr(f"date_format(add_months(DATE '{EPOCH}', {month_col}), 'yyyy-MM')")


def parse_iso_date(text_col: str) -> Column:
    """Parse a string column strictly as yyyy-MM-dd. Invalid dates and other formats become null."""
    return when(
        col(text_col).rlike(r"\A(?!0000)\d{4}-\d{2}-\d{2}\z"),
        col(text_col).try_cast("date"),
    )
