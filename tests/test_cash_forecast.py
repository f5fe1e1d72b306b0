"""Tests for recurrence expansion and balance forecasting."""

from __future__ import annotations

import calendar
import itertools
import json
from datetime import date, timedelta

from daybook.plans.net_worth import scheduled_cash_forecast
from daybook.reports.cash_forecast import expand_due_dates
from tests.comparing import assert_same_rows, index_by_key

FIRST = date(2027, 12, 16)
LAST = date(2029, 3, 31)


def _reference_occurrences(start: date, rule: dict):
    for step in range(0, 12_000, rule.get("every", 1)):
        if rule["unit"] in ("day", "week"):
            yield start + timedelta(**{f"{rule['unit']}s": step})
        elif step < 500:
            year, month = divmod(
                start.year * 12
                + start.month
                - 1
                + step * (12 if rule["unit"] == "year" else 1),
                12,
            )
            for day in rule.get("days", [start.day]):
                yield date(
                    year, month + 1, min(day, calendar.monthrange(year, month + 1)[1])
                )


def test_due_dates_match_reference_implementation(spark):
    rules = [
        {"unit": unit, "every": interval}
        for unit in ("day", "week", "month", "year")
        for interval in (1, 2, 5)
    ]
    rules += [
        {"unit": "month", "days": [1, 15, 31]},
        {"unit": "week", "until": "2028-02-01"},
    ]
    start_dates = [
        date(2000, 2, 29),
        date(2027, 10, 31),
        FIRST,
        date(2028, 1, 10),
        LAST,
        date(2030, 1, 1),
    ]
    cases = [*itertools.product(start_dates, rules)]
    entries_df = spark.createDataFrame(
        [(start, json.dumps(rule)) for start, rule in cases],
        "next_date date, recurrence_json string",
    )
    expected = [
        (start, json.dumps(rule), day)
        for start, rule in cases
        for day in _reference_occurrences(start, rule)
        if max(start, FIRST) <= day <= date.fromisoformat(rule.get("until", str(LAST)))
    ]
    assert_same_rows(expand_due_dates(entries_df, FIRST, LAST).collect(), expected)


def test_invalid_recurrence_yields_single_occurrence(spark):
    # These rules are intentionally invalid.
    rules = [
        None,
        "",
        '{"every":1,"un',
        '{"every":0,"unit":"day"}',
        '{"unit":"fortnight"}',
        "[]",
    ]
    entries_df = spark.createDataFrame(
        [(FIRST, rule) for rule in rules], "next_date date, recurrence_json string"
    )
    assert_same_rows(
        expand_due_dates(entries_df, FIRST, LAST).collect(),
        [(FIRST, rule, FIRST) for rule in rules],
    )


def test_forecast_starts_from_current_cash_balance(books, run):
    monthly_rule = '{"every":1,"unit":"month"}'
    books.txn("2026-06-15", 100)
    books.txn("2026-05-15", -70, "scheduled", recurrence_json=monthly_rule)
    books.txn("2026-08-01", 25, "scheduled")
    books.txn(
        "2026-07-01", -999, "scheduled", recurrence_json=monthly_rule, deletion_count=1
    )
    books.txn(
        "2026-07-01", -999, "scheduled", account_id=books.account("Closed", closed=1)
    )
    forecast = run(scheduled_cash_forecast, months=2)
    assert index_by_key(
        forecast,
        "month",
        "entries",
        "inflow",
        "outflow",
        "overdue",
        "balance",
        "overdrawn",
    ) == {
        "2026-06": (2, 0, 140, -70, -40, True),
        "2026-07": (1, 0, 70, 0, -110, True),
        "2026-08": (2, 25, 70, 0, -155, True),
    }


def test_forecast_includes_unposted_and_future_dated_entries(books, run):
    books.txn("2026-06-01", 100)
    books.txn("2026-06-15", -900, "scheduled")
    books.txn("2026-04-10", -40, "scheduled")
    books.txn("2026-06-22", -500)
    books.txn("2026-07-31", 2000)
    books.txn("2026-08-01", 7)
    forecast = run(scheduled_cash_forecast, months=1)
    assert index_by_key(
        forecast, "month", "outflow", "overdue", "posted_ahead", "balance", "overdrawn"
    ) == {
        "2026-06": (940, -40, -500, -1340, True),
        "2026-07": (0, 0, 2000, 660, False),
    }
