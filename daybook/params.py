"""Parameters shared by all reports in a run."""

from __future__ import annotations

import calendar
from dataclasses import dataclass
from datetime import date, timedelta

DEFAULT_TODAY = date(2026, 6, 15)

# Rates, prices and accounts count as stale after this many days without an update.
STALE_AFTER_DAYS = 30


def shift_months(day: date, months: int) -> date:
    """Shift a date by whole months, clamping to the last day of a shorter month."""
    year, month = divmod(day.year * 12 + day.month - 1 + months, 12)
    return date(year, month + 1, min(day.day, calendar.monthrange(year, month + 1)[1]))


@dataclass(frozen=True)
class Params:
    """Reporting date, period and currency.

    Attributes:
        today: The as-of date. Reports never read the system clock, so reruns are deterministic.
        start: First day of the reporting period; defaults to twelve months before ``today``.
        end: Last day of the reporting period; defaults to ``today``.
        base: Currency of every ``*_base`` column.
        pivot: Quote currency of the cached rate series. Conversion to a different ``base``
            uses inverse rates and cross rates through the pivot.
        spot_rates: Also convert with the books' spot quotes, and with inverse and cross rates.
        rate_table: Path of a stored full rate table to convert with, such as one written by a refresh.
    """

    today: date = DEFAULT_TODAY
    start: date | None = None
    end: date | None = None
    base: str = "USD"
    pivot: str = "USD"
    spot_rates: bool = False
    rate_table: str | None = None

    def __post_init__(self) -> None:
        for field in ("base", "pivot"):
            code = getattr(self, field)
            if not code.isalnum():
                raise ValueError(f"{field} must be a currency code, not {code!r}")
            object.__setattr__(self, field, code.upper())
        start, end = self.period
        if start > end:
            raise ValueError(f"the period starts on {start}, after its end on {end}")

    @property
    def period(self) -> tuple[date, date]:
        """First and last day of the reporting period, inclusive."""
        return self.start or shift_months(self.today, -12), self.end or self.today

    @property
    def stale_before(self) -> date:
        """Staleness cutoff: anything last updated before this date is stale."""
        return self.days_ago(STALE_AFTER_DAYS)

    @property
    def last_full_month(self) -> date:
        """First day of the previous month, relative to ``today``."""
        return shift_months(self.today.replace(day=1), -1)

    def days_ago(self, days: int) -> date:
        """Return the date ``days`` days before ``today``."""
        return self.today - timedelta(days=days)

    def full_months(self, months: int) -> tuple[date, date]:
        """Return the inclusive date range of the last ``months`` complete months."""
        return shift_months(self.today.replace(day=1), -months), self.days_ago(
            self.today.day
        )


DEFAULTS = Params()
