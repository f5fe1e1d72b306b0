"""Join exchange rates to DataFrames that have a ``currency`` column.

Cash flows use the rate as of their date, historical balances use month-end rates, and current values
use the latest rate. A currency with no rates gets a null ``fx_rate``, never 0 or 1.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_distinct, expr, lit, when

from daybook.functions import ColumnOrName
from daybook.functions.money import convert, convert_to_cents
from daybook.ledger import Ledger, view
from daybook.operators.asof import BucketedCalendar, as_of_join
from daybook.operators.joins import allow_skew_split, estimate_size_bytes
from daybook.params import Params, shift_months
from daybook.rates.table import PAIR_COLUMNS, SPOT_SOURCES, rate_table
from daybook.sources.storage import materialize
from daybook.sources.tables import SCHEMAS

# Maximum in-memory size for broadcasting rates. Larger tables use a shuffle join.
BROADCAST_BYTES = 64 * 2**20
SPAN_BYTES = 80

CALENDAR_YEARS = 25
BUCKET_DAYS = 16


@dataclass(frozen=True)
class RateSeries:
    """A subset of the rate table, with the calendar and broadcast flag needed for an as-of join."""

    rows: DataFrame
    calendar: BucketedCalendar
    small: bool

    @classmethod
    def stored(
        cls, table: DataFrame, predicate: Column, calendar: BucketedCalendar
    ) -> RateSeries:
        """Filter a persisted rate table by ``predicate`` and check whether the result can be broadcast.

        The size estimate reflects the join input: one row per rate, plus one per currency pair and bucket.
        """
        rows = table.filter(predicate)
        if estimate_size_bytes(table) > BROADCAST_BYTES:
            return cls(rows, calendar, small=False)
        rate_count, pair_count = (
            rows.coalesce(1).agg(count("*"), count_distinct(*PAIR_COLUMNS)).first()
        )
        return cls(
            rows,
            calendar,
            (rate_count + pair_count * (calendar.buckets + 1)) * SPAN_BYTES
            <= BROADCAST_BYTES,
        )

    def attach(
        self, facts: DataFrame, day: str, value: str = "rate AS fx_rate", **keys: str
    ) -> DataFrame:
        """Add ``value`` from the latest rate on or before ``day``, using an as-of join.

        There is no staleness limit. Rows dated before the earliest rate are backfilled with that rate.
        ``keys`` maps join key columns in ``facts`` to the corresponding rate columns.
        """
        key_exprs = (f"{rate_key} AS {fact_key}" for fact_key, rate_key in keys.items())
        series = self.rows.selectExpr(*key_exprs, "rate_date", value)
        return as_of_join(
            facts,
            series,
            [*keys],
            day,
            "rate_date",
            self.calendar,
            backfill=True,
            broadcast=self.small,
        )


class Exchange(Protocol):
    """Provides ``fx_rate`` for a ledger's reports. ``derived`` is true if it may be an inverse or cross rate."""

    derived: bool

    def on_day(self, rows: DataFrame, day: str) -> DataFrame:
        """Add the rate as of each row's ``day``."""

    def latest(self, rows: DataFrame) -> DataFrame:
        """Add the latest rate, even if it is future-dated."""


@dataclass(frozen=True)
class _SingleBaseExchange:
    series: RateSeries
    base: str
    derived: bool

    def on_day(self, rows: DataFrame, day: str) -> DataFrame:
        return with_identity_rate(
            self.series.attach(rows, day, currency="from_ccy"), lit(self.base)
        )

    def latest(self, rows: DataFrame) -> DataFrame:
        rates = self.series.rows.groupBy(expr("from_ccy AS currency"))
        rates = rates.agg(expr("max_by(rate, rate_date) AS fx_rate"))
        joined = rows.join(
            rates.hint("broadcast") if self.series.small else rates, "currency", "left"
        )
        return with_identity_rate(joined, lit(self.base))


def uses_derived_rates(ledger: Ledger) -> bool:
    """Return whether the full rate table is requested, or required because cached rates target a non-base currency."""
    params = ledger.params
    return (
        params.base != params.pivot
        or params.spot_rates
        or params.rate_table is not None
    )


def build_history_calendar(params: Params) -> BucketedCalendar:
    """Build the bucketed calendar used to convert rows of any date."""
    return BucketedCalendar(
        shift_months(params.today, -12 * CALENDAR_YEARS), params.today, BUCKET_DAYS
    )


@view
def full_rates(ledger: Ledger) -> DataFrame:
    """Read the rate table at ``params.rate_table`` if set, otherwise derive it from the ledger."""
    if ledger.params.rate_table is None:
        return rate_table(ledger)
    return (
        ledger.table("books")
        .sparkSession.read.schema(SCHEMAS["fx_rates"])
        .parquet(ledger.params.rate_table)
    )


@view
def rates_into_base(ledger: Ledger) -> RateSeries:
    """Return the rate series from each currency to the run's base currency."""
    targets_base = col("to_ccy") == ledger.params.base
    if ledger.params.rate_table is not None:
        table = full_rates(ledger)
    elif uses_derived_rates(ledger):
        table = materialize(full_rates(ledger).filter(targets_base), "rates")
    else:
        table = ledger.table("fx_rates")
    return RateSeries.stored(table, targets_base, build_history_calendar(ledger.params))


@view
def exchange(ledger: Ledger) -> Exchange:
    """Return the ledger's ``Exchange``. Unless overridden, it converts all books to the run's base currency."""
    return _SingleBaseExchange(
        rates_into_base(ledger), ledger.params.base, uses_derived_rates(ledger)
    )


def with_rate_as_of(rows: DataFrame, ledger: Ledger, day: str) -> DataFrame:
    """Add ``fx_rate``, the rate to the base currency as of each row's ``day``."""
    return exchange(ledger).on_day(rows, day)


def with_latest_rate(rows: DataFrame, ledger: Ledger) -> DataFrame:
    """Add ``fx_rate``, the latest rate to the base currency, even if it is future-dated."""
    return exchange(ledger).latest(rows)


def with_rate_into_own_base(
    rows: DataFrame, ledger: Ledger, day: str, base_currencies: DataFrame
) -> DataFrame:
    """Add ``fx_rate`` like ``with_rate_as_of``, but targeting each row's own ``base_currency``.

    Expects rows within the reporting period whose ``base_currency`` appears in ``base_currencies``.
    """
    series = get_series_into_bases(
        full_rates(ledger),
        base_currencies,
        BucketedCalendar(*ledger.params.period, BUCKET_DAYS),
    )
    return with_identity_rate(
        series.attach(rows, day, currency="from_ccy", base_currency="to_ccy"),
        col("base_currency"),
    )


def get_series_into_bases(
    rates: DataFrame, base_currencies: DataFrame, calendar: BucketedCalendar
) -> RateSeries:
    """Return the rate series that target any ``base_currency`` in ``base_currencies``."""
    target_currencies = allow_skew_split(
        base_currencies.selectExpr("base_currency AS to_ccy").distinct(), "to_ccy"
    )
    table = materialize(rates.join(target_currencies, "to_ccy", "left_semi"), "rates")
    return RateSeries.stored(table, expr("from_ccy != to_ccy"), calendar)


def with_identity_rate(rows: DataFrame, base: Column) -> DataFrame:
    """Set ``fx_rate`` to 1 for rows already in the base currency."""
    return rows.withColumn(
        "fx_rate", when(col("currency") == base, 1.0).otherwise(col("fx_rate"))
    )


def to_base_amount(amount: ColumnOrName, ledger: Ledger) -> Column:
    """Convert ``amount`` to the base currency using ``fx_rate``, for later aggregation or rounding."""
    return convert(amount, derived_rate=exchange(ledger).derived)


def to_base_cents(amount: str, ledger: Ledger) -> Column:
    """Convert ``amount`` to the base currency using ``fx_rate``, rounded to cents."""
    return convert_to_cents(amount, derived_rate=exchange(ledger).derived)


def get_daily_rates_into_base(ledger: Ledger) -> DataFrame:
    """Return the rates to the base currency, excluding those sourced from a book's spot rate."""
    return rates_into_base(ledger).rows.filter(~col("source").isin(*SPOT_SOURCES))


def has_only_spot_rates(ledger: Ledger) -> Column:
    """Check whether no daily series targets the base currency, in which case all history converts at spot rates."""
    return get_daily_rates_into_base(ledger).agg(count("*") == 0).scalar()
