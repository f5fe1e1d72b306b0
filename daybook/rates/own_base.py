"""Convert each book to its own base currency, using only the cached rates and that book's spot quotes.

A book's rate table differs from the shared table without spot quotes only on the few dates it has quotes for.
Only those dates are computed per book, and each row uses the better as-of match of the shared and per-book rates.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_append,
    array_except,
    col,
    collect_set,
    expr,
    lit,
    size,
)

from daybook.ledger import Ledger
from daybook.model.books import base_currencies
from daybook.operators.asof import BucketedCalendar
from daybook.operators.joins import (
    broadcast_if_small,
    is_broadcastable,
    allow_skew_split,
)
from daybook.rates.convert import (
    RateSeries,
    with_identity_rate,
    exchange,
    build_history_calendar,
    get_series_into_bases,
)
from daybook.rates.table import (
    PAIR_COLUMNS,
    with_derived_rates,
    merge_rates,
    spot_rates,
)
from daybook.sources.storage import materialize

BOOK_KEY = ("book_id",)


@dataclass(frozen=True)
class PerBookExchange:
    """An ``Exchange`` for rows with a ``book_id``."""

    bases: DataFrame
    common: RateSeries
    own: RateSeries
    derived: bool = True

    @classmethod
    def of(cls, ledger: Ledger) -> PerBookExchange:
        """Compute and materialize the exchange rates for a ledger's books."""
        params = ledger.params
        cached_rates = ledger.table("fx_rates")
        bases = materialize(base_currencies(ledger), "bases")
        shared_series = get_series_into_bases(
            with_derived_rates(cached_rates, params.pivot),
            bases,
            build_history_calendar(params),
        )

        spot_quotes = spot_rates(ledger.table("books"), BOOK_KEY)
        required_currencies = (
            _get_book_currencies(ledger)
            .union(bases)
            .groupBy(*BOOK_KEY)
            .agg(collect_set("currency").alias("needed"))
        )
        same_day_rates = (
            spot_quotes.select(*BOOK_KEY, "rate_date")
            .distinct()
            .join(required_currencies, "book_id")
            .join(cached_rates, "rate_date")
        )
        unused_currencies = array_except(
            array(*PAIR_COLUMNS), array_append("needed", params.pivot)
        )
        merged_rates = merge_rates(
            same_day_rates.filter(size(unused_currencies) == 0).drop("needed"),
            spot_quotes,
            by=BOOK_KEY,
        )
        book_rates = (
            with_derived_rates(merged_rates, params.pivot, BOOK_KEY)
            .join(bases, "book_id")
            .filter("to_ccy = base_currency")
        )
        book_rates = materialize(book_rates, "own_rates")
        # Each book has very few rates of its own, so a single-day calendar is sufficient.
        book_series = RateSeries(
            book_rates,
            BucketedCalendar(params.today, params.today, 1),
            is_broadcastable(book_rates, book_rates),
        )
        return cls(broadcast_if_small(bases, bases), shared_series, book_series)

    def applied_to(self, ledger: Ledger) -> Ledger:
        """Return a ledger whose views and reports express every ``*_base`` value in the book's own currency."""
        return ledger.with_views({exchange: self})

    def on_day(self, df: DataFrame, date_col: str) -> DataFrame:
        """Add ``fx_rate``, preferring the latest rate on or before ``date_col``, then the earliest after it."""
        with_rates = df.join(self.bases, "book_id")
        quote_sql = "struct(rate_date, rate)"
        with_rates = self.common.attach(
            with_rates,
            date_col,
            f"{quote_sql} AS common",
            currency="from_ccy",
            base_currency="to_ccy",
        )
        with_rates = self.own.attach(
            with_rates,
            date_col,
            f"{quote_sql} AS own",
            book_id="book_id",
            currency="from_ccy",
        )

        def build_sort_key(rate_col: str) -> str:
            return f"({rate_col} IS NULL, {rate_col}.rate_date > {date_col}, abs(datediff({rate_col}.rate_date, {date_col})))"

        best_rate = expr(
            f"if({build_sort_key('own')} <= {build_sort_key('common')}, own.rate, common.rate)"
        )
        with_rates = with_identity_rate(
            with_rates.withColumn("fx_rate", best_rate), col("base_currency")
        )
        return with_rates.drop("base_currency", "common", "own")

    def latest(self, df: DataFrame) -> DataFrame:
        """Add the latest rate as ``fx_rate``."""
        return self.on_day(df.withColumn("last_day", lit(date.max)), "last_day").drop(
            "last_day"
        )

    def warnings(self, ledger: Ledger) -> DataFrame:
        """Return each book's foreign currencies that have no daily series, with the applicable ``warning``."""
        daily_pairs = self.common.rows.selectExpr(
            "from_ccy AS currency", "to_ccy AS base_currency"
        ).distinct()
        spot_warnings = self.own.rows.selectExpr(
            "book_id", "from_ccy AS currency", "'only a spot rate' AS warning"
        ).distinct()
        return (
            _get_book_currencies(ledger)
            .join(self.bases, "book_id")
            .filter("NOT currency <=> base_currency")
            .join(
                allow_skew_split(daily_pairs, "currency"),
                daily_pairs.columns,
                "left_anti",
            )
            .join(spot_warnings, ["book_id", "currency"], "left")
            .selectExpr(
                "book_id", "currency", "coalesce(warning, 'no rate') AS warning"
            )
        )


def _get_book_currencies(ledger: Ledger) -> DataFrame:
    """Return the currencies that each book may need to convert."""
    accounts, securities = (
        ledger.live(table).select("book_id", "currency")
        for table in ("accounts", "securities")
    )
    return accounts.union(securities).dropna().distinct()
