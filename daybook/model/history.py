"""Month-end balances and positions.

Transactions are pre-aggregated by month, so joins and running totals process at most one row
per account and month, regardless of transaction volume.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, greatest, lit

from daybook.functions.dates import (
    month_end,
    format_month,
    month_number,
    month_number_col,
)
from daybook.functions.money import convert_value
from daybook.ledger import Ledger, view
from daybook.model.accounts import accounts, open_accounts, posted
from daybook.model.holdings import NEGLIGIBLE_UNITS, UNITS_TYPE
from daybook.model.quotes import with_month_end_price
from daybook.model.trades import extract_trades
from daybook.model.transactions import entries
from daybook.operators.joins import broadcast_if_small, shared, allow_skew_split
from daybook.operators.running import forward_fill_months, with_running_total
from daybook.rates.convert import to_base_cents, with_rate_as_of

_MIN_MONTH_NUMBER = -(2**30)


def _clamp_month(month: Column, min_date: date | None) -> Column:
    return greatest(month, lit(month_number(min_date))) if min_date else month


def aggregate_monthly_activity(
    ledger: Ledger, start_date: date | None, with_units: bool = False
) -> DataFrame:
    """Sum transactions by account and month, and also by position if ``with_units`` is set.

    Months before ``start_date`` are rolled into its month. Cash, units and each book's date range are all
    derived from this result, so building a history scans the transactions only once.
    """
    group_keys = [
        "book_id",
        "account_id",
        "entity_no",
        _clamp_month(month_number_col("txn_date"), start_date).alias("month_no"),
    ]
    agg_exprs = [expr("sum(amount) AS amount")]
    if with_units:
        group_keys = [*group_keys, "position_id"]
        agg_exprs = [*agg_exprs, expr("sum(units) AS units")]
    return shared(entries(ledger).groupBy(*group_keys).agg(*agg_exprs))


def _get_history_ranges(activity: DataFrame, ledger: Ledger) -> DataFrame:
    """Return each book's month range, from its first posted transaction to its last, or to today if later."""
    last_month = _clamp_month(F.max("month_no"), ledger.params.today).alias(
        "last_month_no"
    )
    return (
        posted(activity, ledger)
        .groupBy("book_id")
        .agg(expr("min(month_no) AS first_month_no"), last_month)
    )


def _expand_to_month_ends(
    totals: DataFrame, ledger: Ledger, month_ranges: DataFrame
) -> DataFrame:
    totals_with_range = totals.join(
        broadcast_if_small(
            allow_skew_split(month_ranges, "book_id"), ledger.table("books")
        ),
        "book_id",
    )
    monthly_totals = forward_fill_months(
        totals_with_range, "first_month_no", "last_month_no"
    )
    return monthly_totals.withColumns(
        {"month": format_month(), "month_end": month_end()}
    )


def compute_balances(
    activity: DataFrame, ledger: Ledger, selected_accounts: DataFrame
) -> DataFrame:
    """Compute ``monthly_balances`` for ``selected_accounts`` from the output of ``aggregate_monthly_activity``."""
    opening_balances = selected_accounts.selectExpr(
        "account_id", f"{_MIN_MONTH_NUMBER} AS month_no", "0 AS amount"
    )
    changes = posted(activity, ledger)
    if "position_id" in activity.columns:
        changes = changes.groupBy("account_id", "month_no").agg(
            expr("sum(amount) AS amount")
        )
    changes = changes.select(*opening_balances.columns).union(opening_balances)
    totals = with_running_total(changes, ["account_id"], "amount", "balance").join(
        selected_accounts, "account_id"
    )
    return (
        with_rate_as_of(
            _expand_to_month_ends(
                totals, ledger, _get_history_ranges(activity, ledger)
            ),
            ledger,
            "month_end",
        )
        .withColumn("balance_base", to_base_cents("balance", ledger))
        .selectExpr(
            "account_id",
            "month",
            "book_id",
            "month_end",
            "account",
            "account_type",
            "currency",
            "balance",
            "fx_rate",
            "balance_base",
        )
    )


@view
def monthly_balances(ledger: Ledger) -> DataFrame:
    """Return each live account's month-end cash balances over its book's history, converted at month-end rates."""
    return compute_balances(
        aggregate_monthly_activity(ledger, None), ledger, accounts(ledger)
    )


@view
def period_activity(ledger: Ledger) -> DataFrame:
    """Return monthly activity, including units, from the start of the period onwards."""
    return aggregate_monthly_activity(ledger, ledger.params.period[0], with_units=True)


@view
def position_history(ledger: Ledger) -> DataFrame:
    """Return month-end units and value per account and security, from the start of the period onwards.

    Lots only reflect the current state, so units are reconstructed from all trades. The value is null for
    months before a security's first quote. Books with no open accounts are excluded.
    """
    activity = period_activity(ledger)
    changes = (
        extract_trades(activity.filter("units IS NOT NULL"), ledger)
        .filter("security_id IS NOT NULL")
        .withColumn("currency", coalesce("security_currency", "currency"))
        .groupBy("account_id", "security_id", "month_no", "book_id", "currency")
        .agg(expr("sum(units) AS change"))
    )
    totals = with_running_total(
        changes, ["account_id", "security_id"], "change", "units"
    )
    month_ranges = _get_history_ranges(activity, ledger).join(
        open_accounts(ledger).select("book_id").distinct(), "book_id"
    )
    monthly_positions = _expand_to_month_ends(
        totals.filter(f"abs(units) > {NEGLIGIBLE_UNITS}"), ledger, month_ranges
    )
    priced_positions = with_rate_as_of(
        with_month_end_price(monthly_positions, ledger), ledger, "month_end"
    )
    return priced_positions.withColumn(
        "value_base", convert_value(expr(f"CAST(units AS {UNITS_TYPE}) * price"))
    ).selectExpr(
        "account_id",
        "security_id",
        "month",
        "book_id",
        "currency",
        "units",
        "price",
        "value_base",
    )
