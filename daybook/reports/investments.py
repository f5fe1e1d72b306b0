"""Portfolios, gains and investment income."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, desc, expr, lit

from daybook.functions.dates import in_date_range, seconds_to_date
from daybook.functions.money import (
    round_to_cents,
    percent,
    percent_of_positive,
    ratio,
    whole,
)
from daybook.ledger import Ledger
from daybook.model.holdings import NEGLIGIBLE_UNITS, enrich_positions, holdings
from daybook.model.quotes import with_latest_price
from daybook.model.trades import INCOME_ACTIONS, trades, with_action
from daybook.operators.joins import allow_skew_split
from daybook.operators.ranking import sum_over_group, top_k
from daybook.rates.convert import to_base_amount

UNKNOWN_ASSET_CLASS = "Unknown"


def portfolio(ledger: Ledger) -> DataFrame:
    """Return every holding with its value, cost, unrealized gain and weight in the book's portfolio."""
    holdings_df = holdings(ledger)
    totals = holdings_df.groupBy("book_id").agg(expr("sum(value_base) AS book_total"))
    percentages = {
        "gain_pct": percent_of_positive("unrealized_gain", "cost_basis"),
        "weight_pct": percent("value_base", "book_total"),
    }
    return (
        holdings_df.join(allow_skew_split(totals, "book_id"), "book_id")
        .withColumns(percentages)
        .selectExpr(
            "position_id",
            "book_id",
            "account",
            "security",
            "ticker",
            "currency",
            "round(units, 4) AS units",
            "price",
            "price_date",
            "round(value) AS value",
            "round(cost_basis) AS cost_basis",
            "round(unrealized_gain) AS unrealized_gain",
            "gain_pct",
            "round(value_base) AS value_base",
            "weight_pct",
        )
    )


def allocation(ledger: Ledger) -> DataFrame:
    """Break down each portfolio by asset class and, separately, by currency."""
    unpivot_sql = f"""stack(2,
        'asset class', coalesce(asset_class, '{UNKNOWN_ASSET_CLASS}'),
        'currency', currency) AS (dimension, bucket)"""
    return (
        holdings(ledger)
        .selectExpr("book_id", unpivot_sql, "value_base")
        .groupBy("book_id", "dimension", "bucket")
        .agg(expr("count(*) AS positions"), expr("sum(value_base) AS value_base"))
        .withColumn("book_total", sum_over_group("value_base", "book_id", "dimension"))
        .withColumns(
            {
                "value_base": whole("value_base"),
                "share_pct": percent("value_base", "book_total"),
            }
        )
        .drop("book_total")
    )


def portfolio_totals(ledger: Ledger) -> DataFrame:
    """Return each portfolio's value and unrealized gain, with the date range of the prices used."""
    return (
        holdings(ledger)
        .groupBy("book_id")
        .agg(
            expr("count(*) AS positions"),
            whole(F.sum("value_base")).alias("value_base"),
            whole(F.sum(to_base_amount("unrealized_gain", ledger))).alias(
                "unrealized_gain_base"
            ),
            expr("min(price_date) AS oldest_price"),
            expr("max(price_date) AS newest_price"),
        )
    )


def unrealized_by_lot(ledger: Ledger) -> DataFrame:
    """Return the unconverted cost, value and gain, and the holding period, of each open tax lot with nonzero cost."""
    lots = (
        with_latest_price(enrich_positions(ledger.live("positions"), ledger), ledger)
        .selectExpr(
            "position_id",
            "book_id",
            "account",
            "security",
            "ticker",
            "currency",
            "price",
            "inline(lots)",
        )
        .filter(
            f"deletion_count = 0 AND abs(units) > {NEGLIGIBLE_UNITS} AND cost_basis != 0"
        )
    )
    gain = expr("units * price - cost_basis")
    derived_columns = {
        "acquired": seconds_to_date("acquired_secs"),
        "days_held": datediff(
            lit(ledger.params.today), seconds_to_date("acquired_secs")
        ),
        "cost_per_unit": ratio("cost_basis", "units", 4),
        "unrealized_gain": round_to_cents(gain),
        "gain_pct": percent(gain, "cost_basis"),
    }
    return lots.withColumns(derived_columns).selectExpr(
        "position_id",
        "lot_no",
        "book_id",
        "account",
        "security",
        "ticker",
        "currency",
        "acquired",
        "days_held",
        "round(units, 4) AS units",
        "round(cost_basis, 2) AS cost_basis",
        "cost_per_unit",
        "price",
        "round(units * price, 2) AS value",
        "unrealized_gain",
        "gain_pct",
    )


def dividends_by_year(ledger: Ledger) -> DataFrame:
    """Aggregate the period's dividend and interest income by calendar year and security name."""
    return (
        with_action(trades(ledger).filter(in_date_range(*ledger.params.period)), ledger)
        .filter(col("action").isin(*INCOME_ACTIONS))
        .groupBy(
            "book_id",
            expr("year(txn_date) AS year"),
            "security",
            "ticker",
            "action",
            "currency",
        )
        .agg(
            expr("count(*) AS payments"),
            round_to_cents(F.sum("amount")).alias("amount"),
            whole(F.sum(to_base_amount("amount", ledger))).alias("amount_base"),
        )
    )


def recent_trades(ledger: Ledger, k: int = 100) -> DataFrame:
    """Return each book's ``k`` most recent investment transactions in the period."""
    latest_trades = top_k(
        trades(ledger).filter(in_date_range(*ledger.params.period)),
        ["book_id"],
        [desc("txn_date"), "txn_id"],
        k,
    )
    return (
        with_action(latest_trades, ledger, "account", "units", "commission", "note")
        .withColumn("amount_base", whole(to_base_amount("amount", ledger)))
        .selectExpr(
            "txn_id",
            "book_id",
            "txn_date",
            "account",
            "action",
            "security",
            "ticker",
            "round(units, 4) AS units",
            "round(amount, 2) AS amount",
            "currency",
            "amount_base",
            "round(commission, 2) AS commission",
            "note",
        )
    )
