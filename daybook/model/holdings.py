"""Current holdings, derived from tax lots."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr

from daybook.ledger import Ledger, view
from daybook.model.quotes import securities, with_latest_price
from daybook.rates.convert import to_base_cents, with_latest_rate

# Quantities at or below this threshold are rounding errors, not holdings.
NEGLIGIBLE_UNITS = "0.000001"

# Precision is high enough to sum units and costs, while leaving room to multiply by a price.
UNITS_TYPE = "decimal(22,8)"
COST_TYPE = "decimal(22,4)"


def sum_lot_field(field: str, result_type: str) -> Column:
    """Sum a field over a position's live lots, returning null if there are no non-null values."""
    return expr(f"""aggregate(
        filter(lots, lot -> lot.deletion_count = 0 AND lot.{field} IS NOT NULL),
        CAST(NULL AS {result_type}),
        (total, lot) -> CAST(coalesce(total, 0) + lot.{field} AS {result_type}))""")


@view
def security_lookup(ledger: Ledger) -> DataFrame:
    """Return a lookup of live securities with the columns used in reports."""
    return securities(ledger).selectExpr(
        "security_id",
        "name AS security",
        "ticker",
        "asset_class",
        "currency AS security_currency",
    )


def enrich_positions(positions: DataFrame, ledger: Ledger) -> DataFrame:
    """Inner join positions to live securities and accounts, adding names, ``closed`` and ``currency``."""
    account_lookup = ledger.live("accounts").selectExpr(
        "account_id", "name AS account", "closed", "currency"
    )
    return (
        positions.join(security_lookup(ledger), "security_id")
        .join(account_lookup, "account_id")
        .withColumn("currency", coalesce("security_currency", "currency"))
    )


@view
def held_positions(ledger: Ledger) -> DataFrame:
    """Return unpriced long and short positions in open accounts, with total ``units`` and ``cost_basis``."""
    lot_totals = {
        "units": sum_lot_field("units", UNITS_TYPE),
        "cost_basis": sum_lot_field("cost_basis", COST_TYPE),
    }
    nonzero_positions = (
        ledger.live("positions")
        .withColumns(lot_totals)
        .filter(f"abs(units) > {NEGLIGIBLE_UNITS}")
    )
    return enrich_positions(nonzero_positions, ledger).filter("closed = 0")


@view
def priced_positions(ledger: Ledger) -> DataFrame:
    """Return ``held_positions`` with their latest price."""
    return with_latest_price(held_positions(ledger), ledger)


@view
def holdings(ledger: Ledger) -> DataFrame:
    """Return holdings valued at the latest price and exchange rate. Rows missing either are kept, with nulls."""
    valuation_columns = {
        "value": expr("round(units * price, 2)"),
        "unrealized_gain": expr("round(units * price - cost_basis, 2)"),
    }
    return (
        with_latest_rate(priced_positions(ledger), ledger)
        .withColumns(valuation_columns)
        .withColumn("value_base", to_base_cents("value", ledger))
        .selectExpr(
            "position_id",
            "book_id",
            "account_id",
            "account",
            "security_id",
            "security",
            "ticker",
            "asset_class",
            "currency",
            "units",
            "price",
            "price_date",
            "value",
            "cost_basis",
            "unrealized_gain",
            "fx_rate",
            "value_base",
        )
    )


def get_foreign_currencies(ledger: Ledger, closed_too: bool = True) -> DataFrame:
    """Return the distinct non-base currencies used by each book's accounts and holdings."""
    accounts = (
        ledger.live("accounts")
        if closed_too
        else ledger.live("accounts").filter("closed = 0")
    )
    currencies = accounts.select("book_id", "currency").union(
        held_positions(ledger).select("book_id", "currency")
    )
    return currencies.filter(col("currency") != ledger.params.base).distinct()
