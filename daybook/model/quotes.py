"""Securities and their prices. Prices are in the security's currency."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, greatest, lit

from daybook.functions.dates import (
    seconds_to_date,
    month_end,
    month_number,
    month_number_col,
)
from daybook.ledger import Ledger, view
from daybook.operators.asof import BucketedCalendar, as_of_join


@view
def securities(ledger: Ledger) -> DataFrame:
    """Return live securities. A null currency means the holding account's currency applies."""
    return ledger.live("securities").drop("deletion_count")


@view
def priced_quotes(ledger: Ledger) -> DataFrame:
    """Return live quotes with a non-null closing price, adding ``quote_date``."""
    quotes = ledger.live("security_quotes").filter("close_price IS NOT NULL")
    return quotes.withColumn("quote_date", seconds_to_date("quote_secs"))


@view
def daily_quotes(ledger: Ledger) -> DataFrame:
    """Deduplicate quotes by security and day, keeping the highest closing price."""
    max_close_price = expr("max(close_price) AS close_price")
    return (
        priced_quotes(ledger)
        .groupBy("book_id", "security_id", "quote_date")
        .agg(max_close_price)
    )


@view
def latest_quotes(ledger: Ledger) -> DataFrame:
    """Return the latest dated row of ``daily_quotes`` per security, even if it is future-dated.

    This is a single order-independent aggregation, so it also works on a streaming DataFrame.
    """
    return (
        priced_quotes(ledger)
        .filter("security_id IS NOT NULL AND quote_date IS NOT NULL")
        .groupBy("security_id", "book_id")
        .agg(expr("max(struct(quote_date, close_price)) AS newest"))
        .selectExpr("book_id", "security_id", "newest.quote_date", "newest.close_price")
    )


def with_latest_price(df: DataFrame, ledger: Ledger) -> DataFrame:
    """Add the latest ``price`` and ``price_date`` by ``security_id``, or nulls if the security was never priced."""
    latest_prices = latest_quotes(ledger).selectExpr(
        "security_id", "close_price AS price", "quote_date AS price_date"
    )
    return df.join(latest_prices, "security_id", "left")


def with_month_end_price(df: DataFrame, ledger: Ledger) -> DataFrame:
    """Add the latest ``price`` as of each row's ``month_end``, from the start of the period onwards.

    Quotes are pre-aggregated to one per security and month, with earlier months rolled into the period's first.
    """
    start, _ = ledger.params.period
    monthly_prices = (
        priced_quotes(ledger)
        .filter("security_id IS NOT NULL AND quote_date IS NOT NULL")
        .groupBy(
            "security_id",
            greatest(month_number_col("quote_date"), lit(month_number(start))).alias(
                "month_no"
            ),
        )
        .agg(expr("max(struct(quote_secs, close_price)).close_price AS price"))
        .select("security_id", month_end().alias("priced_by"), "price")
    )
    calendar = BucketedCalendar(start, ledger.params.today, bucket_days=366)
    return as_of_join(
        df, monthly_prices, ["security_id"], "month_end", "priced_by", calendar
    )
