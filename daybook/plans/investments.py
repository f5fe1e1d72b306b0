"""Jobs that report portfolios and their returns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from daybook.functions.money import cast_decimals_to_double
from daybook.ledger import Ledger
from daybook.params import DEFAULTS, Params
from daybook.reports import investments, returns


def portfolio_holdings(
    spark: SparkSession, data_dir: str, params: Params = DEFAULTS
) -> DataFrame:
    """Return every holding with its value, cost, unrealised gain and portfolio weight."""
    return cast_decimals_to_double(
        investments.portfolio(Ledger.open(spark, data_dir, params))
    )


def portfolio_allocation(
    spark: SparkSession, data_dir: str, params: Params = DEFAULTS
) -> DataFrame:
    """Return each book's portfolio allocation by asset class and by currency."""
    return cast_decimals_to_double(
        investments.allocation(Ledger.open(spark, data_dir, params))
    )


def portfolio_totals(
    spark: SparkSession, data_dir: str, params: Params = DEFAULTS
) -> DataFrame:
    """Return each book's portfolio value and unrealised gain, with the age of its prices."""
    return cast_decimals_to_double(
        investments.portfolio_totals(Ledger.open(spark, data_dir, params))
    )


def unrealized_by_lot(
    spark: SparkSession, data_dir: str, params: Params = DEFAULTS
) -> DataFrame:
    """Return the cost, value, unrealised gain and holding period of every open tax lot."""
    return cast_decimals_to_double(
        investments.unrealized_by_lot(Ledger.open(spark, data_dir, params))
    )


def dividends_by_year(
    spark: SparkSession, data_dir: str, params: Params = DEFAULTS
) -> DataFrame:
    """Return the period's dividend and interest income per book, year and security."""
    return cast_decimals_to_double(
        investments.dividends_by_year(Ledger.open(spark, data_dir, params))
    )


def recent_trades(
    spark: SparkSession, data_dir: str, params: Params = DEFAULTS, k: int = 100
) -> DataFrame:
    """Return each book's most recent trades and investment income."""
    return cast_decimals_to_double(
        investments.recent_trades(Ledger.open(spark, data_dir, params), k)
    )


def security_return(
    spark: SparkSession, data_dir: str, params: Params = DEFAULTS
) -> DataFrame:
    """Compute the all-time simple total return of every traded security."""
    return cast_decimals_to_double(
        returns.security_return(Ledger.open(spark, data_dir, params))
    )


def realized_gains(
    spark: SparkSession, data_dir: str, params: Params = DEFAULTS
) -> DataFrame:
    """Compute the realised gain on every security that is no longer held."""
    return cast_decimals_to_double(
        returns.realized_gains(Ledger.open(spark, data_dir, params))
    )


def annualized_security_return(
    spark: SparkSession, data_dir: str, params: Params = DEFAULTS
) -> DataFrame:
    """Compute the annualised money-weighted return of every traded security."""
    return returns.annualized_return(Ledger.open(spark, data_dir, params))
