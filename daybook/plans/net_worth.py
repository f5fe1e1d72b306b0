"""Jobs that report net worth and forecast cash balances."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from daybook.functions.money import cast_decimals_to_double
from daybook.ledger import Ledger
from daybook.model import history
from daybook.params import DEFAULTS, Params
from daybook.reports import cash_forecast, net_worth


def net_worth_by_account(
    spark: SparkSession, data_dir: str, params: Params = DEFAULTS
) -> DataFrame:
    """Return the current cash, securities and total value of every open account."""
    return cast_decimals_to_double(
        net_worth.by_account(Ledger.open(spark, data_dir, params))
    )


def net_worth_by_type(
    spark: SparkSession, data_dir: str, params: Params = DEFAULTS
) -> DataFrame:
    """Return each book's net worth by account type, with assets, liabilities and the total."""
    return cast_decimals_to_double(
        net_worth.by_type(Ledger.open(spark, data_dir, params))
    )


def currency_exposure(
    spark: SparkSession, data_dir: str, params: Params = DEFAULTS
) -> DataFrame:
    """Return each book's net worth by currency."""
    return cast_decimals_to_double(
        net_worth.currency_exposure(Ledger.open(spark, data_dir, params))
    )


def position_history(
    spark: SparkSession, data_dir: str, params: Params = DEFAULTS
) -> DataFrame:
    """Return month-end units and value of every security in every account, rebuilt from trades."""
    return cast_decimals_to_double(
        history.position_history(Ledger.open(spark, data_dir, params))
    )


def net_worth_history(
    spark: SparkSession, data_dir: str, params: Params = DEFAULTS
) -> DataFrame:
    """Return each book's month-end cash, securities and net worth."""
    return cast_decimals_to_double(
        net_worth.history(Ledger.open(spark, data_dir, params))
    )


def net_worth_change(
    spark: SparkSession, data_dir: str, params: Params = DEFAULTS
) -> DataFrame:
    """Return the change in each book's net worth since the period's first month."""
    return cast_decimals_to_double(
        net_worth.change(Ledger.open(spark, data_dir, params))
    )


def net_worth_drivers(
    spark: SparkSession, data_dir: str, params: Params = DEFAULTS
) -> DataFrame:
    """Break down each month's change in net worth into cash flows, investment returns and exchange-rate effects."""
    return cast_decimals_to_double(
        net_worth.drivers(Ledger.open(spark, data_dir, params))
    )


def scheduled_cash_forecast(
    spark: SparkSession, data_dir: str, params: Params = DEFAULTS, months: int = 6
) -> DataFrame:
    """Project each open account's balance over the coming months, assuming all scheduled entries are posted."""
    return cast_decimals_to_double(
        cash_forecast.project_balances(Ledger.open(spark, data_dir, params), months)
    )
