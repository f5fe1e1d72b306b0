"""Jobs that look up ledger data by name. The default search strings are examples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from daybook.functions.money import cast_decimals_to_double
from daybook.ledger import Ledger
from daybook.params import DEFAULTS, Params
from daybook.reports import lookups


def match_names(
    spark: SparkSession, data_dir: str, params: Params = DEFAULTS, search: str = "ca"
) -> DataFrame:
    """Return the category, payee and tag names in each book that contain ``search``."""
    return lookups.match_names(Ledger.open(spark, data_dir, params), search)


def category_spend_by_month(
    spark: SparkSession, data_dir: str, params: Params = DEFAULTS, search: str = "groc"
) -> DataFrame:
    """Return monthly spending in the categories whose path contains ``search``."""
    return cast_decimals_to_double(
        lookups.category_spend_by_month(Ledger.open(spark, data_dir, params), search)
    )


def income_by_category_year(
    spark: SparkSession, data_dir: str, params: Params = DEFAULTS
) -> DataFrame:
    """Return each book's income per calendar year and category, over all time."""
    return cast_decimals_to_double(
        lookups.income_by_category_year(Ledger.open(spark, data_dir, params))
    )


def tagged_lines(
    spark: SparkSession,
    data_dir: str,
    params: Params = DEFAULTS,
    search: str = "vacation",
) -> DataFrame:
    """Return all lines with a tag that contains ``search``."""
    return cast_decimals_to_double(
        lookups.tagged_lines(Ledger.open(spark, data_dir, params), search)
    )


def transfers_between(
    spark: SparkSession,
    data_dir: str,
    params: Params = DEFAULTS,
    account: str = "checking",
    other_account: str = "savings",
) -> DataFrame:
    """Return transfers between accounts whose names contain ``account`` and ``other_account``, respectively."""
    return cast_decimals_to_double(
        lookups.transfers_between(
            Ledger.open(spark, data_dir, params), account, other_account
        )
    )


def account_history(
    spark: SparkSession, data_dir: str, params: Params = DEFAULTS, search: str = "card"
) -> DataFrame:
    """Return month-end balances of the accounts whose name contains ``search``."""
    return cast_decimals_to_double(
        lookups.account_history(Ledger.open(spark, data_dir, params), search)
    )


def ticker_holdings(
    spark: SparkSession, data_dir: str, params: Params = DEFAULTS, ticker: str = "ORB1"
) -> DataFrame:
    """Return the holdings of ``ticker`` across all accounts and books."""
    return cast_decimals_to_double(
        lookups.ticker_holdings(Ledger.open(spark, data_dir, params), ticker)
    )


def ticker_dividends(
    spark: SparkSession, data_dir: str, params: Params = DEFAULTS, ticker: str = "ORB1"
) -> DataFrame:
    """Return every dividend from ``ticker``, converted at the rate on its payment date."""
    return cast_decimals_to_double(
        lookups.ticker_dividends(Ledger.open(spark, data_dir, params), ticker)
    )


def budget_target_list(
    spark: SparkSession, data_dir: str, params: Params = DEFAULTS
) -> DataFrame:
    """Return every budget target with its category path."""
    return cast_decimals_to_double(
        lookups.budget_target_list(Ledger.open(spark, data_dir, params))
    )
