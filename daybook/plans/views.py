"""Jobs that each return a single normalised view."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from daybook.functions.money import cast_decimals_to_double
from daybook.ledger import Ledger
from daybook.model import (
    accounts,
    books,
    categories,
    history,
    holdings,
    lines,
    quotes,
    trades,
    transactions,
)
from daybook.params import DEFAULTS, Params


def resolve_entities(
    spark: SparkSession, data_dir: str, params: Params = DEFAULTS
) -> DataFrame:
    """Return the entity IDs each book uses for transaction types, categories and tags."""
    return books.entity_numbers(Ledger.open(spark, data_dir, params))


def infer_base_currency(
    spark: SparkSession, data_dir: str, params: Params = DEFAULTS
) -> DataFrame:
    """Return each book's base currency: the owner's setting, falling back to the most common account currency."""
    return books.base_currencies(Ledger.open(spark, data_dir, params))


def ledger_accounts(
    spark: SparkSession, data_dir: str, params: Params = DEFAULTS
) -> DataFrame:
    """Return non-deleted accounts with investment and liability flags."""
    return cast_decimals_to_double(
        accounts.accounts(Ledger.open(spark, data_dir, params))
    )


def category_tree(
    spark: SparkSession, data_dir: str, params: Params = DEFAULTS
) -> DataFrame:
    """Return each category with its full path, depth and kind."""
    return categories.category_tree(Ledger.open(spark, data_dir, params))


def live_tags(
    spark: SparkSession, data_dir: str, params: Params = DEFAULTS
) -> DataFrame:
    """Return non-deleted user tags."""
    return categories.user_tags(Ledger.open(spark, data_dir, params))


def live_payees(
    spark: SparkSession, data_dir: str, params: Params = DEFAULTS
) -> DataFrame:
    """Return non-deleted payees."""
    return transactions.payees(Ledger.open(spark, data_dir, params))


def live_securities(
    spark: SparkSession, data_dir: str, params: Params = DEFAULTS
) -> DataFrame:
    """Return non-deleted securities."""
    return quotes.securities(Ledger.open(spark, data_dir, params))


def ledger_transactions(
    spark: SparkSession, data_dir: str, params: Params = DEFAULTS
) -> DataFrame:
    """Return transactions with their date, type, account, currency, payee and status."""
    return cast_decimals_to_double(
        transactions.transactions(Ledger.open(spark, data_dir, params))
    )


def scheduled_entries(
    spark: SparkSession, data_dir: str, params: Params = DEFAULTS
) -> DataFrame:
    """Return scheduled transactions that are not yet posted, with their next date."""
    return cast_decimals_to_double(
        transactions.scheduled_entries(Ledger.open(spark, data_dir, params))
    )


def ledger_lines(
    spark: SparkSession, data_dir: str, params: Params = DEFAULTS
) -> DataFrame:
    """Return posted split lines with their transaction, category path, transfer account and tags."""
    return cast_decimals_to_double(
        lines.ledger_lines(Ledger.open(spark, data_dir, params))
    )


def transfer_counterparts(
    spark: SparkSession, data_dir: str, params: Params = DEFAULTS
) -> DataFrame:
    """Resolve the counterpart account of each transfer leg by line number or account name."""
    return lines.resolve_transfer_counterparts(Ledger.open(spark, data_dir, params))


def split_tags(
    spark: SparkSession, data_dir: str, params: Params = DEFAULTS
) -> DataFrame:
    """Return the tag names for each posted line that has tags."""
    return lines.get_split_tags(Ledger.open(spark, data_dir, params))


def lines_in_base(
    spark: SparkSession, data_dir: str, params: Params = DEFAULTS
) -> DataFrame:
    """Convert posted split lines to the base currency, using the rate as of each line's date."""
    return cast_decimals_to_double(
        lines.lines_in_base(Ledger.open(spark, data_dir, params))
    )


def lines_in_other_base(
    spark: SparkSession, data_dir: str, params: Params = DEFAULTS, currency: str = "EUR"
) -> DataFrame:
    """Convert posted split lines to ``currency`` for this run only, using inverse and cross rates."""
    return cast_decimals_to_double(
        lines.rebase_lines(Ledger.open(spark, data_dir, params), currency)
    )


def transaction_rates(
    spark: SparkSession, data_dir: str, params: Params = DEFAULTS
) -> DataFrame:
    """Return the exchange rate for each posted transaction that has lines."""
    return trades.get_transaction_rates(Ledger.open(spark, data_dir, params))


def daily_quotes(
    spark: SparkSession, data_dir: str, params: Params = DEFAULTS
) -> DataFrame:
    """Return one closing price per security and day."""
    return cast_decimals_to_double(
        quotes.daily_quotes(Ledger.open(spark, data_dir, params))
    )


def latest_quotes(
    spark: SparkSession, data_dir: str, params: Params = DEFAULTS
) -> DataFrame:
    """Return the latest closing price for each security."""
    return cast_decimals_to_double(
        quotes.latest_quotes(Ledger.open(spark, data_dir, params))
    )


def current_holdings(
    spark: SparkSession, data_dir: str, params: Params = DEFAULTS
) -> DataFrame:
    """Aggregate tax lots into positions, valued at the latest price and exchange rate."""
    return cast_decimals_to_double(
        holdings.holdings(Ledger.open(spark, data_dir, params))
    )


def investment_transactions(
    spark: SparkSession, data_dir: str, params: Params = DEFAULTS
) -> DataFrame:
    """Return investment transactions with their security, action name and exchange rate."""
    return cast_decimals_to_double(
        trades.investment_transactions(Ledger.open(spark, data_dir, params))
    )


def monthly_balances(
    spark: SparkSession, data_dir: str, params: Params = DEFAULTS
) -> DataFrame:
    """Return each account's month-end cash balance, in both the account and base currencies."""
    return cast_decimals_to_double(
        history.monthly_balances(Ledger.open(spark, data_dir, params))
    )
