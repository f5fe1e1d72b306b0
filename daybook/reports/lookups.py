"""Common lookups by category, tag, account or ticker.

Names are user-defined, so searches use case-insensitive substring matching.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from daybook.functions.dates import in_date_range, format_month
from daybook.functions.money import whole
from daybook.functions.text import contains_ignore_case
from daybook.ledger import Ledger, view
from daybook.model.accounts import accounts
from daybook.model.categories import (
    budget_targets,
    category_tree,
    filter_by_category,
    user_tags,
    with_category,
)
from daybook.model.history import compute_balances, aggregate_monthly_activity
from daybook.model.holdings import holdings
from daybook.model.lines import (
    converted_lines,
    is_reportable,
    lines_with_tags,
    period_lines,
    transfer_lines,
    with_base_amount,
)
from daybook.model.trades import DIVIDEND_ACTION, trades, with_action
from daybook.model.transactions import payees, with_payee
from daybook.operators.joins import allow_skew_split
from daybook.rates.convert import to_base_cents
from daybook.reports.spending import aggregate_by_category


def match_names(ledger: Ledger, search: str) -> DataFrame:
    """Return each book's category paths, payees and tags matching ``search``, for use in other lookups."""
    names = (
        category_tree(ledger)
        .selectExpr("book_id", "'category' AS field", "full_name AS name")
        .union(payees(ledger).selectExpr("book_id", "'payee'", "name"))
        .union(user_tags(ledger).selectExpr("book_id", "'tag'", "name"))
    )
    return names.filter(contains_ignore_case("name", search)).distinct()


def category_spend_by_month(ledger: Ledger, search: str) -> DataFrame:
    """Return the period's monthly cash outflow for categories of any kind whose path matches ``search``."""
    lines = period_lines(ledger).filter("kind = 'cashflow'")
    return (
        filter_by_category(
            aggregate_by_category(lines, "month_no"),
            ledger,
            contains_ignore_case("category", search),
        )
        .groupBy("book_id", "month_no")
        .agg(whole(F.sum("spent_base")).alias("spent_base"))
        .select("book_id", format_month().alias("month"), "spent_base")
    )


def income_by_category_year(ledger: Ledger) -> DataFrame:
    """Aggregate income by calendar year and category path over the full history."""
    totals = aggregate_by_category(
        converted_lines(ledger).filter(is_reportable()), expr("year(txn_date) AS year")
    )
    return (
        filter_by_category(totals, ledger, "category_kind = 'income'")
        .groupBy("book_id", "year", "category")
        .agg(whole(-F.sum("spent_base")).alias("income_base"))
    )


@view
def line_listing(ledger: Ledger) -> DataFrame:
    """Return all posted lines in the period for export, including transfers and excluded lines."""
    lines = converted_lines(ledger).filter(in_date_range(*ledger.params.period))
    return with_category(with_payee(lines, ledger), ledger).selectExpr(
        "line_id",
        "book_id",
        "txn_date",
        "account",
        "payee",
        "category",
        "amount",
        "currency",
        "amount_base",
        "note",
    )


def tagged_lines(ledger: Ledger, search: str) -> DataFrame:
    """Return lines whose tag list matches ``search``, regardless of date."""
    lines = with_base_amount(
        lines_with_tags(ledger).filter(contains_ignore_case("tags", search)), ledger
    )
    return with_category(with_payee(lines, ledger), ledger).selectExpr(
        "line_id",
        "book_id",
        "txn_date",
        "account",
        "payee",
        "category",
        "amount",
        "currency",
        "amount_base",
        "tags",
    )


def transfers_between(ledger: Ledger, account: str, other_account: str) -> DataFrame:
    """Return transfer lines of either sign whose account matches ``account`` and counterpart matches ``other_account``."""
    return (
        transfer_lines(ledger)
        .filter(
            contains_ignore_case("account", account)
            & contains_ignore_case("transfer_account", other_account)
        )
        .selectExpr(
            "line_id",
            "book_id",
            "txn_date",
            "account",
            "transfer_account",
            "amount",
            "currency",
        )
    )


def account_history(ledger: Ledger, search: str) -> DataFrame:
    """Return month-end balances for accounts matching ``search``, from the period start onward."""
    start_date, _ = ledger.params.period
    matching_accounts = accounts(ledger).filter(contains_ignore_case("account", search))
    return compute_balances(
        aggregate_monthly_activity(ledger, start_date), ledger, matching_accounts
    ).selectExpr(
        "account_id",
        "month",
        "book_id",
        "account",
        "currency",
        "balance",
        "balance_base",
    )


def ticker_holdings(ledger: Ledger, ticker: str) -> DataFrame:
    """Return all holdings of ``ticker`` (exact match)."""
    return (
        holdings(ledger)
        .filter(col("ticker") == ticker)
        .selectExpr(
            "position_id",
            "book_id",
            "account",
            "units",
            "price",
            "currency",
            "value",
            "value_base",
        )
    )


def ticker_dividends(ledger: Ledger, ticker: str) -> DataFrame:
    """Return all dividends for ``ticker`` (exact match) at the transaction-date rate, repeated for each split line."""
    ticker_trades = with_action(
        trades(ledger).filter(col("ticker") == ticker), ledger, "account"
    )
    return (
        allow_skew_split(
            ticker_trades.filter(col("action") == DIVIDEND_ACTION), "txn_id"
        )
        .join(ledger.live("split_lines").select("txn_id", "line_id"), "txn_id")
        .withColumn("amount_base", to_base_cents("amount", ledger))
        .selectExpr(
            "line_id",
            "txn_id",
            "book_id",
            "txn_date",
            "account",
            "amount",
            "currency",
            "amount_base",
        )
    )


def budget_target_list(ledger: Ledger) -> DataFrame:
    """Return every budget target with its category path."""
    return with_category(budget_targets(ledger), ledger).selectExpr(
        "book_id", "budget", "category_id", "category", "effective", "target"
    )
