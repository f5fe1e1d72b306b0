"""Investment transactions: trades and income from securities."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, desc_nulls_last, expr, isnull

from daybook.functions.codes import ACTIONS, decode
from daybook.ledger import Ledger, view
from daybook.model.accounts import join_live_accounts, posted
from daybook.model.books import entity_numbers
from daybook.model.holdings import security_lookup
from daybook.model.transactions import entries
from daybook.operators.joins import (
    broadcast_if_small,
    is_broadcastable,
    left_join_salting_nulls,
    shared,
    apply_bloom_filter,
)
from daybook.operators.ranking import top_k
from daybook.rates.convert import with_rate_as_of

# Actions grouped by their role in calculating investment returns.
PURCHASE_ACTIONS = ("Buy", "Buy to Cover")
SALE_ACTIONS = ("Sell", "Short Sell")
DIVIDEND_ACTION = "Dividend Income"
INCOME_ACTIONS = (DIVIDEND_ACTION, "Interest Income")
ADD_SHARES_ACTION = "Add Shares"

_TRADE_COLUMNS = (
    "txn_id",
    "book_id",
    "txn_date",
    "currency",
    "security",
    "ticker",
    "action_code",
    "amount",
)


def extract_trades(df: DataFrame, ledger: Ledger) -> DataFrame:
    """Filter to investment rows in live accounts and join their security on ``position_id``.

    A deleted position still resolves to its security; a deleted security yields nulls.
    """
    lookup = (
        ledger.table("positions")
        .select("position_id", "security_id")
        .join(security_lookup(ledger), "security_id")
    )
    investments = join_live_accounts(df, ledger).filter("kind = 'investment'")
    return left_join_salting_nulls(
        investments,
        broadcast_if_small(lookup, ledger.table("positions")),
        "position_id",
    )


@view
def trades(ledger: Ledger) -> DataFrame:
    """Return investment transactions with account and security. Filter these before calling ``with_action``.

    If the books' entity numbers can be broadcast, a semi join drops all other transactions in the scan stage.
    Otherwise, a Bloom filter drops most of them in that stage.
    """
    df = entries(ledger)
    investment_keys = entity_numbers(ledger).selectExpr(
        "book_id", "investment_entity AS entity_no"
    )
    if is_broadcastable(investment_keys, ledger.table("books")):
        df = df.join(
            investment_keys.hint("broadcast"), investment_keys.columns, "left_semi"
        )
    else:
        df = apply_bloom_filter(
            df, investment_keys, "bigint(book_id), bigint(entity_no)"
        )
    return extract_trades(df, ledger)


def with_action(df: DataFrame, ledger: Ledger, *extra_columns: str) -> DataFrame:
    """Select the core trade columns and ``extra_columns``, adding ``action`` and ``fx_rate`` from the trade's lines.

    The action is the category name of the first line whose category exists (even if deleted), falling back
    to the decoded action code. A trade uses the rate of its lines, so ``fx_rate`` is null if it has none.
    """
    df = shared(df.selectExpr(*_TRADE_COLUMNS, *extra_columns).repartition("txn_id"))
    lines = apply_bloom_filter(ledger.live("split_lines"), df, "txn_id").select(
        "txn_id", "line_id", "sequence_no", "category_id"
    )
    action_lookup = ledger.table("ledger_tags").selectExpr(
        "tag_id AS category_id", "name AS named_action", "true AS known"
    )
    # Use an inner join plus a union: an outer join could not split the skewed partition of a trade with many lines.
    trade_lines = df.join(lines, "txn_id").join(action_lookup, "category_id", "left")
    candidates = trade_lines.unionByName(df, allowMissingColumns=True)
    sort_order = [desc_nulls_last("known"), isnull("line_id"), "sequence_no", "line_id"]
    first_line = top_k(candidates, ["txn_id"], sort_order, 1)
    derived_columns = {
        "action": coalesce("named_action", decode("action_code", ACTIONS)),
        "fx_rate": expr("if(line_id IS NOT NULL, fx_rate, NULL)"),
    }
    return (
        with_rate_as_of(first_line, ledger, "txn_date")
        .withColumns(derived_columns)
        .selectExpr(*df.columns, *derived_columns)
    )


@view
def investment_transactions(ledger: Ledger) -> DataFrame:
    """Return every investment transaction with its security, action and exchange rate."""
    extra_columns = (
        "account_id",
        "account",
        "security_id",
        "units",
        "cost_basis",
        "commission",
        "note",
    )
    return with_action(trades(ledger), ledger, *extra_columns).selectExpr(
        "txn_id",
        "book_id",
        "txn_date",
        "account_id",
        "account",
        "currency",
        "security_id",
        "security",
        "ticker",
        "action_code",
        "action",
        "units",
        "amount",
        "cost_basis",
        "commission",
        "note",
        "fx_rate",
    )


def get_transaction_rates(ledger: Ledger) -> DataFrame:
    """Return the exchange rate applied to each posted transaction's lines, omitting transactions without lines."""
    txns_with_lines = entries(ledger).join(
        ledger.live("split_lines").select("txn_id").distinct(), "txn_id"
    )
    return with_rate_as_of(
        posted(txns_with_lines, ledger), ledger, "txn_date"
    ).selectExpr("txn_id", "book_id", "txn_date", "currency", "fx_rate")
