"""Current and monthly net worth reports for each book.

Current values cover open accounts and use the latest prices and exchange rates. History uses month-end
prices and rates with units reconstructed from trades, so its last month may differ from the current value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    lag,
    lit,
    row_number,
    when,
)

from daybook.functions.codes import decode
from daybook.functions.dates import format_month, month_number_col, date_to_seconds
from daybook.functions.money import (
    EXACT_TYPE,
    round_to_cents,
    exact_sum,
    zero_if_null,
    percent,
    whole,
)
from daybook.ledger import Ledger
from daybook.model.accounts import open_accounts, posted
from daybook.model.books import get_book_ids
from daybook.model.history import compute_balances, period_activity, position_history
from daybook.model.holdings import holdings
from daybook.model.transactions import cash_to_date, entries
from daybook.operators.ranking import sum_over_group
from daybook.rates.convert import to_base_amount, with_latest_rate, with_rate_as_of

# Accounts whose absolute cash plus absolute securities value is at most this are treated as empty.
EMPTY_ACCOUNT_THRESHOLD = "0.005"

# Labels of the summary rows listed after the account types, keyed by type_rank.
SUMMARY_ROWS = {1: "ASSETS", 2: "LIABILITIES", 3: "NET WORTH"}


def _compute_account_values(ledger: Ledger) -> DataFrame:
    """Compute unrounded ``cash``, ``securities`` and ``total_base`` for each open account."""
    components = cash_to_date(ledger).select("account_id", "cash")
    components = components.unionByName(
        holdings(ledger).select("account_id", "value", "value_base"),
        allowMissingColumns=True,
    )
    totals = components.groupBy("account_id").agg(
        expr("sum(cash) AS cash"),
        expr("sum(value) AS securities"),
        exact_sum("value_base").alias("value_base"),
    )
    return (
        with_latest_rate(open_accounts(ledger), ledger)
        .join(totals, "account_id", "left")
        .withColumns(
            {name: zero_if_null(name) for name in ("cash", "securities", "value_base")}
        )
        .withColumn("total_base", to_base_amount("cash", ledger) + col("value_base"))
    )


def by_account(ledger: Ledger) -> DataFrame:
    """Return the cash, securities and total value of each non-empty open account.

    ``securities`` and ``total`` sum values without currency conversion, so only
    ``total_base`` is valid for an account that holds foreign-currency securities.
    """
    return (
        _compute_account_values(ledger)
        .filter(
            f"abs(cash) + abs(CAST(securities AS {EXACT_TYPE})) > {EMPTY_ACCOUNT_THRESHOLD}"
        )
        .selectExpr(
            "account_id",
            "book_id",
            "account",
            "account_type",
            "currency",
            "round(cash, 2) AS cash",
            "securities",
            f"round(cash + CAST(securities AS {EXACT_TYPE}), 2) AS total",
            "round(total_base) AS total_base",
        )
    )


def by_type(ledger: Ledger) -> DataFrame:
    """Return net worth by account type, plus asset, liability and total rows for every book.

    Accounts are classified as assets or liabilities by the sign of their value, regardless of type.
    """
    ranks_expr = "array_compact(array(0, CASE WHEN total_base > 0 THEN 1 WHEN total_base < 0 THEN 2 END, 3))"
    account_rows = _compute_account_values(ledger).selectExpr(
        "book_id",
        f"explode({ranks_expr}) AS type_rank",
        "account_type",
        "account_id",
        "total_base",
    )
    summary_placeholders = get_book_ids(ledger).withColumn(
        "type_rank", explode(lit([*SUMMARY_ROWS]))
    )
    return (
        account_rows.unionByName(summary_placeholders, allowMissingColumns=True)
        .withColumn(
            "account_type", coalesce(decode("type_rank", SUMMARY_ROWS), "account_type")
        )
        .groupBy("book_id", "type_rank", "account_type")
        .agg(
            expr("count(account_id) AS accounts"),
            whole(F.sum("total_base")).alias("total_base"),
        )
    )


def currency_exposure(ledger: Ledger) -> DataFrame:
    """Return net worth per currency, attributing securities to their pricing currency.

    Debt can make one currency's share negative and push another's above 100%.
    """
    cash = with_latest_rate(cash_to_date(ledger), ledger).select(
        "book_id",
        "currency",
        "cash",
        expr("0 AS securities"),
        to_base_amount("cash", ledger).alias("total_base"),
    )
    securities = holdings(ledger).selectExpr(
        "book_id",
        "currency",
        "0 AS cash",
        "value AS securities",
        "value_base AS total_base",
    )
    return (
        cash.unionByName(securities)
        .groupBy("book_id", "currency")
        .agg(
            round_to_cents(F.sum("cash")).alias("cash"),
            expr("sum(securities) AS securities"),
            expr("sum(total_base) AS total_base"),
        )
        .withColumn("book_total", sum_over_group("total_base", "book_id"))
        .withColumns(
            {
                "total_base": whole("total_base"),
                "share_pct": percent("total_base", "book_total"),
            }
        )
        .drop("book_total")
    )


def _compute_unrounded_history(ledger: Ledger) -> DataFrame:
    cash = compute_balances(
        period_activity(ledger), ledger, open_accounts(ledger)
    ).select("book_id", "month", "balance_base")
    securities = position_history(ledger).select("book_id", "month", "value_base")
    return (
        cash.unionByName(securities, allowMissingColumns=True)
        .groupBy("book_id", "month")
        .agg(
            exact_sum("balance_base").alias("cash"),
            zero_if_null(exact_sum("value_base")).alias("securities"),
        )
    )


def history(ledger: Ledger) -> DataFrame:
    """Return month-end cash (open accounts), securities (all accounts) and net worth since the period start."""
    return _compute_unrounded_history(ledger).selectExpr(
        "book_id",
        "month",
        "round(cash) AS cash_base",
        "round(securities) AS securities_base",
        "round(cash + securities) AS net_worth_base",
    )


def drivers(ledger: Ledger) -> DataFrame:
    """Decompose each monthly change in ``history`` into three components that sum to it before rounding.

    ``flows_base`` is the net inflow to open accounts at transaction-date rates. ``investments_base`` is
    the change in securities value, net of cash flows from trades and investment income. ``exchange_base``
    is the residual change in cash, caused by exchange rate movements while it was held.
    """
    month_window = Window.partitionBy("book_id").orderBy("month")
    deltas = {
        name: col(name) - lag(name).over(month_window)
        for name in ("cash", "securities")
    }
    return (
        _compute_unrounded_history(ledger)
        .withColumns({**deltas, "place": row_number().over(month_window)})
        .filter("place > 1")
        .join(_aggregate_monthly_flows(ledger), ["book_id", "month"], "left")
        .withColumns({name: zero_if_null(name) for name in ("paid", "traded")})
        .selectExpr(
            "book_id",
            "month",
            "round(cash + securities) AS change_base",
            "round(paid) AS flows_base",
            "round(traded + securities) AS investments_base",
            "round(cash - paid - traded) AS exchange_base",
        )
    )


def _aggregate_monthly_flows(ledger: Ledger) -> DataFrame:
    """Sum monthly flows. Rates are daily, so transactions are pre-aggregated before the account and rate joins."""
    daily_totals = (
        entries(ledger)
        .filter(col("entered_secs") >= date_to_seconds(ledger.params.period[0]))
        .groupBy("book_id", "account_id", "entity_no", "txn_date")
        .agg(expr("sum(amount) AS amount"))
    )
    is_trade = col("kind") == "investment"
    value = col("value")
    return (
        with_rate_as_of(
            posted(daily_totals, ledger).filter("closed = 0"), ledger, "txn_date"
        )
        .withColumns(
            {
                "month_no": month_number_col("txn_date"),
                "value": to_base_amount("amount", ledger),
            }
        )
        .groupBy("book_id", format_month().alias("month"))
        .agg(
            exact_sum(when(~is_trade, value)).alias("paid"),
            exact_sum(when(is_trade, value)).alias("traded"),
        )
    )


def change(ledger: Ledger) -> DataFrame:
    """Return the change in net worth between the first and last months of ``history``."""
    return (
        history(ledger)
        .groupBy("book_id")
        .agg(
            expr("min(month) AS first_month"),
            expr("max(month) AS last_month"),
            expr("min_by(net_worth_base, month) AS first_base"),
            expr("max_by(net_worth_base, month) AS last_base"),
        )
        .withColumn("change_base", expr("last_base - first_base"))
    )
