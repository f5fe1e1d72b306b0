"""Data quality checks. Issues are reported without modifying data, and duplicates are only candidates."""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    desc_nulls_last,
    expr,
    greatest,
    lit,
    substr,
    when,
)

from daybook.functions.codes import STATUSES
from daybook.functions.dates import in_date_range
from daybook.functions.money import round_to_cents, zero_if_null
from daybook.ledger import Ledger
from daybook.model.accounts import join_live_accounts, open_accounts, posted
from daybook.model.books import get_book_ids
from daybook.model.categories import with_category
from daybook.model.holdings import (
    UNITS_TYPE,
    enrich_positions,
    get_foreign_currencies,
    sum_lot_field,
    priced_positions,
)
from daybook.model.lines import (
    is_reportable,
    period_lines,
    posted_lines,
    transfer_lines,
)
from daybook.model.transactions import entries, with_payee
from daybook.model.transfers import with_transfer_account
from daybook.operators.joins import shared, allow_skew_split
from daybook.operators.ranking import top_k
from daybook.rates.convert import rates_into_base, with_latest_rate
from daybook.rates.table import PAIR_COLUMNS, summarize_coverage

IS_UNCATEGORIZED = "category_id IS NULL OR category_leaf = 'Uncategorized'"
UNCLEARED_AFTER_DAYS = 90

# Lots and transactions may differ by this many units without being reported.
UNIT_TOLERANCE = "0.0001"

# Default last activity date for accounts with no activity.
SENTINEL_DATE = date(1900, 1, 1)

# Display names of the checks in the summary, keyed by count column.
CHECK_NAMES = {
    "uncategorized": "uncategorized lines (period)",
    "duplicates": "possible duplicate groups (period)",
    "one_legged": "one-legged transfers (all time)",
    "stale_accounts": "stale open accounts",
    "uncleared": "uncleared older than 90 days",
    "unpriced": "holdings without a recent price",
    "unit_gaps": "positions where lots differ from transactions",
    "unconverted": "split lines with no exchange rate",
    "stale_pairs": "currency pairs with stale rates",
}

# A currency with any rate has one for every day, so checking the latest rate avoids an as-of join.
_IS_UNCONVERTIBLE = "amount IS NULL OR fx_rate IS NULL"


def uncategorized_lines(ledger: Ledger, k: int = 50) -> DataFrame:
    """Return each book's ``k`` largest uncategorized lines in the period."""
    lines = with_category(
        period_lines(ledger).filter("kind = 'cashflow'"), ledger
    ).filter(IS_UNCATEGORIZED)
    lines_with_size = lines.withColumn(
        "size", expr("abs(coalesce(amount_base, amount))")
    )
    top_lines = top_k(
        lines_with_size, ["book_id"], [desc_nulls_last("size"), "line_id"], k
    )
    return with_payee(top_lines, ledger).selectExpr(
        "line_id",
        "book_id",
        "txn_date",
        "account",
        "payee",
        "amount",
        "currency",
        "amount_base",
        "note",
    )


def find_duplicate_groups(ledger: Ledger) -> DataFrame:
    """Find groups of cash-flow transactions in the period with the same account, date, payee name and amount.

    Statuses are counted rather than collected, keeping the aggregation buffer fixed-size for any group.
    """
    statuses = sorted(STATUSES.values())
    groups = (
        with_payee(entries(ledger).filter(in_date_range(*ledger.params.period)), ledger)
        .groupBy("account_id", "txn_date", "payee", "amount", "book_id", "entity_no")
        .agg(
            expr("count(*) AS copies"),
            expr("min(txn_id) AS first_txn_id"),
            *(
                expr(f"int(count_if(status = '{status}')) AS {status}")
                for status in statuses
            ),
        )
        .filter("copies > 1")
    )
    status_text = expr(
        " || ".join(f"repeat(', {status}', {status})" for status in statuses)
    )
    return (
        join_live_accounts(groups, ledger)
        .filter("kind = 'cashflow'")
        .withColumn("statuses", when(status_text != "", substr(status_text, lit(3))))
    )


def possible_duplicates(ledger: Ledger, k: int = 50) -> DataFrame:
    """Return each book's top ``k`` duplicate groups by absolute amount."""
    groups_with_size = find_duplicate_groups(ledger).withColumn("size", F.abs("amount"))
    return top_k(
        groups_with_size, ["book_id"], [desc_nulls_last("size"), "first_txn_id"], k
    ).selectExpr(
        "first_txn_id",
        "book_id",
        "account_id",
        "account",
        "txn_date",
        "payee",
        "amount",
        "currency",
        "copies",
        "statuses",
    )


def one_legged_transfers(ledger: Ledger) -> DataFrame:
    """Return transfer lines of any date with no matching counterpart. Amounts are not compared."""
    return with_payee(
        transfer_lines(ledger).filter("transfer_account_id IS NULL"), ledger
    ).selectExpr(
        "line_id",
        "book_id",
        "txn_date",
        "account",
        "payee",
        "amount",
        "currency",
        "transfer_ref",
        "note",
    )


def _aggregate_activity(ledger: Ledger) -> DataFrame:
    """Aggregate the transaction metrics for the account and position checks in a single pass."""
    is_overdue = in_date_range(
        None, ledger.params.days_ago(UNCLEARED_AFTER_DAYS + 1)
    ) & (col("status") == "uncleared")
    return (
        entries(ledger)
        .groupBy("book_id", "account_id", "entity_no", "position_id")
        .agg(
            F.max("txn_date").alias("last_date"),
            F.sum("units").alias("units"),
            count_if(is_overdue).alias("uncleared"),
            F.min(when(is_overdue, col("txn_date"))).alias("oldest"),
            F.sum(when(is_overdue, col("amount"))).alias("net_amount"),
        )
    )


def stale_accounts(ledger: Ledger) -> DataFrame:
    """Return open accounts with neither a recent transaction nor a recent download."""
    return _find_stale_accounts(_aggregate_activity(ledger), ledger)


def _find_stale_accounts(activity: DataFrame, ledger: Ledger) -> DataFrame:
    last_txn_dates = (
        posted(activity, ledger)
        .groupBy("account_id")
        .agg(expr("max(last_date) AS last_transaction"))
    )
    last_activity_date = greatest(
        *(
            coalesce(date_col, lit(SENTINEL_DATE))
            for date_col in ("last_transaction", "last_download_date")
        )
    )
    return (
        open_accounts(ledger)
        .join(last_txn_dates, "account_id", "left")
        .filter(last_activity_date < ledger.params.stale_before)
        .withColumn(
            "days_silent", datediff(lit(ledger.params.today), last_activity_date)
        )
        .selectExpr(
            "account_id",
            "book_id",
            "account",
            "account_type",
            "currency",
            "institution",
            "last_transaction",
            "last_download_date",
            "days_silent",
        )
    )


def old_uncleared(ledger: Ledger) -> DataFrame:
    """Summarize uncleared cash-flow transactions older than ``UNCLEARED_AFTER_DAYS`` per account."""
    return _find_old_uncleared(_aggregate_activity(ledger), ledger)


def _find_old_uncleared(activity: DataFrame, ledger: Ledger) -> DataFrame:
    return (
        join_live_accounts(activity.filter("uncleared > 0"), ledger)
        .filter("kind = 'cashflow'")
        .groupBy("account_id", "book_id", "account", "currency")
        .agg(
            expr("sum(uncleared) AS uncleared"),
            expr("min(oldest) AS oldest"),
            round_to_cents(F.sum("net_amount")).alias("net_amount"),
        )
    )


def unpriced_holdings(ledger: Ledger) -> DataFrame:
    """Return holdings with a missing or stale price."""
    return (
        priced_positions(ledger)
        .filter(
            col("price").isNull() | (col("price_date") < ledger.params.stale_before)
        )
        .selectExpr(
            "position_id",
            "book_id",
            "account",
            "security",
            "ticker",
            "units",
            "price",
            "price_date",
            "currency",
        )
    )


def _find_unit_mismatches(activity: DataFrame, ledger: Ledger) -> DataFrame:
    traded_units = activity.groupBy("position_id").agg(
        expr(f"CAST(sum(units) AS {UNITS_TYPE}) AS traded")
    )
    return (
        ledger.live("positions")
        .withColumn("lot_units", zero_if_null(sum_lot_field("units", UNITS_TYPE)))
        .join(traded_units, "position_id", "left")
        .withColumn("transaction_units", zero_if_null("traded"))
        .filter(f"abs(lot_units - transaction_units) > {UNIT_TOLERANCE}")
    )


def lot_mismatches(ledger: Ledger) -> DataFrame:
    """Return positions whose lot and transaction units differ, e.g. after a stock split or manual edit."""
    return enrich_positions(
        _find_unit_mismatches(_aggregate_activity(ledger), ledger), ledger
    ).selectExpr(
        "position_id",
        "book_id",
        "account",
        "security",
        "ticker",
        "round(lot_units, 4) AS lot_units",
        "round(transaction_units, 4) AS transaction_units",
        "round(lot_units - transaction_units, 4) AS difference",
    )


def missing_rates(ledger: Ledger) -> DataFrame:
    """Report whether exchange rates are ok, stale or missing for each book's foreign currencies."""
    coverage = summarize_coverage(
        rates_into_base(ledger).rows, by=("from_ccy",)
    ).selectExpr(
        "from_ccy AS currency",
        "first_date AS first_rate",
        "last_date AS last_rate",
        "days",
    )
    last_rate_date = col("last_rate")
    state = (
        when(last_rate_date.isNull(), "no rates")
        .when(last_rate_date < ledger.params.stale_before, "stale")
        .otherwise("ok")
    )
    return (
        get_foreign_currencies(ledger)
        .join(allow_skew_split(coverage, "currency"), "currency", "left")
        .withColumns({"base": lit(ledger.params.base), "state": state})
        .selectExpr(
            "book_id", "currency", "base", "first_rate", "last_rate", "days", "state"
        )
    )


def stale_pairs(ledger: Ledger) -> DataFrame:
    """Return cached currency pairs whose latest rate is stale, regardless of target currency."""
    return summarize_coverage(ledger.table("fx_rates"), by=PAIR_COLUMNS).filter(
        col("last_date") < ledger.params.stale_before
    )


def count_stale_pairs(ledger: Ledger) -> Column:
    """Return the number of ``stale_pairs`` as a scalar subquery. The count is the same for every book."""
    return stale_pairs(ledger).agg(count("*")).scalar()


def lines_without_rate(ledger: Ledger) -> DataFrame:
    """Return posted lines of any date that have no base amount and are therefore excluded from all totals."""
    return with_latest_rate(posted_lines(ledger), ledger).filter(_IS_UNCONVERTIBLE)


def summary(ledger: Ledger) -> DataFrame:
    """Return the total issue count ``n`` per book and check, including zero counts."""
    activity = shared(_aggregate_activity(ledger))
    counts = (
        _check_lines(ledger),
        find_duplicate_groups(ledger)
        .groupBy("book_id")
        .agg(expr("count(*) AS duplicates")),
        _find_stale_accounts(activity, ledger)
        .groupBy("book_id")
        .agg(expr("count(*) AS stale_accounts")),
        _find_old_uncleared(activity, ledger)
        .groupBy("book_id")
        .agg(expr("sum(uncleared) AS uncleared")),
        unpriced_holdings(ledger).groupBy("book_id").agg(expr("count(*) AS unpriced")),
        _find_unit_mismatches(activity, ledger)
        .groupBy("book_id")
        .agg(expr("count(*) AS unit_gaps")),
    )
    wide_counts = reduce(
        lambda acc, df: acc.join(df, "book_id", "left"), counts, get_book_ids(ledger)
    )
    stack_args = ", ".join(
        f"'{name}', coalesce({column}, 0)" for column, name in CHECK_NAMES.items()
    )
    return wide_counts.withColumn("stale_pairs", count_stale_pairs(ledger)).selectExpr(
        "book_id", f"stack({len(CHECK_NAMES)}, {stack_args}) AS (check_name, n)"
    )


def _check_lines(ledger: Ledger) -> DataFrame:
    """Run the three line-level checks using a single join of lines to transactions."""
    line_counts = (
        with_latest_rate(posted_lines(ledger), ledger)
        .groupBy("category_id", "book_id", "transfer_ref")
        .agg(
            count_if(
                is_reportable(ledger.params.period) & expr("kind = 'cashflow'")
            ).alias("cash_flows"),
            expr("count(transfer_ref) AS legs"),
            expr(f"count_if({_IS_UNCONVERTIBLE}) AS unconverted"),
        )
    )
    return (
        with_transfer_account(with_category(line_counts, ledger), ledger)
        .groupBy("book_id")
        .agg(
            expr(f"sum(cash_flows) FILTER (WHERE {IS_UNCATEGORIZED}) AS uncategorized"),
            expr("sum(legs) FILTER (WHERE transfer_account_id IS NULL) AS one_legged"),
            expr("sum(unconverted) AS unconverted"),
        )
    )
