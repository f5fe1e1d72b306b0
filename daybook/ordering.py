"""Default sort orders for reports: by book, then by rank, date or amount."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

# The sort keys of each report within a book. Unlisted reports are sorted by their first three columns.
SORT_ORDERS = {
    "net_worth_by_account": "total_base:desc account",
    "net_worth_by_type": "type_rank total_base:desc account_type",
    "currency_exposure": "total_base:desc currency",
    "spending_by_category": "spent_base:desc category",
    "spending_by_category_month": "month spent_base:desc",
    "spending_by_currency": "category spent_base:desc",
    "spending_by_tag": "spent_base:desc tag",
    "category_rollup": "full_name",
    "category_tree": "full_name",
    "top_payees": "total_base:desc payee",
    "payee_totals": "total_base:desc payee",
    "largest_expenses": "amount_base line_id",
    "largest_expense_lines": "amount_base line_id",
    "spending_trend": "abs(diff_base):desc top_category",
    "recurring_charges": "avg_amount_base:desc payee",
    "price_increases": "increase_pct:desc payee",
    "portfolio_holdings": "value_base:desc security",
    "portfolio_allocation": "dimension value_base:desc",
    "portfolio_totals": "value_base:desc",
    "unrealized_by_lot": "security acquired",
    "security_return": "status total_gain_base:desc",
    "realized_gains": "realized_gain_base:desc",
    "dividends_by_year": "year:desc amount_base:desc",
    "recent_trades": "txn_date:desc txn_id",
    "uncategorized_lines": "abs(coalesce(amount_base,amount)):desc line_id",
    "possible_duplicates": "abs(amount):desc first_txn_id",
    "one_legged_transfers": "txn_date:desc line_id",
    "stale_accounts": "days_silent:desc account",
    "old_uncleared": "uncleared:desc account",
    "unpriced_holdings": "price_date security",
    "lot_mismatches": "abs(difference):desc security",
    "missing_rates": "state:desc currency",
    "tagged_lines": "txn_date line_id",
    "transfers_between": "txn_date:desc line_id",
    "income_by_category_year": "year income_base:desc",
    "ticker_dividends": "txn_date line_id",
    "budget_target_list": "budget category effective",
    "ledger_transactions": "txn_date txn_id",
    "ledger_lines": "txn_date line_id",
    "lines_in_base": "txn_date line_id",
    "scheduled_entries": "next_date txn_id",
}


def apply_default_sort(job_name: str, df: DataFrame) -> DataFrame:
    """Sort a job's result in its default order."""
    book_cols = [column for column in ("store_name", "book_id") if column in df.columns]
    return sort_by_keys(
        df,
        [
            *book_cols,
            *(
                SORT_ORDERS[job_name].split()
                if job_name in SORT_ORDERS
                else df.columns[:3]
            ),
        ],
    )


def sort_by_keys(df: DataFrame, keys: Iterable[str]) -> DataFrame:
    """Sort by columns or SQL expressions, each ascending unless it ends in ``:desc``."""
    return df.orderBy(
        *(desc(expr(key[:-5])) if key.endswith(":desc") else expr(key) for key in keys)
    )
