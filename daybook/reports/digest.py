"""Write a run's main reports together and summarize them in one row per book."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from daybook.ledger import Ledger
from daybook.model.books import get_book_ids
from daybook.model.categories import category_tree
from daybook.model.lines import period_lines
from daybook.model.quotes import latest_quotes
from daybook.params import Params
from daybook.reports import investments, net_worth, quality, recurring, spending
from daybook.sources.storage import write_table, write_tables

REPORTS = {
    "quality_summary": quality.summary,
    "net_worth_by_type": net_worth.by_type,
    "income_vs_expense": spending.income_vs_expense,
    "top_categories": spending.top_categories,
    "recurring_charges": recurring.recurring_charges,
    "portfolio_totals": investments.portfolio_totals,
}


def write_digest(ledger: Ledger, output_dir: str) -> DataFrame:
    """Write the reports and their ``digest`` with period and currency metadata, and return the digest."""
    ledger = ledger.storing(output_dir, period_lines, category_tree, latest_quotes)
    reports = write_tables(
        {
            name: with_report_metadata(build(ledger), ledger.params)
            for name, build in REPORTS.items()
        },
        output_dir,
    )
    digest_df = digest(ledger, reports)
    return write_table(
        with_report_metadata(digest_df, ledger.params), output_dir, "digest"
    ).selectExpr(*digest_df.columns)


def with_report_metadata(report: DataFrame, params: Params) -> DataFrame:
    """Add the base currency, period and report date columns to a report."""
    start, end = params.period
    metadata = {
        "base_currency": params.base,
        "period_start": start,
        "period_end": end,
        "report_date": params.today,
    }
    return report.withColumns({name: lit(value) for name, value in metadata.items()})


def digest(ledger: Ledger, reports: Mapping[str, DataFrame]) -> DataFrame:
    """Return each book's key metrics from the computed ``REPORTS``."""
    metric_dfs = (
        reports["net_worth_by_type"]
        .filter("type_rank = 3")
        .selectExpr("book_id", "total_base AS net_worth_base"),
        reports["income_vs_expense"]
        .filter(f"month = '{ledger.params.last_full_month:%Y-%m}'")
        .selectExpr("book_id", "income_base", "expenses_base", "savings_rate_pct"),
        reports["top_categories"]
        .filter("place = 1")
        .selectExpr("book_id", "category AS biggest_category"),
        reports["portfolio_totals"].selectExpr(
            "book_id", "value_base AS portfolio_base"
        ),
        _count_per_book(
            reports["recurring_charges"].filter("state = 'active'"),
            "active_subscriptions",
        ),
        _count_per_book(reports["quality_summary"].filter("n > 0"), "failed_checks"),
    )
    joined = reduce(
        lambda acc, metric_df: acc.join(metric_df, "book_id", "left"),
        metric_dfs,
        get_book_ids(ledger),
    )
    return joined.fillna(0, ["active_subscriptions", "failed_checks"])


def _count_per_book(df: DataFrame, output_col: str) -> DataFrame:
    return df.groupBy("book_id").agg(expr(f"count(*) AS {output_col}"))
