"""The main reports for the owner of each imported store, in that owner's base currency."""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from daybook.ledger import Ledger
from daybook.model.holdings import holdings
from daybook.ordering import apply_default_sort
from daybook.rates.own_base import PerBookExchange
from daybook.reports import investments, net_worth, spending
from daybook.reports.digest import with_report_metadata
from daybook.reports.quality import lines_without_rate
from daybook.sources.storage import write_tables

log = logging.getLogger(__name__)

REPORTS = {
    "net_worth_by_type": net_worth.by_type,
    "portfolio_totals": investments.portfolio_totals,
    "spending_by_category": spending.by_category,
}
# Output column for each summary row of the net worth report, keyed by type_rank.
NET_WORTH_COLUMNS = {1: "assets_base", 2: "liabilities_base", 3: "net_worth_base"}


def write_reports(ledger: Ledger, stores: DataFrame, folder: str) -> DataFrame:
    """Write the sorted reports and ``rate_warnings`` with period and currency, and return a summary per store."""
    rates = PerBookExchange.of(ledger)
    ledger = rates.applied_to(ledger).storing(folder, holdings)
    owners = stores.select("book_id", "store_name").join(rates.bases, "book_id")

    def format_report(name: str, report: DataFrame) -> DataFrame:
        return apply_default_sort(
            name,
            owners.join(
                with_report_metadata(report, ledger.params).drop("base_currency"),
                "book_id",
            ),
        )

    reports = {name: build(ledger) for name, build in REPORTS.items()} | {
        "rate_warnings": rates.warnings(ledger)
    }
    written = write_tables(
        {name: format_report(name, report) for name, report in reports.items()}, folder
    )
    if warning_count := written["rate_warnings"].count():
        log.warning(
            "%d currencies of stores have only a spot rate or none; see %s/rate_warnings",
            warning_count,
            folder,
        )

    net_worth_exprs = (
        expr(f"max(total_base) FILTER (WHERE type_rank = {rank}) AS {name}")
        for rank, name in NET_WORTH_COLUMNS.items()
    )
    summaries = (
        written["net_worth_by_type"].groupBy("book_id").agg(*net_worth_exprs),
        written["portfolio_totals"].selectExpr(
            "book_id", "value_base AS portfolio_base"
        ),
        written["spending_by_category"]
        .groupBy("book_id")
        .agg(expr("sum(spent_base) AS spent_base")),
        lines_without_rate(ledger)
        .groupBy("book_id")
        .agg(expr("count(*) AS lines_without_rate")),
    )
    joined = reduce(
        lambda acc, summary: acc.join(summary, "book_id", "left"), summaries, owners
    )
    return joined.fillna(0, ["lines_without_rate"]).drop("book_id")
