"""Jobs that publish results for downstream tools: materialized views, SQL, exports and the digest."""

from __future__ import annotations

import logging
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from daybook.functions.money import cast_decimals_to_double
from daybook.ledger import Ledger
from daybook.model import catalog
from daybook.params import DEFAULTS, Params
from daybook.rates.convert import get_daily_rates_into_base, uses_derived_rates
from daybook.reports.digest import write_digest
from daybook.reports.lookups import line_listing
from daybook.sources import exports
from daybook.sources.storage import resolve_output_folder, run_concurrently

log = logging.getLogger(__name__)

# Example query: inflows and outflows per institution during the period.
FLOWS_BY_INSTITUTION_SQL = """
    SELECT line.book_id,
           account.institution,
           count(*) AS lines,
           sum(greatest(line.amount_base, 0)) AS inflow_base,
           sum(greatest(-line.amount_base, 0)) AS outflow_base
    FROM period_converted_lines AS line
    JOIN accounts AS account USING (account_id)
    WHERE line.kind = 'cashflow' AND NOT line.is_transfer AND line.excluded = 0
    GROUP BY line.book_id, account.institution
"""
LAST_CALENDAR_YEAR = Params(
    start=date(DEFAULTS.today.year - 1, 1, 1), end=date(DEFAULTS.today.year - 1, 12, 31)
)


def publish_ledger_views(
    spark: SparkSession,
    data_dir: str,
    params: Params = DEFAULTS,
    output_dir: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Materialize the fourteen normalised views, register them for SQL, and return row counts per book.

    The views are visible in this session and, if a catalog ``database`` is given, in all other sessions too.
    """
    ledger = Ledger.open(spark, data_dir, params)
    tables = catalog.publish_views(
        ledger, resolve_output_folder(spark, output_dir, "views"), database
    )
    return catalog.count_rows_per_book(ledger, tables)


def adhoc_ledger_sql(
    spark: SparkSession,
    data_dir: str,
    params: Params | None = None,
    query: str | None = None,
    query_file: str | None = None,
) -> DataFrame:
    """Run a read-only query, given as text or in a file, over the views and the raw tables.

    The query may use ``:from``, ``:to``, ``:today`` and ``:base``, which default to the last twelve months
    and the default base currency. The views named ``period_*`` read only that period's transactions.
    If no query is given, the example query runs for the last calendar year.
    """
    query = catalog.resolve_query_text(query, query_file)
    ledger = Ledger.open(
        spark, data_dir, params or (DEFAULTS if query else LAST_CALENDAR_YEAR)
    )
    if uses_derived_rates(ledger) and get_daily_rates_into_base(ledger).isEmpty():
        log.warning(
            "no daily rates lead into %s, so history converts at current rates",
            ledger.params.base,
        )
    return cast_decimals_to_double(
        catalog.run_sql(spark, ledger, query or FLOWS_BY_INSTITUTION_SQL)
    )


def report_export(
    spark: SparkSession,
    data_dir: str,
    params: Params = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Export the period's lines as ``csv`` and ``json``, then read both back and return their union."""
    folder = resolve_output_folder(spark, output_dir, "export")
    report = line_listing(
        Ledger.open(spark, data_dir, params).storing(folder, line_listing)
    )
    run_concurrently(
        spark,
        {
            fmt: partial(exports.export_report, report, folder, fmt)
            for fmt in exports.FORMAT_OPTIONS
        },
    )
    csv_df, json_df = (
        exports.read_export(spark, folder, fmt, report.schema).selectExpr(
            f"'{fmt}' AS file_format", "*"
        )
        for fmt in exports.FORMAT_OPTIONS
    )
    return cast_decimals_to_double(csv_df.union(json_df))


def book_digest(
    spark: SparkSession,
    data_dir: str,
    params: Params = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the net worth, spending, portfolio and quality reports, and return one summary row per book."""
    return cast_decimals_to_double(
        write_digest(
            Ledger.open(spark, data_dir, params),
            resolve_output_folder(spark, output_dir, "digest"),
        )
    )
