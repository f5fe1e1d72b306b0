"""Catalog of normalised views, with helpers to publish them, count their rows and query them with SQL."""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping
from functools import reduce
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, expr, lit

from daybook.functions.dates import in_date_range
from daybook.ledger import Ledger
from daybook.model import (
    accounts,
    categories,
    history,
    holdings,
    lines,
    quotes,
    trades,
    transactions,
)
from daybook.model.books import get_book_ids
from daybook.model.transactions import entries
from daybook.params import Params
from daybook.rates.convert import full_rates
from daybook.rates.table import latest_rates
from daybook.sources.storage import write_table, write_tables
from daybook.sources.tables import SCHEMAS

VIEWS: dict[str, Callable[[Ledger], DataFrame]] = {
    "ledger_accounts": accounts.accounts,
    "category_tree": categories.category_tree,
    "live_tags": categories.user_tags,
    "live_payees": transactions.payees,
    "live_securities": quotes.securities,
    "ledger_transactions": transactions.transactions,
    "ledger_lines": lines.ledger_lines,
    "lines_in_base": lines.lines_in_base,
    "daily_quotes": quotes.daily_quotes,
    "latest_quotes": quotes.latest_quotes,
    "current_holdings": holdings.holdings,
    "investment_transactions": trades.investment_transactions,
    "monthly_balances": history.monthly_balances,
    "scheduled_entries": transactions.scheduled_entries,
}


def _restrict_to_period(
    builder: Callable[[Ledger], DataFrame],
) -> Callable[[Ledger], DataFrame]:
    """Restrict a view to the period's transactions. Unlike a ``txn_date`` filter, this is pushed down to the scan."""
    return lambda ledger: builder(
        ledger.with_views(
            {entries: entries(ledger).filter(in_date_range(*ledger.params.period))}
        )
    )


# Available to SQL queries, but not published. ``converted_lines`` is ``lines_in_base`` with payee and
# category ids instead of names, which saves two joins when the names aren't needed.
ADDITIONAL_VIEWS: dict[str, Callable[[Ledger], DataFrame]] = {
    "converted_lines": lines.converted_lines,
    "full_lines_in_base": lines.full_lines_in_base,
    "period_transactions": _restrict_to_period(transactions.transactions),
    "period_converted_lines": _restrict_to_period(lines.converted_lines),
    "period_full_lines": _restrict_to_period(lines.full_lines_in_base),
    "rate_table": full_rates,
    "latest_rates": lambda ledger: latest_rates(full_rates(ledger)),
}

_TRAILING_SEMICOLON_PATTERN = re.compile(r""";(\s|--[^'"\n]*)*+\Z""")


def materialize_shared_scans(ledger: Ledger, output_dir: str) -> Ledger:
    """Return a ledger backed by shared extracts, avoiding repeated transaction scans when building all views.

    Two small extracts are written under ``<output_dir>/_views``: the lookup keys shared by transactions and
    lines, and the few transactions that are trades or scheduled entries. A small ledger needs neither.
    """
    extracts = {
        "keys": transactions.get_transaction_lookup_keys(ledger),
        "special": transactions.prefilter_trades_and_scheduled(ledger),
    }
    extracts = {name: df for name, df in extracts.items() if df is not None}
    if not extracts:
        return ledger
    materialized = write_tables(extracts, f"{output_dir}/_views")
    view_overrides = {}
    if "keys" in materialized:
        view_overrides[transactions.transaction_parts] = transactions.transaction_parts(
            ledger
        ).asked_by(materialized["keys"])
    if "special" in materialized:
        prefiltered_ledger = ledger.with_tables(txns=materialized["special"])
        view_overrides |= {
            builder: builder(prefiltered_ledger)
            for builder in (trades.trades, transactions.schedules)
        }
    return ledger.with_views(view_overrides)


def publish_views(
    ledger: Ledger, output_dir: str, database: str | None = None
) -> dict[str, DataFrame]:
    """Write each view to ``output_dir`` and register a temp view, plus a persistent view in ``database`` if given.

    Upstream views are written first and read back to avoid recomputation.
    """
    tables = write_tables(
        {name: VIEWS[name](ledger) for name in ("category_tree", "latest_quotes")},
        output_dir,
    )
    ledger = materialize_shared_scans(ledger, output_dir).with_views(
        {VIEWS[name]: table for name, table in tables.items()}
    )
    pending = {
        name: builder(ledger)
        for name, builder in VIEWS.items()
        if name not in (*tables, "lines_in_base")
    }
    tables |= write_tables(pending, output_dir)
    converted = lines.convert_to_base_currency(tables["ledger_lines"], ledger)
    tables["lines_in_base"] = write_table(converted, output_dir, "lines_in_base")
    for name, table in tables.items():
        table.createOrReplaceTempView(name)
        if database:
            table.sparkSession.sql(
                f"CREATE OR REPLACE VIEW {database}.{name} AS TABLE parquet.`{output_dir}/{name}`"
            )
    return tables


def count_rows_per_book(ledger: Ledger, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``row_count`` for every book and ``view_name``, including zero counts."""
    zero_counts = get_book_ids(ledger).select(
        "book_id", explode(lit([*tables])).alias("view_name"), lit(0).alias("n")
    )
    row_markers = (
        table.select("book_id", lit(name), lit(1)) for name, table in tables.items()
    )
    return (
        reduce(DataFrame.union, row_markers, zero_counts)
        .groupBy("book_id", "view_name")
        .agg(expr("sum(n) AS row_count"))
    )


def run_sql(spark: SparkSession, ledger: Ledger, query: str) -> DataFrame:
    """Run a Spark SQL query against the views and raw tables."""
    identifiers = extract_identifiers(query)
    tables = {
        name: builder(ledger)
        for name, builder in {**VIEWS, **ADDITIONAL_VIEWS}.items()
        if name in identifiers
    }
    tables |= {name: ledger.table(name) for name in SCHEMAS if name in identifiers}
    return execute_query(spark, query, tables, ledger.params)


def extract_identifiers(query: str) -> set[str]:
    """Return the query's lowercase word tokens, a superset of the table names it references."""
    return set(re.findall(r"\w+", query.lower()))


def execute_query(
    spark: SparkSession, query: str, tables: Mapping[str, DataFrame], params: Params
) -> DataFrame:
    """Run a query over named DataFrames, binding ``:from``, ``:to``, ``:today`` and ``:base`` from ``params``.

    The DataFrames are exposed as CTEs scoped to this statement, so its base currency can't leak into the
    session. The query is wrapped in a subquery, where Spark's grammar rejects write statements.
    """
    statement = "SELECT * FROM (\n" + _TRAILING_SEMICOLON_PATTERN.sub("", query) + "\n)"
    if tables:
        ctes = ", ".join(f"{name} AS (SELECT * FROM {{{name}}})" for name in tables)
        statement = f"WITH {ctes} " + statement.replace("{", "{{").replace("}", "}}")
    start, end = params.period
    return spark.sql(
        statement,
        args={"from": start, "to": end, "today": params.today, "base": params.base},
        **tables,
    )


def resolve_query_text(query: str | None, query_file: str | None) -> str | None:
    """Return the SQL text from ``query`` or ``query_file``, or None if neither is given."""
    if query and query_file:
        raise ValueError("give the query as text or in a file, not both")
    return Path(query_file).read_text(encoding="utf-8") if query_file else query
