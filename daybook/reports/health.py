"""Per-book content summaries and health checks that show whether totals are reliable."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import replace
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import bit_xor, collect_set, expr, xxhash64

from daybook.functions.text import join_sorted_labels
from daybook.ledger import Ledger
from daybook.model.accounts import open_accounts
from daybook.model.books import base_currencies
from daybook.model.catalog import VIEWS, materialize_shared_scans
from daybook.model.categories import category_tree
from daybook.model.holdings import get_foreign_currencies
from daybook.model.lines import named_lines
from daybook.model.quotes import latest_quotes
from daybook.model.transactions import book_activity, transaction_parts
from daybook.operators.joins import allow_skew_split
from daybook.rates.convert import get_daily_rates_into_base, rates_into_base
from daybook.reports.quality import lines_without_rate, count_stale_pairs, stale_pairs
from daybook.sources.storage import run_concurrently

log = logging.getLogger(__name__)

_LINE_VIEWS = ("ledger_lines", "lines_in_base")
_SPARK_ERRORS = (PySparkException, Py4JJavaError)


class HealthCheckError(RuntimeError):
    """Raised when the books fail a check that the caller relies on."""


def accounts_by_currency(ledger: Ledger) -> DataFrame:
    """Count open accounts per book and currency, including how many are investments or liabilities."""
    return (
        open_accounts(ledger)
        .groupBy("book_id", "currency")
        .agg(
            expr("count(*) AS accounts"),
            expr("count_if(is_investment) AS investment"),
            expr("count_if(is_liability) AS liability"),
        )
    )


def book_status(ledger: Ledger) -> DataFrame:
    """Return each book's base currency, posted transaction count and date range, and open account count."""
    account_counts = accounts_by_currency(ledger).groupBy("book_id")
    account_counts = account_counts.agg(
        expr("sum(accounts) AS open_accounts"), expr("count(currency) AS currencies")
    )
    return (
        base_currencies(ledger)
        .join(book_activity(ledger), "book_id", "left")
        .join(account_counts, "book_id", "left")
        .fillna(0, ["transactions", "open_accounts", "currencies"])
    )


def _find_currencies_without_series(ledger: Ledger) -> DataFrame:
    """Return currencies in current use that have no daily series into the base currency (at most a spot rate)."""
    covered = (
        get_daily_rates_into_base(ledger).selectExpr("from_ccy AS currency").distinct()
    )
    return get_foreign_currencies(ledger, closed_too=False).join(
        allow_skew_split(covered, "currency"), "currency", "left_anti"
    )


def find_rate_issues(ledger: Ledger) -> DataFrame:
    """Return one row per exchange-rate issue. A stale pair affects all books, so its ``book_id`` is null."""
    unconverted = lines_without_rate(ledger).groupBy("book_id", "currency").count()
    return (
        unconverted.selectExpr(
            "book_id",
            "'lines without rate' AS finding",
            "currency AS subject",
            "count AS n",
        )
        .union(
            _find_currencies_without_series(ledger).selectExpr(
                "book_id", "'no daily series'", "currency", "1"
            )
        )
        .union(
            stale_pairs(ledger).selectExpr(
                "NULL", "'stale pair'", "from_ccy || '/' || to_ccy", "1"
            )
        )
    )


def book_health(ledger: Ledger) -> DataFrame:
    """Return each book's rate issues and ``healthy`` flag. A missing tag bridge is reported but is not a failure."""
    unconverted = (
        lines_without_rate(ledger)
        .groupBy("book_id")
        .agg(expr("count(*) AS lines_without_rate"))
    )
    missing_series = _find_currencies_without_series(ledger).groupBy("book_id")
    missing_series = missing_series.agg(
        join_sorted_labels(collect_set("currency"), ",").alias("without_series")
    )
    return (
        ledger.table("books")
        .selectExpr("book_id", "NOT has_tag_bridge AS tag_bridge_missing")
        .join(unconverted, "book_id", "left")
        .fillna(0, ["lines_without_rate"])
        .withColumn("stale_pairs", count_stale_pairs(ledger))
        .join(missing_series, "book_id", "left")
        .withColumn(
            "healthy",
            expr(
                "lines_without_rate = 0 AND stale_pairs = 0 AND without_series IS NULL"
            ),
        )
    )


def verdict(health_df: DataFrame) -> DataFrame:
    """Aggregate ``book_health`` into one row: whether all books ``passed``, and how many failed."""
    counts = health_df.agg(
        expr("count(*) AS books"), expr("count_if(NOT healthy) AS unhealthy")
    )
    return counts.withColumn("passed", expr("unhealthy = 0"))


def materialize_shared_views(ledger: Ledger, output_dir: str) -> Ledger:
    """Return a ledger with the inputs shared by several views and checks materialized in ``<output_dir>/_views``.

    On failure, return the ledger unchanged so that ``find_broken_views`` can identify the affected views.
    """
    try:
        materialized = materialize_shared_scans(
            _halve_partition_size(ledger), output_dir
        ).storing(output_dir, category_tree, latest_quotes)
        return materialized.with_views({rates_into_base: rates_into_base(ledger)})
    except _SPARK_ERRORS as error:
        log.warning(
            "building each view from the raw tables, since a shared step failed: %s",
            _summarize_error(error),
        )
        return ledger


def _halve_partition_size(ledger: Ledger) -> Ledger:
    """Double the partition count, since a task computing both line views holds the rates and wide rows in memory."""
    partitioning = transaction_parts(ledger)
    return ledger.with_views(
        {
            transaction_parts: partitioning
            and replace(partitioning, count=2 * partitioning.count)
        }
    )


def find_broken_views(ledger: Ledger) -> dict[str, str]:
    """Run every normalized view, log its row count, and return the error for each view that fails.

    In a large ledger the two line views share one run. If it fails, they are rerun separately to isolate the failure.
    """

    def capture_error(run: Callable[..., None], *view_names: str) -> str | None:
        try:
            run(ledger, *view_names)
        except _SPARK_ERRORS as error:
            return _summarize_error(error)
        return None

    other_tasks = {
        name: partial(capture_error, _run_view, name)
        for name in VIEWS
        if name not in _LINE_VIEWS
    }
    errors = run_concurrently(
        ledger.table("books").sparkSession,
        {"lines": partial(capture_error, _run_line_views), **other_tasks},
    )
    if errors["lines"]:
        errors |= {name: capture_error(_run_view, name) for name in _LINE_VIEWS}
    return {name: errors[name] for name in VIEWS if errors.get(name)}


def _run_view(ledger: Ledger, name: str) -> None:
    # A plain count would let Spark prune columns, hiding any that cannot be read.
    observation = Observation()
    VIEWS[name](ledger).observe(observation, expr("count(*) AS rows")).write.save(
        format="noop", mode="overwrite"
    )
    log.info("view %s has %d rows", name, observation.get.get("rows", 0))


def _run_line_views(ledger: Ledger) -> None:
    """Run both line views. If lines are partitioned, ``lines_in_base`` reuses ``ledger_lines`` to join only once."""
    if not transaction_parts(ledger):
        for name in _LINE_VIEWS:
            _run_view(ledger, name)
        return
    observation = Observation()
    wide_lines = VIEWS["ledger_lines"](ledger)
    # The checksum prevents Spark from pruning the columns that the converted lines don't include.
    observed_lines = wide_lines.observe(
        observation,
        expr("count(*) AS rows"),
        bit_xor(xxhash64(*wide_lines.columns)).alias("checksum"),
    )
    _run_view(ledger.with_views({named_lines: observed_lines}), "lines_in_base")
    log.info("view %s has %d rows", "ledger_lines", observation.get.get("rows", 0))


def _summarize_error(error: Exception) -> str:
    return " ".join(str(error).splitlines()[:2])
