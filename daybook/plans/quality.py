"""Data quality and profiling jobs for books."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from daybook.functions.money import cast_decimals_to_double
from daybook.ledger import Ledger
from daybook.params import DEFAULTS, Params
from daybook.rates.table import summarize_coverage
from daybook.reports import health, quality, transfer_matches
from daybook.sources.storage import resolve_output_folder, write_table, write_tables
from daybook.sources.tables import find_schema_mismatches

log = logging.getLogger(__name__)


def quality_summary(
    spark: SparkSession, data_dir: str, params: Params = DEFAULTS
) -> DataFrame:
    """Count nine types of data quality issue per book."""
    return quality.summary(Ledger.open(spark, data_dir, params))


def uncategorized_lines(
    spark: SparkSession, data_dir: str, params: Params = DEFAULTS, k: int = 50
) -> DataFrame:
    """Return each book's largest uncategorized cash-flow lines."""
    return cast_decimals_to_double(
        quality.uncategorized_lines(Ledger.open(spark, data_dir, params), k)
    )


def possible_duplicates(
    spark: SparkSession, data_dir: str, params: Params = DEFAULTS, k: int = 50
) -> DataFrame:
    """Return each book's largest groups of suspected duplicate transactions."""
    return cast_decimals_to_double(
        quality.possible_duplicates(Ledger.open(spark, data_dir, params), k)
    )


def one_legged_transfers(
    spark: SparkSession, data_dir: str, params: Params = DEFAULTS
) -> DataFrame:
    """Find transfer lines with no matching counterpart."""
    return cast_decimals_to_double(
        quality.one_legged_transfers(Ledger.open(spark, data_dir, params))
    )


def suggest_transfer_matches(
    spark: SparkSession, data_dir: str, params: Params = DEFAULTS
) -> DataFrame:
    """Suggest a counterpart for each unmatched transfer, across accounts and currencies. No lines are modified."""
    return transfer_matches.suggestions(Ledger.open(spark, data_dir, params))


def stale_accounts(
    spark: SparkSession, data_dir: str, params: Params = DEFAULTS
) -> DataFrame:
    """Find open accounts with no transaction or download for more than 30 days."""
    return quality.stale_accounts(Ledger.open(spark, data_dir, params))


def old_uncleared(
    spark: SparkSession, data_dir: str, params: Params = DEFAULTS
) -> DataFrame:
    """Report transactions still uncleared after more than 90 days, per account."""
    return cast_decimals_to_double(
        quality.old_uncleared(Ledger.open(spark, data_dir, params))
    )


def unpriced_holdings(
    spark: SparkSession, data_dir: str, params: Params = DEFAULTS
) -> DataFrame:
    """Find holdings whose latest price is missing or more than 30 days old."""
    return cast_decimals_to_double(
        quality.unpriced_holdings(Ledger.open(spark, data_dir, params))
    )


def lot_mismatches(
    spark: SparkSession, data_dir: str, params: Params = DEFAULTS
) -> DataFrame:
    """Find positions whose tax lots do not reconcile with their transaction totals."""
    return cast_decimals_to_double(
        quality.lot_mismatches(Ledger.open(spark, data_dir, params))
    )


def missing_rates(
    spark: SparkSession, data_dir: str, params: Params = DEFAULTS
) -> DataFrame:
    """Report the rate status (ok, stale or missing) of each book's foreign currencies."""
    return quality.missing_rates(Ledger.open(spark, data_dir, params))


def rate_health(
    spark: SparkSession, data_dir: str, params: Params = DEFAULTS
) -> DataFrame:
    """List exchange rate issues: unconverted lines, stale pairs and currencies with no rate series."""
    return health.find_rate_issues(Ledger.open(spark, data_dir, params))


def accounts_by_currency(
    spark: SparkSession, data_dir: str, params: Params = DEFAULTS
) -> DataFrame:
    """Count open accounts per book and currency, with investment and liability counts."""
    return health.accounts_by_currency(Ledger.open(spark, data_dir, params))


def book_status(
    spark: SparkSession,
    data_dir: str,
    params: Params = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Report each book's base currency, transaction count, date range and open accounts.

    Writes ``book_status``, ``accounts_by_currency`` and ``rate_coverage``. The base currency is null
    if it cannot be inferred.
    """
    ledger = Ledger.open(spark, data_dir, params)
    reports = {
        "book_status": health.book_status(ledger),
        "accounts_by_currency": health.accounts_by_currency(ledger),
        "rate_coverage": summarize_coverage(ledger.table("fx_rates")),
    }
    return write_tables(
        reports, resolve_output_folder(spark, output_dir, "book_status")
    )["book_status"]


def book_doctor(
    spark: SparkSession,
    data_dir: str,
    params: Params = DEFAULTS,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Validate all views, then each book's exchange rates and tag bridge table. Nothing is repaired.

    Writes and returns ``book_health``, and writes the overall pass/fail result to ``verdict``.

    Raises:
        HealthCheckError: A view fails to build, a table does not match its schema, or ``strict`` is set
            and a book is unhealthy.
    """
    folder = resolve_output_folder(spark, output_dir, "book_doctor")
    ledger = health.materialize_shared_views(
        Ledger.open(spark, data_dir, params), folder
    )
    view_errors = [
        f"view {name} failed: {error}"
        for name, error in health.find_broken_views(ledger).items()
    ]
    if errors := view_errors or find_schema_mismatches(spark, data_dir):
        raise health.HealthCheckError("\n".join(errors))
    findings = write_table(health.book_health(ledger), folder, "book_health")
    verdict = write_table(health.verdict(findings), folder, "verdict").first()
    if not verdict.passed:
        message = f"{verdict.unhealthy} of {verdict.books} books are not healthy; see {folder}/book_health"
        if strict:
            raise health.HealthCheckError(message)
        log.warning(message)
    return findings
