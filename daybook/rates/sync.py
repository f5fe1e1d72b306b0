"""Refresh the cached rate series from landed feeds.

Each currency's entire series comes from a single provider. Providers differ slightly, so mixing
them would introduce discontinuities in the converted history.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, when

from daybook.ledger import Ledger, view
from daybook.model.holdings import get_foreign_currencies
from daybook.model.transactions import book_activity
from daybook.operators.ranking import top_k
from daybook.params import Params, shift_months
from daybook.rates.table import PAIR_COLUMNS, SPOT, summarize_coverage
from daybook.sources.rate_feeds import (
    CHART,
    CSV,
    KEYED,
    parse_daily_rates,
    get_latest_feeds,
)

CACHE = "cache"
NO_SERIES = "none"

# Maps each provider setting to (provider, must_be_fresh) pairs, highest priority first.
SERIES_PREFERENCES = {
    KEYED: (
        (KEYED, True),
        (CHART, True),
        (KEYED, False),
        (CACHE, False),
        (CHART, False),
    ),
    CHART: ((CHART, False), (CACHE, False)),
    CSV: ((CSV, False), (CACHE, False)),
    SPOT: (),
}
DEFAULT_PROVIDER = KEYED


def get_required_pairs(ledger: Ledger) -> DataFrame:
    """Return the currency pairs each book needs, since its first posted transaction or else for the past year."""
    one_year_ago = lit(shift_months(ledger.params.today, -12))
    return (
        get_foreign_currencies(ledger)
        .join(book_activity(ledger), "book_id", "left")
        .select(
            "book_id",
            "currency",
            lit(ledger.params.base).alias("base"),
            coalesce("first_date", one_year_ago).alias("since"),
        )
    )


@view
def needed_currencies(ledger: Ledger) -> DataFrame:
    """Return the distinct currencies for which any book needs a rate series."""
    return get_foreign_currencies(ledger).select("currency").distinct()


@view
def candidate_series(ledger: Ledger) -> DataFrame:
    """Return all available series into the base currency, from the latest fetch of each file and the cache."""
    fetched = parse_daily_rates(
        get_latest_feeds(ledger.table("rate_feeds")), ledger.params
    )
    cached = ledger.table("fx_rates").withColumns(
        {"provider": lit(CACHE), "reversed": lit(False)}
    )
    columns = (*PAIR_COLUMNS, "provider", "reversed", "rate_date", "rate")
    return (
        fetched.select(*columns)
        .union(cached.select(*columns))
        .filter(col("to_ccy") == ledger.params.base)
    )


def choose_series(ledger: Ledger, providers: Mapping[str, str]) -> DataFrame:
    """Return one row per required currency, with the selected series (``choice``) and its date coverage.

    A provider's reversed series is considered only if it has no direct series, even a stale one.

    Args:
        providers: Per-currency overrides of the default provider setting.
    """
    setting = _resolve_provider_setting(providers)
    coverage = summarize_coverage(
        candidate_series(ledger), by=("from_ccy", "provider", "reversed")
    )
    best_series = (
        top_k(coverage, ["from_ccy", "provider"], ["reversed"], 1)
        .withColumnRenamed("from_ccy", "currency")
        .withColumn("setting", setting)
        .withColumn("preference", _get_preference_rank(ledger.params))
        .filter("preference IS NOT NULL")
        .groupBy("currency")
        .agg(
            expr(
                "min(struct(preference, reversed, provider, first_date, last_date, days)) AS best"
            )
        )
    )
    choice = when(setting == SPOT, SPOT).otherwise(
        coalesce("best.provider", lit(NO_SERIES))
    )
    return (
        needed_currencies(ledger)
        .join(best_series, "currency", "left")
        .select(
            "currency",
            choice.alias("choice"),
            "best.first_date",
            "best.last_date",
            "best.days",
            "best.reversed",
        )
    )


def validate_providers(providers: Mapping[str, str]) -> None:
    """Raise ``ValueError`` if any setting names an unknown provider."""
    for currency, provider in providers.items():
        if provider not in SERIES_PREFERENCES:
            raise ValueError(
                f"unknown provider {provider!r} for {currency}; use one of {', '.join(SERIES_PREFERENCES)}"
            )


def _resolve_provider_setting(providers: Mapping[str, str]) -> Column:
    validate_providers(providers)
    setting = lit(DEFAULT_PROVIDER)
    for currency, provider in providers.items():
        setting = when(col("currency") == currency.upper(), provider).otherwise(setting)
    return setting


def _get_preference_rank(params: Params) -> Column:
    """Return a series' preference rank under its currency's ``setting``, or null if it is not eligible."""
    freshness_clause = f"AND last_date >= DATE '{params.stale_before}'"
    when_clauses = (
        f"WHEN setting = '{setting}' AND provider = '{provider}' {freshness_clause if must_be_fresh else ''} THEN {rank}"
        for setting, preferences in SERIES_PREFERENCES.items()
        for rank, (provider, must_be_fresh) in enumerate(preferences)
    )
    return expr(f"CASE {' '.join(when_clauses)} END")


def build_refreshed_cache(ledger: Ledger, choices: DataFrame) -> DataFrame:
    """Return the cache with newly selected series replacing the old ones and spot-only currencies removed."""
    changes = choices.filter(~col("choice").isin(CACHE, NO_SERIES)).select(
        col("currency").alias("from_ccy"),
        lit(ledger.params.base).alias("to_ccy"),
        col("choice").alias("provider"),
        "reversed",
    )
    unchanged_rates = ledger.table("fx_rates").join(
        changes, [*PAIR_COLUMNS], "left_anti"
    )
    new_rates = candidate_series(ledger).join(
        changes, [*PAIR_COLUMNS, "provider", "reversed"], "left_semi"
    )
    return unchanged_rates.unionByName(
        new_rates.selectExpr(*PAIR_COLUMNS, "rate_date", "rate", "provider AS source")
    )


def left_behind(choices: DataFrame, params: Params) -> DataFrame:
    """Return the currencies whose series is still stale or missing after the refresh."""
    problem = when(col("choice") == NO_SERIES, "no series").when(
        col("last_date") < params.stale_before, "stale"
    )
    return choices.select(
        "currency", "choice", "last_date", problem.alias("problem")
    ).filter("problem IS NOT NULL")
