"""Jobs that parse, refresh and summarize exchange rates."""

from __future__ import annotations

from collections.abc import Mapping
from types import MappingProxyType

from pyspark.sql import DataFrame, SparkSession

from daybook.functions.money import cast_decimals_to_double
from daybook.ledger import Ledger
from daybook.params import DEFAULTS, Params
from daybook.rates import sync, table
from daybook.reports.restatement import restate
from daybook.sources.rate_feeds import (
    CHART,
    CSV,
    KEYED,
    parse_daily_rates,
    read_feed_folder,
)
from daybook.sources.storage import resolve_output_folder, write_table, write_tables
from daybook.sources.tables import read_table

# Per-currency overrides of the default provider.
PROVIDERS = MappingProxyType({"SEK": CHART, "ARS": CSV, "ISK": table.SPOT})


def _load_provider_rates(
    spark: SparkSession,
    data_dir: str,
    params: Params,
    feed_dir: str | None,
    provider: str,
) -> DataFrame:
    feeds = (
        read_feed_folder(spark, feed_dir)
        if feed_dir
        else read_table(spark, data_dir, "rate_feeds")
    )
    return parse_daily_rates(feeds, params, [provider]).selectExpr(
        "feed_id", "rate_date", *table.PAIR_COLUMNS, "rate", "source"
    )


def rates_from_csv(
    spark: SparkSession,
    data_dir: str,
    params: Params = DEFAULTS,
    feed_dir: str | None = None,
) -> DataFrame:
    """Parse and clean daily rates from the CSV files in ``rate_feeds``, or in ``feed_dir`` if given."""
    return _load_provider_rates(spark, data_dir, params, feed_dir, CSV)


def rates_from_keyed_json(
    spark: SparkSession,
    data_dir: str,
    params: Params = DEFAULTS,
    feed_dir: str | None = None,
) -> DataFrame:
    """Parse daily rates from JSON files keyed by date and currency."""
    return _load_provider_rates(spark, data_dir, params, feed_dir, KEYED).drop("source")


def rates_from_chart_json(
    spark: SparkSession,
    data_dir: str,
    params: Params = DEFAULTS,
    feed_dir: str | None = None,
) -> DataFrame:
    """Parse daily rates from JSON files with parallel arrays of timestamps and closing rates."""
    return _load_provider_rates(spark, data_dir, params, feed_dir, CHART).drop("source")


def rates_from_spot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the spot rates combined from all books, in both directions."""
    return table.spot_rates(read_table(spark, data_dir, "books"))


def merge_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge cached and spot rates, giving precedence to the cached series."""
    return table.quoted_rates(Ledger.open(spark, data_dir))


def invert_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quoted rates, plus inverse rates for reverse pairs with no quote on that date."""
    return table.with_reverse_rates(merge_rates(spark, data_dir))


def latest_rates(
    spark: SparkSession, data_dir: str, params: Params = DEFAULTS
) -> DataFrame:
    """Return the latest rate for each pair in the full rate table, with its date and source."""
    return table.latest_rates(table.rate_table(Ledger.open(spark, data_dir, params)))


def rate_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the date range, day count and latest rate for each cached pair and source."""
    return table.summarize_coverage(read_table(spark, data_dir, "fx_rates"))


def rate_table_rebuild(
    spark: SparkSession,
    data_dir: str,
    params: Params = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Overwrite ``rate_table`` with quoted, inverse and cross rates, using ``params.base`` as the pivot currency."""
    ledger = _open_ledger_with_base_pivot(spark, data_dir, params)
    return write_table(
        table.rate_table(ledger),
        resolve_output_folder(spark, output_dir, "rates"),
        "rate_table",
    )


def required_rate_pairs(
    spark: SparkSession, data_dir: str, params: Params = DEFAULTS
) -> DataFrame:
    """Return the currency pairs each book requires, with their start dates."""
    return sync.get_required_pairs(Ledger.open(spark, data_dir, params))


def choose_rate_series(
    spark: SparkSession,
    data_dir: str,
    params: Params = DEFAULTS,
    providers: Mapping[str, str] = PROVIDERS,
) -> DataFrame:
    """Preview the series a refresh would select for each required currency, by provider setting and freshness."""
    return sync.choose_series(
        _open_ledger_with_base_pivot(spark, data_dir, params), providers
    ).drop("reversed")


def rate_sync(
    spark: SparkSession,
    data_dir: str,
    params: Params = DEFAULTS,
    providers: Mapping[str, str] = PROVIDERS,
    output_dir: str | None = None,
) -> DataFrame:
    """Refresh exchange rates from the landed feeds, and return the new rate table's coverage.

    Writes the refreshed ``rate_cache``, the full ``rate_table``, ``choices`` (the selected series) and
    ``left_behind`` (currencies with a stale or missing series). Inputs are not modified, so reruns are safe.
    """
    sync.validate_providers(providers)
    folder = resolve_output_folder(spark, output_dir, "rates")
    ledger = _open_ledger_with_base_pivot(spark, data_dir, params).storing(
        folder, sync.candidate_series, sync.needed_currencies
    )
    selected_series = write_table(
        sync.choose_series(ledger, providers), folder, "choices"
    )
    results = {
        "rate_cache": sync.build_refreshed_cache(ledger, selected_series),
        "left_behind": sync.left_behind(selected_series, params),
    }
    cache = write_tables(results, folder)["rate_cache"]
    return table.summarize_coverage(
        write_table(
            table.rate_table(ledger.with_tables(fx_rates=cache)), folder, "rate_table"
        )
    )


def rate_refresh_restatement(
    spark: SparkSession,
    data_dir: str,
    params: Params = DEFAULTS,
    providers: Mapping[str, str] = PROVIDERS,
    output_dir: str | None = None,
) -> DataFrame:
    """Refresh exchange rates, restate every book with the full rate table, and report the differences.

    Writes the ``rate_sync`` outputs and ``restated_lines``. To use the refreshed rates in another job,
    set ``Params.rate_table`` to the path of the written ``rate_table``.
    """
    folder = resolve_output_folder(spark, output_dir, "restatement")
    rate_sync(spark, data_dir, params, providers, folder)
    return cast_decimals_to_double(
        restate(Ledger.open(spark, data_dir, params), f"{folder}/rate_table", folder)
    )


def _open_ledger_with_base_pivot(
    spark: SparkSession, data_dir: str, params: Params
) -> Ledger:
    """Open a ledger that uses the base currency as the pivot, for jobs that build rates for that currency."""
    return Ledger.open(spark, data_dir, params).with_params(pivot=params.base)
