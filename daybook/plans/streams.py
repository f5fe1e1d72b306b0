"""Streaming jobs that process a raw table in micro-batches and return the resulting target table.

Input is read from the table in the data folder, or from ``landing_dir`` if given. A rerun with the same
``output_dir`` processes only new files. To process a folder continuously, pass a stream from
``streaming.inputs.read_table_stream`` to the corresponding function in ``streaming.live_tables``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from daybook.functions.money import cast_decimals_to_double
from daybook.ledger import Ledger
from daybook.model.categories import category_tree
from daybook.params import DEFAULTS, Params
from daybook.sources.storage import resolve_output_folder
from daybook.sources.tables import table_path
from daybook.streaming import live_tables
from daybook.streaming.inputs import MAX_BATCH_BYTES, read_table_stream


def _read_stream(
    spark: SparkSession,
    data_dir: str,
    table: str,
    landing_dir: str | None,
    batch_bytes: int,
) -> DataFrame:
    return read_table_stream(
        spark, str(landing_dir or table_path(data_dir, table)), table, batch_bytes
    )


def stream_latest_quotes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    landing_dir: str | None = None,
    batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Maintain the latest price of each security, handling out-of-order quotes."""
    folder = resolve_output_folder(spark, output_dir, "latest_quotes")
    quotes = _read_stream(spark, data_dir, "security_quotes", landing_dir, batch_bytes)
    return cast_decimals_to_double(live_tables.latest_prices(quotes, folder).catch_up())


def stream_rate_upsert(
    spark: SparkSession,
    data_dir: str,
    params: Params = DEFAULTS,
    output_dir: str | None = None,
    landing_dir: str | None = None,
    batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Upsert daily rates per provider as feed files arrive, so revised values replace older ones."""
    folder = resolve_output_folder(spark, output_dir, "provider_rates")
    feeds = _read_stream(spark, data_dir, "rate_feeds", landing_dir, batch_bytes)
    return live_tables.provider_rates(feeds, params, folder).catch_up()


def stream_monthly_spending(
    spark: SparkSession,
    data_dir: str,
    params: Params = DEFAULTS,
    output_dir: str | None = None,
    landing_dir: str | None = None,
    batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Update monthly spending per book and top-level category as split lines arrive."""
    folder = resolve_output_folder(spark, output_dir, "monthly_spending")
    lines = _read_stream(spark, data_dir, "split_lines", landing_dir, batch_bytes)
    ledger = Ledger.open(spark, data_dir, params).storing(folder, category_tree)
    return cast_decimals_to_double(
        live_tables.monthly_spending(lines, ledger, folder).catch_up()
    )


def stream_account_balances(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    landing_dir: str | None = None,
    batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Update month-end account balances as transactions arrive, including backdated ones."""
    folder = resolve_output_folder(spark, output_dir, "account_balances")
    txns = _read_stream(spark, data_dir, "txns", landing_dir, batch_bytes)
    balances = live_tables.account_balances(
        txns, Ledger.open(spark, data_dir), folder
    ).catch_up()
    return cast_decimals_to_double(balances.drop("month_no"))


def stream_duplicate_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    landing_dir: str | None = None,
    batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Emit alerts for suspected duplicate transactions, even if they arrive months apart."""
    folder = resolve_output_folder(spark, output_dir, "duplicate_alerts")
    txns = _read_stream(spark, data_dir, "txns", landing_dir, batch_bytes)
    return cast_decimals_to_double(
        live_tables.duplicate_alerts(
            txns, Ledger.open(spark, data_dir), folder
        ).catch_up()
    )


def stream_store_refresh(
    spark: SparkSession,
    data_dir: str,
    params: Params = DEFAULTS,
    output_dir: str | None = None,
    landing_dir: str | None = None,
    batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Update each store's account balances as new snapshots arrive."""
    folder = resolve_output_folder(spark, output_dir, "store_balances")
    files = _read_stream(spark, data_dir, "store_files", landing_dir, batch_bytes)
    return live_tables.store_balances(files, params, folder).catch_up()
