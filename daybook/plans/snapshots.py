"""Jobs that process uploaded database snapshots, read from an uploads table or from ``snapshot_dir`` if given."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from daybook.functions.money import cast_decimals_to_double
from daybook.ledger import Ledger
from daybook.model.catalog import resolve_query_text
from daybook.params import DEFAULTS, Params
from daybook.reports.health import book_status
from daybook.snapshots import contents, loading, owner_reports, raw_sql
from daybook.snapshots.importing import import_books
from daybook.sources.snapshots import (
    RawTables,
    select_core_tables,
    each_once,
    read_snapshot_folder,
)
from daybook.sources.storage import glob_paths, resolve_output_folder, write_table
from daybook.sources.tables import SCHEMAS, read_table, table_path

# Example query: each account's loan terms, latest bank statement and stock split count.
ACCOUNT_DETAILS_SQL = """
    WITH statements AS (
        SELECT store_name, ZACCOUNT AS Z_PK, max(struct(ZDATEASOF, Z_PK AS number, ZAVAILCASH)) AS latest
        FROM ZFISTATEMENT
        WHERE ZDELETIONCOUNT = 0 AND ZDATEASOF IS NOT NULL
        GROUP BY store_name, ZACCOUNT
    ), splits AS (
        SELECT store_name, position.ZACCOUNT AS Z_PK, count(DISTINCT split.Z_PK) AS stock_splits
        FROM ZPOSITION AS position JOIN ZSECURITYSPLIT AS split USING (store_name, ZSECURITY)
        WHERE position.ZDELETIONCOUNT = 0 AND split.ZDELETIONCOUNT = 0
        GROUP BY store_name, position.ZACCOUNT
    )
    SELECT store_name, Z_PK AS account_no, string(ZNAME) AS account, double(ZINTERESTRATE) AS interest_rate,
           date(ZLOANFIRSTPAYMENTDATE) AS first_payment, date(latest.ZDATEASOF) AS statement_date,
           double(latest.ZAVAILCASH) AS statement_cash, coalesce(stock_splits, 0) AS stock_splits
    FROM ZACCOUNT LEFT JOIN statements USING (store_name, Z_PK) LEFT JOIN splits USING (store_name, Z_PK)
    WHERE ZDELETIONCOUNT = 0
"""


def _read_uploads(
    spark: SparkSession,
    data_dir: str,
    snapshot_dir: str | None,
    table: str = "store_files",
) -> DataFrame:
    return (
        read_snapshot_folder(spark, snapshot_dir)
        if snapshot_dir
        else read_table(spark, data_dir, table)
    )


def _read_cached_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``fx_rates``, or return an empty DataFrame if it is missing. Books then fall back to their spot rates."""
    if glob_paths(spark, table_path(data_dir, "fx_rates")):
        return read_table(spark, data_dir, "fx_rates")
    return spark.createDataFrame([], SCHEMAS["fx_rates"])


def store_intake(
    spark: SparkSession,
    data_dir: str,
    snapshot_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Validate uploads, load the valid ones, and report each file's status, base currency and date range.

    Writes raw tables under ``raw`` and rejected files to ``quarantine``. Reruns load only new files.
    """
    return loading.intake(
        _read_uploads(spark, data_dir, snapshot_dir),
        resolve_output_folder(spark, output_dir, "intake"),
    )


def decode_raw(
    spark: SparkSession,
    data_dir: str,
    table: str = "ZTRANSACTION",
    columns: str | None = None,
    snapshot_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Return a raw table's non-deleted rows from all accepted files, with timestamp columns converted to dates.

    Args:
        columns: Column names and types for a table that no view reads. Must include ``ZDELETIONCOUNT``.
            Double columns whose names end in DATE or TIMESTAMP are treated as timestamps.
    """
    table_schemas = {table: columns} if columns else select_core_tables(table)
    folder = resolve_output_folder(spark, output_dir, "raw_table")
    raw = RawTables.unpack(
        each_once(_read_uploads(spark, data_dir, snapshot_dir)),
        f"{folder}/unpacked",
        table_schemas,
    )
    double_columns = [
        name for name, dtype in raw.table(table).dtypes if dtype == "double"
    ]
    return raw.live(
        table,
        times=[name for name in double_columns if name.endswith(("DATE", "TIMESTAMP"))],
    )


def store_transactions_merge(
    spark: SparkSession,
    data_dir: str,
    params: Params = DEFAULTS,
    recent_days: int = 30,
    snapshot_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Merge the transactions from each store's latest snapshot into one persisted table, and return it.

    Loads the backlog first, then merges in the uploads from the last ``recent_days`` days.
    """
    files = _read_uploads(spark, data_dir, snapshot_dir)
    table = loading.open_transaction_table(
        spark, resolve_output_folder(spark, output_dir, "store_transactions")
    )
    is_backlog = expr(
        f"uploaded_at < TIMESTAMP '{params.days_ago(recent_days)} 00:00:00Z'"
    )
    table.merge(files.filter(is_backlog))
    table.merge(files.filter(~is_backlog))
    return table.rows.read()


def store_lines_load(
    spark: SparkSession,
    data_dir: str,
    snapshot_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the posted split lines from each store's latest snapshot to ``lines``, with category and tags."""
    folder = resolve_output_folder(spark, output_dir, "store_lines")
    raw = RawTables.unpack_newest(
        _read_uploads(spark, data_dir, snapshot_dir), folder, contents.LINE_TABLES
    )
    return write_table(contents.extract_current_lines(raw), folder, "lines")


def store_snapshot_changes(
    spark: SparkSession,
    data_dir: str,
    snapshot_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Return the transactions added, edited or removed between consecutive snapshots of each store."""
    folder = resolve_output_folder(spark, output_dir, "store_changes")
    files = each_once(_read_uploads(spark, data_dir, snapshot_dir))
    return contents.diff_transactions(
        RawTables.unpack(files, f"{folder}/unpacked", contents.CHANGE_TABLES)
    )


def store_import(
    spark: SparkSession,
    data_dir: str,
    uploads: str = "full_store_files",
    snapshot_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Import each store's latest snapshot as one book in a new data folder, and return each book's status."""
    folder = resolve_output_folder(spark, output_dir, "books")
    stores = import_books(
        _read_uploads(spark, data_dir, snapshot_dir, uploads),
        _read_cached_rates(spark, data_dir),
        folder,
    )
    return stores.drop("uploaded_at").join(
        book_status(Ledger.open(spark, folder)), "book_id"
    )


def store_reports(
    spark: SparkSession,
    data_dir: str,
    params: Params = DEFAULTS,
    snapshot_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Import the uploads and report each owner's net worth, portfolio and spending in their base currency.

    Conversion uses the cached rates and each store's own spot rates, so stores are isolated from each other.
    Writes the imported ``books``, the three reports, and ``rate_warnings`` for currencies with only a spot
    rate or no rate.
    """
    folder = resolve_output_folder(spark, output_dir, "store_reports")
    cached_rates = _read_cached_rates(spark, data_dir)
    stores = import_books(
        _read_uploads(spark, data_dir, snapshot_dir, "full_store_files"),
        cached_rates,
        f"{folder}/books",
    )
    ledger = Ledger.open(spark, f"{folder}/books", params).with_tables(
        fx_rates=cached_rates
    )
    return cast_decimals_to_double(owner_reports.write_reports(ledger, stores, folder))


def adhoc_store_sql(
    spark: SparkSession,
    data_dir: str,
    params: Params = DEFAULTS,
    query: str | None = None,
    query_file: str | None = None,
    snapshot_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Run a read-only query, given as text or in a file, against the raw tables of each store's latest snapshot.

    Every table has a ``store_name`` column, and the query may use the ``:from`` and ``:to`` parameters.
    Runs ``ACCOUNT_DETAILS_SQL`` if no query is given.
    """
    query = resolve_query_text(query, query_file) or ACCOUNT_DETAILS_SQL
    files = _read_uploads(spark, data_dir, snapshot_dir, "full_store_files")
    return raw_sql.run_sql(
        files, query, params, resolve_output_folder(spark, output_dir, "store_sql")
    )
