"""Declared schemas of the raw tables.

Ids are unique across books and foreign keys never reference another book, but any foreign key may be
null or dangling. A row is active (not soft-deleted) when ``deletion_count`` is 0. Columns named ``*_secs``
hold seconds since 2001-01-01 UTC. Amounts are in the account's currency, and outflows are negative.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

SCHEMAS = {
    "books": """
        book_id bigint, home_currency string, entities array<struct<entity_no: int, name: string>>,
        has_tag_bridge boolean,
        spot_quotes array<struct<from_ccy: string, to_ccy: string, quote_secs: bigint, rate: double,
                                 manual_rate: double, deletion_count: int>>""",
    "accounts": """
        account_id bigint, book_id bigint, name string, account_type string, currency string,
        closed int, active int, credit_limit decimal(18,4), institution string,
        last_download_secs bigint, bank_balance decimal(18,4), notes string, deletion_count int""",
    "ledger_tags": """
        tag_id bigint, book_id bigint, tag_no int, entity_no int, name string, parent_id bigint,
        type_code int, hidden int, tax_ref_us int, tax_ref_ca int, description string,
        budget_targets array<struct<budget: string, effective: int, amount: decimal(18,4),
                                    deletion_count: int>>,
        deletion_count int""",
    "payees": "payee_id bigint, book_id bigint, name string, deletion_count int",
    "txns": """
        txn_id bigint, book_id bigint, entity_no int, account_id bigint, payee_id bigint,
        entered_secs bigint, posted_secs bigint, created_secs bigint, amount decimal(18,4),
        note string, check_number string, reconcile_code int, excluded int, bank_record_id bigint,
        action_code int, position_id bigint, units decimal(18,8), cost_basis decimal(18,4),
        commission decimal(18,4), recurrence_json string, deletion_count int""",
    "split_lines": """
        line_id bigint, book_id bigint, txn_id bigint, external_no bigint, sequence_no int,
        category_id bigint, amount decimal(18,4), transfer_ref string, note string,
        tag_nos array<int>, deletion_count int""",
    "securities": """
        security_id bigint, book_id bigint, name string, ticker string, currency string,
        type_code int, issue_type string, asset_class string, watchlist int, deletion_count int""",
    "positions": """
        position_id bigint, book_id bigint, account_id bigint, security_id bigint,
        lots array<struct<lot_no: int, units: decimal(18,8), cost_basis: decimal(18,4),
                          acquired_secs: bigint, deletion_count: int>>,
        deletion_count int""",
    "security_quotes": """
        quote_id bigint, book_id bigint, security_id bigint, quote_secs bigint,
        close_price decimal(18,8), deletion_count int""",
    "fx_rates": "from_ccy string, to_ccy string, rate_date date, rate double, source string",
    "rate_feeds": "feed_id bigint, file_name string, fetched_at timestamp, body string",
    "store_files": "file_id bigint, store_name string, uploaded_at timestamp, content binary",
    "full_store_files": "file_id bigint, store_name string, uploaded_at timestamp, content binary",
}
FILE_TABLES = ("rate_feeds", "store_files", "full_store_files")


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a raw table under ``data_dir``, which may be a single Parquet file or a folder."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw table with its declared schema, which avoids a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def find_schema_mismatches(spark: SparkSession, data_dir: str) -> list[str]:
    """Return a message for each declared ledger column that is missing (so reads as null) or has the wrong type."""
    mismatches = []
    for name in (name for name in SCHEMAS if name not in FILE_TABLES):
        actual_types = dict(spark.read.parquet(table_path(data_dir, name)).dtypes)
        for field in StructType.fromDDL(SCHEMAS[name]):
            if (
                actual_type := actual_types.get(field.name, "missing")
            ) != field.dataType.simpleString():
                mismatches.append(
                    f"{name}.{field.name} should be {field.dataType.simpleString()} but is {actual_type}"
                )
    return mismatches
