"""Load snapshots incrementally in batches. Loads are idempotent and can be resumed after an interruption.

Each job tracks the files it has processed and never decodes them again. The tracking table is written last.
Until then the batch number does not advance, so a rerun overwrites any partial output of an interrupted run.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from daybook.params import Params
from daybook.snapshots import contents
from daybook.sources.snapshots import (
    CORE_LAYOUT,
    VERDICT_SCHEMA,
    Layout,
    RawTables,
    summarize_deliveries,
    each_once,
    get_latest_files,
)
from daybook.sources.sqlite_file import ACCEPTED
from daybook.sources.storage import run_concurrently, write_table
from daybook.sources.upsert_table import UpsertTable

PROFILES_SCHEMA = """file_id bigint, store_name string, verdict string, base_currency string, transactions bigint,
    first_date date, last_date date"""
TRANSACTIONS_SCHEMA = """store_name string, txn_no bigint, file_id bigint, kind string, txn_date date, account string,
    currency string, payee string, amount double, status string"""
BALANCES_SCHEMA = """store_name string, account_no bigint, file_id bigint, account string, currency string,
    transactions bigint, balance double"""
FILES_SCHEMA = f"file_id bigint, {VERDICT_SCHEMA}"
STORE_HASH_EXPR = "hash(store_name)"


def quarantine(spark: SparkSession, folder: str) -> UpsertTable:
    """Open the table of a job's rejected files and their validation results."""
    return UpsertTable(spark, f"{folder}/quarantine", FILES_SCHEMA, ["file_id"])


def intake(files: DataFrame, folder: str) -> DataFrame:
    """Unpack unprocessed files into ``<folder>/raw``, and return the profiles of all files processed so far."""
    spark = files.sparkSession
    profiles = UpsertTable(spark, f"{folder}/profiles", PROFILES_SCHEMA, ["file_id"])
    batch = profiles.next_batch()
    raw = RawTables.unpack(
        each_once(files, skip=profiles.read()),
        f"{folder}/raw/batch={batch}",
        CORE_LAYOUT,
    )
    quarantine(spark, folder).write(batch, raw.rejected())
    profiles.write(batch, contents.profile_files(raw))
    return profiles.read()


@dataclass(frozen=True)
class LatestSnapshotTable:
    """A persisted table holding the output of ``extract`` for each store's latest accepted file."""

    folder: str
    rows: UpsertTable
    layout: Layout
    extract: Callable[[RawTables], DataFrame]

    def merge(self, files: DataFrame, batch: int | None = None) -> None:
        """Replace the rows of every store for which ``files`` contains a newer snapshot than the loaded one."""
        spark = self.rows.spark
        processed_files = UpsertTable(
            spark,
            f"{self.folder}/examined_files",
            FILES_SCHEMA,
            ["file_id", "store_name"],
            STORE_HASH_EXPR,
        )
        batch = processed_files.next_batch() if batch is None else batch
        deliveries = write_table(summarize_deliveries(files), self.folder, "last_batch")
        deduplicate_files = partial(each_once, files, delivered=deliveries)
        previous_files = processed_files.read(before=batch, around=deliveries)
        new_files = RawTables.unpack(
            deduplicate_files(skip=previous_files), f"{self.folder}/examined", {}
        )
        accepted_files = previous_files.unionByName(new_files.verdicts()).filter(
            f"verdict = '{ACCEPTED}'"
        )
        files_to_load = get_latest_files(accepted_files).join(
            new_files.accepted(), "file_id", "left_semi"
        )
        raw = RawTables.unpack(
            deduplicate_files(only=files_to_load),
            f"{self.folder}/unpacked",
            self.layout,
        )
        stale_rows = self.rows.read(before=batch, around=raw.accepted()).join(
            raw.accepted(), "store_name", "left_semi"
        )
        writes = {
            "rows": partial(self.rows.write, batch, self.extract(raw), stale_rows),
            "quarantine": partial(
                quarantine(spark, self.folder).write, batch, new_files.rejected()
            ),
        }
        run_concurrently(spark, writes)
        processed_files.write(batch, new_files.verdicts())


def open_transaction_table(spark: SparkSession, folder: str) -> LatestSnapshotTable:
    """Open the table of current transactions for all stores."""
    table = UpsertTable(
        spark,
        f"{folder}/transactions",
        TRANSACTIONS_SCHEMA,
        ["store_name", "txn_no"],
        STORE_HASH_EXPR,
    )
    return LatestSnapshotTable(
        folder, table, contents.TRANSACTION_TABLES, contents.current_transactions
    )


def open_balance_table(
    spark: SparkSession, folder: str, params: Params
) -> LatestSnapshotTable:
    """Open the table of current account balances for all stores."""
    table = UpsertTable(
        spark,
        f"{folder}/balances",
        BALANCES_SCHEMA,
        ["store_name", "account_no"],
        STORE_HASH_EXPR,
    )
    return LatestSnapshotTable(
        folder,
        table,
        contents.BALANCE_TABLES,
        partial(contents.current_balances, params=params),
    )
