"""Transactions, scheduled entries and payees."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from daybook.functions.codes import STATUSES, decode
from daybook.functions.dates import in_date_range, seconds_to_date
from daybook.ledger import Ledger, view
from daybook.model.accounts import can_broadcast_accounts, join_live_accounts, posted
from daybook.model.books import entity_numbers
from daybook.operators.joins import (
    broadcast_if_small,
    is_broadcastable,
    left_join_salting_nulls,
    apply_bloom_filter,
)
from daybook.operators.parts import Parts, id_block_expr


@view
def payees(ledger: Ledger) -> DataFrame:
    """Return live payees."""
    return ledger.live("payees").selectExpr("payee_id", "book_id", "name")


def with_payee(
    df: DataFrame, ledger: Ledger, partitioner: Parts | None = None
) -> DataFrame:
    """Left join on ``payee_id`` to add the ``payee`` name, including for deleted payees."""
    payee_lookup = ledger.table("payees").selectExpr("payee_id", "name AS payee")
    if partitioner:
        return partitioner.look_up(
            df,
            broadcast_if_small(payee_lookup, ledger.table("payees")),
            "payee_id",
            "left",
        )
    return left_join_salting_nulls(df, payee_lookup, "payee_id")


@view
def entries(ledger: Ledger) -> DataFrame:
    """Return live transaction rows with ``txn_date`` and ``status`` decoded, before any joins."""
    decoded_columns = {
        "txn_date": seconds_to_date("entered_secs"),
        "status": decode("reconcile_code", STATUSES),
    }
    return ledger.live("txns").withColumns(decoded_columns)


@view
def transaction_parts(ledger: Ledger) -> Parts | None:
    """Return the partitioner used to join a large ledger's transactions to their lines, accounts and payees.

    Partitioning by transaction avoids skew by spreading a high-volume book, account or payee across all partitions.
    """
    return Parts.sized(ledger.table("txns"), id_block_expr("txn_id"), entries(ledger))


def get_transaction_lookup_keys(ledger: Ledger) -> DataFrame | None:
    """Return the account and payee keys needed by each partition of ``transaction_parts``.

    Return None if the ledger is not partitioned or both lookups can be broadcast.
    """
    partitioner = transaction_parts(ledger)
    payees_df = ledger.table("payees")
    if not partitioner or (
        can_broadcast_accounts(ledger)
        and is_broadcastable(payees_df.select("payee_id", "name"), payees_df)
    ):
        return None
    return partitioner.requests("txn_id", "account_id", "payee_id")


def prefilter_trades_and_scheduled(ledger: Ledger) -> DataFrame | None:
    """Prefilter raw transactions to trades and scheduled entries with a Bloom filter.

    The result may include a few false positives. Return None if the filter is not applied.
    """
    entity_no_expr = "explode(array(investment_entity, scheduled_entity)) AS entity_no"
    df = ledger.live("txns")
    filtered_df = apply_bloom_filter(
        df,
        entity_numbers(ledger).selectExpr("book_id", entity_no_expr),
        "bigint(book_id), bigint(entity_no)",
    )
    if filtered_df is df:
        return None
    return filtered_df.drop(
        "posted_secs", "created_secs", "check_number", "excluded", "bank_record_id"
    )


@view
def transactions(ledger: Ledger) -> DataFrame:
    """Return transactions of every kind in live accounts. ``txn_date`` is the user-entered date, not the bank's."""
    partitioner = transaction_parts(ledger)
    decoded_columns = {
        "posted_date": seconds_to_date("posted_secs"),
        "downloaded": expr("bank_record_id IS NOT NULL"),
    }
    df = entries(ledger).withColumns(decoded_columns)
    return with_payee(
        join_live_accounts(
            partitioner.deal(df) if partitioner else df, ledger, partitioner
        ),
        ledger,
        partitioner,
    ).selectExpr(
        "txn_id",
        "book_id",
        "txn_date",
        "posted_date",
        "account_id",
        "account",
        "currency",
        "payee_id",
        "payee",
        "amount",
        "note",
        "check_number",
        "kind",
        "status",
        "excluded",
        "downloaded",
    )


@view
def schedules(ledger: Ledger) -> DataFrame:
    """Return the raw rows of scheduled entries, adding ``next_date``."""
    return (
        ledger.live("txns")
        .join(
            entity_numbers(ledger).selectExpr("book_id", "scheduled_entity"), "book_id"
        )
        .filter("entity_no = scheduled_entity")
        .withColumn("next_date", seconds_to_date("entered_secs"))
    )


@view
def scheduled_entries(ledger: Ledger) -> DataFrame:
    """Return scheduled (unposted) entries with their next date, including those in deleted accounts."""
    account_lookup = ledger.table("accounts").selectExpr(
        "account_id", "name AS account", "currency"
    )
    return with_payee(
        schedules(ledger).join(account_lookup, "account_id"), ledger
    ).selectExpr(
        "txn_id",
        "book_id",
        "next_date",
        "account",
        "currency",
        "payee",
        "amount",
        "note",
        "recurrence_json",
    )


@view
def book_activity(ledger: Ledger) -> DataFrame:
    """Return the count and date range of posted transactions for each book that has any."""
    totals = (
        entries(ledger)
        .groupBy("book_id", "account_id", "entity_no")
        .agg(
            expr("count(*) AS transactions"),
            expr("min(txn_date) AS first_date"),
            expr("max(txn_date) AS last_date"),
        )
    )
    return (
        posted(totals, ledger)
        .groupBy("book_id")
        .agg(
            expr("sum(transactions) AS transactions"),
            expr("min(first_date) AS first_date"),
            expr("max(last_date) AS last_date"),
        )
    )


@view
def cash_to_date(ledger: Ledger) -> DataFrame:
    """Return ``cash`` posted to open accounts up to today, as subtotals per account and transaction kind.

    Transactions are aggregated before the account join, so high-volume accounts add no extra cost
    after the scan.
    """
    totals = (
        ledger.live("txns")
        .filter(in_date_range(None, ledger.params.today))
        .groupBy("book_id", "account_id", "entity_no")
        .agg(expr("sum(amount) AS cash"))
    )
    return posted(totals, ledger).filter("closed = 0")
