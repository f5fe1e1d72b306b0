"""Account views, and the join that adds account details and kind to transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit

from daybook.functions.codes import TRANSACTION_ENTITIES, transaction_kind
from daybook.functions.dates import seconds_to_date
from daybook.ledger import Ledger, view
from daybook.model.books import entity_numbers
from daybook.operators.joins import broadcast_if_small, has_join_hint
from daybook.operators.parts import Parts

# Account type patterns. Prefix matches are case-insensitive; the two exact matches are case-sensitive.
INVESTMENT_TYPE_PATTERN = r"\A(?i:BROKERAGE)"
LIABILITY_TYPES = r"\A(CREDITCARD\z|LIABILITY\z|(?i:LOAN))"

_ENTITY_COLUMNS = tuple(f"{kind}_entity" for kind in TRANSACTION_ENTITIES)


@view
def accounts(ledger: Ledger) -> DataFrame:
    """Return live accounts, including closed ones, with investment and liability flags derived from their type."""
    account_type = coalesce("account_type", lit(""))
    return (
        ledger.live("accounts")
        .withColumns(
            {
                "is_investment": account_type.rlike(INVESTMENT_TYPE_PATTERN),
                "is_liability": account_type.rlike(LIABILITY_TYPES),
                "last_download_date": seconds_to_date("last_download_secs"),
            }
        )
        .selectExpr(
            "account_id",
            "book_id",
            "name AS account",
            "account_type",
            "currency",
            "closed",
            "active",
            "is_investment",
            "is_liability",
            "credit_limit",
            "institution",
            "last_download_date",
            "bank_balance",
            "notes",
        )
    )


@view
def open_accounts(ledger: Ledger) -> DataFrame:
    """Return open accounts, excluding those whose ``closed`` flag is null."""
    return accounts(ledger).filter("closed = 0")


@view
def _account_lookup(ledger: Ledger) -> DataFrame:
    """Build the account lookup, denormalising entity numbers to avoid joining every transaction to its book."""
    lookup = (
        ledger.live("accounts")
        .join(entity_numbers(ledger), "book_id")
        .selectExpr(
            "account_id", "name AS account", "currency", "closed", *_ENTITY_COLUMNS
        )
    )
    return broadcast_if_small(lookup, ledger.table("accounts"))


def can_broadcast_accounts(ledger: Ledger) -> bool:
    """Return whether ``join_live_accounts`` broadcasts the accounts, making per-partition lookup keys unnecessary."""
    return has_join_hint(_account_lookup(ledger))


def join_live_accounts(
    df: DataFrame, ledger: Ledger, partitioner: Parts | None = None
) -> DataFrame:
    """Inner join to live accounts, adding ``account``, ``currency``, ``closed`` and ``kind``.

    ``df`` may hold transactions or their aggregates, and must have ``account_id`` and ``entity_no``.
    If it was partitioned by ``partitioner``, that partitioning is preserved.
    """
    lookup = _account_lookup(ledger)
    joined = (
        partitioner.look_up(df, lookup, "account_id")
        if partitioner
        else df.join(lookup, "account_id")
    )
    return joined.withColumn("kind", transaction_kind()).drop(
        "entity_no", *_ENTITY_COLUMNS
    )


def posted(
    df: DataFrame, ledger: Ledger, partitioner: Parts | None = None
) -> DataFrame:
    """Apply ``join_live_accounts`` and filter out scheduled entries."""
    return join_live_accounts(df, ledger, partitioner).filter("kind != 'scheduled'")
