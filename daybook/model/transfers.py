"""Resolve the counterparty account of a transfer.

A leg's ``transfer_ref`` is the other leg's number or, in older books, the other account's name.
Text that starts with a digit is always parsed as a number, so '401k' means line 401. Numbers and
names can repeat within a book, so both lookups are deduplicated by lowest id to avoid join fan-out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    btrim,
    col,
    expr,
    inline,
    lit,
    regexp_extract,
    struct,
    when,
)

from daybook.ledger import Ledger

LEADING_NUMBER_PATTERN = r"\A[0-9]+"
NAME_PADDING = " \t"


def with_transfer_account(lines: DataFrame, ledger: Ledger) -> DataFrame:
    """Add ``ref_kind``, plus ``transfer_account_id`` and ``transfer_account`` where the reference resolves."""
    is_number = col("transfer_ref").rlike(LEADING_NUMBER_PATTERN)
    account_name = btrim("transfer_ref", lit(NAME_PADDING))
    join_keys = {
        "ref_kind": when(is_number, "number").when(~is_number, "name"),
        "target": when(is_number, _parse_ref_number().cast("string")).otherwise(
            account_name
        ),
    }
    lookup_df = _build_line_number_lookup(ledger).unionByName(
        _build_account_name_lookup(ledger)
    )
    return (
        lines.withColumns(join_keys)
        .join(lookup_df, ["book_id", *join_keys], "left")
        .drop("target")
    )


def _parse_ref_number() -> Column:
    return regexp_extract("transfer_ref", LEADING_NUMBER_PATTERN, 0).try_cast("bigint")


def _build_line_number_lookup(ledger: Ledger) -> DataFrame:
    """Map each line number referenced by a transfer leg to its account.

    Every live line emits a row for its own number and a row for the number it references. A single
    aggregation matches the two, so only the few referenced lines reach the joins. The transaction
    and account of a referenced line need not be live.
    """
    candidate = expr("struct(external_no AS number, line_id, txn_id)")
    ref = struct(
        _parse_ref_number().alias("number"),
        lit(None).alias("line_id"),
        lit(None).alias("txn_id"),
    )
    referenced_df = (
        ledger.live("split_lines")
        .select("book_id", inline(array(candidate, ref)))
        .filter("number IS NOT NULL")
        .groupBy("book_id", "number")
        .agg(
            expr("min_by(txn_id, line_id) AS txn_id"),
            expr("bool_or(line_id IS NULL) AS asked"),
        )
        .filter("asked")
    )
    return (
        referenced_df.join(
            ledger.table("txns").select("txn_id", "account_id"), "txn_id"
        )
        .join(
            ledger.table("accounts").select("account_id", "name"), "account_id", "left"
        )
        .selectExpr(*_build_target_columns("number", "string(number)"))
    )


def _build_account_name_lookup(ledger: Ledger) -> DataFrame:
    deduped_df = (
        ledger.live("accounts")
        .groupBy("book_id", "name")
        .agg(expr("min(account_id) AS account_id"))
    )
    return deduped_df.selectExpr(*_build_target_columns("name", "name"))


def _build_target_columns(ref_kind: str, key_expr: str) -> tuple[str, ...]:
    account_cols = ("account_id AS transfer_account_id", "name AS transfer_account")
    return (
        "book_id",
        f"'{ref_kind}' AS ref_kind",
        f"{key_expr} AS target",
        *account_cols,
    )
