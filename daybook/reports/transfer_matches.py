"""Suggest the other leg of transfers whose link is broken.

A candidate is in another account of the same book, is dated within a few days of the leg, has the opposite sign,
and is not linked to a third account. Same-currency amounts must offset exactly; across currencies, base amounts
must offset within a tolerance. The join key includes date and amount to avoid a Cartesian product within a book.
Lines are partitioned by book and date once; only the legs are exploded over nearby dates and shuffled again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, struct

from daybook.ledger import Ledger
from daybook.model.lines import join_posted_transactions, with_base_amount
from daybook.model.transactions import transaction_parts
from daybook.model.transfers import with_transfer_account
from daybook.operators.joins import shared, allow_skew_split
from daybook.operators.parts import PARTITION_COLUMN, Parts

MAX_DAYS_APART = 3
TOLERANCE = "0.05"
# Base amounts are bucketed into log-scale bands, wide enough that the tolerance range spans at most two bands.
BAND_WIDTH = 0.11

_MATCH_COLUMNS = (
    "book_id",
    "txn_date",
    "account_id",
    "currency",
    "amount",
    "amount_base",
)


def suggestions(ledger: Ledger) -> DataFrame:
    """Return the number of ``candidates`` and the best match for each unmatched transfer leg.

    Lines that reference the leg's account rank first, then other unmatched legs. Ties are broken by smallest date
    difference, then lowest id. Legs are matched independently, so a line may be suggested more than once.
    """
    converted = _lines(ledger)
    partitioner = Parts(_get_partition_count(ledger), "book_id, txn_date", converted)
    lines = shared(partitioner.deal(converted), PARTITION_COLUMN)
    legs = lines.filter("is_transfer AND transfer_account_id IS NULL").select(
        "line_id", struct(*_MATCH_COLUMNS).alias("leg")
    )
    deduplicated = (
        lines.filter("amount != 0")
        .groupBy(
            PARTITION_COLUMN, *_MATCH_COLUMNS, "is_transfer", "transfer_account_id"
        )
        .agg(expr("count(*) AS copies"), expr("min(line_id) AS first_id"))
    )
    candidates = deduplicated.selectExpr(
        "*",
        f"explode(array({_exact_key_expr('currency', 'amount')}, {_amount_band_expr('amount_base')})) AS size",
    )
    band_exprs = (
        _amount_band_expr(f"leg.amount_base * (1 {sign} {TOLERANCE})") for sign in "-+"
    )
    amount_keys_expr = f"array_distinct(array({_exact_key_expr('leg.currency', '-leg.amount')}, {', '.join(band_exprs)}))"
    date_range_expr = (
        f"sequence(leg.txn_date - {MAX_DAYS_APART}, leg.txn_date + {MAX_DAYS_APART})"
    )
    probes = (
        legs.select("leg")
        .distinct()
        .selectExpr("leg", "leg.book_id", f"explode({date_range_expr}) AS txn_date")
    )
    probes = partitioner.deal(probes).selectExpr(
        "*", f"explode({amount_keys_expr}) AS size"
    )
    match_condition = f"""account_id != leg.account_id AND sign(amount) = -sign(leg.amount)
        AND coalesce(transfer_account_id, leg.account_id) = leg.account_id
        AND if(currency = leg.currency,
               size.currency IS NOT NULL,
               size.currency IS NULL AND abs(amount_base + leg.amount_base) <= {TOLERANCE} * abs(leg.amount_base))"""
    best_match_expr = """min(struct(
        CASE WHEN transfer_account_id IS NOT NULL THEN 0 WHEN is_transfer THEN 1 ELSE 2 END,
        abs(datediff(txn_date, leg.txn_date)) AS days_apart, first_id, account_id)) AS best"""
    matches = probes.join(
        candidates, [PARTITION_COLUMN, "book_id", "txn_date", "size"]
    ).filter(match_condition)
    matches = matches.groupBy("leg").agg(
        expr("sum(copies) AS candidates"), expr(best_match_expr)
    )
    return legs.join(allow_skew_split(matches, "leg"), "leg", "left").selectExpr(
        "line_id",
        "leg.book_id",
        "coalesce(candidates, 0) AS candidates",
        "best.first_id AS match_line_id",
        "best.account_id AS match_account_id",
        "best.days_apart",
    )


def _lines(ledger: Ledger) -> DataFrame:
    """Return all posted lines with their base amount and transfer account."""
    live_lines = ledger.live("split_lines")
    legs = with_transfer_account(live_lines.filter("transfer_ref IS NOT NULL"), ledger)
    resolved = legs.unionByName(
        live_lines.filter("transfer_ref IS NULL"), allowMissingColumns=True
    )
    converted = with_base_amount(join_posted_transactions(resolved, ledger), ledger)
    return converted.select(
        "line_id", *_MATCH_COLUMNS, "is_transfer", "transfer_account_id"
    )


def _get_partition_count(ledger: Ledger) -> int:
    partitioner = transaction_parts(ledger)
    spark = ledger.table("txns").sparkSession
    return (
        partitioner.count
        if partitioner
        else int(spark.conf.get("spark.sql.shuffle.partitions"))
    )


def _exact_key_expr(currency: str, amount: str) -> str:
    return f"if({currency} IS NULL, NULL, struct({currency} AS currency, double({amount}) AS figure))"


def _amount_band_expr(amount: str) -> str:
    """Build the join key for an amount's log-scale band, adding half a cent so that zero also has a band."""
    band = f"double(floor(ln(abs({amount}) + 0.005) / {BAND_WIDTH}))"
    return f"if({amount} IS NULL, NULL, struct(string(NULL) AS currency, {band} AS figure))"
