"""Detect subscriptions and their price increases.

A charge is an expense line in the period with a payee and a negative amount, reported as positive.
Charges are grouped by book, payee name and currency. A group's cadence is the mean number of days
between its charges. Thresholds are checked by cross-multiplying to avoid rounding errors from division.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, when

from daybook.functions.money import round_to_cents, percent, ratio
from daybook.ledger import Ledger
from daybook.model.categories import filter_by_category
from daybook.model.lines import is_reportable, period_lines, posted_lines
from daybook.model.transactions import with_payee
from daybook.operators.ranking import top_k
from daybook.reports.spending import IS_EXPENSE

_GROUP_KEYS = ("book_id", "payee", "currency")


def _extract_charges(lines: DataFrame, ledger: Ledger) -> DataFrame:
    outflows = lines.filter("amount < 0")
    expenses_with_payee = with_payee(
        filter_by_category(outflows, ledger, IS_EXPENSE), ledger
    ).filter("payee IS NOT NULL")
    return expenses_with_payee.withColumn("charge", expr("-amount"))


def _find_recurring_groups(
    charges: DataFrame, min_charges: int, cadence: tuple[int, int], *agg_exprs: Column
) -> DataFrame:
    min_days, max_days = cadence
    return (
        charges.groupBy(*_GROUP_KEYS)
        .agg(
            expr("count(*) AS charges"),
            expr("datediff(max(txn_date), min(txn_date)) AS days"),
            *agg_exprs,
        )
        .withColumn("gaps", expr("charges - 1"))
        .filter(
            f"charges >= {min_charges} AND days BETWEEN {min_days} * gaps AND {max_days} * gaps"
        )
        .withColumn("every_days", ratio("days", "gaps", 0).cast("int"))
    )


def recurring_charges(
    ledger: Ledger,
    min_charges: int = 3,
    cadence: tuple[int, int] = (25, 35),
    max_spread: Decimal = Decimal("1.15"),
    active_days: int = 45,
) -> DataFrame:
    """Find payees with roughly monthly charges of a stable amount.

    Args:
        max_spread: Maximum ratio of the largest charge to the smallest.
        active_days: Days since the last charge after which a subscription is flagged as possibly cancelled.
    """
    groups = _find_recurring_groups(
        _extract_charges(period_lines(ledger), ledger),
        min_charges,
        cadence,
        (F.max("charge") <= F.min("charge") * max_spread).alias("steady"),
        ratio(F.sum("charge"), count("charge"), 2).alias("avg_amount"),
        ratio(-F.sum("amount_base"), count("amount_base"), 0).alias("avg_amount_base"),
        expr("min(txn_date) AS first_date"),
        expr("max(txn_date) AS last_date"),
    )
    state = when(
        col("last_date") < ledger.params.days_ago(active_days), "maybe cancelled"
    ).otherwise("active")
    return (
        groups.filter("steady")
        .withColumn("state", state)
        .selectExpr(
            *_GROUP_KEYS,
            "charges",
            "every_days",
            "avg_amount",
            "avg_amount_base",
            "first_date",
            "last_date",
            "state",
        )
    )


def price_increases(
    ledger: Ledger,
    min_charges: int = 3,
    cadence: tuple[int, int] = (20, 40),
    max_spread: Decimal = Decimal("1.25"),
    increase_bounds: tuple[Decimal, Decimal] = (Decimal("1.02"), Decimal("2")),
) -> DataFrame:
    """Find recurring payees whose latest charge exceeds their previously stable amount.

    The minimum cadence bounds how many charges fit in the period. Each task keeps at most that many
    plus one per group. Larger groups fail the cadence check whether or not they are truncated, so the
    result is exact and a high-volume payee's charges are never all shuffled to one task.

    Args:
        max_spread: Maximum ratio of the largest previous charge to the smallest.
        increase_bounds: Lower (exclusive) and upper (inclusive) bounds on the ratio of the latest charge
            to the previous mean. A larger increase more likely indicates a different product.
    """
    start, end = ledger.params.period
    max_charges = (end - start).days // cadence[0] + 1
    charges = _extract_charges(
        posted_lines(ledger).filter(is_reportable((start, end))), ledger
    )
    recent_charges = top_k(
        charges, _GROUP_KEYS, [desc("txn_date"), desc("line_id")], max_charges + 1
    )
    previous_charge = expr("if(place > 1, charge, NULL)")
    groups = _find_recurring_groups(
        recent_charges,
        min_charges,
        cadence,
        (F.max(previous_charge) <= F.min(previous_charge) * max_spread).alias("steady"),
        F.sum(previous_charge).alias("earlier_total"),
        expr("max(if(place > 1, txn_date, NULL)) AS previous_date"),
        expr("max(txn_date) AS latest_date"),
        expr("min_by(charge, place) AS latest"),
    )
    new_price_total = expr("latest * int(gaps)")
    old_price_total = col("earlier_total")
    has_increased = (new_price_total > old_price_total * increase_bounds[0]) & (
        new_price_total <= old_price_total * increase_bounds[1]
    )
    return groups.filter(col("steady") & has_increased).select(
        *_GROUP_KEYS,
        "charges",
        "every_days",
        "previous_date",
        ratio("earlier_total", "gaps", 2).alias("previous_avg_amount"),
        "latest_date",
        round_to_cents("latest").alias("latest_amount"),
        percent(new_price_total - old_price_total, old_price_total).alias(
            "increase_pct"
        ),
    )
