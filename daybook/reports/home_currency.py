"""Reports in each book's own base currency rather than the run's base currency."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from daybook.functions.dates import EPOCH, format_month, month_number
from daybook.functions.money import round_to_cents, zero_if_null, whole
from daybook.ledger import Ledger
from daybook.model.categories import budget_targets, filter_by_category
from daybook.model.lines import is_reportable, posted_lines, with_home_amount
from daybook.reports.spending import IS_EXPENSE


def _aggregate_monthly_expenses(ledger: Ledger) -> DataFrame:
    totals = (
        with_home_amount(
            posted_lines(ledger).filter(is_reportable(ledger.params.period)), ledger
        )
        .groupBy("category_id", "month_no", "book_id", "base_currency")
        .agg(
            expr("count(*) AS lines"),
            expr("count(amount_home) AS converted"),
            expr("-sum(amount_home) AS spent_home"),
        )
    )
    return filter_by_category(totals, ledger, IS_EXPENSE)


def monthly_spending(ledger: Ledger) -> DataFrame:
    """Return each book's monthly spending and the number of lines that could not be converted."""
    return (
        _aggregate_monthly_expenses(ledger)
        .groupBy("book_id", "month_no", "base_currency")
        .agg(
            expr("sum(lines) AS lines"),
            expr("sum(lines - converted) AS unconverted"),
            whole(F.sum("spent_home")).alias("spent_home"),
        )
        .select(
            "book_id",
            format_month().alias("month"),
            "base_currency",
            "lines",
            "unconverted",
            "spent_home",
        )
    )


def _get_full_month_range(start: date, end: date) -> tuple[int, int]:
    one_day = timedelta(days=1)
    return month_number(start - one_day) + 1, month_number(end + one_day) - 1


def budget_vs_actual(ledger: Ledger) -> DataFrame:
    """Compare monthly budget targets with category spending, excluding subcategories, for the period's full months.

    A target is treated as monthly only if its period code parses as yyyyMM.
    """
    targets = (
        budget_targets(ledger)
        .selectExpr(
            "*",
            "effective div 100 AS year",
            "effective - 100 * (effective div 100) AS month",
        )
        .filter("month BETWEEN 1 AND 12")
        .withColumn("month_no", expr(f"int((year - {EPOCH.year}) * 12 + month - 1)"))
        .filter(col("month_no").between(*_get_full_month_range(*ledger.params.period)))
        .groupBy("category_id", "month_no", "budget", "book_id")
        .agg(round_to_cents(F.sum("target")).alias("target"))
    )
    actuals = _aggregate_monthly_expenses(ledger).select(
        "category_id", "month_no", "spent_home"
    )
    return (
        targets.join(actuals, ["category_id", "month_no"], "left")
        .withColumns({"month": format_month(), "actual": zero_if_null("spent_home")})
        .selectExpr(
            "category_id",
            "budget",
            "month",
            "book_id",
            "target",
            "actual",
            "target - actual AS remaining",
        )
    )
