"""Spending reports.

An expense line is a line in an expense category that is neither a transfer nor excluded from reports.
Spending is the negated sum of these lines, so refunds reduce it. A line with no exchange rate is
included in line counts but not in base currency totals.

Lines are pre-aggregated by category id before joining to the category tree and the payee
names, which avoids shuffling the lines for each join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    asc_nulls_first,
    asc_nulls_last,
    coalesce,
    col,
    collect_set,
    desc_nulls_last,
    explode,
    expr,
    lit,
    when,
)

from daybook.functions import ColumnOrName
from daybook.functions.dates import format_month, month_number
from daybook.functions.money import (
    round_to_cents,
    zero_if_null,
    percent,
    percent_of_positive,
    ratio,
    whole,
)
from daybook.functions.text import join_sorted_labels, top_category
from daybook.ledger import Ledger
from daybook.model.categories import category_nodes, filter_by_category, with_tag_names
from daybook.model.lines import converted_lines, is_reportable, period_lines
from daybook.model.transactions import with_payee
from daybook.operators.ranking import sum_over_group, top_k, top_k_with_remainder

IS_EXPENSE = "category_kind = 'expense'"
NO_PAYEE = "(no payee)"
REMAINDER_LABEL = "everything else"
TREND_MONTHS = 12


def aggregate_by_category(lines: DataFrame, *keys: ColumnOrName) -> DataFrame:
    """Aggregate counts (``lines``, ``converted``) and outflow (``spent``, ``spent_base``) by category and ``keys``."""
    return lines.groupBy("category_id", "book_id", *keys).agg(
        expr("count(*) AS lines"),
        expr("count(amount_base) AS converted"),
        expr("-sum(amount) AS spent"),
        expr("-sum(amount_base) AS spent_base"),
    )


def aggregate_expenses(ledger: Ledger, *keys: ColumnOrName) -> DataFrame:
    """Return the ``aggregate_by_category`` totals for the period's expense lines, with category paths."""
    return filter_by_category(
        aggregate_by_category(period_lines(ledger), *keys), ledger, IS_EXPENSE
    )


def _aggregate_by_path(ledger: Ledger, *keys: str) -> DataFrame:
    """Aggregate expenses by category path, merging categories that share a path."""
    sum_exprs = (
        expr(f"sum({name}) AS {name}") for name in ("lines", "spent", "spent_base")
    )
    return (
        aggregate_expenses(ledger, *keys)
        .groupBy("book_id", "category", *keys)
        .agg(*sum_exprs)
    )


def by_category(ledger: Ledger) -> DataFrame:
    """Return spending per full category path, with its share of the book's spending."""
    return (
        _aggregate_by_path(ledger)
        .withColumn("book_total", sum_over_group("spent_base", "book_id"))
        .withColumns(
            {
                "spent_base": whole("spent_base"),
                "share_pct": percent("spent_base", "book_total"),
            }
        )
        .select("book_id", "category", "lines", "spent_base", "share_pct")
    )


def by_category_month(ledger: Ledger) -> DataFrame:
    """Return spending per month and top-level category."""
    return (
        aggregate_expenses(ledger, "month_no")
        .groupBy("book_id", "month_no", top_category().alias("top_category"))
        .agg(whole(F.sum("spent_base")).alias("spent_base"))
        .select("book_id", format_month().alias("month"), "top_category", "spent_base")
    )


def by_currency(ledger: Ledger) -> DataFrame:
    """Return each category's spending by payment currency, flagging a foreign currency with a share over 50%."""
    is_majority = expr(
        "sign(2 * spent_base - category_total) * sign(category_total) > 0"
    )
    is_foreign = col("currency") != ledger.params.base
    return (
        _aggregate_by_path(ledger, "currency")
        .withColumn(
            "category_total", sum_over_group("spent_base", "book_id", "category")
        )
        .select(
            "book_id",
            "category",
            "currency",
            round_to_cents("spent").alias("spent"),
            whole("spent_base").alias("spent_base"),
            percent("spent_base", "category_total").alias("share_pct"),
            coalesce(is_foreign & is_majority, lit(False)).alias("foreign_dominates"),
        )
    )


def by_tag(ledger: Ledger) -> DataFrame:
    """Return net spending per tag name, regardless of category. A line counts in full under each of its tag names.

    Books have few distinct tag combinations, so lines are pre-aggregated by combination before the name lookup.
    """
    combination_totals = (
        converted_lines(ledger)
        .filter(
            is_reportable(ledger.params.period)
            & expr("kind = 'cashflow' AND size(tag_nos) > 0")
        )
        .groupBy("book_id", "tag_nos", "status")
        .agg(
            expr("count(*) AS lines"),
            expr("-sum(amount_base) AS spent"),
            expr("min(txn_date) AS first_date"),
            expr("max(txn_date) AS last_date"),
        )
    )
    return (
        with_tag_names(combination_totals, ledger)
        .withColumn("tag", explode(array_distinct("tag_names")))
        .groupBy("book_id", "tag")
        .agg(
            expr("sum(lines) AS lines"),
            expr("round(sum(spent)) AS spent_base"),
            expr(
                "round(sum(spent) FILTER (WHERE status = 'uncleared')) AS uncleared_base"
            ),
            expr("min(first_date) AS first_date"),
            expr("max(last_date) AS last_date"),
        )
    )


def top_categories(ledger: Ledger, k: int = 10) -> DataFrame:
    """Return each book's top ``k`` categories by spending, with the rank in ``place``, plus one remainder row."""
    totals = _aggregate_by_path(ledger).drop("spent")
    order = [desc_nulls_last("spent_base"), asc_nulls_last("category")]
    ranked = top_k_with_remainder(
        totals, ["book_id"], "category", order, k, REMAINDER_LABEL
    )
    return ranked.withColumn("spent_base", whole("spent_base"))


def category_rollup(ledger: Ledger) -> DataFrame:
    """Return each category's direct spending and its total including descendants, at every level of the tree."""
    nodes = category_nodes(ledger)
    direct_totals = aggregate_by_category(period_lines(ledger))
    totals = (
        direct_totals.join(
            nodes.filter("kind = 'expense'").select("category_id", "lineage"),
            "category_id",
        )
        .selectExpr(
            "category_id AS spent_in",
            "explode(lineage) AS category_id",
            "lines",
            "spent_base",
        )
        .groupBy("category_id")
        .agg(
            expr(
                "coalesce(sum(spent_base) FILTER (WHERE spent_in = category_id), 0) AS own_base"
            ),
            expr("coalesce(sum(spent_base), 0) AS total_base"),
            expr("sum(lines) AS total_lines"),
        )
    )
    return nodes.select("category_id", "book_id", "full_name", "depth").join(
        totals, "category_id"
    )


def _get_top_payees(ledger: Ledger, k: int, default_payee: str | None) -> DataFrame:
    """Return each book's top ``k`` payees, grouped by name because one name often has several ids."""
    totals = (
        with_payee(aggregate_expenses(ledger, "payee_id", "currency"), ledger)
        .groupBy("book_id", coalesce("payee", lit(default_payee)).alias("payee"))
        .agg(
            F.sum("lines").alias("charges"),
            ratio(F.sum("spent_base"), F.sum("converted"), 0).alias("avg_base"),
            whole(F.sum("spent_base")).alias("total_base"),
            join_sorted_labels(collect_set("currency"), ",").alias("currencies"),
        )
    )
    return top_k(
        totals, ["book_id"], [desc_nulls_last("total_base"), asc_nulls_last("payee")], k
    ).drop("place")


def top_payees(ledger: Ledger, k: int = 25) -> DataFrame:
    """Return each book's top ``k`` payees by spending, with charge count, average charge and currencies."""
    return _get_top_payees(ledger, k, NO_PAYEE)


def payee_totals(ledger: Ledger, k: int = 20) -> DataFrame:
    """Return a condensed ``top_payees`` report in which lines without a payee keep a null name."""
    return _get_top_payees(ledger, k, None).select(
        "book_id", "payee", "charges", "total_base"
    )


def _get_largest_lines(ledger: Ledger, k: int) -> DataFrame:
    """Return each book's top ``k`` expense lines. Lines with no rate rank first, since any could be the largest."""
    expenses = filter_by_category(period_lines(ledger), ledger, IS_EXPENSE)
    largest = top_k(
        expenses, ["book_id"], [asc_nulls_first("amount_base"), "line_id"], k
    )
    return with_payee(largest, ledger).selectExpr(
        "line_id",
        "book_id",
        "txn_date",
        "account",
        "payee",
        "category",
        "amount",
        "currency",
        "amount_base",
        "note",
    )


def largest_expenses(ledger: Ledger, k: int = 30) -> DataFrame:
    """Return each book's ``k`` largest expense lines, rounded to whole base currency units, with their notes."""
    return _get_largest_lines(ledger, k).withColumn("amount_base", whole("amount_base"))


def largest_expense_lines(ledger: Ledger, k: int = 25) -> DataFrame:
    """Return ``largest_expenses`` at cent precision and without notes, for reconciling against statements."""
    return _get_largest_lines(ledger, k).drop("note")


def income_vs_expense(ledger: Ledger) -> DataFrame:
    """Return income, expenses, net and savings rate per month. The savings rate is null for the current month."""
    totals = aggregate_by_category(period_lines(ledger), "month_no")
    is_current_month = col("month_no") == month_number(ledger.params.today)
    net = expr("income - expenses")
    return (
        filter_by_category(totals, ledger, "category_kind IN ('income', 'expense')")
        .groupBy("book_id", "month_no")
        .agg(
            expr("-sum(if(category_kind = 'income', spent_base, 0)) AS income"),
            expr("sum(if(category_kind = 'expense', spent_base, 0)) AS expenses"),
        )
        .select(
            "book_id",
            format_month().alias("month"),
            whole("income").alias("income_base"),
            whole("expenses").alias("expenses_base"),
            whole(net).alias("net_base"),
            when(~is_current_month, percent_of_positive(net, "income", 0)).alias(
                "savings_rate_pct"
            ),
            when(is_current_month, "partial month").alias("note"),
        )
    )


def trend(ledger: Ledger) -> DataFrame:
    """Compare the last full month's spending per top-level category with the prior twelve-month average.

    Months with no spending count towards the average. An unnamed category cannot be tracked across
    months, so its row shows zeros.
    """
    start, end = ledger.params.full_months(TREND_MONTHS + 1)
    last_month = ledger.params.last_full_month
    is_last = col("month_no") == month_number(last_month)
    spent = expr("if(category IS NOT NULL, spent_base, NULL)")
    scaled_diff = expr(f"{TREND_MONTHS} * latest - prior")
    return (
        aggregate_expenses(
            ledger.with_params(start=start, end=end), is_last.alias("is_last")
        )
        .groupBy("book_id", top_category().alias("top_category"))
        .agg(
            zero_if_null(F.sum(when(col("is_last"), spent))).alias("latest"),
            zero_if_null(F.sum(when(~col("is_last"), spent))).alias("prior"),
        )
        .select(
            "book_id",
            "top_category",
            lit(f"{last_month:%Y-%m}").alias("last_full_month"),
            whole("latest").alias("last_month_base"),
            ratio("prior", lit(TREND_MONTHS), 0).alias("avg_prior_12m_base"),
            ratio(scaled_diff, lit(TREND_MONTHS), 0).alias("diff_base"),
            percent_of_positive(scaled_diff, "prior", 0).alias("diff_pct"),
        )
    )
