"""All-time expense line statistics across all books.

These aggregations have a few very large groups, so they use mergeable partial aggregates (counts or sketches).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode, expr, lit

from daybook.functions.dates import format_month
from daybook.functions.text import top_category
from daybook.ledger import Ledger
from daybook.model.categories import filter_by_category
from daybook.model.lines import converted_lines, is_reportable, posted_lines
from daybook.model.transactions import with_payee
from daybook.reports.spending import IS_EXPENSE

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000

# HyperLogLog sketches use 2**14 registers, giving a standard error below 1%.
SKETCH_BITS = 14


def expense_size_quantiles(ledger: Ledger) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of outflows per top-level category and year."""
    outflows = (
        converted_lines(ledger)
        .filter(is_reportable())
        .filter("amount < 0 AND amount_base < 0")
    )
    quantiles_expr = f"percentile_approx(double(-amount_base), array(0.5, 0.9, 0.99), {QUANTILE_ACCURACY})"
    return (
        filter_by_category(outflows, ledger, IS_EXPENSE)
        .groupBy(top_category().alias("top_category"), expr("year(txn_date) AS year"))
        .agg(expr("count(*) AS lines"), expr(f"{quantiles_expr} AS sizes"))
        .selectExpr(
            "top_category",
            "year",
            "lines",
            "sizes[0] AS p50",
            "sizes[1] AS p90",
            "sizes[2] AS p99",
        )
    )


def _count_lines_per_payee(ledger: Ledger, *keys: str) -> DataFrame:
    lines = posted_lines(ledger).filter(is_reportable())
    counts = lines.groupBy("category_id", "payee_id", *keys).agg(
        expr("count(*) AS lines")
    )
    return with_payee(filter_by_category(counts, ledger, IS_EXPENSE), ledger)


def distinct_payees_by_month(ledger: Ledger) -> DataFrame:
    """Estimate distinct payee names and books per month, merging the sketches for an ``all`` row."""
    # Hash names first because the sketch ignores empty strings.
    name_hash_expr = "if(payee IS NOT NULL, xxhash64(payee), NULL)"
    return (
        _count_lines_per_payee(ledger, "book_id", "month_no")
        .groupBy("month_no")
        .agg(
            expr("sum(lines) AS lines"),
            expr(f"hll_sketch_agg({name_hash_expr}, {SKETCH_BITS}) AS payees"),
            expr(f"hll_sketch_agg(book_id, {SKETCH_BITS}) AS books"),
        )
        .withColumn("month", explode(array(format_month(), lit("all"))))
        .groupBy("month")
        .agg(
            expr("sum(lines) AS lines"),
            expr("hll_sketch_estimate(hll_union_agg(payees)) AS payees"),
            expr("hll_sketch_estimate(hll_union_agg(books)) AS books"),
        )
    )


def frequent_payees(ledger: Ledger, support_denominator: int = 500) -> DataFrame:
    """Return exact counts for payee names on at least ``1 / support_denominator`` of expense lines with a payee."""
    counts = (
        _count_lines_per_payee(ledger)
        .filter("payee IS NOT NULL")
        .groupBy("payee")
        .agg(expr("sum(lines) AS lines"))
    )
    total = counts.agg(F.sum("lines")).scalar()
    return counts.withColumn("total_lines", total).filter(
        f"lines * {support_denominator} >= total_lines"
    )
