"""Measure the impact of alternative exchange rates on each book."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from daybook.ledger import Ledger
from daybook.model.categories import category_tree
from daybook.model.lines import converted_lines, with_base_amount
from daybook.model.quotes import latest_quotes
from daybook.model.transactions import cash_to_date
from daybook.reports import net_worth, spending
from daybook.sources.storage import write_table

_LINE_COLUMNS = """line_id book_id txn_id entered_secs txn_date month_no kind account payee_id category_id is_transfer
    excluded note amount currency""".split()
_COUNT_EXPRS = {
    "lines": "count(*)",
    "lines_changed": "count_if(NOT amount_base <=> amount_before)",
    "unconverted_before": "count_if(amount_before IS NULL)",
    "unconverted_after": "count_if(amount_base IS NULL)",
}


def restate(ledger: Ledger, rate_table: str, output_dir: str) -> DataFrame:
    """Write ``restated_lines`` using a stored rate table and return before and after metrics per book.

    Rate-independent views are materialized once and shared by the original and restated ledgers.
    """
    rate_independent_views = (category_tree, latest_quotes, cash_to_date)
    ledger = ledger.storing(output_dir, *rate_independent_views)
    restated_ledger = ledger.with_params(rate_table=rate_table).with_views(
        {view_fn: view_fn(ledger) for view_fn in rate_independent_views}
    )
    original_lines = converted_lines(ledger).selectExpr(
        *_LINE_COLUMNS, "fx_rate AS rate_before", "amount_base AS amount_before"
    )
    lines = write_table(
        with_base_amount(original_lines, restated_ledger), output_dir, "restated_lines"
    )

    counts = lines.groupBy("book_id").agg(
        *(expr(f"{count_expr} AS {name}") for name, count_expr in _COUNT_EXPRS.items())
    )
    return (
        _compute_summary_metrics(
            ledger, lines.withColumn("amount_base", col("amount_before")), "before"
        )
        .join(_compute_summary_metrics(restated_ledger, lines, "after"), "book_id")
        .join(counts, "book_id", "left")
        .fillna(0, [*_COUNT_EXPRS])
        .select(
            "book_id",
            *_COUNT_EXPRS,
            "net_worth_before",
            "net_worth_after",
            "spent_before",
            "spent_after",
        )
    )


def _compute_summary_metrics(
    ledger: Ledger, lines: DataFrame, suffix: str
) -> DataFrame:
    category_spending = spending.by_category(
        ledger.with_views({converted_lines: lines})
    )
    book_spending = category_spending.groupBy("book_id").agg(
        expr(f"sum(spent_base) AS spent_{suffix}")
    )
    book_net_worth = (
        net_worth.by_type(ledger)
        .filter("type_rank = 3")
        .selectExpr("book_id", f"total_base AS net_worth_{suffix}")
    )
    return book_net_worth.join(book_spending, "book_id", "left")
