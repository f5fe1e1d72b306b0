"""Running totals, forward-filled across months without activity."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lead


def with_running_total(
    df: DataFrame, keys: Sequence[str], change_col: str, total_col: str
) -> DataFrame:
    """Add the running total of monthly changes as ``total_col``, and the next row's month as ``next_month_no``.

    ``df`` must already be aggregated by ``month_no``, so the date range bounds the rows per key, even for
    hot keys. A month may have a few rows; ``forward_fill_months`` then uses only the last.
    """
    window = Window.partitionBy(*keys).orderBy("month_no")
    frame = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumns(
        {
            total_col: F.sum(change_col).over(frame),
            "next_month_no": lead("month_no").over(window),
        }
    )


def forward_fill_months(
    totals: DataFrame, first_month_col: str, last_month_col: str
) -> DataFrame:
    """Forward-fill the output of ``with_running_total`` to one row per month, between the given month columns.

    The dense grid is produced last, so it is never shuffled or sorted.
    """
    start = f"greatest(month_no, {first_month_col})"
    stop = f"least(next_month_no - 1, {last_month_col})"
    months = expr(f"explode(sequence({start}, {stop}))")
    return (
        totals.filter(f"{start} <= {stop}")
        .withColumn("month_no", months)
        .drop("next_month_no")
    )
