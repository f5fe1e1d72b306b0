"""Top-k rows per group, and group totals for computing shares."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from daybook.functions import ColumnOrName
from daybook.operators.joins import null_safe_anti_join, shared

NUM_SALTS = 256


def top_k(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[ColumnOrName], k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group, with their 1-based rank in ``place``.

    No task receives a whole group. Below ``windowGroupLimitThreshold``, Spark keeps only ``k`` rows per
    group in every task before it shuffles. For larger ``k``, a salted top-k pass reduces the groups first.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")
    if k >= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        salt = pmod(F.hash(*df.columns), lit(NUM_SALTS))
        df = _rank_and_limit(df, [*group_by, salt], order_by, k).drop("place")
    return _rank_and_limit(df, group_by, order_by, k)


def _rank_and_limit(
    df: DataFrame,
    group_by: Sequence[ColumnOrName],
    order_by: Sequence[ColumnOrName],
    k: int,
) -> DataFrame:
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(f"place <= {k}")


def top_k_with_remainder(
    totals: DataFrame,
    group_by: Sequence[str],
    label_col: str,
    order_by: Sequence[ColumnOrName],
    k: int,
    remainder: str,
) -> DataFrame:
    """Return the top ``k`` rows of each group, plus a row labelled ``remainder`` that sums the rest.

    ``totals`` must already be aggregated to one row per group and label; its other columns are summed.
    """
    measure_cols = [
        name for name in totals.columns if name not in (*group_by, label_col)
    ]
    totals = shared(totals)
    top_df = shared(top_k(totals, group_by, order_by, k))
    sum_exprs = (F.sum(name).alias(name) for name in measure_cols)
    remainder_df = (
        null_safe_anti_join(totals, top_df, [*group_by, label_col])
        .groupBy(*group_by)
        .agg(*sum_exprs)
    )
    remainder_df = remainder_df.withColumns(
        {"place": lit(k + 1), label_col: lit(remainder)}
    )
    return top_df.unionByName(remainder_df).select(
        *group_by, "place", label_col, *measure_cols
    )


def sum_over_group(measure_col: str, *group_by: str) -> Column:
    """Return a window sum of a measure over each row's group.

    Meant for rows already aggregated to one per label, such as a book's categories or currencies,
    whose cardinality doesn't grow with the book's activity. For detail rows, aggregate and join back.
    """
    return F.sum(measure_col).over(Window.partitionBy(*group_by))
