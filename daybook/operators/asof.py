"""As-of join: match each fact to the latest time series value on or before its date.

Sorting facts and series together per key would put every line of one currency into one task.
Here only the series is sorted. Each observation becomes a validity interval, exploded into one
row per calendar bucket that it overlaps. Facts are then matched to their interval by an
equi-join on key and bucket. That join needs no sort of the facts, spreads a hot key across
buckets, and is stateless when the facts are a stream.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import coalesce, expr, lead, lit, row_number, when

_LOWEST_DAY, _HIGHEST_DAY = -(2**31), 2**31 - 1


@dataclass(frozen=True)
class BucketedCalendar:
    """The date range that covers most facts, split into fixed-width buckets.

    Dates before and after the range go into two open-ended buckets. Facts there still match
    exactly, so the range only affects performance, and an outlier date cannot cause a row explosion.
    """

    first: date
    last: date
    bucket_days: int

    @property
    def buckets(self) -> int:
        """The number of buckets between the two open-ended ones."""
        return max((self.last - self.first).days, 0) // self.bucket_days + 1

    def offset(self, date_expr: str) -> str:
        """Return SQL for the number of days from the calendar's first day to a date."""
        return f"datediff({date_expr}, DATE '{self.first}')"

    def bucket(self, offset_expr: str) -> str:
        """Return SQL for the bucket index of a day offset."""
        return f"int(least(greatest(floor({offset_expr} / {self.bucket_days}), -1), {self.buckets}))"


def as_of_join(
    facts: DataFrame,
    series: DataFrame,
    keys: Sequence[str],
    fact_date_col: str,
    series_date_col: str,
    calendar: BucketedCalendar,
    *,
    backfill: bool = False,
    broadcast: bool = False,
) -> DataFrame:
    """Add the value columns of the latest ``series`` row on or before each fact's date.

    Every fact is returned exactly once, with nulls if there is no match.

    Args:
        series: At most one row per key and day, so that the date range bounds the rows per key.
        backfill: Apply each key's first row to all earlier dates as well.
        broadcast: Broadcast the series. The caller is responsible for checking its size.
    """
    value_cols = [
        name for name in series.columns if name not in (*keys, series_date_col)
    ]
    window = Window.partitionBy(*keys).orderBy(series_date_col)
    offset = expr(calendar.offset(series_date_col))
    valid_from = (
        when(row_number().over(window) == 1, _LOWEST_DAY).otherwise(offset)
        if backfill
        else offset
    )
    valid_to = coalesce(lead(offset).over(window) - 1, lit(_HIGHEST_DAY))
    intervals = series.withColumns(
        {"_first": valid_from, "_last": valid_to}
    ).selectExpr(
        *(f"{key} AS _{key}" for key in keys),
        f"explode(sequence({calendar.bucket('_first')}, {calendar.bucket('_last')})) AS _bucket",
        "_first",
        "_last",
        *value_cols,
    )
    fact_offset = calendar.offset(fact_date_col)
    conditions = [
        *(f"{key} = _{key}" for key in keys),
        f"{calendar.bucket(fact_offset)} = _bucket",
        f"{fact_offset} >= _first AND {fact_offset} <= _last",
    ]
    joined_df = facts.join(
        intervals.hint("broadcast") if broadcast else intervals,
        expr(" AND ".join(conditions)),
        "left",
    )
    return joined_df.drop(*(f"_{key}" for key in keys), "_bucket", "_first", "_last")
