"""The full rate table: cached series, the books' spot quotes, and the rates derived from them.

Every DataFrame here has one row per ``from_ccy``, ``to_ccy`` and ``rate_date``. ``rate`` is the
units of ``to_ccy`` per unit of ``from_ccy``, and ``source`` records its origin. The row count per
day is therefore bounded by the number of currencies, regardless of the number of books.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import array, col, collect_list, expr, lit, struct, when

from daybook.functions.dates import seconds_to_date
from daybook.ledger import Ledger, view

PAIR_COLUMNS = ("from_ccy", "to_ccy")
SPOT = "spot"
DERIVED_SUFFIX = "-derived"
CROSS = "cross" + DERIVED_SUFFIX
SPOT_SOURCES = (SPOT, SPOT + DERIVED_SUFFIX)


def spot_rates(books: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the books' spot rates in both directions, pooled across books or grouped by the ``by`` columns.

    Uses each quote's automatic rate, falling back to its manual rate if that is 0 or null. When quotes
    conflict on a date, inverted quotes take precedence over direct ones, and ties go to the highest rate.
    """
    effective_rate = expr("if(rate != 0, rate, manual_rate) AS value")
    quotes = (
        books.selectExpr(*by, "inline(spot_quotes)")
        .filter("deletion_count = 0")
        .select(
            *by,
            *PAIR_COLUMNS,
            seconds_to_date("quote_secs").alias("rate_date"),
            effective_rate,
        )
        .dropna()
        .filter("value > 0 AND value < double('inf')")
    )
    both_directions_sql = """inline(array(
        struct(to_ccy AS from_ccy, from_ccy AS to_ccy, 1 / value AS rate, 0 AS layer),
        struct(from_ccy, to_ccy, value AS rate, 1 AS layer)))"""
    return _deduplicate_by_precedence(
        quotes.selectExpr(*by, both_directions_sql, "rate_date", f"'{SPOT}' AS source"),
        by,
    )


def merge_rates(*sources: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Merge the sources into one rate per pair and date, with earlier sources taking precedence."""
    ranked_sources = (
        source.withColumn("layer", lit(rank)) for rank, source in enumerate(sources)
    )
    return _deduplicate_by_precedence(reduce(DataFrame.unionByName, ranked_sources), by)


def with_reverse_rates(rates: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add the reciprocal rate wherever the reverse pair has no rate on that date."""
    both_directions_sql = f"""inline(array(
        struct(from_ccy, to_ccy, rate, source, 0 AS layer),
        struct(to_ccy AS from_ccy, from_ccy AS to_ccy, 1 / rate AS rate,
               source || '{DERIVED_SUFFIX}' AS source, 1 AS layer)))"""
    return _deduplicate_by_precedence(
        rates.selectExpr(*by, both_directions_sql, "rate_date"), by
    )


def with_cross_rates(rates: DataFrame, pivot: str, by: Sequence[str] = ()) -> DataFrame:
    """Add cross rates for missing pairs, triangulated from same-day rates into the pivot currency."""
    is_to_pivot = col("to_ccy") == pivot
    legs = collect_list(when(is_to_pivot, struct("from_ccy", "rate"))).over(
        Window.partitionBy(*by, "rate_date")
    )
    direct_and_cross_sql = f"""inline(array_append(
        transform(
            filter(legs, leg -> leg.from_ccy != from_ccy),
            leg -> struct(leg.from_ccy AS to_ccy, rate / leg.rate AS rate, '{CROSS}' AS source, 1 AS layer)),
        struct(to_ccy, rate, source, 0 AS layer)))"""
    with_legs = rates.withColumn("legs", when(is_to_pivot, legs).otherwise(array()))
    return _deduplicate_by_precedence(
        with_legs.selectExpr(*by, "from_ccy", "rate_date", direct_and_cross_sql), by
    )


def with_derived_rates(
    rates: DataFrame, pivot: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return quoted, reverse and cross rates, in that order of precedence.

    Each date is computed independently, so a single shuffle by date covers both derivations.
    """
    return with_cross_rates(
        with_reverse_rates(rates.repartition(*by, "rate_date"), by), pivot, by
    )


def _deduplicate_by_precedence(candidates: DataFrame, by: Sequence[str]) -> DataFrame:
    """Keep the candidate with the lowest ``layer`` per pair and date, breaking ties by highest rate."""
    key_columns = [*by, *PAIR_COLUMNS, "rate_date"]
    best = expr("max(struct(-layer, rate, source)) AS best")
    return (
        candidates.groupBy(*key_columns)
        .agg(best)
        .selectExpr(*key_columns, "best.rate", "best.source")
    )


@view
def quoted_rates(ledger: Ledger) -> DataFrame:
    """Return the cached series, falling back to spot rates for missing pairs and dates."""
    return merge_rates(ledger.table("fx_rates"), spot_rates(ledger.table("books")))


@view
def rate_table(ledger: Ledger) -> DataFrame:
    """Return the quoted rates of all books, plus the derived reverse and cross rates."""
    return with_derived_rates(quoted_rates(ledger), ledger.params.pivot)


def latest_rates(rates: DataFrame) -> DataFrame:
    """Return the latest row for each currency pair."""
    latest = expr("max(struct(rate_date, rate, source)) AS newest")
    return rates.groupBy(*PAIR_COLUMNS).agg(latest).select(*PAIR_COLUMNS, "newest.*")


def summarize_coverage(
    rates: DataFrame, by: tuple[str, ...] = (*PAIR_COLUMNS, "source")
) -> DataFrame:
    """Return the first date, last date, day count and last rate of each series."""
    return rates.groupBy(*by).agg(
        expr("min(rate_date) AS first_date"),
        expr("max(rate_date) AS last_date"),
        expr("count(*) AS days"),
        expr("max_by(rate, rate_date) AS last_rate"),
    )
