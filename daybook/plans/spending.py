"""Jobs that report spending and income."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from daybook.functions.money import cast_decimals_to_double
from daybook.ledger import Ledger
from daybook.params import DEFAULTS, Params
from daybook.reports import (
    home_currency,
    payee_variants,
    population,
    recurring,
    spending,
)


def spending_by_category(
    spark: SparkSession, data_dir: str, params: Params = DEFAULTS
) -> DataFrame:
    """Report each book's spending per category path, with its share of the total."""
    return cast_decimals_to_double(
        spending.by_category(Ledger.open(spark, data_dir, params))
    )


def spending_by_category_month(
    spark: SparkSession, data_dir: str, params: Params = DEFAULTS
) -> DataFrame:
    """Report monthly spending per book and top-level category."""
    return cast_decimals_to_double(
        spending.by_category_month(Ledger.open(spark, data_dir, params))
    )


def spending_by_currency(
    spark: SparkSession, data_dir: str, params: Params = DEFAULTS
) -> DataFrame:
    """Report category spending by payment currency, showing where a foreign currency dominates."""
    return cast_decimals_to_double(
        spending.by_currency(Ledger.open(spark, data_dir, params))
    )


def spending_by_tag(
    spark: SparkSession, data_dir: str, params: Params = DEFAULTS
) -> DataFrame:
    """Report total and uncleared spending per tag, such as a trip or project."""
    return cast_decimals_to_double(
        spending.by_tag(Ledger.open(spark, data_dir, params))
    )


def top_categories_with_remainder(
    spark: SparkSession, data_dir: str, params: Params = DEFAULTS, k: int = 10
) -> DataFrame:
    """Each book's biggest spending categories, then one row for everything else."""
    return cast_decimals_to_double(
        spending.top_categories(Ledger.open(spark, data_dir, params), k)
    )


def category_rollup(
    spark: SparkSession, data_dir: str, params: Params = DEFAULTS
) -> DataFrame:
    """Roll up spending to every level of the category hierarchy."""
    return cast_decimals_to_double(
        spending.category_rollup(Ledger.open(spark, data_dir, params))
    )


def _open_payee_ledger(
    spark: SparkSession, data_dir: str, params: Params, merge_payees: bool
) -> Ledger:
    """Open a ledger, merging the spelling variants of each payee if ``merge_payees`` is set."""
    ledger = Ledger.open(spark, data_dir, params)
    return payee_variants.with_merged_payees(ledger) if merge_payees else ledger


def top_payees(
    spark: SparkSession,
    data_dir: str,
    params: Params = DEFAULTS,
    k: int = 25,
    merge_payees: bool = False,
) -> DataFrame:
    """Return each book's top payees by spending, with count, average and currencies."""
    return cast_decimals_to_double(
        spending.top_payees(
            _open_payee_ledger(spark, data_dir, params, merge_payees), k
        )
    )


def payee_totals(
    spark: SparkSession, data_dir: str, params: Params = DEFAULTS, k: int = 20
) -> DataFrame:
    """Return the count and total for each book's top payees by spending. Lines without a payee have a null name."""
    return cast_decimals_to_double(
        spending.payee_totals(Ledger.open(spark, data_dir, params), k)
    )


def largest_expenses(
    spark: SparkSession, data_dir: str, params: Params = DEFAULTS, k: int = 30
) -> DataFrame:
    """Return each book's largest expense lines, with their notes."""
    return cast_decimals_to_double(
        spending.largest_expenses(Ledger.open(spark, data_dir, params), k)
    )


def largest_expense_lines(
    spark: SparkSession, data_dir: str, params: Params = DEFAULTS, k: int = 25
) -> DataFrame:
    """Return each book's largest expense lines, rounded to cents."""
    return cast_decimals_to_double(
        spending.largest_expense_lines(Ledger.open(spark, data_dir, params), k)
    )


def income_vs_expense(
    spark: SparkSession, data_dir: str, params: Params = DEFAULTS
) -> DataFrame:
    """Report monthly income, expenses, net income and savings rate per book."""
    return cast_decimals_to_double(
        spending.income_vs_expense(Ledger.open(spark, data_dir, params))
    )


def spending_trend(
    spark: SparkSession, data_dir: str, params: Params = DEFAULTS
) -> DataFrame:
    """Compare the last full month's spending per top-level category with the preceding twelve months."""
    return cast_decimals_to_double(spending.trend(Ledger.open(spark, data_dir, params)))


def recurring_charges(
    spark: SparkSession,
    data_dir: str,
    params: Params = DEFAULTS,
    merge_payees: bool = False,
) -> DataFrame:
    """Find likely subscriptions: payees with roughly monthly charges of a stable amount."""
    return cast_decimals_to_double(
        recurring.recurring_charges(
            _open_payee_ledger(spark, data_dir, params, merge_payees)
        )
    )


def price_increases(
    spark: SparkSession,
    data_dir: str,
    params: Params = DEFAULTS,
    merge_payees: bool = False,
) -> DataFrame:
    """Find recurring payees whose latest charge exceeds their previously stable amount."""
    return cast_decimals_to_double(
        recurring.price_increases(
            _open_payee_ledger(spark, data_dir, params, merge_payees)
        )
    )


def spending_in_home_currency(
    spark: SparkSession, data_dir: str, params: Params = DEFAULTS
) -> DataFrame:
    """Report each book's monthly spending in its own base currency."""
    return cast_decimals_to_double(
        home_currency.monthly_spending(Ledger.open(spark, data_dir, params))
    )


def budget_vs_actual(
    spark: SparkSession, data_dir: str, params: Params = DEFAULTS
) -> DataFrame:
    """Compare monthly budget targets with actual spending."""
    return cast_decimals_to_double(
        home_currency.budget_vs_actual(Ledger.open(spark, data_dir, params))
    )


def expense_size_quantiles(
    spark: SparkSession, data_dir: str, params: Params = DEFAULTS
) -> DataFrame:
    """Compute expense amount quantiles per top-level category and year, across all books."""
    return population.expense_size_quantiles(Ledger.open(spark, data_dir, params))


def distinct_payees_by_month(
    spark: SparkSession, data_dir: str, params: Params = DEFAULTS
) -> DataFrame:
    """Compute approximate distinct counts of payees and the books that paid them, per month and overall."""
    return population.distinct_payees_by_month(Ledger.open(spark, data_dir, params))


def frequent_payees(
    spark: SparkSession, data_dir: str, params: Params = DEFAULTS, one_in: int = 500
) -> DataFrame:
    """Find payees that account for a large share of expense lines across all books."""
    return population.frequent_payees(Ledger.open(spark, data_dir, params), one_in)


def merge_payee_variants(
    spark: SparkSession, data_dir: str, params: Params = DEFAULTS
) -> DataFrame:
    """Map each payee to its group of spelling variants and the group's canonical name."""
    return payee_variants.payee_variants(Ledger.open(spark, data_dir, params))
