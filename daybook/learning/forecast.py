"""Forecast monthly spending per book and top-level category.

The forecast is a weighted blend of four simple predictors over the previous 12 months. The best
predictor varies: the recent average for rent, the median for holidays, the same month last year
for heating. Weights are therefore fitted per category, across all books, to minimize absolute
error over all months before the forecast. The grid search runs in a single aggregation. The fewer
examples a category has, the more its errors are shrunk towards the pooled errors of all
categories, which are in turn shrunk towards a prior that favours the simple mean.
"""

from __future__ import annotations

from datetime import date
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, expr, get, lit, posexplode

from daybook.functions.dates import month_number
from daybook.functions.money import ratio
from daybook.functions.text import top_category
from daybook.ledger import Ledger
from daybook.operators.joins import shared
from daybook.reports.spending import aggregate_expenses

WINDOW_MONTHS = 12

# SQL expressions over ``months``, the array of monthly spending in the lookback window, oldest first.
PREDICTORS = {
    "mean": f"aggregate(months, 0D, (total, month) -> total + month) / {WINDOW_MONTHS}",
    "median": f"(sort_array(months)[{(WINDOW_MONTHS - 1) // 2}] + sort_array(months)[{WINDOW_MONTHS // 2}]) / 2",
    "recent": "(element_at(months, -1) + element_at(months, -2) + element_at(months, -3)) / 3",
    "year_ago": "months[0]",
}

# Weights are multiples of 1 / WEIGHT_STEPS and sum to 1.
WEIGHT_STEPS = 4

# Strength of the prior, as an equivalent number of training examples.
PRIOR_EXAMPLES = 100
# Prior excess error of a blend that gives the mean zero weight, relative to the mean alone.
PRIOR_EXCESS = 0.1

_BLEND_EXPR = " + ".join(f"weights[{i}] * {name}" for i, name in enumerate(PREDICTORS))


def build_monthly_series(ledger: Ledger) -> DataFrame:
    """Build a monthly spending series per book and top-level category.

    ``actual_base`` is the last full month's spending, and ``spent`` maps each earlier month to its spending.
    ``active`` flags series with a line in the preceding 12 months; ``baseline_base`` is the mean of those months.
    """
    _, end = ledger.params.full_months(1)
    target_month = month_number(ledger.params.last_full_month)
    in_window = (
        f"month_no BETWEEN {target_month - WINDOW_MONTHS} AND {target_month - 1}"
    )
    derived_cols = {
        "spent": expr(
            f"map_filter(spent, (month_no, amount) -> month_no < {target_month})"
        ),
        "month_no": lit(target_month),
        "baseline_base": ratio("window_total", lit(WINDOW_MONTHS), 2),
        "actual_base": expr(f"coalesce(try_element_at(spent, {target_month}), 0)"),
    }
    return (
        aggregate_expenses(ledger.with_params(start=date.min, end=end), "month_no")
        .filter("category IS NOT NULL")
        .groupBy("book_id", top_category().alias("top_category"), "month_no")
        .agg(expr("sum(spent_base) AS spent_base"))
        .groupBy("book_id", "top_category")
        .agg(
            expr(
                "map_from_entries(collect_list(struct(month_no, spent_base))) AS spent"
            ),
            expr(f"bool_or({in_window}) AS active"),
            expr(
                f"coalesce(sum(spent_base) FILTER (WHERE {in_window}), 0) AS window_total"
            ),
        )
        .withColumns(derived_cols)
        .drop("window_total")
    )


def _monthly_spend_expr(month_expr: str) -> str:
    return f"double(coalesce(try_element_at(spent, {month_expr}), 0))"


def _with_predictors(series: DataFrame) -> DataFrame:
    """Add one column per predictor, computed over the lookback window before each row's ``month_no``."""
    months_expr = f"transform(sequence(month_no - {WINDOW_MONTHS}, month_no - 1), n -> {_monthly_spend_expr('n')})"
    lookback_df = series.withColumn("months", expr(months_expr))
    return lookback_df.withColumns(
        {name: expr(formula) for name, formula in PREDICTORS.items()}
    )


def _candidate_weights() -> Column:
    """Return the grid of candidate weight vectors as an array literal."""
    grid = (
        steps
        for steps in product(range(WEIGHT_STEPS + 1), repeat=len(PREDICTORS))
        if sum(steps) == WEIGHT_STEPS
    )
    return lit([[step / WEIGHT_STEPS for step in steps] for steps in grid])


def train(series: DataFrame) -> DataFrame:
    """Fit predictor ``weights`` per category, plus global weights in a row with a null category.

    Each earlier month is a training example if its series was active in the preceding window, as at prediction time.
    Errors are rounded to whole units before summing, so the result doesn't depend on summation order.
    """
    weight_grid = _candidate_weights()
    active_months = f"array_distinct(flatten(transform(map_keys(spent), n -> sequence(n + 1, n + {WINDOW_MONTHS}))))"
    training_months = f"filter({active_months}, n -> n < month_no)"
    examples = _with_predictors(
        series.selectExpr(
            "top_category", "spent", f"explode({training_months}) AS month_no"
        )
    )
    category_errors = shared(
        examples.selectExpr(
            "top_category", *PREDICTORS, f"{_monthly_spend_expr('month_no')} AS outcome"
        )
        .select("*", posexplode(weight_grid).alias("blend", "weights"))
        .groupBy("top_category", "blend")
        .agg(
            expr(f"sum(rint(abs({_BLEND_EXPR} - outcome))) AS error"),
            expr("sum(rint(abs(mean - outcome))) AS error_of_mean"),
            expr("count(*) AS examples"),
        )
    )
    sum_exprs = (
        F.sum(name).alias(name) for name in ("error", "error_of_mean", "examples")
    )
    prior = 1 + PRIOR_EXCESS * (1 - get(weight_grid, "blend")[0])
    pooled_scores = (
        category_errors.groupBy("blend")
        .agg(*sum_exprs)
        .select("blend", _regularized_error(prior).alias("pooled"))
    )
    category_scores = category_errors.join(broadcast(pooled_scores), "blend").select(
        "top_category", "blend", _regularized_error(col("pooled"))
    )
    return (
        pooled_scores.selectExpr(
            "string(NULL) AS top_category", "blend", "pooled AS score"
        )
        .union(category_scores)
        .groupBy("top_category")
        .agg(
            get(weight_grid, expr("min_by(blend, struct(score, -blend))")).alias(
                "weights"
            )
        )
    )


def _regularized_error(prior: Column) -> Column:
    """Return a blend's error relative to the mean predictor's error, shrunk towards ``prior``."""
    relative_error = expr("(error + 1) / (error_of_mean + 1)")
    return (col("examples") * relative_error + PRIOR_EXAMPLES * prior) / (
        col("examples") + PRIOR_EXAMPLES
    )


def predict(series: DataFrame, model: DataFrame) -> DataFrame:
    """Predict ``forecast_base`` for each active series. Fall back to the baseline if there was no training data."""
    global_weights = model.filter("top_category IS NULL").agg(F.max("weights")).scalar()
    return (
        _with_predictors(series.filter("active"))
        .join(model, "top_category", "left")
        .withColumn("weights", coalesce("weights", global_weights))
        .withColumn(
            "forecast_base", expr(f"round(coalesce({_BLEND_EXPR}, baseline_base), 2)")
        )
        .selectExpr(
            "book_id", "top_category", "baseline_base", "actual_base", "forecast_base"
        )
    )


def errors(forecasts: DataFrame) -> DataFrame:
    """Return the series count and the total absolute error of the forecast and of the baseline."""
    return forecasts.agg(
        expr("count(*) AS series"),
        expr("sum(abs(forecast_base - actual_base)) AS forecast_error"),
        expr("double(sum(abs(baseline_base - actual_base))) AS baseline_error"),
    )
