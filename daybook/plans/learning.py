"""Jobs that train a model on all books, save it, and apply it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from daybook.functions.money import cast_decimals_to_double
from daybook.learning import categories, forecast, peer_groups
from daybook.ledger import Ledger
from daybook.model.categories import category_tree
from daybook.params import DEFAULTS, Params, shift_months
from daybook.reports.payee_variants import keyed_payees
from daybook.sources.storage import resolve_output_folder, write_table


def suggest_categories(
    spark: SparkSession,
    data_dir: str,
    params: Params = DEFAULTS,
    test_months: int = 3,
    output_dir: str | None = None,
) -> DataFrame:
    """Suggest categories for uncategorised lines, and for a holdout set of the latest labelled lines.

    Writes the ``model``, the ``suggestions`` and their ``accuracy`` on the holdout set. No line is modified.
    """
    folder = resolve_output_folder(spark, output_dir, "category_suggestions")
    ledger = Ledger.open(spark, data_dir, params).storing(
        folder, category_tree, keyed_payees
    )
    test_start = shift_months(params.today, -test_months)
    model = write_table(categories.train(ledger, before=test_start), folder, "model")
    scored_df = categories.suggest(
        categories.select_lines_to_score(ledger, test_start), ledger, model
    )
    suggestions = write_table(scored_df, folder, "suggestions")
    write_table(categories.accuracy(suggestions), folder, "accuracy")
    return suggestions.drop("label")


def spending_forecast(
    spark: SparkSession,
    data_dir: str,
    params: Params = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Forecast the last full month's spending from earlier months, alongside the trailing average and actuals.

    Writes the monthly ``series``, the ``model``, and the ``errors`` of the forecast and the average.
    """
    folder = resolve_output_folder(spark, output_dir, "spending_forecast")
    series = write_table(
        forecast.build_monthly_series(Ledger.open(spark, data_dir, params)),
        folder,
        "series",
    )
    forecasts = forecast.predict(
        series, write_table(forecast.train(series), folder, "model")
    )
    write_table(forecast.errors(forecasts), folder, "errors")
    return cast_decimals_to_double(forecasts)


def spending_profile_clusters(
    spark: SparkSession,
    data_dir: str,
    params: Params = DEFAULTS,
    k: int = 5,
    output_dir: str | None = None,
) -> DataFrame:
    """Cluster books by spending profile. Writes each cluster's size and mean profile as ``clusters``."""
    clusters = peer_groups.cluster_profiles(
        peer_groups.build_spending_profiles(Ledger.open(spark, data_dir, params)), k
    )
    write_table(
        clusters.means,
        resolve_output_folder(spark, output_dir, "peer_groups"),
        "clusters",
    )
    return clusters.members
