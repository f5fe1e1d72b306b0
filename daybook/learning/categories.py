"""Suggest a category for a line based on how similar lines were categorized.

Each line is matched on several contexts (feature combinations), ranging from its payee within its
book to just its account. The model is a table of the most frequent label per context and its
confidence. A line gets the label of its highest-confidence context, so an owner's own history
prevails where it is consistent and other books cover new payees. Training takes two aggregations
and scoring one join, so label and payee cardinality are not limited by a single machine's memory.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, expr, struct

from daybook.functions.dates import date_to_seconds
from daybook.ledger import Ledger
from daybook.model.categories import with_category
from daybook.model.lines import categorized_lines, is_reportable, posted_lines
from daybook.operators.joins import allow_skew_split
from daybook.reports.payee_variants import keyed_payees
from daybook.reports.quality import IS_UNCATEGORIZED

# Features that make up each context key. ``trade`` is the last word of the payee name.
CONTEXTS = {
    "payee in book": ("book_id", "name_key", "outflow"),
    "payee": ("name_key", "outflow"),
    "trade": ("trade", "outflow"),
    "account": ("account_id", "name_key IS NULL", "outflow"),
}
FALLBACK_CONTEXT = "any line"

# Pseudocount added to the confidence denominator to penalize contexts with few examples.
SMOOTHING_COUNT = 1


def _add_outflow_flag(lines: DataFrame) -> DataFrame:
    lines = lines.filter(is_reportable()).filter("kind = 'cashflow'")
    return lines.withColumn("outflow", expr("coalesce(amount < 0, true)"))


def _add_labels(df: DataFrame) -> DataFrame:
    """Add ``is_open`` to flag uncategorized lines, and ``label`` for lines with an expense or income category."""
    label = expr(
        "if(NOT is_open AND category_kind IN ('expense', 'income'), category, NULL)"
    )
    return df.withColumn("is_open", expr(f"({IS_UNCATEGORIZED}) IS TRUE")).withColumn(
        "label", label
    )


def _explode_contexts(
    df: DataFrame, ledger: Ledger, contexts: dict[str, tuple[str, ...]]
) -> DataFrame:
    """Explode each row into one row per context, skipping contexts with a null feature."""
    payee_features = keyed_payees(ledger).selectExpr(
        "payee_id",
        "nullif(name_key, '') AS name_key",
        "nullif(lower(substring_index(bare, ' ', -1)), '') AS trade",
    )
    structs = []
    for name, columns in contexts.items():
        all_not_null = " AND ".join(
            ["true", *(f"({column}) IS NOT NULL" for column in columns)]
        )
        key_expr = f"xxhash64({', '.join([repr(name), *columns])})"
        structs.append(
            f"struct('{name}' AS context, if({all_not_null}, {key_expr}, NULL) AS context_key)"
        )
    exploded_df = df.join(payee_features, "payee_id", "left").selectExpr(
        "*", f"inline(array({', '.join(structs)}))"
    )
    return exploded_df.filter("context_key IS NOT NULL")


def train(ledger: Ledger, before: date) -> DataFrame:
    """Train on labelled lines dated earlier than ``before``. The returned model can be saved as a regular table."""
    line_counts = (
        allow_skew_split(_add_outflow_flag(posted_lines(ledger)), "account_id")
        .filter(f"entered_secs < {date_to_seconds(before)}")
        .groupBy("category_id", "payee_id", "account_id", "book_id", "outflow")
        .count()
    )
    examples = _add_labels(with_category(line_counts, ledger)).filter(
        "label IS NOT NULL"
    )
    return (
        _explode_contexts(examples, ledger, {**CONTEXTS, FALLBACK_CONTEXT: ()})
        .groupBy("context_key", "context", "label")
        .agg(expr("sum(count) AS votes"))
        .groupBy("context_key", "context")
        .agg(
            expr("min_by(label, struct(-votes, label)) AS suggested"),
            expr(f"max(votes) / (sum(votes) + {SMOOTHING_COUNT}) AS confidence"),
        )
    )


def select_lines_to_score(ledger: Ledger, test_start: date) -> DataFrame:
    """Select uncategorized lines (``role`` 'open') and labelled lines from ``test_start`` on (``role`` 'test')."""
    role = f"CASE WHEN is_open THEN 'open' WHEN label IS NOT NULL AND txn_date >= DATE '{test_start}' THEN 'test' END"
    return (
        _add_labels(_add_outflow_flag(categorized_lines(ledger)))
        .withColumn("role", expr(role))
        .filter("role IS NOT NULL")
    )


def suggest(lines: DataFrame, ledger: Ledger, model: DataFrame) -> DataFrame:
    """Predict a ``suggested`` label and ``confidence`` per line. The true ``label`` is passed through unused."""
    prediction = struct("confidence", "suggested")
    fallback = (
        model.filter(col("context") == FALLBACK_CONTEXT).agg(F.max(prediction)).scalar()
    )
    return (
        _explode_contexts(lines, ledger, CONTEXTS)
        .join(
            model.select("context_key", prediction.alias("advice")),
            "context_key",
            "left",
        )
        .groupBy("line_id", "book_id", "role", "label")
        .agg(F.max("advice").alias("advice"))
        .withColumn("advice", coalesce("advice", fallback))
        .selectExpr(
            "line_id",
            "book_id",
            "role",
            "advice.suggested",
            "advice.confidence",
            "label",
        )
        .fillna(0.0, ["confidence"])
    )


def accuracy(suggestions: DataFrame) -> DataFrame:
    """Return the number of test lines and the fraction predicted correctly."""
    is_correct = expr("int(suggested <=> label)")
    return suggestions.filter("role = 'test'").agg(
        count("*").alias("test_lines"), avg(is_correct).alias("accuracy")
    )
