"""Tests for the ML models, evaluated on held-out data."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pytest

from daybook import Ledger
from daybook.learning import categories, peer_groups
from daybook.params import shift_months
from daybook.plans import learning
from tests.comparing import assert_same_rows, index_by_key, run_reference_sql

TEST_START_DATE = date(2026, 3, 15)


def test_category_suggestions_match_or_beat_payee_majority_baseline(
    spark, sample_dir, tmp_path
):
    lines = run_reference_sql(
        sample_dir, "counted_lines", "FROM stated WHERE kind = 'cashflow'"
    )
    uncategorized_ids = {
        line.line_id
        for line in lines
        if line.category_id is None or line.category_leaf == "Uncategorized"
    }
    labelled = [
        line
        for line in lines
        if line.line_id not in uncategorized_ids
        and line.category
        and line.category_kind != "system"
    ]
    held_out = [line for line in labelled if line.txn_date >= TEST_START_DATE]
    label_counts = defaultdict(Counter)
    for line in labelled:
        for payee in {line.payee, None} if line.txn_date < TEST_START_DATE else ():
            label_counts[payee][line.category] += 1
    baseline_accuracy = np.mean(
        [
            label_counts.get(line.payee, label_counts[None]).most_common(1)[0][0]
            == line.category
            for line in held_out
        ]
    )

    rows = learning.suggest_categories(spark, sample_dir, output_dir=tmp_path).collect()
    assert index_by_key(rows, "line_id", "role") == dict.fromkeys(
        uncategorized_ids, "open"
    ) | {line.line_id: "test" for line in held_out}
    assert all(
        row.suggested in label_counts[None] and 0 <= row.confidence <= 1 for row in rows
    )
    predictions = index_by_key(rows, "line_id", "suggested")
    accuracy = np.mean(
        [predictions[line.line_id] == line.category for line in held_out]
    )
    assert accuracy >= baseline_accuracy
    assert spark.read.parquet(f"{tmp_path}/accuracy").collect() == [
        (len(held_out), pytest.approx(accuracy))
    ]


def test_saved_model_scores_new_lines_without_test_label_leakage(
    spark, books, run, tmp_path
):
    for _ in range(3):
        books.entry("2026-03-14", -5, payee_id=1)
    books.entry(
        "2026-03-14", -5, books.category("Car"), payee_id=books.payee("Pump Fuel")
    )
    held_out_line = books.entry(
        "2026-03-15", -5, books.category("Only in the test"), payee_id=1
    )
    assert index_by_key(
        run(learning.suggest_categories, output_dir=tmp_path / "out"),
        "line_id",
        "suggested",
    ) == {held_out_line: "Food"}

    books.book()
    account = books.account("New")
    payee_variant_line = books.entry(
        "2026-06-01",
        -9,
        None,
        account_id=account,
        payee_id=books.payee("CARD PAYMENT PUMP FUEL #7"),
    )
    unseen_line = books.entry("2026-06-01", None, None, account_id=account)
    ledger = Ledger.open(spark, books.write(tmp_path / "later"))
    new_lines_df = categories.select_lines_to_score(ledger, date.max)
    predictions = categories.suggest(
        new_lines_df, ledger, spark.read.parquet(f"{tmp_path}/out/model")
    ).collect()
    assert index_by_key(predictions, "line_id", "suggested") == {
        payee_variant_line: "Car",
        unseen_line: "Food",
    }


def test_no_category_is_suggested_without_training_data(books, run):
    books.entry("2026-06-01", -5, None)
    assert run(learning.suggest_categories) == [(1, 1, "open", None, 0.0)]


def test_forecast_beats_trailing_average_baseline(spark, sample_dir, tmp_path):
    query = """
        SELECT book_id, top_category,
               round((coalesce(sum(-amount_base) FILTER (month < '2026-05'), 0) / 12)::DECIMAL(38, 6), 2),
               coalesce(sum(-amount_base) FILTER (month = '2026-05'), 0)
        FROM stated
        WHERE category_kind = 'expense' AND category IS NOT NULL AND month BETWEEN '2025-05' AND '2026-05'
        GROUP BY ALL HAVING min(month) < '2026-05'"""
    rows = learning.spending_forecast(spark, sample_dir, output_dir=tmp_path).collect()
    assert_same_rows(
        [row[:4] for row in rows], run_reference_sql(sample_dir, "counted_lines", query)
    )
    errors = [
        sum(abs(row[column] - row.actual_base) for row in rows)
        for column in ("forecast_base", "baseline_base")
    ]
    assert errors[0] < errors[1]
    assert [*spark.read.parquet(f"{tmp_path}/errors").first()] == pytest.approx(
        [len(rows), *errors]
    )


def test_future_data_does_not_leak_into_forecast(books, run):
    for i in range(10):
        category = books.category(f"Rising {i}")
        for month in range(24):
            books.entry(
                shift_months(date(2024, 5, 1), month), -100 - 10 * month - i, category
            )
    original_forecasts = index_by_key(
        run(learning.spending_forecast),
        "top_category",
        "baseline_base",
        "forecast_base",
    )
    assert original_forecasts["Rising 0"] == (275, 320)
    books.entry("2026-05-01", -9999, 2)
    books.entry("2026-05-01", -9999, 1)
    assert (
        index_by_key(
            run(learning.spending_forecast),
            "top_category",
            "baseline_base",
            "forecast_base",
        )
        == original_forecasts
    )


def test_forecast_trains_on_multi_year_history(books, run):
    for year in range(2012, 2024):
        books.entry(date(year, 5, 1), -1200)
    books.entry("2025-05-01", -600)
    forecasts = index_by_key(
        run(learning.spending_forecast),
        "top_category",
        "baseline_base",
        "forecast_base",
    )
    assert forecasts == {"Food": (50, 600)}


@pytest.mark.parametrize(
    "dimensions", [256, 2], ids=["a good start", "most is left to the exact steps"]
)
def test_books_are_assigned_to_nearest_centroid(
    spark, sample_dir, tmp_path, monkeypatch, dimensions
):
    monkeypatch.setattr(peer_groups, "SKETCH_DIMENSIONS", dimensions)
    lines = run_reference_sql(
        sample_dir,
        "period_expenses",
        "FROM stated WHERE amount_base < 0 AND category IS NOT NULL",
    )
    category_names = sorted({line.top_category for line in lines})
    spend_by_book = defaultdict(lambda: np.zeros(len(category_names)))
    for line in lines:
        spend_by_book[line.book_id][category_names.index(line.top_category)] += float(
            line.amount_base
        )

    rows = learning.spending_profile_clusters(
        spark, sample_dir, output_dir=tmp_path
    ).collect()
    assert index_by_key(rows, "book_id", "lines") == Counter(
        line.book_id for line in lines
    )
    profiles = np.array(
        [spend_by_book[row.book_id] / spend_by_book[row.book_id].sum() for row in rows]
    )
    clusters = np.array([row.cluster for row in rows])
    assert set(clusters) == set(range(5))
    centroids = np.array(
        [profiles[clusters == cluster].mean(axis=0) for cluster in range(5)]
    )
    squared_distances = ((profiles[:, None] - centroids) ** 2).sum(axis=2)
    assert [row.distance for row in rows] == pytest.approx(
        squared_distances[range(len(rows)), clusters], abs=1e-12
    )
    assert (squared_distances.argmin(axis=1) == clusters).all()
    for centroid_row in spark.read.parquet(f"{tmp_path}/clusters").collect():
        assert centroid_row.books == (clusters == centroid_row.cluster).sum()
        assert centroid_row.mean_share == pytest.approx(
            centroids[
                centroid_row.cluster, category_names.index(centroid_row.top_category)
            ]
        )


@pytest.mark.parametrize(
    ("mixes", "sizes"),
    [
        ([(1, 2), (10, 20), (5, 5), (7, 7), (9, 1), (3, 6)], [1, 2, 3]),
        ([(1, 0), (0, 1)], [1, 1]),
        ([(1, 2)], [1]),
    ],
)
def test_cluster_count_does_not_exceed_distinct_profile_count(books, run, mixes, sizes):
    for mix in mixes:
        books.book()
        for name, amount in zip(("Food", "Rent"), mix, strict=True):
            books.entry(
                "2026-01-01",
                -amount,
                books.category(name),
                account_id=books.account("Cash"),
            )
    rows = run(learning.spending_profile_clusters)
    cluster_sizes = Counter(row.cluster for row in rows)
    assert (sorted(cluster_sizes), sorted(cluster_sizes.values())) == (
        [*range(len(sizes))],
        sizes,
    )
    assert [row.distance for row in rows] == pytest.approx([0] * len(mixes))
