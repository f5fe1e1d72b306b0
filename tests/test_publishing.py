"""Tests for published views, ad hoc SQL, the digest and the CLI."""

from __future__ import annotations

import json
from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import ParseException

from daybook import Params
from daybook.cli import main
from daybook.ordering import SORT_ORDERS, apply_default_sort
from daybook.plans import discover_jobs, publishing, quality
from daybook.reports.digest import REPORTS
from daybook.reports.health import HealthCheckError
from tests.comparing import index_by_key


def test_published_views_are_queryable_and_reflect_deletions_after_rerun(
    spark, books, run, tmp_path
):
    books.entry("2026-01-01", -5)
    books.entry("2026-01-02", -7)
    spark.sql("CREATE DATABASE published")
    assert (
        len(
            run(
                publishing.publish_ledger_views,
                output_dir=tmp_path / "views",
                database="published",
            )
        )
        == 14
    )
    books.rows["split_lines"][0]["deletion_count"] = 1
    counts = index_by_key(
        run(publishing.publish_ledger_views, output_dir=tmp_path / "views"),
        "view_name",
        "row_count",
    )
    assert (
        counts["ledger_lines"],
        counts["lines_in_base"],
        counts["daily_quotes"],
    ) == (1, 1, 0)
    assert spark.sql("SELECT book_id, amount_base FROM lines_in_base").collect() == [
        (1, -7)
    ]
    assert spark.newSession().sql(
        "SELECT amount FROM published.ledger_lines"
    ).collect() == [(-7,)]


def test_query_file_uses_default_period_and_base_currency(books, run, tmp_path):
    for day in ("2025-06-14", "2025-06-15", "2026-06-15"):
        books.entry(day, -5)
    query_file = tmp_path / "query.sql"
    query_file.write_text("""
        WITH recent AS (SELECT txn_date FROM Ledger_Lines WHERE txn_date BETWEEN :from AND :to)
        SELECT txn_date, :base, '{braces};', (SELECT count(*) FROM txns) FROM recent ORDER BY txn_date DESC; -- done
    """)
    rows = run(publishing.adhoc_ledger_sql, query_file=query_file)
    assert rows == [
        (day, "USD", "{braces};", 3) for day in (date(2026, 6, 15), date(2025, 6, 15))
    ]


def test_base_currency_override_does_not_affect_later_queries(spark, books, run):
    books.rate("EUR", "2026-01-01", 1.25)
    books.entry("2026-01-01", -5)
    query = "SELECT :base, amount_base FROM lines_in_base"
    views_before = spark.catalog.listTables()
    assert run(publishing.adhoc_ledger_sql, query=query, params=Params(base="eur")) == [
        ("EUR", -4)
    ]
    assert run(publishing.adhoc_ledger_sql, query=query) == [("USD", -5)]
    assert spark.catalog.listTables() == views_before


def test_query_allows_duplicate_column_names_and_no_from_clause(run):
    assert run(
        publishing.adhoc_ledger_sql,
        query="SELECT 1.5 AS x, '{a}; -- b' AS x, 2 AS `a``b`",
    ) == [(1.5, "{a}; -- b", 2)]


@pytest.mark.parametrize(
    "statement",
    [
        "DROP TABLE txns",
        "INSERT OVERWRITE txns SELECT * FROM txns",
        "SELECT 1); DELETE FROM txns; (SELECT 1",
        "SET a = 1",
    ],
)
def test_write_statements_are_rejected(run, statement):
    with pytest.raises(ParseException):
        run(publishing.adhoc_ledger_sql, query=statement)


def test_digest_and_reports_include_period_and_base_currency(
    spark, books, run, tmp_path
):
    books.rate("EUR", "2024-01-01", 1.25)
    for month in (1, 2, 3):
        books.entry(date(2024, month, 5), -10, payee_id=1)
    books.position(books.security("Fund"), [(1, 1)])
    params = Params(today=date(2024, 4, 10), start=date(2024, 1, 1), base="EUR")
    (digest,) = run(publishing.book_digest, params=params, output_dir=tmp_path / "out")
    assert (
        digest.net_worth_base,
        digest.expenses_base,
        digest.biggest_category,
        digest.active_subscriptions,
    ) == (
        -24,
        8,
        "Food",
        1,
    )
    for name in (*REPORTS, "digest"):
        metadata_df = spark.read.parquet(f"{tmp_path}/out/{name}")[
            "base_currency", "period_start", "period_end"
        ]
        assert metadata_df.distinct().collect() == [("EUR", *params.period)]


def test_book_status_writes_supplementary_reports(spark, books, run, tmp_path):
    books.rate("EUR", "2026-01-01", 1.25)
    run(quality.book_status, output_dir=tmp_path / "out")
    assert spark.read.parquet(f"{tmp_path}/out/accounts_by_currency").collect() == [
        (1, "USD", 1, 0, 0)
    ]
    assert spark.read.parquet(f"{tmp_path}/out/rate_coverage")[
        "from_ccy", "days"
    ].collect() == [("EUR", 1)]


def test_cli_passes_params_and_options_to_job(spark, books, tmp_path, monkeypatch):
    monkeypatch.setattr("daybook.cli.build_session", lambda: spark)
    for amount in (-5, -6, -7, -8):
        books.entry("2020-01-01", amount)
    books.entry("2021-01-01", -9)
    books.account("Rand", "ZAR")
    data_dir = books.write(tmp_path / "data")
    options = [
        "--today",
        "2020-06-01",
        "--k",
        "3",
        "--where",
        "amount != -7",
        "--sort",
        "amount:desc",
    ]
    assert (
        main(
            [
                "largest_expenses",
                data_dir,
                *options,
                "--export",
                str(tmp_path),
                "--format",
                "json",
            ]
        )
        == 0
    )
    lines = [
        line
        for file in Path(tmp_path, "json").glob("*.json")
        for line in file.read_text().splitlines()
    ]
    assert [json.loads(line)["amount"] for line in lines] == [-6, -8]
    assert main(["book_doctor", data_dir, "--strict"]) == 1


def test_reports_are_shown_in_default_sort_order(
    spark, books, tmp_path, monkeypatch, capsys
):
    monkeypatch.setattr("daybook.cli.build_session", lambda: spark)
    for name, amount in (("Middling", -20), ("Small", -10), ("Large", -30)):
        books.entry("2020-01-01", amount, books.category(name))
    data_dir = books.write(tmp_path)
    main(["spending_by_category", data_dir, "--today", "2020-06-01"])
    output = capsys.readouterr().out
    assert output.index("Large") < output.index("Middling") < output.index("Small")
    assert all(
        apply_default_sort(name, discover_jobs()[name](spark, data_dir)).columns
        for name in SORT_ORDERS
    )


def test_book_doctor_detects_unreadable_and_missing_columns(spark, books, tmp_path):
    books.entry("2026-01-01", -5)
    data_dir = books.write(tmp_path)
    txns_missing_column = pq.read_table(tmp_path / "txns.parquet").drop_columns(
        "check_number"
    )
    pq.write_table(
        txns_missing_column.append_column("check_number", pa.array([7])),
        tmp_path / "txns.parquet",
    )
    with pytest.raises(HealthCheckError, match="view ledger_transactions failed"):
        quality.book_doctor(spark, data_dir)
    pq.write_table(txns_missing_column, tmp_path / "txns.parquet")
    with pytest.raises(
        HealthCheckError, match=r"txns\.check_number should be string but is missing"
    ):
        quality.book_doctor(spark, data_dir)
