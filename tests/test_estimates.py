"""Check that sketch estimates and numerically solved return rates stay within their stated error bounds."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import date

import pytest

from daybook.plans import investments, spending
from tests.comparing import index_by_key, run_reference_sql


@pytest.fixture(params=["sample_dir", "messy_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    query = """SELECT top_category, year(txn_date), list_sort(list(-amount_base::DOUBLE))
        FROM stated WHERE category_kind = 'expense' AND amount_base < 0 GROUP BY ALL"""
    exact = {
        (category, year): sizes
        for category, year, sizes in run_reference_sql(data_dir, "counted_lines", query)
    }
    rows = spending.expense_size_quantiles(spark, data_dir).collect()
    assert {(row.top_category, row.year): row.lines for row in rows} == {
        key: len(sizes) for key, sizes in exact.items()
    }
    for row in rows:
        sizes, tolerance = exact[row.top_category, row.year], 0.002 * row.lines + 1
        for quantile, size in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert size in sizes
            assert (
                bisect_left(sizes, size) + 1 - tolerance
                <= quantile * row.lines
                <= bisect_right(sizes, size) + tolerance
            )


def test_distinct_counts_are_within_three_percent(spark, data_dir):
    query = """
        SELECT coalesce(month, 'all') AS period, count(*) AS n, count(DISTINCT payee) AS p, count(DISTINCT book_id) AS b
        FROM stated WHERE category_kind = 'expense' GROUP BY ROLLUP (month)"""
    exact = index_by_key(
        run_reference_sql(data_dir, "counted_lines", query), "period", "n", "p", "b"
    )
    estimated = index_by_key(
        spending.distinct_payees_by_month(spark, data_dir).collect(),
        "month",
        "lines",
        "payees",
        "books",
    )
    assert estimated == {
        month: (
            line_count,
            pytest.approx(payee_count, rel=0.03),
            pytest.approx(book_count, rel=0.03),
        )
        for month, (line_count, payee_count, book_count) in exact.items()
    }


def test_annualized_returns_solve_irr_equation(spark, data_dir):
    today = date(2026, 6, 15)
    cash_flows = defaultdict(list)
    for row in run_reference_sql(data_dir, "security_flows"):
        amounts = (row.invested and -row.invested, row.proceeds, row.income)
        cash_flows[row.security_id] += [
            (row.txn_date, float(amount)) for amount in amounts if amount
        ]
    for security, value in run_reference_sql(
        data_dir,
        "current_holdings",
        "SELECT security_id, sum(value_base) FROM stated GROUP BY 1",
    ):
        if value and security in cash_flows:
            cash_flows[security].append((today, float(value)))

    def future_value(security, rate):
        return sum(
            amount * (1 + rate) ** ((today - day).days / 365)
            for day, amount in cash_flows[security]
        )

    rows = investments.annualized_security_return(spark, data_dir).collect()
    assert index_by_key(rows, "security_id", "flows") == {
        security: len(flows) for security, flows in cash_flows.items()
    }
    assert any(row.solved for row in rows)
    for security, _, _, solved, rate in rows:
        assert solved == (
            future_value(security, -0.99) * future_value(security, 10) < 0
        )
        assert (
            future_value(security, rate - 1e-7) * future_value(security, rate + 1e-7)
            <= 0
            if solved
            else rate is None
        )


def test_ten_percent_gain_over_one_year_annualizes_to_ten_percent(books, run):
    position = books.position(books.security("Fund"), [(1, 100)])
    books.entry(
        "2025-06-15", -100, None, kind="investment", position_id=position, action_code=3
    )
    books.quote(1, "2026-06-15", 110)
    assert [row.annual_rate for row in run(investments.annualized_security_return)] == [
        pytest.approx(0.1, abs=1e-7)
    ]
