"""Boundary tests for report thresholds."""

from __future__ import annotations

from datetime import date, timedelta
from decimal import Decimal

import pytest

from daybook import Params
from daybook.plans import investments, net_worth, quality, spending
from daybook.reports.health import HealthCheckError
from tests.builders import to_stored_seconds
from tests.comparing import index_by_key


def _add_recurring_charges(books, payee, amounts, gap=30, last="2026-06-01"):
    payee_id = books.payee(payee)
    for periods_ago, amount in enumerate(reversed(amounts)):
        books.entry(
            date.fromisoformat(last) - timedelta(days=gap * periods_ago),
            -Decimal(str(amount)),
            payee_id=payee_id,
        )


def test_recurring_charge_detection_thresholds(books, run):
    for gap in (24, 25, 35, 36):
        _add_recurring_charges(books, f"every {gap}", [10] * 3, gap)
    _add_recurring_charges(books, "twice", [10] * 2)
    _add_recurring_charges(books, "just steady", [10, 11.5, 10])
    _add_recurring_charges(books, "unsteady", [10, 11.5001, 10])
    _add_recurring_charges(books, "45 days ago", [10] * 3, last="2026-05-01")
    _add_recurring_charges(books, "46 days ago", [10] * 3, last="2026-04-30")
    assert index_by_key(run(spending.recurring_charges), "payee", "state") == {
        **dict.fromkeys(
            ["every 25", "every 35", "just steady", "45 days ago"], "active"
        ),
        "46 days ago": "maybe cancelled",
    }


def test_price_increase_detection_thresholds(books, run):
    for latest_amount in (10.2, 10.2001, 20, 20.0001):
        _add_recurring_charges(books, f"to {latest_amount}", [10, 10, latest_amount])
    _add_recurring_charges(books, "unsteady before", [10, 12.5001, 15])
    _add_recurring_charges(
        books, "as many as fit", [10] * 18 + [11], gap=20, last="2026-06-15"
    )
    _add_recurring_charges(
        books, "one too many", [10] * 18 + [11], gap=20, last="2026-06-15"
    )
    books.entry("2025-06-15", -10, payee_id=books.payee("one too many"))
    increases = index_by_key(run(spending.price_increases), "payee", "increase_pct")
    assert increases == {"to 10.2001": 2.0, "to 20": 100.0, "as many as fit": 10.0}


def test_spending_rounds_before_summing_and_counts_unconverted_lines(books, run):
    for _ in range(100):
        books.entry("2026-01-01", -0.005)
    books.entry("2026-01-01", -50, account_id=books.account("Rand", "ZAR"))
    books.entry("2026-01-01", -50, excluded=None)
    books.entry("2026-01-01", -50, line={"transfer_ref": ""})
    books.entry("2026-01-01", 0.5)
    assert index_by_key(
        run(spending.spending_by_category), "category", "lines", "spent_base"
    ) == {"Food": (102, 1)}
    assert [row.currency for row in run(spending.largest_expenses, k=1)] == ["ZAR"]


def test_reports_support_non_default_base_currency(books, run):
    books.rate("EUR", "2026-01-01", 1.25)
    books.rate("GBP", "2026-01-01", 1.5)
    books.entry("2026-02-01", -100)
    books.entry("2026-02-01", -100, account_id=books.account("Pounds", "GBP"))
    eur_params = Params(base="EUR")
    assert [
        row.spent_base for row in run(spending.spending_by_category, params=eur_params)
    ] == [200]
    assert index_by_key(
        run(net_worth.net_worth_by_account, params=eur_params), "currency", "total_base"
    ) == {
        "USD": -80,
        "GBP": -120,
    }


def test_balance_sign_determines_asset_or_liability(books, run):
    books.txn(
        "2026-01-01",
        30,
        account_id=books.account("Overpaid card", account_type="CREDITCARD"),
    )
    books.txn("2026-06-16", -99)
    books.txn("2026-01-01", 7, account_id=books.account("No rate", "ZAR"))
    summary = [row for row in run(net_worth.net_worth_by_type) if row.type_rank]
    totals = index_by_key(summary, "account_type", "accounts", "total_base")
    assert totals == {"ASSETS": (1, 30), "LIABILITIES": (0, None), "NET WORTH": (3, 30)}


def test_short_position_is_treated_as_closed(books, run):
    position_id = books.position(books.security("Fund"), [(-2, -100)])
    books.quote(1, "2026-06-01", 40)
    books.entry(
        "2026-01-01",
        100,
        None,
        kind="investment",
        position_id=position_id,
        action_code=21,
        units=-2,
    )
    assert index_by_key(
        run(investments.realized_gains), "security", "realized_gain_base", "gain_pct"
    ) == {"Fund": (20, None)}


def test_accounts_and_quotes_are_stale_after_30_days(books, run):
    books.txn("2026-05-16", 1)
    books.account("31 days", last_download_secs=to_stored_seconds("2026-05-15"))
    books.account("Never used")
    for name, quote_date in (("Recent", "2026-05-16"), ("Old", "2026-05-15")):
        security_id = books.security(name)
        books.position(security_id, [(1, 1)])
        books.quote(security_id, quote_date, 1)
    assert index_by_key(run(quality.stale_accounts), "account", "days_silent") == {
        "31 days": 31,
        "Never used": 46186,
    }
    assert [row.security for row in run(quality.unpriced_holdings)] == ["Old"]


def test_uncleared_transactions_are_flagged_after_90_days(books, run):
    for txn_date, code in (("2026-03-17", 0), ("2026-03-16", 0), ("2026-01-01", None)):
        books.txn(txn_date, -5, reconcile_code=code)
    assert index_by_key(
        run(quality.old_uncleared), "account", "uncleared", "oldest"
    ) == {"Checking": (1, date(2026, 3, 16))}


def test_duplicates_are_matched_by_payee_name(books, run):
    for payee_id, code in (
        (1, 0),
        (books.payee("Shop"), 2),
        (1, 0),
        (None, None),
        (999, None),
        (books.payee("shop"), 1),
    ):
        books.txn("2026-01-01", -5, payee_id=payee_id, reconcile_code=code)
    groups = index_by_key(
        run(quality.possible_duplicates), "payee", "copies", "statuses"
    )
    assert groups == {"Shop": (3, "reconciled, uncleared, uncleared"), None: (2, None)}


def test_lot_mismatches_ignore_differences_within_tolerance(books, run):
    for units in (1.0001, 1.00010001):
        books.txn(
            "2026-01-01",
            -1,
            "investment",
            position_id=books.position(books.security(str(units)), [(units, 1)]),
            units=1,
        )
    assert [row.security for row in run(quality.lot_mismatches)] == ["1.00010001"]


def test_strict_health_check_raises_only_for_unhealthy_books(
    spark, books, run, tmp_path
):
    books.entry("2026-01-01", -5)
    assert [row.healthy for row in run(quality.book_doctor, strict=True)] == [True]
    books.account("Rand", "ZAR")
    with pytest.raises(HealthCheckError, match="1 of 1 books"):
        run(quality.book_doctor, strict=True, output_dir=tmp_path / "out")
    assert spark.read.parquet(f"{tmp_path}/out/verdict").collect() == [(1, 1, False)]


def test_health_check_error_lists_failed_views(spark, books, tmp_path):
    books.position(books.security("Fund"), [(1, 1)])
    data_dir = books.write(tmp_path)
    # Simulate a corrupt table.
    (tmp_path / "security_quotes.parquet").write_bytes(b"no Parquet at all")
    with pytest.raises(HealthCheckError) as exc_info:
        quality.book_doctor(spark, data_dir)
    assert "view daily_quotes failed" in str(exc_info.value)
    assert "view ledger_lines" not in str(exc_info.value)
