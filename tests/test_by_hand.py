"""Test ties, nulls and limits in individual reports using small books with hand-calculated results."""

from __future__ import annotations

from datetime import date

from daybook.plans import investments, lookups, net_worth, quality, spending
from tests.builders import to_stored_seconds
from tests.comparing import index_by_key

DAY = "2026-01-10"
DIVIDEND, INTEREST, BUY = 10, 11, 3


def test_top_payees_group_by_name_and_rank_by_rounded_total(books, run):
    no_rate_account = books.account("Rand", "ZAR")
    books.entry(DAY, -30, payee_id=1)
    books.entry(DAY, 9, payee_id=books.payee("Shop"))
    books.entry(DAY, -500, payee_id=1, account_id=no_rate_account)
    books.entry(DAY, -10.4, payee_id=books.payee("apple"))
    books.entry(DAY, -9.5, payee_id=books.payee("Zoo"))
    books.entry(DAY, -15)
    books.entry(DAY, -999, payee_id=books.payee("Abroad"), account_id=no_rate_account)
    columns = ("charges", "avg_base", "total_base", "currencies")
    assert index_by_key(run(spending.top_payees, k=3), "payee", *columns) == {
        "Shop": (3, 11, 21, "USD,ZAR"),
        "(no payee)": (1, 15, 15, "USD"),
        "Zoo": (1, 10, 10, "USD"),
    }
    assert index_by_key(run(spending.top_payees), "payee", *columns)["Abroad"] == (
        1,
        None,
        None,
        "ZAR",
    )


def test_spending_trend_averages_over_twelve_months_before_rounding(books, run):
    for day, amount in (
        ("2025-04-30", -999),
        ("2025-05-01", -30),
        ("2026-05-31", -4.9),
        ("2026-06-01", -999),
    ):
        books.entry(day, amount)
    books.entry("2026-05-01", -7, books.category("Fuel", books.category("Car")))
    books.entry("2026-05-01", -7, books.category(None))
    trend = run(spending.spending_trend)
    assert index_by_key(
        trend,
        "top_category",
        "last_month_base",
        "avg_prior_12m_base",
        "diff_base",
        "diff_pct",
    ) == {
        "Food": (5, 3, 2, 96),
        "Car": (7, 0, 7, None),
        None: (0, 0, 0, None),
    }


def test_foreign_currency_is_dominant_only_above_fifty_percent(books, run):
    books.rate("EUR", DAY, 2.0)
    euro = books.account("Euro", "EUR")
    rand = books.account("Rand", "ZAR")
    travel = books.category("Travel")
    for category, eur_amount in ((1, -5000), (travel, -5000.01)):
        books.entry(DAY, -10_000, category)
        books.entry(DAY, eur_amount, category, account_id=euro)
    books.entry(DAY, -1, account_id=rand)
    assert {row[1:3]: row[3:] for row in run(spending.spending_by_currency)} == {
        ("Food", "USD"): (10_000, 10_000, 50, False),
        ("Food", "EUR"): (5000, 10_000, 50, False),
        ("Food", "ZAR"): (1, None, None, False),
        ("Travel", "USD"): (10_000, 10_000, 50, False),
        ("Travel", "EUR"): (5000.01, 10_000, 50, True),
    }


def test_remainder_is_rounded_after_aggregation(books, run):
    for name, amount in (("b", -5), (None, -5), ("B", -5), ("x", -0.3), ("y", -0.3)):
        books.entry(DAY, amount, books.category(name))
    books.entry(DAY, -999, account_id=books.account("Rand", "ZAR"))
    assert index_by_key(
        run(spending.top_categories_with_remainder, k=2),
        "place",
        "category",
        "lines",
        "spent_base",
    ) == {
        1: ("B", 1, 5),
        2: ("b", 1, 5),
        3: ("everything else", 4, 6),
    }
    all_rows = run(spending.top_categories_with_remainder, k=6)
    assert (
        index_by_key(all_rows, "place", "category", "spent_base")[6] == ("Food", None)
        and len(all_rows) == 6
    )


def test_category_rollup_uses_parent_ids_not_path_strings(books, run):
    system_category = books.category("Out", 1, type_code=0)
    books.entry(DAY, -1.25, books.category("Lunch", system_category))
    books.entry(DAY, -2)
    books.entry(DAY, -100, system_category)
    books.entry(DAY, -4, books.category("Food:Out"))
    books.category("Unused", 1)
    rollup = run(spending.category_rollup)
    assert index_by_key(
        rollup, "category_id", "full_name", "own_base", "total_base", "total_lines"
    ) == {
        1: ("Food", 2, 3.25, 2),
        2: ("Food:Out", 0, 1.25, 1),
        3: ("Food:Out:Lunch", 1.25, 1.25, 1),
        4: ("Food:Out", 4, 4, 1),
    }


def test_home_currency_spending_uses_inverse_and_cross_rates(books, run):
    books.rows["books"][0]["home_currency"] = "EUR"
    books.rate("EUR", "2026-02-01", 1.25)
    books.rate("GBP", "2026-02-01", 1.5)
    for currency in ("USD", "EUR", "GBP", "ZAR", None):
        books.entry(DAY, -100, account_id=books.account("Cash", currency))
    assert run(spending.spending_in_home_currency) == [
        (1, "2026-01", "EUR", 5, 2, 80 + 100 + 120)
    ]


def test_spending_by_tag_deduplicates_tag_names_per_line(books, run):
    trip = books.tag("Rome, 2026")
    duplicate = books.tag("Rome, 2026", deletion_count=1)
    other_case = books.tag("rome, 2026")
    books.entry(
        DAY,
        -100,
        None,
        line={"tag_nos": [trip, trip, duplicate, other_case, 99]},
        reconcile_code=0,
    )
    books.entry("2026-02-01", 30.5, line={"tag_nos": [duplicate]})
    books.entry(DAY, -999, line={"tag_nos": [trip]}, excluded=None)
    books.entry(DAY, -999, line={"tag_nos": [trip], "transfer_ref": "Savings"})
    assert index_by_key(
        run(spending.spending_by_tag),
        "tag",
        "lines",
        "spent_base",
        "uncleared_base",
        "last_date",
    ) == {
        "Rome, 2026": (2, 70, 100, date(2026, 2, 1)),
        "rome, 2026": (1, 100, 100, date(2026, 1, 10)),
    }


def test_unrealized_gain_is_computed_per_lot(books, run):
    fund = books.security("Fund", currency="EUR")
    books.quote(fund, DAY, 40)
    long_lot = {
        "units": 3,
        "cost_basis": 100,
        "acquired_secs": to_stored_seconds("2026-06-05"),
    }
    lots = [
        long_lot,
        (-2, -100),
        (0.000001, 5),
        (1, 0),
        (1, None),
        long_lot | {"deletion_count": 1},
    ]
    books.position(fund, lots, account_id=books.account("Old", closed=1))
    columns = (
        "currency",
        "days_held",
        "cost_per_unit",
        "value",
        "unrealized_gain",
        "gain_pct",
    )
    assert index_by_key(run(investments.unrealized_by_lot), "lot_no", *columns) == {
        1: ("EUR", 10, 33.3333, 120, 20, 20),
        2: ("EUR", None, 50, -80, 20, -20),
    }


def test_recent_trades_break_ties_by_id_and_require_a_line_for_conversion(books, run):
    books.entry("2026-06-16", -1, None, kind="investment", action_code=BUY)
    txn_without_lines = books.txn("2026-06-15", -10.005, "investment", units=0.12345)
    books.entry(DAY, -2.5, None, kind="investment", action_code=BUY)
    books.entry(DAY, -3, None, kind="investment", action_code=BUY)
    assert index_by_key(
        run(investments.recent_trades, k=2),
        "txn_id",
        "action",
        "units",
        "amount",
        "amount_base",
    ) == {
        txn_without_lines: (None, 0.1235, -10.01, None),
        txn_without_lines + 1: ("Buy", None, -2.5, -3),
    }


def test_dividends_group_by_name_and_round_after_summing(books, run):
    for _ in range(2):
        position = books.position(books.security("Fund", "FND"))
        books.entry(
            DAY,
            0.3,
            None,
            kind="investment",
            action_code=DIVIDEND,
            position_id=position,
            excluded=1,
        )
    books.txn("2025-06-15", 5, "investment", action_code=INTEREST)
    books.txn("2025-06-14", 999, "investment", action_code=INTEREST)
    columns = ("security", "action", "payments", "amount", "amount_base")
    assert index_by_key(run(investments.dividends_by_year), "year", *columns) == {
        2026: ("Fund", "Dividend Income", 2, 0.6, 1),
        2025: (None, "Interest Income", 1, 5, None),
    }


def test_ticker_dividends_returns_one_row_per_line(books, run):
    books.rate("SEK", DAY, 1 / 6)
    fields = {"account_id": books.account("Krona", "SEK"), "action_code": DIVIDEND}
    exact_match, other_case = (
        books.position(books.security("Orbit", ticker)) for ticker in ("ORB1", "orb1")
    )
    split_txn = books.txn(
        "2020-01-01", 10.05, "investment", position_id=exact_match, **fields
    )
    line_ids = [books.line(split_txn, 10), books.line(split_txn, 0.05)]
    books.txn(DAY, 7, "investment", position_id=exact_match, **fields)
    books.entry(DAY, 7, None, kind="investment", position_id=other_case, **fields)
    payments = index_by_key(
        run(lookups.ticker_dividends), "line_id", "amount", "amount_base"
    )
    assert payments == dict.fromkeys(line_ids, (10.05, 1.67))


def test_allocation_counts_every_holding_in_both_dimensions(books, run):
    for asset_class, price in (
        (None, 10),
        ("Unknown", 10),
        ("bond", 10),
        ("Bond", None),
    ):
        security = books.security(
            "Any", asset_class=asset_class, currency=None if price else "EUR"
        )
        books.position(security, [(1, 1)])
        books.quote(security, DAY, price)
    allocation = run(investments.portfolio_allocation)
    assert index_by_key(
        allocation, "bucket", "dimension", "positions", "value_base", "share_pct"
    ) == {
        "Unknown": ("asset class", 2, 20, 66.7),
        "bond": ("asset class", 1, 10, 33.3),
        "Bond": ("asset class", 1, None, None),
        "USD": ("currency", 3, 30, 100),
        "EUR": ("currency", 1, None, None),
    }


def test_uncategorized_lines_rank_by_base_amount_with_original_amount_fallback(
    books, run
):
    no_rate = books.entry(DAY, -50, None, account_id=books.account("Rand", "ZAR"))
    nested = books.entry(DAY, 20, books.category("Uncategorized", 1))
    tied = books.entry(DAY, -20, None)
    null_amount = books.entry(DAY, None, None)
    for category in (
        1,
        99,
        books.category("Gone", deletion_count=1),
        books.category("uncategorized"),
    ):
        books.entry(DAY, -999, category)
    assert {row.line_id for row in run(quality.uncategorized_lines, k=2)} == {
        no_rate,
        nested,
    }
    assert {row.line_id for row in run(quality.uncategorized_lines)} == {
        no_rate,
        nested,
        tied,
        null_amount,
    }


def test_rates_become_stale_after_thirty_days(books, run):
    books.rate("EUR", "2026-05-16", 1.1)
    books.rate("EUR", DAY, 1.1)
    books.rate("GBP", "2026-05-15", 1.3)
    books.rate("CHF", "2026-06-15", 1.0, to_ccy="EUR")
    for currency in ("EUR", "EUR", "eur", "GBP", None):
        books.account("Closed", currency, closed=1)
    books.position(books.security("Swiss", currency="CHF"), [(1, 1)])
    assert index_by_key(run(quality.missing_rates), "currency", "days", "state") == {
        "EUR": (2, "ok"),
        "eur": (None, "no rates"),
        "GBP": (1, "stale"),
        "CHF": (None, "no rates"),
    }


def test_net_worth_change_spans_first_to_last_month_including_future_months(books, run):
    books.txn("2020-01-01", 100.5)
    books.txn("2026-08-01", 9.9)
    books.book()
    books.txn("2026-06-01", 5, account_id=books.account("Rand", "ZAR"))
    assert sorted(run(net_worth.net_worth_change)) == [
        (1, "2025-06", "2026-08", 101, 110, 9),
        (2, "2026-06", "2026-06", None, None, None),
    ]


def test_rate_change_is_reported_as_fx_effect(books, run):
    books.rate("EUR", "2026-05-01", 1.0)
    books.rate("EUR", "2026-06-10", 1.5)
    euro = books.account("Euro", "EUR")
    books.txn("2026-05-05", 100, account_id=euro)
    books.txn("2026-06-05", 10, account_id=euro)
    assert run(net_worth.net_worth_drivers) == [(1, "2026-06", 65, 10, 0, 55)]


def test_transfer_matching_prefers_reciprocal_reference_and_allows_fx_tolerance(
    books, run
):
    books.rate("EUR", DAY, 1.0)
    savings = books.account("Savings")
    euro = books.account("Euro", "EUR")
    source_leg = books.entry(DAY, -100, None, line={"transfer_ref": "Gone"})
    unmatched_leg = books.entry(DAY, 0, None, line={"transfer_ref": "Gone"})
    reciprocal_leg = books.entry(
        "2026-01-13", 100, None, line={"transfer_ref": "Checking"}, account_id=savings
    )
    for account, amount in ((savings, 100), (euro, 105), (euro, 95)):
        books.entry(DAY, amount, account_id=account)
    for account, amount in (
        (1, 100),
        (savings, 100.01),
        (savings, -100),
        (savings, 0),
        (euro, 105.01),
        (euro, 94.99),
    ):
        books.entry(DAY, amount, account_id=account)
    books.entry("2026-01-14", 100, account_id=savings)
    books.entry(DAY, 100, None, line={"transfer_ref": "Euro"}, account_id=savings)
    suggestions = sorted(run(quality.suggest_transfer_matches))
    assert suggestions == [
        (source_leg, 1, 4, reciprocal_leg, savings, 3),
        (unmatched_leg, 1, 0, None, None, None),
    ]
