"""Edge-case tests for the business rules of the normalised views."""

from __future__ import annotations

from daybook import Ledger
from daybook.model.accounts import accounts, open_accounts
from daybook.plans import net_worth, views
from tests.builders import ENTITY_NUMBERS
from tests.comparing import index_by_key


def test_entity_numbers_are_resolved_per_book(books, run):
    books.txn("2026-01-01", 1, entity_no=ENTITY_NUMBERS["cashflow"])
    books.book({"cashflow": 9, "investment": ENTITY_NUMBERS["cashflow"]})
    account = books.account("Other")
    books.txn("2026-01-01", 2, account_id=account, entity_no=ENTITY_NUMBERS["cashflow"])
    books.txn(
        "2026-01-01", 3, account_id=account, entity_no=ENTITY_NUMBERS["scheduled"]
    )
    assert index_by_key(run(views.ledger_transactions), "amount", "kind") == {
        1: "cashflow",
        2: "investment",
        3: "other",
    }


def test_category_tree_treats_orphans_as_roots_and_drops_cycles(books, run):
    deleted_parent = books.category("Gone", deletion_count=1)
    books.category("Orphan", deleted_parent)
    books.category("Rebates", 1, type_code=2)
    books.category("Loop", parent_id=5)
    books.category("Below loop", parent_id=5)
    assert index_by_key(
        run(views.category_tree), "full_name", "parent_id", "depth", "kind"
    ) == {
        "Food": (None, 0, "expense"),
        "Orphan": (deleted_parent, 0, "expense"),
        "Food:Rebates": (1, 1, "income"),
    }


def test_line_uses_as_of_rate_and_falls_back_to_earliest(books, run):
    eur_account = books.account("Euros", "EUR")
    zar_account = books.account("Rand", "ZAR")
    books.rate("EUR", "2024-02-01", 1.1)
    books.rate("EUR", "2024-03-01", 1.2)
    books.rate("ZAR", "2024-02-01", 0.05, to_ccy="EUR")
    for day in ("1990-01-01", "2024-02-29", "2024-03-01", "2040-01-01"):
        books.entry(day, -10, account_id=eur_account)
    books.entry("2024-03-01", -10, account_id=zar_account)
    assert index_by_key(run(views.lines_in_base), "line_id", "amount_base") == {
        1: -11,
        2: -11,
        3: -12,
        4: -12,
        5: None,
    }


def test_transfers_resolve_within_book_without_duplicating_rows(books, run):
    savings_account = books.account("Savings")
    _ = books.account("Savings")
    _ = books.account("401k")
    deleted_account = books.account("Closed down", deletion_count=1)
    books.entry("2026-01-01", 1, account_id=deleted_account, line={"external_no": 401})
    books.entry("2026-01-01", 1, account_id=savings_account, line={"external_no": 401})
    books.entry(
        "2026-01-01",
        1,
        account_id=savings_account,
        line={"external_no": 500, "deletion_count": 1},
    )
    expected = {
        "401k": deleted_account,
        "\t Savings ": savings_account,
        "savings": None,
        "500": None,
        "600": None,
        "9" * 25: None,
        "": None,
    }
    for transfer_ref in expected:
        books.entry("2026-01-01", -1, line={"transfer_ref": transfer_ref})
    books.book()
    books.entry(
        "2026-01-01",
        1,
        None,
        account_id=books.account("savings"),
        line={"external_no": 600},
    )
    assert (
        index_by_key(
            run(views.transfer_counterparts), "transfer_ref", "transfer_account_id"
        )
        == expected
    )


def test_lines_keep_names_of_soft_deleted_payees_and_tags(books, run):
    tags = [books.tag("trip", deletion_count=1), books.tag("Work"), books.tag(None)]
    books.entry(
        "2026-01-01",
        -1,
        payee_id=books.payee("Gone", deletion_count=2),
        line={"tag_nos": [*tags, tags[0], 99]},
    )
    books.entry("2026-01-01", -2, kind="scheduled")
    books.entry("2026-01-01", -3, deletion_count=None)
    assert index_by_key(run(views.ledger_lines), "amount", "payee", "tags") == {
        -1: ("Gone", "Work, trip")
    }


def test_monthly_balances_span_first_month_to_last_future_dated_month(books, run):
    books.account("Unused", closed=1)
    books.txn("2026-04-30", 10.005)
    books.txn("2026-07-01", -4, excluded=1)
    books.txn("2026-12-01", 99, "scheduled")
    balances = {
        (row.account, row.month): row.balance for row in run(views.monthly_balances)
    }
    expected_by_month = {
        "2026-04": 10.005,
        "2026-05": 10.005,
        "2026-06": 10.005,
        "2026-07": 6.005,
    }
    assert balances == {
        ("Checking", month): total for month, total in expected_by_month.items()
    } | {("Unused", month): 0 for month in expected_by_month}


def test_holdings_use_daily_high_and_history_uses_daily_last_price(books, run):
    position = books.position(
        books.security("Fund"), [(2, 100), {"units": 50, "deletion_count": 1}]
    )
    books.position(books.security("Never priced"), [(-1, None)])
    books.position(books.security("Dust"), [(0.000001, 1)])
    books.txn("2026-06-01", -100, "investment", position_id=position, units=2)
    books.quote(1, "2026-06-10", 60, hour=9)
    books.quote(1, "2026-06-10", 55, hour=17)
    books.quote(1, "2026-06-11", None)
    assert index_by_key(run(views.current_holdings), "security", "units", "value") == {
        "Fund": (2, 120),
        "Never priced": (-1, None),
    }
    assert index_by_key(run(net_worth.position_history), "month", "value_base") == {
        "2026-06": 110
    }


def test_trade_action_comes_from_first_categorised_line(books, run):
    txn_with_lines, txn_without_lines = (
        books.txn("2026-01-01", -1, "investment", action_code=3) for _ in range(2)
    )
    books.line(txn_with_lines, -1, 999, sequence_no=None)
    books.line(txn_with_lines, -1, 1, sequence_no=2)
    books.line(
        txn_with_lines, -1, books.category("Sell", deletion_count=1), sequence_no=1
    )
    actions = index_by_key(
        run(views.investment_transactions), "txn_id", "action", "fx_rate"
    )
    assert actions == {txn_with_lines: ("Sell", 1), txn_without_lines: ("Buy", None)}


def test_base_currency_falls_back_to_most_common_account_currency(books, run):
    books.book(home_currency="")
    for currency in ("SEK", "CHF", None, None):
        books.account("Any", currency, closed=1)
    books.account("Deleted", "SEK", deletion_count=1)
    books.book(home_currency=None)
    assert index_by_key(run(views.infer_base_currency), "book_id", "base_currency") == {
        1: "USD",
        2: "CHF",
        3: None,
    }


def test_downstream_views_read_materialized_view_instead_of_source_tables(
    spark, books, tmp_path
):
    ledger = Ledger.open(spark, books.write(tmp_path / "data")).storing(
        str(tmp_path), accounts
    )
    books.account("Opened later")
    books.write(tmp_path / "data")
    assert [row.account for row in open_accounts(ledger).collect()] == ["Checking"]
