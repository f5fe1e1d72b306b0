"""One small household whose figures can be checked by hand, read from tables and from a database file."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

import pytest

from daybook import Params
from daybook.plans import (
    investments,
    lookups,
    net_worth,
    publishing,
    quality,
    snapshots,
    spending,
    views,
)
from tests.builders import BooksBuilder, StoreBuilder, to_stored_seconds
from tests.comparing import index_by_key

YEAR_2024 = Params(
    today=date(2026, 9, 6), start=date(2024, 1, 1), end=date(2024, 12, 31)
)

# Name, type and currency.
ACCOUNTS = [
    ("Checking", "CHECKING", "USD"),
    ("Euro Checking", "CHECKING", "EUR"),
    ("Brokerage", "BROKERAGENORMAL", "USD"),
    ("Credit Card", "CREDITCARD", "USD"),
]
# Name, parent ID and type code.
CATEGORIES = [
    ("Food", None, 1),
    ("Groceries", 1, 1),
    ("Salary", None, 2),
    ("Transfer", None, 0),
    ("Buy", None, 0),
    ("Dividend Income", None, 2),
]
# Transaction type, date, account ID, amount, category ID, reconcile code, counterpart transfer line ID, and units.
ENTRIES = [
    ("cashflow", "2024-01-15", 1, 3000, 3, 1, None, None),
    ("cashflow", "2024-01-20", 1, -100, 2, 1, None, None),
    ("cashflow", "2024-02-10", 2, -50, 2, 0, None, None),
    ("cashflow", "2024-02-15", 1, -500, 4, 0, "5", None),
    ("cashflow", "2024-02-15", 3, 500, 4, 0, "4", None),
    ("cashflow", "2024-03-01", 4, -80, 2, 0, None, None),
    ("investment", "2024-02-20", 3, -400, 5, None, None, 10),
    ("investment", "2024-06-01", 3, 5, 6, None, None, None),
]
TAGGED_LINE = 2
PRICES = {"2024-06-28": 45, "2024-12-31": 50}


def _populate_tables(books: BooksBuilder) -> None:
    books.book()
    books.spot("EUR", "USD", YEAR_2024.today, 1.1)
    for name, account_type, currency in ACCOUNTS:
        books.account(
            name, currency, account_type=account_type, institution="Town Bank"
        )
    for name, parent_id, type_code in CATEGORIES:
        targets = (
            [{"budget": "Plan", "effective": 202402, "amount": 60, "deletion_count": 0}]
            if parent_id
            else []
        )
        books.category(name, parent_id, type_code, budget_targets=targets)
    tag_id = books.tag("vacation")
    position_id = books.position(
        books.security("Index Fund", "IDX"), [(10, 400)], account_id=3
    )
    for quote_date, price in PRICES.items():
        books.quote(1, quote_date, price)
    for (
        txn_type,
        txn_date,
        account_id,
        amount,
        category_id,
        reconcile_code,
        transfer_ref,
        units,
    ) in ENTRIES:
        txn_position_id = position_id if txn_type == "investment" else None
        txn_id = books.txn(
            txn_date,
            amount,
            txn_type,
            account_id=account_id,
            reconcile_code=reconcile_code,
            position_id=txn_position_id,
            units=units,
        )
        books.line(
            txn_id,
            amount,
            category_id,
            transfer_ref=transfer_ref,
            tag_nos=[tag_id] if txn_id == TAGGED_LINE else [],
        )


def _build_database() -> bytes:
    store = StoreBuilder(
        {
            "category": 75,
            "user_tag": 76,
            "cashflow": 79,
            "scheduled": 80,
            "investment": 81,
        }
    )
    store.add("ZDOCUMENTPROPERTY", ZNAME="homeCurrencyCode", ZSTRINGVALUE="USD")
    store.add(
        "ZFOREXQUOTE",
        ZFROMCURRENCY="EUR",
        ZTOCURRENCY="USD",
        ZQUOTEDATE=to_stored_seconds(YEAR_2024.today),
        ZEXCHANGERATE=1.1,
    )
    institution_id = store.add("ZFINANCIALINSTITUTION", ZNAME="Town Bank")
    for name, account_type, currency in ACCOUNTS:
        store.account(
            name, currency, ZTYPENAME=account_type, ZFINANCIALINSTITUTION=institution_id
        )
    for name, parent_id, type_code in CATEGORIES:
        store.add(
            "ZTAG", "category", ZNAME=name, ZPARENTCATEGORY=parent_id, ZTYPE=type_code
        )
    budget_item_id = store.add(
        "ZBUDGETLINEITEM", ZBUDGET=store.add("ZBUDGET", ZNAME="Plan"), ZCATEGORYTAG=2
    )
    store.add(
        "ZBUDGETTARGET", ZLINEITEM=budget_item_id, ZEFFECTIVEDATENUM=202402, ZAMOUNT=60
    )
    tag_id = store.add("ZTAG", "user_tag", ZNAME="vacation")
    store.link(
        "Z_15USERTAGS",
        Z_15CASHFLOWTRANSACTIONENTRIES=TAGGED_LINE + 100,
        Z_76USERTAGS=tag_id,
    )
    position_id = store.add(
        "ZPOSITION",
        ZACCOUNT=3,
        ZSECURITY=store.add("ZSECURITY", ZNAME="Index Fund", ZTICKER="IDX"),
    )
    store.add("ZLOT", ZPOSITION=position_id, ZLATESTUNITS=10, ZLATESTCOSTBASIS=400)
    for quote_date, price in PRICES.items():
        store.add(
            "ZSECURITYQUOTE",
            ZSECURITY=1,
            ZQUOTEDATE=to_stored_seconds(quote_date),
            ZCLOSINGPRICE=price,
        )
    for (
        txn_type,
        txn_date,
        account_id,
        amount,
        category_id,
        reconcile_code,
        transfer_ref,
        units,
    ) in ENTRIES:
        txn_position_id = position_id if txn_type == "investment" else None
        txn_id = store.txn(
            txn_date,
            amount,
            txn_type,
            ZACCOUNT=account_id,
            ZRECONCILESTATUS=reconcile_code,
            ZPOSITION=txn_position_id,
            ZUNITS=units,
        )
        line_fields = {
            "ZPARENT": txn_id,
            "ZAMOUNT": amount,
            "ZCATEGORYTAG": category_id,
            "ZTRANSFER": transfer_ref,
        }
        store.add(
            "ZCASHFLOWTRANSACTIONENTRY",
            Z_PK=txn_id + 100,
            ZBATCHID=txn_id + 100,
            ZLINEID=txn_id,
            **line_fields,
        )
    return store.content()


@pytest.fixture(scope="module", params=["tables", "database file"])
def report(request, spark, tmp_path_factory):
    """Return a job runner for the dataset. Imports include the spot rate automatically; tables need spot_rates=True."""
    data_dir, params = tmp_path_factory.mktemp("household"), YEAR_2024
    books = BooksBuilder()
    books.rate("EUR", "2024-01-01", 1.10)
    books.rate("EUR", "2024-02-01", 1.08)
    if request.param == "tables":
        _populate_tables(books)
        books.write(data_dir)
        params = replace(params, spot_rates=True)
    else:
        books.upload("household", _build_database())
        snapshots.store_import(
            spark, books.write(tmp_path_factory.mktemp("uploads")), output_dir=data_dir
        )
    return lambda job, **options: job(spark, str(data_dir), params, **options).collect()


def test_book_status_and_account_counts(report):
    assert [row[1:] for row in report(quality.book_status)] == [
        ("USD", 8, date(2024, 1, 15), date(2024, 6, 1), 4, 2)
    ]
    counts = index_by_key(
        report(quality.accounts_by_currency),
        "currency",
        "accounts",
        "investment",
        "liability",
    )
    assert counts == {"USD": (3, 1, 1), "EUR": (1, 0, 0)}


def test_ledger_lines_include_category_paths_transfer_accounts_and_tags(report):
    lines = index_by_key(
        report(views.ledger_lines), "amount", "category", "transfer_account", "tags"
    )
    assert len(lines) == 8
    assert lines[-100] == ("Food:Groceries", None, "vacation")
    assert lines[-500] == ("Transfer", "Brokerage", None)
    assert [row.amount_base for row in report(lookups.tagged_lines)] == [-100]


def test_adhoc_sql_can_query_tags_and_base_amounts_together(report):
    query = "SELECT txn_date, amount_base, status, transfer_account FROM period_full_lines WHERE tags LIKE '%vacation%'"
    assert report(publishing.adhoc_ledger_sql, query=query) == [
        (date(2024, 1, 20), -100, "cleared", None)
    ]


def test_lines_convert_at_transaction_date_exchange_rate(report):
    assert (
        index_by_key(
            report(views.lines_in_other_base, currency="eur"), "amount", "amount_base"
        )[-100]
        == -90.91
    )
    assert index_by_key(
        report(views.lines_in_base), "amount", "base_currency", "amount_base"
    )[-50] == ("USD", -54)


def test_spending_income_and_budget_reports(report):
    assert [row[1:] for row in report(spending.spending_by_category)] == [
        ("Food:Groceries", 3, 234, 100)
    ]
    monthly_totals = index_by_key(
        report(spending.income_vs_expense),
        "month",
        "income_base",
        "expenses_base",
        "savings_rate_pct",
    )
    assert monthly_totals == {
        "2024-01": (3000, 100, 97),
        "2024-02": (0, 54, None),
        "2024-03": (0, 80, None),
        "2024-06": (5, 0, 100),
    }
    assert index_by_key(
        report(spending.budget_vs_actual), "month", "target", "actual", "remaining"
    ) == {"2024-02": (60, 54, 6)}


def test_current_net_worth_uses_latest_exchange_rate(report):
    assert index_by_key(
        report(net_worth.net_worth_by_type), "account_type", "accounts", "total_base"
    ) == {
        "CHECKING": (2, 2345),
        "BROKERAGENORMAL": (1, 605),
        "CREDITCARD": (1, -80),
        "ASSETS": (2, 3005),
        "LIABILITIES": (2, -135),
        "NET WORTH": (4, 2870),
    }
    exposure = index_by_key(
        report(net_worth.currency_exposure),
        "currency",
        "cash",
        "securities",
        "total_base",
        "share_pct",
    )
    assert exposure == {"USD": (2425, 500, 2925, 101.9), "EUR": (-50, 0, -55, -1.9)}


def test_net_worth_history_uses_month_end_rates_and_prices(report):
    history = index_by_key(
        report(net_worth.net_worth_history),
        "month",
        "cash_base",
        "securities_base",
        "net_worth_base",
    )
    assert history["2024-12"] == (2371, 500, 2871)
    assert (history["2024-05"][1], history["2024-11"][1]) == (0, 450)
    balances = [
        row for row in report(views.monthly_balances) if row.account == "Checking"
    ]
    assert index_by_key(balances, "month", "balance")["2024-02"] == 2400


def test_net_worth_drivers_break_down_monthly_change(report):
    value_columns = ("change_base", "flows_base", "investments_base", "exchange_base")
    monthly_drivers = index_by_key(
        report(net_worth.net_worth_drivers), "month", *value_columns
    )
    assert "2024-01" not in monthly_drivers
    assert (monthly_drivers["2024-02"], monthly_drivers["2024-06"]) == (
        (-454, -54, -400, 0),
        (455, 0, 455, 0),
    )


def test_portfolio_holdings_and_security_return(report):
    (holding,) = report(investments.portfolio_holdings)
    assert (
        holding.units,
        holding.price,
        holding.value,
        holding.unrealized_gain,
        holding.gain_pct,
    ) == (10, 50, 500, 100, 25)
    (total_return,) = report(investments.security_return)
    assert (total_return.status, *total_return[-6:]) == (
        "open",
        400,
        0,
        5,
        500,
        105,
        26.3,
    )


def test_quality_summary_and_stale_accounts(report, request):
    issue_counts = {
        check_name: count
        for check_name, count in index_by_key(
            report(quality.quality_summary), "check_name", "n"
        ).items()
        if count
    }
    # The cached EUR rates end in 2024, and only a database import adds today's spot rate to them.
    assert issue_counts.pop("currency pairs with stale rates", 0) == (
        request.node.callspec.params["report"] == "tables"
    )
    assert issue_counts == {
        "stale open accounts": 4,
        "uncleared older than 90 days": 4,
        "holdings without a recent price": 1,
    }
    stale_accounts = index_by_key(
        report(quality.stale_accounts), "account", "institution", "last_transaction"
    )
    assert stale_accounts["Checking"] == ("Town Bank", date(2024, 2, 15))
