"""Tests that full-snapshot jobs and chained jobs match their steps run individually."""

from __future__ import annotations

import math
from collections import Counter
from datetime import date

import pyarrow.parquet as pq
import pytest

from daybook import Ledger, Params
from daybook.model.lines import converted_lines
from daybook.plans import net_worth, rates, snapshots, spending, views
from daybook.rates.own_base import PerBookExchange
from tests.builders import StoreBuilder, to_stored_seconds
from tests.comparing import assert_same_rows, index_by_key
from tests.owner_figures import ExpectedOwnerMetrics, seconds_to_date
from tests.snapshot_reading import ExpectedSnapshotResults


def test_example_raw_table_query_matches_source_files(spark, sample_dir):
    expected = []
    for file in ExpectedSnapshotResults(sample_dir, "full_store_files").newest:
        for account_pk, account in file.live("ZACCOUNT").items():
            dated_statements = (
                row
                for row in file.live("ZFISTATEMENT").values()
                if row["ZDATEASOF"] is not None
            )
            account_statements = (
                row for row in dated_statements if row["ZACCOUNT"] == account_pk
            )
            latest = max(
                account_statements,
                key=lambda row: (math.floor(row["ZDATEASOF"]), row["Z_PK"]),
                default={},
            )
            held_securities = {
                row["ZSECURITY"]
                for row in file.live("ZPOSITION").values()
                if row["ZACCOUNT"] == account_pk
            } - {None}
            split_count = sum(
                row["ZSECURITY"] in held_securities
                for row in file.live("ZSECURITYSPLIT").values()
            )
            loan = (
                account.get("ZINTERESTRATE"),
                seconds_to_date(account.get("ZLOANFIRSTPAYMENTDATE")),
            )
            statement = (
                seconds_to_date(latest.get("ZDATEASOF")),
                latest.get("ZAVAILCASH"),
            )
            expected.append(
                (
                    file.store,
                    account_pk,
                    account["ZNAME"],
                    *loan,
                    *statement,
                    split_count,
                )
            )
    assert (
        Counter(snapshots.adhoc_store_sql(spark, sample_dir).collect())
        == Counter(expected)
        != Counter()
    )


def test_import_detects_id_column_referenced_by_transfers(spark, sample_dir, tmp_path):
    expected = 0
    for file in ExpectedSnapshotResults(sample_dir, "full_store_files").newest:
        lines, txns = (
            file.live("ZCASHFLOWTRANSACTIONENTRY").values(),
            file.transactions(),
        )
        ids = (
            value
            for line in lines
            for name, value in line.items()
            if name.endswith("ID")
        )
        numeric_ids = {str(value) for value in ids if isinstance(value, int)}
        posted = (
            line
            for line in lines
            if line["ZPARENT"] in txns
            and file.kind(txns[line["ZPARENT"]]) != "scheduled"
        )
        expected += sum(line["ZTRANSFER"] in numeric_ids for line in posted)
    snapshots.store_import(spark, sample_dir, output_dir=tmp_path)
    legs_df = views.transfer_counterparts(spark, str(tmp_path)).filter(
        "ref_kind = 'number' AND transfer_account_id > 0"
    )
    assert legs_df.count() == pytest.approx(expected, rel=0.05) and expected > 20


def test_owner_metrics_match_reference_implementation(spark, sample_dir):
    cached_rates = pq.read_table(f"{sample_dir}/fx_rates.parquet").to_pylist()
    expected = [
        ExpectedOwnerMetrics(file, cached_rates).headlines()
        for file in ExpectedSnapshotResults(sample_dir, "full_store_files").newest
    ]
    assert len({row[1] for row in expected}) > 1
    assert_same_rows(snapshots.store_reports(spark, sample_dir).collect(), expected)


def _build_foreign_currency_store(base_currency: str, spot_rate: float | None) -> bytes:
    store = StoreBuilder()
    store.add("ZDOCUMENTPROPERTY", ZNAME="homeCurrencyCode", ZSTRINGVALUE=base_currency)
    food_pk = store.add("ZTAG", "category", ZNAME="Food", ZTYPE=1)
    for currency, amount in (("ISK", 1000), ("USD", -50)):
        txn_pk = store.txn(
            "2026-01-10", amount, ZACCOUNT=store.account(currency, currency)
        )
        store.add(
            "ZCASHFLOWTRANSACTIONENTRY",
            ZPARENT=txn_pk,
            ZAMOUNT=amount,
            ZCATEGORYTAG=food_pk if amount < 0 else None,
        )
    store.add(
        "ZFOREXQUOTE",
        ZFROMCURRENCY="ISK",
        ZTOCURRENCY=base_currency,
        ZQUOTEDATE=to_stored_seconds("2026-06-01"),
        ZEXCHANGERATE=spot_rate,
    )
    return store.content()


def test_reports_use_per_owner_base_currency_and_spot_rates(
    spark, books, run, tmp_path
):
    books.rate("EUR", "2026-01-01", 1.25)
    for name, base_currency, spot_rate in (
        ("ann", "EUR", 0.2),
        ("bob", "EUR", 0.3),
        ("cy", "USD", None),
    ):
        books.upload(name, _build_foreign_currency_store(base_currency, spot_rate))
    assert sorted(run(snapshots.store_reports, output_dir=tmp_path / "out")) == [
        ("ann", "EUR", 200, -40, 160, None, 40, 0),
        ("bob", "EUR", 300, -40, 260, None, 40, 0),
        ("cy", "USD", None, -50, -50, None, 50, 1),
    ]
    warnings = index_by_key(
        spark.read.parquet(f"{tmp_path}/out/rate_warnings").collect(),
        "store_name",
        "warning",
    )
    assert warnings == {
        "ann": "only a spot rate",
        "bob": "only a spot rate",
        "cy": "no rate",
    }
    first_row = spark.read.parquet(f"{tmp_path}/out/net_worth_by_type").first()
    assert (first_row.store_name, first_row.type_rank) == ("ann", 0)
    assert (first_row.base_currency, first_row.period_end) == ("EUR", date(2026, 6, 15))


def test_per_book_exchange_matches_single_book_conversion(spark, messy_dir):
    ledger = Ledger.open(spark, messy_dir)
    exchange = PerBookExchange.of(ledger)
    all_rows = converted_lines(exchange.applied_to(ledger))[
        "line_id", "book_id", "fx_rate", "amount_base"
    ].collect()
    for book_id, base_currency in exchange.bases.filter(
        "base_currency = upper(base_currency)"
    ).collect():
        single_book_ledger = ledger.with_tables(
            books=ledger.table("books").filter(f"book_id = {book_id}")
        )
        lines_df = converted_lines(
            single_book_ledger.with_params(base=base_currency, spot_rates=True)
        )
        expected = lines_df["line_id", "book_id", "fx_rate", "amount_base"].collect()
        assert_same_rows((row for row in all_rows if row.book_id == book_id), expected)


def test_restatement_matches_reports_run_with_refreshed_rates(
    spark, sample_dir, tmp_path
):
    result = rates.rate_refresh_restatement(
        spark, sample_dir, output_dir=tmp_path
    ).collect()
    amounts = {}
    for phase, params in (
        ("before", Params()),
        ("after", Params(rate_table=f"{tmp_path}/rate_table")),
    ):
        net_worth_rows = (
            net_worth.net_worth_by_type(spark, sample_dir, params)
            .filter("type_rank = 3")
            .collect()
        )
        assert index_by_key(result, "book_id", f"net_worth_{phase}") == index_by_key(
            net_worth_rows, "book_id", "total_base"
        )
        spending_df = spending.spending_by_category(spark, sample_dir, params)
        spending_by_book = dict(
            spending_df.groupBy("book_id").sum("spent_base").collect()
        )
        lines_df = views.lines_in_base(spark, sample_dir, params)
        amounts[phase] = set(lines_df["line_id", "book_id", "amount_base"].collect())
        unconverted_counts = Counter(
            line.book_id for line in amounts[phase] if line.amount_base is None
        )
        for row in result:
            assert row[f"spent_{phase}"] == spending_by_book.get(row.book_id)
            assert row[f"unconverted_{phase}"] == unconverted_counts[row.book_id]
    changed_counts = Counter(
        line.book_id for line in amounts["after"] - amounts["before"]
    )
    assert (
        changed_counts
        and +Counter(index_by_key(result, "book_id", "lines_changed")) == changed_counts
    )
    assert sum(row.lines for row in result) == len(amounts["before"])
