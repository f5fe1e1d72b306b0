"""Check that a large ledger is shuffled only once, however many lookup tables are too large to broadcast."""

from __future__ import annotations

import io
import re
from contextlib import redirect_stdout
from datetime import date

import pyarrow.parquet as pq
import pytest

from daybook import Ledger
from daybook.learning.categories import select_lines_to_score
from daybook.model.lines import period_lines
from daybook.operators import parts
from daybook.plans import quality, streams, views
from daybook.sources.storage import write_table
from daybook.streaming import live_tables
from tests.builders import write_rows
from tests.comparing import assert_same_rows, settings, run_reference_sql


@pytest.fixture(autouse=True)
def large_ledger(spark, monkeypatch):
    monkeypatch.setattr(parts, "PART_BYTES", 4096)
    monkeypatch.setattr(parts, "RUN_BITS", 3)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


def _explain_plan(df) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def _count_shuffles_with_columns(df, *columns: str) -> int:
    exchange_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", _explain_plan(df))
    return sum(
        set(columns) <= set(re.findall(r"(\w+)#", input_columns))
        for input_columns in exchange_inputs
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_partitioned_lookup_matches_join_for_scattered_null_missing_and_duplicate_keys(
    spark, how
):
    facts_df = spark.range(-200, 200).selectExpr(
        "nullif(id div 2, 7) AS id", "nullif(pmod(hash(id), 20), 3) AS key"
    )
    lookup_df = spark.range(25).selectExpr(
        "nullif(int(id % 15), 4) AS key", "id AS value"
    )
    partitioner = parts.Parts(5, parts.id_block_expr("id"), facts_df)
    actual_df = partitioner.look_up(partitioner.deal(facts_df), lookup_df, "key", how)
    assert_same_rows(
        actual_df["key", "id", "value"].collect(),
        facts_df.join(lookup_df, "key", how).collect(),
    )


def test_transactions_join_accounts_and_payees_in_one_shuffle(spark, messy_dir):
    df = views.ledger_transactions(spark, messy_dir)
    assert _count_shuffles_with_columns(df, "check_number") == 1
    assert_same_rows(df.collect(), run_reference_sql(messy_dir, "ledger_transactions"))


def _check_stream_and_get_plan(
    spark, monkeypatch, job, table: str, data_dir: str, landing_dir
) -> str:
    """Run a stream in two micro-batches with small prefilters, check its result, and return the second batch's plan."""
    rows = pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()
    plans = []
    for batch_index in (0, 1):
        write_rows(table, rows[batch_index::2], landing_dir / f"{batch_index}.parquet")
    monkeypatch.setattr(
        live_tables,
        "write_table",
        lambda df, *args: plans.append(_explain_plan(df)) or write_table(df, *args),
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "800"}):
        result = job(spark, data_dir, landing_dir=landing_dir, batch_bytes=1).collect()
    assert_same_rows(result, run_reference_sql(data_dir, job.__name__))
    return plans[-1]


def test_transaction_batch_prefilters_payees_and_existing_groups(
    spark, monkeypatch, messy_dir, tmp_path
):
    plan = _check_stream_and_get_plan(
        spark, monkeypatch, streams.stream_duplicate_alerts, "txns", messy_dir, tmp_path
    )
    assert "xxhash64(payee_id" in plan and re.search(
        r"xxhash64\(account_id\S+ txn_date\S+ amount", plan
    )


def test_trades_are_prefiltered_at_scan_when_books_exceed_broadcast_threshold(
    spark, messy_dir
):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "800"}):
        df = views.investment_transactions(spark, messy_dir)
        assert re.search(r"xxhash64\(book_id\S+ cast\(entity_no", _explain_plan(df))
        assert_same_rows(
            df.collect(), run_reference_sql(messy_dir, "investment_transactions")
        )


def test_bank_details_are_decoded_before_shuffle(spark, messy_dir):
    df = views.ledger_transactions(spark, messy_dir)
    assert (
        _count_shuffles_with_columns(df, "bank_record_id")
        == _count_shuffles_with_columns(df, "posted_secs")
        == 0
    )


def test_transfer_matching_does_not_shuffle_candidate_lines(spark, messy_dir):
    df = quality.suggest_transfer_matches(spark, messy_dir)
    assert _count_shuffles_with_columns(df, "first_id") == 0
    assert_same_rows(
        df.collect(), run_reference_sql(messy_dir, "suggest_transfer_matches")
    )


def test_select_lines_to_score_shuffles_lines_once(spark, monkeypatch, messy_dir):
    partitioned_df = select_lines_to_score(
        Ledger.open(spark, messy_dir), date(2026, 3, 15)
    )
    monkeypatch.setattr(parts, "PART_BYTES", 2**30)
    baseline_df = select_lines_to_score(
        Ledger.open(spark, messy_dir), date(2026, 3, 15)
    )
    assert (
        _count_shuffles_with_columns(partitioned_df, "line_id")
        == 1
        < _count_shuffles_with_columns(baseline_df, "line_id")
    )
    assert_same_rows(
        partitioned_df[baseline_df.columns].collect(), baseline_df.collect()
    )


def test_line_batch_prefilters_transactions_accounts_and_categories(
    spark, monkeypatch, messy_dir, tmp_path
):
    plan = _check_stream_and_get_plan(
        spark,
        monkeypatch,
        streams.stream_monthly_spending,
        "split_lines",
        messy_dir,
        tmp_path,
    )
    assert all(
        f"xxhash64({key}" in plan for key in ("txn_id", "account_id", "category_id")
    )


def test_digest_input_lines_are_shuffled_once(spark, messy_dir):
    assert (
        _count_shuffles_with_columns(
            period_lines(Ledger.open(spark, messy_dir)), "line_id"
        )
        == 1
    )
    summary_df = quality.quality_summary(spark, messy_dir)
    assert _count_shuffles_with_columns(summary_df, "transfer_ref", "account_id") == 0
    assert_same_rows(
        summary_df.collect(), run_reference_sql(messy_dir, "quality_summary")
    )


def test_lines_are_enriched_and_converted_in_one_shuffle(spark, messy_dir):
    df = views.lines_in_base(spark, messy_dir)
    assert _count_shuffles_with_columns(df, "line_id") == 1
    assert_same_rows(df.collect(), run_reference_sql(messy_dir, "lines_in_base"))


def test_wide_lines_are_not_shuffled_after_joining_transactions(spark, messy_dir):
    df = views.ledger_lines(spark, messy_dir)
    assert _count_shuffles_with_columns(df, "line_id", "txn_date") == 0
    assert_same_rows(df.collect(), run_reference_sql(messy_dir, "ledger_lines"))
