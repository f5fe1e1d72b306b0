"""Query plan tests for large ledgers, where tables that grow with the data cannot be broadcast."""

from __future__ import annotations

import inspect
import re

import pytest

from daybook import Ledger
from daybook.model.lines import posted_lines
from daybook.operators.joins import (
    is_broadcastable,
    apply_bloom_filter,
    allow_skew_split,
    estimate_size_bytes,
)
from daybook.plans import discover_jobs, views
from daybook.rates import convert
from daybook.sources.bucketing import bucket_by_transaction
from daybook.sources.snapshots import each_once
from daybook.sources.tables import read_table
from tests.comparing import assert_same_rows, settings, run_reference_sql

REPORTS = [
    name
    for name, job in discover_jobs().items()
    if "output_dir" not in inspect.signature(job).parameters
]

# Lower the skew thresholds so that a few kilobytes are enough to make a hot key.
AGGRESSIVE_SKEW_JOIN_CONF = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "2k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k",
}


@pytest.fixture(scope="module", autouse=True)
def large_ledger_settings(spark):
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "9999",
        },
    ):
        yield


def _executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", REPORTS)
def test_reports_stay_in_jvm_and_broadcast_only_rates(spark, messy_dir, name):
    plan = _executed_plan(discover_jobs()[name](spark, messy_dir))
    assert not re.search(
        "Cartesian|NestedLoop|Python|Arrow|Pandas|rangepartitioning", plan
    )
    assert all(
        "currency" in join for join in re.findall(r"BroadcastHashJoin \[.*?\]", plan)
    )
    assert not re.search(r"Window .*\n(.*Sort .*\n)?.*SinglePartition", plan)


@pytest.mark.parametrize(
    ("name", "table", "most"),
    [
        ("quality_summary", "txns", 4),
        ("quality_summary", "split_lines", 2),
        ("net_worth_history", "txns", 1),
        ("monthly_balances", "txns", 1),
        ("security_return", "txns", 1),
        ("ledger_lines", "split_lines", 3),
        ("top_categories_with_remainder", "split_lines", 1),
        ("suggest_transfer_matches", "split_lines", 3),
    ],
)
def test_fact_table_scan_count_is_bounded(spark, messy_dir, name, table, most):
    df = discover_jobs()[name](spark, messy_dir)
    df.collect()
    final_plan = _executed_plan(df).rpartition("\n+- == Initial Plan ==")[0]
    assert 0 < len(re.findall(rf"FileScan .*/{table}\.parquet", final_plan)) <= most


def test_deduplication_avoids_shuffling_unique_files_and_scanning_skipped_files(
    spark, books, tmp_path
):
    for name in "abc":
        books.upload(name, b"any content")
    files_df = read_table(spark, books.write(tmp_path), "store_files")
    plan = _executed_plan(each_once(files_df, skip=files_df.where("file_id = 1")))
    plan_above_content_scan = re.split(r"FileScan parquet \[[^]]*content", plan)[0]
    assert "BroadcastHashJoin" in plan_above_content_scan and not re.search(
        "Sort|Exchange", plan_above_content_scan
    )
    assert "FileScan" not in _executed_plan(each_once(files_df, skip=files_df))


@pytest.mark.parametrize("name", ["spending_by_category", "adhoc_ledger_sql"])
def test_scans_use_date_filter_pushdown_and_column_pruning(spark, messy_dir, name):
    scans = [
        line
        for line in _executed_plan(discover_jobs()[name](spark, messy_dir)).splitlines()
        if "FileScan" in line
    ]
    (txns_scan,) = (scan for scan in scans if "txns.parquet" in scan)
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(entered_secs.*LessThan\(entered_secs",
        txns_scan,
    )
    assert not any("note" in scan or "payees.parquet" in scan for scan in scans)


@pytest.mark.parametrize(
    "name", ["largest_expenses", "top_payees", "price_increases", "recent_trades"]
)
def test_top_k_limit_is_applied_before_shuffle(spark, messy_dir, name):
    assert re.search(
        r"WindowGroupLimit \[book_id.*Partial",
        _executed_plan(discover_jobs()[name](spark, messy_dir)),
    )


def test_broadcast_check_uses_row_size_not_compressed_file_size(spark, tmp_path):
    path = str(tmp_path / "with space")
    spark.range(0, 50_000, 1, 2).selectExpr("1 AS key", "'same' AS name").write.parquet(
        path
    )
    df = spark.read.parquet(path)
    for threshold, expected in (("1m", False), ("10m", True)):
        with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
            assert (
                is_broadcastable(df, df)
                == is_broadcastable(df, df.where("key = 1"))
                == expected
            )


@pytest.mark.parametrize(("step", "most"), [(100, 1_500), (2, 100_000)])
def test_bloom_filter_has_no_false_negatives_even_when_saturated(spark, step, most):
    df = spark.range(-50_000, 50_000)
    keys_df = spark.range(-50_000, 50_000, step)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "40k"}):
        matched_ids = [
            row.id for row in apply_bloom_filter(df, keys_df, "id").collect()
        ]
    assert (
        set(range(-50_000, 50_000, step)) <= set(matched_ids)
        and len(set(matched_ids)) == len(matched_ids) <= most
    )


def test_trade_lines_are_bloom_filtered_before_shuffle(spark, sample_dir):
    line_bytes = estimate_size_bytes(read_table(spark, sample_dir, "split_lines"))
    with settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": str(line_bytes // 20)}
    ):
        df = views.investment_transactions(spark, sample_dir)
        assert_same_rows(
            df.collect(), run_reference_sql(sample_dir, "investment_transactions")
        )
    final_plan = _executed_plan(df).rpartition("\n+- == Initial Plan ==")[0]
    (join_to_scan_plan,) = re.findall(
        r"BroadcastHashJoin \[pmod\(xxhash64\(txn_id(.*?)/split_lines\.parquet",
        final_plan,
        re.S,
    )
    assert "Exchange" not in join_to_scan_plan
    assert len(re.findall(r"FileScan .*/txns\.parquet", final_plan)) == 1


def test_skewed_partition_is_split_when_joining_to_own_aggregate(spark):
    df = spark.range(0, 30_000, 1, 8).selectExpr(
        "if(id % 3 > 0, 0, id % 100) AS book_id", "id"
    )
    totals_df = df.groupBy("book_id").count()
    baseline_df = df.join(totals_df, "book_id")
    skew_join_df = df.join(allow_skew_split(totals_df, "book_id"), "book_id")
    with settings(spark, AGGRESSIVE_SKEW_JOIN_CONF):
        assert sorted(skew_join_df.collect()) == sorted(baseline_df.collect())
    assert "skew=true" in _executed_plan(skew_join_df)
    assert "skew=true" not in _executed_plan(baseline_df)


@pytest.mark.parametrize(
    "job", [views.lines_in_base, views.lines_in_other_base, views.current_holdings]
)
def test_results_match_reference_when_rates_exceed_broadcast_limit(
    spark, messy_dir, monkeypatch, job
):
    monkeypatch.setattr(convert, "BROADCAST_BYTES", 0)
    df = job(spark, messy_dir)
    assert "Broadcast" not in _executed_plan(df)
    assert_same_rows(df.collect(), run_reference_sql(messy_dir, job.__name__))


def test_bucketed_lines_join_transactions_without_shuffle(spark, messy_dir):
    ledger = Ledger.open(spark, messy_dir)
    baseline_df = posted_lines(ledger)
    bucketed_df = posted_lines(bucket_by_transaction(ledger, "default", buckets=4))
    assert "hashpartitioning(txn_id" in _executed_plan(baseline_df)
    assert "hashpartitioning(txn_id" not in _executed_plan(bucketed_df)
    assert_same_rows(bucketed_df.collect(), baseline_df.collect())
