"""Tests that jobs reuse rows across steps instead of rescanning the raw tables."""

from __future__ import annotations

import logging
import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from daybook import Ledger
from daybook.functions.money import cast_decimals_to_double
from daybook.model import catalog
from daybook.operators import parts
from daybook.plans import quality, streams
from daybook.reports.health import HealthCheckError
from tests.builders import write_rows
from tests.comparing import assert_same_rows, settings, run_reference_sql


@pytest.fixture(autouse=True)
def large_ledger(spark, monkeypatch):
    monkeypatch.setattr(parts, "PART_BYTES", 1024)
    monkeypatch.setattr(parts, "RUN_BITS", 3)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "800"}):
        yield


@pytest.fixture
def sources(monkeypatch) -> list[str]:
    """Record the tables and other sources in each write's optimized plan, one entry per occurrence."""
    source_names = []

    def track_sources(write):
        def wrapper(writer, *args, **options):
            leaves = writer._df._jdf.queryExecution().optimizedPlan().collectLeaves()
            source_names.extend(
                [_scanned_table_name(leaves.apply(i)) for i in range(leaves.size())]
            )
            return write(writer, *args, **options)

        return wrapper

    for name in ("parquet", "save"):
        monkeypatch.setattr(
            DataFrameWriter, name, track_sources(getattr(DataFrameWriter, name))
        )
    return source_names


def _scanned_table_name(leaf) -> str:
    if leaf.nodeName() != "LogicalRelation":
        return leaf.nodeName()
    return re.sub(
        r".*/|\.parquet$", "", leaf.relation().location().rootPaths().head().toString()
    )


def test_micro_batch_of_messy_lines_is_cached_with_transactions_then_unpersisted(
    spark, messy_dir, tmp_path, sources
):
    rows = pq.read_table(f"{messy_dir}/split_lines.parquet").to_pylist()
    orphan_rows = [{**row, "txn_id": None} for row in rows[:5]]
    for batch_index, batch in enumerate((rows, orphan_rows, [])):
        write_rows("split_lines", batch, tmp_path / f"{batch_index}.parquet")
    spark.catalog.clearCache()
    result = streams.stream_monthly_spending(
        spark, messy_dir, landing_dir=tmp_path, batch_bytes=1
    ).collect()
    assert_same_rows(result, run_reference_sql(messy_dir, "stream_monthly_spending"))
    assert "InMemoryRelation" in sources and "txns" not in sources
    assert spark._jsparkSession.sharedState().cacheManager().isEmpty()


@pytest.mark.parametrize("how", ["inner", "left"])
def test_partitioned_lookup_matches_join_for_null_missing_and_duplicate_keys(
    spark, how
):
    key_exprs = (
        "nullif(pmod(hash(id), 20), 3) AS one",
        "nullif(pmod(hash(-id), 30), 5) AS other",
    )
    df = spark.range(-200, 200).selectExpr(
        "if(id % 50 = 0, NULL, id div 2) AS id", *key_exprs
    )
    id_partitioner = parts.Parts(5, parts.id_block_expr("id"), df)
    lookup_partitioner = id_partitioner.asked_by(
        id_partitioner.requests("id", "one", "other")
    )
    for key in ("one", "other"):
        lookup_df = spark.range(25).selectExpr(
            f"nullif(id % 15, 4) AS {key}", "id AS value"
        )
        expected_df = df.join(lookup_df, key, how)
        actual_df = lookup_partitioner.look_up(
            lookup_partitioner.deal(df), lookup_df, key, how
        )
        assert_same_rows(
            actual_df[expected_df.columns].collect(), expected_df.collect()
        )


def test_published_views_share_transaction_scans(spark, messy_dir, tmp_path, sources):
    tables = catalog.publish_views(Ledger.open(spark, messy_dir), str(tmp_path))
    # The monthly balances plan references the transactions twice, but reuses the scan.
    assert sources.count("txns") <= 7
    for name in (
        "ledger_transactions",
        "ledger_lines",
        "investment_transactions",
        "scheduled_entries",
    ):
        assert_same_rows(
            cast_decimals_to_double(tables[name]).collect(),
            run_reference_sql(messy_dir, name),
        )


def test_health_check_runs_all_views_with_shared_scans(
    spark, messy_dir, sources, caplog
):
    with caplog.at_level(logging.INFO, "daybook.reports.health"):
        assert_same_rows(
            quality.book_doctor(spark, messy_dir).collect(),
            run_reference_sql(messy_dir, "book_doctor"),
        )
    assert sources.count("txns") <= 8 and sources.count("security_quotes") == 2
    row_counts = dict(
        record.args
        for record in caplog.records
        if record.name == "daybook.reports.health"
    )
    assert row_counts.keys() == catalog.VIEWS.keys()
    assert (
        row_counts["ledger_lines"]
        == row_counts["lines_in_base"]
        == len(run_reference_sql(messy_dir, "lines_in_base"))
    )


def test_health_check_distinguishes_line_views_with_nulls_and_duplicates(
    spark, books, run, tmp_path
):
    books.entry("2026-01-01", None, payee_id=1)
    books.rows["split_lines"][0]["transfer_ref"] = "Checking"
    books.rows["split_lines"] *= 2
    books.rows["payees"] *= 3
    assert [row.lines_without_rate for row in run(quality.book_doctor)] == [2]

    # Simulate a type mismatch in a column that only one of the two views reads.
    path = tmp_path / "data" / "split_lines.parquet"
    pruned_table = pq.read_table(path).drop_columns("external_no")
    pq.write_table(
        pruned_table.append_column("external_no", pa.array(["a", "b"])), path
    )
    with pytest.raises(HealthCheckError, match="view ledger_lines failed") as exc_info:
        quality.book_doctor(spark, str(path.parent))
    assert "view lines_in_base" not in str(exc_info.value)
