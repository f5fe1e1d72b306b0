"""Tests that streaming results match batch results regardless of arrival order or interruptions."""

from __future__ import annotations

import random
import shutil
from dataclasses import replace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from daybook import Ledger, Params
from daybook.plans import streams
from daybook.snapshots.loading import quarantine
from daybook.streaming import live_tables
from daybook.streaming.inputs import read_table_stream
from tests.builders import write_rows
from tests.comparing import assert_same_rows, run_reference_sql
from tests.snapshot_reading import ExpectedSnapshotResults

# Maps each job to its source table and a factory that takes the stream, a ledger and an output folder.
JOBS = {
    "stream_latest_quotes": (
        "security_quotes",
        lambda df, _, folder: live_tables.latest_prices(df, folder),
    ),
    "stream_rate_upsert": (
        "rate_feeds",
        lambda df, _, folder: live_tables.provider_rates(df, Params(), folder),
    ),
    "stream_monthly_spending": ("split_lines", live_tables.monthly_spending),
    "stream_account_balances": ("txns", live_tables.account_balances),
    "stream_duplicate_alerts": ("txns", live_tables.duplicate_alerts),
    "stream_store_refresh": (
        "store_files",
        lambda df, _, folder: live_tables.store_balances(df, Params(), folder),
    ),
}


@pytest.mark.parametrize("name", JOBS)
def test_stream_recovers_from_mid_batch_failure_without_loss_or_duplicates(
    spark, sample_dir, messy_dir, tmp_path, name
):
    table, job_factory = JOBS[name]
    data_dir = sample_dir if table == "store_files" else messy_dir
    rows = pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()
    random.Random(3).shuffle(rows)

    def create_job() -> live_tables.LiveTable:
        stream_df = read_table_stream(
            spark, str(tmp_path / "landing"), table, batch_bytes=1
        )
        return job_factory(
            stream_df, Ledger.open(spark, data_dir), str(tmp_path / "job")
        )

    for file_index in (0, 1):
        write_rows(
            table, rows[file_index::3], tmp_path / "landing" / f"{file_index}.parquet"
        )
    first_job = create_job()

    def apply_then_fail(batch_df, batch_id):
        first_job.apply(batch_df, batch_id)
        if batch_id == 1:
            raise InterruptedError("stopped before the batch was recorded as done")

    with pytest.raises(StreamingQueryException, match="stopped before"):
        replace(first_job, apply=apply_then_fail).catch_up()
    write_rows(table, rows[2::3], tmp_path / "landing" / "2.parquet")
    result = create_job().catch_up().drop("month_no").collect()

    if table == "store_files":
        reference = ExpectedSnapshotResults(data_dir)
        assert_same_rows(result, reference.stream_store_refresh())
        rejected = [
            (file.id, file.verdict)
            for file in reference.files
            if file.verdict != "accepted"
        ]
        assert_same_rows(
            quarantine(spark, str(tmp_path / "job"))
            .read()["file_id", "verdict"]
            .collect(),
            rejected,
        )
    else:
        assert_same_rows(result, run_reference_sql(data_dir, name))


@pytest.mark.parametrize("name", JOBS)
def test_rerun_ingests_files_appended_to_single_file_table(
    spark, sample_dir, messy_dir, tmp_path, name
):
    table, job = JOBS[name][0], getattr(streams, name)
    source_dir = sample_dir if table == "store_files" else messy_dir
    rows = pq.read_table(f"{source_dir}/{table}.parquet").to_pylist()
    data_dir = shutil.copytree(
        messy_dir, tmp_path / "data", ignore=shutil.ignore_patterns(f"{table}.parquet")
    )
    for file_index in (0, 1):
        write_rows(
            table,
            rows[file_index::2],
            data_dir / f"{table}.parquet" / f"{file_index}.parquet",
        )
        result = job(spark, str(data_dir), output_dir=tmp_path / "job").collect()
    expected = (
        ExpectedSnapshotResults(source_dir).stream_store_refresh()
        if table == "store_files"
        else run_reference_sql(source_dir, name)
    )
    assert_same_rows(result, expected)


def test_micro_batches_respect_byte_limit_and_rerun_adds_no_commits(
    spark, messy_dir, tmp_path
):
    quotes = pq.read_table(f"{messy_dir}/security_quotes.parquet").to_pylist()
    for file_index in range(5):
        write_rows(
            "security_quotes",
            quotes[file_index::5],
            tmp_path / "landing" / f"{file_index}.parquet",
        )
    two_file_byte_limit = int(2.5 * (tmp_path / "landing" / "0.parquet").stat().st_size)
    for _ in range(2):
        latest_df = streams.stream_latest_quotes(
            spark, "", tmp_path / "job", tmp_path / "landing", two_file_byte_limit
        )
        assert_same_rows(
            latest_df.collect(), run_reference_sql(messy_dir, "stream_latest_quotes")
        )
        assert sorted(
            path.name for path in (tmp_path / "job/progress/commits").glob("[0-9]*")
        ) == ["0", "1", "2"]
