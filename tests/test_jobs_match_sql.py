"""Check that every job with a reference SQL query returns exactly the same rows as that query."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from daybook.plans import discover_jobs, sql
from tests.comparing import assert_same_rows, settings, run_reference_sql

JOBS = discover_jobs()
JOBS_WITH_SQL = [name for name in JOBS if sql.has_statement(name)]

# Disable auto-broadcast for the messy dataset to exercise the shuffle joins a large ledger would use.
SPARK_CONF_BY_DATASET = {
    "sample_dir": {},
    "messy_dir": {"spark.sql.autoBroadcastJoinThreshold": "-1"},
    "empty_dir": {},
}


@pytest.fixture(scope="module", params=SPARK_CONF_BY_DATASET)
def started(request, spark):
    """Submit the selected jobs to a thread pool and yield the data directory and futures keyed by job name."""
    data_dir = request.getfixturevalue(request.param)
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "started" in item.fixturenames
    ]
    with settings(spark, SPARK_CONF_BY_DATASET[request.param]), ThreadPoolExecutor(
        4
    ) as pool:
        futures = {
            case["name"]: pool.submit(
                lambda job: job(spark, data_dir).collect(), JOBS[case["name"]]
            )
            for case in selected_cases
            if case["started"] == request.param
        }
        yield data_dir, futures
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(started, empty_dir, name):
    data_dir, futures = started
    rows = futures[name].result()
    expected = run_reference_sql(data_dir, name)
    assert_same_rows(rows, expected)
    if data_dir != empty_dir:
        assert rows, "two empty results prove nothing"
        assert [*rows[0].asDict()] == [*expected[0].asDict()]


@pytest.mark.parametrize("name", [name for name in JOBS if name not in JOBS_WITH_SQL])
def test_job_without_reference_sql_returns_no_rows_for_empty_tables(
    spark, empty_dir, name
):
    assert JOBS[name](spark, empty_dir).collect() == []
