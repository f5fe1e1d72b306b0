"""Shared Spark session and test data fixtures."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from daybook import build_session
from tests.builders import BooksBuilder
from tests.messy_books import generate_messy_books


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a Spark session with a large UTC offset to expose any dependence on the session time zone."""
    spark_conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # Test queries are too short to benefit from the JVM's optimising JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.driver.memory": "6g",
        "spark.sql.session.timeZone": "Pacific/Auckland",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to the sample dataset of about fifty realistically sized books."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("set TEST_DATA_DIR to the folder that holds the sample data")
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def messy_dir(spark, tmp_path_factory) -> str:
    """Write a few books with many nulls, ties, dangling foreign keys and boundary values."""
    return generate_messy_books(seed=7).write(tmp_path_factory.mktemp("messy"))


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    """Write a dataset in which every table is empty."""
    return BooksBuilder().write(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def books() -> BooksBuilder:
    """Return a builder seeded with one book, a USD account, an expense category and a payee, each with id 1."""
    builder = BooksBuilder()
    builder.book()
    builder.account("Checking")
    builder.category("Food")
    builder.payee("Shop")
    return builder


@pytest.fixture
def run(spark, books, tmp_path):
    """Return a function that runs a job on the test's ``books`` and collects its rows."""

    def run_job(job, **options):
        return job(spark, books.write(tmp_path / "data"), **options).collect()

    return run_job
