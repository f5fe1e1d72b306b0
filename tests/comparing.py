"""Helpers for comparing results and querying raw tables with DuckDB."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping
from contextlib import closing, contextmanager
from decimal import Decimal

import duckdb
from pyspark.sql import Row, SparkSession

from daybook.plans import sql
from daybook.sources.tables import SCHEMAS, table_path


def run_reference_sql(
    data_dir: str, job_name: str, query: str = "FROM stated"
) -> list[Row]:
    """Return the rows of a job's reference SQL, or of a query that selects from it as the CTE ``stated``."""
    with closing(duckdb.connect()) as connection:
        for table in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{table_path(data_dir, table)}'"
            )
        result = connection.execute(
            f"WITH stated AS ({sql.statement(job_name)}) {query}"
        )
        row_factory = Row(*(column[0] for column in result.description))
        return [row_factory(*values) for values in result.fetchall()]


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows by their non-float values first, so floating-point error cannot change the order."""

    def sort_key(row: tuple) -> str:
        floats = [round(value, 5) + 0.0 for value in row if isinstance(value, float)]
        return repr([value for value in row if not isinstance(value, float)] + floats)

    return sorted(
        (tuple(float(v) if isinstance(v, Decimal) else v for v in row) for row in rows),
        key=sort_key,
    )


def _values_match(actual, expected) -> bool:
    both_floats = isinstance(actual, float) and isinstance(expected, float)
    return (
        math.isclose(actual, expected, rel_tol=1e-14, abs_tol=1e-11)
        if both_floats
        else actual == expected
    )


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that the rows are equal as multisets, comparing floats with a small tolerance."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows where {len(expected)} were expected"
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert all(
            _values_match(*pair) for pair in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} is not {expected_row}"


def index_by_key(rows: Iterable[Row], key: str, *columns: str) -> dict:
    """Map each row's unique key to its value in one column, or to a tuple of values for several columns."""
    rows = [*rows]
    values = {
        row[key]: (
            tuple(row[name] for name in columns) if columns[1:] else row[columns[0]]
        )
        for row in rows
    }
    assert len(values) == len(rows), f"{key} repeats"
    return values


@contextmanager
def settings(spark: SparkSession, changes: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_values = {name: spark.conf.get(name) for name in changes}
    try:
        for name, value in changes.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(name, value)
