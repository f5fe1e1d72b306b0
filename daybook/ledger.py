"""Access to the raw tables of many books, together with the run parameters."""

from __future__ import annotations

import functools
from collections.abc import Callable, Mapping
from dataclasses import replace
from typing import Any, TypeVar

from pyspark.sql import DataFrame, SparkSession

from daybook.params import DEFAULTS, Params
from daybook.sources.storage import write_tables
from daybook.sources.tables import read_table

View = TypeVar("View")


class Ledger:
    """Raw tables and run parameters, used as the input to every view and report.

    Tables are loaded lazily, so a job needs only the tables it reads. ``loader`` maps a table name
    to a DataFrame; pass ``spark.table`` to use catalog tables. Overriding tables or parameters gives
    a ledger that rebuilds all views, including materialized ones, since they may be stale.
    """

    def __init__(
        self, loader: Callable[[str], DataFrame], params: Params = DEFAULTS
    ) -> None:
        self.params = params
        self._load = functools.cache(loader)
        self._given: dict[Callable, Any] = {}
        self._views: dict[Callable, Any] = {}

    @classmethod
    def open(
        cls, spark: SparkSession, data_dir: str, params: Params = DEFAULTS
    ) -> Ledger:
        """Create a ledger from the ``<table>.parquet`` files or directories in ``data_dir``."""
        return cls(functools.partial(read_table, spark, data_dir), params)

    @classmethod
    def of(cls, tables: Mapping[str, DataFrame], params: Params = DEFAULTS) -> Ledger:
        """Create a ledger from existing DataFrames, keyed by table name."""
        return cls(tables.__getitem__, params)

    def table(self, name: str) -> DataFrame:
        """Return a raw table, including soft-deleted rows."""
        return self._load(name)

    def live(self, name: str) -> DataFrame:
        """Return a raw table, excluding soft-deleted rows and rows with a null ``deletion_count``."""
        return self.table(name).filter("deletion_count = 0")

    def with_tables(self, **tables: DataFrame) -> Ledger:
        """Return a new ledger with the given tables overridden, for example by streaming DataFrames."""
        return Ledger(
            lambda name: tables[name] if name in tables else self.table(name),
            self.params,
        )

    def with_params(self, **overrides) -> Ledger:
        """Return a new ledger with the same tables and updated parameters, leaving this one unchanged."""
        return Ledger(self.table, replace(self.params, **overrides))

    def derived(self, build: Callable[[Ledger], View]) -> View:
        """Return ``build(self)``, memoized per ledger."""
        if build not in self._views:
            self._views[build] = (
                self._given[build] if build in self._given else build(self)
            )
        return self._views[build]

    def with_views(self, views: Mapping[Callable[[Ledger], View], View]) -> Ledger:
        """Return a new ledger that uses precomputed views, such as previously materialized tables."""
        ledger = Ledger(self.table, self.params)
        ledger._given = self._given | {
            build.__wrapped__: df for build, df in views.items()
        }
        return ledger

    def storing(self, output_dir: str, *views: Callable[[Ledger], DataFrame]) -> Ledger:
        """Eagerly materialize views under ``<output_dir>/_views`` and return a ledger that reads them.

        Use this when several jobs would otherwise repeat the same large join. Unlike cached data,
        the tables survive executor loss and give Spark accurate size statistics.
        """
        materialized = write_tables(
            {build.__name__: build(self) for build in views}, f"{output_dir}/_views"
        )
        return self.with_views({build: materialized[build.__name__] for build in views})


def view(build: Callable[[Ledger], View]) -> Callable[[Ledger], View]:
    """Decorate a function as a view, so its query plan is built once per ledger and shared by all callers."""

    @functools.wraps(build)
    def wrapper(ledger: Ledger) -> View:
        return ledger.derived(build)

    return wrapper
