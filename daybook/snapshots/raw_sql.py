"""Run SQL on the raw tables of each store's latest snapshot, using the schemas that the files declare.

Only tables referenced by the query are unpacked. A file contributes no rows for a missing table, and nulls for a
missing column. For identifiers starting with Z, the prefix of all raw names, this applies even if no file
contains the table or column. Timestamps are read as ``TIMESTAMP_NTZ`` in UTC, with second precision.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from daybook.functions.dates import EPOCH
from daybook.model.catalog import execute_query, extract_identifiers
from daybook.params import Params
from daybook.sources.snapshots import RawTables, each_once, get_latest_files
from daybook.sources.sqlite_file import COLUMN_LIST

# Match declared column types by substring, like SQLite's type affinity rules. Any other type is numeric.
SQLITE_TYPE_MAP = {
    "NULL": "absent",
    "INT": "bigint",
    "TIMESTAMP": "time",
    "CHAR": "string",
    "CLOB": "string",
    "TEXT": "string",
    "BLOB": "binary",
}
# When files declare different types for a column, widen to the one listed later, which can hold both.
TYPE_WIDENING_ORDER = ("absent", "bigint", "double", "time", "string", "binary")
# Timestamps at least this far from the epoch (about 3,000 years) are invalid and read as null.
MAX_SECONDS = 10**11


def run_sql(files: DataFrame, query: str, params: Params, folder: str) -> DataFrame:
    """Run a query on each store's latest accepted file. Every table also has a ``store_name`` column."""
    identifiers = {name.upper() for name in extract_identifiers(query)}
    metadata_layout = {
        COLUMN_LIST: "table_name string, column_name string, declared string"
    }
    metadata = RawTables.unpack(each_once(files), f"{folder}/examined", metadata_layout)
    latest_files = get_latest_files(metadata.accepted())
    schemas = _infer_column_types(
        metadata.table(COLUMN_LIST).join(latest_files, "file_id", "left_semi"),
        identifiers,
    )

    layout = {
        table: _build_ddl(column_types) for table, column_types in schemas.items()
    }
    raw = RawTables.unpack(
        each_once(files, only=latest_files), f"{folder}/unpacked", layout
    )
    stores = raw.accepted().select("file_id", "store_name")
    raw_names = sorted(name for name in identifiers if name.startswith("Z"))
    unknown_names = [
        name
        for name in raw_names
        if not any(name in known_names for known_names in (schemas, *schemas.values()))
    ]

    def build_view(table: str) -> DataFrame:
        if table not in schemas:
            return stores.limit(0).selectExpr(
                "store_name", *(_column_read_expr(name, "absent") for name in raw_names)
            )
        column_types = schemas[table] | dict.fromkeys(unknown_names, "absent")
        return (
            raw.table(table)
            .join(stores, "file_id")
            .selectExpr(
                "store_name",
                *map(_column_read_expr, column_types, column_types.values()),
            )
        )

    return execute_query(
        files.sparkSession,
        query,
        {table: build_view(table) for table in {*schemas, *raw_names}},
        params,
    )


def _infer_column_types(
    columns: DataFrame, table_names: Collection[str]
) -> dict[str, dict[str, str]]:
    """Infer the given tables' column types. The collected row count grows with format versions, not with files."""
    valid_columns = columns.filter(
        col("table_name").isin(*table_names) & col("column_name").rlike(r"\A\w+\z")
    )
    schemas = defaultdict(dict)
    for table, column, declared_type in sorted(
        valid_columns.drop("file_id").distinct().collect()
    ):
        kind = next(
            (
                kind
                for substring, kind in SQLITE_TYPE_MAP.items()
                if substring in declared_type
            ),
            "double",
        )
        schemas[table][column] = max(
            kind, schemas[table].get(column, kind), key=TYPE_WIDENING_ORDER.index
        )
    return dict(schemas)


def _build_ddl(column_types: Mapping[str, str]) -> str:
    return ", ".join(
        f"`{column}` {'double' if kind in ('absent', 'time') else kind}"
        for column, kind in column_types.items()
    )


def _column_read_expr(column: str, kind: str) -> str:
    if kind == "absent":
        return f"NULL AS `{column}`"
    if kind == "time":
        timestamp_expr = (
            f"TIMESTAMP_NTZ '{EPOCH}' + floor(`{column}`) * INTERVAL 1 SECOND"
        )
        return (
            f"if(abs(`{column}`) < {MAX_SECONDS}, {timestamp_expr}, NULL) AS `{column}`"
        )
    return f"`{column}`"
