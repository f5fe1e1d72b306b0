"""Take raw rows out of SQLite files, inside a task. This is the only Python that the ledger jobs run on executors.

The module travels to the executors with the task, so it imports nothing else from the package.
Files are opened as private in-memory copies and only their ordinary tables are read, so an upload
is never changed and none of its views or triggers ever runs.
"""

from __future__ import annotations

import re
import sqlite3
from collections.abc import Collection, Iterable, Iterator, Mapping, Sequence
from contextlib import closing
from typing import NamedTuple

import pyarrow as pa

SQLITE_MAGIC = b"SQLite format 3"
REQUIRED_ENTITIES = {
    "CashFlowTransaction",
    "InvestmentTransaction",
    "CategoryTag",
    "UserTag",
}

ACCEPTED = "accepted"
VERDICTS = "verdicts"
TAG_BRIDGE = "tag_bridge"
# Stands for a table that lists the columns of all others.
COLUMN_LIST = "column_list"

# Stands for the column that numbers the lines for transfers, whose name differs from file to file.
LINE_NUMBER = "line_number"

# The table that links lines to tags has entity numbers in its name and in those of its columns.
BRIDGE_NAME_PATTERN = re.compile(r"Z_\d+USERTAGS")
BRIDGE_COLUMN_SUFFIXES = ("CASHFLOWTRANSACTIONENTRIES", "USERTAGS")

# What a column holds in a file that doesn't have it, where that is not null.
MISSING_COLUMN_DEFAULTS = {"ZEXCLUDEFROMREPORTS": "0"}

ROWS_PER_BATCH = 10_000

# Two header bytes say whether the file uses a write-ahead log, which memory cannot provide.
_JOURNAL_BYTES = slice(18, 20)
_WRITE_AHEAD = b"\x02\x02"
_ROLLBACK = b"\x01\x01"

# The declared type of each column of each table.
Catalog = Mapping[str, Mapping[str, str]]


class ExtractionRequest(NamedTuple):
    """What to take from each file.

    Attributes:
        parts: For each table, the field of ``schema`` that each of its columns fills.
        renumbered: Columns that hold a row's number or a link to one. They get that number's rank in its file
            in its place, or 0 if no row has it, so that any 64-bit number fits a small range.
    """

    parts: Mapping[str, Mapping[str, str]]
    schema: pa.Schema
    renumbered: Collection[str] = ()


def decode_files(
    files: Iterable[pa.RecordBatch], request: ExtractionRequest
) -> Iterator[pa.RecordBatch]:
    """A verdict row for each file, and the wanted tables' rows for each accepted one, in bounded batches.

    Args:
        files: ``file_id``, ``store_name``, ``uploaded_at`` and ``content``.
    """
    pending: dict[str, list[tuple]] = {part: [] for part in request.parts}
    for batch in files:
        for file_id, store_name, uploaded_at, content in zip(
            *batch.columns, strict=True
        ):
            identity = (file_id.as_py(), store_name.as_py(), uploaded_at.as_py())
            image = memoryview(content.as_buffer() or b"").cast("B")
            for part, rows in _iter_file_rows(identity, image, request):
                pending[part] += rows
                if len(pending[part]) >= ROWS_PER_BATCH:
                    yield _build_record_batch(part, pending[part], request)
                    pending[part] = []
    yield from (
        _build_record_batch(part, rows, request)
        for part, rows in pending.items()
        if rows
    )


def _iter_file_rows(
    identity: tuple, content: memoryview, request: ExtractionRequest
) -> Iterator[tuple[str, list]]:
    with closing(sqlite3.connect(":memory:")) as database:
        database.text_factory = lambda raw: raw.decode(errors="replace")
        verdict, catalog = _load_and_validate(database, content)
        bridge, bridge_columns = _find_bridge(catalog)
        yield VERDICTS, [(*identity, verdict, bridge is not None)]
        if verdict != ACCEPTED:
            return
        if COLUMN_LIST in request.parts:
            yield COLUMN_LIST, [
                (identity[0], *column)
                for column in _iter_column_types(database, catalog)
            ]
        if request.renumbered:
            _register_rank_function(
                database,
                [table for table in request.parts if "Z_PK" in catalog.get(table, ())],
            )
        for part, fields in request.parts.items():
            table, columns = (
                (bridge, bridge_columns) if part == TAG_BRIDGE else (part, fields)
            )
            if table not in catalog:
                continue
            values = []
            for column, (name, field) in zip(columns, fields.items(), strict=True):
                stored = (
                    _find_line_number_column(database, table, catalog[table])
                    if name == LINE_NUMBER
                    else column
                )
                value = MISSING_COLUMN_DEFAULTS.get(name, "NULL")
                if stored in catalog[table]:
                    value = _safe_cast_expr(stored, request.schema.field(field).type)
                values.append(
                    f"row_rank({value})" if name in request.renumbered else value
                )
            cursor = database.execute(
                f"SELECT ?, {', '.join(values)} FROM {_quote_identifier(table)}",
                identity[:1],
            )
            while rows := cursor.fetchmany(ROWS_PER_BATCH):
                yield part, rows


def _register_rank_function(
    database: sqlite3.Connection, tables: Sequence[str]
) -> None:
    selects = (
        f"SELECT {_safe_cast_expr('Z_PK', pa.int64())} FROM {_quote_identifier(table)}"
        for table in tables
    )
    numbers = {
        number for select in selects for (number,) in database.execute(select)
    } - {None}
    ranks = {None: None} | {
        number: rank for rank, number in enumerate(sorted(numbers), start=1)
    }
    database.create_function(
        "row_rank", 1, lambda number: ranks.get(number, 0), deterministic=True
    )


def _find_line_number_column(
    database: sqlite3.Connection, table: str, columns: Mapping[str, str]
) -> str | None:
    """The integer column whose name ends in ID. Of several, it is the one that most transfers quote."""
    candidates = [
        name
        for name, declared in columns.items()
        if name.endswith("ID") and declared == "INTEGER"
    ]
    if len(candidates) < 2 or "ZTRANSFER" not in columns:
        return next(iter(candidates), None)

    def quotes(name: str) -> int:
        quoted = f"CAST(ZTRANSFER AS INTEGER) IN (SELECT {_quote_identifier(name)} FROM {_quote_identifier(table)})"
        count = f"SELECT count(*) FROM {_quote_identifier(table)} WHERE ZTRANSFER GLOB '[0-9]*' AND {quoted}"
        return database.execute(count).fetchone()[0]

    return max(candidates, key=quotes)


def _iter_column_types(
    database: sqlite3.Connection, catalog: Catalog
) -> Iterator[tuple[str, str, str]]:
    """Each table's columns with their declared type or, where none is declared, the types of their values."""
    for table, columns in catalog.items():
        for name, declared in columns.items():
            found = f"SELECT DISTINCT upper(typeof({_quote_identifier(name)})) FROM {_quote_identifier(table)} UNION SELECT 'NULL'"
            yield from (
                (table, name, kind)
                for (kind,) in ([(declared,)] if declared else database.execute(found))
            )


def _load_and_validate(
    database: sqlite3.Connection, content: memoryview
) -> tuple[str, Catalog]:
    """Load a file into the connection and give the first verdict that applies, with its tables' columns."""
    if content[: len(SQLITE_MAGIC)] != SQLITE_MAGIC:
        return "not_a_store", {}
    image = content
    if content[_JOURNAL_BYTES] == _WRITE_AHEAD:
        image = bytearray(content)
        image[_JOURNAL_BYTES] = _ROLLBACK
    try:
        database.deserialize(image)
        database.execute("PRAGMA trusted_schema = OFF")
        (pages,), (page_size,), (state,) = (
            database.execute(f"PRAGMA {pragma}").fetchone()
            for pragma in ("page_count", "page_size", "quick_check(1)")
        )
        if state != "ok" or not 0 < pages * page_size <= len(content):
            return "unreadable", {}
        catalog = _read_catalog(database)
        if "ZACCOUNT" not in catalog:
            return "closed", {}
        named = "Z_NAME" in catalog.get("Z_PRIMARYKEY", ())
        entities = (
            {name for (name,) in database.execute("SELECT Z_NAME FROM Z_PRIMARYKEY")}
            if named
            else set()
        )
    except (sqlite3.Error, UnicodeDecodeError):
        return "unreadable", {}
    return (
        (ACCEPTED, catalog) if entities >= REQUIRED_ENTITIES else ("unknown_schema", {})
    )


def _read_catalog(database: sqlite3.Connection) -> Catalog:
    tables = database.execute(
        "SELECT upper(name) FROM sqlite_master WHERE type = 'table' AND rootpage > 0"
    ).fetchall()
    return {
        table: dict(
            database.execute(
                "SELECT upper(name), upper(type) FROM pragma_table_info(?)", [table]
            )
        )
        for (table,) in tables
    }


def _find_bridge(catalog: Catalog) -> tuple[str | None, Sequence[str]]:
    """The tag bridge with its line column and its tag column. Other tables share its name pattern."""
    for table in filter(BRIDGE_NAME_PATTERN.fullmatch, catalog):
        ends = [
            next((name for name in catalog[table] if name.endswith(ending)), None)
            for ending in BRIDGE_COLUMN_SUFFIXES
        ]
        if all(ends):
            return table, ends
    return None, ()


def _safe_cast_expr(column: str, wanted: pa.DataType) -> str:
    """SQLite lets any cell hold any type. A value that cannot be of the wanted one reads as null."""
    cell = _quote_identifier(column)
    if pa.types.is_integer(wanted):
        return f"CASE WHEN {cell} = CAST({cell} AS INTEGER) THEN CAST({cell} AS INTEGER) END"
    if pa.types.is_floating(wanted):
        return f"CASE WHEN typeof({cell}) IN ('integer', 'real') THEN CAST({cell} AS REAL) END"
    return f"CAST({cell} AS {'BLOB' if pa.types.is_binary(wanted) else 'TEXT'})"


def _quote_identifier(identifier: str) -> str:
    return '"' + identifier.replace('"', '""') + '"'


def _build_record_batch(
    part: str, rows: list[tuple], request: ExtractionRequest
) -> pa.RecordBatch:
    names = ("file_id", *request.parts[part].values())
    filled = dict(
        zip(names, zip(*rows, strict=True), strict=True), part=[part] * len(rows)
    )
    arrays = [
        (
            pa.array(filled[field.name], field.type)
            if field.name in filled
            else pa.nulls(len(rows), field.type)
        )
        for field in request.schema
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=request.schema)
