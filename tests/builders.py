"""Build small ledgers and snapshot files row by row. All names and amounts in the tests are synthetic."""

from __future__ import annotations

import sqlite3
from contextlib import closing
from datetime import UTC, date, datetime
from decimal import Decimal
from functools import cache
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from daybook.functions.codes import ENTITIES
from daybook.sources.tables import SCHEMAS

ENTITY_NUMBERS = {
    "category": 1,
    "user_tag": 2,
    "cashflow": 3,
    "scheduled": 4,
    "investment": 5,
}


def to_stored_seconds(day: str | date, hour: float = 12) -> int:
    """Convert a date and hour to the stored timestamp format, seconds since 2001-01-01."""
    return (date.fromisoformat(str(day)) - date(2001, 1, 1)).days * 86_400 + round(
        hour * 3600
    )


def parse_utc_datetime(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


@cache
def _arrow_schema(table: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(SCHEMAS[table]))


def _coerce_to_type(value, kind: pa.DataType):
    """Recursively convert values to ``Decimal`` where the schema requires it, so tests can use plain numbers."""
    if value is None:
        return None
    if pa.types.is_decimal(kind):
        return Decimal(str(value))
    if pa.types.is_list(kind):
        return [_coerce_to_type(element, kind.value_type) for element in value]
    if pa.types.is_struct(kind):
        return {
            name: _coerce_to_type(field, kind.field(name).type)
            for name, field in value.items()
        }
    return value


def write_rows(table: str, rows: list[dict], path: Path) -> None:
    """Write rows to a single Parquet file using the raw table's schema."""
    schema = _arrow_schema(table)
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [_coerce_to_type(row, pa.struct(schema)) for row in rows], schema
        ),
        path,
    )


class BooksBuilder:
    """In-memory builder for raw tables. Row methods add a non-deleted row to the latest book and return its id."""

    def __init__(self) -> None:
        self.rows: dict[str, list[dict]] = {table: [] for table in SCHEMAS}
        self.numbers = ENTITY_NUMBERS

    def write(self, folder: Path) -> str:
        for table, rows in self.rows.items():
            write_rows(table, rows, folder / f"{table}.parquet")
        return str(folder)

    def add(self, table: str, id_column: str, fields: dict) -> int:
        row = {
            id_column: len(self.rows[table]) + 1,
            "book_id": len(self.rows["books"]),
            "deletion_count": 0,
            **fields,
        }
        self.rows[table].append(row)
        return row[id_column]

    def book(self, numbers: dict[str, int] = ENTITY_NUMBERS, **fields) -> int:
        self.numbers = numbers
        entities = [
            {"entity_no": number, "name": ENTITIES[kind]}
            for kind, number in numbers.items()
        ]
        defaults = {
            "home_currency": "USD",
            "entities": entities,
            "has_tag_bridge": True,
            "spot_quotes": [],
        }
        self.rows["books"].append(
            {"book_id": len(self.rows["books"]) + 1, **defaults, **fields}
        )
        return len(self.rows["books"])

    def spot(self, from_ccy, to_ccy, day, rate, **fields) -> None:
        quote = {
            "from_ccy": from_ccy,
            "to_ccy": to_ccy,
            "quote_secs": to_stored_seconds(day),
            "rate": rate,
            "deletion_count": 0,
        }
        self.rows["books"][-1]["spot_quotes"].append(quote | fields)

    def account(self, name, currency="USD", **fields) -> int:
        defaults = {
            "name": name,
            "account_type": "CHECKING",
            "currency": currency,
            "closed": 0,
        }
        return self.add("accounts", "account_id", defaults | fields)

    def category(
        self, name, parent_id=None, type_code=1, kind="category", **fields
    ) -> int:
        defaults = {
            "name": name,
            "parent_id": parent_id,
            "type_code": type_code,
            "entity_no": self.numbers[kind],
        }
        return self.add(
            "ledger_tags",
            "tag_id",
            {"tag_no": len(self.rows["ledger_tags"]) + 1} | defaults | fields,
        )

    def tag(self, name, **fields) -> int:
        return self.category(name, type_code=None, kind="user_tag", **fields)

    def payee(self, name, **fields) -> int:
        return self.add("payees", "payee_id", {"name": name} | fields)

    def txn(self, day, amount, kind="cashflow", **fields) -> int:
        defaults = {
            "account_id": 1,
            "entered_secs": to_stored_seconds(day),
            "amount": amount,
            "excluded": 0,
            "reconcile_code": 1,
        }
        return self.add(
            "txns",
            "txn_id",
            {"entity_no": self.numbers.get(kind, 99)} | defaults | fields,
        )

    def line(self, txn_id, amount, category_id=None, **fields) -> int:
        defaults = {
            "txn_id": txn_id,
            "amount": amount,
            "category_id": category_id,
            "sequence_no": 0,
            "tag_nos": [],
        }
        return self.add(
            "split_lines",
            "line_id",
            {"external_no": len(self.rows["split_lines"]) + 1} | defaults | fields,
        )

    def entry(
        self, day, amount, category_id=1, line: dict | None = None, **fields
    ) -> int:
        """Add a transaction with a single line of the same amount and return the line's id."""
        return self.line(
            self.txn(day, amount, **fields), amount, category_id, **(line or {})
        )

    def security(self, name, ticker=None, **fields) -> int:
        return self.add(
            "securities", "security_id", {"name": name, "ticker": ticker} | fields
        )

    def position(self, security_id, lots=(), account_id=1, **fields) -> int:
        """Add a position. Each lot is a ``(units, cost_basis)`` pair or a dict of lot fields."""
        lot_dicts = (
            lot if isinstance(lot, dict) else {"units": lot[0], "cost_basis": lot[1]}
            for lot in lots
        )
        numbered_lots = [
            {"lot_no": number, "deletion_count": 0} | lot
            for number, lot in enumerate(lot_dicts, 1)
        ]
        defaults = {
            "account_id": account_id,
            "security_id": security_id,
            "lots": numbered_lots,
        }
        return self.add("positions", "position_id", defaults | fields)

    def quote(self, security_id, day, price, hour=12, **fields) -> int:
        defaults = {
            "security_id": security_id,
            "quote_secs": to_stored_seconds(day, hour),
            "close_price": price,
        }
        return self.add("security_quotes", "quote_id", defaults | fields)

    def rate(self, from_ccy, day, rate, to_ccy="USD", source="csv") -> None:
        key = {
            "from_ccy": from_ccy,
            "to_ccy": to_ccy,
            "rate_date": date.fromisoformat(str(day)),
        }
        self.rows["fx_rates"].append(key | {"rate": rate, "source": source})

    def feed(self, file_name, body, fetched="2026-06-01") -> int:
        feeds = self.rows["rate_feeds"]
        feeds.append(
            {
                "feed_id": len(feeds) + 1,
                "file_name": file_name,
                "fetched_at": parse_utc_datetime(fetched),
                "body": body,
            }
        )
        return len(feeds)

    def upload(self, store_name, content, uploaded="2026-06-01") -> int:
        """Add a file to both upload tables."""
        file_id = len(self.rows["store_files"]) + 1
        for table in ("store_files", "full_store_files"):
            self.rows[table].append(
                {
                    "file_id": file_id,
                    "store_name": store_name,
                    "uploaded_at": parse_utc_datetime(uploaded),
                    "content": content,
                }
            )
        return file_id


def _column_ddl(column: str) -> str:
    """Return a SQLite column definition. Ids and dates are typed as in real files; other columns are untyped."""
    return column + (
        " INTEGER"
        if column.endswith("ID")
        else " TIMESTAMP" if "DATE" in column else ""
    )


class StoreBuilder:
    """Builder for a SQLite ledger database. Each table's columns are inferred from its rows."""

    def __init__(self, numbers: dict[str, int] = ENTITY_NUMBERS) -> None:
        self.numbers = numbers
        self.tables = {
            "Z_PRIMARYKEY": [
                {"Z_ENT": number, "Z_NAME": ENTITIES[kind]}
                for kind, number in numbers.items()
            ]
        }

    def add(self, table: str, kind: str | None = None, **columns) -> int:
        rows = self.tables.setdefault(table, [])
        rows.append(
            {
                "Z_PK": len(rows) + 1,
                "Z_ENT": self.numbers.get(kind, 99),
                "ZDELETIONCOUNT": 0,
                **columns,
            }
        )
        return rows[-1]["Z_PK"]

    def account(self, name="Checking", currency="USD", **columns) -> int:
        return self.add(
            "ZACCOUNT",
            **{"ZNAME": name, "ZCURRENCY": currency, "ZCLOSED": 0, **columns},
        )

    def txn(self, day, amount, kind="cashflow", **columns) -> int:
        return self.add(
            "ZTRANSACTION",
            kind,
            **{
                "ZACCOUNT": 1,
                "ZENTEREDDATE": to_stored_seconds(day),
                "ZAMOUNT": amount,
                **columns,
            },
        )

    def link(self, table: str, **columns) -> None:
        self.tables.setdefault(table, []).append(columns)

    def content(self) -> bytes:
        with closing(sqlite3.connect(":memory:")) as connection:
            connection.execute("PRAGMA page_size = 1024")
            for table, rows in self.tables.items():
                columns = [*dict.fromkeys(column for row in rows for column in row)]
                connection.execute(
                    f"CREATE TABLE {table} ({', '.join(map(_column_ddl, columns))})"
                )
                values = [[row.get(column) for column in columns] for row in rows]
                connection.executemany(
                    f"INSERT INTO {table} VALUES ({', '.join('?' * len(columns))})",
                    values,
                )
            connection.commit()
            return connection.serialize()
