"""Brute-force reference implementations of the snapshot jobs, using sqlite3 to read each file row by row."""

from __future__ import annotations

import sqlite3
from collections import Counter, defaultdict
from contextlib import closing
from datetime import date, timedelta
from decimal import ROUND_HALF_UP, Decimal
from itertools import pairwise

import pyarrow.parquet as pq

TRANSACTION_KINDS = {
    "CashFlowTransaction": "cashflow",
    "InvestmentTransaction": "investment",
    "SmartCashFlowTransaction": "scheduled",
}
STATUSES = {0: "uncleared", 1: "cleared", 2: "reconciled"}


def _day(txn) -> date | None:
    return (
        None
        if txn["ZENTEREDDATE"] is None
        else date(2001, 1, 1) + timedelta(days=txn["ZENTEREDDATE"] // 86_400)
    )


class SnapshotReader:
    def __init__(self, upload: dict) -> None:
        self.id = upload["file_id"]
        self.store = upload["store_name"]
        self.uploaded_at = upload["uploaded_at"]
        self.tables = defaultdict(list)
        self.verdict = self._load(upload["content"])

    def _load(self, content: bytes | None) -> str:
        if not (content or b"").startswith(b"SQLite format 3"):
            return "not_a_store"
        try:
            with closing(sqlite3.connect(":memory:")) as connection:
                connection.deserialize(content)
                connection.row_factory = sqlite3.Row
                for (name,) in connection.execute(
                    "SELECT name FROM sqlite_master WHERE type = 'table'"
                ).fetchall():
                    self.tables[name] = [
                        dict(row) for row in connection.execute(f"SELECT * FROM {name}")
                    ]
        except sqlite3.DatabaseError:
            return "unreadable"
        if "ZACCOUNT" not in self.tables:
            return "closed"
        self.entities = {
            row["Z_ENT"]: row["Z_NAME"] for row in self.tables["Z_PRIMARYKEY"]
        }
        required_entities = {
            "CashFlowTransaction",
            "InvestmentTransaction",
            "CategoryTag",
            "UserTag",
        }
        return (
            "accepted"
            if required_entities <= set(self.entities.values())
            else "unknown_schema"
        )

    def live(self, table: str) -> dict[int, dict]:
        return {
            row["Z_PK"]: row for row in self.tables[table] if row["ZDELETIONCOUNT"] == 0
        }

    def names(self, table: str) -> dict[int, str]:
        return {row["Z_PK"]: row["ZNAME"] for row in self.tables[table]}

    def kind(self, txn: dict) -> str:
        return TRANSACTION_KINDS.get(self.entities.get(txn["Z_ENT"]), "other")

    def transactions(self) -> dict[int, dict]:
        accounts = self.live("ZACCOUNT")
        return {
            pk: txn
            for pk, txn in self.live("ZTRANSACTION").items()
            if txn["ZACCOUNT"] in accounts
        }

    def posted(self) -> dict[int, dict]:
        return {
            pk: txn
            for pk, txn in self.transactions().items()
            if self.kind(txn) != "scheduled"
        }

    def category_path(self, category_id: int | None) -> str | None:
        categories = {
            pk: tag
            for pk, tag in self.live("ZTAG").items()
            if self.entities.get(tag["Z_ENT"]) == "CategoryTag"
        }
        names = []
        while category_id in categories and len(names) <= len(categories):
            names.insert(0, categories[category_id]["ZNAME"])
            category_id = categories[category_id]["ZPARENTCATEGORY"]
        return (
            None
            if category_id in categories or None in names or not names
            else ":".join(names)
        )

    def tags(self, line_id: int) -> str | None:
        rows = [
            row
            for table, rows in self.tables.items()
            if table.endswith("USERTAGS")
            for row in rows
        ]
        links = {
            tuple(row.values())
            for row in rows
            if next(iter(row)).endswith("CASHFLOWTRANSACTIONENTRIES")
        }
        names = [
            name
            for tag_id, name in self.names("ZTAG").items()
            if (line_id, tag_id) in links and name is not None
        ]
        return ", ".join(sorted(names)) if names else None


class ExpectedSnapshotResults:
    """Compute the expected rows for each snapshot job in a method named after that job."""

    def __init__(self, data_dir: str, table: str = "store_files") -> None:
        uploads = {
            row["file_id"]: row
            for row in pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()
        }
        self.files = sorted(
            map(SnapshotReader, uploads.values()),
            key=lambda file: (file.uploaded_at, file.id),
        )
        self.stores = defaultdict(list)
        for file in self.files:
            if file.verdict == "accepted":
                self.stores[file.store].append(file)
        self.newest = [files[-1] for files in self.stores.values()]

    def store_intake(self):
        for file in self.files:
            if file.verdict != "accepted":
                yield file.id, file.store, file.verdict, None, None, None, None
                continue
            settings = [
                row["ZSTRINGVALUE"]
                for row in file.tables["ZDOCUMENTPROPERTY"]
                if row["ZNAME"] == "homeCurrencyCode"
            ]
            ccy_counts = Counter(
                sorted(
                    row["ZCURRENCY"]
                    for row in file.live("ZACCOUNT").values()
                    if row["ZCURRENCY"] is not None
                )
            )
            base_ccy = next(
                filter(None, settings),
                max(ccy_counts, key=ccy_counts.get, default=None),
            )
            txn_dates = [*filter(None, map(_day, file.posted().values()))]
            yield file.id, file.store, file.verdict, base_ccy, len(file.posted()), min(
                txn_dates, default=None
            ), max(txn_dates, default=None)

    def decode_raw(self):
        for file in (file for files in self.stores.values() for file in files):
            for txn in file.live("ZTRANSACTION").values():
                decoded = txn | {
                    "ZENTEREDDATE": _day(txn),
                    "ZAMOUNT": _number(txn["ZAMOUNT"]),
                }
                yield file.id, *(
                    value
                    for column, value in decoded.items()
                    if column != "ZDELETIONCOUNT"
                )

    def store_transactions_merge(self):
        for file in self.newest:
            accounts = file.live("ZACCOUNT")
            payees = file.names("ZUSERPAYEE")
            for pk, txn in file.transactions().items():
                account = accounts[txn["ZACCOUNT"]]
                names = (
                    account["ZNAME"],
                    account["ZCURRENCY"],
                    payees.get(txn["ZUSERPAYEE"]),
                )
                status = STATUSES.get(txn["ZRECONCILESTATUS"])
                yield file.store, pk, file.id, file.kind(txn), _day(
                    txn
                ), *names, _number(txn["ZAMOUNT"]), status

    def store_lines_load(self):
        for file in self.newest:
            posted = file.posted()
            for pk, line in file.live("ZCASHFLOWTRANSACTIONENTRY").items():
                if txn := posted.get(line["ZPARENT"]):
                    path = file.category_path(line["ZCATEGORYTAG"])
                    yield file.store, pk, txn["Z_PK"], _day(txn), path, _number(
                        line["ZAMOUNT"]
                    ), file.tags(pk)

    def store_snapshot_changes(self):
        def get_tracked_values(txn):
            other_columns = ("ZACCOUNT", "ZUSERPAYEE", "ZRECONCILESTATUS", "ZNOTE")
            return (
                (_day(txn), _number(txn["ZAMOUNT"]), *map(txn.get, other_columns))
                if txn
                else (None, None)
            )

        for previous, current in (
            pair for files in self.stores.values() for pair in pairwise(files)
        ):
            before = previous.live("ZTRANSACTION")
            after = current.live("ZTRANSACTION")
            for pk in before | after:
                old = get_tracked_values(before.get(pk))
                new = get_tracked_values(after.get(pk))
                if old != new:
                    change_type = (
                        "added"
                        if pk not in before
                        else "removed" if pk not in after else "edited"
                    )
                    yield current.id, pk, current.store, change_type, *old[:2], *new[:2]

    def stream_store_refresh(self):
        for file in self.newest:
            txns_to_date = [
                txn
                for txn in file.posted().values()
                if _day(txn) and _day(txn) <= date(2026, 6, 15)
            ]
            for pk, account in file.live("ZACCOUNT").items():
                amounts = [
                    Decimal(str(txn["ZAMOUNT"] or 0))
                    for txn in txns_to_date
                    if txn["ZACCOUNT"] == pk
                ]
                balance = sum(amounts, Decimal(0)).quantize(
                    Decimal("0.01"), ROUND_HALF_UP
                )
                yield file.store, pk, file.id, account["ZNAME"], account[
                    "ZCURRENCY"
                ], len(amounts), balance


def _number(value) -> float | None:
    return None if value is None else float(value)
