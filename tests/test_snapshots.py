"""Tests for validating, loading and comparing uploaded databases. The corrupt files are synthetic."""

from __future__ import annotations

import sqlite3
from contextlib import closing
from datetime import date
from pathlib import Path

import pytest

from daybook.plans import discover_jobs, snapshots, views
from daybook.snapshots import importing, loading
from daybook.sources.snapshots import RawTables
from daybook.sources.tables import read_table
from daybook.sources.upsert_table import UpsertTable
from tests.builders import ENTITY_NUMBERS, StoreBuilder, to_stored_seconds
from tests.comparing import assert_same_rows, index_by_key
from tests.snapshot_reading import ExpectedSnapshotResults


def _store(*amounts, numbers=ENTITY_NUMBERS) -> StoreBuilder:
    store = StoreBuilder(numbers)
    store.account()
    for amount in amounts:
        store.txn("2026-01-01", amount)
    return store


@pytest.mark.parametrize(
    "name", [name for name in discover_jobs() if hasattr(ExpectedSnapshotResults, name)]
)
def test_snapshot_jobs_match_reference_implementation(spark, sample_dir, name):
    expected = [*getattr(ExpectedSnapshotResults(sample_dir), name)()]
    assert expected
    assert_same_rows(discover_jobs()[name](spark, sample_dir).collect(), expected)


def test_imported_book_status_matches_source_files(spark, sample_dir):
    reference = ExpectedSnapshotResults(sample_dir)
    latest_file_ids = {file.id for file in reference.newest}
    expected = [
        (row[0], row[1], *row[3:])
        for row in reference.store_intake()
        if row[0] in latest_file_ids
    ]
    status_df = snapshots.store_import(spark, sample_dir, uploads="store_files")
    assert_same_rows(
        status_df[
            "file_id",
            "store_name",
            "base_currency",
            "transactions",
            "first_date",
            "last_date",
        ].collect(),
        expected,
    )


def test_import_preserves_book_ids_and_does_not_overwrite_other_books(
    books, run, tmp_path, monkeypatch
):
    monkeypatch.setattr(importing, "NUMBERING_GROUPS", 1)
    books.upload("shop", _store(1).content())
    run(snapshots.store_import, output_dir=tmp_path / "imported")
    books.upload("shop", _store(1, 2).content())
    books.upload("home", _store().content())
    reimported = run(snapshots.store_import, output_dir=tmp_path / "imported")
    assert index_by_key(reimported, "store_name", "book_id", "transactions") == {
        "shop": (1, 2),
        "home": (2, 0),
    }
    with pytest.raises(FileExistsError, match="no import made"):
        run(snapshots.store_import, output_dir=tmp_path / "data")


def test_file_validation_returns_first_matching_verdict(books, run):
    valid_bytes = _store(*range(300)).content()
    cases = {
        "missing": (None, "not_a_store"),
        "empty": (b"", "not_a_store"),
        "archive": (b"PK\x03\x04" + valid_bytes, "not_a_store"),
        "header only": (valid_bytes[:15], "unreadable"),
        "cut at a page": (valid_bytes[:4096], "unreadable"),
        "one byte short": (valid_bytes[:-1], "unreadable"),
        "page overwritten": (
            valid_bytes[:5120] + b"\xff" * 1024 + valid_bytes[6144:],
            "unreadable",
        ),
        "no accounts": (StoreBuilder({"cashflow": 1}).content(), "closed"),
        "no tag entity": (
            _store(numbers={"cashflow": 1, "investment": 2, "category": 3}).content(),
            "unknown_schema",
        ),
        "write-ahead log": (
            valid_bytes[:18] + b"\x02\x02" + valid_bytes[20:],
            "accepted",
        ),
        "good": (valid_bytes, "accepted"),
    }
    for name, (content, _) in cases.items():
        books.upload(name, content)
    books.rows["store_files"] *= 2
    expected = {
        name: (verdict, 300 if verdict == "accepted" else None)
        for name, (_, verdict) in cases.items()
    }
    assert (
        index_by_key(
            run(snapshots.store_intake), "store_name", "verdict", "transactions"
        )
        == expected
    )


def test_values_with_wrong_type_are_read_as_null(books, run):
    store = _store()
    store.txn(
        "2026-01-01",
        "a lot",
        ZENTEREDDATE=-0.5,
        ZACCOUNT=1.0,
        ZUSERPAYEE=b"\x01",
        ZNOTE=b"caf\xe9",
    )
    books.upload("odd", store.content())
    (row,) = run(snapshots.decode_raw)
    assert (row.ZENTEREDDATE, row.ZAMOUNT, row.ZACCOUNT, row.ZUSERPAYEE, row.ZNOTE) == (
        date(2000, 12, 31),
        None,
        1,
        None,
        "caf\ufffd",
    )


def test_decode_raw_reads_arbitrary_tables(books, run):
    store = _store()
    store.add("ZSECURITYSPLIT", ZSPLITDATE=to_stored_seconds("2024-05-01"), ZRATIO=2)
    store.add("ZSECURITYSPLIT", ZDELETIONCOUNT=1)
    books.upload("with", store.content())
    books.upload("without", _store().content())
    rows = run(
        snapshots.decode_raw,
        table="ZSECURITYSPLIT",
        columns="ZDELETIONCOUNT bigint, ZSPLITDATE double, ZRATIO double",
    )
    assert rows == [(1, date(2024, 5, 1), 2.0)]


def test_correct_tag_bridge_table_is_detected_per_file(books, run):
    for name, entity_number in (("nine", 9), ("twelve", 12), ("none", None)):
        store = _store(-5)
        store.add("ZCASHFLOWTRANSACTIONENTRY", ZPARENT=1, ZAMOUNT=-5)
        for tag in ("rule only", "trip", "Work", None):
            store.add("ZTAG", "user_tag", ZNAME=tag, ZDELETIONCOUNT=int(tag == "trip"))
        store.link("Z_7USERTAGS", Z_7RULEENTRIES=1, Z_2USERTAGS=1)
        for tag in (2, 2, 3, 4) if entity_number else ():
            store.link(
                f"Z_{entity_number}USERTAGS",
                **{
                    "Z_2USERTAGS": tag,
                    f"Z_{entity_number}CASHFLOWTRANSACTIONENTRIES": 1,
                },
            )
        books.upload(name, store.content())
    tags = index_by_key(run(snapshots.store_lines_load), "store_name", "tags")
    assert tags == {"nine": "Work, trip", "twelve": "Work, trip", "none": None}


def test_change_detection_ignores_rejected_files_and_time_of_day(books, run):
    second_snapshot = _store(1, 5, None, 4)
    second_snapshot.tables["ZTRANSACTION"][0]["ZENTEREDDATE"] += 60
    third_snapshot = _store(1, 5, None, 4)
    third_snapshot.tables["ZTRANSACTION"][2]["ZDELETIONCOUNT"] = 1
    books.upload("home", second_snapshot.content(), "2026-06-02T10:30")
    books.upload("home", third_snapshot.content(), "2026-06-02T10:30")
    books.upload("home", b"junk", "2026-06-02T10:00")
    books.upload("home", _store(1, 2, None).content(), "2026-06-01")
    changes = {
        (row.file_id, row.txn_no): row.change
        for row in run(snapshots.store_snapshot_changes)
    }
    assert changes == {(1, 2): "edited", (1, 4): "added", (2, 3): "removed"}


def test_folder_ingestion_is_idempotent_and_leaves_source_unchanged(spark, tmp_path):
    def write_store_file(store_name: str, content: bytes) -> Path:
        (tmp_path / "in" / store_name).mkdir(parents=True)
        (tmp_path / "in" / store_name / "data").write_bytes(content)
        return tmp_path / "in" / store_name / "data"

    def ingest():
        return snapshots.store_intake(
            spark, "", str(tmp_path / "in"), tmp_path / "out"
        ).collect()

    content = _store(1, 2).content()
    source_path = write_store_file("first", content)
    write_store_file("broken", b"junk")
    assert_same_rows(ingest(), ingest())
    write_store_file("second", _store(3).content())
    assert index_by_key(ingest(), "store_name", "transactions") == {
        "first": 2,
        "broken": None,
        "second": 1,
    }
    assert RawTables(spark, f"{tmp_path}/out/raw").table("ZTRANSACTION").count() == 3
    assert [
        row.verdict
        for row in loading.quarantine(spark, f"{tmp_path}/out").read().collect()
    ] == ["not_a_store"]
    assert [*source_path.parent.iterdir()] == [source_path]
    assert source_path.read_bytes() == content


def test_folder_ingestion_handles_empty_files_duplicate_names_and_pending_wal(
    spark, tmp_path
):
    files = {
        "ann/Finances": _store(1).content(),
        "bob é+%/Finances": _store(1, 2).content(),
        "empty": b"",
    }
    for store_name, content in (files | {"busy": _store(1).content()}).items():
        (tmp_path / "in" / store_name).mkdir(parents=True)
        (tmp_path / "in" / store_name / "data").write_bytes(content)
    (tmp_path / "in/ann/Finances/data-wal").touch()
    with closing(
        sqlite3.connect(tmp_path / "in/busy/data", autocommit=True)
    ) as connection:
        connection.executescript(
            "PRAGMA journal_mode = WAL; INSERT INTO ZTRANSACTION SELECT * FROM ZTRANSACTION"
        )
        profiles = snapshots.store_intake(spark, "", str(tmp_path / "in")).collect()
    assert index_by_key(profiles, "store_name", "verdict", "transactions") == {
        "ann/Finances": ("accepted", 1),
        "bob é+%/Finances": ("accepted", 2),
        "empty": ("not_a_store", None),
        "busy": ("unreadable", None),
    }


def test_superseded_files_are_not_unpacked(spark, books, run, tmp_path):
    books.upload("home", _store(1).content(), "2026-01-01")
    latest_valid_id = books.upload("home", _store(2).content(), "2026-02-01")
    books.upload("home", b"junk", "2026-03-01")
    run(snapshots.store_lines_load, output_dir=tmp_path / "out")
    assert spark.read.parquet(f"{tmp_path}/out/unpacked").select(
        "file_id"
    ).distinct().collect() == [(latest_valid_id,)]


def test_import_preserves_references_to_large_primary_keys(spark, books, run, tmp_path):
    store, max_int64 = StoreBuilder(), 2**63 - 1
    store.account(Z_PK=2**32)
    store.txn("2026-01-01", -5, Z_PK=max_int64, ZACCOUNT=2**32)
    store.add("ZTAG", "user_tag", Z_PK=2**40, ZNAME="trip")
    store.add(
        "ZCASHFLOWTRANSACTIONENTRY",
        Z_PK=max_int64 - 1,
        ZPARENT=max_int64,
        ZAMOUNT=-5,
        ZCATEGORYTAG=77,
    )
    store.link(
        "Z_9USERTAGS", Z_9CASHFLOWTRANSACTIONENTRIES=max_int64 - 1, Z_2USERTAGS=2**40
    )
    books.upload("large numbers", store.content())
    books.upload("other", _store(1).content())
    assert [
        row.transactions
        for row in run(snapshots.store_import, output_dir=tmp_path / "out")
    ] == [1, 1]
    (line,) = views.ledger_lines(spark, f"{tmp_path}/out").collect()
    assert (line.account, line.tags, line.category) == (
        "Checking",
        "trip",
        None,
    ) and line.category_id is not None


def test_adhoc_sql_reads_raw_tables_with_declared_schemas(books, run):
    old_store = _store()
    new_store = _store()
    store_without_rules = _store()
    old_store.add(
        "ZRENAMINGRULE",
        ZRULEPATTERN="superseded",
        ZNAME=1,
        ZSINCEDATE=to_stored_seconds("2026-01-01"),
    )
    new_store.add(
        "ZRENAMINGRULE",
        ZRULEPATTERN="SHOP*",
        ZNAME=2.5,
        ZSINCEDATE=to_stored_seconds("2026-01-01", 23.9) + 0.5,
    )
    new_store.add(
        "ZRENAMINGRULE",
        ZRULEPATTERN="too early",
        ZNAME=3,
        ZSINCEDATE=to_stored_seconds("2020-01-01"),
    )
    for name, content in (
        ("a", old_store.content()),
        ("a", new_store.content()),
        ("a", b"junk"),
        ("b", store_without_rules.content()),
    ):
        books.upload(name, content)
    query = """
        SELECT store_name, account.ZNAME, rule.ZNAME, ZRULEPATTERN, date(ZSINCEDATE), account.ZINNOFILE
        FROM zaccount AS account
        LEFT JOIN (SELECT * FROM ZRENAMINGRULE WHERE date(ZSINCEDATE) BETWEEN :from AND :to) AS rule USING (store_name)
        WHERE NOT EXISTS (SELECT ZANY FROM ZNOSUCHTABLE)
        ORDER BY store_name"""
    assert run(snapshots.adhoc_store_sql, query=query) == [
        ("a", "Checking", 2.5, "SHOP*", date(2026, 1, 1), None),
        ("b", "Checking", None, None, None, None),
    ]


def test_merge_applies_only_newer_snapshots_and_recovers_from_interruption(
    spark, books, tmp_path, monkeypatch
):
    books.upload("home", _store(1, 2, 3).content(), "2026-03-01")
    books.upload("shop", _store(7).content(), "2026-03-01")
    books.upload("home", _store(1, 5).content(), "2026-04-01")
    books.upload("shop", _store().content(), "2026-04-01")
    books.upload("shop", _store(8, 9).content(), "2026-02-01")
    books.upload("home", b"junk", "2026-05-01")
    files_df = read_table(spark, books.write(tmp_path / "data"), "store_files")
    table = loading.open_transaction_table(spark, f"{tmp_path}/out")
    table.merge(files_df.filter("file_id <= 2"))
    assert table.rows.read().count() == 4

    original_write = UpsertTable.write

    def fail_before_final_write(self, *args):
        if self.path.endswith("examined_files"):
            raise InterruptedError
        original_write(self, *args)

    with monkeypatch.context() as patch:
        patch.setattr(UpsertTable, "write", fail_before_final_write)
        with pytest.raises(InterruptedError):
            table.merge(files_df.filter("file_id IN (3, 4)"))
    for batch_filter in ("file_id IN (3, 4)", "file_id > 4", "true"):
        table.merge(files_df.filter(batch_filter))
        assert_same_rows(
            table.rows.read()["store_name", "file_id", "amount"].collect(),
            [("home", 3, 1.0), ("home", 3, 5.0)],
        )
