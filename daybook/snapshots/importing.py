"""Import each store's latest snapshot as a book, so that every view and report can run on it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from daybook.ledger import Ledger
from daybook.rates.table import rate_table
from daybook.snapshots.contents import extract_home_currencies
from daybook.sources.snapshots import CORE_LAYOUT, BASE_ROW_SCHEMA, Layout, RawTables
from daybook.sources.sqlite_file import LINE_NUMBER, TAG_BRIDGE
from daybook.sources.storage import glob_paths, write_table, write_tables
from daybook.sources.tables import SCHEMAS, table_path
from daybook.sources.upsert_table import UpsertTable

# A row's global id is book_id * IDS_PER_BOOK plus the rank of its key within the file, so ids never collide
# across books. An in-memory SQLite database cannot hold this many rows, so every rank fits.
IDS_PER_BOOK = 2**32

# File-local primary key and foreign key columns.
ROW_ID_COLUMNS = frozenset(
    """Z_PK ZACCOUNT ZBUDGET ZCATEGORYTAG ZFINANCIALINSTITUTION ZLINEITEM ZPARENT ZPARENTCATEGORY ZPOSITION
    ZSECURITY ZUSERPAYEE line_no tag_no""".split()
)

BOOK_IDS_SCHEMA = "book_id bigint, store_name string"
NUMBERING_GROUPS = 1024


def build_full_layout() -> Layout:
    """Return the layout of all raw columns that the views need. Missing tables and columns are read as empty."""
    extra_columns = {
        "ZACCOUNT": """ZACTIVE bigint, ZCREDITLIMIT double, ZFINANCIALINSTITUTION bigint, ZNOTES string,
            ZONLINEBANKINGLASTCONNECTEDTIMESTAMP double, ZONLINEBANKINGLEDGERBALANCEAMOUNT double""",
        "ZTAG": "ZHIDDEN bigint, ZTAXREFUS bigint, ZTAXREFCA bigint, ZUSERDESCRIPTION string",
        "ZTRANSACTION": """ZPOSTEDDATE double, ZCHECKNUMBER string, ZEXCLUDEFROMREPORTS bigint, ZFITRANSACTION bigint,
            ZTYPE bigint, ZPOSITION bigint, ZUNITS double, ZCOSTBASIS double, ZCOMMISSION double,
            ZRECURRENCEJSON string, ZCREATIONTIMESTAMP double""",
        "ZCASHFLOWTRANSACTIONENTRY": f"ZSEQUENCENUMBER bigint, ZTRANSFER string, ZNOTE string, {LINE_NUMBER} bigint",
    }
    return {
        **CORE_LAYOUT,
        **{
            name: f"{CORE_LAYOUT[name]}, {columns}"
            for name, columns in extra_columns.items()
        },
        "ZFINANCIALINSTITUTION": f"{BASE_ROW_SCHEMA}, ZNAME string",
        "ZSECURITY": f"""{BASE_ROW_SCHEMA}, ZNAME string, ZTICKER string, ZCURRENCY string, ZTYPE bigint, ZISSUETYPE string,
            ZASSETCLASS string, ZWATCHLIST bigint""",
        "ZPOSITION": f"{BASE_ROW_SCHEMA}, ZACCOUNT bigint, ZSECURITY bigint",
        "ZLOT": f"{BASE_ROW_SCHEMA}, ZPOSITION bigint, ZLATESTUNITS double, ZLATESTCOSTBASIS double, ZACQUISITIONDATE double",
        "ZSECURITYQUOTE": f"{BASE_ROW_SCHEMA}, ZSECURITY bigint, ZQUOTEDATE double, ZCLOSINGPRICE double",
        "ZFOREXQUOTE": f"""{BASE_ROW_SCHEMA}, ZFROMCURRENCY string, ZTOCURRENCY string, ZQUOTEDATE double, ZEXCHANGERATE double,
            ZMANUALEXCHANGERATE double""",
        "ZBUDGET": f"{BASE_ROW_SCHEMA}, ZNAME string",
        "ZBUDGETLINEITEM": f"{BASE_ROW_SCHEMA}, ZBUDGET bigint, ZCATEGORYTAG bigint",
        "ZBUDGETTARGET": f"{BASE_ROW_SCHEMA}, ZLINEITEM bigint, ZEFFECTIVEDATENUM bigint, ZAMOUNT double",
    }


def import_books(files: DataFrame, cached_rates: DataFrame, folder: str) -> DataFrame:
    """Import snapshots into ``folder`` for use with ``Ledger.open``, and return each store's assigned ``book_id``.

    Writes the nine book tables and ``fx_rates``, which supplements the cached rates with the books' spot quotes.

    Raises:
        FileExistsError: The folder contains books not created by an import, which would be overwritten.
    """
    spark = files.sparkSession
    if glob_paths(spark, table_path(folder, "books")) and not glob_paths(
        spark, f"{folder}/stores"
    ):
        raise FileExistsError(f"{folder} holds books that no import made")
    raw = RawTables.unpack_newest(files, folder, build_full_layout(), ROW_ID_COLUMNS)
    stores = write_table(
        _assign_book_ids(raw.accepted().drop("has_tag_bridge"), folder),
        folder,
        "stores",
    )
    mapper = _BookTableMapper(raw, stores)
    tables = {
        "books": mapper.books(),
        "accounts": mapper.accounts(),
        "ledger_tags": mapper.tags(),
        "payees": mapper.rows("ZUSERPAYEE", "payee_id", name="ZNAME"),
        "txns": mapper.transactions(),
        "split_lines": mapper.lines(),
        "securities": mapper.securities(),
        "positions": mapper.positions(),
        "security_quotes": mapper.quotes(),
    }
    write_tables(
        {f"{name}.parquet": _cast_to_schema(df, name) for name, df in tables.items()},
        folder,
    )
    rates = rate_table(Ledger.open(spark, folder).with_tables(fx_rates=cached_rates))
    write_table(rates, folder, "fx_rates.parquet")
    return stores


def _assign_book_ids(stores: DataFrame, folder: str) -> DataFrame:
    """Reuse each store's ``book_id`` from earlier imports, or assign the next available one.

    Stores are numbered within hash buckets, so that no single task has to number them all.
    """
    registry = UpsertTable(
        stores.sparkSession, f"{folder}/book_ids", BOOK_IDS_SCHEMA, ["store_name"]
    )
    bucket_expr = f"pmod(hash(store_name), {NUMBERING_GROUPS})"
    row_number_expr = f"row_number() OVER (PARTITION BY {bucket_expr} ORDER BY book_id NULLS LAST, store_name)"
    new_stores = (
        stores.join(registry.read(), "store_name", "full")
        .withColumn(
            "free_id",
            expr(f"bigint({row_number_expr}) * {NUMBERING_GROUPS} + {bucket_expr}"),
        )
        .filter("book_id IS NULL")
    )
    registry.write(
        registry.next_batch(), new_stores.selectExpr("free_id AS book_id", "store_name")
    )
    return registry.read().join(stores, "store_name")


def _global_id_expr(number: str) -> str:
    """Build the SQL for a global id. Dangling references have the unused rank 0, so they stay non-null and unmatched."""
    return f"book_id * {IDS_PER_BOOK} + {number}"


def _cast_to_schema(rows: DataFrame, table: str) -> DataFrame:
    schema = StructType.fromDDL(SCHEMAS[table])
    return rows.selectExpr(
        *(
            f"try_cast({field.name} AS {field.dataType.simpleString()})"
            for field in schema
        )
    )


class _BookTableMapper:
    """Map the raw tables of the imported files to the book tables, column by column."""

    def __init__(self, raw: RawTables, stores: DataFrame) -> None:
        self._raw = raw
        self._books = stores.select("file_id", "book_id")

    def rows(
        self, table: str, id_column: str, *lookups: DataFrame, **columns: str
    ) -> DataFrame:
        """Left-join a raw table to ``lookups`` on their shared columns, and select the ``columns`` expressions."""
        df = (
            self._raw.table(table)
            .filter("Z_PK IS NOT NULL")
            .join(self._books, "file_id")
        )
        for lookup in lookups:
            df = df.join(
                lookup, [name for name in lookup.columns if name in df.columns], "left"
            )
        return df.selectExpr(
            f"{_global_id_expr('Z_PK')} AS {id_column}",
            "book_id",
            "ZDELETIONCOUNT AS deletion_count",
            *(f"{source} AS {name}" for name, source in columns.items()),
        )

    @staticmethod
    def _gathered(
        rows: DataFrame, element: str, name: str, owner: str | None = None
    ) -> DataFrame:
        """Collect a sorted array per book, or per parent key ``owner`` within it. Its size is bounded by the file's."""
        keys = [expr(f"{owner} AS Z_PK")] if owner else []
        return rows.groupBy("file_id", *keys).agg(
            expr(f"sort_array(collect_list({element})) AS {name}")
        )

    def books(self) -> DataFrame:
        entities = self._raw.table("Z_PRIMARYKEY").dropna()
        quote_fields = "ZFROMCURRENCY, ZTOCURRENCY, floor(ZQUOTEDATE), ZEXCHANGERATE, ZMANUALEXCHANGERATE, ZDELETIONCOUNT"
        return (
            self._books.join(
                self._raw.verdicts().select("file_id", "has_tag_bridge"), "file_id"
            )
            .join(
                self._gathered(entities, "struct(Z_ENT, Z_NAME)", "entities"), "file_id"
            )
            .join(
                self._gathered(
                    self._raw.table("ZFOREXQUOTE"),
                    f"struct({quote_fields})",
                    "spot_quotes",
                ),
                "file_id",
                "left",
            )
            .join(extract_home_currencies(self._raw), "file_id", "left")
        )

    def accounts(self) -> DataFrame:
        banks = self._raw.table("ZFINANCIALINSTITUTION")
        return self.rows(
            "ZACCOUNT",
            "account_id",
            banks.selectExpr(
                "file_id", "Z_PK AS ZFINANCIALINSTITUTION", "ZNAME AS bank"
            ),
            name="ZNAME",
            account_type="ZTYPENAME",
            currency="ZCURRENCY",
            closed="ZCLOSED",
            active="ZACTIVE",
            credit_limit="ZCREDITLIMIT",
            institution="bank",
            last_download_secs="floor(ZONLINEBANKINGLASTCONNECTEDTIMESTAMP)",
            bank_balance="ZONLINEBANKINGLEDGERBALANCEAMOUNT",
            notes="ZNOTES",
        )

    def tags(self) -> DataFrame:
        budgets = self._raw.live("ZBUDGET").selectExpr(
            "file_id", "Z_PK AS ZBUDGET", "ZNAME"
        )
        items = self._raw.live("ZBUDGETLINEITEM").selectExpr(
            "file_id", "Z_PK AS ZLINEITEM", "ZBUDGET", "ZCATEGORYTAG"
        )
        targets = (
            self._raw.live("ZBUDGETTARGET")
            .join(items, ["file_id", "ZLINEITEM"])
            .join(budgets, ["file_id", "ZBUDGET"])
        )
        return self.rows(
            "ZTAG",
            "tag_id",
            self._gathered(
                targets,
                "struct(ZNAME, ZEFFECTIVEDATENUM, ZAMOUNT, 0)",
                "targets",
                owner="ZCATEGORYTAG",
            ),
            tag_no="Z_PK",
            entity_no="Z_ENT",
            name="ZNAME",
            parent_id=_global_id_expr("ZPARENTCATEGORY"),
            type_code="ZTYPE",
            hidden="ZHIDDEN",
            tax_ref_us="ZTAXREFUS",
            tax_ref_ca="ZTAXREFCA",
            description="ZUSERDESCRIPTION",
            budget_targets="targets",
        )

    def transactions(self) -> DataFrame:
        return self.rows(
            "ZTRANSACTION",
            "txn_id",
            entity_no="Z_ENT",
            account_id=_global_id_expr("ZACCOUNT"),
            payee_id=_global_id_expr("ZUSERPAYEE"),
            entered_secs="floor(ZENTEREDDATE)",
            posted_secs="floor(ZPOSTEDDATE)",
            created_secs="floor(ZCREATIONTIMESTAMP)",
            amount="ZAMOUNT",
            note="ZNOTE",
            check_number="ZCHECKNUMBER",
            reconcile_code="ZRECONCILESTATUS",
            excluded="ZEXCLUDEFROMREPORTS",
            bank_record_id="ZFITRANSACTION",
            action_code="ZTYPE",
            position_id=_global_id_expr("ZPOSITION"),
            units="ZUNITS",
            cost_basis="ZCOSTBASIS",
            commission="ZCOMMISSION",
            recurrence_json="ZRECURRENCEJSON",
        )

    def lines(self) -> DataFrame:
        return self.rows(
            "ZCASHFLOWTRANSACTIONENTRY",
            "line_id",
            self._gathered(
                self._raw.table(TAG_BRIDGE), "tag_no", "linked_tags", owner="line_no"
            ),
            txn_id=_global_id_expr("ZPARENT"),
            external_no=LINE_NUMBER,
            sequence_no="ZSEQUENCENUMBER",
            category_id=_global_id_expr("ZCATEGORYTAG"),
            amount="ZAMOUNT",
            transfer_ref="ZTRANSFER",
            note="ZNOTE",
            tag_nos="linked_tags",
        )

    def securities(self) -> DataFrame:
        return self.rows(
            "ZSECURITY",
            "security_id",
            name="ZNAME",
            ticker="ZTICKER",
            currency="ZCURRENCY",
            type_code="ZTYPE",
            issue_type="ZISSUETYPE",
            asset_class="ZASSETCLASS",
            watchlist="ZWATCHLIST",
        )

    def positions(self) -> DataFrame:
        lot_expr = "struct(Z_PK, ZLATESTUNITS, ZLATESTCOSTBASIS, floor(ZACQUISITIONDATE), ZDELETIONCOUNT)"
        return self.rows(
            "ZPOSITION",
            "position_id",
            self._gathered(
                self._raw.table("ZLOT"), lot_expr, "own_lots", owner="ZPOSITION"
            ),
            account_id=_global_id_expr("ZACCOUNT"),
            security_id=_global_id_expr("ZSECURITY"),
            lots="own_lots",
        )

    def quotes(self) -> DataFrame:
        return self.rows(
            "ZSECURITYQUOTE",
            "quote_id",
            security_id=_global_id_expr("ZSECURITY"),
            quote_secs="floor(ZQUOTEDATE)",
            close_price="ZCLOSINGPRICE",
        )
