"""Extract transactions, lines and balances from unpacked snapshots, and diff consecutive snapshots.

Joins are scoped to a single file, and row types are resolved from that file's entity numbers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import coalesce, col, collect_list, expr, lag

from daybook.functions.codes import ENTITIES, STATUSES, decode, transaction_kind
from daybook.functions.money import EXACT_TYPE
from daybook.functions.text import join_sorted_labels
from daybook.model.books import infer_base_currency
from daybook.operators.hierarchy import flatten_hierarchy
from daybook.operators.joins import allow_skew_split
from daybook.params import Params
from daybook.sources.snapshots import RawTables, select_core_tables, get_latest_files
from daybook.sources.sqlite_file import ACCEPTED, TAG_BRIDGE

HOME_CURRENCY_SETTING = "homeCurrencyCode"

# The raw tables required for each output.
CHANGE_TABLES = select_core_tables("ZTRANSACTION")
BALANCE_TABLES = select_core_tables("Z_PRIMARYKEY", "ZACCOUNT", "ZTRANSACTION")
TRANSACTION_TABLES = select_core_tables(*BALANCE_TABLES, "ZUSERPAYEE")
LINE_TABLES = select_core_tables(
    *BALANCE_TABLES, "ZTAG", "ZCASHFLOWTRANSACTIONENTRY", TAG_BRIDGE
)


def _get_entity_numbers(raw: RawTables) -> DataFrame:
    entity_exprs = (
        expr(f"min(Z_ENT) FILTER (WHERE Z_NAME = '{name}') AS {kind}_entity")
        for kind, name in ENTITIES.items()
    )
    return allow_skew_split(
        raw.table("Z_PRIMARYKEY").groupBy("file_id").agg(*entity_exprs), "file_id"
    )


def extract_home_currencies(raw: RawTables) -> DataFrame:
    """Return the ``home_currency`` of each file that has the setting."""
    return (
        raw.table("ZDOCUMENTPROPERTY")
        .filter(f"ZNAME = '{HOME_CURRENCY_SETTING}' AND ZSTRINGVALUE != ''")
        .groupBy("file_id")
        .agg(expr("min_by(ZSTRINGVALUE, Z_PK) AS home_currency"))
    )


def _extract_accounts(raw: RawTables) -> DataFrame:
    return raw.live("ZACCOUNT").selectExpr(
        "file_id", "Z_PK AS account_no", "ZNAME AS account", "ZCURRENCY AS currency"
    )


def _extract_raw_transactions(raw: RawTables) -> DataFrame:
    return raw.live("ZTRANSACTION", times=["ZENTEREDDATE"]).selectExpr(
        "file_id",
        "Z_PK AS txn_no",
        "Z_ENT AS entity_no",
        "ZACCOUNT AS account_no",
        "ZUSERPAYEE AS payee_no",
        "ZENTEREDDATE AS txn_date",
        "ZAMOUNT AS amount",
        "ZRECONCILESTATUS AS reconcile_code",
        "ZNOTE AS note",
    )


def _extract_transactions(raw: RawTables) -> DataFrame:
    accounts = _extract_accounts(raw).join(_get_entity_numbers(raw), "file_id")
    return (
        _extract_raw_transactions(raw)
        .join(accounts, ["file_id", "account_no"])
        .withColumn("kind", transaction_kind())
    )


def _extract_posted_transactions(raw: RawTables) -> DataFrame:
    return _extract_transactions(raw).filter("kind != 'scheduled'")


def profile_files(raw: RawTables) -> DataFrame:
    """Return each file's ``verdict`` and, if accepted, its base currency, posted transaction count and date range."""
    settings = raw.accepted().join(extract_home_currencies(raw), "file_id", "left")
    txn_stats = (
        _extract_posted_transactions(raw)
        .groupBy("file_id")
        .agg(
            expr("count(*) AS posted"),
            expr("min(txn_date) AS first_date"),
            expr("max(txn_date) AS last_date"),
        )
    )
    return (
        raw.verdicts()
        .join(
            infer_base_currency(settings, _extract_accounts(raw), "file_id"),
            "file_id",
            "left",
        )
        .join(txn_stats, "file_id", "left")
        .withColumn(
            "transactions",
            expr(f"if(verdict = '{ACCEPTED}', coalesce(posted, 0), NULL)"),
        )
        .selectExpr(
            "file_id",
            "store_name",
            "verdict",
            "base_currency",
            "transactions",
            "first_date",
            "last_date",
        )
    )


def current_transactions(raw: RawTables) -> DataFrame:
    """Return the transactions of non-deleted accounts in each store's latest file."""
    payees = raw.table("ZUSERPAYEE").selectExpr(
        "file_id", "Z_PK AS payee_no", "ZNAME AS payee"
    )
    return (
        _extract_transactions(raw)
        .join(get_latest_files(raw.accepted()), "file_id")
        .join(payees, ["file_id", "payee_no"], "left")
        .withColumn("status", decode("reconcile_code", STATUSES))
        .selectExpr(
            "store_name",
            "txn_no",
            "file_id",
            "kind",
            "txn_date",
            "account",
            "currency",
            "payee",
            "amount",
            "status",
        )
    )


def extract_current_lines(raw: RawTables) -> DataFrame:
    """Return the posted split lines in each store's latest file, with category path and tags."""
    latest_files = get_latest_files(raw.accepted())
    categories = (
        raw.live("ZTAG")
        .join(
            _get_entity_numbers(raw).join(latest_files, "file_id", "left_semi"),
            "file_id",
        )
        .filter("Z_ENT = category_entity")
        .selectExpr(
            "file_id", "Z_PK AS id", "ZPARENTCATEGORY AS parent_id", "ZNAME AS name"
        )
    )
    paths = flatten_hierarchy(categories, "file_id").selectExpr(
        "file_id", "id AS category_no", "path AS category"
    )
    tags = (
        raw.table(TAG_BRIDGE)
        .distinct()
        .join(
            raw.table("ZTAG").selectExpr("file_id", "Z_PK AS tag_no", "ZNAME"),
            ["file_id", "tag_no"],
        )
        .groupBy("file_id", "line_no")
        .agg(join_sorted_labels(collect_list("ZNAME"), ", ").alias("tags"))
    )
    return (
        raw.live("ZCASHFLOWTRANSACTIONENTRY")
        .selectExpr(
            "file_id",
            "Z_PK AS line_no",
            "ZPARENT AS txn_no",
            "ZCATEGORYTAG AS category_no",
            "ZAMOUNT AS amount",
        )
        .join(latest_files, "file_id")
        .join(
            _extract_posted_transactions(raw).select("file_id", "txn_no", "txn_date"),
            ["file_id", "txn_no"],
        )
        .join(paths, ["file_id", "category_no"], "left")
        .join(tags, ["file_id", "line_no"], "left")
        .selectExpr(
            "store_name", "line_no", "txn_no", "txn_date", "category", "amount", "tags"
        )
    )


def current_balances(raw: RawTables, params: Params) -> DataFrame:
    """Count and sum posted transactions through today, per non-deleted account in each store's latest file."""
    totals = (
        _extract_posted_transactions(raw)
        .filter(col("txn_date") <= params.today)
        .groupBy("file_id", "account_no")
        .agg(
            expr("count(*) AS transactions"),
            expr(f"double(round(sum(try_cast(amount AS {EXACT_TYPE})), 2)) AS balance"),
        )
    )
    return (
        _extract_accounts(raw)
        .join(get_latest_files(raw.accepted()), "file_id")
        .join(totals, ["file_id", "account_no"], "left")
        .fillna(0, ["transactions", "balance"])
        .selectExpr(
            "store_name",
            "account_no",
            "file_id",
            "account",
            "currency",
            "transactions",
            "balance",
        )
    )


def _pair_consecutive_files(raw: RawTables) -> DataFrame:
    """Pair each accepted file with its predecessor as ``earlier_id``, omitting each store's first file.

    Files are sorted within hourly buckets and the buckets are sorted separately, so that no single
    task has to sort all uploads of a high-volume store.
    """
    files = raw.accepted().withColumn(
        "hour", expr("floor(unix_seconds(uploaded_at) / 3600)")
    )
    hour_window = Window.partitionBy("store_name", "hour").orderBy(
        "uploaded_at", "file_id"
    )
    hourly_buckets = (
        files.groupBy("store_name", "hour")
        .agg(expr("max_by(file_id, struct(uploaded_at, file_id)) AS last_id"))
        .withColumn(
            "carried_id",
            lag("last_id").over(Window.partitionBy("store_name").orderBy("hour")),
        )
    )
    return (
        files.join(hourly_buckets, ["store_name", "hour"])
        .withColumn(
            "earlier_id", coalesce(lag("file_id").over(hour_window), "carried_id")
        )
        .filter("earlier_id IS NOT NULL")
        .select("file_id", "store_name", "earlier_id")
    )


def diff_transactions(raw: RawTables) -> DataFrame:
    """Diff non-deleted transactions between a store's consecutive snapshots, returning additions, removals and edits."""
    file_pairs = _pair_consecutive_files(raw)
    versions = _extract_raw_transactions(raw).selectExpr(
        "file_id AS seen_in",
        "txn_no",
        "struct(account_no, payee_no, txn_date, amount, reconcile_code, note) AS fields",
    )
    join_keys = ["file_id", "txn_no", "store_name"]
    old = file_pairs.join(versions, expr("seen_in = earlier_id")).selectExpr(
        *join_keys, "fields AS old"
    )
    new = file_pairs.join(versions, expr("seen_in = file_id")).selectExpr(
        *join_keys, "fields AS new"
    )
    return (
        old.join(new, join_keys, "full")
        .filter("NOT old <=> new")
        .selectExpr(
            *join_keys,
            "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'edited' END AS change",
            "old.txn_date AS old_date",
            "old.amount AS old_amount",
            "new.txn_date AS new_date",
            "new.amount AS new_amount",
        )
    )
