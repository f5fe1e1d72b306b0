"""Extract uploaded ledger databases to Parquet so that all downstream processing runs in Spark.

A snapshot is a complete SQLite file; snapshots of the same ledger share a ``store_name``. Each file's
validation status (``verdict``) is the first of these that applies, and only accepted files are extracted:

``not_a_store``
    The file is empty or is not a SQLite database.
``unreadable``
    It is truncated or corrupt, or its latest changes are in a WAL or journal sidecar file.
``closed``
    It has no account table, e.g. because it was copied while closed in the owner's application.
``unknown_schema``
    It doesn't declare all the entities required for transactions, categories and tags.
``accepted``
    None of the above.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from functools import partial
from urllib.parse import unquote, urlsplit

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, regexp_replace, substr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from daybook.functions.dates import seconds_to_date
from daybook.sources import sqlite_file
from daybook.sources.sqlite_file import ACCEPTED, TAG_BRIDGE, VERDICTS
from daybook.sources.storage import get_absolute_path

cloudpickle.register_pickle_by_value(sqlite_file)

# The columns to extract from each raw table, as bigint, double, string or binary.
Layout = Mapping[str, str]

BASE_ROW_SCHEMA = "Z_PK bigint, Z_ENT bigint, ZDELETIONCOUNT bigint"

CORE_LAYOUT: Layout = {
    "Z_PRIMARYKEY": "Z_ENT bigint, Z_NAME string",
    "ZDOCUMENTPROPERTY": "Z_PK bigint, ZNAME string, ZSTRINGVALUE string",
    "ZACCOUNT": f"{BASE_ROW_SCHEMA}, ZNAME string, ZTYPENAME string, ZCURRENCY string, ZCLOSED bigint",
    "ZUSERPAYEE": f"{BASE_ROW_SCHEMA}, ZNAME string",
    "ZTAG": f"{BASE_ROW_SCHEMA}, ZNAME string, ZTYPE bigint, ZPARENTCATEGORY bigint",
    "ZTRANSACTION": f"""{BASE_ROW_SCHEMA}, ZACCOUNT bigint, ZUSERPAYEE bigint, ZENTEREDDATE double, ZAMOUNT double,
        ZRECONCILESTATUS bigint, ZNOTE string""",
    "ZCASHFLOWTRANSACTIONENTRY": f"{BASE_ROW_SCHEMA}, ZPARENT bigint, ZCATEGORYTAG bigint, ZAMOUNT double",
    TAG_BRIDGE: "line_no bigint, tag_no bigint",
}

VERDICT_SCHEMA = (
    "store_name string, uploaded_at timestamp, verdict string, has_tag_bridge boolean"
)

# Suffixes of SQLite sidecar files. The first two hold changes that are not in the main database file.
LOG_ENDINGS = ("-wal", "-journal")
INDEX_ENDING = "-shm"

# Broadcast up to this many file ids (about 100 MB in memory) to avoid shuffling file contents.
MAX_BROADCAST_IDS = 4_000_000


def select_core_tables(*names: str) -> Layout:
    """Return the subset of ``CORE_LAYOUT`` for the given tables."""
    return {name: CORE_LAYOUT[name] for name in names}


def read_snapshot_folder(spark: SparkSession, path: str) -> DataFrame:
    """Recursively read the files under a folder into the ``store_files`` schema.

    The store name is the file's parent folder relative to ``path``; each top-level file is its own store.
    A database with a WAL or journal file is incomplete, so it is truncated to its header to fail validation.
    """
    root = get_absolute_path(spark, path).rstrip("/") + "/"
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    )
    listed_names = [
        (unquote(urlsplit(uri).path).removeprefix(root),) for uri in files.inputFiles()
    ]
    files = files.withColumn(
        "name",
        substr(regexp_replace("path", "^[^/]*:(//[^/]*)?", ""), lit(len(root) + 1)),
    )

    # The scan skips zero-length files, so recover them from Spark's file listing.
    empty_files = spark.createDataFrame(listed_names, "name string").join(
        files.select("name"), "name", "left_anti"
    )
    log_pattern = f"({'|'.join(LOG_ENDINGS)})$"
    logs = files.where(col("name").rlike(log_pattern)).select(
        regexp_replace("name", log_pattern, "").alias("name")
    )
    logs = logs.distinct().withColumn("has_log", lit(True))
    can_broadcast_logs = (
        sum(name.endswith(LOG_ENDINGS) for (name,) in listed_names)
        <= MAX_BROADCAST_IDS // 10
    )
    return (
        files.join(
            logs.hint("broadcast") if can_broadcast_logs else logs, "name", "left"
        )
        .unionByName(empty_files, allowMissingColumns=True)
        .where(~col("name").rlike(f"{log_pattern}|{INDEX_ENDING}$"))
        .selectExpr(
            "xxhash64(name, modificationTime, has_log) AS file_id",
            "regexp_replace(name, '/[^/]*$', '') AS store_name",
            "coalesce(modificationTime, timestamp_seconds(0)) AS uploaded_at",
            f"if(has_log, substr(content, 1, {len(sqlite_file.SQLITE_MAGIC)}), content) AS content",
        )
    )


def summarize_deliveries(files: DataFrame) -> DataFrame:
    """Return each file's id and store, and whether it was delivered exactly once (``came_once``)."""
    return files.groupBy("file_id", "store_name").agg(expr("count(*) = 1 AS came_once"))


def each_once(
    files: DataFrame,
    skip: DataFrame | None = None,
    only: DataFrame | None = None,
    delivered: DataFrame | None = None,
) -> DataFrame:
    """Deduplicate files by ``file_id``, optionally excluding the ids in ``skip`` or keeping just those in ``only``.

    Files are selected by id alone. Those delivered once bypass the deduplication shuffle, and no content is
    read if nothing is selected. If ids cannot be scanned without reading file contents, pass the materialized
    output of ``summarize_deliveries`` as ``delivered``.
    """
    files = files.select("file_id", "store_name", "uploaded_at", "content")
    deliveries = summarize_deliveries(files) if delivered is None else delivered
    for ids, join_type in ((skip, "left_anti"), (only, "left_semi")):
        deliveries = (
            deliveries
            if ids is None
            else deliveries.join(ids.select("file_id"), "file_id", join_type)
        )
    unique_count, duplicated_count = deliveries.agg(
        expr("count_if(came_once)"), expr("count_if(NOT came_once)")
    ).first()

    def filter_files(condition: str, id_count: int) -> DataFrame:
        ids = deliveries.where(condition).select("file_id")
        matched_files = files.join(
            ids.hint("broadcast") if id_count <= MAX_BROADCAST_IDS else ids,
            "file_id",
            "left_semi",
        )
        return matched_files if id_count else files.limit(0)

    return filter_files("came_once", unique_count).union(
        filter_files("NOT came_once", duplicated_count).dropDuplicates(["file_id"])
    )


def get_latest_files(files: DataFrame) -> DataFrame:
    """Return the latest uploaded file for each store, breaking ties by the highest ``file_id``."""
    latest_file = expr("max(struct(uploaded_at, file_id)) AS newest")
    return files.groupBy("store_name").agg(latest_file).select("store_name", "newest.*")


class RawTables:
    """Tables extracted from multiple snapshots: one Parquet partition per table, with a ``file_id`` on every row."""

    def __init__(
        self, spark: SparkSession, folder: str, layout: Layout = CORE_LAYOUT
    ) -> None:
        self._fields, schema = _build_union_schema(layout)
        self._rows = spark.read.schema(schema).parquet(folder)

    @classmethod
    def unpack(
        cls,
        files: DataFrame,
        path: str,
        layout: Layout,
        renumbered_columns: Collection[str] = (),
    ) -> RawTables:
        """Validate and decode deduplicated files (see ``each_once``). An empty layout only validates them."""
        field_mapping, schema = _build_union_schema(layout)
        request = sqlite_file.ExtractionRequest(
            field_mapping, to_arrow_schema(schema), renumbered_columns
        )
        decoded_df = files.mapInArrow(
            partial(sqlite_file.decode_files, request=request), schema
        )
        decoded_df.write.mode("overwrite").option(
            "partitionOverwriteMode", "static"
        ).partitionBy("part").parquet(path)
        return cls(files.sparkSession, path, layout)

    @classmethod
    def unpack_newest(
        cls,
        files: DataFrame,
        folder: str,
        layout: Layout,
        renumbered_columns: Collection[str] = (),
    ) -> RawTables:
        """Validate all files, and decode only the latest accepted file for each store."""
        latest_files = get_latest_files(
            cls.unpack(each_once(files), f"{folder}/examined", {}).accepted()
        )
        return cls.unpack(
            each_once(files, only=latest_files),
            f"{folder}/unpacked",
            layout,
            renumbered_columns,
        )

    def table(self, name: str) -> DataFrame:
        """Return all rows of a raw table, with its declared columns."""
        select_exprs = (
            f"`{field}` AS `{column}`" for column, field in self._fields[name].items()
        )
        return self._rows.where(f"part = '{name}'").selectExpr("file_id", *select_exprs)

    def live(self, name: str, times: Sequence[str] = ()) -> DataFrame:
        """Return a raw table without its soft-deleted rows, converting the ``times`` columns to dates."""
        active_df = self.table(name).where("ZDELETIONCOUNT = 0").drop("ZDELETIONCOUNT")
        return active_df.withColumns(
            {column: seconds_to_date(column) for column in times}
        )

    def verdicts(self) -> DataFrame:
        """Return one row per file, with its store, upload time and validation status."""
        return self.table(VERDICTS)

    def accepted(self) -> DataFrame:
        """Return the files that passed validation."""
        return self.verdicts().where(col("verdict") == ACCEPTED).drop("verdict")

    def rejected(self) -> DataFrame:
        """Return the files that failed validation, with the reason in ``verdict``."""
        return self.verdicts().where(col("verdict") != ACCEPTED)


def _build_union_schema(layout: Layout) -> tuple[dict[str, dict[str, str]], StructType]:
    """Return each table's column-to-field mapping and the union schema of all tables.

    Columns with the same name share a field unless their types differ.
    """
    field_mapping = {}
    schema = StructType.fromDDL("file_id bigint, part string")
    for table, ddl in {VERDICTS: VERDICT_SCHEMA, **layout}.items():
        field_mapping[table] = {}
        for column in StructType.fromDDL(ddl):
            has_type_conflict = (
                column.name in schema.names
                and schema[column.name].dataType != column.dataType
            )
            field = (
                f"{column.name}_{column.dataType.simpleString()}"
                if has_type_conflict
                else column.name
            )
            field_mapping[table][column.name] = field
            if field not in schema.names:
                schema.add(field, column.dataType)
    return field_mapping, schema
