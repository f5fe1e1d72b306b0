"""Streaming Parquet file sources for the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from daybook.sources.tables import SCHEMAS

MAX_BATCH_BYTES = 16 * 2**30


def read_table_stream(
    spark: SparkSession, path: str, table: str, batch_bytes: int = MAX_BATCH_BYTES
) -> DataFrame:
    """Stream a raw table in place, reading its existing files and new ones as they arrive.

    Each micro-batch reads whole files up to ``batch_bytes``, and at least one, which bounds the work lost
    if the query stops.
    """
    # Spark can only stream a single file through a glob. This one matches exactly the path, whether file or folder.
    parent, _, name = path.rstrip("/").rpartition("/")
    pattern = f"{parent or '.'}/{{{name}}}"
    return (
        spark.readStream.schema(SCHEMAS[table])
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(pattern)
    )
