"""Export any report as CSV or JSON Lines, with options that make the round trip lossless."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Standard CSV: quotes are doubled, whitespace is preserved, an empty field is null and "" is an empty string.
FORMAT_OPTIONS = {
    "csv": {
        "header": "true",
        "escape": '"',
        "charToEscapeQuoteEscaping": '"',
        "lineSep": "\n",
        "multiLine": "true",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
    "json": {"ignoreNullFields": "false"},
}

# Multiline CSV files are not splittable, so keep them small.
ROWS_PER_FILE = 1_000_000


def _options(file_format: str) -> dict[str, str]:
    if file_format not in FORMAT_OPTIONS:
        raise ValueError(
            f"unknown format {file_format!r}; use one of {', '.join(FORMAT_OPTIONS)}"
        )
    return FORMAT_OPTIONS[file_format]


def export_report(report: DataFrame, folder: str, file_format: str) -> None:
    """Write a report to ``<folder>/<file_format>``, overwriting any previous export."""
    writer = report.write.options(
        **_options(file_format), maxRecordsPerFile=ROWS_PER_FILE
    )
    writer.save(f"{folder}/{file_format}", file_format, mode="overwrite")


def read_export(
    spark: SparkSession, folder: str, file_format: str, schema: StructType
) -> DataFrame:
    """Read the output of ``export_report``, failing on any row that doesn't match the schema."""
    reader = spark.read.schema(schema).options(**_options(file_format), mode="FAILFAST")
    if file_format == "csv":
        # The reader also parses "" as null unless nullValue is a sentinel that never occurs in the data.
        reader = reader.option("nullValue", uuid.uuid4().hex)
    return reader.load(f"{folder}/{file_format}", file_format)
