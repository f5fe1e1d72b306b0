"""Column expressions and joins for document DataFrames. Nothing here runs Python on an executor."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    lit,
    make_valid_utf8,
    pmod,
    regexp_extract_all,
    struct,
    xxhash64,
)

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def sanitize_utf8(col_name: str = "text") -> Column:
    """Replace invalid UTF-8 bytes with U+FFFD. Spark tolerates them, but Python does not."""
    return make_valid_utf8(col(col_name).cast("string"))


def text_or_empty(col_name: str = "text") -> Column:
    """Apply ``sanitize_utf8`` and replace nulls with the empty string."""
    return coalesce(sanitize_utf8(col_name), lit(""))


def split_words(text: Column | str) -> Column:
    """Split text on ASCII whitespace into an array of words, preserving order."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def alias_passthrough_columns(rows: DataFrame, *input_cols: str) -> DataFrame:
    """Give all columns except ``input_cols`` positional aliases to avoid collisions with an operator's columns."""
    return rows.toDF(
        *(
            name if name in input_cols else f"_aside_{i}"
            for i, name in enumerate(rows.columns)
        )
    )


def restore_passthrough_columns(
    result_df: DataFrame, original_df: DataFrame, *output_cols: str
) -> DataFrame:
    """Undo ``alias_passthrough_columns``, restoring the original column names and order.

    ``output_cols`` are appended and replace any original columns of the same name.
    """
    columns = [
        col(f"_aside_{i}" if f"_aside_{i}" in result_df.columns else name).alias(name)
        for i, name in enumerate(original_df.columns)
        if name.lower() not in output_cols
    ]
    return result_df.select(*columns, *output_cols)


def with_columns_no_inline(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add columns while preventing Catalyst from inlining their expressions downstream.

    Catalyst may inline a regular column into a filter, or into a lambda, where it would be recomputed for
    every array element. A generator acts as an optimisation barrier.
    """
    return rows.select(
        "*",
        inline(array(struct(*(value.alias(name) for name, value in columns.items())))),
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def compute_partition_count(
    spark: SparkSession, total_size: float, target_size: float
) -> int:
    """Return enough partitions to average at most ``target_size`` each, and at least the shuffle partition count."""
    return max(math.ceil(total_size / target_size), get_shuffle_partitions(spark))


def hint_shuffle_hash(lookup: DataFrame) -> DataFrame:
    """Hint a shuffle hash join for a narrow table that grows with the corpus and must not be broadcast.

    Spark would estimate its size from the compressed files, which can be a tenth of the broadcast size.
    """
    return lookup.hint("shuffle_hash")


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    by: Column,
    how: str = "inner",
) -> DataFrame:
    """Join to a lookup table with one row per join key, spreading skewed keys over all partitions.

    Each row is salted with a hash of ``by``. A lookup row is replicated only for the salts that occur with its
    key, so rare keys need no replication and hot keys need at most one copy per partition.
    """
    salted = rows.withColumn(
        "_salt", pmod(F.hash(by), lit(get_shuffle_partitions(rows.sparkSession)))
    )
    salted_lookup = (
        salted.select(*keys, "_salt").distinct().join(lookup.hint("merge"), list(keys))
    )
    return salted.join(salted_lookup.hint("merge"), [*keys, "_salt"], how).drop("_salt")


def with_document_key(docs: DataFrame) -> DataFrame:
    """Add ``document``, a non-null composite key that sorts documents by id, with null ids last.

    Rows with the same id and text share a key. Rows that share only an id are distinguished by a text hash.
    """
    doc_id = col("doc_id").cast("long")
    key = struct(
        doc_id.isNull().alias("unnamed"),
        coalesce(doc_id, lit(0)).alias("id"),
        xxhash64(text_or_empty()).alias("version"),
    )
    return docs.withColumn("document", key)
