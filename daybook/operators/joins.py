"""Join utilities: size-checked broadcasts, skew handling and null-safe joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from daybook.sources.storage import read_parquet_row_count

# Estimated bytes per row, and per string value (a name or path), in a broadcast hash table.
ROW_OVERHEAD_BYTES = 24
TEXT_BYTES = 40

# Up to this many files, reading Parquet footers is faster than running a count job.
MAX_FOOTERS_TO_READ = 8


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate: the size of a table's files, or a very large value if unknown."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def _get_root_node_name(df: DataFrame) -> str:
    return df._jdf.queryExecution().analyzed().nodeName()


def is_file_table(df: DataFrame) -> bool:
    """Return whether ``df`` is a direct file scan, in which case ``estimate_size_bytes`` is its actual size."""
    return _get_root_node_name(df) == "LogicalRelation" and bool(df.inputFiles())


def has_join_hint(df: DataFrame) -> bool:
    """Return whether ``df`` has a top-level join hint, such as the one ``broadcast_if_small`` adds."""
    return _get_root_node_name(df) == "ResolvedHint"


def _count_rows(df: DataFrame) -> int:
    """Count the rows of a table that is known to be small."""
    files = df.inputFiles() if _get_root_node_name(df) == "LogicalRelation" else []
    if 0 < len(files) <= MAX_FOOTERS_TO_READ and all(
        file.endswith(".parquet") for file in files
    ):
        return sum(read_parquet_row_count(df.sparkSession, file) for file in files)
    return df.coalesce(1).count()


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the session's auto-broadcast join threshold in bytes; negative if disabled."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def is_broadcastable(lookup_df: DataFrame, source_df: DataFrame) -> bool:
    """Return whether a lookup with at most one row per row of ``source_df`` fits the broadcast threshold.

    Spark estimates a join as the product of its sides and a table by its compressed files, and neither
    reflects a lookup's in-memory size. This multiplies the source's row count by the lookup's row width.
    """
    threshold = get_broadcast_threshold(source_df.sparkSession)
    row_bytes = ROW_OVERHEAD_BYTES + sum(
        TEXT_BYTES if dtype == "string" else 8 for _, dtype in lookup_df.dtypes
    )
    return (
        estimate_size_bytes(source_df) <= threshold
        and _count_rows(source_df) * row_bytes <= threshold
    )


def broadcast_if_small(lookup_df: DataFrame, source_df: DataFrame) -> DataFrame:
    """Broadcast a lookup if it ``is_broadcastable``. Otherwise Spark shuffles both sides and splits hot keys."""
    return (
        lookup_df.hint("broadcast")
        if is_broadcastable(lookup_df, source_df)
        else lookup_df
    )


def left_join_salting_nulls(df: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Left join, salting null keys so that they don't all go to one task.

    The salt is a hash of ``book_id`` and ``txn_date``, or of all columns if neither is present.
    Salting is skipped if the lookup is hinted or small enough to broadcast, as a broadcast needs no shuffle.
    """
    if has_join_hint(lookup_df) or estimate_size_bytes(
        lookup_df
    ) <= get_broadcast_threshold(df.sparkSession):
        return df.join(lookup_df, key, "left")
    salt_cols = (
        ", ".join(name for name in ("book_id", "txn_date") if name in df.columns) or "*"
    )
    left_df = df.selectExpr("*", f"if({key} IS NULL, hash({salt_cols}), 0) AS _spread")
    # Spark would turn a comparison with a literal 0 into a filter, and shuffle by the join key alone.
    right_df = lookup_df.selectExpr("*", f"int({key} IS NULL) AS _spread")
    return left_df.join(right_df, [key, "_spread"], "left").drop("_spread")


def apply_bloom_filter(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Drop most rows whose ``key`` is not in ``keys_df``, without shuffling ``df``. Matches are always kept.

    Each key sets two bits in a Bloom filter, stored as one row per 64-bit word. Its size is fixed by the
    broadcast threshold, so more keys only raise the false positive rate; an exact join must follow. It is
    effective up to about one key per two bytes of the threshold. Small inputs are returned unchanged.
    """
    threshold = get_broadcast_threshold(df.sparkSession)
    num_words = threshold // (ROW_OVERHEAD_BYTES + 16)
    if num_words < 1 or estimate_size_bytes(df) <= threshold:
        return df
    word_index = f"pmod(xxhash64({key}), {num_words})"
    mask = f"(shiftleft(1L, hash({key}) & 63) | shiftleft(1L, shiftright(hash({key}), 6) & 63))"
    bloom_df = keys_df.groupBy(expr(f"{word_index} AS _word")).agg(
        expr(f"bit_or({mask}) AS _bits")
    )
    return df.join(
        bloom_df.hint("broadcast"),
        expr(f"{word_index} = _word AND ({mask} & ~_bits) = 0"),
        "left_semi",
    )


def shared(df: DataFrame, *partition_cols: str) -> DataFrame:
    """Add an optimization barrier so that all query branches reading ``df`` reuse one scan and one shuffle.

    Spark reuses a shuffle only where the plans below it are equal, and per-branch predicate pushdown and
    column pruning make them differ. Nothing is pushed through the generator, so filter and project first.
    ``partition_cols``, which must not be nullable, bypass the generator to preserve the output partitioning.
    """
    other_cols = (
        [name for name in df.columns if name not in partition_cols]
        if partition_cols
        else ["*"]
    )
    return df.selectExpr(
        *partition_cols, f"inline(array(struct({', '.join(other_cols)})))"
    )


def allow_skew_split(df: DataFrame, *keys: str) -> DataFrame:
    """Hide the partitioning by ``keys`` from the planner, so that a join on them can split a hot key.

    Adaptive execution splits a skewed partition only if both sides come directly from a shuffle, and no
    downstream step relies on the join's partitioning. Spark skips the shuffle for a lookup that was grouped
    by the keys, and all the other side's rows for one key then go to one task. Wrapping the keys in an
    identity expression forces the shuffle.
    """
    return df.withColumns({key: expr(f"greatest({key}, {key})") for key in keys})


def null_safe_semi_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``left_df`` with a match in ``right_df``, using null-safe equality."""
    return _null_safe_join(left_df, right_df, keys, "left_semi")


def null_safe_anti_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``left_df`` with no match in ``right_df``, using null-safe equality."""
    return _null_safe_join(left_df, right_df, keys, "left_anti")


def _null_safe_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    keys_df = right_df.selectExpr(*(f"{name} AS _{name}" for name in keys))
    return left_df.join(
        keys_df, expr(" AND ".join(f"{name} <=> _{name}" for name in keys)), how
    )
