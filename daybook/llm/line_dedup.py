"""Deduplicate runs of lines with content-defined chunking, using only built-in Spark SQL functions.

Chunk boundaries are set by a rolling hash over the last few line hashes, so they depend only on nearby lines. A
shared block is split the same way wherever it appears, and an edit shifts only the adjacent boundaries.
"""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_min,
    array_size,
    coalesce,
    col,
    collect_set,
    concat,
    flatten,
    get,
    inline,
    least,
    lit,
    pmod,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from daybook.llm.support.frames import (
    WORD_PATTERN,
    with_columns_no_inline,
    hint_shuffle_hash,
    restore_passthrough_columns,
    salted_join,
    alias_passthrough_columns,
    with_document_key,
)
from daybook.sources.storage import ScratchSpace

# The rolling hash is a polynomial in HASH_BASE modulo this prime, small enough for products to fit in 64 bits.
HASH_MODULUS = 2**31 - 1
HASH_BASE = 1_000_003

COUNT_COLUMNS = ("n_lines", "n_removed_chunks", "n_removed_lines")


def remove_repeated_chunks(
    docs: DataFrame, window: int = 2, divisor: int = 2, min_lines: int = 2
) -> DataFrame:
    """Deduplicate line chunks across the corpus, adding ``clean_text`` along with line and removal counts.

    The first occurrence of each chunk, ordered by id and then line number, is kept. Hashes only identify
    candidates; a chunk is removed only if it is byte-identical to an earlier one. See ``split_line_chunks`` for the
    parameters.

    Null text stays null and has zero lines; empty text stays empty. Rows with the same id and text are treated as
    one document and get the same result. Rows that share only an id are ordered by text hash, and null ids sort
    last. Runtime is linear in text length. Other columns pass through unless they share a name with an output
    column. Empty input returns an empty DataFrame.
    """
    df = with_document_key(alias_passthrough_columns(docs, "doc_id", "text"))
    chunks = _split_chunks(df, "document", window, divisor, min_lines).withColumn(
        "hash", xxhash64("chunk")
    )
    chunk_position = struct("document", "first_line")
    with ScratchSpace(docs.sparkSession, "line-dedup") as scratch:
        duplicate_hashes = scratch.table(
            chunks.groupBy("hash").count().filter("count > 1").select("hash")
        )
        candidates = scratch.table(
            salted_join(chunks, duplicate_hashes, ["hash"], by=chunk_position)
        )
        first_occurrences = candidates.groupBy("hash", "chunk").agg(
            F.min(chunk_position).alias("first")
        )
        duplicates = salted_join(
            candidates, first_occurrences, ["hash", "chunk"], by=chunk_position
        ).filter(chunk_position != col("first"))
        removals = scratch.result(
            duplicates.groupBy("document").agg(
                collect_set(struct("first_line", "last_line")).alias("removed")
            )
        )

    df = with_columns_no_inline(
        df.join(hint_shuffle_hash(removals), "document", "left"),
        lines=split(col("text").cast("string"), "\n"),
        gone=flatten(
            transform(
                "removed", lambda chunk: sequence(chunk.first_line, chunk.last_line)
            )
        ),
    )
    kept_line_numbers = array_except(sequence(lit(0), size("lines") - 1), "gone")
    df = df.withColumns(
        {
            "n_lines": _size("lines"),
            "n_removed_chunks": _size("removed"),
            "n_removed_lines": _size("gone"),
            "clean_text": when(col("gone").isNull(), col("text")).otherwise(
                array_join(_lines(kept_line_numbers), "\n")
            ),
        }
    )
    return restore_passthrough_columns(df, docs, *COUNT_COLUMNS, "clean_text")


def split_line_chunks(
    docs: DataFrame, window: int = 2, divisor: int = 2, min_lines: int = 2
) -> DataFrame:
    """Split texts into content-defined chunks, returning ``doc_id``, ``first_line``, ``last_line`` and ``chunk``.

    Texts with fewer than ``min_lines`` non-blank lines are skipped. Chunks cover the entire text, and each has at
    least ``min_lines`` non-blank lines. Blank lines are not counted and attach to the next non-blank line, or to
    the last one if they are trailing.

    A line is a candidate boundary when the rolling hash of the ``window`` lines ending with it is divisible by
    ``divisor``. A chunk ends at the first line of each run of candidates, unless that would leave too few lines on
    either side. These chunks average ``divisor**2 / (divisor - 1)`` lines.

    A chunk longer than both twice that average and ``4 * min_lines`` is split at the minimum rolling hash in each
    interval of a few lines. This way, a run of repeating lines with no natural boundary also yields identical
    chunks. Line numbers are zero-based.
    """
    return _split_chunks(docs, "doc_id", window, divisor, min_lines)


def _split_chunks(
    docs: DataFrame, key_col: str, window: int, divisor: int, min_lines: int
) -> DataFrame:
    if window < 1 or divisor < 2:
        raise ValueError("window must be at least 1 and divisor at least 2")
    min_size = max(min_lines, 1)
    max_size = max(2 * divisor**2 // (divisor - 1), 4 * min_size)
    stride = (max_size + min_size) // 2
    last_index = size("worded") - 1

    def compute_rolling_hash(_: Column, index: Column) -> Column:
        terms = (
            coalesce(get("hashes", index - lag), lit(0))
            * pow(HASH_BASE, lag, HASH_MODULUS)
            % HASH_MODULUS
            for lag in range(window)
        )
        return reduce(operator.add, terms) % HASH_MODULUS

    def is_candidate_boundary(index: Column) -> Column:
        return (get("rolled", index) % divisor).eqNullSafe(0)

    def is_chunk_end(index: Column) -> Column:
        is_run_start = reduce(
            operator.and_,
            (~is_candidate_boundary(index - lag) for lag in range(1, max(min_size, 2))),
            is_candidate_boundary(index),
        )
        return (index == last_index) | (
            is_run_start & index.between(min_size - 1, last_index - min_size)
        )

    def split_oversized_chunk(end: Column, index: Column) -> Column:
        def find_min_hash_position(start: Column) -> Column:
            positions = sequence(start, least(start + stride, end) - min_size)
            hash_positions = transform(
                positions,
                lambda position: struct(
                    get("rolled", position), position.alias("place")
                ),
            )
            return array_min(hash_positions).place

        previous_end = coalesce(get("marked_ends", index - 1), lit(-1))
        forced_ends = transform(
            sequence(previous_end + min_size, end - min_size, lit(stride)),
            find_min_hash_position,
        )
        return when(
            end - previous_end > max_size, concat(forced_ends, array(end))
        ).otherwise(array(end))

    def to_line_number(end: Column) -> Column:
        return when(end == last_index, size("lines") - 1).otherwise(get("worded", end))

    def to_chunk_bounds(last_line: Column, index: Column) -> Column:
        return struct(
            coalesce(get("ends", index - 1) + 1, lit(0)).alias("first_line"),
            last_line.alias("last_line"),
        )

    def with_chunk_text(chunk: Column) -> Column:
        return chunk.withField(
            "chunk",
            array_join(_lines(sequence(chunk.first_line, chunk.last_line)), "\n"),
        )

    df = docs.select(key_col, col("text").cast("string")).filter("text IS NOT NULL")
    df = with_columns_no_inline(df, lines=split("text", "\n")).drop("text")
    non_blank_indices = F.filter(
        sequence(lit(0), size("lines") - 1),
        lambda index: get("lines", index).rlike(WORD_PATTERN),
    )
    df = with_columns_no_inline(df, worded=non_blank_indices).filter(
        size("worded") >= min_size
    )
    line_hashes = transform(
        "worded", lambda index: pmod(xxhash64(get("lines", index)), lit(HASH_MODULUS))
    )
    df = with_columns_no_inline(df, hashes=line_hashes)
    df = with_columns_no_inline(df, rolled=transform("hashes", compute_rolling_hash))
    df = with_columns_no_inline(
        df, marked_ends=F.filter(sequence(lit(0), last_index), is_chunk_end)
    )
    df = with_columns_no_inline(
        df,
        ends=transform(
            flatten(transform("marked_ends", split_oversized_chunk)), to_line_number
        ),
    )
    return df.select(
        key_col, inline(transform(transform("ends", to_chunk_bounds), with_chunk_text))
    )


def _lines(line_numbers: Column) -> Column:
    return transform(line_numbers, lambda index: get("lines", index))


def _size(array_col: str) -> Column:
    return coalesce(array_size(array_col), lit(0)).cast("long")
