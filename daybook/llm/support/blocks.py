"""Partition documents into blocks and count key occurrences across the corpus.

Shuffling one row per word or n-gram is too expensive for operators that need a lookup for each of them.
Instead, documents are partitioned into blocks of a few megabytes. A block requests each distinct key once,
in one packed row per shard of the key space, and is then cogrouped with the responses. This limits skew: even
a hot key reaches its shard only once per block. Within a query the texts are shuffled once, regardless of how
many times their blocks are read.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    octet_length,
    shiftrightunsigned,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from daybook.llm.support.arrays import (
    from_binaries,
    run_start_mask,
    sum_by_key,
    to_binaries,
)
from daybook.llm.support.frames import compute_partition_count, sanitize_utf8
from daybook.llm.support.tasks import (
    BATCH_BYTES,
    ROW_BYTES,
    Columns,
    map_cogroups,
    map_groups,
)

KEYS_PER_SHARD = 1_500_000
BYTES_PER_WORD = 6


@dataclass(frozen=True)
class DocumentBlocks:
    """Documents with a hash of their id (``draw``) and the index of the hash range it falls in (``block``).

    Each block is sorted by id and text before processing, so task retries are deterministic.
    """

    rows: DataFrame
    estimated_words: int

    @classmethod
    def deal(cls, docs: DataFrame, block_bytes: int = BATCH_BYTES) -> DocumentBlocks:
        """Compute the corpus size and hash-partition it evenly into blocks by id, or by text if the id is null."""
        docs = docs.withColumn("doc_id", col("doc_id").cast("long"))
        total_bytes = (
            docs.agg(F.sum(coalesce(octet_length("text"), lit(0)) + ROW_BYTES)).first()[
                0
            ]
            or 0
        )
        range_size = (
            2**62
            // compute_partition_count(docs.sparkSession, total_bytes, block_bytes)
            + 1
        )
        doc_hash = when(col("doc_id").isNull(), xxhash64("text")).otherwise(
            xxhash64("doc_id")
        )
        df = docs.withColumns(
            {"text": sanitize_utf8(), "draw": shiftrightunsigned(doc_hash, 2)}
        )
        return cls(
            df.withColumn("block", expr(f"int(draw div {range_size})")),
            total_bytes // BYTES_PER_WORD,
        )

    def map(
        self, func: Callable[[pa.Table], Columns], schema: StructType | str
    ) -> DataFrame:
        """Apply ``func`` to each block."""
        return map_groups(
            self.rows, "block", lambda block: func(_sort_block(block)), schema
        )

    def meet(
        self,
        other_df: DataFrame,
        func: Callable[[pa.Table, pa.Table], Columns],
        schema: StructType | str,
    ) -> DataFrame:
        """Cogroup with ``other_df`` on ``block`` and apply ``func`` to each block and its matching rows."""
        return map_cogroups(
            self.rows,
            other_df,
            "block",
            lambda block, other: func(_sort_block(block), other),
            schema,
        )


@dataclass(frozen=True)
class ShardedCounter:
    """Counts hashed keys over all blocks, in shards of 2^32 slots.

    About one key in 3,000 collides with another and is overcounted, by the same amount in every block.
    Keys are never undercounted, so a count of one guarantees that a key is unique.
    """

    shards: int

    @classmethod
    def sized(
        cls, blocks: DocumentBlocks, keys_per_word: float = 1.0
    ) -> ShardedCounter:
        """Create a counter with enough shards for the estimated number of keys in the blocks."""
        return cls(
            compute_partition_count(
                blocks.rows.sparkSession,
                blocks.estimated_words * keys_per_word,
                KEYS_PER_SHARD,
            )
        )

    def count(
        self, blocks: DocumentBlocks, extract_keys: Callable[[pa.Table], np.ndarray]
    ) -> DataFrame:
        """Count keys across the corpus and return per-block responses, to be decoded with ``totals``."""

        def build_requests(block: pa.Table) -> Columns:
            slots, counts = np.unique(
                self._slots(extract_keys(block)), return_counts=True
            )
            return with_block_id(
                block,
                pack_by_shard(
                    slots >> 32,
                    slots=slots.astype(np.uint32),
                    counts=counts.astype(np.uint32),
                ),
            )

        def aggregate_counts(requests: pa.Table) -> Columns:
            slots, offsets = from_binaries(requests["slots"], np.uint32)
            _, sums, inverse = sum_by_key(
                slots, from_binaries(requests["counts"], np.uint32)[0]
            )
            return build_response(
                requests,
                np.minimum(sums, 2**32 - 1).astype(np.uint32)[inverse],
                offsets,
            )

        return map_groups(
            blocks.map(
                build_requests, "block int, shard int, slots binary, counts binary"
            ),
            "shard",
            aggregate_counts,
            RESPONSE_SCHEMA,
        )

    def totals(self, keys: np.ndarray, responses: pa.Table) -> np.ndarray:
        """Return the corpus-wide count of each key. ``keys`` must be the keys the block supplied to ``count``."""
        return read_responses(responses, np.uint32)[
            np.unique(self._slots(keys), return_inverse=True)[1]
        ]

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return keys % np.uint64(self.shards << 32)


RESPONSE_SCHEMA = "block int, shard int, answers binary"


def pack_by_shard(shards: np.ndarray, **values: np.ndarray) -> Columns:
    """Return one row per run of equal shard ids, with that run's values packed into binary columns."""
    starts = np.flatnonzero(run_start_mask(shards))
    offsets = np.append(starts, len(shards))
    packed = {name: to_binaries(column, offsets) for name, column in values.items()}
    return {"shard": shards[starts].astype(np.int32), **packed}


def with_block_id(block: pa.Table, requests: Columns) -> Columns:
    """Add the id of the source block to its shard requests."""
    return {"block": pa.repeat(block["block"][0], len(requests["shard"])), **requests}


def build_response(
    requests: pa.Table, results: np.ndarray, offsets: np.ndarray
) -> Columns:
    """Build response rows keyed by the requesting block, with one result per packed request value."""
    return {
        "block": requests["block"],
        "shard": requests["shard"],
        "answers": to_binaries(results, offsets),
    }


def read_responses(responses: pa.Table, dtype: np.typing.DTypeLike) -> np.ndarray:
    """Unpack a block's responses. Results are in request order if the requests were sorted by shard."""
    return from_binaries(responses.sort_by("shard")["answers"], dtype)[0]


def _sort_block(block: pa.Table) -> pa.Table:
    return block.sort_by([("doc_id", "ascending"), ("text", "ascending")])
