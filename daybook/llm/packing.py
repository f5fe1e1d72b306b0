"""Pack whole documents into as few fixed-length training sequences as possible using bin completion.

Pieces are hash-partitioned into pools of a few thousand. Each pool has the same length distribution as the corpus
and is packed by one task, so partitioning adds less than one sequence per pool.
"""

from __future__ import annotations

import math
import zlib
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_if,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from daybook.llm.structures.bin_completion import pack_sizes
from daybook.llm.support.arrays import (
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    to_lists,
)
from daybook.llm.support.frames import (
    restore_passthrough_columns,
    alias_passthrough_columns,
    sanitize_utf8,
)
from daybook.llm.support.tasks import (
    Columns,
    table_to_columns,
    extend_schema,
    map_batches,
    map_groups,
)
from daybook.llm.support.tokenizing import broadcast_file, text_encoder
from daybook.sources.storage import ScratchSpace

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"
PIECE_SORT_COLUMNS = ("length", "doc_id", "piece", "ids_crc32")
PLACEMENT_COLUMNS = ("sequence_id", "offset")


def cut_into_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = 4096,
    end_id: int = 1,
    with_ids: bool = True,
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split it into pieces only if it exceeds ``capacity``.

    Returns one row per piece: doc_id, piece (zero-based), start (offset in the document), length, ids_crc32 (over
    little-endian 32-bit ids) and, optionally, ids. A null or empty text yields only the end id. Each row is a separate
    document, even if its id is null or duplicated. Other columns are ignored, and empty input yields no pieces.
    """
    tokenizer = broadcast_file(docs.sparkSession, tokenizer_path)

    def tokenize_and_split(batch: pa.Table) -> Columns:
        ids, offsets = text_encoder(tokenizer.value).encode(batch["text"], end_id)
        piece_counts = -(-np.diff(offsets) // capacity)
        row_indices = segment_ids(piece_counts)
        piece_indices = concat_ranges(0, piece_counts)
        bounds = np.append(offsets[row_indices] + piece_indices * capacity, len(ids))
        return {
            "doc_id": batch["doc_id"].take(row_indices),
            "piece": piece_indices,
            "start": piece_indices * capacity,
            "length": np.diff(bounds),
            "ids_crc32": [
                zlib.crc32(piece) for piece in np.split(ids.astype("<u4"), bounds[1:-1])
            ],
            "ids": to_lists(ids, bounds),
        }

    texts = docs.select(col("doc_id").cast("long"), sanitize_utf8().alias("text"))
    return map_batches(
        texts,
        tokenize_and_split,
        f"{PIECE_SCHEMA}, ids array<int>" if with_ids else PIECE_SCHEMA,
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = 4096,
    pool_size: int = 8192,
    steps_per_piece: int = 20,
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to the output of ``cut_into_pieces``. Sequences have no gaps.

    Each pool's search stops when its packing is proved optimal or the step limit is reached, and returns the best
    packing found, so every piece is always placed. Ties are broken by id and content, so the result is independent
    of input partitioning.
    """
    with ScratchSpace(pieces.sparkSession, "packing") as scratch:
        df = scratch.result(alias_passthrough_columns(pieces, *PIECE_SORT_COLUMNS))
    count, invalid_count = df.agg(
        F.count("*"), count_if(~col("length").between(1, capacity).eqNullSafe(True))
    ).first()
    if invalid_count:
        raise ValueError(f"{invalid_count} pieces have no length from 1 to {capacity}")
    df = df.withColumn(
        "pool",
        pmod(xxhash64(*PIECE_SORT_COLUMNS), lit(max(math.ceil(count / pool_size), 1))),
    )
    pack = partial(_pack_pool, capacity, steps_per_piece * pool_size)
    return restore_passthrough_columns(
        map_groups(
            df, "pool", pack, extend_schema(df, "sequence_id long, offset long")
        ),
        pieces,
        *PLACEMENT_COLUMNS,
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Aggregate packed pieces into one row per sequence: its ``ids``, and its pieces' ``doc_ids`` and ``offsets``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .selectExpr(
            "sequence_id",
            "flatten(pieces.ids) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
        )
    )


def _pack_pool(capacity: int, max_steps: int, pool: pa.Table) -> Columns:
    pool = pool.sort_by([(name, "ascending") for name in PIECE_SORT_COLUMNS])
    bins = pack_sizes(pool["length"].to_pylist(), capacity, max_steps)
    piece_counts = np.array(list(map(len, bins)))
    lengths = np.fromiter(chain.from_iterable(bins), np.int64)
    bin_indices = segment_ids(piece_counts)
    starts = lengths_to_offsets(lengths)
    offsets = starts[:-1] - starts[lengths_to_offsets(piece_counts)[bin_indices]]
    # The pieces are sorted by length, so sorting the packed slots by length aligns each piece with its slot.
    slot_order = np.argsort(lengths, kind="stable")
    sequence_ids = pool["pool"][0].as_py() << 32 | bin_indices[slot_order]
    return {
        **table_to_columns(pool),
        "sequence_id": sequence_ids,
        "offset": offsets[slot_order],
    }
