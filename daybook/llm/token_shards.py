"""Write a corpus as binary shards of token ids, pre-shuffled into training order.

Documents are ordered by a hash of their ids, each terminated with an end id, concatenated and split into
fixed-length sequences. A keyed Feistel permutation assigns each sequence a slot, and shard ``k`` holds the
``k``-th range of slots. Records have a fixed size, so a trainer can read the files sequentially and resume
from any slot with a single seek.

The output folder contains ``tokens/shard=<k>/`` with one file each, ``index`` (the location of each document's
tokens) and ``layout``, which is written last. A record is a sequence's little-endian token ids followed by a
zero id as terminator.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from daybook.llm.structures.feistel import FeistelPermutation
from daybook.llm.support.arrays import (
    from_binaries,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    run_start_mask,
    to_binaries,
)
from daybook.llm.support.blocks import DocumentBlocks
from daybook.llm.support.tasks import BATCH_BYTES, Columns, map_batches, map_groups
from daybook.llm.support.tokenizing import broadcast_file, text_encoder
from daybook.sources.storage import ScratchSpace

BLOCKS_PER_SECTION = 4096
INDEX_SCHEMA = (
    "doc_id long, start long, length long, sequence_no long, slot long, position long"
)
SEQUENCE_SCHEMA = "slot long, shard long, byte_offset long, ids binary"


@dataclass(frozen=True)
class ShardLayout:
    """The metadata a reader needs to locate a sequence."""

    n_tokens: int
    sequence_length: int
    sequences_per_shard: int
    token_bytes: int
    pad_id: int
    key: str

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> ShardLayout:
        """Read the layout from a fully written output folder."""
        return cls(**json.loads(spark.read.text(f"{folder}/layout").first().value))

    @property
    def n_sequences(self) -> int:
        """The number of slots. Only the sequence with the corpus's last tokens is padded."""
        return -(-self.n_tokens // self.sequence_length)

    @property
    def dtype(self) -> str:
        """The NumPy dtype of a token id."""
        return f"<u{self.token_bytes}"

    @property
    def stride(self) -> int:
        """The record size in bytes, including the terminator."""
        return (self.sequence_length + 1) * self.token_bytes

    @property
    def permutation(self) -> FeistelPermutation:
        """The invertible mapping from sequence numbers to slots."""
        return FeistelPermutation(self.n_sequences, self.key)

    def locate(self, slot: int) -> tuple[int, int]:
        """Return the shard containing a slot and the byte offset of its record in that shard."""
        shard, record_index = divmod(slot, self.sequences_per_shard)
        return shard, record_index * self.stride


def write_shards(
    docs: DataFrame,
    tokenizer_path: str,
    folder: str,
    key: str = "epoch-0",
    sequence_length: int = 2048,
    sequences_per_shard: int = 2048,
    end_id: int = 1,
    block_bytes: int = BATCH_BYTES,
) -> ShardLayout:
    """Tokenize all documents and write the shards to a new folder. Changing ``key`` only reorders the sequences.

    The output is deterministic for the given rows and parameters and is written through Spark's commit
    protocol, so executor failures do not affect it. ``end_id`` is also used for padding.

    A null or empty text produces only the end id, and a long text spans multiple sequences. Every row is
    written, even if its id is null or duplicated. Columns other than ``doc_id`` and ``text`` are ignored.
    Empty input produces a folder with no shards.
    """
    spark = docs.sparkSession
    tokenizer = broadcast_file(docs.sparkSession, tokenizer_path)
    token_bytes = (
        2
        if max(text_encoder(tokenizer.value).vocabulary_size - 1, end_id) < 2**16
        else 4
    )
    blocks = DocumentBlocks.deal(docs.select("doc_id", "text"), block_bytes)
    tokenize = partial(_tokenize_block, tokenizer, end_id, f"<u{token_bytes}")
    with ScratchSpace(spark, "token-shards") as scratch:
        encoded = scratch.table(
            blocks.map(
                tokenize, "block int, doc_id long, first long, length long, ids binary"
            )
        )
        block_offsets = scratch.table(_compute_block_offsets(encoded))
        n_tokens = block_offsets.agg(F.sum("tokens")).first()[0] or 0
        layout = ShardLayout(
            n_tokens, sequence_length, sequences_per_shard, token_bytes, end_id, key
        )
        doc_spans = encoded.join(block_offsets, "block").selectExpr(
            "doc_id", "before + first AS first", "length", "ids"
        )

        runs = map_batches(
            doc_spans.drop("doc_id"),
            partial(_build_token_runs, layout),
            "shard long, at long, ids binary",
            "ids",
        )
        # Spark's text writer emits string bytes unchanged and terminates each row with the line separator.
        records = map_groups(
            runs,
            "shard",
            partial(_assemble_records, layout),
            "shard long, slot long, ids binary",
        )
        records = records.sortWithinPartitions("shard", "slot").select(
            "shard", col("ids").cast("string")
        )
        records.write.partitionBy("shard").text(
            f"{folder}/tokens", compression="none", lineSep="\0" * token_bytes
        )
        map_batches(
            doc_spans.drop("ids"),
            partial(_build_index_rows, layout),
            INDEX_SCHEMA,
            None,
        ).write.parquet(f"{folder}/index")
    spark.range(0, 1, 1, 1).select(lit(json.dumps(asdict(layout)))).write.text(
        f"{folder}/layout"
    )
    return layout


def read_shards(spark: SparkSession, folder: str, from_slot: int = 0) -> DataFrame:
    """Read sequences from ``from_slot`` onward as slot, shard, byte_offset and packed ids, pruning earlier shards."""
    layout = ShardLayout.read(spark, folder)
    if from_slot >= layout.n_sequences:
        return spark.createDataFrame([], SEQUENCE_SCHEMA)
    files = spark.read.format("binaryFile").load(f"{folder}/tokens")
    files = files.filter(col("shard") >= layout.locate(from_slot)[0]).selectExpr(
        "bigint(shard)", "content"
    )
    return map_batches(
        files, partial(_parse_shard_files, layout), SEQUENCE_SCHEMA, "content"
    ).filter(col("slot") >= from_slot)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the index, which has one row per document and sequence.

    Each row maps ``length`` tokens at document offset ``start`` to offset ``position`` in ``slot``.
    """
    return spark.read.schema(INDEX_SCHEMA).parquet(f"{folder}/index")


def _tokenize_block(
    tokenizer: Broadcast[bytes], end_id: int, dtype: str, block: pa.Table
) -> Columns:
    block = block.sort_by("draw")
    ids, offsets = text_encoder(tokenizer.value).encode(block["text"], end_id)
    return {
        "block": block["block"],
        "doc_id": block["doc_id"],
        "first": offsets[:-1],
        "length": np.diff(offsets),
        "ids": to_binaries(ids.astype(dtype), offsets),
    }


def _compute_block_offsets(encoded: DataFrame) -> DataFrame:
    """Compute each block's token count (``tokens``) and global token offset (``before``).

    A two-level prefix sum avoids moving all blocks into a single task.
    """
    blocks = encoded.groupBy("block").agg(F.sum("length").alias("tokens"))
    blocks = blocks.withColumn("section", expr(f"block div {BLOCKS_PER_SECTION}"))
    sections = blocks.groupBy("section").agg(F.sum("tokens").alias("tokens"))
    sections = sections.selectExpr(
        "section", "sum(tokens) OVER (ORDER BY section) - tokens AS before_section"
    )
    offset_in_section = F.sum("tokens").over(
        Window.partitionBy("section").orderBy("block")
    ) - col("tokens")
    global_offset = (col("before_section") + offset_in_section).alias("before")
    return blocks.join(sections, "section").select("block", "tokens", global_offset)


def _split_at_sequence_boundaries(
    layout: ShardLayout, starts: np.ndarray, lengths: np.ndarray
) -> dict[str, np.ndarray]:
    """Split token spans of the concatenated corpus at sequence boundaries."""
    seq_len = layout.sequence_length
    counts = (starts + lengths - 1) // seq_len - starts // seq_len + 1
    span_ids = segment_ids(counts)
    sequence_no = concat_ranges(starts // seq_len, counts)
    part_starts = np.maximum(starts[span_ids], sequence_no * seq_len)
    return {
        "stretch": span_ids,
        "start": part_starts - starts[span_ids],
        "length": np.minimum((starts + lengths)[span_ids], (sequence_no + 1) * seq_len)
        - part_starts,
        "sequence_no": sequence_no,
        "slot": layout.permutation.forward(sequence_no),
        "position": part_starts % seq_len,
    }


def _build_index_rows(layout: ShardLayout, batch: pa.Table) -> Columns:
    parts = _split_at_sequence_boundaries(
        layout, batch["first"].to_numpy(), batch["length"].to_numpy()
    )
    return {"doc_id": batch["doc_id"].take(parts["stretch"]), **parts}


def _build_token_runs(layout: ShardLayout, batch: pa.Table) -> Columns:
    """Split a batch's tokens into compressed runs, each with its shard and its token offset in that shard."""
    ids, offsets = from_binaries(batch["ids"], layout.dtype)
    doc_starts = batch["first"].to_numpy()
    run_starts = np.flatnonzero(run_start_mask(doc_starts - offsets[:-1]))
    parts = _split_at_sequence_boundaries(
        layout, doc_starts[run_starts], np.diff(offsets[run_starts], append=len(ids))
    )
    shards, record_indices = np.divmod(parts["slot"], layout.sequences_per_shard)
    compress = zstandard.ZstdCompressor(level=1).compress
    compressed = [
        compress(run)
        for run in np.split(ids, lengths_to_offsets(parts["length"])[1:-1])
    ]
    return {
        "shard": shards,
        "at": record_indices * layout.sequence_length + parts["position"],
        "ids": compressed,
    }


def _assemble_records(layout: ShardLayout, runs: pa.Table) -> Columns:
    shard = runs["shard"][0].as_py()
    slots = np.arange(
        shard * layout.sequences_per_shard, (shard + 1) * layout.sequences_per_shard
    )
    slots = slots[slots < layout.n_sequences]
    ids = np.full(len(slots) * layout.sequence_length, layout.pad_id, layout.dtype)
    decompress = zstandard.ZstdDecompressor().decompress
    for offset, compressed in zip(runs["at"].to_pylist(), runs["ids"].to_pylist()):
        run = np.frombuffer(decompress(compressed), layout.dtype)
        ids[offset : offset + len(run)] = run
    records = to_binaries(ids, np.arange(len(slots) + 1) * layout.sequence_length)
    return {"shard": np.full(len(slots), shard), "slot": slots, "ids": records}


def _parse_shard_files(layout: ShardLayout, files: pa.Table) -> Columns:
    ids, offsets = from_binaries(files["content"], layout.dtype)
    record_counts = np.diff(offsets) // (layout.sequence_length + 1)
    shards = np.repeat(files["shard"].to_numpy(), record_counts)
    record_indices = concat_ranges(0, record_counts)
    records = ids.reshape(len(record_indices), -1)[:, :-1]
    return {
        "slot": shards * layout.sequences_per_shard + record_indices,
        "shard": shards,
        "byte_offset": record_indices * layout.stride,
        "ids": to_binaries(
            records.ravel(), np.arange(len(record_indices) + 1) * layout.sequence_length
        ),
    }
