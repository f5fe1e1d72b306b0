"""Remove every window of words that occurs earlier in the corpus, using one FM-index per shard.

Data is sharded by content, so no document has to be sent to every shard. A window's anchor (its minimizer) is
its half-length n-gram with the smallest hash, and adjacent windows with the same anchor form a passage. Identical
windows have the same anchor and therefore go to the same shard; passages with a unique anchor skip the shuffle.

Each shard indexes its distinct passages and queries the index with all of its passages. Backward search computes
their matching statistics, and intervals of at least the window length are joined back to their documents.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from daybook.llm.structures.fm_index import FMIndex
from daybook.llm.support.arrays import (
    lengths_to_offsets,
    segment_ids,
    slice_by_weight,
    concat_ranges,
    run_start_mask,
    mix64,
    to_lists,
    whole,
)
from daybook.llm.support.blocks import DocumentBlocks, ShardedCounter, with_block_id
from daybook.llm.support.frames import (
    restore_passthrough_columns,
    alias_passthrough_columns,
    compute_partition_count,
)
from daybook.llm.support.tasks import (
    BATCH_BYTES,
    Columns,
    table_to_columns,
    extend_schema,
    map_groups,
)
from daybook.llm.support.words import Words

# Passages overlap, so a fully duplicated corpus sends each shard about four times this many words.
CORPUS_WORDS_PER_SHARD = 400_000
RECONSTRUCT_BATCH_WORDS = 500_000
WHITESPACE_MASK = np.isin(np.arange(256), list(b" \t\n\v\f\r"))

COUNTS = ("n_words", "n_removed")
PASSAGE_SCHEMA = (
    "shard int, doc_id long, block int, row int, start int, length int, text string"
)
INTERVAL_SCHEMA = "block int, row int, start int, length int"
ADDED_COLUMNS_SCHEMA = "n_words long, n_removed long, removed_spans array<struct<start: long, end: long>>, clean_text string"


def remove_repeated_windows(
    docs: DataFrame,
    window: int = 20,
    hot_anchor: int = 10_000,
    block_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Add ``n_words``, ``n_removed``, ``removed_spans`` (word offsets, end exclusive) and ``clean_text``.

    A word is removed if it is part of a sequence of ``window`` words that also starts earlier, either in a document
    with a smaller ID or in the same document. Sequences are compared by exact word match against the original
    input, and whitespace in the remaining text is preserved. To avoid skew, windows whose anchor occurs more than
    ``hot_anchor`` times are sharded by their own hash; neither this threshold nor the block size affects the result.

    Null texts stay null and have zero words. Texts shorter than the window are unchanged, and long texts are
    processed without splitting. Rows with the same ID are treated as separate documents ordered by text, so a
    duplicate row has its text removed. Rows with a null ID sort last. Other columns pass through, unless a new
    column of the same name replaces them. Empty input returns an empty result.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    blocks = DocumentBlocks.deal(
        alias_passthrough_columns(docs, "doc_id", "text"), block_bytes
    )
    n_shards = compute_partition_count(
        docs.sparkSession, blocks.estimated_words, CORPUS_WORDS_PER_SHARD
    )
    router = _PassageRouter(
        window,
        hot_anchor,
        n_shards,
        ShardedCounter.sized(blocks, keys_per_word=4 / (window + 3)),
    )

    passages_df = blocks.meet(
        router.tally.count(blocks, router.anchors), router.route, PASSAGE_SCHEMA
    )
    intervals_df = map_groups(
        passages_df,
        "shard",
        partial(_find_duplicate_intervals, window),
        INTERVAL_SCHEMA,
    )
    cleaned_df = blocks.meet(
        intervals_df,
        _remove_block_intervals,
        extend_schema(blocks.rows, ADDED_COLUMNS_SCHEMA),
    )
    return restore_passthrough_columns(
        cleaned_df, docs, *COUNTS, "removed_spans", "clean_text"
    )


class _Passages(NamedTuple):
    """Word spans within a block, each with a hash used as its shard key."""

    starts: np.ndarray
    lengths: np.ndarray
    keys: np.ndarray

    def take(self, selection: np.ndarray) -> _Passages:
        return _Passages(*(column[selection] for column in self))

    def followed_by(self, other: _Passages) -> _Passages:
        return _Passages(*map(np.concatenate, zip(self, other)))


@dataclass(frozen=True)
class _PassageRouter:
    """Splits a block's documents into passages and routes candidate duplicates to their shards."""

    window: int
    hot_anchor: int
    shards: int
    tally: ShardedCounter

    def anchors(self, block: pa.Table) -> np.ndarray:
        return self._passages(Words(block["text"])).keys

    def route(self, block: pa.Table, anchor_counts: pa.Table) -> Columns:
        """Assign a block's candidate passages to shards, emitting the text of each distinct passage once.

        Later duplicates within the block are always removed, so they are emitted with null text.
        """
        words = Words(block["text"])
        passages = self._suspects(words, anchor_counts)
        is_duplicate = _flag_block_duplicates(words, passages)
        distinct = passages.take(~is_duplicate)
        duplicates = passages.take(is_duplicate)
        _, starts, lengths = _merge_intervals(
            words.text_of(duplicates.starts), duplicates.starts, duplicates.lengths
        )
        routed = distinct.followed_by(
            _Passages(starts, lengths, starts.astype(np.uint64))
        )
        rows = words.text_of(routed.starts)
        columns = {
            "shard": mix64(routed.keys) % np.uint64(self.shards),
            "doc_id": block["doc_id"].take(rows),
            "row": rows,
            "start": routed.starts - words.offsets[rows],
            "length": routed.lengths,
            "text": pa.chunked_array(
                [
                    *_reconstruct_passages(words, distinct),
                    pa.nulls(len(starts), pa.string()),
                ]
            ),
        }
        return with_block_id(block, columns)

    def _passages(self, words: Words) -> _Passages:
        _, windows = words.windows(self.window)
        if not len(windows):
            return _Passages(windows, windows, windows.astype(np.uint64))
        anchor_size = (self.window + 1) // 2
        hashes = words.run_hashes(
            np.arange(len(words.hashes) - anchor_size + 1), anchor_size
        )
        anchors = (
            windows
            + sliding_window_view(hashes, self.window - anchor_size + 1).argmin(axis=1)[
                windows
            ]
        )
        run_starts = np.flatnonzero(run_start_mask(anchors))
        return _Passages(
            windows[run_starts],
            np.diff(run_starts, append=len(windows)) + self.window - 1,
            hashes[anchors[run_starts]],
        )

    def _suspects(self, words: Words, anchor_counts: pa.Table) -> _Passages:
        """Return passages with a repeated anchor in position order, splitting hot-anchor passages into windows."""
        passages = self._passages(words)
        totals = self.tally.totals(passages.keys, anchor_counts)
        hot_passages = passages.take(totals > self.hot_anchor)
        starts = concat_ranges(
            hot_passages.starts, hot_passages.lengths - self.window + 1
        )
        windows = _Passages(
            starts,
            np.full(len(starts), self.window),
            words.run_hashes(starts, self.window),
        )
        candidates = passages.take(
            (totals > 1) & (totals <= self.hot_anchor)
        ).followed_by(windows)
        return candidates.take(np.argsort(candidates.starts))


def _flag_block_duplicates(words: Words, passages: _Passages) -> np.ndarray:
    """Return a mask of passages that are exact duplicates of the first passage with the same hash."""
    starts, lengths, _ = passages
    _, first_indices, groups = np.unique(
        words.run_hashes(starts, lengths), return_index=True, return_inverse=True
    )
    first_in_group = first_indices[groups]
    is_duplicate = (starts[first_in_group] < starts) & (
        lengths[first_in_group] == lengths
    )
    for offset in range(lengths.max(initial=0)):
        active = np.flatnonzero(is_duplicate & (lengths > offset))
        is_duplicate[active] = (
            words.ids[starts[active] + offset]
            == words.ids[starts[first_in_group[active]] + offset]
        )
    return is_duplicate


def _reconstruct_passages(words: Words, passages: _Passages) -> list[pa.Array]:
    def decode_batch(batch: _Passages) -> pa.Array:
        tokens = words.vocabulary.take(
            words.ids[concat_ranges(batch.starts, batch.lengths)]
        )
        return pc.binary_join(to_lists(tokens, lengths_to_offsets(batch.lengths)), " ")

    return [
        decode_batch(passages.take(chunk))
        for chunk in slice_by_weight(passages.lengths, RECONSTRUCT_BATCH_WORDS)
    ]


def _find_duplicate_intervals(window: int, arrived: pa.Table) -> Columns:
    """Find intervals in a shard's passages that are at least ``window`` words long and also occur earlier."""
    known_duplicates = arrived.filter(arrived["text"].is_null())
    passages = arrived.filter(arrived["text"].is_valid())
    passages = passages.sort_by(
        [(name, "ascending") for name in ("doc_id", "block", "row", "start")]
    )
    block, row, start = (
        passages[name].to_numpy() for name in ("block", "row", "start")
    )
    positions = (np.cumsum(run_start_mask(block, row)) << 32) + start
    words = Words(passages["text"])
    symbols = words.ids + 1
    lengths = words.counts
    offsets = words.offsets[:-1]

    is_indexed = np.zeros(len(passages), bool)
    is_indexed[
        np.unique(
            whole(passages["text"]).dictionary_encode().indices, return_index=True
        )[1]
    ] = True
    index = FMIndex(
        symbols[np.repeat(is_indexed, lengths)],
        lengths[is_indexed],
        positions[is_indexed],
        window,
    )

    def get_match_lengths(
        passage_ids: np.ndarray, ends: np.ndarray, limits: np.ndarray
    ) -> np.ndarray:
        return index.matching_statistics(
            symbols,
            offsets[passage_ids] + ends,
            limits,
            positions[passage_ids] + ends,
            is_indexed[passage_ids],
        )

    # All windows within a passage's matched suffix are duplicates. The remaining windows are searched individually.
    all_ids = np.arange(len(passages))
    suffix_lengths = get_match_lengths(all_ids, lengths, lengths)
    n_remaining = lengths - np.maximum(suffix_lengths, window)
    remaining_ids = segment_ids(n_remaining)
    remaining_ends = concat_ranges(window, n_remaining)
    match_lengths = np.concatenate(
        [
            suffix_lengths,
            get_match_lengths(
                remaining_ids, remaining_ends, np.full(len(remaining_ids), window)
            ),
        ]
    )
    passage_ids = np.concatenate([all_ids, remaining_ids])
    ends = np.concatenate([lengths, remaining_ends])

    matches = {
        "block": block[passage_ids],
        "row": row[passage_ids],
        "start": start[passage_ids] + ends - match_lengths,
        "length": match_lengths,
    }
    return {
        name: np.append(
            column[match_lengths >= window], known_duplicates[name].to_numpy()
        )
        for name, column in matches.items()
    }


def _remove_block_intervals(block: pa.Table, intervals: pa.Table) -> Columns:
    rows, starts, lengths = _merge_intervals(
        *(intervals[name].to_numpy() for name in ("row", "start", "length"))
    )
    ends = starts + lengths
    offsets = np.searchsorted(rows, np.arange(len(block) + 1))
    texts = block["text"].to_pylist()
    for row in np.unique(rows):
        row_slice = slice(offsets[row], offsets[row + 1])
        texts[row] = _remove_word_spans(
            texts[row].encode(), starts[row_slice], ends[row_slice]
        ).decode()
    return {
        **table_to_columns(block),
        "n_words": Words(block["text"]).counts,
        "n_removed": np.diff(lengths_to_offsets(lengths)[offsets]),
        "removed_spans": to_lists(
            pa.StructArray.from_arrays([starts, ends], ["start", "end"]), offsets
        ),
        "clean_text": texts,
    }


def _merge_intervals(
    rows: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent intervals within each row and return them sorted."""
    start_keys = (rows.astype(np.int64) << 32) + starts
    start_keys, end_keys = np.sort(start_keys), np.sort(start_keys + lengths)
    is_start = start_keys > np.append(-1, end_keys)[:-1]
    return (
        start_keys[is_start] >> 32,
        start_keys[is_start] & 0xFFFFFFFF,
        end_keys[np.roll(is_start, -1)] - start_keys[is_start],
    )


def _remove_word_spans(text: bytes, starts: np.ndarray, ends: np.ndarray) -> bytes:
    """Remove word spans. For each interior span, keep the whitespace from whichever side has more line breaks."""
    boundaries = np.flatnonzero(
        np.diff(
            WHITESPACE_MASK[np.frombuffer(text, np.uint8)], prepend=True, append=True
        )
    )
    gaps = np.concatenate([[0], boundaries, [len(text)]]).reshape(-1, 2)
    segments, cursor = [], 0
    for start, end in zip(starts, ends):
        segments.append(text[cursor : gaps[start, 0]])
        if start > 0 and end < len(gaps) - 1:
            segments.append(
                max(
                    text[slice(*gaps[start])],
                    text[slice(*gaps[end])],
                    key=lambda gap: gap.count(b"\n"),
                )
            )
        cursor = gaps[end, 1]
    return b"".join([*segments, text[cursor:]])
