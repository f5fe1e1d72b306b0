"""A compressed FM-index over passages of integer symbols, with vectorized search for batches of patterns."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from daybook.llm.support.arrays import lengths_to_offsets, concat_ranges, run_start_mask

SEPARATOR = 0


class BitVector:
    """Bits packed into 64-bit words, with a cumulative popcount per word for constant-time rank queries."""

    def __init__(self, bits: np.ndarray) -> None:
        packed = np.packbits(bits, bitorder="little")
        self._words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        self._ones_before = lengths_to_offsets(np.bitwise_count(self._words))[
            :-1
        ].astype(np.uint32)

    @property
    def nbytes(self) -> int:
        """Memory usage in bytes."""
        return self._words.nbytes + self._ones_before.nbytes

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        word_indices = positions >> 6
        low_mask = (np.uint64(1) << (positions & 63).view(np.uint64)) - np.uint64(1)
        return (
            self._ones_before[word_indices]
            + np.bitwise_count(self._words[word_indices] & low_mask)
        ).astype(np.int64)


class _WaveletLevel(NamedTuple):
    """The internal nodes at one depth, concatenated. All left children are listed first, and -1 denotes a leaf."""

    bits: BitVector
    splits: np.ndarray
    child_nodes: np.ndarray
    child_shifts: np.ndarray


class WaveletTree:
    """A wavelet tree balanced by symbol frequency, so its size in bits is close to the sequence's entropy."""

    def __init__(self, sequence: np.ndarray) -> None:
        cum_counts = lengths_to_offsets(np.bincount(sequence, minlength=2))
        low = np.array([0])
        high = np.array([len(cum_counts) - 1])
        self._levels: list[_WaveletLevel] = []
        while len(low):
            splits = np.searchsorted(
                cum_counts, (cum_counts[low] + cum_counts[high]) // 2
            ).clip(low + 1, high - 1)
            is_right = sequence >= np.repeat(splits, cum_counts[high] - cum_counts[low])
            low = np.concatenate([low, splits])
            high = np.concatenate([splits, high])
            sizes = cum_counts[high] - cum_counts[low]
            is_internal = high - low > 1
            shifts = (
                np.where(
                    is_internal,
                    lengths_to_offsets(sizes * is_internal)[:-1],
                    cum_counts[low],
                )
                - lengths_to_offsets(sizes)[:-1]
            )
            shifts[len(splits) :] += sizes[: len(splits)].sum()
            nodes = np.where(is_internal, np.cumsum(is_internal) - 1, -1)
            self._levels.append(
                _WaveletLevel(
                    BitVector(is_right),
                    *(part.astype(np.int32) for part in (splits, nodes, shifts)),
                )
            )
            sequence = np.concatenate(
                [sequence.compress(~is_right), sequence.compress(is_right)]
            )[np.repeat(is_internal, sizes)]
            low, high = low[is_internal], high[is_internal]

    @property
    def nbytes(self) -> int:
        """Memory usage in bytes."""
        return sum(part.nbytes for level in self._levels for part in level)

    def sorted_rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """For each symbol, return the count of smaller symbols plus its rank at each position in its column."""
        result = np.empty_like(positions)
        active = np.arange(len(symbols))
        nodes = np.zeros(len(symbols), np.int32)
        for level in self._levels:
            is_right = symbols >= level.splits[nodes]
            ones = level.bits.rank(positions)
            children = nodes + is_right * len(level.splits)
            positions = (
                np.where(is_right, ones, positions - ones)
                + level.child_shifts[children]
            )
            nodes = level.child_nodes[children]
            at_leaf = np.flatnonzero(nodes < 0)
            if len(at_leaf):
                result[:, active[at_leaf]] = positions[:, at_leaf]
                remaining = np.flatnonzero(nodes >= 0)
                active = active[remaining]
                nodes = nodes[remaining]
                symbols = symbols[remaining]
                positions = positions.take(remaining, 1)
            if not len(active):
                break
        return result


class FMIndex:
    """The Burrows-Wheeler transform of a set of passages, stored in a wavelet tree. The original text is not retained.

    Symbols start at 1. ``places`` gives each passage's start position in the corpus, and its symbols occupy
    consecutive positions. Positions are sampled only for suffixes long enough to match ``threshold`` symbols.
    """

    def __init__(
        self,
        symbols: np.ndarray,
        lengths: np.ndarray,
        places: np.ndarray,
        threshold: int,
    ) -> None:
        ends = lengths_to_offsets(lengths)[1:]
        text = np.insert(symbols, ends, SEPARATOR)
        # Give each separator a unique sort key so that suffix comparisons never cross a passage boundary.
        keys = text.astype(np.int64) + len(ends)
        keys[text == SEPARATOR] = np.arange(len(ends))
        suffixes = build_suffix_array(keys)
        is_sampled = (concat_ranges(-lengths, lengths + 1) <= -threshold)[suffixes]

        self._threshold = threshold
        self._size = len(text)
        self._largest = text.max(initial=SEPARATOR)
        self._transform = WaveletTree(text[suffixes - 1])
        self._sampled = BitVector(is_sampled)
        self._places = np.append(
            concat_ranges(places, lengths + 1)[suffixes[is_sampled]],
            np.iinfo(np.int64).max,
        )

    def matching_statistics(
        self,
        symbols: np.ndarray,
        ends: np.ndarray,
        limits: np.ndarray,
        places: np.ndarray,
        is_indexed: np.ndarray,
    ) -> np.ndarray:
        """Return the length of the longest match ending just before each of ``ends``, capped at its limit.

        Self-matches are excluded for queries flagged in ``is_indexed``. A match of at least the threshold length
        must occur earlier in the corpus than the query; ``places`` holds the corpus positions of ``ends``.
        """
        lengths = np.zeros(len(ends), np.int64)
        active = np.arange(len(ends))
        intervals = np.repeat(np.array([[0], [self._size]]), len(ends), axis=1)
        for length in range(1, limits.max(initial=0) + 1):
            preceding = symbols[ends[active] - length]
            intervals = self._transform.sorted_rank(preceding, intervals)
            matched = (intervals[1] - intervals[0] > is_indexed[active]) & (
                preceding <= self._largest
            )
            if length >= self._threshold:
                matched[matched] = (
                    self._earliest(intervals[:, matched])
                    < places[active[matched]] - length
                )
            lengths[active[matched]] = length
            remaining = np.flatnonzero(matched & (limits[active] > length))
            active = active[remaining]
            intervals = intervals.take(remaining, 1)
        return lengths

    def _earliest(self, intervals: np.ndarray) -> np.ndarray:
        """Return each interval's minimum corpus position. Equal-length patterns have equal or disjoint intervals."""
        _, unique_indices, inverse = np.unique(
            intervals[0], return_index=True, return_inverse=True
        )
        return np.minimum.reduceat(
            self._places, self._sampled.rank(intervals[:, unique_indices].T.ravel())
        )[::2][inverse]


def build_suffix_array(keys: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling, re-sorting only tied suffixes. The sequence must end in a unique key."""
    size = len(keys)
    suffix_array = np.arange(size)
    rank = np.zeros(size, np.int64)
    tied, span = np.arange(size), 1
    while len(tied):
        sort_order = np.argsort(keys)
        suffix_array[tied] = suffixes = suffix_array[tied][sort_order]
        is_run_start = run_start_mask(keys[sort_order])
        rank[suffixes] = np.maximum.accumulate(tied * is_run_start)
        tied = tied[~(is_run_start & np.roll(is_run_start, -1))]
        keys = rank[suffix_array[tied]] * size + rank[suffix_array[tied] + span]
        span *= 2
    return suffix_array
