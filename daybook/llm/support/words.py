"""Split a batch of texts into flat arrays of words, and hash words and n-grams."""

from __future__ import annotations

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from daybook.llm.support.arrays import (
    from_binaries,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    mix64,
    to_binaries,
    whole,
)

# Base of the polynomial hash. Any odd number works; this is 2^64 divided by the golden ratio.
HASH_BASE = 0x9E3779B97F4A7C15
# Words are hashed in limbs (chunks) of this many bytes, each read as one integer.
LIMB_BYTES = 8


class Words:
    """The words in a batch of texts. Text ``i`` spans words ``offsets[i]:offsets[i + 1]``; null texts have none."""

    def __init__(self, texts: pa.Array | pa.ChunkedArray, lower: bool = False) -> None:
        # Pad with spaces to separate adjacent texts and keep the read of the final limb in bounds.
        padded = pc.binary_join_element_wise(
            whole(texts).cast(pa.string()).fill_null(""), " " * LIMB_BYTES, ""
        )
        self._spelling, text_offsets = from_binaries(
            pc.ascii_lower(padded) if lower else padded, np.uint8
        )
        is_space = (self._spelling == ord(" ")) | (self._spelling >= ord("\t")) & (
            self._spelling <= ord("\r")
        )
        # Alternating start and end byte offsets of the words.
        self._edges = np.flatnonzero(np.diff(is_space, prepend=True))
        self.offsets: np.ndarray = np.searchsorted(self._edges, text_offsets) // 2
        self.counts: np.ndarray = np.diff(self.offsets)

    @cached_property
    def _coded(self) -> pa.DictionaryArray:
        return self.spelled(np.arange(self.offsets[-1])).dictionary_encode()

    def spelled(self, positions: np.ndarray) -> pa.Array:
        """Return the words at the given positions as strings."""
        words_and_separators = to_binaries(
            self._spelling, np.append(self._edges, len(self._spelling))
        ).view(pa.string())
        return words_and_separators.take(2 * positions)

    @property
    def vocabulary(self) -> pa.Array:
        """The distinct words."""
        return self._coded.dictionary

    @cached_property
    def ids(self) -> np.ndarray:
        """The vocabulary index of each word."""
        return self._coded.indices.to_numpy()

    @property
    def last_bytes(self) -> np.ndarray:
        """The last byte of each word."""
        return self._spelling[self._edges[1::2] - 1]

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, computed as the sum of its limb hashes. Most words fit in one limb."""
        starts, ends = self._edges[::2], self._edges[1::2]
        hashes = self._limb_hashes(starts, ends)
        long_words = np.flatnonzero(ends - starts > LIMB_BYTES)
        extra_limbs = (ends[long_words] - starts[long_words] - 1) // LIMB_BYTES
        word_indices = np.repeat(long_words, extra_limbs)
        np.add.at(
            hashes,
            word_indices,
            self._limb_hashes(
                starts[word_indices] + LIMB_BYTES * concat_ranges(1, extra_limbs),
                ends[word_indices],
            ),
        )
        return hashes

    def _limb_hashes(self, starts: np.ndarray, word_ends: np.ndarray) -> np.ndarray:
        """Hash each limb with its distance from the word's end, which captures limb position and word length."""
        limb_view = np.ndarray(
            len(self._spelling[LIMB_BYTES:]), "<u8", self._spelling, strides=(1,)
        )
        remaining = (word_ends - starts).view(np.uint64)
        unused_bits = 8 * (LIMB_BYTES - np.minimum(remaining, LIMB_BYTES))
        return mix64(
            (limb_view[starts] << unused_bits) + remaining * np.uint64(HASH_BASE)
        )

    def text_of(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each word position."""
        return np.searchsorted(self.offsets, positions, side="right") - 1

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and start position of every sliding window of ``size`` words within a text."""
        window_counts = np.maximum(self.counts - size + 1, 0)
        return segment_ids(window_counts), concat_ranges(
            self.offsets[:-1], window_counts
        )

    def run_hashes(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Return a 64-bit hash of each n-gram that depends only on its words, not its position."""
        prefix_sums, inverse_powers = self._polynomial
        return mix64(
            (prefix_sums[starts + lengths] - prefix_sums[starts])
            * inverse_powers[starts]
        )

    @cached_property
    def _polynomial(self) -> tuple[np.ndarray, np.ndarray]:
        def compute_powers(base: int) -> np.ndarray:
            return np.cumprod(np.full(len(self.hashes), base, dtype=np.uint64))

        prefix_sums = np.zeros(len(self.hashes) + 1, dtype=np.uint64)
        np.cumsum(self.hashes * compute_powers(HASH_BASE), out=prefix_sums[1:])
        return prefix_sums, compute_powers(pow(HASH_BASE, -1, 2**64))
