"""A keyed permutation of 0 to n - 1 that needs no lookup table (Black and Rogaway, 2002)."""

from __future__ import annotations

import hashlib
from collections.abc import Callable

import numpy as np

from daybook.llm.support.arrays import mix64

ROUNDS = 8


class FeistelPermutation:
    """A Feistel network over the smallest even bit width that can represent ``size`` values.

    Out-of-range results are permuted again until they are in range. This cycle-walking keeps the mapping
    bijective and takes fewer than four passes on average.
    """

    def __init__(self, size: int, key: str) -> None:
        self.size = size
        self._half_bits = max(((size - 1).bit_length() + 1) // 2, 1)
        self._round_keys = np.frombuffer(
            hashlib.blake2b(key.encode(), digest_size=8 * ROUNDS).digest(), "<u8"
        )

    def forward(self, indices: np.ndarray) -> np.ndarray:
        """Map each index to its permuted position."""
        return self._walk(
            indices, lambda values: self._network(values, self._round_keys)
        )

    def backward(self, positions: np.ndarray) -> np.ndarray:
        """Map each permuted position back to its original index."""
        return self._walk(
            positions, lambda values: self._network(values, self._round_keys[::-1])
        )

    def _walk(
        self, values: np.ndarray, permute: Callable[[np.ndarray], np.ndarray]
    ) -> np.ndarray:
        values = np.array(values).astype(np.uint64)
        if (values >= self.size).any():
            raise ValueError(f"only numbers from 0 to {self.size - 1} are permuted")
        pending = np.arange(len(values))
        while len(pending):
            values[pending] = permute(values[pending])
            pending = pending[values[pending] >= self.size]
        return values.astype(np.int64)

    def _network(self, values: np.ndarray, round_keys: np.ndarray) -> np.ndarray:
        mask = np.uint64((1 << self._half_bits) - 1)
        left = values >> self._half_bits
        right = values & mask
        for key in round_keys:
            left, right = right, left ^ (mix64(right ^ key) & mask)
        return right << self._half_bits | left
