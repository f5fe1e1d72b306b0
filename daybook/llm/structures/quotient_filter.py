"""A counting quotient filter (Pandey et al., SIGMOD 2017), built and read in bulk."""

from __future__ import annotations

import struct
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

from daybook.llm.support.arrays import (
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    run_start_mask,
)

MAX_LOAD = 0.9
HEADER_STRUCT = struct.Struct("<BBQ")


@dataclass(frozen=True)
class CountingQuotientFilter:
    """A multiset of fingerprints.

    A fingerprint's high bits (the quotient) select its home slot; only the low bits (the remainder) are stored.
    Remainders with the same quotient form a sorted run, starting at the home slot or the next free slot after it.
    ``occupied`` flags the quotients that have a run and ``run_ends`` flags the last slot of each run, so their n-th
    set bits describe the same run. A repeated remainder is followed by its number of additional occurrences,
    stored as one digit per slot; ``counters`` flags those slots.
    """

    fingerprint_bits: int
    remainder_bits: int
    slots: np.ndarray
    occupied: np.ndarray
    run_ends: np.ndarray
    counters: np.ndarray

    @classmethod
    def build(
        cls, fingerprints: np.ndarray, counts: np.ndarray, fingerprint_bits: int
    ) -> CountingQuotientFilter:
        """Build a filter with just enough home slots. Fingerprints must be distinct and in ascending order."""
        quotient_bits = int(
            (len(counts) + np.count_nonzero(counts > 1)) / MAX_LOAD
        ).bit_length()
        remainder_bits = max(fingerprint_bits - quotient_bits, 1)
        mask = (1 << remainder_bits) - 1
        quotients = fingerprints >> remainder_bits
        extra_counts = counts.astype(np.int64) - 1
        n_digits = sum(
            (extra_counts >> shift > 0).astype(np.int64)
            for shift in range(0, 63, remainder_bits)
        )
        packed_offsets = lengths_to_offsets(1 + n_digits)[:-1]
        positions = packed_offsets + np.maximum.accumulate(quotients - packed_offsets)

        size = int((positions + n_digits).max(initial=-1)) + 1
        slots = np.zeros(size, np.min_scalar_type(mask))
        occupied, run_ends, counters = np.zeros((3, size), bool)
        slots[positions] = fingerprints & mask
        digit_positions = concat_ranges(positions + 1, n_digits)
        slots[digit_positions] = (
            extra_counts[segment_ids(n_digits)]
            >> (concat_ranges(0, n_digits) * remainder_bits)
        ) & mask
        counters[digit_positions] = True
        occupied[quotients] = True
        run_ends[(positions + n_digits)[np.roll(run_start_mask(quotients), -1)]] = True
        return cls(
            fingerprint_bits, remainder_bits, slots, occupied, run_ends, counters
        )

    @classmethod
    def merge(
        cls, filters: Iterable[CountingQuotientFilter], fingerprint_bits: int
    ) -> CountingQuotientFilter:
        """Merge filters losslessly, summing their counts. As the filter grows, bits move from remainder to quotient."""
        fingerprints, counts = map(
            np.concatenate, zip(*(cqf.items() for cqf in filters))
        )
        # A stable sort takes advantage of the already sorted runs by merging them.
        order = np.argsort(fingerprints, kind="stable")
        starts = np.flatnonzero(run_start_mask(fingerprints[order]))
        return cls.build(
            fingerprints[order[starts]],
            np.add.reduceat(counts[order], starts),
            fingerprint_bits,
        )

    def items(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the fingerprints in ascending order (which is also slot order) and their counts."""
        quotients = np.flatnonzero(self.occupied)
        ends = np.flatnonzero(self.run_ends) + 1
        starts = np.maximum(quotients, np.append(0, ends)[:-1])
        used_slots = concat_ranges(starts, ends - starts)
        values = self.slots[used_slots].astype(np.int64)
        is_digit = self.counters[used_slots]
        fingerprints = (
            np.repeat(quotients, ends - starts) << self.remainder_bits | values
        )[~is_digit]
        n_digits = np.diff(np.append(np.flatnonzero(~is_digit), len(used_slots))) - 1
        counts = np.ones(len(fingerprints), np.int64)
        np.add.at(
            counts,
            segment_ids(n_digits),
            values[is_digit] << (concat_ranges(0, n_digits) * self.remainder_bits),
        )
        return fingerprints, counts

    def to_bytes(self) -> bytes:
        """Serialize the filter, bit-packing its three metadata arrays."""
        bitmaps = np.packbits([self.occupied, self.run_ends, self.counters])
        header = HEADER_STRUCT.pack(
            self.fingerprint_bits, self.remainder_bits, len(self.slots)
        )
        return header + self.slots.tobytes() + bitmaps.tobytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> CountingQuotientFilter:
        """Deserialize a filter written by ``to_bytes``."""
        fingerprint_bits, remainder_bits, size = HEADER_STRUCT.unpack_from(data)
        slots = np.frombuffer(
            data,
            np.min_scalar_type((1 << remainder_bits) - 1),
            size,
            HEADER_STRUCT.size,
        )
        bitmaps = np.unpackbits(
            np.frombuffer(data[HEADER_STRUCT.size + slots.nbytes :], np.uint8),
            count=3 * size,
        )
        return cls(
            fingerprint_bits,
            remainder_bits,
            slots,
            *bitmaps.astype(bool).reshape(3, size),
        )
