"""Vectorised NumPy helpers and conversions between Arrow and NumPy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the lengths of consecutive segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first row and each row that differs from the previous one."""
    mask = np.ones(len(columns[0]), dtype=bool)
    mask[1:] = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return mask


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal rows."""
    starts = np.flatnonzero(run_start_mask(*columns))
    return starts, np.diff(starts, append=len(columns[0]))


def stable_sort(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort unsigned integers and return the sorted values and their original indices.

    32-bit values are packed with their indices into 64-bit integers, which is faster than ``argsort``.
    """
    if values.itemsize != 4:
        order = np.argsort(values, kind="stable")
        return values[order], order
    packed = np.arange(len(values), dtype="<u8")
    high = packed.view("<u4")[1::2]
    high[:] = values
    packed.sort()
    return high.copy(), packed.view("<i8") & 0xFFFFFFFF


def sum_by_key(
    keys: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted unique keys, the sum of values per key, and each row's index into the unique keys."""
    unique_keys, inverse = np.unique(keys, return_inverse=True)
    sums = np.zeros(len(unique_keys), dtype=np.int64)
    np.add.at(sums, inverse, values.astype(np.int64))
    return unique_keys, sums, inverse


def slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Split rows into consecutive slices whose total weight, excluding the last row, is at most ``limit``."""
    starts = np.flatnonzero(
        run_start_mask(lengths_to_offsets(weights)[:-1] // limit)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(weights)])


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection on unsigned 64-bit integers with full avalanche."""
    mixed = values ^ (values >> 30)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> 27
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> 31
    return mixed


class KeyIndex:
    """A hash table from distinct 64-bit keys to their indices, with vectorised lookup.

    Each slot holds one key. Colliding keys go to a smaller overflow ``KeyIndex`` with a different hash function.
    """

    def __init__(self, keys: np.ndarray, level: int = 1) -> None:
        bits = (3 * len(keys) + 1).bit_length()
        self._factor = mix64(np.array([level], np.uint64))[0] | np.uint64(1)
        self._shift = 64 - bits
        self._keys = np.append(keys.view(np.uint64), np.uint64(0))
        self._places = np.full(1 << bits, -1, np.int32)
        slots = self._slots(keys)
        indices = np.arange(len(keys), dtype=np.int32)
        self._places[slots] = indices
        stored_indices = self._places.take(slots)
        overflow = np.flatnonzero(stored_indices != indices)
        self._contested = np.zeros(len(keys) + 1, bool)
        self._contested[stored_indices[overflow]] = True
        self._lost = np.append(overflow, -1)
        self._rest = KeyIndex(keys[overflow], level + 1) if len(overflow) else None

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Return the index of each key, or -1 if it is not found."""
        indices = self._places.take(self._slots(keys)).astype(np.int64)
        is_miss = self._keys.take(indices) != keys.view(np.uint64)
        retry_positions = np.flatnonzero(is_miss & self._contested.take(indices))
        indices |= -is_miss.view(np.int8)
        if len(retry_positions):
            indices[retry_positions] = self._lost[
                self._rest.find(keys[retry_positions])
            ]
        return indices

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.view(np.uint64) * self._factor) >> self._shift).view(np.int64)


def as_records(matrix: np.ndarray) -> np.ndarray:
    """View each matrix row as a single fixed-size record, so it can be copied in one operation."""
    return matrix.view(f"V{matrix.itemsize * matrix.shape[1]}").ravel()


def take_rows(matrix: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return the matrix rows at the given indices."""
    return as_records(matrix)[indices].view(matrix.dtype).reshape(-1, matrix.shape[1])


def pack_halves(values: np.ndarray) -> np.ndarray:
    """Pack unsigned 32-bit integers into a byte layout that compresses quickly.

    The layout is all low 16-bit halves, then all high halves, then the byte width of a high half.
    """
    high = values >> 16
    high = high.astype(np.min_scalar_type(high.max(initial=0)))
    return np.concatenate(
        [
            values.astype(np.uint16).view(np.uint8),
            high.view(np.uint8),
            [np.uint8(high.itemsize)],
        ]
    )


def unpack_halves(packed: np.ndarray) -> np.ndarray:
    """Decode the output of ``pack_halves`` into int64 values suitable for indexing."""
    width = int(packed[-1])
    high_offset = len(packed) // (2 + width) * 2
    values = packed[high_offset:-1].view(f"u{width}").astype(np.uint32)
    values <<= 16
    values |= packed[:high_offset].view(np.uint16)
    return values.astype(np.int64)


def whole(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    """Return the column as a single array, combining chunks if needed."""
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def to_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build a list column from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_lists(
    column: pa.Array | pa.ChunkedArray, null_as: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a list column's values and offsets. Null lists count as empty, and null values become ``null_as``."""
    lists = whole(column)
    return lists.flatten().fill_null(null_as).to_numpy(), lengths_to_offsets(
        lists.value_lengths().fill_null(0).to_numpy()
    )


def to_binaries(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Pack segments of values into a binary column, which Spark transfers without per-element processing."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32())
    buffers = [
        None,
        byte_offsets.buffers()[1],
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def concat_binaries(binaries: pa.Array, offsets: np.ndarray) -> pa.BinaryArray:
    """Concatenate each segment of a binary column into a single value."""
    return pc.binary_join(to_lists(binaries, offsets), b"")


def from_binaries(
    column: pa.Array | pa.ChunkedArray, dtype: np.typing.DTypeLike
) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of a binary or string column. The column must not contain nulls."""
    is_single_chunk = isinstance(column, pa.ChunkedArray) and column.num_chunks == 1
    packed = (column.chunk(0) if is_single_chunk else whole(column)).cast(
        pa.large_binary()
    )
    if not len(packed):
        return np.empty(0, dtype), np.zeros(1, np.int64)
    byte_offsets = np.frombuffer(packed.buffers()[1], np.int64)[
        packed.offset : packed.offset + len(packed) + 1
    ]
    values = np.frombuffer(packed.buffers()[2], np.uint8)[
        byte_offsets[0] : byte_offsets[-1]
    ].view(dtype)
    return values, (byte_offsets - byte_offsets[0]) // values.itemsize
