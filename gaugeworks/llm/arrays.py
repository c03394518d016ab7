"""NumPy helpers for ragged arrays and 64-bit hashes.

A ragged array with ``n`` rows is stored as a flat ``values`` array and ``n + 1`` ``offsets``:
row ``i`` is ``values[offsets[i]:offsets[i + 1]]``.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit values with the bijective SplitMix64 finalizer."""
    mixed = values ^ (values >> 30)
    mixed *= _MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def lengths_to_offsets(lengths) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, np.int64)
    offsets[1:] = np.cumsum(lengths, dtype=np.int64)
    return offsets


def row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def row_indices_at(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the row indices of the values at ``positions``."""
    return np.searchsorted(offsets, positions, side="right") - 1


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each (start, length) pair."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def row_sums(values: np.ndarray, offsets: np.ndarray, dtype=None) -> np.ndarray:
    """Return the sum of each row, or 0 for empty rows."""
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), dtype or values.dtype)
    nonempty_rows = np.flatnonzero(np.diff(offsets))
    sums[nonempty_rows] = np.add.reduceat(
        values, offsets[nonempty_rows], dtype=sums.dtype
    )
    return sums


def find_true_runs(
    mask: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and exclusive ends of the maximal runs of true values within each row."""
    continues = np.zeros(len(mask) + 1, bool)
    continues[1:-1] = mask[:-1] & mask[1:]
    continues[offsets] = False
    return (
        np.flatnonzero(mask > continues[:-1]),
        np.flatnonzero(mask > continues[1:]) + 1,
    )


def group_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive entries that are equal in every column."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_boundary)


def sort_and_group(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort by ``columns`` and the group offsets in that order."""
    order = np.lexsort(columns[::-1]) if len(columns) > 1 else np.argsort(columns[0])
    return order, group_offsets(*(column[order] for column in columns))


def unique_per_row(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate each row, returning a new ragged array."""
    values = values.copy()
    for start, end in pairwise(offsets.tolist()):
        values[start:end].sort()
    unique_indices = group_offsets(values, row_indices(offsets))[:-1]
    return values[unique_indices], np.searchsorted(unique_indices, offsets)


def to_ragged(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return list elements, or string or binary bytes, as a ragged array. Rows must not be null."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if pa.types.is_list(column.type):
        return column.flatten().to_numpy(), lengths_to_offsets(
            column.value_lengths().to_numpy()
        )
    is_large = column.type in (pa.large_string(), pa.large_binary())
    _, bounds, data = column.buffers()
    offsets = np.frombuffer(
        bounds, np.int64 if is_large else np.int32, column.offset + len(column) + 1
    )
    offsets = offsets[column.offset :].astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def list_column(values, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def binary_column(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Wrap a ragged array as an Arrow binary array without copying the values."""
    buffers = [None, pa.py_buffer(offsets * values.itemsize), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


class HashIndex:
    """Index of uniformly distributed 64-bit keys, with about one probe per lookup."""

    def __init__(self, keys: np.ndarray):
        order = np.argsort(keys)
        bits = len(keys).bit_length() + 2
        self._shift = 64 - bits
        self._keys = np.append(keys[order], ~np.uint64(0))
        self._positions = np.append(order, -1).astype(np.int32)
        slots = np.arange(1 << bits, dtype=np.uint64) << self._shift
        self._first = np.searchsorted(self._keys, slots).astype(np.int32)

    def find(self, query_keys: np.ndarray) -> np.ndarray:
        """Return each query key's position in the original keys, or -1 if it is not found."""
        probes = self._first[(query_keys >> self._shift).view(np.int64)].astype(
            np.int64
        )
        pending = np.flatnonzero(self._keys[probes] < query_keys)
        while len(pending):
            probes[pending] += 1
            pending = pending[self._keys[probes[pending]] < query_keys[pending]]
        return np.where(self._keys[probes] == query_keys, self._positions[probes], -1)


class PackedSequences:
    """Packed layout for running a recurrence over a batch of sequences without padding.

    Elements are ordered by time step, then by descending sequence length, so the sequences active
    at each step are a prefix of those active at the previous step.
    """

    def __init__(self, offsets: np.ndarray):
        lengths = np.diff(offsets)
        batch_sizes = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
        step_offsets = lengths_to_offsets(batch_sizes)
        self._offsets = offsets
        self._times = row_indices(step_offsets)
        self.sequences = np.argsort(-lengths, kind="stable")[ranges(0, batch_sizes)]
        self.steps = [
            slice(start, end) for start, end in pairwise(step_offsets.tolist())
        ]

    def forwards(self) -> np.ndarray:
        """Return the index into the flat values for each packed position."""
        return self._offsets[self.sequences] + self._times

    def backwards(self) -> np.ndarray:
        """Return the flat index for each packed position, with every sequence reversed."""
        return self._offsets[self.sequences + 1] - 1 - self._times

    def moves(self) -> list[tuple[slice, slice]]:
        """Return aligned (previous, current) slices for each time step after the first."""
        return [
            (slice(prev.start, prev.start + step.stop - step.start), step)
            for prev, step in pairwise(self.steps)
        ]
