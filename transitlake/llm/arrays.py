"""NumPy and Arrow helpers for vectorized text processing with bounded memory per task."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 512 * 1024
_ROW_OVERHEAD_BYTES = 32
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch],
    column: str = "text",
    chunk_bytes: int = CHUNK_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Yield batch slices with about `chunk_bytes` of text each. A single text is never split."""
    for batch in batches:
        sizes = (
            pc.binary_length(batch[column]).fill_null(0).to_numpy()
            + _ROW_OVERHEAD_BYTES
        )
        for start, end in pairwise(
            find_run_offsets(lengths_to_offsets(sizes)[:-1] // chunk_bytes)
        ):
            yield batch.slice(start, end - start)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive ranges, followed by the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def find_run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal rows, followed by the row count."""
    is_start = np.zeros(len(columns[0]) + 1, bool)
    is_start[[0, -1]] = True
    for column in columns:
        is_start[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_start)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to 64 bits with the bijective SplitMix64 output function."""
    hashes = values.astype(np.uint64)
    hashes += _GOLDEN_RATIO
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        hashes ^= hashes >> np.uint64(shift)
        hashes *= np.uint64(factor)
    hashes ^= hashes >> np.uint64(31)
    return hashes.view(np.int64)


class KeyIndex:
    """Hash index over sorted integer `keys` that falls back to binary search on collisions."""

    _EMPTY, _CLASH = -1, -2

    def __init__(self, keys: np.ndarray):
        self.keys = keys
        self._bits = len(keys).bit_length() + 4
        self._table = None

    def find(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the values found in `keys`, and the indices of the matching keys."""
        if self._table is None:
            self._table = self._build_table()
        key_indices = self._table[self._slots(values)]
        candidates = np.flatnonzero(key_indices != self._EMPTY)
        key_indices = key_indices[candidates]
        values = values[candidates]
        collisions = np.flatnonzero(key_indices == self._CLASH)
        key_indices[collisions] = (
            np.searchsorted(self.keys, values[collisions], side="right") - 1
        )
        is_match = self.keys[key_indices] == values
        return candidates[is_match], key_indices[is_match]

    def _build_table(self) -> np.ndarray:
        table = np.full(1 << self._bits, self._EMPTY, np.int32)
        slots = self._slots(self.keys)
        table[slots] = np.arange(len(slots))
        table[slots[table[slots] != np.arange(len(slots))]] = self._CLASH
        return table

    def _slots(self, values: np.ndarray) -> np.ndarray:
        return (
            values.view(np.uint64) * _GOLDEN_RATIO >> np.uint64(64 - self._bits)
        ).view(np.int64)


@dataclass(frozen=True)
class Ragged:
    """Array of variable-length rows, where row `i` is `values[offsets[i]:offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_arrow(cls, list_array: pa.Array | pa.ChunkedArray) -> "Ragged":
        lengths = pc.list_value_length(list_array).fill_null(0).to_numpy()
        return cls(pc.list_flatten(list_array).to_numpy(), lengths_to_offsets(lengths))

    def to_arrow(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def rows(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def take(self, indices: np.ndarray) -> "Ragged":
        lengths = self.lengths[indices]
        return Ragged(
            self.values[concat_ranges(self.offsets[indices], lengths)],
            lengths_to_offsets(lengths),
        )

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter values by a boolean mask, preserving the number of rows."""
        return Ragged(self.values[mask], lengths_to_offsets(mask)[self.offsets])

    def sums(self) -> np.ndarray:
        non_empty = self.lengths > 0
        sums = np.zeros(len(self), self.values.dtype)
        sums[non_empty] = np.add.reduceat(self.values, self.offsets[:-1][non_empty])
        return sums
