"""NumPy utilities for vectorised processing of Arrow batches."""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert the lengths of consecutive segments to start offsets, followed by their total."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the indices ``start, ..., start + length - 1`` of every range."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Flag the first position and every position where any column changes value."""
    mask = np.zeros(len(columns[0]), bool)
    mask[:1] = True
    for column in columns:
        mask[1:] |= column[1:] != column[:-1]
    return mask


def batch_slices(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield slices of total size at most ``max_size``. An oversized item gets its own slice."""
    offsets = lengths_to_offsets(sizes)
    start = 0
    while start < len(sizes):
        max_stop = int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1
        stop = max(max_stop, start + 1)
        yield slice(start, stop)
        start = stop


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Map integers one-to-one to pseudo-random 64-bit values using SplitMix64's output function."""
    mixed = values.astype(np.uint64) + 0x9E3779B97F4A7C15
    mixed = (mixed ^ (mixed >> 30)) * 0xBF58476D1CE4E5B9
    mixed = (mixed ^ (mixed >> 27)) * 0x94D049BB133111EB
    return mixed ^ (mixed >> 31)


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Compute an order-sensitive hash of each sliding window of ``width`` 64-bit hashes."""
    combined = np.zeros(max(len(hashes) - width + 1, 0), np.uint64)
    for offset in range(width):
        combined *= 0xD6E8FEB86659FD93
        combined += hashes[offset : offset + len(combined)]
    return combined


@dataclass(frozen=True)
class RaggedArray:
    """Variable-length rows, where row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> Self:
        """Split ``values`` into rows of the given lengths."""
        return cls(values, lengths_to_offsets(lengths))

    @classmethod
    def of_lists(cls, lists: pa.Array | pa.ChunkedArray) -> Self:
        """Build from an Arrow list column. Null lists become empty rows."""
        lengths = pc.list_value_length(lists).fill_null(0)
        return cls.of_lengths(np.asarray(pc.list_flatten(lists)), np.asarray(lengths))

    @classmethod
    def of_strings(cls, strings: pa.Array) -> Self:
        """Build from the bytes of an Arrow string or binary column that has no nulls."""
        if not len(strings):
            return cls(np.zeros(0, np.uint8), np.zeros(1, np.int64))
        strings = strings.cast(pa.large_binary())
        _, offsets, data = strings.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        return cls(values, offsets - offsets[0])

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[np.ndarray]:
        return iter(np.split(self.values, self.offsets[1:])[:-1])

    @property
    def lengths(self) -> np.ndarray:
        """The length of each row."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def followed_by(self, other: Self) -> Self:
        """Concatenate the rows of this array and the rows of ``other``."""
        offsets = np.concatenate([self.offsets[:-1], other.offsets + self.offsets[-1]])
        return type(self)(np.concatenate([self.values, other.values]), offsets)

    def take(self, indices: np.ndarray) -> Self:
        """Return the rows at ``indices``, in the given order."""
        selected = self.of_strings(self.to_binary().take(indices))
        return type(self)(
            selected.values.view(self.values.dtype),
            selected.offsets // self.values.itemsize,
        )

    def keep(self, mask: np.ndarray) -> Self:
        """Filter the values by a boolean ``mask``, preserving the number of rows."""
        return type(self)(self.values[mask], lengths_to_offsets(mask)[self.offsets])

    def spell(self, codes: Self) -> Self:
        """For each row of ``codes``, look up the rows it indexes and concatenate them."""
        gathered = self.take(codes.values)
        return type(self)(gathered.values, gathered.offsets[codes.offsets])

    def padded(self, lengths: np.ndarray, fill_value: int, before: int = 0) -> Self:
        """Pad the rows to ``lengths``, placing ``before`` of the fill values on the left."""
        offsets = lengths_to_offsets(lengths)
        values = np.full(offsets[-1], fill_value, self.values.dtype)
        values[concat_ranges(offsets[:-1] + before, self.lengths)] = self.values
        return type(self)(values, offsets)

    def to_lists(self) -> pa.Array:
        """Return the rows as an Arrow list column."""
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def to_binary(self) -> pa.Array:
        """Return the raw bytes of each row as an Arrow binary column."""
        buffers = [
            self.offsets * self.values.itemsize,
            np.ascontiguousarray(self.values),
        ]
        return pa.Array.from_buffers(
            pa.large_binary(), len(self), [None, *map(pa.py_buffer, buffers)]
        )
