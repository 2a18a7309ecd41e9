"""Ragged arrays: variable-length rows in one flat buffer, for vectorized NumPy operations on a block of texts."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last one."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)`` into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct integers. Sorting is several times faster than the hash table of ``np.unique``."""
    sorted_values = np.sort(values)
    return sorted_values[is_run_start(sorted_values)]


@dataclass(frozen=True)
class Ragged:
    """An array of variable-length rows, where row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_binary(cls, column: pa.Array, dtype: type) -> "Ragged":
        """View each value of a binary or string column as an array of ``dtype``."""
        _, offsets, data = column.cast(pa.large_binary()).buffers()
        byte_offsets = np.frombuffer(offsets, np.int64)[column.offset :][
            : len(column) + 1
        ]
        values = np.frombuffer(data or b"", np.uint8)[
            byte_offsets[0] : byte_offsets[-1]
        ].view(dtype)
        return cls(values, (byte_offsets - byte_offsets[0]) // values.itemsize)

    def to_binary(self) -> pa.Array:
        """Return an Arrow binary column containing the raw bytes of each row."""
        buffers = [
            None,
            pa.py_buffer(self.offsets * self.values.itemsize),
            pa.py_buffer(self.values),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).cast(
            pa.binary()
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    @cached_property
    def sizes(self) -> np.ndarray:
        """The length of each row."""
        return np.diff(self.offsets)

    @cached_property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.sizes)

    def sums(self, weights: np.ndarray) -> np.ndarray:
        """Sum ``weights`` by row, given one weight per value."""
        totals = np.zeros(len(self), np.result_type(weights, np.int64))
        non_empty = self.sizes > 0
        totals[non_empty] = np.add.reduceat(
            weights, self.offsets[:-1][non_empty], dtype=totals.dtype
        )
        return totals

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter the values by a boolean mask, preserving the number of rows."""
        return Ragged(self.values[mask], sizes_to_offsets(self.sums(mask)))

    def take(self, indices: np.ndarray) -> "Ragged":
        """Select rows by index, in the given order."""
        sizes = self.sizes[indices]
        return Ragged(
            self.values[concat_ranges(self.offsets[indices], sizes)],
            sizes_to_offsets(sizes),
        )
