"""Ragged arrays: variable-length rows in a flat NumPy array, for vectorized text processing."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the end offset of the last row."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask of the values that differ from their predecessor. The first is always True."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the end of the last run."""
    return np.append(np.flatnonzero(is_run_start(values)), len(values))


@dataclass(frozen=True)
class Ragged:
    """A ragged array whose row ``i`` is ``values[offsets[i]:offsets[i + 1]]``.

    Every value belongs to a row.
    """

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_bytes(cls, array: pa.Array) -> "Ragged":
        """Build rows of bytes from an Arrow string or binary array. Nulls become empty rows."""
        array = array.cast(pa.large_binary())
        array = array.fill_null(b"") if array.null_count else array
        _, offsets, data = array.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(array) + 1, 8 * array.offset)
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        return cls(values, offsets - offsets[0])

    @classmethod
    def of_lists(cls, array: pa.Array) -> "Ragged":
        """Build rows from an Arrow array of numeric lists. Null lists become empty rows."""
        lengths = array.value_lengths().fill_null(0).to_numpy()
        return cls(
            array.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(lengths)
        )

    @classmethod
    def of_matrix(cls, matrix: np.ndarray) -> "Ragged":
        """Build rows from a dense array, which must have at least one row."""
        return cls(matrix.ravel(), np.arange(len(matrix) + 1) * matrix[0].size)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @cached_property
    def lengths(self) -> np.ndarray:
        """The length of each row."""
        return np.diff(self.offsets)

    @cached_property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def sums(self, values: np.ndarray, dtype: type = np.int64) -> np.ndarray:
        """Return the per-row sums of ``values``, which must be aligned with ``self.values``."""
        row_sums = np.zeros(len(self), dtype)
        is_nonempty = self.lengths > 0
        row_sums[is_nonempty] = np.add.reduceat(
            values, self.offsets[:-1][is_nonempty], dtype=dtype
        )
        return row_sums

    def slices(self, starts: np.ndarray, lengths: np.ndarray) -> "Ragged":
        """Return the given slices of the flat values as new rows."""
        return Ragged(
            self.values[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)
        )

    def take(self, row_indices: np.ndarray) -> "Ragged":
        """Select rows by index, in the given order."""
        return self.slices(self.offsets[row_indices], self.lengths[row_indices])

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter the values by a boolean mask, preserving the number of rows."""
        return Ragged(self.values[mask], lengths_to_offsets(self.sums(mask)))

    def joined(self, row_offsets: np.ndarray) -> "Ragged":
        """Concatenate consecutive rows into the groups delimited by ``row_offsets``."""
        return Ragged(self.values, self.offsets[row_offsets])

    def to_matrix(self) -> np.ndarray:
        """Convert to a matrix. All rows must have the same length."""
        return self.values.reshape(len(self), -1)

    def to_binary(self) -> pa.Array:
        """Convert to an Arrow binary array holding the raw bytes of each row."""
        offsets = self.offsets * self.values.itemsize
        values = np.ascontiguousarray(self.values)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def to_lists(self) -> pa.Array:
        """Convert to an Arrow list array with one list per row."""
        return pa.LargeListArray.from_arrays(self.offsets, self.values)
