"""Utilities for vectorized processing of Arrow batches as flat NumPy arrays."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BATCH_BYTES = 4 << 20


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the end offset of the last row."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def sort_with_indices(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Stable-sort integers in ascending order and return them with their original indices.

    `sort` is several times faster than `argsort`, so each value's high bits are packed with its
    index and sorted directly. A fallback argsort fixes the few values still out of order.
    """
    packed = values.astype(np.uint64)
    index_mask = np.uint64((1 << len(values).bit_length()) - 1)
    packed <<= 64 - int(packed.max(initial=1)).bit_length()
    packed &= ~index_mask
    packed |= np.arange(len(values), dtype=np.uint64)
    packed.sort()
    packed &= index_mask
    order = packed.view(np.int64)
    sorted_values = values[order]
    if (sorted_values[1:] < sorted_values[:-1]).any():
        order = order[np.argsort(sorted_values, kind="stable")]
        sorted_values = values[order]
    return sorted_values, order


def distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct values, their first-occurrence indices and the inverse indices."""
    sorted_values, order = sort_with_indices(values)
    is_run_start = run_start_mask(sorted_values)
    run_starts = np.flatnonzero(is_run_start)
    inverse = np.empty(len(values), np.int32)
    inverse[order] = np.cumsum(is_run_start, dtype=np.int32) - 1
    return sorted_values[run_starts], order[run_starts].astype(np.int32), inverse


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finalizer."""
    mixed = values ^ (values >> 30)
    mixed *= 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    mixed ^= mixed >> 31
    return mixed


def sliding_uint64(data: np.ndarray, byte_order: str = "<") -> np.ndarray:
    """Read the 8-byte window at each offset as a uint64, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), f"{byte_order}u8", padded, strides=(1,))


@dataclass(frozen=True)
class RaggedArray:
    """An array of variable-length rows, where row i is `values[bounds[i]:bounds[i + 1]]`."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def from_binary(cls, array: pa.Array | pa.ChunkedArray, dtype=np.uint8) -> Self:
        """Read the bytes of an Arrow string or binary array as `dtype`. Nulls become empty rows."""
        array = pc.fill_null(array.cast(pa.large_binary()), b"")
        if isinstance(array, pa.ChunkedArray):
            array = array.combine_chunks()
        if not len(array):
            return cls(np.empty(0, dtype), np.zeros(1, np.int64))
        _, offsets_buffer, data_buffer = array.buffers()
        offsets = np.frombuffer(
            offsets_buffer, np.int64, len(array) + 1, array.offset * 8
        )
        values = np.frombuffer(data_buffer or b"", np.uint8)[
            offsets[0] : offsets[-1]
        ].view(dtype)
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    @classmethod
    def from_lists(cls, array: pa.Array | pa.ChunkedArray) -> Self:
        """Build from an Arrow list array. Null lists become empty rows."""
        lengths = pc.fill_null(pc.list_value_length(array), 0).to_numpy()
        return cls(
            pc.list_flatten(array).to_numpy(zero_copy_only=False),
            lengths_to_offsets(lengths),
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __iter__(self) -> Iterator[np.ndarray]:
        return (self.values[start:end] for start, end in pairwise(self.bounds.tolist()))

    def lengths(self) -> np.ndarray:
        """Return the length of each row."""
        return np.diff(self.bounds)

    def row_numbers(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths())

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Return the per-row sums of `values`, which must be aligned with `self.values`."""
        is_nonempty = self.lengths() > 0
        sums = np.zeros(len(self), float if values.dtype.kind == "f" else np.int64)
        sums[is_nonempty] = np.add.reduceat(
            values, self.bounds[:-1][is_nonempty], dtype=sums.dtype
        )
        return sums

    def slices(self, starts: np.ndarray, lengths: np.ndarray) -> Self:
        """Return a ragged array whose rows are the given slices of the flat values."""
        return type(self)(
            self.values[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)
        )

    def take(self, indices: np.ndarray) -> Self:
        """Select rows by index, in the given order."""
        return self.slices(
            self.bounds[indices], self.bounds[indices + 1] - self.bounds[indices]
        )

    def to_binary(self) -> pa.Array:
        """Convert to an Arrow binary array with one element per row."""
        offsets = (self.bounds * self.values.itemsize).astype(np.int32)
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(np.ascontiguousarray(self.values)),
        ]
        return pa.Array.from_buffers(pa.binary(), len(self), buffers)

    def to_lists(self) -> pa.Array:
        """Convert to an Arrow list array with one list per row."""
        return pa.ListArray.from_arrays(self.bounds.astype(np.int32), self.values)


def split_batches_by_size(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that `column` exceeds `max_bytes` by at most one value per batch."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy()
        split_points = np.flatnonzero(
            run_start_mask(lengths_to_offsets(sizes)[:-1] // max_bytes)
        )
        for start, end in pairwise([*split_points, len(batch)]):
            yield batch.slice(start, end - start)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows so that no key spans two batches. Input must be sorted by the integer `key`."""
    pending = []
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        last_key_start = int(np.searchsorted(keys, keys[-1]))
        if last_key_start or (pending and pending[-1][key][0].as_py() != keys[0]):
            yield pa.concat_batches([*pending, batch.slice(0, last_key_start)])
            pending = []
        pending.append(batch.slice(last_key_start))
    if pending:
        yield pa.concat_batches(pending)
