"""Ragged arrays: many short sequences stored as a flat ``values`` array and their boundary ``offsets``."""

from collections.abc import Iterator
from itertools import count, islice

import numpy as np
import pyarrow as pa

# SplitMix64 constants.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 mixer, a 64-bit bijection in which every output bit depends on every input bit."""
    mixed = values.astype(np.uint64, copy=False) + _GOLDEN_GAMMA
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= multiplier
    mixed ^= mixed >> np.uint64(31)
    return mixed


def iter_ngram_hashes(token_hashes: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the n-gram hashes at each start position for n = 1, 2, 3..., updating the same array in place."""
    hashes = token_hashes.copy()
    for n in count(1):
        yield hashes
        hashes *= _GOLDEN_GAMMA
        hashes[:-n] += token_hashes[n:]


def rolling_hashes(token_hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash the window of ``size`` tokens starting at each position. Trailing windows are truncated."""
    return mix64(next(islice(iter_ngram_hashes(token_hashes), size - 1, None)))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert sequence lengths to start offsets, followed by the end offset of the last sequence."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the parent sequence index of each element in the flattened array."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def find_run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs of consecutive identical rows across equal-length ``columns``."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_boundary)


def count_values(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values and their counts."""
    sorted_values = np.sort(values)
    offsets = find_run_offsets(sorted_values)
    return sorted_values[offsets[:-1]], np.diff(offsets)


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans and return them sorted by start."""
    order = np.argsort(starts, kind="stable")
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    is_new_span = np.ones(len(starts), bool)
    is_new_span[1:] = starts[1:] > max_ends[:-1]
    return starts[is_new_span], max_ends[np.roll(is_new_span, -1)]


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Convert a ragged array to an Arrow list array."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_list_array(
    column: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and values of an Arrow list column, which must not contain nulls."""
    column = to_contiguous_array(column)
    return (
        lengths_to_offsets(column.value_lengths().to_numpy()),
        column.flatten().to_numpy(),
    )


def pack_binary(offsets: np.ndarray, values: np.ndarray) -> pa.BinaryArray:
    """Pack a ragged array into a binary column to avoid per-element serialization in Spark."""
    byte_offsets = (offsets * values.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(values.tobytes())]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def unpack_binary(
    column: pa.Array | pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and values of a ``pack_binary`` column, or the offsets and bytes of a string column."""
    column = to_contiguous_array(column.cast(pa.large_binary()))
    if not len(column):
        return np.zeros(1, np.int64), np.zeros(0, dtype)
    _, byte_offsets, data = column.buffers()
    byte_offsets = np.frombuffer(
        byte_offsets, np.int64, len(column) + 1, column.offset * 8
    )
    values = np.frombuffer(memoryview(data)[byte_offsets[0] : byte_offsets[-1]], dtype)
    return (byte_offsets - byte_offsets[0]) // values.itemsize, values


def to_contiguous_array(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    """Return an Arrow column as a single array, combining its chunks if needed."""
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
