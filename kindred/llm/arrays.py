"""Task-side helpers for ragged arrays, stored as flat values plus ``offsets`` that mark the row boundaries."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

# Base of the rolling hash: an odd number with well-mixed bits.
HASH_BASE = 0x9E3779B97F4A7C15


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert row sizes to offsets."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def chunk_ranges(sizes: np.ndarray, target_size: int) -> Iterator[tuple[int, int]]:
    """Split rows into consecutive ranges, each exceeding ``target_size`` by less than the size of its last row."""
    return pairwise(run_offsets(sizes_to_offsets(sizes)[:-1] // target_size).tolist())


def to_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of a string or binary column, treating nulls as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def from_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary column from bytes and offsets."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_strings(values: pa.Array) -> list[str]:
    """Decode a string or binary column. Nulls become empty strings, and invalid UTF-8 becomes U+FFFD."""
    return [
        value.decode(errors="replace")
        for value in values.cast(pa.large_binary()).fill_null(b"").to_pylist()
    ]


def code_points(text: str) -> np.ndarray:
    """Return the code point of each character."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build a list column from values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


class RollingHash:
    """Computes a position-independent 64-bit polynomial hash of any span of ``values`` in constant time."""

    def __init__(self, values: np.ndarray):
        powers = np.cumprod(np.full(len(values), HASH_BASE, np.uint64))
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(powers * values, out=self._sums[1:])
        inverse_factors = np.full(
            len(values) + 1, pow(HASH_BASE, -1, 1 << 64), np.uint64
        )
        inverse_factors[0] = 1
        self._to_front = np.cumprod(inverse_factors)

    def of(self, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
        """Return the hashes of the spans from ``starts`` (inclusive) to ``ends`` (exclusive)."""
        return (self._sums[ends] - self._sums[starts]) * self._to_front[starts]


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -logits))
