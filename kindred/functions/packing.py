"""Compact binary encodings and sorting helpers that run on executors.

Id lists take about three bytes per entry, and vectors five. A packed list stores each delta-encoded id followed
by its payload fields. Every number is a varint with seven data bits per byte, so ascending ids and small
payloads are compact, and any 64-bit integer still fits.
"""

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def pack_lists(sizes: np.ndarray, ids: np.ndarray, *payloads: np.ndarray) -> pa.Array:
    """Encode each list as one binary value, given the list ``sizes`` and the flattened ``ids`` and ``payloads``."""
    bounds = np.r_[0, np.cumsum(sizes, dtype=np.int64)]
    deltas = np.diff(ids, prepend=0)
    list_starts = bounds[:-1][sizes > 0]
    deltas[list_starts] = ids[list_starts]
    numbers = (
        np.column_stack([deltas, *payloads])
        .astype(np.int64, copy=False)
        .ravel()
        .view(np.uint64)
    )
    widths = 1 + np.searchsorted(
        np.uint64(1) << np.arange(7, 64, 7, dtype=np.uint64), numbers, "right"
    )
    offsets = np.r_[0, np.cumsum(widths)]
    data = np.empty(offsets[-1], np.uint8)
    positions = offsets[:-1]
    while len(numbers):
        has_more = numbers > 127
        data[positions] = numbers.astype(np.uint8) & 127 | has_more.view(np.uint8) << 7
        numbers = numbers[has_more] >> 7
        positions = positions[has_more] + 1
    buffers = [
        None,
        pa.py_buffer(offsets[bounds * (1 + len(payloads))]),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(sizes), buffers).cast(
        pa.binary()
    )


def unpack_lists(lists: pa.ChunkedArray, n_payloads: int) -> tuple[np.ndarray, ...]:
    """Decode the output of :func:`pack_lists` into the sizes, the ids and ``n_payloads`` payload arrays."""
    lists = lists.cast(pa.large_binary()).combine_chunks()
    offsets = np.frombuffer(
        lists.buffers()[1], np.int64, len(lists) + 1, 8 * lists.offset
    )
    data = np.frombuffer(lists.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    varint_ends = np.flatnonzero(data < 128)
    numbers = data[varint_ends].astype(np.int64)
    widths = np.diff(varint_ends, prepend=-1)
    pending = np.flatnonzero(widths > 1)
    bytes_read = 1
    while len(pending):
        numbers[pending] = (
            numbers[pending] << 7 | data[varint_ends[pending] - bytes_read] & 127
        )
        bytes_read += 1
        pending = pending[widths[pending] > bytes_read]
    deltas, *payloads = numbers.reshape(-1, 1 + n_payloads).T
    bounds = np.searchsorted(varint_ends, offsets - offsets[0]) // (1 + n_payloads)
    sums = np.r_[0, np.cumsum(deltas)]
    sizes = np.diff(bounds)
    return sizes, sums[1:] - np.repeat(sums[bounds[:-1]], sizes), *payloads


def pack_vectors(rows: np.ndarray) -> pa.Array:
    """Encode each row as one binary value in block floating point, with one shared exponent.

    Values must be finite. The error is below 4e-12 times the largest magnitude in the row.
    """
    exponents = np.frexp(np.abs(rows).max(axis=1, keepdims=True))[1] - 38
    numbers = np.hstack([exponents, np.rint(np.ldexp(rows, -exponents))]).astype(
        "<i8", order="C"
    )
    data = numbers.view(np.uint8).reshape(-1, 8)[:, :5].tobytes()
    packed = pa.Array.from_buffers(
        pa.binary(5 * numbers.shape[1]), len(rows), [None, pa.py_buffer(data)]
    )
    return packed.cast(pa.binary())


def unpack_vectors(vectors: pa.ChunkedArray) -> np.ndarray:
    """Decode the output of :func:`pack_vectors` into rows. The input must not be empty."""
    data = np.frombuffer(b"".join(vectors.to_pylist()), np.uint8).reshape(-1, 5)
    numbers = (np.pad(data, [(0, 0), (3, 0)]).view("<i8") >> 24).reshape(
        len(vectors), -1
    )
    return np.ldexp(numbers[:, 1:].astype(float), numbers[:, :1].astype(np.int32))


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct ``values`` and the index of each input value among them."""
    encoded = pa.array(values).dictionary_encode()
    distinct, inverse = np.unique(encoded.dictionary.to_numpy(), return_inverse=True)
    return distinct, inverse[encoded.indices.to_numpy()]


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return the indices that stably sort the non-negative ``keys``."""
    bits = len(keys).bit_length()
    if int(keys.max(initial=0)) >> (63 - bits):
        return np.argsort(keys, kind="stable")
    # Pack the index into the low bits, because sort is several times faster than argsort.
    return np.sort(keys << bits | np.arange(len(keys))) & ((1 << bits) - 1)


def group_desc_sort_keys(groups: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Build sort keys for ``groups`` ascending, then ``values`` descending. Both must be small and non-negative."""
    max_value = values.max(initial=0)
    return groups * (max_value + 1) + (max_value - values)


def run_starts(keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal ``keys``."""
    return np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]][: len(keys)])


def positions_in_runs(keys: np.ndarray) -> np.ndarray:
    """Return the zero-based position of each key within its run of equal keys."""
    return concat_ranges(0, np.diff(run_starts(keys), append=len(keys)))


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``sizes``."""
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)
