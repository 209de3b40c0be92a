"""Array routines for repeated-span removal: anchor-based text segmentation and suffix sorting.

A *window* is a substring of the minimum repeat length. Its *anchor* (minimizer) is its q-gram with the
lowest hash, so equal windows have equal anchors regardless of position. A *segment* is the text covered by
a run of consecutive windows with the same anchor. At least half of a window's non-anchor bytes lie on one
side of the anchor, so equal windows also match on the left or right *flank* of that length.
"""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from kindred.llm.arrays import (
    RollingHash,
    sizes_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    run_offsets,
    to_bytes,
)

# Approximate number of windows per block when scanning texts for anchors.
BLOCK_WINDOWS = 1 << 15
# The low bits of a q-gram's hash are replaced by its position in the block, so the minimum also gives the argmin.
POSITION_MASK = np.uint32((1 << 17) - 1)
# Number of leading suffix bytes that fit in one integer, which determines the initial bucket.
WORD_BYTES = 8


class Segments(NamedTuple):
    """Text segments, each with its source ``row``, ``start`` offset, ``size`` and anchor hash (``bucket``).

    In periodic text, consecutive identical segments are collapsed into the first, whose ``extent`` reaches
    to the end of the last. Otherwise ``extent`` equals ``size``. ``left`` and ``right`` are hashes of the
    anchor's flanks, or 0 if the flank is not fully inside the segment.
    """

    row: np.ndarray
    start: np.ndarray
    size: np.ndarray
    extent: np.ndarray
    bucket: np.ndarray
    left: np.ndarray
    right: np.ndarray


def split_segments(
    data: np.ndarray, offsets: np.ndarray, window: int, gram: int
) -> Iterator[Segments]:
    """Split texts so that each window belongs to one segment. Boundaries depend only on the text itself."""
    n_windows = np.maximum(np.diff(offsets) - window + 1, 0)
    n_chunks = -(-n_windows // BLOCK_WINDOWS)
    rows = offsets_to_row_indices(sizes_to_offsets(n_chunks))
    chunk_starts = offsets[rows] + BLOCK_WINDOWS * concat_ranges(
        np.zeros_like(n_chunks), n_chunks
    )
    chunk_ends = np.minimum(
        chunk_starts + BLOCK_WINDOWS, offsets[rows] + n_windows[rows]
    )
    for low, high in pairwise(run_offsets(chunk_starts // BLOCK_WINDOWS)):
        block_start = chunk_starts[low]
        block = data[block_start : chunk_ends[high - 1] + window - 1]
        segments = _split_block(
            block,
            chunk_starts[low:high] - block_start,
            chunk_ends[low:high] - block_start,
            window,
            gram,
        )
        row = rows[low + segments.row]
        yield segments._replace(
            row=row, start=block_start + segments.start - offsets[row]
        )


def _split_block(
    data: np.ndarray,
    chunk_starts: np.ndarray,
    chunk_ends: np.ndarray,
    window: int,
    gram: int,
) -> Segments:
    """Segment the chunks of a block. Each chunk covers the windows that start in ``[chunk_start, chunk_end)``."""
    rolling_hash = RollingHash(data)
    hashes = rolling_hash.of(slice(None, -gram), slice(gram, None))
    packed_keys = (hashes >> np.uint64(32)).astype(
        np.uint32
    ) & ~POSITION_MASK | np.arange(len(hashes), dtype=np.uint32)
    anchors = _sliding_minimum(packed_keys, window - gram + 1)
    bounds = np.unique(np.concatenate([run_offsets(anchors), chunk_starts, chunk_ends]))
    chunk_ids = np.searchsorted(chunk_starts, bounds[:-1], "right") - 1
    in_chunk = bounds[:-1] < chunk_ends[chunk_ids]
    chunk_ids, starts, counts = (
        chunk_ids[in_chunk],
        bounds[:-1][in_chunk],
        np.diff(bounds)[in_chunk],
    )
    buckets = hashes[anchors[starts] & POSITION_MASK].view(np.int64)

    # A segment is shorter than two windows, so its first and last windows determine whether it equals the previous one.
    duplicates = (
        np.flatnonzero(
            (np.diff(buckets) == 0) & (np.diff(counts) == 0) & (np.diff(chunk_ids) == 0)
        )
        + 1
    )
    windows = sliding_window_view(data, window)
    for at_end in (0, 1):
        window_starts = starts[duplicates] + at_end * (counts[duplicates] - 1)
        duplicates = duplicates[
            (windows[window_starts] == windows[window_starts - counts[duplicates]]).all(
                axis=1
            )
        ]
    run_heads = np.delete(np.arange(len(starts)), duplicates)
    extents = np.add.reduceat(counts, run_heads) + window - 1
    starts, sizes = starts[run_heads], counts[run_heads] + window - 1
    anchor_starts = (anchors[starts] & POSITION_MASK).astype(np.int64)
    flank_size = (window - gram + 1) // 2

    def hash_flanks(flank_starts: np.ndarray) -> np.ndarray:
        in_segment = (flank_starts >= starts) & (
            flank_starts + flank_size <= starts + sizes
        )
        return (
            rolling_hash.of(
                flank_starts * in_segment, (flank_starts + flank_size) * in_segment
            )
            >> np.uint64(48)
            | 1
        ).astype(np.uint16) * in_segment

    return Segments(
        chunk_ids[run_heads],
        starts,
        sizes,
        extents,
        buckets[run_heads],
        hash_flanks(anchor_starts - flank_size),
        hash_flanks(anchor_starts + gram),
    )


def shared_flank_mask(
    buckets: np.ndarray, left_flanks: np.ndarray, right_flanks: np.ndarray
) -> np.ndarray:
    """Flag segments that share a flank with another in their bucket. The rest contain no repeated window."""
    _, bucket_ids, bucket_sizes = np.unique(
        buckets, return_inverse=True, return_counts=True
    )
    shared = np.zeros(len(buckets), bool)
    for flanks in (left_flanks, right_flanks):
        candidates = np.flatnonzero((flanks > 0) & (bucket_sizes[bucket_ids] > 1))
        _, group_ids, counts = np.unique(
            bucket_ids[candidates] << 16 | flanks[candidates],
            return_inverse=True,
            return_counts=True,
        )
        shared[candidates[counts[group_ids] > 1]] = True
    return shared


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values


def bucket_pointers(data: np.ndarray, suffixes: np.ndarray, depth: int) -> np.ndarray:
    """Sort ``suffixes`` by their first ``depth`` bytes using bucket-pointer refinement.

    Returns the suffix array index at which each suffix's bucket starts, so pointers have the same order
    as the prefixes (Schürmann and Stoye, 2007). Buckets at half the depth are refined by sorting their
    members by the pointers of the suffixes ``depth // 2`` bytes later. Those pointers are already refined,
    so the depth doubles at each step. Suffixes in singleton buckets are never sorted again.
    """
    if depth <= WORD_BYTES:
        padded = np.concatenate([data, np.zeros(WORD_BYTES, np.uint8)])
        prefixes = np.ndarray(len(data), ">u8", padded, strides=1)[
            suffixes
        ] >> np.uint64(8 * (WORD_BYTES - depth))
        order = np.argsort(prefixes)
        pointers = np.empty(len(suffixes), np.int64)
        pointers[order] = _bucket_starts(prefixes[order])
        return pointers

    offset = depth // 2
    needed = np.zeros(len(data), bool)
    needed[suffixes] = needed[suffixes + offset] = True
    pointer_at = np.empty(len(data), np.int64)
    pointer_at[needed] = bucket_pointers(data, np.flatnonzero(needed), depth - offset)

    pointers = pointer_at[suffixes]
    tied = np.flatnonzero(np.bincount(pointers)[pointers] > 1)
    keys = pointers[tied] << 32 | pointer_at[suffixes[tied] + offset]
    order = np.argsort(keys)
    keys = keys[order]
    pointers[tied[order]] = (
        (keys >> 32) + _bucket_starts(keys) - _bucket_starts(keys >> 32)
    )
    return pointers


def _bucket_starts(sorted_keys: np.ndarray) -> np.ndarray:
    bounds = run_offsets(sorted_keys)
    return np.repeat(bounds[:-1], np.diff(bounds))


def find_repeated_ranges(
    segments: pa.Array, buckets: np.ndarray, window: int
) -> tuple[np.ndarray, ...]:
    """Return the row, start and end of each range of ``segments`` covered by windows that occur more than once.

    The input must contain complete ``buckets`` and be ordered by bucket.
    """
    encoded = segments.dictionary_encode()
    segment_ids = encoded.indices.to_numpy()
    _, first_rows, counts = np.unique(
        segment_ids, return_index=True, return_counts=True
    )
    sizes = np.diff(to_bytes(encoded.dictionary)[1])
    duplicate_rows = np.flatnonzero(counts[segment_ids] > 1)

    # Exact duplicates are repeated in full. Only sort suffixes where a unique segment shares its bucket with others.
    bucket_ids = offsets_to_row_indices(run_offsets(buckets[first_rows]))
    needs_sort = (np.bincount(bucket_ids) > 1) & (
        np.bincount(bucket_ids, counts == 1) > 0
    )
    candidates = np.flatnonzero(needs_sort[bucket_ids])
    data, offsets = to_bytes(encoded.dictionary.take(candidates))
    suffixes = concat_ranges(offsets[:-1], sizes[candidates] - window + 1)
    pointers = bucket_pointers(data, suffixes, window)
    repeats = suffixes[np.bincount(pointers)[pointers] > 1]

    runs = run_offsets(repeats - np.arange(len(repeats)))
    starts = repeats[runs[:-1]]
    ends = repeats[runs[1:] - 1] + window
    candidate_indices = np.searchsorted(offsets, starts, "right") - 1
    return (
        np.concatenate([duplicate_rows, first_rows[candidates[candidate_indices]]]),
        np.concatenate(
            [np.zeros_like(duplicate_rows), starts - offsets[candidate_indices]]
        ),
        np.concatenate(
            [sizes[segment_ids[duplicate_rows]], ends - offsets[candidate_indices]]
        ),
    )
