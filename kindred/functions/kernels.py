"""NumPy kernels that run on executors, one block of points at a time.

A block is a ``dims x n`` matrix with one column per point, so each dimension is contiguous.
Every returned distance is summed in dimension order. It therefore depends only on the two
vectors, not on the block or partition that contains them.
"""

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Function each metric applies to the per-dimension difference. "l2" is the squared distance.
METRICS = {"l2": np.square, "l1": np.abs}
# Error bound for distances computed by matrix multiplication, relative to the squared norms.
MATMUL_TOLERANCE = 1e-12
# Points are processed in chunks: target size of a chunk's distance matrix, and minimum points per chunk.
MAX_MATRIX_ENTRIES = 1 << 19
MIN_SLICE_POINTS = 256


def to_block(vectors: pa.Array | pa.ChunkedArray, dims: int) -> np.ndarray:
    """Convert a vector column to a block.

    Rejects wrong lengths and non-finite values, which would silently corrupt distances.
    """
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    if not ((lengths == dims).all() and np.isfinite(values).all()):
        raise ValueError(f"every point needs exactly {dims} finite values")
    return np.ascontiguousarray(values.reshape(-1, dims).T, dtype=np.float64)


def to_list_array(rows: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
    return pa.ListArray.from_arrays(offsets, rows.ravel())


def column_slices(n_points: int, n_targets: int) -> list[slice]:
    """Split a block's columns into chunks whose distances to all targets fit in the CPU cache."""
    width = max(MIN_SLICE_POINTS, MAX_MATRIX_ENTRIES // max(1, n_targets))
    return [slice(start, start + width) for start in range(0, n_points, width)]


def distances(
    block: np.ndarray, centroids: np.ndarray, metric: str = "l2"
) -> np.ndarray:
    """Return the ``k x n`` matrix of distances from each centroid to each point."""
    total = np.zeros((len(centroids), block.shape[1]))
    term = np.empty_like(total)
    with np.errstate(over="ignore"):
        for values, coordinates in zip(block, centroids.T):
            np.subtract(values, coordinates[:, None], out=term)
            total += METRICS[metric](term, out=term)
    return total


def paired_distances(
    left: np.ndarray, right: np.ndarray, lefts=slice(None), rights=slice(None)
) -> np.ndarray:
    """Return element-wise squared distances between the points ``left[:, lefts]`` and ``right[:, rights]``."""
    with np.errstate(over="ignore"):
        return sum(np.square(a[lefts] - b[rights]) for a, b in zip(left, right))


def approx_distances(block: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Approximate the ``n x k`` squared distances by matrix multiplication, omitting each point's squared norm."""
    with np.errstate(over="ignore", invalid="ignore"):
        approx = block.T @ (-2 * targets.T)
        approx += np.square(targets).sum(axis=1)
    return approx


def candidate_mask(
    block: np.ndarray, approx: np.ndarray, bound: np.ndarray
) -> np.ndarray:
    """Return a mask of the ``approx`` entries whose exact value could be at most their point's ``bound``."""
    with np.errstate(over="ignore", invalid="ignore"):
        error = MATMUL_TOLERANCE * (np.einsum("ij,ij->j", block, block) + np.abs(bound))
        return ~(approx > (bound + error)[:, None])


def nearest(
    block: np.ndarray, centroids: np.ndarray, metric: str = "l2"
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's nearest centroid and the distance to it, breaking ties by lowest index.

    The Euclidean metric uses matrix multiplication and falls back to exact distances for near ties.
    """
    labels = np.empty(block.shape[1], dtype=np.intp)
    min_distances = np.empty(block.shape[1])
    for chunk in column_slices(block.shape[1], len(centroids)):
        points = block[:, chunk]
        if metric == "l2":
            approx = approx_distances(points, centroids)
            best = approx.argmin(axis=1)
            candidates = candidate_mask(
                points, approx, approx[np.arange(len(best)), best]
            )
            ambiguous = np.count_nonzero(candidates, axis=1) > 1
            if ambiguous.any():
                best[ambiguous] = distances(points[:, ambiguous], centroids).argmin(
                    axis=0
                )
            labels[chunk], min_distances[chunk] = best, paired_distances(
                points, centroids.T, rights=best
            )
        else:
            exact = distances(points, centroids, metric)
            labels[chunk], min_distances[chunk] = exact.argmin(axis=0), exact.min(
                axis=0
            )
    return labels, min_distances


def top_k_nearest(
    block: np.ndarray, targets: np.ndarray, k: np.ndarray, decimals: int | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return ``(point, neighbor, distance)`` for the ``k[i]`` nearest neighbors of point i in the block ``targets``.

    Squared distances are rounded to ``decimals`` for comparison, if given. Ties go to the lowest neighbor index.
    """
    tolerance = 0 if decimals is None else 2 * 10.0**-decimals
    results = [(np.empty(0, np.intp), np.empty(0, np.intp), np.empty(0))]
    for chunk in (
        column_slices(block.shape[1], targets.shape[1]) if targets.size else []
    ):
        points = block[:, chunk]
        approx = approx_distances(points, targets.T)
        kth = np.minimum(k[chunk], targets.shape[1]) - 1
        smallest = np.sort(
            np.partition(approx, kth.max(), axis=1)[:, : kth.max() + 1], axis=1
        )
        candidates = candidate_mask(
            points, approx, smallest[np.arange(len(kth)), kth] + tolerance
        )
        rows, columns = np.divmod(np.flatnonzero(candidates), targets.shape[1])
        exact = paired_distances(points, targets, rows, columns)
        order = np.lexsort(
            (exact if decimals is None else np.floor(exact * 10**decimals + 0.5), rows)
        )
        selected = order[
            np.arange(len(rows)) - np.searchsorted(rows, rows) < k[chunk][rows]
        ]
        results.append(
            (rows[selected] + chunk.start, columns[selected], exact[selected])
        )
    return tuple(np.concatenate(column) for column in zip(*results))


def top_k_sparse_products(
    keys: pa.Array, weights: pa.Array, k: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return ``(row, other row, product)`` for the ``k[i]`` largest positive dot products of sparse vector i.

    Row i has the integer ``weights[i]`` at its distinct ``keys[i]``. Ties go to the lowest row index.
    """
    rows = keys.value_parent_indices().to_numpy()
    values = weights.flatten().to_numpy()
    _, columns, key_counts = np.unique(
        keys.flatten().to_numpy(), return_inverse=True, return_counts=True
    )
    # Keys that occur in only one row contribute to no product, so map them to column -1.
    columns = np.where(key_counts > 1, np.cumsum(key_counts > 1) - 1, -1)[columns]
    products = np.zeros((len(keys), len(keys)))
    for chunk in column_slices(columns.max(initial=-1) + 1, len(keys)):
        in_chunk = (columns >= chunk.start) & (columns < chunk.stop)
        dense = np.zeros((len(keys), columns[in_chunk].max() + 1 - chunk.start))
        dense[rows[in_chunk], columns[in_chunk] - chunk.start] = values[in_chunk]
        products += dense @ dense.T
    np.fill_diagonal(products, 0)
    ranked = np.sort(
        np.arange(len(keys)) - len(keys) * products.astype(np.int64), axis=1
    )
    negated, neighbors = np.divmod(ranked[:, : k.max()], len(keys))
    selected = (negated < 0) & (np.arange(neighbors.shape[1]) < k[:, None])
    return np.nonzero(selected)[0], neighbors[selected], -negated[selected]


def assign_to_leaves(
    block: np.ndarray, pivots: dict[str, np.ndarray]
) -> dict[str, np.ndarray]:
    """Return the point indices in each leaf of a binary tree. ``pivots`` maps inner node paths to their two pivots."""
    leaves = {"": np.arange(block.shape[1])}
    for path in sorted(pivots):
        members = leaves.pop(path)
        sides = distances(block[:, members], pivots[path]).argmin(axis=0)
        leaves |= {path + "0": members[sides == 0], path + "1": members[sides == 1]}
    return leaves


def sums_by_label(block: np.ndarray, labels: np.ndarray, k: int) -> np.ndarray:
    """Sum the points by label into a ``k x dims`` matrix."""
    return np.stack([np.bincount(labels, values, k) for values in block], axis=1)


def floor_sums_by_label(values: np.ndarray, labels: np.ndarray, k: int) -> np.ndarray:
    """Sum the floored values by label, using Python integers to avoid overflow."""
    floors = np.floor(np.minimum(values, 2.0**64))
    large = floors > 2.0**53 / max(1, len(floors))
    sums = (
        np.bincount(labels, np.where(large, 0, floors), k)
        .astype(np.int64)
        .astype(object)
    )
    for label, value in zip(labels[large], floors[large]):
        sums[label] += int(value)
    return sums


def hash_to_uniform(block: np.ndarray, seed: int) -> np.ndarray:
    """Hash each point to a pseudorandom number in (0, 1) that depends only on its values and ``seed``."""
    state = np.full(
        block.shape[1], np.random.default_rng(seed).integers(1 << 63), dtype=np.uint64
    )
    for values in block:
        state ^= (values + 0.0).view(np.uint64)
        for _ in range(2):
            state *= np.uint64(0x9E3779B97F4A7C15)
            state ^= state >> np.uint64(32)
    return ((state >> np.uint64(12)) + 0.5) / 2.0**52


def add(left, right):
    """Recursively add two nested structures of numbers and arrays with the same shape."""
    if isinstance(left, (list, tuple)):
        return [add(a, b) for a, b in zip(left, right)]
    return left + right


def moments(block: np.ndarray) -> tuple[int, np.ndarray, np.ndarray]:
    """Return the count, mean and scatter matrix of the points. The scatter is exactly 0 if all points are equal."""
    with np.errstate(over="ignore", invalid="ignore"):
        offsets = block - block[:, :1]
        shift = offsets.mean(axis=1)
        offsets -= shift[:, None]
        return block.shape[1], block[:, 0] + shift, offsets @ offsets.T


def merge_moments(left: tuple, right: tuple) -> tuple[int, np.ndarray, np.ndarray]:
    """Merge the :func:`moments` of two sets of points (Chan, Golub and LeVeque, 1979)."""
    (m, left_mean, left_scatter), (n, right_mean, right_scatter) = left, right
    with np.errstate(over="ignore", invalid="ignore"):
        delta = right_mean - left_mean
        weight = n / (m + n)
        return (
            m + n,
            left_mean + weight * delta,
            left_scatter + right_scatter + m * weight * np.outer(delta, delta),
        )
