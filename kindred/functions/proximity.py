"""Radius search, nearest-neighbor search and connected components. See ``kernels`` for the block layout."""

import math
import sys
from collections.abc import Iterator

import numpy as np
from pyspark import cloudpickle

from kindred.functions.kernels import (
    MAX_MATRIX_ENTRIES,
    MATMUL_TOLERANCE,
    column_slices,
    nearest,
    paired_distances,
    approx_distances,
    sums_by_label,
)

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Number of k-means iterations used to fit the pivots.
PIVOT_FIT_ITERATIONS = 3
# Points per matrix multiplication, and the approximate sample size for estimating a block's median.
STRIP_POINTS = 128


def find_pairs_within(
    left: np.ndarray, right: np.ndarray, limit: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the pairs of points with a squared distance of at most ``limit``, in batches of bounded size.

    Uses matrix multiplication and falls back to exact distances for borderline pairs.
    """
    for rows, columns, is_match in _rebatch(_candidate_pairs(left, right, limit)):
        is_match[~is_match] = (
            paired_distances(left, right, rows[~is_match], columns[~is_match]) <= limit
        )
        yield rows[is_match], columns[is_match]


def top_k_within_radius(
    left: np.ndarray, right: np.ndarray, limit: float, k: int
) -> tuple[np.ndarray, ...]:
    """Return ``(point, neighbor, distance)`` for each point's ``k`` nearest neighbors within ``limit``.

    The limit is a squared distance and may be infinite. Distances are exact, and ties go to the lowest neighbor index.
    """
    results = [(np.empty(0, np.intp), np.empty(0, np.intp), np.empty(0))]
    for rows, columns in _rebatch(_top_k_candidate_pairs(left, right, limit, k)):
        exact = paired_distances(left, right, rows, columns)
        order = np.lexsort((columns, exact, rows))
        ranks = np.arange(len(rows)) - np.searchsorted(rows[order], rows[order])
        selected = order[(ranks < k) & (exact[order] <= limit)]
        results.append((rows[selected], columns[selected], exact[selected]))
    return tuple(map(np.concatenate, zip(*results)))


def approx_top_k_nearest(
    left: np.ndarray, right: np.ndarray, k: int, cell_size: int, recall: float
) -> tuple[np.ndarray, ...]:
    """Approximate :func:`top_k_within_radius` with no distance limit, at roughly the given ``recall``.

    The ``left`` points are partitioned into cells, and each ``right`` point probes its nearest cells. The number
    of probes is estimated from a sample.
    """
    shuffled = np.random.default_rng(0).permutation(left.shape[1])
    n_cells = math.ceil(left.shape[1] / cell_size)
    pivots = fit_pivots(left[:, shuffled[: 32 * n_cells]], n_cells)
    labels = nearest(left, pivots)[0]
    sample = shuffled[-STRIP_POINTS:]
    rows, columns, distances = top_k_within_radius(left[:, sample], right, math.inf, k)
    n_probes = estimate_n_probes(
        right[:, columns[distances > 0]],
        labels[sample[rows[distances > 0]]],
        pivots,
        recall,
    )
    probed = np.zeros((len(pivots), right.shape[1]), bool)
    probed[nearest_cells(right, pivots, n_probes).T, np.arange(right.shape[1])] = True

    results = []
    vectors = np.ascontiguousarray(right.T)
    for cell in np.unique(labels):
        points = np.flatnonzero(labels == cell)
        candidates = np.flatnonzero(probed[cell] | (probed[cell].sum() < k))
        rows, columns, distances = top_k_within_radius(
            left[:, points], vectors[candidates].T, math.inf, k
        )
        results.append((points[rows], candidates[columns], distances))
    return tuple(map(np.concatenate, zip(*results)))


def nearest_cells(block: np.ndarray, pivots: np.ndarray, n_probes: int) -> np.ndarray:
    """Return one row per point with the indices of its ``n_probes`` nearest pivots, nearest first."""
    cells = np.empty((block.shape[1], n_probes), np.int32)
    for chunk in column_slices(block.shape[1], len(pivots)):
        approx = approx_distances(block[:, chunk], pivots)
        top_cells = np.argpartition(approx, n_probes - 1, axis=1)[:, :n_probes]
        cells[chunk] = np.take_along_axis(
            top_cells, np.take_along_axis(approx, top_cells, 1).argsort(axis=1), 1
        )
    return cells


def estimate_n_probes(
    block: np.ndarray, target_cells: np.ndarray, pivots: np.ndarray, recall: float
) -> int:
    """Estimate how many nearest cells to probe for the fraction ``recall`` of points to reach their target cell."""
    ranks = (nearest_cells(block, pivots, len(pivots)) == target_cells[:, None]).argmax(
        axis=1
    )
    return 1 + int(np.quantile(ranks, recall, method="higher")) if len(ranks) else 1


def _top_k_candidate_pairs(
    left: np.ndarray, right: np.ndarray, limit: float, k: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield, per strip, the pairs that may be within ``limit`` and in their point's top ``k``."""
    for points, candidates, approx, abs_error, rel_error in _sweep_strips(
        left, right, limit
    ):
        bounds = limit + abs_error + rel_error * limit
        n_groups = min(len(candidates), max(STRIP_POINTS, 4 * k))
        if n_groups > k:
            # Each group minimum is a separate entry, so the k-th smallest is an upper bound on the k-th overall.
            minima = (
                approx[:, : len(candidates) // n_groups * n_groups]
                .reshape(len(points), -1, n_groups)
                .min(axis=1)
            )
            kth = np.abs(np.partition(minima, k - 1, axis=1)[:, k - 1].astype(float))
            bounds = np.fmin(bounds, kth + 3 * (abs_error + rel_error * kth))
        rows, columns = _indices_within_bounds(approx, bounds)
        yield points[rows], candidates[columns]


def _candidate_pairs(
    left: np.ndarray, right: np.ndarray, limit: float
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield, per strip, the pairs that may be within ``limit`` and a mask of those guaranteed to be."""
    for points, candidates, approx, abs_error, rel_error in _sweep_strips(
        left, right, limit
    ):
        tolerance = abs_error + rel_error * limit
        rows, columns = _indices_within_bounds(approx, limit + tolerance)
        yield points[rows], candidates[columns], approx[rows, columns] < (
            limit - tolerance
        )[rows]


def _sweep_strips(left: np.ndarray, right: np.ndarray, limit: float) -> Iterator[tuple]:
    """Yield ``(points, candidates, approx, abs_error, rel_error)`` strips that cover all pairs within ``limit``.

    Both blocks are projected onto the line between their medians, so a strip is compared only with candidates
    whose projections are in range. Each ``left`` point appears in at most one strip. A squared distance ``d``
    differs from ``approx`` by at most ``abs_error + rel_error * d``, unless the result is NaN.
    """
    if not left.size or not right.size:
        return
    with np.errstate(all="ignore"):
        origin, target = (
            np.median(side[:, :: 1 + side.shape[1] // STRIP_POINTS], axis=1)
            for side in (left, right)
        )
        axis = unit_direction(origin, target)
        left, right = left - origin[:, None], right - origin[:, None]
        left_norms, right_norms = (
            np.einsum("ij,ij->j", side, side) for side in (left, right)
        )
        max_norm = max(left_norms.max(), right_norms.max())
        n_ops = 2 * (len(left) + 8)
        # Single precision is twice as fast, so use it when it leaves few borderline pairs.
        precise_enough = (
            n_ops * np.finfo(np.float32).eps * np.median(left_norms) < limit / 256
        )
        finfo = np.finfo(
            np.float32 if precise_enough and 1e-20 < max_norm < 1e30 else np.float64
        )
        rel_error = 2 * n_ops * float(finfo.eps)
        tiny = n_ops * float(finfo.tiny)
        left_norms, right_norms = (
            np.where(norms < 1e300, norms, np.nan)
            for norms in (left_norms, right_norms)
        )
        left_proj, right_proj = (
            axis @ side if max_norm < 1e300 else np.zeros(side.shape[1])
            for side in (left, right)
        )
        radius = math.sqrt(limit + tiny) * (1 + rel_error) + rel_error * math.sqrt(
            min(max_norm, 1e300)
        )
        left_order = np.argsort(left_proj)
        right_order = np.argsort(right_proj)
        left_factors = _augment_points(-2 * left, left_norms, 1, finfo.dtype).take(
            left_order, axis=0
        )
        right_factors = _augment_points(right, 1, right_norms, finfo.dtype).take(
            right_order, axis=0
        )

    right_proj = right_proj[right_order]
    buffer = np.empty(STRIP_POINTS * len(right_order), finfo.dtype)
    for start in range(0, len(left_order), STRIP_POINTS):
        points = left_order[start : start + STRIP_POINTS]
        lo = np.searchsorted(right_proj, left_proj[points[0]] - radius)
        hi = np.searchsorted(right_proj, left_proj[points[-1]] + radius, "right")
        if lo < hi:
            approx = buffer[: len(points) * (hi - lo)].reshape(len(points), -1)
            with np.errstate(all="ignore"):
                np.matmul(
                    left_factors[start : start + STRIP_POINTS],
                    right_factors[lo:hi].T,
                    out=approx,
                )
            yield points, right_order[lo:hi], approx, 2 * rel_error * left_norms[
                points
            ] + tiny, rel_error


def _augment_points(
    block: np.ndarray,
    first: np.ndarray | int,
    second: np.ndarray | int,
    dtype: np.dtype,
) -> np.ndarray:
    """Return the points as rows with two extra columns, so that a matrix product includes their squared norms."""
    rows = np.empty((block.shape[1], len(block) + 2), dtype)
    rows[:, :-2], rows[:, -2], rows[:, -1] = block.T, first, second
    return rows


def _indices_within_bounds(
    approx: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices of the entries that do not exceed their row's bound."""
    with np.errstate(over="ignore"):
        return np.divmod(
            np.flatnonzero(~(approx > bounds.astype(approx.dtype)[:, None])),
            approx.shape[1],
        )


def _rebatch(
    strips: Iterator[tuple[np.ndarray, ...]],
) -> Iterator[tuple[np.ndarray, ...]]:
    buffer, size = [], 0
    for strip in strips:
        buffer.append(strip)
        size += len(strip[0])
        if size >= MAX_MATRIX_ENTRIES // 8:
            yield tuple(map(np.concatenate, zip(*buffer)))
            buffer, size = [], 0
    if size:
        yield tuple(map(np.concatenate, zip(*buffer)))


def unit_direction(start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Return the unit vector from ``start`` to ``end``, or zeros if it is undefined."""
    with np.errstate(all="ignore"):
        length = np.linalg.norm(end - start)
        return (
            (end - start) / length
            if 1e-100 < length < math.inf
            else np.zeros(len(start))
        )


def bisector_margins(block: np.ndarray, pivots: np.ndarray, cell: int) -> np.ndarray:
    """Return a lower bound on the points' signed distance to the bisector between pivot ``cell`` and each pivot.

    The bound is negative if any point lies beyond the bisecting plane, and -inf where the plane is undefined.
    """
    pivot_norms = np.square(pivots).sum(axis=1)
    min_excess = np.full(len(pivots), np.inf)
    with np.errstate(all="ignore"):
        for chunk in column_slices(block.shape[1], len(pivots)):
            approx = approx_distances(block[:, chunk], pivots)
            error = MATMUL_TOLERANCE * (
                np.einsum("ij,ij->j", block[:, chunk], block[:, chunk])
                + pivot_norms[cell]
            )
            min_excess = np.minimum(
                min_excess, (approx - (approx[:, cell] + error)[:, None]).min(axis=0)
            )
        pivot_distances = np.linalg.norm(pivots - pivots[cell], axis=1)
        margins = (min_excess - MATMUL_TOLERANCE * pivot_norms) / (2 * pivot_distances)
    return np.where(np.isfinite(margins) & (pivot_distances > 1e-100), margins, -np.inf)


def assign_cells_with_margin(
    block: np.ndarray, pivots: np.ndarray, margin: float
) -> tuple[np.ndarray, np.ndarray]:
    """Assign each point to its nearest pivot's cell, and return the labels and an ``n x k`` mask of cells to probe.

    A point probes its own cell and every cell whose bisecting plane with that cell is within ``margin`` of the point.
    """
    with np.errstate(over="ignore", invalid="ignore"):
        approx = approx_distances(block, pivots)
        pivot_norms = np.square(pivots).sum(axis=1)
        labels = approx.argmin(axis=1)
        error = MATMUL_TOLERANCE * (
            (np.einsum("ij,ij->j", block, block) + pivot_norms[labels])[:, None]
            + pivot_norms
        )
        pivot_distances = np.sqrt(
            approx_distances(pivots[labels].T, pivots)
            + pivot_norms[labels, None]
            + error
        )
        excess = approx - approx[np.arange(len(labels)), labels, None]
        return labels, ~(excess > 2 * margin * pivot_distances + error)


def fit_pivots(sample: np.ndarray, n_pivots: int) -> np.ndarray:
    """Fit up to ``n_pivots`` pivots, one per row, with k-means initialized from the first points of ``sample``."""
    sample = sample.clip(-1e100, 1e100)
    pivots = sample.T[:n_pivots]
    for _ in range(PIVOT_FIT_ITERATIONS):
        labels, _ = nearest(sample, pivots)
        sizes = np.bincount(labels, minlength=len(pivots))
        pivots = (
            sums_by_label(sample, labels, len(pivots))[sizes > 0]
            / sizes[sizes > 0, None]
        )
    return pivots


def estimate_comparison_fraction(
    sample: np.ndarray, pivots: np.ndarray, margin: float
) -> float:
    """Estimate the fraction of pairs still compared after pruning with :func:`assign_cells_with_margin`."""
    labels, probed = assign_cells_with_margin(sample, pivots, margin)
    return (
        float(probed.sum(axis=0) @ np.bincount(labels, minlength=len(pivots)))
        / len(labels) ** 2
    )


def estimate_mean_probes(
    sample: np.ndarray, pivots: np.ndarray, margin: float
) -> float:
    """Estimate the mean probes per point under :func:`assign_cells_with_margin`, from the last points of ``sample``."""
    return float(
        assign_cells_with_margin(sample[:, -4 * STRIP_POINTS :], pivots, margin)[1]
        .sum(axis=1)
        .mean()
    )


def union_components(
    labels: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Merge the components connected by each edge. ``labels`` maps each node to the lowest node in its component."""
    labels = labels.copy()
    while (unmerged := labels[src] != labels[dst]).any():
        src = labels[src[unmerged]]
        dst = labels[dst[unmerged]]
        np.minimum.at(labels, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(labels, grandparents := labels[labels]):
            labels = grandparents
    return labels
