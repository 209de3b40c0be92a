"""K-medians with exact medians, computed by histogram refinement without collecting a cluster's points.

A *cell* is one dimension of one cluster. Each pass bins the values of every unresolved cell and
records the count, minimum and maximum per bin. Either these determine the median, or the next pass
subdivides the bin that contains it. Values are never shuffled, regardless of cluster size.
"""

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame

from kindred.functions import kernels
from kindred.functions.rounding import round_coordinates
from kindred.operators.clustering.blocks import PointBlocks
from kindred.operators.clustering.kmeans import ITERATIONS
from kindred.operators.clustering.model import Centroids, to_centroid_matrix
from kindred.sources.centroids import CENTROID_SCHEMA
from kindred.sources.tables import create_small_dataframe

# The first pass uses OCTAVES bins on each side of the previous median, doubling in width from 2^-18.
MIN_BIN_EXPONENT = -18
OCTAVES = 32
# Later passes divide BIN_BUDGET bins among the unresolved cells, clamped to [MIN_BINS, MAX_BINS] per cell.
BIN_BUDGET = 1 << 15
MIN_BINS, MAX_BINS = 32, 4096


def fit_kmedians(
    points: DataFrame, initial_centroids: Centroids, iterations: int = ITERATIONS
) -> DataFrame:
    """Fit k-medians using Manhattan distance and return ``(cluster_id, centroid, n_points)``.

    Medians are rounded to five decimals, and an empty cluster keeps its centroid.
    """
    centroids = to_centroid_matrix(initial_centroids)
    sizes = np.zeros(len(centroids), dtype=np.int64)
    with PointBlocks(points, centroids.shape[1]) as blocks:
        for _ in range(iterations):
            previous_centroids = centroids
            medians, sizes = cluster_medians(blocks, previous_centroids)
            centroids = np.where(
                sizes[:, None] > 0, round_coordinates(medians), previous_centroids
            )
            if np.array_equal(centroids, previous_centroids):
                break
    rows = list(zip(range(len(centroids)), centroids, sizes))
    return create_small_dataframe(
        points.sparkSession, rows, f"{CENTROID_SCHEMA}, n_points BIGINT"
    )


def cluster_medians(
    blocks: PointBlocks, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``k x dims`` medians of the points nearest to each centroid, and the cluster sizes."""
    medians = centroids.ravel().copy()
    cells = np.arange(centroids.size)
    histogram = _histogram(
        blocks, centroids, cells, 2 * OCTAVES + 1, _log_bins(centroids.ravel())
    )
    if histogram is None:
        return centroids, np.zeros(len(centroids), dtype=np.int64)
    totals = histogram[0].sum(axis=1)
    cells = cells[totals > 0]
    histogram = [stat[cells] for stat in histogram]
    # Zero-based ranks of the two middle values among the values still being binned.
    median_ranks = np.stack([(totals[cells] - 1) // 2, totals[cells] // 2])
    while True:
        counts, lows, highs = histogram
        cumulative_counts = counts.cumsum(axis=1)
        median_bins = np.arange(len(cells)), (
            cumulative_counts > median_ranks[:, :, None]
        ).argmax(axis=2)
        count = counts[median_bins]
        low = lows[median_bins]
        high = highs[median_bins]
        median_ranks = median_ranks - (cumulative_counts[median_bins] - count)
        # If the middle values fall in different bins, they are the maximum of one and the minimum of the other.
        resolved = (
            (median_ranks == 0) | (median_ranks == count - 1) | (low == high)
        ).all(axis=0)
        medians[cells[resolved]] = (
            np.where(median_ranks == 0, low, high)[:, resolved] / 2
        ).sum(axis=0)
        if resolved.all():
            return medians.reshape(centroids.shape), totals[:: centroids.shape[1]]
        cells, median_ranks = cells[~resolved], median_ranks[:, ~resolved]
        n_bins = int(np.clip(BIN_BUDGET // len(cells), MIN_BINS, MAX_BINS))
        assign_bins = _equal_width_bins(low[0, ~resolved], high[0, ~resolved], n_bins)
        histogram = _histogram(blocks, centroids, cells, n_bins, assign_bins)


def _log_bins(pivots: np.ndarray) -> Callable:
    """Return a binning function with log-scale bins around each cell's pivot, plus one bin for the pivot itself."""

    def assign_bins(values: np.ndarray, rows: np.ndarray) -> np.ndarray:
        offsets = values - pivots[rows]
        octaves = np.clip(np.frexp(offsets)[1] - MIN_BIN_EXPONENT, 1, OCTAVES)
        return OCTAVES + octaves * np.sign(offsets).astype(int)

    return assign_bins


def _equal_width_bins(lows: np.ndarray, highs: np.ndarray, n_bins: int) -> Callable:
    """Return an equal-width binning function over each cell's range; -1 if outside. The endpoints never share a bin."""

    def assign_bins(values: np.ndarray, rows: np.ndarray) -> np.ndarray:
        low, high = lows[rows], highs[rows]
        clipped = np.clip(values, low, high)
        bins = np.minimum(
            ((clipped - low) / (high - low) * n_bins).astype(int), n_bins - 1
        )
        return np.where(clipped == values, bins, -1)

    return assign_bins


def _histogram(
    blocks: PointBlocks,
    centroids: np.ndarray,
    cells: np.ndarray,
    n_bins: int,
    assign_bins: Callable,
):
    """Compute the count, minimum and maximum per bin, as three arrays with one row per entry in ``cells``."""
    cell_to_row = np.full(centroids.size, -1)
    cell_to_row[cells] = np.arange(len(cells))
    cell_to_row = cell_to_row.reshape(centroids.shape).T
    shape = len(cells), n_bins

    def summarise(block: np.ndarray) -> tuple:
        rows = cell_to_row[:, kernels.nearest(block, centroids, "l1")[0]]
        values, rows = block[rows >= 0], rows[rows >= 0]
        bins = assign_bins(values, rows)
        values = values[bins >= 0]
        flat_indices = (rows * n_bins + bins)[bins >= 0]
        lows = np.full(shape, np.inf)
        highs = np.full(shape, -np.inf)
        np.minimum.at(lows.ravel(), flat_indices, values)
        np.maximum.at(highs.ravel(), flat_indices, values)
        return (
            np.bincount(flat_indices, minlength=lows.size).reshape(shape),
            lows,
            highs,
        )

    return blocks.fold(
        summarise,
        lambda a, b: (a[0] + b[0], np.minimum(a[1], b[1]), np.maximum(a[2], b[2])),
    )
