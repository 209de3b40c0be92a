"""Centroid initialization strategies that select from the input points."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from kindred.functions import kernels
from kindred.functions.vectors import CLUSTERS, DIMS
from kindred.operators.clustering.blocks import PointBlocks
from kindred.plans.scratch import cached
from kindred.sources.centroids import CENTROID_SCHEMA
from kindred.sources.tables import create_small_dataframe


def first_points(points: DataFrame, id_column: str, k: int = CLUSTERS) -> np.ndarray:
    """Return the vectors of the ``k`` points with the lowest ids, or of all points if there are fewer."""
    return np.array(
        [
            row.features
            for row in points.select(id_column, "features").orderBy(id_column).take(k)
        ]
    )


def sample_initial_centroids(
    points: DataFrame, k: int = CLUSTERS, seed: int = 0
) -> DataFrame:
    """Sample ``k`` distinct vectors as ``(cluster_id, centroid, point_id, n_choices)``.

    Points are deduplicated by vector, keeping the lowest id. Sampling is hash-based, so it does not
    depend on input order or partitioning.
    """
    with cached(
        points.groupBy("features").agg(expr("min(point_id) AS point_id"))
    ) as distinct_points:
        n_choices = distinct_points.count()
        sampled = distinct_points.orderBy(
            expr(f"xxhash64({seed}L, point_id)"), "point_id"
        ).take(k)
    rows = [
        (cluster_id, row.features, row.point_id, n_choices)
        for cluster_id, row in enumerate(sampled)
    ]
    return create_small_dataframe(
        points.sparkSession,
        rows,
        f"{CENTROID_SCHEMA}, point_id BIGINT, n_choices BIGINT",
    )


def farthest_first_centroids(
    points: DataFrame, k: int = CLUSTERS, dims: int = DIMS
) -> DataFrame:
    """Select centroids by farthest-first traversal: ``(cluster_id, centroid, point_id, separation)``.

    The first is the point with the lowest id. Each later one is the point farthest from its nearest centroid
    so far, with ties broken by lowest id. Selection stops early once every point coincides with a centroid.
    """
    rows = []
    with PointBlocks(points, dims, "point_id") as blocks:
        while len(rows) < k:
            farthest = _find_farthest_point(
                blocks, np.array([row[1] for row in rows]).reshape(-1, dims)
            )
            if farthest is None or farthest[0] == 0:
                break
            separation, point_id, vector = farthest
            rows.append((len(rows), vector, point_id, separation if rows else None))
    return create_small_dataframe(
        points.sparkSession,
        rows,
        f"{CENTROID_SCHEMA}, point_id BIGINT, separation DOUBLE",
    )


def sample_vectors(
    blocks: PointBlocks, size: int, seed: int, away_from: np.ndarray | None = None
) -> np.ndarray:
    """Sample up to ``size`` distinct vectors in one pass, independently of partitioning.

    With ``away_from``, points are weighted by their squared distance to the nearest of those vectors,
    which are themselves never sampled.
    """

    def take_smallest(keys: np.ndarray, vectors: np.ndarray) -> tuple:
        indices = np.unique(keys, return_index=True)[1][:size]
        indices = indices[keys[indices] < np.inf]
        return keys[indices], vectors[indices]

    def sample_block(block: np.ndarray) -> tuple:
        keys = -np.log(kernels.hash_to_uniform(block, seed))
        if away_from is not None:
            with np.errstate(divide="ignore"):
                keys /= kernels.nearest(block, away_from)[1]
        return take_smallest(keys, block.T)

    sample = blocks.fold(
        sample_block,
        lambda a, b: take_smallest(
            np.concatenate([a[0], b[0]]), np.concatenate([a[1], b[1]])
        ),
    )
    return np.empty((0, blocks.dims)) if sample is None else sample[1]


def _find_farthest_point(
    blocks: PointBlocks, centroids: np.ndarray
) -> tuple[float, int, np.ndarray] | None:
    def find_in_block(block: np.ndarray, ids: np.ndarray) -> tuple:
        separation = (
            kernels.nearest(block, centroids)[1]
            if len(centroids)
            else np.full(len(ids), np.inf)
        )
        tied = np.flatnonzero(separation == separation.max())
        farthest = tied[ids[tied].argmin()]
        return (
            float(separation[farthest]),
            int(ids[farthest]),
            block[:, farthest].copy(),
        )

    return blocks.fold(
        find_in_block,
        lambda a, b: min(a, b, key=lambda point: (-point[0], point[1])),
        with_ids=True,
    )
