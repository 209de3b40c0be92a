"""In-memory centroid sets. They are sent to every task, so their size is validated on load."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from kindred.functions.kernels import METRICS
from kindred.sources.centroids import CENTROID_SCHEMA
from kindred.sources.tables import create_small_dataframe

MAX_CLUSTERS = 1 << 16
# 16 MB of coordinates.
MAX_MODEL_VALUES = 1 << 21

Centroids = DataFrame | np.ndarray


def validate_metric(metric: str) -> None:
    """Raise ``ValueError`` unless ``metric`` is ``l2`` (squared Euclidean) or ``l1`` (Manhattan)."""
    if metric not in METRICS:
        raise ValueError(f"metric must be one of {sorted(METRICS)}, got {metric!r}")


def to_centroid_matrix(centroids: Centroids) -> np.ndarray:
    """Convert centroids to a validated ``k x dims`` matrix whose row index is the cluster id."""
    if isinstance(centroids, DataFrame):
        rows = (
            centroids.select("cluster_id", "centroid")
            .orderBy("cluster_id")
            .take(MAX_CLUSTERS + 1)
        )
        if [row.cluster_id for row in rows] != list(range(len(rows))):
            raise ValueError("cluster ids must count from 0 without gaps or repeats")
        centroids = [row.centroid for row in rows]
    matrix = np.asarray(centroids, dtype=np.float64)
    if matrix.ndim != 2 or matrix.size == 0 or not np.isfinite(matrix).all():
        raise ValueError("centroids must be one or more vectors of finite values")
    if len(matrix) > MAX_CLUSTERS or matrix.size > MAX_MODEL_VALUES:
        raise ValueError(
            f"a model holds at most {MAX_CLUSTERS} centroids and {MAX_MODEL_VALUES} values"
        )
    return matrix


def to_centroid_table(spark: SparkSession, centroids: np.ndarray) -> DataFrame:
    """Convert a centroid matrix to a ``(cluster_id, centroid)`` DataFrame."""
    return create_small_dataframe(spark, list(enumerate(centroids)), CENTROID_SCHEMA)


def explode_centroids(centroids: DataFrame) -> DataFrame:
    """Explode the ``centroid`` column into one ``(dim, value)`` row per coordinate."""
    columns = [
        "posexplode(centroid) AS (dim, value)" if name == "centroid" else name
        for name in centroids.columns
    ]
    return centroids.selectExpr(*columns)
