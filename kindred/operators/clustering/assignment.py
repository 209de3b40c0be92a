"""Single-pass operations against fixed centroids: distances, cluster assignment, means and cost."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, expr, posexplode_outer

from kindred.functions import kernels
from kindred.functions.vectors import DECIMALS, DIMS, vector_divide, vector_sum
from kindred.operators.clustering.model import (
    Centroids,
    to_centroid_matrix,
    validate_metric,
)


def nearest_centroid(centroids: Centroids, metric: str = "l2") -> Column:
    """Return ``struct(cluster_id, distance)`` for the centroid nearest to ``features``, breaking ties by lowest id.

    Uses an Arrow UDF, which is an order of magnitude faster than Spark's interpreted higher-order functions.
    """
    validate_metric(metric)
    matrix = to_centroid_matrix(centroids)

    @arrow_udf("cluster_id INT, distance DOUBLE")
    def nearest(features: pa.Array) -> pa.Array:
        labels, min_distances = kernels.nearest(
            kernels.to_block(features, matrix.shape[1]), matrix, metric
        )
        return pa.StructArray.from_arrays(
            [labels.astype(np.int32), min_distances], ["cluster_id", "distance"]
        )

    return nearest("features")


def distances_to(centroids: Centroids, metric: str = "l2") -> Column:
    """Return an array column of distances from ``features`` to each centroid."""
    validate_metric(metric)
    matrix = to_centroid_matrix(centroids)

    @arrow_udf("ARRAY<DOUBLE>")
    def distances(features: pa.Array) -> pa.Array:
        return kernels.to_list_array(
            kernels.distances(
                kernels.to_block(features, matrix.shape[1]), matrix, metric
            ).T
        )

    return distances("features")


def centroid_distances(
    points: DataFrame, centroids: Centroids, metric: str = "l2"
) -> DataFrame:
    """Return one row per point and centroid, with ``cluster_id`` and ``distance``. Does not shuffle."""
    return points.select(
        "*",
        posexplode_outer(distances_to(centroids, metric)).alias(
            "cluster_id", "distance"
        ),
    )


def assign_clusters(
    points: DataFrame, centroids: Centroids, metric: str = "l2"
) -> DataFrame:
    """Add each point's nearest ``cluster_id`` and its ``distance``. Does not shuffle."""
    labelled_df = points.withColumn("_nearest", nearest_centroid(centroids, metric))
    return labelled_df.selectExpr("* EXCEPT (_nearest)", "_nearest.*")


def update_centroids(
    assignments: DataFrame,
    by: str = "cluster_id",
    dims: int = DIMS,
    decimals: int | None = DECIMALS,
) -> DataFrame:
    """Return ``(<by>, centroid, n_points)`` with the mean of each group, rounded half away from zero."""
    totals = assignments.groupBy(by).agg(
        expr(f"{vector_sum('features', dims)} AS sums"), expr("count(*) AS n_points")
    )
    mean = vector_divide("sums", "n_points")
    if decimals is not None:
        mean = f"transform({mean}, x -> round(x, {decimals}))"
    return totals.selectExpr(by, f"{mean} AS centroid", "n_points")


def clustering_cost(assignments: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``n_points``, ``cost`` (the sum of distances) and ``cost_truncated`` (the sum of floored distances).

    Returns a single row, or one row per group of the ``by`` columns. Rows with a null distance are not counted.
    """
    truncated_cost = """IF(sum(distance) >= pow(2, 63), raise_error('the truncated cost does not fit in 64 bits'),
        coalesce(sum(floor(distance)), 0L))"""
    return assignments.groupBy(*by).agg(
        expr("count(distance) AS n_points"),
        expr("coalesce(sum(distance), 0D) AS cost"),
        expr(f"{truncated_cost} AS cost_truncated"),
    )


def dimension_stats(points: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``n_points``, ``mean``, population ``variance``, ``low`` and ``high`` per group and ``dim``."""
    return (
        points.selectExpr(*by, "posexplode_outer(features) AS (dim, x)")
        .groupBy(*by, "dim")
        .agg(
            expr("count(*) AS n_points"),
            expr("avg(x) AS mean"),
            expr("var_pop(x) AS variance"),
            expr("min(x) AS low"),
            expr("max(x) AS high"),
        )
    )
