"""Reports on a clustering. Each takes points with ``cluster_id`` and ``distance`` columns.

Clusters are few and may be heavily skewed, so nothing here sorts or collects a whole cluster.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr, percentile_approx

from kindred.functions import kernels
from kindred.operators.clustering.assignment import dimension_stats
from kindred.operators.clustering.model import MAX_CLUSTERS, to_centroid_matrix
from kindred.plans.scratch import materialize
from kindred.plans.skew import top_n

# The rank error of a percentile is at most 1 / QUANTILE_ACCURACY of the cluster size.
QUANTILE_ACCURACY = 10_000


def summarize_clusters(assignments: DataFrame, k: int) -> DataFrame:
    """Return size, author count, spread and most common ``topic`` for all ``k`` clusters, including empty ones."""
    pre_aggregated = materialize(
        assignments.groupBy("cluster_id", "user_id", "topic").agg(
            expr("count(*) AS n"),
            expr("sum(distance) AS total"),
            expr("max(distance) AS farthest"),
        )
    )
    cluster_stats = pre_aggregated.groupBy("cluster_id").agg(
        expr("sum(n) AS n_points"),
        expr("count(DISTINCT user_id) AS n_authors"),
        expr("sum(total) / sum(n) AS mean_distance"),
        expr("max(farthest) AS max_distance"),
    )
    top_topics = (
        pre_aggregated.filter("topic IS NOT NULL")
        .groupBy("cluster_id", "topic")
        .agg(expr("sum(n) AS n"))
        .groupBy("cluster_id")
        .agg(
            expr("min(struct(-n, topic)).topic AS top_topic"),
            expr("max(n) / sum(n) AS purity"),
        )
    )
    clusters = assignments.sparkSession.range(0, k, 1, 1).selectExpr(
        "int(id) AS cluster_id"
    )
    summary = clusters.join(cluster_stats, "cluster_id", "left").join(
        top_topics, "cluster_id", "left"
    )
    return summary.fillna(0, ["n_points", "n_authors"])


def cost_cube(assignments: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Compute size and cost for every combination of ``dimensions``, including all subtotals, in one scan.

    ``level`` lists the dimensions a row is grouped by, or is "total", which distinguishes a null value from a
    subtotal. Points are pre-aggregated at the finest grain, so the cube expands only the aggregated rows.
    """
    pre_aggregated = assignments.groupBy(*dimensions).agg(
        expr("count(*) AS n_points"),
        expr("sum(distance) AS cost"),
        expr("max(distance) AS max_distance"),
    )
    level_exprs = ", ".join(
        f"IF(grouping({name}) = 0, '{name}', NULL)" for name in dimensions
    )
    return pre_aggregated.cube(*dimensions).agg(
        expr(
            f"IF(grouping_id() = {2 ** len(dimensions) - 1}, 'total', concat_ws(',', {level_exprs})) AS level"
        ),
        expr("sum(n_points) AS n_points"),
        expr("sum(cost) AS cost"),
        expr("sum(cost) / sum(n_points) AS mean_distance"),
        expr("max(max_distance) AS max_distance"),
    )


def distinctive_dimensions(assignments: DataFrame, n: int = 5) -> DataFrame:
    """Return each cluster's ``n`` dimensions whose mean is the most standard deviations from the global mean."""
    # Global statistics are derived from the per-cluster ones, so one pass is enough.
    dim_window = "OVER (PARTITION BY dim)"
    contrasts = (
        dimension_stats(assignments, ["cluster_id"])
        .selectExpr("*", f"n_points / sum(n_points) {dim_window} AS share")
        .selectExpr("*", f"mean - sum(share * mean) {dim_window} AS gap")
        .selectExpr(
            "cluster_id",
            "dim",
            f"try_divide(gap, sqrt(sum(share * (variance + gap * gap)) {dim_window})) AS contrast",
            f"min(low) {dim_window} < max(high) {dim_window} AS varies",
        )
        .filter("varies")
    )
    ranked = top_n(contrasts, ["cluster_id"], "abs(contrast) DESC, dim", n)
    return ranked.select("cluster_id", "rank", "dim", "contrast")


def extreme_points(assignments: DataFrame, n: int = 10) -> DataFrame:
    """Return each cluster's ``n`` nearest points (``kind`` "typical") and ``n`` farthest ("outlier")."""
    stacked = assignments.selectExpr(
        "cluster_id",
        "point_id",
        "distance",
        "stack(2, 'typical', distance, 'outlier', -distance) AS (kind, badness)",
    )
    ranked = top_n(stacked, ["cluster_id", "kind"], "badness, point_id", n)
    return ranked.select("cluster_id", "kind", "rank", "point_id", "distance")


def distance_percentiles(
    assignments: DataFrame, percents: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Return ``(cluster_id, pct, n_points, distance)``, estimated from mergeable sketches of bounded size."""
    estimates = percentile_approx(
        "distance", [percent / 100 for percent in percents], QUANTILE_ACCURACY
    )
    return (
        assignments.groupBy("cluster_id")
        .agg(expr("count(*) AS n_points"), estimates.alias("distances"))
        .selectExpr(
            "*", f"posexplode(array({', '.join(map(str, percents))})) AS (at, pct)"
        )
        .selectExpr("cluster_id", "pct", "n_points", "distances[at] AS distance")
    )


def with_silhouette(assignments: DataFrame) -> DataFrame:
    """Add each point's exact ``silhouette`` under squared Euclidean distance.

    The mean squared distance to a cluster's points equals the squared distance to their mean plus their
    variance, so two passes suffice and no pairwise distances are needed.
    """
    cluster_stats = (
        dimension_stats(assignments, ["cluster_id"])
        .groupBy("cluster_id", "n_points")
        .agg(
            expr("sort_array(collect_list(struct(dim, mean))).mean"),
            expr("sum(variance)"),
        )
        .orderBy("cluster_id")
        .take(MAX_CLUSTERS + 1)
    )
    if len(cluster_stats) < 2:
        return assignments.selectExpr("*", "0D AS silhouette")
    ids, sizes, means, variances = (np.array(column) for column in zip(*cluster_stats))
    means = to_centroid_matrix(means)

    @arrow_udf("DOUBLE")
    def silhouette(features: pa.Array, cluster_id: pa.Array) -> pa.Array:
        mean_distances = (
            kernels.distances(kernels.to_block(features, means.shape[1]), means)
            + variances[:, None]
        )
        own_index = np.searchsorted(ids, cluster_id.to_numpy()), np.arange(
            len(features)
        )
        size = sizes[own_index[0]]
        intra = mean_distances[own_index] * size / np.maximum(size - 1, 1)
        mean_distances[own_index] = np.inf
        inter = mean_distances.min(axis=0)
        scale = np.maximum(intra, inter)
        return pa.array(
            np.divide(
                inter - intra,
                scale,
                np.zeros(len(size)),
                where=(size > 1) & (scale > 0),
            )
        )

    return assignments.withColumn("silhouette", silhouette("features", "cluster_id"))
