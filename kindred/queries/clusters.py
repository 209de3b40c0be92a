"""Queries that score points against supplied centroids: distances, assignments, cost and cluster reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, posexplode

from kindred.operators.clustering import assignment, reports
from kindred.operators.clustering.model import explode_centroids
from kindred.operators.clustering.projection import project_clusters
from kindred.queries import sql
from kindred.queries.inputs import (
    METRICS,
    get_labelled_points,
    points,
    read_initial_centroids,
)
from kindred.sources.tables import create_small_dataframe

START_SETS = ("random", "spread", "large")


def centroid_distances_l2(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the squared Euclidean distance from each point to each centroid in the ``random`` set."""
    return _compute_centroid_distances(spark, sf_dir, "l2")


def centroid_distances_l1(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the Manhattan distance from each point to each centroid in the ``random`` set."""
    return _compute_centroid_distances(spark, sf_dir, "l1")


def _compute_centroid_distances(
    spark: SparkSession, sf_dir: str, metric: str
) -> DataFrame:
    distances_df = assignment.centroid_distances(
        points(spark, sf_dir), read_initial_centroids(spark, sf_dir, "random"), metric
    )
    return distances_df.select("point_id", "cluster_id", "distance")


CENTROID_DISTANCES_L2_SQL = f"""
    WITH {sql.POINTS}
    SELECT point_id, cluster_id, {sql.distance()} AS distance FROM points, {sql.initial_models()}"""

CENTROID_DISTANCES_L1_SQL = f"""
    WITH {sql.POINTS}
    SELECT point_id, cluster_id, {sql.distance(metric="'l1'")} AS distance FROM points, {sql.initial_models()}"""


def assign_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each point to its nearest centroid in the ``spread`` set under each metric, in a single scan."""
    centroids = read_initial_centroids(spark, sf_dir, "spread")
    nearest_cols = [
        assignment.nearest_centroid(centroids, metric).alias(metric)
        for metric in METRICS
    ]
    labelled_df = (
        points(spark, sf_dir)
        .select("point_id", *nearest_cols)
        .unpivot("point_id", METRICS, "metric", "nearest")
    )
    return labelled_df.select("metric", "point_id", "nearest.*")


ASSIGN_CLUSTERS_SQL = f"""
    WITH {sql.POINTS}
    SELECT metric, point_id, cluster_id, distance FROM {sql.nearest(sql.initial_models("'spread'", "'l2', 'l1'"))}"""


def update_centroids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the centroid and point count of each manually labelled topic."""
    return explode_centroids(
        assignment.update_centroids(
            points(spark, sf_dir).filter("topic IS NOT NULL"), by="topic"
        )
    )


UPDATE_CENTROIDS_SQL = f"""
    WITH {sql.POINTS}
    SELECT topic, dim::INT AS dim, {sql.rounded("avg(features[dim + 1])")} AS value, count(*) AS n_points
    FROM points, range(58) dims(dim) WHERE topic IS NOT NULL GROUP BY topic, dims.dim"""


def clustering_cost(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the exact and truncated cost of each initial centroid set under each metric, in a single scan."""
    centroid_sets = {
        name: read_initial_centroids(spark, sf_dir, name) for name in START_SETS
    }
    model_configs = [(name, metric) for name in START_SETS for metric in METRICS]
    distance_cols = (
        assignment.nearest_centroid(centroid_sets[name], metric)["distance"]
        for name, metric in model_configs
    )
    distances_df = points(spark, sf_dir).select(
        posexplode(array(*distance_cols)).alias("model", "distance")
    )
    model_rows = [(model_id, *config) for model_id, config in enumerate(model_configs)]
    return (
        create_small_dataframe(
            spark, model_rows, "model INT, start_set STRING, metric STRING"
        )
        .join(assignment.clustering_cost(distances_df, by=["model"]), "model", "left")
        .drop("model")
        .fillna(0)
    )


CLUSTERING_COST_SQL = f"""
    WITH {sql.POINTS}, models AS {sql.initial_models("'random', 'spread', 'large'", "'l2', 'l1'")}
    SELECT run AS start_set, metric, count(point_id) AS n_points, coalesce(sum(distance), 0) AS cost,
           coalesce(sum(floor(distance)::BIGINT), 0)::BIGINT AS cost_truncated
    FROM (SELECT DISTINCT run, metric FROM models) LEFT JOIN {sql.nearest("models")} USING (run, metric)
    GROUP BY run, metric"""


def cluster_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize each cluster's size, author count, distance statistics and purity against the topic labels."""
    centroids = read_initial_centroids(spark, sf_dir, "random")
    return reports.summarize_clusters(
        assignment.assign_clusters(points(spark, sf_dir), centroids), len(centroids)
    )


CLUSTER_SUMMARY_SQL = f"""
    WITH {sql.LABELLED},
    topics AS (SELECT cluster_id, topic, count(*) AS n FROM labelled WHERE topic IS NOT NULL GROUP BY ALL),
    leading_topics AS (
        SELECT cluster_id, first(topic ORDER BY n DESC, topic) AS top_topic, max(n) / sum(n) AS purity
        FROM topics GROUP BY cluster_id)
    SELECT cluster_id, count(point_id) AS n_points, count(DISTINCT user_id) AS n_authors,
           avg(distance) AS mean_distance, max(distance) AS max_distance, top_topic, purity
    FROM {sql.initial_models()} LEFT JOIN labelled USING (cluster_id) LEFT JOIN leading_topics USING (cluster_id)
    GROUP BY ALL"""


def cluster_topic_cube(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate size and cost by cluster and topic label with all subtotals, to show where a model fits poorly."""
    return reports.cost_cube(
        get_labelled_points(spark, sf_dir), ["cluster_id", "topic"]
    )


CLUSTER_TOPIC_CUBE_SQL = f"""
    WITH {sql.LABELLED}
    SELECT cluster_id, topic,
           ['cluster_id,topic', 'cluster_id', 'topic', 'total'][grouping(cluster_id, topic) + 1] AS level,
           count(*) AS n_points, sum(distance) AS cost, avg(distance) AS mean_distance, max(distance) AS max_distance
    FROM labelled GROUP BY CUBE (cluster_id, topic) HAVING n_points > 0"""


def cluster_top_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the five dimensions that most distinguish each cluster from the overall dataset."""
    return reports.distinctive_dimensions(get_labelled_points(spark, sf_dir), n=5)


CLUSTER_TOP_FEATURES_SQL = f"""
    WITH {sql.LABELLED},
    cells AS (SELECT cluster_id, dim::INT AS dim, features[dim + 1] AS x FROM labelled, range(58) dims(dim)),
    overall AS (SELECT dim, avg(x) AS mean, stddev_pop(x) AS spread FROM cells GROUP BY dim HAVING min(x) < max(x)),
    contrasts AS (
        SELECT cluster_id, dim, (avg(x) - mean) / spread AS contrast
        FROM cells JOIN overall USING (dim) GROUP BY cluster_id, dim, mean, spread)
    SELECT cluster_id, (row_number() OVER (PARTITION BY cluster_id ORDER BY abs(contrast) DESC, dim))::INT AS rank,
           dim, contrast
    FROM contrasts QUALIFY rank <= 5"""


def cluster_extremes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the ten points closest to and the ten farthest from the centroid in each cluster."""
    return reports.extreme_points(get_labelled_points(spark, sf_dir), n=10)


CLUSTER_EXTREMES_SQL = f"""
    WITH {sql.LABELLED}
    SELECT cluster_id, kind,
           (row_number() OVER (PARTITION BY cluster_id, kind ORDER BY direction * distance, point_id))::INT AS rank,
           point_id, distance
    FROM labelled, (VALUES ('typical', 1), ('outlier', -1)) kinds(kind, direction) QUALIFY rank <= 10"""


def cluster_silhouette(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each point's exact silhouette coefficient, a measure of cluster separation."""
    return reports.with_silhouette(get_labelled_points(spark, sf_dir)).select(
        "point_id", "cluster_id", "silhouette"
    )


CLUSTER_SILHOUETTE_SQL = f"""
    WITH {sql.LABELLED},
    means AS (
        SELECT p.point_id, q.cluster_id AS other, avg(list_distance(p.features, q.features) ** 2) AS mean
        FROM labelled p JOIN labelled q ON p.point_id != q.point_id GROUP BY ALL),
    sides AS (
        SELECT point_id, cluster_id, min(mean) FILTER (other = cluster_id) AS a,
               min(mean) FILTER (other != cluster_id) AS b
        FROM labelled LEFT JOIN means USING (point_id) GROUP BY ALL)
    SELECT point_id, cluster_id, coalesce((b - a) / nullif(greatest(a, b), 0), 0) AS silhouette FROM sides"""


def approx_distance_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate each cluster's 50th, 90th and 99th distance percentiles, for use as outlier thresholds."""
    return reports.distance_percentiles(
        get_labelled_points(spark, sf_dir), (50, 90, 99)
    )


def cluster_map(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Project each point onto the top two principal components, with its cluster from the ``random`` set."""
    projected_df = project_clusters(
        points(spark, sf_dir), read_initial_centroids(spark, sf_dir, "random")
    )
    return projected_df.select("point_id", "cluster_id", "x", "y", "variance_share")
