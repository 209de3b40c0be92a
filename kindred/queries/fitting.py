"""Queries that fit k-means from supplied initial centroids and compare hyperparameter choices."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from kindred.jobs.cluster import cluster_standardized, cluster_table
from kindred.operators.clustering import kmeans
from kindred.operators.clustering.assignment import nearest_centroid
from kindred.operators.clustering.kmeans import (
    ITERATIONS,
    KMeansInit,
    fit_kmeans,
    fit_kmeans_models,
)
from kindred.operators.clustering.medians import fit_kmedians
from kindred.operators.clustering.model import explode_centroids
from kindred.operators.clustering.starts import first_points
from kindred.operators.clustering.summaries import fit_approximate
from kindred.plans.scratch import scratch_path
from kindred.queries import sql
from kindred.queries.inputs import METRICS, points, read_initial_centroids
from kindred.sources.points import check_vectors
from kindred.sources.tables import read_table, create_small_dataframe

CLUSTER_COUNTS = (2, 5, 10, 20, 40)
EMBEDDING_DIMS = 64
# A run converges once every centroid's squared shift is below the tolerance, and otherwise stops at MAX_ITERATIONS.
CONVERGENCE_TOLERANCE = 0.001
MAX_ITERATIONS = 100

_BOTH_METRICS = "'l2', 'l1'"


def kmeans_step(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run one iteration from the ``spread`` set under each metric and return the new centroids, sizes and cost."""
    return explode_centroids(
        kmeans.kmeans_step(
            points(spark, sf_dir),
            read_initial_centroids(spark, sf_dir, "spread"),
            METRICS,
        )
    )


KMEANS_STEP_SQL = f"""
    WITH RECURSIVE {sql.POINTS}, {sql.lloyd(sql.initial_models("'spread'", _BOTH_METRICS), iterations=1)}
    SELECT metric, cluster_id, {sql.COORDINATES}, n_points, cost, cost_truncated FROM fitted"""


def kmeans_label_points(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit ten centroids, save the model with its history, and label every point."""
    vectors_df = read_table(spark, sf_dir, "point_vectors").select(
        "point_id", "features"
    )
    return cluster_table(
        vectors_df,
        read_initial_centroids(spark, sf_dir, "random"),
        scratch_path(spark, "clustering"),
    )


KMEANS_LABEL_POINTS_SQL = f"""
    WITH RECURSIVE {sql.POINTS}, {sql.lloyd(sql.initial_models())}
    SELECT point_id, cluster_id, distance FROM {sql.nearest("fitted")}"""


def kmeans_centroid_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the centroids after each of twenty Manhattan-distance iterations; any set can initialize a new run."""
    return explode_centroids(
        fit_kmeans(
            points(spark, sf_dir), read_initial_centroids(spark, sf_dir, "random"), "l1"
        ).centroid_history
    )


KMEANS_CENTROID_HISTORY_SQL = f"""
    WITH RECURSIVE {sql.POINTS}, {sql.lloyd(sql.initial_models(metrics="'l1'"))}
    SELECT iteration, cluster_id, {sql.COORDINATES} FROM history WHERE iteration >= 0"""


def kmeans_compare_starts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare the cost curves of the ``random`` and ``spread`` initializations under both metrics."""
    centroid_sets = {
        name: read_initial_centroids(spark, sf_dir, name)
        for name in ("random", "spread")
    }
    model_configs = [(name, metric) for name in centroid_sets for metric in METRICS]
    models = fit_kmeans_models(
        points(spark, sf_dir),
        [KMeansInit(centroid_sets[name], metric) for name, metric in model_configs],
    )
    rows = [
        (
            *config,
            iteration,
            step.cost,
            step.cost_truncated,
            step.cost / model.steps[0].cost if model.steps[0].cost else None,
        )
        for config, model in zip(model_configs, models)
        for iteration, step in enumerate(model.steps)
    ]
    schema = "start_set STRING, metric STRING, iteration INT, cost DOUBLE, cost_truncated BIGINT, cost_ratio DOUBLE"
    return create_small_dataframe(spark, rows, schema)


KMEANS_COMPARE_STARTS_SQL = f"""
    WITH RECURSIVE {sql.POINTS}, {sql.lloyd(sql.initial_models("'random', 'spread'", _BOTH_METRICS))},
    curves AS (
        SELECT run AS start_set, metric, iteration, sum(cost) AS cost, sum(cost_truncated)::BIGINT AS cost_truncated
        FROM history WHERE iteration >= 0 GROUP BY ALL)
    SELECT *, cost / nullif(first(cost) OVER (PARTITION BY start_set, metric ORDER BY iteration), 0) AS cost_ratio
    FROM curves"""


def kmeans_centroid_movement(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report centroid shifts and point reassignments, to check whether twenty iterations are enough to converge."""
    return fit_kmeans(
        points(spark, sf_dir),
        read_initial_centroids(spark, sf_dir, "spread"),
        track_arrivals=True,
    ).movement


KMEANS_CENTROID_MOVEMENT_SQL = f"""
    WITH RECURSIVE {sql.POINTS}, {sql.lloyd(sql.initial_models("'spread'"))}
    SELECT h.iteration, h.cluster_id, h.n_points,
           h.n_points - len(list_intersect(h.members, earlier.members)) AS n_arrived, h.shift
    FROM history h JOIN history earlier ON earlier.iteration = h.iteration - 1 AND earlier.cluster_id = h.cluster_id"""


def kmeans_metric_agreement(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cross-tabulate the Euclidean and Manhattan cluster assignments to show the effect of the metric."""
    points_df = points(spark, sf_dir)
    initial_centroids = read_initial_centroids(spark, sf_dir, "random")
    models = fit_kmeans_models(
        points_df, [KMeansInit(initial_centroids, metric) for metric in METRICS]
    )
    labels_df = points_df.select(
        *(
            nearest_centroid(model.final, model.metric)["cluster_id"].alias(
                f"cluster_{model.metric}"
            )
            for model in models
        )
    )
    return labels_df.groupBy(*labels_df.columns).agg(expr("count(*) AS n_points"))


KMEANS_METRIC_AGREEMENT_SQL = f"""
    WITH RECURSIVE {sql.POINTS}, {sql.lloyd(sql.initial_models(metrics=_BOTH_METRICS))},
    both_labels AS (
        SELECT min(cluster_id) FILTER (metric = 'l2') AS cluster_l2,
               min(cluster_id) FILTER (metric = 'l1') AS cluster_l1
        FROM {sql.nearest("fitted")} GROUP BY point_id)
    SELECT *, count(*) AS n_points FROM both_labels GROUP BY ALL"""


def kmeans_choose_k(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the final cost for several values of k, fitting all models in shared passes over the data."""
    initial_centroids = read_initial_centroids(spark, sf_dir, "large")
    # Each iteration reports the cost of its input centroids, so run one more to score the final centroids.
    models = fit_kmeans_models(
        points(spark, sf_dir),
        [KMeansInit(initial_centroids[:k]) for k in CLUSTER_COUNTS],
        ITERATIONS + 1,
    )
    final_steps = [model.steps[-1] for model in models]
    rows = [
        (k, step.cost, (step.sizes == 0).sum(), step.sizes.max())
        for k, step in zip(CLUSTER_COUNTS, final_steps)
    ]
    return create_small_dataframe(
        spark, rows, "k INT, cost DOUBLE, n_empty INT, largest BIGINT"
    )


KMEANS_CHOOSE_K_SQL = f"""
    WITH RECURSIVE {sql.POINTS},
    seeds AS (
        SELECT s.* REPLACE (k AS run) FROM {sql.initial_models("'large'")} s, unnest({list(CLUSTER_COUNTS)}) counts(k)
        WHERE cluster_id < k),
    {sql.lloyd("seeds")},
    clusters AS (
        SELECT run, count(point_id) AS n, coalesce(sum(distance), 0) AS cost
        FROM seeds LEFT JOIN {sql.nearest("fitted")} USING (run, cluster_id) GROUP BY run, cluster_id)
    SELECT run::INT AS k, sum(cost) AS cost, count_if(n = 0)::INT AS n_empty, max(n) AS largest
    FROM clusters GROUP BY run"""


def kmeans_until_stable(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run k-means until the centroids converge or ``MAX_ITERATIONS`` is reached."""
    initial_centroids = read_initial_centroids(spark, sf_dir, "random")
    model = fit_kmeans(
        points(spark, sf_dir),
        initial_centroids,
        iterations=MAX_ITERATIONS,
        tolerance=CONVERGENCE_TOLERANCE,
    )
    converged = bool((model.steps[-1].shifts < CONVERGENCE_TOLERANCE).all())
    convergence_cols = {
        "iterations": lit(len(model.steps)),
        "converged": lit(converged),
    }
    return explode_centroids(model.centroids.drop("n_points")).withColumns(
        convergence_cols
    )


KMEANS_UNTIL_STABLE_SQL = f"""
    WITH RECURSIVE {sql.POINTS}, {sql.lloyd(sql.initial_models(), iterations=MAX_ITERATIONS, tolerance=CONVERGENCE_TOLERANCE)}
    SELECT cluster_id, {sql.COORDINATES}, iteration + 1 AS iterations,
           (SELECT max(shift) < {CONVERGENCE_TOLERANCE} FROM fitted) AS converged
    FROM fitted"""


def kmeans_standardized(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster on standardized features so that the few large count features do not dominate the distance."""
    output_path = scratch_path(spark, "standardized-model")
    return explode_centroids(
        cluster_standardized(
            points(spark, sf_dir),
            read_initial_centroids(spark, sf_dir, "random"),
            output_path,
        )
    )


_STANDARDIZED = "[coalesce((z[1] - z[2]) / z[3], 0) FOR z IN list_zip({0}, means, deviations)] AS {0}".format

KMEANS_STANDARDIZED_SQL = f"""
    WITH RECURSIVE {sql.POINTS},
    scaling AS (
        SELECT list(mean ORDER BY dim) AS means, list(deviation ORDER BY dim) AS deviations
        FROM (SELECT dim, avg(x) AS mean, if(min(x) < max(x), stddev_pop(x), NULL) AS deviation
              FROM (SELECT unnest(features) AS x, generate_subscripts(features, 1) AS dim FROM points) GROUP BY dim)),
    scaled AS MATERIALIZED (SELECT point_id, {_STANDARDIZED("features")} FROM points, scaling),
    seeds AS (SELECT run, metric, cluster_id, {_STANDARDIZED("centroid")} FROM {sql.initial_models()}, scaling),
    {sql.lloyd("seeds", "scaled")}
    SELECT cluster_id, {sql.COORDINATES}, n_points FROM fitted"""


def kmedians_fit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit k-medians with Manhattan distance and exact medians, which are more robust to outliers than means."""
    return explode_centroids(
        fit_kmedians(
            points(spark, sf_dir), read_initial_centroids(spark, sf_dir, "random")
        )
    )


KMEDIANS_FIT_SQL = f"""
    WITH RECURSIVE {sql.POINTS}, {sql.lloyd(sql.initial_models(metrics="'l1'"), update="median")}
    SELECT cluster_id, {sql.COORDINATES}, n_points FROM fitted"""


def kmeans_many_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit a fine-grained model of 256 clusters, as used for codebooks and search indexes."""
    return explode_centroids(
        fit_kmeans(
            points(spark, sf_dir), read_initial_centroids(spark, sf_dir, "large")
        ).centroids
    )


KMEANS_MANY_CLUSTERS_SQL = f"""
    WITH RECURSIVE {sql.POINTS}, {sql.lloyd(sql.initial_models("'large'"))}
    SELECT cluster_id, {sql.COORDINATES}, n_points FROM fitted"""


def kmeans_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster 64-dimensional embeddings, using the ten with the lowest IDs as initial centroids."""
    vectors_df = read_table(spark, sf_dir, "embeddings").withColumnRenamed(
        "embedding", "features"
    )
    valid_df = check_vectors(vectors_df, EMBEDDING_DIMS).good
    initial_centroids = first_points(valid_df, "vec_id")
    if not len(initial_centroids):
        return create_small_dataframe(
            spark, [], "vec_id BIGINT, cluster_id INT, distance DOUBLE"
        )
    return fit_kmeans(valid_df, initial_centroids).assign(valid_df).drop("features")


KMEANS_EMBEDDINGS_SQL = f"""
    WITH RECURSIVE points AS MATERIALIZED (
        SELECT vec_id AS point_id, features FROM {sql.valid_vectors("embeddings", "embedding", EMBEDDING_DIMS)}),
    seeds AS (
        SELECT 'first' AS run, 'l2' AS metric, (row_number() OVER (ORDER BY point_id) - 1)::INT AS cluster_id,
               features AS centroid
        FROM points QUALIFY cluster_id < 10),
    {sql.lloyd("seeds")}
    SELECT point_id AS vec_id, cluster_id, distance FROM {sql.nearest("fitted")}"""


def approx_kmeans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Approximate a twenty-iteration k-means fit in four passes and return the centroids with their exact cost."""
    model = fit_approximate(
        points(spark, sf_dir), read_initial_centroids(spark, sf_dir, "random")
    )
    return explode_centroids(model.table(spark).drop("n_points"))
