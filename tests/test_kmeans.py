"""K-means and k-medians from given starts."""

import numpy as np
import pytest
from pyspark import TaskContext
from pyspark.errors import PySparkException

from kindred.operators.clustering import assignment, reports
from kindred.operators.clustering.blocks import PointBlocks
from kindred.operators.clustering.kmeans import KMeansInit, fit_kmeans, iterate_lloyd
from kindred.operators.clustering.medians import cluster_medians, fit_kmedians
from kindred.operators.clustering.model import MAX_CLUSTERS, to_centroid_matrix
from kindred.operators.clustering.scaling import Scaler
from kindred.sources.centroids import CENTROID_SCHEMA
from kindred.sources.tables import create_small_dataframe
from tests import brute_force, samples
from tests.support import rows


@pytest.mark.parametrize(("metric", "second_cost"), [("l2", 1.0), ("l1", 2.0)])
def test_cost_is_taken_before_the_move_and_truncated_per_point(
    spark, metric, second_cost
):
    points = samples.points(spark, [(0, 0), (0, 1), (10, 10), (10, 11)])
    fit = fit_kmeans(points, np.array([(0, 0), (10, 10)]), metric)
    assert rows(fit.centroids) == [(0, [0, 0.5], 2), (1, [10, 10.5], 2)]
    assert rows(fit.cost_history) == [
        (0, 2.0, 2),
        *((at, second_cost, 0) for at in range(1, 20)),
    ]


def test_metrics_can_disagree_and_ties_go_to_the_lowest_id(spark):
    points = samples.points(spark, [(0, 0), (2.5, 1)])
    centroids = np.array([(3, 0), (2, 2)])
    assert rows(
        assignment.assign_clusters(points, centroids, "l2").drop("features")
    ) == [(0, 1, 8), (1, 0, 1.25)]
    assert rows(
        assignment.assign_clusters(points, centroids, "l1").drop("features")
    ) == [(0, 0, 3), (1, 0, 1.5)]
    assert rows(assignment.centroid_distances(points, centroids).drop("features"))[
        :2
    ] == [(0, 0, 9), (0, 1, 8)]


def test_manhattan_runs_move_to_the_mean_so_cost_may_rise(spark):
    fit = fit_kmeans(
        samples.points(spark, [[0], [0], [9]]), np.array([[0]]), "l1", iterations=2
    )
    assert (fit.final.tolist(), rows(fit.cost_history)) == (
        [[3]],
        [(0, 9, 9), (1, 12, 12)],
    )


def test_halves_round_away_from_zero_and_an_empty_cluster_keeps_its_seed(spark):
    points = samples.points(spark, [(0, 0), (0.03125, -0.00007)])
    fit = fit_kmeans(points, np.array([(100.1234567, 0), (0, 0)]), iterations=2)
    assert rows(fit.centroids) == [
        (0, [100.1234567, 0], 0),
        (1, [0.01563, -0.00004], 2),
    ]


def test_without_points_nothing_moves(spark):
    fit = fit_kmeans(samples.points(spark, []), np.array([[1.5]]), iterations=2)
    assert (rows(fit.centroids), rows(fit.cost_history)) == (
        [(0, [1.5], 0)],
        [(0, 0, 0), (1, 0, 0)],
    )
    assert rows(fit_kmedians(samples.points(spark, []), np.array([[1.5]]))) == [
        (0, [1.5], 0)
    ]


def test_a_fit_survives_the_loss_of_its_cached_points(spark):
    vectors = samples.generate_blobs(5, 150, spread=6)
    with PointBlocks(samples.points(spark, vectors), 4) as blocks:
        steps = iterate_lloyd(blocks, [KMeansInit(vectors[:3])])
        next(steps)
        spark.catalog.clearCache()
        [second] = next(steps)
    np.testing.assert_array_equal(
        second.after, brute_force.run_lloyd(vectors, vectors[:3], iterations=2)
    )


def test_the_table_operators_compose_to_one_iteration(spark):
    vectors = samples.generate_blobs(1, 100)
    points = samples.points(spark, vectors)
    fit = fit_kmeans(points, vectors[:3], iterations=1)
    labelled = assignment.assign_clusters(points, vectors[:3])
    assert rows(assignment.update_centroids(labelled, dims=4)) == rows(fit.centroids)
    step = fit.steps[0]
    assert rows(assignment.clustering_cost(labelled)) == [
        (100, pytest.approx(step.cost), step.cost_truncated)
    ]


def test_a_snapshot_seeds_the_rest_of_the_run(spark):
    vectors = samples.generate_blobs(2, 150, spread=6)
    points = samples.points(spark, vectors)
    whole = fit_kmeans(points, vectors[:6], iterations=5)
    rest = fit_kmeans(
        points, whole.centroid_history.filter("iteration = 1"), iterations=3
    )
    np.testing.assert_array_equal(rest.final, whole.final)


def test_a_tolerance_stops_after_the_first_quiet_iteration(spark):
    vectors = samples.generate_blobs(3, 150, spread=6)
    steps = fit_kmeans(
        samples.points(spark, vectors), vectors[:4], iterations=50, tolerance=0.5
    ).steps
    assert [step.shifts.max() < 0.5 for step in steps] == [False] * (len(steps) - 1) + [
        True
    ]


@pytest.mark.parametrize("metric", ["L2", "cosine", ""])
def test_unknown_metrics_are_refused(spark, metric):
    with pytest.raises(ValueError, match="metric"):
        fit_kmeans(samples.points(spark, [[0]]), np.array([[0]]), metric)


def test_unusable_models_are_refused(spark):
    for matrix in [
        np.empty((0, 2)),
        np.array([[np.nan]]),
        np.zeros((MAX_CLUSTERS + 1, 1)),
    ]:
        with pytest.raises(ValueError, match="centroids"):
            to_centroid_matrix(matrix)
    with pytest.raises(ValueError, match="without gaps"):
        to_centroid_matrix(
            create_small_dataframe(spark, [(0, [1.0]), (2, [1.0])], CENTROID_SCHEMA)
        )


def test_an_unchecked_bad_point_fails_the_fit(spark):
    with pytest.raises(PySparkException, match="finite values"):
        fit_kmeans(samples.points(spark, [[0], [np.nan]]), np.array([[0]]))


def test_medians_are_exact_for_awkward_values(spark):
    rng = np.random.default_rng(0)
    columns = [
        rng.normal(size=3001),
        rng.integers(2, size=3001),
        1 + rng.integers(500, size=3001) * 2.0**-52,
        np.exp(rng.uniform(-60, 30, 3001)) * rng.choice([-1, 1], 3001),
        rng.choice([-1e15, 1e15], 3001),
    ]
    vectors = np.stack(columns, axis=1)
    centroids = np.array([[0, 0, 0, 0, -1e15], [5, 1, 9, 1e9, 1e15], [1e20] * 5])
    labels = brute_force.pairwise_distances(vectors, centroids, "l1").argmin(axis=1)
    with PointBlocks(samples.points(spark, vectors), 5) as blocks:
        medians, sizes = cluster_medians(blocks, centroids)
    assert sizes.tolist() == np.bincount(labels, minlength=3).tolist()
    np.testing.assert_array_equal(
        medians[:2], [np.median(vectors[labels == at], axis=0) for at in range(2)]
    )


def test_kmedians_equals_brute_force_and_keeps_empty_clusters(spark):
    vectors = samples.generate_blobs(4, 120)
    seeds = np.vstack([vectors[:3], vectors[0] + 1e4])
    found = [
        row[1]
        for row in rows(
            fit_kmedians(samples.points(spark, vectors), seeds, iterations=3)
        )
    ]
    np.testing.assert_array_equal(
        found, brute_force.run_lloyd(vectors, seeds, "l1", 3, np.median)
    )


def test_a_constant_dimension_standardizes_to_zero(spark):
    points = samples.points(spark, [(0.1, -1), (0.1, -5), (0.1, -1), (0.1, -5)])
    scaler = Scaler.fit(points, 2)
    assert rows(scaler.scale_points(points))[:2] == [
        (0, pytest.approx([0, 1])),
        (1, pytest.approx([0, -1])),
    ]
    assert scaler.scale_centroids(np.array([[7.0, 1.0]]))[0] == pytest.approx([0, 2])


def test_silhouette_is_zero_for_lone_points_and_lone_clusters(spark):
    def silhouettes(centroids):
        labelled = assignment.assign_clusters(
            samples.points(spark, [[0], [2], [10]]), np.array(centroids)
        )
        return [row[-1] for row in rows(reports.with_silhouette(labelled))]

    assert silhouettes([[-99], [0], [10]]) == pytest.approx([96 / 100, 60 / 64, 0])
    assert silhouettes([[0], [99]]) == [0, 0, 0]


def test_summary_includes_empty_clusters_and_breaks_topic_ties_by_code_point(spark):
    labelled = [
        (0, 1, "a", 1.0),
        (0, 1, "B", 2.0),
        (0, None, None, 6.0),
        (2, 5, None, 4.0),
    ]
    table = create_small_dataframe(
        spark, labelled, "cluster_id INT, user_id BIGINT, topic STRING, distance DOUBLE"
    )
    assert rows(reports.summarize_clusters(table, 3)) == [
        (0, 3, 1, 3.0, 6.0, "B", 0.5),
        (1, 0, 0, None, None, None, None),
        (2, 1, 1, 4.0, 4.0, None, None),
    ]


def test_a_worker_receives_few_blocks_at_a_time(spark):
    session = spark.newSession()
    setting = "spark.sql.execution.arrow.maxBytesPerBatch"
    points = session.range(0, 80_000, 1, 1).selectExpr(
        "array_repeat(double(id), 58) AS features"
    )
    with PointBlocks(points, 58) as blocks:
        spans = blocks.fold(
            lambda block: [(block.ctypes.data, block.nbytes)],
            lambda earlier, later: earlier + later,
        )
        size = blocks.fold(
            lambda _: TaskContext.get().getLocalProperty(setting),
            lambda first, _: first,
        )
    assert size == str(1 << 23)
    # Blocks of one batch lie end to end in memory.
    batches = 1 + sum(
        start + size != following
        for (start, size), (following, _) in zip(spans, spans[1:])
    )
    assert len(spans) == 8 and batches >= 4
    assert session.conf.get(setting, None) is None
