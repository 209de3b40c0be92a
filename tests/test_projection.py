"""Test the 2D PCA projection of clusters against a singular value decomposition and hand-computed examples."""

import numpy as np
import pytest

from kindred.operators.clustering.projection import Plane, project_clusters
from kindred.queries import clusters, inputs
from tests import brute_force, samples
from tests.support import data_folder, rows


def test_projection_matches_svd(spark):
    data_dir = data_folder("sf0.01")
    ids, vectors = zip(
        *rows(inputs.points(spark, data_dir).select("point_id", "features"))
    )
    centred = np.array(vectors) - np.mean(vectors, axis=0)
    _, singular_values, components = np.linalg.svd(centred, full_matrices=False)
    axes = np.array(
        [axis * np.sign(axis[abs(axis).argmax()]) for axis in components[:2]]
    )

    actual_ids, labels, x, y, explained_variance_ratios = zip(
        *rows(clusters.cluster_map(spark, data_dir))
    )
    expected_labels = brute_force.pairwise_distances(
        vectors, inputs.read_initial_centroids(spark, data_dir, "random")
    ).argmin(axis=1)
    assert actual_ids == ids and list(labels) == expected_labels.tolist()
    np.testing.assert_allclose([x, y], axes @ centred.T, atol=1e-9)
    np.testing.assert_allclose(
        explained_variance_ratios,
        (singular_values[:2] ** 2).sum() / (singular_values**2).sum(),
    )


def test_first_axis_entry_is_positive_when_magnitudes_tie(spark):
    plane = Plane.fit(samples.points(spark, [[-1, 1], [1, -1]]), dims=2)
    np.testing.assert_allclose(plane.axes * 2**0.5, [[1, -1], [1, 1]])


@pytest.mark.parametrize("count", [0, 1, 7])
def test_explained_variance_is_null_for_identical_points(spark, count):
    points_df = samples.points(spark, [[0.1, 0.7, 0.3]] * count).repartition(2)
    projected_df = project_clusters(points_df, np.eye(3)).drop("features")
    assert rows(projected_df) == [
        (point_id, 1, 0.0, 0.0, None) for point_id in range(count)
    ]
