"""Density clusters equal those from the distances of all pairs."""

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from kindred.functions import proximity
from tests.support import rows


def brute_force_dbscan(vectors, limit, min_points):
    vectors = np.array(vectors, float)
    with np.errstate(over="ignore"):
        near = sum(np.square(values[:, None] - values) for values in vectors.T) <= limit
    core = near.sum(axis=1) >= min_points
    clusters = np.where(core, np.arange(len(vectors)), len(vectors))
    while not np.array_equal(
        clusters, lowest := np.where(near & core, clusters, len(vectors)).min(axis=1)
    ):
        clusters = lowest
    roles = np.where(core, "core", np.where(clusters < len(vectors), "border", "noise"))
    return [
        (at, near[at].sum(), role, None if role == "noise" else clusters[at])
        for at, role in enumerate(roles)
    ]


def generate_diffuse_clusters(seed, size):
    """Two clouds in 40 dimensions, in which a squared radius of 45 reaches into most cells but holds few points."""
    rng = np.random.default_rng(seed)
    return rng.normal(0, 1, (size, 40)) + 30 * rng.integers(2, size=(size, 1))


@pytest.mark.parametrize("scale", [1e-160, 1e-25, 1, 1e17, 1e140])
@pytest.mark.parametrize("offset", [0, 1e3, 1e9])
@pytest.mark.parametrize("limit", [0, 9])
def test_the_sweep_finds_exactly_the_near_pairs_at_any_scale(scale, offset, limit):
    rng = np.random.default_rng(7)
    left, right = (
        (rng.integers(0, 12, (3, n)) + offset * rng.integers(2, size=n)) * scale
        for n in (300, 500)
    )
    left, right, limit = left.astype(float), right + 3.0 * scale, limit * scale**2
    near = sum(np.square(a[:, None] - b) for a, b in zip(left, right)) <= limit
    found = sorted(
        pair
        for portion in proximity.find_pairs_within(left, right, limit)
        for pair in zip(*portion)
    )
    assert found == list(zip(*np.nonzero(near)))


@pytest.mark.parametrize("limit", [0, 6, np.inf])
@pytest.mark.parametrize("far", [0, 1e6, 1e200])
def test_the_sweep_finds_exactly_the_nearest_and_breaks_ties_by_place(limit, far):
    rng = np.random.default_rng(11)
    left, right = (
        rng.integers(0, 9, (3, n)) + float(far) * (rng.random(n) < 0.01)
        for n in (300, 700)
    )
    with np.errstate(over="ignore"):
        distances = sum(np.square(a[:, None] - b) for a, b in zip(left, right))
    first = np.argsort(distances, axis=1, kind="stable")[:, :5]
    expected = [
        (a, b, distances[a, b])
        for a, row in enumerate(first)
        for b in row
        if distances[a, b] <= limit
    ]
    assert sorted(zip(*proximity.top_k_within_radius(left, right, limit, 5))) == sorted(
        expected
    )


def test_of_two_near_points_one_looks_into_the_home_of_the_other_and_few_look_far():
    block = np.random.default_rng(2).uniform(0, 30, (3, 2000))
    homes, looks = proximity.assign_cells_with_margin(block, block.T[:40], margin=1)
    for a, b in proximity.find_pairs_within(block, block, 4):
        assert (looks[a, homes[b]] | looks[b, homes[a]]).all()
    assert looks.sum(axis=1).mean() < 3


@given(st.lists(st.tuples(st.integers(0, 29), st.integers(0, 29)), max_size=40))
def test_connecting_in_two_steps_labels_each_node_with_its_lowest(edges):
    expected = list(range(30))
    for a, b in edges:
        joined = expected[a], expected[b]
        expected = [min(joined) if label in joined else label for label in expected]
    ends = np.array(edges, int).reshape(-1, 2).T
    assert (
        proximity.union_components(
            proximity.union_components(np.arange(30), *ends[:, ::2]), *ends[:, 1::2]
        ).tolist()
        == expected
    )
