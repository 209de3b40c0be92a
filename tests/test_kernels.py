"""The array routines agree with their definitions to the last bit."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from kindred.functions import kernels
from kindred.functions.rounding import round_coordinates
from tests import brute_force

# A few values, so that ties are common, at sizes where a matrix product loses all precision.
COORDINATES = st.sampled_from(
    [0.0, 1.0, -1.0, 0.1, 0.3, 1e9, 1e9 + 1, 1e9 + 0.5, 1e-9]
) | st.floats(-100, 100)
MATRICES = arrays(
    float, st.tuples(st.integers(1, 12), st.just(9)), elements=COORDINATES
)


@given(MATRICES, MATRICES, st.sampled_from(["l2", "l1"]))
def test_nearest_is_the_first_exact_minimum(vectors, centroids, metric):
    expected = brute_force.pairwise_distances(vectors, centroids, metric)
    labels, least = kernels.nearest(vectors.T, centroids, metric)
    assert labels.tolist() == expected.argmin(axis=1).tolist()
    assert least.tolist() == expected.min(axis=1).tolist()


@given(MATRICES, MATRICES)
def test_closest_partners_come_in_order_of_distance_and_position(vectors, partners):
    wanted = np.arange(len(vectors)) % 4 + 1
    expected = [
        (row, column, distance)
        for row, distances in enumerate(
            brute_force.pairwise_distances(vectors, partners)
        )
        for distance, column in sorted(zip(distances, range(len(partners))))[
            : wanted[row]
        ]
    ]
    assert list(zip(*kernels.top_k_nearest(vectors.T, partners.T, wanted))) == expected


def test_a_distance_too_large_for_a_double_is_infinite():
    labels, least = kernels.nearest(
        np.array([[1e200, -1e200]]), np.array([[0.0], [1e200]])
    )
    assert (labels.tolist(), least.tolist()) == ([1, 0], [0.0, np.inf])


@given(
    st.floats(-1e9, 1e9)
    | st.integers(-(10**13), 10**13).map(lambda units: float(f"{units}5e-6"))
)
def test_rounding_goes_by_the_printed_value(value):
    assert round_coordinates(np.array([value]))[0] == brute_force.round_half_away(value)


def test_rounding_drops_the_sign_of_zero_and_leaves_huge_values():
    assert list(map(repr, round_coordinates(np.array([-1e-7, -1e300])).tolist())) == [
        "0.0",
        "-1e+300",
    ]


def test_floor_sums_are_exact_beyond_the_precision_of_a_double():
    sums = kernels.floor_sums_by_label(
        np.array([2.0**60, 1.9, 0.9, 3.0]), np.array([0, 0, 1, 1]), 3
    )
    assert sums.tolist() == [2**60 + 1, 3, 0]


def test_merged_moments_equal_those_of_all_points():
    block = np.random.default_rng(0).normal(1e6, 1, (3, 50))
    size, mean, scatter = kernels.merge_moments(
        kernels.moments(block[:, :7]), kernels.moments(block[:, 7:])
    )
    assert size == 50
    np.testing.assert_allclose(mean, block.mean(axis=1))
    np.testing.assert_allclose(scatter, np.cov(block, bias=True) * 50, rtol=1e-7)


def test_lottery_is_uniform_and_depends_on_values_alone():
    block = np.stack([np.arange(20_000.0), np.zeros(20_000)])
    tickets = kernels.hash_to_uniform(block, seed=1)
    assert np.histogram(tickets, 10, (0, 1))[0] == pytest.approx(2000, rel=0.1)
    assert kernels.hash_to_uniform(np.array([[5.0], [-0.0]]), seed=1)[0] == tickets[5]
    assert (
        abs(np.corrcoef(tickets, kernels.hash_to_uniform(block, seed=2))[0, 1]) < 0.05
    )


@pytest.mark.parametrize(
    "vector", [None, [1.0], [1.0, 2.0, 3.0], [1.0, None], [1.0, np.nan], [np.inf, 1.0]]
)
def test_unfit_vectors_are_refused(vector):
    with pytest.raises(ValueError, match="exactly 2 finite"):
        kernels.to_block(pa.array([[0.0, 0.0], vector]), 2)
