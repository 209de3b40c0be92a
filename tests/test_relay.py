"""Test that messages are sent once per shard yet reach every link, and that random walk sampling has bounded cost."""

import numpy as np
import pyarrow as pa
import pytest

from kindred.functions import packing
from kindred.operators.graph import links, walks
from kindred.operators.graph.relay import MessagePassingGraph, arrivals
from tests import brute_force, samples
from tests.support import rows


def test_packing_round_trips_extreme_ids_and_empty_lists():
    original = [
        [0, 3, 0, 2],
        [-(2**63), 0, 2**63 - 1, 128, 127],
        [1, -1, 2**40, 0, 16384],
    ]
    packed = packing.pack_lists(*map(np.array, original))
    assert [
        part.tolist()
        for part in packing.unpack_lists(pa.chunked_array([packed[:2], packed[2:]]), 1)
    ] == original
    assert packing.unpack_lists(pa.chunked_array([packed[3:]]), 1)[1].tolist() == [
        128,
        127,
    ]


def test_messages_reach_all_neighbours_with_about_one_route_per_user(spark):
    lists = samples.generate_clique_ring(40, 20)
    graph = MessagePassingGraph(
        links.explode_symmetric_links(samples.friend_lists(spark, lists))
    )
    messages = graph.deliver(
        graph.degrees.selectExpr("user_id AS friend_id", "user_id AS value")
    )
    neighbours = brute_force.build_neighbour_sets(lists)
    assert rows(arrivals(messages)) == sorted(
        (user, neighbour) for user in neighbours for neighbour in neighbours[user]
    )
    assert graph.routes.count() < 1.2 * len(neighbours)


def test_high_fanout_walks_are_downsampled_and_preserve_total_weight(
    spark, monkeypatch
):
    monkeypatch.setattr(walks, "MEASURED_USERS", 4)
    graph = walks.WalkGraph(
        spark.range(100_000).selectExpr("-1L AS user_a", "id AS user_b")
    )
    num_reached, total_closeness = (
        graph.sampled_closeness().selectExpr("count(*)", "sum(closeness)").first()
    )
    assert num_reached < 4 * 25_000
    # In a star graph, a walk from a leaf ends at another leaf after any even number of steps.
    assert total_closeness == pytest.approx(
        4 * 0.15 * 0.85**2 / (1 - 0.85**2), rel=0.01
    )
