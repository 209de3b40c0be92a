"""Personal groups and degrees of separation against searches over the whole graph."""

import random

import numpy as np
import pytest
from kindred.operators.graph import circles
from kindred.operators.graph.separation import estimate_separation
from kindred.plans.ordering import with_positions
from kindred.queries import graph, inputs
from tests import brute_force
from tests.support import data_folder, rows


def bfs_distances(start, neighbours, allowed):
    hops, layer = {start: 0}, {start}
    while layer:
        step = hops[next(iter(layer))] + 1
        layer = {
            friend
            for user in layer
            for friend in neighbours[user]
            if friend in allowed and friend not in hops
        }
        hops |= dict.fromkeys(layer, step)
    return hops


def brute_force_components(lists):
    neighbours = brute_force.build_neighbour_sets(lists)
    found = []
    for user, friends in neighbours.items():
        groups = {
            friend: bfs_distances(friend, neighbours, friends) for friend in friends
        }
        n_groups = len({min(group) for group in groups.values()})
        found += [
            (user, friend, min(group), len(group), n_groups)
            for friend, group in groups.items()
        ]
    return sorted(found)


def relative_errors(found, lists):
    neighbours = brute_force.build_neighbour_sets(lists)
    errors = {}
    assert [row[:2] for row in found] == sorted(
        (user, len(neighbours[user])) for user in brute_force.get_user_ids(lists)
    )
    for user, degree, estimate in found:
        assert (estimate is None) == (degree == 0)
        if degree:
            hops = bfs_distances(user, neighbours, neighbours)
            errors[user] = abs(estimate * (len(hops) - 1) / sum(hops.values()) - 1)
    return errors


def test_separation_in_the_network(spark):
    folder = data_folder("sf0.01")
    lists = [tuple(row) for row in inputs.friend_lists(spark, folder).collect()]
    errors = np.array(
        list(
            relative_errors(
                rows(graph.approx_separation(spark, folder)), lists
            ).values()
        )
    )
    assert (errors <= 0.03).mean() >= 0.99 and errors.max() <= 0.1


def test_positions_run_on_across_ranges(spark):
    table = spark.range(300).selectExpr(
        "IF(id % 3 = 0, id % 2, 7) AS key", "nullif(id * 7 % 300, 0) AS value"
    )
    expected = table.selectExpr(
        "*",
        "row_number() OVER (PARTITION BY key ORDER BY value) - 1",
        "count(*) OVER (PARTITION BY key)",
    )
    assert rows(with_positions(table, ["key"], ["value"])) == rows(expected)
