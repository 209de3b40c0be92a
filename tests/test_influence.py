"""Every user's influence is within the tolerance of the exact long-run share."""

import numpy as np
import pytest

from kindred.operators.graph.influence import score_influence
from kindred.queries import graph
from kindred.sources.tables import read_table
from tests import brute_force, samples
from tests.support import data_folder, rows

GRAPH_TOPOLOGIES = {
    "chain": [(user, [user + 1]) for user in range(80)],
    "star that drains into a closed pair": [(user, [0]) for user in range(3, 300)]
    + [(0, [1]), (1, [2]), (2, [1])],
}


def assert_close_to_exact(found, lists, damping=0.85, tolerance=0.01):
    users = sorted(brute_force.get_user_ids(lists))
    sets = brute_force.build_friend_sets(lists)
    listed = np.array([[other in sets[user] for other in users] for user in users])
    follows = damping * listed / np.maximum(listed.sum(axis=1, keepdims=True), 1)
    moves = follows + (1 - follows.sum(axis=1, keepdims=True)) / len(users)
    exact = np.linalg.solve((np.eye(len(users)) - moves + 1).T, np.ones(len(users)))
    ids, n_listers, influence = zip(*rows(found))
    assert list(ids) == users and list(n_listers) == listed.sum(axis=0).tolist()
    np.testing.assert_allclose(influence, exact, rtol=tolerance)
    assert sum(influence) == pytest.approx(1, abs=1e-9)


def test_given_network(spark):
    folder = data_folder("sf0.01")
    lists = [tuple(row) for row in read_table(spark, folder, "friend_lists").collect()]
    assert_close_to_exact(graph.user_influence(spark, folder), lists)


@pytest.mark.parametrize("shape", GRAPH_TOPOLOGIES)
def test_graphs_that_settle_slowly(spark, shape):
    assert_close_to_exact(
        score_influence(samples.friend_lists(spark, GRAPH_TOPOLOGIES[shape])),
        GRAPH_TOPOLOGIES[shape],
    )


def test_without_links_everyone_counts_alike(spark):
    lists = samples.friend_lists(spark, [(1, None), (2, [2, None]), (2, [])])
    assert rows(score_influence(lists)) == [(1, 0, 0.5), (2, 0, 0.5)]
    assert rows(score_influence(lists.limit(0))) == []


@pytest.mark.parametrize("settings", [{"damping": 1.0}, {"tolerance": 0.0}])
def test_settings_that_would_never_settle_are_refused(spark, settings):
    with pytest.raises(ValueError):
        score_influence(samples.friend_lists(spark, []), **settings)
