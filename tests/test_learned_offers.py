"""The learned ranking chooses among a user's candidates where their lists arrive."""

import math

import pytest

from kindred.jobs.learn import train_friend_ranker
from kindred.operators.graph import contenders, learning, links, ranking
from kindred.operators.graph.paths import TwoHopGraph
from kindred.plans.scratch import measured
from tests import samples
from tests.failures import LARGE_INPUT_CONF, configured
from tests.support import rows, shuffled_megabytes


def test_blocks_of_lists_are_shuffled_and_no_pairs(spark, tmp_path):
    members = 1200
    lists = samples.friend_lists(spark, [(-1, list(range(members)))])
    events = samples.friend_events(spark, [])
    with configured(spark, LARGE_INPUT_CONF), shuffled_megabytes(spark) as shuffled:
        found = rows(
            train_friend_ranker(lists, events, samples.START_TIME, f"{tmp_path}/out", 1)
        )
    assert [offer[:3] for offer in found] == [
        (user, 1, int(user == 0)) for user in range(members)
    ]
    assert shuffled[0] * 1e6 < 3 * math.comb(members, 2)


@pytest.mark.parametrize("max_load", [90, 10_000], ids=["busy users", "no busy users"])
def test_the_chosen_offers_rank_like_all_pairs_under_any_model(
    spark, monkeypatch, max_load
):
    monkeypatch.setattr(contenders, "MAX_GATHERED_LOAD", max_load)
    graph = TwoHopGraph.from_lists(
        samples.friend_lists(spark, samples.generate_dirty_lists(41))
    )
    events = samples.friend_events(
        spark, samples.generate_dirty_friend_events(41, list(range(40)), 500)
    )
    added = measured(learning.get_added_pairs(events, "true"))
    examples, remaining = learning.describe_offers(graph, added, 3, 8)
    everything = links.symmetrize_pairs(
        measured(learning.build_pair_features(graph, added, 8))
    )

    figures = (
        "user_id",
        "candidate_id",
        "mutual_friends",
        "closeness",
        "listers_a * listers_b",
        "added",
    )
    assert rows(examples.selectExpr(*figures)) == rows(
        learning._top_n_candidates(everything, 8).selectExpr(*figures)
    )
    everything = everything.filter("NOT added")
    for model in (
        learning.LinkModel(-3.0),
        learning.LinkModel(-3.0, popularity=1.0),
        learning.LinkModel(0, 1, 2, 3),
    ):
        assert rows(model.rank(remaining, 3)) == rows(model.rank(everything, 3))
    found, expected = (
        ranking.top_candidates(offers.selectExpr(*figures), 3)
        for offers in (remaining, everything)
    )
    assert rows(found) == rows(expected)
