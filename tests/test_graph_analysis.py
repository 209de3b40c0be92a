"""Audits, structure and history of the graph equal brute force, also when keys are split."""

from collections import Counter
from itertools import combinations

import pytest

from kindred.operators.graph import (
    evaluation,
    history,
    intersections,
    links,
    quality,
    similar_lists,
    structure,
)
from kindred.sources.events import validate_friend_events
from kindred.sources.tables import create_small_dataframe
from tests import brute_force, samples
from tests.support import rows

FRIEND_LISTS = samples.generate_dirty_lists(10)
NEIGHBOURS = brute_force.build_neighbour_sets(FRIEND_LISTS)
RANKING_SCHEMA = "user_id BIGINT, rank INT, candidate_id BIGINT"


@pytest.fixture
def lists(spark):
    return samples.friend_lists(spark, FRIEND_LISTS)


def text(ids):
    return ",".join(map(str, sorted(ids)))


def test_audit_counts_each_kind_of_flaw(spark):
    lists = [(1, [2, 2, None, 1]), (1, [2, 3, 9]), (2, [1]), (3, None), (4, [4])]
    assert rows(quality.audit_lists(samples.friend_lists(spark, lists))) == [
        (1, 2, 1, 2, True, 1, 1),
        (4, 1, 0, 0, True, 0, 0),
    ]


def test_repair_makes_lists_two_way_and_numerically_ordered(lists):
    expected = sorted(
        (user, text(friends), len(friends)) for user, friends in NEIGHBOURS.items()
    )
    assert rows(quality.repair_lists(lists)) == expected


def test_length_distribution_counts_pairs_of_different_ids(spark):
    lists = samples.friend_lists(
        spark, [(1, [2, 3, 2, None]), (2, [1, 3, 4]), (3, [5, 6]), (4, None)]
    )
    assert rows(quality.compute_length_distribution(lists)) == [
        (0, 1, 0, 1.0),
        (2, 1, 1, 1.0),
        (3, 2, 5, 5 / 6),
    ]
    assert rows(
        quality.compute_length_distribution(samples.friend_lists(spark, [(1, [2, 2])]))
    ) == [(2, 1, 0, None)]


def test_triangles(lists):
    expected = [
        (
            user,
            len(friends),
            sum(b in NEIGHBOURS[a] for a, b in combinations(friends, 2)),
        )
        for user, friends in NEIGHBOURS.items()
    ]
    assert rows(structure.count_triangles(lists).drop("coefficient")) == sorted(
        expected
    )


def test_components_of_a_long_chain_a_star_and_loners(spark):
    chain = [(user, [user - 1]) for user in range(1, 300)]
    star = [(user, [1000]) for user in range(990, 1030)]
    expected = [(user, 0, 300) for user in range(300)] + [
        (user, 990, 40) for user in range(990, 1030)
    ]
    found = structure.find_components(
        samples.friend_lists(spark, [*chain, *star, (-1, [-1]), (-2, None)])
    )
    assert rows(found) == [(-2, -2, 1), (-1, -1, 1), *expected]


def test_labels_spread_only_along_two_way_links(spark):
    lists = FRIEND_LISTS + [
        (user, [f for f in friends if (f + user) % 3])
        for user, friends in NEIGHBOURS.items()
    ]
    sets = brute_force.build_friend_sets(lists)
    labels = {user: user for user in NEIGHBOURS}
    for _ in range(3):
        votes = {
            u: Counter(labels[v] for v in [u, *(f for f in sets[u] if u in sets[f])])
            for u in labels
        }
        labels = {
            user: min((-count, label) for label, count in tally.items())[1]
            for user, tally in votes.items()
        }
    sizes = Counter(labels.values())
    found = structure.propagate_labels(samples.friend_lists(spark, lists), sweeps=3)
    assert rows(found) == sorted(
        (user, label, sizes[label]) for user, label in labels.items()
    )


def test_existing_friends_are_ranked_by_lists_of_third_parties(lists):
    scores = {
        (user, other): sum(
            ids.count(user) * ids.count(other)
            for by, ids in FRIEND_LISTS
            if ids and by not in (user, other)
        )
        for user, friends in brute_force.build_friend_sets(FRIEND_LISTS).items()
        for other in friends
    }
    assert rows(
        intersections.rank_existing_friends(lists, 4)
    ) == brute_force.rank_top_n(scores, 4)


def test_reasons_name_each_owner_once(spark, lists):
    offers = [
        offer[:3]
        for offer in brute_force.rank_top_n(
            brute_force.candidate_scores(FRIEND_LISTS), 3
        )
    ]
    owners = [
        {by for by, ids in FRIEND_LISTS if ids and user in ids and other in ids}
        for user, _, other in offers
    ]
    found = intersections.explain_recommendations(
        lists, create_small_dataframe(spark, offers, RANKING_SCHEMA)
    )
    assert rows(found) == [
        (*offer, text(via), len(via)) for offer, via in zip(offers, owners)
    ]


def test_hit_rates_have_every_cutoff_even_without_offers(spark):
    offers = create_small_dataframe(spark, [], RANKING_SCHEMA)
    friendships = create_small_dataframe(spark, [], "user_a BIGINT, user_b BIGINT")
    assert rows(evaluation.compute_hit_rates(offers, friendships, 2)) == [
        (1, 0, 0, None, None),
        (2, 0, 0, None, None),
    ]


@pytest.mark.parametrize("threshold", [0.8, 0.5])
def test_no_similar_set_is_missed(spark, threshold):
    near_copies = [(2000 + at, list(range(at % 5, 8 + at % 7))) for at in range(45)]
    sets = {
        owner: ids
        for owner, ids in brute_force.build_friend_sets(
            FRIEND_LISTS + near_copies
        ).items()
        if len(ids) >= 5
    }
    similarities = [
        (a, b, len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in combinations(sorted(sets), 2)
    ]
    found = similar_lists.find_similar_sets(
        links.distinct_links(samples.friend_lists(spark, FRIEND_LISTS + near_copies)),
        threshold,
    )
    assert rows(found) == [match for match in similarities if match[2] >= threshold]


@pytest.mark.parametrize(
    "n_users", [5, 30], ids=["mostly restless links", "one restless link"]
)
def test_an_add_sees_only_strictly_earlier_events(spark, lists, n_users):
    events = samples.generate_dirty_friend_events(0, list(range(1, n_users + 1)), 400)
    expected = []
    for event_id, user, friend, action, time, _ in brute_force.usable(events):
        if action == "add" and user != friend:
            sets = brute_force.apply_friend_events(
                FRIEND_LISTS,
                [event for event in events if event[4] and event[4] < time],
            )
            mutual = sum(
                {user, friend} <= ids
                for owner, ids in sets.items()
                if owner not in (user, friend)
            )
            expected.append((event_id, mutual, friend in sets[user]))
    usable = validate_friend_events(samples.friend_events(spark, events)).good
    assert rows(history.count_mutual_friends_at_add(lists, usable)) == sorted(expected)
