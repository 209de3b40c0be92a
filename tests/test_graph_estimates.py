"""Approximate and learned graph results stay close to the exact ones."""

import random
from collections import Counter, defaultdict
from itertools import chain

import numpy as np
import pytest

from kindred.jobs.learn import train_friend_ranker
from kindred.operators.clustering.assignment import assign_clusters
from kindred.operators.graph import estimates, links, walks
from kindred.operators.graph.embedding import embed_users
from kindred.operators.graph.paths import HubPolicy
from kindred.queries import graph, recommendations
from kindred.queries.recommendations import TRAINING_CUTOFF
from kindred.sources.tables import read_table
from tests import brute_force, samples
from tests.support import data_folder, rows


@pytest.fixture(scope="module")
def folder():
    return data_folder("sf0.01")


@pytest.fixture(scope="module")
def network(spark, folder):
    return [tuple(row) for row in read_table(spark, folder, "friend_lists").collect()]


def assert_valid_ranking(offers, n=10):
    by_user = defaultdict(list)
    for user, rank, candidate, *_ in offers:
        by_user[user].append((rank, candidate))
    for found in by_user.values():
        assert [rank for rank, _ in found] == list(
            range(1, len({candidate for _, candidate in found}) + 1)
        )
        assert len(found) <= n


def assert_near_best(offers, lists):
    scores = brute_force.candidate_scores(lists)
    best = brute_force.rank_top_n(scores, 10)
    assert_valid_ranking(offers)
    assert [offer[:2] for offer in offers] == [offer[:2] for offer in best]
    assert all((user, candidate) in scores for user, _, candidate in offers)
    assert sum(scores[user, candidate] for user, _, candidate in offers) >= 0.95 * sum(
        offer[3] for offer in best
    )


def assert_reach_is_close(found, lists):
    together = defaultdict(set)
    listers = defaultdict(set)
    for owner, friends in lists:
        for friend in brute_force.entries(friends):
            together[friend].update(friends)
            listers[friend].add(owner)
    assert [row[:2] for row in found] == sorted(
        (user, len(owners)) for user, owners in listers.items()
    )
    true = np.array([len(together[user] - {user, None}) for user, _, _ in found])
    error = abs(np.array([estimate for _, _, estimate in found]) - true)
    assert (error <= np.maximum(1, 0.05 * true)).mean() >= 0.95
    assert (error <= 0.25 * true + 2).all()


def assert_walks_are_close(offers, lists):
    neighbours = {
        user: friends
        for user, friends in brute_force.build_neighbour_sets(lists).items()
        if friends
    }
    index = {user: at for at, user in enumerate(neighbours)}
    moves = np.zeros((len(index), len(index)))
    for user, friends in neighbours.items():
        moves[index[user], [index[friend] for friend in friends]] = 1 / len(friends)
    closeness = 0.15 * np.linalg.inv(np.eye(len(index)) - 0.85 * moves)
    closeness[(moves > 0) | np.eye(len(index), dtype=bool)] = 0
    found = np.array(
        [closeness[index[user], index[candidate]] for user, _, candidate in offers]
    )
    assert_valid_ranking(offers)
    assert (found > 0).all()
    assert found.sum() >= 0.9 * np.sort(closeness, axis=1)[:, -10:].sum()


def test_reach_of_the_network(spark, folder, network):
    assert_reach_is_close(rows(graph.approx_two_hop_reach(spark, folder)), network)


def test_approximate_ranking_of_the_network(spark, folder, network):
    assert_near_best(
        rows(recommendations.approx_recommend_friends(spark, folder)), network
    )


@pytest.mark.parametrize("flawed", [False, True])
def test_approximate_ranking_with_many_lists_set_aside(spark, network, flawed):
    lists = samples.generate_dirty_lists(21) if flawed else network
    sizes = (
        {"long_list": 16, "block_members": 24}
        if flawed
        else {"long_list": 32, "block_members": 128}
    )
    first_attempt = estimates.rank_approximately(
        samples.friend_lists(spark, lists), **sizes, accuracy=0
    )
    assert_near_best(rows(first_attempt), lists)


def test_an_approximate_ranking_that_falls_short_is_made_again(spark):
    # Families of eleven are in the same lists, and blocks of two keep most of them apart.
    families = [range(first, first + 11) for first in range(0, 1100, 11)]
    lists = [
        (-1 - at, list(chain(*random.Random(at).sample(families, 15))))
        for at in range(24)
    ]
    table = samples.friend_lists(spark, lists)
    narrow = {"long_list": 8, "block_members": 2}
    with pytest.raises(AssertionError):
        assert_near_best(
            rows(estimates.rank_approximately(table, **narrow, accuracy=0)), lists
        )
    assert_near_best(rows(estimates.rank_approximately(table, **narrow)), lists)


@pytest.mark.parametrize(
    ("shape", "block_members", "max_signature"),
    [
        pytest.param((250, 500, 12_000), 1024, 1024, id="slight overlaps"),
        pytest.param((60, 1500, 9000), 256, 1024, id="lists of many blocks"),
        pytest.param((200, 300, 700), 1024, 1024, id="users in many lists"),
        pytest.param(
            (200, 300, 700), 1024, 97, id="users in more lists than a signature holds"
        ),
    ],
)
def test_approximate_ranking_of_overlapping_long_lists(
    spark, monkeypatch, shape, block_members, max_signature
):
    monkeypatch.setattr(estimates, "MAX_SIGNATURE", max_signature)
    lists = samples.generate_overlapping_lists(*shape)
    member = np.zeros((shape[2], len(lists)), np.float32)
    for column, (_, friends) in enumerate(lists):
        member[friends, column] = 1
    # A user's highest product is the one with themselves.
    best = sum(
        np.sort(some @ member.T)[:, -11:-1].sum() for some in np.array_split(member, 10)
    )
    table = samples.friend_lists(spark, lists)
    offers = rows(
        estimates.rank_approximately(table, block_members=block_members, accuracy=0)
    )
    assert_valid_ranking(offers)
    askers, _, candidates = np.array(offers).T
    assert set(askers) == brute_force.get_user_ids(lists) - dict(lists).keys()
    assert (askers != candidates).all()
    assert (member[askers] * member[candidates]).sum() >= 0.95 * best


def test_walks_on_the_network(spark, folder, network):
    assert_walks_are_close(
        rows(recommendations.recommend_random_walk(spark, folder)), network
    )


GRAPH_TOPOLOGIES = {
    "ring": [(user, [(user + 1) % 300]) for user in range(300)],
    "tree": [(user, [random.Random(user).randrange(user)]) for user in range(1, 1000)],
    "grid": [
        (30 * x + y, [30 * x + y + 1, 30 * x + y + 30])
        for x in range(24)
        for y in range(24)
    ],
    "wheel": [
        (0, list(range(1, 2500))),
        *((user, [user + 1]) for user in range(1, 2499)),
    ],
}


@pytest.mark.parametrize("shape", GRAPH_TOPOLOGIES)
def test_walks_on_simple_shapes(spark, shape):
    edges = links.undirected_edges(samples.friend_lists(spark, GRAPH_TOPOLOGIES[shape]))
    assert_walks_are_close(rows(walks.rank_by_walks(edges)), GRAPH_TOPOLOGIES[shape])


def generate_hub_clique_lists(n_accounts):
    """Accounts that are linked to each other, and 300 users from id 1000 on who each list them all."""
    accounts = list(range(n_accounts))
    return [(user, accounts) for user in [*accounts, *range(1000, 1300)]]


def recommend_by_walks(spark, lists):
    return rows(
        walks.rank_by_walks(links.undirected_edges(samples.friend_lists(spark, lists)))
    )


@pytest.mark.parametrize("n_accounts", [15, 25])
def test_walks_get_past_popular_accounts_that_list_each_other(spark, n_accounts):
    lists = generate_hub_clique_lists(n_accounts)
    offers = recommend_by_walks(spark, lists)
    assert_walks_are_close(offers, lists)
    assert Counter(user for user, _, _ in offers) == dict.fromkeys(
        range(1000, 1300), 10
    )


def generate_follower_lists(n_users, n_accounts, first=0):
    """Accounts from id ``first`` on that list nobody, and users who each list four of them."""
    rng = random.Random(first)
    accounts = range(first, first + n_accounts)
    return [(accounts.stop + user, rng.sample(accounts, 4)) for user in range(n_users)]


def test_walks_reach_the_accounts_that_a_user_does_not_follow_yet(spark):
    lists = generate_follower_lists(2000, 20)
    offers = recommend_by_walks(spark, lists)
    assert_walks_are_close(offers, lists)
    assert all(candidate < 20 for _, _, candidate in offers)


def test_lists_grow_where_closeness_is_spread_thinly_within_islands(spark):
    lists = [
        row
        for island in range(3)
        for row in generate_follower_lists(900, 90, 1000 * island)
    ]
    assert_walks_are_close(recommend_by_walks(spark, lists), lists)


def test_walks_find_shared_followers_behind_better_connected_strangers(spark):
    # Each of 12 accounts also has a circle of its own, whose members have more links than a follower.
    circles = [
        list(range(2000 + 13 * account, 2013 + 13 * account)) for account in range(12)
    ]
    lists = generate_hub_clique_lists(12) + [
        (user, [at, *circle]) for at, circle in enumerate(circles) for user in circle
    ]
    offers = recommend_by_walks(spark, lists)
    assert_walks_are_close(offers, lists)
    assert (
        sum(
            1000 <= user < 1300 and 1000 <= candidate < 1300
            for user, _, candidate in offers
        )
        == 3000
    )


def test_walks_fill_the_list_of_a_hub_whose_only_way_out_is_thin(spark):
    lists = [
        (0, list(range(1, 400))),
        (1, list(range(500, 508))),
        (507, [508]),
        (508, [509]),
        (509, [510]),
    ]
    offers = recommend_by_walks(spark, lists)
    assert sorted(candidate for user, _, candidate in offers if user == 0) == list(
        range(500, 510)
    )


def test_learned_ranking_beats_mutual_friends_on_later_adds(
    spark, folder, network, tmp_path
):
    events = read_table(spark, folder, "friend_events")
    adds = (
        events.filter("action = 'add' AND event_ts IS NOT NULL")
        .select("user_id", "friend_id", "event_ts")
        .collect()
    )
    earlier = {
        pair
        for a, b, time in adds
        if time < TRAINING_CUTOFF
        for pair in [(a, b), (b, a)]
    }
    later = {
        pair
        for a, b, time in adds
        if time >= TRAINING_CUTOFF
        for pair in [(a, b), (b, a)]
    }
    remaining = {
        pair: score
        for pair, score in brute_force.candidate_scores(network).items()
        if pair not in earlier
    }
    plain = brute_force.rank_top_n(remaining, 10)

    lists = samples.friend_lists(spark, network)
    offers = rows(
        train_friend_ranker(lists, events, TRAINING_CUTOFF, f"{tmp_path}/out")
    )
    assert_valid_ranking(offers)
    assert [offer[:2] for offer in offers] == [offer[:2] for offer in plain]
    assert all(
        (user, other) in remaining and 0 <= chance <= 1
        for user, _, other, chance in offers
    )
    assert all(a[3] >= b[3] for a, b in zip(offers, offers[1:]) if a[0] == b[0])
    hits = [
        sum((offer[0], offer[2]) in later for offer in found)
        for found in (offers, plain)
    ]
    assert hits[0] >= hits[1] >= 500
    assert [
        row[2] for row in rows(spark.read.parquet(f"{tmp_path}/out/report"))
    ] == hits
    assert spark.read.parquet(f"{tmp_path}/out/model").count() == 1


def test_learned_ranking_ignores_what_happens_after_the_cutoff(spark, tmp_path):
    lists = samples.friend_lists(spark, samples.generate_dirty_lists(23))
    events = samples.generate_dirty_friend_events(1, list(range(1, 60)), 400)
    cutoff = samples.at_hour(5)
    known = [event for event in events if event[4] and event[4] < cutoff]
    everything = rows(
        train_friend_ranker(
            lists, samples.friend_events(spark, events), cutoff, f"{tmp_path}/a"
        )
    )
    blind = rows(
        train_friend_ranker(
            lists, samples.friend_events(spark, known), cutoff, f"{tmp_path}/b"
        )
    )
    assert blind == [(*offer, pytest.approx(chance)) for *offer, chance in everything]


def test_the_learned_model_and_ranking_do_not_depend_on_which_lists_are_hubs(
    spark, tmp_path
):
    lists = samples.friend_lists(spark, samples.generate_dirty_lists(25))
    events = samples.friend_events(
        spark, samples.generate_dirty_friend_events(1, list(range(1, 60)), 800)
    )

    def learned(name, policy):
        ranking = train_friend_ranker(
            lists, events, samples.at_hour(5), f"{tmp_path}/{name}", 3, policy, 8
        )
        return [
            rows(ranking),
            *(
                rows(spark.read.parquet(f"{tmp_path}/{name}/{part}"))
                for part in ("model", "report")
            ),
        ]

    all_hubs = HubPolicy(
        min_size=8, stand_out=0, min_pairs=0, min_share=0, cohort_cost=0
    )
    assert learned("on", all_hubs) == learned("off", HubPolicy())


def test_without_any_add_the_learned_ranking_is_the_plain_one(spark, tmp_path):
    lists = samples.generate_dirty_lists(24)
    hubs = HubPolicy(min_size=8, stand_out=0, min_pairs=0, min_share=0, cohort_cost=0)
    table = samples.friend_lists(spark, lists)
    events = samples.friend_events(spark, [])
    offers = train_friend_ranker(
        table, events, samples.START_TIME, f"{tmp_path}/out", policy=hubs
    )
    scores = brute_force.candidate_scores(lists)
    found = [(user, rank, scores[user, other]) for user, rank, other, _ in rows(offers)]
    assert found == [
        (user, rank, score)
        for user, rank, _, score in brute_force.rank_top_n(scores, 10)
    ]
