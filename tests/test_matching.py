"""Introductions keep everyone within their limit, and pass over a pair only for better ones."""

import random
from collections import defaultdict
from itertools import combinations

import pytest
from kindred.operators.graph import matching
from kindred.operators.graph.matching import match_candidates
from kindred.queries import recommendations
from kindred.sources.tables import read_table, create_small_dataframe
from tests import brute_force, samples
from tests.support import data_folder, rows


def assert_stable_matching(chosen, lists, n):
    scores = brute_force.candidate_scores(lists)
    held = defaultdict(list)
    for a, b, score in chosen:
        assert a < b and score == scores[a, b] > 0
        held[a].append(score)
        held[b].append(score)
    pairs = {(a, b) for a, b, _ in chosen}
    assert len(pairs) == len(chosen) and max(map(len, held.values())) <= n
    for (a, b), score in scores.items():
        if a < b and (a, b) not in pairs:
            assert any(
                len(held[user]) == n and min(held[user]) >= score for user in (a, b)
            ), (a, b)


def test_given_network(spark):
    folder = data_folder("sf0.001")
    lists = [tuple(row) for row in read_table(spark, folder, "friend_lists").collect()]
    assert_stable_matching(
        rows(recommendations.match_introductions(spark, folder)), lists, 10
    )


def test_one_pass_chooses_what_bidding_step_by_step_would(spark):
    rng, users = random.Random(33), range(300)
    places, floors = (
        [rng.choice(values) for _ in users] for values in ([1, 2, 3], [0, 0, 0, 2, 3])
    )
    pairs = rng.sample(list(combinations(users, 2)), 1500)
    names = (
        "user_a",
        "user_b",
        "mutual_friends",
        "places_a",
        "places_b",
        "floor_a",
        "floor_b",
    )
    given = [
        (a, b, rng.randint(1, 4), places[a], places[b], floors[a], floors[b])
        for a, b in pairs
    ]
    table = create_small_dataframe(
        spark, given, ", ".join(f"{name} BIGINT" for name in names)
    )

    ranked = rows(
        table.selectExpr("-mutual_friends", "hash(user_a, user_b)", *names[:3])
    )
    still_open, expected = [row[2:] for row in ranked], []
    while True:
        bids = [
            [row for row in still_open if user in row[:2] and row[2] >= floors[user]]
            for user in users
        ]
        won = [
            row
            for row in still_open
            if all(row in bids[user][: places[user]] for user in row[:2])
        ]
        if not won:
            break
        expected += won
        places = [places[user] - sum(user in row[:2] for row in won) for user in users]
        still_open = [
            row
            for row in still_open
            if row not in won and places[row[0]] and places[row[1]]
        ]
    assert still_open and rows(matching._match_greedily(table)) == sorted(expected)


def test_a_chain_of_rising_scores_does_not_take_a_step_per_pair(spark, monkeypatch):
    lists = [(-user, [user, user + 1]) for user in range(1, 200) for _ in range(user)]
    save, saved = matching.measured, []
    monkeypatch.setattr(
        matching, "measured", lambda table: saved.append(table) or save(table)
    )
    chosen = rows(match_candidates(samples.friend_lists(spark, lists), 1))
    assert chosen == [(user, user + 1, user) for user in range(1, 200, 2)]
    assert len(saved) < 2 * matching.MAX_STEPS


def test_the_pairs_are_saved_once_and_shortlists_are_refilled(spark, monkeypatch):
    lists = [
        (-1, list(range(60))),
        *((-2 - user, [user, *range(8)]) for user in range(8, 60)),
    ]
    save, sizes = matching.measured, []

    def counted(table):
        table = save(table)
        sizes.append(table.count())
        return table

    monkeypatch.setattr(matching, "measured", counted)
    monkeypatch.setattr(matching, "LEFTOVER_PAIRS", 0)
    assert_stable_matching(
        rows(match_candidates(samples.friend_lists(spark, lists), 2)), lists, 2
    )
    assert [size for size in sizes if size > 60 * 2 * matching.SHORTLIST_FACTOR] == [
        60 * 59 // 2
    ]


def test_a_list_too_long_to_expand(spark):
    members = 40_000
    chosen = rows(
        match_candidates(samples.friend_lists(spark, [(-1, list(range(members)))]), 1)
    )
    assert sorted(user for a, b, _ in chosen for user in (a, b)) == list(range(members))


def test_a_limit_below_one_is_refused(spark):
    with pytest.raises(ValueError):
        match_candidates(samples.friend_lists(spark, []), 0)


def test_only_the_pairs_left_after_the_first_bids_of_a_large_graph_are_saved(
    spark, monkeypatch
):
    lists = samples.generate_dirty_lists(42)
    table = samples.friend_lists(spark, lists)
    from_all_pairs = rows(match_candidates(table, 2))
    save, saved = matching.measured, []

    def counted(unsaved):
        unsaved = save(unsaved)
        saved.append(unsaved.count())
        return unsaved

    monkeypatch.setattr(matching, "measured", counted)
    monkeypatch.setattr(matching, "TABLED_PATHS", 1000)
    assert rows(match_candidates(table, 2)) == from_all_pairs
    all_pairs = len(brute_force.candidate_scores(lists)) // 2
    assert max(saved) < all_pairs / 2
    assert_stable_matching(from_all_pairs, lists, 2)
