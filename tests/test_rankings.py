"""Test that rankings match brute-force results for each execution strategy selected by list size."""

import math
from dataclasses import replace

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Row
from kindred.operators.graph import contenders, links, pairs, ranking, shortlists
from kindred.operators.graph.paths import HubPolicy, TwoHopGraph
from tests import brute_force, samples
from tests.failures import LARGE_INPUT_CONF, configured
from tests.support import rows, shuffled_megabytes

AGGRESSIVE_HUB_POLICY = HubPolicy(
    min_size=8, stand_out=0, min_pairs=0, min_share=0, cohort_cost=0
)
parametrize_hub_policies = pytest.mark.parametrize(
    "policy", [HubPolicy(), AGGRESSIVE_HUB_POLICY], ids=["no hubs", "hubs"]
)
SIX_USER_LISTS = [
    (1, [2, 3, 4]),
    (2, [1, 3, 6]),
    (3, [1, 2, 6]),
    (4, [1, 5]),
    (5, [4]),
    (6, [2, 3]),
]


@pytest.mark.parametrize(
    ("lists", "expected"),
    [
        pytest.param(
            SIX_USER_LISTS,
            {1: [6, 5], 2: [4], 3: [4], 4: [2, 3], 5: [1], 6: [1]},
            id="count before id",
        ),
        pytest.param(
            [(1, [2, 3]), (4, [2, 3])],
            {1: [], 2: [3], 3: [2], 4: []},
            id="one-way lists",
        ),
        pytest.param(
            [(1, [2, 3]), (3, [2])],
            {1: [], 2: [], 3: []},
            id="one-way link excludes both",
        ),
        pytest.param(
            [(1, [2]), (1, [3])],
            {1: [], 2: [], 3: []},
            id="rows of an owner stay apart",
        ),
        pytest.param([(1, [1, 2, 3])], {1: [], 2: [3], 3: [2]}, id="self-listing"),
        pytest.param([(7, []), (8, None)], {7: [], 8: []}, id="no friends"),
        pytest.param([], {}, id="no lists"),
    ],
)
def test_recommendations_on_small_graphs(spark, lists, expected):
    assert (
        dict(ranking.recommend_friends(samples.friend_lists(spark, lists)).collect())
        == expected
    )


def test_top_ten_breaks_ties_by_numeric_id(spark):
    actual = dict(
        ranking.recommend_friends(
            samples.friend_lists(spark, [(0, list(range(1, 13)))])
        ).collect()
    )
    assert (actual[0], actual[1], actual[12]) == (
        [],
        list(range(2, 12)),
        list(range(1, 11)),
    )


def test_pair_scores_are_zero_for_friends_and_count_duplicate_entries(spark):
    scores = rows(
        pairs.pair_scores(samples.friend_lists(spark, [(1, [2, 2, 3, 4]), (4, [3])]))
    )
    assert scores == [
        (1, 1, 0),
        (1, 2, 0),
        (1, 3, 0),
        (1, 4, 0),
        (2, 3, 2),
        (2, 4, 2),
        (3, 4, 0),
        (4, 4, 0),
    ]


@settings(max_examples=6, deadline=None, derandomize=True)
@given(
    st.lists(
        st.tuples(
            st.integers(-2, 9), st.none() | st.lists(st.none() | st.integers(-2, 9))
        ),
        min_size=3,
    )
)
def test_ranking_from_precomputed_scores_matches_direct_ranking(spark, lists):
    lists_df = samples.friend_lists(spark, lists)
    scores_df = pairs.pair_scores(lists_df)
    ranked_df = ranking.top_candidates(pairs.friend_candidates(scores_df), 3)
    actual = rows(
        ranking.recommendation_lists(ranked_df, pairs.get_scored_users(scores_df))
    )
    expected_by_user = brute_force.recommendations(lists, 3)
    assert actual == sorted(
        (user, expected_by_user.get(user, []))
        for user in brute_force.get_user_ids(lists)
    )
    assert actual == rows(ranking.recommend_friends(lists_df, 3))


@pytest.mark.parametrize("rank", [ranking.rank_by_jaccard, ranking.rank_by_adamic_adar])
def test_weighted_rankings_shuffle_list_blocks_instead_of_pairs(spark, rank):
    num_members = 1200
    graph = TwoHopGraph.from_links(
        links.distinct_links(
            samples.friend_lists(spark, [(-1, list(range(num_members)))])
        )
    )
    with configured(spark, LARGE_INPUT_CONF), shuffled_megabytes(spark) as shuffle_mb:
        actual = rows(rank(graph, 1))
    assert [row[:3] for row in actual] == [
        (user, 1, int(user == 0)) for user in range(num_members)
    ]
    assert shuffle_mb[0] * 1e6 < 3 * math.comb(num_members, 2)


def test_ranks_billion_pair_list_without_materializing_pairs(spark):
    lists_df = samples.friend_lists(
        spark, [(-1, list(range(50_000))), (-2, [40_000, 49_999]), (1, [0, 2])]
    )
    result_df = ranking.recommend_friends(lists_df, 3).filter(
        "user_id IN (-1, 0, 1, 9, 40000)"
    )
    assert dict(result_df.collect()) == {
        -1: [],
        0: [2, 3, 4],
        1: [3, 4, 5],
        9: [0, 1, 2],
        40_000: [49_999, 0, 1],
    }


def test_shortlists_grow_when_many_users_are_friends_with_first_hub_members(spark):
    follower_lists = [(user, list(range(40))) for user in range(100, 20_000)]
    result_df = ranking.recommend_friends(
        samples.friend_lists(spark, [(-1, list(range(20_000))), *follower_lists]), 2
    )
    assert dict(result_df.filter("user_id IN (0, 41, 100)").collect()) == {
        0: [1, 2],
        41: [0, 1],
        100: [40, 41],
    }


def test_randomly_overlapping_long_lists_are_expanded_but_huge_list_becomes_hub(spark):
    lists = samples.generate_overlapping_lists(52, 1100, 6000)
    assert TwoHopGraph.from_lists(samples.friend_lists(spark, lists)).hubs is None
    hubs_df = TwoHopGraph.from_lists(
        samples.friend_lists(spark, [*lists, (-99, list(range(50_000)))])
    ).hubs
    hub_sizes = [
        size for size, _ in rows(hubs_df.select("list_size", "hub").distinct())
    ]
    assert hub_sizes[-1] == 50_000
    assert len(hub_sizes) < 15


@pytest.mark.parametrize("source", ["lists", "links"])
def test_ranking_when_only_some_equal_length_lists_are_hubs(spark, source):
    lists = samples.generate_overlapping_lists(10, 30, 70)
    policy = replace(AGGRESSIVE_HUB_POLICY, cohort_cost=10)
    lists_df = samples.friend_lists(spark, lists)
    if source == "lists":
        graph = TwoHopGraph.from_lists(lists_df, policy)
    else:
        graph = TwoHopGraph.from_links(links.distinct_links(lists_df), policy)
    assert 1 < graph.hubs.select("hub").distinct().count() < len(lists)
    assert rows(ranking.rank_by_mutual_friends(graph, 4)) == brute_force.rank_top_n(
        brute_force.candidate_scores(lists), 4
    )


def test_ranking_when_cohorts_per_pool_exceed_shortlist_size(spark, monkeypatch):
    monkeypatch.setattr(shortlists, "SPARE_PLACES", 1)
    lists = samples.generate_overlapping_lists(7, 80, 160)
    graph = TwoHopGraph.from_lists(
        samples.friend_lists(spark, lists), AGGRESSIVE_HUB_POLICY
    )
    assert rows(ranking.rank_by_mutual_friends(graph, 2)) == brute_force.rank_top_n(
        brute_force.candidate_scores(lists), 2
    )


def test_only_expensive_outlier_lists_become_hubs():
    def get_hub_threshold(*size_buckets):
        return HubPolicy().threshold(
            [Row(above=size, lists=n, pairs=n * size**2) for size, n in size_buckets]
        )

    assert get_hub_threshold((8, 10**6), (1024, 3)) is None
    assert get_hub_threshold((8, 10**6), (1024, 3), (2**20, 1)) == 1024
    assert get_hub_threshold((1024, 10**6), (2**24, 1)) == 2**24
    assert get_hub_threshold((8, 10**12), (1024, 3), (2**20, 1)) == 2**20
    assert get_hub_threshold((1024, 10**6)) is None
    assert get_hub_threshold() is None


def test_partition_count_scales_with_path_count(spark, monkeypatch):
    monkeypatch.setattr(contenders, "TASK_PATHS", 1000)
    graph = TwoHopGraph.from_links(
        links.distinct_links(samples.friend_lists(spark, [(-1, list(range(250)))]))
    )
    ranked_df = ranking.rank_by_mutual_friends(graph, 1)
    assert ranked_df.rdd.getNumPartitions() >= 250 * 249 // 1000
    assert rows(ranked_df) == [(user, 1, int(user == 0), 1) for user in range(250)]
