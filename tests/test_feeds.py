"""Feeds against a comparison of every reader with every document of their friends."""

from collections import defaultdict

import numpy as np
import pytest
from kindred.operators.clustering import neighbours
from kindred.operators.feeds import build_friend_feeds
from kindred.queries import inputs
from kindred.sources.tables import create_small_dataframe
from tests import brute_force, samples
from tests.support import rows

POST_SCHEMA = "point_id BIGINT, user_id BIGINT, features ARRAY<DOUBLE>"


def check_feed_rows(found, lists, posts, n):
    """Check what must hold of every feed, and give ``(eligible documents, among the n nearest)`` per row."""
    by_author = defaultdict(dict)
    feeds = defaultdict(list)
    sets = brute_force.build_friend_sets(lists)
    judged = []
    for point, author, vector in posts:
        if author is not None:
            by_author[author][point] = np.array(vector)
    for user, *row in rows(found):
        feeds[user].append(row)
    assert feeds.keys() <= by_author.keys()
    for user, own in by_author.items():
        eligible = {
            (point, friend): x
            for friend in sets[user]
            for point, x in by_author.get(friend, {}).items()
        }
        profile, feed = np.mean(list(own.values()), axis=0), feeds[user]
        exact = (
            (np.reshape(list(eligible.values()), (-1, len(profile))) - profile) ** 2
        ).sum(axis=1)
        distance_of = dict(zip(eligible, exact))
        assert [rank for rank, *_ in feed] == list(range(1, min(n, len(eligible)) + 1))
        order = [(distance, point) for _, point, _, distance in feed]
        assert order == sorted(set(order))
        for _, point, author, distance in feed:
            assert abs(distance - distance_of[point, author]) <= 1e-9 * (1 + distance)
            judged.append(
                (len(eligible), (exact < distance * (1 - 1e-9) - 1e-12).sum() < n)
            )
    return judged


def test_prolific_authors_are_searched_through_levels_of_cells(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "FLAT_POINTS", 100)
    monkeypatch.setattr(neighbours, "CELL_POINTS", 16)
    monkeypatch.setattr(neighbours, "MEASURED_POINTS", 100)
    readers = range(10, 310)
    authors = [1] * 2500 + [2] * 300 + [3] * 80 + [None] * 20 + list(readers)
    vectors = np.random.default_rng(0).permutation(
        samples.generate_blobs(33, len(authors))
    )
    posts = [
        (point, author, vector.tolist())
        for point, (author, vector) in enumerate(zip(authors, vectors))
    ]
    posts += [(-point, 4, [1.0] * 4) for point in range(1, 201)]
    lists = [
        (user, [1 + user % 4, 1 + user % 3, user, user + 1, user + 1, None])
        for user in readers
    ] + [(1, [4])]
    found = build_friend_feeds(
        samples.friend_lists(spark, lists),
        create_small_dataframe(spark, posts, POST_SCHEMA),
        5,
        4,
    )
    assert (
        np.mean([right for _, right in check_feed_rows(found, lists, posts, 5)]) >= 0.93
    )


def test_many_easy_authors_do_not_narrow_the_search_of_a_hard_one(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "FLAT_POINTS", 200)
    monkeypatch.setattr(neighbours, "CELL_POINTS", 32)
    rng, dims = np.random.default_rng(1), 30
    easy = [*range(40)] * 210 + [*range(100, 300)]
    hard = [40] * 2500 + [*range(300, 400)]
    vectors = [
        *rng.normal(size=(len(easy), 1)) * np.eye(dims)[0],
        *rng.normal(size=(len(hard), dims)),
    ]
    posts = [
        (point, author, vector.tolist())
        for point, (author, vector) in enumerate(zip(easy + hard, vectors))
    ]
    lists = [
        (user, list(range(40)) if user < 300 else [40]) for user in range(100, 400)
    ]
    found = build_friend_feeds(
        samples.friend_lists(spark, lists),
        create_small_dataframe(spark, posts, POST_SCHEMA),
        10,
        dims,
    )
    judged = check_feed_rows(found, lists, posts, 10)
    for eligible in (40 * 210, 2500):
        assert np.mean([right for size, right in judged if size == eligible]) >= 0.95


def test_a_recall_that_cannot_be_reached_is_refused(spark):
    with pytest.raises(ValueError):
        build_friend_feeds(
            samples.friend_lists(spark, []),
            create_small_dataframe(spark, [], POST_SCHEMA),
            recall=1.1,
        )
