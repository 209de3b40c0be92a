"""Brute-force reference implementations for small inputs."""

from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal
from itertools import permutations

import numpy as np


def entries(friends):
    return [friend for friend in friends or [] if friend is not None]


def get_user_ids(friend_lists):
    return {
        user for owner, friends in friend_lists for user in [owner, *entries(friends)]
    }


def build_friend_sets(friend_lists):
    friend_sets = defaultdict(set)
    for owner, friends in friend_lists:
        friend_sets[owner] |= set(entries(friends)) - {owner}
    return friend_sets


def build_neighbour_sets(friend_lists):
    neighbours = {user: set() for user in get_user_ids(friend_lists)}
    for owner, friends in build_friend_sets(friend_lists).items():
        for friend in friends:
            neighbours[owner].add(friend)
            neighbours[friend].add(owner)
    return neighbours


def candidate_scores(friend_lists, weight=lambda friends: 1):
    """Return the score of each ``(user, candidate)`` pair."""
    friend_lists = list(friend_lists)
    neighbours = build_neighbour_sets(friend_lists)
    scores = Counter()
    for _, friends in friend_lists:
        for user, candidate in permutations(entries(friends), 2):
            if user != candidate and candidate not in neighbours[user]:
                scores[user, candidate] += weight(friends)
    return scores


def rank_top_n(scores, n, key=lambda score: -score):
    """Return ``(user, rank, candidate, score)`` for each user's top ``n`` by ``key``, breaking ties by id."""
    by_user = defaultdict(list)
    for (user, candidate), score in scores.items():
        by_user[user].append((key(score), candidate, score))
    return sorted(
        (user, rank, candidate, score)
        for user, candidates in by_user.items()
        for rank, (_, candidate, score) in enumerate(sorted(candidates)[:n], 1)
    )


def usable(events):
    """Return the valid friend events, deduplicated and sorted oldest first."""
    valid_events = {
        event for event in events if event[3] in ("add", "remove") and None not in event
    }
    return sorted(valid_events, key=lambda event: (event[4], event[0]))


def apply_friend_events(friend_lists, events):
    friend_sets = defaultdict(set)
    for owner, friends in friend_lists:
        friend_sets[owner].update(entries(friends))
    for _, user, friend, action, *_ in usable(events):
        (friend_sets[user].add if action == "add" else friend_sets[user].discard)(
            friend
        )
    return friend_sets


def recommendations(friend_lists, n=10):
    by_user = defaultdict(list)
    for user, _, candidate, _ in rank_top_n(candidate_scores(friend_lists), n):
        by_user[user].append(candidate)
    return dict(by_user)


def pairwise_distances(vectors, centroids, metric="l2"):
    diffs = np.asarray(vectors)[:, None, :] - np.asarray(centroids)[None, :, :]
    return (diffs**2 if metric == "l2" else abs(diffs)).cumsum(axis=2)[:, :, -1]


def round_half_away(value):
    return float(
        Decimal(repr(float(value))).quantize(Decimal("0.00001"), ROUND_HALF_UP)
    )


def run_lloyd(
    vectors, initial_centroids, metric="l2", iterations=20, centroid_fn=np.mean
):
    centroids = np.array(initial_centroids, dtype=float)
    for _ in range(iterations):
        labels = pairwise_distances(vectors, centroids, metric).argmin(axis=1)
        for cluster in set(labels):
            centroids[cluster] = [
                round_half_away(x)
                for x in centroid_fn(vectors[labels == cluster], axis=0)
            ]
    return centroids


def cost(vectors, centroids):
    return pairwise_distances(vectors, centroids).min(axis=1).sum()
