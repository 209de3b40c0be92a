"""Small made-up inputs, with the flaws that real ones have."""

import random
from datetime import datetime, timedelta

import numpy as np

from kindred.sources.tables import SCHEMAS, create_small_dataframe

START_TIME = datetime(2025, 3, 3)


def friend_lists(spark, lists):
    return create_small_dataframe(spark, lists, SCHEMAS["friend_lists"])


def friend_events(spark, events):
    return create_small_dataframe(spark, events, SCHEMAS["friend_events"])


def point_events(spark, events):
    return create_small_dataframe(spark, events, SCHEMAS["point_events"])


def points(spark, vectors):
    """Points with their position as ``point_id``."""
    rows = [(at, [float(x) for x in vector]) for at, vector in enumerate(vectors)]
    return create_small_dataframe(
        spark, rows, "point_id BIGINT, features ARRAY<DOUBLE>"
    )


def at_hour(hour):
    return None if hour is None else START_TIME + timedelta(hours=hour)


def generate_dirty_lists(seed, n_users=70, long_lists=(50, 35, 24, 18)):
    """Short lists and a few long, overlapping ones, with repeats, nulls, copies and extreme ids."""
    rng = random.Random(seed)
    ids = [-(2**63), -5, 0, 2**40, 2**63 - 1, *range(1, n_users - 4)]
    lists = [
        (user, rng.choices([*ids, None, 7, 7, 7, 7], k=rng.randrange(8)))
        for user in ids
        if rng.random() < 0.9
    ]
    lists += [
        (rng.choice(ids), rng.sample(ids, size) + rng.choices(ids, k=3) + [None])
        for size in long_lists
    ]
    lists += [
        lists[3],
        lists[-1],
        (900, lists[-2][1]),
        (901, None),
        (902, []),
        (903, [903]),
        (904, [905, 905]),
    ]
    return [*lists, (906, [None, None]), (5, [5, 6, 8])]


def generate_overlapping_lists(count, length, n_users):
    """Lists of one length, drawn at random from the same users, whose owners are in no list."""
    rng = random.Random(0)
    return [
        (-owner, rng.sample(range(n_users), length)) for owner in range(1, count + 1)
    ]


def generate_dirty_friend_events(seed, users, count):
    """Events with ties in time, redeliveries, missing fields, unknown actions and one restless link."""
    rng = random.Random(seed)
    events = []
    for event_id in range(count):
        link = (
            (users[0], users[1])
            if rng.random() < 0.2
            else (rng.choice(users), rng.choice([*users, None]))
        )
        action = rng.choices(["add", "remove", "ADD", None], [12, 6, 1, 1])[0]
        events.append(
            (
                event_id,
                *link,
                action,
                at_hour(rng.choice([*np.arange(0, 9, 0.25), None])),
                at_hour(9),
            )
        )
    events += rng.sample(events, count // 10)
    rng.shuffle(events)
    return events


def generate_blobs(seed, size, dims=4, centres=5, spread=1.0):
    """Points around some centres, with copies of one point, zero vectors and an outlier."""
    rng = np.random.default_rng(seed)
    vectors = rng.normal(0, 8, (centres, dims))[
        rng.integers(centres, size=size)
    ] + rng.normal(0, spread, (size, dims))
    vectors[-size // 10 :] = vectors[0]
    vectors[20:23] = 0
    vectors[23] = 90
    return vectors


def generate_clique_ring(count, size):
    """A ring of circles with scattered ids. All of a circle list each other, and its first member the next circle's."""
    ids = random.Random(0).sample(range(10**7), count * size)
    groups = [ids[at::count] for at in range(count)]
    bridges = [(group[0], [groups[at - 1][0]]) for at, group in enumerate(groups)]
    return [(user, group) for group in groups for user in group] + bridges
