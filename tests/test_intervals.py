"""Joins and merges of periods equal a test of every pair, and compare little more than they return."""

import random
from collections import Counter
from itertools import groupby

import pytest

from kindred.operators import intervals
from kindred.operators.graph.history import build_reciprocal_periods
from kindred.sources.tables import create_small_dataframe
from tests import samples
from tests.samples import at_hour
from tests.support import rows

KEYS = [7] * 12 + [None, *range(8)]
# Periods end on the hours between these two, which stand for all earlier and all later times.
HOURS = range(-1, 62)


def generate_periods(seed, count):
    """Short, long, open, empty and reversed periods, some of them repeated."""
    rng, periods = random.Random(seed), []
    for name in range(count):
        key, since = rng.choice(KEYS), rng.randrange(1, 40)
        until = since + rng.choice([-1, 0, 1, 1, 1, 2, 20])
        periods.append(
            (
                key,
                name,
                *(None if rng.random() < 0.05 else hour for hour in (since, until)),
            )
        )
    return periods + periods[:5]


def make_period_table(spark, periods, name="name"):
    dated = [
        (key, label, at_hour(since), at_hour(until))
        for key, label, since, until in periods
    ]
    return create_small_dataframe(
        spark,
        dated,
        f"key BIGINT, {name} BIGINT, since TIMESTAMP_NTZ, until TIMESTAMP_NTZ",
    )


def period_to_hours(period):
    key, _, since, until = period
    covered = (
        hour
        for hour in HOURS
        if (since is None or since < hour) and (until is None or hour <= until)
    )
    return {(key, hour) for hour in covered if key is not None}


def hours_to_period(hours):
    first, last = min(hours)[1], max(hours)[1]
    return None if first == HOURS[0] else at_hour(first - 1), (
        None if last == HOURS[-1] else at_hour(last)
    )


@pytest.fixture
def small_bins(monkeypatch):
    monkeypatch.setattr(intervals, "BIN_ROWS", 8)


def test_overlapping_periods_meet_once(spark, small_bins):
    left = generate_periods(3, 120)
    right = generate_periods(4, 150)
    found = intervals.join_overlapping(
        make_period_table(spark, left),
        make_period_table(spark, right, "other"),
        ["key"],
    )
    shared = (
        (a, b, period_to_hours(a) & period_to_hours(b)) for a in left for b in right
    )
    expected = [
        (*a[:2], b[1], *hours_to_period(hours)) for a, b, hours in shared if hours
    ]
    assert Counter(map(tuple, found.collect())) == Counter(expected)


def test_a_busy_key_with_a_burst_is_not_compared_all_against_all(spark):
    size, width = 20_000, 10
    events = spark.range(2 * size).selectExpr(
        "7 AS key", f"IF(id < {size}, id, -1) AS at"
    )
    periods = spark.range(size).selectExpr(
        "7 AS key", "IF(id % 2 = 0, id, 0) AS _first", f"_first + {width} AS _last"
    )
    assert intervals._join_on_time_bin(events, periods, ["key"]).count() < size * (
        width + 4 * intervals.BIN_ROWS
    )


def test_a_friendship_lasts_while_both_list_each_other(spark):
    lists = samples.friend_lists(
        spark, [(1, [2, 3, 1]), (2, [1]), (4, [5]), (5, [4, None])]
    )
    changes = [
        (2, 1, "add", 1),
        (1, 2, "remove", 2),
        (1, 2, "add", 5),
        (3, 1, "add", 3),
        (1, 3, "remove", 3),
    ]
    events = [
        (event, *change, at_hour(hour), at_hour(9))
        for event, (*change, hour) in enumerate(changes)
    ]
    expected = [(1, 2, at_hour(5), None), (1, 2, None, at_hour(2)), (4, 5, None, None)]
    assert (
        rows(build_reciprocal_periods(lists, samples.friend_events(spark, events * 2)))
        == expected
    )
