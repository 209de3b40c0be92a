"""Test sessions, returns, trailing counts and audiences against reference results for normal and skewed keys."""

import random
from datetime import timedelta
from itertools import accumulate, combinations

import pytest

from kindred.operators import activity, audiences, timelines
from kindred.sources.tables import create_small_dataframe
from tests import event_rules, samples
from tests.failures import configured
from tests.samples import at_hour
from tests.support import rows

HOUR = timedelta(hours=1)
EVENTS = samples.generate_dirty_friend_events(50, [7, 1, 2, 3, 4, -5, 2**40], 500)
EVENTS += samples.generate_dirty_friend_events(51, [1, 7, *range(10, 70)], 900)
EVENTS = list({event[0]: event for event in reversed(EVENTS)}.values()) + EVENTS[:40]


@pytest.fixture(autouse=True)
def slices_of_several_instants(monkeypatch):
    monkeypatch.setattr(timelines, "SLICE_BITS", 32)


def test_sessionization_matches_reference(spark):
    assert rows(
        activity.sessionize_events(samples.friend_events(spark, EVENTS))
    ) == event_rules.expected_sessions(EVENTS, HOUR / 2)


@pytest.mark.parametrize("threshold", [1, 3])
def test_burst_detection_when_half_life_count_exceeds_double_exponent_range(
    spark, threshold
):
    rng = random.Random(53)
    gaps_by_user = {7: [0, 0, 0.01, 1, 3, 4], 8: [0, 0, 0.5, 4, 4.001, 900]}
    add_times = [
        (user, hour)
        for user, gaps in gaps_by_user.items()
        for hour in accumulate(rng.choices(gaps, k=1500))
    ]
    events = [
        (-1 - i, user, 1, "add", None, at_hour(hour))
        for i, (user, hour) in enumerate(add_times)
    ]
    events += events[:200] + EVENTS
    expected = event_rules.expected_burst_alerts(events, threshold, HOUR, 4 * HOUR)
    actual = rows(
        activity.detect_add_bursts(
            samples.friend_events(spark, events), threshold, HOUR, 4 * HOUR
        )
    )
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert [row[2] for row in actual] == pytest.approx(
        [row[2] for row in expected], rel=1e-12
    )


def test_results_are_unaffected_by_dst_in_session_time_zone(spark):
    # In New York, daylight saving time skips the hour after 2:00 on the seventh day.
    hours = [1.75, 2.25, 2.75, 3.5]
    events = [
        (event_id, 1, 2, "add", at_hour(6 * 24 + hour), at_hour(200))
        for event_id, hour in enumerate(hours)
    ]
    with configured(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        events_df = samples.friend_events(spark, events)
        assert rows(
            activity.sessionize_events(events_df)
        ) == event_rules.expected_sessions(events, HOUR / 2)
        assert rows(
            activity.trailing_activity(events_df, HOUR)
        ) == event_rules.expected_trailing_counts(events, HOUR)


def test_overlap_estimates_are_within_tolerance_when_audiences_exceed_sketch_capacity(
    spark,
):
    num_users, divisors = 3_000_000, [2, 3, 10, 1000]
    authors_sql = ", ".join(
        f"IF(id % {divisor} = 0, -{divisor}L, NULL)" for divisor in divisors * 2
    )
    lists_df = spark.range(num_users).selectExpr(
        "id AS user_id", f"array({authors_sql}) AS friends"
    )
    assignments_df = create_small_dataframe(
        spark,
        [(-n, cluster_id) for cluster_id, n in enumerate(divisors)],
        "user_id BIGINT, cluster_id INT",
    )
    actual = rows(
        audiences.estimate_audience_overlaps(
            audiences.build_audience_sketches(lists_df, assignments_df, k=5)
        )
    )
    members = [set(range(0, num_users, divisor)) for divisor in divisors] + [set()]
    assert [row[:2] for row in actual] == list(combinations(range(5), 2))
    for a, b, estimated_intersection, estimated_union in actual:
        exact_intersection = len(members[a] & members[b])
        exact_union = len(members[a] | members[b])
        assert abs(estimated_union - exact_union) <= 0.01 * exact_union
        assert abs(estimated_intersection - exact_intersection) <= max(
            0.03 * exact_intersection, 0.003 * exact_union
        )
