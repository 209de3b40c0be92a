"""Test that merging events into stored tables is idempotent and independent of arrival order."""

import numpy as np
import pytest
from kindred.jobs.point_store import PointStore
from tests import samples
from tests.samples import at_hour
from tests.support import rows

FRIEND_LISTS = samples.generate_dirty_lists(30, long_lists=(20,))


def test_merge_applies_latest_valid_event_per_point(spark, tmp_path):
    def make_events(*changes):
        return samples.point_events(
            spark, [(*change, at_hour(hour), at_hour(9)) for *change, hour in changes]
        )

    store = PointStore(spark, str(tmp_path), np.array([[0], [10]]))
    store.load(samples.points(spark, [[1], [2], [3], [4]]))
    newer_batch = make_events(
        (1, 0, "delete", [5.0], 5),
        (2, 1, "upsert", [8.0], 5),
        (3, 1, "upsert", [9.0, np.nan], 5),
        (4, 2, "upsert", [np.nan], 5),
        (5, 3, "delete", None, None),
        (6, 3, "touch", None, 5),
    )
    late_batch = make_events(
        (7, 0, "upsert", [1.0], 4),
        (8, 1, "delete", None, 4),
        (9, 7, "upsert", [12.0], 4),
    )
    for batch in (newer_batch, late_batch, newer_batch):
        store.merge(batch)
    assert rows(store.labels()) == [
        (1, 3, 1, 1),
        (2, None, 0, 9),
        (3, None, 0, 16),
        (7, 9, 1, 4),
    ]
    assert rows(store.quarantine.read().select("event_id", "reason")) == [
        (4, "bad_value"),
        (5, "undated"),
        (6, "unknown_action"),
    ]
