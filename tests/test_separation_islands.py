"""Test that the connected components search skips the main component, which has already been traversed."""

import pytest

from kindred.operators.graph import separation
from tests import samples
from tests.support import rows


def test_component_search_runs_only_on_users_outside_main_component(spark, monkeypatch):
    original_find_components = separation.find_components
    searched_users = []

    def spy_find_components(df):
        searched_users.extend(user for (user,) in rows(df.select("user_id")))
        return original_find_components(df)

    monkeypatch.setattr(separation, "find_components", spy_find_components)
    lists_df = samples.friend_lists(
        spark, [(0, [1, 2, 3, 4]), (10, [11]), (12, [11]), (20, None)]
    )
    actual = rows(separation.estimate_separation(lists_df, landmarks=64))
    expected_leaves = [(leaf, 1, pytest.approx(7 / 4)) for leaf in range(1, 5)]
    assert actual == [
        (0, 4, 1.0),
        *expected_leaves,
        (10, 1, 1.5),
        (11, 2, 1.0),
        (12, 1, 1.5),
        (20, 0, None),
    ]
    assert searched_users == [10, 11, 12, 20]
