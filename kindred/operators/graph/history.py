"""Point-in-time queries on the friend graph, as of each event."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from kindred.operators.graph.intersections import join_common_items
from kindred.operators.graph.links import to_canonical_pairs, distinct_links
from kindred.operators.intervals import join_overlapping, merge_periods
from kindred.plans.scratch import ScratchScope, materialize, measured
from kindred.plans.skew import HotKeys, SlicedOrder, grid_join, with_preceding_aggregate

LINK_KEYS = ["user_id", "friend_id"]
PAIR_KEYS = ["user_a", "user_b"]


def build_link_periods(lists: DataFrame, events: DataFrame) -> DataFrame:
    """Return link validity periods as ``(user_id, friend_id, since, until)``, excluding ``since``, including ``until``.

    A null ``since`` means that the link is in ``lists``, and a null ``until`` that it is still active.
    ``events`` must already be validated; timestamp ties are resolved by the highest ``event_id``.
    """
    changes = (
        events.filter("user_id != friend_id")
        .groupBy(*LINK_KEYS, expr("event_ts AS since"))
        .agg(expr("max_by(action = 'add', event_id) AS linked"))
    )
    timeline = changes.unionByName(
        distinct_links(lists).selectExpr("*", "true AS linked"),
        allowMissingColumns=True,
    )
    descending_order = SlicedOrder(
        "since DESC NULLS LAST", f"-{_hour_bucket_expr('since')}"
    )
    with_end_times = with_preceding_aggregate(
        timeline,
        LINK_KEYS,
        descending_order,
        "min",
        "since",
        HotKeys.find(events, LINK_KEYS),
    )
    return with_end_times.filter("linked").selectExpr(
        *LINK_KEYS, "since", "preceding AS until"
    )


def build_reciprocal_periods(lists: DataFrame, events: DataFrame) -> DataFrame:
    """Return ``(user_a, user_b, since, until)`` for each continuous period in which two users listed each other.

    ``user_a`` is the lower id. See :func:`build_link_periods` for period bounds and the requirements on ``events``.
    """
    with ScratchScope(lists.sparkSession) as scope:
        periods = measured(build_link_periods(lists, events))
        a_to_b = periods.filter("user_id < friend_id").withColumnsRenamed(
            dict(zip(LINK_KEYS, PAIR_KEYS))
        )
        b_to_a = periods.filter("user_id > friend_id").withColumnsRenamed(
            dict(zip(LINK_KEYS, reversed(PAIR_KEYS)))
        )
        return scope.keep(
            merge_periods(
                measured(join_overlapping(a_to_b, b_to_a, PAIR_KEYS)), PAIR_KEYS
            )
        )


def count_mutual_friends_at_add(lists: DataFrame, events: DataFrame) -> DataFrame:
    """Return ``mutual_friends`` and ``already_listed`` as of just before each ``add`` event.

    Each pair's mutual friend count is computed once, as a running total of deltas over time,
    regardless of how many adds the pair has. A frequently changing link would copy all its deltas to
    every pair it affects, so it is resolved with a point-in-time lookup at each add instead.
    """
    periods = materialize(build_link_periods(lists, events))
    # An add closes the previous period, so the link already existed if and only if a period ends at that time.
    period_ends = periods.selectExpr(*LINK_KEYS, "until AS event_ts", "true AS listed")
    adds = (
        events.filter("action = 'add' AND user_id != friend_id")
        .select("event_id", *LINK_KEYS, "event_ts")
        .distinct()
    )
    adds = materialize(
        to_canonical_pairs(adds.join(period_ends, [*LINK_KEYS, "event_ts"], "left"))
    )

    hot_links = HotKeys.from_counts(
        periods.groupBy(*LINK_KEYS).count(), LINK_KEYS, "double(count) * count"
    )
    stable_periods = periods.filter(f"NOT {hot_links.holds(LINK_KEYS)}").selectExpr(
        "*", "true AS calm"
    )
    hot_placeholders = (
        periods.filter(hot_links.holds(LINK_KEYS))
        .selectExpr(*LINK_KEYS, "false AS calm")
        .distinct()
    )
    user_items = stable_periods.unionByName(
        hot_placeholders, allowMissingColumns=True
    ).selectExpr("friend_id AS user_id", "user_id AS item", "since", "until", "calm")
    common_items = join_common_items(adds.select(*PAIR_KEYS).distinct(), user_items)
    overlaps = (
        common_items.filter("calm AND other_calm")
        .selectExpr(
            *PAIR_KEYS,
            "greatest(since, other_since) AS since",
            "least(until, other_until) AS until",
        )
        .filter("coalesce(since < until, true)")
    )
    lookup_counts = adds.selectExpr(*PAIR_KEYS, "event_ts", "0 AS seen")
    if hot_links:
        list_owners = materialize(
            common_items.filter("NOT (calm AND other_calm)")
            .select(*PAIR_KEYS, "item")
            .distinct()
        )
        lookup_counts = lookup_counts.unionByName(
            _find_mutual_friends_at_add(list_owners, adds, periods).selectExpr(
                "*", "1 AS seen"
            )
        )

    timeline = materialize(
        _periods_to_deltas(overlaps, PAIR_KEYS)
        .unionByName(lookup_counts, allowMissingColumns=True)
        .groupBy(*PAIR_KEYS, "event_ts")
        .agg(expr("sum(step) AS step"), expr("sum(seen) AS seen"))
    )
    return adds.join(
        _with_running_total(timeline, PAIR_KEYS), [*PAIR_KEYS, "event_ts"], "left"
    ).selectExpr(
        "event_id",
        "coalesce(preceding, 0) + seen AS mutual_friends",
        "listed IS NOT NULL AS already_listed",
    )


def _find_mutual_friends_at_add(
    list_owners: DataFrame, adds: DataFrame, periods: DataFrame
) -> DataFrame:
    """Return one ``(user_a, user_b, event_ts)`` row for each of a pair's ``list_owners`` who lists both at an add."""
    owner_adds = grid_join(
        list_owners, adds.select(*PAIR_KEYS, "event_ts").distinct(), PAIR_KEYS
    )
    lookups = owner_adds.selectExpr(
        *PAIR_KEYS,
        "event_ts",
        "item AS user_id",
        "explode(array(user_a, user_b)) AS friend_id",
    )
    link_states = _with_running_total(
        lookups.unionByName(
            _periods_to_deltas(periods, LINK_KEYS), allowMissingColumns=True
        ),
        LINK_KEYS,
    )
    active_counts = (
        link_states.filter("step IS NULL AND preceding = 1")
        .groupBy(*PAIR_KEYS, "event_ts", "user_id")
        .count()
    )
    return active_counts.filter("count = 2").select(*PAIR_KEYS, "event_ts")


def _periods_to_deltas(periods: DataFrame, key_cols: list[str]) -> DataFrame:
    """Convert each period to ``(event_ts, step)`` deltas: +1 at its start and -1 at its end, if it has one."""
    return periods.selectExpr(
        *key_cols,
        "stack(2, since, 1, until, IF(until IS NULL, 0, -1)) AS (event_ts, step)",
    )


def _with_running_total(deltas: DataFrame, key_cols: list[str]) -> DataFrame:
    """Add ``preceding``, the sum of earlier ``step`` values per key. Null steps sort first within a timestamp."""
    ascending_order = SlicedOrder(
        "event_ts NULLS FIRST, step NULLS FIRST", _hour_bucket_expr("event_ts")
    )
    return with_preceding_aggregate(
        deltas, key_cols, ascending_order, "sum", "step", HotKeys.find(deltas, key_cols)
    )


def _hour_bucket_expr(timestamp_col: str) -> str:
    """Return SQL for a timestamp's hours since the epoch. Null maps to a bucket before all others."""
    return f"coalesce(timestampdiff(HOUR, TIMESTAMP_NTZ '1970-01-01', {timestamp_col}), -{1 << 40}L)"
