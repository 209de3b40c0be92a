"""Friend-list activity over time: sessionization, reciprocated adds, burst detection and trailing counts."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, struct

from kindred.functions.times import from_micros, interval, micros, micros_in
from kindred.operators.timelines import (
    with_decayed_count,
    with_totals_as_of,
    with_trailing_counts,
)
from kindred.plans.scratch import ScratchScope, measured
from kindred.plans.skew import HotKeys
from kindred.sources.events import validate_friend_events

SESSION_GAP = timedelta(minutes=30)
WEEK = timedelta(hours=168)
# Burst threshold on the decayed add count, the count's half-life, and the idle timeout after which it resets.
BURST_LEVEL = 3.0
HALF_LIFE = timedelta(hours=6)
IDLE = timedelta(hours=72)

ADD = ["event_id", "user_id", "friend_id", "event_ts"]


def trailing_activity(
    events: DataFrame, window_duration: timedelta = WEEK
) -> DataFrame:
    """For each valid event, count the adds and removes its user made and its friend received in a trailing window.

    Redelivered events are deduplicated.
    """
    with ScratchScope(events.sparkSession) as scope:
        counts_df = _distinct_valid_events(events)
        for key, direction in (("user_id", "made"), ("friend_id", "received")):
            conditions = {
                f"{action}s_{direction}": f"action = '{action}'"
                for action in ("add", "remove")
            }
            counts_df = with_trailing_counts(
                measured(counts_df), [key], "event_ts", window_duration, **conditions
            )
        return scope.keep(counts_df.drop("action", "event_ts"))


def detect_add_bursts(
    events: DataFrame,
    threshold: float = BURST_LEVEL,
    half_life: timedelta = HALF_LIFE,
    idle_timeout: timedelta = IDLE,
) -> DataFrame:
    """Return ``(event_id, user_id, level)`` for each add at which the user's decayed count is at least ``threshold``.

    Adds are ordered by ``received_ts`` regardless of log order. Self-adds are excluded and redelivered adds
    are deduplicated. See ``timelines.with_decayed_count`` for how ``level`` is computed.
    """
    with ScratchScope(events.sparkSession) as scope:
        adds = events.filter("action = 'add' AND friend_id != user_id").select(
            "event_id", "user_id", "received_ts"
        )
        levels = with_decayed_count(
            measured(adds.distinct()),
            ["user_id"],
            "received_ts",
            "event_id",
            half_life,
            idle_timeout,
        )
        return scope.keep(
            levels.filter(reaches_threshold(threshold)).drop("received_ts")
        )


def reaches_threshold(threshold: float) -> Column:
    """Check whether ``level`` reaches ``threshold``, rounding so floating-point error cannot decide an exact tie."""
    return F.round("level", 12) >= float(threshold)


def sessionize_events(events: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Group valid events at most ``gap`` apart into ``(user_id, session_start, session_end, n_adds, n_removes)``."""
    return merge_sessions(to_single_event_sessions(_distinct_valid_events(events)), gap)


def to_single_event_sessions(valid_events: DataFrame) -> DataFrame:
    """Convert each valid event into a single-event session."""
    return valid_events.selectExpr(
        "user_id",
        "event_ts AS session_start",
        "event_ts AS session_end",
        "bigint(action = 'add') AS n_adds",
        "bigint(action = 'remove') AS n_removes",
    )


def merge_sessions(sessions: DataFrame, gap: timedelta) -> DataFrame:
    """Merge each user's sessions that overlap or are at most ``gap`` apart. Input sessions must not share events.

    Sessions that start in the same ``gap``-sized time bucket are pre-aggregated before the shuffle, so even
    the most active user has at most one row per bucket to sort.
    """
    if gap <= timedelta(0):
        raise ValueError(f"gap must be positive, got {gap}")
    agg_functions = {
        "session_start": "min",
        "session_end": "max",
        "n_adds": "sum",
        "n_removes": "sum",
    }
    agg_exprs = [
        expr(f"{function}({name}) AS {name}")
        for name, function in agg_functions.items()
    ]
    start_micros = micros("session_start")
    window_prefix = "OVER (PARTITION BY user_id ORDER BY session_start"
    max_previous_end = f"max(session_end) {window_prefix} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    return (
        sessions.groupBy(
            "user_id",
            expr(
                f"{start_micros} - pmod({start_micros}, {micros_in(gap)}L) AS stretch"
            ),
        )
        .agg(*agg_exprs)
        .selectExpr(
            "*", f"session_start - {max_previous_end} > {interval(gap)} AS opens"
        )
        .selectExpr("*", f"count_if(opens) {window_prefix}) AS session")
        .groupBy("user_id", "session")
        .agg(*agg_exprs)
        .drop("session")
    )


def track_reciprocated_adds(events: DataFrame, horizon: timedelta = WEEK) -> DataFrame:
    """Return the status of each add as of the latest ``received_ts``; see :func:`with_reciprocation_status`."""
    with ScratchScope(events.sparkSession) as scope:
        as_of_micros = events.agg(F.max(expr(micros("received_ts")))).first()[0]
        return scope.keep(
            with_reciprocation_status(
                match_reverse_adds(
                    measured(select_timestamped_adds(events).distinct()), horizon
                ),
                as_of_micros,
                horizon,
            )
        )


def select_timestamped_adds(events: DataFrame, *extra_columns: str) -> DataFrame:
    """Select ``ADD`` and ``extra_columns`` from adds with a non-null ``event_ts``, excluding self-adds."""
    return events.filter(
        "action = 'add' AND friend_id != user_id AND event_ts IS NOT NULL"
    ).select(*ADD, *extra_columns)


def with_reciprocation(
    adds: DataFrame, next_add: str, previous_add: str, horizon: timedelta
) -> DataFrame:
    """Return ``ADD``, ``returned_by`` and ``is_reply``, derived from the next and previous reverse adds.

    ``next_add`` and ``previous_add`` are SQL expressions for structs of ``event_ts`` and ``event_id``. They count
    only within ``horizon`` after and before the add, respectively.
    """
    is_reciprocated = f"{next_add}.event_ts - event_ts BETWEEN INTERVAL 0 SECONDS AND {interval(horizon)}"
    is_reply = f"event_ts - {previous_add}.event_ts BETWEEN INTERVAL 1 MICROSECOND AND {interval(horizon)}"
    return adds.selectExpr(
        *ADD,
        f"IF({is_reciprocated}, {next_add}, NULL) AS returned_by",
        f"({is_reply}) IS TRUE AS is_reply",
    )


def match_reverse_adds(adds: DataFrame, horizon: timedelta) -> DataFrame:
    """Match deduplicated ``adds`` to their next and previous reverse adds; see :func:`with_reciprocation`.

    Uses two as-of joins, so users who add each other repeatedly do not cause a many-to-many row explosion.
    """
    join_keys = ["user_id", "friend_id"]
    reverse_adds = adds.selectExpr(
        "friend_id AS user_id", "user_id AS friend_id", "event_id", "event_ts"
    )
    hot_keys = HotKeys.find(adds.unionByName(reverse_adds), join_keys)
    event_micros = expr(micros("event_ts"))

    def build_lookup(time_col: Column, name: str) -> DataFrame:
        return reverse_adds.select(
            *join_keys, time_col.alias("at"), struct("event_ts", "event_id").alias(name)
        )

    # Negating the timestamps turns the backward as-of join into a forward one.
    forward_df = with_totals_as_of(
        adds.withColumn("at", -event_micros),
        build_lookup(-event_micros, "later"),
        join_keys,
        "min",
        hot_keys,
    )
    forward_df = measured(forward_df) if hot_keys else forward_df
    matched_df = with_totals_as_of(
        forward_df.withColumn("at", event_micros - 1),
        build_lookup(event_micros, "earlier"),
        join_keys,
        "max",
        hot_keys,
    )
    return with_reciprocation(matched_df, "later", "earlier", horizon)


def with_reciprocation_status(
    matched_adds: DataFrame, as_of_micros: int | None, horizon: timedelta
) -> DataFrame:
    """Return ``(event_id, user_id, friend_id, return_event_id, status)`` as of ``as_of_micros``.

    An add is ``returned`` by the first reverse add within ``horizon``, with ties broken by lowest id. Otherwise
    it is a ``reply`` if a reverse add preceded it within ``horizon``, ``expired`` if ``horizon`` has passed,
    or else ``pending``.
    """
    status = f"""CASE WHEN returned_by IS NOT NULL THEN 'returned' WHEN is_reply THEN 'reply'
                      WHEN {from_micros(as_of_micros or 0)} - event_ts > {interval(horizon)} THEN 'expired' ELSE 'pending' END"""
    return matched_adds.selectExpr(
        *ADD[:3], "returned_by.event_id AS return_event_id", f"{status} AS status"
    )


def _distinct_valid_events(events: DataFrame) -> DataFrame:
    return validate_friend_events(events).good.select(*ADD, "action").distinct()
