"""Validate and deduplicate friend and point change events, which may be late, duplicated or malformed."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame

from kindred.functions.vectors import DIMS
from kindred.plans.skew import top_n
from kindred.sources.points import check_vectors
from kindred.sources.quarantine import ValidationResult

_FRIEND_EVENT_REJECT_REASON = """
    CASE WHEN action IS NULL OR action NOT IN ('add', 'remove') THEN 'unknown_action'
         WHEN friend_id IS NULL THEN 'no_friend'
         WHEN event_ts IS NULL THEN 'undated' END
"""
_POINT_EVENT_REJECT_REASON = """
    CASE WHEN action IS NULL OR action NOT IN ('upsert', 'delete') THEN 'unknown_action'
         WHEN event_ts IS NULL THEN 'undated' END
"""


def timestamp_literal(timestamp: datetime) -> str:
    """Return a ``TIMESTAMP_NTZ`` SQL literal in UTC, matching how event timestamps are stored."""
    naive_utc = (
        timestamp.astimezone(UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )
    return f"TIMESTAMP_NTZ '{naive_utc.isoformat()}'"


def validate_friend_events(events: DataFrame) -> ValidationResult:
    """Validate that each event has an ``event_ts``, a ``friend_id`` and an action of exactly ``add`` or ``remove``."""
    return _split_by_reject_reason(events, _FRIEND_EVENT_REJECT_REASON)


def validate_point_events(events: DataFrame, dims: int = DIMS) -> ValidationResult:
    """Validate that each event has an ``event_ts`` and is either a ``delete`` or an ``upsert`` with a valid vector."""
    metadata_result = _split_by_reject_reason(events, _POINT_EVENT_REJECT_REASON)
    upsert_result = validate_upserts(metadata_result.good, dims)
    deletes_df = metadata_result.good.filter("action = 'delete'").drop("features")
    return ValidationResult(
        good=upsert_result.good.unionByName(deletes_df, allowMissingColumns=True),
        bad=upsert_result.bad.unionByName(
            metadata_result.bad, allowMissingColumns=True
        ),
    )


def validate_upserts(events: DataFrame, dims: int = DIMS) -> ValidationResult:
    """Split the ``upsert`` events by whether their vector is valid. Timestamps are not checked."""
    return check_vectors(events.filter("action = 'upsert'"), dims)


def get_latest_events(events: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return the latest event per key by ``event_ts``, breaking ties by highest ``event_id``."""
    return top_n(events, key_cols, "event_ts DESC, event_id DESC", 1).drop("rank")


def get_events_newer_than_stored(
    events: DataFrame, stored_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return the latest event per key if it is newer than the last event applied to that key in ``stored_df``.

    Events are ordered by ``event_ts`` and then ``event_id``. Stored rows have the same two
    columns, null if no event has been applied. Stale and duplicate events therefore have no effect.
    """
    latest_df = get_latest_events(events, key_cols)
    last_applied_df = stored_df.filter("event_id IS NOT NULL").selectExpr(
        *key_cols, "struct(event_ts, event_id) AS decided"
    )
    return (
        latest_df.join(last_applied_df, list(key_cols), "left")
        .filter("decided IS NULL OR struct(event_ts, event_id) > decided")
        .drop("decided")
    )


def _split_by_reject_reason(events: DataFrame, reason_expr: str) -> ValidationResult:
    flagged_df = events.selectExpr("*", f"{reason_expr} AS reason")
    return ValidationResult(
        good=flagged_df.filter("reason IS NULL").drop("reason"),
        bad=flagged_df.filter("reason IS NOT NULL"),
    )
