"""Streaming sessionisation of friend events."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, session_window
from pyspark.sql.streaming import DataStreamWriter

from kindred.functions.times import from_micros, interval, micros, micros_in
from kindred.operators.activity import (
    SESSION_GAP,
    to_single_event_sessions,
    merge_sessions,
)
from kindred.plans.scratch import measured
from kindred.sources.day_log import DayLog
from kindred.sources.events import validate_friend_events
from kindred.streaming.expiring import WatermarkedStream

# Merges a high-volume user's events into sessions within each partition before the shuffle.
MERGE_BEFORE_SHUFFLE = (
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition"
)

_SESSION_KEY = ["user_id", "session_end"]
_SESSION_SCHEMA = "user_id BIGINT, session_start TIMESTAMP_NTZ, session_end TIMESTAMP_NTZ, n_adds BIGINT, n_removes BIGINT"


@dataclass
class SessionStream(WatermarkedStream):
    """Maintains ``(user_id, session_start, session_end, n_adds, n_removes)`` for events at most ``gap`` apart.

    Spark's state store holds open sessions and recent event ids. A session is written to the table once the
    watermark passes it. A late event is deduplicated against the daily event id log, and then creates, extends
    or merges stored sessions. Every valid event is therefore counted exactly once, regardless of arrival order.
    """

    gap: timedelta = SESSION_GAP

    def __post_init__(self) -> None:
        # A session merged into another remains as a tombstone row with a null session_start.
        self._sessions = self._table("sessions", _SESSION_SCHEMA, *_SESSION_KEY)
        self._counted = DayLog(
            self.spark, f"{self.folder}/counted", "event_id BIGINT, batch_id BIGINT"
        )

    def closed_sessions(self) -> DataFrame:
        """Return the stored sessions. Safe to call at any time."""
        return self._sessions.read().filter("session_start IS NOT NULL")

    def open_sessions(self) -> DataFrame:
        """Return the sessions in Spark's state store.

        They are only consistent with the stored sessions between batches. Raises ``RuntimeError`` if the last
        stored batch has not finished.
        """
        version = self._sessions.version()
        checkpoint = self._checkpoint("sessions")
        if version < 0:
            return self.closed_sessions()
        operators = self.spark.read.format("state-metadata").load(checkpoint)
        session_operator = operators.filter(
            f"operatorName LIKE 'sessionWindow%' AND maxBatchId = {version}"
        ).first()
        if session_operator is None:
            raise RuntimeError(
                f"batch {version} is stored but not finished; let the job go on first"
            )
        state = self.spark.read.format("statestore").load(
            checkpoint, operatorId=session_operator.operatorId, batchId=version
        )
        return state.select("value.*").selectExpr(
            "user_id",
            "min AS session_start",
            "max AS session_end",
            "sum AS n_adds",
            "count - sum AS n_removes",
        )

    def result(self) -> DataFrame:
        stored_sessions = self.closed_sessions()
        open_sessions = measured(self.open_sessions())
        merge_candidates = self._stored_near(open_sessions)
        merged = merge_sessions(open_sessions.unionByName(merge_candidates), self.gap)
        return merged.unionByName(
            stored_sessions.join(merge_candidates, _SESSION_KEY, "left_anti")
        )

    def _writers(self) -> dict[str, DataStreamWriter]:
        self.spark.conf.set(MERGE_BEFORE_SHUFFLE, "true")
        events = validate_friend_events(self._events("friend_events"))
        on_time_events = self._watermarked(events.good, "event_ts").dropDuplicates(
            ["event_id", "at"]
        )
        closed = on_time_events.groupBy(
            "user_id", session_window("at", interval(self.gap))
        ).agg(
            expr("min(event_ts) AS session_start"),
            expr("max(event_ts) AS session_end"),
            expr("sum(int(action = 'add')) AS n_adds"),
            expr("count(*) - sum(int(action = 'add')) AS n_removes"),
        )
        sink = self._to_sink(
            closed=closed.drop("session_window"),
            timely=on_time_events.select("event_id", "event_ts"),
            arrived=events.good.select("event_id", "event_ts", "user_id", "action"),
        )
        return {
            "sessions": sink,
            "quarantine": self._append_to("quarantine", events.bad),
        }

    def _apply(
        self, batch_id: int, closed: DataFrame, timely: DataFrame, arrived: DataFrame
    ) -> None:
        if batch_id <= self._sessions.version():
            return
        late_events = measured(arrived.distinct().join(timely, "event_id", "left_anti"))
        if (min_event_ts := _min_timestamp_micros(late_events, "event_ts")) is not None:
            # Ignore ids logged by a failed attempt at this batch, since those events were never counted.
            counted = self._counted.since(min_event_ts).filter(f"batch_id < {batch_id}")
            late_events = measured(
                late_events.join(
                    counted.join(late_events, "event_id", "left_semi"),
                    "event_id",
                    "left_anti",
                )
            )
        new_events = timely.unionByName(late_events.select(*timely.columns))
        self._counted.append(
            new_events.withColumn("batch_id", lit(batch_id).cast("long"))
        )

        new_sessions = closed.unionByName(to_single_event_sessions(late_events))
        merge_candidates = measured(self._stored_near(new_sessions))
        merged = merge_sessions(new_sessions.unionByName(merge_candidates), self.gap)
        previous_counts = merge_candidates.selectExpr(
            *_SESSION_KEY, "n_adds + n_removes AS n_before"
        )
        changed = merged.join(previous_counts, _SESSION_KEY, "full").filter(
            "NOT n_adds + n_removes <=> n_before"
        )
        self._sessions.upsert(changed.select(*merged.columns), batch_id)

    def _stored_near(self, sessions: DataFrame) -> DataFrame:
        """Return the stored sessions that could merge with ``sessions``.

        These belong to the same users and end no more than ``gap`` before the earliest start in ``sessions``.
        """
        min_start = _min_timestamp_micros(sessions, "session_start")
        time_filter = (
            "false"
            if min_start is None
            else f"session_end >= {from_micros(min_start - micros_in(self.gap))}"
        )
        return (
            self.closed_sessions()
            .filter(time_filter)
            .join(sessions.select("user_id").distinct(), "user_id", "left_semi")
        )


def _min_timestamp_micros(df: DataFrame, time_col: str) -> int | None:
    return df.agg(expr(micros(f"min({time_col})"))).first()[0]
