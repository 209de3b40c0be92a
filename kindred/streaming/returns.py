"""Streaming job that tracks which friend adds are reciprocated within a time horizon."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import to_date
from pyspark.sql.streaming import DataStreamWriter

from kindred.functions.times import from_micros, interval, micros, micros_in
from kindred.operators.activity import (
    ADD,
    WEEK,
    select_timestamped_adds,
    match_reverse_adds,
    with_reciprocation,
    with_reciprocation_status,
)
from kindred.plans.scratch import measured
from kindred.plans.skew import HotKeys, salted_join
from kindred.sources.day_log import DayLog
from kindred.sources.tables import create_small_dataframe
from kindred.streaming.expiring import WatermarkedStream

# Spark rounds state eviction bounds to milliseconds, so the join window is padded slightly.
JOIN_MARGIN = timedelta(seconds=1)

_ADD_SCHEMA = (
    "event_id BIGINT, user_id BIGINT, friend_id BIGINT, event_ts TIMESTAMP_NTZ"
)
_PAIR_KEY_EXPRS = {
    "user_a": "least(user_id, friend_id)",
    "user_b": "greatest(user_id, friend_id)",
}
# More reverse adds can only make a reciprocation earlier or reveal a reply, so merges are commutative and idempotent.
_RETURN_AGGREGATES = [
    "min(returned_by) AS returned_by",
    "bool_or(is_reply) AS is_reply",
]


@dataclass
class ReturnStream(WatermarkedStream):
    """Maintains ``(event_id, user_id, friend_id, return_event_id, status)`` for every add.

    The stream is self-joined within ``horizon``, and Spark evicts an add from the join state once the watermark
    is that far past it. Only one add per directed edge and day enters the join, which bounds the fan-out. The
    remaining adds and any late ones are logged to ``strays``, and their user pairs are recomputed from the
    stored adds. See ``activity.with_reciprocation_status`` for the status values.
    """

    horizon: timedelta = WEEK

    def __post_init__(self) -> None:
        outcome_fields = "returned_by STRUCT<event_ts: TIMESTAMP_NTZ, event_id: BIGINT>, is_reply BOOLEAN"
        self._outcomes = self._table(
            "outcomes",
            f"{_ADD_SCHEMA}, {outcome_fields}",
            *ADD,
            merge=_RETURN_AGGREGATES,
        )
        self._clock = self._table(
            "clock", "id INT, now BIGINT", "id", merge=["max(now) AS now"]
        )
        self._strays = DayLog(self.spark, f"{self.folder}/strays", _ADD_SCHEMA)

    def result(self) -> DataFrame:
        return with_reciprocation_status(
            self._outcomes.read(),
            self._clock.read().agg(F.max("now")).first()[0],
            self.horizon,
        )

    def _writers(self) -> dict[str, DataStreamWriter]:
        events = self._events("friend_events")
        adds = self._watermarked(
            select_timestamped_adds(events, "received_ts"), "event_ts"
        ).withColumn("day", to_date("event_ts"))
        on_time_adds = _with_pair_key(
            adds.dropDuplicatesWithinWatermark(["user_id", "friend_id", "day"])
        )
        other_adds = on_time_adds.selectExpr(
            "user_a AS other_a",
            "user_b AS other_b",
            "user_id AS other_user",
            "at AS other_at",
            "struct(event_ts, event_id) AS other",
        )
        max_gap = interval(self.horizon + JOIN_MARGIN)
        join_condition = f"user_a = other_a AND user_b = other_b AND other_at >= at - {max_gap} AND other_at <= at + {max_gap}"
        # An add matches itself if and only if both sides of the join accepted it.
        matches = on_time_adds.join(other_adds, F.expr(join_condition)).selectExpr(
            *ADD,
            "IF(other_user != user_id, other, NULL) AS opposite",
            "other.event_id = event_id AS admitted",
        )
        return {"outcomes": self._to_sink(met=matches, arrived=events)}

    def _apply(self, batch_id: int, met: DataFrame, arrived: DataFrame) -> None:
        """Upsert the outcomes of one micro-batch. This is idempotent, so replays need no batch id check."""
        time_bound_exprs = micros("min(IF(action = 'add', event_ts, NULL))"), micros(
            "max(received_ts)"
        )
        min_add_ts, max_received_ts = arrived.selectExpr(*time_bound_exprs).first()
        if min_add_ts is not None:
            adds = measured(select_timestamped_adds(arrived).distinct())
            self._strays.append(
                adds.join(met.filter("admitted"), "event_id", "left_anti")
            )
            join_outcomes = with_reciprocation(
                met, "opposite", "opposite", self.horizon
            )
            outcomes = join_outcomes.unionByName(
                self._judged_again(adds, min_add_ts - micros_in(self.horizon))
            )
            self._outcomes.upsert(
                outcomes.groupBy(*ADD).agg(*map(F.expr, _RETURN_AGGREGATES))
            )
        if max_received_ts is not None:
            self._clock.upsert(
                create_small_dataframe(
                    self.spark, [(0, max_received_ts)], self._clock.schema
                )
            )

    def _judged_again(self, adds: DataFrame, since: int) -> DataFrame:
        """Recompute outcomes for user pairs in ``adds`` that have an add the join skipped at or after ``since``."""
        pair_key = list(_PAIR_KEY_EXPRS)
        skipped_pairs = (
            _with_pair_key(self._strays.since(since)).select(*pair_key).distinct()
        )
        affected_pairs = measured(
            _with_pair_key(adds)
            .select(*pair_key)
            .distinct()
            .join(skipped_pairs, pair_key, "left_semi")
        )
        stored_adds = (
            self._outcomes.read()
            .filter(f"event_ts >= {from_micros(since)}")
            .select(*ADD)
        )
        candidate_adds = _with_pair_key(stored_adds.unionByName(adds))
        hot_keys = HotKeys.find(_with_pair_key(self._strays.since(since)), pair_key)
        affected_adds = (
            salted_join(candidate_adds, affected_pairs, pair_key, hot_keys, "left_semi")
            .select(*ADD)
            .distinct()
        )
        return match_reverse_adds(measured(affected_adds), self.horizon)


def _with_pair_key(adds: DataFrame) -> DataFrame:
    return adds.withColumns(
        {name: F.expr(expr) for name, expr in _PAIR_KEY_EXPRS.items()}
    )
