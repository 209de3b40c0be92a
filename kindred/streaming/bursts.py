"""Alerts on users who add friends in bursts, as spam accounts do."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.streaming.state import GroupStateTimeout
from pyspark.sql.types import StructType

from kindred.functions.decay import ExponentialDecay
from kindred.functions.times import micros_in
from kindred.operators.activity import BURST_LEVEL, HALF_LIFE, IDLE, reaches_threshold
from kindred.streaming.expiring import WatermarkedStream

SLICE = timedelta(seconds=15)
# State is sharded because each state row costs a Python call. Changing this value breaks existing checkpoints.
STATE_SHARDS = 1024


@dataclass
class BurstStream(WatermarkedStream):
    """Appends ``(event_id, user_id, level)`` once for each add that leaves its user's level at or above ``threshold``.

    Each add of another user increments the level, which decays by half every ``half_life`` of ingestion time.
    A user with no adds for longer than ``idle`` is evicted from state and restarts at zero. Batches must be
    ordered by ``received_ts`` and ``event_id``; only redelivered events may arrive out of order.

    Each task pre-aggregates its adds by user and time slice, so the stateful operator only sees partial sums.
    It emits the starting level of each slice, from which per-event levels are computed within that slice.
    """

    threshold: float = BURST_LEVEL
    half_life: timedelta = HALF_LIFE
    idle: timedelta = IDLE

    def __post_init__(self) -> None:
        if min(self.half_life, self.idle, self.delay) < SLICE:
            raise ValueError(f"half_life, idle and delay must each be at least {SLICE}")
        self._alerts = self._table(
            "alerts", "event_id BIGINT, user_id BIGINT, level DOUBLE", "event_id"
        )

    def result(self) -> DataFrame:
        return self._alerts.read()

    def _writers(self) -> dict[str, DataStreamWriter]:
        events = self._events("friend_events").where(
            "action = 'add' AND friend_id != user_id"
        )
        adds = (
            self._watermarked(events, "received_ts")
            .dropDuplicates(["event_id", "at"])
            .selectExpr("event_id", "user_id", "at", "unix_micros(at) AS time")
            .selectExpr("*", f"time - pmod(time, {micros_in(SLICE)}) AS slice")
        )
        decay = ExponentialDecay(micros_in(self.half_life), micros_in(self.idle))
        # Reusing the ``at`` schema field propagates its watermark, which drives the state timeouts.
        summary_schema = StructType.fromDDL(
            "user_id BIGINT, slice BIGINT, first BIGINT, last BIGINT, weight DOUBLE"
        )
        summaries = adds.drop("event_id").mapInArrow(
            decay.summarise, summary_schema.add(adds.schema["at"])
        )
        shards = summaries.selectExpr(
            "*", f"pmod(xxhash64(user_id), {STATE_SHARDS}) AS shard"
        ).groupBy("shard")
        starts = shards.applyInPandasWithState(
            decay.carry,
            outputStructType="user_id BIGINT, slice BIGINT, carried DOUBLE",
            stateStructType="users BINARY, times BINARY, levels BINARY",
            outputMode="append",
            timeoutConf=GroupStateTimeout.EventTimeTimeout,
        )
        return {"alerts": self._to_sink(adds=adds.drop("at"), starts=starts)}

    def _apply(self, batch_id: int, adds: DataFrame, starts: DataFrame) -> None:
        running_window = (
            "OVER (PARTITION BY user_id, slice ORDER BY time NULLS FIRST, event_id)"
        )
        growth_factor = f"pow(2, (time - min(time) {running_window}) / {micros_in(self.half_life)}L)"
        levels = (
            adds.unionByName(starts, allowMissingColumns=True)
            .selectExpr("*", f"coalesce(carried, {growth_factor}) AS weight")
            .selectExpr(
                "event_id", "user_id", f"sum(weight) {running_window} / weight AS level"
            )
        )
        alerts = levels.where("event_id IS NOT NULL").where(
            reaches_threshold(self.threshold)
        )
        self._alerts.upsert(alerts, batch_id)
