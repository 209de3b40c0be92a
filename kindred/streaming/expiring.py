"""Base class for streaming jobs whose state is bounded by a watermark.

Spark's stateful operators drop rows that arrive behind the watermark. These jobs therefore send the input rows
to the sink along with the operator output. The sink detects which rows the stateful operators accepted and
reconciles the rest against the stored tables.
"""

from abc import abstractmethod
from dataclasses import KW_ONLY, dataclass
from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit
from pyspark.sql.streaming import DataStreamWriter

from kindred.functions.times import instant, interval
from kindred.plans.scratch import ScratchScope, scratch_path
from kindred.streaming.job import StreamJob


@dataclass
class WatermarkedStream(StreamJob):
    """A job with a watermark ``delay`` for out-of-order events. The delay does not affect its results."""

    _: KW_ONLY
    delay: timedelta = timedelta(hours=3)

    @abstractmethod
    def _apply(self, batch_id: int, **batches: DataFrame) -> None:
        """Write one micro-batch of the streams passed to :meth:`_to_sink`. The batch may be a replay."""

    def _watermarked(self, events: DataFrame, time_col: str) -> DataFrame:
        """Add the watermark column ``at``, dropping far-future rows that would advance the watermark too early."""
        valid_events = events.filter(
            f"{time_col} - received_ts <= {interval(self.delay)}"
        )
        return valid_events.withColumn("at", expr(instant(time_col))).withWatermark(
            "at", interval(self.delay)
        )

    def _to_sink(self, **streams: DataFrame) -> DataStreamWriter:
        """Union streams from the same source into one writer, so they share a checkpoint and micro-batches."""

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            with ScratchScope(self.spark):
                # Materialise the batch exactly once, because evaluating it updates the state.
                path = scratch_path(self.spark, "batch")
                batch.write.parquet(path)
                staged = self.spark.read.schema(batch.schema).parquet(path)
                batches = {
                    name: staged.filter(f"part = '{name}'").select(*df.columns)
                    for name, df in streams.items()
                }
                self._apply(batch_id, **batches)

        tagged = (df.withColumn("part", lit(name)) for name, df in streams.items())
        return reduce(
            lambda a, b: a.unionByName(b, allowMissingColumns=True), tagged
        ).writeStream.foreachBatch(process_batch)
