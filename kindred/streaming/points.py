"""Streaming jobs over point events. Each processes upserts with a valid vector, deduplicated by event id."""

from dataclasses import dataclass, replace
from datetime import date, timedelta

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit
from pyspark.sql.streaming import DataStreamWriter

from kindred.functions import kernels
from kindred.functions.vectors import vector_divide, squared_distance, vector_sum
from kindred.operators.clustering.assignment import assign_clusters
from kindred.operators.clustering.blocks import PointBlocks
from kindred.operators.clustering.model import (
    Centroids,
    to_centroid_matrix,
    to_centroid_table,
)
from kindred.plans.scratch import ScratchScope
from kindred.sources.centroids import CENTROID_SCHEMA
from kindred.sources.day_log import DayLog
from kindred.sources.events import validate_upserts
from kindred.sources.quarantine import ValidationResult
from kindred.sources.tables import create_small_dataframe
from kindred.streaming.job import StreamJob

_EPOCH = date(1970, 1, 1)


@dataclass
class _PointStream(StreamJob):
    centroids: Centroids

    def __post_init__(self) -> None:
        self.centroids = to_centroid_matrix(self.centroids)
        self.dims = self.centroids.shape[1]

    def _upserts(self) -> ValidationResult:
        return validate_upserts(self._events("point_events"), self.dims)


@dataclass
class AssignmentStream(_PointStream):
    """Appends ``(event_id, point_id, cluster_id, distance)`` for every version of every point."""

    def __post_init__(self) -> None:
        super().__post_init__()
        schema = "event_id BIGINT, point_id BIGINT, cluster_id INT, distance DOUBLE"
        self.labels = DayLog(self.spark, f"{self.folder}/labels", schema, "received_ts")

    def result(self) -> DataFrame:
        return self.labels.read()

    def _writers(self) -> dict[str, DataStreamWriter]:
        upserts = self._upserts()
        # Assign clusters before deduplicating to avoid shuffling the vectors.
        labelled = assign_clusters(upserts.good, self.centroids)
        labels = labelled.select(
            "event_id", "point_id", "cluster_id", "distance", "received_ts"
        )
        return {
            "labels": labels.writeStream.foreachBatch(self._add_labels),
            "quarantine": self._append_to("quarantine", upserts.bad),
        }

    def _add_labels(self, labels: DataFrame, _batch_id: int) -> None:
        """Append the labels missing from the table. This is idempotent, so replays need no batch id check."""
        with ScratchScope(self.spark):
            self.labels.append(self.labels.lacking(labels))


@dataclass
class DriftStream(_PointStream):
    """Maintains ``n_points``, ``mean_distance`` and ``drift`` per ``event_day`` and cluster.

    Drift is the squared distance from the daily mean to the centroid. There is no watermark: a
    late event updates the aggregates for its event day, however late it arrives.
    """

    def __post_init__(self) -> None:
        super().__post_init__()
        schema = "event_day DATE, cluster_id INT, n_points BIGINT, cost DOUBLE, sums ARRAY<DOUBLE>"
        merge_exprs = [
            "sum(n_points) AS n_points",
            "sum(cost) AS cost",
            f"{vector_sum('sums', self.dims)} AS sums",
        ]
        self.days = self._table(
            "days", schema, "event_day", "cluster_id", merge=merge_exprs
        )

    def result(self) -> DataFrame:
        drift_expr = f"{squared_distance('mean', 'centroid', self.dims)} AS drift"
        means = self.days.read().selectExpr(
            "*", f"{vector_divide('sums', 'n_points')} AS mean"
        )
        daily_stats = means.join(
            to_centroid_table(self.spark, self.centroids), "cluster_id"
        )
        return daily_stats.selectExpr(
            "event_day",
            "cluster_id",
            "n_points",
            "cost / n_points AS mean_distance",
            drift_expr,
        )

    def _writers(self) -> dict[str, DataStreamWriter]:
        return {
            "days": self._once_each(
                self._upserts().good.filter("event_ts IS NOT NULL"), self._add_points
            )
        }

    def _add_points(self, points: DataFrame, batch_id: int) -> None:
        increments = assign_clusters(points, self.centroids).selectExpr(
            "date(event_ts) AS event_day",
            "cluster_id",
            "1L AS n_points",
            "distance AS cost",
            "features AS sums",
        )
        self.days.upsert(
            increments.groupBy(*self.days.key).agg(*map(expr, self.days.merge)),
            version=batch_id,
        )


@dataclass(frozen=True)
class FadingModel:
    """K-means state with decaying weights. ``guides`` holds the centroids as of the start of ``day``."""

    centroids: np.ndarray
    weights: np.ndarray
    guides: np.ndarray
    day: date | None

    def advance_to(self, day: date, decay: float) -> "FadingModel":
        """Return the model for ``day``. On a new day, decay the weights and snapshot the centroids as ``guides``."""
        return (
            self
            if day == self.day
            else FadingModel(self.centroids, self.weights * decay, self.centroids, day)
        )

    def absorb(self, blocks: PointBlocks) -> "FadingModel":
        """Return the model updated with the current day's points, in one pass. Ids in ``blocks`` are epoch days."""
        guides = self.guides
        current_day = (self.day - _EPOCH).days

        def aggregate_block(block: np.ndarray, days: np.ndarray) -> list[np.ndarray]:
            points = block[:, days == current_day]
            labels = kernels.nearest(points, guides)[0]
            return [
                np.bincount(labels, minlength=len(guides)),
                kernels.sums_by_label(points, labels, len(guides)),
            ]

        counts, sums = blocks.fold(aggregate_block, with_ids=True)
        weights = self.weights + counts
        means = (self.weights[:, None] * self.centroids + sums) / np.maximum(
            weights, 1
        )[:, None]
        return replace(
            self,
            centroids=np.where(counts[:, None] > 0, means, self.centroids),
            weights=weights,
        )


@dataclass
class KMeansStream(_PointStream):
    """Updates ``centroids`` incrementally by ``received_ts`` day, decaying the weight of earlier days.

    All points in a day are assigned to the start-of-day centroids, however many batches the day
    spans. Days must arrive in order: a new event for an earlier day is written to the
    ``quarantine`` table without failing the stream.
    """

    decay: float = 0.9

    def __post_init__(self) -> None:
        super().__post_init__()
        schema = f"{CENTROID_SCHEMA}, weight DOUBLE, guide ARRAY<DOUBLE>, day DATE"
        self.saved = self._table("model", schema, "cluster_id")
        quarantine_schema = "event_id BIGINT, point_id BIGINT, received_ts TIMESTAMP_NTZ, features ARRAY<DOUBLE>, reason STRING"
        self.quarantine = self._table("quarantine", quarantine_schema, "event_id")

    def result(self) -> DataFrame:
        """Return ``(cluster_id, centroid, weight)``, including updates from the current day."""
        return self._rows(self._restore()).select("cluster_id", "centroid", "weight")

    def _writers(self) -> dict[str, DataStreamWriter]:
        events = self._upserts().good.select(
            "event_id", "point_id", "received_ts", "features"
        )
        return {"model": self._once_each(events, self._learn)}

    def _learn(self, events: DataFrame, batch_id: int) -> None:
        points = events.selectExpr("*", "unix_date(date(received_ts)) AS day")
        with PointBlocks(points, self.dims, "day") as blocks:
            days = blocks.fold(
                lambda _, block_days: set(np.unique(block_days).tolist()),
                set.union,
                with_ids=True,
            )
            if not days or batch_id <= self.saved.version():
                return
            model = self._restore()
            current_day = (model.day - _EPOCH).days if model.day else min(days)
            if min(days) < current_day:
                late_points = (
                    points.filter(f"day < {current_day}")
                    .drop("day")
                    .withColumn("reason", lit("day_is_over"))
                )
                self.quarantine.upsert(late_points, version=batch_id)
            for day in sorted(day for day in days if day >= current_day):
                model = model.advance_to(_EPOCH + timedelta(day), self.decay).absorb(
                    blocks
                )
            self.saved.upsert(self._rows(model).coalesce(1), version=batch_id)

    def _restore(self) -> FadingModel:
        if self.saved.version() < 0:
            return FadingModel(
                self.centroids, np.zeros(len(self.centroids)), self.centroids, None
            )
        _, centroids, weights, guides, days = zip(*sorted(self.saved.read().collect()))
        return FadingModel(
            np.array(centroids), np.array(weights), np.array(guides), days[0]
        )

    def _rows(self, model: FadingModel) -> DataFrame:
        clusters = enumerate(zip(model.centroids, model.weights, model.guides))
        return create_small_dataframe(
            self.spark,
            [(i, *state, model.day) for i, state in clusters],
            self.saved.schema,
        )
