"""A persisted table of cluster assignments that applies inserts, updates and deletes without refitting."""

from pyspark.sql import DataFrame, SparkSession

from kindred.operators.clustering.assignment import assign_clusters
from kindred.operators.clustering.model import Centroids, to_centroid_matrix
from kindred.sources.events import validate_point_events, get_events_newer_than_stored
from kindred.sources.keyed_table import KeyedTable
from kindred.sources.tables import SCHEMAS

_POINTS_SCHEMA = """point_id BIGINT, features ARRAY<DOUBLE>, cluster_id INT, distance DOUBLE,
             event_ts TIMESTAMP_NTZ, event_id BIGINT"""
_QUARANTINE_SCHEMA = f"{SCHEMAS['point_events']}, reason STRING, bad_dim INT"


class PointStore:
    """Manages the ``points`` and ``quarantine`` tables in one folder, assigning points to fixed ``centroids``.

    A deleted point is kept as a tombstone with null features, so a late-arriving update cannot restore it.
    """

    def __init__(self, spark: SparkSession, folder: str, centroids: Centroids):
        self.centroids = to_centroid_matrix(centroids)
        self.points = KeyedTable(
            spark, f"{folder}/points", _POINTS_SCHEMA, ["point_id"]
        )
        self.quarantine = KeyedTable(
            spark, f"{folder}/quarantine", _QUARANTINE_SCHEMA, ["event_id"]
        )

    def load(self, points: DataFrame) -> None:
        """Assign clusters to valid ``points`` and store them as the initial snapshot, unless one already exists."""
        null_event_cols = (
            "CAST(NULL AS TIMESTAMP_NTZ) AS event_ts",
            "CAST(NULL AS BIGINT) AS event_id",
        )
        assigned = assign_clusters(
            points.selectExpr("point_id", "features", *null_event_cols), self.centroids
        )
        self.points.upsert(assigned, version=0)

    def merge(self, events: DataFrame) -> None:
        """Upsert valid ``events`` and quarantine invalid ones, assigning clusters only to changed points."""
        validated = validate_point_events(events, self.centroids.shape[1])
        self.quarantine.upsert(validated.bad.distinct())
        changes = validated.good.select("point_id", "features", "event_ts", "event_id")
        latest_changes = get_events_newer_than_stored(
            changes, self.points.read(), self.points.key
        )
        assigned = assign_clusters(
            latest_changes.filter("features IS NOT NULL"), self.centroids
        )
        self.points.upsert(
            assigned.unionByName(
                latest_changes.filter("features IS NULL"), allowMissingColumns=True
            )
        )

    def labels(self) -> DataFrame:
        """Return ``(point_id, last_event_id, cluster_id, distance)`` for all points that are not deleted."""
        active_points = self.points.read().filter("cluster_id IS NOT NULL")
        return active_points.selectExpr(
            "point_id", "event_id AS last_event_id", "cluster_id", "distance"
        )
