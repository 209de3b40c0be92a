"""Predict topics for all points from manual labels using linear discriminant analysis."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from kindred.functions import kernels
from kindred.functions.vectors import DIMS
from kindred.operators.clustering.assignment import update_centroids
from kindred.operators.clustering.blocks import PointBlocks
from kindred.operators.clustering.model import MAX_CLUSTERS, to_centroid_matrix
from kindred.sources.tables import create_small_dataframe

# Every fifth labelled point is held out to measure accuracy.
SPLIT_EXPR = "CASE WHEN topic IS NULL THEN 'unlabelled' WHEN point_id % 5 = 0 THEN 'test' ELSE 'train' END"


@dataclass(frozen=True)
class TopicModel:
    """A linear classifier that scores each topic and predicts the highest-scoring one."""

    topics: list[str]
    weights: np.ndarray
    intercepts: np.ndarray

    @classmethod
    def fit(
        cls, labelled: DataFrame, dims: int = DIMS, shrinkage: float = 0.3
    ) -> "TopicModel":
        """Fit the model from the topic means and their pooled covariance, in two passes.

        ``shrinkage`` regularizes the covariance towards a scaled identity matrix, and so the model towards a
        nearest-centroid classifier, which keeps it stable when there are few labels.
        """
        classes = (
            update_centroids(labelled, "topic", dims, decimals=None)
            .orderBy("topic")
            .take(MAX_CLUSTERS + 1)
        )
        if not classes:
            return cls([], np.empty((0, dims)), np.empty(0))
        means = to_centroid_matrix([row.centroid for row in classes])
        sizes = np.array([row.n_points for row in classes])
        with PointBlocks(labelled, dims) as blocks:
            n_points, global_mean, scatter = blocks.fold(
                kernels.moments, kernels.merge_moments
            )

        offsets = means - global_mean
        covariance = (scatter - (offsets.T * sizes) @ offsets) / n_points
        mean_var = (
            max(np.trace(covariance), 1e-9 * np.trace(scatter) / n_points) / dims or 1.0
        )
        weights = np.linalg.solve(
            (1 - shrinkage) * covariance + shrinkage * mean_var * np.eye(dims),
            offsets.T,
        ).T
        intercepts = np.log(sizes / n_points) - (
            weights * (global_mean + offsets / 2)
        ).sum(axis=1)
        return cls([row.topic for row in classes], weights, intercepts)

    def predict(self, points: DataFrame) -> DataFrame:
        """Add ``predicted_topic``, which is null only if the model has no topics."""
        topics = self.topics
        weights = self.weights
        intercepts = self.intercepts
        if not topics:
            return points.selectExpr("*", "CAST(NULL AS STRING) AS predicted_topic")

        @arrow_udf("STRING")
        def predict_topic(features: pa.Array) -> pa.Array:
            block = kernels.to_block(features, weights.shape[1])
            scores = sum(
                np.outer(dim_weights, dim_values)
                for dim_weights, dim_values in zip(weights.T, block)
            )
            return pa.array(topics).take((scores + intercepts[:, None]).argmax(axis=0))

        return points.withColumn("predicted_topic", predict_topic("features"))

    def table(self, spark: SparkSession) -> DataFrame:
        """Return ``(topic, weights, intercept)`` rows for saving the model."""
        rows = list(zip(self.topics, self.weights, self.intercepts))
        return create_small_dataframe(
            spark, rows, "topic STRING, weights ARRAY<DOUBLE>, intercept DOUBLE"
        )
