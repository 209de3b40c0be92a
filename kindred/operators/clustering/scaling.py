"""Feature standardization, so that dimensions with large values do not dominate the clustering."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from kindred.functions.vectors import DIMS, array_expr
from kindred.operators.clustering.assignment import dimension_stats
from kindred.sources.tables import create_small_dataframe


@dataclass(frozen=True)
class Scaler:
    """Per-dimension mean and population standard deviation. A constant dimension has deviation 0."""

    mean: np.ndarray
    deviation: np.ndarray

    @classmethod
    def fit(cls, points: DataFrame, dims: int = DIMS) -> "Scaler":
        """Compute the mean and standard deviation of ``points`` in one pass."""
        mean, deviation = np.zeros(dims), np.zeros(dims)
        stats = dimension_stats(points).selectExpr(
            "dim", "mean", "IF(low = high, 0D, sqrt(variance))"
        )
        for dim, dim_mean, dim_stddev in stats.collect():
            mean[dim], deviation[dim] = dim_mean, dim_stddev
        return cls(mean, deviation)

    def scale_points(self, points: DataFrame) -> DataFrame:
        """Standardize ``features``; a constant dimension becomes 0."""
        scaled_exprs = (
            f"(features[{dim}] - ({mean!r}D)) / {deviation!r}D" if deviation else "0D"
            for dim, (mean, deviation) in enumerate(
                zip(self.mean.tolist(), self.deviation.tolist())
            )
        )
        return points.withColumn("features", expr(array_expr(scaled_exprs)))

    def scale_centroids(self, centroids: np.ndarray) -> np.ndarray:
        """Standardize ``centroids`` to the same scale as the points."""
        return np.divide(
            centroids - self.mean,
            self.deviation,
            np.zeros_like(centroids),
            where=self.deviation > 0,
        )

    def table(self, spark: SparkSession) -> DataFrame:
        """Return ``(dim, mean, deviation)`` rows for saving with a model."""
        rows = list(zip(range(len(self.mean)), self.mean, self.deviation))
        return create_small_dataframe(
            spark, rows, "dim INT, mean DOUBLE, deviation DOUBLE"
        )
