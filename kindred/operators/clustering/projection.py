"""Two-dimensional PCA projection for plotting the layout and overlap of clusters."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, lit

from kindred.functions import kernels
from kindred.functions.vectors import DIMS
from kindred.operators.clustering.assignment import nearest_centroid
from kindred.operators.clustering.blocks import PointBlocks
from kindred.operators.clustering.model import (
    MAX_MODEL_VALUES,
    Centroids,
    to_centroid_matrix,
)


@dataclass(frozen=True)
class Plane:
    """The first two principal ``axes`` through the ``mean``, each signed so that its largest entry is positive.

    ``variance_share`` is their combined explained variance ratio, or None if the total variance is zero.
    """

    mean: np.ndarray
    axes: np.ndarray
    variance_share: float | None

    @classmethod
    def fit(cls, points: DataFrame, dims: int = DIMS) -> "Plane":
        """Fit the plane to all ``points``, unscaled, in one pass without shuffling them."""
        if dims < 2 or dims * dims > MAX_MODEL_VALUES:
            raise ValueError(
                f"a plane needs at least 2 dimensions and at most {MAX_MODEL_VALUES} covariances"
            )
        with PointBlocks(points, dims, cache=False) as blocks:
            moments = blocks.fold(kernels.moments, kernels.merge_moments)
        _, mean, scatter = moments or kernels.moments(np.zeros((dims, 1)))
        if not np.isfinite(scatter).all():
            raise OverflowError("the variance of the points does not fit in a double")
        eigenvalues, eigenvectors = np.linalg.eigh(scatter)
        axes = np.array(
            [_normalize_sign(eigenvectors[:, -1]), _normalize_sign(eigenvectors[:, -2])]
        )
        return cls(
            mean,
            axes,
            (
                min(1.0, float(eigenvalues[-2:].sum() / scatter.trace()))
                if scatter.trace()
                else None
            ),
        )

    def position(self) -> Column:
        """Project ``features`` to ``struct(x, y)``, summing in dimension order so equal points get equal results."""
        mean, axes = self.mean, self.axes

        @arrow_udf("x DOUBLE, y DOUBLE")
        def project(features: pa.Array) -> pa.Array:
            centred = kernels.to_block(features, len(mean)) - mean[:, None]
            return pa.StructArray.from_arrays(
                [sum(axis[:, None] * centred) for axis in axes], ["x", "y"]
            )

        return project("features")


def project_clusters(points: DataFrame, centroids: Centroids) -> DataFrame:
    """Add each point's ``x`` and ``y`` on the :class:`Plane`, and that plane's ``variance_share``.

    ``cluster_id`` is the nearest centroid in the original feature space, not in the projection.
    """
    centroids = to_centroid_matrix(centroids)
    plane = Plane.fit(points, centroids.shape[1])
    projected = points.withColumns(
        {
            "cluster_id": nearest_centroid(centroids).cluster_id,
            "_position": plane.position(),
        }
    )
    projected = projected.selectExpr("* EXCEPT (_position)", "_position.*")
    return projected.withColumn(
        "variance_share", lit(plane.variance_share).cast("double")
    )


def _normalize_sign(axis: np.ndarray) -> np.ndarray:
    """Make the largest-magnitude entry positive. Ties within rounding error go to the lowest dimension."""
    is_largest = np.isclose(np.abs(axis), np.abs(axis).max(), rtol=1e-12, atol=0)
    return axis * np.sign(axis[is_largest][0])
