"""Lloyd's k-means from given initial centroids, using squared Euclidean or Manhattan distance.

Each iteration assigns every point to its nearest centroid, breaking ties by lowest id, and updates
each centroid to the mean of its points, rounded to five decimals. The mean is also used with
Manhattan distance, so that cost may increase. An empty cluster keeps its id and centroid.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import islice
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from kindred.functions import kernels
from kindred.functions.rounding import round_coordinates
from kindred.operators.clustering.assignment import assign_clusters
from kindred.operators.clustering.blocks import PointBlocks
from kindred.operators.clustering.model import (
    Centroids,
    to_centroid_matrix,
    validate_metric,
)
from kindred.sources.centroids import CENTROID_SCHEMA
from kindred.sources.tables import create_small_dataframe

ITERATIONS = 20


class KMeansInit(NamedTuple):
    """The initial centroids and distance metric of a run."""

    centroids: Centroids
    metric: str = "l2"


@dataclass(frozen=True)
class LloydStep:
    """The result of one iteration, with one entry per cluster. Costs are measured against ``before``.

    ``floor_costs`` holds the sums of floored distances. ``arrivals`` counts the points reassigned from
    another cluster since the previous iteration, and equals ``sizes`` when tracking is disabled.
    """

    before: np.ndarray
    after: np.ndarray
    sizes: np.ndarray
    sums: np.ndarray
    costs: np.ndarray
    floor_costs: np.ndarray
    arrivals: np.ndarray

    @property
    def cost(self) -> float:
        """The sum of distances from each point to its nearest centroid."""
        return float(self.costs.sum())

    @property
    def cost_truncated(self) -> int:
        """The cost with each distance rounded down, as reported in the cost log."""
        if self.overflows:
            raise OverflowError("the truncated cost does not fit in 64 bits")
        return int(self.floor_costs.sum())

    @property
    def overflows(self) -> bool:
        """Whether the truncated cost overflows a signed 64-bit integer."""
        return self.floor_costs.sum() >= 1 << 63

    @property
    def shifts(self) -> np.ndarray:
        """The squared Euclidean distance that each centroid moved."""
        return kernels.paired_distances(self.before.T, self.after.T)


@dataclass(frozen=True)
class KMeansResult:
    """The result of a k-means run. Its tables scale with the model size, not the data size."""

    spark: SparkSession
    metric: str
    steps: Sequence[LloydStep]

    @property
    def final(self) -> np.ndarray:
        """The centroids after the last iteration."""
        return self.steps[-1].after

    @property
    def centroids(self) -> DataFrame:
        """``(cluster_id, centroid, n_points)`` after the last iteration."""
        rows = list(zip(range(len(self.final)), self.final, self.steps[-1].sizes))
        return create_small_dataframe(
            self.spark, rows, f"{CENTROID_SCHEMA}, n_points BIGINT"
        )

    @property
    def centroid_history(self) -> DataFrame:
        """``(iteration, cluster_id, centroid)`` after each iteration. Any iteration can seed a new run."""
        rows = [
            (iteration, *cluster)
            for iteration, step in enumerate(self.steps)
            for cluster in enumerate(step.after)
        ]
        return create_small_dataframe(
            self.spark, rows, f"iteration INT, {CENTROID_SCHEMA}"
        )

    @property
    def cost_history(self) -> DataFrame:
        """``(iteration, cost, cost_truncated)`` before each centroid update; ``cost_truncated`` is null on overflow."""
        rows = [
            (iteration, step.cost, None if step.overflows else step.cost_truncated)
            for iteration, step in enumerate(self.steps)
        ]
        return create_small_dataframe(
            self.spark, rows, "iteration INT, cost DOUBLE, cost_truncated BIGINT"
        )

    @property
    def movement(self) -> DataFrame:
        """``(iteration, cluster_id, n_points, n_arrived, shift)`` for a run with ``track_arrivals`` enabled."""
        rows = [
            (iteration, cluster_id, *stats)
            for iteration, step in enumerate(self.steps)
            for cluster_id, stats in enumerate(
                zip(step.sizes, step.arrivals, step.shifts)
            )
        ]
        schema = "iteration INT, cluster_id INT, n_points BIGINT, n_arrived BIGINT, shift DOUBLE"
        return create_small_dataframe(self.spark, rows, schema)

    def assign(self, points: DataFrame) -> DataFrame:
        """Assign ``points`` to clusters using the final centroids."""
        return assign_clusters(points, self.final, self.metric)


def lloyd_pass(
    blocks: PointBlocks,
    models: Sequence[KMeansInit],
    previous_centroids: Sequence[np.ndarray | None] | None = None,
) -> list[LloydStep]:
    """Run one iteration of every model in a single pass over the points.

    Reassignments are counted by also assigning points to each model's ``previous_centroids``, which
    avoids storing a label per point.
    """
    model_params = [
        (to_centroid_matrix(centroids), metric) for centroids, metric in models
    ]
    previous_centroids = previous_centroids or [None] * len(model_params)
    for _, metric in model_params:
        validate_metric(metric)

    def summarise(block: np.ndarray) -> list:
        model_stats = []
        for (centroids, metric), previous in zip(model_params, previous_centroids):
            k = len(centroids)
            labels, min_distances = kernels.nearest(block, centroids, metric)
            reassigned_labels = (
                labels
                if previous is None
                else labels[labels != kernels.nearest(block, previous, metric)[0]]
            )
            model_stats.append(
                (
                    np.bincount(labels, minlength=k),
                    kernels.sums_by_label(block, labels, k),
                    np.bincount(labels, min_distances, k).astype(float),
                    kernels.floor_sums_by_label(min_distances, labels, k),
                    np.bincount(reassigned_labels, minlength=k),
                )
            )
        return model_stats

    steps = []
    for (before, _), (sizes, sums, *rest) in zip(
        model_params, blocks.fold(summarise) or summarise(np.empty((blocks.dims, 0)))
    ):
        means = round_coordinates(sums / np.maximum(sizes, 1)[:, None])
        steps.append(
            LloydStep(
                before, np.where(sizes[:, None] > 0, means, before), sizes, sums, *rest
            )
        )
    return steps


def iterate_lloyd(
    blocks: PointBlocks, inits: Sequence[KMeansInit], track_arrivals: bool = False
) -> Iterator[list[LloydStep]]:
    """Yield the steps of all runs for each iteration, indefinitely.

    Once an iteration leaves a run's centroids exactly unchanged, the run has converged and its last
    step is reused without reading the points.
    """
    steps = lloyd_pass(blocks, inits)
    while True:
        yield steps
        active_indices = [
            i
            for i, step in enumerate(steps)
            if not np.array_equal(step.before, step.after)
        ]
        models = [KMeansInit(steps[i].after, inits[i].metric) for i in active_indices]
        previous_centroids = (
            [steps[i].before for i in active_indices] if track_arrivals else None
        )
        new_steps = (
            dict(zip(active_indices, lloyd_pass(blocks, models, previous_centroids)))
            if active_indices
            else {}
        )
        steps = [
            new_steps.get(i) or replace(step, arrivals=0 * step.arrivals)
            for i, step in enumerate(steps)
        ]


def run_lloyd(
    blocks: PointBlocks,
    inits: Sequence[KMeansInit],
    iterations: int = ITERATIONS,
    tolerance: float = 0.0,
    track_arrivals: bool = False,
) -> list[KMeansResult]:
    """Run up to ``iterations`` iterations, stopping once every centroid's squared shift is below ``tolerance``."""
    if iterations < 1:
        raise ValueError(f"iterations must be at least 1, got {iterations}")
    history = []
    for steps in islice(iterate_lloyd(blocks, inits, track_arrivals), iterations):
        history.append(steps)
        if all((step.shifts < tolerance).all() for step in steps):
            break
    return [
        KMeansResult(blocks.spark, init.metric, steps)
        for init, steps in zip(inits, zip(*history))
    ]


def fit_kmeans_models(
    points: DataFrame, inits: Sequence[KMeansInit], iterations: int = ITERATIONS
) -> list[KMeansResult]:
    """Fit one model per initialization. The models share each pass, so extra models add no scans of the points."""
    inits = [
        KMeansInit(to_centroid_matrix(centroids), metric) for centroids, metric in inits
    ]
    with PointBlocks(
        points, inits[0].centroids.shape[1], cache=iterations > 1
    ) as blocks:
        return run_lloyd(blocks, inits, iterations)


def fit_kmeans(
    points: DataFrame,
    initial_centroids: Centroids,
    metric: str = "l2",
    iterations: int = ITERATIONS,
    tolerance: float = 0.0,
    track_arrivals: bool = False,
) -> KMeansResult:
    """Fit k-means from ``initial_centroids``, which determine the number of clusters and dimensions."""
    validate_metric(metric)
    initial_centroids = to_centroid_matrix(initial_centroids)
    with PointBlocks(
        points, initial_centroids.shape[1], cache=iterations > 1
    ) as blocks:
        return run_lloyd(
            blocks,
            [KMeansInit(initial_centroids, metric)],
            iterations,
            tolerance,
            track_arrivals,
        )[0]


def kmeans_step(
    points: DataFrame, centroids: Centroids, metrics: Sequence[str] = ("l2",)
) -> DataFrame:
    """Run one iteration per metric and return each cluster's updated ``centroid``, ``n_points`` and costs."""
    centroids = to_centroid_matrix(centroids)
    runs = fit_kmeans_models(
        points, [KMeansInit(centroids, metric) for metric in metrics], iterations=1
    )
    rows = [
        (run.metric, cluster_id, *stats)
        for run in runs
        for step in run.steps
        for cluster_id, stats in enumerate(
            zip(step.after, step.sizes, step.costs, step.floor_costs)
        )
    ]
    schema = f"metric STRING, {CENTROID_SCHEMA}, n_points BIGINT, cost DOUBLE, cost_truncated BIGINT"
    return create_small_dataframe(points.sparkSession, rows, schema)
