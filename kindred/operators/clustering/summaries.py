"""Faster k-means fits that first reduce the points to a coreset of a few hundred weighted means.

Every point contributes to one of the means, which are sampled as in scalable k-means++ (Bahmani et
al., 2012). Their number depends only on k, so iterating on them requires no pass over the data.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from kindred.functions import kernels
from kindred.functions.vectors import CLUSTERS, DIMS
from kindred.operators.clustering.blocks import PointBlocks
from kindred.operators.clustering.kmeans import (
    ITERATIONS,
    KMeansInit,
    LloydStep,
    lloyd_pass,
    run_lloyd,
)
from kindred.operators.clustering.model import Centroids, to_centroid_matrix
from kindred.operators.clustering.starts import sample_vectors
from kindred.sources.centroids import CENTROID_SCHEMA
from kindred.sources.tables import create_small_dataframe

SUMMARY_POINTS_PER_CLUSTER = 25
# Number of local search steps, each of which tries to improve an initialization by moving one centroid.
MOVES = 40


@dataclass(frozen=True)
class Summary:
    """A coreset of weighted ``means`` that represents all points."""

    means: np.ndarray
    weights: np.ndarray

    @classmethod
    def around(
        cls, blocks: PointBlocks, anchors: np.ndarray, size: int, seed: int
    ) -> "Summary":
        """Build in two passes: sample ``size`` vectors far from ``anchors``, then average points around both sets."""
        centres = np.concatenate(
            [anchors, sample_vectors(blocks, size, seed, away_from=anchors)]
        )
        [step] = lloyd_pass(blocks, [KMeansInit(centres)])
        non_empty = step.sizes > 0
        return cls(
            step.sums[non_empty] / step.sizes[non_empty, None],
            step.sizes[non_empty].astype(float),
        )

    def refine(self, centroids: np.ndarray, rng: np.random.Generator) -> np.ndarray:
        """Run weighted k-means on the means, then try moving one centroid at a time to a high-cost mean.

        A small coreset gets stuck in local minima more easily than the full data, which this local search
        compensates for (Lattanzi and Sohler, 2019).
        """
        centroids, costs = self._settle(centroids)
        for attempt in range(MOVES if costs.any() else 0):
            candidate = centroids.copy()
            candidate[attempt % len(candidate)] = self.means[_draw(costs, rng)]
            candidate, candidate_costs = self._settle(candidate)
            if candidate_costs.sum() < costs.sum():
                centroids, costs = candidate, candidate_costs
        return centroids

    def spread_start(self, k: int, rng: np.random.Generator) -> np.ndarray:
        """Select ``k`` of the means with k-means++, sampling each by its weighted distance from the earlier ones."""
        selected, sampling_weights = [], self.weights
        while len(selected) < k:
            selected.append(_draw(sampling_weights, rng))
            sampling_weights = (
                self.weights * kernels.nearest(self.means.T, self.means[selected])[1]
            )
        return self.means[selected]

    def _settle(self, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Run weighted Lloyd iterations and return the centroids and the resulting cost of each mean."""
        for _ in range(ITERATIONS):
            labels = kernels.approx_distances(self.means.T, centroids).argmin(axis=1)
            weights = (labels == np.arange(len(centroids))[:, None]) * self.weights
            sizes = weights.sum(axis=1, keepdims=True)
            previous = centroids
            centroids = np.where(
                sizes > 0, weights @ self.means / np.maximum(sizes, 1), centroids
            )
            if np.array_equal(previous, centroids):
                break
        return centroids, self.weights * kernels.nearest(self.means.T, centroids)[1]


@dataclass(frozen=True)
class ScoredModel:
    """Centroids with their exact cluster sizes and cost over all points, and the cost of each initialization tried."""

    centroids: np.ndarray
    sizes: np.ndarray
    cost: float
    trial_costs: tuple[float, ...] = ()

    def table(self, spark: SparkSession) -> DataFrame:
        """Return ``(cluster_id, centroid, n_points, cost)``, with the model's total cost repeated in each row."""
        rows = [
            (i, centroid, self.sizes[i], self.cost)
            for i, centroid in enumerate(self.centroids)
        ]
        return create_small_dataframe(
            spark, rows, f"{CENTROID_SCHEMA}, n_points BIGINT, cost DOUBLE"
        )

    def trials(self, spark: SparkSession) -> DataFrame:
        """Return ``(start, cost)`` for each initialization."""
        return create_small_dataframe(
            spark, list(enumerate(self.trial_costs)), "start INT, cost DOUBLE"
        )


def fit_approximate(
    points: DataFrame, initial_centroids: Centroids, seed: int = 0
) -> ScoredModel:
    """Fit from ``initial_centroids`` in four passes instead of twenty, reaching nearly the cost of a full fit."""
    initial_centroids = to_centroid_matrix(initial_centroids)
    with PointBlocks(points, initial_centroids.shape[1]) as blocks:
        summary = Summary.around(
            blocks,
            initial_centroids,
            SUMMARY_POINTS_PER_CLUSTER * len(initial_centroids),
            seed,
        )
        [run] = run_lloyd(
            blocks,
            [
                KMeansInit(
                    summary.refine(initial_centroids, np.random.default_rng(seed))
                )
            ],
            iterations=2,
        )
    last_step = run.steps[-1]
    return ScoredModel(last_step.before, last_step.sizes, last_step.cost)


def fit_with_restarts(
    points: DataFrame,
    k: int = CLUSTERS,
    dims: int = DIMS,
    n_starts: int = 5,
    iterations: int = 6,
    seed: int = 0,
) -> ScoredModel:
    """Sample ``n_starts`` initializations, fit them in shared passes and return the lowest-cost model.

    No cluster is empty if there are at least ``k`` distinct points. The result is deterministic for a given ``seed``.
    """
    with PointBlocks(points, dims) as blocks:
        anchors = sample_vectors(blocks, k, seed)
        if not len(anchors):
            return ScoredModel(np.zeros((k, dims)), np.zeros(k, dtype=np.int64), 0.0)
        summary = Summary.around(
            blocks, anchors, SUMMARY_POINTS_PER_CLUSTER * k, seed + 1
        )
        rng = np.random.default_rng(seed)
        inits = [
            KMeansInit(summary.refine(summary.spread_start(k, rng), rng))
            for _ in range(n_starts)
        ]
        trials = [run.steps[-1] for run in run_lloyd(blocks, inits, iterations)]
        best = _fill_empty_clusters(
            blocks, min(trials, key=lambda step: step.cost), seed
        )
    return ScoredModel(
        best.before, best.sizes, best.cost, tuple(step.cost for step in trials)
    )


def _draw(weights: np.ndarray, rng: np.random.Generator) -> int:
    """Sample an index with probability proportional to its weight."""
    return int((weights / rng.exponential(size=len(weights))).argmax())


def _fill_empty_clusters(blocks: PointBlocks, step: LloydStep, seed: int) -> LloydStep:
    """Reseed empty clusters with points that do not coincide with a centroid, until either runs out."""
    while len(empty_ids := np.flatnonzero(step.sizes == 0)):
        replacements = sample_vectors(
            blocks, len(empty_ids), seed, away_from=step.before
        )
        if not len(replacements):
            break
        centroids = step.before.copy()
        centroids[empty_ids[: len(replacements)]] = replacements
        [step] = lloyd_pass(blocks, [KMeansInit(centroids)])
    return step
