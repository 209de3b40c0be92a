"""Hierarchical clustering with bisecting k-means.

All candidate leaves are evaluated in the same passes, so the number of passes scales with the
depth of the tree rather than its number of leaves.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from kindred.functions import kernels
from kindred.functions.vectors import CLUSTERS, DIMS
from kindred.operators.clustering.blocks import PointBlocks
from kindred.sources.tables import create_small_dataframe

PASSES_PER_SPLIT = 3


@dataclass(frozen=True)
class ClusterNode:
    """Summary statistics of the points under a node: count, mean, and scatter matrix around the mean."""

    size: int
    mean: np.ndarray
    scatter: np.ndarray

    @property
    def cost(self) -> float:
        """The sum of squared distances to the mean."""
        return float(np.trace(self.scatter))

    def first_pivots(self) -> np.ndarray:
        """Return initial pivots: the mean plus and minus one standard deviation along the first principal component."""
        variances, directions = np.linalg.eigh(self.scatter / self.size)
        offset = directions[:, -1] * np.sqrt(max(variances[-1], 0))
        return np.stack([self.mean - offset, self.mean + offset])


@dataclass(frozen=True)
class ClusterTree:
    """A binary tree of ``nodes`` with two ``pivots`` per internal node, keyed by path of 0s and 1s from the root.

    Each point is routed to the child with the nearer pivot.
    """

    dims: int
    nodes: dict[str, ClusterNode]
    pivots: dict[str, np.ndarray]

    def assign(self, points: DataFrame) -> DataFrame:
        """Add a ``path`` column identifying each point's leaf."""
        dims, pivots = self.dims, self.pivots

        @arrow_udf("STRING")
        def leaf(features: pa.Array) -> pa.Array:
            paths = np.empty(len(features), dtype=object)
            for path, members in kernels.assign_to_leaves(
                kernels.to_block(features, dims), pivots
            ).items():
                paths[members] = path
            return pa.array(paths, pa.string())

        return points.withColumn("path", leaf("features"))

    def table(self, spark: SparkSession) -> DataFrame:
        """Return one row per node: ``(path, centroid, n_points, cost, pivot)``."""
        rows = [
            (
                path,
                node.mean,
                node.size,
                node.cost,
                self.pivots[path[:-1]][int(path[-1])] if path else None,
            )
            for path, node in sorted(self.nodes.items())
        ]
        schema = "path STRING, centroid ARRAY<DOUBLE>, n_points BIGINT, cost DOUBLE, pivot ARRAY<DOUBLE>"
        return create_small_dataframe(spark, rows, schema)


def fit_tree(
    points: DataFrame, max_leaves: int = CLUSTERS, dims: int = DIMS
) -> ClusterTree:
    """Greedily fit a tree with ``max_leaves`` non-empty leaves, or one per distinct point if there are fewer."""
    pivots: dict[str, np.ndarray] = {}
    evaluated_paths: set[str] = set()
    with PointBlocks(points, dims) as blocks:
        nodes = _compute_leaf_stats(blocks, {})
        while True:
            tree, min_gain = _build_greedy_tree(dims, nodes, pivots, max_leaves)
            # A node's cost is an upper bound on the gain from splitting it.
            candidate_paths = [
                path
                for path, node in tree.nodes.items()
                if path not in evaluated_paths and node.cost > min_gain
            ]
            if not candidate_paths:
                return tree
            evaluated_paths.update(candidate_paths)
            trial_pivots = {
                path: nodes[path].first_pivots() for path in candidate_paths
            }
            for _ in range(PASSES_PER_SPLIT):
                leaf_stats = _compute_leaf_stats(blocks, tree.pivots | trial_pivots)
                trial_pivots = {
                    path: pair
                    for path, pair in trial_pivots.items()
                    if {path + "0", path + "1"} <= leaf_stats.keys()
                }
                pivots |= trial_pivots
                nodes |= {
                    path + side: leaf_stats[path + side]
                    for path in trial_pivots
                    for side in "01"
                }
                trial_pivots = {
                    path: np.stack([leaf_stats[path + side].mean for side in "01"])
                    for path in trial_pivots
                }


def _build_greedy_tree(
    dims: int,
    nodes: dict[str, ClusterNode],
    pivots: dict[str, np.ndarray],
    max_leaves: int,
) -> tuple[ClusterTree, float]:
    """Greedily apply the evaluated splits. Return the tree and the gain that a new split must exceed."""
    tree_paths, gains = [""] if nodes else [], {}
    while len(gains) < max_leaves - 1:
        candidate_gains = {
            path: nodes[path].cost - nodes[path + "0"].cost - nodes[path + "1"].cost
            for path in tree_paths
            if path in pivots and path not in gains
        }
        if not candidate_gains:
            break
        best_path = max(candidate_gains, key=candidate_gains.get)
        gains[best_path] = candidate_gains[best_path]
        tree_paths += [best_path + "0", best_path + "1"]
    tree = ClusterTree(
        dims,
        {path: nodes[path] for path in tree_paths},
        {path: pivots[path] for path in gains},
    )
    return tree, (
        min(gains.values(), default=np.inf) if len(gains) == max_leaves - 1 else 0.0
    )


def _compute_leaf_stats(
    blocks: PointBlocks, pivots: dict[str, np.ndarray]
) -> dict[str, ClusterNode]:
    """Assign every point to a leaf and compute statistics for the non-empty leaves, in one pass."""

    def summarise(block: np.ndarray) -> dict:
        members_by_leaf = kernels.assign_to_leaves(block, pivots)
        return {
            path: kernels.moments(block[:, members])
            for path, members in members_by_leaf.items()
            if len(members)
        }

    def merge(left: dict, right: dict) -> dict:
        return (
            left
            | right
            | {
                path: kernels.merge_moments(left[path], right[path])
                for path in left.keys() & right
            }
        )

    return {
        path: ClusterNode(*moments)
        for path, moments in (blocks.fold(summarise, merge) or {}).items()
    }
