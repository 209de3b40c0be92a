"""Friend recommendation and vector clustering on Spark.

This package exports the core readers, operators and writers. End-to-end jobs are in
``kindred.jobs`` and ``kindred.streaming``, and additional analyses in ``kindred.operators``.
"""

from kindred.operators.clustering.assignment import (
    assign_clusters,
    centroid_distances,
    clustering_cost,
    update_centroids,
)
from kindred.operators.clustering.kmeans import KMeansResult, fit_kmeans, kmeans_step
from kindred.operators.graph.links import friendship_edges, graph_users
from kindred.operators.graph.pairs import (
    friend_candidates,
    mutual_friend_counts,
    pair_scores,
    shared_friend_pairs,
)
from kindred.operators.graph.ranking import (
    recommend_friends,
    recommendation_lists,
    top_candidates,
)
from kindred.plans.scratch import ScratchScope
from kindred.session import build_session
from kindred.sources.centroids import read_centroids, write_centroids
from kindred.sources.points import check_vectors, read_vectors
from kindred.sources.quarantine import BadInputError

__all__ = [
    "BadInputError",
    "KMeansResult",
    "ScratchScope",
    "assign_clusters",
    "build_session",
    "centroid_distances",
    "check_vectors",
    "clustering_cost",
    "fit_kmeans",
    "friend_candidates",
    "friendship_edges",
    "graph_users",
    "kmeans_step",
    "mutual_friend_counts",
    "pair_scores",
    "read_centroids",
    "read_vectors",
    "recommend_friends",
    "recommendation_lists",
    "shared_friend_pairs",
    "top_candidates",
    "update_centroids",
    "write_centroids",
]
