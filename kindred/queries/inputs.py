"""Common inputs shared by the queries."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from kindred.operators.clustering.assignment import assign_clusters
from kindred.operators.clustering.model import to_centroid_matrix
from kindred.operators.graph.contenders import build_graph_with_loads
from kindred.operators.graph.ranking import rank_by_mutual_friends
from kindred.sources.points import check_vectors
from kindred.sources.tables import read_table

METRICS = ("l2", "l1")


def friend_lists(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the typed friend lists without validation or cleaning."""
    return read_table(spark, sf_dir, "friend_lists")


def get_top_recommendations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each user's top ten candidates by mutual friend count."""
    return rank_by_mutual_friends(build_graph_with_loads(friend_lists(spark, sf_dir)))


def points(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the typed point vectors, keeping only those that are valid for clustering."""
    return check_vectors(read_table(spark, sf_dir, "point_vectors")).good


def read_initial_centroids(
    spark: SparkSession, sf_dir: str, set_name: str
) -> np.ndarray:
    """Read the named set of initial centroids as a matrix."""
    return to_centroid_matrix(
        read_table(spark, sf_dir, "start_centroids").filter(
            col("start_set") == set_name
        )
    )


def get_labelled_points(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the points labelled with their nearest centroid in the ``random`` set."""
    return assign_clusters(
        points(spark, sf_dir), read_initial_centroids(spark, sf_dir, "random")
    )
