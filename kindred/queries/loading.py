"""Queries for loading, validating and exporting data."""

from pyspark.sql import DataFrame, SparkSession

from kindred.jobs import load
from kindred.operators.reconcile import diff_links
from kindred.plans.layout import repartition_small_scan
from kindred.plans.scratch import scratch_path
from kindred.queries import sql
from kindred.sources.adjacency import id_text, parse_adjacency
from kindred.sources.centroids import write_centroids
from kindred.sources.points import check_vectors, parse_points
from kindred.sources.tables import read_table
from kindred.sources.text import read_numbered_lines


def load_adjacency(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Save raw adjacency lines as typed friend lists, and return each list as normalized text."""
    friend_lists_df = load.load_adjacency(
        spark,
        read_table(spark, sf_dir, "adjacency_lines"),
        scratch_path(spark, "lists"),
    )
    return friend_lists_df.selectExpr(
        "line_id",
        "user_id",
        f"{id_text('friends')} AS friends",
        "size(friends) AS n_friends",
    )


LOAD_ADJACENCY_SQL = f"""
    WITH {sql.TEXT_LISTS}
    SELECT list_id AS line_id, user_id, coalesce(array_to_string(friends, ','), '') AS friends,
           len(friends)::INT AS n_friends
    FROM lists"""


def load_points(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Save raw point lines as typed vectors, and return one row per coordinate."""
    points_df = load.load_points(
        spark, read_table(spark, sf_dir, "point_lines"), scratch_path(spark, "points")
    )
    return points_df.selectExpr("line_id", "posexplode(features) AS (dim, value)")


LOAD_POINTS_SQL = f"""
    SELECT line_id, dim::INT AS dim, features[dim + 1] AS value
    FROM {sql.valid_vectors(sql.parsed_lines("point_lines"))}, range(58) dims(dim)"""


def export_centroids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write each supplied centroid set to a file that can initialize a run, and read the lines back."""
    output_path = scratch_path(spark, "centroid-files")
    write_centroids(
        read_table(spark, sf_dir, "start_centroids"), output_path, by="start_set"
    )
    return read_numbered_lines(spark, output_path).select(
        "start_set", "line_no", "line"
    )


EXPORT_CENTROIDS_SQL = f"""
    SELECT start_set, cluster_id::INT AS line_no,
           array_to_string([printf('%.5f', {sql.rounded("x")}) FOR x IN centroid], ' ') AS line
    FROM start_centroids"""


def validate_adjacency_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quarantine adjacency lines that would fail in strict mode, with a rejection reason for each."""
    return parse_adjacency(read_table(spark, sf_dir, "adjacency_lines")).save_bad(
        scratch_path(spark, "quarantine")
    )


VALIDATE_ADJACENCY_LINES_SQL = f"""
    WITH {sql.CHECKED_ADJACENCY}
    SELECT line_id, file_name, line,
           CASE WHEN trim(line, ' ' || chr(9)) = '' THEN 'blank'
                WHEN NOT is_id[1] THEN 'bad_owner' ELSE 'bad_friend' END AS reason
    FROM checked WHERE NOT list_bool_and(is_id)"""


def validate_point_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quarantine point lines that would fail in strict mode, with a rejection reason for each."""
    validation_result = parse_points(
        repartition_small_scan(read_table(spark, sf_dir, "point_lines"))
    )
    return validation_result.save_bad(scratch_path(spark, "quarantine")).drop("line")


_FIRST_BAD_DIM = "if(len(features) >= 58, list_position([isfinite(x) IS TRUE FOR x IN features[:58]], false) - 1, NULL)"

VALIDATE_POINT_LINES_SQL = f"""
    SELECT line_id, file_name, if(len(features) < 58, 'short', 'bad_value') AS reason,
           {_FIRST_BAD_DIM}::INT AS bad_dim
    FROM {sql.parsed_lines("point_lines")} WHERE reason = 'short' OR bad_dim IS NOT NULL"""


def validate_point_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quarantine typed vectors that would corrupt distances and means, with a rejection reason for each."""
    validation_result = check_vectors(read_table(spark, sf_dir, "point_vectors"))
    return validation_result.save_bad(scratch_path(spark, "quarantine")).select(
        "point_id", "reason", "bad_dim"
    )


VALIDATE_POINT_VECTORS_SQL = f"""
    SELECT point_id,
           CASE WHEN features IS NULL THEN 'missing' WHEN len(features) < 58 THEN 'short'
                ELSE 'bad_value' END AS reason,
           {_FIRST_BAD_DIM}::INT AS bad_dim
    FROM point_vectors WHERE reason != 'bad_value' OR bad_dim IS NOT NULL"""


def reconcile_friend_links(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return links whose counts differ between the adjacency text and the stored lists, as a pre-import check."""
    incoming_df = parse_adjacency(read_table(spark, sf_dir, "adjacency_lines")).good
    return diff_links(incoming_df, read_table(spark, sf_dir, "friend_lists"))


RECONCILE_FRIEND_LINKS_SQL = f"""
    WITH {sql.TEXT_LISTS}
    SELECT user_id, friend_id, count(*) FILTER (in_text) AS n_text, count(*) FILTER (NOT in_text) AS n_table
    FROM (SELECT user_id, unnest(friends) AS friend_id, true AS in_text FROM lists
          UNION ALL SELECT user_id, unnest(friends), false FROM friend_lists)
    WHERE friend_id IS NOT NULL GROUP BY user_id, friend_id HAVING n_text != n_table"""
