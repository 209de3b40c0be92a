"""Queries on the friend graph: edges, user pairs, data quality and structure."""

from pyspark.sql import DataFrame, SparkSession

from kindred.jobs.groups import personal_group_table
from kindred.operators.graph import (
    estimates,
    intersections,
    links,
    pairs,
    quality,
    similar_lists,
    structure,
)
from kindred.operators.graph.influence import score_influence
from kindred.operators.graph.ranking import DEFAULT_TOP_N
from kindred.operators.graph.separation import estimate_separation
from kindred.plans.scratch import scratch_path
from kindred.queries import sql
from kindred.queries.inputs import friend_lists
from kindred.sources.adjacency import read_user_lines, write_adjacency


def friendship_edges(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the distinct undirected edges."""
    return links.friendship_edges(friend_lists(spark, sf_dir))


FRIENDSHIP_EDGES_SQL = f"""
    WITH {sql.GRAPH}
    SELECT DISTINCT least(user_id, friend_id) AS user_a, greatest(user_id, friend_id) AS user_b FROM entries"""


def graph_users(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return all users who need a recommendation row, including those who appear only in other users' lists."""
    return links.graph_users(friend_lists(spark, sf_dir))


GRAPH_USERS_SQL = f"WITH {sql.GRAPH} SELECT user_id, user_id IN (SELECT user_id FROM lists) AS owns_list FROM users"


def shared_friend_pairs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return every two-hop path, with the list owner as the intermediate user."""
    return pairs.shared_friend_pairs(friend_lists(spark, sf_dir))


SHARED_FRIEND_PAIRS_SQL = f"""
    WITH {sql.GRAPH}
    SELECT a.friend_id AS user_a, b.friend_id AS user_b, a.user_id AS via_user
    FROM entries a JOIN entries b ON a.list_id = b.list_id AND a.friend_id < b.friend_id"""


def mutual_friend_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count mutual friends for each user pair, including pairs who are already friends."""
    return pairs.mutual_friend_counts(friend_lists(spark, sf_dir))


MUTUAL_FRIEND_COUNTS_SQL = f"""
    SELECT user_a, user_b, count(*) AS mutual_friends FROM ({SHARED_FRIEND_PAIRS_SQL}) GROUP BY ALL"""


def pair_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute pair scores from the typed friend lists; existing friends and self-pairs score 0."""
    return pairs.pair_scores(friend_lists(spark, sf_dir))


PAIR_SCORES_SQL = f"WITH {sql.GRAPH}, {sql.PAIR_SCORES} FROM pair_scores"


def audit_friend_lists(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report, per list owner, the data quality issues that silently affect scores."""
    return quality.audit_lists(friend_lists(spark, sf_dir))


AUDIT_FRIEND_LISTS_SQL = f"""
    WITH {sql.GRAPH},
    pooled AS (SELECT user_id, count(*) AS n_rows, flatten(list(coalesce(friends, []))) AS ids FROM lists GROUP BY 1),
    unanswered AS (
        SELECT user_id, friend_id IN (SELECT user_id FROM lists) AS owns
        FROM sets s ANTI JOIN sets back ON back.user_id = s.friend_id AND back.friend_id = s.user_id),
    report AS (
        SELECT user_id, n_rows, len(ids) - list_count(ids) AS n_null,
               (list_count(ids) - list_unique(ids))::BIGINT AS n_repeated, list_contains(ids, user_id) AS lists_self,
               (SELECT count(*) FROM unanswered u WHERE u.user_id = p.user_id AND owns) AS n_one_way,
               (SELECT count(*) FROM unanswered u WHERE u.user_id = p.user_id AND NOT owns) AS n_unknown
        FROM pooled p)
    FROM report WHERE n_rows > 1 OR lists_self OR n_null + n_repeated + n_one_way + n_unknown > 0"""


def repair_friend_lists(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write cleaned, symmetric adjacency lists as text with one line per user, and read them back."""
    output_path = scratch_path(spark, "repaired-lists")
    write_adjacency(
        quality.repair_lists(friend_lists(spark, sf_dir)),
        output_path,
        friends="friends",
    )
    return read_user_lines(spark, output_path).selectExpr(
        "user_id",
        "ids AS friends",
        "IF(ids = '', 0L, length(ids) - length(replace(ids, ',')) + 1L) AS n_friends",
    )


REPAIR_FRIEND_LISTS_SQL = f"""
    WITH {sql.GRAPH}
    SELECT user_id, coalesce(string_agg(friend_id, ',' ORDER BY friend_id), '') AS friends,
           count(friend_id) AS n_friends
    FROM users LEFT JOIN neighbours USING (user_id) GROUP BY user_id"""


def list_length_distribution(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the distribution of list lengths and the fraction of all pairs generated by the longest lists."""
    return quality.compute_length_distribution(friend_lists(spark, sf_dir))


LIST_LENGTH_DISTRIBUTION_SQL = """
    WITH counted AS (
        SELECT coalesce(list_count(friends), 0)::INT AS list_length,
               coalesce(list_sum([len([b FOR b IN friends IF a < b]) FOR a IN friends]), 0) AS pairs
        FROM friend_lists),
    lengths AS (SELECT list_length, count(*) AS n_lists, sum(pairs)::BIGINT AS n_pairs FROM counted GROUP BY 1)
    SELECT *, sum(n_pairs) OVER (ORDER BY list_length DESC) / nullif(sum(n_pairs) OVER (), 0) AS tail_share
    FROM lengths"""


def closest_friends(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each list owner's top ten existing friends by mutual friend count."""
    return intersections.rank_existing_friends(
        friend_lists(spark, sf_dir), DEFAULT_TOP_N
    )


CLOSEST_FRIENDS_SQL = f"""
    WITH {sql.GRAPH},
    shared AS (
        SELECT a.friend_id AS user_id, b.friend_id, count(*) AS n
        FROM entries a JOIN entries b USING (list_id)
        WHERE a.user_id NOT IN (a.friend_id, b.friend_id) GROUP BY a.friend_id, b.friend_id),
    ties AS (
        SELECT user_id, friend_id, coalesce(n, 0) AS mutual_friends
        FROM sets LEFT JOIN shared USING (user_id, friend_id))
    SELECT user_id, rank, friend_id, mutual_friends FROM {sql.top_ten_per_user("ties", "mutual_friends DESC, friend_id")}"""


def triangle_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each user's triangle count and local clustering coefficient."""
    return structure.count_triangles(friend_lists(spark, sf_dir))


TRIANGLE_COUNTS_SQL = f"""
    WITH {sql.GRAPH},
    degrees AS (SELECT user_id, count(friend_id) AS degree FROM users LEFT JOIN neighbours USING (user_id) GROUP BY 1),
    closed AS (
        SELECT a.user_id, count(*) AS n
        FROM neighbours a JOIN neighbours b ON a.user_id = b.user_id AND a.friend_id < b.friend_id
        JOIN neighbours c ON c.user_id = a.friend_id AND c.friend_id = b.friend_id GROUP BY 1)
    SELECT user_id, degree, coalesce(n, 0) AS triangles,
           if(degree < 2, 0, triangles / (degree * (degree - 1) / 2)) AS coefficient
    FROM degrees LEFT JOIN closed USING (user_id)"""


def connected_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the graph's connected components; mutual-friend recommendations never cross components."""
    return structure.find_components(friend_lists(spark, sf_dir))


CONNECTED_COMPONENTS_SQL = f"""
    WITH RECURSIVE {sql.GRAPH},
    reached AS (
        SELECT user_id, user_id AS origin FROM users
        ANTI JOIN (FROM neighbours WHERE friend_id < user_id) USING (user_id)
        UNION SELECT friend_id, origin FROM reached JOIN neighbours USING (user_id) WHERE origin < friend_id),
    components AS (SELECT user_id, min(origin) AS component_id FROM reached GROUP BY 1)
    SELECT *, count(*) OVER (PARTITION BY component_id) AS component_size FROM components"""


def friend_communities(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect communities with ten iterations of label propagation over reciprocal friendships."""
    return structure.propagate_labels(friend_lists(spark, sf_dir), sweeps=10)


FRIEND_COMMUNITIES_SQL = f"""
    WITH RECURSIVE {sql.GRAPH},
    ballots AS MATERIALIZED (
        (SELECT user_id, friend_id AS voter FROM sets INTERSECT SELECT friend_id, user_id FROM sets)
        UNION SELECT user_id, user_id FROM users),
    spread AS (
        SELECT 0 AS sweep, user_id, user_id AS community_id FROM users
        UNION ALL
        SELECT sweep + 1, b.user_id, community_id FROM ballots b JOIN spread s ON s.user_id = b.voter
        WHERE sweep < 10 GROUP BY sweep, b.user_id, community_id
        QUALIFY row_number() OVER (PARTITION BY b.user_id ORDER BY count(*) DESC, community_id) = 1)
    SELECT user_id, community_id, count(*) OVER (PARTITION BY community_id) AS community_size
    FROM spread WHERE sweep = 10"""


def approx_two_hop_reach(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate how many users share a mutual friend with each user, to size candidate sets cheaply."""
    return estimates.estimate_two_hop_reach(friend_lists(spark, sf_dir))


def approx_similar_lists(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find pairs of users with five or more friends each whose friend sets have Jaccard similarity of at least 0.8."""
    return similar_lists.find_similar_sets(
        links.distinct_links(friend_lists(spark, sf_dir)), threshold=0.8, min_size=5
    )


APPROX_SIMILAR_LISTS_SQL = f"""
    WITH {sql.GRAPH},
    sized AS (SELECT *, count(*) OVER (PARTITION BY user_id) AS n FROM sets QUALIFY n >= 5)
    SELECT a.user_id AS user_a, b.user_id AS user_b, count(*) / (a.n + b.n - count(*)) AS similarity
    FROM sized a JOIN sized b ON a.friend_id = b.friend_id AND a.user_id < b.user_id
    GROUP BY a.user_id, b.user_id, a.n, b.n HAVING 5 * count(*) >= 4 * (a.n + b.n - count(*))"""


def user_influence(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each user's influence score to within 1%, giving more weight to links from influential users."""
    return score_influence(friend_lists(spark, sf_dir))


def personal_groups_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group each user's friends into connected components of their ego network, and save them as suggested lists."""
    return personal_group_table(
        friend_lists(spark, sf_dir), scratch_path(spark, "personal-groups")
    )


PERSONAL_GROUPS_JOB_SQL = f"""
    WITH RECURSIVE {sql.GRAPH},
    ties AS MATERIALIZED (
        SELECT a.user_id, a.friend_id, b.friend_id AS other_id
        FROM neighbours a JOIN neighbours b USING (user_id)
        SEMI JOIN neighbours c ON c.user_id = a.friend_id AND c.friend_id = b.friend_id),
    reached(user_id, friend_id, member) AS (
        SELECT user_id, friend_id, friend_id FROM neighbours
        UNION SELECT user_id, other_id, member FROM reached JOIN ties USING (user_id, friend_id))
    SELECT user_id, friend_id, min(member) AS group_id, count(*) AS group_size,
           count(DISTINCT min(member)) OVER (PARTITION BY user_id) AS n_groups
    FROM reached GROUP BY user_id, friend_id"""


def approx_separation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate each user's mean shortest-path length to all reachable users."""
    return estimate_separation(friend_lists(spark, sf_dir))
