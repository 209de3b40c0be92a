"""Friend recommendation queries: the baseline ranking, alternative rankings and evaluation."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from kindred.jobs.learn import train_friend_ranker
from kindred.jobs.recommend import build_introduction_table, build_recommendation_table
from kindred.operators.graph import (
    estimates,
    evaluation,
    intersections,
    links,
    pairs,
    ranking,
    walks,
)
from kindred.operators.graph.paths import TwoHopGraph
from kindred.plans.scratch import scratch_path
from kindred.queries import sql
from kindred.queries.inputs import friend_lists, get_top_recommendations
from kindred.sources.adjacency import id_text
from kindred.sources.tables import read_table

# Train/test split for the learned ranker: add events before this timestamp are the training set.
TRAINING_CUTOFF = datetime(2025, 3, 17)


def recommend_friends(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Save each user's top ten non-friends by mutual friend count and return them formatted as text."""
    recommendations_df = build_recommendation_table(
        friend_lists(spark, sf_dir), scratch_path(spark, "recommendations")
    )
    return recommendations_df.selectExpr(
        "user_id",
        f"{id_text('recommendations')} AS recommendations",
        "size(recommendations) AS n_recommended",
    )


RECOMMEND_FRIENDS_SQL = f"""
    WITH {sql.GRAPH}
    SELECT user_id, coalesce(ids, '') AS recommendations, coalesce(n, 0)::INT AS n_recommended
    FROM users LEFT JOIN {sql.recommendation_lists()} USING (user_id)"""


def friend_candidates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each user's non-friends who share at least one mutual friend."""
    return pairs.friend_candidates(pairs.pair_scores(friend_lists(spark, sf_dir)))


FRIEND_CANDIDATES_SQL = f"WITH {sql.GRAPH} FROM {sql.candidates()}"


def top_candidates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each user's top ten candidates with their scores and ranks."""
    return get_top_recommendations(spark, sf_dir)


TOP_CANDIDATES_SQL = f"WITH {sql.RECOMMENDATIONS} SELECT user_id, rank, candidate_id, mutual_friends FROM offers"


def recommend_jaccard(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank candidates by Jaccard similarity, so that popular accounts do not dominate."""
    return ranking.rank_by_jaccard(
        TwoHopGraph.from_links(links.distinct_links(friend_lists(spark, sf_dir)))
    )


RECOMMEND_JACCARD_SQL = f"""
    WITH {sql.GRAPH},
    counted AS (SELECT *, count(*) OVER (PARTITION BY friend_id) AS n FROM sets),
    scored AS {sql.candidates("counted", "count(*) / (max(a.n) + max(b.n) - count(*)) AS similarity")}
    SELECT user_id, rank, candidate_id, similarity FROM {sql.top_ten_per_user("scored", "similarity DESC, candidate_id")}"""


def recommend_adamic_adar(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank candidates by the Adamic-Adar index, which down-weights high-degree mutual friends."""
    return ranking.rank_by_adamic_adar(
        TwoHopGraph.from_links(links.distinct_links(friend_lists(spark, sf_dir)))
    )


RECOMMEND_ADAMIC_ADAR_SQL = f"""
    WITH {sql.GRAPH},
    sized AS (SELECT *, count(*) OVER (PARTITION BY user_id) AS n FROM sets),
    scored AS {sql.candidates("sized", "sum(1 / ln(a.n)) AS weight")}
    SELECT user_id, rank, candidate_id, weight FROM {sql.top_ten_per_user("scored", "round(weight, 9) DESC, candidate_id")}"""


def recommend_undirected(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank candidates on the deduplicated, undirected graph, where a link in either direction is a friendship."""
    return ranking.rank_by_mutual_friends(
        TwoHopGraph.from_links(links.symmetric_links(friend_lists(spark, sf_dir)))
    )


RECOMMEND_UNDIRECTED_SQL = f"""
    WITH {sql.GRAPH}
    SELECT user_id, rank, candidate_id, mutual_friends FROM {sql.top_ten_per_user(sql.candidates("neighbours"))}"""


def approx_recommend_friends(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Approximate the exact ranking at linear cost, regardless of the number of high-degree users."""
    return estimates.rank_approximately(friend_lists(spark, sf_dir))


def recommend_random_walk(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank candidates by random-walk proximity, which also reaches users more than two hops away."""
    return walks.rank_by_walks(links.undirected_edges(friend_lists(spark, sf_dir)))


def learned_friend_ranking(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank candidates by predicted add probability, using a model trained on add events before the cutoff."""
    events = read_table(spark, sf_dir, "friend_events")
    output_path = scratch_path(spark, "learned-ranking")
    return train_friend_ranker(
        friend_lists(spark, sf_dir), events, TRAINING_CUTOFF, output_path
    )


def recommendation_reasons(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Explain each recommendation by listing the mutual friends it is based on."""
    return intersections.explain_recommendations(
        friend_lists(spark, sf_dir), get_top_recommendations(spark, sf_dir)
    )


RECOMMENDATION_REASONS_SQL = f"""
    WITH {sql.RECOMMENDATIONS},
    via AS (
        SELECT DISTINCT o.user_id, rank, candidate_id, a.user_id AS owner
        FROM offers o JOIN entries a ON a.friend_id = o.user_id
        JOIN entries b ON b.list_id = a.list_id AND b.friend_id = o.candidate_id)
    SELECT user_id, rank, candidate_id, string_agg(owner, ',' ORDER BY owner) AS via_users, count(*) AS n_via
    FROM via GROUP BY ALL"""


def recommendation_exposure(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count how often each user is recommended, to reveal popularity bias and users with no exposure."""
    return evaluation.compute_exposure(
        get_top_recommendations(spark, sf_dir),
        links.graph_users(friend_lists(spark, sf_dir)),
    )


RECOMMENDATION_EXPOSURE_SQL = f"""
    WITH {sql.RECOMMENDATIONS}
    SELECT u.user_id, count(o.rank) AS times_offered, count(*) FILTER (o.rank = 1) AS times_first,
           count(back.rank) AS times_reciprocal
    FROM users u LEFT JOIN offers o ON o.candidate_id = u.user_id
    LEFT JOIN offers back ON back.user_id = o.candidate_id AND back.candidate_id = o.user_id
    GROUP BY u.user_id"""


def recommendation_hit_rate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backtest the recommendations against the friendships that users made afterwards."""
    new_friendships = evaluation.find_new_friendships(
        friend_lists(spark, sf_dir), read_table(spark, sf_dir, "friend_events")
    )
    return evaluation.compute_hit_rates(
        get_top_recommendations(spark, sf_dir), new_friendships, ranking.DEFAULT_TOP_N
    )


RECOMMENDATION_HIT_RATE_SQL = f"""
    WITH {sql.RECOMMENDATIONS},
    adds AS (SELECT user_id, friend_id FROM friend_events WHERE action = 'add' AND user_id != friend_id),
    made AS (FROM adds UNION SELECT friend_id, user_id FROM adds EXCEPT SELECT user_id, friend_id FROM neighbours)
    SELECT cutoff::INT AS cutoff, count(rank) AS n_offers, count(friend_id) AS n_hits,
           n_hits / nullif(n_offers, 0) AS hit_rate, n_hits / (SELECT nullif(count(*), 0) FROM made) AS recall
    FROM range(1, 11) cutoffs(cutoff) LEFT JOIN offers o ON rank <= cutoff
    LEFT JOIN made m ON m.user_id = o.user_id AND m.friend_id = o.candidate_id
    GROUP BY cutoffs.cutoff"""


def match_introductions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Save the best pairs of non-friends to introduce to each other, capped at ten introductions per user."""
    return build_introduction_table(
        friend_lists(spark, sf_dir), scratch_path(spark, "introductions")
    )
