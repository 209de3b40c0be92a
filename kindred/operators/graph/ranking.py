"""Top-N friend recommendations per user. All rankings are exact, regardless of list length."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from kindred.operators.graph.contenders import (
    ADAMIC_ADAR,
    MUTUAL_FRIENDS,
    select_candidates_per_user,
    find_heavy_users,
    generate_candidate_pairs,
    top_candidates_for_light_users,
    build_graph_with_loads,
    find_hot_candidates,
    top_candidates_for_heavy_users,
)
from kindred.operators.graph.links import (
    symmetrize_pairs,
    graph_users,
    count_in_degrees,
    join_both_users,
)
from kindred.operators.graph.paths import TwoHopGraph
from kindred.plans.scratch import measured
from kindred.plans.skew import HotKeys, salted_join, top_n

DEFAULT_TOP_N = 10


def top_candidates(
    candidates: DataFrame, n: int = DEFAULT_TOP_N, score_expr: str = "mutual_friends"
) -> DataFrame:
    """Return each user's top ``n`` candidates, ranked from 1 by the SQL ``score_expr`` descending, then ID ascending."""
    ranked = top_n(candidates, ["user_id"], f"{score_expr} DESC, candidate_id", n)
    return ranked.selectExpr("user_id", "rank", "* EXCEPT (user_id, rank)")


def rank_by_mutual_friends(
    graph: TwoHopGraph, n: int = DEFAULT_TOP_N, users: DataFrame | None = None
) -> DataFrame:
    """Return ``(user_id, rank, candidate_id, mutual_friends)`` for all users, or only for ``users`` if given."""

    def filter_to_users(df: DataFrame) -> DataFrame:
        return df if users is None else df.join(users, "user_id", "left_semi")

    heavy_users = find_heavy_users(graph)
    if heavy_users.isEmpty():
        return top_candidates(
            top_candidates_for_light_users(graph, n, filter_to_users), n
        )

    hot_keys = HotKeys.from_counts(heavy_users, ["user_id"], "load")
    light_candidates = top_candidates_for_light_users(
        graph,
        n,
        lambda df: filter_to_users(
            salted_join(df, heavy_users, ["user_id"], hot_keys, "left_anti")
        ),
    )
    heavy_candidates = top_candidates_for_heavy_users(
        graph,
        n,
        lambda df: salted_join(
            df, filter_to_users(heavy_users), ["user_id"], hot_keys, "left_semi"
        ),
    )
    return top_candidates(light_candidates, n).unionByName(
        top_candidates(heavy_candidates, n)
    )


def rank_by_adamic_adar(graph: TwoHopGraph, n: int = DEFAULT_TOP_N) -> DataFrame:
    """Rank candidates by Adamic-Adar ``weight``, to which longer shared lists contribute less.

    Weights are compared at nine decimal places so that floating-point summation order does not break ties.
    """

    def select_top_by_weight(candidates: DataFrame) -> DataFrame:
        return top_candidates(candidates, n, "floor(weight * 1e9 + 0.5D)")

    if graph.hubs is None:
        return select_candidates_per_user(graph, ADAMIC_ADAR, select_top_by_weight)
    return select_top_by_weight(
        symmetrize_pairs(generate_candidate_pairs(graph, n, ADAMIC_ADAR))
    )


def rank_by_jaccard(graph: TwoHopGraph, n: int = DEFAULT_TOP_N) -> DataFrame:
    """Rank candidates by Jaccard ``similarity``: sets containing both users divided by sets containing either.

    The graph must be built from links.
    """

    def select_top_by_similarity(candidates: DataFrame) -> DataFrame:
        similarity_expr = "mutual_friends / (bigint(user_label) + candidate_label - mutual_friends) AS similarity"
        return top_candidates(
            candidates.selectExpr("user_id", "candidate_id", similarity_expr),
            n,
            "similarity",
        )

    in_degrees = measured(count_in_degrees(graph.links, "listers"))
    if graph.hubs is None:
        return select_candidates_per_user(
            graph,
            MUTUAL_FRIENDS,
            select_top_by_similarity,
            in_degrees.selectExpr("user_id", "int(listers) AS label"),
        )
    pairs = generate_candidate_pairs(
        graph, n, preference=in_degrees.withColumnRenamed("listers", "preference")
    )
    scored_pairs = join_both_users(
        pairs, in_degrees, find_hot_candidates(graph, pairs)
    ).selectExpr(
        "user_a",
        "user_b",
        "mutual_friends / (listers_a + listers_b - mutual_friends) AS similarity",
    )
    return top_candidates(symmetrize_pairs(scored_pairs), n, "similarity")


def recommendation_lists(
    ranked: DataFrame, users: DataFrame | None = None
) -> DataFrame:
    """Return ``(user_id, recommendations)`` with IDs in rank order. ``users`` without candidates get an empty array."""
    recommendations_expr = "sort_array(collect_list(struct(rank, candidate_id))).candidate_id AS recommendations"
    recommendations = ranked.groupBy("user_id").agg(expr(recommendations_expr))
    if users is None:
        return recommendations
    return (
        users.select("user_id")
        .join(recommendations, "user_id", "left")
        .selectExpr("user_id", "coalesce(recommendations, array()) AS recommendations")
    )


def recommend_friends(lists: DataFrame, n: int = DEFAULT_TOP_N) -> DataFrame:
    """Recommend the ``n`` non-friends with the most mutual friends to each user in ``lists``."""
    return recommendation_lists(
        rank_by_mutual_friends(build_graph_with_loads(lists), n), graph_users(lists)
    )
