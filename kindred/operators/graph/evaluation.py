"""Evaluation metrics for recommendations: exposure, precision and recall."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from kindred.operators.graph.links import to_canonical_pairs, explode_links


def compute_exposure(ranked: DataFrame, users: DataFrame) -> DataFrame:
    """Count how often each user is recommended to others: in total, at rank 1, and reciprocally."""
    pairs = (
        to_canonical_pairs(
            ranked.selectExpr(
                "user_id", "candidate_id", "rank", "candidate_id AS offered"
            ),
            "candidate_id",
        )
        .groupBy("user_a", "user_b")
        .agg(
            *(
                expr(f"min(rank) FILTER (WHERE offered = user_{side}) AS rank_{side}")
                for side in "ab"
            )
        )
    )
    recommendations = pairs.selectExpr(
        "stack(2, user_a, rank_a, rank_b, user_b, rank_b, rank_a) AS (user_id, rank, back)"
    )
    return (
        recommendations.unionByName(users.select("user_id"), allowMissingColumns=True)
        .groupBy("user_id")
        .agg(
            expr("count(rank) AS times_offered"),
            expr("count_if(rank = 1) AS times_first"),
            expr("count(rank, back) AS times_reciprocal"),
        )
    )


def find_new_friendships(lists: DataFrame, events: DataFrame) -> DataFrame:
    """Return the distinct pairs that have an ``add`` event and no link in either direction in ``lists``."""
    added_pairs = to_canonical_pairs(
        events.filter("action = 'add' AND user_id != friend_id").select(
            "user_id", "friend_id"
        )
    )
    all_pairs = added_pairs.selectExpr("*", "false AS listed").unionByName(
        to_canonical_pairs(explode_links(lists)).selectExpr("*", "true AS listed")
    )
    return (
        all_pairs.groupBy("user_a", "user_b")
        .agg(expr("any(listed) AS listed"))
        .filter("NOT listed")
        .drop("listed")
    )


def compute_hit_rates(ranked: DataFrame, friendships: DataFrame, n: int) -> DataFrame:
    """Compute the precision and recall of the recommendations at each ``cutoff`` from 1 to ``n``.

    A friendship can be predicted from either side, so the recall denominator is twice the number of friendships.
    """
    recommendations = to_canonical_pairs(
        ranked.select("user_id", "candidate_id", "rank"), "candidate_id"
    )
    labeled = recommendations.join(
        friendships.selectExpr("*", "true AS hit"), ["user_a", "user_b"], "left"
    )
    counts_by_rank = labeled.groupBy("rank").agg(
        expr("count(*) AS offers"), expr("count(hit) AS hits")
    )
    # With rank 1, this row is included in every cutoff and guarantees that each cutoff has an output row.
    recall_denominator = friendships.selectExpr(
        "1 AS rank", "0L AS offers", "0L AS hits", "2 * count(*) AS possible"
    )
    return (
        counts_by_rank.unionByName(recall_denominator, allowMissingColumns=True)
        .filter(f"rank <= {n}")
        .selectExpr("*", f"explode(sequence(rank, {n})) AS cutoff")
        .groupBy("cutoff")
        .agg(
            expr("sum(offers) AS n_offers"),
            expr("sum(hits) AS n_hits"),
            expr("try_divide(sum(hits), sum(offers)) AS hit_rate"),
            expr("try_divide(sum(hits), sum(possible)) AS recall"),
        )
    )
