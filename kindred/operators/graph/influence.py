"""Global influence scores: PageRank (Brin and Page, 1998) with a guaranteed per-user error bound."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from kindred.operators.graph.links import distinct_links, graph_users
from kindred.plans.scratch import ScratchScope, measured
from kindred.plans.skew import HotKeys, salted_join

# Iterations that reuse one shuffle of the links before the scores are checkpointed and tested for convergence.
ITERATIONS_PER_CHECKPOINT = 6


def score_influence(
    lists: DataFrame, damping: float = 0.85, tolerance: float = 0.01
) -> DataFrame:
    """Return ``(user_id, n_listers, influence)`` for every id in ``lists``. The influence scores sum to 1.

    With probability ``damping``, a random walk moves to one of the distinct other users in the current
    user's list. Otherwise, and always from a user with no outgoing links, it teleports to a random user.
    Influence is the walk's stationary probability, with a relative error of at most ``tolerance`` per user.

    Teleportation is uniform, so the probabilities are proportional to the solution of
    ``score = 1 + incoming contributions``, which is monotonic in the constant term. If an iteration changes no
    score by more than ``e``, every score has a relative error of at most ``e``; this is the stopping criterion.
    """
    if not 0 <= damping < 1:
        raise ValueError(f"damping must be at least 0 and below 1, got {damping}")
    if not tolerance > 0:
        raise ValueError(f"tolerance must be positive, got {tolerance}")
    # Tighten the threshold to allow for error in the sum used to normalize the scores.
    convergence_threshold = tolerance / (2 + tolerance)
    with ScratchScope(lists.sparkSession) as scope:
        transitions, hot = _build_transitions(lists, damping)
        # Spark infers this filter for every iteration but the last, which would then need its own shuffle of the links.
        non_null_transitions = transitions.filter("friend_id IS NOT NULL")
        null_users = transitions.filter("friend_id IS NULL").selectExpr(
            "user_id", "0L AS n_listers"
        )
        scores = transitions.filter("user_id = friend_id").selectExpr(
            "user_id", "1D AS score"
        )
        while True:
            for _ in range(ITERATIONS_PER_CHECKPOINT):
                scores = _step(scores, non_null_transitions, hot)
            scores = measured(scores.unionByName(null_users, allowMissingColumns=True))
            num_users, total_score, total_delta, max_delta = scores.selectExpr(
                "count(*)", "sum(score)", "sum(gain)", "max(abs(gain))"
            ).first()
            if num_users == 0 or max_delta <= convergence_threshold:
                return scope.keep(
                    scores.select(
                        "user_id",
                        "n_listers",
                        (col("score") / total_score).alias("influence"),
                    )
                )
            # Rescale so that an iteration would preserve the total, skipping the many iterations that only grow it.
            scores = scores.withColumn(
                "score",
                1 + (col("score") - 1) * (num_users / (num_users - total_delta)),
            )


def _build_transitions(lists: DataFrame, damping: float) -> tuple[DataFrame, HotKeys]:
    """Return each link with the ``share`` of its source's score that it carries, and hot keys for high out-degrees.

    Every user also gets a zero-weight self-loop, so that no user is dropped between iterations.
    """
    links = measured(distinct_links(lists))
    out_degrees = measured(links.groupBy("user_id").agg(expr("count(*) AS list_size")))
    hot = HotKeys.from_counts(out_degrees, ["user_id"], "list_size")
    weighted_links = salted_join(links, out_degrees, ["user_id"], hot, "left").select(
        "user_id", "friend_id", (damping / col("list_size")).alias("share")
    )
    self_loops = graph_users(lists).selectExpr(
        "user_id", "user_id AS friend_id", "0D AS share"
    )
    return measured(weighted_links.unionByName(self_loops)), hot


def _step(scores: DataFrame, transitions: DataFrame, hot: HotKeys) -> DataFrame:
    contributions = salted_join(
        transitions, scores.select("user_id", "score"), ["user_id"], hot, "left"
    )
    return contributions.groupBy(expr("friend_id AS user_id")).agg(
        expr("1 + sum(share * score) AS score"),
        expr("1 + sum(IF(user_id = friend_id, -score, share * score)) AS gain"),
        expr("count(*) - 1 AS n_listers"),
    )
