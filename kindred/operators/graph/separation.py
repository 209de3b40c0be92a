"""Estimate degrees of separation from each user's distance to a set of landmarks (Eppstein and Wang, 2001).

A multi-source breadth-first search (BFS) tracks all landmarks at once in a bitset of a few longs, and every
connected component reuses the same bits. Components with no more users than landmarks are computed exactly.
Larger ones are sorted by distance from their highest-degree user, and landmarks are sampled at even intervals
in that order, so that peripheral users and long chains are represented proportionally.
"""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import expr, lit

from kindred.operators.graph.links import graph_users, explode_symmetric_links
from kindred.operators.graph.relay import MessagePassingGraph, arrivals
from kindred.operators.graph.structure import find_components
from kindred.plans.ordering import with_positions
from kindred.plans.scratch import ScratchScope, measured
from kindred.plans.skew import HotKeys, salted_join

NUM_LANDMARKS = 1024


def estimate_separation(lists: DataFrame, landmarks: int = NUM_LANDMARKS) -> DataFrame:
    """Return ``(user_id, degree, mean_hops)``: the mean distance to all reachable users, or null for isolated users.

    The error decreases with the square root of ``landmarks`` and is about 1% by default. Runs one join per hop
    of the graph's diameter.
    """
    if landmarks < 1:
        raise ValueError(f"landmarks must be at least 1, got {landmarks}")
    with ScratchScope(lists.sparkSession) as scope:
        graph = MessagePassingGraph(explode_symmetric_links(lists))
        users = measured(
            _assign_landmark_bits(
                measured(_profile_components(lists, graph, landmarks)), landmarks
            )
        )
        hop_sums = _sum_landmark_distances(
            graph, users.filter("bit IS NOT NULL"), landmarks
        )

        # Distances from the BFS root are exact, so use the sampling error on them to correct every user's estimate.
        sample_weight_expr = f"greatest(1D, component_size / {landmarks})"
        correction = expr(
            f"sum(depth * IF(bit IS NULL, 1, 1 - {sample_weight_expr})) AS missed"
        )
        join_keys = ["component_id"]
        corrections = measured(users.groupBy("component_id").agg(correction))
        user_stats = salted_join(
            users.join(hop_sums, "user_id", "left"),
            corrections,
            join_keys,
            HotKeys.find(users, join_keys),
            "left",
        )
        total_hops_expr = f"greatest(hop_sum * {sample_weight_expr} + missed, 2 * (component_size - 1) - degree)"
        mean_hops_expr = f"IF(degree > 0, {total_hops_expr} / (component_size - 1), NULL) AS mean_hops"
        return scope.keep(user_stats.selectExpr("user_id", "degree", mean_hops_expr))


def _profile_components(
    lists: DataFrame, graph: MessagePassingGraph, landmarks: int
) -> DataFrame:
    """Return each user's ``degree``, ``component_id`` and ``component_size``, plus BFS positions in large components.

    Running :func:`_compute_bfs_positions` from the highest-degree user also finds that user's component, which is
    usually most of the graph. Connected components only need to be computed for the remaining users.
    """
    users = measured(
        graph_users(lists)
        .select("user_id")
        .join(graph.degrees, "user_id", "left")
        .fillna({"degree": 0})
    )
    bfs_positions = _compute_bfs_positions(
        graph, users.filter("degree > 0").withColumn("component_id", lit(0))
    )
    users = measured(users.join(bfs_positions, "user_id", "left"))
    main_component = users.filter("depth IS NOT NULL")
    remaining = users.filter("depth IS NULL").select("user_id", "degree")
    main_id, main_size = (
        lit(value).cast("long")
        for value in main_component.selectExpr("min(user_id)", "count(*)").first()
    )

    components = find_components(
        measured(
            remaining.join(graph.blocks, "user_id", "left").select("user_id", "friends")
        )
    )
    remaining = measured(
        components.join(remaining, "user_id", "left").fillna({"degree": 0})
    )
    remaining = remaining.join(
        _compute_bfs_positions(
            graph, remaining.filter(f"component_size > {landmarks}")
        ),
        "user_id",
        "left",
    )
    return main_component.withColumns(
        {"component_id": main_id, "component_size": main_size}
    ).unionByName(remaining.fillna({"depth": 0}))


def _breadth_first_search(
    graph: MessagePassingGraph,
    start: DataFrame,
    next_frontier: Callable[[GroupedData], DataFrame],
) -> DataFrame:
    """Run a BFS from ``start`` and return all frontiers, each with its distance in ``hops``.

    ``next_frontier`` aggregates each user's incoming messages and their rows in the last two frontiers, flagged as
    ``known``. Links are symmetric, so older frontiers cannot be revisited, and each step writes only new visits.
    """
    frontiers = [measured(start)]
    while not frontiers[-1].isEmpty():
        delivered = graph.deliver(
            frontiers[-1].withColumnRenamed("user_id", "friend_id"), "inner"
        )
        messages = arrivals(delivered).withColumn("known", lit(False))
        visited = reduce(DataFrame.unionByName, frontiers[-2:]).withColumn(
            "known", lit(True)
        )
        frontiers.append(
            measured(next_frontier(messages.unionByName(visited).groupBy("user_id")))
        )
    return reduce(
        DataFrame.unionByName,
        (
            frontier.withColumn("hops", lit(hops))
            for hops, frontier in enumerate(frontiers)
        ),
    )


def _compute_bfs_positions(graph: MessagePassingGraph, users: DataFrame) -> DataFrame:
    """Return each user's BFS ``depth`` from their component's highest-degree user.

    Also returns ``bearing``, a sort key that is similar for users on the same branch of the BFS tree.
    """

    def next_frontier(grouped: GroupedData) -> DataFrame:
        return grouped.agg(
            expr("IF(any(known), NULL, min(bearing) + hash(user_id)) AS bearing")
        ).dropna()

    roots = users.groupBy("component_id").agg(
        expr("max(struct(degree, user_id)).user_id AS user_id")
    )
    frontiers = _breadth_first_search(
        graph, roots.selectExpr("user_id", "0L AS bearing"), next_frontier
    )
    return frontiers.withColumnRenamed("hops", "depth")


def _assign_landmark_bits(users: DataFrame, landmarks: int) -> DataFrame:
    """Assign a ``bit`` index to the landmarks, sampled at the midpoints of equal intervals of each sorted component."""
    positioned = with_positions(
        users, ["component_id"], ["depth", "bearing", "user_id"]
    )
    landmark_count_template = (
        f"((position + {{}}) * least(width, {landmarks}) + width DIV 2) DIV width"
    )
    bit_expr = f"IF({landmark_count_template.format(1)} > {landmark_count_template.format(0)}, int({landmark_count_template.format(0)}), NULL) AS bit"
    return positioned.selectExpr(
        "user_id", "degree", "component_id", "component_size", "depth", bit_expr
    )


def _sum_landmark_distances(
    graph: MessagePassingGraph, sources: DataFrame, landmarks: int
) -> DataFrame:
    """Return ``(user_id, hop_sum)``: the total distance from each user to all landmarks in their component."""
    word_cols = [f"word_{i}" for i in range(-(-landmarks // 64))]

    def next_frontier(grouped: GroupedData) -> DataFrame:
        new_bits = (
            expr(f"bit_or({word}) & ~bit_or(IF(known, {word}, 0L)) AS {word}")
            for word in word_cols
        )
        return grouped.agg(*new_bits).filter(f"({' | '.join(word_cols)}) != 0")

    initial_bit_exprs = (
        f"IF(bit DIV 64 = {i}, shiftleft(1L, bit % 64), 0L) AS {word}"
        for i, word in enumerate(word_cols)
    )
    frontiers = _breadth_first_search(
        graph, sources.selectExpr("user_id", *initial_bit_exprs), next_frontier
    )
    bit_count_expr = " + ".join(f"bit_count({word})" for word in word_cols)
    return frontiers.groupBy("user_id").agg(
        expr(f"sum(bigint(hops) * ({bit_count_expr})) AS hop_sum")
    )
