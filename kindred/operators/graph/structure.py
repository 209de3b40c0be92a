"""Structural analysis of the friend graph: triangles, connected components and communities."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from kindred.operators.graph.links import (
    to_canonical_pairs,
    symmetrize_pairs,
    edges_with_listers,
    graph_users,
    find_hot_users,
    explode_links,
    undirected_edges,
    join_both_users,
)
from kindred.plans.layout import task_count
from kindred.plans.scratch import materialize, measured
from kindred.plans.skew import HotKeys, salted_join

# Label propagation iterations between checkpoints, which bounds the work lost to a failure.
ITERATIONS_PER_CHECKPOINT = 5


def list_triangles(
    edges: DataFrame, degrees: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Return ``(low, middle, high)``: the vertices of each triangle in the distinct ``edges``, by ascending degree.

    Edges are oriented from lower to higher degree. With m edges, this bounds the out-degree of even
    the most popular user by sqrt(2m), and each triangle is found exactly once.
    """
    oriented_edges = join_both_users(edges, degrees, hot_keys).selectExpr(
        "IF(degree_a <= degree_b, user_a, user_b) AS low",
        "IF(degree_a <= degree_b, user_b, user_a) AS high",
    )
    out_neighbours = materialize(
        oriented_edges.groupBy("low").agg(expr("collect_list(high) AS above"))
    )
    wedges = out_neighbours.selectExpr("low", "above", "explode(above) AS middle")
    joined = salted_join(
        wedges,
        out_neighbours.selectExpr("low AS middle", "above AS beyond"),
        ["middle"],
        hot_keys,
        "left",
    )
    return joined.selectExpr(
        "low", "middle", "explode(array_intersect(above, beyond)) AS high"
    )


def count_triangles(lists: DataFrame) -> DataFrame:
    """Return each user's ``degree``, number of ``triangles`` and local clustering ``coefficient``."""
    edges = materialize(undirected_edges(lists))
    endpoints = symmetrize_pairs(edges, "friend_id").unionByName(
        lists.select("user_id"), allowMissingColumns=True
    )
    degrees = measured(
        endpoints.groupBy("user_id").agg(expr("count(friend_id) AS degree"))
    )
    triangles = list_triangles(
        edges, degrees, HotKeys.from_counts(degrees, ["user_id"], "degree")
    )
    triangle_vertices = triangles.selectExpr(
        "stack(3, low, middle, high) AS user_id", "true AS corner"
    )
    return (
        triangle_vertices.unionByName(degrees, allowMissingColumns=True)
        .groupBy("user_id")
        .agg(expr("max(degree) AS degree"), expr("count(corner) AS triangles"))
        .selectExpr(
            "*",
            "IF(degree < 2, 0D, triangles / (degree * (degree - 1D) / 2)) AS coefficient",
        )
    )


def find_components(lists: DataFrame) -> DataFrame:
    """Return each user's ``component_id`` (the lowest ID in their connected component) and ``component_size``.

    Uses randomized contraction (Boegeholz, Brand and Todor, 2020): each round merges every node into a
    random representative from its neighbourhood, which shrinks the graph by a constant factor regardless
    of its diameter. High-degree nodes take priority, so a star contracts in a single round.
    """
    edges = measured(undirected_edges(lists))
    contractions = []
    while not edges.isEmpty():
        degrees = (
            symmetrize_pairs(edges).groupBy("user_id").agg(expr("count(*) AS degree"))
        )
        hot_keys = HotKeys.from_counts(degrees, ["user_id"], "degree")
        # The high bits hold log2 of the degree, and the low bits are a random tiebreaker.
        priority_expr = f"shiftleft(floor(log2(degree)), 56) + shiftrightunsigned(xxhash64({len(contractions)}, user_id), 8) AS lot"
        neighbourhoods = symmetrize_pairs(edges).unionByName(
            degrees.selectExpr("user_id", "user_id AS candidate_id")
        )
        candidates = salted_join(
            neighbourhoods,
            degrees.selectExpr("user_id AS candidate_id", priority_expr),
            ["candidate_id"],
            hot_keys,
            "left",
        )
        representatives = measured(
            candidates.groupBy("user_id").agg(
                expr("max_by(candidate_id, lot) AS label")
            )
        )
        contractions.append((representatives, hot_keys))
        relabelled = join_both_users(edges, representatives, hot_keys).filter(
            "label_a != label_b"
        )
        edges = measured(
            to_canonical_pairs(
                relabelled.selectExpr("label_a AS user_id", "label_b AS friend_id")
            ).distinct()
        )

    # Resolve labels in reverse order so that each join is only as large as the graph was in that round.
    labels = edges.selectExpr("user_a AS user_id", "user_b AS label")
    users = graph_users(lists).selectExpr("user_id", "user_id AS label")
    for round_labels, hot_keys in [*reversed(contractions), (users, HotKeys())]:
        final_labels = labels.selectExpr("user_id AS label", "label AS final")
        labels = salted_join(
            round_labels, final_labels, ["label"], hot_keys, "left"
        ).selectExpr("user_id", "coalesce(final, label) AS label")
    return _with_group_totals(
        labels, "min(user_id) AS component_id", "count(*) AS component_size"
    ).drop("label")


def propagate_labels(lists: DataFrame, sweeps: int = 10) -> DataFrame:
    """Return each user's ``community_id`` and ``community_size`` from label propagation over reciprocal links.

    In each of the ``sweeps`` iterations, all users synchronously adopt the most frequent label among
    their neighbours and themselves. Ties go to the lowest label.
    """
    reciprocal_edges = (
        edges_with_listers(explode_links(lists))
        .filter("size(listers) = 2")
        .drop("listers")
    )
    self_loops = graph_users(lists).selectExpr("user_id", "user_id AS voter")
    neighbourhoods = materialize(
        symmetrize_pairs(reciprocal_edges, "voter").unionByName(self_loops)
    )
    hot_keys = find_hot_users(neighbourhoods, "voter")

    labels = self_loops.withColumnRenamed("voter", "label")
    for iteration in range(sweeps):
        if iteration == 0:
            votes = neighbourhoods.withColumnRenamed("voter", "label")
        else:
            current_labels = (
                materialize(labels)
                if iteration % ITERATIONS_PER_CHECKPOINT == 0
                else labels
            )
            votes = salted_join(
                neighbourhoods,
                current_labels.withColumnRenamed("user_id", "voter"),
                ["voter"],
                hot_keys,
                "left",
            )
        if not hot_keys:
            # Without skew, one shuffle serves both aggregations and the next iteration's join.
            votes = votes.repartition(task_count(lists.sparkSession), "user_id")
        vote_counts = votes.groupBy("user_id", "label").agg(
            expr("-count(*) AS against")
        )
        labels = vote_counts.groupBy("user_id").agg(
            expr("min(struct(against, label)).label AS label")
        )
    communities = _with_group_totals(labels, "count(*) AS community_size")
    return communities.selectExpr("user_id", "label AS community_id", "community_size")


def _with_group_totals(labels: DataFrame, *agg_exprs: str) -> DataFrame:
    """Join per-``label`` aggregates back to each user. The join is salted because one label may cover nearly all users."""
    labels = materialize(labels)
    label_totals = labels.groupBy("label").agg(*map(expr, agg_exprs))
    return salted_join(labels, label_totals, ["label"], HotKeys.find(labels, ["label"]))
