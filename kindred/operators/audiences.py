"""Audience metrics: point-in-time audience size per author, and audience overlap between clusters."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, theta_sketch_agg, theta_union_agg

from kindred.operators.graph.history import build_link_periods
from kindred.operators.graph.links import find_hot_users, explode_links
from kindred.operators.timelines import with_active_period_count
from kindred.plans.scratch import ScratchScope, measured
from kindred.plans.skew import HotKeys, salted_join
from kindred.sources.events import validate_friend_events

# A theta sketch retains up to 2^SKETCH_BITS hashes (about 1 MB).
SKETCH_BITS = 17
# Number of tasks whose sketches are pre-aggregated together before the final union.
TASKS_PER_MERGE = 128


def count_post_audiences(
    friend_lists: DataFrame,
    friend_events: DataFrame,
    vectors: DataFrame,
    point_events: DataFrame,
) -> DataFrame:
    """Return ``(event_id, point_id, author_id, audience)`` for each distinct point event.

    ``audience`` is the number of other users who listed the point's author just before the event, computed by
    applying ``friend_events`` to ``friend_lists`` in event-time order. It is null if the author or timestamp is missing.
    """
    with ScratchScope(friend_lists.sparkSession) as scope:
        distinct_events = point_events.select(
            "event_id", "point_id", "event_ts"
        ).distinct()
        authors = vectors.selectExpr("point_id", "user_id AS author_id")
        posts = measured(
            salted_join(
                distinct_events,
                authors,
                ["point_id"],
                HotKeys.find(point_events, ["point_id"]),
                "left",
            )
        )
        periods = build_link_periods(
            friend_lists, validate_friend_events(friend_events).good
        )
        periods = measured(
            periods.selectExpr("friend_id AS author_id", "since", "until")
        )

        has_author_and_ts = "author_id IS NOT NULL AND event_ts IS NOT NULL"
        counts_df = with_active_period_count(
            posts.filter(has_author_and_ts),
            periods,
            ["author_id"],
            "event_ts",
            "audience",
        )
        counts_df = counts_df.unionByName(
            posts.filter(f"NOT ({has_author_and_ts})"), allowMissingColumns=True
        )
        return scope.keep(
            counts_df.select("event_id", "point_id", "author_id", "audience")
        )


def build_audience_sketches(
    friend_lists: DataFrame,
    user_clusters: DataFrame,
    k: int,
    lg_nom_entries: int = SKETCH_BITS,
) -> DataFrame:
    """Return ``(cluster_id, sketch)`` with a theta sketch of the audience of each of ``k`` clusters.

    A cluster's audience is every user who lists one of its members, excluding self-links. ``user_clusters`` is
    ``(user_id, cluster_id)``. Duplicates do not affect a sketch, so links need no deduplication. Sketches can
    be saved and unioned with those built from later friend lists.
    """
    links = explode_links(friend_lists).filter("user_id != friend_id")
    authors = user_clusters.selectExpr(
        "user_id AS friend_id", "int(cluster_id) AS cluster_id"
    )
    audience_members = salted_join(
        links, authors, ["friend_id"], find_hot_users(links, "friend_id")
    )
    all_clusters = friend_lists.sparkSession.range(k, numPartitions=1).selectExpr(
        "int(id) AS cluster_id"
    )
    return (
        audience_members.unionByName(all_clusters, allowMissingColumns=True)
        .withColumn("lot", expr(f"spark_partition_id() DIV {TASKS_PER_MERGE}"))
        .groupBy("cluster_id", "lot")
        .agg(theta_sketch_agg("user_id", lg_nom_entries).alias("sketch"))
        .groupBy("cluster_id")
        .agg(theta_union_agg("sketch", lg_nom_entries).alias("sketch"))
    )


def estimate_audience_overlaps(
    sketches: DataFrame, lg_nom_entries: int = SKETCH_BITS
) -> DataFrame:
    """Return ``(cluster_a, cluster_b, both_estimate, either_estimate)`` for each pair of clusters.

    ``sketches`` comes from :func:`build_audience_sketches`. The intersection and union counts are exact while the
    audiences fit in a sketch. Beyond that, the standard error of either count is at most
    ``sqrt(count * union / 2**lg_nom_entries)``, or 0.3% of the union by default.
    """
    sketches = measured(sketches)
    pairs_df = sketches.filter("cluster_id > 0").selectExpr(
        "cluster_id AS cluster_b",
        "sketch AS other",
        "explode(sequence(0, cluster_id - 1)) AS cluster_a",
    )
    intersection_size = (
        "bigint(round(theta_sketch_estimate(theta_intersection(sketch, other))))"
    )
    union_size = f"bigint(round(theta_sketch_estimate(theta_union(sketch, other, {lg_nom_entries}))))"
    return (
        sketches.withColumnRenamed("cluster_id", "cluster_a")
        .join(pairs_df, "cluster_a")
        .selectExpr(
            "cluster_a",
            "cluster_b",
            f"least({intersection_size}, {union_size}) AS both_estimate",
            f"{union_size} AS either_estimate",
        )
    )
