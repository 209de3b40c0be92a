"""Find the items that given user pairs have in common, without expanding any list into pairs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from kindred.operators.graph.links import (
    symmetrize_pairs,
    edges_with_listers,
    find_hot_users,
    explode_links,
    join_both_users,
)
from kindred.plans.layout import repartition_small_scan, task_count_for_work
from kindred.plans.scratch import materialize, measured
from kindred.plans.skew import HotKeys, grid_join, concat_sorted_ids, salted_join, top_n

# Maximum length of a list that is scanned directly for each member's candidates.
MAX_SCANNED = 1 << 13
# Approximate number of list entries whose recommendations are looked up per task.
ENTRIES_PER_TASK = 500_000


def join_common_items(pairs: DataFrame, user_items: DataFrame) -> DataFrame:
    """Return one row of ``pairs`` for each ``item`` that both users have in ``user_items``.

    ``user_items`` is ``(user_id, item, ...)``. Its extra columns appear twice in the result, the second
    time as ``other_*``. Each pair is expanded by the items of the user with fewer items and then joined
    to the other user's items, so one high-degree user does not increase the cost of a pair. Both inputs
    are scanned several times and should be cheap to read.
    """
    extra_columns = [
        column for column in user_items.columns if column not in ("user_id", "item")
    ]
    item_counts = measured(user_items.groupBy("user_id").agg(expr("count(*) AS held")))
    hot_users = find_hot_users(pairs, "user_a", "user_b")
    oriented_pairs = materialize(
        join_both_users(pairs, item_counts, hot_users)
        .filter("held_a IS NOT NULL AND held_b IS NOT NULL")
        .selectExpr(
            *pairs.columns,
            "IF(held_a <= held_b, user_a, user_b) AS user_id",
            "IF(held_a <= held_b, user_b, user_a) AS other_id",
        )
    )
    other_items = user_items.selectExpr(
        "user_id AS other_id",
        "item",
        *(f"{name} AS other_{name}" for name in extra_columns),
    )
    pair_items = grid_join(oriented_pairs, user_items, ["user_id"])
    # Each item is looked up at most once per pair, so a join key can only be hot if its user is in many pairs.
    join_keys = ["other_id", "item"]
    hot_keys = (
        HotKeys.find(pair_items.filter(hot_users.holds(["other_id"])), join_keys)
        if hot_users
        else HotKeys()
    )
    return salted_join(pair_items, other_items, join_keys, hot_keys).drop(
        "user_id", "other_id"
    )


def explain_recommendations(lists: DataFrame, ranked: DataFrame) -> DataFrame:
    """Add ``via_users``, the owners who list both users, and their count ``n_via`` to each recommendation.

    Each user's recommendations are collected into one array, joined to every list that contains the
    user, and checked against that list's entries.
    """
    key_columns = ["user_id", "rank", "candidate_id"]
    recommendations = materialize(ranked.select(*key_columns))
    num_entries, max_list_size = lists.selectExpr(
        "sum(array_size(friends))", "max(array_size(friends))"
    ).first()
    num_partitions = task_count_for_work(
        lists.sparkSession, num_entries or 0, ENTRIES_PER_TASK
    )
    short_lists = _assign_list_ids(
        lists.filter(f"size(friends) BETWEEN 2 AND {MAX_SCANNED}")
    ).withColumnRenamed("user_id", "owner")
    members = short_lists.selectExpr(
        "explode(array_distinct(array_compact(friends))) AS user_id", "item"
    )
    hot_users = find_hot_users(explode_links(lists), "friend_id")

    candidates_by_user = recommendations.groupBy("user_id").agg(
        expr("collect_list(struct(rank, candidate_id)) AS offers")
    )
    candidates_by_user = candidates_by_user.selectExpr(
        "user_id", "offers.rank AS ranks", "offers.candidate_id AS ids"
    )
    via_owners = (
        salted_join(members, candidates_by_user, ["user_id"], hot_users, "left")
        .repartition(num_partitions, "item")
        .join(
            short_lists.repartition(num_partitions, "item").hint("shuffle_hash"), "item"
        )
        .selectExpr(
            "user_id",
            "inline(arrays_zip(ranks, ids)) AS (rank, candidate_id)",
            "owner",
            "friends",
        )
        .filter("array_contains(friends, candidate_id)")
        .drop("friends")
    )
    if (max_list_size or 0) > MAX_SCANNED:
        long_list_entries = _count_list_entries(
            lists.filter(f"size(friends) > {MAX_SCANNED}")
        ).drop("times")
        shared_lists = join_common_items(
            recommendations.toDF("user_a", "rank", "user_b"), long_list_entries
        )
        via_owners = via_owners.union(
            shared_lists.select("user_a", "rank", "user_b", "owner")
        )

    def aggregate_owners(df: DataFrame) -> DataFrame:
        return concat_sorted_ids(
            df.distinct(), key_columns, "owner", "via_users", "n_via"
        )

    # Only a pair of hot users can share too many owners for one task. All other pairs need just one shuffle.
    both_hot = (
        f"({hot_users.holds(['user_id'])} AND {hot_users.holds(['candidate_id'])})"
    )
    explained = aggregate_owners(
        via_owners.filter(f"NOT {both_hot}").repartition(
            num_partitions, "user_id", "candidate_id"
        )
    )
    return (
        explained.unionByName(aggregate_owners(via_owners.filter(both_hot)))
        if hot_users
        else explained
    )


def rank_existing_friends(lists: DataFrame, n: int) -> DataFrame:
    """Return each owner's top ``n`` listed friends, ranked by co-occurrences in other users' lists."""
    edges = materialize(
        edges_with_listers(explode_links(lists).filter("user_id != friend_id"))
    )
    entries = _count_list_entries(lists).filter("user_id != owner").drop("owner")
    shared_lists = join_common_items(edges.drop("listers"), entries)
    scores = shared_lists.groupBy("user_a", "user_b").agg(
        expr("sum(times * other_times) AS mutual_friends")
    )
    scored_edges = edges.join(scores, ["user_a", "user_b"], "left").fillna(
        {"mutual_friends": 0}
    )
    friends = (
        symmetrize_pairs(scored_edges, "friend_id")
        .filter("array_contains(listers, user_id)")
        .drop("listers")
    )
    ranked = top_n(friends, ["user_id"], "mutual_friends DESC, friend_id", n)
    return ranked.select("user_id", "rank", "friend_id", "mutual_friends")


def _assign_list_ids(lists: DataFrame) -> DataFrame:
    # Materialize the ids, since a retried task might otherwise assign different ones.
    return materialize(
        repartition_small_scan(lists).selectExpr(
            "user_id", "friends", "monotonically_increasing_id() AS item"
        )
    )


def _count_list_entries(lists: DataFrame) -> DataFrame:
    """Return ``(user_id, item, owner, times)``: how often each user occurs in the list with id ``item``."""
    entries = _assign_list_ids(lists).selectExpr(
        "explode(friends) AS user_id", "item", "user_id AS owner"
    )
    return materialize(
        entries.filter("user_id IS NOT NULL")
        .groupBy("user_id", "item", "owner")
        .agg(expr("count(*) AS times"))
    )
