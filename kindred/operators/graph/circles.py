"""Split each user's friends into social circles, such as family and colleagues.

Every triangle in the graph contributes one edge to the ego network of each of its vertices. A user's groups are
the connected components of their ego network, excluding the user.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr, lit, pmod, xxhash64

from kindred.functions.proximity import union_components
from kindred.operators.graph.links import symmetrize_pairs, undirected_edges
from kindred.operators.graph.structure import find_components, list_triangles
from kindred.plans.layout import repartition_by_key, task_count
from kindred.plans.scratch import ScratchScope, measured
from kindred.plans.skew import CELLS_PER_TASK, HotKeys, salted_join

# Number of edges a task processes at once. Larger ego networks use distributed connected components.
MAX_LOCAL_EDGES = 250_000


def find_ego_components(friend_lists: DataFrame) -> DataFrame:
    """Return ``(user_id, friend_id, group_id, group_size, n_groups)`` for each user and each of their neighbours.

    Two neighbours share a group if a path through the user's other neighbours connects them. ``group_id`` is the
    lowest id in the group, and ``n_groups`` counts the user's groups, including singletons.
    """
    with ScratchScope(friend_lists.sparkSession) as scope:
        edges = measured(undirected_edges(friend_lists))
        links = symmetrize_pairs(edges, "friend_id")
        degrees = measured(links.groupBy("user_id").agg(expr("count(*) AS degree")))
        hot_keys = HotKeys.from_counts(degrees, ["user_id"], "degree")

        labels = _label_connected_friends(
            measured(list_triangles(edges, degrees, hot_keys))
        )
        members = links.join(labels, ["user_id", "friend_id"], "left")
        members = measured(
            members.withColumn("group_id", coalesce("group_id", "friend_id"))
        )

        group_key = ["user_id", "group_id"]
        group_sizes = members.groupBy(*group_key).agg(expr("count(*) AS group_size"))
        group_counts = group_sizes.groupBy("user_id").agg(expr("count(*) AS n_groups"))
        groups = measured(
            salted_join(group_sizes, group_counts, ["user_id"], hot_keys, "left")
        )
        result = salted_join(
            members,
            groups,
            group_key,
            HotKeys.from_counts(groups, group_key, "group_size"),
            "left",
        )
        return scope.keep(
            result.select("user_id", "friend_id", "group_id", "group_size", "n_groups")
        )


def _label_connected_friends(triangles: DataFrame) -> DataFrame:
    """Return ``(user_id, friend_id, group_id)`` for friends with at least one edge in the user's ego network."""
    edges = triangles.selectExpr(
        "stack(3, low, middle, high, middle, low, high, high, low, middle) AS (user_id, a, b)"
    )
    hot_users = measured(
        edges.groupBy("user_id").count().filter(f"count > {MAX_LOCAL_EDGES}")
    )
    n_buckets = max(
        CELLS_PER_TASK * task_count(edges.sparkSession),
        3 * triangles.count() // MAX_LOCAL_EDGES,
    )
    if hot_users.isEmpty():
        return _label_components_locally(edges, n_buckets)
    hot_keys = HotKeys.from_counts(hot_users, ["user_id"], "count")
    small, large = (
        salted_join(edges, hot_users, ["user_id"], hot_keys, how)
        for how in ("left_anti", "left_semi")
    )
    # Treat each (user, friend) pair as a node, so that one run finds the components of all large ego networks.
    nodes = measured(
        large.selectExpr(
            "array(user_id, a) AS user_id", "array(array(user_id, b)) AS friends"
        )
    )
    components = find_components(nodes).selectExpr(
        "user_id[0] AS user_id",
        "user_id[1] AS friend_id",
        "component_id[1] AS group_id",
    )
    return components.unionByName(_label_components_locally(small, n_buckets))


def _label_components_locally(edges: DataFrame, n_buckets: int) -> DataFrame:
    def label_bucket(bucket: pa.Table) -> pa.Table:
        users = np.tile(bucket["user_id"].to_numpy(), 2)
        friends = np.concatenate([bucket["a"], bucket["b"]])
        order = np.lexsort((friends, users))
        users, friends = users[order], friends[order]
        is_new = np.append(
            True, (users[1:] != users[:-1]) | (friends[1:] != friends[:-1])
        )
        node_ids = np.empty_like(order)
        node_ids[order] = np.cumsum(is_new) - 1
        roots = union_components(np.arange(is_new.sum()), *node_ids.reshape(2, -1))
        return pa.table(
            {
                "user_id": users[is_new],
                "friend_id": friends[is_new],
                "group_id": friends[is_new][roots],
            }
        )

    bucketed = repartition_by_key(
        edges.withColumn("lot", pmod(xxhash64("user_id"), lit(n_buckets))), "lot"
    )
    return bucketed.groupBy("lot").applyInArrow(
        label_bucket, "user_id BIGINT, friend_id BIGINT, group_id BIGINT"
    )
