"""User embeddings computed from the friend graph alone, by random projection (Chen et al., 2019)."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from kindred.functions import kernels
from kindred.functions.packing import pack_vectors, run_starts, unpack_vectors
from kindred.functions.vectors import array_expr, vector_sum
from kindred.operators.graph.links import graph_users, find_hot_users, symmetric_links
from kindred.operators.graph.relay import MessagePassingGraph
from kindred.plans.scratch import ScratchScope, materialize, measured
from kindred.plans.skew import salted_join

EMBEDDING_DIMS = 32
# Up to this many links, joining a vector onto each link is faster than sharding the users first.
MAX_JOINED_LINKS = 500_000

_SHARD_STATE_SCHEMA = """shard BIGINT, user_id BIGINT, split BOOLEAN, degree BIGINT, targets ARRAY<BIGINT>,
    sums ARRAY<DOUBLE>, packed BINARY"""


def embed_users(
    lists: DataFrame, dims: int = EMBEDDING_DIMS, hops: int = 4, seed: int = 0
) -> DataFrame:
    """Return ``(user_id, degree, features)`` with unit vectors that are close for users in the same community.

    Each vector is initialized with random signs and replaced ``hops`` times by the sum over its neighbourhood.
    Neighbours are down-weighted by degree, so that very popular users do not blur community boundaries.
    """
    self_loops = graph_users(lists).selectExpr("user_id", "user_id AS friend_id")
    links = materialize(symmetric_links(lists).unionByName(self_loops))
    signs = array_expr(
        f"IF(xxhash64({seed}L, user_id, {dim + 1}) < 0, -1D, 1D)" for dim in range(dims)
    )
    propagate = (
        _propagate_by_join
        if hops < 1 or links.count() <= MAX_JOINED_LINKS
        else _propagate_by_shard
    )
    return propagate(links, signs, dims, hops)


def _propagate_by_join(links: DataFrame, signs: str, dims: int, hops: int) -> DataFrame:
    hot_keys = find_hot_users(links, "friend_id")
    vectors = (
        links.groupBy("user_id")
        .agg(expr("count(*) - 1 AS degree"))
        .selectExpr("*", f"{signs} AS features")
    )
    sums_expr = array_expr(f"sum(features[{dim}] * weight)" for dim in range(dims))
    for _ in range(hops):
        messages = vectors.selectExpr(
            "user_id AS friend_id", "features", "1 / sqrt(degree + 1) AS weight"
        )
        vectors = _normalize_vectors(
            salted_join(links, messages, ["friend_id"], hot_keys, "left")
            .groupBy("user_id")
            .agg(expr("count(*) - 1 AS degree"), expr(f"{sums_expr} AS sums"))
        )
    return materialize(vectors)


def _propagate_by_shard(
    links: DataFrame, signs: str, dims: int, hops: int
) -> DataFrame:
    """Propagate vectors with one shuffle per hop. Matches :func:`_propagate_by_join` to eleven decimal places.

    Each user's sum is packed and sent once to every shard that needs it. A ``split`` user has partial sums in
    several shards, which the receiving shard adds up.
    """

    def propagate_hop(inbox: pa.Table, state: pa.Table) -> pa.Table:
        inbox = inbox.sort_by([("user_id", "ascending"), ("origin", "ascending")])
        state = state.sort_by("user_id")
        routes = state.filter(state["users"].is_valid())
        receivers = state.filter(state["users"].is_null())
        sender_ids = inbox["user_id"].to_numpy()
        starts = run_starts(sender_ids)
        is_first_hop = "signs" in inbox.column_names
        block = (
            kernels.to_block(inbox["signs"], dims)
            if is_first_hop
            else unpack_vectors(inbox["packed"]).T
        )
        sums = np.add.reduceat(block, starts, axis=1)
        scales = np.sqrt(
            np.square(sums).sum(axis=0) * (inbox["degree"].to_numpy()[starts] + 1)
        )
        scaled_vectors = sums / np.where(scales > 0, scales, 1)
        neighbours = routes["users"].combine_chunks()
        src_indices = np.searchsorted(sender_ids[starts], routes["user_id"].to_numpy())
        src_indices = np.repeat(src_indices, neighbours.value_lengths().to_numpy())
        dst_indices = np.searchsorted(
            receivers["user_id"].to_numpy(), neighbours.flatten().to_numpy()
        )
        totals = kernels.sums_by_label(
            scaled_vectors.take(src_indices, axis=1), dst_indices, len(receivers)
        )
        receivers = receivers.drop_columns("users").append_column(
            "sums", kernels.to_list_array(totals)
        )
        return receivers.append_column("packed", pack_vectors(totals))

    with ScratchScope(links.sparkSession):
        graph = MessagePassingGraph(links.filter("user_id IS NOT NULL"))
        routes = graph.routes.withColumnRenamed("friend_id", "user_id")
        senders = _get_target_shards(routes)
        shard_state = _build_shard_state(routes, senders).repartition(
            graph.tasks, "shard"
        )
        # The signs are derived from the ids, so they can be computed after the shuffle.
        messages = senders.selectExpr(
            "explode(targets) AS shard", "user_id", "degree"
        ).repartition(graph.tasks, "shard")
        messages = messages.selectExpr("*", "0L AS origin", f"{signs} AS signs")
        for _ in range(hops):
            # Both sides share lineage, so re-alias their columns to avoid ambiguous references in the cogroup.
            grouped_messages, grouped_state = (
                df.toDF(*df.columns).groupBy("shard") for df in (messages, shard_state)
            )
            receivers = grouped_messages.cogroup(grouped_state).applyInArrow(
                propagate_hop, _SHARD_STATE_SCHEMA
            )
            messages = receivers.selectExpr(
                "explode(targets) AS shard",
                "user_id",
                "degree",
                "shard AS origin",
                "packed",
            )
            messages = messages.repartition(graph.tasks, "shard")
        partial_sums = materialize(
            receivers.select("user_id", "degree", "split", "sums")
        )

    merged_sums = (
        partial_sums.filter("split")
        .groupBy("user_id", "degree")
        .agg(expr(f"{vector_sum('sums', dims)} AS sums"))
    )
    null_users = links.filter("user_id IS NULL").selectExpr(
        "user_id", "0L AS degree", f"array_repeat(0D, {dims}) AS sums"
    )
    # One partition is enough: only hot users are split, and their number is bounded.
    remaining_sums = materialize(merged_sums.unionByName(null_users).repartition(1))
    return _normalize_vectors(
        partial_sums.filter("NOT split").drop("split").unionByName(remaining_sums)
    )


def _get_target_shards(routes: DataFrame) -> DataFrame:
    """Return ``(user_id, degree, targets)`` with the shards that need each user's sum. Assumes symmetric links."""
    agg_exprs = expr("sum(size(users)) - 1 AS degree"), expr(
        "collect_set(bigint(shard)) AS targets"
    )
    return measured(routes.groupBy("user_id").agg(*agg_exprs))


def _build_shard_state(routes: DataFrame, senders: DataFrame) -> DataFrame:
    """Build each shard's state: the destination ``users`` of each sum, plus one row per receiver in the shard."""
    # Every user has a self-loop, which identifies the single shard of a user who is not split.
    receiver_expr = (
        "explode(IF(split, users, array_intersect(users, array(user_id)))) AS user_id"
    )
    receivers = (
        routes.selectExpr("shard", "split", receiver_expr)
        .distinct()
        .join(senders, "user_id")
    )
    return receivers.unionByName(routes, allowMissingColumns=True).selectExpr(
        "bigint(shard) AS shard",
        "bigint(user_id) AS user_id",
        "split",
        "degree",
        "targets",
        "users",
    )


def _normalize_vectors(totals: DataFrame) -> DataFrame:
    norms = totals.selectExpr(
        "*",
        "explode(array(sqrt(aggregate(sums, 0D, (total, x) -> total + x * x)))) AS norm",
    )
    return norms.selectExpr(
        "user_id",
        "degree",
        "transform(sums, x -> IF(norm > 0, x / norm, 0D)) AS features",
    )
