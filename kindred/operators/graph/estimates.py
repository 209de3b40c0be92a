"""Approximate algorithms for graphs whose longest lists make exact computation expensive."""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, expr, lit

from kindred.functions import kernels
from kindred.operators.graph.contenders import MUTUAL_FRIENDS, build_graph_with_loads
from kindred.operators.graph.hubs import add_hub_scores, build_hub_signatures
from kindred.operators.graph.links import (
    to_canonical_pairs,
    symmetrize_pairs,
    count_in_degrees,
    explode_links,
)
from kindred.operators.graph.paths import (
    TwoHopGraph,
    explode_hub_entries,
    assign_hub_ids,
)
from kindred.operators.graph.ranking import (
    DEFAULT_TOP_N,
    rank_by_mutual_friends,
    top_candidates,
)
from kindred.operators.graph.tiles import tile_arrays
from kindred.plans.layout import repartition_by_key, repartition_small_scan, task_count
from kindred.plans.scratch import ScratchScope, measured
from kindred.plans.skew import HotKeys, grid_join, salted_join, top_n

# HyperLogLog sketches have 2^12 registers, for a standard error of 1.6%.
SKETCH_BITS = 12
# Maximum number of long lists in one user's signature. Users in more lists are scored row by row.
MAX_SIGNATURE = 1024
# Candidates kept from the short lists, and top members kept per long list, as a multiple of the requested number.
OVERFETCH_FACTOR = 3
# Number of MinHash values per member used as the sort key within a list.
SORTED_HASHES = 12
# Number of sampled users whose exact scores are used to validate a ranking.
MEASURED_USERS = 128
# Multipliers for block size and candidate count on each attempt, before falling back to the exact ranking.
WIDENING_FACTORS = (1, 4)


def rank_approximately(
    lists: DataFrame,
    n: int = DEFAULT_TOP_N,
    long_list: int = 256,
    block_members: int = 1024,
    accuracy: float = 0.965,
) -> DataFrame:
    """Return ``(user_id, rank, candidate_id)`` with valid candidates that score nearly as high as the exact top ``n``.

    Lists of up to ``long_list`` entries yield each user's top candidates across those lists. A longer list
    is sorted by the MinHashes of its members' long lists, which places members with many shared lists together,
    and is split into blocks of ``block_members``. Each block finds its members' top candidates with a
    matrix product over all their long lists. Every list therefore contributes, and the cost is linear in the
    number of entries; a candidate is missed only if it falls in a different block of every shared list.

    On a sample of users, the total score is at least ``accuracy`` times the optimum. A ranking below that
    threshold is retried with larger blocks, and then falls back to the exact ranking.
    """
    if not 0 <= accuracy <= 1:
        raise ValueError(f"accuracy must lie between 0 and 1, got {accuracy}")
    with ScratchScope(lists.sparkSession) as scope:
        exact_scores = measured(_score_sampled_users(lists))
        min_total_score = accuracy * _sum_weighted_scores(
            top_candidates(exact_scores, n)
        )
        for factor in WIDENING_FACTORS:
            ranked = measured(
                _rank_in_blocks(
                    lists,
                    n,
                    long_list,
                    factor * block_members,
                    factor * OVERFETCH_FACTOR * n,
                )
            )
            if (
                _sum_weighted_scores(
                    exact_scores.join(ranked, ["user_id", "candidate_id"])
                )
                >= min_total_score
            ):
                return scope.keep(ranked)
        return scope.keep(
            rank_by_mutual_friends(build_graph_with_loads(lists), n).drop(
                "mutual_friends"
            )
        )


def _score_sampled_users(lists: DataFrame) -> DataFrame:
    """Return ``(user_id, candidate_id, mutual_friends, weight)`` for all candidates of a sample of users.

    Users in many lists have the highest scores, so they are sampled with higher probability. ``weight`` is the
    number of users each sampled user represents (priority sampling: Duffield, Lund and Thorup, 2007).
    """
    links = explode_links(lists)
    priority = expr(f"listed * {1 << 32}D / (pmod(xxhash64(user_id), {1 << 32}) + 1)")
    in_degrees = count_in_degrees(links, "listed").withColumn("priority", priority)
    sampled_users = in_degrees.orderBy(desc("priority"), "user_id").take(
        MEASURED_USERS + 1
    )
    threshold = (
        sampled_users.pop().priority if len(sampled_users) > MEASURED_USERS else 0
    )
    weight_cases = "".join(
        f"WHEN {user.user_id}L THEN {max(1, threshold / user.listed)!r}D "
        for user in sampled_users
    )
    sample_ids_expr = f"CAST(array({', '.join(f'{user.user_id}L' for user in sampled_users)}) AS ARRAY<BIGINT>)"
    sampled_lists = lists.selectExpr(
        "friends", f"explode(array_intersect({sample_ids_expr}, friends)) AS user_id"
    )
    existing_pairs = symmetrize_pairs(to_canonical_pairs(links)).filter(
        col("user_id").isin([user.user_id for user in sampled_users])
    )
    return (
        sampled_lists.repartition(task_count(lists.sparkSession))
        .selectExpr(
            "*", "size(friends) - size(array_remove(friends, user_id)) AS times"
        )
        .selectExpr("user_id", "times", "explode(friends) AS candidate_id")
        .filter("user_id != candidate_id")
        .groupBy("user_id", "candidate_id")
        .agg(expr("sum(times) AS mutual_friends"))
        .join(existing_pairs, ["user_id", "candidate_id"], "left_anti")
        .withColumn(
            "weight", expr(f"CASE user_id {weight_cases}END" if sampled_users else "1D")
        )
    )


def _sum_weighted_scores(scores: DataFrame) -> float:
    return scores.agg(expr("sum(weight * mutual_friends)")).first()[0] or 0.0


def _rank_in_blocks(
    lists: DataFrame, n: int, long_list: int, block_members: int, num_candidates: int
) -> DataFrame:
    sized_lists = lists.selectExpr("size(friends) AS list_size", "friends")
    links = explode_links(lists)
    existing_pairs = symmetrize_pairs(to_canonical_pairs(links).distinct())
    entries, candidate_dfs = _split_frequent_users(
        assign_hub_ids(sized_lists.filter(f"list_size > {long_list}"))
    )
    link_counts = existing_pairs.groupBy("user_id").agg(expr("count(*) AS n_known"))
    signatures = measured(
        build_hub_signatures(entries, MUTUAL_FRIENDS).join(
            link_counts, "user_id", "left"
        )
    )

    short_lists = sized_lists.filter(f"list_size BETWEEN 2 AND {long_list}")
    if not short_lists.isEmpty():
        graph = TwoHopGraph(tile_arrays(short_lists, long_list), None, links)
        short_list_ranking = rank_by_mutual_friends(graph, num_candidates)
        pairs = short_list_ranking.selectExpr(
            "user_id AS user_a", "candidate_id AS user_b", "mutual_friends"
        )
        candidate_dfs.append(add_hub_scores(pairs, signatures, MUTUAL_FRIENDS))
    scored = (
        reduce(
            DataFrame.union,
            candidate_dfs,
            _score_block_candidates(_blocks(signatures, n, block_members)),
        )
        .groupBy("user_id", "candidate_id")
        .agg(expr("max(mutual_friends) AS mutual_friends"))
        .join(existing_pairs, ["user_id", "candidate_id"], "left_anti")
    )
    return top_candidates(scored, n).drop("mutual_friends")


def _split_frequent_users(long_lists: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """Return the entries of users within ``MAX_SIGNATURE``, and the scores of all pairs involving a user above it."""
    entries = explode_hub_entries(long_lists)
    if long_lists.count() <= MAX_SIGNATURE:
        return entries, []
    entries = measured(entries)
    frequent_users = measured(
        entries.groupBy("user_id").count().filter(f"count > {MAX_SIGNATURE}")
    )
    hot_keys = HotKeys.from_counts(frequent_users, ["user_id"], "count")
    frequent_entries = salted_join(
        entries, frequent_users, ["user_id"], hot_keys, "left_semi"
    )
    candidates = entries.selectExpr("hub", "user_id AS user_b", "times AS times_b")
    scores = (
        grid_join(
            frequent_entries.selectExpr("hub", "user_id AS user_a", "times"),
            candidates,
            ["hub"],
        )
        .filter("user_a != user_b")
        .groupBy("user_a", "user_b")
        .agg(expr("sum(times * times_b) AS mutual_friends"))
    )
    return salted_join(entries, frequent_users, ["user_id"], hot_keys, "left_anti"), [
        symmetrize_pairs(scores)
    ]


def _blocks(signatures: DataFrame, n: int, block_members: int) -> DataFrame:
    """Assign each user to a ``block`` in each of their long lists.

    ``wanted`` is the number of candidates to fetch so that ``n`` remain after existing links are excluded.
    """
    memberships = signatures.selectExpr(
        "user_id",
        f"{n} + coalesce(n_known, 0) AS wanted",
        "signature.hub AS hubs",
        "signature.times AS weights",
        "inline(signature)",
    )
    single_blocks = memberships.filter(f"list_size <= {block_members}").withColumn(
        "block", lit(0)
    )
    oversized = memberships.filter(f"list_size > {block_members}")
    if oversized.isEmpty():
        return single_blocks
    min_hashes = expr(
        f"slice(sort_array(transform(hubs, other -> xxhash64(hub, other))), 1, {SORTED_HASHES})"
    )
    sort_cols = ["hub", "hashes", "user_id"]
    ordered = (
        oversized.withColumn("hashes", min_hashes)
        .repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
    )
    block_id = expr(f"monotonically_increasing_id() DIV {block_members}")
    split_blocks = measured(ordered.withColumn("block", block_id).drop("hashes"))

    # The most frequently listed members are good candidates for everyone, so replicate them to every block of the list.
    top_members = top_n(
        split_blocks,
        ["hub"],
        "times DESC, size(hubs) DESC, user_id",
        OVERFETCH_FACTOR * n,
    ).drop("block", "rank")
    replicas = grid_join(
        split_blocks.select("hub", "block").distinct(), top_members, ["hub"]
    ).withColumn("wanted", lit(0))
    return single_blocks.unionByName(split_blocks).unionByName(replicas)


def _score_block_candidates(blocks: DataFrame) -> DataFrame:
    """Return each member's top candidates within every block, scored over all long lists."""

    def score_block(block: pa.Table) -> pa.Table:
        # A top member appears twice in their own block; deduplicate to the row with a nonzero ``wanted``.
        block = block.sort_by([("wanted", "descending")])
        user_ids, row_indices = np.unique(
            block["user_id"].to_numpy(), return_index=True
        )
        hubs, weights, limits = (
            block[name].take(row_indices).combine_chunks()
            for name in ("hubs", "weights", "wanted")
        )
        user_indices, candidate_indices, scores = kernels.top_k_sparse_products(
            hubs, weights, limits.to_numpy()
        )
        return pa.table(
            {
                "user_id": user_ids[user_indices],
                "candidate_id": user_ids[candidate_indices],
                "mutual_friends": scores,
            }
        )

    members = blocks.select("hub", "block", "user_id", "hubs", "weights", "wanted")
    schema = "user_id BIGINT, candidate_id BIGINT, mutual_friends BIGINT"
    return (
        repartition_by_key(members, "hub", "block")
        .groupBy("hub", "block")
        .applyInArrow(score_block, schema)
    )


def estimate_two_hop_reach(lists: DataFrame) -> DataFrame:
    """Return each listed user's exact ``n_listers`` and the estimated number of users who share a list with them.

    Builds one HyperLogLog sketch per distinct list and merges the sketches per user, so the cost is linear.
    """
    # Two independent 64-bit hashes make a collision unlikely even among 10^12 lists.
    key_cols = ["digest_a", "digest_b"]
    digest_exprs = ["xxhash64(friends) AS digest_a", "xxhash64(1, friends) AS digest_b"]
    distinct_lists = (
        repartition_small_scan(lists).selectExpr(*digest_exprs, "friends").distinct()
    )
    entries = distinct_lists.selectExpr(
        *key_cols, "explode(friends) AS user_id"
    ).filter("user_id IS NOT NULL")
    sketches = entries.groupBy(*key_cols).agg(
        expr(f"hll_sketch_agg(user_id, {SKETCH_BITS}) AS sketch")
    )
    sizes = lists.selectExpr(*digest_exprs, "size(friends) AS entries")
    reach = (
        salted_join(
            entries,
            sketches,
            key_cols,
            HotKeys.from_counts(sizes, key_cols, "entries"),
            "left",
        )
        .groupBy("user_id")
        .agg(
            expr(
                "greatest(hll_sketch_estimate(hll_union_agg(sketch)) - 1, 0L) AS reach_estimate"
            )
        )
    )
    return count_in_degrees(explode_links(lists).distinct(), "n_listers").join(
        reach, "user_id"
    )
