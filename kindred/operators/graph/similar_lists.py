"""Find owners with near-duplicate friend sets, such as cloned accounts."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from kindred.operators.graph.intersections import join_common_items
from kindred.operators.graph.links import to_canonical_pairs, find_hot_users
from kindred.plans.scratch import materialize, measured
from kindred.plans.skew import (
    HotKeys,
    SlicedOrder,
    grid_join,
    salted_join,
    with_preceding_aggregate,
)

# Friends of similar frequency are hashed into this many slices, so a very large set can be ranked slice by slice.
NUM_SLICES = 256


def find_similar_sets(
    links: DataFrame, threshold: float = 0.8, min_size: int = 5
) -> DataFrame:
    """Return all owner pairs whose sets of distinct ``links`` have a Jaccard ``similarity`` of at least ``threshold``.

    Sets smaller than ``min_size`` are excluded. Identical sets are deduplicated to one canonical owner
    for the comparison, and the matches are then expanded to all owners.
    """
    if not 0 < threshold <= 1:
        raise ValueError(f"threshold must be above 0 and at most 1, got {threshold}")
    links = materialize(links.select("user_id", "friend_id"))
    hot_keys = find_hot_users(links, "user_id", "friend_id")
    owners = _with_canonical_owner(links, min_size)
    canonical_owners = owners.filter("user_id = original").select("user_id", "set_size")
    distinct_sets = materialize(
        salted_join(links, canonical_owners, ["user_id"], hot_keys)
    )

    self_matches = (
        owners.filter("user_id != original")
        .selectExpr("original AS user_a", "original AS user_b")
        .distinct()
    )
    matches = _join_similar_sets(
        distinct_sets, Fraction(threshold).limit_denominator(10**6), hot_keys
    )
    matches = materialize(
        matches.unionByName(self_matches.selectExpr("*", "1D AS similarity"))
    )
    left_expanded = materialize(
        grid_join(
            matches, owners.selectExpr("original AS user_a", "user_id"), ["user_a"]
        )
    )
    pairs = grid_join(
        left_expanded,
        owners.selectExpr("original AS user_b", "user_id AS other_id"),
        ["user_b"],
    )
    return to_canonical_pairs(
        pairs.filter("user_a != user_b OR user_id < other_id").drop("user_a", "user_b"),
        "other_id",
    )


def _with_canonical_owner(links: DataFrame, min_size: int) -> DataFrame:
    """Return ``(user_id, set_size, original)``, where ``original`` is the lowest owner ID with an identical set."""
    fingerprint_cols = ["set_size", "digest_1", "digest_2"]
    digests = (
        expr(f"bit_xor(xxhash64({seed}, friend_id)) AS digest_{seed}")
        for seed in (1, 2)
    )
    fingerprints = (
        links.groupBy("user_id")
        .agg(expr("count(*) AS set_size"), *digests)
        .filter(f"set_size >= {min_size}")
    )
    canonical_owners = fingerprints.groupBy(*fingerprint_cols).agg(
        expr("min(user_id) AS original")
    )
    owners = salted_join(
        fingerprints,
        canonical_owners,
        fingerprint_cols,
        HotKeys.find(fingerprints, fingerprint_cols),
        "left",
    )
    return measured(owners.select("user_id", "set_size", "original"))


def _join_similar_sets(
    sets: DataFrame, threshold: Fraction, hot_keys: HotKeys
) -> DataFrame:
    """Run a set similarity self-join on ``(user_id, friend_id, set_size)``, using exact integer arithmetic.

    Uses prefix filtering (Xiao, Wang, Lin and Yu, 2008): with members sorted by ascending frequency,
    two similar sets must overlap in their prefixes. Only those candidate pairs are verified, so popular
    users do not generate candidates, and no match is missed.
    """
    p, q = threshold.as_integer_ratio()
    # Positional filter: the overlap of two sets is bounded by the members remaining from their first common member on.
    probe_prefixes = materialize(
        _with_rarity_order(sets, hot_keys).filter(f"remaining * {q} >= set_size * {p}")
    )
    index_prefixes = probe_prefixes.filter(
        f"remaining * {p + q} >= set_size * {2 * p}"
    ).selectExpr(
        "friend_id",
        "user_id AS other_id",
        "set_size AS other_size",
        "remaining AS other_remaining",
    )
    prefix_matches = grid_join(probe_prefixes, index_prefixes, ["friend_id"]).filter(
        f"""(other_size < set_size OR (other_size = set_size AND other_id < user_id))
            AND least(remaining, other_remaining) * {p + q} >= (set_size + other_size) * {p}"""
    )
    candidate_pairs = to_canonical_pairs(
        prefix_matches.selectExpr(
            "user_id", "other_id", "set_size + other_size AS sizes"
        ),
        "other_id",
    )
    return (
        join_common_items(
            materialize(candidate_pairs.distinct()),
            sets.selectExpr("user_id", "friend_id AS item"),
        )
        .groupBy("user_a", "user_b", "sizes")
        .agg(expr("count(*) AS shared"))
        .filter(f"shared * {q} >= (sizes - shared) * {p}")
        .selectExpr("user_a", "user_b", "shared / (sizes - shared) AS similarity")
    )


def _with_rarity_order(sets: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Add ``remaining``: the number of set members at or after each member, in ascending frequency order."""
    frequency_bucket_expr = f"floor(4 * log2(count(*))) * {NUM_SLICES} + pmod(xxhash64(friend_id), {NUM_SLICES}) AS commonness"
    bucketed = salted_join(
        sets,
        sets.groupBy("friend_id").agg(expr(frequency_bucket_expr)),
        ["friend_id"],
        hot_keys,
        "left",
    )
    positioned = with_preceding_aggregate(
        bucketed,
        ["user_id"],
        SlicedOrder("commonness, friend_id", "commonness"),
        "sum",
        "1",
        hot_keys,
    )
    return positioned.selectExpr(
        "user_id",
        "friend_id",
        "set_size",
        "set_size - coalesce(preceding, 0) AS remaining",
    )
