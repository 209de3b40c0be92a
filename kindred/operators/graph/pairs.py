"""Build tables with a row for every pair of users who share a list.

These results are inherently quadratic in list length, and tiling distributes that work across
the cluster. Rankings need only the top pairs and bypass these tables; see ``ranking``.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from kindred.operators.graph.links import (
    OWNER_AND_FRIENDS,
    to_canonical_pairs,
    symmetrize_pairs,
    explode_links,
)
from kindred.operators.graph.pair_parcels import score_packed_blocks
from kindred.operators.graph.tiles import explode_tile_pairs, tile_arrays
from kindred.plans.layout import task_count_for_work
from kindred.plans.skew import HotKeys

# Target number of pairs per task, small enough to aggregate without spilling.
TASK_PAIRS = 1_500_000
# Above this many pairs, blocks are packed for the shuffle. Below it, Python worker startup outweighs the savings.
MIN_PAIRS_TO_PACK = 10_000_000
# For skew detection, this many pairs in a block count as one row of a hot key.
PAIRS_PER_ROW = 10
# Hot users are detected by sampling about one row per this many pairs.
PROBED_PAIRS = 1_000


def shared_friend_pairs(lists: DataFrame) -> DataFrame:
    """Return ``(user_a, user_b, via_user)`` for every two-hop path, where ``via_user`` is the list's owner."""
    return explode_tile_pairs(
        tile_arrays(lists.selectExpr("user_id AS via_user", "friends"))
    )


def mutual_friend_counts(lists: DataFrame) -> DataFrame:
    """Count the two-hop paths between each pair of users, whether or not they are friends."""
    return (
        shared_friend_pairs(lists)
        .groupBy("user_a", "user_b")
        .agg(expr("count(*) AS mutual_friends"))
    )


def estimate_pair_count(lists: DataFrame) -> float:
    """Estimate the number of paths and edges in the lists, an upper bound on the row count of :func:`pair_scores`."""
    return (
        lists.selectExpr(
            "sum(pow(coalesce(array_size(friends), 0) + 1, 2) + 1) / 2"
        ).first()[0]
        or 0
    )


def pair_scores(lists: DataFrame) -> DataFrame:
    """Return mutual-friend counts per pair, where 0 means "do not recommend".

    Existing edges and each owner's self-pair score 0. Edges and paths are combined in a single
    aggregation, which avoids a join on the largest table. For each list member, the higher ids in the
    list are shuffled as blocks and counted after the shuffle. ``lists`` is scanned four times.
    """
    estimated_pairs = estimate_pair_count(lists)
    known_pairs = to_canonical_pairs(
        explode_links(lists.withColumn("friends", expr(OWNER_AND_FRIENDS)))
    )
    tiles = tile_arrays(
        lists.selectExpr("sort_array(friends) AS friends"), paths=estimated_pairs
    )
    blocks = (
        tiles.selectExpr("*", "posexplode(lower) AS (at, user_a)")
        .filter("upper IS NOT NULL OR at + 1 < size(lower)")
        .selectExpr(
            "user_a",
            "coalesce(upper, slice(lower, at + 2, size(lower))) AS higher",
            "false AS known",
        )
        .unionByName(
            known_pairs.selectExpr("user_a", "array(user_b) AS higher", "true AS known")
        )
    )
    blocks = _salt_blocks(blocks, _find_hot_pair_keys(lists))
    num_partitions = task_count_for_work(
        lists.sparkSession, estimated_pairs, TASK_PAIRS
    )
    if estimated_pairs > MIN_PAIRS_TO_PACK:
        return score_packed_blocks(blocks, num_partitions)
    return (
        blocks.repartition(num_partitions, "user_a", "part")
        .selectExpr("user_a", "part", "explode_outer(higher) AS user_b", "known")
        .filter("known OR user_a < user_b")
        .groupBy("user_a", "part", "user_b")
        .agg(expr("IF(bool_or(known), 0L, count(*)) AS mutual_friends"))
        .drop("part")
    )


def friend_candidates(scores: DataFrame) -> DataFrame:
    """Return ``(user_id, candidate_id, mutual_friends)`` in both directions for each pair with a positive score."""
    return symmetrize_pairs(
        scores.select("user_a", "user_b", "mutual_friends").filter("mutual_friends > 0")
    )


def get_scored_users(scores: DataFrame) -> DataFrame:
    """Return the distinct users in a pair-score table. Each appears in a zero-score row, as an owner or a friend."""
    zero_score_pairs = scores.filter("mutual_friends = 0")
    return zero_score_pairs.selectExpr(
        "explode(array(user_a, user_b)) AS user_id"
    ).distinct()


def _find_hot_pair_keys(lists: DataFrame) -> HotKeys:
    members = lists.selectExpr(
        "array_size(friends) AS pairs", f"explode({OWNER_AND_FRIENDS}) AS user_a"
    )
    sample = members.filter(f"rand(0) * {PROBED_PAIRS} < pairs")
    pair_counts = sample.groupBy("user_a").agg(
        expr(f"sum(greatest(pairs, {PROBED_PAIRS})) AS pairs")
    )
    return HotKeys.from_counts(pair_counts, ["user_a"], f"pairs / {PAIRS_PER_ROW}")


def _salt_blocks(blocks: DataFrame, hot: HotKeys) -> DataFrame:
    """Add the salt column ``part``. Blocks of ``hot`` users are split into single ids so they spread across all tasks."""
    explode_expr = f"explode(IF({hot.holds(['user_a'])}, higher, array(NULL))) AS id"
    return blocks.selectExpr("*", explode_expr).selectExpr(
        "user_a",
        "hash(id) AS part",
        "IF(id IS NULL, higher, array(id)) AS higher",
        "known",
    )
