"""Reciprocal recommendations via greedy b-matching: the best candidate pairs, with a cap on matches per user.

In each round, every user bids on their best eligible pairs, up to their remaining capacity, and a
pair is matched when both of its users bid on it (Hoepman, 2004). Ties are broken by a hash of the pair,
so bids spread evenly when many pairs have the same score.

Rounds operate on a shortlist of each user's best pairs, which is rebuilt for users with remaining capacity when
progress slows. While many pairs are eligible, shortlists are built directly from the friend lists, with users at
capacity removed each time. The table of remaining pairs is then materialized once. The last few eligible pairs would
take most of the rounds, so they are resolved in one greedy pass, best to worst, which produces the same matches.
"""

from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from kindred.operators.graph.contenders import (
    MUTUAL_FRIENDS,
    select_candidates_per_user,
    generate_candidate_pairs,
)
from kindred.operators.graph.hubs import HubIndex
from kindred.operators.graph.links import (
    to_canonical_pairs,
    symmetrize_pairs,
    find_hot_users,
    join_both_users,
)
from kindred.operators.graph.paths import HubPolicy, TwoHopGraph, assign_hub_ids
from kindred.operators.graph.ranking import DEFAULT_TOP_N, top_candidates
from kindred.plans.scratch import ScratchScope, measured
from kindred.plans.skew import HotKeys, salted_join, top_n
from kindred.sources.tables import create_small_dataframe

# Shortlist length as a multiple of the per-user capacity.
SHORTLIST_FACTOR = 3
# Rebuild the shortlists once a round yields less than this fraction of their first round's matches.
MIN_PROGRESS_RATIO = 1 / 16
# Also rebuild after this many rounds, e.g. on a chain of increasing scores, where every round matches as few as the first.
MAX_STEPS = 8
# Maximum number of eligible pairs to resolve in a single greedy pass.
LEFTOVER_PAIRS = 500_000
# Materialize the pair table once the lists shrink to this many two-hop paths, or to this fraction of the initial count.
TABLED_PATHS, TABLED_SHARE = 1_000_000, 1 / 64

_PAIR_KEYS = ["user_a", "user_b"]
_MATCHES_SCHEMA = "user_a BIGINT, user_b BIGINT, mutual_friends BIGINT"
_TIE_BREAKER_EXPR = "hash(user_a, user_b) AS lot"
_RANK_ORDER = "mutual_friends DESC, lot, candidate_id"


def match_candidates(
    lists: DataFrame, n: int = DEFAULT_TOP_N, policy: HubPolicy = HubPolicy()
) -> DataFrame:
    """Return matched pairs of non-friends as ``(user_a, user_b, mutual_friends)``, with at most ``n`` per user.

    A pair with a mutual friend is omitted only if one of its users already has ``n`` matches that
    each score at least as high. The result is deterministic; ``policy`` affects only tie-breaking.

    Lists that are too long to expand contribute only a few pairs per member. Once those are exhausted,
    these lists are searched again without the members at capacity, until no more matches are possible.
    """
    if n < 1:
        raise ValueError(f"n must be at least 1, got {n}")
    with ScratchScope(lists.sparkSession) as scope:
        matches, materialize_threshold = (
            create_small_dataframe(lists.sparkSession, [], _MATCHES_SCHEMA),
            TABLED_PATHS,
        )
        while True:
            graph = TwoHopGraph.from_lists(lists, policy).without(
                matches.select(*_PAIR_KEYS)
            )
            materialize_threshold = max(
                materialize_threshold, TABLED_SHARE * graph.paths
            )
            if graph.hubs is None and graph.paths > materialize_threshold:
                shortlists = measured(_build_shortlists_from_graph(graph, matches, n))
                matches_by_round = _run_bidding_rounds(
                    shortlists, find_hot_users(shortlists, "candidate_id")
                )
                if not matches_by_round:
                    return scope.keep(matches)
                matches = measured(
                    reduce(DataFrame.unionByName, matches_by_round, matches)
                )
                # Avoid repeatedly rescanning lists that barely shrink, e.g. on a chain of increasing scores.
                materialize_threshold *= 2
            else:
                pairs = measured(
                    generate_candidate_pairs(
                        graph, n, also_nominate=_pair_within_cohort_buckets
                    )
                )
                hot = find_hot_users(pairs, *_PAIR_KEYS)
                matches = _settle(
                    _with_score_floors(pairs, graph.hubs, n, hot), matches, n, hot
                )
                if graph.hubs is None or pairs.isEmpty():
                    return scope.keep(matches)
            lists = measured(
                _remove_users_from_lists(
                    lists, _count_matches_per_user(matches).filter(f"taken = {n}")
                )
            )


def _settle(pairs: DataFrame, matches: DataFrame, n: int, hot: HotKeys) -> DataFrame:
    """Extend ``matches`` until no pair receives bids from both of its users."""
    while True:
        with ScratchScope(pairs.sparkSession) as scope:
            shortlists = measured(
                _build_shortlists(
                    _filter_pairs_with_capacity(pairs, matches, n, hot),
                    SHORTLIST_FACTOR * n,
                )
            )
            matches_by_round = _run_bidding_rounds(shortlists, hot)
            if not matches_by_round:
                return matches
            matches = scope.keep(
                reduce(DataFrame.unionByName, matches_by_round, matches)
            )
            remaining_pairs = _filter_pairs_with_capacity(pairs, matches, n, hot)
            if remaining_pairs.count() <= LEFTOVER_PAIRS:
                return scope.keep(matches.unionByName(_match_greedily(remaining_pairs)))


def _match_greedily(remaining_pairs: DataFrame) -> DataFrame:
    """Return the matches that further bidding would produce. A pair neither matched nor discarded reserves a slot per user."""

    def select_matches(pairs: pa.Table) -> pa.Table:
        pairs = pairs.sort_by(
            [
                ("mutual_friends", "descending"),
                *((name, "ascending") for name in ("lot", *_PAIR_KEYS)),
            ]
        )
        capacity, unreserved, matched_indices = {}, {}, []
        columns = (
            pairs[name].to_numpy().tolist()
            for name in (*_PAIR_KEYS, "places_a", "places_b", "allowed")
        )
        for index, (a, b, capacity_a, capacity_b, allowed) in enumerate(zip(*columns)):
            if capacity.setdefault(a, capacity_a) and capacity.setdefault(
                b, capacity_b
            ):
                unreserved[a], unreserved[b] = (
                    unreserved.get(a, capacity_a) - 1,
                    unreserved.get(b, capacity_b) - 1,
                )
                if allowed and unreserved[a] >= 0 and unreserved[b] >= 0:
                    capacity[a], capacity[b] = capacity[a] - 1, capacity[b] - 1
                    matched_indices.append(index)
        return pairs.select([*_PAIR_KEYS, "mutual_friends"]).take(
            pa.array(matched_indices, pa.int64())
        )

    annotated = remaining_pairs.selectExpr(
        "*",
        _TIE_BREAKER_EXPR,
        "mutual_friends >= greatest(floor_a, floor_b) AS allowed",
        "true AS last",
    )
    return annotated.groupBy("last").applyInArrow(select_matches, _MATCHES_SCHEMA)


def _build_shortlists(pairs: DataFrame, length: int) -> DataFrame:
    """Return the top pairs each user may bid on. After any are removed, the rest are still that user's top pairs."""
    stack_expr = (
        "stack(2, user_a, user_b, places_a, floor_a, user_b, user_a, places_b, floor_b)"
    )
    candidates = pairs.selectExpr(
        f"{stack_expr} AS (user_id, candidate_id, places, floor)",
        "mutual_friends",
        _TIE_BREAKER_EXPR,
    )
    return top_n(
        candidates.filter("mutual_friends >= floor").drop("floor"),
        ["user_id"],
        _RANK_ORDER,
        length,
    ).drop("lot")


def _build_shortlists_from_graph(
    graph: TwoHopGraph, matches: DataFrame, n: int
) -> DataFrame:
    """Build shortlists without shuffling pairs. The graph must have no hubs and no users at capacity."""

    def select_shortlist(candidates: DataFrame) -> DataFrame:
        with_tie_breaker = candidates.selectExpr(
            "*",
            "hash(least(user_id, candidate_id), greatest(user_id, candidate_id)) AS lot",
        )
        return top_n(
            with_tie_breaker, ["user_id"], _RANK_ORDER, SHORTLIST_FACTOR * n
        ).drop("lot")

    shortlists = select_candidates_per_user(
        graph, MUTUAL_FRIENDS, select_shortlist
    ).join(_count_matches_per_user(matches), "user_id", "left")
    return shortlists.selectExpr(
        "* EXCEPT (taken)", f"{n} - coalesce(taken, 0) AS places"
    )


def _run_bidding_rounds(shortlists: DataFrame, hot: HotKeys) -> list[DataFrame]:
    """Run bidding rounds until the shortlists need rebuilding, and return each round's matches."""
    user_window = "PARTITION BY user_id"
    pair_window = (
        "PARTITION BY least(user_id, candidate_id), greatest(user_id, candidate_id)"
    )
    matches_by_round, match_counts = [], []
    while not match_counts or (
        match_counts[-1] >= MIN_PROGRESS_RATIO * match_counts[0]
        and len(match_counts) < MAX_STEPS
    ):
        bids = measured(
            shortlists.withColumn(
                "bid",
                expr(f"row_number() OVER ({user_window} ORDER BY rank) <= places"),
            )
            .withColumn("won", expr(f"count_if(bid) OVER ({pair_window}) = 2"))
            .withColumn("places", expr(f"places - count_if(won) OVER ({user_window})"))
        )
        matches = to_canonical_pairs(
            bids.filter("won AND user_id < candidate_id"), "candidate_id"
        ).select(*_PAIR_KEYS, "mutual_friends")
        match_counts.append(matches.count())
        if not match_counts[-1]:
            break
        matches_by_round.append(matches)
        users_at_capacity = bids.filter("won AND places = 0").selectExpr(
            "user_id AS candidate_id"
        )
        remaining = bids.filter("NOT won AND places > 0").drop("bid", "won")
        shortlists = salted_join(
            remaining, users_at_capacity, ["candidate_id"], hot, "left_anti"
        )
    return matches_by_round


def _filter_pairs_with_capacity(
    pairs: DataFrame, matches: DataFrame, n: int, hot: HotKeys
) -> DataFrame:
    """Return the pairs not in ``matches`` whose users both have remaining capacity (``places_a``, ``places_b``)."""
    capacity_columns = {
        f"places_{side}": expr(f"{n} - coalesce(taken_{side}, 0)") for side in "ab"
    }
    return (
        join_both_users(pairs, measured(_count_matches_per_user(matches)), hot)
        .withColumns(capacity_columns)
        .filter("places_a > 0 AND places_b > 0")
        .join(matches, _PAIR_KEYS, "left_anti")
    )


def _count_matches_per_user(matches: DataFrame) -> DataFrame:
    return symmetrize_pairs(matches).groupBy("user_id").agg(expr("count(*) AS taken"))


def _with_score_floors(
    pairs: DataFrame, hubs: DataFrame | None, n: int, hot: HotKeys
) -> DataFrame:
    """Add the minimum score each user may bid on. Below it, a better pair may be missing from ``pairs``.

    A missing pair shares only hubs and is not in the top ``n`` of either user.
    """
    if hubs is None:
        return pairs.selectExpr("*", "0L AS floor_a", "0L AS floor_b")
    max_occurrences = measured(
        hubs.groupBy("hub", "list_size").agg(expr("max(times) AS most"))
    )
    entries = salted_join(
        hubs,
        max_occurrences.drop("list_size"),
        ["hub"],
        HotKeys.from_counts(max_occurrences, ["hub"], "list_size"),
    )
    hub_score_bounds = entries.groupBy("user_id").agg(
        expr("sum(times * most) AS possible")
    )
    nth_best_scores = (
        top_candidates(symmetrize_pairs(pairs), n)
        .groupBy("user_id")
        .agg(expr("min(mutual_friends) AS nth"))
    )
    floors = measured(
        hub_score_bounds.join(nth_best_scores, "user_id").selectExpr(
            "user_id", "least(possible, nth) AS floor"
        )
    )
    return join_both_users(pairs, floors, hot).fillna(0, ["floor_a", "floor_b"])


def _pair_within_cohort_buckets(hubs: HubIndex) -> DataFrame:
    """Hash each cohort into buckets of about ``2 * n`` users and return all pairs within each bucket.

    Otherwise all members of a hub would get the same few top candidates, and a search would fill only those users' capacity.
    """
    members = hubs.seats.select("user_id", "cohort")
    cohort_sizes = measured(members.groupBy("cohort").agg(expr("count(*) AS size")))
    bucketed = salted_join(
        members,
        cohort_sizes,
        ["cohort"],
        HotKeys.from_counts(cohort_sizes, ["cohort"], "size"),
        "left",
    ).selectExpr(
        "user_id",
        "cohort",
        f"pmod(xxhash64(user_id, size), ceil(size / {2 * hubs.n})) AS table_no",
    )
    bucket_pairs = bucketed.join(
        bucketed.withColumnRenamed("user_id", "candidate_id"), ["cohort", "table_no"]
    )
    return bucket_pairs.filter("user_id < candidate_id").select(
        "user_id", "candidate_id"
    )


def _remove_users_from_lists(lists: DataFrame, users: DataFrame) -> DataFrame:
    """Remove ``users`` from every friend list. Rows are never merged, so no list grows."""
    entries = assign_hub_ids(lists.select("user_id", "friends")).selectExpr(
        "hub AS list_no", "user_id AS owner", "explode(friends) AS user_id"
    )
    remaining_entries = salted_join(
        entries,
        users.select("user_id"),
        ["user_id"],
        find_hot_users(entries, "user_id"),
        "left_anti",
    )
    filtered_lists = remaining_entries.groupBy("list_no", "owner").agg(
        expr("sort_array(collect_list(user_id)) AS friends")
    )
    return filtered_lists.selectExpr("owner AS user_id", "friends")
