"""Select each user's top non-friends from a large candidate pool without a full cross join."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from kindred.operators.graph.links import to_canonical_pairs, symmetrize_pairs
from kindred.plans.layout import repartition_by_key
from kindred.plans.scratch import materialize, measured
from kindred.plans.skew import (
    GROUP_LIMIT_PUSHDOWN,
    HotKeys,
    grid_join,
    salted_join,
    top_n,
)

# Extra shortlist entries to allow for filtering out the user and their existing friends.
SPARE_PLACES = 20
# Shortlist depth multiplier when retrying users who had too few candidates left after filtering.
DEPTH_GROWTH_FACTOR = 5


def initial_shortlist_depth(n: int) -> int:
    """Return a shortlist length that yields ``n`` non-friends for most users."""
    return n + SPARE_PLACES


@dataclass(frozen=True)
class CandidatePools:
    """Ordered candidate pools, as rows of the ``key`` columns, ``candidate_id`` and the columns used by ``order``.

    ``leaders`` holds at least the top :func:`initial_shortlist_depth` members of every pool. ``members_of``
    takes distinct keys and returns all members of at least those pools.
    """

    key: Sequence[str]
    order: str
    leaders: DataFrame
    members_of: Callable[[DataFrame], DataFrame]

    def first_strangers(self, users: DataFrame, links: DataFrame, n: int) -> DataFrame:
        """Return ``(user_id, candidate_id)`` for the top ``n`` members not linked to the user, per user and pool.

        ``users`` has ``user_id`` and some or all of the key columns. All users of a pool share one
        shortlist, so the cost is linear in the number of users. Those left with too few candidates are
        retried with a longer shortlist, and the last few fall back to a search of the whole pool.
        """
        known = symmetrize_pairs(to_canonical_pairs(links).distinct())
        depth = initial_shortlist_depth(n)
        results, pending = self._draw(users, self.leaders, known, n, depth)
        while num_pending := pending.count():
            members = materialize(self.members_of(pending.select(*self.key).distinct()))
            if (
                num_pending <= depth
                or depth * DEPTH_GROWTH_FACTOR > GROUP_LIMIT_PUSHDOWN
            ):
                results = results.unionByName(self._search(pending, members, known, n))
                break
            depth *= DEPTH_GROWTH_FACTOR
            selected, pending = self._draw(pending, members, known, n, depth)
            results = results.unionByName(selected)
        return results.select("user_id", "candidate_id")

    def _draw(
        self, users: DataFrame, members: DataFrame, known: DataFrame, n: int, depth: int
    ) -> tuple[DataFrame, DataFrame]:
        """Return the candidates selected from shortlists of length ``depth``, and the users and pools that need a retry."""
        join_keys = [name for name in self.key if name in users.columns]
        shortlists = measured(
            top_n(members, self.key, self.order, depth).select(
                *self.key, "candidate_id", "rank"
            )
        )
        candidates = salted_join(
            users, shortlists, join_keys, HotKeys.find(users, join_keys), "left"
        )
        candidates = candidates.join(
            known.selectExpr("*", "true AS known"), ["user_id", "candidate_id"], "left"
        )
        non_friend_expr = "IF(known IS NULL AND user_id != candidate_id, struct(rank, candidate_id), NULL)"
        selections = materialize(
            repartition_by_key(candidates, "user_id", *self.key)
            .groupBy("user_id", *self.key)
            .agg(
                expr(
                    f"slice(sort_array(collect_list({non_friend_expr})).candidate_id, 1, {n}) AS picks"
                ),
                expr("count(rank) AS offered"),
            )
            .selectExpr("*", f"size(picks) = {n} OR offered < {depth} AS served")
        )
        selected = selections.filter("served").selectExpr(
            "user_id", *self.key, "explode(picks) AS candidate_id"
        )
        return selected, selections.filter("NOT served").select("user_id", *self.key)

    def _search(
        self, users: DataFrame, members: DataFrame, known: DataFrame, n: int
    ) -> DataFrame:
        candidates = grid_join(users, members, self.key).filter(
            "user_id != candidate_id"
        )
        non_friends = candidates.join(known, ["user_id", "candidate_id"], "left_anti")
        return top_n(non_friends, ["user_id", *self.key], self.order, n).select(
            "user_id", *self.key, "candidate_id"
        )
