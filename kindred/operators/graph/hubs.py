"""Exact rankings over very long lists (hubs), without enumerating their pairs.

A user's *signature* is the array of hubs that list them, longest first. The hubs' contribution to a
pair's score can be computed from the two signatures, so pairs found through ordinary lists only need a lookup.

The remaining candidates share only hubs with a user, and each is searched for in the shortest hub
that the two share. Within a hub, members with the same signature prefix up to that hub form a
*cohort*. They get the same score against any other member from this hub and the longer ones,
so they can share one shortlist per cohort and score. Anyone ahead of a candidate on that shortlist has a
final score at least as high, so the first ``n`` unlinked users of each shortlist are sufficient.

Ignoring duplicate entries, the longest hub has one cohort and the next at most two, regardless of their size.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from kindred.operators.graph.links import find_hot_users, join_both_users
from kindred.operators.graph.paths import TwoHopGraph
from kindred.operators.graph.shortlists import CandidatePools, initial_shortlist_depth
from kindred.plans.layout import repartition_by_key
from kindred.plans.scratch import materialize, measured
from kindred.plans.skew import HotKeys, grid_join, salted_join, top_n


def build_hub_signatures(hubs: DataFrame, measures: Mapping[str, str]) -> DataFrame:
    """Build ``(user_id, signature)`` from hub entries. The number of entries per user must be bounded."""
    weight_exprs = ", ".join(
        f"times * {weight} AS {name}" for name, weight in measures.items()
    )
    signature_expr = f"sort_array(collect_list(struct(list_size, hub, times, {weight_exprs})), false) AS signature"
    return (
        repartition_by_key(hubs, "user_id").groupBy("user_id").agg(expr(signature_expr))
    )


def add_hub_scores(
    pairs: DataFrame, signatures: DataFrame, measures: Mapping[str, str]
) -> DataFrame:
    """Add the contribution of paths through hubs to the scores of ``pairs``, treating null scores as 0."""
    pairs = materialize(pairs)
    with_signatures = join_both_users(
        pairs,
        signatures.select("user_id", "signature"),
        find_hot_users(pairs, "user_a", "user_b"),
    )
    score_exprs = (
        f"coalesce({name}, 0) + coalesce({_overlap_score_expr('signature_a', 'signature_b', name)}, 0) AS {name}"
        for name in measures
    )
    return with_signatures.selectExpr("user_a", "user_b", *score_exprs)


class HubIndex:
    """Index of a graph's hub members, grouped by cohort.

    ``measures`` maps each score name to the SQL for one path's contribution, given ``list_size``.
    ``preference`` is an optional ``(user_id, preference)`` that breaks score ties in ascending order,
    before the candidate id does.
    """

    def __init__(
        self,
        graph: TwoHopGraph,
        measures: Mapping[str, str],
        n: int,
        preference: DataFrame | None = None,
    ):
        self.links = graph.links
        self.measures = measures
        self.n = n
        # Key columns of a pool: the members of a hub who have the same scores against one cohort.
        self.pool = ["cohort", *measures]

        signatures = build_hub_signatures(graph.hubs, measures)
        if preference is None:
            self.signatures = measured(signatures.selectExpr("*", "0 AS preference"))
        else:
            self.signatures = measured(signatures.join(preference, "user_id", "left"))

        # ``seats`` has one row per user and hub. The cohort id is a hash of the signature prefix up to that hub.
        prefix_expr = "explode(transform(signature, (_, at) -> slice(signature, 1, at + 1))) AS prefix"
        memberships = self.signatures.selectExpr("user_id", "preference", prefix_expr)
        self.seats = materialize(
            memberships.selectExpr("*", "unhex(md5(to_json(prefix))) AS cohort")
        )
        self.cohorts = self._describe_cohorts()
        self.cohort_scores = self._score_cohorts()

    def leading_strangers(self) -> DataFrame:
        """Return ``(user_id, candidate_id)`` for the first ``n`` unlinked candidates in each of a user's pools."""
        # A pool's top members come from cohorts whose first member is also among them, so few cohorts need expanding.
        top_cohorts = top_n(
            self.cohort_scores,
            self.pool,
            "first_member",
            initial_shortlist_depth(self.n),
        )
        with_members = top_cohorts.join(
            self.cohorts.selectExpr("cohort AS other", "leaders"), "other", "left"
        )
        top_members = with_members.selectExpr(*self.pool, "inline(leaders)")
        pools = CandidatePools(
            self.pool, "preference, candidate_id", top_members, self.pool_members
        )
        return pools.first_strangers(
            self.seats.select("user_id", "cohort"), self.links, self.n
        )

    def pool_askers(self, pools: DataFrame) -> DataFrame:
        """Join ``pools`` to each ``user_id`` that draws candidates from them."""
        memberships = self.seats.select("user_id", "cohort")
        return salted_join(
            memberships,
            pools,
            ["cohort"],
            HotKeys.find(memberships, ["cohort"]),
            "left",
        )

    def pool_members(self, pools: DataFrame | None = None) -> DataFrame:
        """Return ``(candidate_id, preference, *pool)`` for the members of ``pools``, or of all pools by default."""
        scores = self.cohort_scores.drop("first_member")
        if pools is not None:
            scores = scores.join(pools, self.pool, "left_semi")
        members = self.seats.selectExpr(
            "user_id AS candidate_id", "preference", "cohort AS other"
        )
        return grid_join(members, scores, ["other"]).drop("other")

    def _describe_cohorts(self) -> DataFrame:
        """Return ``(cohort, prefix, leaders, hub)``, where ``leaders`` holds the cohort's top members in order."""
        top_members = top_n(
            self.seats,
            ["cohort"],
            "preference, user_id",
            initial_shortlist_depth(self.n),
        )
        return materialize(
            top_members.groupBy("cohort", "prefix")
            .agg(
                expr(
                    "sort_array(collect_list(struct(preference, user_id AS candidate_id))) AS leaders"
                )
            )
            .selectExpr("*", "element_at(prefix, -1).hub AS hub")
        )

    def _score_cohorts(self) -> DataFrame:
        """Return ``(cohort, other, first_member, *measures)`` for each pair of cohorts in a hub.

        ``first_member`` belongs to the ``other`` cohort.
        """
        other_cohorts = self.cohorts.selectExpr(
            "hub",
            "cohort AS other",
            "prefix AS other_prefix",
            "leaders[0] AS first_member",
        )
        score_exprs = (
            f"{_overlap_score_expr('prefix', 'other_prefix', name)} AS {name}"
            for name in self.measures
        )
        cohort_pairs = grid_join(self.cohorts.drop("leaders"), other_cohorts, ["hub"])
        return cohort_pairs.selectExpr("cohort", "other", "first_member", *score_exprs)


def _overlap_score_expr(left: str, right: str, measure: str) -> str:
    """Return SQL for the contribution to ``measure`` from the hubs that two signatures share."""
    right_count_expr = f"coalesce(get({right}.times, int(array_position({right}.hub, entry.hub)) - 1), 0)"
    return f"aggregate({left}, 0 * {left}[0].{measure}, (total, entry) -> total + entry.{measure} * {right_count_expr})"
