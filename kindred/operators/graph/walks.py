"""Recommend users by approximate personalized PageRank (random walk endpoint probabilities).

A walk stops before each step with probability 0.15, so its endpoint distribution is a mixture of the start node and
its neighbours' distributions. Each user keeps a truncated list of their most likely endpoints, and each iteration
rebuilds every list from the neighbours' lists (Sarlos et al., 2006). A high-degree account's list is therefore computed
once and reused by all its followers. Lists are serialized and sent once to each shard that contains a neighbour.

Accuracy is validated against a sample of users whose walks are simulated over the full graph. Until the
target is met, each iteration adds one step and doubles the list length.
"""

import math
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, expr, xxhash64

from kindred.functions.walk_ends import (
    top_endpoints,
    pack_endpoints,
    aggregate_endpoints,
)
from kindred.operators.graph.links import symmetrize_pairs
from kindred.operators.graph.ranking import DEFAULT_TOP_N, top_candidates
from kindred.operators.graph.relay import MessagePassingGraph
from kindred.plans.scratch import ScratchScope, measured
from kindred.plans.skew import top_n

STOP_PROBABILITY = 0.15
# Initial list entries per requested candidate (for neighbours and non-neighbours each), and steps before validation.
ENTRIES_PER_CANDIDATE, FIRST_MOVES = 2, 4
# Validation sample size and number of simulated steps. Longer walks are treated as alternating between the last two.
MEASURED_USERS, MEASURED_MOVES = 96, 10
# When the probability mass per edge falls below THIN_SHARE, switch to Monte Carlo sampling, with WALKERS walkers
# representing a user's total mass (Wang et al., 2017). This keeps the sample from growing with the graph.
THIN_SHARE, WALKERS = 2.0**-15, 2048
# After this many steps, the lists are more accurate than the sample used to validate them.
MAX_WALK_STEPS = 2 * MEASURED_MOVES

_WALK_LISTS_SCHEMA = "user_id BIGINT, ends BINARY, strangers ARRAY<BIGINT>"
_ENDPOINTS_SCHEMA = (
    "user_id BIGINT, node BIGINT, degree BIGINT, chance DOUBLE, known BOOLEAN"
)


def rank_by_walks(
    edges: DataFrame, n: int = DEFAULT_TOP_N, accuracy: float = 0.96
) -> DataFrame:
    """Return each user's approximate top ``n`` non-neighbours as ``(user_id, rank, candidate_id)``.

    ``edges`` must be distinct. ``accuracy`` is the target fraction of the best possible total closeness in the sample.
    """
    if not 0 < accuracy < 1:
        raise ValueError(f"accuracy must lie between 0 and 1, got {accuracy}")
    with ScratchScope(edges.sparkSession) as scope:
        graph = WalkGraph(measured(edges))
        reference = measured(graph.sampled_closeness())
        best_score, monte_carlo_score = (
            top_candidates(reference, n, "promise")
            .selectExpr("sum(closeness)", "sum(drawn)")
            .first()
        )
        # Allow three standard deviations of Monte Carlo sampling error, which better lists cannot reduce.
        target_score = accuracy * (best_score or 0.0) - 3 * math.sqrt(
            (monte_carlo_score or 0.0) * STOP_PROBABILITY / WALKERS
        )
        lists, list_size = graph.start(), ENTRIES_PER_CANDIDATE * n
        for step in count(1):
            lists = graph.step(
                lists, list_size, unfollowed=(1 - STOP_PROBABILITY) ** step
            )
            if step >= FIRST_MOVES:
                lists = measured(lists)
                ranked = lists.selectExpr(
                    "user_id",
                    f"posexplode(slice(strangers, 1, {n})) AS (place, candidate_id)",
                )
                if (
                    step == MAX_WALK_STEPS
                    or _sum_closeness(graph.of_sample(ranked), reference)
                    >= target_score
                ):
                    return scope.keep(
                        ranked.selectExpr(
                            "user_id", "place + 1 AS rank", "candidate_id"
                        )
                    )
                list_size *= 2


class WalkGraph:
    """A graph prepared for random walks.

    Each user's ``ends`` holds their most likely endpoints among neighbours (including the user) and non-neighbours.
    An endpoint has a ``node``, its ``degree`` and a probability, ``chance``. ``strangers`` holds the ranked non-neighbours.
    """

    def __init__(self, edges: DataFrame):
        self.relay = MessagePassingGraph(symmetrize_pairs(edges, "friend_id"))
        self.degrees, self.volume = self.relay.degrees, max(1, self.relay.volume)
        self.sample = [
            row.user_id
            for row in self.degrees.orderBy(xxhash64("user_id")).take(MEASURED_USERS)
        ]

    def of_sample(self, df: DataFrame) -> DataFrame:
        """Filter ``df`` to the sampled users."""
        return df.filter(col("user_id").isin(self.sample))

    def start(self) -> DataFrame:
        """Return the initial endpoint lists, covering walks that stop before their first step."""

        @arrow_udf("BINARY")
        def pack_initial_endpoints(user_ids: pa.Array, degrees: pa.Array) -> pa.Array:
            ones = np.ones(len(user_ids), np.int64)
            return pack_endpoints(
                ones, user_ids.to_numpy(), degrees.to_numpy(), STOP_PROBABILITY * ones
            )

        return self.degrees.select(
            "user_id", pack_initial_endpoints("user_id", "degree").alias("ends")
        )

    def step(self, lists: DataFrame, list_size: int, unfollowed: float) -> DataFrame:
        """Advance the lists by one step. The residual mass ``unfollowed`` is assumed to be proportional to degree."""
        residual_per_edge = unfollowed / self.volume

        def merge_messages(messages: pa.Table) -> pa.Table:
            return pa.concat_tables(
                top_endpoints(endpoints, list_size, residual_per_edge)
                for endpoints in aggregate_endpoints(messages, STOP_PROBABILITY)
            )

        messages = self.relay.deliver(lists.selectExpr("user_id AS friend_id", "ends"))
        merged = (
            messages.filter("NOT split")
            .groupBy("shard")
            .applyInArrow(merge_messages, _WALK_LISTS_SCHEMA)
        )
        if not self.relay.hot:
            return merged
        return merged.unionByName(
            self._merge_in_parts(messages.filter("split"), list_size, residual_per_edge)
        )

    def sampled_closeness(self) -> DataFrame:
        """Return ``(user_id, candidate_id, closeness, drawn, promise)`` for non-neighbours reached from the sample.

        ``drawn`` is the Monte Carlo part of ``closeness``. ``promise`` estimates closeness with an independent
        set of walkers. Selecting by one estimate and scoring by the other avoids selection bias.
        """
        blocks = measured(self.relay.blocks.join(self.degrees, "user_id"))
        frontier = self.of_sample(self.degrees).selectExpr(
            "user_id AS origin", "0 AS team", "user_id", "1D AS share"
        )
        visits = []
        for step in range(1, MEASURED_MOVES + 1):
            frontier = measured(_advance_walks(frontier.join(blocks, "user_id"), step))
            stop_weight = (
                STOP_PROBABILITY
                if step < MEASURED_MOVES - 1
                else 1 / (2 - STOP_PROBABILITY)
            )
            visits.append(
                frontier.withColumn(
                    "share",
                    col("share") * (stop_weight * (1 - STOP_PROBABILITY) ** step),
                )
            )
        score_conditions = {
            "closeness": "team != 2",
            "drawn": "team = 1",
            "promise": "team != 1",
        }
        neighbours = self.of_sample(blocks).selectExpr(
            "user_id", "explode(friends) AS candidate_id"
        )
        return (
            reduce(DataFrame.unionByName, visits)
            .filter("origin != user_id")
            .selectExpr("origin AS user_id", "user_id AS candidate_id", "team", "share")
            .groupBy("user_id", "candidate_id")
            .agg(
                *(
                    expr(f"sum(IF({condition}, share, 0D)) AS {name}")
                    for name, condition in score_conditions.items()
                )
            )
            .join(neighbours, ["user_id", "candidate_id"], "left_anti")
        )

    def _merge_in_parts(
        self, messages: DataFrame, list_size: int, residual_per_edge: float
    ) -> DataFrame:
        """Build the lists of hot users by aggregating their messages per endpoint across the cluster."""

        def aggregate_shard(shard_messages: pa.Table) -> pa.Table:
            return pa.concat_tables(map(pa.table, aggregate_endpoints(shard_messages)))

        def build_endpoint_list(endpoints: pa.Table) -> pa.Table:
            endpoints = endpoints.sort_by("node")
            return top_endpoints(
                {name: endpoints[name].to_numpy() for name in endpoints.column_names},
                list_size,
                residual_per_edge,
            )

        hot_users = self.degrees.filter(self.relay.hot.holds(["user_id"]))
        transition_probs = broadcast(
            hot_users.selectExpr(
                "user_id", f"{1 - STOP_PROBABILITY}D / degree AS share"
            )
        )
        propagated = (
            messages.groupBy("shard")
            .applyInArrow(aggregate_shard, _ENDPOINTS_SCHEMA)
            .join(transition_probs, "user_id")
        )
        self_endpoints = hot_users.selectExpr(
            "*",
            "user_id AS node",
            f"{STOP_PROBABILITY}D AS chance",
            "true AS known",
            "1D AS share",
        )
        endpoints = (
            propagated.unionByName(self_endpoints)
            .groupBy("user_id", "node", "degree")
            .agg(expr("sum(share * chance) AS chance"), expr("any(known) AS known"))
        )
        order_by = (
            f"node = user_id DESC, chance + {residual_per_edge!r}D * degree DESC, node"
        )
        return (
            top_n(endpoints, ["user_id", "known"], order_by, list_size)
            .groupBy("user_id")
            .applyInArrow(build_endpoint_list, _WALK_LISTS_SCHEMA)
        )


def _advance_walks(frontier: DataFrame, step: int) -> DataFrame:
    """Advance the sampled walks by one step. ``team`` 0 follows every edge; 1 and 2 sample edges independently."""
    hash_inputs = f"{step}, origin, team, user_id, part"
    num_walkers_expr = f"int(share * size(friends) / degree * {WALKERS} + pmod(xxhash64({hash_inputs}), {1 << 30}) / {1 << 30})"
    next_node_expr = f"friends[IF(spread, at, int(pmod(xxhash64({hash_inputs}, at), size(friends))))]"
    return (
        frontier.selectExpr(
            "*", f"team = 0 AND share >= degree * {THIN_SHARE!r}D AS spread"
        )
        .selectExpr(
            "* EXCEPT (team)",
            "explode(IF(team = 0 AND NOT spread, array(1, 2), array(team))) AS team",
        )
        .selectExpr("*", f"IF(spread, size(friends), {num_walkers_expr}) AS ways")
        .filter("ways > 0")
        .selectExpr("*", "explode(sequence(0, ways - 1)) AS at")
        .selectExpr(
            "origin",
            "team",
            f"{next_node_expr} AS user_id",
            f"IF(spread, share / degree, 1D / {WALKERS}) AS share",
        )
        .groupBy("origin", "team", "user_id")
        .agg(expr("sum(share) AS share"))
    )


def _sum_closeness(candidates: DataFrame, reference: DataFrame) -> float:
    return (
        reference.join(candidates, ["user_id", "candidate_id"])
        .agg(F.sum("closeness"))
        .first()[0]
        or 0.0
    )
