"""Iterative message passing over links without shuffling one copy of each value per link.

Friend graphs cluster into communities. A few label propagation iterations place most of a community in one shard,
and each value is sent once per shard that needs it. Sharding only affects shuffle volume: at worst one copy per link.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from kindred.plans.layout import task_count_for_work
from kindred.plans.scratch import measured
from kindred.plans.skew import HotKeys

# Target number of incoming links per shard and per task.
SHARD_LINKS, TASK_LINKS = 30_000, 500_000
# Label propagation iterations. Further iterations cost more than they save.
SWEEPS = 3
# Maximum number of partitions for a single user's links.
MAX_PARTITIONS = 1 << 16

_LABEL_MASK = (1 << 31) - 1


class MessagePassingGraph:
    """A graph in which each ``user_id`` receives messages from its ``friend_id`` links. Links are deduplicated.

    ``links`` is read three times. Its distinct rows are materialized as ``blocks`` of ``(user_id, part, friends)``,
    and only ``hot`` users have more than one block. ``degrees`` counts them per user and ``volume`` in total.
    ``routes`` is ``(friend_id, shard, split, users)``: a value's recipients in a shard, and whether they also
    receive messages in other shards.
    """

    def __init__(self, links: DataFrame):
        self.tasks = task_count_for_work(links.sparkSession, links.count(), TASK_LINKS)
        self.hot = HotKeys.find(
            links.selectExpr("explode(array(user_id, friend_id)) AS id"),
            ["id"],
            weight=2,
        )
        salted_links = links.selectExpr(
            "*",
            f"pmod(hash(friend_id), {self.hot.salts(['user_id'], MAX_PARTITIONS)}) AS part",
        )
        self.blocks = self._gathered(
            salted_links,
            "sort_array(collect_set(friend_id)) AS friends",
            "user_id",
            "part",
        )
        self.degrees = measured(
            self.blocks.groupBy("user_id").agg(expr("sum(size(friends)) AS degree"))
        )
        self.volume = self.degrees.agg(F.sum("degree")).first()[0] or 0

        num_shards = task_count_for_work(links.sparkSession, self.volume, SHARD_LINKS)
        sharded_links = self.blocks.join(self._homes(), "user_id", "left").selectExpr(
            "user_id",
            "explode(friends) AS friend_id",
            f"pmod(coalesce(home, hash(user_id, part)), {num_shards}) AS shard",
            "home IS NULL AS split",
        )
        self.routes = self._gathered(
            sharded_links,
            "collect_list(user_id) AS users",
            "friend_id",
            "shard",
            "split",
        )

    def deliver(self, values: DataFrame, how: str = "left") -> DataFrame:
        """Join ``values`` to the routes on ``friend_id`` and repartition by shard. Use "inner" if some have no value."""
        return self.routes.join(values, "friend_id", how).repartition(
            self.tasks, "shard"
        )

    def _gathered(self, df: DataFrame, agg_expr: str, *keys: str) -> DataFrame:
        return measured(
            df.repartition(self.tasks, *keys).groupBy(*keys).agg(expr(agg_expr))
        )

    def _homes(self) -> DataFrame:
        """Return ``(user_id, home)`` for non-hot users, where ``home`` is a shard key shared by most of a community."""
        is_not_hot = f"NOT {self.hot.holds(['user_id'])}"
        neighbourhood_expr = "array_prepend(friends, user_id)"
        adjacency = (
            self.blocks.filter(is_not_hot)
            .select("user_id", "friends")
            .repartition(self.tasks, "user_id")
        )
        labelled = adjacency.selectExpr(
            "*",
            f"array_max(transform({neighbourhood_expr}, id -> hash(id) & {_LABEL_MASK})) AS label",
        )
        for _ in range(SWEEPS):
            votes = labelled.selectExpr(
                f"explode({neighbourhood_expr}) AS user_id", "label"
            ).filter(is_not_hot)
            vote_counts = (
                votes.repartition(self.tasks, "user_id")
                .groupBy("user_id", "label")
                .count()
            )
            labels = vote_counts.groupBy("user_id").agg(
                expr(f"max(shiftleft(count, 31) + label) & {_LABEL_MASK} AS label")
            )
            labelled = adjacency.join(labels.hint("shuffle_hash"), "user_id", "left")
        labels = measured(
            labelled.selectExpr("user_id", "label", "size(friends) AS load")
        )
        hot_labels = HotKeys.from_counts(
            labels.groupBy("label").agg(expr("sum(load) AS load")), ["label"], "load"
        )
        salt_expr = (
            f"pmod(hash(user_id), {hot_labels.salts(['label'], MAX_PARTITIONS)})"
        )
        return labels.selectExpr("user_id", f"hash(label, {salt_expr}) AS home")


def arrivals(delivered: DataFrame) -> DataFrame:
    """Explode delivered values into one row per link, keyed by recipient ``user_id``. Grouping by it shuffles little."""
    return delivered.selectExpr(
        "explode(users) AS user_id", "* EXCEPT (friend_id, shard, split, users)"
    )
