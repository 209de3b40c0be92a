"""Split a graph into regular lists, which are expanded into pairs, and hubs, which are too long to expand."""

from dataclasses import dataclass, replace
from itertools import accumulate

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import expr

from kindred.operators.graph.links import explode_links
from kindred.operators.graph.tiles import tile_arrays, tile_links
from kindred.plans.layout import task_count_for_work
from kindred.plans.scratch import materialize, measured
from kindred.plans.skew import HotKeys, salted_join

# Maximum size of a friend set that is collected into a single array.
MAX_GATHERED = 4096
# Target number of links per task when collecting friend sets.
LINKS_PER_TASK = 1_000_000

_SIZE_BUCKET_EXPR = "shiftleft(1L, length(bin(list_size - 1)) - 1)"
_SIZE_BUCKET_AGGS = (
    "count(*) AS lists",
    "sum(list_size * (list_size - 1D) / 2) AS pairs",
)


@dataclass(frozen=True)
class HubPolicy:
    """Thresholds for classifying lists as hubs. They affect the cost of a ranking, never its result.

    Hubs are length outliers: longer than ``min_size``, and longer than ``stand_out`` times the
    number of hubs, which is capped at ``max_hubs``. Handling them separately adds stages, so unless
    it saves at least ``min_pairs`` pairs and ``min_share`` of all pairs, it only applies to lists
    longer than ``always_above``.

    A hub's cost is quadratic in its cohort count instead of its length, and one cohort pair costs
    as much as ``cohort_cost`` entry pairs. The cohort count grows quickly when long lists overlap at
    random, so past the point where hub handling stops saving work, the remaining lists are expanded normally.
    """

    min_size: int = 128
    stand_out: int = 4
    max_hubs: int = 1024
    min_pairs: int = 30_000_000
    min_share: float = 0.6
    always_above: int = 1 << 15
    cohort_cost: int = 200

    def threshold(self, histogram: list[Row]) -> int | None:
        """Return the length above which a list may be a hub, or None if there should be no hubs."""
        threshold = None
        forced_threshold = None
        num_hubs = 0
        pairs_saved = 0.0
        for bucket in sorted(histogram, key=lambda bucket: -bucket.above):
            num_hubs += bucket.lists
            if num_hubs > self.max_hubs or bucket.above < max(
                self.min_size, self.stand_out * num_hubs
            ):
                break
            threshold = bucket.above
            pairs_saved = pairs_saved + bucket.pairs
            if threshold >= self.always_above:
                forced_threshold = threshold
        return (
            threshold if self._worthwhile(pairs_saved, histogram) else forced_threshold
        )

    def condition(self, long_lists: list[Row], histogram: list[Row]) -> str | None:
        """Return a SQL predicate that selects the hubs among ``long_lists``, or None if there are none.

        A list's cohorts depend on the longer hubs, so the hubs are a prefix of the lists sorted by descending length.
        """
        sorted_lists = sorted(
            long_lists, key=lambda row: (row.list_size, row.hub), reverse=True
        )
        cumulative_savings = accumulate(
            (row.list_size**2 - self.cohort_cost * row.cohorts**2) / 2
            for row in sorted_lists
        )
        cutoffs = [
            (pairs_saved, row)
            for pairs_saved, row in zip(cumulative_savings, sorted_lists)
            if pairs_saved > 0
            and (
                row.list_size > self.always_above
                or self._worthwhile(pairs_saved, histogram)
            )
        ]
        if not cutoffs:
            return None
        _, cutoff = max(cutoffs)
        return f"(list_size > {cutoff.list_size} OR list_size = {cutoff.list_size} AND hub >= {cutoff.hub})"

    def _worthwhile(self, pairs_saved: float, histogram: list[Row]) -> bool:
        return pairs_saved >= max(
            self.min_pairs, self.min_share * sum(bucket.pairs for bucket in histogram)
        )


@dataclass(frozen=True)
class TwoHopGraph:
    """A graph preprocessed for ranking.

    ``tiles`` is ``(list_size, lower, upper)`` and covers the regular lists.
    ``hubs`` is ``(hub, list_size, user_id, times)`` for the entries of the hub lists, if any.
    ``links`` holds the links that exclude a pair from the ranking, in either direction.
    ``loaded`` is ``(user_id, load)`` for the users with the most paths and links, if precomputed.
    ``paths`` estimates the number of two-hop paths in the tiles, counted from both ends. It determines task counts.
    """

    tiles: DataFrame
    hubs: DataFrame | None
    links: DataFrame
    loaded: DataFrame | None = None
    paths: float = 0

    @classmethod
    def from_lists(
        cls,
        lists: DataFrame,
        policy: HubPolicy = HubPolicy(),
        max_load: int | None = None,
    ) -> "TwoHopGraph":
        """Build a graph without deduplicating: duplicate entries multiply a score, and duplicate rows add to it.

        If ``max_load`` is set, the length histogram pass also finds the users whose paths and links exceed it.
        """
        sized_lists = lists.filter("size(friends) > 1").selectExpr(
            "size(friends) AS list_size", "friends"
        )
        histogram, heavy_users = (
            (_length_histogram(sized_lists), None)
            if max_load is None
            else _compute_list_stats(lists, max_load)
        )
        threshold = policy.threshold(histogram)
        hubs = None
        num_paths = _count_paths(histogram)
        if threshold is not None:
            long_lists = assign_hub_ids(sized_lists.filter(f"list_size > {threshold}"))
            if is_hub := policy.condition(
                _estimate_cohort_counts(explode_hub_entries(long_lists)), histogram
            ):
                sized_lists = sized_lists.filter(f"list_size <= {threshold}").union(
                    long_lists.filter(f"NOT {is_hub}").drop("hub")
                )
                hubs = explode_hub_entries(long_lists.filter(is_hub))
                num_paths = _count_paths(_length_histogram(sized_lists))
        return cls(
            tile_arrays(sized_lists, _max_length_bound(histogram), num_paths),
            hubs,
            explode_links(lists),
            heavy_users,
            num_paths,
        )

    @classmethod
    def from_links(
        cls, links: DataFrame, policy: HubPolicy = HubPolicy()
    ) -> "TwoHopGraph":
        """Build a graph from distinct ``links``, treating each owner's links as one list."""
        links = materialize(links.select("user_id", "friend_id"))
        sizes = measured(
            links.groupBy("user_id")
            .agg(expr("count(*) AS list_size"))
            .filter("list_size > 1")
        )
        histogram = _length_histogram(sizes)
        max_length = _max_length_bound(histogram)
        threshold = policy.threshold(histogram) or max_length
        max_array_size = min(threshold, MAX_GATHERED)
        if max_length <= max_array_size:
            return cls(
                _tile_small_sets(links, sizes),
                None,
                links,
                paths=_count_paths(histogram),
            )

        large_set_sizes = measured(sizes.filter(f"list_size > {max_array_size}"))
        hot_keys = HotKeys.from_counts(large_set_sizes, ["user_id"], "list_size")
        small_set_links = salted_join(
            links, large_set_sizes, ["user_id"], hot_keys, "left_anti"
        )
        tiles = _tile_small_sets(
            small_set_links, sizes.filter(f"list_size <= {max_array_size}")
        )
        entries = salted_join(links, large_set_sizes, ["user_id"], hot_keys).selectExpr(
            "user_id AS hub", "list_size", "friend_id AS user_id", "1L AS times"
        )
        is_hub = policy.condition(
            _estimate_cohort_counts(entries.filter(f"list_size > {threshold}")),
            histogram,
        )
        non_hub_entries = entries.filter(f"NOT {is_hub}") if is_hub else entries
        non_hub_links = non_hub_entries.selectExpr(
            "hub AS user_id", "user_id AS friend_id", "list_size"
        )
        if is_hub:
            histogram = _length_histogram(
                sizes.withColumnRenamed("user_id", "hub").filter(f"NOT {is_hub}")
            )
        tiles = tiles.unionByName(tile_links(non_hub_links))
        return cls(
            tiles,
            entries.filter(is_hub) if is_hub else None,
            links,
            paths=_count_paths(histogram),
        )

    def without(self, pairs: DataFrame) -> "TwoHopGraph":
        """Return a copy of the graph that excludes ``pairs`` from rankings, as if they were already linked."""
        return replace(
            self, links=self.links.unionByName(pairs.toDF("user_id", "friend_id"))
        )


def assign_hub_ids(lists: DataFrame) -> DataFrame:
    """Add a unique ``hub`` ID to each row. The result is materialized because a task retry could assign different IDs."""
    return materialize(lists.selectExpr("*", "monotonically_increasing_id() AS hub"))


def explode_hub_entries(lists: DataFrame) -> DataFrame:
    """Explode the output of :func:`assign_hub_ids` into one ``(hub, list_size, user_id, times)`` row per member."""
    return (
        lists.selectExpr("hub", "list_size", "explode(friends) AS user_id")
        .filter("user_id IS NOT NULL")
        .groupBy("hub", "list_size", "user_id")
        .agg(expr("count(*) AS times"))
    )


def _estimate_cohort_counts(entries: DataFrame) -> list[Row]:
    """Estimate each list's cohort count: its members' distinct membership patterns across it and all longer lists.

    The result is collected to the driver, so the number of lists must be bounded.
    """
    window_spec = "PARTITION BY user_id ORDER BY list_size DESC, hub DESC ROWS UNBOUNDED PRECEDING"
    memberships = entries.selectExpr(
        "hub",
        "list_size",
        f"bit_xor(xxhash64(hub, times)) OVER ({window_spec}) AS cohort",
    )
    return (
        memberships.groupBy("hub", "list_size")
        .agg(expr("approx_count_distinct(cohort, 0.1) AS cohorts"))
        .collect()
    )


def _max_length_bound(histogram: list[Row]) -> int:
    return max((2 * bucket.above for bucket in histogram), default=0)


def _count_paths(histogram: list[Row]) -> float:
    return 2 * sum(bucket.pairs for bucket in histogram)


def _length_histogram(sizes: DataFrame) -> list[Row]:
    """Count lists and pairs per length bucket ``(above, 2 * above]``. Collects at most 63 rows."""
    return (
        sizes.groupBy(expr(f"{_SIZE_BUCKET_EXPR} AS above"))
        .agg(*map(expr, _SIZE_BUCKET_AGGS))
        .collect()
    )


def _compute_list_stats(lists: DataFrame, max_load: int) -> tuple[list[Row], DataFrame]:
    """Compute the length histogram and the users above ``max_load`` in a single pass over the lists."""
    # Position 0 is a placeholder for the list itself, and position 1 is its owner.
    entries = lists.filter("size(friends) > 0").selectExpr(
        "size(friends) AS list_size",
        "posexplode(concat(array(NULL, user_id), friends)) AS (place, user_id)",
    )
    totals = entries.groupBy(
        "user_id",
        expr(f"IF(place = 0 AND list_size > 1, {_SIZE_BUCKET_EXPR}, NULL) AS above"),
    ).agg(*map(expr, _SIZE_BUCKET_AGGS), expr("sum(list_size + 1L) AS load"))
    stats = measured(
        totals.filter(f"above IS NOT NULL OR user_id IS NOT NULL AND load > {max_load}")
    )
    return stats.filter("above IS NOT NULL").collect(), stats.filter(
        "above IS NULL"
    ).select("user_id", "load")


def _tile_small_sets(links: DataFrame, sizes: DataFrame) -> DataFrame:
    """Collect each owner's links into a sorted array and tile the arrays.

    The arrays are materialized because a ranking reads its tiles several times and building them sorts all links.
    """
    num_entries, num_paths = sizes.selectExpr(
        "coalesce(sum(list_size), 0)", "coalesce(sum(list_size * list_size), 0)"
    ).first()
    links_by_owner = links.repartition(
        task_count_for_work(links.sparkSession, num_entries, LINKS_PER_TASK), "user_id"
    ).groupBy("user_id")
    friend_sets = materialize(
        links_by_owner.agg(
            expr("sort_array(collect_list(friend_id)) AS friends")
        ).select("friends")
    )
    return tile_arrays(
        friend_sets.selectExpr("size(friends) AS list_size", "friends"),
        MAX_GATHERED,
        num_paths,
    )
