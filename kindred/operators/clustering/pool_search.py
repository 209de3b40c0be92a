"""Approximate nearest-neighbour search within groups, at a cost per query that does not grow with the group.

A group with more than a few cells' worth of candidates is partitioned into cells around pivots sampled from it,
and each query probes only the cells of its nearest pivots. A group's pivots are searched recursively in the same way.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, xxhash64

from kindred.operators.clustering import neighbours
from kindred.operators.clustering.pools import nearest_in_pools
from kindred.plans.scratch import measured
from kindred.plans.skew import HotKeys, salted_join, top_n


@dataclass(frozen=True)
class GroupedNeighbourSearch:
    """Nearest-neighbour search within the groups defined by the ``pool`` columns.

    The queries of each group probe as many cells as needed for a sample of them to reach the target
    ``recall``. Queries and candidates must both have the ``pool`` columns, ``features``, and a
    ``point_id`` that is unique within the group.
    """

    pool: Sequence[str]
    dims: int
    recall: float
    seed: int = 0

    def nearest(self, queries: DataFrame, candidates: DataFrame, n: int) -> DataFrame:
        """Return ``(*pool, point_id, neighbour_id, distance, rank)``: ``n`` candidates per query, or all if fewer."""
        large_groups = measured(
            candidates.groupBy(*self.pool)
            .count()
            .filter(f"count > {max(neighbours.FLAT_POINTS, n)}")
        )
        if large_groups.isEmpty():
            return self._best(self._compare(queries, candidates, n), n)

        def split_by_size(df: DataFrame) -> list[DataFrame]:
            hot_keys = HotKeys.find(df, self.pool)
            return [
                salted_join(df, large_groups, self.pool, hot_keys, how)
                for how in ("left_anti", "left_semi")
            ]

        (small_queries, large_queries), (small, large) = split_by_size(
            queries
        ), split_by_size(candidates)
        # Among duplicate candidate vectors, only the first n can be in any query's top n.
        hashed = large.withColumn("digest", xxhash64("features"))
        large = top_n(hashed, [*self.pool, "digest", "features"], "point_id", n).drop(
            "digest", "rank"
        )
        matches = self._through_cells(large_queries, measured(large), n)
        return self._best(
            matches.unionByName(self._compare(small_queries, small, n)), n
        )

    def _through_cells(
        self, queries: DataFrame, candidates: DataFrame, n: int
    ) -> DataFrame:
        keys = [*self.pool, "point_id"]
        pivot_search = replace(self, seed=self.seed + 1)
        # Every query is also compared with the first n candidates, so that it always gets n results.
        fallback = measured(top_n(candidates, self.pool, "point_id", n))
        remaining = candidates.join(fallback, keys, "left_anti")
        sampled = remaining.filter(
            f"pmod(xxhash64({self.seed}, point_id), {neighbours.CELL_POINTS}) = 0"
        )
        pivots = measured(sampled.unionByName(fallback.filter("rank = 1").drop("rank")))
        cells = measured(
            pivot_search.nearest(remaining, pivots, 1).selectExpr(
                *keys, "neighbour_id AS cell"
            )
        )

        exact = self._best(
            self._compare(self._sample(queries), candidates, n), n
        ).select(*keys, "neighbour_id")
        exact = measured(
            exact.join(
                cells.withColumnRenamed("point_id", "neighbour_id"),
                [*self.pool, "neighbour_id"],
            )
        )
        probes = queries.join(
            pivot_search._routes(
                queries, pivots, exact, neighbours.INITIAL_SEARCH_WIDTH
            ),
            keys,
        )
        cell_matches = replace(self, pool=[*self.pool, "cell"])._compare(
            probes, candidates.join(cells, keys), n
        )
        return cell_matches.drop("cell").unionByName(
            self._compare(queries, fallback.drop("rank"), n)
        )

    def _sample(self, queries: DataFrame) -> DataFrame:
        """Sample queries from every group, down-weighting those in many groups since they depend less on each one."""
        group_counts = measured(
            queries.groupBy("point_id").agg(expr("count(*) AS n_pools"))
        )
        hot_keys = HotKeys.from_counts(group_counts, ["point_id"], "n_pools")
        weighted = salted_join(queries, group_counts, ["point_id"], hot_keys, "left")
        uniform_expr = f"(shiftrightunsigned(xxhash64({', '.join(self.pool)}, point_id), 12) + 1) / pow(2, 52)"
        sampled = top_n(
            weighted,
            self.pool,
            f"-ln({uniform_expr}) * n_pools, point_id",
            neighbours.MEASURED_POINTS,
        )
        return measured(sampled.select(*queries.columns))

    def _routes(
        self, queries: DataFrame, pivots: DataFrame, exact: DataFrame, width: int
    ) -> DataFrame:
        """Return each ``cell`` a query probes, retrying groups whose ``exact`` neighbours need over ``width`` cells."""
        keys = [*self.pool, "point_id"]
        hot_keys = HotKeys.find(queries, self.pool)
        routes = measured(
            self.nearest(queries, pivots, width).selectExpr(
                *keys, "neighbour_id AS cell", "rank"
            )
        )
        sorted_ranks = f"sort_array(collect_list(coalesce(rank, {width + 1})))"
        n_probes = expr(
            f"element_at({sorted_ranks}, int(ceil({self.recall!r}D * count(*)))) AS reach"
        )
        probe_counts = measured(
            exact.join(routes, [*keys, "cell"], "left")
            .groupBy(*self.pool)
            .agg(n_probes)
        )
        probe_filter = f"coalesce(reach, 1) BETWEEN rank AND {width}"
        probes = salted_join(routes, probe_counts, self.pool, hot_keys, "left").filter(
            probe_filter
        )
        probes = probes.select(*keys, "cell")
        retry = probe_counts.filter(f"reach > {width}")
        if retry.isEmpty():
            return probes
        queries = measured(
            salted_join(queries, retry, self.pool, hot_keys, "left_semi")
        )
        return probes.unionByName(
            self._routes(
                queries, pivots, exact.join(retry, [*self.pool], "left_semi"), 4 * width
            )
        )

    def _compare(self, queries: DataFrame, candidates: DataFrame, n: int) -> DataFrame:
        return nearest_in_pools(
            queries.withColumn("wanted", lit(n)), candidates, self.pool, self.dims
        )

    def _best(self, matches: DataFrame, n: int) -> DataFrame:
        return top_n(matches, [*self.pool, "point_id"], "distance, neighbour_id", n)
