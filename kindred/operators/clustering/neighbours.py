"""Approximate nearest-neighbour search using cells whose size does not grow with the data.

Space is partitioned into large regions around pivots that are sent to every task, and each task splits its region
into cells. A point queries only its own cell, and is replicated as a candidate to its nearest regions and to its
nearest cells within them. Only regions require a shuffle, and they are large enough that a few replicas suffice.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, explode, expr, lit, when, xxhash64

from kindred.functions.kernels import to_block, to_list_array
from kindred.functions.proximity import (
    estimate_n_probes,
    approx_top_k_nearest,
    top_k_within_radius,
    nearest_cells,
)
from kindred.functions.vectors import DIMS
from kindred.operators.clustering.block_join import sampled_pivots
from kindred.operators.clustering.pools import pool_tiles
from kindred.plans.scratch import ScratchScope, measured
from kindred.plans.skew import HotKeys, salted_join, top_n

# Mean number of points per region, and the maximum (queries, candidates) of a region that a task holds at once.
REGION_POINTS = 16_384
REGION_TILE = (49_152, 131_072)
# Mean number of points per cell.
CELL_POINTS = 256
# Up to this many points are searched by brute force, without cells.
FLAT_POINTS = 2048
# Number of sampled points whose exact neighbours are computed to estimate recall.
MEASURED_POINTS = 500
# Number of nearest cells that ``pool_search`` looks up initially. It is increased if the target recall is not met.
INITIAL_SEARCH_WIDTH = 8


def find_nearest_neighbours(
    points: DataFrame, n: int = 10, dims: int = DIMS, recall: float = 0.96
) -> DataFrame:
    """Return each point's ``n`` approximate nearest neighbours as ``(point_id, rank, neighbour_id, distance)``.

    Each point is replicated to as many regions and cells as needed to reach the target ``recall`` on a
    sample. Distances are exact.
    """
    with ScratchScope(points.sparkSession) as scope:
        points = measured(points.select("point_id", "features"))
        # Among duplicate vectors, only the first n + 1 can be a neighbour of any point.
        hashed = points.selectExpr("*", "xxhash64(features) AS digest")
        duplicates = top_n(hashed.drop("features"), ["digest"], "point_id", n + 1)
        cutoffs = measured(
            duplicates.filter(f"rank = {n + 1}").selectExpr(
                "digest", "point_id AS last"
            )
        )
        flagged = salted_join(
            hashed, cutoffs, ["digest"], HotKeys.find(hashed, ["digest"]), "left"
        )
        flagged = measured(
            flagged.selectExpr(
                "point_id", "features", "coalesce(point_id <= last, true) AS offered"
            )
        )
        matches = _search(flagged, n + 1, dims, math.sqrt(recall)).filter(
            "point_id != neighbour_id"
        )
        ranked = top_n(matches, ["point_id"], "distance, neighbour_id", n)
        return scope.keep(ranked.select("point_id", "rank", "neighbour_id", "distance"))


def _search(points: DataFrame, k: int, dims: int, recall: float) -> DataFrame:
    """Find at least ``k`` nearby ``offered`` points for each point. Regions and cells each meet ``recall``."""
    pivots = sampled_pivots(points.filter("offered"), REGION_POINTS, dims)
    n_probes = (
        _estimate_region_probes(points.filter("offered"), pivots, k, recall)
        if len(pivots) > 1
        else 1
    )
    cell_points = CELL_POINTS
    flat_points = FLAT_POINTS

    @arrow_udf("ARRAY<INT>")
    def assign_regions(features: pa.Array) -> pa.Array:
        return to_list_array(nearest_cells(to_block(features, dims), pivots, n_probes))

    def search_tile(left: pa.Table, right: pa.Table) -> pa.Table:
        left, right = left.sort_by("point_id"), right.sort_by("point_id")
        blocks = (to_block(side["features"], dims) for side in (left, right))
        if len(right) <= flat_points or len(left) <= cell_points:
            rows, columns, distances = top_k_within_radius(*blocks, math.inf, k)
        else:
            rows, columns, distances = approx_top_k_nearest(
                *blocks, k, cell_points, recall
            )
        arrays = left["point_id"].take(rows), right["point_id"].take(columns), distances
        return pa.table(list(arrays), names=["point_id", "neighbour_id", "distance"])

    assigned = measured(points.withColumn("regions", assign_regions("features")))
    candidates = assigned.filter("offered")
    # Replicate k candidates to every region, so that even an isolated point in a remote region gets k results.
    is_global = col("point_id").isin(
        [row.point_id for row in candidates.select("point_id").sort("point_id").take(k)]
    )
    target_regions = when(is_global, expr(f"sequence(0, {len(pivots) - 1})")).otherwise(
        col("regions")
    )
    queries = assigned.selectExpr("point_id", "features", "regions[0] AS region")
    candidates = candidates.select(
        "point_id", "features", explode(target_regions).alias("region")
    )
    tiles = pool_tiles(queries, candidates, ["region"], REGION_TILE, tasks=len(pivots))
    return tiles.applyInArrow(
        search_tile, "point_id BIGINT, neighbour_id BIGINT, distance DOUBLE"
    )


def _estimate_region_probes(
    candidates: DataFrame, pivots: np.ndarray, k: int, recall: float
) -> int:
    """Estimate how many regions each candidate must be replicated to in order to reach ``recall`` on a sample."""
    dims = pivots.shape[1]
    sampled = candidates.orderBy(xxhash64(lit(1), "point_id")).limit(MEASURED_POINTS)
    queries = to_block(sampled.select("features").toArrow()["features"], dims)
    query_regions = nearest_cells(queries, pivots, 1)[:, 0]

    def find_top_k(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = np.empty((dims, 0))
        for batch in batches:
            block = np.hstack([best, to_block(batch["features"], dims)])
            best = block[
                :, np.unique(top_k_within_radius(queries, block, math.inf, k)[1])
            ]
        rows, columns, distances = top_k_within_radius(queries, best, math.inf, k)
        yield pa.record_batch(
            {
                "asker": rows,
                "distance": distances,
                "features": to_list_array(best[:, columns].T),
            }
        )

    pairs = candidates.select("features").mapInArrow(
        find_top_k, "asker BIGINT, distance DOUBLE, features ARRAY<DOUBLE>"
    )
    exact = (
        top_n(pairs, ["asker"], "distance, features", k)
        .filter("distance > 0")
        .toArrow()
    )
    return estimate_n_probes(
        to_block(exact["features"], dims),
        query_regions[exact["asker"].to_numpy()],
        pivots,
        recall,
    )
