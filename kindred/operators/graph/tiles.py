"""Split adjacency lists into tiles so that no single task expands a long list into pairs.

A tile ``(lower, upper)`` holds two blocks of one list and represents their cross product. A null
``upper`` represents the pairs within ``lower``. Most lists fit in a single tile.
"""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from kindred.plans.layout import (
    with_non_inlined_column,
    task_count,
    task_count_for_work,
)
from kindred.plans.scratch import materialize
from kindred.plans.skew import HotKeys, grid_join, salted_join

# Entries per block. Each block is replicated across a row of tiles, so very long lists use larger
# blocks (up to MAX_BLOCK) to produce no more tiles than are needed to balance the tasks.
BLOCK, MAX_BLOCK = 128, 1 << 16
TILES_PER_TASK = 16
# Number of blocks along each side of a coarse tile.
COARSE_BLOCKS = 32
# Approximate number of two-hop paths whose blocks one task can shuffle without spilling.
SENT_PATHS = 12_000_000


def tile_arrays(
    lists: DataFrame, max_list_size: int | None = None, paths: float = 0
) -> DataFrame:
    """Split the ``friends`` array into tiles, dropping null entries and preserving other columns.

    Long lists are first split into coarse tiles and repartitioned, so that no task writes all tiles of
    one list. That shuffle is skipped if ``max_list_size`` is known to be small, or if there are so few
    tasks that writing a list's tiles costs less than processing one task's share of its pairs.
    A large ``paths`` estimate increases the number of output partitions.
    """
    spark = lists.sparkSession
    compacted = with_non_inlined_column(
        lists.filter("size(friends) > 1"), "lower", "array_compact(friends)"
    ).drop("friends")
    tiles = compacted.filter("size(lower) > 1").selectExpr(
        "*",
        "IF(false, lower, NULL) AS upper",
        f"{_block_size_expr(spark, 'size(lower)')} AS block",
    )
    if 2 * task_count(spark) > BLOCK and (
        max_list_size is None or max_list_size > BLOCK * COARSE_BLOCKS
    ):
        tiles = _split_tiles(tiles, f"(block * {COARSE_BLOCKS})").repartition(
            task_count(spark)
        )
    return (
        _split_tiles(tiles, "block")
        .drop("block")
        .repartition(task_count_for_work(spark, paths, SENT_PATHS))
    )


def tile_links(links: DataFrame) -> DataFrame:
    """Build ``(list_size, lower, upper)`` tiles for sets too large for one array. Each link needs ``list_size``."""
    block_index_expr = f"pmod(xxhash64(friend_id), ceil(list_size / {_block_size_expr(links.sparkSession, 'list_size')})) AS i"
    grouped = links.groupBy("user_id", "list_size", expr(block_index_expr))
    blocks = materialize(grouped.agg(expr("collect_list(friend_id) AS lower")))
    upper_blocks = blocks.selectExpr("user_id", "i AS j", "lower AS upper")
    block_pairs = grid_join(blocks, upper_blocks, ["user_id"]).filter("i <= j")
    tiles = block_pairs.selectExpr(
        "list_size", "lower", "IF(j > i, upper, NULL) AS upper"
    )
    return tiles.repartition(task_count(links.sparkSession))


def label_tiles(tiles: DataFrame, labels: DataFrame, paths: float) -> DataFrame:
    """Replace each id with ``struct(id, label)``, looked up in the ``(user_id, label)`` table ``labels``.

    ``tiles`` must be materialized and have a unique ``tile`` number per row.
    """
    blocks = tiles.selectExpr(
        "tile", "list_size", "stack(2, true, lower, false, upper) AS (is_lower, ids)"
    )
    entries = blocks.selectExpr(
        "tile", "list_size", "is_lower", "explode(ids) AS user_id"
    )
    labelled = salted_join(
        entries, labels, ["user_id"], HotKeys.find(entries, ["user_id"]), "left"
    )
    collect_template = "collect_list(IF({}, struct(user_id AS id, label), NULL)) AS {}"
    block_aggs = expr(collect_template.format("is_lower", "lower")), expr(
        collect_template.format("NOT is_lower", "upper")
    )
    num_partitions = task_count_for_work(tiles.sparkSession, paths, SENT_PATHS)
    regrouped = (
        labelled.repartition(num_partitions, "tile")
        .groupBy("tile", "list_size")
        .agg(*block_aggs)
    )
    return regrouped.selectExpr(
        "list_size", "lower", "IF(size(upper) > 0, upper, NULL) AS upper"
    )


def explode_tile_pairs(tiles: DataFrame) -> DataFrame:
    """Return one row with ``user_a < user_b`` for each pair of list positions that hold different ids."""
    return (
        tiles.selectExpr("*", "explode(lower) AS x")
        .selectExpr("*", "explode(coalesce(upper, lower)) AS y")
        .filter("x < y OR (x > y AND upper IS NOT NULL)")
        .selectExpr(
            "least(x, y) AS user_a",
            "greatest(x, y) AS user_b",
            "* EXCEPT (lower, upper, x, y)",
        )
    )


def explode_tile_sides(tiles: DataFrame) -> DataFrame:
    """Return ``(list_size, users, seen)``: each block of a tile and the block it is paired with."""
    sides = tiles.selectExpr(
        "list_size",
        "stack(2, lower, coalesce(upper, lower), upper, lower) AS (users, seen)",
    )
    return sides.filter("users IS NOT NULL")


def explode_user_blocks(tiles: DataFrame) -> DataFrame:
    """Return ``(user_id, list_size, seen)``: each entry with every block of its list, including its own."""
    return explode_tile_sides(tiles).selectExpr(
        "explode(users) AS user_id", "list_size", "seen"
    )


def _split_tiles(tiles: DataFrame, size_expr: str) -> DataFrame:
    """Split tiles so that each side has at most ``size_expr`` (a SQL expression) entries."""
    return (
        tiles.selectExpr(
            "*", f"explode(sequence(0, int((size(lower) - 1) DIV {size_expr}))) AS i"
        )
        .selectExpr("*", "coalesce(upper, lower) AS across")
        .selectExpr(
            "*",
            f"explode(sequence(IF(upper IS NULL, i, 0), int((size(across) - 1) DIV {size_expr}))) AS j",
        )
        .selectExpr(
            "* EXCEPT (lower, upper, across, i, j)",
            f"slice(lower, i * {size_expr} + 1, {size_expr}) AS lower",
            f"IF(j > i OR upper IS NOT NULL, slice(across, j * {size_expr} + 1, {size_expr}), NULL) AS upper",
        )
    )


def _block_size_expr(spark: SparkSession, list_size: str) -> str:
    max_blocks = math.isqrt(2 * TILES_PER_TASK * task_count(spark))
    return (
        f"int(least({MAX_BLOCK}, greatest({BLOCK}, ceil({list_size} / {max_blocks}))))"
    )
