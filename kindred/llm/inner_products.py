"""Exact top-k inner product search with norm ordering and Cauchy-Schwarz bounds (Li, Chan, Yiu and Mamoulis, 2017).

Vectors are scanned in descending norm order, and a query's k-th best score so far is its pruning threshold
(the ``floor`` column). A query terminates once its norm times the next vector's norm is below that threshold.
Until then each pair gets an upper bound: the partial inner product along the leading singular axes, plus the
product of the residual norms. Only pairs whose bound reaches the threshold are scored in full.

On the cluster the scan runs in rounds of increasing size (the ``wave`` column). Each round is compared with
the active queries in tiles of bounded size, and a tile returns only scores that reach the thresholds from
earlier rounds. Only the axes are sent to every task.
"""

import math
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import col, desc, expr, xxhash64
from pyspark.sql.types import IntegralType

from kindred.functions.vectors import all_finite
from kindred.plans.layout import repartition_by_key, with_non_inlined_column, task_count
from kindred.plans.scratch import ScratchScope, measured
from kindred.plans.skew import HotKeys, salted_join, top_n

# Each round has about this many times as many vectors as all previous rounds combined.
ROUND_GROWTH_FACTOR = 16
# Maximum number of values per tile side, and minimum number of vectors that justifies a separate tile.
TILE_VALUES, MIN_TILE_SIDE = 1 << 22, 1 << 13
# Block sizes for computing bounds, chosen so that a block fits in the CPU cache.
BLOCK_QUERIES, BLOCK_VECTORS = 256, 1024
# Number of values sampled to fit the axes. The axes affect how much is pruned, never the result.
SVD_SAMPLE_VALUES = 1 << 18
# Partial inner products use enough axes to capture this fraction of the squared norms.
SVD_ENERGY_FRACTION = 0.9
# If more than this fraction of a block survives pruning, a matrix product filters it before pairs are scored singly.
CROWDED_SHARE = 1 / 64
# Bound on the rounding error of an inner product, relative to the product of the two norms.
BOUND_TOLERANCE = 1e-9


def top_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    *,
    exclude_own_id: bool = True,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return up to ``k`` highest inner products per query as ``(query_id, rank, <id_col>, score)``.

    Ids are integers, and ties go to the smaller id. Scores are exact longs if both tables hold integers,
    and doubles otherwise; norms too large for that type raise an ``OverflowError``. A row is skipped if its
    id or vector is null, or if the vector contains a null, NaN or infinity. Shorter or empty vectors are
    zero-padded. Duplicate rows count once, and distinct vectors that share an id are treated separately.
    Other columns are ignored regardless of name, and the result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, got {k}")
    element_types = (
        df.select(vector_col).schema[0].dataType.elementType
        for df in (queries, vectors)
    )
    kind = (
        "BIGINT"
        if all(isinstance(dtype, IntegralType) for dtype in element_types)
        else "DOUBLE"
    )
    # Fetch one extra result so that queries with the same vector can share a search, whichever id each excludes.
    search_k = k + exclude_own_id
    with ScratchScope(vectors.sparkSession) as scope:
        valid_queries = measured(_valid_vectors(queries, id_col, vector_col, kind))
        # Among identical vectors, only the search_k smallest ids can appear in any result.
        candidates = top_n(
            _valid_vectors(vectors, id_col, vector_col, kind),
            ["digest"],
            "id",
            search_k,
        )
        top_k = _search(
            top_n(valid_queries, ["digest"], "id", 1).drop("rank"),
            candidates,
            search_k,
            kind,
        )
        hit_lists = top_k.groupBy("digest").agg(
            expr("sort_array(collect_list(struct(rank, id, score))) AS best")
        )
        joined = salted_join(
            valid_queries,
            hit_lists,
            ["digest"],
            HotKeys.find(valid_queries, ["digest"]),
        )
        hits_expr = "filter(best, hit -> hit.id != id)" if exclude_own_id else "best"
        hits = joined.selectExpr(
            "id", f"posexplode(slice({hits_expr}, 1, {k})) AS (place, hit)"
        )
        ranked = scope.keep(
            hits.selectExpr(
                "id AS query_id", "place + 1 AS rank", "hit.id", "hit.score"
            )
        )
    return ranked.toDF("query_id", "rank", id_col, "score")


class Rotated(NamedTuple):
    """Vectors in their original dtype (``exact``) and as doubles (``rough``), with their L2 norms (``lengths``).

    Each row of ``heads`` holds the coordinates along the leading axes followed by the residual norm, so
    the inner product of two such rows is an upper bound on the inner product of the vectors.
    """

    exact: np.ndarray
    rough: np.ndarray
    lengths: np.ndarray
    heads: np.ndarray

    @classmethod
    def of(cls, matrix: np.ndarray, axes: np.ndarray) -> "Rotated":
        """Project the rows of ``matrix`` onto orthonormal ``axes``."""
        doubles = matrix.astype(np.float64, copy=False)
        projection = doubles @ axes.T
        residual_norms = np.linalg.norm(doubles - projection @ axes, axis=1)
        return cls(
            matrix,
            doubles,
            np.linalg.norm(doubles, axis=1),
            np.column_stack([projection, residual_norms]),
        )

    def take(self, rows: np.ndarray | slice) -> "Rotated":
        """Return the vectors selected by ``rows``."""
        return Rotated(*(field[rows] for field in self))


def principal_axes(sample: np.ndarray) -> np.ndarray:
    """Return, as rows, the leading right singular vectors capturing ``SVD_ENERGY_FRACTION`` of the sample's energy."""
    _, singular_values, axes = np.linalg.svd(
        sample / (np.abs(sample).max() or 1), full_matrices=False
    )
    energy = np.cumsum(np.square(singular_values))
    return axes[: np.searchsorted(energy, SVD_ENERGY_FRACTION * energy[-1]) + 1]


def scan_by_norm(
    queries: Rotated, thresholds: np.ndarray, vectors: Rotated, ids: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each query's top ``k`` ``(query, id, score)`` reaching its threshold. Requires ``vectors`` by descending norm."""
    thresholds = thresholds.copy()
    top_k = np.empty(0, np.intp), ids[:0], np.empty(0, vectors.exact.dtype)
    for start in range(0, len(ids), BLOCK_VECTORS):
        block = vectors.take(slice(start, start + BLOCK_VECTORS))
        upper_bounds = queries.lengths * block.lengths[0]
        active = np.flatnonzero(upper_bounds * (1 + BOUND_TOLERANCE) >= thresholds)
        if not len(active):
            break
        tolerance = BOUND_TOLERANCE * upper_bounds[active]
        min_scores = thresholds[active] - tolerance
        is_candidate = queries.heads[active] @ block.heads.T >= min_scores[:, None]
        if (
            np.count_nonzero(is_candidate) > CROWDED_SHARE * is_candidate.size
            and len(block.lengths) > k
        ):
            products = queries.rough[active] @ block.rough.T
            min_scores = np.maximum(
                min_scores, np.partition(products, -k, axis=1)[:, -k] - 2 * tolerance
            )
            is_candidate &= products >= min_scores[:, None]
        rows, columns = np.divmod(np.flatnonzero(is_candidate), is_candidate.shape[1])
        scores = _full_scores(queries.exact, active[rows], block.exact, columns)
        is_hit = scores >= min_scores[rows]
        new_hits = active[rows[is_hit]], ids[start + columns[is_hit]], scores[is_hit]
        query_idx, hit_ids, hit_scores = (
            np.concatenate(arrays) for arrays in zip(top_k, new_hits)
        )
        order = np.lexsort((hit_ids, -hit_scores, query_idx))
        rank = np.arange(len(order)) - np.searchsorted(
            query_idx[order], query_idx[order]
        )
        top_idx = order[rank < k]
        kth_idx = order[rank == k - 1]
        top_k = query_idx[top_idx], hit_ids[top_idx], hit_scores[top_idx]
        thresholds[query_idx[kth_idx]] = np.maximum(
            thresholds[query_idx[kth_idx]], hit_scores[kth_idx]
        )
    return top_k


def _full_scores(
    left: np.ndarray, rows: np.ndarray, right: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    chunk_size = max(1, BLOCK_QUERIES * BLOCK_VECTORS // left.shape[1])
    chunks = (
        slice(start, start + chunk_size)
        for start in range(0, len(rows) + 1, chunk_size)
    )
    return np.concatenate(
        [(left[rows[chunk]] * right[columns[chunk]]).sum(axis=1) for chunk in chunks]
    )


def _to_matrix(vectors: pa.ChunkedArray, dims: int) -> np.ndarray:
    values = pc.list_flatten(vectors).to_numpy()
    matrix = np.zeros((len(vectors), dims), values.dtype)
    matrix[np.arange(dims) < pc.list_value_length(vectors).to_numpy()[:, None]] = values
    return matrix


def _search_tile(
    axes: np.ndarray, k: int, asking: pa.Table, offered: pa.Table
) -> pa.Table:
    queries, vectors = (
        Rotated.of(_to_matrix(table["vector"], axes.shape[1]), axes)
        for table in (asking, offered)
    )
    norm_order = np.argsort(-vectors.lengths)
    vectors = vectors.take(norm_order)
    ids = offered["id"].to_numpy()[norm_order]
    thresholds = asking["floor"].to_numpy()
    results = []
    for start in range(0, len(thresholds) + 1, BLOCK_QUERIES):
        block = slice(start, start + BLOCK_QUERIES)
        rows, hit_ids, scores = scan_by_norm(
            queries.take(block), thresholds[block], vectors, ids, k
        )
        results.append(
            pa.table(
                {
                    "digest": asking["digest"].take(start + rows),
                    "id": hit_ids,
                    "score": scores,
                }
            )
        )
    return pa.concat_tables(results)


def _valid_vectors(df: DataFrame, id_col: str, vector_col: str, kind: str) -> DataFrame:
    """Return the distinct valid ``(id, vector)`` rows, with each vector's ``digest`` and L2 norm (``length``)."""
    rows = df.select(
        col(id_col).cast("long").alias("id"), col(vector_col).alias("given")
    )
    return (
        with_non_inlined_column(rows, "vector", f"CAST(given AS ARRAY<{kind}>)")
        .filter(
            f"id IS NOT NULL AND (size(vector) = 0 OR {all_finite('CAST(vector AS ARRAY<DOUBLE>)')})"
        )
        .select("id", "vector")
        .distinct()
        .selectExpr(
            "*",
            "unhex(sha2(string(vector), 256)) AS digest",
            "sqrt(aggregate(vector, 0D, (total, x) -> total + double(x) * x)) AS length",
        )
    )


def _search(queries: DataFrame, vectors: DataFrame, k: int, kind: str) -> DataFrame:
    """Search round by round and return the top ``k`` ``(digest, rank, id, score)`` for distinct ``queries``."""
    num_tasks = task_count(vectors.sparkSession)
    by_norm = vectors.select("id", "vector", "length").repartitionByRange(
        num_tasks, desc("length"), "id"
    )
    vectors = measured(
        by_norm.withColumn(
            "wave", expr(f"ceil(log({ROUND_GROWTH_FACTOR}, spark_partition_id() + 1))")
        )
    )
    agg_exprs = [
        expr(sql)
        for sql in (
            "count(*) AS n",
            "max(size(vector)) AS dims",
            "max(length) AS longest",
        )
    ]
    rounds = sorted(vectors.groupBy("wave").agg(*agg_exprs).collect())
    query_stats = queries.agg(*agg_exprs).first()
    top_k = queries.selectExpr(
        "digest", "id", f"CAST(0 AS {kind}) AS score", "0 AS rank"
    ).limit(0)
    if not rounds or not query_stats.n:
        return top_k
    if not query_stats.longest * rounds[0].longest * (1 + BOUND_TOLERANCE) < (
        2**63 if kind == "BIGINT" else math.inf
    ):
        raise OverflowError(f"the inner products of these vectors may not fit a {kind}")

    dims = max(1, query_stats.dims, *(round_stats.dims for round_stats in rounds))
    sample = (
        vectors.orderBy(xxhash64("id"))
        .limit(max(1, SVD_SAMPLE_VALUES // dims))
        .select("vector")
        .toArrow()
    )
    search_tile = partial(
        _search_tile, principal_axes(_to_matrix(sample["vector"], dims)), k
    )
    for round_stats in rounds:
        active_queries = (
            queries.join(
                top_k.filter(f"rank = {k}").select("digest", "score"), "digest", "left"
            )
            .selectExpr(
                "digest",
                "vector",
                "length",
                "coalesce(double(score), double('-Infinity')) AS floor",
            )
            .filter(
                f"length * {round_stats.longest * (1 + BOUND_TOLERANCE)!r}D >= floor"
            )
        )
        tile_side = min(
            max(MIN_TILE_SIDE, math.sqrt(query_stats.n * round_stats.n / num_tasks)),
            max(1, TILE_VALUES // dims),
        )
        row_axis = ("row", math.ceil(query_stats.n / tile_side))
        column_axis = ("column", math.ceil(round_stats.n / tile_side))
        vector_tiles = _group_by_tile(
            vectors.filter(f"wave = {round_stats.wave}").select("id", "vector"),
            "id",
            column_axis,
            row_axis,
        )
        hits = (
            _group_by_tile(active_queries, "digest", row_axis, column_axis)
            .cogroup(vector_tiles)
            .applyInArrow(
                lambda left, right: search_tile(left, right),
                f"digest BINARY, id BIGINT, score {kind}",
            )
        )
        top_k = measured(
            top_n(top_k.drop("rank").unionByName(hits), ["digest"], "score DESC, id", k)
        )
    return top_k


def _group_by_tile(
    rows: DataFrame,
    key: str,
    hash_axis: tuple[str, int],
    replicate_axis: tuple[str, int],
) -> GroupedData:
    """Hash-partition rows along one axis of the tile grid and replicate them along the other."""
    tiled = rows.selectExpr(
        "*",
        f"pmod(hash({key}), {hash_axis[1]}) AS tile_{hash_axis[0]}",
        f"explode(sequence(0, {replicate_axis[1] - 1})) AS tile_{replicate_axis[0]}",
    )
    return repartition_by_key(tiled, "tile_row", "tile_column").groupBy(
        "tile_row", "tile_column"
    )
