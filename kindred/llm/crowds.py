"""Link similar sets within hot buckets without materializing all candidate pairs.

Texts generated from one template share their rarest tokens, so nearly every pair is a candidate. Such a
hot bucket is partitioned into tiles of bounded size. Each tile counts all prefix matches at once, fully
compares the sets with enough matches, and returns a spanning forest, which has fewer edges than it has sets.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import expr, lit

from kindred.functions.proximity import union_components
from kindred.llm.arrays import (
    sizes_to_offsets,
    offsets_to_row_indices,
    chunk_ranges,
    concat_ranges,
)
from kindred.plans.layout import repartition_by_key, task_count
from kindred.plans.scratch import measured
from kindred.plans.skew import HotKeys, salted_join

# Bounds on the number of sets per tile side. Within them, tiles are sized so that every task gets one.
MIN_TILE_SETS, MAX_TILE_SETS = 128, 1024
# Maximum number of tokens per tile side, and of values that a task expands at a time.
TILE_TOKENS = 1 << 20
# Tokens shared by more than this fraction of all pairs are counted by matrix multiplication.
DENSE_TOKEN_FRACTION = 1 / 256


def link_hot_buckets(
    members: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return ``(component_a, component_b)`` edges with the same connectivity as all similar pairs in each bucket.

    ``members`` is ``(crowd, node, n, component)``, where ``crowd`` is the bucket key. ``sets`` has each node's
    ``prefix``, ``tail`` and ``tokens``. Members of a bucket's largest component are never compared with each other.
    """
    sum_exprs = expr("sum(size) AS size"), expr("sum(n) AS n")
    bucket_stats = (
        members.withColumn("size", lit(1))
        .groupBy("crowd", "component")
        .agg(*sum_exprs)
        .groupBy("crowd")
        .agg(expr("max(struct(size, n, component)) AS largest"), *sum_exprs)
    )
    balanced_side = (
        f"sqrt(size / {task_count(members.sparkSession)} * (size - largest.size))"
    )
    tile_side = f"least({MAX_TILE_SETS}, greatest({MIN_TILE_SETS}, {balanced_side}))"
    grid_shapes = measured(
        bucket_stats.selectExpr(
            "crowd",
            "size",
            "largest.component AS largest",
            f"ceil(greatest((size - largest.size) / {tile_side}, (n - largest.n) / {TILE_TOKENS})) AS n_rows",
            f"ceil(greatest(size / {tile_side}, n / {TILE_TOKENS})) AS n_columns",
        )
    )
    with_grid = salted_join(
        members,
        grid_shapes,
        ["crowd"],
        HotKeys.from_counts(grid_shapes, ["crowd"], "size"),
        "left",
    )
    member_sets = measured(with_grid.join(sets, "node"))

    def group_by_tile(
        df: DataFrame, hash_axis: str, replicate_axis: str
    ) -> GroupedData:
        tiled = df.selectExpr(
            *(
                f"{name} AS {name}"
                for name in ("crowd", "component", "n", "prefix", "tail", "tokens")
            ),
            f"pmod(xxhash64(node), n_{hash_axis}s) AS tile_{hash_axis}",
            f"explode(sequence(0L, n_{replicate_axis}s - 1)) AS tile_{replicate_axis}",
        )
        return repartition_by_key(tiled, "crowd", "tile_row", "tile_column").groupBy(
            "crowd", "tile_row", "tile_column"
        )

    tiles = group_by_tile(
        member_sets.filter("component != largest"), "row", "column"
    ).cogroup(group_by_tile(member_sets, "column", "row"))
    return tiles.applyInArrow(
        lambda a, b: _link_tile(a, b, threshold),
        "component_a BIGINT, component_b BIGINT",
    )


def intersection_sizes(left: pa.ChunkedArray, right: pa.ChunkedArray) -> np.ndarray:
    """Count the tokens shared by each list in ``left`` and each in ``right``. Lists must not contain duplicates."""
    common_tokens = pa.array(
        np.intersect1d(pc.list_flatten(left), pc.list_flatten(right)), pa.int64()
    )
    index_a = _InvertedIndex(left, common_tokens)
    index_b = _InvertedIndex(right, common_tokens)
    counts = np.zeros((len(left), len(right)), np.int64)
    pair_counts = index_a.sizes * index_b.sizes
    is_dense = pair_counts > DENSE_TOKEN_FRACTION * counts.size
    dense = np.flatnonzero(is_dense)
    sparse = np.flatnonzero(~is_dense)
    for start, end in chunk_ranges(np.full(len(dense), max(counts.shape)), TILE_TOKENS):
        counts += (
            index_a.matrix(dense[start:end]) @ index_b.matrix(dense[start:end]).T
        ).astype(np.int64)
    for start, end in chunk_ranges(pair_counts[sparse], TILE_TOKENS):
        tokens = np.repeat(sparse[start:end], index_a.sizes[sparse[start:end]])
        np.add.at(
            counts,
            (
                np.repeat(index_a.rows(sparse[start:end]), index_b.sizes[tokens]),
                index_b.rows(tokens),
            ),
            1,
        )
    return counts


class _InvertedIndex:
    """Maps each token, identified by its position in ``vocabulary``, to the lists that contain it."""

    def __init__(self, lists: pa.ChunkedArray, vocabulary: pa.Array):
        token_ids = (
            pc.index_in(pc.list_flatten(lists), vocabulary)
            .fill_null(len(vocabulary))
            .to_numpy()
        )
        self.sizes = np.bincount(token_ids, minlength=len(vocabulary) + 1)[:-1]
        self._rows = offsets_to_row_indices(
            sizes_to_offsets(pc.list_value_length(lists).to_numpy())
        )[np.argsort(token_ids)]
        self._starts = sizes_to_offsets(self.sizes)
        self._n_lists = len(lists)

    def rows(self, tokens: np.ndarray) -> np.ndarray:
        """Return the concatenated posting lists (row indices) of ``tokens``."""
        return self._rows[concat_ranges(self._starts[tokens], self.sizes[tokens])]

    def matrix(self, tokens: np.ndarray) -> np.ndarray:
        """Return a binary incidence matrix with one row per list and one column per token."""
        incidence = np.zeros((self._n_lists, len(tokens)), np.float32)
        incidence[
            self.rows(tokens),
            offsets_to_row_indices(sizes_to_offsets(self.sizes[tokens])),
        ] = 1
        return incidence


def _link_tile(left: pa.Table, right: pa.Table, threshold: Fraction) -> pa.Table:
    def get_arrays(column: str) -> tuple[np.ndarray, np.ndarray]:
        return left[column].to_numpy(), right[column].to_numpy()

    components, labels = np.unique(
        np.concatenate(get_arrays("component")), return_inverse=True
    )
    labels_a = labels[: len(left)]
    labels_b = labels[len(left) :]
    required_overlap = -(
        -threshold.numerator
        * np.add.outer(*get_arrays("n"))
        // (threshold.numerator + threshold.denominator)
    )
    min_matches = np.maximum(
        1, required_overlap - np.maximum.outer(*get_arrays("tail"))
    )
    is_candidate = (labels_a[:, None] != labels_b) & (
        intersection_sizes(left["prefix"], right["prefix"]) >= min_matches
    )

    rows = np.flatnonzero(is_candidate.any(axis=1))
    columns = np.flatnonzero(is_candidate.any(axis=0))
    overlap = intersection_sizes(
        left["tokens"].take(rows), right["tokens"].take(columns)
    )
    block = np.ix_(rows, columns)
    similar = np.nonzero(is_candidate[block] & (overlap >= required_overlap[block]))
    roots = components[
        union_components(
            np.arange(len(components)),
            labels_a[rows[similar[0]]],
            labels_b[columns[similar[1]]],
        )
    ]
    return pa.table(
        {
            "component_a": components[components != roots],
            "component_b": roots[components != roots],
        }
    )
