"""Skew-resistant joins, rankings and aggregations for data with hot keys."""

import math
import re
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import expr

from kindred.plans.layout import repartition_by_key, task_count

# A key is considered hot and is split once it has this many rows, or would produce this many in a join.
HOT_KEY_ROWS = 50_000
# Expected number of sampled rows for a key at the hot key threshold; determines the sample fraction.
PROBED_ROWS = 500
# Minimum size, as a fraction of HOT_KEY_ROWS, at which a key that dominates a small stage is split.
DOMINANT_SHARE = 1 / 25
# The number of split keys is capped at this value or the task count, whichever is larger.
# Any key beyond the cap then has fewer rows than the average task.
MIN_SPLIT_KEYS = 1_000
# Use several grid cells per task to even out imbalance from hash partitioning.
CELLS_PER_TASK = 4
# Largest rank for which Spark applies the window group limit within each task, before the shuffle.
GROUP_LIMIT_PUSHDOWN = 1_000
# IDs that differ only in this many low bits fall in the same range bucket and are sorted together.
ID_RANGE_BITS = 16


@dataclass(frozen=True)
class HotKeys:
    """Hashes and sizes of keys too large for one task. They affect the query plan, never the results."""

    hashes: tuple[int, ...] = ()
    sizes: tuple[float, ...] = ()

    @classmethod
    def find(cls, df: DataFrame, keys: Sequence[str], weight: float = 1.0) -> "HotKeys":
        """Detect hot keys by estimating key sizes from a sample, counting each row ``weight`` times."""
        sample_fraction = min(1.0, PROBED_ROWS / HOT_KEY_ROWS)
        counts_df = (
            df.select(*keys).sample(sample_fraction, seed=0).groupBy(*keys).count()
        )
        return cls.from_counts(counts_df, keys, f"count / {sample_fraction / weight}D")

    @classmethod
    def find_dominant(cls, df: DataFrame, keys: Sequence[str]) -> "HotKeys":
        """Detect hot keys and smaller keys with twice the average rows per task. ``df`` should be cheap to count."""
        row_threshold = max(
            DOMINANT_SHARE * HOT_KEY_ROWS, 2 * df.count() / task_count(df.sparkSession)
        )
        return cls.find(df, keys, max(1.0, HOT_KEY_ROWS / row_threshold))

    @classmethod
    def from_counts(
        cls, counts_df: DataFrame, keys: Sequence[str], count: str
    ) -> "HotKeys":
        """Select hot keys from a DataFrame of precomputed per-key counts."""
        return cls(
            *zip(
                *_collect_hottest_keys(
                    counts_df, count, _key_hash_expr(keys), f"double({count})"
                )
            )
        )

    def __bool__(self) -> bool:
        return bool(self.hashes)

    def holds(self, keys: Sequence[str]) -> str:
        """Return a SQL predicate that is true when a row's ``keys`` are hot."""
        if not self:
            return "false"
        return f"{_key_hash_expr(keys)} IN ({', '.join(f'{key_hash}L' for key_hash in self.hashes)})"

    def salts(self, keys: Sequence[str], tasks: int) -> str:
        """Return SQL for a key's salt count: enough that no bucket is hot (up to ``tasks``), or 1 for other keys."""
        exponents = (
            math.floor(math.log2(max(1.0, size / HOT_KEY_ROWS))) + 1
            for size in self.sizes
        )
        return _salt_count_expr(
            keys,
            {key_hash: min(tasks, 2**n) for key_hash, n in zip(self.hashes, exponents)},
        )


class SlicedOrder(NamedTuple):
    """SQL for a sort order (``rows``) and a non-null bucket number (``slice``) that is non-decreasing in that order."""

    rows: str
    slice: str


def salted_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    hot: HotKeys,
    how: str = "inner",
) -> DataFrame:
    """Join by salting each hot key in ``fact_df`` according to its size and replicating its lookup rows.

    ``how`` is any join type that does not preserve unmatched lookup rows. Prefer "left" to "inner"
    when every fact row has a match, since it prevents Spark from broadcasting the fact table.
    """
    if not hot:
        return fact_df.join(lookup_df, list(keys), how)
    num_salts_expr = hot.salts(keys, task_count(fact_df.sparkSession))
    joined_df = _add_salt(fact_df, "_salt", num_salts_expr).join(
        _replicate_across_salts(lookup_df, "_salt", num_salts_expr),
        [*keys, "_salt"],
        how,
    )
    return joined_df.drop("_salt")


def grid_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Inner join two DataFrames whose join keys may be skewed on either or both sides.

    Each hot key is salted in two dimensions, forming a grid sized by its row count on each side, and
    each cell becomes a separate join key. Both inputs are scanned twice, so they should be cheap to read.
    """
    tasks = task_count(left_df.sparkSession)
    keys_df = left_df.selectExpr(*keys, "true AS on_left").unionByName(
        right_df.selectExpr(*keys, "false AS on_left")
    )
    # Unmatched keys still have to be shuffled, so each side counts as at least one row.
    counts_df = keys_df.groupBy(*keys).agg(
        expr("greatest(count_if(on_left), 1) AS m"),
        expr("greatest(count_if(NOT on_left), 1) AS n"),
    )
    hot = _collect_hottest_keys(
        counts_df,
        "double(m) * n",
        _key_hash_expr(keys),
        "m",
        "n",
        f"ceil(double(m) * n / {HOT_KEY_ROWS})",
    )
    join_keys = list(keys)
    if hot:
        grid_shapes = {
            key_hash: _choose_grid_shape(m, n, min(num_cells, CELLS_PER_TASK * tasks))
            for key_hash, m, n, num_cells in hot
        }
        grid_rows_expr = _salt_count_expr(
            keys, {key_hash: shape[0] for key_hash, shape in grid_shapes.items()}
        )
        grid_cols_expr = _salt_count_expr(
            keys, {key_hash: shape[1] for key_hash, shape in grid_shapes.items()}
        )
        left_df = _replicate_across_salts(
            _add_salt(left_df, "_row", grid_rows_expr), "_column", grid_cols_expr
        )
        right_df = _replicate_across_salts(
            _add_salt(right_df, "_column", grid_cols_expr), "_row", grid_rows_expr
        )
        join_keys += ["_row", "_column"]
    return (
        repartition_by_key(left_df, *join_keys)
        .join(repartition_by_key(right_df, *join_keys).hint("merge"), join_keys)
        .drop("_row", "_column")
    )


def top_n(df: DataFrame, keys: Sequence[str], order: str, n: int) -> DataFrame:
    """Return the top ``n`` rows per key by the SQL ``order``, with a 1-based ``rank`` column.

    Each task keeps only its local top ``n`` per key before the shuffle, which limits skew from hot keys.
    """
    if n < 1:
        raise ValueError(f"n must be at least 1, got {n}")
    if n > GROUP_LIMIT_PUSHDOWN:
        salted_df = _add_salt(df, "_salt", str(task_count(df.sparkSession)))
        df = _rank_and_limit(salted_df, [*keys, "_salt"], order, n).drop(
            "_salt", "rank"
        )
    return _rank_and_limit(df, keys, order, n)


def with_preceding_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    order: SlicedOrder,
    agg_func: str,
    value: str,
    hot: HotKeys,
) -> DataFrame:
    """Add ``preceding``: the running "sum" or "min" of ``value`` over the key's earlier rows, or null if none.

    Hot keys are sorted one slice at a time, and each slice is combined with the aggregate of all earlier slices.
    """

    def running_agg_expr(
        column: str, partition_by: Sequence[str], order_by: str
    ) -> str:
        frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
        return f"{agg_func}({column}) OVER (PARTITION BY {', '.join(partition_by)} ORDER BY {order_by} {frame})"

    if not hot:
        return df.selectExpr(
            "*", f"{running_agg_expr(value, keys, order.rows)} AS preceding"
        )
    sliced_df = df.selectExpr("*", f"IF({hot.holds(keys)}, {order.slice}, 0) AS _slice")
    slice_totals_df = (
        sliced_df.filter(hot.holds(keys))
        .groupBy(*keys, "_slice")
        .agg(expr(f"{agg_func}({value}) AS total"))
    )
    prior_totals_df = slice_totals_df.selectExpr(
        *keys, "_slice", f"{running_agg_expr('total', keys, '_slice')} AS _carried"
    )
    within_slice_expr = running_agg_expr(value, [*keys, "_slice"], order.rows)
    combined_expr = {
        "sum": "coalesce(_carried + _own, _carried, _own)",
        "min": "least(_carried, _own)",
    }[agg_func]
    return (
        sliced_df.join(prior_totals_df, [*keys, "_slice"], "left")
        .selectExpr("*", f"{within_slice_expr} AS _own")
        .selectExpr(*df.columns, f"{combined_expr} AS preceding")
    )


def concat_sorted_ids(
    df: DataFrame, keys: Sequence[str], id_col: str, text: str, count: str
) -> DataFrame:
    """Aggregate ``id_col`` per key into an ascending comma-separated ``text`` column and a ``count`` column.

    IDs must be distinct within a key; a null ID only ensures that its key appears in the output. IDs are
    sorted and formatted in bounded range buckets, so the final aggregation only concatenates strings.
    """
    chunks_df = df.groupBy(
        *keys, expr(f"shiftright({id_col}, {ID_RANGE_BITS}) AS id_range")
    ).agg(
        expr(
            f"array_join(CAST(sort_array(collect_list({id_col})) AS ARRAY<STRING>), ',') AS piece"
        ),
        expr(f"count({id_col}) AS n_ids"),
    )
    sorted_chunks_expr = (
        "sort_array(collect_list(IF(n_ids > 0, struct(id_range, piece), NULL)))"
    )
    return chunks_df.groupBy(*keys).agg(
        expr(f"array_join({sorted_chunks_expr}.piece, ',') AS {text}"),
        expr(f"sum(n_ids) AS {count}"),
    )


def _rank_and_limit(
    df: DataFrame, keys: Sequence[str], order: str, n: int
) -> DataFrame:
    row_number_expr = (
        f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {order})"
    )
    return df.selectExpr("*", f"{row_number_expr} AS rank").filter(f"rank <= {n}")


def _key_hash_expr(keys: Sequence[str]) -> str:
    return f"xxhash64({', '.join(keys)})"


def _collect_hottest_keys(
    counts_df: DataFrame, size: str, *select_exprs: str
) -> list[Row]:
    hot_keys_df = counts_df.filter(f"{size} >= {HOT_KEY_ROWS}").orderBy(
        expr(size).desc()
    )
    return (
        hot_keys_df.limit(max(MIN_SPLIT_KEYS, task_count(counts_df.sparkSession)))
        .selectExpr(*select_exprs)
        .collect()
    )


def _choose_grid_shape(
    left_count: int, right_count: int, num_cells: int
) -> tuple[int, int]:
    """Return the (rows, columns) grid shape that minimizes input row replication."""
    grid_rows = min(
        num_cells, max(1, round(math.sqrt(num_cells * left_count / right_count)))
    )
    return grid_rows, math.ceil(num_cells / grid_rows)


def _salt_count_expr(keys: Sequence[str], salt_counts: dict[int, int]) -> str:
    """Return SQL that looks up a row's salt count by key hash, defaulting to 1."""
    hashes_by_count = defaultdict(list)
    for key_hash, count in salt_counts.items():
        hashes_by_count[count].append(key_hash)
    when_clauses = " ".join(
        f"WHEN {HotKeys(tuple(key_hashes)).holds(keys)} THEN {count}"
        for count, key_hashes in hashes_by_count.items()
    )
    return (
        f"IF({HotKeys(tuple(salt_counts)).holds(keys)}, CASE {when_clauses} END, 1)"
        if salt_counts
        else "1"
    )


def _add_salt(df: DataFrame, salt_col: str, num_salts_expr: str) -> DataFrame:
    """Add a salt column that is deterministic across task retries.

    The salt is a hash of the row's values and, to separate duplicate rows, its partition ID.
    Floating-point columns are excluded because a recomputed sum can differ in its last bit.
    Struct and map columns are also excluded because they are only payload.
    """
    hash_cols = [
        column
        for column, dtype in df.dtypes
        if not re.search("double|float|struct|map", dtype)
    ]
    return df.selectExpr(
        "*",
        f"pmod(hash({', '.join(['spark_partition_id()', *hash_cols])}), {num_salts_expr}) AS {salt_col}",
    )


def _replicate_across_salts(
    df: DataFrame, salt_col: str, num_salts_expr: str
) -> DataFrame:
    """Replicate each row once per salt value."""
    return df.selectExpr(
        "*", f"explode(sequence(0, {num_salts_expr} - 1)) AS {salt_col}"
    )
