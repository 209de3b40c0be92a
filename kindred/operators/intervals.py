"""Range joins and merging for time periods. If only match counts are needed, ``timelines`` is cheaper.

A period is the half-open interval ``(since, until]``, where a null bound means unbounded. Empty periods and
rows with a null key never match.

Keys with many rows are split into time bins of roughly equal row count, so bins are narrower where data is dense. A long
period is replicated to each bin it overlaps. It matches every row in its interior bins, so only its first and last bins
produce wasted comparisons. Inputs are read several times. ``at`` and column names starting with an underscore are reserved.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, greatest, least, lit, pmod, xxhash64

from kindred.functions.times import micros
from kindred.operators.timelines import with_totals_as_of
from kindred.plans.scratch import measured
from kindred.plans.skew import HotKeys, grid_join, salted_join

# Keys with at most this many rows use a single bin.
BIN_ROWS = 64

# Sentinel for unbounded ends, in microseconds. It can be incremented and negated without overflow.
_MAX_MICROS = (1 << 63) - 2


def join_point_in_time(
    df: DataFrame, periods: DataFrame, keys: Sequence[str], time_col: str
) -> DataFrame:
    """Join each row to all ``periods`` with the same key that contain ``time_col``. Null timestamps never match."""
    points = df.withColumn("at", expr(micros(time_col))).dropna(subset=[*keys, "at"])
    return _join_covering_periods(points, _with_bounds(periods, keys), keys)


def join_overlapping(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join overlapping periods with the same key, returning their intersection and the other columns of both.

    When two periods overlap, one starts inside the other, so this is two point-in-time joins on start times.
    """
    left, right = (
        _with_bounds(side, keys).withColumnsRenamed(
            {"since": f"_since_{suffix}", "until": f"_until_{suffix}"}
        )
        for side, suffix in ((left, "a"), (right, "b"))
    )

    def to_start_points(periods: DataFrame) -> DataFrame:
        return periods.withColumnRenamed("_first", "at").drop("_last")

    # Exclude equal start times from the second join, since the first already matches them.
    left_after_start = left.withColumn("_first", col("_first") + 1).filter(
        "_first <= _last"
    )
    pairs = _join_covering_periods(to_start_points(left), right, keys).unionByName(
        _join_covering_periods(to_start_points(right), left_after_start, keys)
    )
    intersection = {
        "since": greatest("_since_a", "_since_b"),
        "until": least("_until_a", "_until_b"),
    }
    return pairs.withColumns(intersection).drop(
        "_since_a", "_since_b", "_until_a", "_until_b"
    )


def merge_periods(periods: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge overlapping or adjacent periods per key, returning ``(*keys, since, until)``."""
    hot_keys = HotKeys.find(periods, keys)
    boundaries = _with_bounds(periods, keys).selectExpr(
        *keys, "stack(2, _first, since, 1, _last + 1, until, -1) AS (at, _time, _step)"
    )
    deltas = measured(
        boundaries.groupBy(*keys, "at", "_time")
        .agg(expr("sum(_step) AS _step"))
        .filter("_step != 0")
    )
    active_counts = with_totals_as_of(
        deltas, deltas.selectExpr(*keys, "at", "_step AS _level"), keys, "sum", hot_keys
    )
    transitions = measured(active_counts.filter("_level IN (0, _step)"))
    starts = transitions.filter("_level > 0").selectExpr(*keys, "at", "_time AS since")
    ends = transitions.filter("_level = 0").selectExpr(*keys, "at", "_time AS until")
    return with_totals_as_of(ends, starts, keys, "max", hot_keys).select(
        *keys, "since", "until"
    )


def _with_bounds(periods: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add inclusive microsecond bounds ``_first`` and ``_last``, dropping empty periods and null keys."""
    first_expr = f"coalesce({micros('since')} + 1, -{_MAX_MICROS}L)"
    last_expr = f"coalesce({micros('until')}, {_MAX_MICROS}L)"
    bounded = periods.dropna(subset=list(keys)).selectExpr(
        "*", f"{first_expr} AS _first", f"{last_expr} AS _last"
    )
    return bounded.filter("_first <= _last")


def _join_covering_periods(
    points: DataFrame, periods: DataFrame, keys: Sequence[str]
) -> DataFrame:
    return (
        _join_on_time_bin(points, periods, keys)
        .filter("at BETWEEN _first AND _last")
        .drop("at", "_first", "_last")
    )


def _join_on_time_bin(
    points: DataFrame, periods: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join each point to the periods that overlap its time bin."""
    large_keys = measured(
        points.groupBy(*keys)
        .agg(expr("count(*) AS _n"))
        .filter(f"_n > {BIN_ROWS}")
        .drop("_n")
    )
    if large_keys.isEmpty():
        return grid_join(points, periods, keys)
    hot_keys = HotKeys.find(
        points.select(*keys).unionByName(periods.select(*keys)), keys
    )
    timestamp_counts = (
        salted_join(points, large_keys, keys, hot_keys, "left_semi")
        .groupBy(*keys, "at")
        .agg(expr("count(*) AS _n"))
    )
    # Sample boundary timestamps weighted by row count. Each gets its own bin, since it may have any number of rows.
    boundaries = timestamp_counts.filter(
        pmod(xxhash64(*keys, "at"), lit(BIN_ROWS)) < col("_n")
    )
    bin_edges = measured(
        boundaries.selectExpr(*keys, "explode(array(at, at + 1)) AS at")
    )

    def assign_bins(df: DataFrame, **time_cols: str) -> DataFrame:
        single_bin, multi_bin = (
            salted_join(df, large_keys, keys, hot_keys, how)
            for how in ("left_anti", "left_semi")
        )
        for bin_col, time_col in time_cols.items():
            probes = multi_bin.withColumn("at", col(time_col))
            steps = bin_edges.withColumn(bin_col, lit(1))
            multi_bin = measured(
                with_totals_as_of(probes, steps, keys, "sum", hot_keys).select(
                    *multi_bin.columns, bin_col
                )
            )
        return single_bin.unionByName(multi_bin, allowMissingColumns=True).fillna(
            0, list(time_cols)
        )

    binned_periods = assign_bins(periods, _from="_first", _to="_last").withColumn(
        "_bin", expr("explode(sequence(_from, _to))")
    )
    return grid_join(
        assign_bins(points, _bin="at"),
        binned_periods.drop("_from", "_to"),
        [*keys, "_bin"],
    ).drop("_bin")
