"""Sliding windows, as-of lookups and interval joins, implemented as running aggregates per key.

None of them generates row pairs, so the cost stays linear regardless of window or interval size. A regular key
is sorted once. A hot key is pre-aggregated per timestamp before the shuffle and sorted in time slices, each
seeded with the aggregate of the preceding slices. Keys must not be null, and inputs are read several times.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit, shiftright

from kindred.functions.times import micros, micros_in
from kindred.plans.skew import HotKeys, salted_join

# A slice spans 2**SLICE_BITS microseconds, about 17 seconds.
# Slice totals are carried forward in coarser buckets (stretches) of about five hours.
SLICE_BITS, STRETCH_BITS = 24, 34

# After this many half-lives, even the largest event count a long can hold decays below double precision.
MAX_HALF_LIVES = 128

_MIN_TIME_LITERAL = f"{-(1 << 63)}L"


def with_totals_as_of(
    probes: DataFrame,
    steps: DataFrame,
    keys: Sequence[str],
    agg_func: str,
    hot: HotKeys,
) -> DataFrame:
    """Add the "sum", "min" or "max" of the key's ``steps`` as of each probe's time, or null if there are none.

    Both tables need ``keys`` and a long column ``at``. Other ``steps`` columns are aggregated and keep their names.
    """
    value_cols = _get_value_columns(steps, keys)
    is_hot = hot.holds(keys)
    timeline = probes.withColumn("_asks", lit(True)).unionByName(
        steps, allowMissingColumns=True
    )
    agg_exprs = (
        f"{agg_func}({name}) OVER (PARTITION BY {', '.join(keys)} ORDER BY at) AS {name}"
        for name in value_cols
    )
    running_totals = timeline.filter(f"NOT {is_hot}").selectExpr(
        *probes.columns, *agg_exprs, "_asks"
    )
    non_hot_totals = running_totals.filter("_asks").drop("_asks")
    if not hot:
        return non_hot_totals
    return non_hot_totals.unionByName(
        _aggregate_as_of_by_slice(
            probes.filter(is_hot), steps.filter(is_hot), keys, agg_func
        )
    )


def with_trailing_counts(
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    window_duration: timedelta,
    **conditions: str,
) -> DataFrame:
    """Add a column per named SQL condition, counting the key's matching events in the trailing ``window_duration``.

    The window ends at ``time_col`` and includes both bounds, so it covers all events with the current timestamp.
    """
    if window_duration < timedelta(0):
        raise ValueError(f"span must not be negative, got {window_duration}")
    hot = HotKeys.find_dominant(events, keys)
    expiry_micros = micros_in(window_duration) + 1
    timestamped = events.withColumn("at", expr(micros(time_col)))
    # Spark recomputes a sliding frame for every row, so subtract two cumulative frames instead.
    window_template = f"OVER (PARTITION BY {', '.join(keys)} ORDER BY at RANGE BETWEEN UNBOUNDED PRECEDING AND {{}})"
    cumulative_window = window_template.format("CURRENT ROW")
    expired_window = window_template.format(f"{expiry_micros}L PRECEDING")
    count_exprs = (
        f"count_if({condition}) {cumulative_window} - count_if({condition}) {expired_window} AS {name}"
        for name, condition in conditions.items()
    )
    result = timestamped.filter(f"NOT {hot.holds(keys)}").selectExpr("*", *count_exprs)
    if hot:
        # Each event adds a row to at most one later slice: the one in which it expires from the window.
        hot_events = timestamped.filter(hot.holds(keys))
        steps = hot_events.selectExpr(
            "*", f"stack(2, 0L, 1, {expiry_micros}L, -1) AS (_later, _sign)"
        ).selectExpr(
            *keys,
            "at + _later AS at",
            *(
                f"IF({condition}, _sign, 0) AS {name}"
                for name, condition in conditions.items()
            ),
        )
        result = result.unionByName(
            _aggregate_as_of_by_slice(hot_events, steps, keys, "sum")
        )
    return result.drop("at")


def with_active_period_count(
    probes: DataFrame,
    periods: DataFrame,
    keys: Sequence[str],
    time_col: str,
    output_col: str,
) -> DataFrame:
    """Add ``output_col``, the number of ``periods`` with the same key that contain each probe's non-null ``time_col``.

    A period is the half-open interval ``(since, until]``, where a null bound means unbounded.
    """
    start_expr = f"coalesce({micros('since')} + 1, {_MIN_TIME_LITERAL})"
    boundaries = periods.selectExpr(
        *keys,
        f"stack(2, {start_expr}, 1, {micros('until')} + 1, -1) AS (at, {output_col})",
    )
    steps = boundaries.filter("at IS NOT NULL")
    hot = HotKeys.find_dominant(
        steps.select(*keys).unionByName(probes.select(*keys)), keys
    )
    result = with_totals_as_of(
        probes.withColumn("at", expr(micros(time_col))), steps, keys, "sum", hot
    )
    return result.drop("at").fillna({output_col: 0})


def with_decayed_count(
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    tie_breaker: str,
    half_life: timedelta,
    idle_timeout: timedelta,
) -> DataFrame:
    """Add ``level``, an exponentially decayed event count per key, ordered by non-null ``time_col`` and ``tie_breaker``.

    The count halves every ``half_life`` and resets after a gap longer than ``idle_timeout``. Forward decay scales later
    events up rather than earlier ones down, which makes this a running sum. Weights are rescaled each epoch to avoid
    overflow. Every key is sorted in time slices, and only its slice totals are processed by a single task.
    """
    if min(half_life, idle_timeout) <= timedelta(0):
        raise ValueError(
            f"half_life and idle must be positive, got {half_life} and {idle_timeout}"
        )
    half_life_micros = micros_in(half_life)
    keys_sql = ", ".join(keys)
    slice_bits = min(
        SLICE_BITS, micros_in(min(half_life, idle_timeout)).bit_length() - 1
    )
    epoch_bits = min(62, (MAX_HALF_LIVES * half_life_micros).bit_length())
    weight_expr = f"pow(2, pmod(_at, {1 << epoch_bits}L) / {half_life_micros}L)"
    timestamped = events.selectExpr("*", f"{micros(time_col)} AS _at")
    weighted = timestamped.selectExpr(
        "*", f"shiftright(_at, {slice_bits}) AS _slice", f"{weight_expr} AS _weight"
    )
    slice_aggs = (
        expr(agg_expr)
        for agg_expr in (
            "min(_at) AS _first",
            "max(_at) AS _last",
            "sum(_weight) AS _weight",
        )
    )
    slice_window = f"OVER (PARTITION BY {keys_sql} ORDER BY _slice)"
    slices = (
        weighted.groupBy(*keys, "_slice")
        .agg(*slice_aggs)
        .selectExpr(
            "*",
            f"_first - lag(_last) {slice_window} > {micros_in(idle_timeout)}L AS _afresh",
        )
        .selectExpr(
            "*",
            f"count_if(_afresh) {slice_window} AS _run",
            f"shiftright(_first, {epoch_bits}) AS _epoch",
        )
    )
    sum_template = f"coalesce(sum(_weight) OVER (PARTITION BY {keys_sql}, _run{{}} PRECEDING AND 1 PRECEDING), 0)"
    current_epoch_sum = sum_template.format(
        ", _epoch ORDER BY _slice ROWS BETWEEN UNBOUNDED"
    )
    previous_epoch_sum = sum_template.format(" ORDER BY _epoch RANGE BETWEEN 1")
    epoch_decay = 0.5 ** ((1 << epoch_bits) / half_life_micros)
    carryover = slices.selectExpr(
        *keys,
        "_slice",
        f"{current_epoch_sum} + {epoch_decay!r}D * {previous_epoch_sum} AS _weight",
    )
    running_sum = f"sum(_weight) OVER (PARTITION BY {keys_sql}, _slice ORDER BY _at NULLS FIRST, {tie_breaker})"
    return (
        weighted.unionByName(carryover.filter("_weight > 0"), allowMissingColumns=True)
        .withColumn("level", expr(f"{running_sum} / _weight"))
        .filter("_at IS NOT NULL")
        .drop("_at", "_slice", "_weight")
    )


def _get_value_columns(steps: DataFrame, keys: Sequence[str]) -> list[str]:
    return [name for name in steps.columns if name not in (*keys, "at")]


def _aggregate_as_of_by_slice(
    probes: DataFrame, steps: DataFrame, keys: Sequence[str], agg_func: str
) -> DataFrame:
    value_cols = _get_value_columns(steps, keys)
    keys_sql = ", ".join(keys)
    join_keys = [*keys, "at"]

    def build_aggs(window: str = "") -> list[Column]:
        return [expr(f"{agg_func}({name}) {window} AS {name}") for name in value_cols]

    def build_preceding_aggs(partition_by: str, order_by: str) -> list[Column]:
        frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
        return build_aggs(
            f"OVER (PARTITION BY {partition_by} ORDER BY {order_by} NULLS FIRST {frame})"
        )

    timestamp_totals = (
        steps.unionByName(probes.select(*join_keys), allowMissingColumns=True)
        .groupBy(*join_keys)
        .agg(*build_aggs())
    )
    timestamp_totals = timestamp_totals.withColumn(
        "_slice", shiftright("at", SLICE_BITS)
    )
    slice_totals = timestamp_totals.groupBy(
        *keys, shiftright("at", STRETCH_BITS).alias("_stretch"), "_slice"
    ).agg(*build_aggs())
    stretch_carryover = (
        slice_totals.groupBy(*keys, "_stretch")
        .agg(*build_aggs())
        .select(*keys, "_stretch", *build_preceding_aggs(keys_sql, "_stretch"))
    )
    # Carryover rows have a null sort key, so they come first within their stretch or slice.
    slice_carryover = (
        slice_totals.unionByName(stretch_carryover, allowMissingColumns=True)
        .select(
            *keys, "_slice", *build_preceding_aggs(f"{keys_sql}, _stretch", "_slice")
        )
        .filter("_slice IS NOT NULL")
    )
    running_totals = timestamp_totals.unionByName(
        slice_carryover, allowMissingColumns=True
    ).select(
        *join_keys,
        *build_aggs(f"OVER (PARTITION BY {keys_sql}, _slice ORDER BY at NULLS FIRST)"),
    )
    return salted_join(
        probes, running_totals, join_keys, HotKeys.find(probes, join_keys), "left"
    )
