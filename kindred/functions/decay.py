"""Exponentially decayed event counts per user, updated incrementally by time slice."""

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql.streaming.state import GroupState

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass(frozen=True)
class ExponentialDecay:
    """An event count that halves every ``half_life`` and expires after more than ``idle`` without events.

    All times are in microseconds.
    """

    half_life: int
    idle: int

    def summarise(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Pre-aggregate ``(user_id, slice, time, at)`` events by user and slice within each batch.

        Yields ``(user_id, slice, first, last, weight, at)``. ``slice`` is the start time of the slice, and
        ``weight`` is the sum of its event weights, scaled to that time.
        """
        aggregations = [
            ("time", "min"),
            ("time", "max"),
            ("weight", "sum"),
            ("at", "max"),
        ]
        for batch in batches:
            weights = np.exp2(
                (batch["time"].to_numpy() - batch["slice"].to_numpy()) / self.half_life
            )
            events = pa.table(batch).append_column("weight", pa.array(weights))
            summary = events.group_by(
                ["user_id", "slice"], use_threads=False
            ).aggregate(aggregations)
            yield from summary.rename_columns(
                ["user_id", "slice", "first", "last", "weight", "at"]
            ).to_batches()

    def carry(
        self, _shard: tuple, summaries: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        """Yield ``(user_id, slice, carried)``, the decayed count carried over to the first new event of each slice.

        The state covers one shard of users and holds three arrays: user ids, last event times, and the counts at
        those times. Idle users are evicted, and the state is removed once it is empty.
        """
        arrays = list(
            map(
                np.frombuffer,
                state.get if state.exists else (b"",) * 3,
                (np.int64, np.int64, np.float64),
            )
        )
        if not state.hasTimedOut:
            carried, arrays = self._advance(*arrays, list(summaries))
            if len(carried):
                yield carried
        watermark = state.getCurrentWatermarkMs()
        expiries = (arrays[1] + self.idle) // 1000 + 1
        active = expiries >= watermark
        if active.any():
            state.update(tuple(values[active].tobytes() for values in arrays))
            state.setTimeoutTimestamp(max(int(expiries[active].min()), watermark + 1))
        elif state.exists:
            state.remove()

    def _advance(
        self,
        users: np.ndarray,
        times: np.ndarray,
        counts: np.ndarray,
        summaries: list[pd.DataFrame],
    ) -> tuple[pd.DataFrame, list[np.ndarray]]:
        """Return the carried-over counts and the new state. A user's prior state is treated as their first slice."""
        prior = {
            "user_id": users,
            "slice": times,
            "first": times,
            "last": times,
            "weight": counts,
        }
        columns = [
            np.concatenate([old, *(new[name].to_numpy() for new in summaries)])
            for name, old in prior.items()
        ]
        is_new = np.arange(len(columns[0])) >= len(users)
        order = np.lexsort((columns[1], is_new, columns[0]))
        is_new, user, start, first, last, weight = (
            values[order] for values in (is_new, *columns)
        )

        slice_offsets = np.flatnonzero(
            _run_start_mask(user) | _run_start_mask(is_new) | _run_start_mask(start)
        )
        user = user[slice_offsets]
        start = start[slice_offsets]
        first = np.minimum.reduceat(first, slice_offsets)
        last = np.maximum.reduceat(last, slice_offsets)
        is_first = _run_start_mask(user)
        time = np.maximum(last, last[is_first][np.cumsum(is_first) - 1])
        gap = first - np.roll(time, 1)
        gap_decay = np.where(is_first | (gap > self.idle), 0.0, self._share_left(gap))

        # Solve count[i] += decay[i] * count[i - 1] with a prefix scan. Each step doubles the slices covered.
        count = np.add.reduceat(weight, slice_offsets) * self._share_left(last - start)
        decay = gap_decay * self._share_left(last - first)
        step = 1
        while decay.any():
            count[step:] += decay[step:] * count[:-step]
            decay[step:] = decay[step:] * decay[:-step]
            step *= 2

        carry = gap_decay * np.roll(count, 1)
        is_last = np.roll(is_first, -1)
        carried = pd.DataFrame(
            {
                "user_id": user[carry > 0],
                "slice": start[carry > 0],
                "carried": carry[carry > 0],
            }
        )
        return carried, [user[is_last], time[is_last], count[is_last]]

    def _share_left(self, elapsed: np.ndarray) -> np.ndarray:
        return 0.5 ** (np.maximum(elapsed, 0) / self.half_life)


def _run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    return np.append(True, values[1:] != values[:-1])
