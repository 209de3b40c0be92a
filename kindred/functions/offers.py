"""Feature aggregation and pruning of friend candidates for the users in one Spark task."""

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

from kindred.functions.packing import (
    group_desc_sort_keys,
    factorize,
    pack_lists,
    positions_in_runs,
    run_starts,
    stable_argsort,
    unpack_lists,
)

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Status a pair can have in the "mark" column, independent of its paths. The higher value takes precedence.
ADDED, LINKED = 1, 2


def packed_blocks(ids: pa.Array, labels: pa.Array) -> pa.Array:
    """Encode each list of ascending ``ids`` and its ``labels`` as one binary value."""
    return pack_lists(
        pc.list_value_length(ids).to_numpy(),
        ids.flatten().to_numpy(),
        labels.flatten().to_numpy(),
    )


def build_candidate_features(table: pa.Table, n: int, n_examples: int) -> pa.Table:
    """Aggregate each user's ``seen`` blocks into features, keeping candidates flagged ``example`` or ``contender``.

    Examples are each user's top ``n_examples`` by mutual friends, closeness, listers and id. Contenders are
    candidates not marked ``ADDED`` that could reach the top ``n`` of a ranking that increases with those three
    features, or of one that uses only mutual friends and id.
    """
    blocks = table.filter(table["seen"].is_valid())
    statuses = table.filter(table["seen"].is_null())
    sizes, seen, labels = unpack_lists(blocks["seen"], 1)
    user_ids, user = factorize(
        np.r_[blocks["user_id"].to_numpy(), statuses["user_id"].to_numpy()]
    )
    candidate_ids, candidate = factorize(
        np.r_[seen, statuses["candidate_id"].to_numpy()]
    )
    user_listers = np.zeros_like(user_ids)
    candidate_listers = np.zeros_like(candidate_ids)
    user_listers[user[: len(blocks)]], candidate_listers[candidate[: len(seen)]] = (
        blocks["label"].to_numpy(),
        labels,
    )

    pair_keys = (
        np.r_[np.repeat(user[: len(blocks)], sizes), user[len(blocks) :]]
        * len(candidate_ids)
        + candidate
    )
    order = stable_argsort(pair_keys)
    starts = run_starts(pair_keys[order])
    user, candidate = np.divmod(pair_keys[order[starts]], len(candidate_ids))
    weights = np.r_[
        np.repeat(blocks["closeness"].to_numpy(), sizes),
        np.zeros(len(statuses), np.int64),
    ]
    closeness = np.add.reduceat(weights[order], starts)
    mutual_counts = np.add.reduceat(order < len(seen), starts, dtype=np.int64)
    status = np.maximum.reduceat(
        np.r_[np.zeros(len(seen), np.int32), statuses["mark"].to_numpy()][order], starts
    )

    rank_keys = group_desc_sort_keys(user, mutual_counts)
    pairs = np.flatnonzero(
        (mutual_counts > 0)
        & (status != LINKED)
        & (user_ids[user] != candidate_ids[candidate])
    )
    by_id = pairs[stable_argsort(rank_keys[pairs])]
    by_id = by_id[status[by_id] != ADDED]
    pairs = pairs[
        stable_argsort(
            group_desc_sort_keys(
                factorize(-closeness[pairs])[1], candidate_listers[candidate[pairs]]
            )
        )
    ]
    pairs = pairs[stable_argsort(rank_keys[pairs])]
    not_added = pairs[status[pairs] != ADDED]

    is_example, is_contender = np.zeros((2, len(user)), bool)
    is_example[pairs[positions_in_runs(user[pairs]) < n_examples]] = True
    is_contender[by_id[positions_in_runs(user[by_id]) < n]] = True
    is_contender[
        not_added[
            _skyband_mask(
                rank_keys[not_added], candidate_listers[candidate[not_added]], n
            )
        ]
    ] = True
    selected = np.flatnonzero(is_example | is_contender)
    return pa.table(
        {
            "user_id": user_ids[user[selected]],
            "candidate_id": candidate_ids[candidate[selected]],
            "mutual_friends": mutual_counts[selected],
            "closeness": closeness[selected],
            "listers_a": user_listers[user[selected]],
            "listers_b": candidate_listers[candidate[selected]],
            "added": status[selected] == ADDED,
            "example": is_example[selected],
            "contender": is_contender[selected],
        }
    )


def _skyband_mask(groups: np.ndarray, values: np.ndarray, n: int) -> np.ndarray:
    """Return a mask of values with fewer than ``n`` greater or equal predecessors in their run of ``groups``."""
    offset_values = (
        np.cumsum(positions_in_runs(groups) == 0) * (values.max(initial=0) + 1) + values
    )
    nth_highest_before = offset_values.copy()
    for _ in range(n):
        nth_highest_before[1:] = np.maximum.accumulate(
            np.minimum(offset_values, nth_highest_before)
        )[:-1]
        nth_highest_before[:1] = 0
    return offset_values > nth_highest_before
