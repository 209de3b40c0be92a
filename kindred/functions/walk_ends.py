"""Task-side routines that merge lists of likely random-walk endpoints for one shard of users."""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

from kindred.functions.packing import (
    factorize,
    pack_lists,
    positions_in_runs,
    concat_ranges,
    run_starts,
    stable_argsort,
    unpack_lists,
)

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Probabilities are serialized on a log scale with this many quantization steps per halving, accurate to within 0.07%.
PROBABILITY_STEPS = 1 << 9
# Sort keys for ranking endpoints use finer quantization.
SORT_KEY_STEPS = 1 << 16
# Approximate number of endpoints aggregated per batch.
ENDPOINTS_PER_BATCH = 1 << 20

Endpoints = dict[str, np.ndarray]


def aggregate_endpoints(
    messages: pa.Table, stop_probability: float | None = None
) -> Iterator[Endpoints]:
    """Aggregate the packed ``ends`` sent to ``users`` into sorted batches of ``(user_id, node, degree, chance, known)``.

    With ``stop_probability``, ``messages`` must include every message for its users, and the result is the endpoint
    distribution of their walks. Without it, probabilities are only summed.
    """
    messages = messages.sort_by("friend_id")
    senders = messages["friend_id"].to_numpy()
    sizes, nodes, degrees, quantized_probs = unpack_lists(messages["ends"], 2)
    probabilities = np.exp2(-quantized_probs / PROBABILITY_STEPS)
    users, receivers = factorize(pc.list_flatten(messages["users"]).to_numpy())
    message_idx = np.repeat(
        np.arange(len(messages)), pc.list_value_length(messages["users"]).to_numpy()
    )
    weights = np.ones(len(users))
    if stop_probability is not None:
        all_user_idx = np.arange(len(users))
        user_degrees = np.bincount(receivers)
        weights = (1 - stop_probability) / user_degrees
        # Add a self-message per user for the zero-length walk.
        receivers = np.r_[receivers, all_user_idx]
        message_idx = np.r_[message_idx, len(messages) + all_user_idx]
        senders = np.r_[senders, users]
        sizes = np.r_[sizes, np.ones_like(users)]
        nodes = np.r_[nodes, users]
        degrees = np.r_[degrees, user_degrees]
        probabilities = np.r_[probabilities, stop_probability / weights]
    is_sender, list_starts, (node_ids, node_codes) = (
        nodes == np.repeat(senders, sizes),
        np.cumsum(sizes) - sizes,
        factorize(nodes),
    )
    batch_ids = (
        np.cumsum(np.bincount(receivers, sizes[message_idx])) // ENDPOINTS_PER_BATCH
    )[receivers]
    for batch_id in np.unique(batch_ids):
        batch_messages = message_idx[batch_ids == batch_id]
        indices = concat_ranges(list_starts[batch_messages], sizes[batch_messages])
        keys = (
            np.repeat(
                receivers[batch_ids == batch_id] * len(node_ids), sizes[batch_messages]
            )
            + node_codes[indices]
        )
        order = stable_argsort(keys)
        keys, indices = keys[order], indices[order]
        starts = run_starts(keys)
        user_idx = keys[starts] // len(node_ids)
        endpoint_idx = indices[starts]
        yield {
            "user_id": users[user_idx],
            "node": nodes[endpoint_idx],
            "degree": degrees[endpoint_idx],
            "chance": np.add.reduceat(probabilities[indices], starts)
            * weights[user_idx],
            "known": np.logical_or.reduceat(is_sender[indices], starts),
        }


def top_endpoints(endpoints: Endpoints, top_k: int, degree_weight: float) -> pa.Table:
    """Return each user's ``top_k`` known and ``top_k`` unknown endpoints as ``(user_id, ends, strangers)``.

    ``ends`` packs both sets, and ``strangers`` lists the unknown ones in rank order. An endpoint's score is
    its probability plus ``degree_weight`` times its degree.
    """
    starts = run_starts(endpoints["user_id"])
    user_idx = np.repeat(
        np.arange(len(starts)), np.diff(starts, append=len(endpoints["node"]))
    )
    sort_keys = np.rint(
        (2 - np.log2(endpoints["chance"] + degree_weight * endpoints["degree"]))
        * SORT_KEY_STEPS
    ).astype(np.int64)
    # Rank each user first in their own list, since neighbours rely on that entry to mark the user as known.
    sort_keys[endpoints["node"] == endpoints["user_id"]] = 0
    groups = 2 * user_idx + endpoints["known"]
    order = stable_argsort(groups * (sort_keys.max() + 1) + sort_keys)
    ranked = order[positions_in_runs(groups[order]) < top_k]
    top_idx = np.sort(ranked)
    candidate_idx = ranked[~endpoints["known"][ranked]]
    offsets = np.searchsorted(
        user_idx[candidate_idx], np.arange(len(starts) + 1)
    ).astype(np.int32)
    packed = pack_endpoints(
        np.bincount(user_idx[top_idx]),
        *(endpoints[name][top_idx] for name in ("node", "degree", "chance"))
    )
    ranked_candidates = pa.ListArray.from_arrays(
        offsets, endpoints["node"][candidate_idx]
    )
    return pa.table(
        {
            "user_id": endpoints["user_id"][starts],
            "ends": packed,
            "strangers": ranked_candidates,
        }
    )


def pack_endpoints(
    sizes: np.ndarray, nodes: np.ndarray, degrees: np.ndarray, probabilities: np.ndarray
) -> pa.Array:
    """Serialize endpoint lists, quantizing their probabilities on a log scale."""
    return pack_lists(
        sizes,
        nodes,
        degrees,
        np.rint(-np.log2(probabilities) * PROBABILITY_STEPS).astype(np.int64),
    )
