"""Select each user's top candidates from a table of all pairs, without shuffling one row per pair."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from kindred.functions.packing import (
    group_desc_sort_keys,
    factorize,
    pack_lists,
    positions_in_runs,
    run_starts,
    stable_argsort,
    unpack_lists,
)
from kindred.plans.layout import task_count_for_work

# Approximate number of candidates a task prunes per batch.
CANDIDATES_PER_BATCH = 2_000_000
# User ids that differ only in this many low bits share a shard, which keeps the deltas between ids small.
LOCALITY_BITS = 8

_CANDIDATES_SCHEMA = "user_id BIGINT, candidate_id BIGINT, mutual_friends BIGINT"
_PACKED_SCHEMA = "shard BIGINT, mutual_friends BIGINT, pairs BINARY"


def select_top_candidates(
    candidates: DataFrame, n: int, expected_rows: int
) -> DataFrame:
    """Return each user's top ``n`` ``(user_id, candidate_id, mutual_friends)`` rows, by score descending, then id.

    Each task prunes its rows before the shuffle and packs the remainder into one binary row per user shard and score.
    ``expected_rows`` sets the number of shards and does not affect the result.
    """
    num_shards = task_count_for_work(
        candidates.sparkSession, expected_rows, CANDIDATES_PER_BATCH
    )
    batch_rows = CANDIDATES_PER_BATCH

    def top_n_indices(
        user_ids: np.ndarray, candidate_ids: np.ndarray, scores: np.ndarray
    ) -> np.ndarray:
        order = np.argsort(candidate_ids)
        order = order[
            stable_argsort(
                group_desc_sort_keys(factorize(user_ids)[1], factorize(scores)[1])[
                    order
                ]
            )
        ]
        return order[positions_in_runs(user_ids[order]) < n]

    def prune_and_pack(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        user_ids, candidate_ids, scores, shard_ids = (
            column.to_numpy() for column in pa.Table.from_batches(batches).columns
        )
        indices = top_n_indices(user_ids, candidate_ids, scores)
        sort_keys = group_desc_sort_keys(
            shard_ids[indices], factorize(scores[indices])[1]
        )
        order = stable_argsort(sort_keys)
        indices = indices[order]
        starts = run_starts(sort_keys[order])
        packed_pairs = pack_lists(
            np.diff(starts, append=len(indices)),
            user_ids[indices],
            candidate_ids[indices],
        )
        return pa.record_batch(
            {
                "shard": shard_ids[indices[starts]],
                "mutual_friends": scores[indices[starts]],
                "pairs": packed_pairs,
            }
        )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffered, num_rows = [], 0
        for batch in batches:
            buffered.append(batch)
            num_rows += len(batch)
            if num_rows >= batch_rows:
                yield prune_and_pack(buffered)
                buffered, num_rows = [], 0
        if num_rows:
            yield prune_and_pack(buffered)

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = np.empty((3, 0), np.int64)
        for batch in filter(len, batches):
            sizes, user_ids, candidate_ids = unpack_lists(
                pa.chunked_array([batch["pairs"]]), 1
            )
            best = np.hstack(
                [
                    best,
                    [
                        user_ids,
                        candidate_ids,
                        np.repeat(batch["mutual_friends"].to_numpy(), sizes),
                    ],
                ]
            )
            best = best[:, top_n_indices(*best)]
        yield pa.record_batch(
            list(np.ascontiguousarray(best)),
            ["user_id", "candidate_id", "mutual_friends"],
        )

    shard_expr = (
        f"pmod(xxhash64(shiftright(user_id, {LOCALITY_BITS})), {num_shards}) AS shard"
    )
    packed = candidates.selectExpr(
        "user_id", "candidate_id", "mutual_friends", shard_expr
    ).mapInArrow(pack_partition, _PACKED_SCHEMA)
    return packed.repartition(num_shards, "shard").mapInArrow(
        merge_partition, _CANDIDATES_SCHEMA
    )
