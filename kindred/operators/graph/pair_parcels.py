"""Count the pairs of a large graph by shuffling blocks of ids in a packed binary format.

Shuffle compression works on plain id arrays only when copies of a list share a partition, which becomes less likely
as the partition count grows. Packed ids take about three bytes each, regardless of the number of partitions.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from kindred.functions.packing import factorize, pack_lists, run_starts, unpack_lists

# Approximate number of ids a task packs per batch.
IDS_PER_BATCH = 1_000_000
# Number of rows per output batch of scores.
BATCH_ROWS = 100_000

_PACKED_SCHEMA = "shard INT, heads BINARY, ids BINARY"
_SCORES_SCHEMA = "user_a BIGINT, user_b BIGINT, mutual_friends BIGINT"


def score_packed_blocks(blocks: DataFrame, shards: int) -> DataFrame:
    """Aggregate ``(user_a, part, higher, known)`` into ``(user_a, user_b, mutual_friends)``, ascending within each shard.

    A pair's score is the number of times ``user_b`` occurs in the ``higher`` ids of ``user_a``, or 0 if it occurs in a
    ``known`` block. Only ``known`` blocks produce self-pairs. All blocks that contain a pair must have the same ``part``.
    """
    ids_per_batch = IDS_PER_BATCH
    batch_rows = BATCH_ROWS

    def pack_batches(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        sorted_blocks = pa.Table.from_batches(batches).sort_by(
            [("shard", "ascending"), ("user_a", "ascending")]
        )
        shard_ids, user_ids, known = (
            sorted_blocks[name].to_numpy() for name in ("shard", "user_a", "known")
        )
        higher_ids = sorted_blocks["higher"].combine_chunks()
        packed = pack_lists(
            higher_ids.value_lengths().to_numpy(), higher_ids.flatten().to_numpy()
        )
        shard_offsets = np.r_[run_starts(shard_ids), len(shard_ids)]
        headers = pack_lists(
            np.diff(shard_offsets),
            user_ids,
            2 * pc.binary_length(packed).to_numpy() + known,
        )
        payloads = pc.binary_join(pa.ListArray.from_arrays(shard_offsets, packed), b"")
        return pa.record_batch(
            {"shard": shard_ids[shard_offsets[:-1]], "heads": headers, "ids": payloads}
        )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffered, num_ids = [], 0
        for batch in batches:
            buffered.append(batch)
            num_ids += len(batch["higher"].values)
            if num_ids >= ids_per_batch:
                yield pack_batches(buffered)
                buffered, num_ids = [], 0
        if num_ids:
            yield pack_batches(buffered)

    def unpack_and_score(table: pa.Table) -> pa.Table:
        _, user_ids, block_metadata = unpack_lists(table["heads"], 1)
        byte_lengths, known = np.divmod(block_metadata, 2)
        buffers = map(
            pa.py_buffer,
            (np.r_[0, np.cumsum(byte_lengths)], b"".join(table["ids"].to_pylist())),
        )
        packed = pa.Array.from_buffers(
            pa.large_binary(), len(user_ids), [None, *buffers]
        )
        sizes, other_ids = unpack_lists(pa.chunked_array([packed]), 0)
        (user_ids, user_codes), (other_ids, other_codes) = factorize(
            user_ids
        ), factorize(other_ids)
        # The lowest bit sorts a pair's known entries first.
        sort_keys = np.sort(
            np.repeat(2 * user_codes * len(other_ids) + 1 - known, sizes)
            + 2 * other_codes
        )
        starts = run_starts(sort_keys >> 1)
        counts = np.diff(starts, append=len(sort_keys)) * (sort_keys[starts] & 1)
        user_codes, other_codes = np.divmod(sort_keys[starts] >> 1, len(other_ids))
        scores = pa.table(
            {
                "user_a": user_ids[user_codes],
                "user_b": other_ids[other_codes],
                "mutual_friends": counts,
            }
        )
        return scores.filter(
            (counts == 0) | (user_ids[user_codes] < other_ids[other_codes])
        )

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if non_empty_batches := list(filter(len, batches)):
            yield from unpack_and_score(
                pa.Table.from_batches(non_empty_batches)
            ).to_batches(batch_rows)

    sharded_blocks = blocks.selectExpr(
        f"pmod(hash(user_a, part), {shards}) AS shard",
        "bigint(user_a) AS user_a",
        "CAST(higher AS ARRAY<BIGINT>) AS higher",
        "known",
    )
    return (
        sharded_blocks.mapInArrow(pack_partition, _PACKED_SCHEMA)
        .repartitionById(shards, "shard")
        .mapInArrow(score_partition, _SCORES_SCHEMA)
    )
