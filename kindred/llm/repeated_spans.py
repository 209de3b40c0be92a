"""Exact substring deduplication across a corpus, using a bucketed suffix array.

1. Partition suffixes into q-gram buckets by the anchor of their first window (see ``suffixes``).
   Adjacent suffixes that share an anchor are shuffled as one segment.
2. Group anchors by bucket, packed into one row per shard of buckets. A segment that shares neither flank with
   another cannot be a duplicate and is never extracted. This avoids sorting common phrases, which fill more
   and more buckets as the corpus grows.
3. Split buckets that are too large for one task: identical segments are detected by counting, and one
   representative of each returns to step 1 with a longer q-gram.
4. Sort the suffixes of the remaining buckets within each task by bucket-pointer refinement.

Hashes only determine which suffixes are compared. Equality is always checked on the bytes.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    expr,
    lit,
    octet_length,
    sort_array,
    struct,
)

from kindred.llm.arrays import (
    from_bytes,
    sizes_to_offsets,
    offsets_to_row_indices,
    chunk_ranges,
    concat_ranges,
    run_offsets,
    to_bytes,
    to_list_array,
)
from kindred.llm.rows import (
    ROW_KEY,
    select_row_keys,
    pack_rows,
    row_key_columns,
    unpack_rows,
    with_computed_columns,
)
from kindred.llm.suffixes import split_segments, find_repeated_ranges, shared_flank_mask
from kindred.plans.layout import repartition_by_key, task_count
from kindred.plans.scratch import ScratchScope, measured
from kindred.plans.skew import HotKeys, salted_join

# Buckets with more segments than this are split.
MAX_BUCKET_SEGMENTS = 1024
# Each split divides the number of window bytes outside the anchor by this factor.
SPLIT_FACTOR = 12
# Buckets are sorted in batches of about this many bytes, to fit in the CPU cache.
SORTED_BYTES = 1 << 17
MAX_WINDOW_BYTES = 1 << 12
# Number of bucket shards per task, and the minimum total number of shards.
SHARDS_PER_TASK, MIN_SHARDS = 8, 512
# Anchors packed per batch, and the per-batch count above which a bucket is hot ("crowded") and extracted in full.
PACKED_ANCHORS, CROWD_ANCHORS = 1 << 18, 64
# Segments are extracted in chunks of about this many bytes.
EXTRACT_CHUNK_BYTES = 1 << 22

# A piece is a full text or a segment being split again. Its ``bytes`` start at offset ``origin`` in the source text.
_PIECE_COLUMNS = [*ROW_KEY, "origin"]
_KEY_SCHEMA = ", ".join(f"{name} BIGINT" for name in ROW_KEY)
_SEGMENT_COLUMNS = ["start", "size", "extent", "bucket"]
_ANCHOR_DTYPE = np.dtype(
    [(name, "<i8") for name in (*ROW_KEY, "bucket")]
    + [(name, "<i4") for name in ("origin", "start", "extent")]
    + [(name, "<u2") for name in ("size", "left", "right")]
    + [("crowded", "?")]
)


def remove_repeated_spans(
    docs: DataFrame,
    min_bytes: int = 200,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove every byte covered by a substring of length ``min_bytes`` that occurs more than once in the corpus.

    All occurrences are removed, including overlapping ones and those within one document. Matches never cross
    document boundaries. Adds ``n_bytes``, ``n_removed``, the maximal removed ``spans`` as UTF-8 byte offsets
    (``start`` inclusive, ``end`` exclusive), and ``kept_bytes``, which may contain partial characters.

    All rows are preserved. Null text is treated as empty, and duplicate rows count as repeats of each other. Texts
    are never truncated, empty input gives empty output, and result columns replace input columns of the same name.
    """
    if not 2 <= min_bytes <= MAX_WINDOW_BYTES:
        raise ValueError(
            f"min_bytes must be between 2 and {MAX_WINDOW_BYTES}, got {min_bytes}"
        )
    texts = select_row_keys(
        docs, id_col, text_col, origin=lit(0).cast("long"), bytes=col(text_col)
    )
    with ScratchScope(docs.sparkSession) as scope:
        ranges = _find_repeated_ranges(
            texts.filter(octet_length("bytes") >= min_bytes), min_bytes
        )
        ranges_by_doc = scope.keep(
            ranges.groupBy(*ROW_KEY).agg(
                expr("collect_set(array(start, end)) AS stretches")
            )
        )

    rows = pack_rows(docs, **row_key_columns(id_col, text_col)).join(
        ranges_by_doc, ROW_KEY, "left"
    )
    schema = "n_bytes BIGINT, n_removed BIGINT, spans ARRAY<STRUCT<start: BIGINT, end: BIGINT>>, kept_bytes BINARY"
    cleaned = with_computed_columns(
        rows, _remove_spans, [col("row")[text_col], sort_array("stretches")], schema
    )
    return unpack_rows(cleaned, "n_bytes", "n_removed", "spans", "kept_bytes")


def _find_repeated_ranges(pieces: DataFrame, window: int) -> DataFrame:
    """Return possibly overlapping (``start``, ``end``) ranges that cover the repeated windows of each text."""
    gram, resolved, sortable = -(-window // 3), [], []
    while True:
        segments = _find_candidate_segments(pieces, window, gram)
        resolved.append(
            segments.filter("extent > size").selectExpr(
                *ROW_KEY, "start", "start + extent AS end"
            )
        )
        large_buckets = measured(
            segments.groupBy("bucket").count().filter(f"count > {MAX_BUCKET_SEGMENTS}")
        )
        if large_buckets.isEmpty():
            sortable.append(segments)
            break
        hot_keys = HotKeys.from_counts(large_buckets, ["bucket"], "count")
        sortable.append(
            salted_join(segments, large_buckets, ["bucket"], hot_keys, "left_anti")
        )
        duplicate_ranges, pieces = _deduplicate_segments(
            salted_join(segments, large_buckets, ["bucket"], hot_keys, "left_semi")
        )
        resolved.append(duplicate_ranges)
        if gram == window:
            break
        gram = window - (window - gram) // SPLIT_FACTOR

    partitioned = repartition_by_key(
        reduce(DataFrame.unionByName, sortable).drop("size", "extent"), "bucket"
    )
    bucket_repeats = partitioned.sortWithinPartitions("bucket").mapInArrow(
        partial(_find_bucket_repeats, window=window),
        f"{_KEY_SCHEMA}, start BIGINT, end BIGINT",
    )
    return reduce(DataFrame.unionByName, resolved, bucket_repeats)


def _deduplicate_segments(segments: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the ranges of duplicated segments, and one representative piece per distinct segment."""
    representative = F.min(struct(*ROW_KEY, col("start").alias("origin"))).alias(
        "instance"
    )
    distinct_segments = measured(
        segments.groupBy("bytes").agg(expr("count(*) AS copies"), representative)
    )
    hot_keys = HotKeys.from_counts(distinct_segments, ["bytes"], "copies")
    duplicates = salted_join(
        segments,
        distinct_segments.filter("copies > 1").select("bytes"),
        ["bytes"],
        hot_keys,
        "left_semi",
    )
    return duplicates.selectExpr(
        *ROW_KEY, "start", "start + length(bytes) AS end"
    ), distinct_segments.select("instance.*", "bytes")


def _find_candidate_segments(pieces: DataFrame, window: int, gram: int) -> DataFrame:
    """Materialize the segments that may contain a repeated window, along with their ``bytes``."""
    shards = max(MIN_SHARDS, SHARDS_PER_TASK * task_count(pieces.sparkSession))
    pack = partial(
        _pack_anchors, window=window, gram=gram, shards=shards, crowd=CROWD_ANCHORS
    )
    segment_schema = ", ".join(f"{name} BIGINT" for name in _SEGMENT_COLUMNS)
    with ScratchScope(pieces.sparkSession) as scope:
        # Materialize the anchors, since a retried task might flag different buckets as hot.
        anchors = repartition_by_key(
            measured(pieces.mapInArrow(pack, "shard BIGINT, anchors BINARY")), "shard"
        )
        candidates = anchors.groupBy("shard").applyInArrow(
            _select_shard_candidates, f"{_KEY_SCHEMA}, origin BIGINT, {segment_schema}"
        )
        candidates_by_piece = scope.keep(
            candidates.groupBy(*_PIECE_COLUMNS).agg(
                collect_set(struct(*_SEGMENT_COLUMNS)).alias("wanted")
            )
        )
    return measured(
        pieces.join(candidates_by_piece, _PIECE_COLUMNS).mapInArrow(
            _extract_segments, f"{_KEY_SCHEMA}, {segment_schema}, bytes BINARY"
        )
    )


def _pack_anchors(
    batches: Iterator[pa.RecordBatch], window: int, gram: int, shards: int, crowd: int
) -> Iterator[pa.RecordBatch]:
    """Pack anchors by shard. A hot bucket keeps one anchor in its own shard and spreads the rest to avoid skew."""
    for anchors in _generate_anchors(batches, window, gram):
        unique_buckets = np.unique_all(anchors["bucket"])
        anchors["crowded"] = scatter_mask = (
            unique_buckets.counts[unique_buckets.inverse_indices] > crowd
        )
        scatter_mask[unique_buckets.indices] = False
        shard = (
            np.where(scatter_mask, np.arange(len(anchors)), anchors["bucket"] >> 16)
            % shards
        )
        order = np.argsort(shard, kind="stable")
        bounds = run_offsets(shard[order])
        payloads = from_bytes(
            anchors.take(order).view(np.uint8), bounds * _ANCHOR_DTYPE.itemsize
        )
        yield pa.record_batch(
            {"shard": shard[order[bounds[:-1]]], "anchors": payloads.cast(pa.binary())}
        )


def _generate_anchors(
    batches: Iterator[pa.RecordBatch], window: int, gram: int
) -> Iterator[np.ndarray]:
    """Yield one anchor record per segment, in batches of about ``PACKED_ANCHORS``."""
    buffer, count = bytearray(), 0
    for batch in batches:
        keys = {name: batch[name].to_numpy() for name in _PIECE_COLUMNS}
        for segments in split_segments(*to_bytes(batch["bytes"]), window, gram):
            anchors = np.zeros(len(segments.row), _ANCHOR_DTYPE)
            for name in (*_PIECE_COLUMNS, *_SEGMENT_COLUMNS, "left", "right"):
                anchors[name] = (
                    keys[name][segments.row]
                    if name in keys
                    else getattr(segments, name)
                )
            anchors["start"] += anchors["origin"]
            buffer += anchors.tobytes()
            count += len(anchors)
            if count >= PACKED_ANCHORS:
                yield np.frombuffer(buffer, _ANCHOR_DTYPE)
                buffer, count = bytearray(), 0
    if count:
        yield np.frombuffer(buffer, _ANCHOR_DTYPE)


def _select_shard_candidates(shard: pa.Table) -> pa.Table:
    anchors = np.frombuffer(b"".join(shard["anchors"].to_pylist()), _ANCHOR_DTYPE)
    buckets = anchors["bucket"]
    in_hot_bucket = np.isin(buckets, buckets[anchors["crowded"]])
    is_periodic = anchors["extent"] > anchors["size"]
    is_candidate = (
        in_hot_bucket
        | is_periodic
        | shared_flank_mask(buckets, anchors["left"], anchors["right"])
    )
    return pa.table(
        {
            name: anchors[name][is_candidate].astype(np.int64)
            for name in (*_PIECE_COLUMNS, *_SEGMENT_COLUMNS)
        }
    )


def _extract_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Extract the segments listed in each piece's ``wanted`` column."""
    for batch in batches:
        data, offsets = to_bytes(batch["bytes"])
        text, rows = data.tobytes(), batch["wanted"].value_parent_indices().to_numpy()
        columns = {name: batch[name].to_numpy()[rows] for name in ROW_KEY}
        columns |= {
            name: batch["wanted"].flatten().field(name).to_numpy()
            for name in _SEGMENT_COLUMNS
        }
        starts = (offsets[:-1] - batch["origin"].to_numpy())[rows] + columns["start"]
        ends = starts + columns["size"]
        for first, last in chunk_ranges(columns["size"], EXTRACT_CHUNK_BYTES):
            segment_bytes = [
                text[start:end]
                for start, end in zip(
                    starts[first:last].tolist(), ends[first:last].tolist()
                )
            ]
            chunk_columns = {
                name: values[first:last] for name, values in columns.items()
            }
            yield pa.record_batch(
                chunk_columns | {"bytes": pa.array(segment_bytes, pa.binary())}
            )


def _find_bucket_repeats(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for segments in _rebatch_by_bucket(batches):
        rows, starts, ends = find_repeated_ranges(
            segments["bytes"], segments["bucket"].to_numpy(), window
        )
        segment_starts = segments["start"].to_numpy()[rows]
        keys = {name: segments[name].take(rows) for name in ROW_KEY}
        yield pa.record_batch(
            keys | {"start": segment_starts + starts, "end": segment_starts + ends}
        )


def _rebatch_by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by bucket so that no bucket spans two batches."""
    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        bounds = run_offsets(rows["bucket"].to_numpy())
        sizes = np.add.reduceat(pc.binary_length(rows["bytes"]).to_numpy(), bounds[:-1])
        for first, last in chunk_ranges(sizes[:-1], SORTED_BYTES):
            yield rows[bounds[first] : bounds[last]]
        pending = [rows[bounds[-2] :]]
    yield from pending


def _remove_spans(
    texts: pa.Array, stretches: pa.Array
) -> dict[str, np.ndarray | pa.Array]:
    """Merge each text's sorted byte ranges (``stretches``) into maximal spans and remove them from the text."""
    data, offsets = to_bytes(texts)
    rows = offsets_to_row_indices(
        sizes_to_offsets(pc.list_value_length(stretches).fill_null(0).to_numpy())
    )
    starts, ends = (
        stretches.flatten().flatten().to_numpy().reshape(-1, 2).T + offsets[rows]
    )
    max_ends = np.maximum.accumulate(ends)
    is_boundary = np.ones(len(rows) + 1, bool)
    is_boundary[1:-1] = (starts[1:] > max_ends[:-1]) | (rows[1:] != rows[:-1])
    rows = rows[is_boundary[:-1]]
    starts = starts[is_boundary[:-1]]
    ends = max_ends[is_boundary[1:]]

    n_bytes = np.diff(offsets)
    n_removed = np.bincount(rows, ends - starts, len(texts)).astype(np.int64)
    spans = pa.StructArray.from_arrays(
        [starts - offsets[rows], ends - offsets[rows]], ["start", "end"]
    )
    return {
        "n_bytes": n_bytes,
        "n_removed": n_removed,
        "spans": to_list_array(
            spans, sizes_to_offsets(np.bincount(rows, minlength=len(texts)))
        ),
        "kept_bytes": from_bytes(
            np.delete(data, concat_ranges(starts, ends - starts)),
            sizes_to_offsets(n_bytes - n_removed),
        ),
    }
