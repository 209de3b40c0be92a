"""Near-duplicate detection using exact Jaccard similarity over word shingles.

A document's shingle set contains its distinct sequences of ``width`` words, with ASCII letters lowercased.
A shorter document has a single shingle containing all its words. A null text or one without words has an
empty set and matches nothing. Shingles are compared by their 64-bit hashes.

Two lossless steps run before the similarity join in ``jaccard_join``. Documents with identical sets are merged into
one node. Nodes with too many unique shingles to reach the threshold are pruned, which removes most of a typical corpus.
"""

from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    isnull,
    monotonically_increasing_id,
    struct,
)

from kindred.llm.arrays import (
    HASH_BASE,
    sizes_to_offsets,
    concat_ranges,
    run_offsets,
    to_list_array,
)
from kindred.llm.jaccard_join import PrefixIndex, min_overlap
from kindred.llm.rows import (
    ROW_KEY,
    select_row_keys,
    select_one_row_per_key,
    with_computed_columns,
)
from kindred.llm.words import split_words
from kindred.plans.scratch import ScratchScope, measured
from kindred.plans.skew import HotKeys, salted_join, top_n

# Oversampling factor: check this many times the number of unique shingles needed to prune a node.
SCREENING_MARGIN = Fraction(3, 2)


def find_near_duplicates(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id, ``n_shingles``, ``component_id`` and ``component_size``.

    Documents with a similarity of at least ``threshold`` share an edge, and ``component_id`` is the smallest
    id in the row's connected component. Rows with duplicate ids count as separate documents. Null ids are
    skipped, so ``component_id`` is null only if every id in the component is null. Null and empty texts match
    nothing, and texts are never truncated. Other columns are ignored and cannot cause name collisions. Empty
    input gives empty output.
    """
    with ScratchScope(docs.sparkSession) as scope:
        members, components = _assign_components(
            *_build_prefix_index(docs, width, threshold, id_col, text_col)
        )
        hot_keys = HotKeys.from_counts(components, ["component"], "component_size")
        result = salted_join(members, components, ["component"], hot_keys, "left")
        result = scope.keep(
            result.select(
                "id", "n", col("first.id").alias("first_id"), "component_size"
            )
        )
    return result.toDF(id_col, "n_shingles", "component_id", "component_size")


def drop_near_duplicates(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep only the row with the smallest id in each :func:`find_near_duplicates` component, unchanged."""
    with ScratchScope(docs.sparkSession) as scope:
        _, components = _assign_components(
            *_build_prefix_index(docs, width, threshold, id_col, text_col)
        )
        representative_keys = scope.keep(components.select("first.*").select(*ROW_KEY))
    return select_one_row_per_key(docs, representative_keys, id_col, text_col)


def find_similar_pairs(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct shingle sets, and a mapping from rows to sets.

    Pairs have ``set_a``, ``set_b`` and ``similarity``; the mapping has the row id and ``set_id``. The number of pairs
    is quadratic in the size of a near-duplicate cluster; :func:`find_near_duplicates` avoids enumerating them.
    """
    with ScratchScope(docs.sparkSession) as scope:
        members, index = _build_prefix_index(docs, width, threshold, id_col, text_col)
        pairs = index.similar_pairs().toDF("set_a", "set_b", "similarity")
        return scope.keep(pairs), scope.keep(members.select("id", "node")).toDF(
            id_col, "set_id"
        )


def compute_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the distinct shingle hashes of each text, in ascending order."""
    words = split_words(pc.ascii_lower(texts))
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words.spellings.to_numpy(False)), np.uint64
    )[words.ids]
    n_words = np.diff(words.offsets)
    n_shingles = np.maximum(n_words - width + 1, np.minimum(n_words, 1))
    starts = concat_ranges(words.offsets[:-1], n_shingles)
    text_lengths = np.repeat(n_words, n_shingles)
    shingles = np.zeros(len(starts), np.uint64)
    for offset in range(width):
        mixed = (shingles ^ word_hashes.take(starts + offset, mode="clip")) * np.uint64(
            HASH_BASE
        )
        shingles = np.where(offset < text_lengths, mixed ^ mixed >> 32, shingles)
    sorted_shingles = (
        np.sort(shingles[start:end].view(np.int64))
        for start, end in pairwise(sizes_to_offsets(n_shingles))
    )
    return [values[run_offsets(values)[:-1]] for values in sorted_shingles]


def _assign_components(
    members: DataFrame, index: PrefixIndex
) -> tuple[DataFrame, DataFrame]:
    """Return the rows labeled with their ``component``, and each component's size and representative (``first``)."""
    labeled = salted_join(
        members, index.components(), ["node"], HotKeys.find(members, ["node"]), "left"
    )
    labeled = measured(labeled.withColumn("component", coalesce("component", "node")))
    representative = F.min(struct(isnull("id").alias("unnamed"), "id", *ROW_KEY)).alias(
        "first"
    )
    return labeled, measured(
        labeled.groupBy("component").agg(
            representative, expr("count(*) AS component_size")
        )
    )


def _build_prefix_index(
    docs: DataFrame, width: int, threshold: float, id_col: str, text_col: str
) -> tuple[DataFrame, PrefixIndex]:
    """Return the rows labeled with their ``node``, and a prefix index of the candidate nodes left after pruning."""
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "width must be at least 1, and threshold above 0 and at most 1"
        )
    exact_threshold = Fraction(threshold).limit_denominator(1_000_000)
    texts = select_row_keys(docs, id_col, text_col, id=col(id_col), text=col(text_col))
    sketch_fn = partial(
        _sketch_shingle_sets,
        width=width,
        share=min(Fraction(1), SCREENING_MARGIN * (1 - exact_threshold)),
    )
    sketches = with_computed_columns(
        texts,
        sketch_fn,
        [col("text")],
        "n BIGINT, digest BINARY, low_tokens ARRAY<BIGINT>",
    )
    with ScratchScope(docs.sparkSession) as scope:
        # The generated ids become node ids. Materialize them so that task retries cannot change them.
        sketches = measured(
            sketches.drop("text").withColumn("serial", monotonically_increasing_id())
        )
        members = scope.keep(_assign_node_ids(sketches.drop("low_tokens")))
        candidates = scope.keep(
            members.filter("serial = node AND n > 0")
            .join(_unique_token_counts(sketches), "node", "left")
            .filter(f"n - coalesce(own, 0) >= {min_overlap(exact_threshold)}")
            .select(*ROW_KEY, "node", "n")
        )
    candidate_texts = top_n(texts.drop("id"), ROW_KEY, "text_hash", 1).join(
        candidates, ROW_KEY
    )
    shingle_sets = with_computed_columns(
        candidate_texts,
        partial(_full_shingle_sets, width=width),
        [col("text")],
        "tokens ARRAY<BIGINT>",
    )
    return members, PrefixIndex.build(
        measured(shingle_sets.select("node", "n", "tokens")), exact_threshold
    )


def _assign_node_ids(sketches: DataFrame) -> DataFrame:
    """Assign the same ``node`` id to rows with identical shingle sets. Each empty set gets its own node."""
    nodes = (
        sketches.filter("n > 0")
        .groupBy("digest")
        .agg(expr("min(serial) AS node"), expr("count(*) AS size"))
    )
    nodes = measured(nodes.filter("size > 1"))
    members = salted_join(
        sketches, nodes, ["digest"], HotKeys.find(sketches, ["digest"]), "left"
    )
    return members.selectExpr(
        *ROW_KEY, "id", "n", "serial", "coalesce(node, serial) AS node"
    )


def _unique_token_counts(sketches: DataFrame) -> DataFrame:
    """Return a lower bound on the number of shingles unique to each node.

    All nodes sample the same low hash range, so a shingle that appears in only one sketch is globally unique.
    """
    deduplicated = top_n(
        sketches.select("digest", "serial", "low_tokens"), ["digest"], "serial", 1
    )
    return (
        deduplicated.selectExpr("serial", "explode(low_tokens) AS token")
        .groupBy("token")
        .agg(expr("count(*) AS holders"), expr("max(serial) AS node"))
        .filter("holders = 1")
        .groupBy("node")
        .agg(expr("count(*) AS own"))
    )


def _sketch_shingle_sets(
    texts: pa.Array, width: int, share: Fraction
) -> dict[str, list | pa.Array]:
    """Return each set's size and digest, and its shingles in the lowest ``share`` of the hash space."""
    shingle_sets = compute_shingle_sets(texts, width)
    max_hash = int(share * ((1 << 64) - 1)) - (1 << 63)
    return {
        "n": [len(tokens) for tokens in shingle_sets],
        "digest": [xxhash.xxh3_128_digest(tokens) for tokens in shingle_sets],
        "low_tokens": _sets_to_list_array(
            [tokens[tokens <= max_hash] for tokens in shingle_sets]
        ),
    }


def _full_shingle_sets(texts: pa.Array, width: int) -> dict[str, pa.Array]:
    return {"tokens": _sets_to_list_array(compute_shingle_sets(texts, width))}


def _sets_to_list_array(sets: list[np.ndarray]) -> pa.Array:
    return to_list_array(
        np.concatenate(sets),
        sizes_to_offsets(np.array([len(tokens) for tokens in sets])),
    )
