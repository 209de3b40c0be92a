"""Align the output of two tokenizers on the same texts, for cross-vocabulary distillation.

Both tokenizers encode the text with a leading space. Byte offsets where both have a token boundary split
the text into groups, and the pair of tokens ending at such an offset is a link. Link counts over the corpus
show which tokens of one vocabulary correspond to which tokens of the other.

Tasks work on Arrow columns throughout: token lists are flattened alongside their parent indices, segmented
cumulative sums give the end offsets, and a hash join on document and end offset gives the links. Each task
pre-aggregates its link counts, and Spark merges the partial counts.
"""

import json
import os
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from kindred.llm.arrays import (
    sizes_to_offsets,
    offsets_to_row_indices,
    chunk_ranges,
    to_list_array,
    to_strings,
)
from kindred.llm.rows import with_computed_columns
from kindred.llm.tokenizer import SPACE_MARKER, resolve_model_path

# Available output columns. A link is packed into a long, with A's id in the high 32 bits and B's in the low 32 bits.
RESULT_TYPES = {
    "ids_a": "ARRAY<INT>",
    "ids_b": "ARRAY<INT>",
    "n_a": "BIGINT",
    "n_b": "BIGINT",
    "group_sizes_a": "ARRAY<INT>",
    "group_sizes_b": "ARRAY<INT>",
    "groups": "STRING",
    "links": "ARRAY<BIGINT>",
}
# Approximate number of links counted or looked up per chunk.
LINKS_PER_CHUNK = 1 << 19
# Linked tokens end at the same offset, so one is a suffix of the other. The number of id pairs is thus bounded by
# the byte size of the two vocabularies, regardless of the corpus. This caps how many are shipped to every task.
MAX_ID_PAIRS = 5_000_000

# Bytes that a byte-level vocabulary represents as themselves. The others map to code points from U+0100 up.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
# Pre-tokenization regex that byte-level vocabularies apply before BPE merges.
_PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Characters whose class may differ between Unicode versions, and whitespace runs that could overflow the regex stack.
_FALLBACK_PATTERN = r"[^\x{0}-\x{4FF}\x{2010}-\x{2027}]|[\t-\r \x{85}\x{A0}]{100}"


class ByteLevelVocabulary:
    """A byte-level BPE model loaded from a ``tokenizers`` file. ``spellings`` holds the bytes of each token id.

    tiktoken takes a third of the time of ``tokenizers``, so it is used wherever the two are guaranteed to agree.
    """

    def __init__(self, model_file: str, folder: str | None = None):
        tokenizer = self._library = tokenizers.Tokenizer.from_file(
            resolve_model_path(model_file, folder)
        )
        to_latin1 = dict(
            enumerate(sorted(set(range(256)) - set(_PRINTABLE_BYTES)), 256)
        )
        added_tokens = tokenizer.get_added_tokens_decoder()
        vocab_entries = (
            (token_id, tokenizer.id_to_token(token_id))
            for token_id in range(tokenizer.get_vocab_size())
        )
        token_bytes = [
            (
                token.encode()
                if token_id in added_tokens
                else token.translate(to_latin1).encode("latin-1")
            )
            for token_id, token in vocab_entries
        ]
        self.spellings = pa.array(token_bytes)
        self._by_rank = None
        if _is_tiktoken_compatible(tokenizer):
            ranks = {
                piece: token_id
                for token_id, piece in enumerate(token_bytes)
                if token_id not in added_tokens
            }
            self._by_rank = tiktoken.Encoding(
                model_file,
                pat_str=_PRETOKENIZE_PATTERN,
                mergeable_ranks=ranks,
                special_tokens={},
            )

    def encode(self, texts: list[str]) -> pa.Array:
        """Encode each text with a leading space, treating special token strings as plain text."""
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._library.encode_special_tokens = True
        fallback_mask = pc.match_substring_regex(
            pa.array(texts, pa.large_string()), _FALLBACK_PATTERN
        ).to_pylist()
        return pa.array(
            [
                self._ids(f" {text}", use_fallback)
                for text, use_fallback in zip(texts, fallback_mask)
            ],
            pa.list_(pa.int32()),
        )

    def _ids(self, text: str, use_fallback: bool) -> np.ndarray:
        if use_fallback or self._by_rank is None:
            return np.array(
                self._library.encode_batch_fast([text], add_special_tokens=False)[
                    0
                ].ids,
                np.int32,
            )
        return self._by_rank.encode_to_numpy(text, disallowed_special=()).view(np.int32)


class SentencePieceVocabulary:
    """A SentencePiece model, which adds the leading space itself. ``spellings`` holds the bytes of each token id."""

    def __init__(self, model_file: str, folder: str | None = None):
        tokenizer = self._library = sentencepiece.SentencePieceProcessor(
            model_file=resolve_model_path(model_file, folder)
        )
        pieces = enumerate(tokenizer.id_to_piece(list(range(tokenizer.vocab_size()))))
        self.spellings = pa.array(
            (
                bytes.fromhex(piece[3:-1])
                if tokenizer.is_byte(token_id)
                else piece.replace(SPACE_MARKER, " ").encode()
            )
            for token_id, piece in pieces
        )

    def encode(self, texts: list[str]) -> pa.Array:
        """Encode each text without BOS or EOS tokens."""
        return pa.array(
            self._library.encode(texts, num_threads=1), pa.list_(pa.int32())
        )


Vocabulary = ByteLevelVocabulary | SentencePieceVocabulary


def align_tokens(
    docs: DataFrame,
    a: Vocabulary,
    b: Vocabulary,
    results: Iterable[str] = tuple(RESULT_TYPES),
    text_col: str = "text",
) -> DataFrame:
    """Align the two tokenizations of each text and add the columns named in ``results``.

    ``ids_a`` and ``ids_b`` are the token ids, ``n_a`` and ``n_b`` the token counts, and ``group_sizes_a`` and
    ``group_sizes_b`` the token counts per group. ``groups`` formats the alignment as ``a1,a2|b1;a3|b2,b3``,
    and ``links`` holds each group's last token from both sides.

    A text gets no tokens if it is null, empty, or does not round-trip byte for byte through both tokenizers. Texts
    are never truncated. Rows are processed independently without a shuffle, so duplicates are preserved and empty
    input gives empty output. Existing columns with the same names as the results are overwritten.
    """
    schema = ", ".join(f"{name} {RESULT_TYPES[name]}" for name in results)
    return with_computed_columns(
        docs, partial(_align_batch, a, b), [col(text_col)], schema
    )


def count_links(aligned: DataFrame) -> DataFrame:
    """Count the ``links`` of all rows, including duplicates, and return ``(link, id_a, id_b, count, is_best)``.

    ``is_best`` marks the most frequent link for each ``id_b``, including ties.
    """
    return (
        aligned.select("links")
        .mapInArrow(_count_partition_links, "link BIGINT, count BIGINT")
        .groupBy("link")
        .agg(expr("sum(count) AS count"))
        .selectExpr(
            "link",
            "int(shiftright(link, 32)) AS id_a",
            f"int(link % {1 << 32}) AS id_b",
            "count",
        )
        .withColumn("is_best", expr("count = max(count) OVER (PARTITION BY id_b)"))
    )


def score_links(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """Add each row's link count ``n_links``, number of best links ``n_best``, and total link frequency ``count_sum``.

    ``counts`` is the output of :func:`count_links` for this corpus or another; pairs missing from it count as 0.
    A row without tokens gets zeros. The rows are not shuffled.
    """
    lookup_table = (
        counts.select("link", "count", "is_best").limit(MAX_ID_PAIRS + 1).toArrow()
    )
    if len(lookup_table) > MAX_ID_PAIRS:
        raise ValueError(
            f"the vocabularies may have at most {MAX_ID_PAIRS} linked pairs of ids"
        )
    schema = "n_links BIGINT, n_best BIGINT, count_sum BIGINT"
    return with_computed_columns(
        aligned,
        partial(_score_batch, lookup_table),
        [col("links")],
        schema,
        LINKS_PER_CHUNK,
    )


def sum_by_group(aligned: DataFrame, values_col: str, side: str) -> DataFrame:
    """Sum the per-token values of ``side`` by group and add them as ``group_sums_a`` or ``group_sums_b``.

    Summed log probabilities from two models cover the same bytes, so they can be compared element-wise. A group
    with a null value has a null sum. A row gets null if its list is null or does not have one value per token.
    Texts are never truncated, no shuffle is needed, and an existing column with the result's name is overwritten.
    """
    if side not in ("a", "b"):
        raise ValueError(f"side must be 'a' or 'b', got {side!r}")
    name = f"group_sums_{side}"
    inputs = [col(values_col).cast("array<double>"), col(f"group_sizes_{side}")]
    return with_computed_columns(
        aligned,
        partial(_sum_groups, name),
        inputs,
        f"{name} ARRAY<DOUBLE>",
        LINKS_PER_CHUNK,
    )


def _is_tiktoken_compatible(tokenizer: tokenizers.Tokenizer) -> bool:
    """Return whether the tokenizer uses standard pre-tokenization and always picks the merge with the lowest token id.

    The latter holds if the merges are listed in token id order and every token encodes to itself.
    """
    config = json.loads(tokenizer.to_str())
    added_tokens = tokenizer.get_added_tokens_decoder()
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    if (
        model["type"] != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or not pre_tokenizer["use_regex"]
    ):
        return False
    merged_ids = [model["vocab"][left + right] for left, right in model["merges"]]
    regular_tokens = (
        (token, token_id)
        for token, token_id in model["vocab"].items()
        if token_id not in added_tokens
    )
    return (
        not any(
            [
                config["normalizer"],
                config["truncation"],
                config["padding"],
                model["dropout"],
            ]
        )
        and all(token.special for token in added_tokens.values())
        and model["vocab"].keys() >= set(tokenizers.pre_tokenizers.ByteLevel.alphabet())
        and merged_ids == sorted(merged_ids)
        and all(
            [piece.id for piece in tokenizer.model.tokenize(token)] == [token_id]
            for token, token_id in regular_tokens
        )
    )


def _align_batch(a: Vocabulary, b: Vocabulary, texts: pa.Array) -> dict[str, pa.Array]:
    strings = to_strings(texts)
    raw_bytes = texts.cast(pa.binary()).fill_null(b"")
    encoded = [
        (vocabulary.encode(strings), vocabulary.spellings) for vocabulary in (a, b)
    ]
    is_alignable = pc.greater(pc.binary_length(raw_bytes), 0)
    for ids, token_bytes in encoded:
        decoded = pc.binary_join(
            to_list_array(token_bytes.take(ids.values), ids.offsets), b""
        )
        is_alignable = pc.and_(
            is_alignable,
            pc.equal(decoded, pc.binary_join_element_wise(b"", raw_bytes, b" ")),
        )
    ids_by_side = {
        side: pc.if_else(is_alignable, ids, pa.scalar([], ids.type))
        for side, (ids, _) in zip("ab", encoded)
    }

    ends_a = _token_end_offsets(ids_by_side["a"], a.spellings, "a")
    ends_b = _token_end_offsets(ids_by_side["b"], b.spellings, "b")
    links = ends_a.join(
        ends_b, ["document", "end"], join_type="inner", use_threads=False
    ).sort_by("a")
    doc_offsets = sizes_to_offsets(
        np.bincount(links["document"].to_numpy(), minlength=len(texts))
    )

    results, linked_ids, group_strings = {}, [], []
    for side, ids in ids_by_side.items():
        # The last tokens of a text are always linked, so every group starts right after the previous link.
        tokens = pc.list_flatten(ids)
        group_offsets = np.append(0, links[side].to_numpy() + 1).astype(np.int32)
        results[f"ids_{side}"], results[f"n_{side}"] = ids, pc.list_value_length(ids)
        results[f"group_sizes_{side}"] = to_list_array(
            np.diff(group_offsets), doc_offsets
        )
        linked_ids.append(tokens.take(group_offsets[1:] - 1).cast(pa.int64()))
        group_strings.append(
            pc.binary_join(to_list_array(tokens.cast(pa.string()), group_offsets), ",")
        )
    return results | {
        "links": to_list_array(
            pc.add(pc.shift_left(linked_ids[0], 32), linked_ids[1]), doc_offsets
        ),
        "groups": pc.binary_join(
            to_list_array(
                pc.binary_join_element_wise(*group_strings, "|"), doc_offsets
            ),
            ";",
        ),
    }


def _token_end_offsets(
    ids: pa.Array, token_bytes: pa.Array, index_col: str
) -> pa.Table:
    """Return each token's ``document``, its ``end`` byte offset in that document, and its flat index as ``index_col``."""
    doc_indices = pc.list_parent_indices(ids)
    cumulative_bytes = pc.cumulative_sum(
        pc.binary_length(token_bytes).cast(pa.int64()).take(pc.list_flatten(ids))
    )
    doc_starts = pa.concat_arrays([pa.array([0]), cumulative_bytes]).take(ids.offsets)
    ends = pc.subtract(cumulative_bytes, doc_starts.take(doc_indices))
    return pa.table(
        {"document": doc_indices, "end": ends, index_col: np.arange(len(ends))}
    )


def _count_partition_links(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, end in chunk_ranges(
            pc.list_value_length(batch["links"]).fill_null(0).to_numpy(),
            LINKS_PER_CHUNK,
        ):
            links = pa.table({"link": pc.list_flatten(batch["links"][start:end])})
            counts = links.group_by("link", use_threads=False).aggregate(
                [([], "count_all")]
            )
            yield from counts.rename_columns({"count_all": "count"}).select(
                ["link", "count"]
            ).to_batches()


def _score_batch(counts: pa.Table, links: pa.Array) -> dict[str, np.ndarray]:
    exploded = pa.table(
        {"document": pc.list_parent_indices(links), "link": pc.list_flatten(links)}
    )
    grouped = exploded.join(
        counts, "link", join_type="left outer", use_threads=False
    ).group_by("document", use_threads=False)
    totals = grouped.aggregate(
        [([], "count_all"), ("is_best", "sum"), ("count", "sum")]
    )
    scores = {}
    for name, agg_col in (
        ("n_links", "count_all"),
        ("n_best", "is_best_sum"),
        ("count_sum", "count_sum"),
    ):
        scores[name] = np.zeros(len(links), np.int64)
        scores[name][totals["document"].to_numpy()] = (
            totals[agg_col].fill_null(0).to_numpy()
        )
    return scores


def _sum_groups(name: str, values: pa.Array, sizes: pa.Array) -> dict[str, pa.Array]:
    n_tokens = np.bincount(
        pc.list_parent_indices(sizes).to_numpy(),
        pc.list_flatten(sizes).to_numpy(),
        len(sizes),
    )
    has_valid_length = pc.list_value_length(values).fill_null(-1).to_numpy() == n_tokens
    values = values.filter(has_valid_length)
    sizes = sizes.filter(has_valid_length)
    group_ids = offsets_to_row_indices(
        sizes_to_offsets(pc.list_flatten(sizes).to_numpy())
    )
    grouped = pa.table({"group": group_ids, "value": pc.list_flatten(values)}).group_by(
        "group", use_threads=False
    )
    sums = grouped.aggregate(
        [("value", "sum", pc.ScalarAggregateOptions(skip_nulls=False))]
    ).sort_by("group")
    doc_offsets = sizes_to_offsets(pc.list_value_length(sizes).fill_null(0).to_numpy())
    valid_sums = to_list_array(sums["value_sum"].combine_chunks(), doc_offsets)
    return {
        name: valid_sums.take(
            pa.array(np.cumsum(has_valid_length) - 1, mask=~has_valid_length)
        )
    }
