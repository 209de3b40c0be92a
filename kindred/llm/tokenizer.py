"""SentencePiece BPE encoding and decoding that matches the sentencepiece library token for token.

The library loads the model and applies its character normalisation. Token ids are computed by
``prefix_table``, once per distinct word in each chunk of text.
"""

import os
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from kindred.llm.arrays import (
    code_points,
    from_bytes,
    sizes_to_offsets,
    concat_ranges,
    to_bytes,
    to_list_array,
    to_strings,
)
from kindred.llm.prefix_table import UNKNOWN, PrefixTableEncoder
from kindred.llm.rows import with_computed_columns

# SentencePiece's whitespace symbol. This module converts it back to a plain space, which is a single byte.
SPACE_MARKER = "▁"
# Larger chunks contain more duplicate words, which are encoded only once.
CHUNK_BYTES = 1 << 21
# Approximate number of pieces sampled to validate a model against the library.
PROBED_PIECES = 1000

# Each invalid UTF-8 byte decodes to one replacement character.
_INVALID_BYTE_REPLACEMENTS = dict.fromkeys(
    range(0xDC80, 0xDD00), "\N{REPLACEMENT CHARACTER}"
)


def resolve_model_path(model_file: str, folder: str | None) -> str:
    """Return the model file path, resolving a relative name against ``folder``, or else ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ.get("TOKENIZER_DIR", ""), model_file)


class PieceTokenizer:
    """Tokenizer for a BPE model with byte fallback. Its lookup tables take a few MB and are sent to every task.

    A relative ``model_file`` is resolved against ``folder``, which defaults to ``$TOKENIZER_DIR``. Models
    that the library would tokenize differently, such as unigram models, raise ``ValueError``.
    """

    def __init__(self, model_file: str, folder: str | None = None):
        path = resolve_model_path(model_file, folder)
        processor = self._library = sentencepiece.SentencePieceProcessor(
            model_file=path
        )
        all_ids = list(range(processor.vocab_size()))
        pieces = [
            piece.replace(SPACE_MARKER, " ") for piece in processor.id_to_piece(all_ids)
        ]
        scores = np.array(processor.get_score(all_ids), np.float32)
        self._is_byte = np.array(processor.is_byte(all_ids))
        if self._is_byte.sum() != 256:
            raise ValueError(f"not a model with byte fallback: {path}")
        self._byte_ids = np.array(
            [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)], np.int32
        )
        is_special = (
            self._is_byte
            | processor.is_control(all_ids)
            | processor.is_unknown(all_ids)
        )
        vocab = {pieces[token]: token for token in all_ids if not is_special[token]}
        self._encoder = PrefixTableEncoder(vocab, scores)

        # Split words at character boundaries where the adjacent byte pair does not occur in any piece.
        self._word_break = np.ones((256, 256), bool)
        self._word_break[:, 0x80:0xC0] = False
        for pair in {pair for piece in vocab for pair in pairwise(piece.encode())}:
            self._word_break[pair] = False

        # Each id has two decoded forms. The second is used at the start of a text, where the prefix space is dropped.
        initial_forms = [
            text.encode()
            for text in processor.decode([[token] for token in all_ids], num_threads=1)
        ]
        for byte, token in enumerate(self._byte_ids):
            initial_forms[token] = bytes([byte])
        inner_forms = [
            initial_forms[token] if is_special[token] else pieces[token].encode()
            for token in all_ids
        ]
        self._spellings = pa.array(inner_forms + initial_forms, pa.large_binary())
        word_ids = processor.encode("a")
        self._silent = np.array(
            [
                not initial_forms[token] and processor.decode([token, *word_ids]) == "a"
                for token in all_ids
            ]
        )

        # User-defined symbols have a score of 0 and are not produced by merges.
        zero_score_pieces = [
            piece for piece, token in vocab.items() if not scores[token]
        ]
        sample_text = "".join(
            [*list(vocab)[:: len(vocab) // PROBED_PIECES + 1], *zero_score_pieces]
        )
        if self.encode(pa.array([sample_text])).to_pylist() != [
            processor.encode(sample_text)
        ]:
            raise ValueError(f"not a plain BPE model: {path}")

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text to token ids, without BOS or EOS tokens."""
        normalised = [
            self._library.normalize(text).replace(SPACE_MARKER, " ")
            for text in to_strings(texts)
        ]
        data, offsets = to_bytes(pa.array(normalised, pa.large_string()))
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = self._word_break.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[offsets] = True
        bounds = np.flatnonzero(is_boundary)
        words = from_bytes(data, bounds).dictionary_encode()
        ids = self._encode_words(words.dictionary).take(words.indices)
        return to_list_array(
            ids.values, ids.offsets.to_numpy()[np.searchsorted(bounds, offsets)]
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to text."""
        vocab_size = len(self._is_byte)
        unk_id = self._library.unk_id()
        offsets = sizes_to_offsets(
            pc.list_value_length(id_lists).fill_null(0).to_numpy()
        )
        ids = id_lists.flatten().fill_null(unk_id).to_numpy()
        ids = np.where((ids >= 0) & (ids < vocab_size), ids, unk_id)

        # A UTF-8 sequence cannot continue across a non-byte token, even one that decodes to an empty string.
        byte_run_starts = (
            np.flatnonzero(self._is_byte[ids[1:]] & ~self._is_byte[ids[:-1]]) + 1
        )
        ids[
            byte_run_starts[np.isin(ids[byte_run_starts], self._byte_ids[0x80:0xC0])]
        ] = self._byte_ids[0xFF]
        visible_positions = np.append(np.flatnonzero(~self._silent[ids]), len(ids))
        first_visible = visible_positions[
            np.searchsorted(visible_positions, offsets[:-1])
        ]
        ids[first_visible[first_visible < offsets[1:]]] += vocab_size

        data, bounds = to_bytes(self._spellings.take(ids))
        texts = from_bytes(data, bounds[offsets])
        try:
            return texts.cast(pa.string())
        except pa.ArrowInvalid:
            escaped = (
                text.decode(errors="surrogateescape") for text in texts.to_pylist()
            )
            return pa.array(
                [text.translate(_INVALID_BYTE_REPLACEMENTS) for text in escaped]
            )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        data, offsets = to_bytes(words)
        char_offsets = np.append(np.flatnonzero(data >> 6 != 0b10), len(data))
        word_offsets = np.searchsorted(char_offsets, offsets)
        tokens, ends = self._encoder.encode(
            code_points(data.tobytes().decode()), word_offsets
        )

        # Out-of-vocabulary characters fall back to byte tokens.
        is_unknown = tokens == UNKNOWN
        sizes = np.where(is_unknown, char_offsets[ends + 1] - char_offsets[ends], 1)
        ids = np.repeat(tokens, sizes)
        ids[ids == UNKNOWN] = self._byte_ids[
            data[concat_ranges(char_offsets[ends[is_unknown]], sizes[is_unknown])]
        ]
        return to_list_array(
            ids, sizes_to_offsets(sizes)[np.searchsorted(ends, word_offsets)]
        )


def encode(
    docs: DataFrame, tokenizer: PieceTokenizer, text_col: str = "text"
) -> DataFrame:
    """Add each text's token ``ids``, without truncation or a shuffle. Null or empty text yields an empty array.

    Duplicate rows are preserved, empty input gives empty output, and an existing ``ids`` column is overwritten.
    """

    def encode_batch(texts: pa.Array) -> dict[str, pa.Array]:
        return {"ids": tokenizer.encode(texts)}

    return with_computed_columns(
        docs, encode_batch, [col(text_col)], "ids ARRAY<INT>", CHUNK_BYTES
    )


def decode(
    docs: DataFrame, tokenizer: PieceTokenizer, ids_col: str = "ids"
) -> DataFrame:
    """Add the ``decoded`` text. Null arrays count as empty; null or out-of-range ids decode as the unknown piece."""

    def decode_batch(ids: pa.Array) -> dict[str, pa.Array]:
        return {"decoded": tokenizer.decode(ids)}

    return with_computed_columns(
        docs, decode_batch, [col(ids_col).cast("array<bigint>")], "decoded STRING"
    )


def encode_and_decode(
    docs: DataFrame, tokenizer: PieceTokenizer, text_col: str = "text"
) -> DataFrame:
    """Add ``ids`` and ``decoded`` in one pass. The round trip shows what a model trained on the ids will see.

    Null or empty text yields no ids and decodes to an empty string. Texts are never truncated, duplicate
    rows are preserved, empty input gives empty output, and existing output columns are overwritten.
    """

    def round_trip_batch(texts: pa.Array) -> dict[str, pa.Array]:
        ids = tokenizer.encode(texts)
        return {"ids": ids, "decoded": tokenizer.decode(ids)}

    return with_computed_columns(
        docs,
        round_trip_batch,
        [col(text_col)],
        "ids ARRAY<INT>, decoded STRING",
        CHUNK_BYTES,
    )
