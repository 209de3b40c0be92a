"""Word tokenization: whitespace-delimited words for counting and matching, and letter runs for models."""

import unicodedata
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_count

from kindred.llm.arrays import (
    RollingHash,
    code_points,
    from_bytes,
    sizes_to_offsets,
    to_bytes,
    to_strings,
)

# Space, tab, line feed, vertical tab, form feed and carriage return, for use in a character class.
WHITESPACE_CHARS = r"\x20\x09-\x0D"
WORD_PATTERN = f"[^{WHITESPACE_CHARS}]+"
# Letters of any script, with their combining marks.
LETTER_RUN_PATTERN = r"[\p{L}\p{M}]+"


def word_count(text: Column) -> Column:
    """Count whitespace-delimited words, returning 0 for null."""
    return coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("long")


class Words(NamedTuple):
    """The flattened words of a batch of texts, dictionary-encoded as ``ids`` into the distinct ``spellings``."""

    ids: np.ndarray
    spellings: pa.Array
    offsets: np.ndarray


def split_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace. Null text yields no words."""
    data, offsets = to_bytes(texts)
    is_word_byte = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    after_break = np.ones(len(data) + 1, bool)
    after_break[1:] = ~is_word_byte
    after_break[offsets] = True
    before_break = np.ones(len(data) + 1, bool)
    before_break[:-1] = ~is_word_byte
    before_break[offsets] = True
    starts = np.flatnonzero(is_word_byte & after_break[:-1])
    ends = np.flatnonzero(is_word_byte & before_break[1:]) + 1
    encoded = from_bytes(
        data[is_word_byte], sizes_to_offsets(ends - starts)
    ).dictionary_encode()
    return Words(
        encoded.indices.to_numpy().astype(np.int64),
        encoded.dictionary,
        np.searchsorted(starts, offsets),
    )


class LetterRuns(NamedTuple):
    """The lower-cased letter runs of a batch of texts, as spans of ``hashes``. Each run has a space on both sides."""

    hashes: RollingHash
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


def split_letter_runs(texts: pa.Array) -> LetterRuns:
    """Split texts into letter runs. Null text yields none, and runs of only combining marks are dropped."""
    lowered = [text.lower() for text in to_strings(texts)]
    codes = code_points(f" {' '.join(lowered)} ")
    distinct_codes = np.flatnonzero(np.bincount(codes))
    category_lookup = np.zeros(distinct_codes[-1] + 1, np.uint8)
    category_lookup[distinct_codes] = [
        ord(unicodedata.category(chr(code))[0]) for code in distinct_codes
    ]
    categories = category_lookup.take(codes)
    is_letter = categories == ord("L")
    is_mark = categories == ord("M")
    in_run = is_letter | is_mark
    bounds = np.flatnonzero(in_run[1:] != in_run[:-1]) + 1
    starts, ends = bounds[::2], bounds[1::2]
    if is_mark[starts].any():
        has_letter = np.logical_or.reduceat(is_letter, starts)
        starts = starts[has_letter]
        ends = ends[has_letter]
    text_offsets = sizes_to_offsets(
        np.array([len(text) + 1 for text in lowered], np.int64)
    )
    return LetterRuns(
        RollingHash(np.where(in_run, codes, 0x20)),
        starts,
        ends,
        np.searchsorted(starts, text_offsets),
    )
