"""Per-document text statistics and the derived ratios used by quality rules."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from kindred.llm.arrays import from_bytes, offsets_to_row_indices, run_offsets, to_bytes
from kindred.llm.rows import with_computed_columns
from kindred.llm.words import WORD_PATTERN, Words, split_words

# Byte values included in each character count. Code points are counted by their leading UTF-8 byte.
CHARACTER_COUNTS = {
    "word_chars": bytes(
        byte for byte in range(256) if byte >> 6 != 0b10 and not bytes([byte]).isspace()
    ),
    "n_symbols": b"#*$%&|<>",
    "n_capitals": string.ascii_uppercase.encode(),
    "n_digits": string.digits.encode(),
    "n_punctuation": string.punctuation.encode(),
}
COUNT_COLUMNS = [
    "n_words",
    *CHARACTER_COUNTS,
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
    "n_distinct_words",
]

# Metrics available to rules, as SQL expressions over the counts. A ratio with a zero denominator is 0.
MEASURES = {
    "words": "double(n_words)",
    "mean_word_length": "word_chars / greatest(n_words, 1)",
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "capital_share": "n_capitals / greatest(word_chars, 1)",
    "digit_share": "n_digits / greatest(word_chars, 1)",
    "punctuation_share": "n_punctuation / greatest(word_chars, 1)",
    "words_per_line": "n_words / greatest(n_lines, 1)",
    "duplicate_line_share": "n_dup_lines / greatest(n_lines, 1)",
    "repeated_word_share": "n_repeat_words / greatest(n_words, 1)",
    "distinct_word_share": "n_distinct_words / greatest(n_words, 1)",
}


def with_text_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add exact counts over each full text, without a shuffle. All counts are 0 for null or empty text.

    - ``n_words``, ``n_distinct_words``: words delimited by ASCII whitespace.
    - ``word_chars``: code points in words.
    - ``n_symbols``: characters in ``#*$%&|<>``. ``n_capitals``, ``n_digits`` and ``n_punctuation`` are ASCII only.
    - ``n_lines``: non-blank lines. ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: words covered by a repeated trigram, including its first occurrence.
    """
    return with_computed_columns(
        docs,
        _compute_counts,
        [col(text_col)],
        ", ".join(f"{name} BIGINT" for name in COUNT_COLUMNS),
    )


def _compute_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    n_texts = len(texts)
    data, offsets = to_bytes(texts)
    histograms = np.bincount(
        offsets_to_row_indices(offsets) << 8 | data, minlength=n_texts << 8
    ).reshape(n_texts, 256)
    words = split_words(texts)

    lines = pc.split_pattern(from_bytes(data, offsets), "\n")
    has_word = pc.match_substring_regex(lines.flatten(), WORD_PATTERN)
    line_text_indices = lines.value_parent_indices().filter(has_word).to_numpy()
    line_ids = lines.flatten().filter(has_word).dictionary_encode().indices.to_numpy()
    n_lines = np.bincount(line_text_indices, minlength=n_texts)

    return {
        name: histograms[:, list(byte_values)].sum(axis=1)
        for name, byte_values in CHARACTER_COUNTS.items()
    } | {
        "n_words": np.diff(words.offsets),
        "n_distinct_words": _distinct_counts(
            offsets_to_row_indices(words.offsets), words.ids, n_texts
        ),
        "n_lines": n_lines,
        "n_dup_lines": n_lines - _distinct_counts(line_text_indices, line_ids, n_texts),
        "n_repeat_words": _repeated_word_counts(words),
    }


def _distinct_counts(texts: np.ndarray, ids: np.ndarray, n_texts: int) -> np.ndarray:
    keys = np.sort(texts << 32 | ids)
    return np.bincount(keys[run_offsets(keys)[:-1]] >> 32, minlength=n_texts)


def _repeated_word_counts(words: Words) -> np.ndarray:
    text_indices = offsets_to_row_indices(words.offsets)
    starts = np.flatnonzero(text_indices[:-2] == text_indices[2:])
    # Dictionary-encode the n-grams one word at a time, so equal ids mean the same words in the same text.
    ngram_ids = text_indices[starts]
    for step in range(3):
        ngram_keys = pa.array(ngram_ids << 32 | words.ids[starts + step])
        ngram_ids = ngram_keys.dictionary_encode().indices.to_numpy().astype(np.int64)
        repeated = np.bincount(ngram_ids)[ngram_ids] > 1
        starts = starts[repeated]
        ngram_ids = ngram_ids[repeated]
    covered = np.zeros(len(text_indices), bool)
    covered[starts[:, None] + np.arange(3)] = True
    return np.bincount(text_indices[covered], minlength=len(words.offsets) - 1)
