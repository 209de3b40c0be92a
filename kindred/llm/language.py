"""Word-based language identification with character n-gram backoff (Jauhiainen et al., 2016).

A word in the vocabulary of any language is scored by its log frequency in each language. An out-of-vocabulary
word is scored by the mean over its known n-grams, using the largest n that has a match.

A small model is hashed and sent to every task in full. For a large model, only the most frequent words are sent
and the rest are looked up with a join. In both cases, a feature stores gains only for the languages it occurs in.
"""

from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    lit,
    lower,
    monotonically_increasing_id,
    regexp_extract_all,
    sha2,
    size,
    unhex,
    xxhash64,
)

from kindred.llm.arrays import (
    RollingHash,
    code_points,
    sizes_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    run_offsets,
    to_list_array,
    to_strings,
)
from kindred.llm.rows import pack_rows, unpack_rows, with_computed_columns
from kindred.llm.words import LETTER_RUN_PATTERN, split_letter_runs
from kindred.plans.layout import repartition_by_key
from kindred.plans.scratch import ScratchScope, measured
from kindred.plans.skew import HotKeys, salted_join
from kindred.sources.tables import create_small_dataframe

UNDETERMINED = "und"
# Sentinel n-gram length that marks whole-word features.
WHOLE_WORD = 0
# Smoothing: a feature unseen in a language is assumed to be this many times rarer than the rarest known feature.
UNSEEN_PENALTY = 10
MAX_LANGUAGES = 500
# Maximum number of (feature, language) entries sent to every task.
HELD_ENTRIES = 500_000
# Features are short strings, so each chunk holds many rows.
FEATURE_CHUNK_BYTES = 1 << 22

_PREDICTION_SCHEMA = "lang_pred STRING, score DOUBLE"


class FeatureTable(NamedTuple):
    """Sparse lookup from feature hash to ``languages`` and ``gains`` (log frequency above the unseen baseline)."""

    features: pd.Index
    offsets: np.ndarray
    languages: np.ndarray
    gains: np.ndarray

    @classmethod
    def of(cls, entries: pa.Table) -> "FeatureTable":
        """Build the lookup from a table with ``hash``, ``language`` and ``gain`` columns."""
        hashes = entries["hash"].to_numpy().view(np.uint64)
        order = np.argsort(hashes)
        offsets = run_offsets(hashes[order])
        features = pd.Index(hashes[order[offsets[:-1]]])
        return cls(
            features,
            offsets,
            entries["language"].to_numpy()[order],
            entries["gain"].to_numpy()[order],
        )

    def add_means(
        self, scores: np.ndarray, words: np.ndarray, features: np.ndarray
    ) -> np.ndarray:
        """Add each word's mean gain over its known features to ``scores`` in place; return a mask of matched words."""
        feature_idx = self.features.get_indexer(features)
        words = words[feature_idx >= 0]
        feature_idx = feature_idx[feature_idx >= 0]
        n_known = np.bincount(words, minlength=scores.shape[1])
        sizes = self.offsets[feature_idx + 1] - self.offsets[feature_idx]
        entry_idx = concat_ranges(self.offsets[feature_idx], sizes)
        words = np.repeat(words, sizes)
        flat_idx = self.languages[entry_idx].astype(np.int64) * scores.shape[1] + words
        scores += np.bincount(
            flat_idx, self.gains[entry_idx] / n_known[words], scores.size
        ).reshape(scores.shape)
        return n_known > 0


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model: ``languages`` in code point order, and feature ``tables`` for words, then 1- to n-grams.

    A large model holds only its common words in ``tables``. All other features are in the ``rare`` DataFrame,
    with columns ``n``, ``feature`` and ``gains`` (an array of ``language`` and ``gain`` structs).
    """

    languages: tuple[str, ...]
    tables: tuple[FeatureTable, ...]
    rare: DataFrame | None = None

    def word_scores(
        self, hashes: RollingHash, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Return a (language, word) score matrix. A word with no known features, even unigrams, scores all zeros."""
        scores = np.zeros((len(self.languages), len(starts)))
        is_known = self.tables[WHOLE_WORD].add_means(
            scores, np.arange(len(starts)), hashes.of(starts, ends)
        )
        for n in range(len(self.tables) - 1, 0, -1):
            unknown_idx = np.flatnonzero(~is_known)
            # N-grams include the word's leading and trailing spaces.
            ngram_counts = np.maximum(
                ends[unknown_idx] - starts[unknown_idx] + 3 - n, 0
            )
            ngram_starts = concat_ranges(starts[unknown_idx] - 1, ngram_counts)
            is_known |= self.tables[n].add_means(
                scores,
                np.repeat(unknown_idx, ngram_counts),
                hashes.of(ngram_starts, ngram_starts + n),
            )
        return scores

    def __call__(self, texts: pa.Array) -> dict[str, np.ndarray | list]:
        if self.rare is not None:
            raise ValueError(
                "part of this model is on the cluster; apply it with identify_language"
            )
        n_texts = len(texts)
        if not self.languages:
            return {"lang_pred": [UNDETERMINED] * n_texts, "score": np.zeros(n_texts)}
        runs = split_letter_runs(texts)
        word_ids, unique_hashes = pd.factorize(runs.hashes.of(runs.starts, runs.ends))
        occurrence_idx = np.zeros(len(unique_hashes), np.int64)
        occurrence_idx[word_ids] = np.arange(len(word_ids))
        scores = self.word_scores(
            runs.hashes, runs.starts[occurrence_idx], runs.ends[occurrence_idx]
        )

        text_idx = offsets_to_row_indices(runs.offsets)
        n_words = np.diff(runs.offsets)
        totals = np.array(
            [
                np.bincount(text_idx, lang_scores[word_ids], n_texts)
                for lang_scores in scores
            ]
        )
        return _predict_from_totals(
            self.languages,
            totals,
            np.bincount(text_idx, scores.any(axis=0)[word_ids], n_texts),
            n_words,
        )

    def common_part(self, texts: pa.Array) -> dict[str, np.ndarray | pa.Array]:
        """Score each text on its common words, and return its other words (``rest``) with counts (``repeats``)."""
        runs = split_letter_runs(texts)
        n_texts = len(texts)
        text_idx = offsets_to_row_indices(runs.offsets)
        word_ids, unique_hashes = pd.factorize(runs.hashes.of(runs.starts, runs.ends))
        scores = np.zeros((len(self.languages), len(unique_hashes)))
        is_common = self.tables[WHOLE_WORD].add_means(
            scores, np.arange(len(unique_hashes)), unique_hashes
        )[word_ids]
        totals = np.column_stack(
            [
                np.bincount(text_idx, lang_scores[word_ids], n_texts)
                for lang_scores in scores
            ]
        ).astype(float)
        scored_text_idx, lang_idx = np.nonzero(totals)

        rare_idx = np.flatnonzero(~is_common)
        _, first_idx, rare_counts = np.unique(
            (text_idx * len(unique_hashes) + word_ids)[rare_idx],
            return_index=True,
            return_counts=True,
        )
        rare_idx = rare_idx[first_idx]
        joined_text = f" {' '.join(text.lower() for text in to_strings(texts))} "
        rare_words = [
            joined_text[start:end]
            for start, end in zip(
                runs.starts[rare_idx].tolist(), runs.ends[rare_idx].tolist()
            )
        ]
        gain_offsets, rare_offsets = (
            sizes_to_offsets(np.bincount(rows, minlength=n_texts))
            for rows in (scored_text_idx, text_idx[rare_idx])
        )
        return {
            "n_words": np.diff(runs.offsets),
            "n_common": np.bincount(text_idx[is_common], minlength=n_texts),
            "languages": to_list_array(lang_idx.astype(np.int32), gain_offsets),
            "gains": to_list_array(totals[scored_text_idx, lang_idx], gain_offsets),
            "rest": to_list_array(pa.array(rare_words, pa.string()), rare_offsets),
            "repeats": to_list_array(rare_counts.astype(np.int32), rare_offsets),
        }


def fit_language_model(
    docs: DataFrame,
    lang_col: str = "lang",
    *,
    max_gram: int = 4,
    min_frequency: float = 0.0,
    text_col: str = "text",
) -> LanguageModel:
    """Fit a model from word and n-gram counts over all of ``docs``, skipping rows with a null language or text.

    By default, every feature is kept regardless of frequency or length. ``min_frequency`` sets the minimum relative
    frequency among a language's words, or among its n-grams of the same length. Part of a large model is stored as
    a table in the shared scratch directory, which lives as long as the enclosing :class:`ScratchScope`, if any.
    """
    spark = docs.sparkSession
    words = docs.where(col(lang_col).isNotNull()).select(
        col(lang_col).cast("string").alias("lang"),
        explode(regexp_extract_all(lower(text_col), lit(LETTER_RUN_PATTERN), 0)).alias(
            "feature"
        ),
    )
    with ScratchScope(spark) as scope:
        vocabulary = measured(words.groupBy("lang", "feature").count())
        counts = vocabulary.withColumn("n", lit(WHOLE_WORD)).unionByName(
            measured(_count_ngrams(vocabulary, max_gram))
        )
        totals = (
            counts.groupBy("lang", "n")
            .sum("count")
            .take((MAX_LANGUAGES + 1) * (max_gram + 1))
        )
        languages = sorted({row.lang for row in totals})
        if len(languages) > MAX_LANGUAGES:
            raise ValueError(f"a model may have at most {MAX_LANGUAGES} languages")
        min_freq_by_n = {
            n: min_frequency or 1 / total
            for _, n, total in sorted(totals, key=lambda row: row[2])
        }
        lang_stats = [
            (lang, n, languages.index(lang), total, UNSEEN_PENALTY / min_freq_by_n[n])
            for lang, n, total in totals
        ]
        lang_stats = create_small_dataframe(
            spark,
            lang_stats,
            "lang STRING, n INT, language INT, total BIGINT, scale DOUBLE",
        )
        entries = (
            counts.join(broadcast(lang_stats), ["lang", "n"])
            .where(f"count >= {min_frequency!r}D * total")
            .selectExpr(
                "n",
                "feature",
                "language",
                "count / total AS frequency",
                "ln(count / total * scale) AS gain",
            )
        )
        rare_features = None
        if entries.count() > HELD_ENTRIES:
            # Bucket log2 frequency in steps of 1/8 to keep rarity low-cardinality. It is null for n-grams.
            rarity = expr(
                f"IF(n = {WHOLE_WORD}, int(-8 * log2(max(frequency))), NULL) AS rarity"
            )
            features = scope.keep(
                entries.groupBy("n", "feature").agg(rarity, _collect_gains())
            )
            is_common = f"(rarity <= {_rarity_cutoff(features)}) IS TRUE"
            rare_features = features.where(f"NOT {is_common}").drop("rarity")
            entries = features.where(is_common).selectExpr(
                "n", "feature", "inline(gains)"
            )
        hashed = with_computed_columns(
            entries,
            _hash_features,
            [col("feature")],
            "hash BIGINT",
            FEATURE_CHUNK_BYTES,
        )
        entries = hashed.select("n", "hash", "language", "gain").toArrow()
    tables = (
        FeatureTable.of(entries.filter(pc.field("n") == n)) for n in range(max_gram + 1)
    )
    return LanguageModel(tuple(languages), tuple(tables), rare_features)


def identify_language(
    docs: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Add each document's predicted language, ``lang_pred``, and a confidence ``score`` between 0 and 1.

    The score is the top language's normalized probability times the fraction of words with a known feature.
    Ties are broken by code point order. Null texts, texts without letters and all texts scored by a model with
    no languages get ``und`` and 0. Texts are never truncated, duplicate rows are preserved, empty input gives
    empty output, and existing columns with the same name as an output column are overwritten.

    A small model needs no shuffle. A large model scans ``docs`` twice and shuffles the rare words and the rows.
    """
    if model.rare is None:
        return with_computed_columns(docs, model, [col(text_col)], _PREDICTION_SCHEMA)
    predictions = _predict_with_join(docs, model, text_col)
    rows = pack_rows(docs, digest=_text_digest(text_col))
    hot_keys = HotKeys.from_counts(predictions, ["digest"], "copies")
    return unpack_rows(
        salted_join(rows, predictions, ["digest"], hot_keys, "left"),
        "lang_pred",
        "score",
    )


def filter_by_language_score(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    text_col: str = "text",
) -> DataFrame:
    """Return, unchanged, the rows that :func:`identify_language` assigns a language scoring at least ``min_score``.

    Only the digests of rejected texts are joined back, which avoids shuffling the rows when few are rejected.
    """
    is_accepted = (col("lang_pred") != UNDETERMINED) & (col("score") >= min_score)
    if model.rare is None:
        return (
            identify_language(pack_rows(docs), model, f"row.`{text_col}`")
            .where(is_accepted)
            .select("row.*")
        )
    rejected = measured(_predict_with_join(docs, model, text_col).where(~is_accepted))
    rows = pack_rows(docs, digest=_text_digest(text_col))
    hot_keys = HotKeys.from_counts(rejected, ["digest"], "copies")
    return salted_join(rows, rejected, ["digest"], hot_keys, "left_anti").select(
        "row.*"
    )


def _predict_from_totals(
    languages: tuple[str, ...],
    totals: np.ndarray,
    n_known: np.ndarray,
    n_words: np.ndarray,
) -> dict:
    """Compute ``lang_pred`` and ``score`` from ``totals``, a (language, text) matrix of summed gains."""
    # Words in a text are highly correlated, so scale the evidence to grow with the square root of the word count.
    softmax_denom = np.exp(
        (totals - totals.max(axis=0)) / np.sqrt(np.maximum(n_words, 1))
    ).sum(axis=0)
    best_idx = np.where(n_words > 0, totals.argmax(axis=0), len(languages))
    known_fraction = n_known / np.maximum(n_words, 1)
    return {
        "lang_pred": pa.array([*languages, UNDETERMINED]).take(best_idx),
        "score": known_fraction / softmax_denom,
    }


def _text_digest(text_col: str) -> Column:
    return unhex(sha2(coalesce(col(text_col).cast("binary"), lit(b"")), 256))


def _collect_gains() -> Column:
    return expr("collect_list(struct(language, gain)) AS gains")


def _hash_features(features: pa.Array) -> dict[str, np.ndarray]:
    strings = to_strings(features)
    offsets = sizes_to_offsets(
        np.array([len(feature) for feature in strings], np.int64)
    )
    return {
        "hash": RollingHash(code_points("".join(strings)))
        .of(offsets[:-1], offsets[1:])
        .view(np.int64)
    }


def _rarity_cutoff(features: DataFrame) -> int:
    """Return the highest rarity such that all words up to it fit within ``HELD_ENTRIES``, or -1 if there is none."""
    histogram = sorted(
        features.where("rarity IS NOT NULL")
        .groupBy("rarity")
        .agg(F.sum(size("gains")))
        .collect()
    )
    running_totals = accumulate(n_entries for _, n_entries in histogram)
    return max(
        (
            rarity
            for (rarity, _), total in zip(histogram, running_totals)
            if total <= HELD_ENTRIES
        ),
        default=-1,
    )


def _predict_with_join(
    docs: DataFrame, model: LanguageModel, text_col: str
) -> DataFrame:
    """Return ``(digest, copies, lang_pred, score)`` per distinct text, combining common-word and rare-word gains."""
    languages = model.languages
    local_model = LanguageModel(model.languages, model.tables)

    def predict_batch(gains: pa.Array, n_known: pa.Array, n_words: pa.Array) -> dict:
        totals, (lang_idx, values) = (
            np.zeros((len(languages), len(gains))),
            gains.flatten().flatten(),
        )
        totals[lang_idx.to_numpy(), pc.list_parent_indices(gains).to_numpy()] = (
            values.to_numpy()
        )
        return _predict_from_totals(
            languages, totals, n_known.to_numpy(), n_words.to_numpy()
        )

    schema = """n_words BIGINT, n_common BIGINT, languages ARRAY<INT>, gains ARRAY<DOUBLE>,
                rest ARRAY<STRING>, repeats ARRAY<INT>"""
    with ScratchScope(docs.sparkSession) as scope:
        texts = docs.select(
            _text_digest(text_col).alias("digest"), col(text_col).alias("text")
        )
        partial_scores = with_computed_columns(
            texts, local_model.common_part, [col("text")], schema
        ).drop("text")
        partial_scores = measured(
            partial_scores.withColumn("serial", monotonically_increasing_id())
        )

        doc_words = partial_scores.selectExpr(
            "serial", "inline(arrays_zip(rest, repeats)) AS (word, repeats)"
        )
        matched_words = salted_join(
            doc_words,
            _rare_word_gains(doc_words, model),
            ["word"],
            HotKeys.find(doc_words, ["word"]),
        )
        rare_gains = matched_words.selectExpr(
            "serial", "repeats", "posexplode(gains) AS (place, entry)"
        ).selectExpr(
            "serial",
            "entry.language",
            "entry.gain * repeats AS gain",
            "IF(place = 0, repeats, 0) AS n_rare",
        )
        common_gains = partial_scores.selectExpr(
            "serial",
            "inline(arrays_zip(languages, gains)) AS (language, gain)",
            "0 AS n_rare",
        )
        n_rare = expr("sum(n_rare) AS n_rare")
        # Round away floating-point differences caused by Spark's nondeterministic summation order.
        gain_sums = (
            rare_gains.unionByName(common_gains)
            .groupBy("serial", "language")
            .agg(expr("round(sum(gain), 6) AS gain"), n_rare)
        )
        totals = partial_scores.drop("gains").join(
            gain_sums.groupBy("serial").agg(_collect_gains(), n_rare), "serial", "left"
        )

        inputs = [
            expr("coalesce(gains, array())"),
            expr("n_common + coalesce(n_rare, 0)"),
            col("n_words"),
        ]
        prediction = expr("min(struct(lang_pred, score)) AS verdict")
        by_digest = with_computed_columns(
            totals, predict_batch, inputs, _PREDICTION_SCHEMA
        ).groupBy("digest")
        return scope.keep(
            by_digest.agg(expr("count(*) AS copies"), prediction).select(
                "digest", "copies", "verdict.*"
            )
        )


def _rare_word_gains(doc_words: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``(word, gains)`` for the model's rare words and for unseen ``doc_words`` that have a known n-gram."""

    def get_rare_features(n: int) -> DataFrame:
        return model.rare.where(f"n = {n}").drop("n")

    word_gains = get_rare_features(WHOLE_WORD).withColumnRenamed("feature", "word")
    unseen = measured(
        doc_words.select("word").distinct().join(word_gains, "word", "left_anti")
    )
    n_known = expr("sum(n_known) AS n_known")
    for n in range(len(model.tables) - 1, 0, -1):
        if unseen.isEmpty():
            break
        ngram_pattern = lit(rf"(?=([\p{{L}}\p{{M}} ]{{{n}}}))")
        ngram = explode(
            regexp_extract_all(expr("concat(' ', word, ' ')"), ngram_pattern)
        )
        # Key the n-gram rows by the word's hash, since a word can be as long as an entire text.
        words = unseen.withColumn("name", xxhash64("word"))
        ngrams = words.select("name", ngram.alias("feature"))
        gain_sums = (
            salted_join(
                ngrams,
                get_rare_features(n),
                ["feature"],
                HotKeys.find(ngrams, ["feature"]),
            )
            .selectExpr("name", "posexplode(gains) AS (place, entry)")
            .selectExpr("name", "entry.*", "int(place = 0) AS n_known")
            .groupBy("name", "language")
            .agg(expr("sum(gain) AS gain"), n_known)
            .groupBy("name")
            .agg(_collect_gains(), n_known)
        )
        mean_expr = "transform(gains, entry -> struct(entry.language AS language, entry.gain / n_known AS gain)) AS gains"
        mean_gains = measured(
            words.join(gain_sums, "name", "left").selectExpr("word", mean_expr)
        )
        word_gains = word_gains.unionByName(mean_gains.dropna())
        unseen = mean_gains.where("gains IS NULL").select("word")
    return word_gains


def _count_ngrams(vocabulary: DataFrame, max_gram: int) -> DataFrame:
    """Count the n-grams of the space-padded vocabulary words, excluding the uninformative single-space unigram."""
    # A lookahead extracts the longest n-gram at every position in one pass. The shorter n-grams are its prefixes.
    longest_ngram = f"explode(regexp_extract_all(concat(' ', feature, ' '), '(?=(.{{1,{max_gram}}}))')) AS longest"
    total_count = expr("sum(count) AS count")
    return (
        repartition_by_key(vocabulary, "feature")
        .selectExpr("lang", "count", longest_ngram)
        .groupBy("lang", "longest")
        .agg(total_count)
        .selectExpr("*", "explode(sequence(1, length(longest))) AS n")
        .groupBy("lang", "n", expr("left(longest, n) AS feature"))
        .agg(total_count)
        .where("feature != ' '")
    )
