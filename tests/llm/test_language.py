"""Test language identification against a brute-force reference and on held-out documents."""

import math
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from kindred.llm import language, queries
from kindred.llm.language import (
    fit_language_model,
    identify_language,
    filter_by_language_score,
)
from kindred.sources.tables import create_small_dataframe
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    count_by_row,
    with_clashing_columns,
    make_documents,
    make_numbered_documents,
    generate_text,
    write_data_folder,
)

ALPHABETS = {"aa": "abcdeé", "bb": "cdefgh", "cc": "aghijж"}
TRAINING_ROWS = [
    (generate_text(lang, 600, letters), lang) for lang, letters in ALPHABETS.items()
]
MIN_FREQUENCY = 1e-3


def make_labelled_texts(spark, rows):
    return create_small_dataframe(spark, rows, "text STRING, lang STRING")


@pytest.fixture(scope="module")
def model(spark):
    docs = with_clashing_columns(
        make_labelled_texts(
            spark, [*TRAINING_ROWS, (None, "aa"), ("zzz zzz", None), ("123", "dd")]
        )
    )
    return fit_language_model(docs, min_frequency=MIN_FREQUENCY)


def features(word, n):
    padded = f" {word} "
    return (
        [
            padded[i : i + n]
            for i in range(len(padded) - n + 1)
            if padded[i : i + n] != " "
        ]
        if n
        else [word]
    )


def brute_force_totals(text):
    weights = defaultdict(lambda: np.zeros(len(TRAINING_ROWS)))
    for lang_index, (training_text, _) in enumerate(TRAINING_ROWS):
        for n in range(5):
            counts = Counter(
                feature
                for word in training_text.split()
                for feature in features(word, n)
            )
            for feature, count in counts.items():
                if (frequency := count / counts.total()) >= MIN_FREQUENCY:
                    weights[n, feature][lang_index] = math.log(
                        frequency / (MIN_FREQUENCY / 10)
                    )
    totals = np.zeros(len(TRAINING_ROWS))
    for word in text.split():
        backoff_levels = (
            [weights[n, ngram] for ngram in features(word, n) if (n, ngram) in weights]
            for n in (0, 4, 3, 2, 1)
        )
        totals += np.mean(next(filter(None, backoff_levels)), axis=0)
    return totals


def test_scores_known_words_directly_and_backs_off_to_longest_known_ngrams(model):
    texts = [
        generate_text(seed, 3, "abcdeéfghijж")
        + " "
        + TRAINING_ROWS[seed % 3][0].split()[seed]
        for seed in range(12)
    ]
    predictions = model(pa.array([text.upper().replace(" ", ", ") for text in texts]))
    totals = np.array([brute_force_totals(text) for text in texts])
    assert predictions["lang_pred"].to_pylist() == [
        list(ALPHABETS)[lang_index] for lang_index in totals.argmax(axis=1)
    ]
    assert predictions["score"] == pytest.approx(
        np.exp(totals.max(axis=1) / 2) / np.exp(totals / 2).sum(axis=1)
    )


def test_texts_without_letters_are_undetermined_and_out_of_vocabulary_texts_score_zero(
    model,
):
    predictions = model(pa.array([None, "", "12 !", " \u0301", "漢字", "zzz"]))
    assert predictions["lang_pred"].to_pylist() == ["und"] * 4 + ["aa"] * 2
    assert predictions["score"].tolist() == [0] * 6


def test_prediction_uses_full_text(model):
    text = (
        generate_text(0, 2000, ALPHABETS["aa"])
        + " "
        + generate_text(1, 9000, ALPHABETS["cc"])
    )
    assert model(pa.array([text]))["lang_pred"].to_pylist() == ["cc"]


def test_ties_are_broken_alphabetically(spark):
    predictions = fit_language_model(
        make_labelled_texts(spark, [("same", "b"), ("same", "a")])
    )(pa.array(["same"]))
    assert (predictions["lang_pred"].to_pylist(), predictions["score"].tolist()) == (
        ["a"],
        [0.5],
    )


def brute_force_predictions(training_rows, texts):
    """Yield ``(lang_pred, score)`` for each text using an unpruned model."""
    weights = defaultdict(lambda: np.zeros(len(training_rows)))
    for n in range(5):
        counts = [
            Counter(ngram for word in text.split() for ngram in features(word, n))
            for text, _ in training_rows
        ]
        for lang_index, lang_counts in enumerate(counts):
            scale = 10 * max(other.total() for other in counts) / lang_counts.total()
            for feature, count in lang_counts.items():
                weights[n, feature][lang_index] = math.log(count * scale)
    for text in texts:
        words = re.findall(r"[^\W\d_]+", text.lower())
        totals = np.zeros(len(training_rows))
        n_matched = 0
        for word in words:
            backoff_levels = (
                [
                    weights[n, ngram]
                    for ngram in features(word, n)
                    if (n, ngram) in weights
                ]
                for n in (0, 4, 3, 2, 1)
            )
            if matched_weights := next(filter(None, backoff_levels), None):
                totals = totals + np.mean(matched_weights, axis=0)
                n_matched = n_matched + 1
        probability = 1 / np.exp((totals - totals.max()) / math.sqrt(len(words))).sum()
        yield training_rows[totals.argmax()][1], probability * n_matched / len(words)


@pytest.mark.parametrize("held_entries", [language.HELD_ENTRIES, 100])
def test_in_memory_and_join_paths_use_full_vocabulary_and_match_brute_force(
    spark, monkeypatch, held_entries
):
    monkeypatch.setattr(language, "HELD_ENTRIES", held_entries)
    # Based on its n-grams alone, the long word would be classified as the second language.
    long_word = "fgh" * 30
    training_rows = [(f"{TRAINING_ROWS[0][0]} {long_word}", "aa"), *TRAINING_ROWS[1:]]
    texts = [
        long_word,
        *(
            f"{generate_text(seed, 2, 'abcdeéfghijжz')}, Ab " * (1 + seed % 2)
            for seed in range(40)
        ),
    ]
    model = fit_language_model(make_labelled_texts(spark, training_rows))
    assert 0 < sum(len(table.gains) for table in model.tables) <= held_entries

    predictions = (
        identify_language(make_numbered_documents(spark, texts), model)
        .orderBy("doc_id")
        .collect()
    )
    languages, scores = zip(*brute_force_predictions(training_rows, texts))
    assert (
        tuple(row.lang_pred for row in predictions) == languages
        and languages[0] == "aa"
    )
    assert [row.score for row in predictions] == pytest.approx(scores, abs=1e-6)
    filtered_df = filter_by_language_score(
        make_numbered_documents(spark, texts), model, min_score=0.9
    )
    assert {row.doc_id for row in filtered_df.collect()} == {
        doc_id for doc_id, score in enumerate(scores) if score >= 0.9
    }


def test_word_seen_once_in_high_resource_language_is_not_pruned(spark):
    # Based on its n-grams alone, "xyzw" would be classified as the second language.
    docs = make_labelled_texts(
        spark, [("abc " * 150_000 + "xyzw", "aa"), ("xyzwx wxyzw", "bb")]
    )
    assert (
        identify_language(
            make_numbered_documents(spark, ["xyzw"]), fit_language_model(docs)
        )
        .first()
        .lang_pred
        == "aa"
    )


def test_join_fallback_for_large_model_matches_in_memory_model(spark, monkeypatch):
    imbalanced_rows = [
        (f"{text} {text[:300]}" + " cd" * (1 + i), lang)
        for i, (text, lang) in enumerate(TRAINING_ROWS)
    ]
    training_df = make_labelled_texts(spark, imbalanced_rows)
    texts = [
        f"{generate_text(seed, 3, 'abcdeéfghijжz')}, CD {TRAINING_ROWS[seed % 3][0].split()[5 * seed]}"
        for seed in range(30)
    ]
    docs = with_clashing_columns(
        make_documents(
            spark,
            [
                *EDGE_CASE_ROWS,
                *enumerate([*texts, texts[0], "漢字", "zaz a", "İ cd"], 100),
            ],
        )
    )
    in_memory_model = fit_language_model(training_df)
    monkeypatch.setattr(language, "HELD_ENTRIES", 300)
    join_model = fit_language_model(training_df)
    assert in_memory_model.rare is None and join_model.rare is not None

    predictions = identify_language(docs, join_model).collect()
    expected = in_memory_model(pa.array([row.text for row in predictions]))
    assert Counter((row.doc_id, row.text) for row in predictions) == Counter(
        map(tuple, docs["doc_id", "text"].collect())
    )
    assert [row.lang_pred for row in predictions] == expected["lang_pred"].to_pylist()
    assert [row.score for row in predictions] == pytest.approx(
        expected["score"], abs=1e-6
    )


def test_handles_edge_case_rows_and_clashing_columns(spark, model):
    predictions = identify_language(
        with_clashing_columns(make_documents(spark, EDGE_CASE_ROWS)), model
    )
    expected = [
        (doc_id, "extra", not any(map(str.isalpha, text or "")), True)
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert count_by_row(
        predictions.selectExpr(
            "doc_id", "row", "lang_pred = 'und'", "score BETWEEN 0 AND 1"
        )
    ) == count_by_row(expected)


def test_filter_returns_matching_rows_unchanged(spark, model):
    docs = with_clashing_columns(
        make_numbered_documents(
            spark, [generate_text(5, 30, ALPHABETS["bb"]), "漢字", None]
        )
    )
    assert (
        filter_by_language_score(docs, model).collect()
        == docs.filter("doc_id = 0").collect()
    )


def test_accuracy_on_held_out_documents(spark, folder, corpus):
    predictions = queries.language_predictions(spark, folder).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        for row in predictions
    )
    assert (
        np.mean(
            [
                row.lang_pred == corpus[row.doc_id]["lang"]
                for row in predictions
                if row.held_out
            ]
        )
        >= 0.99
    )


def test_predictions_are_independent_of_held_out_labels(
    spark, folder, corpus, tmp_path
):
    held_out_ids = {
        doc_id for doc_id in corpus if zlib.crc32(str(doc_id).encode()) % 4 == 2
    }
    docs = [
        (
            doc_id,
            doc["text"],
            "xx" if doc_id in held_out_ids else doc["lang"],
            None,
            None,
        )
        for doc_id, doc in corpus.items()
    ]
    altered_folder = write_data_folder(spark, tmp_path, documents=docs)
    assert count_by_row(
        queries.language_predictions(spark, altered_folder)
    ) == count_by_row(queries.language_predictions(spark, folder))
