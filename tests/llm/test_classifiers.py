"""Test the quality and toxicity classifiers for held-out accuracy and data leakage."""

import math
import random
import re
import zlib
from dataclasses import replace
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
import zstandard

from kindred.llm import compression_classifier, queries, toxicity
from kindred.llm.arrays import HASH_BASE
from kindred.llm.compression_classifier import fit_compression_classifier, score_quality
from kindred.llm.examples import sample_labelled_examples
from kindred.llm.toxicity import (
    FactorizationMachine,
    fit_toxicity_model,
    score_toxicity,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    count_by_row,
    with_clashing_columns,
    make_documents,
    labels,
    make_numbered_documents,
    generate_text,
    write_data_folder,
)
from tests.support import data_folder

parametrize_classifiers = pytest.mark.parametrize(
    ("fit", "score"),
    [(fit_compression_classifier, score_quality), (fit_toxicity_model, score_toxicity)],
)
parametrize_reports = pytest.mark.parametrize(
    ("report", "label", "folds", "fold"),
    [
        (queries.quality_scores, "quality", 5, 0),
        (queries.toxicity_scores, "toxic", 3, 1),
    ],
)


def in_fold(doc_id, folds, fold):
    return zlib.crc32(str(doc_id).encode()) % folds == fold


@parametrize_reports
def test_accuracy_on_held_out_documents(spark, report, label, folds, fold):
    folder = data_folder("sf0.1")
    scored = (
        report(spark, folder)
        .join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id")
        .toPandas()
    )
    assert scored.held_out.tolist() == [
        in_fold(doc_id, folds, fold) for doc_id in scored.doc_id
    ]
    held_out = scored[scored.held_out]
    is_correct = held_out.predicted == held_out[label]
    assert is_correct.mean() >= 0.97
    assert is_correct.groupby(held_out[label]).mean().min() >= 0.8
    assert np.square(held_out.score - held_out[label]).mean() < 0.02


@parametrize_reports
def test_scores_are_independent_of_held_out_labels_metadata_and_row_order(
    spark, folder, corpus, tmp_path, report, label, folds, fold
):
    flipped_labels = [
        (doc_id, *[doc[label] ^ in_fold(doc_id, folds, fold)] * 2)
        for doc_id, doc in corpus.items()
        if label in doc
    ]
    docs = [
        (doc_id, doc["text"], None, None, None)
        for doc_id, doc in reversed(corpus.items())
    ]
    altered_folder = write_data_folder(
        spark, tmp_path, documents=docs, labels=flipped_labels
    )
    assert count_by_row(report(spark, altered_folder)) == count_by_row(
        report(spark, folder)
    )


@parametrize_classifiers
def test_handles_edge_case_rows_and_clashing_columns(spark, fit, score):
    docs = with_clashing_columns(make_documents(spark, EDGE_CASE_ROWS))
    model = fit(
        docs,
        with_clashing_columns(
            labels(spark, [(doc_id, doc_id % 2) for doc_id in range(9)], "mark")
        ),
        "mark",
    )
    scored = score(docs, model).select("doc_id", "text", "row", "score").collect()
    assert count_by_row([row[:3] for row in scored]) == count_by_row(
        [(*row, "extra") for row in EDGE_CASE_ROWS]
    )
    assert all(0 <= row.score <= 1 for row in scored)
    assert len({row.score for row in scored if not row.text}) == 1


@parametrize_classifiers
def test_scores_default_to_one_half_without_labels(spark, fit, score):
    docs = make_numbered_documents(spark, ["some text", None])
    assert [
        row.score
        for row in score(docs, fit(docs, labels(spark, [], "mark"), "mark")).collect()
    ] == [0.5, 0.5]


def test_sampling_drops_invalid_labels_and_deduplicates(spark):
    docs = make_documents(
        spark, [*enumerate(["a", "a", "b", "c", "d", None, "e"]), (7, "f"), (7, "g")]
    )
    label_rows = [
        (0, 1),
        (0, 1),
        (1, 0),
        (2, 0),
        (2, 1),
        (3, None),
        (4, 7),
        (5, 0),
        (None, 1),
        (7, 1),
        (9, 1),
    ]

    def collect_examples(limit):
        sampled = sample_labelled_examples(
            docs, labels(spark, label_rows, "mark"), "mark", limit, "doc_id", "text"
        )
        return sorted(map(tuple, sampled.drop("lot").collect()))

    assert collect_examples(9) in (
        [("", False), ("a", True), (text, True)] for text in "fg"
    )
    assert len(collect_examples(1)) <= 1


def test_compression_score_uses_full_text(spark):
    def make_text(seed, is_good, n_words=200):
        return generate_text(seed, n_words, "etaoinsr" if is_good else "0123#$%&")

    docs = make_numbered_documents(
        spark, [make_text(seed, seed % 2) for seed in range(90)]
    )
    model = fit_compression_classifier(
        docs, labels(spark, [(seed, seed % 2) for seed in range(90)], "quality")
    )
    mixed_texts = [
        make_text(100, True, n_good) + " " + make_text(101, False, 20_000 - n_good)
        for n_good in (0, 4000, 16_000, 20_000)
    ]
    scores = model(pa.array(mixed_texts))["score"]
    assert scores.tolist() == sorted(scores)
    assert scores[1] < 0.3 < 0.7 < scores[2]


def test_dictionary_training_includes_end_of_long_examples(spark, monkeypatch):
    monkeypatch.setattr(compression_classifier, "SHARD_BYTES", 30_000)
    suffixes = [generate_text("bad", 40), generate_text("good", 40)]
    docs = make_numbered_documents(
        spark,
        [f"{generate_text(seed, 1500)} {suffixes[seed % 2]}" for seed in range(90)],
    )
    labels_df = labels(spark, [(seed, seed % 2) for seed in range(90)], "quality")
    bad_margin, good_margin = fit_compression_classifier(
        docs, labels_df, dictionary_bytes=4096
    ).margins(pa.array(suffixes))
    assert bad_margin < -0.2 and good_margin > 0.2


def test_margins_and_calibration_match_reference(spark):
    texts = [
        generate_text(seed, 30 * seed, "etaoinsr" if seed % 2 else "etao#$%&")
        for seed in range(60)
    ]
    label_rows = [(seed, int(seed % 2 or seed % 10 == 0)) for seed in range(60)]
    docs = make_numbered_documents(spark, texts)
    labels_df = labels(spark, label_rows, "quality")
    model = fit_compression_classifier(docs, labels_df)

    def reference_margin(text):
        data = text.encode()
        n_windows = math.ceil(len(text) / 1024)
        windows = [
            data[i * len(data) // n_windows : (i + 1) * len(data) // n_windows]
            for i in range(n_windows)
        ]
        dictionaries = map(zstandard.ZstdCompressionDict, (model.good, model.bad))
        good_compressor, bad_compressor = (
            zstandard.ZstdCompressor(3, dictionary, write_dict_id=False)
            for dictionary in dictionaries
        )
        return sum(
            len(bad_compressor.compress(window)) - len(good_compressor.compress(window))
            for window in windows
        ) / max(1, len(data))

    def adjusted_margin(text):
        return (
            (reference_margin(text) - model.typical_margin)
            * len(text)
            / (len(text) + 256)
        )

    def reference_score(text):
        return 1 / (
            1 + math.exp(-model.slope * adjusted_margin(text) - model.intercept)
        )

    for row in score_quality(docs, model).collect():
        assert (row.margin, row.score) == pytest.approx(
            (reference_margin(row.text), reference_score(row.text))
        )
    # At the optimum, the log-loss gradient on the calibration set cancels the gradient of the L2 penalty.
    examples = (
        sample_labelled_examples(docs, labels_df, "quality", 60, "doc_id", "text")
        .where("pmod(lot, 3) = 0")
        .collect()
    )
    margins, residuals = np.array(
        [
            (adjusted_margin(row.text), row.label - reference_score(row.text))
            for row in examples
        ]
    ).T
    assert residuals.sum() == pytest.approx(0.01 * model.intercept, abs=1e-9)
    assert residuals @ margins == pytest.approx(
        0.01 * model.slope * margins.var(), abs=1e-9
    )


def test_factorization_machine_logits_and_gradient_match_reference():
    rng = np.random.default_rng(0)
    model = FactorizationMachine(pd.Index(range(5)), 2, rng.normal(size=(5, 4)), 0.3)
    inputs = rng.random((7, 5))
    is_toxic = rng.random(7) < 0.5
    pair_weights = np.triu(model.parameters[:, 1:] @ model.parameters[:, 1:].T, 1)
    assert model.logits(inputs) == pytest.approx(
        [0.3 + x @ model.parameters[:, 0] + x @ pair_weights @ x for x in inputs]
    )

    def loss(parameters):
        logits = replace(model, parameters=parameters).logits(inputs)
        return np.logaddexp(0, np.where(is_toxic, -logits, logits)).mean()

    deltas = 1e-6 * np.eye(20).reshape(20, 5, 4)
    numerical_gradient = [
        (loss(model.parameters + delta) - loss(model.parameters - delta)) / 2e-6
        for delta in deltas
    ]
    assert model.gradient(inputs, is_toxic)[0].ravel() == pytest.approx(
        numerical_gradient, abs=1e-6
    )


def test_toxicity_score_combines_term_weights_and_pairwise_interactions(spark):
    def hash_term(term):
        return (
            sum(ord(char) * HASH_BASE**power for power, char in enumerate(term, 1))
            % 2**64
            >> 33
        )

    # "blorp" is an insult made up for the test.
    vocab_hashes = [
        hash_term(term) for term in ("blorp ", "wuzz", "the ", "wuzzle", "a ")
    ]
    parameters = np.random.default_rng(0).normal(0, 0.5, (5 + 7, 3))
    model = FactorizationMachine(
        pd.Index(vocab_hashes, dtype=np.int32), 2, parameters, -0.4
    )

    def reference_score(text):
        words = re.findall(r"[^\W\d_]+", (text or "").lower())
        terms = [f"{word} " for word in words] + [
            word[:n] for word in words for n in (4, 6) if len(word) >= n
        ]
        feature_ids = {
            vocab_hashes.index(term) if term in vocab_hashes else 5 + term % 7
            for term in map(hash_term, terms)
        }
        norm_groups = [{0}, {1}, set(range(2, 5)), set(range(5, 12))]
        rows = [
            parameters[i] / math.sqrt(len(group & feature_ids))
            for group in norm_groups
            for i in group & feature_ids
        ]
        interactions = sum(a[1:] @ b[1:] for a, b in combinations(rows, 2))
        return 1 / (1 + math.exp(0.4 - sum(row[0] for row in rows) - interactions))

    texts = [
        None,
        "12",
        "The BLORP, the wuzzles!",
        "a blorpy wüzz",
        generate_text(0, 40) + " a blorp",
    ]
    for row in score_toxicity(make_numbered_documents(spark, texts), model).collect():
        assert row.score == pytest.approx(reference_score(row.text), abs=1e-9)


def test_interactions_detect_insult_group_pairs_that_linear_model_misses(
    spark, monkeypatch
):
    monkeypatch.setattr(toxicity, "SHARD_EXAMPLES", 1000)
    # The insults and the groups are made up for the test.
    insults = ["blorp", "snarf", "gribble"]
    groups = ["wuzzles", "quibs", "zonks"]
    rng = random.Random(0)
    patterns = [(insults, groups), (insults, insults), (groups, groups), (), (), ()]

    def make_text(seed):
        first, second = rng.sample(range(3), 2)
        return " ".join(
            [
                generate_text(seed, 40),
                *(words[i] for words, i in zip(patterns[seed % 6], (first, second))),
            ]
        )

    texts = [make_text(seed) for seed in range(3600)]
    is_toxic = np.arange(3600) % 6 == 0
    docs = make_numbered_documents(spark, texts)
    labels_df = labels(spark, enumerate(map(int, is_toxic[:3000])), "toxic")

    def accuracy(factors):
        scores = fit_toxicity_model(docs, labels_df, factors=factors)(
            pa.array(texts[3000:])
        )["score"]
        return ((scores >= 0.5) == is_toxic[3000:]).mean()

    assert accuracy(factors=8) > 0.99
    assert accuracy(factors=0) < 0.9


def test_interactions_include_terms_that_are_neither_predictive_nor_common(spark):
    # The insults and the groups are made up for the test. Each is toxic in exactly half of its texts.
    pairs = ["blorp wuzzles", "snarf quibs", "blorp quibs", "snarf wuzzles"]
    # Every text shares enough filler terms to exceed the limit on common terms.
    texts = [
        f"{generate_text('everywhere', 270)} {pairs[seed % 4]} {seed}"
        for seed in range(800)
    ]
    labels_df = labels(
        spark, [(seed, int(seed % 4 < 2)) for seed in range(800)], "toxic"
    )
    scores = fit_toxicity_model(make_numbered_documents(spark, texts), labels_df)(
        pa.array(texts[:4])
    )["score"]
    assert max(scores[2:]) < 0.3 < 0.7 < min(scores[:2])


def test_detects_single_insult_at_end_of_long_text(spark):
    # "blorp" is an insult made up for the test.
    docs = make_numbered_documents(
        spark,
        [
            generate_text(seed, 60, "aeinst") + " blorp" * (seed % 4 == 0)
            for seed in range(400)
        ],
    )
    model = fit_toxicity_model(
        docs,
        labels(spark, [(seed, int(seed % 4 == 0)) for seed in range(400)], "toxic"),
    )
    long_text = generate_text("long", 50_000, "aeinst")
    clean_score, toxic_score = model(pa.array([long_text, long_text + " BLORP!"]))[
        "score"
    ]
    assert clean_score < 0.3 < 0.7 < toxic_score
