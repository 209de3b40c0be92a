"""Removing repeated spans equals counting every window, on every route through the buckets."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kindred.llm import queries, repeated_spans, suffixes
from kindred.llm.repeated_spans import remove_repeated_spans
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    count_by_row,
    with_clashing_columns,
    make_documents,
    make_numbered_documents,
    generate_text,
)


def brute_force_remove_spans(texts, window):
    """Per text: its bytes, the removed ones, their runs, and what is left."""
    texts = [(text or "").encode() for text in texts]
    counts = Counter(
        hash(text[at : at + window])
        for text in texts
        for at in range(len(text) - window + 1)
    )
    for text in texts:
        removed = np.zeros(len(text), bool)
        for at in range(len(text) - window + 1):
            if counts[hash(text[at : at + window])] > 1:
                removed[at : at + window] = True
        n_spans = (np.diff(removed.astype(int), prepend=0) == 1).sum()
        yield len(text), removed.sum(), n_spans, np.frombuffer(text, np.uint8)[
            ~removed
        ].tobytes()


def assert_equals_brute_force(table, rows, window):
    cleaned = remove_repeated_spans(table, window)
    found = cleaned.selectExpr(
        "doc_id", "n_bytes", "n_removed", "size(spans)", "kept_bytes"
    )
    ids, texts = zip(*rows)
    assert count_by_row(found) == count_by_row(
        [
            (doc_id, *result)
            for doc_id, result in zip(ids, brute_force_remove_spans(texts, window))
        ]
    )


def generate_overlapping_texts(window):
    """Texts that share passages around the length of a window, with periodic ones and many copies of one."""
    rng = random.Random(window)
    source = generate_text(window, 2 * window, "abcé")

    def passage():
        start = rng.randrange(len(source))
        return source[
            start : start + rng.randrange(window // 2, 2 * window)
        ] + generate_text(rng.random(), 2)

    texts = ["".join(passage() for _ in range(rng.randrange(4))) for _ in range(12)]
    units = ["a", "ab", "abc ", "ab", "é"]
    texts += [
        generate_text(at, 3) + unit * rng.randrange(3 * window)
        for at, unit in enumerate(units)
    ]
    texts += [
        generate_text(at, 9)
        + generate_text("common", window // 4)
        + generate_text(-at, 9)
        for at in range(1, 15)
    ]
    return [
        *texts,
        *[generate_text("copied", window)] * 15,
        generate_text("alone", window),
    ]


@settings(max_examples=200, deadline=None, derandomize=True)
@given(
    st.lists(st.sampled_from([0, 1, 255]), min_size=40, max_size=120).map(bytes),
    st.integers(1, 40),
    st.randoms(),
)
def test_bucket_pointers_are_places_in_the_suffix_array(text, depth, rng):
    text += text[:50]
    starts = sorted(rng.sample(range(len(text) - depth + 1), 30))
    pointers = suffixes.bucket_pointers(
        np.frombuffer(text, np.uint8), np.array(starts), depth
    )
    prefixes = [text[start : start + depth] for start in starts]
    assert np.unique(pointers, return_inverse=True)[1].tolist() == [
        sorted(set(prefixes)).index(p) for p in prefixes
    ]


def test_a_worked_example(spark):
    found = remove_repeated_spans(
        make_numbered_documents(spark, ["xabcdey", "abcd-bcde", "zzzzz", "qab", "cdq"]),
        min_bytes=4,
    )
    assert [
        (list(map(tuple, row.spans)), row.kept_bytes)
        for row in found.orderBy("doc_id").collect()
    ] == [
        ([(1, 6)], b"xy"),
        ([(0, 4), (5, 9)], b"-"),
        ([(0, 5)], b""),
        ([], b"qab"),
        ([], b"cdq"),
    ]


def test_a_crowded_bucket_is_found_by_members_in_other_tasks(spark, monkeypatch):
    monkeypatch.setattr(repeated_spans, "CROWD_ANCHORS", 2)
    crowd = list(enumerate(generate_overlapping_texts(60)))
    apart = [(1000, generate_text("copied", 60))]
    table = (
        make_documents(spark, crowd)
        .coalesce(1)
        .repartition(2)
        .union(make_documents(spark, apart))
    )
    assert_equals_brute_force(table, crowd + apart, 60)


def test_stock_phrases_shorter_than_a_window_are_not_cut_out(spark, monkeypatch):
    # The texts are made up for the test: the same 20 phrases of 80 bytes, between random digits.
    rng = random.Random(0)
    phrases = [rng.randbytes(40).hex() for _ in range(20)]
    texts = [
        "".join(phrase + rng.randbytes(8).hex() for phrase in rng.sample(phrases, 20))
        for _ in range(30)
    ]
    save, cut_out = repeated_spans.measured, []

    def counted(table):
        table = save(table)
        if "bytes" in table.columns:
            cut_out.append(table.count())
        return table

    monkeypatch.setattr(repeated_spans, "measured", counted)
    assert (
        remove_repeated_spans(make_numbered_documents(spark, texts))
        .filter("n_removed > 0")
        .isEmpty()
    )
    assert cut_out == [0]


def test_a_bucket_may_arrive_in_several_batches(spark):
    rows = list(enumerate(generate_overlapping_texts(60)))
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    try:
        assert_equals_brute_force(make_documents(spark, rows), rows, 60)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_odd_rows_and_clashing_columns(spark):
    assert_equals_brute_force(
        with_clashing_columns(make_documents(spark, EDGE_CASE_ROWS)),
        EDGE_CASE_ROWS,
        200,
    )


def test_the_report_equals_brute_force(spark, folder, corpus):
    results = zip(
        corpus, brute_force_remove_spans([doc["text"] for doc in corpus.values()], 200)
    )
    expected = [
        (doc_id, *counts, hashlib.sha256(kept).hexdigest())
        for doc_id, (*counts, kept) in results
    ]
    assert count_by_row(queries.repeated_passages(spark, folder)) == count_by_row(
        expected
    )
