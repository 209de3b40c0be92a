"""Text statistics are exact, and sequential covering finds the rules that were planted."""

from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kindred.llm import queries
from kindred.llm.quality_rules import (
    Condition,
    DecisionList,
    apply_quality_rules,
    fit_sequential_covering,
    fit_quality_rules,
)
from kindred.llm.text_statistics import with_text_statistics
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    count_by_row,
    with_clashing_columns,
    make_documents,
    labels,
    make_numbered_documents,
    get_executed_plan,
    generate_text,
    split_words,
)

STATISTIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
    "n_distinct_words",
]


def expected_statistics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    windows = list(zip(words, words[1:], words[2:]))
    counts = Counter(windows)
    repeated = {
        at + step
        for at, window in enumerate(windows)
        if counts[window] > 1
        for step in range(3)
    }
    symbols = sum(character in "#*$%&|<>" for character in text or "")
    duplicates = len(lines) - len(set(lines))
    return (
        len(words),
        len("".join(words)),
        symbols,
        len(lines),
        duplicates,
        len(repeated),
        len(set(words)),
    )


def test_statistics_of_a_worked_example(spark):
    found = with_text_statistics(
        make_numbered_documents(spark, ["a b c\na b c\n \n \né# a b c\r"])
    )
    assert tuple(found.select(STATISTIC_COLUMNS).first()) == (10, 11, 1, 3, 1, 9, 4)


@settings(max_examples=8, deadline=None, derandomize=True)
@given(
    st.lists(
        st.none() | st.text("ab é😀#\n\n  \t\r\x1c\u0085", max_size=60), min_size=40
    )
)
def test_statistics_equal_brute_force(spark, texts):
    found = with_text_statistics(make_numbered_documents(spark, texts).coalesce(1))
    assert count_by_row(found.select("text", *STATISTIC_COLUMNS)) == count_by_row(
        [(text, *expected_statistics(text)) for text in texts]
    )


def test_covering_recovers_conjunctions_despite_wrong_labels():
    rng = np.random.default_rng(0)
    measures = {
        name: rng.random(6000)
        for name in ("words", "digit_share", "capital_share", "words_per_line")
    }
    truth = (measures["words"] > 0.6) & (measures["digit_share"] <= 0.3) | (
        measures["capital_share"] > 0.9
    )
    rules = fit_sequential_covering(
        measures, truth ^ (rng.random(6000) < 0.03), min_precision=0.7
    )
    rejected = np.any(
        [
            np.all([condition.holds(measures) for condition in rule], axis=0)
            for rule in rules
        ],
        axis=0,
    )
    assert (rejected == truth).mean() > 0.99
    assert len(rules) <= 4
    assert max(map(len, rules)) <= 4


@pytest.mark.parametrize("bad", [[], [False] * 9, [True, False] * 9])
def test_nothing_is_learned_from_examples_that_cannot_be_told_apart(bad):
    assert (
        fit_sequential_covering({"words": np.ones(len(bad))}, np.array(bad, bool), 0.7)
        == ()
    )


def test_the_first_rule_that_applies_is_named(spark):
    digits = Condition("digit_share", True, 0.5)
    long = Condition("words", True, 60.0)
    numbers = [" ".join(map(str, range(count))) for count in (70, 55, 5)]
    judged = apply_quality_rules(
        make_numbered_documents(spark, [*numbers, generate_text(0, 70)]),
        DecisionList(((digits, long), (digits,))),
    )
    assert [
        tuple(row)
        for row in judged.orderBy("doc_id")
        .select("base_failed", "rule", "kept")
        .collect()
    ] == [
        (False, "digit_share > 0.5 and words > 60", False),
        (False, "digit_share > 0.5", False),
        (True, None, False),
        (False, None, True),
    ]
    plan = get_executed_plan(judged.filter("kept"))
    assert (plan.count("ArrowEvalPython"), plan.count("Exchange")) == (1, 0)


def test_rules_learned_from_half_the_labels_hold_for_the_others(spark, corpus):
    known = {
        doc_id: doc["quality"] for doc_id, doc in corpus.items() if "quality" in doc
    }
    docs = make_documents(spark, [(doc_id, corpus[doc_id]["text"]) for doc_id in known])
    rules = fit_quality_rules(
        docs, labels(spark, known.items(), "quality").filter("doc_id % 2 = 0")
    )
    judged = (
        apply_quality_rules(docs, rules)
        .filter("doc_id % 2 = 1 AND NOT base_failed")
        .collect()
    )
    for label in (0, 1):
        assert (
            np.mean([row.kept == label for row in judged if known[row.doc_id] == label])
            >= 0.9
        )


def test_odd_rows_and_clashing_columns(spark):
    docs = with_clashing_columns(make_documents(spark, EDGE_CASE_ROWS))
    judged = apply_quality_rules(
        docs,
        fit_quality_rules(
            docs, with_clashing_columns(labels(spark, [(8, 1), (1, 0)], "quality"))
        ),
    )
    expected = [
        (doc_id, "extra", *expected_statistics(text), len(split_words(text)) >= 50)
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert count_by_row(
        judged.select("doc_id", "row", *STATISTIC_COLUMNS, "kept")
    ) == count_by_row(expected)


def test_the_report_keeps_the_good_documents(spark, folder, corpus):
    judged = queries.quality_verdicts(spark, folder).filter("NOT base_failed").collect()
    assert all(
        row.kept == corpus[row.doc_id].get("quality", row.kept) for row in judged
    )
