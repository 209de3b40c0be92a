"""Test that source mixing meets each source's word budget exactly, regardless of partitioning."""

from collections import Counter

import pytest
from pyspark.sql.functions import length, lit, xxhash64

from kindred.llm import mixing, queries
from kindred.llm.mixing import assign_cyclic_weights, mix_sources, plan_mix
from kindred.sources.tables import create_small_dataframe
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    count_by_row,
    with_clashing_columns,
    generate_text,
    split_words,
    write_data_folder,
)


def make_documents_with_source(spark, rows):
    return create_small_dataframe(
        spark, rows, "doc_id BIGINT, text STRING, source STRING"
    )


def make_source_weights(spark, rows):
    return create_small_dataframe(spark, rows, "source STRING, weight DOUBLE")


@pytest.fixture(scope="module")
def docs(spark):
    """Return documents from five sources with 900, 70, 20, 10 and 0 words."""
    sources = ["big"] * 90 + ["small"] * 7 + [None] * 2 + ["unwanted"]
    return make_documents_with_source(
        spark,
        [
            *((i, generate_text(i, 10), source) for i, source in enumerate(sources)),
            (100, None, "blank"),
        ],
    )


@pytest.fixture(scope="module")
def weights(spark):
    return make_source_weights(
        spark,
        [
            ("big", 2.0),
            ("big", 1.0),
            ("small", 1.0),
            (None, 1.0),
            ("blank", 1.0),
            ("absent", 9.0),
        ],
    )


def test_excess_budget_is_redistributed_until_no_source_exceeds_its_cap(docs, weights):
    # The initial allocations are 500, 167, 167 and 167. "small" only exceeds its cap in the second round, at 235.
    totals = (
        plan_mix(docs, weights).groupBy("source", "source_size", "target").sum("taken")
    )
    allocations = [("big", 900, 730, 730), ("small", 70, 210, 210), (None, 20, 60, 60)]
    assert count_by_row(totals) == count_by_row(
        [*allocations, ("unwanted", 10, 0, 0), ("blank", 0, 0, 0)]
    )


def test_oversized_budget_is_capped_at_max_epochs(docs, weights):
    plan = plan_mix(docs, weights, share=10, max_epochs=2, size=length("text"))
    assert all(
        row.taken == 2 * len(row.text or "") * (row.source != "unwanted")
        for row in plan.collect()
    )


def test_cutoff_matches_global_hash_order_regardless_of_partitioning(
    docs, weights, monkeypatch
):
    # The capped sources supply 270 of the 1507 words, leaving one full epoch plus 337 words for "big".
    sorted_rows = (
        docs.where("source = 'big'")
        .orderBy(xxhash64(lit(7), "doc_id", "text"))
        .collect()
    )
    expected = [
        (row.doc_id, 10 + min(10, max(0, 337 - 10 * rank)))
        for rank, row in enumerate(sorted_rows)
    ]
    for ranges_per_task, n_partitions in ((1, 1), (50, 5)):
        monkeypatch.setattr(mixing, "RANGES_PER_TASK", ranges_per_task)
        plan = plan_mix(docs.repartition(n_partitions), weights, share=1.507, seed=7)
        assert count_by_row(
            plan.where("source = 'big'").select("doc_id", "taken")
        ) == count_by_row(expected)


def test_mixed_corpus_word_counts_match_plan(spark):
    rows = [(*row, [None, "a", "b"][i % 3]) for i, row in enumerate(EDGE_CASE_ROWS)]
    df = with_clashing_columns(make_documents_with_source(spark, rows))
    weights = assign_cyclic_weights(df, [1, 2])
    plan = plan_mix(df, weights).collect()
    assert count_by_row([(row.doc_id, row.size) for row in plan]) == count_by_row(
        [(row[0], len(split_words(row[1]))) for row in rows]
    )

    mixed = mix_sources(df, weights).collect()
    word_counts = Counter()
    for row in mixed:
        word_counts[row.source] += len(split_words(row.text))
        assert (row.size, row.taken, row.epoch in range(3)) == ("extra", "extra", True)
        assert any(
            doc_id == row.doc_id and (text or "").startswith(row.text)
            for doc_id, text, _ in rows
        )
    assert word_counts == Counter({row.source: round(row.target) for row in plan})


def test_weights_cycle_in_code_point_order_with_null_last(spark):
    sources = ["", "B", "a", "src10", "src2", "é", "\uffee", "😀", None]
    df = make_documents_with_source(
        spark, [(1, "", source) for source in reversed(sources * 2)]
    )
    assert count_by_row(assign_cyclic_weights(df, [1, 2, 3, 4])) == count_by_row(
        list(zip(sources, [1, 2, 3, 4] * 3))
    )


def test_report_meets_targets_and_truncates_at_most_one_document_per_source(
    spark, folder, corpus
):
    plan = queries.source_mix(spark, folder).toPandas()
    assert plan["size"].tolist() == [
        len(split_words(corpus[doc_id]["text"])) for doc_id in plan.doc_id
    ]
    assert plan.groupby("source").target.first().sum() == pytest.approx(
        plan["size"].sum()
    )
    assert (plan.taken <= 3 * plan["size"]).all()
    for _, source_plan in plan.groupby("source"):
        assert abs(source_plan.taken.sum() - source_plan.target.iloc[0]) <= 0.5
        assert (source_plan.taken % source_plan["size"] > 0).sum() <= 1


def test_report_redistributes_excess_budget_of_small_sources(spark, tmp_path):
    sizes = {"a": 5000, "b": 40, "c": 700, "d": 900, "e": 0, None: 2000}
    weights, targets = dict(zip(sizes, [1, 2, 3] * 2)), {}
    while weights:
        rate = (sum(sizes.values()) - sum(targets.values())) / sum(weights.values())
        capped_targets = {
            source: 3 * sizes[source]
            for source in weights
            if rate * weights[source] > 3 * sizes[source]
        }
        targets |= capped_targets or {
            source: rate * weight for source, weight in weights.items()
        }
        weights = {
            source: weight
            for source, weight in weights.items()
            if source not in targets
        }
    docs = [
        (i, generate_text(i, size), None, source, None)
        for i, (source, size) in enumerate(sizes.items())
    ]
    plan = queries.source_mix(spark, write_data_folder(spark, tmp_path, documents=docs))
    assert dict(plan.select("source", "target").collect()) == pytest.approx(targets)
