"""Every stage of the pipeline acts on what the one before it kept."""

import os
from collections import Counter

import sentencepiece

import corpus_pipeline
from kindred.llm.queries import TOKENIZER_MODEL
from kindred.llm.tables import SCHEMAS
from kindred.sources.tables import save_table, create_small_dataframe
from tests.llm.corpus import (
    CLASHING_NAMES,
    count_by_row,
    with_clashing_columns,
    replace_random_words,
    generate_text,
    split_words,
)


def test_each_stage_takes_effect(spark, tmp_path):
    texts = {at: generate_text(at, 100) for at in range(20)}
    texts |= {
        30: "12 34 !!",
        31: None,
        32: texts[1],
        33: replace_random_words(texts[2], 0, 1),
    }
    rows = [
        (at, text, "en", "ab"[at % 2], len(text or "")) for at, text in texts.items()
    ]
    docs = create_small_dataframe(spark, rows, SCHEMAS["documents"])

    results = {}
    for name, stage in corpus_pipeline.STAGES:
        assert (
            docs.dtypes
            == create_small_dataframe(spark, [], SCHEMAS["documents"]).dtypes
        )
        docs = save_table(stage(spark, docs, str(tmp_path)), f"{tmp_path}/{name}")
        results[name] = docs.collect()

    def dropped(name):
        return texts.keys() - {row.doc_id for row in results[name]}

    assert dropped("language_id") == {30, 31}
    assert dropped("exact_dedup") == {30, 31, 1}
    assert dropped("near_dedup") == {30, 31, 1, 33}
    mixed = results["source_mix"]
    assert Counter(row.source for row in mixed for _ in split_words(row.text)) == {
        "a": 667,
        "b": 1333,
    }
    assert all(row.n_chars == len(row.text) for row in mixed)
    library = sentencepiece.SentencePieceProcessor(
        os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_MODEL)
    )
    assert sorted(
        (row.doc_id, row.ids, row.lossless) for row in results["tokenize"]
    ) == sorted((row.doc_id, library.encode(row.text), True) for row in mixed)


def test_untagged_documents_and_further_columns_come_through_every_stage(
    spark, tmp_path
):
    rows = [(at, generate_text(at, 50), None, None, None) for at in range(4)]
    docs = with_clashing_columns(
        create_small_dataframe(spark, rows, SCHEMAS["documents"])
    )
    for name, stage in corpus_pipeline.STAGES:
        docs = save_table(stage(spark, docs, str(tmp_path)), f"{tmp_path}/{name}")
        further = [
            column for column in CLASHING_NAMES if (name, column) != ("tokenize", "ids")
        ]
        assert count_by_row(docs.select("doc_id", *further)) == count_by_row(
            [(at, *["extra"] * len(further)) for at in range(4)]
        )


def test_odd_rows_come_through_as_tokens(spark, odd_folder):
    found = corpus_pipeline.run(spark, odd_folder).drop("ids").collect()
    assert {6, 8} <= {row.doc_id for row in found} <= {5, 6, 7, 8, None, 2**63 - 1}
    assert all(row.n_tokens > 0 for row in found)


def test_an_empty_corpus_gives_no_tokens(spark, empty_folder):
    assert corpus_pipeline.run(spark, empty_folder).collect() == []
