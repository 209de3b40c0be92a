"""Choosing rows of a corpus stays balanced when one row is repeated very often."""

from kindred.llm.rows import select_row_keys, select_one_row_per_key
from tests.failures import LARGE_INPUT_CONF, configured
from tests.llm.corpus import count_by_row, make_documents, get_executed_plan


def test_repeats_of_a_row_are_dropped_before_any_text_is_shuffled(spark):
    docs = make_documents(
        spark, [(None, "repeated")] * 100 + [(1, "chosen"), (2, "not chosen")]
    )
    chosen = select_row_keys(
        make_documents(spark, [(None, "repeated"), (1, "chosen"), (1, "chosen")]),
        "doc_id",
        "text",
    )
    with configured(spark, LARGE_INPUT_CONF):
        kept = select_one_row_per_key(docs, chosen, "doc_id", "text")
        assert any(
            "WindowGroupLimit" in line and "Partial" in line
            for line in get_executed_plan(kept).splitlines()
        )
        assert count_by_row(kept) == count_by_row([(None, "repeated"), (1, "chosen")])
