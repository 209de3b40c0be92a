"""The prefix table gives what merging gives, and the tokenizer what the sentencepiece library gives."""

import hashlib
import os
import random
from itertools import pairwise
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from kindred.llm import prefix_table, queries
from kindred.llm.arrays import code_points, sizes_to_offsets
from kindred.llm.prefix_table import PrefixTableEncoder
from kindred.llm.tokenizer import PieceTokenizer, decode, encode
from kindred.sources.tables import create_small_dataframe
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    count_by_row,
    with_clashing_columns,
    make_documents,
)

HYPOTHESIS_SETTINGS = settings(max_examples=60, deadline=None, derandomize=True)


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(
        os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_MODEL)
    )


@pytest.fixture(scope="module")
def tokenizer():
    return PieceTokenizer(queries.TOKENIZER_MODEL)


def brute_force_bpe_merge(text, score_of):
    symbols = list(text)
    while merges := [
        (-score_of[a + b], at)
        for at, (a, b) in enumerate(pairwise(symbols))
        if a + b in score_of
    ]:
        _, at = min(merges)
        symbols[at : at + 2] = [symbols[at] + symbols[at + 1]]
    return symbols


@HYPOTHESIS_SETTINGS
@given(
    st.dictionaries(
        st.text("ab", min_size=2, max_size=5), st.integers(0, 4), max_size=30
    ),
    st.lists(st.text("ab", min_size=1, max_size=25), min_size=30, max_size=40),
)
def test_the_table_equals_merging_even_with_tied_and_disorderly_scores(
    longer_pieces, texts
):
    score_of = {"a": 0, "b": 0} | longer_pieces
    pieces = list(score_of)
    encoder = PrefixTableEncoder(
        {piece: at for at, piece in enumerate(pieces)},
        np.float32(list(score_of.values())),
    )
    for step_cost in (0, 10**9):
        with patch.object(prefix_table, "STEP_COST", step_cost):
            tokens, _ = encoder.encode(
                code_points("".join(texts)),
                sizes_to_offsets(np.array(list(map(len, texts)))),
            )
        assert [pieces[token] for token in tokens] == [
            piece for text in texts for piece in brute_force_bpe_merge(text, score_of)
        ]


@HYPOTHESIS_SETTINGS
@given(
    st.lists(
        st.text() | st.text(" ▁\t\n=-.aethé0<s>漢😀\x00", max_size=80),
        min_size=1,
        max_size=30,
    )
)
def test_any_text_is_encoded_as_by_the_library(tokenizer, library, texts):
    assert tokenizer.encode(pa.array(texts)).to_pylist() == library.encode(texts)


def test_every_piece_and_long_runs_are_encoded_as_by_the_library(tokenizer, library):
    pieces = library.id_to_piece(list(range(library.vocab_size())))
    random.Random(0).shuffle(pieces)
    texts = ["".join(pieces[at : at + 8]) for at in range(0, len(pieces), 8)]
    texts += [
        unit * count + end
        for unit in (" ", "=", "ab")
        for count in [*range(70), 5001]
        for end in ("", "the")
    ]
    texts.append("".join(random.Random(0).choices("etaoinshr", k=200_000)))
    assert tokenizer.encode(pa.array(texts)).to_pylist() == library.encode(texts)


# Unknown, begin, end, a space and the bytes of one character, runs of spaces, and a word.
EDGE_CASE_TOKEN_IDS = [0, 1, 2, 35, 229, 153, 132, 28705, 259, 261]


@HYPOTHESIS_SETTINGS
@given(
    st.lists(
        st.lists(
            st.sampled_from(EDGE_CASE_TOKEN_IDS)
            | st.integers(0, 300)
            | st.integers(0, 31_999)
        ),
        min_size=20,
    )
)
def test_any_ids_are_decoded_as_by_the_library(tokenizer, library, id_lists):
    found = tokenizer.decode(pa.array(id_lists, pa.list_(pa.int32())))
    assert found.to_pylist() == [library.decode(ids) for ids in id_lists]


def test_odd_rows_and_clashing_columns_make_the_round_trip(spark, tokenizer, library):
    found = decode(
        encode(with_clashing_columns(make_documents(spark, EDGE_CASE_ROWS)), tokenizer),
        tokenizer,
    ).collect()
    assert count_by_row(
        [(row.doc_id, row.text, row.row) for row in found]
    ) == count_by_row([(*row, "extra") for row in EDGE_CASE_ROWS])
    for row in found:
        assert row.ids == library.encode(row.text or "")
        assert row.decoded == (row.text or "").replace("▁", " ")


def test_null_and_foreign_ids_decode_as_unknown(spark, tokenizer, library):
    table = create_small_dataframe(
        spark, [(None,), ([261, None, -1, 2**40],)], "ids ARRAY<BIGINT>"
    )
    assert count_by_row(decode(table, tokenizer).select("decoded")) == count_by_row(
        [("",), (library.decode([261, 0, 0, 0]),)]
    )


def test_the_report_equals_the_library(spark, folder, corpus, library):
    def digests(ids):
        return [
            hashlib.sha256(text.encode()).hexdigest()
            for text in (",".join(map(str, ids)), library.decode(ids))
        ]

    encoded = library.encode([doc["text"] for doc in corpus.values()])
    expected = [
        (doc_id, len(ids), *digests(ids)) for doc_id, ids in zip(corpus, encoded)
    ]
    assert count_by_row(queries.token_digests(spark, folder)) == count_by_row(expected)
