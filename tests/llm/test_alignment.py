"""Test token alignment against a brute-force reference built on the tokenizers and sentencepiece libraries."""

import hashlib
from collections import Counter, defaultdict
from itertools import accumulate, pairwise

import pytest
import sentencepiece
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from kindred.llm import alignment, queries
from kindred.llm.alignment import (
    ByteLevelVocabulary,
    SentencePieceVocabulary,
    align_tokens,
    count_links,
    score_links,
)
from kindred.llm.tokenizer import resolve_model_path
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    count_by_row,
    with_clashing_columns,
    make_numbered_documents,
    get_executed_plan,
    write_data_folder,
)

EDGE_CASE_TEXTS = [
    "<|endoftext|> <s> </s> <unk> <0x41>",
    "  two  spaces \n\n",
    "a▁b",
    "漢字 😀 𝔘",
    "it's",
    "\x00",
    " ",
]


@pytest.fixture(scope="module")
def vocabularies():
    return ByteLevelVocabulary(queries.BYTE_LEVEL_MODEL), SentencePieceVocabulary(
        queries.TOKENIZER_MODEL
    )


def brute_force_groups(texts):
    """Yield the alignment groups of each text as pairs of token ID lists."""
    tokenizer_a = Tokenizer.from_file(
        resolve_model_path(queries.BYTE_LEVEL_MODEL, None)
    )
    tokenizer_a.encode_special_tokens = True
    tokenizer_b = sentencepiece.SentencePieceProcessor(
        model_file=resolve_model_path(queries.TOKENIZER_MODEL, None)
    )

    def token_to_bytes(token_id):
        piece = tokenizer_b.id_to_piece(token_id)
        return (
            bytes([int(piece[1:-1], 16)])
            if tokenizer_b.is_byte(token_id)
            else piece.replace("▁", " ").encode()
        )

    for text in texts:
        ids_b = tokenizer_b.encode(text or "")
        if not text or b"".join(map(token_to_bytes, ids_b)) != f" {text}".encode():
            yield []
            continue
        encoding = tokenizer_a.encode(f" {text}", add_special_tokens=False)
        # A byte-level token has one character per byte.
        ends_a = {
            end: n for n, end in enumerate(accumulate(map(len, encoding.tokens)), 1)
        }
        ends_b = {
            end: n
            for n, end in enumerate(
                accumulate(len(token_to_bytes(token_id)) for token_id in ids_b), 1
            )
        }
        boundaries, ids_a = [
            (0, 0),
            *((ends_a[end], ends_b[end]) for end in ends_a if end in ends_b),
        ], encoding.ids
        yield [
            (ids_a[start[0] : end[0]], ids_b[start[1] : end[1]])
            for start, end in pairwise(boundaries)
        ]


def brute_force_report(rows):
    doc_groups = list(brute_force_groups(text for _, text in rows))
    counts = Counter((a[-1], b[-1]) for groups in doc_groups for a, b in groups)
    max_counts = defaultdict(int)
    for (_, id_b), count in counts.items():
        max_counts[id_b] = max(max_counts[id_b], count)
    for (doc_id, _), groups in zip(rows, doc_groups):
        links = [(a[-1], b[-1]) for a, b in groups]
        serialized = ";".join(
            "|".join(",".join(map(str, side)) for side in group) for group in groups
        )
        yield (
            doc_id,
            *(sum(len(group[side]) for group in groups) for side in (0, 1)),
            len(groups),
            len(links),
            sum(counts[link] == max_counts[link[1]] for link in links),
            sum(counts[link] for link in links),
            serialized and hashlib.sha256(serialized.encode()).hexdigest(),
        )


def test_report_matches_brute_force(spark, corpus, tmp_path):
    rows = (
        [(doc_id, row["text"]) for doc_id, row in corpus.items()]
        + EDGE_CASE_ROWS
        + list(enumerate(EDGE_CASE_TEXTS))
    )
    folder = write_data_folder(
        spark, tmp_path, documents=[(*row, None, None, None) for row in rows]
    )
    assert count_by_row(queries.token_alignments(spark, folder)) == count_by_row(
        list(brute_force_report(rows))
    )


def test_vocabulary_has_a_token_for_every_byte(vocabularies):
    tokenizer = Tokenizer.from_file(resolve_model_path(queries.BYTE_LEVEL_MODEL, None))
    byte_tokens = vocabularies[0].spellings.take(
        [tokenizer.token_to_id(char) for char in ByteLevel.alphabet()]
    )
    assert sorted(byte_tokens.to_pylist()) == [bytes([byte]) for byte in range(256)]


def test_rank_based_merging_matches_tokenizers_library(vocabularies):
    tokenizer = Tokenizer.from_file(resolve_model_path(queries.BYTE_LEVEL_MODEL, None))
    characters = [
        chr(code_point) for code_point in [*range(0x500), *range(0x2010, 0x2028)]
    ]

    @settings(max_examples=300, deadline=None)
    @given(
        st.lists(
            st.text("   \n\t  \x1c'stla1.é漢", max_size=30), min_size=1, max_size=4
        )
    )
    @example([f"a{c}'s 1{c}1 .{c}. {c}{c} \n\n{c}" for c in characters])
    @example([" " * 1_100_000, "a" * 1_100_000])
    def check_ids_match(texts):
        expected = [
            tokenizer.encode(f" {text}", add_special_tokens=False).ids for text in texts
        ]
        assert vocabularies[0].encode(texts).to_pylist() == expected

    check_ids_match()


def test_vocabulary_respects_custom_pre_tokenizer(tmp_path):
    tokenizer = Tokenizer.from_file(resolve_model_path(queries.BYTE_LEVEL_MODEL, None))
    tokenizer.pre_tokenizer = ByteLevel(add_prefix_space=False, use_regex=False)
    tokenizer.save(f"{tmp_path}/unsplit.json")
    encoded = ByteLevelVocabulary("unsplit.json", str(tmp_path)).encode(["a\n\nb"])
    assert encoded.to_pylist() == [
        tokenizer.encode(" a\n\nb", add_special_tokens=False).ids
    ]


def test_texts_that_do_not_round_trip_have_no_tokens(spark, vocabularies):
    # The last text is invalid UTF-8.
    docs = spark.sql(
        "SELECT explode(array(NULL, '', 'a▁b', string(X'61FF62'))) AS text"
    )
    aligned = align_tokens(docs, *vocabularies).drop("text")
    empty_result = ([], [], 0, 0, [], [], "", [], 0, 0, 0)
    assert [
        tuple(row) for row in score_links(aligned, count_links(aligned)).collect()
    ] == [empty_result] * 4


def test_scoring_preserves_input_columns_and_avoids_shuffle(spark, vocabularies):
    docs = with_clashing_columns(
        make_numbered_documents(spark, ["the cat", "the zebra"])
    )
    counts = count_links(
        align_tokens(make_numbered_documents(spark, ["the cat", "the"]), *vocabularies)
    )
    scored = score_links(align_tokens(docs, *vocabularies), counts)
    assert scored.columns[
        : len(docs.columns)
    ] == docs.columns and "Exchange" not in get_executed_plan(scored)
    assert count_by_row(
        scored.select("doc_id", "n_best", "count_sum", "count")
    ) == count_by_row([(0, 2, 3, "extra"), (1, 1, 2, "extra")])


def test_group_byte_lengths_match_on_both_sides(spark, vocabularies):
    texts = [None, "", *EDGE_CASE_TEXTS, "unlikeliest 12345 漢字 " * 20_000]
    vocab_lengths = [
        [len(token_bytes) for token_bytes in vocabulary.spellings.to_pylist()]
        for vocabulary in vocabularies
    ]
    aligned = align_tokens(
        make_numbered_documents(spark, texts), *vocabularies
    ).toArrow()
    for side, length_by_id in zip("ab", vocab_lengths):
        byte_lengths = [
            [length_by_id[token_id] for token_id in ids]
            for ids in aligned[f"ids_{side}"].to_pylist()
        ]
        aligned = aligned.append_column(f"bytes_{side}", [byte_lengths])
    summed = spark.createDataFrame(aligned)
    for side in "ab":
        summed = alignment.sum_by_group(summed, f"bytes_{side}", side)
    for row in summed.collect():
        assert row.group_sums_a == row.group_sums_b and len(row.group_sums_a) == len(
            row.links
        )
        assert sum(row.group_sums_a) == (len(f" {row.text}".encode()) if row.n_a else 0)


def test_sum_by_group_returns_null_for_null_values_or_length_mismatch(spark):
    rows = [
        ([1, 2, 4], [2, 1]),
        ([1], [2]),
        (None, [1]),
        ([1, None, 4], [2, 1]),
        ([1], None),
        ([], []),
    ]
    input_df = spark.createDataFrame(rows, "value ARRAY<INT>, group_sizes_b ARRAY<INT>")
    for df in (input_df, input_df.coalesce(1)):
        sums = [
            row.group_sums_b
            for row in alignment.sum_by_group(df, "value", "b").collect()
        ]
        assert sums == [[3, 4], None, None, [None, 4], None, []]


def test_score_links_rejects_too_many_id_pairs(spark, vocabularies, monkeypatch):
    monkeypatch.setattr(alignment, "MAX_ID_PAIRS", 1)
    aligned = align_tokens(make_numbered_documents(spark, ["the cat"]), *vocabularies)
    with pytest.raises(ValueError, match="at most 1 linked"):
        score_links(aligned, count_links(aligned))
