"""Test that the Jaccard join has no false negatives or false positives on dense clusters, sparse clusters and chains."""

import random
from fractions import Fraction
from itertools import combinations

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kindred.llm import crowds, jaccard_join
from kindred.llm.jaccard_join import PrefixIndex
from kindred.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicates,
    find_similar_pairs,
)
from kindred.sources.tables import create_small_dataframe
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    count_by_row,
    with_clashing_columns,
    make_documents,
    replace_random_words,
    make_numbered_documents,
    generate_text,
    split_words,
)


def shingles(text, width):
    words = [word.encode().lower() for word in split_words(text)]
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def links_of(sets, threshold):
    return [
        (a, b)
        for a, b in combinations(range(len(sets)), 2)
        if (overlap := len(sets[a] & sets[b]))
        and overlap >= threshold * (len(sets[a]) + len(sets[b]) - overlap)
    ]


def find_duplicate_groups(sets, threshold):
    """Return, for each set, the indices of all sets in its connected component."""
    groups = [{i} for i in range(len(sets))]
    for a, b in links_of(sets, threshold):
        merged = groups[a] | groups[b]
        for i in merged:
            groups[i] = merged
    return groups


def assert_equals_brute_force(df, rows, width, threshold):
    sets = [shingles(text, width) for _, text in rows]
    expected = [
        (
            doc_id,
            len(shingle_set),
            min({rows[i][0] for i in group} - {None}, default=None),
            len(group),
        )
        for (doc_id, _), shingle_set, group in zip(
            rows, sets, find_duplicate_groups(sets, Fraction(str(threshold)))
        )
    ]
    assert count_by_row(find_near_duplicates(df, width, threshold)) == count_by_row(
        expected
    )


def build_prefix_index(spark, sets, threshold):
    rows = [(node, len(tokens), sorted(tokens)) for node, tokens in enumerate(sets)]
    return PrefixIndex.build(
        create_small_dataframe(
            spark, rows, "node BIGINT, n BIGINT, tokens ARRAY<BIGINT>"
        ),
        threshold,
    )


@pytest.mark.parametrize("threshold", [Fraction(17, 20), Fraction(1, 2)])
def test_set_similarity_join_matches_brute_force(spark, threshold):
    rng = random.Random(0)
    sets = [
        set(rng.sample(range(150), size))
        for size in (1, 1, 2, 3, 7, 20, 20, 40, 60, 90)
    ]
    while len(sets) < 250:
        parent = rng.choice(sets)
        n_mutations = rng.randrange(2 + int(1.6 * (1 - threshold) * len(parent)))
        sets.append(
            parent ^ set(rng.sample([*parent, *range(150)], n_mutations)) or {0}
        )
    index = build_prefix_index(spark, sets, threshold)
    assert sorted(
        tuple(sorted(row[:2])) for row in index.similar_pairs().collect()
    ) == links_of(sets, threshold)
    expected = [
        (node, min(group))
        for node, group in enumerate(find_duplicate_groups(sets, threshold))
        if len(group) > 1
    ]
    assert count_by_row(index.components()) == count_by_row(expected)


def test_prefix_is_extended_while_estimated_cost_decreases(spark):
    common_tokens = set(range(100))
    rare_token_sets = [set(range(1000, 1100))] * 2
    mostly_common_sets = [set(range(2000, 2021)) | set(range(79))] * 2
    index = build_prefix_index(
        spark,
        [*rare_token_sets, *mostly_common_sets, *[common_tokens] * 40],
        Fraction(4, 5),
    )
    extra_by_node = dict(index.prefixes.select("node", "extra").collect())
    # With one match per token, e extra tokens cost 21 * (21 + e) + 100 * (21 + e) / (1 + e), which is minimized at e = 9.
    assert (extra_by_node[0], extra_by_node[2]) == (9, 0)


def test_dense_cluster_split_across_tiles_matches_brute_force(spark, monkeypatch):
    for name, value in {
        "MIN_TILE_SETS": 16,
        "MAX_TILE_SETS": 48,
        "TILE_TOKENS": 4000,
    }.items():
        monkeypatch.setattr(crowds, name, value)
    rows = [
        (
            seed,
            replace_random_words(generate_text(f"template {seed % 2}", 200), seed, 3),
        )
        for seed in range(500)
    ]
    assert_equals_brute_force(make_documents(spark, rows), rows, 4, 0.85)


def test_materialized_pairs_scale_linearly_with_template_copies(spark, monkeypatch):
    materialize = jaccard_join.measured
    pair_counts = []

    def materialize_and_count(df):
        materialized_df = materialize(df)
        if {"node_b", "friends"} & set(materialized_df.columns):
            pair_counts[-1] += materialized_df.count()
        return materialized_df

    monkeypatch.setattr(jaccard_join, "measured", materialize_and_count)
    for n_copies in (1000, 2000):
        sets = [
            shingles(replace_random_words(generate_text("template", 200), seed, 3), 4)
            for seed in range(n_copies)
        ]
        shingle_ids = {
            shingle: i for i, shingle in enumerate(sorted(set().union(*sets)))
        }
        sets = [set(map(shingle_ids.get, shingle_set)) for shingle_set in sets]
        pair_counts.append(0)
        components = build_prefix_index(spark, sets, Fraction(17, 20)).components()
        if n_copies == 1000:
            groups = enumerate(find_duplicate_groups(sets, Fraction(17, 20)))
            assert count_by_row(components) == count_by_row(
                [(node, min(group)) for node, group in groups if len(group) > 1]
            )
    # Nearly all pairs are candidates: about 500,000 for 1000 copies and four times as many for 2000.
    assert (
        pair_counts[0] < 5 * 1000
        and pair_counts[1] < 5 * 2000
        and pair_counts[1] < 3 * pair_counts[0]
    ), pair_counts


@settings(deadline=None)
@given(*[st.lists(st.sets(st.integers(-40, 40), max_size=12), max_size=40)] * 2)
def test_intersection_sizes_match_brute_force(left, right):
    columns = (
        pa.chunked_array([[sorted(tokens) for tokens in side]], pa.list_(pa.int64()))
        for side in (left, right)
    )
    assert crowds.intersection_sizes(*columns).tolist() == [
        [len(a & b) for b in right] for a in left
    ]


def test_handles_edge_case_rows_and_clashing_columns(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (20, "A\tb"),
        (21, "a b"),
        (22, "a b c"),
        (23, "É"),
        (24, "é"),
        (0, EDGE_CASE_ROWS[5][1] + " more"),
    ]
    assert_equals_brute_force(
        with_clashing_columns(make_documents(spark, rows)), rows, 4, 0.85
    )


def test_similarity_threshold_is_inclusive(spark):
    words = generate_text(0, 20).split()
    texts = [" ".join(words[:size]) for size in (20, 20, 17, 14)]
    pairs, members = find_similar_pairs(
        make_numbered_documents(spark, texts), width=1, threshold=0.85
    )
    set_id_by_doc = dict(members.collect())
    assert set_id_by_doc[0] == set_id_by_doc[1]
    assert [tuple(row) for row in pairs.collect()] == [
        (set_id_by_doc[0], set_id_by_doc[2], 0.85)
    ]


def test_drop_near_duplicates_keeps_one_unchanged_row_per_group(spark):
    text = generate_text(0, 200)
    rows = [
        (5, text),
        *[(3, replace_random_words(text, 1, 2))] * 2,
        (None, text),
        (3, generate_text(1, 50)),
        (7, None),
        (8, ""),
    ]
    df = with_clashing_columns(make_documents(spark, rows))
    deduplicated_df = drop_near_duplicates(df)
    assert deduplicated_df.columns == df.columns
    assert count_by_row(deduplicated_df.select("doc_id", "text")) == count_by_row(
        [rows[1], *rows[4:]]
    )
