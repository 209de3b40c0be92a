"""Test that top-k inner product search matches brute force while pruning most pairs."""

import math

import numpy as np
import pytest

from kindred.llm import inner_products
from kindred.llm.inner_products import (
    Rotated,
    principal_axes,
    scan_by_norm,
    top_inner_products,
)
from kindred.sources.tables import create_small_dataframe
from tests.llm.corpus import count_by_row, with_clashing_columns


def table(spark, rows, element_type="BIGINT"):
    return create_small_dataframe(
        spark, rows, f"vec_id BIGINT, embedding ARRAY<{element_type}>"
    )


def brute_force_top_k(queries, vectors, k, exclude_own_id=True):
    def get_valid_rows(rows):
        non_null_rows = (row for row in rows if None not in row and None not in row[1])
        return {
            (vec_id, tuple(vector))
            for vec_id, vector in non_null_rows
            if all(map(math.isfinite, vector))
        }

    results = []
    for query_id, query in get_valid_rows(queries):
        candidates = (
            row
            for row in get_valid_rows(vectors)
            if row[0] != query_id or not exclude_own_id
        )
        ranked = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
        )
        results += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(ranked[:k], 1)
        ]
    return results


def generate_skewed_vectors(seed, size, dims):
    """Generate integer vectors with widely varying norms and most of their variance in a few directions."""
    rng = np.random.default_rng(seed)
    rotation, _ = np.linalg.qr(rng.normal(size=(dims, dims)))
    samples = (
        rng.normal(size=(size, dims))
        * 0.6 ** np.arange(dims)
        * rng.lognormal(0, 0.5, (size, 1))
    )
    return np.round(100 * samples @ rotation).astype(np.int64)


def test_handles_edge_case_rows_and_clashing_columns(spark):
    rows = [
        (1, None),
        (2, []),
        (3, [1.0, None]),
        (4, [math.nan, 1.0]),
        (5, [math.inf]),
        (None, [9.0, 9.0]),
    ]
    rows += [(6, [0.5, -2.0])] * 3 + [
        (6, [1.0, 1.0]),
        (7, [-4.0]),
        (8, [1.0, 2.0, 0.25]),
        (-(2**63), [0.0, 0.0]),
    ]
    vectors = with_clashing_columns(table(spark, rows, "DOUBLE"))
    assert count_by_row(top_inner_products(vectors, vectors, k=50)) == count_by_row(
        brute_force_top_k(rows, rows, 50)
    )


def test_integer_scores_are_exact_beyond_double_precision(spark):
    queries = [(0, [2**30, 1])]
    rows = [(i, [2**30, i % 7]) for i in range(30)]
    actual = top_inner_products(
        table(spark, queries), table(spark, rows), k=30, exclude_own_id=False
    )
    assert count_by_row(actual) == count_by_row(
        brute_force_top_k(queries, rows, 30, exclude_own_id=False)
    )
    with pytest.raises(OverflowError):
        top_inner_products(table(spark, [(0, [2**40])]), table(spark, rows), k=1)


def test_returns_no_rows_when_either_input_is_empty(spark):
    non_empty_df = table(spark, [(1, [1])])
    empty_df = table(spark, [])
    assert (
        top_inner_products(non_empty_df, empty_df, k=1).collect()
        == top_inner_products(empty_df, non_empty_df, k=1).collect()
        == []
    )


@pytest.mark.parametrize("equal_lengths", [False, True])
def test_bounds_alone_prune_most_full_score_computations(monkeypatch, equal_lengths):
    embeddings = generate_skewed_vectors(1, 20_000, 32)
    if equal_lengths:
        embeddings = np.round(
            1000 * embeddings / np.linalg.norm(embeddings, axis=1, keepdims=True)
        ).astype(np.int64)
    embeddings = embeddings[np.argsort(-np.linalg.norm(embeddings, axis=1))]
    pair_counts = []
    original_full_scores = inner_products._full_scores
    monkeypatch.setattr(
        inner_products,
        "_full_scores",
        lambda *args: pair_counts.append(len(args[1])) or original_full_scores(*args),
    )
    monkeypatch.setattr(inner_products, "CROWDED_SHARE", 1)

    vectors = Rotated.of(embeddings, principal_axes(embeddings))
    queries = vectors.take(slice(0, None, 400))
    _, _, scores = scan_by_norm(
        queries, np.full(50, -np.inf), vectors, np.arange(len(embeddings)), 5
    )
    assert (
        scores.reshape(50, 5) == -np.sort(-queries.exact @ embeddings.T)[:, :5]
    ).all()
    assert sum(pair_counts) < 0.1 * 50 * len(embeddings)
