"""Test that manifests match brute-force Merkle trees and that audits report exactly the changed rows."""

from collections import Counter
from dataclasses import replace

import pytest

from kindred.llm.manifest import Manifest
from kindred.llm.tables import SCHEMAS
from kindred.sources.tables import create_small_dataframe
from tests.llm import merkle
from tests.llm.corpus import EDGE_CASE_ROWS, count_by_row, with_clashing_columns

# Source names that sort differently in UTF-8 and UTF-16, with row counts near powers of the tree arity.
SOURCE_SIZES = {None: 4, "": 1, "a": 2, "B": 3, "b": 9, "～": 10, "😀": 28, "hot": 130}


def table(spark, rows):
    return create_small_dataframe(spark, rows, SCHEMAS["documents"])


def make_manifest_rows():
    sources = [source for source, size in SOURCE_SIZES.items() for _ in range(size)]
    rows = [
        (i * 37 % 211 - 50, f"tëxt\n{i}", "en", source, i)
        for i, source in enumerate(sources)
    ]
    return (
        rows
        + [(*row, None, "odd", None) for row in EDGE_CASE_ROWS]
        + [(900, "-", "", "copies", -1)] * 40
    )


@pytest.mark.parametrize("arity", [3, 5])
def test_entries_match_brute_force(spark, tmp_path, arity):
    rows = make_manifest_rows()
    Manifest.write(
        with_clashing_columns(table(spark, rows)).repartition(5),
        f"{tmp_path}/manifest",
        arity=arity,
    )
    actual = Manifest.open(spark, f"{tmp_path}/manifest").entries().collect()
    expected = [
        (row[0], row[3], merkle.hash_leaf(row), *rest)
        for row, *rest in merkle.entries(rows, arity)
    ]
    assert Counter(
        (*row[:-1], tuple(map(tuple, row.proof))) for row in actual
    ) == Counter(expected)


def test_changes_since_reports_added_removed_and_changed_rows(spark, tmp_path):
    common_rows = [(1, "x", "still"), (2, None, "still"), (3, "x", "a"), (6, "x", None)]
    old_rows = [(4, "x", "a"), (5, "x", "a"), (None, "", None), (7, "x", "gone")]
    new_rows = [(4, "y", "a"), (5, "x", "b"), (None, None, None), (6, "x", None)]
    release_dfs = (
        table(
            spark,
            [
                (doc_id, text, "en", source, 1)
                for doc_id, text, source in common_rows + rows
            ],
        )
        for rows in (old_rows, new_rows)
    )
    old_manifest, new_manifest = (
        Manifest.write(docs, f"{tmp_path}/{release}")
        for release, docs in enumerate(release_dfs)
    )
    changed = [(4, "a", "changed"), (6, None, "changed"), (None, None, "changed")]
    added_or_removed = [(5, "a", "removed"), (5, "b", "added"), (7, "gone", "removed")]
    assert count_by_row(new_manifest.changes_since(old_manifest)) == count_by_row(
        changed + added_or_removed
    )
    assert new_manifest.changes_since(new_manifest).isEmpty()
    with pytest.raises(ValueError, match="same fields"):
        new_manifest.changes_since(replace(old_manifest, fields=["text"]))


def test_single_row_root_equals_leaf_hash(spark, tmp_path):
    row = (1, None, None, None, None)
    manifest = Manifest.write(table(spark, [row]), f"{tmp_path}/manifest")
    (entry,) = manifest.audit(table(spark, [row])).collect()
    assert (
        entry.leaf
        == entry.subroot
        == entry.folded_root
        == manifest.root
        == merkle.hash_leaf(row)
    )
    assert entry.proof == [] and entry.verified


def test_empty_corpus_has_no_root_and_write_rejects_existing_path_or_invalid_arity(
    spark, tmp_path
):
    assert Manifest.write(table(spark, []), f"{tmp_path}/manifest").root is None
    with pytest.raises(FileExistsError):
        Manifest.write(table(spark, []), f"{tmp_path}/manifest")
    with pytest.raises(ValueError, match="arity"):
        Manifest.write(table(spark, []), f"{tmp_path}/other", arity=1)
