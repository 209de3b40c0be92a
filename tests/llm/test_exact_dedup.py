"""Test that the digest index deduplicates texts across batches, reruns and sessions."""

import hashlib

from kindred.llm.exact_dedup import DigestIndex
from tests.llm.corpus import make_documents, get_executed_plan
from tests.support import rows


def add_batch(index, spark, batch, docs):
    return rows(index.add(make_documents(spark, docs), batch).drop("text_sha256"))


def test_earlier_batches_take_precedence_and_reruns_are_idempotent(spark, tmp_path):
    path = f"{tmp_path}/it's an index"
    first_batch = [(1, "a"), (2, "a"), (3, "A"), (4, None)]
    second_batch = [(9, "a"), (8, ""), (5, "b"), (6, "b"), (3, "A")]
    assert add_batch(
        DigestIndex(spark, path, buckets=3), spark, "monday", first_batch
    ) == [
        (1, 2, 2, False),
        (2, 2, 2, True),
        (3, 3, 1, True),
        (4, 4, 1, True),
    ]
    assert spark.catalog.listTables(pattern="digest_index*") == []

    reopened = DigestIndex(spark, path, buckets=5)
    expected = [
        (3, 3, 1, False),
        (5, 6, 2, False),
        (6, 6, 2, True),
        (8, 4, 1, False),
        (9, 2, 1, False),
    ]
    assert add_batch(reopened, spark, "tuesday", second_batch) == expected
    assert add_batch(reopened, spark, "tuesday", second_batch) == expected
    assert (reopened.buckets, reopened.entries().count()) == (3, 4)


def test_index_lookup_uses_sort_merge_join_and_shuffles_only_the_batch(spark, tmp_path):
    index = DigestIndex(spark, str(tmp_path), buckets=4)
    index.add(make_documents(spark, [(i, str(i)) for i in range(50)]), "first")
    with index.declared() as table:
        plan = get_executed_plan(
            index.meet(
                spark.range(9).selectExpr("unhex(sha2(string(id), 256)) AS digest"),
                table,
            )
        )
    assert (
        plan.count("SortMergeJoin"),
        plan.count("FileScan"),
        plan.count("Exchange"),
    ) == (1, 1, 1)
    assert "Bucketed: true" in plan
    for file in tmp_path.glob("part-*"):
        digests = [row.digest for row in spark.read.parquet(str(file)).collect()]
        assert digests == sorted(digests)


def test_index_deduplicates_across_steps_and_after_compaction(spark, tmp_path):
    index = DigestIndex(spark, f"{tmp_path}/index", buckets=2)
    docs = [(i, str(i % 10)) for i in range(30)]
    docs += [(i, str(i)) for i in (-2, -1)]
    expected = sorted(
        [(i, 20 + i % 10, 3, i >= 20) for i in range(30)]
        + [(i, i, 1, True) for i in (-2, -1)]
    )
    assert (
        rows(index.add(make_documents(spark, docs), "all", steps=3).drop("text_sha256"))
        == expected
    )
    assert index.entries().count() == 12

    compacted = index.compacted(f"{tmp_path}/compacted")
    assert (
        len(list(tmp_path.glob("compacted/part-*")))
        == 2
        < len(list(tmp_path.glob("index/part-*")))
    )
    assert add_batch(compacted, spark, "all", docs) == expected
