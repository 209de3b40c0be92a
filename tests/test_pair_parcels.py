"""The pairs of a large graph are shuffled packed and saved compressed, with the same scores."""

import gzip
import math
import random
from pathlib import Path

import pytest

from kindred.jobs import recommend
from kindred.operators.graph import pairs
from tests.failures import configured
from tests.support import rows, read_output_text, shuffled_megabytes


def test_a_large_graph_takes_few_bytes_a_pair_to_shuffle_and_to_save(spark, tmp_path):
    count, length = 5500, 64
    ids = random.Random(0).sample(range(10**6), count * length)
    lines = (f"{-1 - at}\t{','.join(map(str, ids[at::count]))}" for at in range(count))
    (tmp_path / "lists.txt").write_text("\n".join(lines))
    with configured(spark, {"spark.sql.shuffle.partitions": "64"}), shuffled_megabytes(
        spark
    ) as shuffled:
        folder = recommend.write_pair_scores_text(
            spark, f"{tmp_path}/lists.txt", f"{tmp_path}/out"
        ).pair_scores
    paths = count * math.comb(length, 2)
    totals = recommend.read_pair_scores(spark, folder).selectExpr(
        "count_if(mutual_friends = 0)", "sum(mutual_friends)"
    )
    assert tuple(totals.first()) == (count * (length + 1), paths)
    assert shuffled[0] * 1e6 < 3.5 * paths
    assert sum(path.stat().st_size for path in Path(folder).glob("part-*")) < 6 * paths


def test_compressed_scores_hold_the_same_text_and_rank_alike(
    spark, tmp_path, monkeypatch
):
    (tmp_path / "lists.txt").write_text(
        "1\t2,3,4\n2\t1,3,6\n3\t1,2,6\n4\t1,5\n5\t4\n6\t2,3\n7"
    )
    monkeypatch.setattr(recommend, "PLAIN_PAIRS", 0)
    compressed = recommend.recommend_text(
        spark, f"{tmp_path}/lists.txt", f"{tmp_path}/compressed"
    )
    recommend.write_pair_scores_text(
        spark, f"{tmp_path}/lists.txt", f"{tmp_path}/plain", compress=False
    )
    plain = recommend.resume_recommend_text(spark, f"{tmp_path}/plain")
    text = b"".join(
        gzip.decompress(path.read_bytes())
        for path in Path(compressed.pair_scores).glob("part-*")
    )
    assert sorted(text.decode().splitlines()) == sorted(
        read_output_text(plain.pair_scores).splitlines()
    )
    assert (
        read_output_text(compressed.recommendations)
        == read_output_text(plain.recommendations)
        != ""
    )
