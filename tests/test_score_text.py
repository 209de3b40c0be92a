"""Test that the first stage of the text job sizes its partitions by output pair count rather than input size."""

from itertools import combinations
from pathlib import Path

from kindred.jobs.recommend import write_pair_scores_text
from kindred.operators.graph import pairs
from tests.support import read_output_text


def test_output_partition_count_scales_with_pair_count(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(pairs, "TASK_PAIRS", 1000)
    (tmp_path / "lists.txt").write_text("0\t" + ",".join(map(str, range(300, 0, -1))))
    output_dir = write_pair_scores_text(
        spark, f"{tmp_path}/lists.txt", f"{tmp_path}/out"
    ).pair_scores
    expected = [
        "0,0\t0",
        *(f"{a},{b}\t{int(a > 0)}" for a, b in combinations(range(301), 2)),
    ]
    assert sorted(read_output_text(output_dir).splitlines()) == sorted(expected)
    assert len(list(Path(output_dir).glob("part-*"))) >= 40
