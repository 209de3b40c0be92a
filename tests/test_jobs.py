"""The batch jobs from files to files, including failures and restarts."""

from dataclasses import replace
from pathlib import Path

import pytest
from kindred.jobs import load, recommend
from kindred.sources import files
from tests.support import rows, read_output_text

EXPECTED_RECOMMENDATIONS = "1\t6,5\n2\t4\n3\t4\n4\t2,3\n5\t1\n6\t1\n10\t\n"


@pytest.fixture
def adjacency(tmp_path):
    source = tmp_path / "adjacency"
    source.mkdir()
    (source / "a.txt").write_text("1\t2,3,4\n2\t1,3,6\n3\t1,2,6\n")
    (source / "b.txt").write_text("user\tfriends\n4\t1,5\n5\t4\n6\t2,3\n10")
    return str(source)


def inject_failure_before_rename(monkeypatch, ending):
    """Make the run stop just as it is about to give a file or folder its final name."""
    rename = files.rename

    def failing(spark, source, target):
        if target.endswith(ending):
            monkeypatch.setattr(files, "rename", rename)
            raise OSError("lost the file system")
        rename(spark, source, target)

    monkeypatch.setattr(files, "rename", failing)


def get_modification_times(folder):
    return {path: path.stat().st_mtime_ns for path in Path(folder).rglob("*")}


def test_recommendations_from_text_to_text(spark, adjacency, tmp_path):
    folders = recommend.recommend_text(spark, adjacency, f"{tmp_path}/out")
    assert read_output_text(folders.recommendations) == EXPECTED_RECOMMENDATIONS
    assert {"1,6\t2", "2,3\t0", "10,10\t0"} <= set(
        read_output_text(folders.pair_scores).splitlines()
    )
    assert rows(spark.read.parquet(folders.quarantine)) == [
        ("b.txt", "user\tfriends", "bad_owner")
    ]
    with pytest.raises(FileExistsError):
        recommend.recommend_text(spark, adjacency, f"{tmp_path}/out")


def test_the_direct_job_gives_the_same_text_without_pair_scores(
    spark, adjacency, tmp_path
):
    folders = recommend.recommend_text_directly(spark, adjacency, f"{tmp_path}/out")
    assert read_output_text(folders.recommendations) == EXPECTED_RECOMMENDATIONS
    assert not Path(folders.pair_scores).exists()


def test_ranking_restarts_from_the_saved_scores_alone(
    spark, adjacency, tmp_path, monkeypatch
):
    inject_failure_before_rename(monkeypatch, "/recommendations")
    with pytest.raises(OSError, match="lost"):
        recommend.recommend_text(spark, adjacency, f"{tmp_path}/out")
    scores = get_modification_times(tmp_path / "out/pair_scores")
    folders = recommend.resume_recommend_text(spark, f"{tmp_path}/out")
    assert (
        read_output_text(folders.recommendations),
        get_modification_times(folders.pair_scores),
    ) == (EXPECTED_RECOMMENDATIONS, scores)


def test_unfinished_scores_are_not_ranked(spark, adjacency, tmp_path, monkeypatch):
    inject_failure_before_rename(monkeypatch, "/pair_scores")
    with pytest.raises(OSError, match="lost"):
        recommend.recommend_text(spark, adjacency, f"{tmp_path}/out")
    with pytest.raises(FileNotFoundError):
        recommend.resume_recommend_text(spark, f"{tmp_path}/out")
    folders = recommend.resume_recommend_text(spark, f"{tmp_path}/out", adjacency)
    assert read_output_text(folders.recommendations) == EXPECTED_RECOMMENDATIONS
