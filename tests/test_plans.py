"""Test that salting skewed keys preserves results and that the main queries have the expected physical plans."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from kindred.operators.graph import tiles
from kindred.plans import skew
from kindred.plans.scratch import (
    ScratchScope,
    measured,
    scratch_path,
    get_checkpoint_dir,
)
from kindred.plans.skew import HotKeys, concat_sorted_ids, top_n
from kindred.queries import clusters, fitting, graph, recommendations
from kindred.sources.points import parse_points
from kindred.sources.tables import read_table, save_table, create_small_dataframe
from tests.support import data_folder, rows


@pytest.fixture
def lopsided(spark):
    """Return a skewed DataFrame in which key 0 holds a third of the rows."""
    return spark.range(300).selectExpr("IF(id % 3 = 0, 0, id DIV 2) AS key", "id")


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


def test_salt_count_scales_with_key_frequency(spark):
    counts_df = create_small_dataframe(
        spark, list(enumerate([49_999, 50_000, 1_000_000, 10**12])), "key INT, n BIGINT"
    )
    salt_count_expr = HotKeys.from_counts(counts_df, ["key"], "n").salts(
        ["key"], tasks=40_000
    )
    assert rows(counts_df.selectExpr("key", salt_count_expr)) == list(
        enumerate([1, 2, 32, 40_000])
    )


@pytest.fixture
def plain_shuffles(spark):
    """Disable broadcast joins and AQE partition coalescing so joins run as they would on large tables."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


def test_scratch_scope_deletes_only_its_own_tables(spark):
    def exists(df):
        return Path(df.inputFiles()[0].removeprefix("file:")).exists()

    unscoped_df = measured(spark.range(1))
    with pytest.raises(ZeroDivisionError), ScratchScope(spark) as outer:
        with ScratchScope(spark) as inner:
            intermediate_df = measured(spark.range(2))
            retained_df = inner.keep(intermediate_df)
        assert (exists(intermediate_df), exists(retained_df)) == (False, True)
        result_df = outer.keep(retained_df)
        saved_df = save_table(result_df, scratch_path(spark, "model"))
        raise ZeroDivisionError
    assert (exists(unscoped_df), exists(retained_df), rows(result_df)) == (
        True,
        False,
        [(0,), (1,)],
    )
    assert not exists(saved_df)


def test_top_n_is_unchanged_above_group_limit_pushdown_threshold(lopsided, monkeypatch):
    expected = rows(top_n(lopsided, ["key"], "id DESC", 5))
    monkeypatch.setattr(skew, "GROUP_LIMIT_PUSHDOWN", 4)
    assert rows(top_n(lopsided, ["key"], "id DESC", 5)) == expected


def test_ids_are_concatenated_in_numeric_order_across_ranges(spark):
    ids = [2**40, 10, None, -(2**63), 9, 65536, -1, 65535]
    df = create_small_dataframe(
        spark, [*((1, value) for value in ids), (2, None)], "key INT, id BIGINT"
    )
    assert rows(concat_sorted_ids(df, ["key"], "id", "ids", "n")) == [
        (1, f"{-(2**63)},-1,9,10,65535,65536,{2**40}", 7),
        (2, "", 0),
    ]


def test_checkpoint_dir_is_required_on_a_cluster():
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=lambda _: None
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))
    configured_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared/"}, sparkContext=context
    )
    assert get_checkpoint_dir(configured_session) == "hdfs:///shared"


@pytest.mark.parametrize(
    "query", [recommendations.top_candidates, recommendations.recommend_jaccard]
)
def test_rankings_run_in_jvm_and_use_window_group_limit(spark, plan_of, query):
    plan = plan_of(query(spark, data_folder("sf0.001")))
    assert "WindowGroupLimit" in plan
    assert not any(
        node in plan for node in ("Python", "Arrow", "CartesianProduct", "NestedLoop")
    )


def test_pair_scores_use_partial_aggregation_and_no_join(spark, plan_of):
    plan = plan_of(graph.pair_scores(spark, data_folder("sf0.001")))
    assert "partial_count" in plan
    assert "Join" not in plan


@pytest.mark.parametrize(("tasks", "dealings"), [(8, 1), (4000, 2)])
def test_lists_are_repartitioned_twice_only_for_high_task_counts(
    spark, plan_of, monkeypatch, tasks, dealings
):
    monkeypatch.setattr(tiles, "task_count", lambda _: tasks)
    assert (
        plan_of(graph.mutual_friend_counts(spark, data_folder("sf0.001"))).count(
            "RoundRobin"
        )
        == dealings
    )


@pytest.mark.parametrize(
    "query", [clusters.assign_clusters, clusters.centroid_distances_l2]
)
def test_assignment_uses_one_pruned_scan_and_no_shuffle(spark, plan_of, query):
    plan = plan_of(query(spark, data_folder("sf0.001")))
    assert (
        plan.count("FileScan"),
        plan.count("ArrowEvalPython"),
        plan.count("Exchange"),
    ) == (1, 1, 0)
    assert "ReadSchema: struct<point_id:bigint,features:array<double>>" in plan


@pytest.mark.parametrize("query", [fitting.kmeans_step, clusters.clustering_cost])
def test_single_pass_queries_do_not_cache(spark, monkeypatch, query):
    for method in ("persist", "cache"):
        monkeypatch.setattr(
            type(spark.range(0)),
            method,
            lambda *_: pytest.fail("the points were cached"),
        )
    assert query(spark, data_folder("sf0.001")).collect()


def test_point_lines_are_parsed_once(spark, plan_of):
    lines_df = read_table(spark, data_folder("sf0.001"), "point_lines")
    assert plan_of(parse_points(lines_df).good).count("as array<double>") == 1
