"""Generate and score the candidate pairs that can appear in a top-N ranking."""

from collections.abc import Callable, Mapping
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from kindred.operators.graph.hubs import HubIndex, add_hub_scores
from kindred.operators.graph.links import (
    to_canonical_pairs,
    symmetrize_pairs,
    find_hot_users,
)
from kindred.operators.graph.paths import TwoHopGraph
from kindred.operators.graph.tiles import (
    SENT_PATHS,
    label_tiles,
    explode_tile_pairs,
    explode_user_blocks,
)
from kindred.plans.layout import task_count_for_work
from kindred.plans.scratch import measured
from kindred.plans.skew import HotKeys, salted_join

# SQL for each score's contribution from one two-hop path through a list of ``list_size`` entries.
MUTUAL_FRIENDS = {"mutual_friends": "1L"}
ADAMIC_ADAR = {"weight": "1 / ln(list_size)"}

# Maximum number of two-hop paths and links collected into a single user's array (4 MB).
MAX_GATHERED_LOAD = 500_000
# Number of friends per user excluded by an array scan; the rest are excluded by aggregation.
SCANNED_FRIENDS = 48
# Target number of paths per task, small enough to aggregate and rank without spilling.
TASK_PATHS = 1_500_000

# Filters a DataFrame to a subset of users by ``user_id``.
UserFilter = Callable[[DataFrame], DataFrame]


def generate_candidate_pairs(
    graph: TwoHopGraph,
    n: int,
    measures: Mapping[str, str] = MUTUAL_FRIENDS,
    preference: DataFrame | None = None,
    also_nominate: Callable[[HubIndex], DataFrame] | None = None,
    besides: DataFrame | None = None,
) -> DataFrame:
    """Return unlinked pairs with their exact ``measures``, including every user's top ``n`` candidates.

    The guarantee holds for any ranking that increases with the measures and breaks ties by the candidate's
    ``preference`` and id. A ranking with a different tie-breaker must supply the hub members it could
    prefer through ``also_nominate``. Candidates among the pairs in ``besides`` are always included and
    do not count towards any user's ``n``.
    """
    paths = explode_tile_pairs(graph.tiles)
    existing_pairs = to_canonical_pairs(graph.links)
    if graph.hubs is None:
        return _aggregate_path_scores(paths, existing_pairs, measures)
    hub_index = HubIndex(
        graph if besides is None else graph.without(besides), measures, n, preference
    )
    candidates = hub_index.leading_strangers()
    if besides is not None:
        candidates = candidates.union(besides.filter("user_a != user_b"))
    if also_nominate:
        candidates = candidates.unionByName(
            also_nominate(hub_index).filter("user_id != candidate_id")
        )
    pairs = _aggregate_path_scores(
        paths, existing_pairs, measures, to_canonical_pairs(candidates, "candidate_id")
    )
    return add_hub_scores(pairs, hub_index.signatures, measures).filter(
        " OR ".join(f"{name} > 0" for name in measures)
    )


def select_candidates_per_user(
    graph: TwoHopGraph,
    measures: Mapping[str, str],
    selector: Callable[[DataFrame], DataFrame],
    labels: DataFrame | None = None,
    heavy_user_selector: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Apply ``selector`` to each user's ``(user_id, candidate_id, *measures)`` rows in a graph without hubs.

    List blocks are shuffled by user once, then aggregated and selected from within the same task. Individual
    pairs are shuffled only for heavy users, who are passed to ``heavy_user_selector`` if it is given. ``labels``
    is an optional ``(user_id, label)`` covering all entries; it is carried in the blocks and exposed as
    ``user_label`` and ``candidate_label``.
    """
    graph, num_partitions = materialize_tiles(graph), count_gather_tasks(graph)
    # A materialized tile is far smaller than its exploded blocks, so file-based splits would give too few tasks.
    if labels is None:
        num_tile_partitions = task_count_for_work(
            graph.tiles.sparkSession, graph.paths, SENT_PATHS
        )
        user_blocks = explode_user_blocks(
            graph.tiles.repartition(num_tile_partitions, "tile")
        )
    else:
        user_blocks = explode_user_blocks(
            label_tiles(graph.tiles, labels, graph.paths)
        ).selectExpr(
            "user_id.id AS user_id",
            "list_size",
            "seen.id AS seen",
            "user_id.label AS label",
            "seen.label AS labels",
        )
    existing_links = _get_existing_links(graph).selectExpr(
        "user_id", "array(acquaintance) AS seen"
    )
    user_rows = user_blocks.unionByName(existing_links, allowMissingColumns=True)
    agg_exprs = [
        "any(list_size IS NULL) AS known",
        *(f"sum({sql}) AS {name}" for name, sql in measures.items()),
    ]
    explode_exprs = ["explode_outer(seen) AS candidate_id"]
    if labels is not None:
        explode_exprs = [
            "label",
            "inline_outer(arrays_zip(seen, coalesce(labels, array()))) AS (candidate_id, labels)",
        ]
        agg_exprs += ["max(label) AS user_label", "max(labels) AS candidate_label"]

    def aggregate_scores(df: DataFrame) -> DataFrame:
        grouped = df.selectExpr("user_id", "list_size", *explode_exprs).groupBy(
            "user_id", "candidate_id"
        )
        return (
            grouped.agg(*map(expr, agg_exprs))
            .filter("NOT known AND user_id != candidate_id")
            .drop("known")
        )

    heavy_users = find_heavy_users(graph)
    if heavy_users.isEmpty():
        return selector(
            aggregate_scores(user_rows.repartition(num_partitions, "user_id"))
        )
    hot_keys = HotKeys.from_counts(heavy_users, ["user_id"], "load")
    light_rows, heavy_rows = (
        salted_join(user_rows, heavy_users, ["user_id"], hot_keys, how)
        for how in ("left_anti", "left_semi")
    )
    selected = selector(
        aggregate_scores(light_rows.repartition(num_partitions, "user_id"))
    )
    return selected.unionByName(
        (heavy_user_selector or selector)(aggregate_scores(heavy_rows))
    )


def materialize_tiles(graph: TwoHopGraph) -> TwoHopGraph:
    """Return the graph with a ``tile`` id on each tile, materialized so that the ids are stable across retries."""
    return replace(
        graph,
        tiles=measured(
            graph.tiles.selectExpr("*", "monotonically_increasing_id() AS tile")
        ),
    )


def count_gather_tasks(graph: TwoHopGraph) -> int:
    """Return the number of tasks to use when partitioning paths by user."""
    return task_count_for_work(graph.tiles.sparkSession, graph.paths, TASK_PATHS)


def find_hot_candidates(graph: TwoHopGraph, pairs: DataFrame) -> HotKeys:
    """Find users who appear in many candidate ``pairs``. Without hubs, the far smaller links table is enough."""
    return (
        find_hot_users(graph.links, "friend_id")
        if graph.hubs is None
        else find_hot_users(pairs, "user_a", "user_b")
    )


def build_graph_with_loads(lists: DataFrame) -> TwoHopGraph:
    """Build the graph with precomputed user loads, so that :func:`find_heavy_users` need not rescan ``lists``."""
    return TwoHopGraph.from_lists(lists, max_load=MAX_GATHERED_LOAD)


def find_heavy_users(graph: TwoHopGraph) -> DataFrame:
    """Return a materialized ``(user_id, load)`` for users who are in a hub or have too many paths to collect."""
    loads = graph.loaded
    if loads is None:
        loads = explode_user_blocks(graph.tiles).selectExpr(
            "user_id", "size(seen) AS load"
        )
        loads = loads.unionByName(
            _get_existing_links(graph).selectExpr("user_id", "1 AS load")
        )
    elif graph.hubs is None:
        return loads
    if graph.hubs is not None:
        loads = loads.unionByName(graph.hubs.selectExpr("user_id", "NULL AS load"))
    totals = loads.groupBy("user_id").agg(
        expr("sum(load) AS load"), expr("any(load IS NULL) AS in_hub")
    )
    return measured(
        totals.filter(f"in_hub OR load > {MAX_GATHERED_LOAD}").drop("in_hub")
    )


def top_candidates_for_light_users(
    graph: TwoHopGraph, n: int, user_filter: UserFilter
) -> DataFrame:
    """Return ``(user_id, candidate_id, mutual_friends)`` rows that include each light user's top ``n``.

    Avoids shuffling pairs by collecting each user's blocks into one sorted array. Most ids in it
    occur once, and only the ``n`` lowest of those can be ranked, so only the repeated ids and the
    first ``n`` unlinked ids are kept as candidate rows.
    """
    user_rows = user_filter(
        explode_user_blocks(graph.tiles).unionByName(
            _get_existing_links(graph), allowMissingColumns=True
        )
    )
    collected = (
        user_rows.repartition(count_gather_tasks(graph), "user_id")
        .groupBy("user_id")
        .agg(
            expr("sort_array(flatten(collect_list(seen))) AS seen"),
            expr("array_prepend(collect_set(acquaintance), user_id) AS known"),
        )
    )
    # The first unlinked ids are nearly always in a short prefix; otherwise fall back to the full array.
    prefix_search, full_search = (
        f"slice(array_except({ids}, known), 1, {n})"
        for ids in (f"slice(seen, 1, {8 * n})", "seen")
    )
    unlinked_ids = f"IF(size({prefix_search}) = {n}, {prefix_search}, {full_search})"
    # Concatenate three segments: the paths, the known users beyond the scan limit, and the unlinked ids.
    unscanned_ids = f"slice(known, {SCANNED_FRIENDS + 1}, size(known))"
    columns = (
        f"slice(known, 1, {SCANNED_FRIENDS}) AS scanned",
        "size(seen) AS paths_end",
        f"size(seen) + size({unscanned_ids}) AS known_end",
        f"concat(seen, {unscanned_ids}, {unlinked_ids}) AS ids",
    )
    # As plain columns these would be inlined where they are used and re-evaluated for every path.
    segments = collected.selectExpr(
        "user_id", f"inline_outer(array(struct({', '.join(columns)})))"
    )
    is_repeated = "candidate_id = get(ids, at - 1) OR (at + 1 < paths_end AND candidate_id = ids[at + 1])"
    # With a non-outer explode, Catalyst would build every array a second time to check whether it is empty.
    return (
        segments.selectExpr("*", "posexplode_outer(ids) AS (at, candidate_id)")
        .filter(
            f"at >= paths_end OR (({is_repeated}) AND NOT array_contains(scanned, candidate_id))"
        )
        .groupBy("user_id", "candidate_id")
        .agg(
            expr("count_if(at < paths_end) AS paths"),
            expr("any(at >= paths_end AND at < known_end) AS known"),
        )
        .filter("NOT known")
        .selectExpr("user_id", "candidate_id", "greatest(paths, 1L) AS mutual_friends")
    )


def top_candidates_for_heavy_users(
    graph: TwoHopGraph,
    n: int,
    user_filter: UserFilter,
    measures: Mapping[str, str] = MUTUAL_FRIENDS,
) -> DataFrame:
    """Return scored candidates that include each heavy user's top ``n``, aggregating path rows across the cluster."""

    def to_directed_pairs(
        df: DataFrame, candidate_expr: str, *extra_cols: str
    ) -> DataFrame:
        return user_filter(df).selectExpr(
            "user_id AS user_a", f"{candidate_expr} AS user_b", *extra_cols
        )

    paths = to_directed_pairs(
        explode_user_blocks(graph.tiles), "explode(seen)", "list_size"
    ).filter("user_a != user_b")
    existing_pairs = to_directed_pairs(_get_existing_links(graph), "acquaintance")
    if graph.hubs is None:
        pairs = _aggregate_path_scores(paths, existing_pairs, measures)
    else:
        hub_index = HubIndex(graph, measures, n)
        candidates = to_directed_pairs(hub_index.leading_strangers(), "candidate_id")
        pairs = add_hub_scores(
            _aggregate_path_scores(paths, existing_pairs, measures, candidates),
            hub_index.signatures,
            measures,
        )
    return pairs.withColumnsRenamed({"user_a": "user_id", "user_b": "candidate_id"})


def _get_existing_links(graph: TwoHopGraph) -> DataFrame:
    return symmetrize_pairs(to_canonical_pairs(graph.links), "acquaintance")


def _aggregate_path_scores(
    paths: DataFrame,
    known: DataFrame,
    measures: Mapping[str, str],
    extra_candidates: DataFrame | None = None,
) -> DataFrame:
    """Sum path scores per pair, excluding ``known`` pairs. Extra candidates without paths get null scores."""
    rows = paths.selectExpr(
        "user_a", "user_b", *(f"{sql} AS {name}" for name, sql in measures.items())
    )
    rows = rows.unionByName(
        known.selectExpr("*", "true AS known"), allowMissingColumns=True
    )
    if extra_candidates is not None:
        rows = rows.unionByName(extra_candidates, allowMissingColumns=True)
    return (
        rows.groupBy("user_a", "user_b")
        .agg(
            expr("max(known) AS known"),
            *(expr(f"sum({name}) AS {name}") for name in measures),
        )
        .filter("known IS NULL")
        .drop("known")
    )
