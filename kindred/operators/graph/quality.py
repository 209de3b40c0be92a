"""Data quality reports and repair for friend lists."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from kindred.operators.graph.links import (
    symmetrize_pairs,
    edges_with_listers,
    find_hot_users,
    explode_links,
    symmetric_links,
)
from kindred.plans.skew import concat_sorted_ids, salted_join


def audit_lists(lists: DataFrame) -> DataFrame:
    """Count the data quality issues that affect scores, by type, for each owner who has any.

    ``n_rows`` counts the owner's rows, and ``n_null`` and ``n_repeated`` their null and duplicate
    entries. Among the listed users, ``n_one_way`` counts those who have a row but do not
    reciprocate, and ``n_unknown`` those who have no row.
    """
    # One row per distinct link; `unanswered` holds the listed user if the link is not reciprocated.
    links = (
        symmetrize_pairs(edges_with_listers(explode_links(lists)), "friend_id")
        .filter("user_id != friend_id AND array_contains(listers, user_id)")
        .selectExpr(
            "user_id",
            "friend_id",
            "IF(size(listers) = 1, friend_id, NULL) AS unanswered",
        )
    )
    unreciprocated_links = links.filter("unanswered IS NOT NULL")
    owners = lists.selectExpr("user_id AS unanswered").distinct()
    dangling_links = salted_join(
        unreciprocated_links,
        owners,
        ["unanswered"],
        find_hot_users(explode_links(lists), "friend_id"),
        "left_anti",
    )

    row_stats = lists.selectExpr(
        "user_id", "coalesce(friends, array()) AS friends"
    ).selectExpr(
        "user_id",
        "size(friends) AS places",
        "size(array_compact(friends)) AS entries",
        "array_contains(friends, user_id) IS TRUE AS loop",
    )
    combined = row_stats.unionByName(links, allowMissingColumns=True).unionByName(
        dangling_links.selectExpr("user_id", "true AS unknown"),
        allowMissingColumns=True,
    )
    report = combined.groupBy("user_id").agg(
        expr("count(places) AS n_rows"),
        expr("sum(places - entries) AS n_null"),
        expr("sum(entries) - count(friend_id) - int(any(loop)) AS n_repeated"),
        expr("any(loop) AS lists_self"),
        expr("count(unanswered) - count(unknown) AS n_one_way"),
        expr("count(unknown) AS n_unknown"),
    )
    return report.filter(
        "n_rows > 1 OR lists_self OR n_null + n_repeated + n_one_way + n_unknown > 0"
    )


def repair_lists(lists: DataFrame) -> DataFrame:
    """Return ``(user_id, friends, n_friends)`` with each user's symmetrized, deduplicated neighbours as a string."""
    links = symmetric_links(lists).unionByName(
        lists.select("user_id"), allowMissingColumns=True
    )
    return concat_sorted_ids(
        links, ["user_id"], "friend_id", text="friends", count="n_friends"
    )


def compute_length_distribution(lists: DataFrame) -> DataFrame:
    """Return list and pair counts per list length, and the share of all pairs from lists at least that long.

    Pairs are counted without being generated: in a sorted list, each entry pairs with every strictly smaller one.
    """
    pair_count_expr = """
        aggregate(
            sort_array(entries),
            struct(CAST(NULL AS BIGINT) AS id, 0L AS seen, 0L AS smaller, 0L AS pairs),
            (s, id) -> struct(
                id AS id, s.seen + 1 AS seen,
                IF(id = s.id, s.smaller, s.seen) AS smaller,
                s.pairs + IF(id = s.id, s.smaller, s.seen) AS pairs),
            s -> s.pairs)
    """
    counts_by_length = (
        lists.selectExpr("coalesce(array_compact(friends), array()) AS entries")
        .selectExpr("size(entries) AS list_length", f"{pair_count_expr} AS pairs")
        .groupBy("list_length")
        .agg(expr("count(*) AS n_lists"), expr("sum(pairs) AS n_pairs"))
    )
    # Unpartitioned windows are safe: there is one row per distinct length, and e entries allow only sqrt(2e) lengths.
    tail_share_expr = "try_divide(sum(n_pairs) OVER (ORDER BY list_length DESC), sum(n_pairs) OVER ()) AS tail_share"
    return counts_by_length.selectExpr("*", tail_share_expr)
