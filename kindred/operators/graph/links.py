"""Derive users, directed links and undirected edges from friend lists."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from kindred.plans.skew import HotKeys, salted_join

# SQL expression for an array of a list's owner followed by its entries.
OWNER_AND_FRIENDS = "array_prepend(coalesce(friends, array()), user_id)"


def explode_links(lists: DataFrame) -> DataFrame:
    """One link per non-null entry, repeats and self-listings included."""
    return lists.selectExpr("user_id", "explode(friends) AS friend_id").filter(
        "friend_id IS NOT NULL"
    )


def distinct_links(lists: DataFrame) -> DataFrame:
    """Return the links from each owner to other users, deduplicated across all of the owner's rows."""
    return explode_links(lists).filter("user_id != friend_id").distinct()


def friendship_edges(lists: DataFrame) -> DataFrame:
    """Distinct undirected edges. A listing in either direction makes one; a self-listing a loop."""
    return to_canonical_pairs(explode_links(lists)).distinct()


def undirected_edges(lists: DataFrame) -> DataFrame:
    """Return distinct undirected edges, excluding self-loops."""
    return to_canonical_pairs(
        explode_links(lists).filter("user_id != friend_id")
    ).distinct()


def symmetric_links(lists: DataFrame) -> DataFrame:
    """Return the symmetrized graph: one link in each direction between two users if either lists the other."""
    return symmetrize_pairs(undirected_edges(lists), "friend_id")


def explode_symmetric_links(lists: DataFrame) -> DataFrame:
    """Return :func:`symmetric_links` without deduplication, which avoids a shuffle."""
    return symmetrize_pairs(
        to_canonical_pairs(explode_links(lists).filter("user_id != friend_id")),
        "friend_id",
    )


def edges_with_listers(links: DataFrame) -> DataFrame:
    """Return distinct edges with ``listers``, an array of the one or two endpoints that list the other."""
    edges = to_canonical_pairs(links.selectExpr("*", "user_id AS lister")).groupBy(
        "user_a", "user_b"
    )
    return edges.agg(expr("array_distinct(array(min(lister), max(lister))) AS listers"))


def graph_users(lists: DataFrame) -> DataFrame:
    """Return ``(user_id, owns_list)`` for every id that owns a list or appears in one."""
    ids = lists.selectExpr(f"posexplode({OWNER_AND_FRIENDS}) AS (place, id)").filter(
        "place = 0 OR id IS NOT NULL"
    )
    return ids.groupBy(expr("id AS user_id")).agg(expr("min(place) = 0 AS owns_list"))


def count_in_degrees(links: DataFrame, output_column: str) -> DataFrame:
    """Return ``(user_id, <output_column>)`` with the number of incoming links for each user."""
    return links.groupBy(expr("friend_id AS user_id")).agg(
        expr(f"count(*) AS {output_column}")
    )


def to_canonical_pairs(df: DataFrame, other_column: str = "friend_id") -> DataFrame:
    """Replace ``user_id`` and ``other_column`` with ``user_a`` and ``user_b``, ordered so that ``user_a <= user_b``."""
    return df.selectExpr(
        f"least(user_id, {other_column}) AS user_a",
        f"greatest(user_id, {other_column}) AS user_b",
        "*",
    ).drop("user_id", other_column)


def symmetrize_pairs(pairs: DataFrame, other_column: str = "candidate_id") -> DataFrame:
    """Expand each pair into two ``(user_id, <other_column>, ...)`` rows, one per direction."""
    directed_pairs = pairs.selectExpr(
        f"stack(2, user_a, user_b, user_b, user_a) AS (user_id, {other_column})", "*"
    )
    return directed_pairs.drop("user_a", "user_b")


def find_hot_users(df: DataFrame, *columns: str) -> HotKeys:
    """Find the users that account for a large share of the values in the given id columns."""
    return HotKeys.find(
        df.selectExpr(f"explode(array({', '.join(columns)})) AS id"), ["id"]
    )


def join_both_users(pairs: DataFrame, users: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Left join ``users`` to both sides of each pair, adding its columns as ``*_a`` and ``*_b``."""
    value_columns = [column for column in users.columns if column != "user_id"]
    for side in "ab":
        lookup = users.selectExpr(
            f"user_id AS user_{side}",
            *(f"{name} AS {name}_{side}" for name in value_columns),
        )
        pairs = salted_join(pairs, lookup, [f"user_{side}"], hot_keys, "left")
    return pairs
