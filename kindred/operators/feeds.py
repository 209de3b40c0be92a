"""Build feeds of the documents by a user's friends that are closest to the user's own interests."""

from pyspark.sql import DataFrame

from kindred.functions.vectors import DIMS, squared_distance
from kindred.operators.clustering.pool_search import GroupedNeighbourSearch
from kindred.operators.graph.links import distinct_links, find_hot_users, explode_links
from kindred.operators.graph.ranking import DEFAULT_TOP_N
from kindred.operators.interests import user_profiles
from kindred.plans.scratch import ScratchScope, measured
from kindred.plans.skew import HotKeys, salted_join, top_n

# Authors with up to this many documents are joined directly to their readers, which is cheaper than a search.
MAX_JOINED_POSTS = 64


def build_friend_feeds(
    friend_lists: DataFrame,
    points: DataFrame,
    n: int = DEFAULT_TOP_N,
    dims: int = DIMS,
    recall: float = 0.97,
) -> DataFrame:
    """Return ``(user_id, rank, point_id, author_id, distance)``: ``n`` documents per user, or all if there are fewer.

    ``points`` must be valid, with the author in ``user_id``. A user's interest profile is the mean of their own
    points, and their feed is drawn from the other users in their friend list. Distances are exact and squared, and
    ties are broken by lowest id.

    Readers are not compared with every document of a very prolific author. Instead, :class:`GroupedNeighbourSearch`
    finds roughly the fraction ``recall`` of the nearest ones and substitutes nearby documents for the rest.
    """
    if not 0 < recall <= 1:
        raise ValueError(f"recall must be above 0 and at most 1, got {recall}")
    with ScratchScope(friend_lists.sparkSession) as scope:
        profiles = measured(user_profiles(points, dims))
        prolific = measured(
            profiles.filter(f"n_points > {MAX_JOINED_POSTS}").selectExpr(
                "user_id AS author_id", "n_points"
            )
        )
        hot_authors = HotKeys.from_counts(prolific, ["author_id"], "n_points")
        hot_users = find_hot_users(explode_links(friend_lists), "user_id", "friend_id")
        posts = points.filter("user_id IS NOT NULL").selectExpr(
            "user_id AS author_id", "point_id", "features"
        )
        links = distinct_links(friend_lists).withColumnRenamed("friend_id", "author_id")

        def get_readers_and_posts(how: str) -> tuple[DataFrame, DataFrame]:
            author_links = salted_join(links, prolific, ["author_id"], hot_users, how)
            readers = salted_join(
                author_links, profiles.drop("n_points"), ["user_id"], hot_users
            )
            return readers, salted_join(
                posts, prolific, ["author_id"], hot_authors, how
            )

        scored = _score_posts_by_join(
            *get_readers_and_posts("left_anti"), hot_users, dims
        )
        if not prolific.isEmpty():
            search = GroupedNeighbourSearch(["author_id"], dims, recall)
            scored = scored.unionByName(
                _score_posts_by_search(*get_readers_and_posts("left_semi"), search, n)
            )
        feeds = top_n(scored, ["user_id"], "distance, point_id", n)
        return scope.keep(
            feeds.select("user_id", "rank", "point_id", "author_id", "distance")
        )


def _score_posts_by_join(
    readers: DataFrame, posts: DataFrame, hot_keys: HotKeys, dims: int
) -> DataFrame:
    candidates = salted_join(
        readers.withColumnRenamed("features", "profile"), posts, ["author_id"], hot_keys
    )
    distance = squared_distance("profile", "features", dims)
    return candidates.selectExpr(
        "user_id", "point_id", "author_id", f"{distance} AS distance"
    )


def _score_posts_by_search(
    readers: DataFrame, posts: DataFrame, search: GroupedNeighbourSearch, n: int
) -> DataFrame:
    matches = search.nearest(
        measured(readers.withColumnRenamed("user_id", "point_id")), measured(posts), n
    )
    return matches.selectExpr(
        "point_id AS user_id", "neighbour_id AS point_id", "author_id", "distance"
    )
