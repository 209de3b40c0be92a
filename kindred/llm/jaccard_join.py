"""Exact Jaccard similarity self-join with adaptive prefix filtering (Wang, Li and Feng, 2012).

The tokens of each set are sorted by ascending frequency. Two sets that must share ``overlap``
tokens share one before their last ``overlap - 1``, and each token added to both prefixes requires
one more match. The prefix length is chosen per set from its estimated number of candidates.
Only pairs with enough prefix matches are compared in full.

Throughout, ``sets`` has a unique long ``node``, its distinct ``tokens`` and the token count ``n``.
"""

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from kindred.llm.crowds import link_hot_buckets
from kindred.operators.graph.structure import find_components
from kindred.plans.layout import with_non_inlined_column
from kindred.plans.scratch import measured
from kindred.plans.skew import HotKeys, grid_join, salted_join

# Maximum number of tokens by which a prefix is extended.
MAX_EXTRA_TOKENS = 32
# When linking components, tokens with up to this many postings are joined pairwise; the rest are processed in tiles.
MAX_PAIRWISE_POSTINGS = 16

_POSTING_COLUMNS = ["token", "node", "n", "room"]
_B_IS_SMALLER = "(n_b < n_a OR n_b = n_a AND node_b < node_a)"


def min_overlap(threshold: Fraction, n: str = "n") -> str:
    """Return SQL for the minimum overlap between a set of size ``n`` and any set similar to it."""
    return f"(({threshold.numerator}L * {n} + {threshold.denominator - 1}) DIV {threshold.denominator})"


def min_pair_overlap(threshold: Fraction, n_a: str = "n_a", n_b: str = "n_b") -> str:
    """Return SQL for the overlap that is necessary and sufficient for two sets of these sizes to be similar."""
    divisor = threshold.numerator + threshold.denominator
    return f"(({threshold.numerator}L * ({n_a} + {n_b}) + {divisor - 1}) DIV {divisor})"


@dataclass(frozen=True)
class PrefixIndex:
    """An index of ``sets`` and their adaptive ``prefixes`` for similarity joins.

    Each row of ``prefixes`` has the ``node``, ``n``, the ``prefix`` excluding tokens unique to that set,
    the number of ``extra`` tokens it was extended by, and the number of tokens in the ``tail`` after it.
    """

    sets: DataFrame
    prefixes: DataFrame
    threshold: Fraction
    hot_tokens: HotKeys

    @classmethod
    def build(cls, sets: DataFrame, threshold: Fraction) -> "PrefixIndex":
        """Count token frequencies and select the prefixes. ``sets`` is read several times."""
        tokens = sets.selectExpr("node", "n", "explode(tokens) AS token")
        shared_tokens = measured(
            tokens.groupBy("token")
            .agg(expr("count(*) - 1 AS others"))
            .filter("others > 0")
        )
        hot_tokens = HotKeys.from_counts(shared_tokens, ["token"], "others")

        cumulative_window = "PARTITION BY node ORDER BY extra ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
        ranked = (
            salted_join(tokens, shared_tokens, ["token"], hot_tokens)
            .selectExpr(
                "*",
                "row_number() OVER (PARTITION BY node ORDER BY others DESC, token DESC) - 1 AS tail",
            )
            .selectExpr("*", f"{min_overlap(threshold)} - 1 - tail AS extra")
            .filter(f"extra <= {MAX_EXTRA_TOKENS}")
            .selectExpr(
                "*",
                f"sum(others) OVER ({cumulative_window}) AS matches",
                f"sum(IF(extra <= 0, others, 0)) OVER ({cumulative_window}) AS candidates",
            )
            .filter("candidates > 0")
        )
        # Cost model: every candidate is compared with the prefix, and those with enough matches with the full set.
        # Each of the latter needs extra + 1 prefix matches, so the total match count bounds their number.
        cost = "double(candidates) * (n - tail) + least(candidates, matches / (extra + 1)) * n"
        prefixes = (
            ranked.groupBy("node", "n")
            .agg(
                expr("sort_array(collect_list(struct(extra, token))) AS longest"),
                expr(
                    f"min(IF(extra >= 0, struct({cost} AS cost, int(extra) AS extra, tail), NULL)) AS best"
                ),
            )
            .selectExpr(
                "node",
                "n",
                "filter(longest, t -> t.extra <= best.extra).token AS prefix",
                "best.extra",
                "best.tail",
            )
        )
        return cls(sets, measured(prefixes), threshold, hot_tokens)

    def similar_pairs(self) -> DataFrame:
        """Return each similar pair once, as ``node_a``, ``node_b`` and ``similarity``."""
        postings = self._postings().select(*_POSTING_COLUMNS)
        posting_pairs = grid_join(
            _suffix_columns(postings, "a", "token"),
            _suffix_columns(self._as_smaller(postings), "b", "token"),
            ["token"],
        )
        return self._verified(posting_pairs.filter(_B_IS_SMALLER))

    def components(self) -> DataFrame:
        """Return the connected ``component`` (lowest reachable node) of each ``node`` that is similar to another.

        A large cluster of near-duplicates has too many pairs to enumerate, so each set is first compared with
        one leader per prefix token, which links most of such a cluster. The full join then only has to
        consider pairs that are still in different components, and misses no link between them.
        """
        postings = self._postings()
        leader_pairs = postings.selectExpr(
            "node AS node_a", "n AS n_a", "room AS room_a", "leader.*"
        )
        initial = _connected_components(
            self._verified(leader_pairs.filter("node_a != node_b"))
        )

        labelled = postings.join(initial, "node", "left").selectExpr(
            *_POSTING_COLUMNS, "coalesce(component, node) AS component"
        )
        merged = _connected_components(
            self._across_components(labelled).toDF("node_a", "node_b")
        )

        component_map = merged.selectExpr("node AS component", "component AS final")
        remapped = salted_join(
            initial,
            component_map,
            ["component"],
            HotKeys.find(initial, ["component"]),
            "left",
        )
        return (
            remapped.selectExpr("node", "coalesce(final, component) AS component")
            .unionByName(merged)
            .distinct()
        )

    def _as_smaller(self, postings: DataFrame) -> DataFrame:
        """Filter to the postings through which a set can match one of equal or larger size."""
        return postings.filter(f"room >= {min_pair_overlap(self.threshold, 'n', 'n')}")

    def _postings(self) -> DataFrame:
        """Return the postings of the unextended prefixes, with ``room``, the maximum overlap from that token onward.

        A posting is dropped if ``room`` is too small even for the smallest set with the same token. A token's
        ``leader`` is the set in which it appears earliest, and which therefore has the fewest rarer tokens.
        """
        postings = self.prefixes.selectExpr(
            "node",
            "n",
            "tail + size(prefix) AS n_shared",
            "posexplode(slice(prefix, 1, size(prefix) - extra)) AS (place, token)",
        ).selectExpr("token", "node", "n", "n_shared - place AS room")
        leader = expr(
            "min(struct(n - room AS before, node AS node_b, n AS n_b, room AS room_b)) AS leader"
        )
        token_stats = postings.groupBy("token").agg(
            leader, expr("min(n) AS smallest"), expr("count(*) AS holders")
        )
        shared_postings = salted_join(
            postings,
            measured(token_stats.filter("holders > 1")),
            ["token"],
            self.hot_tokens,
        )
        positional_filter = (
            f"room >= {min_pair_overlap(self.threshold, 'n', 'smallest')}"
        )
        return measured(
            shared_postings.filter(positional_filter).select(
                *_POSTING_COLUMNS, "leader"
            )
        )

    def _across_components(self, postings: DataFrame) -> DataFrame:
        """Return enough ``(component_a, component_b)`` edges to connect all components that have a similar pair.

        The sets containing a frequent token form a hot bucket, keyed by their minimum node hash (``crowd``). Tokens
        that occur in mostly the same sets thus share a bucket, whose members are compared once for all of them.
        """
        cross_component_tokens = measured(
            postings.groupBy("token")
            .agg(
                expr("count(*) AS holders"),
                expr("min(xxhash64(node)) AS crowd"),
                expr("min(component) < max(component) AS contested"),
            )
            .filter("contested")
        )
        postings = measured(
            salted_join(postings, cross_component_tokens, ["token"], self.hot_tokens)
        )
        rare_postings = postings.filter(f"holders <= {MAX_PAIRWISE_POSTINGS}")
        posting_pairs = _suffix_columns(rare_postings, "a", "token").join(
            _suffix_columns(self._as_smaller(rare_postings), "b", "token"), "token"
        )
        edge_cols = ["component_a", "component_b"]
        links = self._verified(
            posting_pairs.filter(f"component_a != component_b AND {_B_IS_SMALLER}"),
            *edge_cols,
        ).select(*edge_cols)

        hot_members = postings.filter(f"holders > {MAX_PAIRWISE_POSTINGS}").select(
            "crowd", "node", "n", "component"
        )
        if hot_members.isEmpty():
            return links
        sets = self.prefixes.select("node", "prefix", "tail").join(
            self.sets.select("node", "tokens"), "node"
        )
        return links.unionByName(
            link_hot_buckets(hot_members.distinct(), sets, self.threshold)
        )

    def _verified(self, met: DataFrame, *carried: str) -> DataFrame:
        """Return the similar pairs among joined postings ``met``: filter by position, then prefix, then verify in full."""
        required_overlap = min_pair_overlap(self.threshold)
        pair_cols = ["node_a", "node_b", *carried]
        candidates = measured(
            met.filter(f"least(room_a, room_b) >= {required_overlap}")
            .select(*pair_cols)
            .distinct()
        )
        hot_nodes = HotKeys.find(
            candidates.selectExpr("explode(array(node_a, node_b)) AS node"), ["node"]
        )

        def join_both_sides(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
            for side in "ab":
                pairs = salted_join(
                    pairs,
                    _suffix_columns(nodes, side),
                    [f"node_{side}"],
                    hot_nodes,
                    "left",
                )
            return pairs

        prefix_filtered = join_both_sides(candidates, self.prefixes).filter(
            f"size(array_intersect(prefix_a, prefix_b)) >= {required_overlap} - greatest(tail_a, tail_b)"
        )
        with_tokens = join_both_sides(prefix_filtered.select(*pair_cols), self.sets)
        return (
            with_non_inlined_column(
                with_tokens, "shared", "size(array_intersect(tokens_a, tokens_b))"
            )
            .filter(f"shared >= {required_overlap}")
            .selectExpr(*pair_cols, "shared / (n_a + n_b - shared) AS similarity")
        )


def _suffix_columns(df: DataFrame, suffix: str, *join_keys: str) -> DataFrame:
    return df.withColumnsRenamed(
        {name: f"{name}_{suffix}" for name in df.columns if name not in join_keys}
    )


def _connected_components(links: DataFrame) -> DataFrame:
    adjacency_lists = measured(
        links.selectExpr("node_a AS user_id", "array(node_b) AS friends")
    )
    return measured(
        find_components(adjacency_lists).selectExpr(
            "user_id AS node", "component_id AS component"
        )
    )
