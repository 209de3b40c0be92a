"""Train a link prediction model on past ``add`` events to predict which candidates become friends."""

import math
from collections.abc import Iterator
from dataclasses import astuple, dataclass

import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import DenseMatrix
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, arrow_udf, expr, lit, sort_array

from kindred.functions.offers import (
    ADDED,
    LINKED,
    build_candidate_features,
    packed_blocks,
)
from kindred.operators.graph.contenders import (
    MUTUAL_FRIENDS,
    UserFilter,
    find_heavy_users,
    generate_candidate_pairs,
    count_gather_tasks,
    find_hot_candidates,
    top_candidates_for_heavy_users,
    materialize_tiles,
)
from kindred.operators.graph.hubs import HubIndex
from kindred.operators.graph.links import (
    to_canonical_pairs,
    symmetrize_pairs,
    count_in_degrees,
    join_both_users,
)
from kindred.operators.graph.paths import TwoHopGraph
from kindred.operators.graph.ranking import DEFAULT_TOP_N
from kindred.operators.graph.tiles import label_tiles, explode_tile_sides
from kindred.plans.scratch import materialize, measured
from kindred.plans.skew import HotKeys, salted_join, top_n
from kindred.sources.tables import create_small_dataframe

# "closeness" weights each shared list by the inverse of its length. It uses fixed-point
# integers so that the sum does not depend on aggregation order.
CLOSENESS_SCALE = 1 << 32
MEASURES = MUTUAL_FRIENDS | {"closeness": f"({CLOSENESS_SCALE} DIV list_size)"}
FEATURES = [
    "ln(mutual_friends)",
    f"ln(closeness / {CLOSENESS_SCALE})",
    "ln(double(listers_a) * listers_b)",
]
# Training examples are aggregated into feature bins of this width, so the optimizer iterates over a small table.
FEATURE_BIN_WIDTH = 0.125

_CANDIDATE_FEATURES_SCHEMA = (
    "user_id BIGINT, candidate_id BIGINT, mutual_friends BIGINT, closeness BIGINT, listers_a BIGINT, listers_b BIGINT,"
    " added BOOLEAN, example BOOLEAN, contender BOOLEAN"
)


def get_added_pairs(events: DataFrame, period_condition: str) -> DataFrame:
    """Return the distinct pairs with a dated ``add``, in either direction, that matches the SQL ``period_condition``."""
    add_events = events.filter(
        f"action = 'add' AND friend_id IS NOT NULL AND ({period_condition})"
    )
    return to_canonical_pairs(add_events.select("user_id", "friend_id")).distinct()


def build_pair_features(
    graph: TwoHopGraph, added_pairs: DataFrame, n: int
) -> DataFrame:
    """Return candidate pairs with the model's features and a label for whether they are in ``added_pairs``.

    The result includes all added candidates and, among the rest, each user's top ``n`` under any model and
    under the baseline ranking. A pair's features do not depend on which lists are treated as hubs.
    """
    in_degrees = measured(count_in_degrees(graph.links, "listers"))
    pairs = generate_candidate_pairs(
        graph,
        n,
        MEASURES,
        preference=in_degrees.selectExpr("user_id", "-listers AS preference"),
        also_nominate=lambda _: HubIndex(
            graph.without(added_pairs), MUTUAL_FRIENDS, n
        ).leading_strangers(),
        besides=added_pairs,
    )
    return _with_labels_and_degrees(
        pairs, added_pairs, in_degrees, find_hot_candidates(graph, pairs)
    )


def describe_offers(
    graph: TwoHopGraph, added_pairs: DataFrame, n: int, examples_per_user: int
) -> tuple[DataFrame, DataFrame]:
    """Return the training set and the scoring set, each with ``user_id``, ``candidate_id`` and the pair's features.

    The training set holds each user's top ``examples_per_user`` candidates by mutual friends. This selection ignores
    the label, so it does not bias the estimated probabilities. The scoring set excludes ``added_pairs`` and includes
    each user's top ``n`` under any model and under the baseline ranking.

    Without hubs, both sets are selected in the task that receives a user's blocks, and only heavy users' pairs are shuffled.
    """
    if graph.hubs is not None:
        candidates = symmetrize_pairs(
            measured(build_pair_features(graph, added_pairs, max(n, examples_per_user)))
        )
        return _top_n_candidates(candidates, examples_per_user), candidates.filter(
            "NOT added"
        )

    graph, in_degrees = materialize_tiles(graph), measured(
        count_in_degrees(graph.links, "listers")
    )
    heavy_users = find_heavy_users(graph)
    added_pairs = symmetrize_pairs(added_pairs.filter("user_a != user_b"))
    hot_keys = HotKeys.from_counts(heavy_users, ["user_id"], "load")

    def make_user_filter(join_type: str) -> UserFilter:
        return lambda df: salted_join(df, heavy_users, ["user_id"], hot_keys, join_type)

    selected = measured(
        _select_candidates(
            graph,
            added_pairs,
            in_degrees,
            n,
            examples_per_user,
            make_user_filter("left_anti"),
        )
    )
    training_set, scoring_set = (
        selected.filter(flag).drop("example", "contender")
        for flag in ("example", "contender")
    )
    if heavy_users.isEmpty():
        return training_set, scoring_set
    column_mapping = {"user_id": "user_a", "candidate_id": "user_b"}
    pairs = top_candidates_for_heavy_users(
        graph, n, make_user_filter("left_semi"), MEASURES
    ).withColumnsRenamed(column_mapping)
    pairs = _with_labels_and_degrees(
        pairs, added_pairs.withColumnsRenamed(column_mapping), in_degrees, hot_keys
    )
    candidates = measured(
        pairs.withColumnsRenamed(
            {renamed: original for original, renamed in column_mapping.items()}
        )
    )
    heavy_user_examples = _top_n_candidates(candidates, examples_per_user).drop("rank")
    return training_set.unionByName(heavy_user_examples), scoring_set.unionByName(
        candidates.filter("NOT added")
    )


def _select_candidates(
    graph: TwoHopGraph,
    added_pairs: DataFrame,
    in_degrees: DataFrame,
    n: int,
    examples_per_user: int,
    user_filter: UserFilter,
) -> DataFrame:
    """Partition packed list blocks, links and added pairs by user, then aggregate and select candidates per partition."""

    def select_in_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if non_empty_batches := list(filter(len, batches)):
            yield from build_candidate_features(
                pa.Table.from_batches(non_empty_batches), n, examples_per_user
            ).to_batches()

    tiles = label_tiles(
        graph.tiles, in_degrees.withColumnRenamed("listers", "label"), graph.paths
    )
    user_blocks = (
        explode_tile_sides(tiles)
        .withColumn("seen", sort_array("seen"))
        .withColumn("seen", arrow_udf(packed_blocks, "BINARY")("seen.id", "seen.label"))
        .selectExpr(
            "inline(users) AS (user_id, label)",
            f"{MEASURES['closeness']} AS closeness",
            "seen",
        )
    )
    linked_pairs = symmetrize_pairs(to_canonical_pairs(graph.links)).withColumn(
        "mark", lit(LINKED)
    )
    flagged_pairs = linked_pairs.unionByName(added_pairs.withColumn("mark", lit(ADDED)))
    user_rows = user_filter(
        user_blocks.unionByName(flagged_pairs, allowMissingColumns=True)
    )
    return user_rows.repartition(count_gather_tasks(graph), "user_id").mapInArrow(
        select_in_partition, _CANDIDATE_FEATURES_SCHEMA
    )


def _with_labels_and_degrees(
    pairs: DataFrame, added_pairs: DataFrame, in_degrees: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    labelled = pairs.join(
        added_pairs.selectExpr("*", "true AS added"), ["user_a", "user_b"], "left"
    ).fillna({"added": False})
    return join_both_users(labelled, in_degrees, hot_keys)


def _top_n_candidates(
    candidates: DataFrame, n: int, *primary_sort_keys: str
) -> DataFrame:
    """Return each user's top ``n`` candidates. Ties are broken by ``MEASURES``, then as in the hub shortlists."""
    sort_keys = [*primary_sort_keys, *MEASURES, "listers_a + listers_b"]
    return top_n(
        candidates,
        ["user_id"],
        f"{', '.join(f'{sql} DESC' for sql in sort_keys)}, candidate_id",
        n,
    )


@dataclass(frozen=True)
class LinkModel:
    """Logistic regression on the logarithms of mutual friends, closeness and the product of both users' in-degrees.

    Coefficients are constrained to be non-negative, which keeps the model's rankings exact on graphs with hubs.
    """

    intercept: float
    mutual_friends: float = 0.0
    closeness: float = 0.0
    popularity: float = 0.0

    @classmethod
    def fit(cls, training_set: DataFrame) -> "LinkModel":
        """Fit the model to predict the ``added`` label from the features in ``training_set``."""
        binned_features = [
            f"rint({sql} / {FEATURE_BIN_WIDTH}D) * {FEATURE_BIN_WIDTH}D AS x{i}"
            for i, sql in enumerate(FEATURES)
        ]
        examples = training_set.selectExpr("double(added) AS label", *binned_features)
        bins = examples.groupBy(*examples.columns).agg(
            expr("double(count(*)) AS weight")
        )
        bins = materialize(bins.repartition(1).sortWithinPartitions(*examples.columns))
        positives, total = bins.selectExpr(
            "coalesce(sum(label * weight), 0)", "coalesce(sum(weight), 0)"
        ).first()
        if positives in (0, total):
            # With at most one class, rank by mutual friends and use the smoothed base rate for the intercept.
            return cls(
                math.log((positives + 1) / (total - positives + 1)), mutual_friends=1.0
            )
        vectors = bins.withColumn(
            "features", array_to_vector(array(*(f"x{i}" for i in range(len(FEATURES)))))
        )
        lower_bounds = DenseMatrix(1, len(FEATURES), [0.0] * len(FEATURES))
        model = LogisticRegression(
            weightCol="weight", lowerBoundsOnCoefficients=lower_bounds, tol=1e-5
        ).fit(vectors)
        return cls(model.intercept, *model.coefficients.toArray().tolist())

    def rank(self, candidates: DataFrame, n: int = DEFAULT_TOP_N) -> DataFrame:
        """Return ``(user_id, rank, candidate_id, probability)`` for each user's ``n`` most probable ``candidates``."""
        intercept, *coefficients = astuple(self)
        log_odds = " + ".join(
            [
                f"{intercept!r}D",
                *(f"{value!r}D * {sql}" for value, sql in zip(coefficients, FEATURES)),
            ]
        )
        scored = candidates.selectExpr(
            "*", f"1 / (1 + exp(-({log_odds}))) AS probability"
        )
        return _top_n_candidates(scored, n, "probability").select(
            "user_id", "rank", "candidate_id", "probability"
        )

    def table(self, spark: SparkSession) -> DataFrame:
        """Return the coefficients as a single-row DataFrame for saving."""
        schema = "intercept DOUBLE, mutual_friends DOUBLE, closeness DOUBLE, popularity DOUBLE"
        return create_small_dataframe(spark, [astuple(self)], schema)
