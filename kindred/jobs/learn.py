"""Jobs that train a model, save it with a report on held-out data, and apply it."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from kindred.functions.vectors import DIMS
from kindred.operators.clustering.topics import SPLIT_EXPR, TopicModel
from kindred.operators.graph.learning import LinkModel, get_added_pairs, describe_offers
from kindred.operators.graph.links import to_canonical_pairs
from kindred.operators.graph.paths import HubPolicy, TwoHopGraph
from kindred.operators.graph.ranking import DEFAULT_TOP_N, top_candidates
from kindred.plans.scratch import ScratchScope, measured
from kindred.sources import files
from kindred.sources.events import timestamp_literal
from kindred.sources.tables import save_model, save_table


def train_friend_ranker(
    lists: DataFrame,
    events: DataFrame,
    cutoff: datetime,
    output: str,
    n: int = DEFAULT_TOP_N,
    policy: HubPolicy = HubPolicy(),
    examples_per_user: int = 50,
) -> DataFrame:
    """Train on friendships added before ``cutoff`` and rank the remaining candidates by ``probability``.

    The training set is each user's ``examples_per_user`` candidates with the most mutual friends.
    Writes ``model``, ``ranking`` and ``report`` to the new folder ``output``. The report counts how many
    recommendations from the model and from the mutual-friend baseline were added at or after the cutoff.
    """
    spark = lists.sparkSession
    files.raise_if_exists(spark, output)
    with ScratchScope(spark):
        train_pairs = measured(
            get_added_pairs(events, f"event_ts < {timestamp_literal(cutoff)}")
        )
        examples, candidates = describe_offers(
            TwoHopGraph.from_lists(lists, policy), train_pairs, n, examples_per_user
        )
        model = LinkModel.fit(examples)
        ranking = save_table(model.rank(candidates, n), f"{output}/ranking")

        recommendations = ranking.selectExpr(
            "user_id", "candidate_id", "'model' AS ranking"
        ).unionByName(
            top_candidates(candidates, n).selectExpr(
                "user_id", "candidate_id", "'mutual_friends' AS ranking"
            )
        )
        test_pairs = get_added_pairs(
            events, f"event_ts >= {timestamp_literal(cutoff)}"
        ).selectExpr("*", "true AS hit")
        evaluated = to_canonical_pairs(recommendations, "candidate_id").join(
            test_pairs, ["user_a", "user_b"], "left"
        )
        report = evaluated.groupBy("ranking").agg(
            expr("count(*) AS n_offers"), expr("count(hit) AS n_hits")
        )
        save_model(output, model=model.table(spark), report=report)
    return ranking


def predict_topics(points: DataFrame, output: str, dims: int = DIMS) -> DataFrame:
    """Train on labelled points and predict a topic for every point.

    Writes ``model``, ``labels`` as ``(point_id, role, topic, predicted_topic)``, and a ``report``
    of the accuracy on the ``test`` split to the new folder ``output``.
    """
    files.raise_if_exists(points.sparkSession, output)
    points = points.selectExpr("point_id", f"{SPLIT_EXPR} AS role", "topic", "features")
    model = TopicModel.fit(points.filter("role = 'train'"), dims)
    labels = save_table(model.predict(points).drop("features"), f"{output}/labels")
    report = labels.filter("role = 'test'").selectExpr(
        "count(*) AS n_test", "avg(int(topic <=> predicted_topic)) AS accuracy"
    )
    save_model(output, model=model.table(points.sparkSession), report=report)
    return labels
