"""Friend recommendation jobs for text files and tables, plus the introduction and feed jobs.

A text run writes ``quarantine``, ``pair_scores`` and ``recommendations`` to its output folder.
Ranking reads only the saved scores, so an interrupted run can be resumed without its input.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from kindred.functions.vectors import DIMS
from kindred.operators.feeds import build_friend_feeds
from kindred.operators.graph.leaders import select_top_candidates
from kindred.operators.graph.matching import match_candidates
from kindred.operators.graph.pairs import (
    friend_candidates,
    pair_scores,
    estimate_pair_count,
    get_scored_users,
)
from kindred.operators.graph.ranking import (
    DEFAULT_TOP_N,
    recommend_friends,
    recommendation_lists,
    top_candidates,
)
from kindred.plans.layout import get_scan_bytes
from kindred.plans.scratch import ScratchScope, materialize
from kindred.sources import files
from kindred.sources.adjacency import (
    parse_adjacency,
    read_pair_scores,
    write_pair_scores,
    write_recommendations,
)
from kindred.sources.points import check_vectors
from kindred.sources.tables import save_table
from kindred.sources.text import read_lines

# Approximate bytes per pair-score line, uncompressed and compressed, used to estimate the number of pairs.
SCORE_LINE_BYTES, COMPRESSED_LINE_BYTES = 16, 4
# Compress the scores above this many pairs, since they are many times larger than the input.
PLAIN_PAIRS = 10_000_000


@dataclass(frozen=True)
class RecommendationFolders:
    """Output paths of a text run."""

    quarantine: str
    pair_scores: str
    recommendations: str

    @classmethod
    def under(cls, output: str) -> "RecommendationFolders":
        """Return the paths for a run that writes to ``output``."""
        return cls(
            f"{output}/quarantine", f"{output}/pair_scores", f"{output}/recommendations"
        )


def write_pair_scores_text(
    spark: SparkSession,
    source: str,
    output: str,
    strict: bool = False,
    compress: bool | None = None,
) -> RecommendationFolders:
    """Run only the scoring stage: read adjacency text and write pair scores as text to the new folder ``output``.

    The scores are gzipped above ``PLAIN_PAIRS`` pairs. Set ``compress`` to override this.
    """
    files.raise_if_exists(spark, output)
    folders = RecommendationFolders.under(output)
    _run_scoring_stage(spark, source, folders, strict, compress)
    return folders


def recommend_text(
    spark: SparkSession,
    source: str,
    output: str,
    n: int = DEFAULT_TOP_N,
    strict: bool = False,
) -> RecommendationFolders:
    """Run scoring and ranking: read adjacency text and write each user's top ``n`` recommendations as text."""
    folders = write_pair_scores_text(spark, source, output, strict)
    _run_ranking_stage(spark, folders, n)
    return folders


def resume_recommend_text(
    spark: SparkSession,
    output: str,
    source: str | None = None,
    n: int = DEFAULT_TOP_N,
    strict: bool = False,
) -> RecommendationFolders:
    """Run the incomplete stages of an interrupted run. Only the scoring stage needs ``source``."""
    folders = RecommendationFolders.under(output)
    if not files.is_output_complete(spark, folders.pair_scores):
        if source is None:
            raise FileNotFoundError(
                f"{output} has no finished pair scores, so the adjacency files are needed"
            )
        _run_scoring_stage(spark, source, folders, strict)
    if not files.is_output_complete(spark, folders.recommendations):
        _run_ranking_stage(spark, folders, n)
    return folders


def recommend_text_directly(
    spark: SparkSession,
    source: str,
    output: str,
    n: int = DEFAULT_TOP_N,
    strict: bool = False,
) -> RecommendationFolders:
    """Write the same recommendations without saving pair scores, whose size is quadratic in the longest friend list."""
    files.raise_if_exists(spark, output)
    folders = RecommendationFolders.under(output)
    lists = parse_adjacency(read_lines(spark, source)).accept(
        folders.quarantine, strict
    )
    write_recommendations(
        recommend_friends(materialize(lists.drop("file_name")), n),
        folders.recommendations,
    )
    return folders


def build_recommendation_table(
    lists: DataFrame, output: str, n: int = DEFAULT_TOP_N
) -> DataFrame:
    """Build a new ``(user_id, recommendations)`` table from typed friend lists and return the saved table."""
    files.raise_if_exists(lists.sparkSession, output)
    return save_table(recommend_friends(lists, n), output)


def build_introduction_table(
    lists: DataFrame, output: str, n: int = DEFAULT_TOP_N
) -> DataFrame:
    """Match users from typed friend lists into at most ``n`` pairs each, and return the newly saved table."""
    files.raise_if_exists(lists.sparkSession, output)
    with ScratchScope(lists.sparkSession):
        return save_table(match_candidates(lists, n), output)


def build_feed_table(
    lists: DataFrame,
    vectors: DataFrame,
    output: str,
    n: int = DEFAULT_TOP_N,
    dims: int = DIMS,
) -> DataFrame:
    """Build a new feed table from typed friend lists and the valid rows of ``vectors``, and return the saved table."""
    files.raise_if_exists(lists.sparkSession, output)
    with ScratchScope(lists.sparkSession):
        return save_table(
            build_friend_feeds(lists, check_vectors(vectors, dims).good, n, dims),
            output,
        )


def _run_scoring_stage(
    spark: SparkSession,
    source: str,
    folders: RecommendationFolders,
    strict: bool,
    compress: bool | None = None,
) -> None:
    quarantine_path = (
        None if files.exists(spark, folders.quarantine) else folders.quarantine
    )
    lists = materialize(
        parse_adjacency(read_lines(spark, source))
        .accept(quarantine_path, strict)
        .drop("file_name")
    )
    if compress is None:
        compress = estimate_pair_count(lists) > PLAIN_PAIRS
    write_pair_scores(pair_scores(lists), folders.pair_scores, compress)


def _run_ranking_stage(
    spark: SparkSession, folders: RecommendationFolders, n: int
) -> None:
    scores = read_pair_scores(spark, folders.pair_scores)
    score_lines = spark.read.text(folders.pair_scores)
    is_compressed = any(path.endswith(".gz") for path in score_lines.inputFiles())
    estimated_pairs = get_scan_bytes(score_lines) // (
        COMPRESSED_LINE_BYTES if is_compressed else SCORE_LINE_BYTES
    )
    ranked = top_candidates(
        select_top_candidates(friend_candidates(scores), n, estimated_pairs), n
    )
    write_recommendations(
        recommendation_lists(ranked, get_scored_users(scores)), folders.recommendations
    )
