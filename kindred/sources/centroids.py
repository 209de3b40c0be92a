"""Read and write centroid files: one centroid per line in the point format, with the line number as cluster ID."""

import posixpath
from urllib.parse import unquote

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from kindred.functions.rounding import round_coordinates
from kindred.functions.vectors import CLUSTERS, DECIMALS, DIMS, format_vector
from kindred.sources import files
from kindred.sources.points import parse_point_lines
from kindred.sources.quarantine import BadInputError, ValidationResult
from kindred.sources.tables import create_small_dataframe
from kindred.sources.text import read_numbered_lines

CENTROID_SCHEMA = "cluster_id INT, centroid ARRAY<DOUBLE>"


def read_centroid_files(
    spark: SparkSession, path: str, k: int = CLUSTERS, dims: int = DIMS
) -> ValidationResult:
    """Read every file under ``path`` as ``(file_name, cluster_id, centroid)``.

    A file is valid if its first ``k`` lines parse as points; any further lines are ignored. Invalid
    files are rejected as ``(file_name, reason)``.
    """
    parsed_df = _parse_centroids_per_file(spark, path, k, dims)
    # The scan skips zero-byte files, so they can only be found through the file listing.
    file_names = {
        (unquote(posixpath.basename(uri)),)
        for uri in spark.read.text(path).inputFiles()
    }
    empty_files_df = create_small_dataframe(
        spark, sorted(file_names), "file_name STRING"
    ).join(parsed_df, "file_name", "left_anti")
    invalid_df = parsed_df.filter("reason IS NOT NULL").select("file_name", "reason")
    return ValidationResult(
        good=parsed_df.filter("reason IS NULL").selectExpr(
            "file_name", "inline(centroids)"
        ),
        bad=invalid_df.unionByName(
            empty_files_df.withColumn("reason", lit(f"0 lines instead of {k}"))
        ),
    )


def read_centroids(
    spark: SparkSession, path: str, k: int = CLUSTERS, dims: int = DIMS
) -> DataFrame:
    """Read ``(cluster_id, centroid)`` from a single file or output directory. Raise ``BadInputError`` if invalid."""
    parsed_files = _parse_centroids_per_file(spark, path, k, dims).take(2)
    if len(parsed_files) != 1:
        raise BadInputError(
            f"{path} must be exactly one centroid file, and not an empty one"
        )
    if parsed_files[0].reason is not None:
        raise BadInputError(f"unusable centroid file {path}: {parsed_files[0].reason}")
    return create_small_dataframe(spark, parsed_files[0].centroids, CENTROID_SCHEMA)


def write_centroids(centroids: DataFrame, path: str, by: str | None = None) -> None:
    """Write ``(cluster_id, centroid)`` as one sorted file, or one per value of the partition column ``by``."""
    files.raise_if_exists(centroids.sparkSession, path)
    partition_cols = [by] if by else []
    repartitioned_df = centroids.repartition(by) if by else centroids.repartition(1)
    sorted_df = repartitioned_df.sortWithinPartitions(*partition_cols, "cluster_id")
    sorted_df.selectExpr(
        *partition_cols, f"{format_vector('centroid')} AS value"
    ).write.partitionBy(*partition_cols).text(path)


def format_centroid_file(centroids: np.ndarray) -> str:
    """Serialize in-memory centroids to the centroid file format."""
    rows = round_coordinates(centroids)
    return "".join(
        " ".join(f"{value:.{DECIMALS}f}" for value in row) + "\n" for row in rows
    )


def _parse_centroids_per_file(
    spark: SparkSession, path: str, k: int, dims: int
) -> DataFrame:
    parsed_df = parse_point_lines(
        read_numbered_lines(spark, path).filter(f"line_no < {k}"), dims
    )
    error_message_expr = (
        "concat_ws(' ', 'line', line_no, 'is', reason, 'at field ' || bad_dim)"
    )
    return parsed_df.groupBy("file_name").agg(
        expr(
            "sort_array(collect_list(struct(line_no AS cluster_id, features AS centroid))) AS centroids"
        ),
        expr(
            f"""IF(count(*) = {k}, min_by({error_message_expr}, line_no) FILTER (WHERE reason IS NOT NULL),
                   concat(count(*), ' lines instead of {k}')) AS reason"""
        ),
    )
