"""Parse raw text into typed tables. Each job writes ``table`` and ``quarantine`` to a new folder."""

from pyspark.sql import DataFrame, SparkSession

from kindred.functions.vectors import DIMS
from kindred.plans.layout import repartition_small_scan
from kindred.sources import files
from kindred.sources.adjacency import parse_adjacency
from kindred.sources.json_events import deduplicate_events, parse_json_events
from kindred.sources.points import parse_points
from kindred.sources.quarantine import ValidationResult
from kindred.sources.tables import save_table
from kindred.sources.text import read_lines


def load_adjacency(
    spark: SparkSession, source: str | DataFrame, output: str, strict: bool = False
) -> DataFrame:
    """Parse and save friend lists from a folder of text files or a DataFrame with a ``line`` column."""
    return _save_with_quarantine(
        parse_adjacency(_read_source_lines(spark, source)), output, strict
    )


def load_points(
    spark: SparkSession,
    source: str | DataFrame,
    output: str,
    dims: int = DIMS,
    strict: bool = False,
) -> DataFrame:
    """Parse and save vectors from a folder of text files or a DataFrame with a ``line`` column."""
    return _save_with_quarantine(
        parse_points(repartition_small_scan(_read_source_lines(spark, source)), dims),
        output,
        strict,
    )


def load_json_events(
    spark: SparkSession, source: str | DataFrame, output: str, strict: bool = False
) -> DataFrame:
    """Parse, deduplicate and save friend events from JSON lines, keeping unrecognized fields in ``extra``."""
    validated = parse_json_events(
        repartition_small_scan(_read_source_lines(spark, source))
    )
    return _save_with_quarantine(
        ValidationResult(deduplicate_events(validated.good), validated.bad),
        output,
        strict,
    )


def _read_source_lines(spark: SparkSession, source: str | DataFrame) -> DataFrame:
    return read_lines(spark, source) if isinstance(source, str) else source


def _save_with_quarantine(
    validated: ValidationResult, output: str, strict: bool
) -> DataFrame:
    files.raise_if_exists(validated.good.sparkSession, output)
    return save_table(
        validated.accept(f"{output}/quarantine", strict), f"{output}/table"
    )
