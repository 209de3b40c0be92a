"""Parse and validate points from text (numbers separated by single spaces) and from typed vectors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from kindred.functions.vectors import DIMS, all_finite, first_non_finite
from kindred.plans.layout import with_non_inlined_column
from kindred.sources.quarantine import ValidationResult
from kindred.sources.text import read_lines

# Restrict the character set so that a cast accepts only decimal numbers. Otherwise it would also
# accept NaN, Infinity, hexadecimal, whitespace and suffixes like "1f".
_INVALID_CHARACTER_PATTERN = "[^0-9eE.+ -]"


def parse_point_lines(lines: DataFrame, dims: int = DIMS) -> DataFrame:
    """Add ``features`` parsed from ``line``, with ``reason`` and ``bad_dim`` set where parsing fails.

    The reason is ``short`` for fewer than ``dims`` fields, or ``bad_value`` with the index of
    the first field that is not a finite number. Fields after the first ``dims`` are ignored.
    """
    prefix_expr = f"substring_index(line, ' ', {dims})"
    fields_expr = f"split({prefix_expr}, ' ')"
    features_expr = f"IF({prefix_expr} RLIKE '{_INVALID_CHARACTER_PATTERN}', NULL, try_cast({fields_expr} AS ARRAY<DOUBLE>))"
    # Only rejected lines are parsed field by field.
    per_field_cast_expr = f"transform({fields_expr}, f -> IF(f RLIKE '{_INVALID_CHARACTER_PATTERN}', NULL, try_cast(f AS DOUBLE)))"
    reason_expr = f"""CASE WHEN size(features) = {dims} AND {all_finite("features")} THEN NULL
                      WHEN size({fields_expr}) >= {dims} THEN 'bad_value' ELSE 'short' END"""
    return (
        with_non_inlined_column(lines, "features", features_expr)
        .selectExpr("*", f"{reason_expr} AS reason")
        .selectExpr(
            "*",
            f"IF(reason = 'bad_value', {first_non_finite(per_field_cast_expr)}, NULL) AS bad_dim",
        )
    )


def parse_points(lines: DataFrame, dims: int = DIMS) -> ValidationResult:
    """Split lines into valid points and rejected rows; see :func:`parse_point_lines`."""
    parsed_df = parse_point_lines(lines, dims)
    return ValidationResult(
        good=parsed_df.filter("reason IS NULL").drop("line", "reason", "bad_dim"),
        bad=parsed_df.filter("reason IS NOT NULL").drop("features"),
    )


def read_vectors(
    spark: SparkSession, path: str, dims: int = DIMS, quarantine_path: str | None = None
) -> DataFrame:
    """Read points from text files. Invalid lines go to ``quarantine_path`` if set, and raise otherwise."""
    result = parse_points(read_lines(spark, path), dims)
    return result.accept(quarantine_path, strict=quarantine_path is None).select(
        "features"
    )


def check_vectors(df: DataFrame, dims: int = DIMS) -> ValidationResult:
    """Truncate ``features`` to ``dims`` doubles, rejecting rows where any of them is missing or non-finite.

    The reason is ``missing``, ``short``, or ``bad_value`` with the index ``bad_dim`` of the
    first null, NaN or infinite value.
    """
    truncated_expr = f"CAST(IF(size(features) = {dims}, features, slice(features, 1, {dims})) AS ARRAY<DOUBLE>)"
    is_valid = f"features IS NOT NULL AND size(features) >= {dims} AND {all_finite(truncated_expr)}"
    invalid_df = df.filter(f"NOT ({is_valid})").selectExpr(
        "*",
        f"""CASE WHEN features IS NULL THEN 'missing'
                 WHEN size(features) < {dims} THEN 'short' ELSE 'bad_value' END AS reason""",
        f"IF(size(features) >= {dims}, {first_non_finite(truncated_expr)}, NULL) AS bad_dim",
    )
    return ValidationResult(
        good=df.filter(is_valid).withColumn("features", expr(truncated_expr)),
        bad=invalid_df,
    )
