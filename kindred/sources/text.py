"""Read and write directories of headerless text files with one record per line."""

from pyspark.sql import DataFrame, SparkSession

from kindred.sources import files

# Spark URL-encodes file names but leaves plus signs as is, so escape them before decoding.
FILE_NAME_EXPR = "url_decode(replace(_metadata.file_name, '+', '%2B')) AS file_name"
LINE_BREAK_PATTERN = r"\r\n|\n|\r"
# On lines of IDs, level 4 is twice as fast as the default level 6, with nearly the same compression ratio.
GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "FOUR"}


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as ``(file_name, line)``. Large files are split across tasks."""
    return select_lines_with_file_name(spark.read.text(path))


def select_lines_with_file_name(text_df: DataFrame) -> DataFrame:
    """Select ``(file_name, line)`` from a batch or streaming text scan."""
    return text_df.selectExpr(FILE_NAME_EXPR, "value AS line")


def read_numbered_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read small text files as ``(file_name, line_no, line)`` plus any partition columns.

    Each file is read whole because line order is significant.
    """
    whole_text_df = spark.read.text(path, wholetext=True)
    lines_expr = rf"split(regexp_replace(value, r'({LINE_BREAK_PATTERN})\z', ''), r'{LINE_BREAK_PATTERN}')"
    return whole_text_df.selectExpr(
        "*", FILE_NAME_EXPR, f"posexplode({lines_expr}) AS (line_no, line)"
    ).drop("value")


def write_lines(
    df: DataFrame, line_expr: str, path: str, compress: bool = False
) -> None:
    """Write the SQL expression ``line_expr`` for each row to a new directory, gzipped if ``compress`` is set.

    Output is staged and renamed once complete, and the success marker is written last, so an
    interrupted write neither blocks a retry nor looks like a complete result.
    """
    spark = df.sparkSession
    options = {files.SUCCESS_MARKER_OPTION: "false"} | (
        GZIP_OPTIONS if compress else {}
    )
    with files.published(spark, path) as staging_path:
        df.selectExpr(f"{line_expr} AS value").write.options(**options).text(
            staging_path
        )
    files.write_small_text(spark, f"{path}/{files.SUCCESS_MARKER}", "")
