"""Helpers for success markers, small files and publishing output by rename, on any Hadoop-compatible file system.

An interrupted run leaves its staging directories behind, and they are ignored.
"""

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"
# Writer option that controls whether Spark writes the success marker itself.
SUCCESS_MARKER_OPTION = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_output_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` contains the success marker, meaning it was fully written."""
    return exists(spark, f"{folder}/{SUCCESS_MARKER}")


def raise_if_exists(spark: SparkSession, *paths: str) -> None:
    """Fail fast with ``FileExistsError`` if any output path already exists."""
    for path in paths:
        if exists(spark, path):
            raise FileExistsError(f"output already exists: {path}")


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def read_small_text(spark: SparkSession, path: str) -> str:
    """Read a small text file, such as run or model metadata, on the driver."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_small_text(
    spark: SparkSession, path: str, text: str, rewrite: bool = False
) -> None:
    """Write a small text file from the driver, avoiding the overhead of a Spark job."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, rewrite)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory, raising if ``target`` already exists."""
    raise_if_exists(spark, target)
    fs, source_path = _resolve_hadoop_path(spark, source)
    if not fs.rename(source_path, _resolve_hadoop_path(spark, target)[1]):
        raise OSError(f"could not rename {source} to {target}")


def remove_temp_folder(spark: SparkSession, folder: str) -> None:
    """Recursively delete a directory. Only use on one the caller created under a unique name in this run."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    fs.delete(hadoop_path, True)


@contextmanager
def published(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a hidden staging path to write to, and rename it to ``path`` if the block succeeds."""
    raise_if_exists(spark, path)
    parent, name = posixpath.split(path.rstrip("/"))
    staging_path = posixpath.join(parent, f"_{name}.{uuid.uuid4().hex}")
    yield staging_path
    rename(spark, staging_path, path)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
