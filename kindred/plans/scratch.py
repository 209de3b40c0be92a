"""Checkpointing and scratch storage for intermediate results that must survive executor loss."""

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from kindred.sources import files

# Makes Spark delete a query's shuffle files when it finishes instead of waiting for garbage collection.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_active_scope: ContextVar["ScratchScope | None"] = ContextVar(
    "scratch_scope", default=None
)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave the setting out. It then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="kindred-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the checkpoint directory, deleted when the enclosing :class:`ScratchScope`, if any, exits."""
    return _new_path(spark, prefix, _active_scope.get())


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the checkpoint directory, truncating its lineage."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def measured(rows: DataFrame) -> DataFrame:
    """Like :func:`materialize`, but write to Parquet so that the planner has accurate size statistics.

    A regular checkpoint keeps only its plan's size estimate. Use this for lookup tables, so that Spark
    broadcasts them only when they are small, and for iterative joins, where size estimates multiply into
    numbers so large that computing them dominates planning time. The files are deleted when the enclosing
    :class:`ScratchScope`, if any, exits.
    """
    return _write_checkpoint(rows, _active_scope.get())


class ScratchScope:
    """Context manager that deletes its :func:`measured` tables and scratch paths on exit.

    The scope uses its own subdirectory of the checkpoint directory and never deletes anything else.
    Results that are read after the scope exits must be saved with :meth:`keep`.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder: str | None = None

    def __enter__(self) -> "ScratchScope":
        self._outer = _active_scope.get()
        _active_scope.set(self)
        return self

    def __exit__(self, *_exc_info) -> None:
        _active_scope.set(self._outer)
        if self._folder:
            files.remove_temp_folder(self._spark, self._folder)

    def folder(self) -> str:
        """Return the scope's directory, generating its path on first use."""
        self._folder = self._folder or _new_path(self._spark, "scope", None)
        return self._folder

    def keep(self, rows: DataFrame) -> DataFrame:
        """Save ``rows`` as a table that outlives this scope."""
        return _write_checkpoint(rows, self._outer)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of a ``with`` block. Lost partitions are recomputed from lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _new_path(spark: SparkSession, prefix: str, scope: ScratchScope | None) -> str:
    return f"{scope.folder() if scope else get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def _write_checkpoint(rows: DataFrame, scope: ScratchScope | None) -> DataFrame:
    """Write ``rows`` to Parquet and read it back, immediately deleting the shuffle files that are no longer needed."""
    spark = rows.sparkSession
    path = _new_path(spark, "step", scope)
    previous_setting = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        rows.write.parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, previous_setting)
    return spark.read.schema(rows.schema).parquet(path)
