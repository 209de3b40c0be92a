"""Incremental exact deduplication against all previous batches, using a persistent index of text digests."""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    isnull,
    lit,
    monotonically_increasing_id,
    percentile_approx,
    sha2,
    unhex,
    when,
)

from kindred.llm.rows import select_row_keys, select_one_row_per_key
from kindred.plans.layout import task_count
from kindred.plans.scratch import ScratchScope, measured
from kindred.plans.skew import HotKeys, salted_join
from kindred.sources import files

LAYOUT_FILE = "_layout.json"

_SCHEMA = "digest BINARY, keep_id BIGINT, batch STRING"


class DigestIndex:
    """A Parquet table at ``path`` with one row per distinct text: its SHA-256, the retained id, and the batch.

    The table is bucketed and sorted by digest, so batches are matched with a sort-merge join that never
    shuffles the index. ``buckets`` applies only when the index is created, and defaults to the session's
    task count. Ids must be integers. Concurrent writers are not supported.

    Texts are compared byte for byte, and a null text equals an empty one. The retained row comes from the
    first batch containing the text and has the largest id within that batch; null ids sort lowest.
    If several rows share both id and text, exactly one is kept. Texts are hashed in full regardless of length,
    an empty batch adds nothing, and other columns may have any names.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int | None = None):
        self._spark, self._path = spark, path
        layout_path = f"{path}/{LAYOUT_FILE}"
        if not files.exists(spark, layout_path):
            with files.published(spark, layout_path) as staging_path:
                files.write_small_text(
                    spark,
                    staging_path,
                    json.dumps({"buckets": buckets or task_count(spark)}),
                )
        self.buckets = json.loads(files.read_small_text(spark, layout_path))["buckets"]

    def entries(self) -> DataFrame:
        """Read the current contents of the index."""
        return self._spark.read.schema(_SCHEMA).parquet(self._path)

    @contextmanager
    def declared(self) -> Iterator[str]:
        """Register the index as a catalog table for the duration of the context and yield its name.

        Bucketing metadata is only available through the catalog. The table is external, so dropping it keeps the files.
        """
        table = f"digest_index_{uuid.uuid4().hex}"
        location = self._path.replace("\\", "\\\\").replace("'", "\\'")
        self._spark.sql(
            f"""CREATE TABLE {table} ({_SCHEMA}) USING parquet
            CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS LOCATION '{location}'"""
        )
        try:
            yield table
        finally:
            self._spark.sql(f"DROP TABLE {table}")

    def meet(self, digests: DataFrame, table: str) -> DataFrame:
        """Left-join ``digests``, which has one row per ``digest``, to the table registered by :meth:`declared`.

        Rows with a null ``batch`` form the anti-join and the rest carry the retained id, so one join gives both.
        """
        return self._by_bucket(digests).join(
            self._spark.table(table).hint("merge"), "digest", "left"
        )

    def add(
        self,
        docs: DataFrame,
        batch: str,
        id_col: str = "doc_id",
        text_col: str = "text",
        *,
        steps: int = 1,
    ) -> DataFrame:
        """Append the new texts in ``docs`` to the index and return a deduplication result for each input row.

        Each result has the id, the ``keep_id`` of the row retained for the text, the ``group_size`` of the
        text within this batch, ``kept``, and ``text_sha256``. The operation is idempotent: adding the same rows under
        the same ``batch`` name completes an interrupted run and gives the same results. Only digests are shuffled.

        A large batch can be processed in several ``steps``, which are id ranges in descending order. Each is
        appended before the next is joined to the index, and the results are the same.
        """
        return self._add(docs, batch, id_col, text_col, steps).select(
            col("id").alias(id_col),
            "keep_id",
            "group_size",
            "kept",
            expr("lower(hex(digest)) AS text_sha256"),
        )

    def add_and_filter(
        self,
        docs: DataFrame,
        batch: str,
        id_col: str = "doc_id",
        text_col: str = "text",
        *,
        steps: int = 1,
    ) -> DataFrame:
        """Like :meth:`add`, but return the retained rows of ``docs``, unchanged."""
        return select_one_row_per_key(
            docs,
            self._add(docs, batch, id_col, text_col, steps).filter("kept"),
            id_col,
            text_col,
        )

    def compacted(self, path: str, buckets: int | None = None) -> "DigestIndex":
        """Copy the index to a new ``path``, compacting the files added by each step into one sorted file per bucket."""
        files.raise_if_exists(self._spark, path)
        new_index = DigestIndex(self._spark, path, buckets or self.buckets)
        with new_index.declared() as table:
            new_index._by_bucket(self.entries()).write.insertInto(table)
        return new_index

    def _add(
        self, docs: DataFrame, batch: str, id_col: str, text_col: str, steps: int
    ) -> DataFrame:
        digest = unhex(sha2(coalesce(text_col, lit("")), 256))
        # Serial numbers distinguish duplicate rows. They are materialized so that a task retry cannot change them.
        serial = monotonically_increasing_id()
        with ScratchScope(self._spark) as scope, self.declared() as table:
            rows = measured(
                select_row_keys(
                    docs, id_col, text_col, id=col(id_col), digest=digest, serial=serial
                )
            )
            step_results = reduce(
                DataFrame.unionByName,
                [
                    self._append(chunk, batch, table)
                    for chunk in _split_by_id_range(rows, steps)
                ],
            )
            agg_exprs = (
                "max(keep_id) AS keep_id",
                "max(keep_serial) AS keep_serial",
                "sum(copies) AS group_size",
            )
            groups = measured(step_results.groupBy("digest").agg(*map(expr, agg_exprs)))
            joined = salted_join(
                rows,
                groups,
                ["digest"],
                HotKeys.from_counts(groups, ["digest"], "group_size"),
                "left",
            )
            return scope.keep(
                joined.withColumn("kept", expr("serial <=> keep_serial")).drop(
                    "serial", "keep_serial"
                )
            )

    def _append(self, rows: DataFrame, batch: str, table: str) -> DataFrame:
        """Append new digests. Return each digest's ``keep_id``, and the retained row's serial if it is in ``rows``."""
        digests = rows.groupBy("digest").agg(
            expr("max(struct(id, serial)) AS winner"), expr("count(*) AS copies")
        )
        joined = measured(self.meet(digests, table))
        is_new = isnull("batch")
        self._by_bucket(
            joined.filter(is_new).select("digest", "winner.id", lit(batch))
        ).write.insertInto(table)
        from_previous_attempt = (col("batch") == batch) & expr("winner.id <=> keep_id")
        return joined.select(
            "digest",
            "copies",
            when(is_new, col("winner.id")).otherwise(col("keep_id")).alias("keep_id"),
            when(is_new | from_previous_attempt, col("winner.serial")).alias(
                "keep_serial"
            ),
        )

    def _by_bucket(self, df: DataFrame) -> DataFrame:
        return df.repartition(self.buckets, "digest")


def _split_by_id_range(rows: DataFrame, steps: int) -> list[DataFrame]:
    """Split ``rows`` into id ranges of roughly equal size, in descending order with null ids last."""
    if steps < 1:
        raise ValueError(f"steps must be at least 1, got {steps}")
    if steps == 1:
        return [rows]
    bounds = (
        rows.agg(
            percentile_approx("id", [step / steps for step in range(1, steps)])
        ).first()[0]
        or []
    )
    range_index = sum(
        (expr(f"int((id > {bound}L) IS TRUE)") for bound in bounds), lit(0)
    )
    return [
        rows.filter(range_index == step) for step in reversed(range(len(bounds) + 1))
    ]
