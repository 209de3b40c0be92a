"""Points cached as dense blocks for iterative algorithms."""

import math
import pickle
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import reduce
from typing import Any, Self

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from kindred.functions import kernels
from kindred.plans.layout import repartition_small_scan

# Maximum number of partial aggregates merged at one node of the tree aggregation.
FAN_IN = 32
# Approximate size of the Arrow batches sent to Python workers, unless the session overrides it. Spark's
# defaults would let a worker hold several copies of a dozen blocks in memory.
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 1 << 23

_BLOCKS_SCHEMA = StructType(
    [StructField("values", BinaryType()), StructField("ids", BinaryType())]
)
_PARTIALS_SCHEMA = StructType(
    [StructField("part", LongType()), StructField("summary", BinaryType())]
)


class PointBlocks:
    """Context manager that caches ``points`` as one binary matrix per Arrow batch.

    Rows are converted once, so later passes load whole blocks into NumPy with no per-row work and
    without shuffling points. Lost blocks are recomputed from the lineage of ``points``. Set
    ``cache=False`` for single-pass use.
    """

    def __init__(
        self,
        points: DataFrame,
        dims: int,
        id_column: str | None = None,
        cache: bool = True,
    ):
        def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in filter(len, batches):
                values = kernels.to_block(batch["features"], dims).tobytes()
                ids = batch["id"].to_numpy().tobytes() if id_column else b""
                yield pa.record_batch({"values": [values], "ids": [ids]})

        columns = (
            ["features", f"bigint({id_column}) AS id"] if id_column else ["features"]
        )
        self.spark = points.sparkSession
        self.dims = dims
        self._cache = cache
        features_df = points.selectExpr(*columns)
        self._blocks = (
            repartition_small_scan(features_df) if cache else features_df
        ).mapInArrow(pack_blocks, _BLOCKS_SCHEMA)

    def __enter__(self) -> Self:
        if self._cache:
            self._blocks.persist()
        self._partitions = self._blocks.rdd.getNumPartitions()
        return self

    def __exit__(self, *_: object) -> None:
        self._blocks.unpersist()

    def fold(
        self, summarise: Callable, merge: Callable = kernels.add, with_ids: bool = False
    ) -> Any:
        """Apply ``summarise`` to every block and ``merge`` the results in one pass. Return None if there are no points.

        ``summarise`` takes a ``dims x n`` block, plus its ids if ``with_ids`` is set. Summary size must
        scale with the model, not the data. Summaries are merged within each partition and then by
        tree aggregation, in partition order so that sums are deterministic across reruns.
        """
        dims, fan_in = self.dims, FAN_IN

        def summarise_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Any]:
            for batch in batches:
                for values, ids in zip(batch["values"], batch["ids"]):
                    block = np.frombuffer(values.as_buffer()).reshape(dims, -1)
                    yield (
                        summarise(block, np.frombuffer(ids.as_buffer(), np.int64))
                        if with_ids
                        else summarise(block)
                    )

        def fold_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            summaries = summarise_blocks(batches)
            for first in summaries:
                summary = pickle.dumps(reduce(merge, summaries, first))
                yield pa.record_batch(
                    {"part": [TaskContext.get().partitionId()], "summary": [summary]}
                )

        def fold_group(group: pa.Table) -> pa.Table:
            summary = reduce(
                merge, map(pickle.loads, group.sort_by("part")["summary"].to_pylist())
            )
            return pa.table(
                {"part": group["parent"][:1], "summary": [pickle.dumps(summary)]}
            )

        partials, n_partials = (
            self._blocks.mapInArrow(fold_partition, _PARTIALS_SCHEMA),
            self._partitions,
        )
        while n_partials > fan_in:
            groups = partials.selectExpr("*", f"part DIV {fan_in} AS parent").groupBy(
                "parent"
            )
            partials, n_partials = groups.applyInArrow(
                fold_group, _PARTIALS_SCHEMA
            ), math.ceil(n_partials / fan_in)
        with _limit_arrow_batch_bytes(self.spark):
            collected = [
                pickle.loads(row.summary) for row in sorted(partials.collect())
            ]
        return reduce(merge, collected) if collected else None


@contextmanager
def _limit_arrow_batch_bytes(spark: SparkSession) -> Iterator[None]:
    if spark.conf.get(BATCH_BYTES_SETTING, None) is not None:
        yield
        return
    spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)
    try:
        yield
    finally:
        spark.conf.unset(BATCH_BYTES_SETTING)
