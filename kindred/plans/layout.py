"""Helpers for controlling partitioning, parallelism and expression evaluation."""

from pyspark.sql import DataFrame, SparkSession

# Above this input size per core, files have enough row groups and splits to need no repartitioning.
REPARTITION_BYTES_PER_CORE = 64 << 20


def task_count(spark: SparkSession) -> int:
    """Return the task count for a stage whose cost depends on its output size rather than its input size."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def task_count_for_work(
    spark: SparkSession, total_work: float, work_per_task: int
) -> int:
    """Return enough tasks to give each about ``work_per_task`` of ``total_work``, and at least :func:`task_count`."""
    return max(task_count(spark), int(total_work // work_per_task))


def get_scan_bytes(scan: DataFrame) -> int:
    """Return the size of a plain file ``scan`` from plan statistics, without running a job."""
    return int(scan._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def repartition_by_key(df: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition by ``keys`` across all tasks. The number of rows per key must be bounded.

    An explicit partition count stops AQE from coalescing partitions that are small but expensive to process.
    """
    return df.repartition(task_count(df.sparkSession), *keys)


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a small scan of few files across all cores. Larger inputs are returned unchanged."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    if not 0 < len(df.inputFiles()) < num_cores:
        return df
    return (
        df.repartition(num_cores)
        if get_scan_bytes(df) < num_cores * REPARTITION_BYTES_PER_CORE
        else df
    )


def with_non_inlined_column(df: DataFrame, name: str, expression: str) -> DataFrame:
    """Add an expensive column so that downstream filters reuse its value instead of recomputing it.

    Catalyst inlines projected columns into pushed-down filters, but not the output of a generator.
    """
    return df.selectExpr("*", f"explode(array({expression})) AS {name}")
