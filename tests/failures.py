"""Fault injection helpers that simulate worker loss in a local Spark session."""

import threading
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Force multi-partition shuffles and sort-merge joins, so small tables are planned like large ones.
LARGE_INPUT_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}
# Run several waves of tasks so that a failure can be injected mid-stage.
TASKS_PER_CORE = 2
POLL_SECONDS = 0.002


@contextmanager
def configured(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily apply session settings, restoring the original values on exit."""
    original_settings = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


@contextmanager
def losing_shuffle_files(spark: SparkSession, every: int = 4) -> Iterator[list[int]]:
    """Simulate worker loss mid-stage, at most once per ``every`` jobs, and yield the affected job ids.

    Spark then unregisters all shuffle output. Running tasks finish with the data they have read while the
    rest get recomputed input, so a non-deterministic step drops or duplicates rows. Each job is affected
    at most once, which keeps every stage within its retry limit.
    """
    context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    host = context.env().blockManager().blockManagerId().host()
    affected_job_ids = []
    stop_event = threading.Event()

    def has_partially_completed_stage() -> bool:
        stages = map(tracker.getStageInfo, tracker.getActiveStageIds())
        return any(
            stage and 0 < stage.numCompletedTasks < stage.numTasks for stage in stages
        )

    def inject_failures() -> None:
        while not stop_event.wait(POLL_SECONDS):
            active_ids = list(tracker.getActiveJobsIds())
            if (
                active_ids
                and (
                    not affected_job_ids
                    or min(active_ids) >= affected_job_ids[-1] + every
                )
                and has_partially_completed_stage()
            ):
                context.dagScheduler().workerRemoved(
                    "worker", host, "loss made up for the test"
                )
                affected_job_ids.append(max(active_ids))

    shuffle_conf = {
        "spark.sql.shuffle.partitions": str(
            TASKS_PER_CORE * spark.sparkContext.defaultParallelism
        )
    }
    with ThreadPoolExecutor(1) as pool, configured(
        spark, LARGE_INPUT_CONF | shuffle_conf
    ):
        future = pool.submit(inject_failures)
        try:
            yield affected_job_ids
        finally:
            stop_event.set()
            future.result()
