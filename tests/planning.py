"""Helpers for configuring and inspecting Spark query plans."""

import io
import uuid
from collections.abc import Callable
from contextlib import contextmanager, redirect_stdout
from typing import NamedTuple
from unittest.mock import patch

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators import joins


@contextmanager
def spark_settings(spark: SparkSession, settings: dict[str, str]):
    """Override Spark session settings and restore them on exit."""
    original_settings = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


@contextmanager
def like_a_large_run(spark: SparkSession):
    """Simulate a large run on small inputs: disable auto-broadcast and partition coalescing, and salt hot keys."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with spark_settings(spark, settings), patch.object(joins, "_PROBE_FRACTION", 1.0):
        yield


def physical_plan(df: DataFrame) -> str:
    """Return the output of ``explain("formatted")`` as a string."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


class TaskMetrics(NamedTuple):
    """Peak execution memory of any single task, and total data shuffled, spilled or written, both in bytes."""

    task_memory: int
    moved: int


def collect_task_metrics(
    spark: SparkSession, action: Callable[[], object]
) -> TaskMetrics:
    """Run an action and aggregate its task metrics."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    peak_memory = bytes_written = 0
    for stage in {
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    }:
        tasks = store.taskList(stage, 0, 10_000)
        for metrics in (
            tasks.apply(i).taskMetrics().get() for i in range(tasks.size())
        ):
            peak_memory = max(peak_memory, metrics.peakExecutionMemory())
            bytes_written += (
                metrics.shuffleWriteMetrics().bytesWritten()
                + metrics.outputMetrics().bytesWritten()
            )
            bytes_written += metrics.diskBytesSpilled()
    return TaskMetrics(peak_memory, bytes_written)
