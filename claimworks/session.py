"""Helpers for creating and configuring Spark sessions and running actions concurrently."""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

# The JVM does not JIT-compile methods above this size, which codegen for wide tables can exceed.
WIDE_ROW_SETTINGS = {"spark.sql.codegen.hugeMethodLimit": "8000"}

RECOMMENDED_SETTINGS = {
    **WIDE_ROW_SETTINGS,
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Optimize skewed joins even if that introduces an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Above 2,000 partitions Spark averages shuffle block sizes, which would hide skew.
    "spark.shuffle.accurateBlockSkewedFactor": "5.0",
    # Avoid recompiling the same generated code in jobs with many small stages.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a Python call site for every column expression slows down building wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

_MAX_CONCURRENT_ACTIONS = 16

# Rows expand to several times their on-disk size when a task sorts or aggregates them.
_TASK_FILE_BYTES = 32 << 20
_TASK_SHUFFLE_BYTES = 16 << 20


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, which do not affect results."""
    builder = SparkSession.builder.appName("claimworks")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def is_single_process(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where all tasks run in the driver process."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for `df`, based on file sizes, without running a job."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def will_be_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size of `df` is within the auto-broadcast join threshold."""
    return estimated_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply SQL settings, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> AbstractContextManager:
    """Temporarily apply only the `settings` that are not already set on the session."""
    unset = {
        name: value
        for name, value in settings.items()
        if spark.conf.get(name, None) is None
    }
    return temporary_settings(spark, unset)


def bounded_task_settings(
    spark: SparkSession, input_bytes: int = 0
) -> AbstractContextManager:
    """Temporarily cap partition sizes so that larger inputs produce more tasks, not larger ones.

    Existing settings that already produce smaller partitions are preserved.
    """
    max_partition_bytes = spark._jconf.filesMaxPartitionBytes()
    advisory_bytes = (
        spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
            spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes", None)
            or "64m"
        )
    )
    settings = {
        "spark.sql.files.maxPartitionBytes": min(max_partition_bytes, _TASK_FILE_BYTES),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": min(
            advisory_bytes, _TASK_SHUFFLE_BYTES
        ),
        "spark.sql.shuffle.partitions": max(
            shuffle_partitions(spark), math.ceil(input_bytes / _TASK_FILE_BYTES)
        ),
    }
    return temporary_settings(
        spark, {name: str(value) for name, value in settings.items()}
    )


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent actions concurrently so that small jobs do not leave the cluster idle.

    Results are returned in input order. Any failure is raised after all actions have finished.
    """
    with ThreadPoolExecutor(_MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
