"""Helpers for creating a Spark session and sharing it between concurrent jobs."""

import math
import threading
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from functools import cache
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Name = TypeVar("Name")
Result = TypeVar("Result")

# Spark's default file open cost is 4 MB, which would pack only 32 input files of a few kilobytes
# into each task. Every such task would then write a tiny file to bronze.
SMALL_FILE_SETTINGS = {"spark.sql.files.openCostInBytes": "256k"}

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # A single run or micro-batch generates more classes than the default codegen cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording the Python call site of each column expression more than doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# The cluster's configuration takes precedence over these defaults.
_TUNING_SETTINGS = {
    **SMALL_FILE_SETTINGS,
    # IDs compress so well that even a 1 MB shuffle benefits from multiple tasks.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
}

_MIN_PARALLEL_JOBS, _MAX_PARALLEL_JOBS = 4, 64
# Sorting or grouping this many narrow rows takes tens of megabytes of memory.
_ROWS_IN_MEMORY = 500_000


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. Leave `master` unset under spark-submit."""
    builder = SparkSession.builder.appName("tillflow").config(
        map={**SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    for name, value in _filter_unset_settings(spark, _TUNING_SETTINGS).items():
        spark.conf.set(name, value)
    return spark


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str | int]
) -> Iterator[None]:
    """Temporarily apply `settings` to the session and restore the original values on exit."""
    original = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def session_defaults(
    spark: SparkSession, settings: Mapping[str, str | int]
) -> AbstractContextManager[None]:
    """Like `session_settings`, but apply only the settings that are not already set."""
    return session_settings(spark, _filter_unset_settings(spark, settings))


def _filter_unset_settings(
    spark: SparkSession, settings: Mapping[str, str | int]
) -> dict[str, str | int]:
    return {
        name: value
        for name, value in settings.items()
        if spark.conf.get(name, None) is None
    }


def get_parallelism(spark: SparkSession) -> int:
    """Return the cluster's default parallelism."""
    return spark.sparkContext.defaultParallelism


def shuffle_tasks(spark: SparkSession) -> int:
    """Return a partition count for work that scales with the data, even if few executors have started."""
    return max(
        get_parallelism(spark), int(spark.conf.get("spark.sql.shuffle.partitions"))
    )


def shuffle_tasks_for_rows(spark: SparkSession, row_count: int) -> int:
    """Like `shuffle_tasks`, but scale with `row_count` so that each partition fits in memory."""
    return max(shuffle_tasks(spark), math.ceil(row_count / _ROWS_IN_MEMORY))


def run_concurrently(
    spark: SparkSession, jobs: Mapping[Name, Callable[[], Result]]
) -> dict[Name, Result]:
    """Run independent Spark actions concurrently, so that small jobs use the cores a large job leaves idle."""
    with ThreadPoolExecutor(
        max(_MIN_PARALLEL_JOBS, min(get_parallelism(spark), _MAX_PARALLEL_JOBS))
    ) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(job))
            for name, job in jobs.items()
        }
        return {name: future.result() for name, future in futures.items()}


def once(compute: Callable[[], Result]) -> Callable[[], Result]:
    """Memoize `compute` across threads: the first caller computes the result while the others block."""
    lock, cached = threading.Lock(), cache(compute)

    def get_result() -> Result:
        with lock:
            return cached()

    return get_result
