"""Spark sessions and job submission."""

import sys
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import SparkSession

K = TypeVar("K")
T = TypeVar("T")

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a call site per column operation takes longer than planning the wide tables.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # One study run generates far more classes than the default codegen cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.sql.codegen.useIdInClassName": "false",
}
MAX_CONCURRENT_JOBS = 8


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, none of which affect results."""
    builder = SparkSession.builder.appName("wardlens").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def settings_applied(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings, restoring them on exit."""
    previous = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def run_concurrently(
    spark: SparkSession, jobs: Mapping[K, Callable[[], T]]
) -> dict[K, T]:
    """Run independent jobs concurrently, so that one job's straggler tasks don't leave the cluster idle."""
    return dict(iter_results_in_order(spark, jobs))


def iter_results_in_order(
    spark: SparkSession, jobs: Mapping[K, Callable[[], T]]
) -> Iterator[tuple[K, T]]:
    """Like ``run_concurrently``, but yield results in submission order as they become available."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        # Each job needs its own copy of the thread-local properties, where Spark stores the query execution id.
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(job))
            for name, job in jobs.items()
        }
        yield from ((name, future.result()) for name, future in futures.items())


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's functions with the tasks that call them, so executors don't need the module installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
