"""SparkSession creation and configuration. Settings affect only performance, never results."""

import threading
from collections import Counter
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Also applied as defaults during table writes in externally created sessions.
TUNING_CONFIG = {
    # Optimize skewed joins even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Listing a few months of date partitions on the driver is faster than launching a listing job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "200",
}
_STARTUP_CONFIG = {
    "spark.ui.enabled": "false",
    # Capturing the Python call site of every column expression slows down plan building.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A load or streaming micro-batch runs more distinct plans than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

_lock = threading.Lock()
_conf_ref_counts: Counter = Counter()


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the one configured by ``spark-submit``."""
    builder = SparkSession.builder.appName("clickloom").config(
        map=_STARTUP_CONFIG | TUNING_CONFIG | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def setting(spark: SparkSession, key: str, value: object) -> Iterator[None]:
    """Temporarily override a session setting, restoring it on exit."""
    previous_value = spark.conf.get(key, None)
    spark.conf.set(key, str(value))
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous_value)


@contextmanager
def defaults(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Apply defaults for unset session settings, and unset them when the last context using them exits."""
    conf, acquired_keys = spark.conf, []
    with _lock:
        for key, value in settings.items():
            if not _conf_ref_counts[id(spark), key]:
                if conf.get(key, None) is not None:
                    continue
                conf.set(key, value)
            _conf_ref_counts[id(spark), key] += 1
            acquired_keys.append(key)
    try:
        yield
    finally:
        with _lock:
            for key in acquired_keys:
                _conf_ref_counts[id(spark), key] -= 1
                if not _conf_ref_counts[id(spark), key]:
                    conf.unset(key)


def run_concurrently(spark: SparkSession, *tasks: Callable[[], object]) -> list:
    """Run independent tasks concurrently so that small jobs do not leave the cluster idle.

    Returns results in input order. Exceptions are raised only after all tasks have finished.
    """
    with ThreadPoolExecutor(max(len(tasks), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(task))
            for task in tasks
        ]
    return [future.result() for future in futures]
