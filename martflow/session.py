"""Utilities for creating a Spark session and sharing it between concurrent jobs."""

from __future__ import annotations

import contextvars
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

_DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Each stream runs in a cloned session. These two settings let all clones and later runs share the codegen cache.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Capturing the Python call site of each column expression doubles the number of JVM calls.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_settings_lock = threading.RLock()


class ConcurrentJobsError(RuntimeError):
    """Raised when one or more concurrent jobs fail. `errors` maps each failed job's name to its exception."""

    def __init__(self, errors: Mapping[str, BaseException]):
        self.errors = dict(errors)
        causes = "; ".join(
            f"{name}: {str(error).partition(chr(10))[0]}"
            for name, error in errors.items()
        )
        super().__init__(f"{', '.join(errors)} failed ({causes})")


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a Spark session with the library's defaults, overridden by `settings`."""
    options = {**_DEFAULT_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName("martflow").config(map=options).getOrCreate()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    """Override SQL settings while analyzing a plan or starting a stream, then restore the previous values.

    The block holds a lock shared with other threads, so it should not wait for a running job.
    """
    with _settings_lock:
        previous_settings = {key: spark.conf.get(key, None) for key in settings}
        for key, value in settings.items():
            spark.conf.set(key, str(value))
        try:
            yield
        finally:
            for key, value in previous_settings.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)


def clone_session(spark: SparkSession, settings: Mapping[str, object]) -> SparkSession:
    """Clone the session, including its catalog, functions and configuration, and apply `settings` to the clone.

    File sources keep reading configuration from the session that created them, so overrides need a dedicated session.
    """
    cloned_session = SparkSession(
        spark.sparkContext, spark._jsparkSession.cloneSession()
    )
    for key, value in settings.items():
        cloned_session.conf.set(key, str(value))
    return cloned_session


def bind_to_session(df: DataFrame, spark: SparkSession) -> DataFrame:
    """Bind the DataFrame's analyzed plan to another session, whose settings apply to all subsequent operations."""
    view_name = f"martflow_{uuid.uuid4().hex}"
    df.createGlobalTempView(view_name)
    try:
        return spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured shuffle partition count or the default parallelism, whichever is larger."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def run_concurrently(
    spark: SparkSession, jobs: Mapping[str, Callable[[], object]]
) -> dict[str, object]:
    """Run jobs concurrently and return their results keyed by job name.

    A failure does not cancel the other jobs. Once all have finished, a single `ConcurrentJobsError` reports
    every failed job.
    """
    with ThreadPoolExecutor(max_workers=max(len(jobs), 1)) as pool:
        futures = {
            name: pool.submit(
                contextvars.copy_context().run, inheritable_thread_target(spark)(job)
            )
            for name, job in jobs.items()
        }
    errors = {
        name: future.exception()
        for name, future in futures.items()
        if future.exception()
    }
    if errors:
        raise ConcurrentJobsError(errors) from next(iter(errors.values()))
    return {name: future.result() for name, future in futures.items()}
