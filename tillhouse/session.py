"""SparkSession creation, temporary config overrides and concurrent execution of small jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from threading import current_thread, main_thread

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended config. ``master`` defaults to spark-submit's."""
    builder = SparkSession.builder.appName("tillhouse").config(
        map={**DEFAULT_SPARK_CONF, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark SQL settings, restoring the previous values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def performance_settings(
    spark: SparkSession, values: Mapping[str, str]
) -> AbstractContextManager[None]:
    """Apply performance-only :func:`settings` on the main thread; a no-op on other threads.

    Other threads, such as streaming micro-batches, share the session and would race to restore them.
    """
    return settings(spark, values if current_thread() is main_thread() else {})


def batched_partition_listing(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily run partition discovery with one task per core instead of one per directory."""
    parallelism = str(spark.sparkContext.defaultParallelism)
    return performance_settings(
        spark, {"spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism}
    )


def parallel_writes(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily spread even small writes across all cores, since each file adds task overhead."""
    return performance_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"}
    )


def coalesced_caching(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily let AQE coalesce the partitions of cached DataFrames based on their size."""
    return performance_settings(
        spark, {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"}
    )


def run_concurrently[Input, Result](
    spark: SparkSession,
    func: Callable[[Input], Result],
    inputs: Iterable[Input],
    at_once: int = 4,
) -> list[Result]:
    """Apply ``func`` to each input in a thread pool and return the results in input order.

    Running small Spark jobs concurrently improves cluster utilisation. The calls share the
    session, so ``func`` must not change its settings.
    """
    with ThreadPoolExecutor(at_once) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in inputs
        ]
        return [future.result() for future in futures]
