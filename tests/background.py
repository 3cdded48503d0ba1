"""Run many small plans concurrently. Each mostly waits on Spark, so threads work well."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import SparkSession

from tillhouse.plans.registry import Plan


@contextmanager
def running(
    spark: SparkSession, calls: Mapping[object, tuple[Plan, str]]
) -> Iterator[dict]:
    """Run each plan on its data directory in a separate session and yield the futures by key."""

    def run_plan(plan: Plan, data_dir: str) -> pa.Table:
        session = spark.newSession()
        spark._jvm.SparkSession.setActiveSession(session._jsparkSession)
        return plan(session, data_dir).toArrow()

    pool = ThreadPoolExecutor(max_workers=6)
    try:
        yield {key: pool.submit(run_plan, *args) for key, args in calls.items()}
    finally:
        pool.shutdown(cancel_futures=True)
