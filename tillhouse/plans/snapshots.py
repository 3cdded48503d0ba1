"""Plans that build the customer snapshots from the order history."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from tillhouse.jobs import segment_history
from tillhouse.jobs import snapshots as jobs
from tillhouse.operators import snapshots
from tillhouse.sources.datasets import order_history
from tillhouse.sources.lakehouse import Lakehouse


def customer_day_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lifetime, 30-day and 90-day measures on the latest order date and 30 days earlier."""
    facts = order_history(spark, data_dir)
    return snapshots.measures_on_dates(
        snapshots.customer_activity(facts), snapshots.reporting_dates(facts)
    )


def build_fct_customer_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write scored snapshots for the latest order date and 30 days earlier."""
    table = Lakehouse.scratch(spark).fct_customer_day
    jobs.build_snapshots(table, order_history(spark, data_dir))
    return table.read()


def backfill_fct_customer_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill daily snapshots for the full order history and return the table's control totals."""
    table = Lakehouse.scratch(spark).fct_customer_day
    jobs.backfill_snapshots(table, order_history(spark, data_dir))
    return jobs.snapshot_control_totals(table.read())


def update_fct_customer_day(
    spark: SparkSession, data_dir: str, days_behind: int = 7
) -> DataFrame:
    """Seed a snapshot ``days_behind`` days before the latest order, then update incrementally."""
    table = Lakehouse.scratch(spark).fct_customer_day
    facts = order_history(spark, data_dir)
    _, latest_date = snapshots.order_date_range(facts)
    if latest_date:
        jobs.build_snapshots(table, facts, [latest_date - timedelta(days=days_behind)])
    jobs.advance_snapshots(table, facts)
    return table.read()


def customer_segment_history(
    spark: SparkSession, data_dir: str, days_behind: int = 30
) -> DataFrame:
    """Build customer segment and value band history up to an earlier date, then extend it."""
    table = segment_history.segment_history_table(Lakehouse.scratch(spark))
    facts = order_history(spark, data_dir)
    for end_date in snapshots.reporting_dates(facts, days_behind):
        segment_history.extend_segment_history(table, facts, end_date)
    return table.read().select(*segment_history.PERIODS.names)
