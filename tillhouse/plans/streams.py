"""Plans that replay the stored tables through the streaming jobs and return the final tables.

The history is replayed in several batches, and each job is stopped and resumed between them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.snapshots import order_date_range
from tillhouse.plans.inputs import raw_tables
from tillhouse.sources.datasets import order_history, order_items
from tillhouse.sources.lakehouse import Lakehouse
from tillhouse.streaming.catalogue import CLOSED_DAYS_SOURCE, start_stream
from tillhouse.streaming.customers import mark_day_closed
from tillhouse.streaming.replay import replay_history


def _replay_and_read(spark: SparkSession, name: str, *history: DataFrame) -> DataFrame:
    return replay_history(Lakehouse.scratch(spark), name, history).read()


def stream_silver_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append incoming order lines to a silver table, deduplicating unchanged redeliveries."""
    return _replay_and_read(spark, "silver_items", order_items(spark, data_dir)).drop(
        "fingerprint"
    )


def stream_hourly_location_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate hourly gross sales per restaurant from the order line stream."""
    return _replay_and_read(spark, "hourly_sales", order_items(spark, data_dir)).drop(
        "dt"
    )


def stream_delivery_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain data-quality counters per ingest date and channel from the order line stream."""
    return _replay_and_read(
        spark, "delivery_monitor", order_items(spark, data_dir)
    ).drop("month")


def stream_fct_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the order fact table from the order line and option streams."""
    return _replay_and_read(spark, "fct_order", *raw_tables(spark, data_dir))


def stream_discount_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join incoming discounts to their order lines within a three-day ingest window."""
    return _replay_and_read(
        spark, "discount_matches", *raw_tables(spark, data_dir)
    ).drop("batch_id")


def stream_customer_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each customer's lifetime totals and latest visit from the order fact stream."""
    return _replay_and_read(
        spark, "customer_totals", order_history(spark, data_dir)
    ).drop("bucket")


def stream_lapse_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert whenever a customer reaches 45 days without an order, through the last date."""
    lakehouse = Lakehouse.scratch(spark)
    facts = order_history(spark, data_dir)
    alerts = replay_history(lakehouse, "lapse_alerts", [facts])
    _, latest_date = order_date_range(facts)
    if latest_date:
        mark_day_closed(spark, lakehouse.inbox(CLOSED_DAYS_SOURCE.name), latest_date)
        start_stream(lakehouse, "lapse_alerts").awaitTermination()
    return alerts.read().drop("month")
