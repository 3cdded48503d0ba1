"""Streaming jobs that compute customer totals and lapse alerts from order facts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    date_add,
    expr,
    lit,
    pmod,
    session_window,
    struct,
    unix_date,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.columns import all_not_null, safe_divide, row_count
from tillhouse.functions.dates import trunc_to_month, utc_midnight
from tillhouse.functions.money import to_cents, total_or_zero
from tillhouse.marts.measures import RISK_DAYS, ever_loyal
from tillhouse.operators.joins import union_all
from tillhouse.operators.snapshots import customer_orders
from tillhouse.schemas import DATE, DOUBLE, BOOLEAN, INT, LONG, STRING, build_schema
from tillhouse.sources.lakehouse import Lakehouse
from tillhouse.sources.literals import create_local_df
from tillhouse.sources.live import MergeOnReadTable
from tillhouse.sources.tables import Table
from tillhouse.streaming.runs import StreamRunConfig

CLOSED_DAYS_SCHEMA = build_schema(closed_day=DATE)


def customer_totals_table(house: Lakehouse) -> MergeOnReadTable:
    """Return the table of lifetime totals per customer, partitioned by hash bucket."""
    schema = build_schema(
        customer_id=STRING,
        orders_to_date=LONG,
        ltv_to_date=DOUBLE,
        aov_to_date=DOUBLE,
        first_order_date=DATE,
        last_order_date=DATE,
        last_restaurant_id=STRING,
        is_loyalty_member=BOOLEAN,
        bucket=INT,
    )
    return MergeOnReadTable(
        house.table("gold/customer_totals", schema, "bucket"), ["customer_id"]
    )


def maintain_customer_totals(
    facts: DataFrame, table: MergeOnReadTable, run: StreamRunConfig, buckets: int = 16
) -> StreamingQuery:
    """Upsert each customer's totals and latest visit. Facts may arrive out of order.

    State is one row per customer. Each micro-batch writes only the customers that changed. The
    number of ``buckets`` must not change for the life of the table.
    """
    # Sort by order date descending, then by restaurant ID ascending with nulls last.
    visit_sort_key = struct(
        -unix_date("order_date"), ~all_not_null("restaurant_id"), "restaurant_id"
    )
    totals_df = (
        customer_orders(facts)
        .groupBy("customer_id")
        .agg(
            row_count().alias("orders_to_date"),
            to_cents(total_or_zero("revenue_net")).alias("ltv_to_date"),
            F.min("order_date").alias("first_order_date"),
            F.max("order_date").alias("last_order_date"),
            F.min(visit_sort_key)["restaurant_id"].alias("last_restaurant_id"),
            ever_loyal(),
        )
        .withColumn("aov_to_date", safe_divide("ltv_to_date", "orders_to_date"))
        .withColumn("bucket", pmod(xxhash64("customer_id"), lit(buckets)))
    )
    return run.upsert_into(totals_df, table)


def lapse_alerts_table(house: Lakehouse) -> Table:
    """Return the lapse alerts table, with one row per closed session of customer orders."""
    schema = build_schema(
        customer_id=STRING,
        alert_date=DATE,
        spell_start=DATE,
        last_order_date=DATE,
        orders=LONG,
        revenue_net=DOUBLE,
        month=DATE,
    )
    return house.table("gold/lapse_alerts", schema, "month")


def mark_day_closed(spark: SparkSession, source_path: str, day: date) -> None:
    """Append a :data:`CLOSED_DAYS_SCHEMA` row to signal all orders through ``day`` were sent."""
    create_local_df(spark, [(day,)], CLOSED_DAYS_SCHEMA).write.parquet(
        source_path, mode="append"
    )


def raise_lapse_alerts(
    facts: DataFrame,
    closed_days: DataFrame,
    table: Table,
    run: StreamRunConfig,
    risk_days: int = RISK_DAYS,
) -> StreamingQuery:
    """Append an alert each time a customer reaches ``risk_days`` without an order.

    Facts must arrive in date order, in batches of any size. Orders are grouped into event-time
    session windows, so alerts also fire for customers with no new events, and state holds only open
    sessions. :func:`~tillhouse.streaming.runs.await_stream` raises if a late fact was dropped.

    An order on the last day still prevents the alert, so it is emitted only once that day is known
    to be complete: when any customer's later order arrives, or :func:`mark_day_closed` closes it.
    """
    # Order events are at midnight, sessions end at 06:00 on the last day, and days close at noon.
    orders_df = customer_orders(facts).withColumn("moment", utc_midnight("order_date"))
    day_close_ts = utc_midnight("closed_day") + expr("INTERVAL 12 HOURS")
    sessions_df = (
        union_all([orders_df, closed_days.select(day_close_ts.alias("moment"))])
        .withWatermark("moment", "0 seconds")
        .groupBy("customer_id", session_window("moment", f"{24 * risk_days + 6} hours"))
        .agg(
            F.min("order_date").alias("spell_start"),
            F.max("order_date").alias("last_order_date"),
            count("order_date").alias("orders"),
            to_cents(total_or_zero("revenue_net")).alias("revenue_net"),
        )
        .filter("orders > 0")
        .withColumn("alert_date", date_add("last_order_date", risk_days))
        .withColumn("month", trunc_to_month("alert_date"))
    )
    return run.append_to(sessions_df, table)
