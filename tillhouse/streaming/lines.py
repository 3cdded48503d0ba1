"""Streaming jobs over raw order lines. None of them drops late-arriving rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, sha2, to_json, unhex
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BinaryType

from tillhouse.functions.columns import (
    select_with_pushdown_barrier,
    all_not_null,
    row_count,
    zero_if_null,
)
from tillhouse.functions.dates import trunc_to_month, utc_date, utc_hour_start
from tillhouse.functions.money import line_amount, to_cents, total_or_zero
from tillhouse.operators.joins import bloom_prefilter
from tillhouse.operators.silver import parse_items
from tillhouse.schemas import (
    DATE,
    DOUBLE,
    LONG,
    SILVER_ITEMS,
    STRING,
    TIMESTAMP,
    build_schema,
)
from tillhouse.sources.lakehouse import Lakehouse
from tillhouse.sources.live import MergeOnReadTable
from tillhouse.sources.tables import Table
from tillhouse.streaming.runs import StreamRunConfig


def distinct_items_table(house: Lakehouse) -> Table:
    """Return the table of deduplicated silver lines, each with a raw content ``fingerprint``."""
    schema = build_schema(SILVER_ITEMS, fingerprint=BinaryType())
    return house.table("silver/order_items_distinct", schema)


def append_distinct_items(
    raw: DataFrame, table: Table, run: StreamRunConfig
) -> StreamingQuery:
    """Parse and append order lines, deduplicating on raw content however late a duplicate arrives.

    Duplicates share a date, so each batch is compared only with the fingerprints stored in its own
    partitions. This avoids unbounded state and makes batch replays idempotent. Stored fingerprints
    are prefiltered with a Bloom filter built from the batch, so the shuffle scales with batch size.
    """
    content_json = to_json(array(*sorted(set(raw.columns) - {"ingest_dt"})))
    fingerprinted_df = raw.withColumn("fingerprint", unhex(sha2(content_json, 256)))

    def append_new_lines(batch_df: DataFrame, _batch_id: int) -> None:
        table.recover()
        existing_df = table.read(table.partitions_of(batch_df)).select("fingerprint")
        candidates_df = bloom_prefilter(existing_df, batch_df, ["fingerprint"])
        table.append(
            batch_df.dropDuplicates(["fingerprint"]).join(
                candidates_df, "fingerprint", "left_anti"
            )
        )

    lines_df = parse_items(fingerprinted_df, keep=["fingerprint"]).drop("ingest_dt")
    return run.each_batch(lines_df, append_new_lines, "append", upkeep=table.compact)


def hourly_sales_table(house: Lakehouse) -> MergeOnReadTable:
    """Return the table of gross sales per restaurant and hour."""
    schema = build_schema(
        restaurant_id=STRING,
        hour_start=TIMESTAMP,
        line_count=LONG,
        units=LONG,
        revenue_gross=DOUBLE,
        dt=DATE,
    )
    return MergeOnReadTable(
        house.table("gold/hourly_location_sales", schema),
        ["restaurant_id", "hour_start"],
    )


def maintain_hourly_sales(
    raw: DataFrame, table: MergeOnReadTable, run: StreamRunConfig
) -> StreamingQuery:
    """Upsert sales totals per restaurant and UTC order hour. State is one row per group."""
    hourly_sales_df = (
        select_with_pushdown_barrier(
            parse_items(raw), "restaurant_id", "order_ts", "item_price", "item_quantity"
        )
        .filter(all_not_null("order_ts"))
        .groupBy("restaurant_id", utc_hour_start("order_ts").alias("hour_start"))
        .agg(
            row_count().alias("line_count"),
            zero_if_null(F.sum("item_quantity")).alias("units"),
            to_cents(total_or_zero(line_amount())).alias("revenue_gross"),
        )
        .withColumn("dt", utc_date("hour_start"))
    )
    return run.upsert_into(hourly_sales_df, table)


def delivery_monitor_table(house: Lakehouse) -> MergeOnReadTable:
    """Return the table of data quality metrics per ingest date and channel."""
    metric_columns = [
        "line_count",
        "keyless_lines",
        "undated_lines",
        "unpriced_lines",
        "late_lines",
    ]
    schema = build_schema(
        ingest_dt=DATE,
        app_name=STRING,
        **dict.fromkeys(metric_columns, LONG),
        month=DATE,
    )
    table = house.table("quality/delivery_monitor", schema, "month")
    return MergeOnReadTable(table, ["ingest_dt", "app_name"])


def monitor_deliveries(
    raw: DataFrame, table: MergeOnReadTable, run: StreamRunConfig
) -> StreamingQuery:
    """Upsert data quality metrics per ingest date and channel.

    The metrics count all lines, late lines, and lines missing a key, timestamp, price or quantity.
    """
    metrics_df = (
        parse_items(raw)
        .groupBy("ingest_dt", "app_name")
        .agg(
            row_count().alias("line_count"),
            count_if(~all_not_null("order_id", "lineitem_id")).alias("keyless_lines"),
            count_if(~all_not_null("order_ts")).alias("undated_lines"),
            count_if(~all_not_null("item_price", "item_quantity")).alias(
                "unpriced_lines"
            ),
            count_if(col("order_date") < col("ingest_dt")).alias("late_lines"),
        )
        .withColumn("month", trunc_to_month("ingest_dt"))
    )
    return run.upsert_into(metrics_df, table)
