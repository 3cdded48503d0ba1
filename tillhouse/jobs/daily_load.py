"""Daily fact loads that overwrite entire date partitions.

Overwriting is cheap and idempotent, but a single late-arriving line replaces all existing rows for
its date. If deliveries can arrive late, use :mod:`tillhouse.jobs.late_data` instead.
"""

from __future__ import annotations

import logging
from datetime import date
from functools import partial
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from tillhouse.functions.columns import row_count, zero_if_null
from tillhouse.functions.money import total, total_or_zero
from tillhouse.operators.facts import ORDER_GRAIN, last_delivery_per_date, order_facts
from tillhouse.operators.joins import union_all
from tillhouse.operators.silver import parse_items, parse_options
from tillhouse.schemas import DATE, DOUBLE, FCT_ORDER, LONG, STRING, build_schema
from tillhouse.sources.lakehouse import Lakehouse
from tillhouse.sources.landing import (
    process_accepted_days,
    list_ingest_dates,
    read_delivery,
)
from tillhouse.sources.literals import create_empty_df
from tillhouse.sources.scratch import cached, materialise
from tillhouse.sources.tables import Table

log = logging.getLogger(__name__)

DAILY_FACTS = build_schema([*build_schema(ingest_dt=DATE), *FCT_ORDER])
FACTS_WITH_LINEAGE = build_schema(FCT_ORDER, loaded_from=DATE)
LEDGER = build_schema(
    ingest_dt=DATE,
    status=STRING,
    item_rows=LONG,
    option_rows=LONG,
    fact_rows=LONG,
    dates_touched=LONG,
    revenue_net=DOUBLE,
    loaded_through=DATE,
)


def _build_ingest_day_facts(house: Lakehouse, day: date, *, strict: bool) -> DataFrame:
    delivery = read_delivery(house.spark, house.bronze, day, strict=strict)
    lines = parse_items(delivery.items).select(
        *ORDER_GRAIN, "order_ts", "item_price", "item_quantity"
    )
    with cached(lines):
        return materialise(order_facts(lines, parse_options(delivery.options)))


def load_day(
    spark: SparkSession, base: str, day: date, *, strict: bool = False
) -> DataFrame:
    """Load one ingest day's CSV files into the fact table under ``base``; return the written rows.

    A rejected delivery raises :class:`DeliveryRejectedError` before anything is written.
    """
    house = Lakehouse(spark, base)
    facts = _build_ingest_day_facts(house, day, strict=strict)
    house.fct_order.replace_partitions(facts)
    return facts


def load_landed_days(
    spark: SparkSession, base: str, *, strict: bool = False
) -> DataFrame:
    """Load every accepted landed day as in :func:`load_day`; return the rows written per day.

    Days are read and aggregated concurrently, but written oldest first so later days take precedence.
    """
    house = Lakehouse(spark, base)
    days = list_ingest_dates(spark, house.bronze)
    facts_by_day = process_accepted_days(
        spark, days, partial(_build_ingest_day_facts, house, strict=strict)
    )
    for facts in facts_by_day.values():
        house.fct_order.replace_partitions(facts)
    written_dfs = [
        facts.select(lit(day).alias("ingest_dt"), "*")
        for day, facts in facts_by_day.items()
    ]
    return union_all(written_dfs or [create_empty_df(spark, DAILY_FACTS)])


def build_daily_facts(items: DataFrame, options: DataFrame) -> DataFrame:
    """Build order facts from raw rows separately for each ingest day, retaining ``ingest_dt``."""
    return materialise(
        order_facts(parse_items(items), parse_options(options), within=["ingest_dt"])
    )


def _overwrite_with_latest(table: Table, daily_facts: DataFrame) -> None:
    latest_facts = last_delivery_per_date(daily_facts)
    table.replace_partitions(latest_facts.withColumnRenamed("ingest_dt", "loaded_from"))


def apply_daily_loads(table: Table, items: DataFrame, options: DataFrame) -> None:
    """Load raw rows into ``table`` in one write, equivalent to loading each ingest day in order.

    Each date partition ends up with only its latest ingest day, so earlier days are never written.
    That day is recorded in ``loaded_from`` if the table has the column.
    """
    _overwrite_with_latest(table, build_daily_facts(items, options))


def load_ledger_table(house: Lakehouse) -> Table:
    """Return the load ledger, which has one row per completed ingest day.

    Days in the same batch share a partition and are committed together.
    """
    return house.table("ledger/fct_order", LEDGER, "loaded_through")


def get_pending_days(
    house: Lakehouse, items: DataFrame, options: DataFrame
) -> list[date]:
    """Return the ingest days in the raw rows that are not yet in the ledger, oldest first."""
    delivered = items.select("ingest_dt").union(options.select("ingest_dt")).distinct()
    pending = delivered.join(load_ledger_table(house).read(), "ingest_dt", "left_anti")
    return sorted(row.ingest_dt for row in pending.collect())


def catch_up(
    house: Lakehouse,
    items: DataFrame,
    options: DataFrame,
    max_days: int | None = None,
    days_per_step: int = 31,
) -> list[date]:
    """Backfill pending ingest days, oldest first and up to ``max_days``; return the days loaded.

    Each batch is recorded in the ledger only after its facts are written. Batches are idempotent,
    so an interrupted one is reprocessed on the next run.
    """
    days = get_pending_days(house, items, options)[:max_days]
    for batch in batched(days, days_per_step):
        in_batch = col("ingest_dt").isin(*batch)
        batch_items = items.filter(in_batch)
        batch_options = options.filter(in_batch)
        daily_facts = build_daily_facts(batch_items, batch_options)
        _overwrite_with_latest(house.fct_order, daily_facts)
        entries = _build_ledger_entries(batch_items, batch_options, daily_facts)
        load_ledger_table(house).append(
            entries.withColumn("loaded_through", lit(batch[-1]))
        )
        log.info("Loaded %d ingest day(s) through %s", len(batch), batch[-1])
    return days


def _build_ledger_entries(
    items: DataFrame, options: DataFrame, daily_facts: DataFrame
) -> DataFrame:
    count_dfs = [
        items.groupBy("ingest_dt").agg(row_count().alias("item_rows")),
        options.groupBy("ingest_dt").agg(row_count().alias("option_rows")),
        daily_facts.groupBy("ingest_dt", "dt").agg(
            row_count().alias("fact_rows"),
            lit(1).alias("dates_touched"),
            total("revenue_net").alias("revenue_net"),
        ),
    ]
    count_cols = ("item_rows", "option_rows", "fact_rows", "dates_touched")
    return (
        union_all(count_dfs)
        .groupBy("ingest_dt")
        .agg(
            *(zero_if_null(F.sum(name)).alias(name) for name in count_cols),
            total_or_zero("revenue_net").alias("revenue_net"),
        )
        .withColumn(
            "status", when(col("item_rows") > 0, "loaded").otherwise("no_items")
        )
    )
