"""Streaming jobs that combine order lines and options, regardless of arrival order."""

from __future__ import annotations

from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    datediff,
    explode,
    lit,
    unix_date,
    when,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tillhouse.functions.columns import select_with_pushdown_barrier, all_not_null
from tillhouse.functions.money import is_discount, money, option_amount
from tillhouse.operators.facts import (
    ORDER_GRAIN,
    line_totals,
    option_totals,
    with_net_revenue,
)
from tillhouse.operators.joins import (
    distinct_semi_join,
    lookup,
    bloom_semi_join,
    bloom_prefilter,
    union_all,
    bloom_anti_join,
)
from tillhouse.operators.silver import parse_items, parse_options
from tillhouse.operators.skew import count_copies, repeated
from tillhouse.schemas import (
    DATE,
    DOUBLE,
    FCT_ORDER,
    BOOLEAN,
    LINE_KEY,
    LONG,
    STRING,
    build_schema,
)
from tillhouse.sources.lakehouse import Lakehouse
from tillhouse.sources.live import MergeOnReadTable
from tillhouse.sources.tables import PartitionValue, Table
from tillhouse.streaming.runs import StreamRunConfig

# Order line and discount events, deduplicated per micro-batch with the row count in `copies`.
_ORDER_EVENTS_SCHEMA = build_schema(
    order_id=STRING,
    lineitem_id=STRING,
    is_line=BOOLEAN,
    restaurant_id=STRING,
    option_name=STRING,
    amount=DOUBLE,
    copies=LONG,
    ingest_dt=DATE,
    batch_id=LONG,
)


class MergeOnReadFactTable(MergeOnReadTable):
    """Order fact table whose changelog holds both fact-grain and order-level aggregates."""

    def _change_schema(self) -> StructType:
        fact_fields = (
            field for field in FCT_ORDER if field.name not in ("revenue_net", "dt")
        )
        return build_schema(
            fact_fields,
            whole_order=BOOLEAN,
            first_date=DATE,
            last_date=DATE,
            undated=BOOLEAN,
        )

    def _apply(self, base_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        line_totals_df = changes_df.filter("NOT whole_order").selectExpr(
            *ORDER_GRAIN, "revenue_gross", "total_items", "order_ts", "order_date AS dt"
        )
        options_df = changes_df.filter("whole_order").select(
            "order_id", "option_net", "has_discount"
        )
        unmatched_df = bloom_anti_join(base_df, line_totals_df, ORDER_GRAIN)
        upserts_df = line_totals_df.union(
            bloom_semi_join(unmatched_df, options_df, ["order_id"]).select(
                line_totals_df.columns
            )
        )
        upserts_df = with_net_revenue(lookup(upserts_df, options_df, ["order_id"]))
        return bloom_anti_join(unmatched_df, options_df, ["order_id"]).unionByName(
            upserts_df
        )

    def _touched(self, changes_df: DataFrame) -> set[PartitionValue]:
        # Order-level rows have a null order_date, which maps to the partition of the undated rows.
        dates_df = changes_df.filter("NOT whole_order OR undated").selectExpr(
            "order_date AS dt"
        )
        bounds_df = changes_df.filter(all_not_null("first_date")).selectExpr(
            "stack(2, first_date, last_date)"
        )
        affected = self.merged.partitions_of(dates_df.union(bounds_df))
        return affected | self._touched_between(
            changes_df, self.merged.partitions() - affected
        )

    def _touched_between(
        self, changes_df: DataFrame, candidates: set[PartitionValue]
    ) -> set[PartitionValue]:
        """Return the candidate partitions where a changed order has rows within its date range."""
        if not candidates:
            return set()
        multi_day_df = changes_df.filter(datediff("last_date", "first_date") > 1)
        bounds_df = multi_day_df.agg(
            F.min(unix_date("first_date")), F.max(unix_date("last_date"))
        )
        min_day, max_day = bounds_df.first()
        if min_day is None:
            return set()
        base_df = self.merged.read(candidates).filter(
            unix_date("dt").between(min_day, max_day)
        )
        matched_df = distinct_semi_join(
            base_df.select("order_id", "dt"), multi_day_df, ["order_id"]
        )
        return self.merged.partitions_of(matched_df)


def order_facts_table(house: Lakehouse) -> MergeOnReadFactTable:
    """Return the order fact table, including streaming changes that have not been merged yet."""
    return MergeOnReadFactTable(house.fct_order, ["whole_order", *ORDER_GRAIN])


def maintain_order_facts(
    raw_items: DataFrame,
    raw_options: DataFrame,
    table: MergeOnReadFactTable,
    run: StreamRunConfig,
) -> StreamingQuery:
    """Incrementally update the fact table to match a batch build over all input so far.

    A single aggregation computes line totals at the fact grain, plus option totals and the date
    range for each order. The range limits the partitions a merge must scan to apply a late option.
    All aggregation buffers are fixed-size, so Spark can avoid a sort-based aggregation. Late lines
    and options are never dropped.
    """
    is_order_level = col("whole_order")
    line_columns = [name for name in ORDER_GRAIN if name != "order_id"]
    line_columns += ["order_ts", "item_price", "item_quantity"]
    lines_df = (
        select_with_pushdown_barrier(parse_items(raw_items), "order_id", *line_columns)
        .withColumn("whole_order", explode(array(lit(False), lit(True))))
        .select(
            "whole_order",
            "order_id",
            *(when(~is_order_level, col(name)).alias(name) for name in line_columns),
            when(is_order_level, col("order_date")).alias("lies_on"),
            (is_order_level & ~all_not_null("order_date")).alias("undated"),
        )
    )
    options_df = parse_options(raw_options).filter(col("option_price") != 0)
    options_df = options_df.select("order_id", "option_price", "option_quantity")
    totals_df = (
        union_all([lines_df, options_df.withColumn("whole_order", lit(True))])
        .filter(~is_order_level | all_not_null("order_id"))
        .groupBy("whole_order", *ORDER_GRAIN)
        .agg(
            *line_totals(),
            *option_totals(),
            F.min("lies_on").alias("first_date"),
            F.max("lies_on").alias("last_date"),
            bool_or("undated").alias("undated"),
        )
    )
    # Order-level totals do not affect any fact rows until the order has options.
    affects_facts = ~is_order_level | all_not_null("option_net") | col("has_discount")
    return run.upsert_into(totals_df.filter(affects_facts), table)


def discount_matches_table(house: Lakehouse) -> Table:
    """Return the table of discounts joined to their order lines."""
    schema = build_schema(
        order_id=STRING,
        lineitem_id=STRING,
        restaurant_id=STRING,
        option_name=STRING,
        amount=DOUBLE,
        line_ingest_dt=DATE,
        option_ingest_dt=DATE,
        batch_id=LONG,
    )
    path = house.path("gold/discount_matches")
    return Table(
        house.spark, path, schema, "option_ingest_dt", divided_by=("batch_id",)
    )


def match_discounts(
    raw_items: DataFrame,
    raw_options: DataFrame,
    table: Table,
    run: StreamRunConfig,
    within_days: int = 3,
) -> StreamingQuery:
    """Join discounts to order lines ingested at most ``within_days`` apart and append the matches.

    Duplicate lines each produce a match. Events are partitioned by ingest date, and each micro-batch
    is joined to nearby partitions, so rows can arrive in any order and with any delay without
    streaming state. Each match is written under the batch ID of its later event, so a replayed
    batch overwrites its previous output.
    """
    lines_df = raw_items.selectExpr(
        *LINE_KEY, "ingest_dt", "true AS is_line", "restaurant_id"
    )
    amount_col = money(option_amount()).alias("amount")
    is_line_col = lit(False).alias("is_line")
    discounts_df = parse_options(raw_options).filter(is_discount())
    discounts_df = discounts_df.select(
        *LINE_KEY, "ingest_dt", is_line_col, "option_name", amount_col
    )
    path = f"{table.path}/_arrivals/rows"
    events_table = replace(
        table, path=path, schema=_ORDER_EVENTS_SCHEMA, partition_by="ingest_dt"
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        events_table.replace_partitions(
            count_copies(batch_df).withColumn("batch_id", lit(batch_id))
        )
        nearby_partitions = {
            (date.fromisoformat(day) + timedelta(offset)).isoformat()
            for day in events_table.partitions_of(batch_df) - {None}
            for offset in range(-within_days, within_days + 1)
        }
        events_df = bloom_prefilter(
            events_table.read(nearby_partitions), batch_df, LINE_KEY
        )
        table.replace_partitions(
            _match_batch_discounts(events_df, batch_id, within_days)
        )

    return run.each_batch(
        union_all([lines_df, discounts_df]).filter(all_not_null(*LINE_KEY)),
        process_batch,
        "append",
    )


def _match_batch_discounts(
    events_df: DataFrame, batch_id: int, within_days: int
) -> DataFrame:
    return (
        events_df.filter("is_line")
        .alias("line")
        .join(events_df.filter("NOT is_line").alias("discount"), LINE_KEY)
        .selectExpr(
            *LINE_KEY,
            "line.restaurant_id",
            "discount.option_name",
            "discount.amount",
            "line.ingest_dt AS line_ingest_dt",
            "discount.ingest_dt AS option_ingest_dt",
            "greatest(line.batch_id, discount.batch_id) AS batch_id",
            "line.copies * discount.copies AS copies",
        )
        .filter(col("batch_id") == batch_id)
        .filter(F.abs(datediff("line_ingest_dt", "option_ingest_dt")) <= within_days)
        .transform(repeated)
    )
