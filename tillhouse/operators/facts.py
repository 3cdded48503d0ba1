"""Build order fact tables from typed lines and options.

Lines and options are each aggregated before the join, so duplicate rows cannot cause fan-out.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, broadcast, coalesce, col, lit

from tillhouse.functions.columns import all_not_null, row_count, zero_if_null
from tillhouse.functions.money import (
    is_discount,
    line_amount,
    money,
    option_amount,
    total,
)
from tillhouse.operators.joins import lookup
from tillhouse.operators.skew import HOT_KEY_THRESHOLD, hot_key_predicate
from tillhouse.schemas import FCT_ORDER, FCT_ORDER_LINE, LINE_KEY

ORDER_GRAIN = [
    "order_id",
    "restaurant_id",
    "customer_id",
    "order_date",
    "is_loyalty_member",
]


def line_totals() -> list[Column]:
    """Return aggregates over typed lines: gross revenue, units and the latest line timestamp."""
    return [
        total(line_amount()).alias("revenue_gross"),
        F.sum("item_quantity").alias("total_items"),
        F.max("order_ts").alias("order_ts"),
    ]


def option_totals() -> list[Column]:
    """Return aggregates over typed options: the net amount and whether any is a discount."""
    return [
        total(option_amount()).alias("option_net"),
        bool_or(is_discount()).alias("has_discount"),
    ]


def with_net_revenue(df: DataFrame) -> DataFrame:
    """Fill in default option totals for rows without options, and add ``revenue_net``."""
    option_net = zero_if_null("option_net")
    return df.withColumns(
        {
            "option_net": option_net,
            "has_discount": coalesce("has_discount", lit(False)),
            "revenue_net": money("revenue_gross", option_net),
        }
    )


def _options_per_order(options: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    # Filter out free options early: they are the most common kind and affect no order measure.
    priced_options = options.filter(col("option_price") != 0)
    return priced_options.groupBy(*within, "order_id").agg(*option_totals())


def _join_option_totals(
    orders: DataFrame, order_options: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    return (
        with_net_revenue(orders.join(order_options, [*within, "order_id"], "left"))
        .withColumn("dt", col("order_date"))
        .select(*within, *FCT_ORDER.names)
    )


def order_facts(
    lines: DataFrame,
    options: DataFrame,
    within: Sequence[str] = (),
    sized_by: DataFrame | None = None,
    hot_above: int = HOT_KEY_THRESHOLD,
) -> DataFrame:
    """Build one row per order, restaurant, customer, date and loyalty flag, keeping null keys.

    An order that crosses midnight or mixes flags has several rows, and each includes all of the
    order's options. ``within`` names columns of both inputs, such as ``ingest_dt``, whose values
    are treated as separate batches.

    Order ids with more than ``hot_above`` lines, including null, use a broadcast join to avoid a
    skewed partition. If ``lines`` is expensive to compute, pass a cheaper DataFrame as ``sized_by``
    for hot key detection.
    """
    orders = lines.groupBy(*within, *ORDER_GRAIN).agg(*line_totals())
    order_options = _options_per_order(options, within)
    is_hot = hot_key_predicate(
        lines if sized_by is None else sized_by, "order_id", hot_above
    )
    if is_hot is None:
        return _join_option_totals(orders, order_options, within)
    hot_facts = _join_option_totals(
        orders.filter(is_hot), broadcast(order_options.filter(is_hot)), within
    )
    return _join_option_totals(orders.filter(~is_hot), order_options, within).union(
        hot_facts
    )


def single_grain_facts(lines: DataFrame, options: DataFrame) -> DataFrame:
    """Build exactly one row per order id, dated by its earliest line, so options count once."""
    orders = (
        lines.filter(all_not_null("order_id"))
        .groupBy("order_id")
        .agg(
            *line_totals(),
            *(
                F.min(name).alias(name)
                for name in ("customer_id", "restaurant_id", "order_date")
            ),
            bool_or("is_loyalty_member").alias("is_loyalty_member"),
        )
    )
    return _join_option_totals(orders, _options_per_order(options))


def line_facts(lines: DataFrame, options: DataFrame) -> DataFrame:
    """Build one row per order line with its option totals, for net revenue by menu item."""
    order_lines = (
        lines.filter(all_not_null(*LINE_KEY))
        .groupBy(*LINE_KEY)
        .agg(
            F.min("order_date").alias("order_date"),
            F.min("item_name").alias("item_name"),
            F.sum("item_quantity").alias("units"),
            total(line_amount()).alias("revenue_gross"),
        )
    )
    line_options = options.groupBy(*LINE_KEY).agg(
        *option_totals(), row_count().alias("option_rows")
    )
    return (
        with_net_revenue(order_lines.join(line_options, LINE_KEY, "left"))
        .withColumn("option_rows", zero_if_null("option_rows"))
        .select(*FCT_ORDER_LINE.names)
    )


def last_delivery_per_date(df: DataFrame) -> DataFrame:
    """Keep rows from the latest ``ingest_dt`` per ``dt``, as a daily partition overwrite would."""
    # Safe to broadcast: one row per calendar date, regardless of data volume.
    latest_ingests = broadcast(
        df.groupBy("dt").agg(F.max("ingest_dt").alias("ingest_dt"))
    )
    return lookup(
        df, latest_ingests, ["dt", "ingest_dt"], "left_semi", match_nulls=True
    )
