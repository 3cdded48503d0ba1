"""Menu reports: item sales, option attach rates and discount costs.

These reports take typed order lines and options. Names are trimmed and lowercased for comparison.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_distinct, desc, row_number

from tillhouse.functions.columns import (
    select_with_pushdown_barrier,
    all_not_null,
    safe_divide,
    row_count,
    zero_if_null,
)
from tillhouse.functions.dates import trunc_to_month
from tillhouse.functions.money import (
    is_discount,
    line_amount,
    option_amount,
    to_cents,
    total,
    total_or_zero,
)
from tillhouse.functions.text import clean_name
from tillhouse.operators.joins import lookup
from tillhouse.schemas import LINE_KEY
from tillhouse.sources.scratch import materialise


def select_named_item_lines(lines: DataFrame, *cols: str) -> DataFrame:
    """Select the normalised item name as ``item``, plus ``cols``, dropping rows with any null."""
    item = clean_name("item_name").alias("item")
    return select_with_pushdown_barrier(lines, item, *cols).filter(
        all_not_null("item", *cols)
    )


def category_channel_sales(lines: DataFrame) -> DataFrame:
    """Return monthly orders, units and gross sales by menu category and ordering channel."""
    sales = materialise(
        lines.groupBy(
            trunc_to_month("order_date").alias("month"),
            clean_name("item_category").alias("category"),
            clean_name("app_name").alias("channel"),
        ).agg(
            count_distinct("order_id").alias("orders"),
            zero_if_null(F.sum("item_quantity")).alias("units"),
            to_cents(total_or_zero(line_amount())).alias("revenue_gross"),
        )
    )
    # Small enough to broadcast: one row per month.
    totals = broadcast(
        sales.groupBy("month").agg(total("revenue_gross").alias("month_gross"))
    )
    return (
        lookup(sales, totals, ["month"], match_nulls=True)
        .withColumn("month_share", safe_divide("revenue_gross", "month_gross"))
        .drop("month_gross")
    )


def top_items_per_location(lines: DataFrame, size: int = 10) -> DataFrame:
    """Return each restaurant's top ``size`` items by gross revenue."""
    rank_window = Window.partitionBy("restaurant_id").orderBy(
        desc("revenue_gross"), "item"
    )
    # Spark applies the rank limit in each task before the window's shuffle.
    return (
        select_named_item_lines(lines, "restaurant_id", "item_price", "item_quantity")
        .groupBy("restaurant_id", "item")
        .agg(
            F.sum("item_quantity").alias("units"),
            to_cents(total(line_amount())).alias("revenue_gross"),
        )
        .withColumn("item_rank", row_number().over(rank_window))
        .filter(col("item_rank") <= size)
        .select("restaurant_id", "item_rank", "item", "units", "revenue_gross")
    )


def option_attach_rates(lines: DataFrame, options: DataFrame) -> DataFrame:
    """Return each option's line-level attach rate and net revenue by menu category."""
    line_categories = materialise(
        lines.filter(all_not_null(*LINE_KEY))
        .groupBy(*LINE_KEY)
        .agg(F.min(clean_name("item_category")).alias("category"))
    )
    option_cols = ["option_group_name", "option_name"]
    line_options = (
        options.filter(all_not_null(*LINE_KEY))
        .groupBy(
            *LINE_KEY,
            *(clean_name(col_name).alias(col_name) for col_name in option_cols),
        )
        .agg(total_or_zero(option_amount()).alias("amount"))
    )
    option_totals = (
        lookup(line_options, line_categories, LINE_KEY, "inner")
        .groupBy("category", *option_cols)
        .agg(
            row_count().alias("lines_with_option"), total("amount").alias("option_net")
        )
    )
    line_counts = line_categories.groupBy("category").agg(
        row_count().alias("category_lines")
    )
    return lookup(option_totals, line_counts, ["category"], match_nulls=True).select(
        "category",
        *option_cols,
        "lines_with_option",
        "category_lines",
        safe_divide("lines_with_option", "category_lines").alias("attach_rate"),
        "option_net",
    )


def discount_cost_by_offer(lines: DataFrame, options: DataFrame) -> DataFrame:
    """Compare each offer's discount cost with the gross revenue of the orders that redeemed it."""
    redemptions = (
        options.filter(is_discount() & all_not_null("order_id"))
        .groupBy("order_id", clean_name("option_name").alias("offer"))
        .agg(row_count().alias("redemptions"), total(option_amount()).alias("amount"))
    )
    order_values = lines.groupBy("order_id").agg(total(line_amount()).alias("gross"))
    return (
        lookup(redemptions, order_values, ["order_id"], "inner")
        .groupBy("offer")
        .agg(
            F.sum("redemptions").alias("redemptions"),
            row_count().alias("orders"),
            to_cents(-total_or_zero("amount")).alias("discount_amount"),
            to_cents(total_or_zero("gross")).alias("revenue_gross"),
        )
        .withColumn("discount_depth", safe_divide("discount_amount", "revenue_gross"))
    )
