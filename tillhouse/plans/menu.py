"""Plans for the reports on menu items, options, prices and baskets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.marts import baskets, menu, prices
from tillhouse.plans import inputs


def category_channel_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly gross sales by menu category and ordering channel."""
    return menu.category_channel_sales(inputs.lines(spark, data_dir))


def top_items_per_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each restaurant's ten best-selling items."""
    return menu.top_items_per_location(inputs.lines(spark, data_dir))


def option_attach_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each option's attach rate and revenue per menu category."""
    return menu.option_attach_rates(
        inputs.lines(spark, data_dir), inputs.options(spark, data_dir)
    )


def discount_cost_by_offer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the discount cost and order size for each offer."""
    lines = inputs.lines(spark, data_dir)
    options = inputs.options(spark, data_dir)
    return menu.discount_cost_by_offer(lines, options)


def item_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the item price history for each restaurant."""
    return prices.item_price_history(inputs.lines(spark, data_dir))


def item_price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the price elasticity of each item's sales share."""
    return prices.item_price_elasticity(inputs.lines(spark, data_dir))


def price_volume_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each month's change in gross sales into volume, mix, price and menu effects."""
    return prices.price_volume_mix(inputs.lines(spark, data_dir))


def item_pair_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return item pairs that are ordered together, with confidence and lift."""
    return baskets.item_pair_affinity(inputs.lines(spark, data_dir))


def frequent_item_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all frequent itemsets in the order baskets."""
    return baskets.frequent_item_sets(inputs.lines(spark, data_dir))
