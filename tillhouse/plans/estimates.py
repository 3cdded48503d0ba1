"""Plans for the approximate reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.marts import estimates
from tillhouse.plans import inputs
from tillhouse.sources.datasets import order_history


def approx_rfm_cut_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate cut points for RFM scores and value bands as of the latest order date."""
    return estimates.approx_rfm_cut_points(
        inputs.latest_measures(order_history(spark, data_dir))
    )


def approx_location_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customer counts per restaurant and month, with totals."""
    return estimates.approx_location_customers(order_history(spark, data_dir))


def approx_rolling_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate rolling 30-day and 90-day active customer counts for each date."""
    return estimates.approx_rolling_active_customers(order_history(spark, data_dir))


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of order value per restaurant."""
    return estimates.approx_order_value_quantiles(order_history(spark, data_dir))


def approx_heavy_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter accounts whose order volume suggests they are shared."""
    return estimates.approx_heavy_accounts(order_history(spark, data_dir))
