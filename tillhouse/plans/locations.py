"""Plans for the restaurant reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.marts import locations
from tillhouse.sources.catalog import publish_temp_view
from tillhouse.sources.datasets import order_history


def location_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish revenue, orders and average order value per restaurant, top performers first."""
    report = locations.location_performance(order_history(spark, data_dir))
    return publish_temp_view(report, "location_performance")


def location_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each restaurant's repeat customer rate and orders per week."""
    report = locations.location_retention(order_history(spark, data_dir))
    return publish_temp_view(report, "location_retention")


def location_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank restaurants by revenue and include their retention metrics."""
    return locations.location_scorecard(order_history(spark, data_dir))


def location_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled daily sales per restaurant, with rolling and year-to-date totals."""
    return locations.location_daily_trend(order_history(spark, data_dir))


def location_monthly_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank restaurants within each month and include their growth."""
    return locations.location_monthly_ranking(order_history(spark, data_dir))


def hourly_demand_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each restaurant's order distribution by day of week and hour."""
    return locations.hourly_demand_profile(order_history(spark, data_dir))


def location_order_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect anomalous daily order counts against each restaurant's day-of-week baseline."""
    return locations.location_order_anomalies(order_history(spark, data_dir))


def location_switching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer transitions between restaurant pairs across consecutive orders."""
    return locations.location_switching(order_history(spark, data_dir))


def location_trade_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group restaurants into trade areas by shared customers and rank them within each area."""
    return locations.location_trade_areas(order_history(spark, data_dir))


def same_store_demand_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a monthly demand index that excludes the effect of openings and closures."""
    return locations.same_store_demand_index(order_history(spark, data_dir))
