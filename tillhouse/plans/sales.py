"""Plans for the sales reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.marts import sales
from tillhouse.plans import inputs
from tillhouse.sources.catalog import publish_temp_view
from tillhouse.sources.datasets import order_history
from tillhouse.sources.lakehouse import Lakehouse
from tillhouse.sources.tables import overwrite_table


def sales_trends_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish revenue, orders and average order value per month."""
    report = sales.sales_trends_monthly(order_history(spark, data_dir))
    return publish_temp_view(report, "sales_trends_monthly")


def recent_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last 24 rows of the monthly sales trend."""
    return sales.recent_months(order_history(spark, data_dir))


def discount_effectiveness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish gross and net revenue of orders with and without a discount."""
    report = sales.discount_effectiveness(order_history(spark, data_dir))
    return publish_temp_view(report, "discount_effectiveness")


def sales_by_day_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly sales by day type: weekday, weekend or holiday."""
    return sales.sales_by_day_type(
        order_history(spark, data_dir), inputs.calendar(spark, data_dir)
    )


def holiday_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each holiday's revenue with the same weekday in the surrounding weeks."""
    return sales.holiday_lift(
        order_history(spark, data_dir), inputs.calendar(spark, data_dir)
    )


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a cube of the sales measures over the dashboard's four dimensions."""
    cube = sales.sales_cube(order_history(spark, data_dir))
    return overwrite_table(
        cube, Lakehouse.scratch(spark).path("gold/sales_cube"), "rolled_up"
    ).read()
