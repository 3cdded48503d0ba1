"""Parsed and derived inputs shared by several plans."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators import snapshots
from tillhouse.operators.calendar import parse_calendar
from tillhouse.operators.silver import parse_items, parse_options
from tillhouse.sources import datasets


def lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and parse all order lines."""
    return parse_items(datasets.order_items(spark, data_dir))


def options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and parse all order item options."""
    return parse_options(datasets.order_item_options(spark, data_dir))


def raw_tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the raw order lines and options."""
    return datasets.order_items(spark, data_dir), datasets.order_item_options(
        spark, data_dir
    )


def calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and parse the date dimension."""
    return parse_calendar(datasets.date_dim(spark, data_dir))


def latest_measures(facts: DataFrame) -> DataFrame:
    """Return each customer's measures as of the latest order date."""
    return snapshots.measures_on_dates(
        snapshots.customer_activity(facts), snapshots.reporting_dates(facts)[-1:]
    )


def scored_snapshots(facts: DataFrame, num_dates: int) -> tuple[DataFrame, date | None]:
    """Return scored snapshots for the last ``num_dates`` reporting dates, and the latest date."""
    dates = snapshots.reporting_dates(facts)[-num_dates:]
    return snapshots.snapshots_on(snapshots.customer_activity(facts), dates), max(
        dates, default=None
    )
