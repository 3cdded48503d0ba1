"""Measures shared across reports. Every fact row counts as an order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, lit

from tillhouse.functions.columns import safe_divide, row_count
from tillhouse.functions.money import total, total_or_zero

RISK_DAYS = 45


def sales_measures() -> list[Column]:
    """Return aggregates for net revenue (null if all null), order count and average order value."""
    return [
        total("revenue_net").alias("revenue_net"),
        row_count().alias("orders"),
        safe_divide(total("revenue_net"), row_count()).alias("aov"),
    ]


def additive_sales() -> list[Column]:
    """Return additive aggregates: order count and exact net revenue, treating nulls as 0."""
    return [
        row_count().alias("orders"),
        total_or_zero("revenue_net").alias("revenue_net"),
    ]


def ever_loyal() -> Column:
    """Return an aggregate for whether any order has the loyalty flag, treating nulls as false."""
    return coalesce(bool_or("is_loyalty_member"), lit(False)).alias("is_loyalty_member")


def max_value_subquery(df: DataFrame, col_name: str) -> Column:
    """Return a column's maximum as a scalar subquery, which allows partition pruning."""
    return df.agg(F.max(col_name)).scalar()
