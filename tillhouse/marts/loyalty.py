"""Loyalty programme impact and lifetime value reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, date_add, datediff, when

from tillhouse.functions.columns import (
    ceil_div,
    floor_div,
    all_not_null,
    safe_divide,
    row_count,
    sum_where,
)
from tillhouse.functions.dates import trunc_to_month
from tillhouse.functions.money import total, total_where
from tillhouse.marts.measures import additive_sales, ever_loyal, max_value_subquery
from tillhouse.operators.quantiles import exact_quantiles
from tillhouse.operators.snapshots import customer_orders
from tillhouse.sources.scratch import materialise


def loyalty_impact(facts: DataFrame, *, with_ltv: bool = False) -> DataFrame:
    """Return revenue, average order value and repeat rate by order loyalty flag, including null.

    Guests count as one customer per flag. ``with_ltv`` adds the revenue per customer.
    """
    revenue = total("revenue")
    orders = F.sum("visits")
    report = (
        facts.groupBy("is_loyalty_member", "customer_id")
        .agg(row_count().alias("visits"), total("revenue_net").alias("revenue"))
        .groupBy("is_loyalty_member")
        .agg(
            revenue.alias("revenue_net"),
            orders.alias("orders"),
            safe_divide(revenue, orders).alias("aov"),
            safe_divide(count_if(col("visits") >= 2), row_count()).alias("repeat_rate"),
            safe_divide(revenue, row_count()).alias("ltv_per_member"),
        )
    )
    return report if with_ltv else report.drop("ltv_per_member")


def loyalty_lifetime_value(facts: DataFrame) -> DataFrame:
    """Return mean and exact median lifetime value by whether the customer was ever a member."""
    customers = materialise(
        facts.filter(all_not_null("customer_id"))
        .groupBy("customer_id")
        .agg(ever_loyal(), *additive_sales())
        .drop("customer_id")
    )
    median_ranks = {
        "lower": lambda n: ceil_div(n, 2),
        "upper": lambda n: floor_div(n, 2) + 1,
    }
    medians = exact_quantiles(
        customers, ["is_loyalty_member"], "revenue_net", median_ranks
    )
    return (
        customers.groupBy("is_loyalty_member")
        .agg(
            row_count().alias("customers"),
            F.sum("orders").alias("orders"),
            total("revenue_net").alias("revenue_net"),
        )
        .join(medians, "is_loyalty_member")
        .withColumn("aov", safe_divide("revenue_net", "orders"))
        .withColumn("mean_ltv", safe_divide("revenue_net", "customers"))
        .withColumn("median_ltv", (col("lower") + col("upper")) / 2)
        .drop(*median_ranks)
    )


def loyalty_before_after(facts: DataFrame, days: int = 90) -> DataFrame:
    """Compare orders and revenue in the ``days`` before and after enrolment, by enrolment month.

    Includes only customers who ordered before enrolling and have a complete post-enrolment period.
    """
    orders = customer_orders(facts)
    # One row per customer and day keeps window partitions small, even for shared accounts.
    window = Window.partitionBy("customer_id")
    enrolment_date = F.min(when(col("is_loyalty_member"), col("order_date"))).over(
        window
    )
    day_offset = datediff("order_date", "joined")
    periods = {
        "before": day_offset.between(-days, -1),
        "after": day_offset.between(1, days),
    }
    return (
        orders.groupBy("customer_id", "order_date")
        .agg(ever_loyal(), *additive_sales())
        .withColumns(
            {"joined": enrolment_date, "first_date": F.min("order_date").over(window)}
        )
        .filter(col("first_date") < col("joined"))
        .filter(date_add("joined", days) <= max_value_subquery(orders, "order_date"))
        .groupBy(trunc_to_month("joined").alias("join_month"))
        .agg(
            count_if(day_offset == 0).alias("members"),
            *(
                sum_where(periods[key], "orders").alias(f"orders_{key}")
                for key in periods
            ),
            *(
                total_where(periods[key], "revenue_net").alias(f"revenue_{key}")
                for key in periods
            ),
        )
    )
