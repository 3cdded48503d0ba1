"""Customer history reports: order sequences, cohort retention and revenue concentration."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_if,
    date_add,
    datediff,
    explode,
    first,
    greatest,
    least,
    months_between,
    sequence,
)

from tillhouse.functions.columns import (
    ceil_div,
    floor_div,
    all_not_null,
    safe_divide,
    row_count,
)
from tillhouse.functions.dates import trunc_to_month
from tillhouse.functions.money import money, to_cents, total, total_or_zero, total_where
from tillhouse.marts.measures import max_value_subquery
from tillhouse.operators.ordering import with_row_number
from tillhouse.operators.quantiles import value_rank_ranges
from tillhouse.operators.series import fill_gaps
from tillhouse.operators.snapshots import customer_orders
from tillhouse.sources.scratch import materialise


def order_gaps(facts: DataFrame) -> DataFrame:
    """Return each order's per-customer sequence number and the days since the previous order."""
    orders = customer_orders(facts).select("customer_id", "order_date", "order_id")
    sort_keys = ["order_date", col("order_id").isNull(), "order_id"]
    return with_row_number(
        orders, ["customer_id"], sort_keys, previous="order_date"
    ).select(
        "customer_id",
        col("position").alias("order_no"),
        "order_id",
        "order_date",
        col("previous").alias("prev_order_date"),
        datediff("order_date", "previous").alias("gap_days"),
    )


def cohort_retention(facts: DataFrame) -> DataFrame:
    """Compute monthly retention and cumulative lifetime value by first-order month cohort."""
    first_month = F.min("month").over(Window.partitionBy("customer_id"))
    orders = customer_orders(facts)
    cohort_activity = (
        orders.groupBy("customer_id", trunc_to_month("order_date").alias("month"))
        .agg(total_or_zero("revenue_net").alias("revenue_net"))
        .withColumn("cohort_month", first_month)
        .groupBy("cohort_month", "month")
        .agg(
            row_count().alias("active_customers"),
            total("revenue_net").alias("revenue_net"),
        )
    )
    cohort_window = Window.partitionBy("cohort_month").orderBy("month")
    last_month = trunc_to_month(max_value_subquery(orders, "order_date"))
    return (
        fill_gaps(
            cohort_activity, ["cohort_month"], "month", "month", through=last_month
        )
        .withColumn("cohort_size", first("active_customers").over(cohort_window))
        .select(
            "cohort_month",
            months_between("month", "cohort_month").cast("int").alias("months_since"),
            "cohort_size",
            "active_customers",
            safe_divide("active_customers", "cohort_size").alias("retention_rate"),
            "revenue_net",
            safe_divide(total("revenue_net", cohort_window), "cohort_size").alias(
                "cumulative_ltv"
            ),
        )
    )


def revenue_concentration(facts: DataFrame) -> DataFrame:
    """Compute revenue and its cumulative share per customer percentile, highest revenue first.

    Customers with equal revenue are interchangeable here, so they are counted instead of sorted,
    and each group of ties is split across the percentiles it spans.
    """
    value_counts = materialise(
        facts.filter(all_not_null("customer_id"))
        .groupBy("customer_id")
        .agg((-to_cents(total_or_zero("revenue_net"))).alias("descending"))
        .groupBy("descending")
        .agg(row_count().alias("copies"))
    )
    customer_count = col("group_size")
    last_rank = col("last_position")
    rank_offset = last_rank - col("copies")
    percentile = col("top_percent")
    customer_value = money(-col("descending"))

    def get_end_rank(top_percent: Column) -> Column:
        return floor_div(top_percent * customer_count, 100)

    percentile_range = sequence(
        ceil_div((rank_offset + 1) * 100, customer_count),
        ceil_div(last_rank * 100, customer_count),
    )
    overlap = least(last_rank, get_end_rank(percentile)) - greatest(
        rank_offset, get_end_rank(percentile - 1)
    )
    # These two unpartitioned windows process at most 100 rows.
    cumulative_revenue = total("revenue_net", Window.orderBy("top_percent"))
    total_revenue = total("revenue_net", Window.partitionBy())
    return (
        value_rank_ranges(value_counts, "descending")
        .withColumn("top_percent", explode(percentile_range))
        .withColumn("share", overlap)
        .filter("share > 0")
        .groupBy(percentile.cast("int").alias("top_percent"))
        .agg(
            F.sum("share").alias("customers"),
            total(customer_value * col("share")).alias("revenue_net"),
            F.min(customer_value).alias("min_value"),
        )
        .withColumn("cumulative_share", safe_divide(cumulative_revenue, total_revenue))
    )


def first_order_discount_return(
    facts: DataFrame, follow_up_days: int = 90
) -> DataFrame:
    """Compare repeat purchase rate and later spend with and without a first-day discount.

    Only includes customers with a full ``follow_up_days`` period after their first order.
    """
    orders = customer_orders(facts)
    # One row per customer and day keeps window partitions small, even for shared accounts.
    first_day = F.min("order_date").over(Window.partitionBy("customer_id"))
    day_offset = datediff("order_date", "first_day")
    in_follow_up = day_offset.between(1, follow_up_days)
    return (
        orders.groupBy("customer_id", "order_date")
        .agg(
            bool_or("has_discount").alias("discounted"),
            total_or_zero("revenue_net").alias("revenue"),
        )
        .withColumn("first_day", first_day)
        .filter(
            date_add("first_day", follow_up_days)
            <= max_value_subquery(orders, "order_date")
        )
        .groupBy("customer_id", trunc_to_month("first_day").alias("cohort_month"))
        .agg(
            (count_if((day_offset == 0) & col("discounted")) > 0).alias(
                "started_with_discount"
            ),
            bool_or(in_follow_up).alias("came_back"),
            total_where(in_follow_up, "revenue").alias("revenue"),
        )
        .groupBy("cohort_month", "started_with_discount")
        .agg(
            row_count().alias("customers"),
            count_if("came_back").alias("returned"),
            safe_divide(count_if("came_back"), row_count()).alias("return_rate"),
            safe_divide(total("revenue"), row_count()).alias(
                "later_revenue_per_customer"
            ),
        )
    )
