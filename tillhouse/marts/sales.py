"""Sales reports by month, day type and discount."""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    count_if,
    date_add,
    desc_nulls_first,
    explode,
    expr,
    grouping_id,
    inline,
    lit,
    struct,
    when,
)

from tillhouse.functions.columns import (
    all_not_null,
    safe_divide,
    row_count,
    zero_if_null,
)
from tillhouse.functions.dates import trunc_to_month
from tillhouse.functions.money import total, total_or_zero
from tillhouse.marts.measures import sales_measures
from tillhouse.operators.calendar import day_types
from tillhouse.operators.joins import union_all

RECENT_MONTHS = 24


def sales_trends_monthly(facts: DataFrame) -> DataFrame:
    """Return monthly revenue, orders and average order value, oldest first and null month last."""
    return (
        facts.groupBy(trunc_to_month("order_date").alias("month"))
        .agg(*sales_measures())
        .orderBy(asc_nulls_last("month"))
    )


def last_months(trend: DataFrame, months: int = RECENT_MONTHS) -> DataFrame:
    """Return the latest rows of a monthly trend. The null-month row counts toward the limit."""
    latest_months = trend.orderBy(desc_nulls_first("month")).limit(months)
    return latest_months.orderBy(asc_nulls_last("month"))


def recent_months(facts: DataFrame, months: int = RECENT_MONTHS) -> DataFrame:
    """Return revenue, orders and average order value for the latest months with orders."""
    return last_months(sales_trends_monthly(facts), months)


def location_monthly_sales(facts: DataFrame) -> DataFrame:
    """Return revenue, orders and average order value by restaurant and month, keeping null keys."""
    month = trunc_to_month("order_date").alias("month")
    return facts.groupBy("restaurant_id", month).agg(*sales_measures())


def discount_effectiveness(facts: DataFrame) -> DataFrame:
    """Return gross revenue, net revenue and the net-to-gross ratio by discount flag."""
    return (
        facts.groupBy("has_discount")
        .agg(
            total("revenue_gross").alias("revenue_gross"),
            total("revenue_net").alias("revenue_net"),
            row_count().alias("orders"),
        )
        .withColumn("net_to_gross_ratio", safe_divide("revenue_net", "revenue_gross"))
    )


def _trading_days(
    facts: DataFrame, calendar: DataFrame, *measures: Column
) -> DataFrame:
    """Aggregate ``measures`` per order date and join the day type from the calendar."""
    return (
        facts.filter(all_not_null("order_date"))
        .groupBy(col("order_date").alias("calendar_date"))
        .agg(*measures)
        .join(broadcast(day_types(calendar)), "calendar_date", "left")
        .fillna({"day_type": "unknown"})
    )


def sales_by_day_type(facts: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return monthly sales for weekdays, weekends, holidays and dates missing from the calendar."""
    daily_sales = _trading_days(
        facts,
        calendar,
        row_count().alias("orders"),
        total("revenue_net").alias("revenue_net"),
    )
    return (
        daily_sales.groupBy(trunc_to_month("calendar_date").alias("month"), "day_type")
        .agg(
            row_count().alias("trading_days"),
            F.sum("orders").alias("orders"),
            total("revenue_net").alias("revenue_net"),
        )
        .withColumn("aov", safe_divide("revenue_net", "orders"))
        .withColumn("revenue_per_day", safe_divide("revenue_net", "trading_days"))
    )


def holiday_lift(facts: DataFrame, calendar: DataFrame, weeks: int = 4) -> DataFrame:
    """Compare each holiday's revenue with the same-weekday non-holiday mean in nearby weeks."""
    daily_sales = _trading_days(
        facts, calendar, total_or_zero("revenue_net").alias("revenue")
    )
    is_holiday = col("day_type") == "holiday"
    # Map each holiday to its own date, and each non-holiday to every date it is a baseline for.
    baseline_offsets = [7 * week for week in range(-weeks, weeks + 1) if week]
    day_offsets = when(is_holiday, lit([0])).otherwise(lit(baseline_offsets))
    comparison_days = count_if(~is_holiday)
    baseline_revenue = safe_divide(
        total(when(~is_holiday, col("revenue"))), comparison_days
    )
    return (
        daily_sales.withColumn("shift", explode(day_offsets))
        .groupBy(date_add("calendar_date", "shift").alias("holiday_date"))
        .agg(
            F.min("holiday_name").alias("holiday_name"),
            total(when(is_holiday, col("revenue"))).alias("revenue_net"),
            comparison_days.alias("comparison_days"),
            baseline_revenue.alias("usual_revenue"),
        )
        .filter(all_not_null("revenue_net"))
        .withColumn("lift", safe_divide("revenue_net", "usual_revenue"))
    )


CUBE_DIMENSIONS = ["month", "restaurant_id", "is_loyalty_member", "has_discount"]
_FLAG_VALUES = (False, True, None)


def sales_cube(facts: DataFrame) -> DataFrame:
    """Cube sales and exact customer counts by month, restaurant, loyalty and discount.

    ``rolled_up`` identifies the 16 grouping sets, adding 8, 4, 2 and 1 when those dimensions are
    rolled up. It distinguishes a rolled-up dimension from a null value; 15 is the grand total.
    """
    orders = facts.withColumn("month", trunc_to_month("order_date"))
    revenue_aggs = [
        total(name).alias(name) for name in ("revenue_gross", "revenue_net")
    ]
    sales = (
        orders.groupBy(*CUBE_DIMENSIONS)
        .agg(row_count().alias("orders"), *revenue_aggs)
        .cube(*CUBE_DIMENSIONS)
        .agg(
            grouping_id().cast("int").alias("rolled_up"),
            F.sum("orders").alias("orders"),
            *revenue_aggs,
        )
    )
    return (
        union_all([sales, _cube_customers(orders)])
        .groupBy("rolled_up", *CUBE_DIMENSIONS)
        .agg(
            F.sum("orders").alias("orders"),
            zero_if_null(F.sum("customers")).alias("customers"),
            *revenue_aggs,
        )
        .withColumn("aov", safe_divide("revenue_net", "orders"))
    )


def _cube_customers(orders: DataFrame) -> DataFrame:
    """Return partial counts that sum to the distinct customer count of each cube cell.

    A distinct count over a cube shuffles every customer 16 times. Instead, the nine combinations of
    the two flags are encoded as a bitmask per customer, so only month and restaurant are cubed (4
    grouping sets). The flags are exploded after counting customers per bitmask.
    """

    def encode_flag(flag: str) -> Column:
        return coalesce(col(flag).cast("int"), lit(_FLAG_VALUES.index(None)))

    # Groups for each flag, as (rolled-up bit, output value, indexes of the values covered).
    flag_groups = [(0, value, [i]) for i, value in enumerate(_FLAG_VALUES)] + [
        (1, None, [0, 1, 2])
    ]
    flag_cells = [
        struct(
            lit(2 * loyalty[0] + discount[0]).alias("flags_rolled_up"),
            lit(loyalty[1]).cast("boolean").alias("is_loyalty_member"),
            lit(discount[1]).cast("boolean").alias("has_discount"),
            lit(sum(1 << 3 * a + b for a, b in product(loyalty[2], discount[2]))).alias(
                "covers"
            ),
        )
        for loyalty, discount in product(flag_groups, flag_groups)
    ]
    groupings = [["month", "restaurant_id"], ["month"], ["restaurant_id"], []]
    bit_position = 3 * encode_flag("is_loyalty_member") + encode_flag("has_discount")
    return (
        orders.filter(all_not_null("customer_id"))
        .withColumn("bit", call_function("shiftleft", lit(1), bit_position))
        .groupingSets(
            [["customer_id", *cols] for cols in groupings], "customer_id", *groupings[0]
        )
        .agg(grouping_id().alias("place_rolled_up"), bit_or("bit").alias("seen"))
        .groupBy("place_rolled_up", *groupings[0], "seen")
        .agg(row_count().alias("customers"))
        .select("*", inline(array(*flag_cells)))
        .filter(col("seen").bitwiseAND(col("covers")) != 0)
        .select(
            expr("CAST(4 * place_rolled_up + flags_rolled_up AS INT)").alias(
                "rolled_up"
            ),
            *CUBE_DIMENSIONS,
            "customers",
        )
    )
