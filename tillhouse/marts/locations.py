"""Restaurant performance, customer retention and customer overlap reports."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_position,
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    collect_list,
    count_distinct,
    count_if,
    datediff,
    desc_nulls_last,
    explode,
    floor,
    greatest,
    lag,
    least,
    lit,
    month,
    sort_array,
    sqrt,
    when,
    year,
)

from tillhouse.functions.columns import all_not_null, safe_divide, row_count
from tillhouse.functions.dates import iso_weekday, trunc_to_month, utc_date, utc_hour
from tillhouse.functions.money import money, to_cents, total, total_or_zero
from tillhouse.marts.measures import additive_sales, sales_measures
from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import lookup
from tillhouse.operators.ordering import with_row_number, with_rank
from tillhouse.operators.series import fill_gaps
from tillhouse.schemas import DATE, DOUBLE, LONG, build_schema
from tillhouse.sources.literals import create_local_df
from tillhouse.sources.scratch import materialise


def _sort_by_revenue(df: DataFrame) -> DataFrame:
    return df.orderBy(desc_nulls_last("revenue_net"), asc_nulls_last("restaurant_id"))


def dated_location_orders(facts: DataFrame) -> DataFrame:
    """Return the fact rows with a non-null restaurant and order date."""
    return facts.filter(all_not_null("restaurant_id", "order_date"))


def location_performance(facts: DataFrame) -> DataFrame:
    """Return revenue, orders and average order value per restaurant, highest revenue first."""
    return _sort_by_revenue(facts.groupBy("restaurant_id").agg(*sales_measures()))


def _scorecard(facts: DataFrame) -> DataFrame:
    """Compute sales and retention in one two-level aggregation. Guests count as one customer."""
    active_weeks = floor(datediff(F.max("last_date"), F.min("first_date")) / 7) + 1
    return (
        facts.groupBy("restaurant_id", "customer_id")
        .agg(
            row_count().alias("visits"),
            total("revenue_net").alias("revenue"),
            F.min("order_date").alias("first_date"),
            F.max("order_date").alias("last_date"),
        )
        .groupBy("restaurant_id")
        .agg(
            total("revenue").alias("revenue_net"),
            F.sum("visits").alias("orders"),
            safe_divide(total("revenue"), F.sum("visits")).alias("aov"),
            safe_divide(count_if(col("visits") >= 2), row_count()).alias(
                "repeat_customer_rate"
            ),
            safe_divide(F.sum("visits"), active_weeks).alias("orders_per_week"),
        )
    )


def location_retention(facts: DataFrame) -> DataFrame:
    """Return the repeat customer rate and orders per trading week for each non-null restaurant."""
    return _scorecard(facts.filter(all_not_null("restaurant_id"))).select(
        "restaurant_id", "repeat_customer_rate", "orders_per_week"
    )


def location_scorecard(facts: DataFrame) -> DataFrame:
    """Return performance and retention metrics. Retention is null when the restaurant is null."""
    retention_cols = {
        col_name: when(all_not_null("restaurant_id"), col(col_name))
        for col_name in ("repeat_customer_rate", "orders_per_week")
    }
    return _sort_by_revenue(_scorecard(facts).withColumns(retention_cols))


def location_days(facts: DataFrame, through: Column | None = None) -> DataFrame:
    """Return orders and exact revenue per restaurant and ``sales_date``, filling gaps with 0."""
    daily_sales = (
        dated_location_orders(facts)
        .groupBy("restaurant_id", col("order_date").alias("sales_date"))
        .agg(*additive_sales())
    )
    return fill_gaps(daily_sales, ["restaurant_id"], "sales_date", through=through)


def location_daily_trend(facts: DataFrame) -> DataFrame:
    """Return gap-filled daily sales per restaurant with 7-day, 28-day and year-to-date revenue."""
    date_window = Window.partitionBy("restaurant_id").orderBy("sales_date")
    ytd_window = Window.partitionBy("restaurant_id", year("sales_date")).orderBy(
        "sales_date"
    )

    def rolling_revenue(days: int) -> Column:
        lagged_total = lag("running", days, 0).over(date_window)
        return to_cents(col("running") - lagged_total).alias(f"revenue_{days}d")

    return (
        location_days(facts)
        .withColumn("running", total("revenue_net", date_window))
        .select(
            "restaurant_id",
            "sales_date",
            "orders",
            to_cents("revenue_net").alias("revenue_net"),
            rolling_revenue(7),
            rolling_revenue(28),
            to_cents(total("revenue_net", ytd_window)).alias("revenue_ytd"),
        )
    )


def location_order_anomalies(
    facts: DataFrame, weeks: int = 8, threshold: float = 3.0
) -> DataFrame:
    """Return days whose order count is an outlier against the trailing same-weekday median.

    The deviation is scaled by the square root of that median, the Poisson standard deviation.
    """
    window = Window.partitionBy("restaurant_id").orderBy("sales_date")
    lags = array(
        *(lag("orders", 7 * week).over(window) for week in range(1, weeks + 1))
    )
    sorted_lags = col("earlier")
    median = col("usual_orders")
    return (
        location_days(facts)
        .withColumn("earlier", sort_array(lags))
        .filter(all_not_null(sorted_lags[0]))
        .withColumn(
            "usual_orders",
            (sorted_lags[(weeks - 1) // 2] + sorted_lags[weeks // 2]) / 2,
        )
        .withColumn(
            "deviation", (col("orders") - median) / sqrt(greatest(median, lit(1.0)))
        )
        .filter(F.abs("deviation") > threshold)
        .select("restaurant_id", "sales_date", "orders", "usual_orders", "deviation")
    )


def location_monthly_ranking(facts: DataFrame) -> DataFrame:
    """Return each restaurant's monthly revenue rank, revenue share, and MoM and YoY growth."""
    monthly = materialise(
        dated_location_orders(facts)
        .groupBy("restaurant_id", trunc_to_month("order_date").alias("month"))
        .agg(to_cents(total_or_zero("revenue_net")).alias("revenue_net"))
    )
    # Small enough to broadcast: one row per month.
    totals = broadcast(
        monthly.groupBy("month").agg(total("revenue_net").alias("chain_revenue"))
    )
    window = Window.partitionBy("restaurant_id").orderBy(
        12 * year("month") + month("month")
    )

    def growth_rate(months: int) -> Column:
        prior_revenue = F.max("revenue_net").over(window.rangeBetween(-months, -months))
        return safe_divide(money("revenue_net", -prior_revenue), prior_revenue)

    return (
        with_rank(monthly, ["month"], [-col("revenue_net")], "revenue_rank")
        .join(totals, "month")
        .select(
            "restaurant_id",
            "month",
            "revenue_net",
            "revenue_rank",
            safe_divide("revenue_net", "chain_revenue").alias("revenue_share"),
            growth_rate(1).alias("growth_month"),
            growth_rate(12).alias("growth_year"),
        )
    )


def hourly_demand_profile(facts: DataFrame) -> DataFrame:
    """Return orders by restaurant, UTC weekday and hour, flagging peak hours for staff planning."""
    restaurant_window = Window.partitionBy("restaurant_id")
    return (
        facts.filter(all_not_null("restaurant_id", "order_ts"))
        .groupBy(
            "restaurant_id",
            iso_weekday(utc_date("order_ts")).alias("iso_weekday"),
            utc_hour("order_ts").alias("utc_hour"),
        )
        .agg(row_count().alias("orders"), total("revenue_net").alias("revenue_net"))
        .withColumn(
            "order_share",
            safe_divide("orders", F.sum("orders").over(restaurant_window)),
        )
        .withColumn("is_peak", col("orders") == F.max("orders").over(restaurant_window))
    )


def location_switching(facts: DataFrame) -> DataFrame:
    """Count switches between consecutive orders, and distinct switchers, per restaurant pair."""
    visit_cols = ["customer_id", "order_ts", "restaurant_id"]
    visits = facts.filter(all_not_null(*visit_cols)).select(*visit_cols)
    pairs = (
        with_row_number(
            visits, ["customer_id"], ["order_ts", "restaurant_id"], "restaurant_id"
        )
        .filter(col("previous") != col("restaurant_id"))
        .groupBy(
            least("previous", "restaurant_id").alias("restaurant_a"),
            greatest("previous", "restaurant_id").alias("restaurant_b"),
        )
        .agg(
            row_count().alias("switches"),
            count_distinct("customer_id").alias("switchers"),
        )
    )
    customer_counts = visits.groupBy("restaurant_id").agg(count_distinct("customer_id"))
    for side in "ab":
        join_key = f"restaurant_{side}"
        pairs = lookup(
            pairs, customer_counts.toDF(join_key, f"customers_{side}"), [join_key]
        )
    return pairs


def location_trade_areas(
    facts: DataFrame, min_switchers: int = 5, max_ratio: int = 25
) -> DataFrame:
    """Cluster restaurants into trade areas by shared customers and rank by revenue within each.

    Two restaurants share an edge if at least ``min_switchers`` customers switched between them and
    neither's customer-to-switcher ratio exceeds ``max_ratio``. Each area is a connected component.
    """
    switchers = col("switchers")
    edges = location_switching(facts).filter(
        (switchers >= min_switchers)
        & (switchers * max_ratio >= greatest("customers_a", "customers_b"))
    )
    components = connected_components(edges, "restaurant_a", "restaurant_b")
    restaurant_areas = materialise(
        facts.filter(all_not_null("restaurant_id"))
        .groupBy("restaurant_id")
        .agg(to_cents(total_or_zero("revenue_net")).alias("revenue_net"))
        .join(
            components.withColumnRenamed("node", "restaurant_id"),
            "restaurant_id",
            "left",
        )
        .withColumn("area_id", coalesce("component", "restaurant_id"))
    )
    area_sizes = restaurant_areas.groupBy("area_id").agg(row_count().alias("area_size"))
    ranked = with_rank(
        restaurant_areas, ["area_id"], [-col("revenue_net")], "area_rank"
    )
    return lookup(ranked, area_sizes, ["area_id"]).select(
        "restaurant_id", "area_id", "area_size", "revenue_net", "area_rank"
    )


def same_store_demand_index(facts: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute a monthly demand index with mean 1, adjusted for restaurant openings and closures.

    Orders are modelled as restaurant level times month index, using iterative proportional fitting.
    Restaurants active in the same months can be pooled, so the fit runs over activity patterns.
    Each iteration is a Spark job that collects only one value per month to the driver.
    """
    location_months = materialise(
        dated_location_orders(facts)
        .groupBy("restaurant_id", trunc_to_month("order_date").alias("month"))
        .agg(row_count().alias("orders"))
    )
    monthly = location_months.groupBy("month").agg(
        row_count(), F.sum("orders").alias("orders")
    )
    month_rows = sorted(monthly.collect())
    demand_index = (
        _fit_demand_index(location_months, month_rows, iterations) if month_rows else []
    )
    return create_local_df(
        facts.sparkSession,
        [(*row, value) for row, value in zip(month_rows, demand_index, strict=True)],
        build_schema(month=DATE, restaurants=LONG, orders=LONG, demand_index=DOUBLE),
    )


def _fit_demand_index(
    location_months: DataFrame, month_rows: list, iterations: int
) -> list[float]:
    position = (
        array_position(lit([row["month"] for row in month_rows]), col("month")) - 1
    )
    activity_patterns = materialise(
        location_months.groupBy("restaurant_id")
        .agg(
            sort_array(collect_list(position)).alias("slots"),
            F.sum("orders").alias("orders"),
        )
        .groupBy("slots")
        .agg(F.sum("orders").alias("orders"))
    )
    monthly_orders = np.array([row["orders"] for row in month_rows])
    demand_index = np.ones(len(month_rows))
    for _ in range(iterations):
        demand_index = monthly_orders / _active_location_levels(
            activity_patterns, demand_index
        )
        demand_index /= demand_index.mean()
    return demand_index.tolist()


def _active_location_levels(
    activity_patterns: DataFrame, demand_index: np.ndarray
) -> np.ndarray:
    """Sum the fitted levels of each month's active restaurants, given the demand index."""
    index_col = lit(demand_index)
    exposure = aggregate(
        "slots", lit(0.0), lambda acc, position: acc + index_col[position]
    )
    levels = (
        activity_patterns.withColumn("level", col("orders") / exposure)
        .select(explode("slots").alias("slot"), "level")
        .groupBy("slot")
        .agg(F.sum("level"))
    )
    return np.array([level for _, level in sorted(levels.collect())])
