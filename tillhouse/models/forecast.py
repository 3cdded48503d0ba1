"""Daily revenue forecasts: each restaurant's recent level times chain-wide seasonal factors."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    date_add,
    datediff,
    explode,
    greatest,
    lit,
    sequence,
    weekday,
    when,
)

from tillhouse.functions.columns import all_not_null, safe_divide, zero_if_null
from tillhouse.functions.dates import date_literal
from tillhouse.functions.money import to_cents, total_or_zero
from tillhouse.marts.locations import dated_location_orders, location_days
from tillhouse.models import holdout
from tillhouse.operators.calendar import day_types
from tillhouse.operators.series import fill_gaps
from tillhouse.sources.scratch import materialise

HORIZON_DAYS = 28
HALF_LIFE_DAYS = 28


def _seasonal_factors(
    daily_sales: DataFrame, calendar: DataFrame, cutoff: date | None, horizon: int
) -> DataFrame:
    """Estimate each date's revenue relative to the surrounding weeks, through the horizon.

    Weekday and holiday effects are pooled across the chain, so they apply to a new restaurant from
    its first day. The calculation runs on one row per calendar date.
    """
    cutoff_col = date_literal(cutoff)
    chain_sales = daily_sales.groupBy("sales_date").agg(
        F.sum("revenue_net").alias("revenue")
    )
    observed = when(col("sales_date") <= cutoff_col, greatest("revenue", lit(0.0)))
    moving_avg = avg(observed).over(Window.orderBy("sales_date").rowsBetween(-14, 13))
    is_holiday = col("day_type").eqNullSafe("holiday")

    def smoothed_ratio(baseline, condition, window):
        """Return actual / expected revenue, adding one average day to both to smooth small samples."""
        expected = when(condition & all_not_null("seen"), baseline)
        prior = avg(expected).over(window)
        actual = F.sum(when(condition, col("seen"))).over(window)
        return coalesce(
            safe_divide(actual + prior, F.sum(expected).over(window) + prior), lit(1.0)
        )

    weekday_window = Window.partitionBy(weekday("sales_date"))
    non_holiday_baseline = col("around") * col("weekday_factor")
    holiday_factor = smoothed_ratio(
        non_holiday_baseline, is_holiday, Window.partitionBy("holiday_name")
    )
    day_types_df = broadcast(
        day_types(calendar).withColumnRenamed("calendar_date", "sales_date")
    )
    return (
        fill_gaps(chain_sales, [], "sales_date", through=date_add(cutoff_col, horizon))
        .join(day_types_df, "sales_date", "left")
        .withColumns({"seen": observed, "around": moving_avg})
        .withColumn(
            "weekday_factor", smoothed_ratio(col("around"), ~is_holiday, weekday_window)
        )
        .withColumn("holiday_factor", when(is_holiday, holiday_factor).otherwise(1.0))
        .select(
            "sales_date",
            (col("weekday_factor") * col("holiday_factor")).alias("factor"),
        )
    )


def forecast_sales(
    facts: DataFrame,
    calendar: DataFrame,
    cutoff: date | None,
    horizon: int = HORIZON_DAYS,
) -> DataFrame:
    """Compute daily ``forecast_revenue`` over the horizon for each restaurant known at ``cutoff``.

    ``naive_revenue`` is a seasonal naive baseline that repeats the last week. Orders after the
    cutoff are not used.
    """
    cutoff_col = date_literal(cutoff)
    history = facts.filter(col("order_date") <= cutoff_col)
    daily_sales = materialise(location_days(history, through=cutoff_col))
    factors = broadcast(
        materialise(_seasonal_factors(daily_sales, calendar, cutoff, horizon))
    )
    age_days = datediff(cutoff_col, "sales_date")
    weight = F.pow(0.5, age_days / HALF_LIFE_DAYS)
    level = safe_divide(
        F.sum(weight * col("revenue_net")), F.sum(weight * col("factor"))
    )
    last_week = (
        F.sum(when(age_days == 6 - day, col("revenue_net"))) for day in range(7)
    )
    return (
        daily_sales.join(factors, "sales_date")
        .groupBy("restaurant_id")
        .agg(level.alias("level"), array(*last_week).alias("last_week"))
        .withColumn("ahead", explode(sequence(lit(1), lit(horizon))))
        .withColumn("sales_date", date_add(cutoff_col, col("ahead")))
        .join(factors, "sales_date")
        .select(
            "restaurant_id",
            "sales_date",
            greatest(col("level") * col("factor"), lit(0.0)).alias("forecast_revenue"),
            zero_if_null(col("last_week")[(col("ahead") - 1) % 7]).alias(
                "naive_revenue"
            ),
        )
    )


def backtest_forecast(
    facts: DataFrame, calendar: DataFrame, horizon: int = HORIZON_DAYS
) -> DataFrame:
    """Forecast as of ``horizon`` days before the latest order and add ``actual_revenue``."""
    orders = dated_location_orders(facts)
    cutoff = holdout.cutoff_before(orders, "order_date", horizon)
    actuals = (
        orders.filter(col("order_date") > date_literal(cutoff))
        .groupBy("restaurant_id", col("order_date").alias("sales_date"))
        .agg(to_cents(total_or_zero("revenue_net")).alias("actual_revenue"))
    )
    return (
        forecast_sales(facts, calendar, cutoff, horizon)
        .join(actuals, ["restaurant_id", "sales_date"], "left")
        .withColumn("actual_revenue", zero_if_null("actual_revenue"))
    )


def forecast_quality(backtest: DataFrame) -> holdout.Metrics:
    """Compute the mean squared error of the forecast and of the seasonal naive baseline."""
    actual = col("actual_revenue")
    metrics = backtest.agg(
        avg((col("forecast_revenue") - actual) ** 2).alias("squared_error"),
        avg((col("naive_revenue") - actual) ** 2).alias("baseline_squared_error"),
    )
    return metrics.first().asDict()
