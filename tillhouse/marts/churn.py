"""Customer churn reports: risk indicators, monthly churn and win-backs, and survival curves."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    date_add,
    date_sub,
    datediff,
    desc,
    inline,
    lag,
    lead,
    product,
    struct,
    when,
)

from tillhouse.functions.columns import safe_divide, row_count
from tillhouse.functions.dates import trunc_to_month
from tillhouse.functions.money import total, whole_cents
from tillhouse.marts.measures import RISK_DAYS, ever_loyal, max_value_subquery
from tillhouse.marts.segments import with_lookback_value
from tillhouse.operators.series import fill_gaps
from tillhouse.operators.snapshots import (
    LOOKBACK_DAYS,
    customer_activity,
    customer_orders,
    measures_on_dates,
    reporting_dates,
)
from tillhouse.sources.scratch import materialise

# Severity thresholds for average days between orders and for change in 30-day spend.
GAP_RED, GAP_AMBER = 30, 15
SPEND_RED, SPEND_AMBER = -0.5, -0.2


def churn_indicators(
    snapshots: DataFrame,
    facts: DataFrame,
    as_of: date | None = None,
    risk_days: int = RISK_DAYS,
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Compute each customer's inactivity, mean order gap and fractional change in 30-day spend."""
    orders = customer_orders(facts)
    if as_of:
        orders = orders.filter(col("order_date") <= as_of)
    mean_gaps = orders.groupBy("customer_id").agg(
        _mean_order_gap().alias("avg_days_between_orders")
    )
    with_lookback = with_lookback_value(snapshots, "revenue_30d", as_of, lookback_days)
    return _compute_indicators(
        with_lookback.join(mean_gaps, "customer_id", "left"), risk_days
    )


def churn_indicators_from_facts(
    facts: DataFrame, risk_days: int = RISK_DAYS
) -> DataFrame:
    """Compute the latest :func:`churn_indicators` in one aggregation, without stored snapshots."""
    dates = reporting_dates(facts)
    measures = measures_on_dates(
        customer_activity(facts), dates, avg_days_between_orders=_mean_order_gap()
    )
    return _compute_indicators(
        with_lookback_value(measures, "revenue_30d", max(dates, default=None)),
        risk_days,
    )


def _mean_order_gap() -> Column:
    """Return the mean days between orders. Gaps sum to the date range, so no sort is needed."""
    return safe_divide(
        datediff(F.max("order_date"), F.min("order_date")), row_count() - 1
    )


def _compute_indicators(customers: DataFrame, risk_days: int) -> DataFrame:
    # Whole cents are exact as doubles, so a drop of exactly 20% compares equal to its threshold.
    current_cents = whole_cents("revenue_30d")
    previous_cents = whole_cents("earlier")
    return customers.select(
        "customer_id",
        "dt",
        "days_since_last_order",
        "orders_30d",
        "revenue_30d",
        "orders_90d",
        "revenue_90d",
        (col("days_since_last_order") >= risk_days).alias("at_risk"),
        "avg_days_between_orders",
        safe_divide(current_cents - previous_cents, previous_cents).alias(
            "spend_change_pct"
        ),
    )


def with_severities(indicators: DataFrame) -> DataFrame:
    """Add order gap and spend severities. A value equal to a threshold gets the lower severity."""

    def classify_severity(is_red: Column, is_amber: Column) -> Column:
        return when(is_red, "red").when(is_amber, "amber").otherwise("none")

    gap = col("avg_days_between_orders")
    change = col("spend_change_pct")
    return indicators.withColumns(
        {
            "gap_severity": classify_severity(gap > GAP_RED, gap > GAP_AMBER),
            "spend_severity": classify_severity(
                change < SPEND_RED, change < SPEND_AMBER
            ),
        }
    )


def at_risk_worklist(indicators: DataFrame, size: int = 200) -> DataFrame:
    """Return the longest-inactive at-risk customers with severities and the total at-risk count."""
    at_risk = materialise(indicators.filter("at_risk").drop("at_risk"))
    return (
        at_risk.orderBy(desc("days_since_last_order"), "customer_id")
        .limit(size)
        .transform(with_severities)
        .withColumn("at_risk_total", at_risk.agg(row_count()).scalar())
    )


def churn_severity_counts(indicators: DataFrame) -> DataFrame:
    """Aggregate customer counts and 90-day revenue by risk flag and severity levels."""
    return (
        with_severities(indicators)
        .groupBy("at_risk", "gap_severity", "spend_severity")
        .agg(row_count().alias("customers"), total("revenue_90d").alias("revenue_90d"))
    )


def churn_and_winback_monthly(
    facts: DataFrame, risk_days: int = RISK_DAYS
) -> DataFrame:
    """Count new customers, lapses (``risk_days`` without an order) and win-backs per month."""
    orders = customer_orders(facts)
    latest_date = max_value_subquery(orders, "order_date")
    # One row per customer and day keeps window partitions small, even for shared accounts.
    customer_window = Window.partitionBy("customer_id").orderBy("order_date")
    order_days = (
        orders.select("customer_id", "order_date")
        .distinct()
        .select(
            "order_date",
            datediff("order_date", lag("order_date").over(customer_window)).alias(
                "gap"
            ),
            lead("order_date").over(customer_window).alias("next_date"),
            date_add("order_date", risk_days).alias("lapse_date"),
        )
        .withColumn("quiet_until", coalesce(date_sub("next_date", 1), latest_date))
    )
    # Map each event type to its date column and trigger condition.
    events = {
        "new_customers": ("order_date", col("gap").isNull()),
        "lapses": ("lapse_date", col("lapse_date") <= col("quiet_until")),
        "winbacks": ("order_date", col("gap") > risk_days),
    }
    event_structs = (
        struct(
            trunc_to_month(date_column).alias("month"),
            when(condition, event_type).alias("event"),
        )
        for event_type, (date_column, condition) in events.items()
    )
    monthly_counts = (
        order_days.select(inline(array(*event_structs)))
        .filter(col("month") <= latest_date)
        .groupBy("month")
        .agg(
            *(
                count_if(col("event") == event_type).alias(event_type)
                for event_type in events
            )
        )
    )
    net_change = col("new_customers") + col("winbacks") - col("lapses")
    return fill_gaps(monthly_counts, [], "month", "month").withColumn(
        "active_at_end", F.sum(net_change).over(Window.orderBy("month"))
    )


def customer_survival(facts: DataFrame, risk_days: int = RISK_DAYS) -> DataFrame:
    """Compute Kaplan-Meier survival curves for loyalty members and non-members.

    Tenure is the number of days from first to last order. Customers who ordered within the last
    ``risk_days`` have not churned, so their tenure is right-censored.
    """
    orders = customer_orders(facts)
    is_churned = col("idle_days") >= risk_days
    # One row per tenure day, so the date range bounds the size of each window partition.
    membership_window = Window.partitionBy("is_loyalty_member")
    exposed = F.sum(col("churned") + col("censored")).over(
        membership_window.orderBy(desc("tenure_days"))
    )
    survival = product(1 - safe_divide("churned", "exposed")).over(
        membership_window.orderBy("tenure_days")
    )
    return (
        orders.groupBy("customer_id")
        .agg(
            ever_loyal(),
            datediff(F.max("order_date"), F.min("order_date")).alias("tenure_days"),
            F.max("order_date").alias("last_date"),
        )
        .withColumn(
            "idle_days", datediff(max_value_subquery(orders, "order_date"), "last_date")
        )
        .groupBy("is_loyalty_member", "tenure_days")
        .agg(
            count_if(is_churned).alias("churned"),
            count_if(~is_churned).alias("censored"),
        )
        .select(
            "is_loyalty_member",
            "tenure_days",
            exposed.alias("exposed"),
            "churned",
            "censored",
        )
        .withColumn("survival", survival)
    )
