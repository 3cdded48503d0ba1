"""Price history, elasticity and price-volume-mix reports derived from typed order lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    broadcast,
    coalesce,
    col,
    lag,
    lead,
    lit,
    log,
    posexplode,
    regr_intercept,
    regr_slope,
    row_number,
    struct,
    trunc,
    when,
)

from tillhouse.functions.columns import (
    select_with_pushdown_barrier,
    all_not_null,
    safe_divide,
    row_count,
    sum_where,
    zero_if_null,
)
from tillhouse.functions.dates import trunc_to_month
from tillhouse.functions.money import (
    line_amount,
    to_cents,
    total,
    total_or_zero,
    total_where,
)
from tillhouse.functions.text import clean_name
from tillhouse.marts.menu import select_named_item_lines
from tillhouse.sources.scratch import materialise

PRICE_TOLERANCE = 0.005


def _is_sale() -> Column:
    return (col("item_price") > 0) & (col("item_quantity") > 0)


def _select_sale_lines(lines: DataFrame) -> DataFrame:
    """Select dated, paid sales of named items; refunds and free items don't reflect menu prices."""
    return select_named_item_lines(
        lines, "order_date", "item_price", "item_quantity"
    ).filter(_is_sale())


def item_price_history(lines: DataFrame) -> DataFrame:
    """Build an SCD Type 2 price history per restaurant and item from order lines.

    The daily price is the mode across lines, with ties going to the lowest. Days without lines
    don't end a period. ``valid_to`` is the first day of the next period, null for the current one.
    """
    item_window = Window.partitionBy("restaurant_id", "item")
    date_window = item_window.orderBy("order_date")
    next_start = coalesce(lead("day_no").over(date_window), col("days") + 1)
    return (
        select_named_item_lines(lines, "restaurant_id", "order_date", "item_price")
        .filter(col("item_price") > 0)
        .groupBy("restaurant_id", "item", "order_date", "item_price")
        .agg(row_count().alias("lines"))
        .groupBy("restaurant_id", "item", "order_date")
        .agg(
            F.min(struct(-col("lines"), "item_price"))["item_price"].alias("item_price")
        )
        .withColumns(
            {
                "day_no": row_number().over(date_window),
                "days": row_count().over(item_window),
                "price_before": lag("item_price").over(date_window),
            }
        )
        .filter(~col("item_price").eqNullSafe(col("price_before")))
        .select(
            "restaurant_id",
            "item",
            col("order_date").alias("valid_from"),
            lead("order_date").over(date_window).alias("valid_to"),
            "item_price",
            (next_start - col("day_no")).alias("selling_days"),
        )
    )


def item_price_elasticity(lines: DataFrame, min_weeks: int = 8) -> DataFrame:
    """Fit an OLS regression of log weekly unit share on log weekly price for each item.

    The slope is the elasticity. Items whose price range is under half a cent get nulls.
    """
    weekly = materialise(
        _select_sale_lines(lines)
        .groupBy("item", trunc("order_date", "week").alias("week"))
        .agg(
            F.sum("item_quantity").alias("units"),
            safe_divide(total(line_amount()), F.sum("item_quantity")).alias("price"),
        )
    )
    # Small enough to broadcast: one row per week.
    totals = broadcast(weekly.groupBy("week").agg(F.sum("units").alias("all_units")))
    log_share = log(safe_divide("units", "all_units"))
    log_price = log("price")
    price_varies = F.round(F.max("price") - F.min("price"), 10) >= PRICE_TOLERANCE
    return (
        weekly.join(totals, "week")
        .groupBy("item")
        .agg(
            row_count().alias("weeks"),
            when(price_varies, regr_slope(log_share, log_price)).alias("elasticity"),
            when(price_varies, regr_intercept(log_share, log_price)).alias("intercept"),
        )
        .filter(col("weeks") >= min_weeks)
    )


def _month_over_month_item_sales(lines: DataFrame) -> DataFrame:
    """Return item units and revenue for each month (``_now``) and the prior month (``_before``).

    Refunds, free items and unnamed items lack comparable prices or units, so their item is null.
    """

    def period_value(metric: str, period: str) -> Column:
        return F.max(when(col("period") == period, col(metric))).alias(
            f"{metric}_{period}"
        )

    periods = ["now", "before"]
    item = when(_is_sale(), clean_name("item_name")).alias("item")
    return (
        select_with_pushdown_barrier(
            lines, "item_name", "order_date", "item_price", "item_quantity"
        )
        .filter(all_not_null("order_date"))
        .groupBy(item, trunc_to_month("order_date").alias("sold_in"))
        .agg(
            F.sum("item_quantity").alias("units"),
            total_or_zero(line_amount()).alias("revenue"),
        )
        .select("*", posexplode(lit(periods)).alias("months_on", "period"))
        .groupBy("item", add_months("sold_in", "months_on").alias("month"))
        .agg(
            *(
                period_value(metric, period)
                for metric in ("units", "revenue")
                for period in periods
            )
        )
    )


def price_volume_mix(lines: DataFrame) -> DataFrame:
    """Decompose the month-over-month change in gross sales into five effects that sum to it.

    For items sold in both months, ``volume_effect`` comes from the change in total units,
    ``mix_effect`` from a shift toward higher-priced items, and ``price_effect`` from price changes.
    ``menu_effect`` is the revenue of newly sold items minus that of items no longer sold, and
    ``other_effect`` is the change in refunds and unnamed items.
    """
    comparable = all_not_null("item", "units_now", "units_before")
    revenue_at_prior_price = (
        col("units_now") * col("revenue_before") / col("units_before")
    )
    ratio = safe_divide(
        sum_where(comparable, "units_now"), sum_where(comparable, "units_before")
    )
    # Revenue bridge for items sold in both months: apply volume, then mix, then price changes.
    bridge_steps = {
        "old": total_where(comparable, "revenue_before"),
        "new_units": zero_if_null(total_where(comparable, "revenue_before") * ratio),
        "new_mix": total_where(comparable, revenue_at_prior_price),
        "new_prices": total_where(comparable, "revenue_now"),
        "other_before": total_where(~all_not_null("item"), "revenue_before"),
        "other_now": total_where(~all_not_null("item"), "revenue_now"),
    }

    def delta(start_col: str, end_col: str) -> Column:
        return to_cents(col(end_col) - col(start_col))

    other_effect = delta("other_before", "other_now")
    residual = (
        delta("revenue_before", "revenue_gross")
        - delta("old", "new_prices")
        - other_effect
    )
    return (
        _month_over_month_item_sales(lines)
        .groupBy("month")
        .agg(
            to_cents(total("revenue_before")).alias("revenue_before"),
            to_cents(total("revenue_now")).alias("revenue_gross"),
            *(to_cents(revenue).alias(name) for name, revenue in bridge_steps.items()),
        )
        .filter(all_not_null("revenue_before", "revenue_gross"))
        .select(
            "month",
            "revenue_before",
            delta("old", "new_units").alias("volume_effect"),
            delta("new_units", "new_mix").alias("mix_effect"),
            delta("new_mix", "new_prices").alias("price_effect"),
            to_cents(residual).alias("menu_effect"),
            other_effect.alias("other_effect"),
            "revenue_gross",
        )
    )
