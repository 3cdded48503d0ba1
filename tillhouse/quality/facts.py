"""Audits of the order fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from tillhouse.functions.columns import all_not_null, safe_divide, row_count
from tillhouse.functions.money import (
    line_amount,
    money,
    option_amount,
    to_cents,
    total,
    total_or_zero,
)
from tillhouse.operators.facts import ORDER_GRAIN
from tillhouse.operators.joins import union_all
from tillhouse.operators.series import fill_gaps
from tillhouse.quality.profiles import REVENUE_COLUMNS
from tillhouse.quality.rules import expected_net_revenue


def compute_net_revenue_differences(facts: DataFrame) -> DataFrame:
    """Return each row's revenue columns, expected net revenue, and actual minus expected net."""
    return facts.select(
        "order_id",
        "restaurant_id",
        "dt",
        *REVENUE_COLUMNS,
        to_cents(expected_net_revenue()).alias("expected_net"),
        to_cents(money("revenue_net") - expected_net_revenue()).alias("difference"),
    )


def find_grain_violations(facts: DataFrame) -> DataFrame:
    """Report orders with multiple fact rows, what differs, and the overcounted option revenue."""
    # Count distinct values with staged aggregation, so duplicates are combined before any shuffle.
    # Encode the loyalty flag as a bitmask with one bit each for true, false and null.
    loyalty_flag = col("is_loyalty_member")
    loyalty_bit = when(loyalty_flag, 1).when(~loyalty_flag, 2).otherwise(4)
    fact_count = F.sum("copies")
    return (
        facts.filter(all_not_null("order_id"))
        .groupBy(*facts.columns)
        .agg(row_count().alias("copies"), total("option_net").alias("options"))
        .groupBy("order_id", "order_date")
        .agg(
            fact_count.alias("copies"),
            row_count().alias("versions"),
            bit_or(loyalty_bit).alias("flags"),
            total("options").alias("options"),
        )
        .groupBy("order_id")
        .agg(
            fact_count.alias("fact_rows"),
            F.sum("versions").alias("distinct_rows"),
            row_count().alias("order_dates"),
            bit_count(bit_or("flags")).cast("long").alias("loyalty_values"),
            safe_divide(total("options") * (fact_count - 1), fact_count).alias(
                "option_net_excess"
            ),
        )
        .filter("fact_rows > 1")
    )


def find_low_volume_partitions(
    facts: DataFrame, lookback_days: int = 7, drop_factor: int = 4
) -> DataFrame:
    """Return dates that are empty or below the prior ``lookback_days`` mean count / ``drop_factor``."""
    daily_counts = (
        facts.filter(all_not_null("dt"))
        .groupBy("dt")
        .agg(row_count().alias("row_count"))
    )
    # An unpartitioned window is safe here: there is only one row per calendar day.
    lookback_window = Window.orderBy("dt").rowsBetween(-lookback_days, -1)
    lookback_total = when(
        row_count().over(lookback_window) == lookback_days,
        F.sum("row_count").over(lookback_window),
    )
    current_count = col("row_count")
    finding = when(current_count == 0, "missing").when(
        current_count * drop_factor * lookback_days < col("earlier"), "thin"
    )
    return (
        fill_gaps(daily_counts, [], "dt")
        .withColumn("earlier", lookback_total)
        .select(
            "dt",
            current_count,
            (col("earlier") / lookback_days).alias("usual_rows"),
            finding.alias("finding"),
        )
        .filter(all_not_null("finding"))
    )


def build_revenue_bridge(lines: DataFrame, options: DataFrame) -> DataFrame:
    """Reconcile typed lines and options, step by step, to the fact table's net revenue.

    Fact revenue is not simply the sum of its inputs. Options with no matching order are dropped, an
    order split across rows repeats its options on each, and a row with no parseable price has null
    net revenue. The last step is the sum of the others.
    """
    gross_by_grain = lines.groupBy(*ORDER_GRAIN).agg(
        total(line_amount()).alias("gross")
    )
    # Rows with a null order ID match no options, even options whose order ID is also null.
    is_joinable = all_not_null("order_id") & col("is_fact")
    order_totals = (
        union_all(
            [
                gross_by_grain.select("order_id", "gross", lit(True).alias("is_fact")),
                options.select("order_id", option_amount().alias("extras")),
            ]
        )
        .groupBy("order_id")
        .agg(
            total_or_zero("gross").alias("gross"),
            total_or_zero("extras").alias("extras"),
            count_if(is_joinable).alias("rows"),
            count_if(is_joinable & all_not_null("gross")).alias("priced_rows"),
        )
    )
    gross, option_net, fact_count, priced_count = map(
        col, ("gross", "extras", "rows", "priced_rows")
    )
    step_amounts = {
        "line_revenue": gross,
        "options_delivered": option_net,
        "options_without_order": when(fact_count == 0, -option_net),
        "options_repeated_on_split_orders": when(
            fact_count > 1, option_net * (fact_count - 1)
        ),
        "options_on_unpriced_rows": option_net * (priced_count - fact_count),
        "fact_revenue": gross + option_net * priced_count,
    }
    steps = (
        struct(
            lit(step_no).alias("step_no"),
            lit(step).alias("step"),
            total_or_zero(amount).alias("amount"),
        )
        for step_no, (step, amount) in enumerate(step_amounts.items(), start=1)
    )
    return order_totals.agg(array(*steps).alias("steps")).select(inline("steps"))


def compare_fact_tables(actual: DataFrame, expected: DataFrame) -> DataFrame:
    """Return order dates where two fact tables differ, to validate a migration or optimised load.

    Rows are matched on the fact grain with null-safe equality. A key is ``changed`` if its row
    count or net revenue differs. The tables are unioned and aggregated to avoid a join.
    """
    sides = {"actual": actual, "expected": expected}
    combined_df = union_all(
        [
            facts.select(
                *ORDER_GRAIN,
                lit(1).alias(f"{side}_rows"),
                col("revenue_net").alias(f"{side}_revenue"),
            )
            for side, facts in sides.items()
        ]
    )
    totals_by_key = combined_df.groupBy(*ORDER_GRAIN).agg(
        *(count(f"{side}_rows").alias(f"{side}_rows") for side in sides),
        *(total(f"{side}_revenue").alias(f"{side}_revenue") for side in sides),
    )
    match_status = (
        when(col("actual_rows") == 0, "missing")
        .when(col("expected_rows") == 0, "surplus")
        .when(col("actual_rows") != col("expected_rows"), "changed")
        .when(~col("actual_revenue").eqNullSafe(col("expected_revenue")), "changed")
        .otherwise("matching")
    )
    statuses = ("matching", "missing", "surplus", "changed")
    return (
        totals_by_key.groupBy("order_date")
        .agg(
            *(
                count_if(match_status == status).alias(f"{status}_orders")
                for status in statuses
            ),
            *(
                total_or_zero(f"{side}_revenue").alias(f"{side}_revenue")
                for side in sides
            ),
        )
        .filter("missing_orders + surplus_orders + changed_orders > 0")
    )
