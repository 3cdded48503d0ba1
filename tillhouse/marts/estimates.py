"""Approximate reports built from mergeable sketches, for when exact results are too expensive.

None of them shuffles customer or order rows: tasks exchange only fixed-size sketches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    lit,
    percentile_approx,
    posexplode,
    sequence,
    xxhash64,
)

from tillhouse.functions.columns import all_not_null, row_count, zero_if_null
from tillhouse.functions.dates import trunc_to_month
from tillhouse.operators.snapshots import (
    CUT_PERCENTS,
    SCORED_MEASURES,
    TRAILING_DAYS,
    customer_orders,
)
from tillhouse.sources.scratch import materialise

# The relative rank error of a quantile is at most 1 / RANK_ACCURACY.
RANK_ACCURACY = 10_000

# 2**13 HyperLogLog registers give a standard error of 1.15%.
REGISTER_BITS = 13


def _customer_sketch() -> Column:
    # Hash the ids first because the sketch ignores empty strings.
    return hll_sketch_agg(xxhash64("customer_id"), REGISTER_BITS).alias("sketch")


def _distinct_estimate(sketch: Column) -> Column:
    # The self-union forces a register-only estimate, independent of row order and duplicates.
    return zero_if_null(hll_sketch_estimate(hll_union(sketch, sketch)))


def approx_rfm_cut_points(
    measures: DataFrame, accuracy: int = RANK_ACCURACY
) -> DataFrame:
    """Estimate RFM score and value band cut points from one day's customer measures in one pass."""
    quantiles = [percent / 100 for percent in CUT_PERCENTS]
    sketches = (
        percentile_approx(col(name).cast("double"), quantiles, accuracy).alias(name)
        for name in SCORED_MEASURES
    )
    return (
        measures.agg(row_count().alias("customers"), *sketches)
        .unpivot("customers", list(SCORED_MEASURES), "measure", "cuts")
        .select("measure", "customers", posexplode("cuts").alias("at", "cut_point"))
        .select(
            "measure",
            lit(CUT_PERCENTS)[col("at")].alias("percent"),
            "customers",
            "cut_point",
        )
    )


def approx_order_value_quantiles(
    facts: DataFrame, percentiles: tuple[int, ...] = (50, 90, 99), accuracy: int = 2_000
) -> DataFrame:
    """Estimate net order value percentiles per restaurant, with and without a discount."""
    sketch = percentile_approx(
        "revenue_net", [percent / 100 for percent in percentiles], accuracy
    )
    return (
        facts.filter(all_not_null("revenue_net"))
        .groupBy("restaurant_id", "has_discount")
        .agg(
            row_count().alias("orders"),
            *(sketch[i].alias(f"p{percent}") for i, percent in enumerate(percentiles)),
        )
    )


def approx_location_customers(facts: DataFrame) -> DataFrame:
    """Estimate distinct customers per restaurant and month. Null keys mark cube totals."""
    return (
        facts.filter(all_not_null("customer_id", "restaurant_id", "order_date"))
        .groupBy("restaurant_id", trunc_to_month("order_date").alias("month"))
        .agg(row_count().alias("orders"), _customer_sketch())
        .cube("restaurant_id", "month")
        .agg(
            F.sum("orders").alias("orders"),
            _distinct_estimate(hll_union_agg("sketch")).alias("customers"),
        )
    )


def approx_rolling_active_customers(facts: DataFrame) -> DataFrame:
    """Estimate rolling 30-day and 90-day distinct customers for every day in the order history.

    Orders are scanned once to build daily sketches. Thirty daily sketches merge into a 30-day
    sketch, and three 30-day sketches, 30 days apart, merge into a 90-day sketch.
    """

    def merge_sketches(sketches: DataFrame, day_offsets: range) -> DataFrame:
        offset_array = sequence(
            lit(day_offsets[0]), lit(day_offsets[-1]), lit(day_offsets.step)
        )
        return (
            sketches.withColumn("shift", explode(offset_array))
            .groupBy(date_add("dt", "shift").alias("dt"))
            .agg(hll_union_agg("sketch").alias("sketch"))
        )

    sketches = materialise(
        customer_orders(facts)
        .groupBy(col("order_date").alias("dt"))
        .agg(_customer_sketch())
    )
    report = sketches.select(explode(sequence(F.min("dt"), F.max("dt"))).alias("dt"))
    days_per_sketch = 1
    for days in TRAILING_DAYS:
        sketches, days_per_sketch = (
            merge_sketches(sketches, range(0, days, days_per_sketch)),
            days,
        )
        active_count = _distinct_estimate(col("sketch")).alias(f"active_{days}d")
        report = report.join(sketches.select("dt", active_count), "dt", "left")
    return report.fillna(0)


def approx_heavy_accounts(
    facts: DataFrame, support_denominator: int = 500
) -> DataFrame:
    """Find likely shared accounts: those with at least ``1 / support_denominator`` of all orders.

    A frequent-items sketch returns at most ``2 * support_denominator`` candidates, with no false
    negatives. A second pass counts only those candidates, so the reported counts are exact.
    """
    orders = facts.filter(all_not_null("customer_id")).select("customer_id")
    candidates = (
        orders.freqItems(["customer_id"], 0.5 / support_denominator)
        .select(explode("customer_id_freqItems").alias("customer_id"))
        .withColumn("candidate", col("customer_id"))
    )
    counts = materialise(
        orders.join(broadcast(candidates), "customer_id", "left")
        .groupBy(col("candidate").alias("customer_id"))
        .agg(row_count().alias("orders"))
    )
    return counts.withColumn(
        "total_orders", counts.agg(F.sum("orders")).scalar()
    ).filter(
        all_not_null("customer_id")
        & (col("orders") * support_denominator >= col("total_orders"))
    )
