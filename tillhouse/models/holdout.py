"""Time-based holdout splits, with point-in-time customer features and labels."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    date_sub,
    datediff,
    inline,
    lit,
    struct,
    when,
)

from tillhouse.functions.dates import date_literal
from tillhouse.functions.money import to_cents, total_or_zero, total_where
from tillhouse.operators.snapshots import customer_orders
from tillhouse.sources.scratch import materialise

Metrics = dict[str, float | None]


def cutoff_before(df: DataFrame, date_col: str, holdout_days: int) -> date | None:
    """Return the latest ``date_col`` value minus ``holdout_days``, or None if ``df`` is empty."""
    return df.agg(date_sub(F.max(date_col), holdout_days)).first()[0]


def customer_examples(facts: DataFrame, cutoff: date | None, horizon: int) -> DataFrame:
    """Build training and scoring examples for each customer from orders up to ``cutoff``.

    Rows where ``training`` is true have features as of ``horizon`` days before the cutoff, with
    labels in ``next_orders`` and ``next_revenue``. The other rows have features as of the cutoff.
    """

    def build_example(offset_days: int) -> Column:
        age_days = datediff(date_literal(cutoff), "order_date") - offset_days
        past_order_age = when(age_days >= 0, age_days)
        lookbacks = {
            "": age_days >= 0,
            "_30d": age_days.between(0, 29),
            "_90d": age_days.between(0, 89),
        }
        return struct(
            lit(offset_days > 0).alias("training"),
            F.min(past_order_age).alias("idle_days"),
            F.max(past_order_age).alias("age_days"),
            *(
                count_if(in_window).alias(f"orders{suffix}")
                for suffix, in_window in lookbacks.items()
            ),
            *(
                total_where(in_window, "revenue_net").alias(f"revenue{suffix}")
                for suffix, in_window in lookbacks.items()
            ),
            count_if(age_days < 0).alias("next_orders"),
            total_where(age_days < 0, "revenue_net").alias("next_revenue"),
        )

    return materialise(
        customer_orders(facts)
        .filter(col("order_date") <= date_literal(cutoff))
        .groupBy("customer_id")
        .agg(array(build_example(horizon), build_example(0)).alias("examples"))
        .select("customer_id", inline("examples"))
        .filter("orders > 0")
    )


def revenue_after(facts: DataFrame, cutoff: date | None) -> DataFrame:
    """Sum each customer's orders after the cutoff into ``actual_revenue``, if they have any."""
    return (
        customer_orders(facts)
        .filter(col("order_date") > date_literal(cutoff))
        .groupBy("customer_id")
        .agg(to_cents(total_or_zero("revenue_net")).alias("actual_revenue"))
    )


def feature_vector(features: Sequence[Column]) -> Column:
    """Assemble feature columns into a Spark ML vector."""
    return array_to_vector(array(*(feature.cast("double") for feature in features)))
