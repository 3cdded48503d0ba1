"""Predict each customer's net revenue over the horizon using weighted linear regression."""

from __future__ import annotations

from datetime import date

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, exp, greatest, lit

from tillhouse.functions.columns import zero_if_null
from tillhouse.functions.dates import date_literal
from tillhouse.models import holdout
from tillhouse.operators.snapshots import customer_orders

HORIZON_DAYS = 90


def _feature_columns() -> list[Column]:
    """Return only monetary features, so the model scales from one-time buyers to shared accounts."""
    observed_days = col("age_days") - col("idle_days") + 30
    daily_spend = col("revenue") / observed_days
    missed_orders = col("idle_days") * col("orders") / observed_days
    # Decay historical spend by missed orders (a churn signal) at several rates.
    decayed_spend = [
        daily_spend * exp(-decay_rate * missed_orders) for decay_rate in (0.1, 0.3, 1)
    ]
    return [col("revenue_30d"), col("revenue_90d"), *decayed_spend]


def predict_value(
    facts: DataFrame, cutoff: date | None, horizon: int = HORIZON_DAYS
) -> DataFrame:
    """Compute a non-negative ``predicted_revenue`` for every customer known as of ``cutoff``.

    Training labels come from the ``horizon`` days ending at the cutoff; no later data is used.
    If there are fewer than two distinct labels, the model cannot be fitted: the prediction falls
    back to extrapolating recent revenue, and ``value_fitted`` is false.
    """
    # Revenue variance grows with activity; without weights, a few shared accounts would dominate.
    examples = holdout.customer_examples(facts, cutoff, horizon).withColumns(
        {
            "features": holdout.feature_vector(_feature_columns()),
            "weight": 1 / (1 + col("orders_90d")),
        }
    )
    train_df = examples.filter("training")
    scoring_df = examples.filter("NOT training")
    can_fit = bool(
        train_df.agg(F.min("next_revenue") < F.max("next_revenue")).first()[0]
    )
    if not can_fit:
        scoring_df = scoring_df.withColumn(
            "prediction", col("revenue_90d") * horizon / 90
        )
    else:
        regression = LinearRegression(
            labelCol="next_revenue", weightCol="weight", regParam=0.5, solver="normal"
        )
        scoring_df = regression.fit(train_df).transform(scoring_df)
    return scoring_df.select(
        "customer_id",
        date_literal(cutoff).alias("cutoff_date"),
        greatest("prediction", lit(0.0)).alias("predicted_revenue"),
        lit(can_fit).alias("value_fitted"),
    )


def backtest_value(facts: DataFrame, horizon: int = HORIZON_DAYS) -> DataFrame:
    """Predict revenue as of ``horizon`` days before the latest order and add ``actual_revenue``."""
    cutoff = holdout.cutoff_before(customer_orders(facts), "order_date", horizon)
    return (
        predict_value(facts, cutoff, horizon)
        .join(holdout.revenue_after(facts, cutoff), "customer_id", "left")
        .withColumn("actual_revenue", zero_if_null("actual_revenue"))
    )


def value_quality(backtest: DataFrame) -> holdout.Metrics:
    """Compute the mean absolute error of the model and of a baseline predicting the actual mean."""
    actual = col("actual_revenue")
    eval_df = backtest.withColumn("mean", backtest.agg(avg(actual)).scalar())
    return (
        eval_df.agg(
            avg(F.abs(col("predicted_revenue") - actual)).alias("absolute_error"),
            avg(F.abs(col("mean") - actual)).alias("baseline_absolute_error"),
            F.min("value_fitted").cast("double").alias("model_fitted"),
        )
        .first()
        .asDict()
    )
