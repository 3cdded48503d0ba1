"""Plans that train the models, backtest them on holdout periods and generate predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.jobs import predictions
from tillhouse.models import clusters
from tillhouse.plans import inputs
from tillhouse.sources.datasets import discount_trial, order_history
from tillhouse.sources.lakehouse import Lakehouse


def churn_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each customer's probability of churn (no order in the last 45 days)."""
    facts = order_history(spark, data_dir)
    return predictions.backtest(Lakehouse.scratch(spark), "churn", facts).drop(
        "churn_fitted"
    )


def customer_value_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each customer's predicted net revenue against actuals for the last 90 days."""
    facts = order_history(spark, data_dir)
    return predictions.backtest(Lakehouse.scratch(spark), "value", facts).drop(
        "value_fitted"
    )


def customer_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each customer's 45-day churn probability and 90-day revenue."""
    return predictions.predict_customers(
        Lakehouse.scratch(spark), order_history(spark, data_dir)
    )


def customer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customers into six clusters by recency, frequency and spend."""
    return clusters.cluster_customers(
        inputs.latest_measures(order_history(spark, data_dir))
    )


def location_sales_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each restaurant's revenue forecast against actuals for the last 28 days."""
    facts = order_history(spark, data_dir)
    calendar = inputs.calendar(spark, data_dir)
    backtest = predictions.backtest(
        Lakehouse.scratch(spark), "forecast", facts, calendar
    )
    return backtest.drop("naive_revenue")


def location_sales_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each restaurant's revenue for the 28 days after the latest order."""
    facts = order_history(spark, data_dir)
    calendar = inputs.calendar(spark, data_dir)
    return predictions.predict_sales(Lakehouse.scratch(spark), facts, calendar)


def item_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five items new to each customer and backtest them on the last 28 days of orders."""
    lines = inputs.lines(spark, data_dir)
    return predictions.backtest(Lakehouse.scratch(spark), "recommendations", lines)


def discount_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a discount's net revenue uplift per customer from the trial data."""
    facts = order_history(spark, data_dir)
    trial = discount_trial(spark, data_dir)
    return predictions.predict_uplift(Lakehouse.scratch(spark), facts, trial)


def observed_discount_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict net revenue uplift per customer from past visits, for discounts no trial covers."""
    return predictions.predict_uplift(
        Lakehouse.scratch(spark), order_history(spark, data_dir)
    )
