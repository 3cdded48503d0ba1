"""Scheduled model jobs that record holdout metrics and store predictions.

Predictions are partitioned by ``cutoff_date``, the last day of input data, so that they can later
be compared with actuals.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame

from tillhouse.functions.dates import date_literal, utc_today
from tillhouse.marts.locations import dated_location_orders
from tillhouse.models import churn, forecast, recommendations, uplift, value
from tillhouse.models.holdout import Metrics, cutoff_before
from tillhouse.operators.snapshots import customer_orders
from tillhouse.schemas import DATE, DOUBLE, STRING, build_schema
from tillhouse.sources.lakehouse import Lakehouse
from tillhouse.sources.literals import create_local_df
from tillhouse.sources.scratch import materialise
from tillhouse.sources.tables import Table

log = logging.getLogger(__name__)

BACKTEST_QUALITY = build_schema(
    model=STRING, metric=STRING, value=DOUBLE, tested_on=DATE
)

# Maps each model name to its holdout prediction function and its evaluation function.
BACKTESTS: dict[
    str, tuple[Callable[..., DataFrame], Callable[[DataFrame], Metrics]]
] = {
    "churn": (churn.backtest_churn, churn.churn_quality),
    "value": (value.backtest_value, value.value_quality),
    "forecast": (forecast.backtest_forecast, forecast.forecast_quality),
    "recommendations": (
        recommendations.backtest_recommendations,
        recommendations.recommendation_quality,
    ),
}


def quality_table(lakehouse: Lakehouse) -> Table:
    """Return the backtest metrics table, partitioned by run date."""
    return lakehouse.table("quality/backtests", BACKTEST_QUALITY, "tested_on")


def backtest(lakehouse: Lakehouse, model: str, *inputs: DataFrame) -> DataFrame:
    """Predict the holdout period, log and store the model's metrics, and return the predictions."""
    predict, evaluate = BACKTESTS[model]
    predictions = materialise(predict(*inputs))
    record_quality(lakehouse, model, evaluate(predictions))
    return predictions


def record_quality(lakehouse: Lakehouse, model: str, metrics: Metrics) -> None:
    """Log a model's holdout metrics and append them to the backtest metrics table."""
    log.info("The %s model on held-out data: %s", model, metrics)
    rows = [(model, metric, result, utc_today()) for metric, result in metrics.items()]
    quality_table(lakehouse).append(
        create_local_df(lakehouse.spark, rows, BACKTEST_QUALITY)
    )


def backtest_all(
    lakehouse: Lakehouse, facts: DataFrame, lines: DataFrame, calendar: DataFrame
) -> None:
    """Backtest every model and record its holdout metrics."""
    backtest(lakehouse, "churn", facts)
    backtest(lakehouse, "value", facts)
    backtest(lakehouse, "forecast", facts, calendar)
    backtest(lakehouse, "recommendations", lines)


def _write_predictions(
    lakehouse: Lakehouse, name: str, cutoff: date | None, df: DataFrame
) -> DataFrame:
    df = df.withColumn("cutoff_date", date_literal(cutoff))
    table = lakehouse.table(
        f"predictions/{name}", df.schema.toNullable(), "cutoff_date"
    )
    partitions = [cutoff and cutoff.isoformat()]
    table.replace_partitions(df, also_clear=partitions)
    return table.read(partitions)


def predict_customers(lakehouse: Lakehouse, facts: DataFrame) -> DataFrame:
    """Store and return each customer's churn probability and predicted future revenue."""
    cutoff = cutoff_before(customer_orders(facts), "order_date", 0)
    revenue = value.predict_value(facts, cutoff).drop("cutoff_date")
    predictions = churn.predict_churn(facts, cutoff).join(revenue, "customer_id")
    return _write_predictions(lakehouse, "customers", cutoff, predictions)


def predict_sales(
    lakehouse: Lakehouse, facts: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Store and return daily revenue forecasts per restaurant for the weeks after the latest order."""
    cutoff = cutoff_before(dated_location_orders(facts), "order_date", 0)
    predictions = forecast.forecast_sales(facts, calendar, cutoff).drop("naive_revenue")
    return _write_predictions(lakehouse, "sales", cutoff, predictions)


def predict_items(lakehouse: Lakehouse, lines: DataFrame) -> DataFrame:
    """Store and return recommended items new to each customer, based on the parsed lines to date."""
    cutoff = cutoff_before(lines, "ingest_dt", 0)
    return _write_predictions(
        lakehouse, "items", cutoff, recommendations.recommend_items(lines, cutoff)
    )


def predict_uplift(
    lakehouse: Lakehouse, facts: DataFrame, trial: DataFrame | None = None
) -> DataFrame:
    """Store and return the estimated discount uplift per customer, and record holdout metrics.

    The model is trained on the randomised ``trial`` if given, otherwise on historical discounts.
    """
    name = "observed_uplift" if trial is None else "trial_uplift"
    fit = (
        uplift.observed_uplift(facts)
        if trial is None
        else uplift.trial_uplift(facts, trial)
    )
    record_quality(lakehouse, name, fit.quality)
    cutoff = cutoff_before(customer_orders(facts), "order_date", 0)
    return _write_predictions(lakehouse, name, cutoff, fit.estimates)
