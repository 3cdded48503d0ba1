"""Logistic regression for churn: the probability of placing no order within the horizon."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if, lit, log1p, var_pop

from tillhouse.functions.columns import row_count
from tillhouse.functions.dates import date_literal
from tillhouse.marts.measures import RISK_DAYS
from tillhouse.models import holdout
from tillhouse.operators.snapshots import customer_orders


def _feature_columns() -> list[Column]:
    active_days = col("age_days") - col("idle_days")
    # Expected number of orders since the last one, at the customer's historical order rate.
    missed_orders = col("idle_days") * col("orders") / (active_days + 30)
    count_features = (
        "idle_days",
        "age_days",
        "orders",
        "orders_30d",
        "orders_90d",
        missed_orders,
    )
    return [*map(log1p, count_features), col("orders") == 1]


def predict_churn(
    facts: DataFrame, cutoff: date | None, horizon: int = RISK_DAYS
) -> DataFrame:
    """Predict ``churn_probability`` for every customer known as of ``cutoff``.

    Training labels come from the ``horizon`` days ending at the cutoff; no later data is used.
    If there are fewer than two label classes, the model cannot be fitted: the probability falls
    back to a heuristic based on days since the last order, and ``churn_fitted`` is false.
    """
    examples = holdout.customer_examples(facts, cutoff, horizon).withColumns(
        {
            "features": holdout.feature_vector(_feature_columns()),
            "label": (col("next_orders") == 0).cast("double"),
        }
    )
    train_df = examples.filter("training")
    scoring_df = examples.filter("NOT training")
    train_count, churned_count = train_df.agg(
        row_count(), count_if(col("label") == 1)
    ).first()
    can_fit = 0 < churned_count < train_count
    if not can_fit:
        probability = (col("idle_days") + 1) / (col("idle_days") + 1 + horizon)
    else:
        model = LogisticRegression(regParam=1e-3, tol=1e-7).fit(train_df)
        scoring_df = model.transform(scoring_df)
        probability = vector_to_array("probability")[1]
    return scoring_df.select(
        "customer_id",
        date_literal(cutoff).alias("cutoff_date"),
        probability.alias("churn_probability"),
        lit(can_fit).alias("churn_fitted"),
    )


def backtest_churn(facts: DataFrame, horizon: int = RISK_DAYS) -> DataFrame:
    """Predict churn as of ``horizon`` days before the latest order and add the ``churned`` label."""
    cutoff = holdout.cutoff_before(customer_orders(facts), "order_date", horizon)
    return (
        predict_churn(facts, cutoff, horizon)
        .join(holdout.revenue_after(facts, cutoff), "customer_id", "left")
        .withColumn("churned", col("actual_revenue").isNull())
        .drop("actual_revenue")
    )


def churn_quality(backtest: DataFrame) -> holdout.Metrics:
    """Compute ROC AUC and mean squared error, with the actual churn rate as the error baseline."""
    labeled_df = backtest.withColumn("label", col("churned").cast("double"))
    metrics = labeled_df.agg(
        avg((col("churn_probability") - col("label")) ** 2).alias("squared_error"),
        var_pop("label").alias("baseline_squared_error"),
        F.min("churn_fitted").cast("double").alias("model_fitted"),
    ).first()
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="churn_probability")
    auc = evaluator.evaluate(labeled_df) if metrics.baseline_squared_error else None
    return {"area_under_roc": auc, **metrics.asDict()}
