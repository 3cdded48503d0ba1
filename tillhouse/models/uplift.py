"""Estimate the incremental net revenue (uplift) of a discount for each customer.

Uses the R-learner of Nie and Wager (2021): outcome and propensity models are fitted on each
customer's prior history, and the treatment effect is fitted to their residuals. Customers are split
into folds, so those predictions and the evaluation metrics are out-of-fold (cross-fitting).

A randomised trial gives the most reliable estimates. Without one, the model can train on past
visits. A visit is a customer-day with orders, and its outcome is the customer's net revenue on that
day and the following days. These estimates are causal only if the history captures all confounders.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    bool_or,
    coalesce,
    col,
    count_if,
    date_add,
    datediff,
    explode,
    greatest,
    lag,
    lead,
    least,
    lit,
    log,
    log1p,
    pmod,
    sqrt,
    unix_date,
    when,
    xxhash64,
)

from tillhouse.functions.columns import safe_divide, row_count, zero_if_null
from tillhouse.functions.dates import date_literal
from tillhouse.functions.money import total_or_zero
from tillhouse.marts.measures import ever_loyal
from tillhouse.marts.trials import valid_assignments
from tillhouse.models import holdout
from tillhouse.operators.joins import lookup, union_all
from tillhouse.operators.snapshots import customer_orders
from tillhouse.sources.scratch import cached, materialise

OUTCOME_DAYS = 30
FOLDS = 2

# Recommend an offer if the uplift is this many standard errors above 0 (one-sided 97.5%).
CRITICAL_Z_SCORE = 1.96

# Features of the treatment effect model; the outcome and propensity models use a superset.
EFFECT_FEATURES = ["recency", "recent_visits", "discount_share", "member"]
CONTROL_FEATURES = [*EFFECT_FEATURES, "experience", "usual_spend", "recent_revenue"]


class UpliftResult(NamedTuple):
    """Per-customer ``expected_uplift``, net of the discount's cost, and holdout metrics.

    Spending is noisy, so ``worth_offering`` is true only if the uplift is significantly positive
    given its ``standard_error``. The uplift and standard error are null if the model cannot be
    fitted because a fold lacks either treatment or control examples.
    """

    estimates: DataFrame
    quality: holdout.Metrics


def _build_visit_examples(facts: DataFrame, outcome_days: int) -> DataFrame:
    """Build pre-visit features and an outcome per visit, plus one ``upcoming`` row per customer."""
    orders = customer_orders(facts)
    latest_date = date_literal(holdout.cutoff_before(orders, "order_date", 0))
    # One row per customer and day keeps window partitions small, even for shared accounts.
    customer_window = Window.partitionBy("customer_id").orderBy(unix_date("day"))
    prior_window = customer_window.rowsBetween(Window.unboundedPreceding, -1)
    recent_window = customer_window.rangeBetween(-90, -1)
    prior_visits = row_count().over(prior_window)
    is_last = lead("day").over(customer_window).isNull()
    is_upcoming = col("upcoming")
    return (
        orders.groupBy("customer_id", col("order_date").alias("day"))
        .agg(
            total_or_zero("revenue_net").alias("revenue"),
            (count_if("has_discount") > 0).cast("double").alias("discounted"),
            ever_loyal(),
        )
        .withColumn("is_last", is_last)
        .withColumn("upcoming", explode(array_distinct(array(lit(False), "is_last"))))
        .withColumn(
            "day", when(is_upcoming, date_add(latest_date, 1)).otherwise(col("day"))
        )
        .select(
            "customer_id",
            "upcoming",
            "discounted",
            (date_add("day", outcome_days) <= latest_date).alias("complete"),
            F.sum("revenue")
            .over(customer_window.rangeBetween(0, outcome_days))
            .alias("outcome"),
            log(datediff("day", lag("day").over(customer_window))).alias("recency"),
            log1p(row_count().over(recent_window)).alias("recent_visits"),
            safe_divide(F.sum("discounted").over(prior_window), prior_visits + 1).alias(
                "discount_share"
            ),
            bool_or("is_loyalty_member")
            .over(prior_window)
            .cast("double")
            .alias("member"),
            log1p(prior_visits).alias("experience"),
            avg("revenue").over(prior_window).alias("usual_spend"),
            zero_if_null(F.sum("revenue").over(recent_window)).alias("recent_revenue"),
        )
        .filter(col("recency").isNotNull() & (is_upcoming | col("complete")))
    )


def _residuals(examples: DataFrame) -> DataFrame:
    """Compute out-of-fold treatment (``surprise``) and outcome (``unexplained``) residuals."""
    # Outcome noise scales with customer spend and is highest for shared accounts.
    weight = 1 / F.pow(1 + F.abs("recent_revenue") / 100, 2)
    controls = holdout.feature_vector([col(name) for name in CONTROL_FEATURES])
    classifier = LogisticRegression(
        labelCol="discounted", weightCol="weight", regParam=1e-4
    )
    regression = LinearRegression(labelCol="outcome", weightCol="weight", regParam=1e-3)
    treatment_residual = (col("discounted") - vector_to_array("probability")[1]).alias(
        "surprise"
    )
    outcome_residual = (col("outcome") - col("prediction")).alias("unexplained")
    with cached(
        examples.withColumns({"features": controls, "weight": weight})
    ) as features_df:
        fold_residuals = []
        for train_df, test_df in _cross_validation_splits(features_df):
            propensity_df = (
                classifier.fit(train_df).transform(test_df).drop("prediction")
            )
            predictions = regression.fit(train_df).transform(propensity_df)
            fold_residuals.append(
                predictions.select(
                    "customer_id",
                    "weight",
                    *EFFECT_FEATURES,
                    treatment_residual,
                    outcome_residual,
                )
            )
        return materialise(union_all(fold_residuals))


def _fold_id() -> Column:
    return pmod(xxhash64("customer_id"), lit(FOLDS))


def _cross_validation_splits(df: DataFrame) -> list[tuple[DataFrame, DataFrame]]:
    """Return a ``(train, test)`` split for each fold."""
    return [
        (df.filter(_fold_id() != fold), df.filter(_fold_id() == fold))
        for fold in range(FOLDS)
    ]


def _linear_combination(terms: list[Column], coefs: np.ndarray) -> Column:
    return sum(term * float(coef) for term, coef in zip(terms, coefs, strict=True))


def _cross_product_matrix(
    df: DataFrame, left: list[Column], right: list[Column]
) -> np.ndarray:
    sums = df.agg(*(F.sum(x * y) for x in left for y in right)).first()
    return np.reshape(list(sums), (len(left), len(right)))


def _effect_terms() -> list[Column]:
    return [lit(1.0), *map(col, EFFECT_FEATURES)]


def _normal_equations(residuals: DataFrame) -> np.ndarray:
    """Build the effect model's normal equations; the last column is the right-hand side."""
    regressors = [col("surprise") * term for term in _effect_terms()]
    weighted = [col("weight") * regressor for regressor in regressors]
    return _cross_product_matrix(residuals, weighted, [*regressors, col("unexplained")])


def _fit_effect(residuals: DataFrame) -> tuple[Column, Column]:
    """Return the treatment effect and its standard error as expressions of :data:`EFFECT_FEATURES`.

    Fits by weighted least squares. A customer's visits have overlapping outcome windows and are
    correlated, so standard errors use the cluster-robust sandwich estimator, clustered by customer.
    """
    terms = _effect_terms()
    moments = _normal_equations(residuals)
    regressors = [col("surprise") * term for term in terms]
    weighted = [col("weight") * regressor for regressor in regressors]
    gram_inverse = np.linalg.pinv(moments[:, :-1], rcond=1e-10)
    coefs = gram_inverse @ moments[:, -1]

    error = col("unexplained") - _linear_combination(regressors, coefs)
    scores = {
        f"pull_{i}": F.sum(regressor * error) for i, regressor in enumerate(weighted)
    }
    customer_scores = residuals.groupBy("customer_id").agg(
        *(scores[name].alias(name) for name in scores)
    )
    score_cols = [col(name) for name in scores]
    covariance = (
        gram_inverse
        @ _cross_product_matrix(customer_scores, score_cols, score_cols)
        @ gram_inverse
    )
    variance = sum(
        term * _linear_combination(terms, covariance[i]) for i, term in enumerate(terms)
    )
    return _linear_combination(terms, coefs), sqrt(greatest(variance, lit(0.0)))


def _clip_to_training_range(df: DataFrame, examples: DataFrame) -> DataFrame:
    """Clip each effect feature to its training range to avoid extrapolating the linear model."""
    ranges = examples.agg(
        *(array(F.min(name), F.max(name)) for name in EFFECT_FEATURES)
    ).first()
    return df.withColumns(
        {
            name: least(greatest(name, lit(low)), lit(high))
            for name, (low, high) in zip(EFFECT_FEATURES, ranges, strict=True)
        }
    )


def _holdout_metrics(residuals: DataFrame) -> holdout.Metrics:
    """Compute out-of-fold loss for the model and for constant-effect and zero-effect baselines.

    Also reports the observed effect for examples predicted above the constant effect, and for the
    remaining examples.
    """
    scored_folds = []
    for train_df, test_df in _cross_validation_splits(residuals):
        moments = _normal_equations(train_df)
        coefs = np.linalg.pinv(moments[:, :-1], rcond=1e-10) @ moments[:, -1]
        constant_effect = lit(float(moments[0, -1] / moments[0, 0]))
        scored_folds.append(
            test_df.withColumns(
                {
                    "effect": _linear_combination(_effect_terms(), coefs),
                    "common": constant_effect,
                }
            )
        )
    effect_by_metric = {
        "loss": "effect",
        "constant_effect_loss": "common",
        "no_effect_loss": "0",
    }
    group_filters = {
        "effect_if_ranked_high": "effect > common",
        "effect_if_ranked_low": "effect <= common",
    }
    metric_exprs = [
        f"sum(weight * pow(unexplained - surprise * {effect}, 2)) / sum(weight) AS {name}"
        for name, effect in effect_by_metric.items()
    ] + [
        f"try_divide(sum(weight * surprise * unexplained) FILTER (WHERE {condition}), "
        f"sum(weight * surprise * surprise) FILTER (WHERE {condition})) AS {name}"
        for name, condition in group_filters.items()
    ]
    return union_all(scored_folds).selectExpr(*metric_exprs).first().asDict()


def _estimate_uplift(examples: DataFrame, scoring_df: DataFrame) -> UpliftResult:
    can_fit = examples.select(_fold_id(), "discounted").distinct().count() == 2 * FOLDS
    uplift = std_error = lit(None).cast("double")
    metrics = {"model_fitted": float(can_fit)}
    if can_fit:
        residuals = _residuals(examples)
        uplift, std_error = _fit_effect(residuals)
        metrics |= _holdout_metrics(residuals)
        scoring_df = _clip_to_training_range(scoring_df, residuals)
    estimates = scoring_df.select(
        "customer_id",
        uplift.alias("expected_uplift"),
        std_error.alias("standard_error"),
        coalesce(uplift > CRITICAL_Z_SCORE * std_error, lit(False)).alias(
            "worth_offering"
        ),
    )
    return UpliftResult(estimates, metrics)


def observed_uplift(facts: DataFrame, outcome_days: int = OUTCOME_DAYS) -> UpliftResult:
    """Estimate the uplift of discounting each customer's next visit from observational data."""
    visits = materialise(_build_visit_examples(facts, outcome_days))
    return _estimate_uplift(visits.filter("NOT upcoming"), visits.filter("upcoming"))


def trial_uplift(facts: DataFrame, trial: DataFrame) -> UpliftResult:
    """Estimate the trial offer's uplift for each customer in ``facts``, including non-participants.

    Trains on the participants' pre-trial features. Participants with no orders before the trial
    have no features and are excluded from training.
    """
    assignments = materialise(valid_assignments(trial))
    trial_start = date_literal(assignments.agg(F.min("assigned_date")).first()[0])
    pre_trial_df = _build_visit_examples(
        facts.filter(col("order_date") < trial_start), 0
    ).filter("upcoming")
    examples = assignments.selectExpr(
        "customer_id", "double(offered) AS discounted", "revenue_net AS outcome"
    )
    examples = lookup(
        examples,
        pre_trial_df.select("customer_id", *CONTROL_FEATURES),
        ["customer_id"],
        "inner",
    )
    return _estimate_uplift(
        materialise(examples), _build_visit_examples(facts, 0).filter("upcoming")
    )
