"""Treatment effect of a randomised discount on net revenue."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    explode,
    lit,
    regr_slope,
    sqrt,
    var_samp,
    when,
)

from tillhouse.functions.columns import all_not_null, safe_divide, zero_if_null
from tillhouse.functions.money import total
from tillhouse.operators import snapshots
from tillhouse.operators.joins import lookup
from tillhouse.schemas import DISCOUNT_TRIAL
from tillhouse.sources.scratch import materialise


def valid_assignments(trial: DataFrame) -> DataFrame:
    """Return deduplicated trial assignments with a non-null arm and outcome."""
    return (
        trial.select(*DISCOUNT_TRIAL.names)
        .filter(all_not_null("offered", "revenue_net"))
        .distinct()
    )


def trial_readout(trial: DataFrame, facts: DataFrame) -> DataFrame:
    """Estimate the treatment effect and standard error per round, for each segment and ``All``.

    Segments and prior spend are taken as of the day before the trial, so the treatment can't affect
    them; customers without orders by then are ``Unknown``. The adjusted estimates use CUPED with
    the previous 90 days' spend as the covariate, which reduces variance without biasing the effect
    (Deng, Xu, Kohavi and Walker, 2013).
    """
    as_of = trial.agg(date_sub(F.min("assigned_date"), 1)).first()[0]
    baseline = snapshots.snapshots_on(
        snapshots.customer_activity(facts), [as_of] if as_of else []
    )
    baseline = baseline.select("customer_id", "rfm_segment", "revenue_90d")
    assignments = materialise(
        lookup(valid_assignments(trial), baseline, ["customer_id"]).select(
            "assigned_date",
            coalesce("rfm_segment", lit("Unknown")).alias("segment"),
            "offered",
            "revenue_net",
            zero_if_null("revenue_90d").alias("prior"),
        )
    )
    slope = when(F.min("prior") < F.max("prior"), regr_slope("revenue_net", "prior"))
    # Small enough to broadcast: one row per round.
    slopes = broadcast(
        assignments.groupBy("assigned_date").agg(zero_if_null(slope).alias("slope"))
    )
    return (
        assignments.join(slopes, "assigned_date")
        .withColumn("adjusted", col("revenue_net") - col("slope") * col("prior"))
        .withColumn("segment", explode(array("segment", lit("All"))))
        .groupBy("assigned_date", "segment")
        .agg(
            count_if("offered").alias("offered_count"),
            count_if(~col("offered")).alias("control_count"),
            _treatment_effect("revenue_net").alias("effect"),
            _standard_error("revenue_net").alias("standard_error"),
            _treatment_effect("adjusted").alias("adjusted_effect"),
            _standard_error("adjusted").alias("adjusted_error"),
        )
    )


def _outcomes_by_arm(outcome: str) -> list[Column]:
    return [when(col("offered") == arm, col(outcome)) for arm in (True, False)]


def _treatment_effect(outcome: str) -> Column:
    treatment, control = (
        safe_divide(total(arm), count(arm)) for arm in _outcomes_by_arm(outcome)
    )
    return treatment - control


def _standard_error(outcome: str) -> Column:
    treatment, control = (
        safe_divide(var_samp(arm), count(arm)) for arm in _outcomes_by_arm(outcome)
    )
    return sqrt(treatment + control)
