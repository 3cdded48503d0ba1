"""Plans for the segmentation, churn, loyalty and customer history reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.marts import churn, customers, loyalty, segments, trials
from tillhouse.plans import inputs
from tillhouse.sources.catalog import publish_temp_view
from tillhouse.sources.datasets import discount_trial, order_history


def customer_segmentation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the latest snapshot's customer breakdown by value band, segment and loyalty status."""
    facts = order_history(spark, data_dir)
    scored_df, snapshot_date = inputs.scored_snapshots(facts, 1)
    return publish_temp_view(
        segments.customer_segmentation(scored_df, facts, snapshot_date),
        "customer_segmentation",
    )


def segmentation_chart_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the customer segmentation by value band, by segment and overall."""
    return segments.segmentation_chart_series(customer_segmentation(spark, data_dir))


def segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer transitions between segments over the last 30 days."""
    return segments.segment_migration(
        *inputs.scored_snapshots(order_history(spark, data_dir), 2)
    )


def segment_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project segment sizes twelve periods ahead, assuming constant transition rates."""
    return segments.segment_projection(segment_migration(spark, data_dir))


def churn_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each customer's inactivity, order cadence and spend trend as of the latest date."""
    report = churn.churn_indicators_from_facts(order_history(spark, data_dir))
    return publish_temp_view(report, "churn_indicators")


def at_risk_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 200 longest-inactive at-risk customers, with severity levels."""
    return churn.at_risk_worklist(churn_indicators(spark, data_dir))


def churn_severity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all customers by risk flag and severity levels."""
    return churn.churn_severity_counts(churn_indicators(spark, data_dir))


def churn_and_winback_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, churned and reactivated customers per month."""
    return churn.churn_and_winback_monthly(order_history(spark, data_dir))


def customer_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute survival curves for loyalty members and non-members."""
    return churn.customer_survival(order_history(spark, data_dir))


def loyalty_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish revenue, order value and repeat rate for loyalty and non-loyalty orders."""
    report = loyalty.loyalty_impact(order_history(spark, data_dir))
    return publish_temp_view(report, "loyalty_impact")


def loyalty_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean and median lifetime value for loyalty members and non-members."""
    return loyalty.loyalty_lifetime_value(order_history(spark, data_dir))


def loyalty_before_after(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare customers' orders in the 90 days before and after joining the loyalty programme."""
    return loyalty.loyalty_before_after(order_history(spark, data_dir))


def order_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's sequence number per customer and the days since the previous order."""
    return customers.order_gaps(order_history(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention and cumulative value for each monthly acquisition cohort."""
    return customers.cohort_retention(order_history(spark, data_dir))


def revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the revenue contribution of each customer percentile."""
    return customers.revenue_concentration(order_history(spark, data_dir))


def first_order_discount_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare repeat rates of customers with and without a first-order discount."""
    return customers.first_order_discount_return(order_history(spark, data_dir))


def discount_trial_readout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the randomised discount's effect on net revenue per round and customer segment."""
    return trials.trial_readout(
        discount_trial(spark, data_dir), order_history(spark, data_dir)
    )
