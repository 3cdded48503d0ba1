"""Plans for validation and audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.jobs import quality as jobs
from tillhouse.jobs.daily_load import build_daily_facts
from tillhouse.jobs.late_data import current_order_facts
from tillhouse.operators.facts import last_delivery_per_date
from tillhouse.plans import inputs
from tillhouse.quality import deliveries, facts, profiles, suites
from tillhouse.schemas import SILVER_ITEMS
from tillhouse.sources import datasets
from tillhouse.sources.lakehouse import Lakehouse


def validate_suites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the stored rule suites on the raw, silver and gold tables and return per-rule results."""
    layers = {
        "raw": datasets.order_items(spark, data_dir),
        "silver": inputs.lines(spark, data_dir).select(*SILVER_ITEMS.names),
        "gold": datasets.order_history(spark, data_dir),
    }
    rule_suites = suites.load_suites(datasets.quality_suites(spark, data_dir))
    return jobs.validate_layers(Lakehouse.scratch(spark), rule_suites, layers)


def suite_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored rule suite's status, with counts of failed and invalid rules."""
    rule_suites = suites.load_suites(datasets.quality_suites(spark, data_dir))
    return suites.summarise_suite_results(rule_suites, validate_suites(spark, data_dir))


def validate_against_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each revenue frame against rules derived from the baseline frame."""
    return profiles.validate_frames(datasets.revenue_frames(spark, data_dir))


def fact_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the order history and store the profile as a baseline."""
    lakehouse = Lakehouse.scratch(spark)
    jobs.store_profile(lakehouse, "fct_order", datasets.order_history(spark, data_dir))
    return jobs.get_latest_profile(lakehouse, "fct_order")


def revenue_identity_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the fact rows whose net revenue reconciles and return the quarantined rows."""
    history = datasets.order_history(spark, data_dir)
    return facts.compute_net_revenue_differences(
        jobs.publish_valid_facts(Lakehouse.scratch(spark), history)
    )


def revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile source amounts to the fact table's net revenue, step by step."""
    return facts.build_revenue_bridge(
        inputs.lines(spark, data_dir), inputs.options(spark, data_dir)
    )


def fact_grain_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders with multiple fact rows and report their duplicated option revenue."""
    return facts.find_grain_violations(datasets.order_history(spark, data_dir))


def low_volume_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing or nearly empty date partitions in the order history."""
    return facts.find_low_volume_partitions(datasets.order_history(spark, data_dir))


def cast_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cast failures in the raw data and quarantine the affected rows."""
    return jobs.quarantine_rejects(
        Lakehouse.scratch(spark), *inputs.raw_tables(spark, data_dir)
    )


def csv_header_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every archived CSV file for header drift and ragged records."""
    return deliveries.audit_csv_headers(datasets.bronze_csv_lines(spark, data_dir))


def orphan_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find options that have no matching order line or that a daily load would drop."""
    return deliveries.find_orphan_options(
        inputs.options(spark, data_dir), inputs.lines(spark, data_dir)
    )


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the ingestion lag of order lines per order date."""
    return deliveries.late_arrival_report(inputs.lines(spark, data_dir))


def redelivered_line_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit redelivered order lines for duplicates, corrections and conflicts."""
    return deliveries.audit_redelivered_lines(datasets.order_items(spark, data_dir))


def daily_load_discrepancies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily partition overwrites with the load that handles late data, per date."""
    raw_dfs = inputs.raw_tables(spark, data_dir)
    daily_load_df = last_delivery_per_date(build_daily_facts(*raw_dfs))
    return facts.compare_fact_tables(
        daily_load_df, expected=current_order_facts(*raw_dfs)
    )


def customer_id_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customer id variants that cause one customer to be counted as several."""
    return deliveries.find_customer_id_variants(inputs.lines(spark, data_dir))
