"""Data quality jobs that persist quarantined rows, column profiles and suite results."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tillhouse.functions.dates import trunc_to_month, utc_today
from tillhouse.quality import deliveries, profiles, suites
from tillhouse.quality.rules import violates_net_identity
from tillhouse.schemas import DATE, DOUBLE, FCT_ORDER, LONG, STRING, build_schema
from tillhouse.sources.lakehouse import Lakehouse
from tillhouse.sources.scratch import materialise
from tillhouse.sources.tables import Table

log = logging.getLogger(__name__)

PROFILES = build_schema(
    column_name=STRING,
    row_count=LONG,
    null_count=LONG,
    null_rate=DOUBLE,
    min_value=DOUBLE,
    max_value=DOUBLE,
    profiled_on=DATE,
)
SUITE_RESULTS = build_schema(
    suite_name=STRING,
    rules=LONG,
    failed=LONG,
    errors=LONG,
    verdict=STRING,
    checked_on=DATE,
)


def publish_valid_facts(lakehouse: Lakehouse, facts: DataFrame) -> DataFrame:
    """Publish facts whose net revenue reconciles; quarantine and return the other rows in full."""
    quarantine = lakehouse.table(
        "quarantine/net_identity", build_schema(FCT_ORDER, month=DATE), "month"
    )
    quarantine.overwrite(
        facts.filter(violates_net_identity()).withColumn("month", trunc_to_month("dt"))
    )
    lakehouse.fct_order.overwrite(facts.filter(~violates_net_identity()))
    return quarantine.read().drop("month")


def quarantine_rejects(
    lakehouse: Lakehouse, items: DataFrame, options: DataFrame
) -> DataFrame:
    """Quarantine raw rows that fail casting, by ingest date, and return the failure counts."""
    counts = materialise(deliveries.count_cast_failures(items, options))
    rejected = deliveries.find_rejected_rows(items, options)
    quarantine = lakehouse.table(
        "quarantine/cast_rejects", rejected.schema.toNullable(), "ingest_dt"
    )
    quarantine.replace_partitions(rejected, also_clear=quarantine.partitions_of(counts))
    return counts


def _profile_table(lakehouse: Lakehouse, name: str) -> Table:
    return lakehouse.table(f"quality/profiles/{name}", PROFILES, "profiled_on")


def store_profile(
    lakehouse: Lakehouse, name: str, df: DataFrame, day: date | None = None
) -> None:
    """Profile ``df`` and store the result as the baseline for ``name``, effective from ``day``."""
    profile = profiles.profile_columns(df).withColumn(
        "profiled_on", lit(day or utc_today())
    )
    _profile_table(lakehouse, name).replace_partitions(profile)


def get_latest_profile(lakehouse: Lakehouse, name: str) -> DataFrame:
    """Return the latest profile stored under ``name``."""
    table = _profile_table(lakehouse, name)
    profile_dates = table.partitions()
    if not profile_dates:
        raise LookupError(f"No profile is stored at {table.path}")
    return table.read([max(profile_dates)]).drop("profiled_on")


def validate_layers(
    lakehouse: Lakehouse,
    rule_suites: Sequence[suites.Suite],
    layers: Mapping[str, DataFrame],
) -> DataFrame:
    """Run the suites, append a summary of each to the results table, and return all rule results."""
    results = materialise(suites.run_suites(lakehouse.spark, rule_suites, layers))
    summary = suites.summarise_suite_results(rule_suites, results).withColumn(
        "checked_on", lit(utc_today())
    )
    suite_results_table(lakehouse).append(summary)
    log.info("Suite verdicts are in %s", suite_results_table(lakehouse).path)
    return results


def suite_results_table(lakehouse: Lakehouse) -> Table:
    """Return the suite results table, partitioned by check date."""
    return lakehouse.table("quality/verdicts", SUITE_RESULTS, "checked_on")
