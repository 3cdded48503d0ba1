"""Dashboard datasets: views over the gold tables and a materialised table for each panel.

Views scan the facts on every read. Panels are therefore precomputed after each load and stored
under ``dashboard/``, partitioned by snapshot date, so opening one requires only a small read.
"""

from __future__ import annotations

from contextlib import ExitStack

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tillhouse.functions.columns import quote_identifier
from tillhouse.marts import churn, locations, loyalty, sales, segments
from tillhouse.marts.views import shared_total_subqueries
from tillhouse.operators.joins import union_all
from tillhouse.session import batched_partition_listing, coalesced_caching
from tillhouse.sources import catalog
from tillhouse.sources.lakehouse import Lakehouse

# Snapshot views read both customer snapshots and facts; fact views read only facts.
SNAPSHOT_VIEWS = {
    "customer_segmentation": segments.customer_segmentation,
    "churn_indicators": churn.churn_indicators,
}
FACT_VIEWS = {
    "sales_trends_monthly": sales.sales_trends_monthly,
    "loyalty_impact": loyalty.loyalty_impact,
    "location_performance": locations.location_performance,
    "discount_effectiveness": sales.discount_effectiveness,
    "location_retention": locations.location_retention,
}
VIEWS = (*SNAPSHOT_VIEWS, *FACT_VIEWS)

# Union of the columns of all views: keys first, then measures.
VIEW_COLUMNS = """
    clv_band rfm_segment is_loyalty_member customer_id month restaurant_id has_discount
    customer_count dt days_since_last_order orders_30d revenue_30d orders_90d revenue_90d at_risk
    avg_days_between_orders spend_change_pct revenue_gross revenue_net orders aov repeat_rate
    net_to_gross_ratio repeat_customer_rate orders_per_week
""".split()

# Panels derived from materialised views, as (transform, input views).
DERIVED_PANELS = {
    "segmentation_chart_series": (
        segments.segmentation_chart_series,
        ["customer_segmentation"],
    ),
    "at_risk_worklist": (churn.at_risk_worklist, ["churn_indicators"]),
    "recent_months": (sales.last_months, ["sales_trends_monthly"]),
    "location_scorecard": (
        lambda performance, retention: performance.join(
            retention, "restaurant_id", "left"
        ),
        ["location_performance", "location_retention"],
    ),
}


def build_dashboard_view(
    name: str, facts: DataFrame, snapshots: DataFrame
) -> DataFrame:
    """Build one of the :data:`VIEWS` from the order facts and customer snapshots."""
    return (
        FACT_VIEWS[name](facts)
        if name in FACT_VIEWS
        else SNAPSHOT_VIEWS[name](snapshots, facts)
    )


def export_views(spark: SparkSession, database: str, path: str) -> None:
    """Export the catalog views to a new Parquet directory, tagging each row with its ``view_name``.

    Aggregates shared by several views are computed once and persisted to executor disk, so Spark
    reuses them for each view. They are unpersisted when the export finishes.
    """
    view_dfs = [
        spark.table(quote_identifier(database, name)).withColumn("view_name", lit(name))
        for name in VIEWS
    ]
    with batched_partition_listing(spark), coalesced_caching(
        spark
    ), ExitStack() as stack:
        for query in shared_total_subqueries(database):
            totals = spark.sql(query).persist(StorageLevel.DISK_ONLY)
            stack.callback(totals.unpersist)
            # Populate the cache eagerly: the views run concurrently and would each recompute the totals.
            totals.count()
        union_all(view_dfs).select("view_name", *VIEW_COLUMNS).write.parquet(path)


def publish_panels(
    house: Lakehouse,
    facts: DataFrame,
    snapshots: DataFrame,
    database: str | None = None,
) -> dict[str, DataFrame]:
    """Write each panel for the latest snapshot date (``as_of``) and return the stored DataFrames.

    Earlier partitions are kept. If ``database`` is set, the panels are also registered there as
    catalog tables.
    """
    as_of = snapshots.agg(F.max("dt").cast("string")).first()[0]
    tables, panels = {}, {}

    def publish(name: str, df: DataFrame) -> None:
        df = df.withColumn("as_of", lit(as_of).cast("date"))
        tables[name] = house.table(f"dashboard/{name}", df.schema.toNullable(), "as_of")
        tables[name].replace_partitions(df, also_clear=[as_of])
        panels[name] = tables[name].read([as_of]).drop("as_of")

    for name in VIEWS:
        publish(name, build_dashboard_view(name, facts, snapshots))
    for name, (transform, input_views) in DERIVED_PANELS.items():
        publish(name, transform(*(panels[view] for view in input_views)))
    if database:
        catalog.create_database(house.spark, database, house.path("catalog"))
        catalog.register_tables(tables, database)
    return panels
