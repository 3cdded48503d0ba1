"""Plans that build and maintain the silver and fact tables, then read back the results."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tillhouse.functions.columns import row_count
from tillhouse.functions.dates import date_literal
from tillhouse.functions.money import line_amount, to_cents, total_or_zero
from tillhouse.jobs import (
    compaction,
    daily_load,
    dashboard,
    erasure,
    late_data,
    nightly,
    refresh,
)
from tillhouse.jobs.snapshots import build_snapshots, refresh_snapshots
from tillhouse.marts.sales import location_monthly_sales
from tillhouse.operators import facts
from tillhouse.operators.joins import lookup
from tillhouse.operators.silver import assign_option_dates
from tillhouse.plans import inputs
from tillhouse.schemas import FCT_ORDER, FCT_ORDER_LINE, conform_to_schema
from tillhouse.sources import catalog, datasets, landing
from tillhouse.sources.lakehouse import Lakehouse
from tillhouse.sources.tables import Table


def _write_and_read_back(table: Table, df: DataFrame) -> DataFrame:
    table.overwrite(df)
    return table.read()


def _latest_ingest_day(raw: DataFrame) -> date | None:
    return raw.agg(F.max("ingest_dt")).first()[0]


def _missing_order_id_table(lakehouse: Lakehouse) -> Table:
    return lakehouse.table("quarantine/no_order_id", FCT_ORDER)


def silver_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw order lines and write them to the silver table."""
    return _write_and_read_back(
        Lakehouse.scratch(spark).silver_order_items, inputs.lines(spark, data_dir)
    )


def silver_order_item_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw options, assign each its order line's date, and write the silver table."""
    dated_options = assign_option_dates(
        inputs.options(spark, data_dir), inputs.lines(spark, data_dir)
    )
    return _write_and_read_back(
        Lakehouse.scratch(spark).silver_order_item_options, dated_options
    )


def silver_items_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the current order lines table from earlier batches, then upsert the latest batch."""
    table = Lakehouse.scratch(spark).current_order_items
    items = datasets.order_items(spark, data_dir)
    is_latest = col("ingest_dt") >= date_literal(_latest_ingest_day(items))
    late_data.merge_items(table, items.filter(~is_latest))
    late_data.merge_items(table, items.filter(is_latest))
    return table.read()


def fct_order_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the order fact table from all raw lines and options in one batch."""
    facts_df = facts.order_facts(
        inputs.lines(spark, data_dir), inputs.options(spark, data_dir)
    )
    return _write_and_read_back(Lakehouse.scratch(spark).fct_order, facts_df)


def fct_order_single_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the order fact table with exactly one row per order."""
    facts_df = facts.single_grain_facts(
        inputs.lines(spark, data_dir), inputs.options(spark, data_dir)
    )
    return _write_and_read_back(Lakehouse.scratch(spark).fct_order, facts_df)


def fct_order_line_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the order line fact table, joining each line to its options."""
    table = Lakehouse.scratch(spark).table(
        "gold/fct_order_line", FCT_ORDER_LINE, "order_date"
    )
    facts_df = facts.line_facts(
        inputs.lines(spark, data_dir), inputs.options(spark, data_dir)
    )
    return _write_and_read_back(table, facts_df)


def _lakehouse_with_landed_files(spark: SparkSession, data_dir: str) -> Lakehouse:
    lakehouse = Lakehouse.scratch(spark)
    landing.restore_landing_zone(
        datasets.bronze_csv_lines(spark, data_dir), lakehouse.bronze
    )
    return lakehouse


def fct_order_daily_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the archived CSV files and load them day by day, accepting header variants."""
    lakehouse = _lakehouse_with_landed_files(spark, data_dir)
    return daily_load.load_landed_days(spark, lakehouse.base)


def fct_order_daily_load_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the archived CSV files and load them day by day, accepting exact headers only."""
    lakehouse = _lakehouse_with_landed_files(spark, data_dir)
    return daily_load.load_landed_days(spark, lakehouse.base, strict=True)


def raw_items_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the archived CSV files into the raw tables and return the stored order lines."""
    lakehouse = _lakehouse_with_landed_files(spark, data_dir)
    nightly.ingest_days(lakehouse, landing.list_ingest_dates(spark, lakehouse.bronze))
    return lakehouse.raw_order_items.read()


def fct_order_nightly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the archived CSV files in two nightly runs and return the order facts."""
    lakehouse = _lakehouse_with_landed_files(spark, data_dir)
    if ingest_dates := landing.list_ingest_dates(spark, lakehouse.bronze):
        nightly.run_nightly(
            lakehouse, through=ingest_dates[(len(ingest_dates) - 1) // 2]
        )
    nightly.run_nightly(lakehouse)
    return lakehouse.fct_order.read()


def fct_order_partition_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply each daily load to the order history, overwriting the date partitions it contains."""
    table = Lakehouse.scratch(spark).table(
        "gold/fct_order", daily_load.FACTS_WITH_LINEAGE
    )
    table.overwrite(
        conform_to_schema(datasets.order_history(spark, data_dir), table.schema)
    )
    daily_load.apply_daily_loads(table, *inputs.raw_tables(spark, data_dir))
    return table.read()


def fct_order_catch_up(
    spark: SparkSession, data_dir: str, stop_after: int = 90
) -> DataFrame:
    """Load up to ``stop_after`` ingest dates, resume with the rest, and return the load ledger."""
    lakehouse = Lakehouse.scratch(spark)
    items, options = inputs.raw_tables(spark, data_dir)
    daily_load.catch_up(lakehouse, items, options, max_days=stop_after)
    daily_load.catch_up(lakehouse, items, options)
    return daily_load.load_ledger_table(lakehouse).read().drop("loaded_through")


def fct_order_late_recompute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build facts from data ingested before the latest line batch, then recompute for the rest."""
    table = Lakehouse.scratch(spark).fct_order
    items, options = inputs.raw_tables(spark, data_dir)
    is_before_latest = col("ingest_dt") < date_literal(_latest_ingest_day(items))
    table.overwrite(
        late_data.current_order_facts(
            items.filter(is_before_latest), options.filter(is_before_latest)
        )
    )
    pending_dates = (
        items.select("ingest_dt")
        .union(options.select("ingest_dt"))
        .filter(~is_before_latest)
        .distinct()
    )
    late_data.recompute_days(
        table, items, options, [row.ingest_dt for row in pending_dates.collect()]
    )
    return table.read()


def fct_order_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new and updated orders into the order history by order id."""
    lakehouse = Lakehouse.scratch(spark)
    target = lakehouse.table("gold/fct_order", late_data.MERGED_FACTS)
    history = datasets.order_history(spark, data_dir)
    target.overwrite(history.withColumn("merge_action", lit("kept")))
    source = late_data.current_order_facts(*inputs.raw_tables(spark, data_dir))
    late_data.upsert_orders(target, source, _missing_order_id_table(lakehouse))
    return target.read()


def monthly_sales_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert incoming orders into the order history and refresh the monthly sales summary."""
    lakehouse = Lakehouse.scratch(spark)
    history = datasets.order_history(spark, data_dir)
    summary = lakehouse.table("gold/monthly_sales", late_data.MONTHLY_SALES, "month")
    lakehouse.fct_order.overwrite(history)
    summary.overwrite(location_monthly_sales(history))
    changes = late_data.current_order_facts(*inputs.raw_tables(spark, data_dir))
    late_data.upsert_with_monthly_sales(
        lakehouse.fct_order, changes, _missing_order_id_table(lakehouse), summary
    )
    return summary.read()


def silver_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact small files from daily appends; return file counts, row count and revenue by date."""
    table = Lakehouse.scratch(spark).silver_order_items
    compaction.append_ingest_days(table, inputs.lines(spark, data_dir))
    stats_before = compaction.compact_table(table).toDF(
        "dt", "files_before", "bytes_before"
    )
    stats_after = compaction.get_partition_file_stats(table).selectExpr(
        "dt", "files AS files_after"
    )
    gross_revenue = to_cents(total_or_zero(line_amount())).alias("revenue_gross")
    partition_totals = (
        table.read().groupBy("dt").agg(row_count().alias("row_count"), gross_revenue)
    )
    file_stats = lookup(stats_before, stats_after, ["dt"], match_nulls=True)
    return lookup(file_stats, partition_totals, ["dt"], match_nulls=True)


def idle_customer_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase customers who have been inactive for a year and return erasure counts per partition."""
    lakehouse = Lakehouse.scratch(spark)
    history = datasets.order_history(spark, data_dir)
    lakehouse.fct_order.overwrite(history)
    lakehouse.silver_order_items.overwrite(inputs.lines(spark, data_dir))
    build_snapshots(lakehouse.fct_customer_day, history)
    as_of = _latest_ingest_day(datasets.order_items(spark, data_dir))
    erased = erasure.erase_inactive_customers(lakehouse, as_of)
    return erasure.build_erasure_report(erasure.get_customer_tables(lakehouse), erased)


def load_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the date dimension as CSV, read it with its schema, validate it and write the table."""
    lakehouse = Lakehouse.scratch(spark)
    landing_path = f"{lakehouse.bronze}/date_dim"
    landing.write_calendar_file(datasets.date_dim(spark, data_dir), landing_path)
    refresh.load_calendar(lakehouse, landing_path)
    return lakehouse.calendar.read()


def register_catalog_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register and load the four core tables in a new database, then count rows via the catalog."""
    lakehouse = Lakehouse.scratch(spark)
    refresh.register_lakehouse(lakehouse, lakehouse.database)
    history = datasets.order_history(spark, data_dir)
    refresh.build_silver(lakehouse, *inputs.raw_tables(spark, data_dir))
    lakehouse.fct_order.overwrite(history)
    build_snapshots(lakehouse.fct_customer_day, history)
    return catalog.count_daily_rows(spark, lakehouse.database, lakehouse.core_tables)


def create_catalog_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the views once, then query them before a load and from a new session after it."""
    lakehouse = Lakehouse.scratch(spark)
    history = datasets.order_history(spark, data_dir)
    lakehouse.fct_order.overwrite(history)
    build_snapshots(lakehouse.fct_customer_day, history)
    refresh.register_lakehouse(lakehouse, lakehouse.database)
    export_path = lakehouse.path("exports/views")
    dashboard.export_views(spark, lakehouse.database, f"{export_path}/stage=before")

    changes = late_data.current_order_facts(*inputs.raw_tables(spark, data_dir))
    late_data.upsert_orders(
        lakehouse.fct_order, changes, _missing_order_id_table(lakehouse)
    )
    refresh_snapshots(lakehouse.fct_customer_day, lakehouse.fct_order.read())
    dashboard.export_views(
        spark.newSession(), lakehouse.database, f"{export_path}/stage=after"
    )
    return spark.read.parquet(export_path).select(
        "stage", "view_name", *dashboard.VIEW_COLUMNS
    )


def refresh_lakehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild every layer from the raw rows, publish the views, and return the control totals."""
    return refresh.refresh_lakehouse(
        Lakehouse.scratch(spark), *inputs.raw_tables(spark, data_dir)
    )


def publish_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every dashboard panel from the order history and return their control totals."""
    lakehouse = Lakehouse.scratch(spark)
    history = datasets.order_history(spark, data_dir)
    build_snapshots(lakehouse.fct_customer_day, history)
    panels = dashboard.publish_panels(
        lakehouse, history, lakehouse.fct_customer_day.read()
    )
    return refresh.control_totals(panels)
