"""Full refresh of the silver layer, gold layer and published views from raw data."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tillhouse.functions.columns import row_count
from tillhouse.functions.money import total
from tillhouse.jobs.dashboard import VIEWS
from tillhouse.jobs.snapshots import refresh_snapshots
from tillhouse.marts.views import view_definitions
from tillhouse.operators.calendar import parse_calendar
from tillhouse.operators.facts import order_facts
from tillhouse.operators.joins import union_all
from tillhouse.operators.silver import assign_option_dates, parse_items, parse_options
from tillhouse.quality import rules
from tillhouse.sources import catalog
from tillhouse.sources.lakehouse import Lakehouse
from tillhouse.sources.landing import read_calendar_file
from tillhouse.sources.tables import PartitionValue


def load_calendar(lakehouse: Lakehouse, path: str) -> None:
    """Overwrite the calendar table with the parsed and validated rows of a CSV file."""
    lakehouse.calendar.overwrite(
        parse_calendar(read_calendar_file(lakehouse.spark, path))
    )


def build_silver(lakehouse: Lakehouse, items: DataFrame, options: DataFrame) -> None:
    """Rebuild both silver tables from all raw rows."""
    parsed_items = parse_items(items)
    parsed_options = parse_options(options)
    lakehouse.silver_order_items.overwrite(parsed_items)
    dated_options = assign_option_dates(
        parsed_options, lakehouse.silver_order_items.read()
    )
    lakehouse.silver_order_item_options.overwrite(dated_options)


def build_gold(lakehouse: Lakehouse) -> None:
    """Rebuild the order facts from the silver tables, then the snapshots that the views need."""
    lines = lakehouse.silver_order_items.read()
    options = lakehouse.silver_order_item_options.read()
    lakehouse.fct_order.overwrite(order_facts(lines, options))
    refresh_snapshots(lakehouse.fct_customer_day, lakehouse.fct_order.read())


def check_tables(
    lakehouse: Lakehouse, dates: Iterable[PartitionValue] | None = None
) -> None:
    """Raise unless each table has its declared columns and net revenue reconciles in the facts.

    If ``dates`` is given, the revenue check covers only those partitions.
    """
    checks = [
        rules.column_set(table.stored_columns(), table.schema.names).outcome(
            table_name=name
        )
        for name, table in lakehouse.core_tables.items()
    ]
    checks.append(rules.net_identity().outcome(table_name="fct_order"))
    rules.raise_on_failures(
        rules.evaluate_outcomes(lakehouse.fct_order.read(dates), checks)
    )


def publish_views(lakehouse: Lakehouse) -> dict[str, DataFrame]:
    """Register the lakehouse, add unqualified aliases for this session, and return the views."""
    register_lakehouse(lakehouse, lakehouse.database)
    catalog.register_table_aliases(
        lakehouse.spark, lakehouse.database, [*lakehouse.core_tables, *VIEWS]
    )
    return {name: lakehouse.spark.table(name) for name in VIEWS}


def control_totals(datasets: Mapping[str, DataFrame]) -> DataFrame:
    """Return each dataset's row count and, if it has the column, its total net revenue."""
    revenue = total("revenue_net")
    null_revenue = lit(None).cast("double")
    return union_all(
        [
            df.agg(
                lit(name).alias("object_name"),
                row_count().alias("row_count"),
                (revenue if "revenue_net" in df.columns else null_revenue).alias(
                    "revenue_net"
                ),
            )
            for name, df in datasets.items()
        ]
    )


def refresh_lakehouse(
    lakehouse: Lakehouse, items: DataFrame, options: DataFrame
) -> DataFrame:
    """Rebuild the layers in order, validate them, publish the views and return control totals.

    Each layer depends only on the previous one, so rerunning an interrupted refresh is idempotent.
    """
    build_silver(lakehouse, items, options)
    build_gold(lakehouse)
    check_tables(lakehouse)
    tables = {name: table.read() for name, table in lakehouse.core_tables.items()}
    return control_totals({**tables, **publish_views(lakehouse)})


def register_lakehouse(lakehouse: Lakehouse, database: str) -> None:
    """Register the silver and gold tables in a catalog database, and create the views over them.

    This only needs to run once: later loads make their own changes visible in the catalog.
    """
    catalog.create_database(lakehouse.spark, database, lakehouse.path("catalog"))
    catalog.register_tables(lakehouse.core_tables, database)
    for name, query in view_definitions(database).items():
        catalog.create_catalog_view(lakehouse.spark, database, name, query)
