"""Registry of streaming jobs and their sources, target tables and checkpoints in a lakehouse."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql.streaming import StreamingQuery

from tillhouse import schemas
from tillhouse.sources.lakehouse import Lakehouse
from tillhouse.sources.live import MergeOnReadTable
from tillhouse.sources.tables import Table
from tillhouse.streaming import customers, lines, orders
from tillhouse.streaming.runs import StreamSource, StreamRunConfig, read_parquet_stream

ITEMS_SOURCE = StreamSource("order_items", schemas.RAW_ITEMS, "ingest_dt")
OPTIONS_SOURCE = StreamSource("order_item_options", schemas.RAW_OPTIONS, "ingest_dt")
FACTS_SOURCE = StreamSource("fct_order", schemas.FCT_ORDER, "order_date")
CLOSED_DAYS_SOURCE = StreamSource(
    "closed_days", customers.CLOSED_DAYS_SCHEMA, "closed_day"
)


@dataclass(frozen=True)
class StreamDefinition:
    """A streaming job with its sources and target table.

    ``job`` takes one streaming DataFrame per source, then the table and a :class:`StreamRunConfig`.
    """

    job: Callable[..., StreamingQuery]
    inboxes: Sequence[StreamSource]
    table: Callable[[Lakehouse], Table | MergeOnReadTable]


STREAMS = {
    "silver_items": StreamDefinition(
        lines.append_distinct_items, [ITEMS_SOURCE], lines.distinct_items_table
    ),
    "hourly_sales": StreamDefinition(
        lines.maintain_hourly_sales, [ITEMS_SOURCE], lines.hourly_sales_table
    ),
    "delivery_monitor": StreamDefinition(
        lines.monitor_deliveries, [ITEMS_SOURCE], lines.delivery_monitor_table
    ),
    "fct_order": StreamDefinition(
        orders.maintain_order_facts,
        [ITEMS_SOURCE, OPTIONS_SOURCE],
        orders.order_facts_table,
    ),
    "discount_matches": StreamDefinition(
        orders.match_discounts,
        [ITEMS_SOURCE, OPTIONS_SOURCE],
        orders.discount_matches_table,
    ),
    "customer_totals": StreamDefinition(
        customers.maintain_customer_totals,
        [FACTS_SOURCE],
        customers.customer_totals_table,
    ),
    "lapse_alerts": StreamDefinition(
        customers.raise_lapse_alerts,
        [FACTS_SOURCE, CLOSED_DAYS_SOURCE],
        customers.lapse_alerts_table,
    ),
}


def start_stream(
    house: Lakehouse,
    name: str,
    trigger_interval: str | None = None,
    max_files_per_batch: int | None = None,
) -> StreamingQuery:
    """Start the named stream, or resume it from its checkpoint.

    Without ``trigger_interval``, the query processes all available data and then stops.
    """
    definition = STREAMS[name]
    source_dfs = (
        read_parquet_stream(
            house.spark, house.inbox(source.name), source.schema, max_files_per_batch
        )
        for source in definition.inboxes
    )
    run_config = StreamRunConfig(house.path(f"checkpoints/{name}"), trigger_interval)
    return definition.job(*source_dfs, definition.table(house), run_config)
