"""Nightly pipeline: load CSV deliveries into the raw, silver, fact and snapshot tables."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date
from functools import partial
from itertools import batched
from typing import NamedTuple

from pyspark.sql import DataFrame

from tillhouse.jobs.late_data import current_order_facts, touched_orders
from tillhouse.jobs.refresh import check_tables
from tillhouse.jobs.snapshots import refresh_snapshots
from tillhouse.operators.joins import union_all
from tillhouse.operators.silver import (
    current_items,
    assign_option_dates,
    parse_items,
    parse_options,
)
from tillhouse.schemas import DATE, INT, LONG, STRING, build_schema
from tillhouse.session import run_concurrently
from tillhouse.sources.lakehouse import Lakehouse
from tillhouse.sources.landing import (
    ITEMS,
    OPTIONS,
    process_accepted_days,
    compute_manifest_checksums,
    read_delivery,
)
from tillhouse.sources.literals import create_local_df
from tillhouse.sources.tables import Table

log = logging.getLogger(__name__)

ATTEMPTS = build_schema(ingest_dt=DATE, manifest=LONG, status=STRING, attempt=INT)


class NightlyResult(NamedTuple):
    """The ingest days loaded and rejected by a nightly run."""

    loaded: list[date]
    refused: list[date]


def ingest_days(house: Lakehouse, days: Sequence[date]) -> list[date]:
    """Load the days' CSV records into the raw tables as strings and return the accepted days.

    Header drift is resolved here, and downstream jobs read only the columns and days they need.
    """
    read_day = partial(read_delivery, house.spark, house.bronze)
    accepted = process_accepted_days(house.spark, days, read_day)
    if accepted:
        partitions = [day.isoformat() for day in accepted]
        items = union_all([delivery.items for delivery in accepted.values()])
        options = union_all([delivery.options for delivery in accepted.values()])
        house.raw_order_items.replace_partitions(items, also_clear=partitions)
        house.raw_order_item_options.replace_partitions(options, also_clear=partitions)
    return list(accepted)


def nightly_ledger_table(house: Lakehouse) -> Table:
    """Return the ledger of numbered load attempts per ingest day, with manifest checksum and status."""
    return house.table("ledger/nightly_attempts", ATTEMPTS, "attempt")


def run_nightly(
    house: Lakehouse, through: date = date.max, days_per_step: int = 31
) -> NightlyResult:
    """Load the landed days up to and including ``through`` that are new or whose files have changed.

    Late, re-sent and removed rows affect only their own orders. A day is marked as loaded only after
    the tables pass their checks, so an interrupted run is safe to retry. Rejected days don't block
    other days and are retried on the next run.
    """
    ledger = nightly_ledger_table(house)
    attempts = sorted(ledger.read().collect(), key=lambda row: row.attempt)
    loaded_checksums = {
        row.ingest_dt: row.manifest for row in attempts if row.status == "loaded"
    }
    checksums = compute_manifest_checksums(house.spark, house.bronze)
    pending = [
        day
        for day in checksums
        if day <= through and checksums[day] != loaded_checksums.get(day)
    ]
    loaded: list[date] = []
    next_attempt = attempts[-1].attempt + 1 if attempts else 1
    for attempt, batch in enumerate(batched(pending, days_per_step), next_attempt):
        replaced_dfs = _archive_replaced_rows(house, batch)
        if accepted_days := ingest_days(house, batch):
            _update_downstream_tables(house, accepted_days, replaced_dfs)
            log.info(
                "Finished %d ingest day(s) through %s",
                len(accepted_days),
                accepted_days[-1],
            )
        entries = [
            (d, checksums[d], "loaded" if d in accepted_days else "refused", attempt)
            for d in batch
        ]
        ledger.append(create_local_df(house.spark, entries, ATTEMPTS))
        loaded += accepted_days
    return NightlyResult(loaded, [day for day in pending if day not in loaded])


def _archive_replaced_rows(
    house: Lakehouse, days: Sequence[date]
) -> tuple[DataFrame, DataFrame]:
    """Archive the raw rows of days about to be re-ingested and return those days' archived rows.

    If a changed file drops rows, the archive is the only way to identify which orders to update.
    """
    partitions = {day.isoformat() for day in days}

    def archive_partitions(table: Table, name: str) -> DataFrame:
        archive = house.table(f"raw/replaced_{name}", table.schema, "ingest_dt")
        if partitions & table.partitions():
            archive.append(table.read(partitions))
        return archive.read(partitions)

    return archive_partitions(house.raw_order_items, ITEMS), archive_partitions(
        house.raw_order_item_options, OPTIONS
    )


def _update_downstream_tables(
    house: Lakehouse, days: list[date], replaced_dfs: tuple[DataFrame, DataFrame]
) -> None:
    raw_dfs = house.raw_order_items.read(), house.raw_order_item_options.read()
    orders = touched_orders(*raw_dfs, days, replaced_dfs)
    lines = parse_items(orders.lines)
    options = assign_option_dates(parse_options(orders.options), lines)
    replacements = [
        (house.silver_order_items, lines),
        (house.silver_order_item_options, options, orders.option_days),
        (house.current_order_items, current_items(orders.lines)),
        (house.fct_order, current_order_facts(orders.lines, orders.options)),
    ]
    run_concurrently(
        house.spark, lambda replacement: orders.replace_in(*replacement), replacements
    )
    refresh_snapshots(house.fct_customer_day, house.fct_order.read())
    check_tables(house, orders.line_dates)
