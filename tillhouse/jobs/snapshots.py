"""Jobs that build, backfill and incrementally update the stored customer snapshots.

Each completed daily partition gets a marker file with a checksum of its source facts. Markers show
which days are stored without reading their data, and which snapshot an incremental build can start
from: the latest whose source facts are unchanged, regardless of which job modified other facts
since. The full history is still scanned for the checksums, but only that snapshot and the facts
starting 90 days before it are shuffled.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterable, Sequence
from datetime import date, timedelta
from itertools import accumulate, batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count_if, shiftright, xxhash64

from tillhouse.functions.columns import row_count
from tillhouse.functions.dates import date_range
from tillhouse.functions.money import money, to_cents, total
from tillhouse.operators import snapshots
from tillhouse.session import run_concurrently
from tillhouse.sources.folders import Folder
from tillhouse.sources.tables import Table, as_dealt

SOURCE_MARKER_PREFIX = "_BUILT_FROM-"

# Sentinel checksum for snapshots with rounded totals, so incremental builds never start from them.
ROUNDED = "rounded"


class _FactHistory:
    """Order facts with their dates and cumulative daily checksums, computed in a single scan."""

    def __init__(self, facts: DataFrame) -> None:
        row_hash = xxhash64("customer_id", "order_date", "revenue_net")
        daily_stats = (
            snapshots.customer_orders(facts)
            .groupBy("order_date")
            .agg(
                F.sum(shiftright(row_hash, 32)).alias("checksum"),
                count_if(money("revenue_net") != to_cents("revenue_net")).alias(
                    "finer_than_cents"
                ),
            )
        )
        daily_stats = sorted(daily_stats.collect())
        self.facts = facts
        self.dates = [row.order_date for row in daily_stats]
        self._checksums = list(
            accumulate((row.checksum for row in daily_stats), initial=0)
        )
        self._finer = list(
            accumulate((row.finer_than_cents for row in daily_stats), initial=0)
        )

    def checksum(self, end_date: date) -> str:
        count = bisect_right(self.dates, end_date)
        return ROUNDED if self._finer[count] else str(self._checksums[count])

    def reporting_dates(self) -> list[date]:
        lookback = timedelta(days=snapshots.LOOKBACK_DAYS)
        return [self.dates[-1] - lookback, self.dates[-1]] if self.dates else []


def _get_completed_days(table: Table) -> dict[date, str]:
    markers = Folder(table.spark, table.path).markers_below(SOURCE_MARKER_PREFIX)
    return {
        date.fromisoformat(name.removeprefix("dt=")): checksum
        for name, checksum in markers.items()
    }


def _write_snapshots(
    table: Table,
    history: _FactHistory,
    dates: Sequence[date],
    also_clear: Iterable[str] = (),
) -> None:
    reusable_dates = [
        day
        for day, checksum in _get_completed_days(table).items()
        if day < min(dates, default=day)
        and ROUNDED != checksum == history.checksum(day)
    ]
    if base_date := max(reusable_dates, default=None):
        activity = snapshots.carried_activity(
            table.read([base_date.isoformat()]), base_date, history.facts
        )
    else:
        activity = snapshots.customer_activity(history.facts)
    snapshot_df = snapshots.snapshots_on(activity, dates)
    layout = as_dealt if snapshots.uses_block_partitioning(dates) else None
    table.replace_partitions(
        snapshot_df, [*also_clear, *map(date.isoformat, dates)], layout
    )

    def write_marker(day: date) -> None:
        (Folder(table.spark, table.path) / f"dt={day}").mark(
            SOURCE_MARKER_PREFIX + history.checksum(day)
        )

    run_concurrently(table.spark, write_marker, dates, at_once=8)


def build_snapshots(
    table: Table, facts: DataFrame, dates: Sequence[date] | None = None
) -> None:
    """Overwrite only the snapshots for ``dates``, by default the two that the views need."""
    history = _FactHistory(facts)
    _write_snapshots(
        table, history, history.reporting_dates() if dates is None else dates
    )


def refresh_snapshots(table: Table, facts: DataFrame) -> None:
    """Write the two snapshots that the views need, after the facts have changed.

    Older snapshots are retained as history. Later ones, e.g. left by a misdated order, are cleared
    because they would hide the new state from the views.
    """
    history = _FactHistory(facts)
    latest = history.dates[-1].isoformat() if history.dates else ""
    future_partitions = [day for day in table.partitions() if day and day > latest]
    _write_snapshots(table, history, history.reporting_dates(), future_partitions)


def backfill_snapshots(
    table: Table,
    facts: DataFrame,
    start_date: date | None = None,
    end_date: date | None = None,
    days_per_step: int = 1_000,
) -> None:
    """Write daily snapshots from ``start_date`` through ``end_date``, by default the full history."""
    history = _FactHistory(facts)
    if history.dates or (start_date and end_date):
        dates = date_range(
            start_date or history.dates[0], end_date or history.dates[-1]
        )
        for batch in batched(dates, days_per_step):
            _write_snapshots(table, history, batch)


def advance_snapshots(table: Table, facts: DataFrame) -> list[date]:
    """Write the missing snapshots up to the latest order date, and return their dates.

    Gaps after the first stored day count as missing, so a run that was interrupted between two
    partitions is completed. An empty table starts at the latest order date.
    """
    history = _FactHistory(facts)
    if not history.dates:
        return []
    latest = history.dates[-1]
    stored = set(_get_completed_days(table))
    # A partition without a marker was emptied or written by another job, so check it for rows.
    if unmarked := table.partitions() - {None, *map(date.isoformat, stored)}:
        stored.update(
            map(date.fromisoformat, table.partitions_of(table.read(unmarked)))
        )
    missing = sorted(set(date_range(min(stored, default=latest), latest)) - stored)
    if missing:
        _write_snapshots(table, history, missing)
    return missing


def snapshot_control_totals(snapshot_df: DataFrame) -> DataFrame:
    """Aggregate customer counts and measures by day, segment and value band to reconcile a backfill."""
    return snapshot_df.groupBy("dt", "rfm_segment", "clv_band").agg(
        row_count().alias("customers"),
        F.sum("orders_to_date").alias("orders_to_date"),
        total("ltv_to_date").alias("ltv_to_date"),
        F.sum("orders_30d").alias("orders_30d"),
        total("revenue_30d").alias("revenue_30d"),
        F.sum("orders_90d").alias("orders_90d"),
        total("revenue_90d").alias("revenue_90d"),
        avg("days_since_last_order").alias("avg_days_since_last_order"),
    )
