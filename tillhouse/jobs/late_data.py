"""Incremental loads that upsert late, re-sent and amended orders without affecting other rows.

Each load materialises its changes first, then scans the history with a Bloom filter on their keys.
Shuffle size therefore scales with the delivery rather than with the history.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, last_day, lit, when

from tillhouse.functions.columns import any_of, all_not_null
from tillhouse.functions.dates import trunc_to_month, utc_date
from tillhouse.functions.parsing import parse_timestamp
from tillhouse.marts.sales import location_monthly_sales
from tillhouse.operators.facts import ORDER_GRAIN, order_facts
from tillhouse.operators.joins import (
    JoinKey,
    distinct_semi_join,
    lookup,
    bloom_semi_join,
    union_all,
    bloom_anti_join,
)
from tillhouse.operators.silver import current_items, current_options
from tillhouse.schemas import (
    DATE,
    DOUBLE,
    FCT_ORDER,
    INT,
    LINE_KEY,
    LONG,
    STRING,
    conform_to_schema,
    build_schema,
)
from tillhouse.sources.scratch import materialise, staged
from tillhouse.sources.tables import PartitionValue, Table

MERGED_FACTS = build_schema(FCT_ORDER, merge_action=STRING)
MONTHLY_SALES = build_schema(
    restaurant_id=STRING, month=DATE, revenue_net=DOUBLE, orders=LONG, aov=DOUBLE
)
_STALE_MONTHS = build_schema(month=DATE, part=INT)


def current_order_facts(items: DataFrame, options: DataFrame) -> DataFrame:
    """Build order facts from raw rows, using only the latest delivery of each line and option."""
    return order_facts(current_items(items), current_options(options), sized_by=items)


def merge_items(table: Table, delivery: DataFrame) -> None:
    """Upsert complete ingest days of raw lines into the table of current lines.

    Days can be merged in any order or batch, or replayed: older deliveries never replace newer ones.
    """
    table.recover()
    if not table.partitions():
        table.replace_partitions(current_items(delivery))
        return
    with staged(table.spark, current_items(delivery)) as incoming_df:
        _merge_current_lines(table, incoming_df)


def _merge_current_lines(table: Table, incoming_df: DataFrame) -> None:
    # Lines missing either ID are never superseded; only replaying their own ingest day replaces them.
    merge_key = [*LINE_KEY, when(~all_not_null(*LINE_KEY), col("ingest_dt"))]
    matched_df = materialise(
        distinct_semi_join(
            table.read().select(*LINE_KEY, "ingest_dt", "dt"), incoming_df, merge_key
        )
    )
    latest_ingest_days = matched_df.groupBy(*LINE_KEY).agg(
        F.max("ingest_dt").alias("stored_day")
    )
    upserts_df = lookup(incoming_df, latest_ingest_days, LINE_KEY).filter(
        col("stored_day").isNull() | (col("stored_day") <= col("ingest_dt"))
    )
    table.upsert(upserts_df, merge_key, also_in=table.partitions_of(matched_df))


@dataclass(frozen=True)
class AffectedOrders:
    """Orders affected by a load, with all their raw rows and current and previous partition dates.

    Rows with a null order ID are aggregated by date, so each date's rows are treated as one order.
    """

    keys: DataFrame
    lines: DataFrame
    options: DataFrame
    line_dates: set[PartitionValue]
    option_days: set[PartitionValue]

    def replace_in(
        self, table: Table, df: DataFrame, also_in: Iterable[PartitionValue] = ()
    ) -> None:
        """Replace the table's existing rows for these orders with ``df``."""

        def replace_orders(existing_df: DataFrame) -> DataFrame:
            return bloom_anti_join(existing_df, self.keys, _order_key()).union(
                df.select(existing_df.columns)
            )

        table.rewrite(self.line_dates | set(also_in), replace_orders)


def _order_key() -> JoinKey:
    return ["order_id", when(~all_not_null("order_id"), col("dt"))]


def _with_partition_date(
    items: DataFrame, options: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Add ``dt`` (order date for lines, ingest day for options) and ``is_line`` to raw rows."""
    order_date = utc_date(parse_timestamp("creation_time_utc"))
    return (
        items.withColumns({"dt": order_date, "is_line": lit(True)}),
        options.withColumns({"dt": col("ingest_dt"), "is_line": lit(False)}),
    )


def touched_orders(
    items: DataFrame,
    options: DataFrame,
    new_days: Sequence[date],
    replaced_dfs: tuple[DataFrame, DataFrame] | None = None,
) -> AffectedOrders:
    """Find orders with rows ingested on ``new_days`` or in ``replaced_dfs`` (raw lines and options).

    Historical keys are scanned with a Bloom filter, so orders of any age are found while shuffling
    only their own rows. Full rows are read only for ingest days that contain a match.
    """
    history_dfs = _with_partition_date(items, options)
    removed_dfs = _with_partition_date(*replaced_dfs) if replaced_dfs else ()
    id_col, fallback_key = _order_key()

    def union_order_keys(dfs: Iterable[DataFrame]) -> DataFrame:
        return union_all(
            [df.select(id_col, fallback_key.alias("dt"), "ingest_dt") for df in dfs]
        )

    new_dfs = (df.filter(col("ingest_dt").isin(*new_days)) for df in history_dfs)
    keys = materialise(
        union_order_keys([*new_dfs, *removed_dfs]).drop("ingest_dt").distinct()
    )
    affected_days = (
        distinct_semi_join(union_order_keys(history_dfs), keys, _order_key())
        .select("ingest_dt")
        .distinct()
    )
    in_affected_days = col("ingest_dt").isin(
        [row.ingest_dt for row in affected_days.collect()]
    )
    affected_dfs = [
        materialise(bloom_semi_join(df.filter(in_affected_days), keys, _order_key()))
        for df in history_dfs
    ]
    partitions = union_all(
        [
            df.selectExpr("is_line", "string(dt) AS dt")
            for df in (*affected_dfs, *removed_dfs)
        ]
    )
    partitions = partitions.distinct().collect()
    return AffectedOrders(
        keys,
        *(df.drop("dt", "is_line") for df in affected_dfs),
        line_dates={partition.dt for partition in partitions if partition.is_line},
        option_days={partition.dt for partition in partitions if not partition.is_line},
    )


def recompute_days(
    table: Table, items: DataFrame, options: DataFrame, new_days: Sequence[date]
) -> None:
    """Incrementally update a fact table for ``new_days``, given the full raw history.

    Affected orders are rebuilt from all their deliveries. Only their current and previous date
    partitions are rewritten, and a partition with no remaining rows is cleared.
    """
    orders = touched_orders(items, options, new_days)
    orders.replace_in(table, current_order_facts(orders.lines, orders.options))


def upsert_orders(target: Table, source: DataFrame, quarantine: Table) -> None:
    """Upsert order facts into a fact table, replacing all rows of each matched order.

    In a :data:`MERGED_FACTS` table, ``merge_action`` is ``inserted`` for orders added by a merge and
    ``updated`` for replaced orders from the initial load; replaying a merge does not change it.
    Rows with a null order ID can't be matched and are written to ``quarantine``.
    """
    target.recover()
    with staged(target.spark, source) as staged_df:
        _merge_orders(target, staged_df, quarantine)


def _merge_orders(
    target: Table,
    source: DataFrame,
    quarantine: Table,
    stale_months: Table | None = None,
) -> None:
    """Upsert orders with one history lookup, first recording affected months in ``stale_months``."""
    quarantine.upsert(source.filter(~all_not_null("order_id")), ORDER_GRAIN)
    orders = source.filter(all_not_null("order_id"))
    date_cols = ["dt"] if stale_months is None else ["dt", "order_date"]
    existing_df = conform_to_schema(target.read(), MERGED_FACTS).select(
        "order_id", *date_cols, "merge_action"
    )
    matched_df = materialise(distinct_semi_join(existing_df, orders, ["order_id"]))
    affected_dates = (
        orders.select(date_cols).union(matched_df.select(date_cols)).distinct()
    )
    if stale_months is not None:
        affected_dates = materialise(affected_dates)
        months = affected_dates.select(
            trunc_to_month("order_date").alias("month"), lit(1).alias("part")
        )
        stale_months.append(months.distinct())
    upserts_df = (
        _with_merge_action(orders, matched_df)
        if "merge_action" in target.schema.names
        else orders
    )
    partitions = target.partitions_of(affected_dates)
    target.upsert(
        upserts_df, ["order_id"], partitions=partitions, stored_keys=matched_df
    )


def _with_merge_action(orders: DataFrame, matched_df: DataFrame) -> DataFrame:
    initial_load_flags = matched_df.groupBy("order_id").agg(
        bool_or(~col("merge_action").eqNullSafe("inserted")).alias("original")
    )
    action = when(col("original"), "updated").otherwise("inserted")
    return lookup(orders, initial_load_flags, ["order_id"]).withColumn(
        "merge_action", action
    )


def upsert_with_monthly_sales(
    target: Table, source: DataFrame, quarantine: Table, summary: Table
) -> None:
    """Upsert as in :func:`upsert_orders` and incrementally refresh a :data:`MONTHLY_SALES` table.

    Affected months are recorded before the merge, while the previous order dates are still
    available, and re-aggregated from the stored facts afterwards. The pending months are cleared
    last, so the next run can recover from an interruption at any point.
    """
    stale_months = Table(
        summary.spark, f"{summary.path}/_pending/months", _STALE_MONTHS, "part"
    )
    target.recover()
    with staged(target.spark, source) as staged_df:
        _merge_orders(target, staged_df, quarantine, stale_months)
    months = summary.partitions_of(stale_months.read())
    facts = target.read().filter(any_of(map(_in_month, months)))
    summary.replace_partitions(location_monthly_sales(facts), also_clear=months)
    stale_months.overwrite(stale_months.read([]))


def _in_month(month: PartitionValue) -> Column:
    """Build a range predicate directly on ``order_date`` so scans can skip other months' files."""
    if month is None:
        return col("order_date").isNull()
    month_start = lit(month).cast("date")
    return col("order_date").between(month_start, last_day(month_start))
