"""Incremental SCD Type 2 history of each customer's segment and value band.

Validity periods are partitioned by end month, with open periods in the null partition. Each run
extends the open periods, so it computes only the new days and rewrites only the affected months.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta
from itertools import batched

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bit_count,
    bit_or,
    bitwise_not,
    call_function,
    coalesce,
    col,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    getbit,
    last,
    lit,
    sequence,
    shiftleft,
    struct,
    when,
)

from tillhouse.functions.columns import floor_div, all_not_null, zero_if_null
from tillhouse.functions.dates import date_literal, date_range, trunc_to_month
from tillhouse.functions.money import to_cents, total_or_zero
from tillhouse.operators import snapshots
from tillhouse.operators.joins import union_all
from tillhouse.schemas import DATE, DOUBLE, LONG, STRING, build_schema
from tillhouse.sources.lakehouse import Lakehouse
from tillhouse.sources.tables import Table

PERIODS = build_schema(
    customer_id=STRING,
    valid_from=DATE,
    valid_to=DATE,
    rfm_segment=STRING,
    clv_band=STRING,
    orders=LONG,
    revenue_net=DOUBLE,
)
_STATE_COLUMNS = ("rfm_segment", "clv_band")

# Number of days packed into one bitmask; must not exceed 62.
_DAYS_PER_BITMASK = 48


def segment_history_table(lakehouse: Lakehouse) -> Table:
    """Return the table of :data:`PERIODS`, each with unrounded ``revenue`` and last day ``dt``."""
    schema = build_schema(PERIODS, revenue=DOUBLE, dt=DATE, ended_in=DATE)
    return lakehouse.table("gold/customer_segment_history", schema, "ended_in")


def extend_segment_history(
    table: Table,
    facts: DataFrame,
    end_date: date | None = None,
    days_per_step: int = 1_000,
) -> None:
    """Extend the history through ``end_date``, which defaults to the latest order date.

    An order is attributed to the customer's state on the previous day, i.e. the state in effect
    when it was placed. Days that are already stored are not restated.
    """
    table.recover()
    earliest, latest = snapshots.order_date_range(facts)
    if latest is None:
        return
    watermark = table.read([None]).agg(F.max("dt")).first()[0]
    start_date = watermark + timedelta(days=1) if watermark else earliest
    for days in batched(
        date_range(start_date, min(end_date or latest, latest)), days_per_step
    ):
        _add_days(table, snapshots.customer_activity(facts), days)


def _add_days(table: Table, activity: DataFrame, days: Sequence[date]) -> None:
    daily_states = snapshots.snapshots_on(
        activity, days, trailing=False, by_customer=True
    )
    state_runs = _compute_state_runs(daily_states, days[0])
    order_totals = (
        activity.filter(col("order_date").between(days[0], days[-1]))
        .groupBy("customer_id", date_sub("order_date", 1).alias("dt"))
        .agg(F.sum("orders").alias("orders"), total_or_zero("revenue").alias("revenue"))
    )

    def merge_periods(existing: DataFrame) -> DataFrame:
        events = union_all(
            [existing.filter(~all_not_null("valid_to")), state_runs, order_totals]
        )
        return existing.filter(all_not_null("valid_to")).unionByName(
            _build_periods(events, days[-1])
        )

    table.rewrite(
        {None, *(day.replace(day=1).isoformat() for day in days)}, merge_periods
    )


def _compute_state_runs(daily_states: DataFrame, start_date: date) -> DataFrame:
    """Collapse consecutive days in the same state into runs from ``valid_from`` through ``dt``.

    The days in each state are aggregated into bitmasks before the shuffle, so daily rows are
    neither shuffled nor sorted. Runs are also split at bitmask boundaries.
    """
    day_offset = datediff("dt", date_literal(start_date))
    bit_index = col("place")
    day_bit = call_function(
        "shiftleft", lit(1).cast("long"), day_offset % _DAYS_PER_BITMASK
    )
    run_starts = col("days").bitwiseAND(bitwise_not(shiftleft("days", 1)))
    shifted_mask = call_function("shiftright", col("days"), bit_index)
    run_length = bit_count(shifted_mask.bitwiseAND(bitwise_not(shifted_mask + 1)))
    valid_from = date_add(
        date_literal(start_date), col("word") * _DAYS_PER_BITMASK + bit_index
    )
    mask_index = floor_div(day_offset, _DAYS_PER_BITMASK).cast("int").alias("word")
    return (
        daily_states.groupBy("customer_id", *_STATE_COLUMNS, mask_index)
        .agg(bit_or(day_bit).alias("days"))
        .withColumn("place", explode(sequence(lit(0), lit(_DAYS_PER_BITMASK - 1))))
        .filter(getbit(run_starts, bit_index) == 1)
        .withColumns(
            {"valid_from": valid_from, "dt": date_add(valid_from, run_length - 1)}
        )
        .select("customer_id", *_STATE_COLUMNS, "valid_from", "dt")
    )


def _build_periods(events: DataFrame, end_date: date) -> DataFrame:
    """Merge each customer's open period, state runs and daily totals (at most two rows per day)."""
    event_date = coalesce("valid_from", "dt")
    window = Window.partitionBy("customer_id").orderBy(
        "begins", asc_nulls_last("valid_from")
    )
    state = when(all_not_null("valid_from"), struct(*_STATE_COLUMNS))
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    is_new_period = state.isNotNull() & ~state.eqNullSafe(
        last(state, ignorenulls=True).over(preceding)
    )
    return (
        events.withColumn("begins", event_date)
        .withColumn("opens", is_new_period)
        .withColumn("period", count_if("opens").over(window))
        .filter("period > 0")
        .groupBy("customer_id", "period")
        .agg(
            *(F.min(name).alias(name) for name in ("valid_from", *_STATE_COLUMNS)),
            F.max("dt").alias("dt"),
            zero_if_null(F.sum("orders")).alias("orders"),
            total_or_zero("revenue").alias("revenue"),
        )
        .withColumn(
            "valid_to", when(col("dt") < date_literal(end_date), date_add("dt", 1))
        )
        .withColumns(
            {"revenue_net": to_cents("revenue"), "ended_in": trunc_to_month("valid_to")}
        )
        .drop("period")
    )
