"""Customer snapshots: lifetime and trailing measures per customer and day, with RFM scores.

Measures are computed from *activity*: rows of ``(customer_id, order_date, orders, revenue)``. It
comes from the order facts, or from a stored snapshot plus recent facts. Activity is always
aggregated before the shuffle, so even a shared account with a third of all orders causes no skew.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import date, timedelta
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    date_add,
    date_from_unix_date,
    date_sub,
    datediff,
    explode,
    expr,
    greatest,
    inline,
    lead,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    struct,
    unix_date,
    when,
    xxhash64,
)

from tillhouse.functions.columns import floor_div, all_not_null, safe_divide, sum_where
from tillhouse.functions.dates import date_literal
from tillhouse.functions.money import to_cents, total, total_or_zero, total_where
from tillhouse.operators.quantiles import (
    daily_exact_quantiles,
    percentile_position,
    exact_quantiles,
)
from tillhouse.schemas import FCT_CUSTOMER_DAY, INT, build_schema
from tillhouse.sources.literals import create_local_df
from tillhouse.sources.scratch import materialise

TRAILING_DAYS = (30, 90)
LOOKBACK_DAYS = 30

SCORED_MEASURES = ("days_since_last_order", "orders_to_date", "ltv_to_date")
SCORE_PERCENTS = (20, 40, 60, 80)
MEDIUM_VALUE_PERCENT, HIGH_VALUE_PERCENT = 50, 80
CUT_PERCENTS = sorted({*SCORE_PERCENTS, MEDIUM_VALUE_PERCENT, HIGH_VALUE_PERCENT})
_CUT_POSITIONS = {
    f"p{percent}": percentile_position(percent) for percent in CUT_PERCENTS
}

# Approximate cap on the daily rows a task generates from spans, all within one date block.
DAILY_ROWS_PER_TASK = 2_000_000
DAYS_PER_BLOCK = 16

# Maps each horizon's length in days to its order count and revenue columns; None means lifetime.
_HORIZONS = {
    None: ("orders_to_date", "ltv_to_date"),
    **{days: (f"orders_{days}d", f"revenue_{days}d") for days in TRAILING_DAYS},
}


def customer_orders(facts: DataFrame) -> DataFrame:
    """Return the fact rows that have a customer and a date. Each counts as one order."""
    return facts.filter(all_not_null("customer_id", "order_date"))


def order_date_range(facts: DataFrame) -> tuple[date, date] | tuple[None, None]:
    """Return the earliest and latest customer order dates."""
    return tuple(
        customer_orders(facts).agg(F.min("order_date"), F.max("order_date")).first()
    )


def reporting_dates(facts: DataFrame, lookback_days: int = LOOKBACK_DAYS) -> list[date]:
    """Return the snapshot dates the views need: the comparison date, then the latest order date."""
    _, latest = order_date_range(facts)
    return [latest - timedelta(days=lookback_days), latest] if latest else []


def customer_activity(facts: DataFrame) -> DataFrame:
    """Return the full order history of all customers as activity rows."""
    return customer_orders(facts).select(
        "customer_id",
        "order_date",
        lit(1).alias("orders"),
        col("revenue_net").alias("revenue"),
    )


def carried_activity(snapshot: DataFrame, day: date, facts: DataFrame) -> DataFrame:
    """Build activity for snapshots after ``day`` from its snapshot and a 90-day fact lookback.

    Anything older is collapsed to one row per customer. The measures match a full recompute as
    long as no fact up to ``day`` has changed since the snapshot and amounts are whole cents.
    """
    horizon = max(TRAILING_DAYS)
    recent_orders, recent_revenue = _HORIZONS[horizon]
    older_activity = snapshot.select(
        "customer_id",
        date_sub("dt", greatest("days_since_last_order", lit(horizon))).alias(
            "order_date"
        ),
        (col("orders_to_date") - col(recent_orders)).alias("orders"),
        (col("ltv_to_date") - col(recent_revenue)).alias("revenue"),
    ).filter("orders > 0")
    recent_activity = customer_activity(facts).filter(
        col("order_date") > day - timedelta(days=horizon)
    )
    return older_activity.unionByName(recent_activity)


def measures_on_dates(
    history: DataFrame, dates: Sequence[date], **extras: Column
) -> DataFrame:
    """Compute the measures for a few dates in a single aggregation of the activity.

    ``extras`` are additional aggregates of each customer's activity through the last date.
    """

    def state_as_of(day: date | None) -> Column:
        age_days = datediff(date_literal(day), "order_date")
        fields = [
            date_literal(day).alias("dt"),
            F.max(when(age_days >= 0, col("order_date"))).alias("last_order_date"),
        ]
        for days, (orders_col, revenue_col) in _HORIZONS.items():
            in_horizon = age_days.between(0, days - 1) if days else age_days >= 0
            fields.append(sum_where(in_horizon, "orders").cast("int").alias(orders_col))
            fields.append(
                to_cents(total_where(in_horizon, "revenue")).alias(revenue_col)
            )
        return struct(*fields)

    states = array(*map(state_as_of, sorted(set(dates)) or [None]))
    return (
        history.filter(col("order_date") <= date_literal(max(dates, default=None)))
        .groupBy("customer_id")
        .agg(
            states.alias("states"),
            *(value.alias(name) for name, value in extras.items()),
        )
        .select("customer_id", *extras, inline("states"))
        .filter("orders_to_date > 0")
        .transform(_as_measures, *extras)
    )


def measure_spans(
    history: DataFrame, first: date, last: date, trailing: bool = True
) -> DataFrame:
    """Compute measures from ``first`` to ``last``, one row per customer and validity span.

    A customer's totals change only when an order enters or leaves a horizon. Accumulating these
    deltas scales with the number of orders rather than customers times days. If ``trailing`` is
    false, only an order starts a span, and the 30-day and 90-day measures are null.
    """
    delta_offsets = (0, *TRAILING_DAYS) if trailing else (0,)
    lookback_start = date_sub(date_literal(first), max(delta_offsets))
    daily_activity = history.groupBy(
        "customer_id", greatest("order_date", lookback_start).alias("day")
    ).agg(
        F.sum("orders").alias("orders"),
        total_or_zero("revenue").alias("revenue"),
        F.max("order_date").alias("last_order_date"),
    )

    def build_delta(offset_days: int) -> Column:
        effective_date = greatest(date_add("day", offset_days), date_literal(first))
        fields = [effective_date.alias("valid_from")]
        for days, (orders_col, revenue_col) in _HORIZONS.items():
            sign = 1 if offset_days == 0 else -int(offset_days == days)
            fields.append((col("orders") * sign).alias(orders_col))
            fields.append((col("revenue") * sign).alias(revenue_col))
        return struct(*fields)

    # The default window frame includes all of a day's deltas, so only the day's last row is needed.
    window = Window.partitionBy("customer_id").orderBy("valid_from")
    running_totals = []
    for days, (orders_col, revenue_col) in _HORIZONS.items():
        if trailing or days is None:
            count = F.sum(orders_col).over(window)
            amount = to_cents(total(revenue_col, window))
        else:
            count = amount = lit(None)
        running_totals += [
            count.cast("int").alias(orders_col),
            amount.cast("double").alias(revenue_col),
        ]
    span_end = date_sub(lead("valid_from").over(window), 1)
    deltas = inline(array(*map(build_delta, delta_offsets)))
    return (
        daily_activity.filter(col("day") <= date_literal(last))
        .select("customer_id", "last_order_date", deltas)
        .filter(col("valid_from") <= date_literal(last))
        .select(
            "customer_id",
            "valid_from",
            coalesce(span_end, date_literal(last)).alias("valid_through"),
            F.max("last_order_date").over(window).alias("last_order_date"),
            *running_totals,
        )
        .filter("valid_from <= valid_through")
    )


def _repartition_by_date_block(
    spans: DataFrame, first: date, last: date, by_customer: bool
) -> DataFrame:
    """Split spans at date block boundaries and repartition so each task has part of one block.

    A task's daily rows can then be written to a few files without another shuffle. Sorting clusters
    customers with similar totals, which improves compression. With ``by_customer``, all dates form
    one block, so no span is split and each customer's rows stay in one partition.
    """
    block_days = (last - first).days + 1 if by_customer else DAYS_PER_BLOCK

    def block_index(day: str) -> Column:
        return floor_div(datediff(day, date_literal(first)), block_days).cast("int")

    blocks = explode(sequence(block_index("valid_from"), block_index("valid_through")))
    block_start = date_add(date_literal(first), col("block") * block_days)
    split_spans = spans.withColumn("block", blocks).withColumns(
        {
            "valid_from": greatest("valid_from", block_start),
            "valid_through": least(
                "valid_through", date_add(block_start, block_days - 1)
            ),
        }
    )
    daily_row_count = F.sum(datediff("valid_through", "valid_from") + 1)
    block_sizes = dict(
        sorted(
            split_spans.groupBy("block").agg(daily_row_count).collect(), reverse=True
        )
    )
    if not block_sizes:
        return spans
    spark = spans.sparkSession
    rows_per_core = sum(block_sizes.values()) / spark.sparkContext.defaultParallelism
    rows_per_task = min(
        max(rows_per_core, DAILY_ROWS_PER_TASK / 10), DAILY_ROWS_PER_TASK
    )
    task_counts = [math.ceil(size / rows_per_task) for size in block_sizes.values()]
    if by_customer:
        return spans.repartition(sum(task_counts), "customer_id")
    task_ranges = list(
        zip(
            block_sizes,
            accumulate(task_counts[:-1], initial=0),
            task_counts,
            strict=True,
        )
    )
    task_ranges = create_local_df(
        spark, task_ranges, build_schema(block=INT, first_task=INT, tasks=INT)
    )
    partition_id = col("first_task") + pmod(xxhash64("customer_id"), "tasks").cast(
        "int"
    )
    active_flags = (col(_HORIZONS[horizon][0]) > 0 for horizon in TRAILING_DAYS)
    return (
        split_spans.join(broadcast(task_ranges), "block")
        .select(*spans.columns, partition_id.alias("task"))
        .repartitionById(sum(task_counts), "task")
        .sortWithinPartitions("orders_to_date", *active_flags, "ltv_to_date")
        .drop("task")
    )


def daily_measures(spans: DataFrame) -> DataFrame:
    """Explode spans into one row per customer and day."""
    days = explode(sequence(unix_date("valid_from"), unix_date("valid_through")))
    return _as_measures(
        spans.withColumn("dt", days).withColumn("dt", date_from_unix_date("dt"))
    )


def _as_measures(states: DataFrame, *extras: str) -> DataFrame:
    return states.select(
        "customer_id",
        "orders_to_date",
        "ltv_to_date",
        safe_divide("ltv_to_date", "orders_to_date").alias("aov_to_date"),
        *(name for days in TRAILING_DAYS for name in _HORIZONS[days]),
        datediff("dt", "last_order_date").alias("days_since_last_order"),
        "dt",
        *extras,
    )


def cut_points(measures: DataFrame) -> DataFrame:
    """Compute each scored measure's exact percentiles per ``dt``, as ``<measure>_p<n>`` columns."""
    return _pivot_cut_points(
        exact_quantiles(
            _unpivot_measures(measures, "dt"),
            ["dt", "measure"],
            "value",
            _CUT_POSITIONS,
        )
    )


def span_cut_points(spans: DataFrame, last: date) -> DataFrame:
    """Compute :func:`cut_points` for every day in the spans, which must end by ``last``.

    Recency grows equally for all customers, so it is ranked as of ``last`` and then shifted back.
    """
    recency_col = "days_since_last_order"
    spans_with_recency = spans.withColumn(
        recency_col, datediff(date_literal(last), "last_order_date")
    )
    values = _unpivot_measures(spans_with_recency, "valid_from", "valid_through")
    offset_days = datediff(date_literal(last), "dt")
    return _pivot_cut_points(
        daily_exact_quantiles(values, ["measure"], "value", _CUT_POSITIONS)
    ).withColumns(
        {
            f"{recency_col}_{cut}": col(f"{recency_col}_{cut}") - offset_days
            for cut in _CUT_POSITIONS
        }
    )


def _unpivot_measures(measures: DataFrame, *keep: str) -> DataFrame:
    values = array(*(col(name).cast("double") for name in SCORED_MEASURES))
    return measures.select(*keep, posexplode(values).alias("measure", "value"))


def _pivot_cut_points(percentiles: DataFrame) -> DataFrame:
    return percentiles.groupBy("dt").agg(
        *(
            F.max(when(col("measure") == index, col(cut))).alias(f"{name}_{cut}")
            for index, name in enumerate(SCORED_MEASURES)
            for cut in _CUT_POSITIONS
        )
    )


def _score(measure: str) -> Column:
    comparisons = (
        col(measure) > col(f"{measure}_p{percent}") for percent in SCORE_PERCENTS
    )
    return sum((is_above.cast("int") for is_above in comparisons), lit(1))


# RFM segments and their score conditions, in order of precedence.
SEGMENT_RULES = {
    "Champions": "r >= 4 AND f >= 4 AND m >= 4",
    "Loyal": "r >= 3 AND f >= 4",
    "New": "r >= 4 AND f <= 2",
    "At Risk": "r <= 2 AND f >= 3",
    "Lost": "r <= 2 AND f <= 2",
    "Potential": "true",
}


def with_scores(measures: DataFrame, percentiles: DataFrame) -> DataFrame:
    """Add recency, frequency and monetary scores from 1 to 5, the RFM segment and the CLV band.

    Scores compare customers within each ``dt``, and equal values share a score.
    """
    ltv = col("ltv_to_date")
    band = (
        when(ltv > col(f"ltv_to_date_p{HIGH_VALUE_PERCENT}"), "High")
        .when(ltv > col(f"ltv_to_date_p{MEDIUM_VALUE_PERCENT}"), "Medium")
        .otherwise("Low")
    )
    segment = coalesce(
        *(when(expr(rule), name) for name, rule in SEGMENT_RULES.items())
    )
    scores = {
        "r": 6 - _score("days_since_last_order"),
        "f": _score("orders_to_date"),
        "m": _score("ltv_to_date"),
    }
    # Safe to broadcast: the cut points have one row per snapshot date.
    return (
        measures.join(broadcast(percentiles), "dt")
        .withColumns(scores)
        .withColumns({"rfm_segment": segment, "clv_band": band})
        .select(*FCT_CUSTOMER_DAY.names)
    )


def uses_block_partitioning(dates: Sequence[date]) -> bool:
    """Return whether :func:`snapshots_on` partitions by date block for this number of dates."""
    return len(set(dates)) > 3


def snapshots_on(
    history: DataFrame,
    dates: Sequence[date],
    *,
    trailing: bool = True,
    by_customer: bool = False,
) -> DataFrame:
    """Build scored snapshots for any set of dates, choosing a strategy by the number of dates.

    Two options reduce shuffling when :func:`uses_block_partitioning` is true. If ``trailing`` is
    false, the 30-day and 90-day measures, which no score depends on, are null. With
    ``by_customer``, the output is partitioned for grouping by customer rather than writing by date.
    """
    dates = sorted(set(dates))
    if not uses_block_partitioning(dates):
        measures = materialise(measures_on_dates(history, dates))
        return with_scores(measures, cut_points(measures))
    spans = materialise(measure_spans(history, dates[0], dates[-1], trailing))
    measures = daily_measures(
        _repartition_by_date_block(spans, dates[0], dates[-1], by_customer)
    )
    if len(dates) <= (dates[-1] - dates[0]).days:
        measures = measures.filter(col("dt").isin(dates))
    return with_scores(measures, span_cut_points(spans, dates[-1]))
