"""Exact order statistics of groups too large to sort in one task.

Values are assigned to log-scale buckets about 6% wide. Row counts per bucket give each bucket's
offset, so values only need sorting within their own bucket, and equal values are counted rather
than sorted. The full range of finite doubles maps to fewer than 23,000 buckets.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    date_add,
    date_sub,
    explode,
    floor,
    inline,
    lead,
    lit,
    log1p,
    sequence,
    signum,
    struct,
    when,
)

from tillhouse.functions.columns import any_of, ceil_div, row_count
from tillhouse.sources.scratch import materialise

BUCKETS_PER_E_FOLD = 16

Position = Callable[[Column], Column]


def percentile_position(percent: int) -> Position:
    """Return a function mapping group size to the nearest-rank position for ``percent``."""
    return lambda group_size: ceil_div(group_size * percent, 100)


def _with_bucket(df: DataFrame, value_col: str) -> DataFrame:
    value = col(value_col).cast("double")
    magnitude = floor(log1p(F.abs(value)) * BUCKETS_PER_E_FOLD)
    return df.withColumn("_bucket", (signum(value) * magnitude).cast("int"))


def _bucket_offsets(
    bucketed: DataFrame, keys: Sequence[str], count_expr: Column
) -> DataFrame:
    group_window = Window.partitionBy(*keys)
    return (
        bucketed.groupBy(*keys, "_bucket")
        .agg(count_expr.alias("_rows"))
        .withColumn(
            "_offset",
            F.sum("_rows").over(group_window.orderBy("_bucket")) - col("_rows"),
        )
        .withColumn("group_size", F.sum("_rows").over(group_window))
    )


def _last_position(keys: Sequence[str], value_col: str) -> Column:
    bucket_window = Window.partitionBy(*keys, "_bucket").orderBy(value_col)
    return col("_offset") + F.sum("copies").over(bucket_window)


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    positions: Mapping[str, Position],
) -> DataFrame:
    """Return each group's values at the named 1-based positions in ascending order.

    ``df`` is scanned twice but never fully shuffled; keys and values must not be null. One row per
    group and position is broadcast, so this suits a few large groups, such as dates or flags.
    """
    bucketed = _with_bucket(df.select(*keys, value_col), value_col)
    target_buckets = _filter_target_buckets(
        _bucket_offsets(bucketed, keys, row_count()), positions
    )
    counts = (
        bucketed.join(broadcast(target_buckets), [*keys, "_bucket"])
        .groupBy(*keys, "_bucket", "_offset", "group_size", value_col)
        .agg(row_count().alias("copies"))
    )
    return _select_values_at_positions(counts, keys, value_col, positions)


def daily_exact_quantiles(
    spans: DataFrame,
    keys: Sequence[str],
    value_col: str,
    positions: Mapping[str, Position],
) -> DataFrame:
    """Compute :func:`exact_quantiles` per ``dt`` over ``valid_from`` to ``valid_through`` spans.

    Counts change only at span boundaries, so the spans are never exploded into daily rows.
    """
    value_counts = materialise(
        _with_bucket(_running_counts(spans, [*keys, value_col], lit(1)), value_col)
    )
    histogram = _running_counts(value_counts, [*keys, "_bucket"], col("copies"))
    histogram = histogram.withColumn(
        "dt", explode(sequence("valid_from", "valid_through"))
    )
    target_buckets = _filter_target_buckets(
        _bucket_offsets(histogram, ["dt", *keys], F.sum("copies")), positions
    )
    counts = value_counts.join(broadcast(target_buckets), [*keys, "_bucket"]).filter(
        col("dt").between(col("valid_from"), col("valid_through"))
    )
    return _select_values_at_positions(counts, ["dt", *keys], value_col, positions)


def _running_counts(spans: DataFrame, keys: Sequence[str], weight: Column) -> DataFrame:
    """Return date ranges per key where ``copies``, the total weight, is constant and positive."""
    start_event = struct(col("valid_from").alias("day"), weight.alias("change"))
    end_event = struct(
        date_add("valid_through", 1).alias("day"), (-weight).alias("change")
    )
    day_window = Window.partitionBy(*keys).orderBy("day")
    return (
        spans.select(*keys, inline(array(start_event, end_event)))
        .groupBy(*keys, "day")
        .agg(F.sum("change").alias("change"))
        .filter("change != 0")
        .select(
            *keys,
            col("day").alias("valid_from"),
            date_sub(lead("day").over(day_window), 1).alias("valid_through"),
            F.sum("change").over(day_window).alias("copies"),
        )
        .filter("copies > 0")
    )


def _filter_target_buckets(
    offsets: DataFrame, positions: Mapping[str, Position]
) -> DataFrame:
    """Keep the buckets that contain at least one requested position."""
    first = col("_offset") + 1
    last = col("_offset") + col("_rows")
    target_positions = (position(col("group_size")) for position in positions.values())
    return offsets.filter(
        any_of(position.between(first, last) for position in target_positions)
    )


def _select_values_at_positions(
    counts: DataFrame,
    keys: Sequence[str],
    value_col: str,
    positions: Mapping[str, Position],
) -> DataFrame:
    """Select the value at each position, using the per-bucket value counts in ``copies``."""

    def value_at(position: Position) -> Column:
        return F.min(
            when(col("last_position") >= position(col("group_size")), col(value_col))
        )

    return (
        counts.withColumn("last_position", _last_position(keys, value_col))
        .groupBy(*keys)
        .agg(*(value_at(position).alias(name) for name, position in positions.items()))
    )


def value_rank_ranges(counts: DataFrame, value_col: str) -> DataFrame:
    """Compute each distinct value's global position in ascending order, counting duplicates.

    ``counts`` has one row per non-null value with its frequency in ``copies``, and is read twice.
    Adds ``last_position``, the cumulative count through the value, and ``group_size``, the total.
    """
    bucketed = _with_bucket(counts, value_col)
    offsets = _bucket_offsets(bucketed, [], F.sum("copies"))
    return bucketed.join(broadcast(offsets), "_bucket").select(
        *counts.columns,
        _last_position([], value_col).alias("last_position"),
        "group_size",
    )
