"""Row numbers, ranks and lag values within groups of any size.

A window sorts each group in one task, so oversized groups are first range-partitioned into
consecutive blocks. The window runs per block, and the results are then adjusted with the block's
row offset and the previous block's last value. Regular-sized groups take a single shuffle as usual.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lag,
    lit,
    max_by,
    monotonically_increasing_id,
    rank,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from tillhouse.functions.columns import ColumnOrName, column, row_count, zero_if_null
from tillhouse.operators.joins import lookup
from tillhouse.operators.skew import HOT_KEY_THRESHOLD, split_hot_groups
from tillhouse.sources.scratch import materialise

# One row per block is broadcast, so the block count is capped. Past the cap, blocks get larger.
MAX_BLOCKS = 50_000


def with_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    previous: str,
    rows_per_block: int = HOT_KEY_THRESHOLD,
) -> DataFrame:
    """Add the 1-based row number per group as ``position`` and the lag value as ``previous``.

    ``order_by`` is ascending with nulls first. Ties are broken arbitrarily.
    """
    return _number_rows(
        df, keys, order_by, column(previous), rows_per_block, split_ties=True
    )


def with_rank(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    output_col: str,
    rows_per_block: int = HOT_KEY_THRESHOLD,
) -> DataFrame:
    """Add the rank as ``output_col``: 1 plus the number of strictly earlier rows in the group."""
    ranked = _number_rows(df, keys, order_by, lit(0), rows_per_block, split_ties=False)
    return ranked.withColumn(output_col, col("position").cast("int")).drop(
        "position", "previous"
    )


def _number_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    lag_col: Column,
    rows_per_block: int,
    *,
    split_ties: bool,
) -> DataFrame:
    def apply_window(input_df: DataFrame, *partition_cols: str) -> DataFrame:
        window = Window.partitionBy(*partition_cols).orderBy(*order_by)
        position = (row_number() if split_ties else rank()).over(window).cast("long")
        return input_df.withColumns(
            {"position": position, "previous": lag(lag_col).over(window)}
        )

    regular_df, hot_df, hot_row_count = split_hot_groups(df, keys, rows_per_block)
    if not hot_row_count:
        return apply_window(df, *keys)
    num_blocks = min(math.ceil(hot_row_count / rows_per_block), MAX_BLOCKS)
    hot_df = _assign_range_blocks(
        hot_df, [*keys, *order_by], num_blocks, split_ties=split_ties
    )

    block_window = Window.partitionBy(*keys).orderBy("_block")
    block_offsets = (
        hot_df.groupBy(*keys, "_block")
        .agg(
            row_count().alias("_rows"),
            max_by(lag_col, struct(*order_by)).alias("_last"),
        )
        .select(
            *keys,
            "_block",
            (F.sum("_rows").over(block_window) - col("_rows")).alias("_before"),
            lag("_last").over(block_window).alias("_handed"),
        )
    )
    numbered = apply_window(
        regular_df.withColumn("_block", lit(0)).unionByName(hot_df), *keys, "_block"
    )
    is_block_start = col("position") == 1
    return lookup(
        numbered, broadcast(block_offsets), [*keys, "_block"], match_nulls=True
    ).select(
        *df.columns,
        (col("position") + zero_if_null("_before")).alias("position"),
        when(is_block_start, col("_handed"))
        .otherwise(col("previous"))
        .alias("previous"),
    )


def _assign_range_blocks(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    num_blocks: int,
    *,
    split_ties: bool,
) -> DataFrame:
    """Add ``_block``, non-decreasing in ``order_by``. Materialised as range bounds are sampled."""
    if split_ties:
        # Sort first so that the generated ids are deterministic across task retries.
        df = df.sortWithinPartitions(*df.columns)
        df = df.withColumn("_copy", monotonically_increasing_id())
        order_by = [*order_by, "_copy"]
    partitioned = df.repartitionByRange(num_blocks, *order_by)
    return materialise(
        partitioned.withColumn("_block", spark_partition_id()).drop("_copy")
    )
