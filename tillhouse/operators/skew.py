"""Detect and isolate hot keys whose groups are too large for one task."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_repeat,
    broadcast,
    col,
    desc,
    explode,
    least,
    lit,
    sequence,
    when,
)

from tillhouse.functions.columns import row_count
from tillhouse.operators.joins import lookup
from tillhouse.sources.literals import create_local_df

HOT_KEY_THRESHOLD = 100_000

# Caps the number of broadcast keys. Any group outside the largest 10,000 has under 0.01% of the
# rows and is treated as a regular group.
MAX_HOT_GROUPS = 10_000

# Expected number of sampled rows for a group at the hot key threshold.
SAMPLED_HOT_ROWS = 100


class SkewSplit(NamedTuple):
    """All input rows, split into regular and hot groups. No group has rows in both."""

    ordinary: DataFrame
    hot: DataFrame
    hot_rows: int


def split_hot_groups(
    rows: DataFrame, keys: Sequence[str], above: int = HOT_KEY_THRESHOLD
) -> SkewSplit:
    """Count rows per key and split groups with more than ``above`` rows from the rest.

    Regular groups can then use the cheapest plan, and only hot groups incur skew handling costs.
    """
    group_sizes = (
        rows.groupBy(*keys).agg(row_count().alias("_rows")).filter(col("_rows") > above)
    )
    hot_groups = group_sizes.orderBy(desc("_rows")).limit(MAX_HOT_GROUPS).collect()
    if not hot_groups:
        return SkewSplit(rows, rows.limit(0), 0)
    hot_keys = broadcast(
        create_local_df(rows.sparkSession, hot_groups, group_sizes.schema).drop("_rows")
    )
    return SkewSplit(
        lookup(rows, hot_keys, keys, "left_anti", match_nulls=True),
        lookup(rows, hot_keys, keys, "left_semi", match_nulls=True),
        sum(group["_rows"] for group in hot_groups),
    )


def hot_key_predicate(
    rows: DataFrame, key_col: str, above: int = HOT_KEY_THRESHOLD
) -> Column | None:
    """Return a predicate for keys with more than about ``above`` rows, or None if there are none.

    Counts are estimated from a sample, which is accurate enough to choose each row's plan.
    """
    fraction = min(SAMPLED_HOT_ROWS / above, 1.0)
    sample_counts = (
        rows.select(key_col).sample(fraction, seed=0).groupBy(key_col).count()
    )
    hot_groups = sample_counts.filter(col("count") > above * fraction).orderBy(
        desc("count")
    )
    hot_keys = [row[0] for row in hot_groups.limit(MAX_HOT_GROUPS).collect()]
    if not hot_keys:
        return None
    return when(col(key_col).isNull(), None in hot_keys).otherwise(
        col(key_col).isin([key for key in hot_keys if key is not None])
    )


def count_copies(rows: DataFrame) -> DataFrame:
    """Return the distinct rows with their occurrence counts in ``copies``."""
    return rows.groupBy(*rows.columns).agg(row_count().alias("copies"))


def repeated(rows: DataFrame, block: int = HOT_KEY_THRESHOLD) -> DataFrame:
    """Invert :func:`count_copies`, spreading a row's copies over tasks in chunks of ``block``."""
    block_offsets = explode(sequence(lit(0), col("copies") - 1, lit(block)))
    copies_in_block = least(col("copies") - col("_made"), lit(block)).cast("int")
    return (
        rows.withColumn("_made", block_offsets)
        .repartition(
            rows.sparkSession.sparkContext.defaultParallelism, *rows.columns, "_made"
        )
        .withColumn("_made", explode(array_repeat(lit(0), copies_in_block)))
        .drop("copies", "_made")
    )
