"""Market basket analysis of menu items. A basket is the set of named items in one order."""

from __future__ import annotations

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, col, size, sort_array

from tillhouse.functions.columns import safe_divide, row_count
from tillhouse.marts.menu import select_named_item_lines
from tillhouse.operators.cooccurrence import (
    items_with_min_count,
    count_cooccurrences,
    to_baskets,
)
from tillhouse.operators.joins import lookup
from tillhouse.sources.scratch import materialise

MIN_BASKETS = 5


def _order_baskets(lines: DataFrame, min_baskets: int) -> DataFrame:
    """Build baskets, dropping items too rare to reach ``min_baskets``, such as names with notes."""
    order_items = select_named_item_lines(lines, "order_id")
    frequent_items = items_with_min_count(order_items, min_baskets)
    return materialise(
        to_baskets(order_items, "order_id", frequent_items).select("items")
    )


def item_pair_affinity(lines: DataFrame, min_baskets: int = MIN_BASKETS) -> DataFrame:
    """Compute confidence and lift for item pairs found in at least ``min_baskets`` baskets."""
    baskets = _order_baskets(lines, min_baskets)
    counts = materialise(
        count_cooccurrences(baskets).filter(col("baskets") >= min_baskets)
    )
    item_counts = counts.filter("item_a = item_b").select("item_a", "baskets")
    pairs = counts.filter("item_a < item_b")
    for side in "ab":
        pairs = lookup(
            pairs, item_counts.toDF(f"item_{side}", f"with_{side}"), [f"item_{side}"]
        )
    support_b = safe_divide("with_b", baskets.agg(row_count()).scalar())
    return pairs.select(
        "item_a",
        "item_b",
        "baskets",
        safe_divide("baskets", "with_a").alias("confidence_a_to_b"),
        safe_divide("baskets", "with_b").alias("confidence_b_to_a"),
        safe_divide(safe_divide("baskets", "with_a"), support_b).alias("lift"),
    )


def frequent_item_sets(
    lines: DataFrame, min_baskets: int = MIN_BASKETS, support_denominator: int = 2000
) -> DataFrame:
    """Find item sets with count >= ``min_baskets`` and support >= ``1 / support_denominator``.

    Uses parallel FP-growth, which avoids enumerating the subsets of large baskets.
    """
    baskets = _order_baskets(lines, min_baskets)
    basket_count = max(baskets.count(), 1)
    min_count = max(min_baskets, math.ceil(basket_count / support_denominator))
    # FP-growth rounds minSupport up to a basket count; subtract 0.5 to absorb floating-point error.
    fp_growth = FPGrowth(
        itemsCol="items", minSupport=min((min_count - 0.5) / basket_count, 1.0)
    )
    return (
        fp_growth.fit(baskets)
        .freqItemsets.filter(col("freq") >= min_count)
        .select(
            array_join(sort_array("items"), " + ").alias("item_set"),
            size("items").alias("set_size"),
            col("freq").alias("baskets"),
            (col("freq") / basket_count).alias("support"),
        )
    )
