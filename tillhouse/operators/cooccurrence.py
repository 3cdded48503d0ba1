"""Basket construction and item co-occurrence counts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, sort_array

from tillhouse.functions.columns import row_count
from tillhouse.operators.joins import lookup


def to_baskets(
    memberships: DataFrame, basket_key: str, allowed_items: DataFrame
) -> DataFrame:
    """Collect the distinct allowed ``item`` values per ``basket_key`` as a sorted ``items`` array.

    Keys with no allowed items get an empty basket. Basket size is bounded by ``allowed_items``
    regardless of a key's row count, and items are deduplicated before the shuffle.
    """
    item_lookup = allowed_items.select("item", col("item").alias("_listed"))
    return (
        lookup(memberships, item_lookup, ["item"])
        .groupBy(basket_key)
        .agg(sort_array(collect_set("_listed")).alias("items"))
    )


def count_cooccurrences(baskets: DataFrame) -> DataFrame:
    """Count the baskets containing each item pair, as ``(item_a, item_b, baskets)``.

    Pairs satisfy ``item_a <= item_b``; an item paired with itself gives its own basket count. For
    the basket-by-item matrix ``B``, this is the upper triangle of ``B.T @ B``. Each task processes
    its baskets one item at a time and emits partial counts, so baskets are never exploded into
    one row per pair.
    """

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            encoded = batch.column(0).flatten().dictionary_encode()
            if len(encoded) == 0:
                continue
            sizes = batch.column(0).value_lengths().to_numpy()
            item_ids = encoded.indices.to_numpy()
            basket_end = np.repeat(np.cumsum(sizes), sizes)
            offsets_by_item = np.split(
                np.argsort(item_ids, kind="stable"),
                np.cumsum(np.bincount(item_ids))[:-1],
            )
            a_ids, b_ids, counts = [], [], []
            for item_id, offsets in enumerate(offsets_by_item):
                # Baskets are sorted, so each item pairs with itself and the items after it.
                lengths = basket_end[offsets] - offsets
                pair_offsets = np.repeat(
                    offsets - np.cumsum(lengths) + lengths, lengths
                ) + np.arange(lengths.sum())
                paired_ids, pair_counts = np.unique(
                    item_ids[pair_offsets], return_counts=True
                )
                a_ids.append(np.full(len(paired_ids), item_id))
                b_ids.append(paired_ids)
                counts.append(pair_counts)
            yield pa.record_batch(
                {
                    "item_a": encoded.dictionary.take(np.concatenate(a_ids)),
                    "item_b": encoded.dictionary.take(np.concatenate(b_ids)),
                    "baskets": np.concatenate(counts),
                }
            )

    return (
        baskets.select("items")
        .mapInArrow(count_pairs, "item_a string, item_b string, baskets long")
        .groupBy("item_a", "item_b")
        .agg(F.sum("baskets").alias("baskets"))
    )


def items_with_min_count(memberships: DataFrame, min_count: int) -> DataFrame:
    """Return items with at least ``min_count`` rows. No other item can be in that many baskets."""
    counts = memberships.groupBy("item").agg(row_count().alias("_rows"))
    return counts.filter(col("_rows") >= min_count).select("item")
