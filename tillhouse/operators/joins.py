"""Many-to-one joins that tolerate skewed join keys.

Adaptive query execution (AQE) splits a skewed join partition only if both sides read directly from
a shuffle. A side that was just aggregated by the join key doesn't: it keeps its partitioning, and
the hot key's rows end up in one task. These helpers join with null-safe equality, which forces a
shuffle on each side, so AQE can split skewed partitions or broadcast the small side based on
runtime statistics.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftrightunsigned,
    xxhash64,
)

from tillhouse.functions.columns import ColumnOrName, column, all_not_null

JoinKey = Sequence[ColumnOrName]

# Caps the size of a broadcast Bloom filter. The false positive rate is 1% at 20 million keys and
# 40% at 100 million.
BLOOM_FILTER_WORDS = 1 << 22


def _key_names(on: JoinKey) -> list[str]:
    return [f"_key_{index}" for index in range(len(on))]


def _select_with_join_keys(rows: DataFrame, on: JoinKey, *values: str) -> DataFrame:
    keys = (
        column(key).alias(name) for key, name in zip(on, _key_names(on), strict=True)
    )
    return rows.select(*keys, *values)


def _join_on_keys(
    rows: DataFrame, keyed_df: DataFrame, on: JoinKey, how: str
) -> DataFrame:
    key_names = _key_names(on)
    conditions = (
        column(key).eqNullSafe(col(name))
        for key, name in zip(on, key_names, strict=True)
    )
    return rows.join(keyed_df, reduce(and_, conditions), how).drop(*key_names)


def lookup(
    rows: DataFrame,
    values: DataFrame,
    on: Sequence[str],
    how: str = "left",
    *,
    match_nulls: bool = False,
) -> DataFrame:
    """Join the non-key columns of ``values``, which must have one row per key, onto ``rows``."""
    if not match_nulls:
        values = values.filter(all_not_null(*on))
    value_cols = [name for name in values.columns if name not in on]
    return _join_on_keys(rows, _select_with_join_keys(values, on, *value_cols), on, how)


def matching(rows: DataFrame, others: DataFrame, on: JoinKey) -> DataFrame:
    """Return rows whose key is in ``others`` (null-safe semi join). Keys may be expressions."""
    return _join_on_keys(
        rows, _select_with_join_keys(others, on).distinct(), on, "left_semi"
    )


def _apply_bloom_filter(
    rows: DataFrame,
    build_side: DataFrame,
    on: JoinKey,
    how: str,
    num_words: int = BLOOM_FILTER_WORDS,
) -> DataFrame:
    """Test each row's key against a Bloom filter of ``build_side`` without shuffling ``rows``.

    Each key sets four bits of one 64-bit word. Only non-zero words are stored and broadcast.
    """
    key_hash = xxhash64(*on)

    def bit_mask(shift: int) -> Column:
        bit_index = shiftrightunsigned(key_hash, shift).cast("int")
        return call_function("shiftleft", lit(1).cast("long"), bit_index)

    word_index = pmod(key_hash, lit(num_words))
    mask = (
        bit_mask(40)
        .bitwiseOR(bit_mask(46))
        .bitwiseOR(bit_mask(52))
        .bitwiseOR(bit_mask(58))
    )
    bloom_filter = build_side.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    might_contain = (word_index == col("_word")) & (
        col("_bits").bitwiseAND(mask) == mask
    )
    return rows.join(broadcast(bloom_filter), might_contain, how)


def bloom_prefilter(
    rows: DataFrame,
    build_side: DataFrame,
    on: JoinKey,
    num_words: int = BLOOM_FILTER_WORDS,
) -> DataFrame:
    """Return all :func:`matching` rows plus false positives, which are rare up to about five keys
    per filter word. Key types must match exactly on both sides."""
    return _apply_bloom_filter(rows, build_side, on, "left_semi", num_words)


def bloom_semi_join(rows: DataFrame, build_side: DataFrame, on: JoinKey) -> DataFrame:
    """Semi join a large table with few matches, shuffling only rows that pass a Bloom filter."""
    return matching(bloom_prefilter(rows, build_side, on), build_side, on)


def distinct_semi_join(
    rows: DataFrame, build_side: DataFrame, on: JoinKey
) -> DataFrame:
    """Return the distinct rows of :func:`bloom_semi_join`, for narrow projections of large tables.

    A hot key's duplicates compress too well for AQE to detect the skew, so they are dropped first.
    """
    return matching(bloom_prefilter(rows, build_side, on).distinct(), build_side, on)


def bloom_anti_join(rows: DataFrame, build_side: DataFrame, on: JoinKey) -> DataFrame:
    """Return the complement of :func:`bloom_semi_join`. Scans ``rows`` twice so that definite
    non-matches, including those with hot or null keys, bypass the exact join."""
    false_positives = not_matching(
        bloom_prefilter(rows, build_side, on), build_side, on
    )
    return _apply_bloom_filter(rows, build_side, on, "left_anti").unionByName(
        false_positives
    )


def not_matching(rows: DataFrame, others: DataFrame, on: JoinKey) -> DataFrame:
    """Return rows whose key is not in ``others``; the complement of :func:`matching`."""
    return _join_on_keys(
        rows, _select_with_join_keys(others, on).distinct(), on, "left_anti"
    )


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
