"""Split hot segment keys, which are shared by a large number of distinct lines.

Comparing the lines under a key is quadratic in their count, and templated text and large clusters
of near-duplicates make that count unbounded. Two kinds of subkey preserve every similar pair:

- segment keys computed after stripping the prefix and suffix common to all of the key's lines,
  which separate lines generated from one template;
- hashes of the characters in one alphabet partition, which separate near-duplicates wherever they
  differ.

Each hot key uses the cheaper kind, and splitting repeats as long as it at least halves the cost.
"""

from __future__ import annotations

from functools import partial
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, expr, length, reverse, struct, when

from tillhouse.llm import arrays, edit_distance
from tillhouse.llm.documents import (
    Columns,
    checkpoint_to_parquet,
    with_computed_columns,
)
from tillhouse.llm.edit_distance import EditTolerance
from tillhouse.llm.hashing import SpanHasher
from tillhouse.operators.joins import distinct_semi_join, lookup, union_all

_MEMBER_COLUMNS = ("key", "digest", "indexed", "size")
_UNSPLIT = -1


def split_hot_keys(
    members: DataFrame, lines: DataFrame, edits: int, threshold: int
) -> DataFrame:
    """Split keys shared by more than ``threshold`` lines, and add each key's ``size``.

    ``members`` has columns ``key``, ``digest`` and ``indexed``. ``lines`` has ``digest`` and
    ``line``, and is read only if there is a hot key.
    """
    members = checkpoint_to_parquet(_with_key_sizes(members), "segments")
    finalized = []
    level = 0
    while not (hot_members := members.filter(col("size") > threshold)).isEmpty():
        lines = checkpoint_to_parquet(
            distinct_semi_join(lines, hot_members, ["digest"]), "lines"
        )
        subkeys = _generate_subkeys(hot_members.join(lines, "digest"), edits, level)
        subkeys = checkpoint_to_parquet(
            _with_key_sizes(checkpoint_to_parquet(subkeys, "segments")), "segments"
        )
        best_splits = checkpoint_to_parquet(
            _choose_cheapest_split(hot_members, subkeys), "segments"
        )
        unsplit_keys = best_splits.filter(col("kind") == _UNSPLIT).selectExpr(
            "parent AS key"
        )
        finalized.append(members.filter(col("size") <= threshold))
        finalized.append(lookup(hot_members, unsplit_keys, ["key"], "left_semi"))
        members = lookup(subkeys, best_splits, ["parent", "kind"], "left_semi").select(
            *_MEMBER_COLUMNS
        )
        level += 1
    return union_all([*finalized, members]).filter("size > 1")


def _with_key_sizes(members: DataFrame) -> DataFrame:
    """Add each key's row count as ``size``. Probe-only keys produce no pairs, so they get 1."""
    size = when(F.max("indexed"), count("*")).otherwise(1).alias("size")
    return lookup(members, members.groupBy("key").agg(size), ["key"], "inner")


def _choose_cheapest_split(hot_members: DataFrame, subkeys: DataFrame) -> DataFrame:
    """Pick the cheapest ``kind`` per ``parent``. Each line costs its key's size in comparisons."""
    baseline = hot_members.selectExpr(
        "key AS parent", f"{_UNSPLIT} AS kind", "size / 2 AS size"
    )
    return (
        baseline.union(subkeys.select("parent", "kind", "size"))
        .groupBy("parent", "kind")
        .agg(F.sum("size").alias("work"))
        .groupBy("parent")
        .agg(F.min(struct("work", "kind"))["kind"].alias("kind"))
    )


def _generate_subkeys(members: DataFrame, edits: int, level: int) -> DataFrame:
    """Return ``(parent, kind, key, digest, indexed)`` rows for both kinds of subkey."""
    # The common prefix of the lexicographic min and max is the common prefix of the whole group.
    extremes = [
        agg_fn(text) for text in ("line", reverse("line")) for agg_fn in (F.min, F.max)
    ]
    key_stats = members.groupBy("key").agg(
        array(*extremes).alias("extremes"), F.min(length("line")).alias("shortest")
    )
    key_stats = with_computed_columns(
        key_stats, _common_affix_lengths, "head int, tail int", col("extremes")
    )
    affixes = key_stats.selectExpr(
        "key", "head", "least(tail, shortest - head) AS tail"
    )
    stripped_line = expr("substring(line, head + 1, length(line) - head - tail)")
    schema = "by_segment array<long>, by_alphabet array<long>"
    members = lookup(members, affixes, ["key"], "inner")
    return (
        with_computed_columns(
            members,
            partial(_hash_subkeys, edits, level, SpanHasher()),
            schema,
            stripped_line,
        )
        .selectExpr("*", "posexplode(array(by_segment, by_alphabet)) AS (kind, keys)")
        .selectExpr(
            "key AS parent",
            "kind",
            "explode(array_distinct(keys))",
            "digest",
            "indexed",
        )
        .selectExpr(
            "parent", "kind", "xxhash64(parent, kind, col) AS key", "digest", "indexed"
        )
    )


def _common_affix_lengths(extremes: pa.Array) -> Columns:
    rows = [arrays.as_bytes(row.values) for row in extremes]
    rows = [[text.decode(errors="replace") for text in row] for row in rows]
    return [[len(commonprefix(row[i : i + 2])) for row in rows] for i in (0, 2)]


def _hash_subkeys(
    edits: int, level: int, hasher: SpanHasher, rests: pa.Array
) -> Columns:
    text, offsets = arrays.flatten_code_points(rests)
    rows, keys, _ = edit_distance.segment_keys(
        text, offsets, EditTolerance(edits), hasher
    )
    key_offsets = arrays.sizes_to_offsets(np.bincount(rows, minlength=len(rests)))
    by_alphabet = edit_distance.alphabet_keys(text, offsets, edits, level, hasher)
    return pa.ListArray.from_arrays(key_offsets, keys[np.argsort(rows)]), list(
        by_alphabet
    )
