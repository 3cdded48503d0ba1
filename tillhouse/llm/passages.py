"""Partition a corpus into bounded-size shards so that identical windows are co-located.

A window is a fixed number of consecutive bytes or words. Searching every shard for every document
would be quadratic in the corpus size, so windows are partitioned by content instead:

1. A window's anchor (minimizer) is the minimum hash of its n-grams. Identical windows have the same
   anchor and adjacent windows usually do too, so one small row represents a whole run of windows.
2. Windows with a unique anchor can't be duplicates, so their text is never indexed.
3. Every other anchor is assigned to a bucket: one of the text segments that contain it. A copied
   passage maps to a single bucket, so its runs are merged and it is shuffled once, as a whole.
4. Each bucket's passages go to one shard, where a full-text index finds the duplicates.
5. A bucket too large for one shard is salted across several. Each shard emits its local duplicates
   and its unresolved spans, and that much smaller remainder is repartitioned with longer n-grams.

Hashes are only used for routing. Duplicates are always determined by comparing the text itself.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count_distinct,
    count_if,
    expr,
    floor,
    inline,
    least,
    length,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from tillhouse.llm import arrays
from tillhouse.llm.arrays import TextSpans
from tillhouse.llm.documents import DOCUMENT_KEY, checkpoint_to_parquet, texts
from tillhouse.llm.hashing import SpanHasher
from tillhouse.operators.joins import lookup, bloom_prefilter

SPANS_TYPE = "array<struct<start: int, end: int>>"

# A chunk is a whole document, or a span that an earlier iteration left unresolved.
_CHUNK_KEY = (*DOCUMENT_KEY, "offset", "size")
_RUNS_SCHEMA = "doc_id long, version int, offset int, size int, start int, end int, anchor long, hits int"
_MATCHES_SCHEMA = "doc_id long, version int, start int, end int, unsettled binary"

# Length of the segments used as buckets, and of the longest passages, in the first iteration.
_BUCKET_BYTES = 1 << 14
# Each iteration shrinks the buckets, and the part of a window outside its n-gram, by this factor.
_REFINEMENT = 8
# Windows per block when computing anchors, and the approximate maximum number of windows per run.
_BLOCK_WINDOWS, _RUN_WINDOWS = 1 << 15, 1 << 12
# Size cap (about 40 MB) for the broadcast Bloom filter that drops unrouted documents pre-shuffle.
_BLOOM_FILTER_WORDS = 1 << 20


class Matcher(Protocol):
    """Defines a window type and the index used to find duplicate windows within a shard."""

    window: int
    shard_bytes: int
    within_documents: bool

    def units(self, data: np.ndarray, bounds: np.ndarray) -> TextSpans:
        """Split the text into the units (bytes or words) that make up windows."""

    def symbols(
        self, data: np.ndarray, units: TextSpans, hasher: SpanHasher
    ) -> np.ndarray:
        """Encode each unit as an unsigned integer; equal units get the same value."""

    def search(
        self, passages: pa.RecordBatch, window_counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return two masks over the ``window_counts`` windows of each passage: whether a window is
        a duplicate, and whether it still needs to be compared against other shards."""


def repeated_spans(docs: DataFrame, matcher: Matcher) -> DataFrame:
    """Return ``(doc_id, version, spans)`` for documents that contain duplicate windows.

    The spans are the maximal ranges of UTF-8 bytes covered by those windows, as sorted half-open
    intervals from ``start`` to ``end``.
    """
    if matcher.window < 1:
        raise ValueError("A window needs at least one unit")
    chunks = texts(docs).select(
        *DOCUMENT_KEY, lit(0).alias("offset"), col("text").cast("binary").alias("data")
    )
    duplicate_dfs: list[DataFrame] = []
    while not duplicate_dfs or not chunks.isEmpty():
        shards = _deal(
            chunks.withColumn("size", length("data")), matcher, len(duplicate_dfs)
        )
        matches = checkpoint_to_parquet(
            shards.mapInArrow(partial(_search_shards, matcher), _MATCHES_SCHEMA),
            "repeats",
        )
        duplicate_dfs.append(matches.filter("unsettled IS NULL").drop("unsettled"))
        chunks = matches.filter("unsettled IS NOT NULL").select(
            *DOCUMENT_KEY, col("start").alias("offset"), col("unsettled").alias("data")
        )
    spans = _merge_overlaps(reduce(DataFrame.union, duplicate_dfs), DOCUMENT_KEY)
    sorted_spans = sort_array(collect_list(struct("start", "end")))
    return spans.groupBy(*DOCUMENT_KEY).agg(sorted_spans.alias("spans"))


def spans_or_empty() -> Column:
    """Return the ``spans`` column with nulls replaced by an empty array."""
    return coalesce("spans", array().cast(SPANS_TYPE))


def _deal(pieces: DataFrame, matcher: Matcher, deal: int) -> DataFrame:
    """Partition and sort candidate passages by ``shard``; ``split`` marks a salted bucket.

    ``deal`` is the zero-based iteration number.
    """
    refinement = _REFINEMENT**deal
    gram = matcher.window - 2 * matcher.window // 3 // refinement
    runs = checkpoint_to_parquet(
        pieces.mapInArrow(partial(_anchor_runs, matcher, gram), _RUNS_SCHEMA), "anchors"
    )
    runs = runs.withColumn(
        "stretch", floor(col("start") / max(_BUCKET_BYTES // refinement, 1))
    )
    is_shared = (
        F.sum("hits") > 1
        if matcher.within_documents
        else F.min("doc_id") < F.max("doc_id")
    )
    anchor_buckets = (
        runs.groupBy("anchor")
        .agg(
            F.min(xxhash64("doc_id", "stretch")).alias("home"),
            is_shared.alias("shared"),
        )
        .filter("shared")
        .drop("shared")
    )
    bucketed_runs = lookup(runs, anchor_buckets, ["anchor"], "inner")
    routes = checkpoint_to_parquet(
        _merge_overlaps(bucketed_runs, (*_CHUNK_KEY, "stretch", "home")), "routes"
    )
    filter_words = min(routes.count() // 8 + 1, _BLOOM_FILTER_WORDS)
    pieces = bloom_prefilter(pieces, routes, DOCUMENT_KEY, filter_words)
    salt = (
        xxhash64("doc_id", "start") if matcher.within_documents else xxhash64("doc_id")
    )
    routes = _salt_routes(
        routes.withColumn("salt", salt), matcher.shard_bytes, 2 ** (deal + 2)
    )
    routes_by_chunk = routes.groupBy(*_CHUNK_KEY).agg(
        collect_list(struct("start", "end", "shard", "split")).alias("routes")
    )
    passage = expr("substring(data, start - offset + 1, end - start)")
    return (
        lookup(pieces, routes_by_chunk.hint("merge"), _CHUNK_KEY, "inner")
        .select(*DOCUMENT_KEY, "offset", "data", inline("routes"))
        .select(*DOCUMENT_KEY, "start", "shard", "split", passage.alias("data"))
        .distinct()
        .repartition("shard")
        .sortWithinPartitions("shard")
    )


def _salt_routes(
    routes: DataFrame, shard_bytes: int, min_salts_per_shard: int
) -> DataFrame:
    """Salt each bucket across as many shards as its size requires.

    The shard count is capped so that a shard averages about ``min_salts_per_shard`` salts or more.
    That value grows each iteration, so the loop terminates even if one window exceeds a shard.
    """
    shards_by_size = ceil(F.sum(col("end") - col("start")) / shard_bytes)
    shards_by_salts = ceil(count_distinct("salt") / min_salts_per_shard)
    skewed_buckets = (
        routes.groupBy("home")
        .agg(least(shards_by_size, shards_by_salts).alias("parts"))
        .filter("parts > 1")
    )
    return lookup(routes, skewed_buckets, ["home"]).withColumns(
        {
            "shard": xxhash64("home", pmod("salt", "parts")),
            "split": col("parts").isNotNull(),
        }
    )


def _merge_overlaps(spans: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Merge overlapping or adjacent spans per key. Each key must belong to a single document."""
    window_spec = Window.partitionBy(*keys).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("opens", col("start") > prev_max_end)
        .withColumn("island", count_if("opens").over(window_spec))
        .groupBy(*keys, "island")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .drop("island")
    )


def _anchor_runs(
    matcher: Matcher, gram: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one row per run of windows with the same anchor; ``hits`` counts its occurrences."""
    hasher, window_size = SpanHasher(), matcher.window
    for chunks in arrays.rebatch_by_size(batches, "data"):
        data, bounds = arrays.flatten_bytes(chunks["data"])
        units = matcher.units(data, bounds)
        if len(units.starts) < window_size:
            continue
        change_points, anchors = _find_anchors(
            matcher.symbols(data, units, hasher), window_size, gram, hasher
        )
        window_stops = np.maximum(units.bounds[1:] - window_size + 1, units.bounds[:-1])
        split_points = np.unique(
            np.concatenate([change_points, units.bounds, window_stops])
        )
        rows = np.searchsorted(units.bounds, split_points[:-1], "right") - 1
        in_bounds = split_points[:-1] < window_stops[rows]
        rows, first, last = (
            rows[in_bounds],
            split_points[:-1][in_bounds],
            split_points[1:][in_bounds] - 1,
        )
        anchors = anchors[np.searchsorted(change_points, first, "right") - 1]
        run_starts = np.flatnonzero(
            arrays.run_start_mask(rows, anchors, first // _RUN_WINDOWS)
        )
        hits = np.diff(run_starts, append=len(rows))
        rows, first, last = (
            rows[run_starts],
            first[run_starts],
            last[run_starts + hits - 1],
        )
        byte_shift = (chunks["offset"].to_numpy() - bounds[:-1])[rows]
        yield pa.record_batch(
            {name: chunks[name].take(rows) for name in _CHUNK_KEY}
            | {
                "start": (units.starts[first] + byte_shift).astype(np.int32),
                "end": (units.ends[last + window_size - 1] + byte_shift).astype(
                    np.int32
                ),
                "anchor": anchors[run_starts].view(np.int64),
                "hits": hits.astype(np.int32),
            }
        )


def _find_anchors(
    symbols: np.ndarray, window_size: int, gram: int, hasher: SpanHasher
) -> tuple[np.ndarray, np.ndarray]:
    """Return the window indices where the leftmost minimum n-gram changes, and its hash at each."""
    position_mask = np.uint64(2 ** (_BLOCK_WINDOWS + window_size).bit_length() - 1)
    block_results = []
    for block_start in range(0, len(symbols) - window_size + 1, _BLOCK_WINDOWS):
        hashes = hasher.load(
            symbols[block_start : block_start + _BLOCK_WINDOWS + window_size - 1]
        ).grams(gram)
        minimizers = (hashes & ~position_mask) | np.arange(len(hashes), dtype=np.uint64)
        covered = 1
        while step := min(covered, window_size - gram + 1 - covered):
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            covered += step
        change_points = np.flatnonzero(arrays.run_start_mask(minimizers))
        positions = (minimizers[change_points] & position_mask).astype(np.int64)
        block_results.append(
            (block_start + change_points, block_start + positions, hashes[positions])
        )
    change_points, positions, anchors = map(
        np.concatenate, zip(*block_results, strict=True)
    )
    is_new_position = arrays.run_start_mask(positions)
    return change_points[is_new_position], anchors[is_new_position]


def _search_shards(
    matcher: Matcher, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each shard's duplicate spans, followed by its unresolved spans with their text."""

    def get_passage_sizes(passages: pa.RecordBatch) -> np.ndarray:
        return arrays.value_lengths(passages["data"])

    for passages in arrays.rebatch_by_key(
        batches, "shard", get_passage_sizes, matcher.shard_bytes
    ):
        units = matcher.units(*arrays.flatten_bytes(passages["data"]))
        window_counts = np.diff(units.bounds) - matcher.window + 1
        is_duplicate, is_unresolved = matcher.search(passages, window_counts)
        is_unresolved &= np.repeat(
            passages["split"].to_numpy(zero_copy_only=False), window_counts
        )
        yield _build_match_spans(
            passages, units, matcher.window, is_duplicate, with_text=False
        )
        yield _build_match_spans(
            passages, units, matcher.window, is_unresolved, with_text=True
        )


def _build_match_spans(
    passages: pa.RecordBatch,
    units: TextSpans,
    window_size: int,
    window_mask: np.ndarray,
    *,
    with_text: bool,
) -> pa.RecordBatch:
    """Return one byte span per run of consecutive windows selected by ``window_mask``."""
    data, bounds = arrays.flatten_bytes(passages["data"])
    window_offsets = arrays.sizes_to_offsets(np.diff(units.bounds) - window_size + 1)
    split_points = np.union1d(
        np.flatnonzero(arrays.run_start_mask(window_mask)), window_offsets
    )
    is_selected = window_mask[split_points[:-1]]
    first = split_points[:-1][is_selected]
    last = split_points[1:][is_selected] - 1
    rows = np.searchsorted(window_offsets, first, "right") - 1
    unit_shift = units.bounds[rows] - window_offsets[rows]
    starts = units.starts[first + unit_shift]
    ends = units.ends[last + unit_shift + window_size - 1]
    byte_shift = (passages["start"].to_numpy() - bounds[:-1])[rows]
    span_texts = [
        data[start:end].tobytes() if with_text else None
        for start, end in zip(starts, ends, strict=True)
    ]
    return pa.record_batch(
        {name: passages[name].take(rows) for name in DOCUMENT_KEY}
        | {
            "start": (starts + byte_shift).astype(np.int32),
            "end": (ends + byte_shift).astype(np.int32),
            "unsettled": pa.array(span_texts, pa.binary()),
        }
    )
