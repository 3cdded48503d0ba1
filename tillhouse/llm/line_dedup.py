"""Remove lines that are exact duplicates of an earlier line, or near-duplicates by edit distance.

1. Deduplicate exact matches by a 128-bit digest, keeping the first occurrence.
2. Emit blocking keys for each line's segments and probes, without the line text. Keep only the keys
   shared by distinct lines.
3. Fetch the few lines with shared keys and compare them within each key. Hot keys are split by
   finer keys, or otherwise into tiles of bounded size. Tasks emit only the lines that match an
   earlier line, never the matching pairs.
4. Rewrite each document, keeping the first occurrences that have no earlier match.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_join,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    explode,
    greatest,
    inline,
    least,
    lit,
    ltrim,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tillhouse.llm import arrays, edit_distance
from tillhouse.llm.crowded_keys import split_hot_keys
from tillhouse.llm.documents import (
    DOCUMENT_KEY,
    annotate,
    checkpoint_to_parquet,
    texts,
    text_or_empty,
)
from tillhouse.llm.edit_distance import MAX_EDITS, EditTolerance
from tillhouse.llm.hashing import SpanHasher

# Lines are ordered by these columns.
_LINE_POSITION_KEY = (*DOCUMENT_KEY, "line_no")
_WHITESPACE = " \t\r\x0b\x0c"

# A key shared by this many distinct lines in one chunk is hot, and its rows are salted.
_CHUNK_HOT_KEY_THRESHOLD = 3
# Up to this many parts, tiling replicates a line no more often than finer keys would.
_HOT_BUCKET_PARTS = 4
_TILE_BYTES, _PAIRS_AT_ONCE = 1 << 22, 1 << 18


def remove_duplicate_lines(
    docs: DataFrame,
    max_edits: int = 2,
    chars_per_edit: int = 10,
    tile_lines: int = 2048,
) -> DataFrame:
    """Remove exact and near-duplicates of earlier lines from each ``text``.

    Lines are split on line feeds and ordered by ``doc_id``, then by position. Two lines are
    near-duplicates if they differ by at most one edit per ``chars_per_edit`` characters of the
    shorter line, capped at ``max_edits``. Matching runs against the original input, so a line is
    removed even if its earlier match is also removed. ``tile_lines`` limits the work per task and
    doesn't affect the result.

    Replaces ``text`` and adds ``n_lines``, ``n_removed`` and ``n_similar``, the number of removed
    lines that are not exact duplicates.

    Blank lines are always kept. A null text stays null and, like an empty text, has zero lines. A
    document whose lines are all removed is kept with an empty text. Long lines are compared without
    truncation. Duplicate rows count as one document, and texts with the same ID are ordered by
    checksum. Rows with a null ID are dropped, other columns are preserved unless an output column
    has the same name, and empty input returns no rows.
    """
    if not 0 <= max_edits <= MAX_EDITS or chars_per_edit < 2:
        raise ValueError(
            f"Allow 0 to {MAX_EDITS} edits, and at most one for every 2 characters"
        )
    tolerance = EditTolerance(max_edits, chars_per_edit)
    lines = texts(docs).select(
        *DOCUMENT_KEY, posexplode(_split_lines()).alias("line_no", "line")
    )
    lines = lines.filter(~_is_blank(col("line"))).withColumn("digest", xxhash64("line"))
    first_occurrences = checkpoint_to_parquet(_first_occurrences(lines), "lines")
    shared_keys = checkpoint_to_parquet(
        _shared_blocking_keys(lines, tolerance), "segments"
    )
    hot_key_threshold = _HOT_BUCKET_PARTS * tile_lines
    shared_keys = split_hot_keys(
        shared_keys, lines.select("digest", "line"), max_edits, hot_key_threshold
    )
    tiles = _tiles(shared_keys, tile_lines)
    near_duplicates = _find_near_duplicate_lines(
        docs, first_occurrences.join(tiles, "digest"), tolerance
    )
    dedup_results = (
        first_occurrences.select(*DOCUMENT_KEY, col("line_no").alias("first"))
        .unionByName(
            near_duplicates.withColumnRenamed("line_no", "similar"),
            allowMissingColumns=True,
        )
        .groupBy(*DOCUMENT_KEY)
        .agg(
            collect_list("first").alias("first"),
            collect_set("similar").alias("similar"),
        )
    )
    return _rewrite_documents(docs, dedup_results)


def _split_lines() -> Column:
    return split(text_or_empty(), "\n")


def _is_blank(line: Column) -> Column:
    return ltrim(line, lit(_WHITESPACE)) == ""


def _first_occurrences(lines: DataFrame) -> DataFrame:
    """Return each distinct line's earliest position and the first 64 bits of its digest."""
    return (
        lines.groupBy("digest", xxhash64(lit(1), "line"))
        .agg(F.min(struct(*_LINE_POSITION_KEY)).alias("place"))
        .select("digest", "place.*")
    )


def _shared_blocking_keys(lines: DataFrame, tolerance: EditTolerance) -> DataFrame:
    """Return ``(key, digest, indexed)`` for blocking keys that may match two distinct lines."""
    schema = "key long, salt int, digest long, indexed boolean"
    keys = lines.select("digest", "line").mapInArrow(
        partial(_emit_blocking_keys, tolerance), schema
    )
    key_window = Window.partitionBy("key", "salt")
    is_shared = F.min("digest").over(key_window) < F.max("digest").over(key_window)
    flagged_keys = keys.withColumn("shared", (col("salt") != 0) | is_shared)
    return (
        flagged_keys.filter("shared")
        .groupBy("key", "digest")
        .agg(F.max("indexed").alias("indexed"))
    )


def _emit_blocking_keys(
    tolerance: EditTolerance, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the blocking keys of each chunk's distinct lines.

    A key that is hot within a chunk is already known to be shared. Two of its rows stay unsalted so
    that rows from other chunks are also flagged as shared. The rest are salted so that no single
    task receives all lines for a key.
    """
    hasher = SpanHasher()
    for batch in batches:
        line_ids = batch["line"].dictionary_encode().indices.to_numpy()
        for chunk in arrays.rebatch_by_size(
            [batch.take(np.unique(line_ids, return_index=True)[1])], "line"
        ):
            code_points, offsets = arrays.flatten_code_points(chunk["line"])
            row_indices, keys, is_indexed = edit_distance.segment_keys(
                code_points, offsets, tolerance, hasher
            )
            digests = chunk["digest"].to_numpy()[row_indices]
            order = np.lexsort((~is_indexed, digests, keys))
            order = order[arrays.run_start_mask(keys[order], digests[order])]
            keys = keys[order]
            digests = digests[order]
            is_indexed = is_indexed[order]
            rank_in_key = np.arange(len(keys)) - np.searchsorted(keys, keys)
            salts = np.where(
                rank_in_key >= _CHUNK_HOT_KEY_THRESHOLD - 1, digests | 1, 0
            ).astype(np.int32)
            yield pa.record_batch(
                {"key": keys, "salt": salts, "digest": digests, "indexed": is_indexed}
            )


def _tiles(shared: DataFrame, tile_lines: int) -> DataFrame:
    """Assign lines to ``tiles``: hash each key's lines into parts, one tile per pair of parts."""
    line_part = pmod("digest", "parts")
    other_part = col("other")
    tile = xxhash64(
        "key", least(line_part, other_part), greatest(line_part, other_part)
    ).alias("tile")
    return (
        shared.withColumn("parts", ceil(col("size") / tile_lines))
        .withColumn("other", explode(sequence(lit(0), col("parts") - 1)))
        .groupBy("digest")
        .agg(collect_list(struct(tile, "indexed")).alias("tiles"))
    )


def _find_near_duplicate_lines(
    docs: DataFrame, candidates: DataFrame, tolerance: EditTolerance
) -> DataFrame:
    candidates_by_doc = candidates.groupBy(*DOCUMENT_KEY).agg(
        collect_list(struct("version", "line_no", "tiles")).alias("wanted")
    )
    line = col("lines")[col("line_no")].alias("line")
    return (
        annotate(docs.select("doc_id", "text"), candidates_by_doc, "inner")
        .select(col("doc_id").cast("long"), _split_lines().alias("lines"), "wanted")
        .select("doc_id", "lines", inline("wanted"))
        .select(*_LINE_POSITION_KEY, line, "tiles")
        .dropDuplicates(list(_LINE_POSITION_KEY))
        .select(*_LINE_POSITION_KEY, "line", inline("tiles"))
        .repartition("tile")
        .sortWithinPartitions("tile", *_LINE_POSITION_KEY)
        .mapInArrow(
            partial(_join_tiles, tolerance), "doc_id long, version int, line_no int"
        )
    )


def _join_tiles(
    tolerance: EditTolerance, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the positions of lines that are near-duplicates of an earlier line in the same tile.

    Each line is compared with its predecessors in exponentially growing windows, stopping at the
    first match, so a tile of mutually similar lines takes linear time.
    """

    def get_line_sizes(batch: pa.RecordBatch) -> np.ndarray:
        return arrays.value_lengths(batch["line"])

    for batch in arrays.rebatch_by_key(batches, "tile", get_line_sizes, _TILE_BYTES):
        encoded_lines = batch["line"].dictionary_encode()
        line_ids = encoded_lines.indices.to_numpy().astype(np.int64)
        comparator = _LineComparator(encoded_lines.dictionary, tolerance)
        is_indexed = batch["indexed"].to_numpy(zero_copy_only=False)
        pending = np.arange(len(batch))
        next_candidate = np.maximum.accumulate(
            pending * arrays.run_start_mask(batch["tile"].to_numpy())
        )
        is_matched = np.zeros(len(encoded_lines.dictionary), bool)
        window_size = 4
        while len(
            pending := pending[
                (next_candidate[pending] < pending) & ~is_matched[line_ids[pending]]
            ]
        ):
            pair_counts = np.minimum(pending - next_candidate[pending], window_size)
            for row_slice in arrays.iter_slices(pair_counts, _PAIRS_AT_ONCE):
                later = np.repeat(pending[row_slice], pair_counts[row_slice])
                earlier = arrays.concat_ranges(
                    next_candidate[pending[row_slice]], pair_counts[row_slice]
                )
                either_indexed = is_indexed[later] | is_indexed[earlier]
                is_matched[
                    comparator.similar(
                        line_ids[later[either_indexed]],
                        line_ids[earlier[either_indexed]],
                    )
                ] = True
            next_candidate[pending] += pair_counts
            window_size *= 16
        matched_rows = np.unique(line_ids, return_index=True)[1][is_matched]
        yield batch.select(list(_LINE_POSITION_KEY)).take(matched_rows)


class _LineComparator:
    """Compare pairs of lines by edit distance, prefiltering by signature and length."""

    def __init__(self, lines: pa.Array, tolerance: EditTolerance) -> None:
        self._text, self._bounds = arrays.flatten_code_points(lines)
        self._lengths = np.diff(self._bounds)
        self._allowed = tolerance.edits(self._lengths)
        self._signatures = edit_distance.parity_signatures(self._text, self._bounds)
        self._limit = tolerance.max_edits

    def similar(self, one: np.ndarray, other: np.ndarray) -> np.ndarray:
        """Return the line IDs in ``one`` that are near-duplicates of their pair in ``other``."""
        hamming_distances = np.bitwise_count(
            self._signatures[one] ^ self._signatures[other]
        )
        one = one[hamming_distances <= 4 * self._limit]
        other = other[hamming_distances <= 4 * self._limit]
        is_candidate = (
            np.abs(self._lengths[one] - self._lengths[other]) <= self._limit
        ) & (one != other)
        one, other = np.divmod(
            np.unique(one[is_candidate] << 32 | other[is_candidate]), 1 << 32
        )
        if not len(one):
            return one
        edits = edit_distance.bounded_distances(
            self._text, self._bounds, one, other, self._limit
        )
        return one[edits <= np.minimum(self._allowed[one], self._allowed[other])]


def _rewrite_documents(docs: DataFrame, dedup_results: DataFrame) -> DataFrame:
    """Rebuild each text from its blank lines and first occurrences that are not near-duplicates.

    The output columns ``n_lines`` and ``n_removed`` temporarily hold the lines and the retained
    line numbers, which avoids helper columns that could collide with input columns.
    """
    annotations_df = dedup_results.select(
        *DOCUMENT_KEY,
        array_except("first", "similar").alias("n_removed"),
        size("similar").alias("n_similar"),
    )
    lines = col("n_lines")
    retained_line_nos = col("n_removed")
    blank_line_nos = array_compact(
        transform(lines, lambda line, line_no: when(_is_blank(line), line_no))
    )
    output_line_nos = sort_array(
        concat(coalesce(retained_line_nos, array().cast("array<int>")), blank_line_nos)
    )
    text = array_join(
        transform(retained_line_nos, lambda line_no: lines[line_no]), "\n"
    )
    return (
        annotate(docs, annotations_df)
        .withColumn("n_lines", _split_lines())
        .withColumn("n_removed", output_line_nos)
        .withColumns(
            {
                "text": when(col("text").isNotNull(), text),
                "n_lines": when(text_or_empty() == "", 0).otherwise(size(lines)),
                "n_removed": size(lines) - size(retained_line_nos),
                "n_similar": coalesce("n_similar", lit(0)),
            }
        )
    )
