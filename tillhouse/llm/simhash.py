"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002) and pivot distance tables.

By the triangle inequality, the distance between two fingerprints is at least the difference of
their distances to any third. Each fingerprint's Hamming distances to a set of fixed pivots are
precomputed, pairs that differ by more than the radius on any pivot are pruned, and only the
remaining candidates are compared exactly.

A single table for the whole corpus would take quadratic time, so one is built per cell. If the bits
are partitioned into radius + 1 blocks, two fingerprints within the radius match on at least one
block. A cell contains the fingerprints that match on a block, and oversized cells are split
recursively on their remaining bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from itertools import batched, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, lower, lpad

from tillhouse.llm import arrays
from tillhouse.llm.documents import (
    DOCUMENT_KEY,
    Columns,
    annotate,
    checkpoint_to_parquet,
    texts,
    with_computed_columns,
)
from tillhouse.llm.hashing import mix64
from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import lookup

HASH_SEED = 42

_CELLS_SCHEMA = "fingerprint long, fixed_bits long, cell long"
_SHINGLES_AT_ONCE = 1 << 15
_ROWS_AT_ONCE = 1 << 18
_PAIRS_AT_ONCE = 1 << 20


def compute_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return ``(doc_id, version, fingerprint)``, with the fingerprint as a signed 64-bit integer.

    Only A-Z are lowercased, and words are split on ASCII whitespace. A bit is 1 if it is set in the
    XXH64 hash of more than half of the shingles, so ties give 0. A text with too few words is
    treated as a single shingle, and a text with no words has fingerprint 0.
    """
    compute_batch = partial(_fingerprint_batch, shingle_words)
    return with_computed_columns(
        texts(docs), compute_batch, "fingerprint long", col("text")
    ).drop("text")


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    pivot_count: int = 16,
    cell_size: int = 512,
) -> DataFrame:
    """Add ``fingerprint`` (16 hex digits) and ``component_id``, the minimum ``doc_id`` in the
    connected component formed by linking fingerprints that differ in at most ``max_distance`` bits.

    ``pivot_count`` and ``cell_size`` only affect performance. Null and empty texts have fingerprint
    0 and therefore form one group. Long texts are not truncated, and duplicate rows get the same
    result. Rows with a null ID are dropped, other columns are preserved unless an output column has
    the same name, and empty input returns no rows.
    """
    fingerprints = checkpoint_to_parquet(
        compute_fingerprints(docs, shingle_words), "fingerprints"
    )
    distinct_fingerprints = fingerprints.groupBy("fingerprint").agg(
        F.min("doc_id").alias("first_id")
    )
    distinct_fingerprints = checkpoint_to_parquet(distinct_fingerprints, "fingerprints")
    edges = link_similar_fingerprints(
        distinct_fingerprints, max_distance, pivot_count, cell_size
    )
    components = connected_components(edges, "one", "other").toDF(
        "fingerprint", "component"
    )
    component_members = checkpoint_to_parquet(
        distinct_fingerprints.join(components, "fingerprint"), "components"
    )
    component_ids = component_members.groupBy("component").agg(
        F.min("first_id").alias("smallest_id")
    )
    labelled_members = lookup(component_members, component_ids, ["component"]).select(
        "fingerprint", "smallest_id"
    )
    groups = distinct_fingerprints.join(labelled_members, "fingerprint", "left")
    doc_groups = lookup(fingerprints.distinct(), groups, ["fingerprint"]).select(
        *DOCUMENT_KEY,
        lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        coalesce("smallest_id", "first_id").alias("component_id"),
    )
    return annotate(docs, doc_groups)


def link_similar_fingerprints(
    distinct_fingerprints: DataFrame,
    max_distance: int,
    pivot_count: int = 16,
    cell_size: int = 512,
) -> DataFrame:
    """Return edges ``(one, other)`` between distinct ``fingerprint`` values, with the same
    connected components as the graph of all pairs within ``max_distance``. Each task links the
    members of a group to one representative instead of emitting every pair."""
    if not 0 <= max_distance < 64 or pivot_count < 1:
        raise ValueError("The distance must be from 0 to 63, with at least one pivot")
    # Ensures that an oversized cell has more free bits than the radius, so it can be split.
    cell_size = max(cell_size, 2 ** min(max_distance, 62))
    to_split = distinct_fingerprints.select(
        "fingerprint", lit(0).cast("long").alias("fixed_bits")
    )
    level_dfs = []
    while True:
        members = checkpoint_to_parquet(
            to_split.mapInArrow(partial(_split_cells, max_distance), _CELLS_SCHEMA),
            "cells",
        )
        oversized_cells = (
            members.groupBy("cell")
            .count()
            .filter(col("count") > cell_size)
            .select("cell")
        )
        oversized_cells = checkpoint_to_parquet(oversized_cells, "cells")
        if oversized_cells.isEmpty():
            break
        level_dfs.append(lookup(members, oversized_cells, ["cell"], "left_anti"))
        to_split = lookup(members, oversized_cells, ["cell"], "left_semi")
    return (
        reduce(DataFrame.union, level_dfs, members)
        .select("cell", "fingerprint")
        .repartition("cell")
        .sortWithinPartitions("cell")
        .mapInArrow(
            partial(_link_cells, max_distance, pivot_count), "one long, other long"
        )
    )


def find_pairs_within_radius(
    fingerprints: np.ndarray, cell_ids: np.ndarray, pivots: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of index pairs for all fingerprints within ``radius`` in the same cell."""
    pivot_distances = np.stack(
        [np.bitwise_count(fingerprints ^ pivot) for pivot in pivots]
    ).astype(np.int8)
    # After sorting by cell and distance to the first pivot, a row's candidates directly follow it.
    keys = cell_ids * 128 + pivot_distances[0]
    order = np.argsort(keys, kind="stable")
    candidate_starts = np.arange(1, len(order) + 1)
    candidate_counts = (
        np.searchsorted(keys[order], keys[order] + radius, "right") - candidate_starts
    )
    for batch_slice in arrays.iter_slices(candidate_counts, _PAIRS_AT_ONCE):
        left = np.repeat(order[batch_slice], candidate_counts[batch_slice])
        right = order[
            arrays.concat_ranges(
                candidate_starts[batch_slice], candidate_counts[batch_slice]
            )
        ]
        for distances in pivot_distances[1:]:
            is_candidate = np.abs(distances[left] - distances[right]) <= radius
            left = left[is_candidate]
            right = right[is_candidate]
        within_radius = (
            np.bitwise_count(fingerprints[left] ^ fingerprints[right]) <= radius
        )
        yield left[within_radius], right[within_radius]


def _fingerprint_batch(shingle_words: int, documents: pa.Array) -> Columns:
    votes = np.zeros((len(documents), 64), np.int64)
    for doc_votes, text in zip(votes, arrays.as_bytes(documents), strict=True):
        words = text.lower().split()
        shifted_words = [
            words[start:] for start in range(min(shingle_words, len(words)))
        ]
        for shingles in batched(
            map(b" ".join, zip(*shifted_words, strict=False)), _SHINGLES_AT_ONCE
        ):
            hashes = np.fromiter(
                map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
            )
            bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(
                -1, 64
            )
            doc_votes += 2 * bits.sum(axis=0, dtype=np.int32) - len(shingles)
    return [np.packbits(votes > 0, bitorder="little").view("<i8")]


def _split_cells(
    radius: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Assign each fingerprint to one child cell per block of its current cell's free bits."""
    for batch in batches:
        masks, mask_indices = np.unique(
            batch["fixed_bits"].to_numpy().view(np.uint64), return_inverse=True
        )
        child_masks = np.repeat(masks[:, None], radius + 1, axis=1)
        for block_masks, mask in zip(child_masks, masks.tolist(), strict=True):
            for i, bit in enumerate(bit for bit in range(64) if not mask >> bit & 1):
                block_masks[i % (radius + 1)] |= np.uint64(1 << bit)
        fixed_bits = child_masks[mask_indices].ravel()
        fingerprints = np.repeat(
            batch["fingerprint"].to_numpy().view(np.uint64), radius + 1
        )
        cell_ids = mix64(mix64(fixed_bits) ^ (fingerprints & fixed_bits))
        columns = [
            values.view(np.int64) for values in (fingerprints, fixed_bits, cell_ids)
        ]
        yield pa.record_batch(columns, ["fingerprint", "fixed_bits", "cell"])


def _link_cells(
    radius: int, pivot_count: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    pivots = np.random.default_rng(HASH_SEED).integers(
        2**64, size=pivot_count, dtype=np.uint64
    )
    for members in arrays.rebatch_by_key(batches, "cell", _unit_weights, _ROWS_AT_ONCE):
        fingerprints = members["fingerprint"].to_numpy()
        cell_ids = np.cumsum(arrays.run_start_mask(members["cell"].to_numpy()))
        distinct_fingerprints, node_ids = np.unique(fingerprints, return_inverse=True)
        roots = np.arange(len(distinct_fingerprints))
        for left, right in find_pairs_within_radius(
            fingerprints.view(np.uint64), cell_ids, pivots, radius
        ):
            roots = _union_components(roots, node_ids[left], node_ids[right])
        non_roots = np.flatnonzero(roots != np.arange(len(distinct_fingerprints)))
        yield pa.record_batch(
            {
                "one": distinct_fingerprints[non_roots],
                "other": distinct_fingerprints[roots[non_roots]],
            }
        )


def _unit_weights(rows: pa.RecordBatch) -> np.ndarray:
    return np.ones(len(rows), np.int64)


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Apply new edges with union-find and return the minimum node ID in each node's component."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots
