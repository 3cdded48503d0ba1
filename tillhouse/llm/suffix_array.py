"""Suffix array and longest common prefix (LCP) array construction for a single shard.

Two-stage sorting follows Itoh and Tanaka (1999) with the suffix types of Ko and Aluru (2003).
The LCP array follows Kärkkäinen, Manzini and Puglisi, "Permuted Longest-Common-Prefix Array"
(2009).
"""

from __future__ import annotations

import numpy as np

from tillhouse.llm.arrays import (
    sizes_to_offsets,
    match_lengths,
    concat_ranges,
    run_start_mask,
)

# A code packs a byte and its suffix type. A sort key packs four codes and a rank.
_CODE_BITS, _CODES_PER_KEY = 10, 4


def two_stage_sort(text: np.ndarray) -> np.ndarray:
    """Return the suffix array of a byte array: suffix start offsets in lexicographic order.

    Only S-type suffixes (smaller than their successors) are sorted. L-type suffixes are induced.
    """
    if not len(text):
        return np.zeros(0, np.int64)
    is_s_type = _s_type_mask(text)
    return _induce_l_type_suffixes(
        text, is_s_type, _sort_s_type_suffixes(text, is_s_type)
    )


def doubling_sort(text: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling, for integer alphabets too large to bucket-scan."""
    ranks = np.zeros(len(text), np.int64)
    return _sort_by_prefix_doubling(
        ranks, _refine_ranks(ranks, np.arange(len(text)), text)
    )


def common_prefixes(text: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return the LCP length of each suffix in ``suffix_array`` with the previous entry.

    If both suffixes are preceded by the same symbol, their LCP is one less than that of the pair
    starting one position earlier, so only the remaining (irreducible) pairs are compared.
    """
    size = len(text)
    current = suffix_array[1:]
    previous = suffix_array[:-1]
    bwt = text[suffix_array - 1]
    is_irreducible = (bwt[1:] != bwt[:-1]) | (current == 0) | (previous == 0)
    current = current[is_irreducible]
    previous = previous[is_irreducible]
    match_ends = np.arange(size)
    match_ends[current] += match_lengths(
        text, current, previous, size - np.maximum(current, previous)
    )
    return np.maximum.accumulate(match_ends)[suffix_array] - suffix_array


def _s_type_mask(text: np.ndarray) -> np.ndarray:
    run_starts = np.flatnonzero(run_start_mask(text))
    is_s_type_run = np.append(text[run_starts[:-1]] < text[run_starts[1:]], False)
    return np.repeat(is_s_type_run, np.diff(run_starts, append=len(text)))


def _sort_s_type_suffixes(text: np.ndarray, is_s_type: np.ndarray) -> np.ndarray:
    """Stage one: sort S-type suffixes by the bytes up to the next one, then by that one's rank."""
    starts = np.flatnonzero(is_s_type)
    gaps = np.diff(starts, append=len(text))
    codes = np.zeros(len(text) + _CODES_PER_KEY, np.int16)
    codes[: len(text)] = 2 * text.astype(np.int16) + 2 + is_s_type
    ranks = np.zeros(len(starts), np.int64)
    tied_indices, depth = np.arange(len(starts)), 0
    while len(tied_indices):
        positions = starts[tied_indices] + depth
        keys = np.zeros(len(tied_indices), np.int64)
        for step in range(_CODES_PER_KEY):
            keys = (keys << _CODE_BITS) | codes[positions + step]
        tied_indices = _refine_ranks(ranks, tied_indices, keys)
        depth += _CODES_PER_KEY
        tied_indices = tied_indices[gaps[tied_indices] >= depth]
    return starts[
        _sort_by_prefix_doubling(ranks, np.flatnonzero(np.bincount(ranks)[ranks] > 1))
    ]


def _sort_by_prefix_doubling(ranks: np.ndarray, tied_indices: np.ndarray) -> np.ndarray:
    """Break ties using the ranks at offsets 1, 2, 4, ... and return the sorted order."""
    size, step = len(ranks), 1
    ranks = np.append(ranks, -1)
    while len(tied_indices):
        tied_indices = _refine_ranks(
            ranks, tied_indices, ranks.take(tied_indices + step, mode="clip") + 1
        )
        step *= 2
    order = np.empty(size, np.int64)
    order[ranks[:size]] = np.arange(size)
    return order


def _refine_ranks(
    ranks: np.ndarray, tied_indices: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Break ties by key, updating ``ranks`` in place, and return the indices that are still tied.

    An element's rank is the number of elements known to be smaller.
    """
    group_ranks = ranks[tied_indices]
    key_bits = int(keys.max(initial=0)).bit_length()
    if key_bits + len(ranks).bit_length() < 64:
        order = np.argsort((group_ranks << key_bits) | keys, kind="stable")
    else:
        order = np.lexsort((keys, group_ranks))
    tied_indices = tied_indices[order]
    group_ranks = group_ranks[order]
    is_group_start = run_start_mask(group_ranks)
    is_subgroup_start = is_group_start | run_start_mask(keys[order])
    positions = np.arange(len(tied_indices), dtype=np.int32)
    rank_deltas = np.maximum.accumulate(
        positions * is_subgroup_start
    ) - np.maximum.accumulate(positions * is_group_start)
    changed_indices = np.flatnonzero(rank_deltas)
    ranks[tied_indices[changed_indices]] += rank_deltas[changed_indices]
    return tied_indices[~(is_subgroup_start & np.roll(is_subgroup_start, -1))]


def _induce_l_type_suffixes(
    text: np.ndarray, is_s_type: np.ndarray, sorted_s_suffixes: np.ndarray
) -> np.ndarray:
    """Stage two: scan buckets in ascending order and induce L-type suffixes from successors."""
    bucket_offsets = sizes_to_offsets(np.bincount(text, minlength=256))
    s_type_counts = np.bincount(text[is_s_type], minlength=256)
    s_type_starts = bucket_offsets[1:] - s_type_counts
    suffix_array = np.empty(len(text), np.int64)
    suffix_array[concat_ranges(s_type_starts, s_type_counts)] = sorted_s_suffixes
    follows_l_type = np.concatenate([[False], ~is_s_type])
    write_offsets = bucket_offsets[:-1].copy()

    def insert_predecessors(successors: np.ndarray) -> None:
        starts = successors[follows_l_type[successors]] - 1
        first_bytes = text[starts]
        counts = np.bincount(first_bytes, minlength=256)
        suffix_array[concat_ranges(write_offsets, counts)] = starts[
            np.argsort(first_bytes, kind="stable")
        ]
        write_offsets[:] += counts

    insert_predecessors(np.array([len(text)]))
    for byte in np.flatnonzero(np.diff(bucket_offsets)):
        scan_start = bucket_offsets[byte]
        while scan_start < (scan_end := write_offsets[byte]):
            insert_predecessors(suffix_array[scan_start:scan_end])
            scan_start = scan_end
        insert_predecessors(
            suffix_array[s_type_starts[byte] : bucket_offsets[byte + 1]]
        )
    return suffix_array
