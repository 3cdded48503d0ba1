"""Vectorized segment keys and bounded edit distance for batches of strings.

The keys follow Li, Deng, Wang and Feng, "Pass-Join" (2011), and the distance Hyyrö, "A Bit-Vector
Algorithm for Computing Levenshtein and Damerau Edit Distances" (2003).
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from tillhouse.llm import arrays
from tillhouse.llm.hashing import SpanHasher, extend_hashes, mix64

# A band of 2 * edits + 1 diagonals has to fit into one machine word.
MAX_EDITS = 31

# Segment sizes are truncated to this many leading bits, so similar lengths share a layout and index.
_SIZE_BITS = 3
_COLUMNS_PER_BLOCK = 16


class SegmentKeys(NamedTuple):
    """Keys with their row indices. ``indexed`` distinguishes a string's own segments from probes."""

    rows: np.ndarray
    keys: np.ndarray
    indexed: np.ndarray


class EditTolerance(NamedTuple):
    """Allows one edit per ``chars_per_edit`` characters of the shorter string, up to ``max_edits``.

    If ``chars_per_edit`` is None, ``max_edits`` applies regardless of length.
    """

    max_edits: int
    chars_per_edit: int | None = None

    def edits(self, lengths: np.ndarray) -> np.ndarray:
        """Return the number of edits allowed, given the length of each pair's shorter string."""
        if self.chars_per_edit is None:
            return np.full_like(lengths, self.max_edits)
        return np.minimum(lengths // self.chars_per_edit, self.max_edits)

    def segment_sizes(self, lengths: np.ndarray) -> np.ndarray:
        """Return the segment size for each string length, given edits + 1 segments per string."""
        sizes = lengths // (self.edits(lengths) + 1)
        dropped_bits = np.maximum(np.frexp(sizes)[1] - _SIZE_BITS, 0)
        return sizes >> dropped_bits << dropped_bits


def segment_keys(
    text: np.ndarray, offsets: np.ndarray, tolerance: EditTolerance, hasher: SpanHasher
) -> SegmentKeys:
    """Generate join keys so the longer of two similar strings has one the shorter has ``indexed``.

    A string that allows k edits has k + 1 disjoint segments, laid out from both ends inwards. Some
    segment i is unchanged, with at most i edits before it and k - i after it, which bounds its
    shift relative to the nearer end. Each string probes those positions for every segment layout
    that a matching string could have.
    """
    hasher.load(text)
    lengths = np.diff(offsets)
    key_batches = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, bool))]
    prev_layouts = np.full(len(lengths), -1)
    for length_diff in range(tolerance.max_edits + 1):
        candidate_lengths = np.maximum(lengths - length_diff, 0)
        allowed_edits = tolerance.edits(candidate_lengths)
        sizes = tolerance.segment_sizes(candidate_lengths)
        layouts = sizes * (MAX_EDITS + 1) + allowed_edits
        for edits in range(max(length_diff, 1), tolerance.max_edits + 1):
            rows = np.flatnonzero((allowed_edits == edits) & (layouts != prev_layouts))
            size = sizes[rows]
            for segment in range(edits + 1):
                from_left = offsets[rows] + segment * size
                from_right = offsets[rows + 1] - (edits + 1 - segment) * size
                starts = from_left if segment <= edits - segment else from_right
                salt = mix64(
                    (layouts[rows] * (MAX_EDITS + 1) + segment).astype(np.uint64)
                )
                max_shift = min(segment, edits - segment)
                for shift in range(-max_shift, max_shift + 1):
                    shifted_starts = starts + shift * (size > 0)
                    keys = hasher.spans(shifted_starts, shifted_starts + size) ^ salt
                    indexed = np.full(len(rows), length_diff == 0 and shift == 0)
                    key_batches.append((rows, keys.view(np.int64), indexed))
        prev_layouts = layouts
    return SegmentKeys(*map(np.concatenate, zip(*key_batches, strict=True)))


def alphabet_keys(
    text: np.ndarray, offsets: np.ndarray, edits: int, seed: int, hasher: SpanHasher
) -> np.ndarray:
    """Return a row of keys per string, such that strings within ``edits`` edits share a key.

    The alphabet is split into 2 * edits + 1 partitions, differently for each ``seed``. Each key
    hashes the string's characters from one partition, in order. An edit affects at most two keys.
    """
    num_partitions = 2 * edits + 1
    partition_ids = (text + seed * (text // num_partitions)) % num_partitions
    keys = []
    for partition in range(num_partitions):
        positions = np.flatnonzero(partition_ids == partition)
        sub_offsets = np.searchsorted(positions, offsets)
        keys.append(
            hasher.load(text[positions]).spans(sub_offsets[:-1], sub_offsets[1:])
            + np.uint64(partition)
        )
    return np.column_stack(keys).view(np.int64)


def parity_signatures(text: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a 64-bit signature per non-empty string. One edit flips at most four bits.

    Each character bigram toggles one bit, and an edit removes at most two bigrams and adds at most
    two.
    """
    bigram_hashes = np.zeros(len(text), np.uint32)
    bigram_hashes[:-1] = extend_hashes(text[:-1], text[1:])
    bits = np.uint64(1) << (bigram_hashes >> 26)
    bits[offsets[1:] - 1] = 0
    return np.bitwise_xor.reduceat(bits, offsets[:-1])


def bounded_distances(
    text: np.ndarray,
    offsets: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    max_edits: int,
) -> np.ndarray:
    """Return the Levenshtein distance of each pair of strings, capped at ``max_edits + 1``."""
    a_start, b_start = offsets[left], offsets[right]
    a_size = offsets[left + 1] - a_start
    b_size = offsets[right + 1] - b_start
    min_size = np.minimum(a_size, b_size)
    prefix_len = arrays.match_lengths(text, a_start, b_start, min_size)
    reversed_starts = len(text) - a_start - a_size, len(text) - b_start - b_size
    affix_len = prefix_len + arrays.match_lengths(
        text[::-1], *reversed_starts, min_size - prefix_len
    )
    return _banded_levenshtein(
        text,
        a_start + prefix_len,
        b_start + prefix_len,
        a_size - affix_len,
        b_size - affix_len,
        max_edits,
    )


def _banded_levenshtein(
    text: np.ndarray,
    a_start: np.ndarray,
    b_start: np.ndarray,
    a_size: np.ndarray,
    b_size: np.ndarray,
    k: int,
) -> np.ndarray:
    """Compute edit distances in a band of 2k + 1 diagonals, one column of all pairs per step.

    ``v_pos`` and ``v_neg`` mark the cells that are greater or less than the cell above. The score
    is tracked on the diagonal that ends in the last cell, where it never decreases, so a pair is
    pruned once its score exceeds k.
    """
    distances = np.abs(a_size - b_size)
    active = np.flatnonzero((distances <= k) & (b_size > 0))
    band_mask = (1 << 2 * k + 1) - 1
    above_matrix_mask = (1 << k) - 1
    v_neg = np.full(len(active), above_matrix_mask, np.min_scalar_type(band_mask))
    v_pos, block_start = v_neg ^ band_mask, 0
    columns = np.arange(_COLUMNS_PER_BLOCK)[:, None]
    rows = np.arange(-k, _COLUMNS_PER_BLOCK + k)[:, None]
    while len(active):
        pattern = text.take(a_start[active] + block_start + rows, mode="clip")
        target = text.take(b_start[active] + block_start + columns, mode="clip")
        masks = np.zeros(target.shape, v_pos.dtype)
        for bit in range(2 * k + 1):
            masks |= (pattern[bit : bit + _COLUMNS_PER_BLOCK] == target).astype(
                v_pos.dtype
            ) << bit
        # Update each row of ``masks`` in place, from a column's matches to its zero diagonal deltas.
        for d_zero in masks:
            d_zero |= ((((d_zero & v_pos) + v_pos) ^ v_pos) | v_neg) & band_mask
            h_pos = v_neg | ~(d_zero | v_pos)
            h_neg = d_zero & v_pos
            d_shifted = d_zero >> 1
            v_pos = h_neg | ~(d_shifted | h_pos)
            v_neg = d_shifted & h_pos
        diagonal = (k + a_size[active] - b_size[active]).astype(v_pos.dtype)
        distances[active] += (
            (masks >> diagonal & 1 == 0) & (block_start + columns < b_size[active])
        ).sum(0)
        block_start += _COLUMNS_PER_BLOCK
        still_active = (distances[active] <= k) & (block_start < b_size[active])
        active = active[still_active]
        v_pos = v_pos[still_active]
        v_neg = v_neg[still_active]
    return np.minimum(distances, k + 1)
