"""A compressed full-text index (FM-index) of one shard, with search vectorized across queries.

Backward search follows Ferragina and Manzini (2000). Matching statistics follow Ohlebusch, Gog
and Kügel, "Computing Matching Statistics and Maximal Exact Matches on Compressed Full-Text
Indexes".
"""

from __future__ import annotations

import numpy as np

from tillhouse.llm.arrays import sizes_to_offsets, parent_indices
from tillhouse.llm.suffix_array import common_prefixes, doubling_sort


class BitVector:
    """A packed bit vector with constant-time rank queries."""

    def __init__(self, bits: np.ndarray) -> None:
        padded = np.concatenate([bits, np.zeros(64 - len(bits) % 64, bool)])
        self._words = np.packbits(padded, bitorder="little").view("<u8")
        self._ones_before = sizes_to_offsets(np.bitwise_count(self._words))

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        word_index = positions >> 6
        low_mask = ~(-1 << (positions & 63))
        rank_in_word = np.bitwise_count(
            self._words.take(word_index) & low_mask.view(np.uint64)
        )
        return self._ones_before.take(word_index) + rank_in_word


class WaveletTree:
    """Stores a sequence in roughly its entropy in bits. Symbols must be 0, 1, ... with no gaps.

    Each node splits its symbol range so that about half of the occurrences fall on each side, which
    gives frequent symbols short paths. A node's id is the first symbol of its right subtree, and 0
    denotes any leaf.
    """

    def __init__(self, symbols: np.ndarray) -> None:
        self.smaller = cum_counts = sizes_to_offsets(np.bincount(symbols))
        alphabet_size = len(cum_counts) - 1
        self._offsets = np.zeros(alphabet_size, np.int64)
        self._children = np.zeros(2 * alphabet_size, np.int64)
        levels, bit_offset = [np.zeros(0, bool)], 0
        low = np.array([0])
        high = np.array([alphabet_size])
        slots = np.array([0])
        while alphabet_size > 1 and len(low):
            sizes = cum_counts[high] - cum_counts[low]
            nodes = np.clip(
                np.searchsorted(cum_counts, cum_counts[low] + sizes // 2),
                low + 1,
                high - 1,
            )
            self._children[slots] = nodes
            self._offsets[nodes] = bit_offset + sizes_to_offsets(sizes)[:-1]
            levels.append(symbols >= np.repeat(nodes, sizes))
            bit_offset += len(symbols)
            child = 2 * parent_indices(sizes) + levels[-1]
            low = _interleave(low, nodes)
            high = _interleave(nodes, high)
            is_internal = high - low > 1
            low = low[is_internal]
            high = high[is_internal]
            slots = _interleave(2 * nodes, 2 * nodes + 1)[is_internal]
            still_active = is_internal[child]
            symbols = symbols[still_active][
                np.argsort(child[still_active], kind="stable")
            ]
        self._root = self._children[0]
        self._bits = BitVector(np.concatenate(levels))
        self._ones_before = self._bits.rank(self._offsets)

    def ranks(
        self, symbols: np.ndarray, intervals: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each symbol's rank at both ends of its interval, and the count of smaller symbols
        within the interval. ``intervals`` has a row of starts and a row of ends."""
        ranks = intervals.copy()
        smaller_counts = np.zeros(len(symbols), np.int64)
        active = np.arange(len(symbols) if self._root else 0)
        nodes = np.full(len(active), self._root)
        while len(active):
            go_right = symbols[active] >= nodes
            positions = ranks.take(active, axis=1)
            ones = (
                self._bits.rank(self._offsets[nodes] + positions)
                - self._ones_before[nodes]
            )
            zeros = positions - ones
            smaller_counts[active] += (zeros[1] - zeros[0]) * go_right
            ranks[0, active], ranks[1, active] = np.where(go_right, ones, zeros)
            nodes = self._children[2 * nodes + go_right]
            internal = np.flatnonzero(nodes)
            active, nodes = active[internal], nodes[internal]
        return ranks, smaller_counts


class FMIndex:
    """An index of texts that each have an ordinal. Stores neither the texts nor their suffix array.

    Symbols and ordinals are both numbered from 0 without gaps. Earlier texts have lower ordinals.
    """

    def __init__(
        self, symbols: np.ndarray, offsets: np.ndarray, ordinals: np.ndarray
    ) -> None:
        text = np.insert(symbols + 1, offsets[1:], 0)
        suffix_array = doubling_sort(text)
        self._size = len(text)
        self._preceding = WaveletTree(text[suffix_array - 1])
        self._ages = WaveletTree(
            np.repeat(ordinals, np.diff(offsets) + 1)[suffix_array]
        )
        self._depths = np.append(common_prefixes(text, suffix_array), 0).astype(
            np.int32
        )
        self._enclosing = np.stack(
            [
                _previous_smaller_positions(self._depths),
                self._size - _previous_smaller_positions(self._depths[::-1])[::-1],
            ]
        )

    def matching_statistics(
        self,
        symbols: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        ordinals: np.ndarray,
    ) -> np.ndarray:
        """Return the length of the longest match in an earlier text, starting at each position.

        Each query is a non-empty span of ``symbols`` with an ordinal from the index, and is scanned
        right to left. Where queries overlap, the longer match is kept.
        """
        max_lengths = np.zeros(len(symbols), np.int64)
        positions = ends - 1
        lengths = np.zeros(len(starts), np.int64)
        intervals = np.stack([lengths, lengths + self._size])
        while len(positions):
            next_symbols = symbols[positions] + 1
            extended = (
                self._preceding.smaller[next_symbols]
                + self._preceding.ranks(next_symbols, intervals)[0]
            )
            found = self._ages.ranks(ordinals, extended)[1] > 0
            # If a match can't be extended to the left, shorten it from the right and retry.
            boundary = np.where(
                self._depths[intervals[0]] >= self._depths[intervals[1]],
                intervals[0],
                intervals[1],
            )
            should_advance = found | (lengths == 0)
            lengths = np.where(found, lengths + 1, self._depths[boundary])
            intervals = np.where(found, extended, self._enclosing[:, boundary])
            np.maximum.at(max_lengths, positions[found], lengths[found])
            positions = positions - should_advance
            active = positions >= starts
            positions = positions[active]
            lengths = lengths[active]
            starts = starts[active]
            ordinals = ordinals[active]
            intervals = intervals[:, active]
        return max_lengths


def _interleave(even: np.ndarray, odd: np.ndarray) -> np.ndarray:
    return np.column_stack([even, odd]).ravel()


def _previous_smaller_positions(lcp: np.ndarray) -> np.ndarray:
    """Return the index of each previous smaller value, or 0 for zeros. ``lcp[0]`` must be 0."""
    previous = np.zeros(len(lcp), np.int32)
    active = np.flatnonzero(lcp)
    previous[active] = active - 1
    while len(active := active[lcp[previous[active]] >= lcp[active]]):
        previous[active] = previous[previous[active]]
    return previous
