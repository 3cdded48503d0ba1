"""NumPy and Arrow helpers for vectorised text processing inside a task.

Texts are concatenated into one flat array, and text ``i`` is ``values[offsets[i]:offsets[i + 1]]``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Target chunk size for processing, independent of Spark's batch size.
CHUNK_BYTES = 1 << 20

_MAX_COMPARISON_WIDTH = 1024


class TextSpans(NamedTuple):
    """Start and end positions of words or other spans, with offsets that group them by text."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the offsets of consecutive segments with the given sizes."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def parent_indices(sizes: np.ndarray) -> np.ndarray:
    """Return each element's segment index, given the sizes of consecutive segments."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and sizes."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is true at the first element and wherever any column changes value."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for values in columns:
        is_run_start[1:] |= values[1:] != values[:-1]
    return is_run_start


def sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each segment as a double, or 0 for an empty segment."""
    non_empty = np.flatnonzero(np.diff(offsets))
    totals = np.zeros((len(offsets) - 1, *values.shape[1:]))
    totals[non_empty] = np.add.reduceat(values, offsets[non_empty], dtype=np.float64)
    return totals


def iter_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices with a total size of at most ``limit``, or with a single element."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def value_lengths(values: pa.Array) -> np.ndarray:
    """Return the byte length of each string or binary value, or the element count of each list."""
    length_fn = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    return length_fn(values).to_numpy().astype(np.int64)


def rebatch_by_size(
    batches: Iterable[pa.RecordBatch], column: str, limit: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds about ``limit`` bytes of ``column``."""
    for batch in batches:
        for chunk in iter_slices(value_lengths(batch[column]), limit):
            yield batch[chunk]


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch],
    key: str,
    size_fn: Callable[[pa.RecordBatch], np.ndarray],
    limit: int,
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by ``key`` to a size of about ``limit``, keeping each key in one batch."""
    buffer = None
    for batch in filter(len, batches):
        buffer = batch if buffer is None else pa.concat_batches([buffer, batch])
        key_offsets = np.append(
            np.flatnonzero(run_start_mask(buffer[key].to_numpy())), len(buffer)
        )
        *full_chunks, last_chunk = iter_slices(
            np.add.reduceat(size_fn(buffer), key_offsets[:-1]), limit
        )
        for chunk in full_chunks:
            yield buffer[key_offsets[chunk.start] : key_offsets[chunk.stop]]
        buffer = buffer[key_offsets[last_chunk.start] :]
    if buffer is not None:
        yield buffer


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy byte view of non-null strings or binary values, and their offsets."""
    texts = texts.cast(pa.large_binary())
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def as_bytes(texts: pa.Array) -> list[bytes]:
    """Return each string's UTF-8 bytes without validating them."""
    return texts.cast(pa.large_binary()).to_pylist()


def flatten_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points and offsets of non-null strings. Invalid UTF-8 decodes to U+FFFD."""
    decoded = [text.decode(errors="replace") for text in as_bytes(texts)]
    code_points = np.frombuffer("".join(decoded).encode("utf-32-le"), np.uint32)
    return code_points, sizes_to_offsets(
        np.fromiter(map(len, decoded), np.int64, len(decoded))
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets; the inverse of :func:`flatten_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace: space, and tab through carriage return."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def find_words(data: np.ndarray, offsets: np.ndarray) -> TextSpans:
    """Return the spans of the whitespace-delimited words in each text."""
    in_word = ~is_space(data)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    return TextSpans(
        starts,
        np.flatnonzero(in_word & ~continues_word[1:]) + 1,
        np.searchsorted(starts, offsets),
    )


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the words of all texts as one binary array, and each text's offsets into it."""
    data, offsets = flatten_bytes(texts)
    words = find_words(data, offsets)
    return (
        binary_array(
            data[~is_space(data)], sizes_to_offsets(words.ends - words.starts)
        ),
        words.bounds,
    )


def match_lengths(
    values: np.ndarray,
    left_starts: np.ndarray,
    right_starts: np.ndarray,
    limits: np.ndarray,
) -> np.ndarray:
    """Return the longest common prefix length for each pair of positions, capped at its limit."""
    padded = np.concatenate([values, np.zeros(_MAX_COMPARISON_WIDTH, values.dtype)])
    lengths = np.zeros(len(left_starts), np.int64)
    active, width = np.flatnonzero(limits > 0), 8
    while len(active):
        windows = np.lib.stride_tricks.sliding_window_view(padded, width)
        offsets = lengths[active]
        mismatches = (
            windows[left_starts[active] + offsets]
            != windows[right_starts[active] + offsets]
        )
        first_mismatch = mismatches.argmax(axis=1)
        all_equal = (first_mismatch == 0) & ~mismatches[:, 0]
        lengths[active] = offsets = offsets + np.where(all_equal, width, first_mismatch)
        active = active[all_equal & (offsets < limits[active])]
        if width < _MAX_COMPARISON_WIDTH and width * len(active) < CHUNK_BYTES:
            width *= 2
    return np.minimum(lengths, limits)
