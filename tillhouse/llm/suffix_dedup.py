"""Exact substring deduplication at the byte level, using one suffix array per shard."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    lit,
    octet_length,
    substring,
    transform,
    zip_with,
)

from tillhouse.llm import arrays, passages
from tillhouse.llm.arrays import TextSpans
from tillhouse.llm.documents import DOCUMENT_KEY, annotate, text_or_empty
from tillhouse.llm.hashing import SpanHasher
from tillhouse.llm.suffix_array import common_prefixes, two_stage_sort


def remove_repeated_bytes(
    docs: DataFrame, min_bytes: int = 400, shard_bytes: int = 1 << 20
) -> DataFrame:
    """Remove every byte covered by a duplicate substring of at least ``min_bytes`` bytes.

    All occurrences are removed, including the first. Occurrences may overlap or be in the same
    document, but never cross document boundaries. Duplicates are detected on the original input.
    Each task indexes about ``shard_bytes`` at a time and needs roughly 150 times that much memory;
    the shard size does not affect the result.

    Adds ``n_bytes``, ``n_removed``, ``spans`` (removed ranges as UTF-8 byte offsets) and ``kept``.
    ``kept`` is binary because a span boundary can split a multi-byte character.

    Null, empty and short texts have nothing removed, and long texts are searched in full. Rows with
    the same id and text count as one document, not as duplicates of each other. Rows with a null id
    are dropped, and other columns are preserved unless an output column has the same name. Empty
    input returns no rows.
    """
    annotated = annotate(
        docs, passages.repeated_spans(docs, _ByteMatcher(min_bytes, shard_bytes))
    )
    spans = passages.spans_or_empty()
    return annotated.withColumns(
        {
            "n_bytes": octet_length(text_or_empty()).cast("long"),
            "n_removed": aggregate(
                spans,
                lit(0).cast("long"),
                lambda acc, span: acc + span["end"] - span["start"],
            ),
            "spans": spans,
            "kept": _bytes_outside(text_or_empty(), spans),
        }
    )


def _bytes_outside(text: Column, spans: Column) -> Column:
    starts = array_prepend(spans["end"], 0)
    ends = array_append(spans["start"], octet_length(text))

    def get_slices(data: Column) -> Column:
        return zip_with(
            starts, ends, lambda a, b: substring(data, a + 1, b - a).cast("string")
        )

    # Passing the text as a lambda argument casts it to binary once instead of once per slice.
    return array_join(transform(array(text.cast("binary")), get_slices)[0], "").cast(
        "binary"
    )


@dataclass(frozen=True)
class _ByteMatcher:
    window: int
    shard_bytes: int
    within_documents = True

    def units(self, data: np.ndarray, offsets: np.ndarray) -> TextSpans:
        positions = np.arange(len(data) + 1, dtype=np.int32)
        return TextSpans(positions[:-1], positions[1:], offsets)

    def symbols(
        self, data: np.ndarray, units: TextSpans, hasher: SpanHasher
    ) -> np.ndarray:
        return data

    def search(
        self, shard: pa.RecordBatch, counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Flag duplicate substrings and pick one representative per substring for later rounds."""
        encoded = shard["data"].dictionary_encode()
        text, offsets = arrays.flatten_bytes(encoded.dictionary)
        suffix_array = two_stage_sort(text)
        id_by_position = np.empty(len(text), np.int32)
        id_by_position[suffix_array] = (
            np.cumsum(common_prefixes(text, suffix_array) < self.window) - 1
        )
        substring_ids = id_by_position[
            arrays.concat_ranges(offsets[encoded.indices.to_numpy()], counts)
        ]

        doc_keys = np.column_stack([shard[name].to_numpy() for name in DOCUMENT_KEY])
        doc_indices = np.unique(doc_keys, axis=0, return_inverse=True)[1].ravel()
        locations = arrays.concat_ranges(
            (doc_indices << 32) + shard["start"].to_numpy(), counts
        )
        representatives = np.empty(len(text), np.int64)
        representatives[substring_ids] = locations
        is_representative = locations == representatives[substring_ids]
        is_duplicate = np.zeros(len(text), bool)
        is_duplicate[substring_ids[~is_representative]] = True
        return is_duplicate[substring_ids], is_representative
