"""Remove long word sequences that occur in an earlier document, using one FM-index per shard."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillhouse.llm import arrays, passages
from tillhouse.llm.arrays import TextSpans
from tillhouse.llm.documents import (
    Columns,
    annotate,
    text_or_empty,
    with_computed_columns,
)
from tillhouse.llm.fm_index import FMIndex
from tillhouse.llm.hashing import SpanHasher

# Windows per lane. Passages are split into overlapping lanes that query the index in parallel.
_LANE_WINDOWS = 200


def remove_repeated_words(
    docs: DataFrame, min_words: int = 50, shard_bytes: int = 1 << 22
) -> DataFrame:
    """Remove every sequence of ``min_words`` words that also occurs under a smaller ``doc_id``.

    Words are split on ASCII whitespace and compared exactly. The earliest document keeps all of its
    occurrences of a passage. All windows are matched against the original input. Each task indexes
    about ``shard_bytes`` at a time; this setting doesn't affect the result.

    Adds ``n_words``, ``n_removed``, ``spans`` (the removed ranges, as UTF-8 offsets) and ``kept``,
    the remaining words joined by single spaces.

    Nothing is removed from null, empty or short texts, and long texts are searched in full. Rows
    with the same ID, including duplicate rows, are not deduplicated against each other. Rows with a
    null ID are dropped, other columns are preserved unless an output column has the same name, and
    empty input returns no rows.
    """
    annotated_docs = annotate(
        docs, passages.repeated_spans(docs, _WordMatcher(min_words, shard_bytes))
    )
    annotated_docs = annotated_docs.withColumn("spans", passages.spans_or_empty())
    schema = "n_words long, n_removed long, kept string"
    return with_computed_columns(
        annotated_docs, _cut, schema, text_or_empty(), col("spans")
    )


def _cut(texts: pa.Array, spans: pa.Array) -> Columns:
    n_words, n_removed, deduped_texts = [], [], []
    for text, doc_spans in zip(arrays.as_bytes(texts), spans.to_pylist(), strict=True):
        split_points = [
            0,
            *(span[field] for span in doc_spans for field in ("start", "end")),
            len(text),
        ]
        segments = [text[start:end].split() for start, end in pairwise(split_points)]
        n_words.append(sum(map(len, segments)))
        n_removed.append(sum(map(len, segments[1::2])))
        deduped_texts.append(b" ".join(chain.from_iterable(segments[::2])))
    return n_words, n_removed, pa.array(deduped_texts, pa.binary()).view(pa.string())


@dataclass(frozen=True)
class _WordMatcher:
    window: int
    shard_bytes: int
    within_documents = False

    def units(self, data: np.ndarray, bounds: np.ndarray) -> TextSpans:
        return arrays.find_words(data, bounds)

    def symbols(
        self, data: np.ndarray, units: TextSpans, hasher: SpanHasher
    ) -> np.ndarray:
        return hasher.load(data).spans(units.starts, units.ends)

    def search(
        self, shard: pa.RecordBatch, window_counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Flag a window as a duplicate if a match in an earlier document covers its full length.

        Identical passages are indexed and queried once, using the rank of their earliest document.
        """
        encoded_passages = shard["data"].dictionary_encode()
        passage_ids = encoded_passages.indices.to_numpy()
        doc_ids = shard["doc_id"].to_numpy()
        min_doc_ids = np.full(len(encoded_passages.dictionary), doc_ids.max())
        np.minimum.at(min_doc_ids, passage_ids, doc_ids)
        doc_ranks = np.unique(min_doc_ids, return_inverse=True)[1]
        words, bounds = arrays.split_words(encoded_passages.dictionary)
        symbols = words.dictionary_encode().indices.to_numpy()

        lane_counts = (np.diff(bounds) - self.window) // _LANE_WINDOWS + 1
        lane_passage_ids = arrays.parent_indices(lane_counts)
        starts = bounds[lane_passage_ids] + _LANE_WINDOWS * arrays.concat_ranges(
            0, lane_counts
        )
        ends = np.minimum(
            starts + _LANE_WINDOWS + self.window - 1, bounds[lane_passage_ids + 1]
        )
        index = FMIndex(symbols, bounds, doc_ranks)
        is_match = (
            index.matching_statistics(
                symbols, starts, ends, doc_ranks[lane_passage_ids]
            )
            >= self.window
        )

        is_duplicate = is_match[
            arrays.concat_ranges(bounds[passage_ids], window_counts)
        ]
        is_duplicate |= np.repeat(doc_ids > min_doc_ids[passage_ids], window_counts)
        return is_duplicate, ~is_duplicate
