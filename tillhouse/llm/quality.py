"""Quality classifier based on averaged subword embeddings (Joulin et al., "Bag of Tricks", 2016).

Each word and each of its character n-grams is hashed to a learned embedding. A document is
represented by the mean of its embeddings and classified by a softmax layer. A bag of words can't
detect repetition, so each word that completes a phrase seen earlier in the same text also adds the
embedding of a repetition marker.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillhouse.llm import arrays
from tillhouse.llm.documents import (
    Columns,
    drop_null_doc_ids,
    text_or_empty,
    with_computed_columns,
)
from tillhouse.llm.hashing import SpanHasher, extend_hashes
from tillhouse.llm.training import LabelledSample, labelled_sample

# Character n-gram lengths, including the space on either side of a word.
GRAM_LENGTHS = range(2, 5)

# Reserved rows of the embedding table: the end-of-text marker and the repetition marker.
_END, _AGAIN, _RESERVED = 0, 1, 2
# Gives a marker roughly the same weight as a word plus all of its n-grams.
_MARKER_WEIGHT = 16
_PHRASE_WORDS = 3
_CHUNK_BYTES = 1 << 18

# Averaging scales down each embedding's gradient, so embeddings need a much higher learning rate.
_EMBEDDING_RATE, _OUTPUT_RATE = 20.0, 0.02

FeatureBag = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class QualityModel:
    """One embedding per hash bucket, plus the weights and bias of the two-class softmax layer."""

    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "quality",
    max_documents: int = 4_000,
    max_bytes: int = 12 << 20,
    buckets: int = 1 << 18,
    dimensions: int = 8,
    updates: int = 24_000,
) -> QualityModel:
    """Train on a sample of at most ``max_documents`` labelled documents and ``max_bytes`` of text.

    Null and conflicting labels are ignored. With no labels, the model scores every text 0.5.
    """
    sample = labelled_sample(docs, labels, label_column, max_documents, max_bytes)
    return fit_on_sample(sample, buckets, dimensions, updates)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score``, the probability of label 1, without a shuffle.

    Null and empty texts are scored using only the end-of-text embedding, and long texts are not
    truncated. Duplicate rows get the same score. Rows with a null ID are dropped, other columns are
    preserved unless named ``score``, and empty input returns no rows.
    """
    # Averaging and the output layer are both linear, so precompute one logit per embedding.
    logits = model.embeddings @ (model.output[:, 1] - model.output[:, 0])
    score_batch = partial(
        _score_texts, logits, float(model.bias[1] - model.bias[0]), SpanHasher()
    )
    return with_computed_columns(
        drop_null_doc_ids(docs),
        score_batch,
        "score double",
        text_or_empty(),
        chunk_size=_CHUNK_BYTES,
    )


def fit_on_sample(
    sample: LabelledSample, buckets: int, dimensions: int, updates: int
) -> QualityModel:
    """Train with SGD on one text per step, decaying the learning rate linearly to zero."""
    rng = np.random.default_rng(0)
    embeddings = np.zeros((buckets, dimensions), np.float32)
    output_weights = rng.normal(0, dimensions**-0.5, (dimensions, 2)).astype(np.float32)
    bias = np.zeros(2, np.float32)
    targets = np.eye(2, dtype=np.float32)
    bags = list(_build_feature_bags(sample.texts, buckets))
    sample_indices = (
        rng.choice(len(bags), updates, p=sample.weights / sample.weights.sum())
        if bags
        else []
    )
    for step, sample_idx in enumerate(sample_indices):
        feature_ids, feature_weights = bags[sample_idx]
        vectors = embeddings.take(feature_ids, axis=0)
        mean_embedding = feature_weights @ vectors
        logits = mean_embedding @ output_weights + bias
        exp_logits = np.exp(logits - logits.max())
        scaled_error = (1 - step / updates) * (
            targets[sample.labels[sample_idx]] - exp_logits / exp_logits.sum()
        )
        embeddings[feature_ids] = vectors + np.outer(
            feature_weights, _EMBEDDING_RATE * (output_weights @ scaled_error)
        )
        output_weights += _OUTPUT_RATE * np.outer(mean_embedding, scaled_error)
        bias += _OUTPUT_RATE * scaled_error
    return QualityModel(embeddings, output_weights, bias)


def _score_texts(
    logits: np.ndarray, bias: float, hasher: SpanHasher, texts: pa.Array
) -> Columns:
    logit_sums = np.zeros(len(texts))
    weight_sums = np.zeros(len(texts))
    for feature_ids, bounds, weight in _extract_features(texts, len(logits), hasher):
        logit_sums += weight * arrays.sum_segments(logits.take(feature_ids), bounds)
        weight_sums += weight * np.diff(bounds)
    return [np.exp(-np.logaddexp(0, -(logit_sums / weight_sums + bias)))]


def _build_feature_bags(texts: pa.Array, buckets: int) -> Iterator[FeatureBag]:
    """Yield each text's distinct feature IDs (embedding rows) and their normalised weights."""
    hasher = SpanHasher()
    for batch_slice in arrays.iter_slices(arrays.value_lengths(texts), _CHUNK_BYTES):
        doc_feature_keys = [
            np.repeat(
                arrays.parent_indices(np.diff(bounds)) * buckets + feature_ids, weight
            )
            for feature_ids, bounds, weight in _extract_features(
                texts[batch_slice], buckets, hasher
            )
        ]
        distinct_keys, counts = np.unique(
            np.concatenate(doc_feature_keys), return_counts=True
        )
        split_points = np.flatnonzero(arrays.run_start_mask(distinct_keys // buckets))[
            1:
        ]
        feature_ids = np.split((distinct_keys % buckets).astype(np.int32), split_points)
        for doc_feature_ids, feature_counts in zip(
            feature_ids, np.split(counts, split_points), strict=True
        ):
            yield doc_feature_ids, (feature_counts / feature_counts.sum()).astype(
                np.float32
            )


def _extract_features(
    texts: pa.Array, buckets: int, hasher: SpanHasher
) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """Yield the feature IDs, per-text offsets into them, and weight for each feature type."""

    def to_feature_ids(hashes: np.ndarray) -> np.ndarray:
        return (hashes * np.uint64(buckets - _RESERVED) >> np.uint64(32)).view(
            np.int64
        ) + _RESERVED

    code_points, bounds = arrays.flatten_code_points(texts)
    code_points = np.insert(code_points, bounds, 0x20)
    bounds = bounds + np.arange(len(bounds))
    is_space = arrays.is_space(code_points)
    code_points[is_space] = 0x20

    ngram_hashes = code_points
    in_word = ~(is_space[:-1] & is_space[1:])
    for length in range(2, GRAM_LENGTHS.stop):
        ngram_hashes = extend_hashes(ngram_hashes[:-1], code_points[length - 1 :])
        if length in GRAM_LENGTHS:
            starts = np.flatnonzero(in_word)
            yield to_feature_ids(ngram_hashes[starts]), np.searchsorted(
                starts, bounds
            ), 1
        in_word = in_word[:-1] & ~is_space[length - 1 : -1]

    words = arrays.find_words(code_points, bounds)
    hashes = hasher.load(code_points).spans(words.starts, words.ends)
    yield to_feature_ids(hashes >> np.uint64(32)), words.bounds, 1

    repeat_counts = _count_repeated_phrases(hashes, words.bounds, hasher)
    yield np.full(repeat_counts.sum(), _AGAIN), arrays.sizes_to_offsets(
        repeat_counts
    ), _MARKER_WEIGHT
    yield np.full(len(texts), _END), np.arange(len(bounds)), _MARKER_WEIGHT


def _count_repeated_phrases(
    word_hashes: np.ndarray, bounds: np.ndarray, hasher: SpanHasher
) -> np.ndarray:
    """Count the phrases in each text that already occurred earlier in that text."""
    phrase_counts = np.maximum(np.diff(bounds) - _PHRASE_WORDS + 1, 0)
    starts = arrays.concat_ranges(bounds[:-1], phrase_counts)
    doc_index_bits = len(phrase_counts).bit_length()
    phrase_hashes = hasher.load(word_hashes).spans(
        starts, starts + _PHRASE_WORDS
    ) >> np.uint64(doc_index_bits)
    sorted_keys = np.sort(
        arrays.parent_indices(phrase_counts).view(np.uint64)
        << np.uint64(64 - doc_index_bits)
        | phrase_hashes
    )
    return arrays.sum_segments(
        ~arrays.run_start_mask(sorted_keys), arrays.sizes_to_offsets(phrase_counts)
    ).astype(np.int64)
