"""Compression-based toxicity classification using two Zstandard dictionaries.

One dictionary is trained on toxic text and one on non-toxic text. A window is classified as toxic
if the toxic dictionary saves more than a calibrated number of bytes over the non-toxic one.
Logistic regression converts the number of toxic windows into a document score.

Two preprocessing steps make a few insults detectable in a long text. Each word is encoded as a
fixed-width code, so only whole words match and every match saves the same number of bytes. Each
dictionary is trained only on the discriminative words of its class, since noise from the remaining
words would overwhelm the signal.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8

from tillhouse.llm import arrays
from tillhouse.llm.documents import (
    Columns,
    drop_null_doc_ids,
    text_or_empty,
    with_computed_columns,
)
from tillhouse.llm.hashing import SpanHasher, mix64
from tillhouse.llm.training import LabelledSample, labelled_sample

_CODE_BYTES = 16
_LEVEL = 3
# Zstandard stores a window uncompressed unless it saves enough bytes; padding ensures that it does.
_PADDING = bytes(48)

# A word is discriminative for a class if it is at least _MIN_RATIO times as frequent in that class
# and its log-likelihood ratio reaches a cut-off, selected from _CUT_OFFS by cross-validation.
_MIN_RATIO = 5.0
_CUT_OFFS = (4, 6, 9, 13, 20, 30, 45)
_CALIBRATION_FOLDS = 5
_RIDGE_PENALTY = 0.05


@dataclass(frozen=True)
class CompressionDictionaries:
    """The toxic and non-toxic dictionaries, and the window size in words."""

    toxic: bytes
    ordinary: bytes
    window_words: int

    def gains(
        self, words: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the extra bytes the toxic dictionary saves per window, and per-text offsets."""
        window_counts = -(-np.diff(offsets) // self.window_words)
        starts = np.repeat(
            offsets[:-1], window_counts
        ) + self.window_words * arrays.concat_ranges(0, window_counts)
        windows = [
            _PADDING + codes
            for codes in _encode_words(words, np.append(starts, len(words)))
        ]
        toxic_sizes, non_toxic_sizes = (
            _compressed_sizes(windows, d) for d in (self.toxic, self.ordinary)
        )
        return non_toxic_sizes - toxic_sizes, arrays.sizes_to_offsets(window_counts)


@dataclass(frozen=True)
class ToxicityModel:
    """Dictionaries, the gain threshold for toxic windows, and logistic regression coefficients."""

    dictionaries: CompressionDictionaries
    threshold: int
    coefficients: np.ndarray


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "toxic",
    max_documents: int = 8_000,
    max_bytes: int = 24 << 20,
    window_words: int = 32,
    dictionary_bytes: int = 1 << 16,
) -> ToxicityModel:
    """Train on a sample of at most ``max_documents`` labelled documents and ``max_bytes`` of text.

    Null and conflicting labels are ignored. Without labels, every text will score 0.5.
    """
    sample = labelled_sample(docs, labels, label_column, max_documents, max_bytes)
    return fit_on_sample(sample, window_words, dictionary_bytes)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score`` (0 to 1), ``n_windows`` and ``n_toxic_windows`` without a shuffle.

    Null and empty texts score the same as a text with no toxic windows, and long texts are scored
    in full. Duplicate rows get the same score. Rows with a null id are dropped, and other columns
    are preserved unless an output column has the same name. Empty input returns no rows.
    """
    schema = "score double, n_windows long, n_toxic_windows long"
    score_batch = partial(_score_texts, model, SpanHasher())
    return with_computed_columns(
        drop_null_doc_ids(docs), score_batch, schema, make_valid_utf8(text_or_empty())
    )


def fit_on_sample(
    sample: LabelledSample, window_words: int, dictionary_bytes: int
) -> ToxicityModel:
    """Calibrate by cross-validation, then train the final dictionaries on the full sample."""
    words, offsets = _words(sample.texts, SpanHasher())
    word_counts = np.diff(offsets)
    folds = np.arange(len(sample.labels)) % _CALIBRATION_FOLDS
    trainer = _DictionaryTrainer(
        words, offsets, sample.labels == 1, window_words, dictionary_bytes
    )
    cut_off = trainer.best_cut_off(folds, sample)
    thresholds = range(_CODE_BYTES // 4, 4 * _CODE_BYTES, _CODE_BYTES // 4)
    window_counts = np.zeros(len(folds))
    toxic_counts = np.zeros((len(thresholds), len(folds)))
    for fold in range(_CALIBRATION_FOLDS):
        holdout_mask = folds == fold
        gains, window_offsets = trainer.train(~holdout_mask, cut_off).gains(
            words[np.repeat(holdout_mask, word_counts)],
            arrays.sizes_to_offsets(word_counts[holdout_mask]),
        )
        window_counts[holdout_mask] = np.diff(window_offsets)
        toxic_counts[:, holdout_mask] = [
            arrays.sum_segments(gains > threshold, window_offsets)
            for threshold in thresholds
        ]
    fits = [
        _fit_logistic_regression(_calibration_features(counts, window_counts), sample)
        for counts in toxic_counts
    ]
    best_index = int(np.argmin([loss for loss, _ in fits]))
    return ToxicityModel(
        trainer.train(folds >= 0, cut_off), thresholds[best_index], fits[best_index][1]
    )


class _DictionaryTrainer:
    """Trains dictionaries on any subset of the sample's texts."""

    def __init__(
        self,
        words: np.ndarray,
        offsets: np.ndarray,
        is_toxic: np.ndarray,
        window_words: int,
        size: int,
    ) -> None:
        self._words = words
        self._bounds = offsets
        self._toxic = is_toxic
        self._window, self._size = window_words, size
        self._numbers = pa.array(words).dictionary_encode().indices.to_numpy()
        self._vocabulary = int(self._numbers.max(initial=-1)) + 1
        doc_word_pairs = np.sort(
            arrays.parent_indices(np.diff(offsets)) << 32 | self._numbers
        )
        self._user, self._used = np.divmod(
            doc_word_pairs[arrays.run_start_mask(doc_word_pairs)], 1 << 32
        )

    def best_cut_off(self, folds: np.ndarray, sample: LabelledSample) -> float:
        """Return the cut-off whose selected toxic words best predict the held-out labels."""
        counts = np.zeros((len(_CUT_OFFS), len(folds)))
        for fold in np.unique(folds):
            train_mask = folds != fold
            word_scores = self._strengths(
                train_mask & self._toxic, train_mask & ~self._toxic
            )[self._used]
            for match_counts, cut_off in zip(counts, _CUT_OFFS, strict=True):
                match_counts += ~train_mask * np.bincount(
                    self._user[word_scores >= cut_off], minlength=len(folds)
                )
        window_counts = np.diff(self._bounds) / self._window
        return _CUT_OFFS[
            np.argmin(
                [
                    _fit_logistic_regression(
                        _calibration_features(c, window_counts), sample
                    )[0]
                    for c in counts
                ]
            )
        ]

    def train(self, train_mask: np.ndarray, cut_off: float) -> CompressionDictionaries:
        """Train both dictionaries on the texts selected by ``train_mask``."""
        toxic_mask = train_mask & self._toxic
        non_toxic_mask = train_mask & ~self._toxic
        return CompressionDictionaries(
            self._dictionary(
                toxic_mask, self._strengths(toxic_mask, non_toxic_mask) >= cut_off
            ),
            self._dictionary(
                non_toxic_mask, self._strengths(non_toxic_mask, toxic_mask) >= cut_off
            ),
            self._window,
        )

    def _dictionary(self, text_mask: np.ndarray, vocabulary_mask: np.ndarray) -> bytes:
        word_mask = vocabulary_mask[self._numbers] & np.repeat(
            text_mask, np.diff(self._bounds)
        )
        offsets = np.unique(np.searchsorted(np.flatnonzero(word_mask), self._bounds))
        samples = _encode_words(self._words[word_mask], offsets)
        try:
            dictionary = zstandard.train_dictionary(
                self._size,
                samples,
                k=4 * _CODE_BYTES,
                d=8,
                split_point=1.0,
                level=_LEVEL,
            )
        except zstandard.ZstdError:
            # Not enough training data, so fall back to the raw samples as the dictionary.
            return b"".join(samples)[-self._size :]
        return dictionary.as_bytes()

    def _strengths(self, target_mask: np.ndarray, other_mask: np.ndarray) -> np.ndarray:
        """Return each word's log-likelihood ratio, or 0 unless far more common in target texts."""
        target_freq, other_freq = (
            np.bincount(self._used[text_mask[self._user]], minlength=self._vocabulary)
            for text_mask in (target_mask, other_mask)
        )
        target_share = (target_freq.sum() + 1) / (
            target_freq.sum() + other_freq.sum() + 2
        )
        total_freq = np.maximum(target_freq + other_freq, 1)
        llr = target_freq * np.log(
            np.maximum(target_freq, 1) / (total_freq * target_share)
        )
        llr += other_freq * np.log(
            np.maximum(other_freq, 1) / (total_freq * (1 - target_share))
        )
        return llr * (
            target_freq / target_share >= _MIN_RATIO * other_freq / (1 - target_share)
        )


def _score_texts(model: ToxicityModel, hasher: SpanHasher, texts: pa.Array) -> Columns:
    gains, offsets = model.dictionaries.gains(*_words(texts, hasher))
    toxic_counts = arrays.sum_segments(gains > model.threshold, offsets)
    window_counts = np.diff(offsets)
    return (
        _sigmoid(
            _calibration_features(toxic_counts, window_counts) @ model.coefficients
        ),
        window_counts,
        toxic_counts.astype(np.int64),
    )


def _words(texts: pa.Array, hasher: SpanHasher) -> tuple[np.ndarray, np.ndarray]:
    """Return lowercased word hashes and per-text offsets. ASCII punctuation also delimits words."""
    translation_table = np.array(
        [b if b > 127 or chr(b).isalnum() else 0x20 for b in range(256)], np.uint8
    )
    hashes = [np.zeros(0, np.uint64)]
    counts = [np.zeros(0, np.int64)]
    for chunk in arrays.iter_slices(arrays.value_lengths(texts), arrays.CHUNK_BYTES):
        data, offsets = arrays.flatten_bytes(pc.utf8_lower(texts[chunk]))
        words = arrays.find_words(translation_table[data], offsets)
        hashes.append(hasher.load(data).spans(words.starts, words.ends))
        counts.append(np.diff(words.bounds))
    return np.concatenate(hashes), arrays.sizes_to_offsets(np.concatenate(counts))


def _encode_words(words: np.ndarray, offsets: np.ndarray) -> list[bytes]:
    """Encode words as fixed-width codes, with one byte string per pair of adjacent offsets."""
    codes = np.column_stack([words, mix64(words)]).tobytes()
    return [
        codes[start:end] for start, end in pairwise((offsets * _CODE_BYTES).tolist())
    ]


def _compressed_sizes(windows: list[bytes], dictionary: bytes) -> np.ndarray:
    """Return the compressed size of each window.

    The dictionary is loaded as raw content, as its entropy tables would randomly favour one class.
    """
    raw_dictionary = zstandard.ZstdCompressionDict(
        _PADDING + dictionary, zstandard.DICT_TYPE_RAWCONTENT
    )
    compress = zstandard.ZstdCompressor(_LEVEL, raw_dictionary).compress
    return np.fromiter(map(len, map(compress, windows)), np.int64, len(windows))


def _calibration_features(
    toxic_counts: np.ndarray, window_counts: np.ndarray
) -> np.ndarray:
    """Build the regression features. Text length only contributes if there are toxic windows."""
    has_toxic = toxic_counts > 0
    return np.column_stack(
        [
            np.ones(len(toxic_counts)),
            has_toxic,
            np.log1p(toxic_counts),
            has_toxic * np.log1p(window_counts),
        ]
    )


def _fit_logistic_regression(
    features: np.ndarray, sample: LabelledSample
) -> tuple[float, np.ndarray]:
    """Fit a ridge logistic regression with damped Newton steps; return loss and coefficients."""
    coefficients = np.zeros(features.shape[1])
    ridge = _RIDGE_PENALTY * np.eye(features.shape[1])
    for _ in range(40):
        scores = _sigmoid(features @ coefficients)
        gradient = (
            features.T @ (sample.weights * (scores - sample.labels))
            + ridge @ coefficients
        )
        hessian = (
            features.T * sample.weights * scores * (1 - scores)
        ) @ features + ridge
        coefficients -= 0.5 * np.linalg.solve(hessian, gradient)
    margins = (2 * sample.labels - 1) * (features @ coefficients)
    return float(sample.weights @ np.logaddexp(0, -margins)), coefficients


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
