"""Score documents with a hidden Markov language model trained on the corpus itself.

The hidden states emit symbols. The most frequent words and the end-of-text token have dedicated
symbols. Every other word is emitted as a word class, determined by its suffix bytes, and then drawn
from that class in proportion to its count; singletons estimate the class's unseen-word probability.
This keeps the model sent to tasks at a fixed size, while a table holds the exact count of every
word in the corpus.

Counts of frequent words are shipped with the model, and only rare words are joined to that table.
This keeps the join small and free of hot keys.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    expr,
    length,
    lit,
    log10,
    size,
)

from tillhouse.llm import arrays
from tillhouse.llm.documents import (
    DOCUMENT_KEY,
    Columns,
    annotate,
    document_key_columns,
    drop_null_doc_ids,
    checkpoint_to_parquet,
    text_or_empty,
    with_computed_columns,
)
from tillhouse.llm.hashing import mix64
from tillhouse.llm.hidden_markov import HiddenMarkovModel

# Symbol IDs fit in 16 bits: word classes first, then end-of-text, then the most frequent words.
_CLASSES, _CLASS_BYTES = 1024, 3
_END_SYMBOL = _CLASSES
_MAX_SYMBOL_WORDS = 2**16 - _END_SYMBOL - 1

# Longer words are replaced by a digest, so frequent ones can still be shipped with the model.
_WORD_BYTES = 48

_CHUNK_BYTES = 8 << 20
_ENCODED_SCHEMA = (
    "doc_id long, version int, train boolean, symbols binary, rare array<binary>, "
    "log_counts double, log_shares double"
)


def score_documents(
    docs: DataFrame,
    train: Column,
    states: int = 8,
    iterations: int = 5,
    symbol_words: int = 8_192,
    frequent_words: int = 1 << 19,
    training_span: int = 256,
) -> DataFrame:
    """Train on the documents where ``train`` is true, then score every document.

    Text is tokenised on ASCII whitespace with A to Z lowercased, and gets one end-of-text token.
    Adds these columns:

    - ``score``: the model's exact log10 probability of the whole text;
    - ``base_score``: the same under a unigram baseline with add-one smoothing;
    - ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens`` and ``held_out``.

    Each of the ``iterations`` reads all training tokens, split into sequences of at most
    ``training_span`` tokens to bound memory use. ``frequent_words`` limits the vocabulary sent to
    tasks and doesn't affect the result.

    A null or empty text has only the end-of-text token, and a null ``train`` is treated as false.
    Without training documents, ``base_score`` is 0. Ties in word count are broken by byte order.
    Duplicate rows each contribute to training and get the same scores. Rows with a null ID are
    dropped, other columns are preserved unless an output column has the same name, and empty input
    returns no rows.
    """
    if not 0 <= symbol_words <= min(frequent_words, _MAX_SYMBOL_WORDS):
        raise ValueError(
            f"symbol_words may not exceed frequent_words or {_MAX_SYMBOL_WORDS}"
        )
    docs = drop_null_doc_ids(docs).withColumn("held_out", ~coalesce(train, lit(False)))
    texts_df = docs.select(
        *document_key_columns(),
        text_or_empty().alias("text"),
        expr("NOT held_out AS train"),
    )
    counts = checkpoint_to_parquet(
        _word_counts(texts_df.filter("train")), "word-counts"
    )
    lexicon = _Lexicon.of(
        counts, texts_df.filter("train").count(), symbol_words, frequent_words
    )
    encoded = checkpoint_to_parquet(
        texts_df.mapInArrow(lexicon.encode, _ENCODED_SCHEMA), "symbols"
    )

    model = HiddenMarkovModel.initial(lexicon.symbol_frequencies(), states)
    for _ in range(iterations):
        model = _baum_welch_step(encoded.filter("train"), model, training_span)

    scored = with_computed_columns(
        encoded,
        partial(_forward, model),
        "log_symbols double",
        col("symbols"),
        chunk_size=1 << 22,
    )
    return annotate(
        docs,
        _combine_scores(scored, _rare_word_terms(encoded, counts, lexicon), lexicon),
    )


@dataclass(frozen=True)
class _Lexicon:
    """Frequent words and their counts in descending count order, plus corpus-wide totals."""

    words: pa.Array
    counts: np.ndarray
    symbol_words: int
    class_tokens: np.ndarray
    class_unseen: np.ndarray
    texts: int
    tokens: int
    distinct: int

    @classmethod
    def of(
        cls, counts: DataFrame, n_texts: int, symbol_words: int, frequent_words: int
    ) -> _Lexicon:
        """Build a lexicon, collecting one row per class and at most ``frequent_words`` words."""
        totals = np.zeros((_CLASSES, 3), np.int64)
        agg_exprs = F.sum("count"), count_if(col("count") == 1), F.count("*")
        for word_class, *values in (
            counts.groupBy("word_class").agg(*agg_exprs).collect()
        ):
            totals[word_class] = values
        top_words = _most_frequent_words(counts, frequent_words)
        words = top_words["word"].combine_chunks()
        frequencies = top_words["count"].to_numpy()
        symbol_classes = _word_classes(words[:symbol_words])
        symbol_counts = frequencies[:symbol_words]
        return cls(
            words.cast(pa.large_binary()),
            frequencies,
            len(symbol_counts),
            totals[:, 0] - np.bincount(symbol_classes, symbol_counts, _CLASSES),
            totals[:, 1]
            - np.bincount(symbol_classes, symbol_counts == 1, _CLASSES)
            + 1,
            n_texts,
            tokens=int(totals[:, 0].sum()) + n_texts,
            distinct=int(totals[:, 2].sum()) + (n_texts > 0),
        )

    def symbol_frequencies(self) -> np.ndarray:
        """Return each symbol's training count with add-one smoothing."""
        observed_counts = [
            self.class_tokens,
            [self.texts],
            self.counts[: self.symbol_words],
        ]
        return np.concatenate(observed_counts) + 1

    def encode(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each text's symbols, rare words and log sums, treating all rare words as unseen."""
        counts_or_zero = np.append(self.counts, 0)
        for batch in arrays.rebatch_by_size(batches, "text", _CHUNK_BYTES):
            tokens, offsets = arrays.split_words(pc.ascii_lower(batch["text"]))
            tokens = tokens.dictionary_encode()
            words = _hash_long_words(tokens.dictionary)
            word_ids = tokens.indices.to_numpy()
            ranks = pc.index_in(words, self.words).fill_null(len(self.words)).to_numpy()
            counts = counts_or_zero[ranks]
            classes = _word_classes(words)
            is_symbol_word = ranks < self.symbol_words
            unseen_counts = self.class_unseen[classes]
            in_class_probs = np.where(counts > 0, counts, unseen_counts) / (
                self.class_tokens[classes] + unseen_counts
            )
            symbols = np.where(is_symbol_word, _END_SYMBOL + 1 + ranks, classes).astype(
                "<u2"
            )[word_ids]
            symbols = np.insert(symbols, offsets[1:], _END_SYMBOL).view(np.uint8)
            sequences = arrays.binary_array(
                symbols, 2 * (offsets + np.arange(len(offsets)))
            )
            rare_positions = np.flatnonzero((counts == 0)[word_ids])
            rare_words = words.cast(pa.binary()).take(word_ids[rare_positions])
            yield pa.record_batch(
                {name: batch[name] for name in (*DOCUMENT_KEY, "train")}
                | {
                    "symbols": sequences.cast(pa.binary()),
                    "rare": pa.ListArray.from_arrays(
                        np.searchsorted(rare_positions, offsets), rare_words
                    ),
                    "log_counts": arrays.sum_segments(
                        np.log10(counts + 1)[word_ids], offsets
                    ),
                    "log_shares": arrays.sum_segments(
                        np.where(is_symbol_word, 0, np.log10(in_class_probs))[word_ids],
                        offsets,
                    ),
                }
            )


def _hash_long_words(words: pa.Array) -> pa.Array:
    """Replace each long word with a space, its SHA-256 digest and its suffix bytes.

    The space prevents collisions with real words, and the suffix preserves the word class.
    """
    is_long = pa.array(arrays.value_lengths(words) > _WORD_BYTES)
    long_words = words.filter(is_long).to_pylist()
    hashed_words = [
        b" " + sha256(word).digest() + word[-_CLASS_BYTES:] for word in long_words
    ]
    return pc.replace_with_mask(words, is_long, pa.array(hashed_words, words.type))


def _word_classes(words: pa.Array) -> np.ndarray:
    data, offsets = arrays.flatten_bytes(words)
    suffixes = np.zeros(len(words), np.uint64)
    for i in range(1, _CLASS_BYTES + 1):
        suffixes = (
            suffixes << np.uint64(8) | data[np.maximum(offsets[1:] - i, offsets[:-1])]
        )
    return (mix64(suffixes) % _CLASSES).astype(np.int32)


def _word_counts(texts_df: DataFrame) -> DataFrame:
    """Return ``(word, word_class, count)``, pre-aggregating within each task."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.rebatch_by_size(batches, "text", 2 * _CHUNK_BYTES):
            tokens, _ = arrays.split_words(pc.ascii_lower(batch["text"]))
            words, counts = tokens.value_counts().flatten()
            yield pa.record_batch(
                {
                    "word": _hash_long_words(words).cast(pa.binary()),
                    "word_class": _word_classes(words),
                    "count": counts,
                }
            )

    partial_counts = texts_df.select("text").mapInArrow(
        count_words, "word binary, word_class int, count long"
    )
    return partial_counts.groupBy("word", "word_class").agg(
        F.sum("count").alias("count")
    )


def _most_frequent_words(counts: DataFrame, limit: int) -> pa.Table:
    """Return all words above a count threshold, most frequent first.

    The threshold is at least 1 and is chosen from a histogram so that at most ``limit`` words
    exceed it. The histogram is safe to collect: N tokens have fewer than sqrt(2 N) distinct counts.
    """
    histogram = counts.groupBy("count").agg(F.count("*").alias("words")).toArrow()
    histogram = histogram.sort_by([("count", "descending")])
    exceeds_limit = np.cumsum(histogram["words"].to_numpy()) > limit
    threshold = int(histogram["count"].to_numpy()[exceeds_limit].max(initial=1))
    top_words = (
        counts.filter(col("count") > threshold).select("word", "count").toArrow()
    )
    return top_words.sort_by([("count", "descending"), ("word", "ascending")])


def _decode_sequences(symbols: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = arrays.flatten_bytes(symbols)
    return data.view("<u2"), offsets // 2


def _forward(model: HiddenMarkovModel, symbols: pa.Array) -> Columns:
    return [model.log_likelihoods(*_decode_sequences(symbols))]


def _baum_welch_step(
    encoded: DataFrame, model: HiddenMarkovModel, span_length: int
) -> HiddenMarkovModel:
    """Compute expected counts per task, sum them in Spark and re-estimate the model."""
    state_columns = [f"state_{i}" for i in range(len(model.start))]

    def compute_expected_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = model.no_counts()
        for batch in batches:
            symbols, offsets = _decode_sequences(batch["symbols"])
            span_counts = -(-np.diff(offsets) // span_length)
            starts = np.repeat(
                offsets[:-1], span_counts
            ) + span_length * arrays.concat_ranges(0, span_counts)
            counts += model.expected_counts(symbols, np.append(starts, len(symbols)))
        nonzero_rows = np.flatnonzero(counts.any(axis=1))
        yield pa.record_batch(
            [nonzero_rows, *counts[nonzero_rows].T], ["row", *state_columns]
        )

    schema = ", ".join(["row long", *(f"{name} double" for name in state_columns)])
    partial_counts = encoded.select("symbols").mapInArrow(
        compute_expected_counts, schema
    )
    totals = partial_counts.groupBy("row").sum(*state_columns).toArrow()
    counts = model.no_counts()
    counts[totals["row"].to_numpy()] = np.column_stack(totals.columns[1:])
    return HiddenMarkovModel.from_counts(counts)


def _rare_word_terms(
    encoded: DataFrame, counts: DataFrame, lexicon: _Lexicon
) -> DataFrame:
    """Compute per-document score corrections for rare words that were seen in training."""
    count = col("count")
    min_frequent_count = int(lexicon.counts.min(initial=lexicon.tokens + 1))
    rare_counts = counts.filter(count < min_frequent_count)
    unseen_counts = expr(
        f"array({', '.join(map(str, lexicon.class_unseen.astype(np.int64)))})"
    )
    return (
        encoded.select(*DOCUMENT_KEY, explode("rare").alias("word"))
        .join(rare_counts, "word")
        .groupBy(*DOCUMENT_KEY)
        .agg(
            F.count("*").alias("n_known"),
            F.sum(log10(count + 1)).alias("base_score"),
            F.sum(log10(count / unseen_counts[col("word_class")])).alias("score"),
        )
    )


def _combine_scores(
    scored: DataFrame, rare_terms: DataFrame, lexicon: _Lexicon
) -> DataFrame:
    """Sum the frequent-word and rare-word terms for each document.

    Duplicate rows contribute to both once per copy, so the sums are divided by the copy count.
    """
    n_tokens = (length("symbols") / 2).cast("long")
    log_end_count = math.log10(lexicon.texts + 1)
    log_total_count = math.log10(lexicon.tokens + lexicon.distinct + 1)
    frequent_terms = scored.select(
        *DOCUMENT_KEY,
        n_tokens.alias("n_tokens"),
        (n_tokens - size("rare") - int(lexicon.texts == 0)).alias("n_known"),
        (col("log_counts") + log_end_count - n_tokens * log_total_count).alias(
            "base_score"
        ),
        (col("log_symbols") + col("log_shares")).alias("score"),
    )
    n_copies = F.count("n_tokens")
    return (
        frequent_terms.unionByName(rare_terms, allowMissingColumns=True)
        .groupBy(*DOCUMENT_KEY)
        .agg(
            F.max("n_tokens").alias("n_tokens"),
            (F.sum("n_known") / n_copies).cast("long").alias("n_known"),
            lit(lexicon.tokens).cast("long").alias("train_tokens"),
            (F.sum("base_score") / n_copies).alias("base_score"),
            (F.sum("score") / n_copies).alias("score"),
        )
    )
