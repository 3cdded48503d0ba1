"""Test the hidden Markov model against brute-force path enumeration and a unigram baseline."""

import math
import random
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, pmod, when

from tests.llm.corpus import (
    make_documents,
    normalize_rows,
    prose,
    sorted_rows,
    with_edge_case_rows,
)
from tillhouse.llm import language_model
from tillhouse.llm.arrays import sizes_to_offsets
from tillhouse.llm.hidden_markov import HiddenMarkovModel
from tillhouse.llm.language_model import score_documents

MODEL = HiddenMarkovModel.from_counts(
    np.random.default_rng(1).random((1 + 3 + 4, 3)) * 10
)
SEQUENCES = [[2], [0, 3, 3, 1, 2], [1, 1], [3, 0, 2, 2, 1], [0, 1, 2]]
FLAT_SEQUENCES = np.concatenate(SEQUENCES), sizes_to_offsets(list(map(len, SEQUENCES)))


def path_probabilities(symbols):
    return {
        path: MODEL.start[path[0]]
        * math.prod(MODEL.transitions[transition] for transition in pairwise(path))
        * math.prod(MODEL.emissions[symbols, path])
        for path in product(range(3), repeat=len(symbols))
    }


def test_forward_algorithm_matches_path_enumeration():
    expected = [
        math.log10(sum(path_probabilities(symbols).values())) for symbols in SEQUENCES
    ]
    assert MODEL.log_likelihoods(*FLAT_SEQUENCES) == pytest.approx(expected)


def test_expected_counts_match_path_enumeration():
    expected = MODEL.no_counts()
    for symbols in SEQUENCES:
        path_probs = path_probabilities(symbols)
        for path, probability in path_probs.items():
            row_indices = [
                0,
                *(1 + state for state in path[:-1]),
                *(4 + symbol for symbol in symbols),
            ]
            np.add.at(
                expected,
                (row_indices, path * 2),
                probability / sum(path_probs.values()),
            )
    assert MODEL.expected_counts(*FLAT_SEQUENCES) == pytest.approx(expected)


def test_counts_are_exact_and_model_beats_unigram_baseline_on_held_out_texts(spark):
    rng = random.Random(12)
    other_language = str.maketrans("aeiou", "YXQJC")
    texts = [
        prose(rng, rng.randint(20, 600)).translate(char_map)
        for char_map in [{}, other_language] * 150
    ]
    long_words = " ".join(["x" * 5000] * 400)
    rows = with_edge_case_rows(
        [*enumerate(texts), (8000, prose(rng, 100_000)), (8001, long_words)]
    )
    docs = make_documents(spark, rows)
    is_train = when(pmod("doc_id", lit(5)) > 0, True)

    tokenized_rows = [
        (doc_id, [*text.encode().lower().split(), "end"])
        for doc_id, text in normalize_rows(rows)
    ]
    counts = Counter(
        token for doc_id, tokens in tokenized_rows if doc_id % 5 for token in tokens
    )
    total = counts.total()
    expected = sorted(
        (
            (
                doc_id,
                len(tokens),
                doc_id % 5 == 0,
                sum(token in counts for token in tokens),
                total,
            ),
            sum(
                math.log10((counts[token] + 1) / (total + len(counts) + 1))
                for token in tokens
            ),
        )
        for doc_id, tokens in tokenized_rows
    )
    columns = (
        "doc_id",
        "n_tokens",
        "held_out",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )
    low_limit_rows, high_limit_rows = (
        sorted_rows(
            score_documents(docs, is_train, symbol_words=100, frequent_words=limit),
            *columns,
        )
        for limit in (300, 100_000)
    )
    for actual in (low_limit_rows, high_limit_rows):
        assert [row[:5] for row in actual] == [stats for stats, _ in expected]
        assert [row[5] for row in actual] == pytest.approx(
            [base_score for _, base_score in expected], rel=1e-12
        )
    assert [row[6] for row in low_limit_rows] == pytest.approx(
        [row[6] for row in high_limit_rows]
    )
    held_out = [row for row in low_limit_rows if row[2] and row[1] > 100]
    assert all(
        0 > score > base_score + 0.15 * n_tokens
        for _, n_tokens, *_, base_score, score in held_out
    )


def test_text_probabilities_sum_to_one(spark):
    words = ["a", "b", "c"]
    train_texts = ["", "a", "b", "c", "a b"] * 3000
    held_out_texts = [
        " ".join(tokens) for size in range(8) for tokens in product(words, repeat=size)
    ]
    docs = make_documents(spark, enumerate(train_texts + held_out_texts))
    result = score_documents(
        docs, col("doc_id") < len(train_texts), symbol_words=1, iterations=2
    )
    assert (
        0.98 < result.filter("held_out").agg(F.sum(F.pow(10, "score"))).first()[0] <= 1
    )


def test_handles_empty_training_set_and_empty_input(spark):
    result = score_documents(
        make_documents(spark, [(1, "a b"), (2, None)]), lit(False), iterations=1
    )
    assert sorted_rows(result, "n_tokens", "n_known", "train_tokens", "base_score") == [
        (1, 0, 0, 0.0),
        (3, 0, 0, 0.0),
    ]
    assert (
        score_documents(make_documents(spark, []), lit(True), iterations=1).collect()
        == []
    )


def test_frequent_long_word_is_counted_exactly_and_skips_rare_word_join(
    spark, monkeypatch
):
    rare_word_counts = []
    original_rare_word_terms = language_model._rare_word_terms

    def rare_word_terms_spy(encoded_df, *args):
        rare_word_counts.append(encoded_df.select(explode("rare")).count())
        return original_rare_word_terms(encoded_df, *args)

    monkeypatch.setattr(language_model, "_rare_word_terms", rare_word_terms_spy)
    frequent_word, rare_word, unseen_word = (
        f"{'la' * 40}{middle}{'lo' * 40}" for middle in "abc"
    )
    rows = [
        *((doc_id, frequent_word) for doc_id in range(30)),
        (30, rare_word),
        (31, f"{rare_word} {unseen_word}"),
    ]
    result = score_documents(
        make_documents(spark, rows), col("doc_id") < 31, iterations=1
    )
    # The training set has 62 tokens (3 distinct), of which 31 are end-of-document markers.
    probabilities = [31 * 32 / 66**2] * 30 + [2 * 32 / 66**2, 2 * 1 * 32 / 66**3]
    assert sorted_rows(result, "doc_id", "n_known", "base_score") == [
        (doc_id, 2, pytest.approx(np.log10(probability)))
        for doc_id, probability in enumerate(probabilities)
    ]
    assert rare_word_counts == [3]
