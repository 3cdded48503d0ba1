"""Tests for word- and byte-level substring deduplication and their indexes against brute force."""

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    make_documents,
    normalize_rows,
    prose,
    sorted_rows,
    with_edge_case_rows,
)
from tillhouse.llm import passages
from tillhouse.llm.arrays import sizes_to_offsets
from tillhouse.llm.fm_index import FMIndex, WaveletTree
from tillhouse.llm.substring_dedup import remove_repeated_words
from tillhouse.llm.suffix_array import common_prefixes, doubling_sort, two_stage_sort
from tillhouse.llm.suffix_dedup import remove_repeated_bytes

REPETITIVE_BYTES = st.lists(
    st.tuples(
        st.sampled_from([b"\x00", b"a", b"b", b"ab", b"cba", b"\xff"]),
        st.integers(1, 12),
    )
).map(lambda runs: b"".join(chunk * count for chunk, count in runs))


def brute_force_word_repeats(rows, window):
    rows = [(doc_id, text.encode().split()) for doc_id, text in normalize_rows(rows)]
    first_doc_by_ngram = {}
    for doc_id, words in sorted(rows):
        for pos in range(len(words) - window + 1):
            first_doc_by_ngram.setdefault(tuple(words[pos : pos + window]), doc_id)
    results = []
    for doc_id, words in rows:
        removed_positions = set()
        for pos in range(len(words) - window + 1):
            if first_doc_by_ngram[tuple(words[pos : pos + window])] < doc_id:
                removed_positions.update(range(pos, pos + window))
        deduped_bytes = b" ".join(
            word for pos, word in enumerate(words) if pos not in removed_positions
        )
        results.append(
            (doc_id, len(words), len(removed_positions), deduped_bytes.decode())
        )
    return sorted(results)


def brute_force_byte_repeats(rows, window):
    rows = [(doc_id, text.encode()) for doc_id, text in normalize_rows(rows)]
    ngram_counts = Counter(
        data[pos : pos + window]
        for _, data in set(rows)
        for pos in range(len(data) - window + 1)
    )
    results = []
    for doc_id, data in rows:
        removed_mask = np.zeros(len(data), bool)
        for pos in range(len(data) - window + 1):
            if ngram_counts[data[pos : pos + window]] > 1:
                removed_mask[pos : pos + window] = True
        boundaries = np.flatnonzero(
            np.diff(removed_mask, prepend=False, append=False)
        ).tolist()
        spans = list(zip(boundaries[::2], boundaries[1::2], strict=True))
        deduped_bytes = np.frombuffer(data, np.uint8)[~removed_mask].tobytes()
        results.append(
            (doc_id, len(data), int(removed_mask.sum()), spans, deduped_bytes)
        )
    return sorted(results)


def assert_words_right(spark, rows, window, **options):
    result = remove_repeated_words(make_documents(spark, rows), window, **options)
    actual = sorted_rows(result, "doc_id", "n_words", "n_removed", "kept")
    assert actual == brute_force_word_repeats(rows, window)


def assert_bytes_right(spark, rows, window, **options):
    result = remove_repeated_bytes(make_documents(spark, rows), window, **options)
    actual = sorted_rows(result, "doc_id", "n_bytes", "n_removed", "spans", "kept")
    assert actual == brute_force_byte_repeats(rows, window)


def make_repetitive_corpus():
    """Build a corpus of exact and near duplicates, whitespace variants and in-document repeats."""
    rng = random.Random(1)
    original = prose(rng, 300)
    passage = prose(rng, 75)
    texts = [prose(rng, rng.randint(5, 200)) for _ in range(20)] + [original] * 25
    for _ in range(40):
        words = original.split()
        words[rng.randrange(300)] = prose(rng, rng.randint(0, 2))
        texts.append(" ".join(words))
    for separator in (" ", " ", "\n", " \t "):
        texts.append(
            f"{prose(rng, 30)} {passage.replace(' ', separator)} {prose(rng, 9)}"
        )
    repeated = prose(rng, 90)
    texts += [
        "a" * 400,
        "b" * 401,
        "ha " * 200,
        "ha " * 60,
        f"{repeated} and {repeated}",
        "éè" * 101,
    ]
    rng.shuffle(texts)
    return with_edge_case_rows(list(enumerate(texts)))


@settings(max_examples=300, deadline=None)
@given(st.one_of(st.binary(max_size=60), REPETITIVE_BYTES))
def test_suffix_and_lcp_arrays_match_brute_force(data):
    text = np.frombuffer(data, np.uint8)
    expected = sorted(range(len(data)), key=lambda pos: data[pos:])
    suffix_array = two_stage_sort(text)
    assert suffix_array.tolist() == doubling_sort(text).tolist() == expected
    for rank, length in enumerate(common_prefixes(text, suffix_array)):
        suffix = data[expected[rank] :]
        prev_suffix = data[expected[rank - 1] :] if rank else b""
        assert (
            suffix[:length] == prev_suffix[:length]
            and suffix[: length + 1] != prev_suffix[: length + 1]
        )


@settings(max_examples=100, deadline=None)
@given(st.lists(st.integers(0, 9), min_size=1, max_size=150), st.data())
def test_wavelet_tree_counts_symbols(values, data):
    symbols = np.unique(values, return_inverse=True)[1]
    start, end = sorted(data.draw(st.integers(0, len(values))) for _ in range(2))
    alphabet = np.unique(symbols)
    ranks, smaller_counts = WaveletTree(symbols).ranks(
        alphabet, np.tile([[start], [end]], len(alphabet))
    )
    assert ranks.tolist() == [
        [(symbols[:pos] == s).sum() for s in alphabet] for pos in (start, end)
    ]
    assert smaller_counts.tolist() == [(symbols[start:end] < s).sum() for s in alphabet]


@settings(max_examples=150, deadline=None)
@given(st.lists(st.text("abc", min_size=1, max_size=25), min_size=1, max_size=6))
def test_matching_statistics_returns_longest_matches_in_earlier_texts(texts):
    symbols = np.unique(list("".join(texts)), return_inverse=True)[1]
    offsets = sizes_to_offsets([len(text) for text in texts])
    doc_ranks = np.arange(len(texts)) // 2
    index = FMIndex(symbols, offsets, doc_ranks)
    expected = [
        max(
            n
            for n in range(len(text) - pos + 1)
            if text[pos : pos + n] in "|".join(texts[: 2 * doc_rank])
        )
        for text, doc_rank in zip(texts, doc_ranks, strict=True)
        for pos in range(len(text))
    ]
    assert (
        index.matching_statistics(
            symbols, offsets[:-1], offsets[1:], doc_ranks
        ).tolist()
        == expected
    )


@pytest.mark.parametrize("window", [1, 50])
def test_word_dedup_matches_brute_force(spark, window):
    assert_words_right(spark, make_repetitive_corpus(), window)


@pytest.mark.parametrize("window", [7, 400])
def test_byte_dedup_matches_brute_force(spark, window):
    assert_bytes_right(spark, make_repetitive_corpus(), window)


@pytest.mark.parametrize(
    ("check", "window"), [(assert_words_right, 50), (assert_bytes_right, 400)]
)
def test_groups_exceeding_shard_size_are_split_without_losing_matches(
    spark, monkeypatch, check, window
):
    calls, original_deal = [], passages._deal
    monkeypatch.setattr(
        passages, "_deal", lambda *args: calls.append(1) or original_deal(*args)
    )
    check(spark, make_repetitive_corpus(), window, shard_bytes=6000)
    assert len(calls) > 1


def test_minimum_match_length_is_inclusive(spark):
    words = [f"w{i}" for i in range(50)]
    rows = [
        (1, " ".join(words)),
        (2, " ".join(["x", *words[:49], "y"])),
        (3, "\n".join(words)),
    ]
    result = remove_repeated_words(make_documents(spark, rows))
    assert sorted_rows(result, "doc_id", "n_removed", "`a.b`") == [
        (1, 0, "extra"),
        (2, 0, "extra"),
        (3, 50, "extra"),
    ]


def test_matches_do_not_cross_document_boundaries(spark):
    assert_bytes_right(
        spark, [(1, "abcde"), (2, "fghij"), (3, "abcdefghij"), (4, "cdefgx")], 6
    )


def test_very_long_documents_are_not_truncated(spark):
    rng = random.Random(2)
    long_text = prose(rng, 200_000)
    rows = [
        (1, long_text),
        (2, f"{prose(rng, 50)} {long_text[-40_000:]}"),
        (3, "z" * 70_000),
    ]
    assert_words_right(spark, rows, 50)
    assert_bytes_right(spark, rows, 60)


@pytest.mark.parametrize("remove", [remove_repeated_words, remove_repeated_bytes])
def test_empty_input_returns_no_rows(spark, remove):
    assert (
        remove(make_documents(spark, []))
        .select("doc_id", "n_removed", "kept")
        .collect()
        == []
    )
