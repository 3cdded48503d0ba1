"""Test byte-level BPE against the ``tokenizers`` library and a brute-force reference."""

import os
import random
from itertools import product
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import (
    make_documents,
    make_df,
    normalize_rows,
    prose,
    sorted_rows,
    with_edge_case_rows,
)
from tillhouse.llm import bpe

FOLDER = Path(os.environ["TOKENIZER_DIR"])
FILE = FOLDER / "byte_bpe_50k.json"
VOCABULARY = bpe.Vocabulary.from_file(FILE)
LIBRARY = Tokenizer.from_file(str(FILE))
ENCODER = bpe._TextEncoder(VOCABULARY)
EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0  　'<é€中😀",
    *["  ", "'s", "'ll", "'S", "the", "aaa", "12", "...", "<|endoftext|>", "<|endof"],
]


def expected_ids(text):
    return LIBRARY.encode(text, add_special_tokens=False).ids


def encode_texts(texts):
    return [ids for batch in ENCODER(pa.array(texts)) for ids in batch.to_pylist()]


def brute_force_merge(word, merges):
    tokens = list(word)
    ranked_merges = {(a, b): (rank, c) for rank, (a, b, c) in enumerate(merges)}
    while candidates := [
        (*ranked_merges[pair], index)
        for index, pair in enumerate(zip(tokens, tokens[1:]))
        if pair in ranked_merges
    ]:
        _, token, index = min(candidates)
        tokens[index : index + 2] = [token]
    return tokens


@settings(max_examples=400, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=14).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_edge_case_encoding_matches_reference_tokenizer(texts):
    assert encode_texts(texts) == [expected_ids(text) for text in texts]


def test_unicode_pretokenization_matches_reference_tokenizer():
    code_points = [p for p in range(0x34000) if not 0xD800 <= p < 0xE000]
    # The apostrophe in "'s" is grouped with a preceding symbol, but not with a letter or digit.
    texts = [
        "".join(f"{chr(p)}'s" for p in code_points[i : i + 500])
        for i in range(0, len(code_points), 500)
    ]
    assert encode_texts(texts) == [expected_ids(text) for text in texts]


@pytest.mark.parametrize("seed", range(25))
def test_trie_encoder_matches_brute_force_for_random_merges(seed):
    rng = random.Random(seed)
    tokens = [bytes([b]) for b in range(256)]
    merges = []
    mergeable_ids = [97, 98]
    while len(merges) < 12:
        left = rng.choice(mergeable_ids)
        right = rng.choice(mergeable_ids)
        if (merged := tokens[left] + tokens[right]) not in tokens and len(merged) < 7:
            merges.append((left, right, len(tokens)))
            mergeable_ids.append(len(tokens))
            tokens.append(merged)
    words = [
        bytes(word) for size in range(1, 10) for word in product(b"ab", repeat=size)
    ]
    actual = dict(bpe.WordEncoder(bpe.Vocabulary(tokens, merges, {})).encode(words))
    assert actual == {word: brute_force_merge(word, merges) for word in words}


def test_round_trip_preserves_edge_case_and_long_texts(spark):
    rng = random.Random(3)
    texts = [
        prose(rng, 300_000),
        "x" * 50_000,
        " " * 9_000,
        "a  <|endoftext|> b",
        prose(rng, 40),
    ]
    rows = with_edge_case_rows(list(enumerate(texts)))
    docs = make_documents(spark, rows)
    expected = sorted(
        (doc_id, expected_ids(text), text, "extra")
        for doc_id, text in normalize_rows(rows)
    )
    for result in bpe.decode(bpe.encode(docs, VOCABULARY), VOCABULARY), bpe.round_trip(
        docs, VOCABULARY
    ):
        assert sorted_rows(result, "doc_id", "ids", "decoded", "words") == expected


def test_decode_skips_unknown_ids_and_replaces_invalid_utf8(spark):
    truncated_ids = expected_ids("😀")[:1]
    ids_df = make_df(
        spark,
        [(1, None), (2, [64, None, -1, 99_999, 65]), (3, truncated_ids)],
        "n int, ids array<int>",
    )
    decoded = sorted_rows(bpe.decode(ids_df, VOCABULARY), "n", "decoded")
    assert decoded == [(1, ""), (2, "ab"), (3, LIBRARY.decode(truncated_ids))]


def test_empty_input_returns_no_rows(spark):
    assert (
        bpe.decode(
            bpe.encode(make_documents(spark, []), VOCABULARY), VOCABULARY
        ).collect()
        == []
    )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.Vocabulary.from_file(FOLDER / "word_bpe_49k.json")
