"""Byte-level BPE encoding and decoding, with the encodings of shared prefixes computed once.

A prefix of a BPE encoding is itself the encoding of its bytes, so a word's encoding follows from
the last token of each of its prefixes. That token is the only one that ends the prefix and that BPE
would not merge with the preceding token (Berglund and van der Merwe, "Formalizing BPE
Tokenization", 2023). Each task inserts its distinct words into a trie and traverses it depth first,
so each prefix is encoded once for all the words that share it. No shuffle is required.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col
from tokenizers.pre_tokenizers import ByteLevel

from tillhouse.llm import arrays
from tillhouse.llm.documents import (
    Columns,
    drop_null_doc_ids,
    text_or_empty,
    with_computed_columns,
    with_generated_columns,
)

# Pre-tokenization pattern of byte-level tokenizers. Merges never cross word boundaries.
WORD_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_END_OF_LATIN = "\u0250"

# UTF-8 lead bytes of all whitespace characters.
_WHITESPACE_LEAD_BYTES = b"\t\n\x0b\x0c\r \xc2\xe1\xe2\xe3"

# Per-task memory limits: words per trie, and entries per cache.
_TRIE_WORDS, _MEMO_ENTRIES = 5_000, 300_000


@dataclass(frozen=True)
class Vocabulary:
    """The bytes of each token id, the merges in order of priority, and the special tokens."""

    tokens: list[bytes]
    merges: list[tuple[int, int, int]]
    specials: dict[str, int]

    @classmethod
    def from_file(cls, path: str | Path) -> Vocabulary:
        """Read a byte-level BPE tokenizer in the JSON format of the ``tokenizers`` library.

        Raises ``ValueError`` for unsupported settings that would change the token ids.
        """
        config = json.loads(Path(path).read_text("utf-8"))
        _require_plain_byte_level(config)
        ids = config["model"]["vocab"]
        char_to_byte = _bytes_by_character()
        specials = {added["content"]: added["id"] for added in config["added_tokens"]}
        tokens = [b""] * (max(chain(ids.values(), specials.values())) + 1)
        for name, token_id in (ids | specials).items():
            tokens[token_id] = (
                name.encode()
                if name in specials
                else bytes(map(char_to_byte.get, name))
            )
        pairs = (
            p.split(" ") if isinstance(p, str) else p for p in config["model"]["merges"]
        )
        return cls(tokens, [(ids[a], ids[b], ids[a + b]) for a, b in pairs], specials)


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``ids``, the token ids of the full text, without extra tokens, truncation or padding.

    Special token strings map to their ids. Null or empty text produces no tokens, and texts and
    words of any length are encoded in linear time. Duplicate rows are each encoded. Rows with a
    null id are dropped, other columns are kept unless named ``ids``, and empty input gives no rows.
    """
    encoder = _TextEncoder(vocabulary)
    return with_generated_columns(
        drop_null_doc_ids(docs),
        lambda texts: zip(encoder(texts)),
        "ids array<int>",
        text_or_empty(),
    )


def round_trip(
    docs: DataFrame, vocabulary: Vocabulary, *, packed: bool = False
) -> DataFrame:
    """Run :func:`encode` and :func:`decode` in one step, using half as many Python workers.

    If ``packed`` is true, ids are returned as one binary value of little-endian 32-bit integers.
    """
    encoder = _TextEncoder(vocabulary)
    tokens = _build_token_table(vocabulary)

    def encode_and_decode(texts: pa.Array) -> Iterator[Columns]:
        for ids in encoder(texts):
            yield _pack_token_ids(ids) if packed else ids, *_decode(tokens, ids)

    schema = f"ids {'binary' if packed else 'array<int>'}, decoded string"
    return with_generated_columns(
        drop_null_doc_ids(docs), encode_and_decode, schema, text_or_empty()
    )


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``decoded``, the text of the tokens in ``ids``, including special tokens.

    A null list decodes to an empty string. Null and unknown ids are skipped, and invalid UTF-8
    becomes U+FFFD. All rows and all columns not named ``decoded`` are preserved.
    """
    ids = coalesce(col("ids"), array().cast("array<int>"))
    return with_computed_columns(
        df, partial(_decode, _build_token_table(vocabulary)), "decoded string", ids
    )


class WordEncoder:
    """Encodes sets of words by traversing their trie."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._size = size = len(vocabulary.tokens)
        self._lengths = [len(token) for token in vocabulary.tokens]
        self._priorities = {
            a * size + b: rank for rank, (a, b, _) in enumerate(vocabulary.merges)
        }
        # Maps each token that BPE can produce to its (merge rank, left token, right token).
        self._origins = {
            n: (-1, n, n) for n, length in enumerate(self._lengths) if length == 1
        }
        for rank, (left, right, token) in enumerate(vocabulary.merges):
            parts_reachable = left in self._origins and right in self._origins
            if parts_reachable and self._stay_apart(left, right, rank):
                self._origins[token] = (rank, left, right)
        self._ids = {vocabulary.tokens[token]: token for token in self._origins}
        self._beginnings = {
            text[:end] for text in self._ids for end in range(len(text) + 1)
        }
        self._steps: dict[bytes, tuple[bytes, tuple[int, ...]]] = {}
        self._compatible: dict[int, bool] = {}

    def encode(self, words: Iterable[bytes]) -> Iterator[tuple[bytes, list[int]]]:
        """Return an iterator over each distinct non-empty word and its token ids."""
        for cache in (self._steps, self._compatible):
            if len(cache) > _MEMO_ENTRIES:
                cache.clear()
        root: dict = {}
        for word in words:
            node = root
            for byte in word:
                node = node.get(byte) or node.setdefault(byte, {})
            node[None] = word
        return self._walk(root)

    def _walk(self, root: dict) -> Iterator[tuple[bytes, list[int]]]:
        """Traverse the trie depth first. For each prefix on the current path, ``last_tokens`` holds
        its last token, and ``suffixes`` its longest suffix that is a token prefix."""
        lengths = self._lengths
        transitions = self._steps
        compatible = self._compatible
        size = self._size
        single_bytes = [bytes([byte]) for byte in range(256)]
        last_tokens, suffixes = {}, {0: b""}
        stack = [iter(root.items())]
        while depth := len(stack):
            for byte, child in stack[-1]:
                if byte is None:
                    yield child, self._trace(last_tokens, depth - 1)
                    continue
                suffix = suffixes[depth - 1] + single_bytes[byte]
                suffixes[depth], candidates = transitions.get(suffix) or self._step(
                    suffix
                )
                for token in candidates:
                    if not (start := depth - lengths[token]):
                        break
                    pair = last_tokens[start] * size + token
                    if (is_compatible := compatible.get(pair)) is None:
                        is_compatible = compatible[pair] = self._stay_apart(
                            last_tokens[start], token, np.inf
                        )
                    if is_compatible:
                        break
                last_tokens[depth] = token
                stack.append(iter(child.items()))
                break
            else:
                stack.pop()

    def _trace(self, last_tokens: dict[int, int], depth: int) -> list[int]:
        tokens = []
        while depth:
            tokens.append(token := last_tokens[depth])
            depth -= self._lengths[token]
        return tokens[::-1]

    def _step(self, text: bytes) -> tuple[bytes, tuple[int, ...]]:
        """Return the longest suffix that is a token prefix, and all suffix tokens, longest first."""
        suffixes = [text[start:] for start in range(len(text))]
        longest_suffix = next(
            suffix for suffix in suffixes if suffix in self._beginnings
        )
        self._steps[text] = longest_suffix, tuple(
            self._ids[s] for s in suffixes if s in self._ids
        )
        return self._steps[text]

    def _stay_apart(self, left: int, right: int, rank_limit: float) -> bool:
        """Return whether no merge ranked before ``rank_limit`` crosses the two tokens' boundary.

        Their merges are undone in reverse order to check every pair that was ever adjacent there.
        """
        while self._priorities.get(left * self._size + right, rank_limit) >= rank_limit:
            left_rank, _, left_end = self._origins[left]
            right_rank, right_start, _ = self._origins[right]
            if left_rank > right_rank:
                left, rank_limit = left_end, left_rank
            elif right_rank >= 0:
                # When ranks tie, the leftmost merge is applied first.
                right, rank_limit = right_start, right_rank + 1
            else:
                return True
        return False


class _TextEncoder:
    """Splits texts at guaranteed word boundaries, so that only distinct segments reach Python."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._vocabulary = vocabulary
        self._encoder: WordEncoder | None = None
        sorted_specials = sorted(vocabulary.specials, key=len, reverse=True)
        self._specials = re.compile(
            f"({'|'.join(map(re.escape, sorted_specials)) or '(?!)'})"
        )
        self._words = regex.compile(WORD_PATTERN)
        self._splitter = ByteLevel(add_prefix_space=False)
        self._begins_word = np.ones(256, bool)
        self._begins_word[
            [*_WHITESPACE_LEAD_BYTES, *(name.encode()[0] for name in sorted_specials)]
        ] = False

    def __call__(self, texts: pa.Array) -> Iterator[pa.Array]:
        """Yield the token ids of the texts in chunks. Each distinct word is encoded once."""
        chunks = arrays.iter_slices(arrays.value_lengths(texts), arrays.CHUNK_BYTES)
        segments, offsets = zip(
            *(self._cut(texts[chunk]) for chunk in chunks), strict=True
        )
        chunk_ranges = pairwise(
            arrays.sizes_to_offsets([len(chunk) for chunk in segments])
        )
        segments = pa.concat_arrays(segments)
        segments = segments.dictionary_encode()
        tokens = self._encode_pieces(segments.dictionary)
        for (start, end), text_offsets in zip(chunk_ranges, offsets, strict=True):
            yield _concat_lists(tokens.take(segments.indices[start:end]), text_offsets)

    def _cut(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        data, offsets = arrays.flatten_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[:-2] = (data[:-1] == 0x20) & self._begins_word[data[1:]]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return arrays.binary_array(data, boundaries).cast(pa.binary()), np.searchsorted(
            boundaries, offsets
        )

    def _encode_pieces(self, segments: pa.Array) -> pa.Array:
        def split_batch(batch: list[bytes]) -> list[list[str]]:
            return [self._split(segment.decode(errors="replace")) for segment in batch]

        segment_words = _map_in_slices(segments, split_batch, pa.string())
        words = segment_words.values.cast(pa.binary()).dictionary_encode()
        # Sort so that words with shared prefixes go into the same trie.
        order = pc.sort_indices(words.dictionary)
        tokens = _map_in_slices(
            words.dictionary.take(order), self._encode_words, pa.int32()
        )
        return _concat_lists(
            tokens.take(np.argsort(order)[words.indices]), segment_words.offsets
        )

    def _encode_words(self, words: list[bytes]) -> list[list[int]]:
        self._encoder = self._encoder or WordEncoder(self._vocabulary)
        specials = {
            name.encode(): [token] for name, token in self._vocabulary.specials.items()
        }
        return list(map((dict(self._encoder.encode(words)) | specials).get, words))

    def _split(self, segment: str) -> list[str]:
        if not self._specials.search(segment):
            return self._split_plain(segment)
        parts = enumerate(self._specials.split(segment))
        return [
            w
            for i, part in parts
            for w in ([part] if i % 2 else self._split_plain(part))
        ]

    def _split_plain(self, text: str) -> list[str]:
        """Split text without special tokens into words. Outside the Latin scripts, what counts as
        a letter depends on the Unicode version, so fall back to the pre-tokenizer of the library
        that wrote the vocabulary, which is several times slower."""
        if text.isascii() or max(text) < _END_OF_LATIN:
            return self._words.findall(text)
        return [
            text[start:end] for _, (start, end) in self._splitter.pre_tokenize_str(text)
        ]


def _map_in_slices(
    values: pa.Array, map_fn: Callable[[list], list[list]], element_type: pa.DataType
) -> pa.Array:
    """Map each value to a list, holding only one slice at a time as Python objects."""
    starts = range(0, len(values) + 1, _TRIE_WORDS)
    batches = (values.slice(start, _TRIE_WORDS).to_pylist() for start in starts)
    return pa.concat_arrays(
        [pa.array(map_fn(batch), pa.list_(element_type)) for batch in batches]
    )


def _concat_lists(lists: pa.Array, offsets: np.ndarray | pa.Array) -> pa.Array:
    """Concatenate the lists between each pair of consecutive offsets."""
    return pa.ListArray.from_arrays(lists.offsets.take(offsets), lists.values)


def _pack_token_ids(ids: pa.Array) -> pa.Array:
    data = ids.values.to_numpy().astype("<u4").view(np.uint8)
    return arrays.binary_array(data, 4 * ids.offsets.to_numpy().astype(np.int64))


def _build_token_table(vocabulary: Vocabulary) -> pa.Array:
    """Build a lookup table from token id to bytes, with a final empty entry for unknown ids."""
    return pa.array([*vocabulary.tokens, b""], pa.large_binary())


def _decode(tokens: pa.Array, lists: pa.Array) -> Columns:
    ids = pc.list_flatten(lists).fill_null(-1).to_numpy()
    unknown_id = len(tokens) - 1
    data, offsets = arrays.flatten_bytes(
        tokens.take(np.where((ids < 0) | (ids > unknown_id), unknown_id, ids))
    )
    texts = arrays.binary_array(
        data, offsets[arrays.sizes_to_offsets(arrays.value_lengths(lists))]
    )
    return [[text.decode(errors="replace") for text in texts.to_pylist()]]


def _bytes_by_character() -> dict[str, int]:
    """Map vocabulary characters to bytes. Printable bytes are unchanged; others start at U+0100."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    non_printable = sorted(set(range(256)) - set(printable))
    return {chr(b): b for b in printable} | {
        chr(0x100 + n): b for n, b in enumerate(non_printable)
    }


def _require_plain_byte_level(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    is_supported = (
        model.get("type") == "BPE"
        and not any(model.get(option) for option in unsupported_options)
        and _bytes_by_character().keys() <= model["vocab"].keys()
        and not config.get("normalizer")
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not any(
            added["lstrip"]
            or added["rstrip"]
            or added["single_word"]
            or " " in added["content"]
            for added in config["added_tokens"]
        )
    )
    if not is_supported:
        raise ValueError(
            "Only byte-level BPE without normaliser, prefixes or suffixes is supported"
        )
