"""Tests for line deduplication and its helpers against all-pairs Levenshtein distance."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import make_documents, prose, sorted_rows, with_edge_case_rows
from tillhouse.llm import edit_distance, line_dedup
from tillhouse.llm.arrays import flatten_code_points
from tillhouse.llm.hashing import SpanHasher
from tillhouse.llm.line_dedup import remove_duplicate_lines


def levenshtein(left, right):
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, b in enumerate(right):
            row.append(min(prev_row[j] + (a != b), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


def similar(left, right, max_edits, chars_per_edit=10):
    threshold = min(max_edits, min(len(left), len(right)) // chars_per_edit)
    return (
        abs(len(left) - len(right)) <= threshold
        and levenshtein(left, right) <= threshold
    )


def add_typos(rng, text, num_edits):
    """Return the text with up to ``num_edits`` random single-character edits."""
    for _ in range(num_edits):
        pos = rng.randint(0, len(text))
        text = (
            text[:pos]
            + rng.choice(["", "a", "b", "é", "😀"])
            + text[pos + rng.randint(0, 1) :]
        )
    return text


def brute_force_dedup(rows, max_edits):
    seen, results = set(), {}
    rows = sorted((row for row in rows if row[0] is not None), key=lambda row: row[0])
    for doc_id, text in dict.fromkeys(rows):
        lines = text.split("\n") if text else []
        retained_lines = []
        n_similar = 0
        for line in lines:
            if not line.strip(" \t\r\x0b\x0c"):
                retained_lines.append(line)
            elif line not in seen:
                if any(similar(line, seen_line, max_edits) for seen_line in seen):
                    n_similar += 1
                else:
                    retained_lines.append(line)
                seen.add(line)
        results[doc_id, text] = (
            text and "\n".join(retained_lines),
            len(lines),
            len(lines) - len(retained_lines),
            n_similar,
        )
    return sorted((row[0], *results[row]) for row in rows)


def run_dedup(spark, rows, **options):
    result = remove_duplicate_lines(make_documents(spark, rows), **options)
    return sorted_rows(result, "doc_id", "text", "n_lines", "n_removed", "n_similar")


@settings(max_examples=300, deadline=None)
@given(
    st.text("ab", max_size=50), st.sampled_from([0, 1, 2, 3, 4, 9, 31]), st.integers()
)
def test_banded_distance_is_exact_up_to_limit(text, limit, seed):
    rng = random.Random(seed)
    strings = [add_typos(rng, text, rng.randint(0, 5)) for _ in range(4)] + ["b"]
    left_idx, right_idx = np.indices((5, 5)).reshape(2, -1)
    actual = edit_distance.bounded_distances(
        *flatten_code_points(pa.array(strings)), left_idx, right_idx, limit
    )
    assert actual.tolist() == [
        min(levenshtein(a, b), limit + 1) for a in strings for b in strings
    ]


@pytest.mark.parametrize(
    ("max_edits", "chars_per_edit"), [(1, 2), (2, 10), (3, 2), (5, 4)]
)
def test_similar_strings_share_blocking_key_and_have_close_signatures(
    max_edits, chars_per_edit
):
    rng = random.Random(max_edits)
    tolerance = edit_distance.EditTolerance(max_edits, chars_per_edit)
    for length in [*range(1, 70)] * 2:
        text = "".join(rng.choices("cdefghijklmnopqrstuvwxyz", k=length))
        strings = sorted(
            {text, *(add_typos(rng, text, rng.randint(1, max_edits)) for _ in range(5))}
            - {""}
        )
        flattened = flatten_code_points(pa.array(strings))
        rows, keys, is_indexed = edit_distance.segment_keys(
            *flattened, tolerance, SpanHasher()
        )
        signatures = edit_distance.parity_signatures(*flattened)
        alphabet_keys = edit_distance.alphabet_keys(
            *flattened, max_edits, length, SpanHasher()
        )
        for pair in combinations(range(len(strings)), 2):
            shorter, longer = sorted(pair, key=lambda row: len(strings[row]))
            if similar(strings[shorter], strings[longer], max_edits, chars_per_edit):
                assert set(keys[(rows == shorter) & is_indexed]) & set(
                    keys[rows == longer]
                )
                assert (alphabet_keys[shorter] == alphabet_keys[longer]).any()
                assert (
                    signatures[shorter] ^ signatures[longer]
                ).bit_count() <= 4 * max_edits


@pytest.mark.parametrize(("max_edits", "tile_lines"), [(2, 2048), (3, 8), (0, 2048)])
def test_line_dedup_matches_brute_force(spark, max_edits, tile_lines):
    rng = random.Random(9)
    base_lines = [prose(rng, num_words) for num_words in (1, 2, 2, 3, 4, 6, 12)] + [
        "ab" * 15
    ]
    lines = [
        add_typos(rng, rng.choice(base_lines), rng.randint(0, 4)) for _ in range(350)
    ]
    lines += (
        [base_lines[5]] * 150 + ["", " \r"] * 10 + [prose(rng, 9) for _ in range(40)]
    )
    rng.shuffle(lines)
    rows = with_edge_case_rows(
        [
            (start, "\n".join(lines[start : start + 7]))
            for start in range(0, len(lines), 7)
        ]
    )
    actual = run_dedup(spark, rows, max_edits=max_edits, tile_lines=tile_lines)
    assert actual == brute_force_dedup(rows, max_edits)


def test_templated_and_near_duplicate_lines_are_split_by_finer_keys(spark, monkeypatch):
    rng = random.Random(14)
    tile_inputs = []
    original_tiles = line_dedup._tiles
    words = prose(rng, 60).split()
    lines = [
        f"Your parcel {rng.getrandbits(48):012x} is on its way to you."
        for _ in range(1500)
    ]
    for pos in rng.choices(range(60), k=1500):
        lines.append(
            " ".join([*words[:pos], f"{rng.getrandbits(64):x}", *words[pos + 1 :]])
        )
    lines += [add_typos(rng, line, 2) for line in lines[::10]]
    monkeypatch.setattr(
        line_dedup,
        "_tiles",
        lambda *args: tile_inputs.append(args[0]) or original_tiles(*args),
    )

    actual = run_dedup(spark, enumerate(lines), tile_lines=50)
    assert [row[3] for row in actual] == [0] * 3000 + [1] * 300
    assert tile_inputs[0].selectExpr("max(size)").first()[0] <= 200


def test_removes_exact_and_near_duplicate_lines(spark):
    rows = [
        (1, "All rights reserved by us.\nyes\n\nyes"),
        (2, "All rights reserved by uz!\nyet\n"),
        (3, "all rights reserved by uz?"),
        (4, "ALL rights reserved by us?"),
    ]
    assert run_dedup(spark, rows) == [
        (1, "All rights reserved by us.\nyes\n", 4, 1, 0),
        (2, "yet\n", 3, 1, 1),
        (3, "", 1, 1, 1),
        (4, "ALL rights reserved by us?", 1, 0, 0),
    ]


def test_very_long_lines_and_documents_are_not_truncated(spark):
    long_line = prose(random.Random(10), 12_000)
    many_lines = "\n".join(map(str, range(60_000)))
    rows = [
        (1, long_line),
        (2, f"X{long_line}X"),
        (3, f"Y{long_line[:30_000]}Y{long_line[30_000:]}Y"),
        (4, f"{many_lines}\n7"),
    ]
    actual = [(doc_id, *counts) for doc_id, _, *counts in run_dedup(spark, rows)]
    assert actual == [(1, 1, 0, 0), (2, 1, 1, 1), (3, 1, 0, 0), (4, 60_001, 1, 0)]


def test_empty_input_returns_no_rows(spark):
    assert run_dedup(spark, []) == []
