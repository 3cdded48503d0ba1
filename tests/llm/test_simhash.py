"""Tests for SimHash grouping against a reference fingerprint and an all-pairs comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from tests.llm.corpus import (
    make_documents,
    make_df,
    normalize_rows,
    prose,
    sorted_rows,
    with_edge_case_rows,
)
from tillhouse.llm import simhash


def fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text)
    )
    shingles = [
        " ".join(words[pos : pos + 3])
        for pos in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return components


def find_close_pairs(fingerprints, radius):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= radius
    ]


def make_clustered_fingerprints(rng, count):
    """Generate distinct signed fingerprints, most within Hamming distance 5 of one centre."""
    centre = rng.getrandbits(64)
    cluster = {
        centre ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 5)))
        for _ in range(count)
    }
    fingerprints = cluster | {rng.getrandbits(64) for _ in range(100)}
    return np.array(sorted(fingerprints), np.uint64).view(np.int64).tolist()


def test_groups_match_brute_force(spark):
    rng = random.Random(4)
    words = prose(rng, 500).split()
    texts = [prose(rng, 60_000), "Two WORDS", "two\nwords", "a b c d"]
    for _ in range(60):
        words[rng.randrange(500)] = prose(rng, 1)
        texts += [" ".join(words)] * rng.randint(1, 3) + [prose(rng, 40)]
    rng.shuffle(texts)
    rows = with_edge_case_rows(list(enumerate(texts)))
    doc_fingerprints = [
        (doc_id, fingerprint(text)) for doc_id, text in normalize_rows(rows)
    ]
    fingerprints = {fp for _, fp in doc_fingerprints}
    components = find_connected_components(
        fingerprints, find_close_pairs(fingerprints, 2)
    )
    assert max(map(len, components.values())) > 3
    expected = [
        (
            doc_id,
            f"{fp:016x}",
            min(
                other_id
                for other_id, other_fp in doc_fingerprints
                if other_fp in components[fp]
            ),
            "extra",
        )
        for doc_id, fp in doc_fingerprints
    ]
    result = simhash.near_duplicate_groups(make_documents(spark, rows))
    assert sorted_rows(
        result, "doc_id", "fingerprint", "component_id", "version"
    ) == sorted(expected)


@pytest.mark.parametrize("radius", [0, 2, 5])
def test_pivot_pruning_keeps_all_pairs_within_radius(radius):
    rng = random.Random(radius)
    fingerprints = make_clustered_fingerprints(rng, 400)
    pivots = np.array([rng.getrandbits(64) for _ in range(16)], np.uint64)
    batches = simhash.find_pairs_within_radius(
        np.array(fingerprints).view(np.uint64),
        np.zeros(len(fingerprints), int),
        pivots,
        radius,
    )
    actual = {
        frozenset((fingerprints[a], fingerprints[b]))
        for batch in batches
        for a, b in zip(*batch, strict=True)
    }
    assert actual == set(map(frozenset, find_close_pairs(fingerprints, radius)))


def test_splitting_oversized_cells_preserves_connected_components(spark):
    fingerprints = make_clustered_fingerprints(random.Random(5), 900)
    fingerprints_df = make_df(spark, [(fp,) for fp in fingerprints], "fingerprint long")
    edges = simhash.link_similar_fingerprints(
        fingerprints_df, 2, cell_size=100
    ).collect()
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, find_close_pairs(fingerprints, 2)
    )


def test_empty_input_returns_no_rows(spark):
    assert simhash.near_duplicate_groups(make_documents(spark, [])).collect() == []
