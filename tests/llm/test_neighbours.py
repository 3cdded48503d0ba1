"""Tests for nearest neighbour search against a brute-force reference."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tests.llm.corpus import make_df, sorted_rows
from tillhouse.llm import neighbours
from tillhouse.llm.multi_index import Codebooks


def search(spark, rows, every=1, **options):
    vectors = make_df(spark, rows, "vec_id long, embedding array<double>")
    conflicting_columns = dict.fromkeys(
        ["score", "rank", "vector", "cell", "is_query"], lit("extra")
    )
    result = neighbours.nearest_neighbours(
        vectors.withColumns(conflicting_columns), col("vec_id") % every == 0, **options
    )
    expected_schema = "struct<query_id:bigint,rank:int,vec_id:bigint,score:double>"
    assert result.schema.simpleString() == expected_schema
    return sorted_rows(result, "*")


def test_traverse_visits_each_cell_once_in_summed_distance_order():
    rng = np.random.default_rng(2)
    codebooks = Codebooks(rng.normal(size=(7, 3)), rng.normal(size=(5, 2)))
    query = rng.normal(size=5)
    distances = -np.add.outer(codebooks.first @ query[:3], codebooks.second @ query[3:])
    assert list(codebooks.traverse(query)) == np.argsort(distances, axis=None).tolist()


def test_recall_holds_across_shards_and_blocks_with_duplicate_vectors(
    spark, monkeypatch
):
    monkeypatch.setattr(neighbours, "_BLOCK_QUERIES", 200)
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(3000, 17)) * rng.uniform(0.5, 2, (3000, 1))
    vectors[::3] = vectors[0] * 2
    actual = search(spark, enumerate(vectors.tolist()), every=5, shard_entries=400)
    assert [row[:2] for row in actual] == [
        (q, r) for q in range(0, 3000, 5) for r in range(1, 21)
    ]
    hits = 0
    for query_id in range(0, 3000, 5):
        scores = (vectors * vectors[query_id]).sum(axis=1)
        exact_top_k = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")
            if vec_id != query_id
        ][:20]
        _, _, ids, actual_scores = zip(
            *actual[4 * query_id : 4 * query_id + 20], strict=True
        )
        assert actual_scores == pytest.approx(scores[list(ids)], rel=1e-12)
        assert list(ids) == sorted(
            set(ids) - {query_id}, key=lambda vec_id: (-scores[vec_id], vec_id)
        )
        hits += len(set(exact_top_k) & set(ids))
    assert hits / len(actual) >= 0.9


def test_ignores_invalid_vectors_and_breaks_ties_by_smaller_id(spark):
    valid_rows = [
        (0, [1.0, 2.0]),
        (3, [1.0, 1.0]),
        (1, [3.0]),
        (1, [3.0]),
        (2, [-1.0, 0.0]),
        (2, [-2.0, 0.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    rows = [
        *valid_rows,
        (None, [9.0, 9.0]),
        *((10 * i, vector) for i, vector in enumerate(invalid_vectors, 1)),
    ]
    assert search(spark, rows, every=10) == [
        (0, 1, 1, 3.0),
        (0, 2, 3, 3.0),
        (0, 3, 2, -1.0),
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_returns_no_rows_without_candidates(spark, rows):
    assert search(spark, rows) == []
