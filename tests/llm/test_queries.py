"""Tests for the queries on the sample corpus against brute force and known injected cases."""

import hashlib
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.compare import assert_results_equal, run_sql
from tests.llm.corpus import sorted_rows
from tests.llm.test_bpe import expected_ids
from tests.llm.test_repeats import brute_force_byte_repeats, brute_force_word_repeats
from tillhouse.llm import queries


def read(data_dir, table_name, *columns):
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table_name}.parquet")
            .select(columns)
            .to_pydict()
            .values()
        )
    )


def digest(data):
    return hashlib.sha256(data).hexdigest()


@pytest.fixture(scope="module")
def texts(sample_dir):
    return sorted(read(sample_dir, "documents", "doc_id", "text"))


def test_substring_dedup(spark, sample_dir, texts):
    expected = [
        (*counts, digest(deduped_text.encode()))
        for *counts, deduped_text in brute_force_word_repeats(texts, 50)
    ]
    assert sorted_rows(queries.substring_dedup(spark, sample_dir), "*") == expected


def test_suffix_array_dedup(spark, sample_dir, texts):
    reference_rows = brute_force_byte_repeats(texts, 400)
    expected = [
        (*counts, len(spans), digest(deduped_bytes))
        for *counts, spans, deduped_bytes in reference_rows
    ]
    assert sorted_rows(queries.suffix_array_dedup(spark, sample_dir), "*") == expected


def test_bpe_round_trip(spark, sample_dir, texts):
    encoded = [
        (doc_id, np.array(expected_ids(text), "<u4"), text) for doc_id, text in texts
    ]
    expected = [
        (i, len(ids), digest(ids), digest(text.encode())) for i, ids, text in encoded
    ]
    assert sorted_rows(queries.bpe_round_trip(spark, sample_dir), "*") == expected


def test_decontamination_flags_only_documents_containing_benchmark_items(
    spark, sample_dir, texts
):
    items = [item.upper() for (item,) in read(sample_dir, "benchmark", "text")]
    expected = [
        (doc_id, any(item in text.upper() for item in items)) for doc_id, text in texts
    ]
    result = queries.benchmark_decontamination(spark, sample_dir)
    assert sorted_rows(result, "doc_id", "contaminated") == expected


def test_language_model_outperforms_sql_word_count_baseline(spark, sample_dir):
    result = queries.language_model_scores(spark, sample_dir).toArrow()
    assert_results_equal(
        result.drop_columns("score"), run_sql(queries.WORD_COUNT_SCORES_SQL, sample_dir)
    )
    held_out = result.to_pandas().query("held_out")
    assert (held_out.score > held_out.base_score).mean() > 0.9


@pytest.mark.parametrize(
    ("query", "label", "folds", "fold"),
    [
        (queries.toxicity_scores, "toxic", 5, 0),
        (queries.quality_scores, "quality", 4, 2),
    ],
)
def test_classifier_predicts_held_out_labels(
    spark, sample_dir, texts, query, label, folds, fold
):
    result = sorted_rows(query(spark, sample_dir), "doc_id", "held_out", "predicted")
    assert [row[:2] for row in result] == [
        (i, zlib.crc32(b"%d" % i) % folds == fold) for i, _ in texts
    ]
    true_labels = dict(read(sample_dir, "labels", "doc_id", label))
    assert (
        np.mean(
            [
                true_labels[i] == predicted
                for i, held_out, predicted in result
                if held_out and i in true_labels
            ]
        )
        > 0.93
    )


def test_embedding_neighbours_recall(spark, sample_dir):
    ids, vectors = map(
        np.array, zip(*read(sample_dir, "embeddings", "vec_id", "embedding"))
    )
    scores = np.where(ids[:, None] == ids, -np.inf, vectors @ vectors.T)
    expected = {
        (q, v)
        for q, row in zip(ids, scores)
        if q % 20 == 0
        for v in ids[np.argsort(-row)[:20]]
    }
    actual = sorted_rows(
        queries.embedding_neighbours(spark, sample_dir), "query_id", "vec_id"
    )
    assert len(actual) == len(expected)
    assert len(expected.intersection(actual)) >= 0.9 * len(expected)
