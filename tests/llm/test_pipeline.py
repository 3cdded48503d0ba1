"""Tests for the corpus pipeline on a synthetic corpus with one injected case per stage."""

import random

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    make_documents,
    make_df,
    prose,
    sorted_rows,
    with_edge_case_rows,
)
from tillhouse.llm.documents import checkpoint_to_parquet
from tillhouse.llm.queries import table

RNG = random.Random(13)
ITEM, FOOTER = prose(RNG, 30), prose(RNG, 10)
CLEAN_DOCS = {doc_id: f"{prose(RNG, 150)}\n{prose(RNG, 150)}" for doc_id in range(120)}
JUNK_DOCS = {
    doc_id: prose(RNG, 100).upper().replace(" ", "!! ") for doc_id in range(200, 260)
}
INJECTED_DOCS = {
    300: f"{prose(RNG, 100)}\n{FOOTER}",
    301: f"{prose(RNG, 100)}\n{FOOTER}.",
    302: CLEAN_DOCS[1].replace("\n", " "),
    303: f"{prose(RNG, 50)} {ITEM} {prose(RNG, 50)}",
    304: CLEAN_DOCS[2],
    305: CLEAN_DOCS[3],
}
ROWS = with_edge_case_rows(
    [*(CLEAN_DOCS | JUNK_DOCS | INJECTED_DOCS).items(), (400, prose(RNG, 60_000))]
)


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    labels = (
        [(i, 1) for i in range(100)] + [(i, 0) for i in range(200, 250)] + [(110, None)]
    )
    tables = {
        "documents": make_documents(spark, ROWS).selectExpr(
            "*", "bigint(length(text)) AS n_chars"
        ),
        "labels": make_df(spark, labels, "doc_id long, quality int"),
        "benchmark": make_df(spark, [(1, ITEM)], "item_id long, text string"),
    }
    for name, df in tables.items():
        df.write.parquet(str(corpus_dir / f"{name}.parquet"))
    return str(corpus_dir)


def test_pipeline_applies_each_stage_and_preserves_clean_documents(spark, data_dir):
    result = {row.doc_id: row for row in corpus_pipeline.run(spark, data_dir).collect()}
    # Line dedup empties both exact duplicates; 304 is kept as the canonical empty document.
    assert {doc_id for doc_id in result if 0 <= doc_id < 9000} == {
        *CLEAN_DOCS,
        300,
        301,
        304,
        400,
    }
    assert all(
        row.round_trip and row.n_tokens == len(row.ids) for row in result.values()
    )
    assert all(
        result[doc_id].n_chars == len(text) for doc_id, text in CLEAN_DOCS.items()
    )
    assert result[300].n_chars == len(INJECTED_DOCS[300])
    assert result[301].n_chars == INJECTED_DOCS[301].index("\n")


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows_and_empty_input(
    spark, data_dir, name, stage
):
    docs = table(spark, data_dir, "documents").filter("doc_id IS NULL OR doc_id >= 400")
    result = checkpoint_to_parquet(stage(spark, docs, data_dir), "test")
    ids = [doc_id for (doc_id,) in sorted_rows(result, "doc_id")]
    assert 400 in ids
    assert (
        ids.count(9006) == ids.count(9007) == (1 if name == "simhash_near_dedup" else 2)
    )
    if name != "bpe_encoding":
        assert result.dtypes == docs.dtypes
        assert set(sorted_rows(result, "score", "n_removed", "item_id", "`a.b`")) == {
            ("extra",) * 4
        }
    assert stage(spark, docs.limit(0), data_dir).collect() == []
