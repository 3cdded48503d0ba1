"""Test toxicity and quality classifier accuracy on held-out synthetic insults and junk text."""

import random

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    make_documents,
    make_df,
    normalize_rows,
    prose,
    sorted_rows,
    with_edge_case_rows,
)
from tillhouse.llm.quality import fit_quality, score_quality
from tillhouse.llm.toxicity import fit_toxicity, score_toxicity
from tillhouse.llm.training import labelled_sample

INSULTS = ["grubnik", "Snarfle,", "BLORPIG!", "kalomineru", "dorbanzuvo."]
LABELS = "doc_id long, toxic int, quality int"
CLASSIFIERS = [(fit_toxicity, score_toxicity), (fit_quality, score_quality)]


def toxic(rng, words):
    tokens = prose(rng, words).split()
    for _ in range(max(2, words // 50)):
        tokens.insert(rng.randrange(words), rng.choice(INSULTS))
    return " ".join(tokens)


def junk(rng, words):
    text = prose(rng, words)
    return rng.choice(
        [
            text.upper().replace(" ", "!! "),
            text.replace(" ", " | "),
            f"{text[:25]} " * 30,
        ]
    )


@pytest.mark.parametrize(
    ("fit", "score", "ones", "zeros", "threshold"),
    [(*CLASSIFIERS[0], toxic, prose, 0.5), (*CLASSIFIERS[1], prose, junk, 0.7)],
)
def test_classifies_unlabelled_documents(spark, fit, score, ones, zeros, threshold):
    rng = random.Random(11)
    true_labels = {doc_id: int(rng.random() < 0.4) for doc_id in range(700)}
    rows = [
        (i, (ones if label else zeros)(rng, rng.randint(30, 300)))
        for i, label in true_labels.items()
    ]
    rows = with_edge_case_rows(
        [*rows, (8000, ones(rng, 150_000)), (8001, zeros(rng, 150_000))]
    )
    train_labels = [(i, true_labels[i], true_labels[i]) for i in range(500)]
    train_labels += [
        (1, None, None),
        (None, 1, 1),
        (9001, 0, 0),
        (9006, 7, 7),
        (123_456, 1, 1),
        train_labels[0],
    ]
    docs = make_documents(spark, rows)
    scored_rows = sorted_rows(
        score(docs, fit(docs, make_df(spark, train_labels, LABELS))),
        "doc_id",
        "score",
        "label",
    )

    assert [(i, extra) for i, _, extra in scored_rows] == [
        (i, "extra") for i, _ in sorted(normalize_rows(rows))
    ]
    assert all(0 <= value <= 1 for _, value, _ in scored_rows)
    scores = {doc_id: value for doc_id, value, _ in scored_rows}
    assert (
        sum((scores[i] >= threshold) == true_labels[i] for i in range(500, 700)) >= 196
    )
    assert scores[8000] >= threshold > scores[8001]
    assert scores[9001] == scores[9002] == scores[9003]
    assert len({value for doc_id, value, _ in scored_rows if doc_id == 9006}) == 1


@pytest.mark.parametrize(("fit", "score"), CLASSIFIERS)
def test_handles_empty_and_single_class_training_sets(spark, fit, score):
    docs = make_documents(spark, [(1, "some words"), (2, None)])
    empty_docs = make_documents(spark, [])
    model = fit(empty_docs, make_df(spark, [], LABELS))
    assert sorted_rows(score(docs, model), "score") == [(0.5,), (0.5,)]
    assert score(empty_docs, model).collect() == []
    model = fit(docs, make_df(spark, [(1, 0, 0), (2, 0, 0)], LABELS))
    assert score(docs, model).agg(F.max("score")).first()[0] < 0.5


def test_sample_respects_size_limits_without_truncating_text(spark):
    docs = make_documents(spark, [(i, f"{i:03} " * 25) for i in range(200)])
    labels_df = make_df(
        spark, [(i, int(i < 20), 0) for i in range(200)] + [(0, 0, 0)], LABELS
    )
    row_limited = labelled_sample(
        docs, labels_df, "toxic", max_documents=60, max_bytes=10**6
    )
    assert row_limited.labels.tolist() == [0] * 30 + [1] * 19
    assert (
        row_limited.weights @ row_limited.labels / row_limited.weights.sum()
        == pytest.approx(19 / 199)
    )
    byte_limited = labelled_sample(
        docs, labels_df, "toxic", max_documents=60, max_bytes=1100
    )
    assert list(map(len, byte_limited.texts.to_pylist())) == [100] * 10
