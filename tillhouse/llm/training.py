"""Holdout splits and size-limited sampling for classifier training."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    crc32,
    make_valid_utf8,
    octet_length,
    xxhash64,
)

from tillhouse.llm.documents import texts


class LabelledSample(NamedTuple):
    """Full texts with their labels, and weights that restore the original class distribution."""

    texts: pa.Array
    labels: np.ndarray
    weights: np.ndarray


def in_fold(num_folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` as text, modulo ``num_folds``, equals ``fold``."""
    return crc32(col("doc_id").cast("string").cast("binary")) % num_folds == fold


def labelled_sample(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str,
    max_documents: int,
    max_bytes: int,
) -> LabelledSample:
    """Draw a deterministic stratified sample, capping each class at half of both limits.

    Only labels 0 and 1 are used. Documents with conflicting labels are dropped, and identical texts
    are deduplicated. The corpus is scanned once without a shuffle.
    """
    label = col(label_column).try_cast("double")
    valid_labels = (
        labels.filter(label.isin(0, 1) & col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(avg(label).alias("label"))
        .filter("label IN (0, 1)")
    )
    class_counts = dict(valid_labels.groupBy("label").count().collect())
    sample_order = [xxhash64("doc_id"), col("doc_id")]
    negatives, positives = (
        valid_labels.filter(col("label") == value)
        .orderBy(*sample_order)
        .limit(max_documents // 2)
        for value in (0, 1)
    )
    text_size = octet_length("text")
    cumulative_window = Window.partitionBy("label").orderBy(*sample_order, "version")
    sample = (
        texts(docs)
        .join(broadcast(negatives.union(positives)), "doc_id")
        .withColumn("text", make_valid_utf8("text"))
        .filter(text_size <= max_bytes // 2)
        .groupBy("text", "version", "label")
        .agg(F.min("doc_id").alias("doc_id"))
        .withColumn("bytes_so_far", F.sum(text_size).over(cumulative_window))
        .filter(col("bytes_so_far") <= max_bytes // 2)
        .toArrow()
        .sort_by([(name, "ascending") for name in ("label", "bytes_so_far", "doc_id")])
    )
    classes = sample["label"].to_numpy().astype(np.int64)
    weights = np.array([class_counts.get(value, 0) for value in (0, 1)], float)[classes]
    weights /= np.bincount(classes, minlength=2)[classes]
    weights *= len(weights) / max(weights.sum(), 1)
    return LabelledSample(sample["text"].combine_chunks(), classes, weights)
