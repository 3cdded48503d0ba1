"""Entry points, ``query(spark, data_dir)``, that run each corpus operator with production settings.

``data_dir`` contains ``documents``, ``labels``, ``benchmark`` and ``embeddings`` as
``<name>.parquet``.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, sha2, size

from tillhouse.llm import bpe
from tillhouse.llm.decontamination import find_contamination
from tillhouse.llm.documents import read_in_small_batches
from tillhouse.llm.language_model import score_documents
from tillhouse.llm.line_dedup import remove_duplicate_lines
from tillhouse.llm.neighbours import nearest_neighbours
from tillhouse.llm.quality import QualityModel, fit_quality, score_quality
from tillhouse.llm.simhash import near_duplicate_groups
from tillhouse.llm.substring_dedup import remove_repeated_words
from tillhouse.llm.suffix_dedup import remove_repeated_bytes
from tillhouse.llm.toxicity import fit_toxicity, score_toxicity
from tillhouse.llm.training import in_fold

# Inclusive score thresholds for classifying a document as toxic and as high quality.
TOXIC_FROM, GOOD_FROM = 0.5, 0.7

# (number of folds, held-out fold) for each model.
TOXICITY_FOLD = (5, 0)
QUALITY_FOLD = (4, 2)
LANGUAGE_FOLD = (7, 2)

# DuckDB SQL for every column of ``language_model_scores`` except the model's own score.
WORD_COUNT_SCORES_SQL = r"""
WITH texts AS (
    SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                             'abcdefghijklmnopqrstuvwxyz') AS lowered,
           flatten([[(ascii(digit) >> bit & 1)::BIGINT FOR bit IN range(8)]
                    FOR digit IN string_split(doc_id::VARCHAR, '')]) AS bits
    FROM documents),
folds AS (
    SELECT *, xor(4294967295, list_reduce(list_prepend(4294967295, bits),
               lambda crc, bit: xor(crc >> 1, xor(crc & 1, bit) * 3988292384))) % 7 = 2 AS held_out
    FROM texts),
tokens AS (
    SELECT doc_id, held_out,
           unnest(list_append(regexp_extract_all(lowered, '[^\x20\x09-\x0D]+'), ' end')) AS token
    FROM folds),
counts AS (SELECT token, count(*) AS seen FROM tokens WHERE NOT held_out GROUP BY token)
SELECT doc_id, held_out, count(*) AS n_tokens, count(seen) AS n_known,
       (SELECT coalesce(sum(seen), 0)::BIGINT FROM counts) AS train_tokens,
       sum(log10((coalesce(seen, 0) + 1) / (SELECT coalesce(sum(seen + 1), 0) + 1 FROM counts)))
           AS base_score
FROM tokens LEFT JOIN counts USING (token)
GROUP BY doc_id, held_out
"""


def table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def documents_to_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents in small batches, for operators that don't benefit from large ones."""
    return read_in_small_batches(spark, f"{data_dir}/documents.parquet")


def production_vocabulary(tokenizer_dir: str | None = None) -> bpe.Vocabulary:
    """Load the 50,000-merge byte-level BPE from ``tokenizer_dir`` (default: $TOKENIZER_DIR)."""
    return bpe.Vocabulary.from_file(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )


def production_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Fit the quality classifier on the labelled documents, excluding the held-out fold."""
    train_labels = table(spark, data_dir, "labels").filter(~in_fold(*QUALITY_FOLD))
    return fit_quality(table(spark, data_dir, "documents"), train_labels)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality and its predicted label."""
    docs = table(spark, data_dir, "documents")
    return score_quality(docs, production_quality_model(spark, data_dir)).select(
        "doc_id",
        in_fold(*QUALITY_FOLD).alias("held_out"),
        "score",
        (col("score") >= GOOD_FROM).cast("int").alias("predicted"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being toxic and its number of toxic windows."""
    docs = documents_to_score(spark, data_dir)
    is_held_out = in_fold(*TOXICITY_FOLD)
    model = fit_toxicity(docs, table(spark, data_dir, "labels").filter(~is_held_out))
    return score_toxicity(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        (col("score") >= TOXIC_FROM).cast("int").alias("predicted"),
        "n_windows",
        "n_toxic_windows",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under the hidden Markov and unigram models."""
    result = score_documents(
        documents_to_score(spark, data_dir), ~in_fold(*LANGUAGE_FOLD)
    )
    return result.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours, excluding self, of each vector with an ID divisible by 20."""
    return nearest_neighbours(
        table(spark, data_dir, "embeddings"), col("vec_id") % 20 == 0, k=20
    )


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item and report each one's best-matching item."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    result = find_contamination(docs, table(spark, data_dir, "benchmark"))
    return result.select(
        "doc_id",
        "contaminated",
        "n_items",
        "item_id",
        "matched_words",
        "reparameterised",
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that match an earlier line exactly or within an edit distance of 2."""
    result = remove_duplicate_lines(table(spark, data_dir, "documents"))
    return result.select("doc_id", "n_lines", "n_removed", "n_similar", "text")


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash of 3-word shingles and its group at Hamming distance <= 2."""
    docs = documents_to_score(spark, data_dir)
    result = near_duplicate_groups(docs, shingle_words=3, max_distance=2)
    return result.select("doc_id", "fingerprint", "component_id")


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token IDs and decoded text."""
    docs = table(spark, data_dir, "documents")
    return bpe.round_trip(docs, production_vocabulary(), packed=True).select(
        "doc_id",
        (length("ids") / 4).cast("long").alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 50-word passages; return word counts and a digest of each remaining text."""
    result = remove_repeated_words(table(spark, data_dir, "documents"), min_words=50)
    return result.select(
        "doc_id", "n_words", "n_removed", sha2("kept", 256).alias("kept_sha256")
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 400-byte strings; return byte counts and a digest of each remaining text."""
    result = remove_repeated_bytes(table(spark, data_dir, "documents"), min_bytes=400)
    return result.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )
