"""Convert raw documents to training tokens: filter, deduplicate, decontaminate and encode.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA OUTPUT

DATA contains ``documents``, ``labels`` and ``benchmark`` as ``<name>.parquet``, and TOKENIZER_DIR
points to the vocabulary directory. Each stage's output is checkpointed to the shared directory, so
losing an executor never triggers recomputation of an earlier stage.

Every stage drops rows with a null ``doc_id``, treats null text as empty, never truncates its input
and returns an empty result for empty input. All but the last preserve the input columns, regardless
of their names, and keep ``n_chars`` in sync with the text.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, min_by, size, struct

from tillhouse.functions.columns import quote_identifier
from tillhouse.llm import bpe
from tillhouse.llm.decontamination import find_contamination
from tillhouse.llm.documents import checkpoint_to_parquet, text_or_empty
from tillhouse.llm.line_dedup import remove_duplicate_lines
from tillhouse.llm.quality import score_quality
from tillhouse.llm.queries import (
    GOOD_FROM,
    production_quality_model,
    production_vocabulary,
    table,
)
from tillhouse.llm.simhash import near_duplicate_groups
from tillhouse.session import build_session

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents by quality score. Duplicate rows are all kept or all dropped."""
    scored_df = score_quality(
        _pack_metadata(docs), production_quality_model(spark, sf_dir)
    )
    return _unpack_metadata(scored_df.filter(col("score") >= GOOD_FROM), docs)


def drop_duplicate_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates of earlier lines. Emptied and duplicate rows are kept."""
    deduped_df = _unpack_metadata(remove_duplicate_lines(_pack_metadata(docs)), docs)
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each SimHash group, breaking ties by ascending text."""
    grouped_df = near_duplicate_groups(
        _pack_metadata(docs), shingle_words=3, max_distance=2
    )
    canonical_df = grouped_df.filter("doc_id = component_id")
    if not docs.groupBy("doc_id").count().filter("count > 1").isEmpty():
        min_text_row = min_by(struct("text", "others"), text_or_empty()).alias("least")
        canonical_df = (
            canonical_df.groupBy("doc_id").agg(min_text_row).select("least.*")
        )
    return _unpack_metadata(canonical_df, docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a benchmark item. Duplicate rows are all kept or all dropped."""
    flagged_df = find_contamination(
        _pack_metadata(docs), table(spark, sf_dir, "benchmark")
    )
    return _unpack_metadata(flagged_df.filter("NOT contaminated"), docs)


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``ids``, ``n_tokens`` and a ``round_trip`` flag indicating whether the
    ids decode back to the original text."""
    encoded_df = bpe.round_trip(docs, production_vocabulary())
    derived_columns = {
        "n_tokens": size("ids").cast("long"),
        "round_trip": col("decoded") == text_or_empty(),
    }
    return encoded_df.withColumns(derived_columns).drop("text", "decoded")


STAGES: list[tuple[str, Stage]] = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", drop_duplicate_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("bpe_encoding", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages and return the remaining documents, tokenized."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = checkpoint_to_parquet(stage(spark, docs, sf_dir), name)
    return docs


def _pack_metadata(docs: DataFrame) -> DataFrame:
    """Pack non-text columns into a struct to avoid name collisions with operator output."""
    metadata_columns = [
        col(quote_identifier(name)) for name in docs.columns if name != "text"
    ]
    return docs.select("doc_id", "text", struct(*metadata_columns).alias("others"))


def _unpack_metadata(packed_df: DataFrame, original_df: DataFrame) -> DataFrame:
    metadata = col("others")
    return packed_df.select(
        [
            name if name == "text" else metadata[name].alias(name)
            for name in original_df.columns
        ]
    )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description="Turn a corpus into training tokens.")
    parser.add_argument("data", help="the folder of the source tables")
    parser.add_argument("output", help="a new folder for the tokens")
    arguments = parser.parse_args()
    run(build_session(), arguments.data).write.parquet(arguments.output)
