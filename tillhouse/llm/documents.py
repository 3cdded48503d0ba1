"""Helpers to read, key and annotate documents, and to checkpoint intermediate results."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.llm import arrays
from tillhouse.sources.scratch import create_scratch_path

# Composite key: the document id, plus a checksum to distinguish different texts with the same id.
DOCUMENT_KEY = ("doc_id", "version")

# Spark's defaults suit short rows: 4,096 rows per scan batch, and up to 64 MB per Arrow batch.
TEXT_BATCH_CONF = {
    "spark.sql.parquet.columnarReaderBatchSize": "128",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(4 << 20),
}

Columns = Sequence[Sequence]


def read_in_small_batches(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table of long texts in small batches to limit memory per task.

    Batch sizes apply at execution time, so any :data:`TEXT_BATCH_CONF` settings that the session
    has not already configured are set and left in place. They affect only memory use and speed.
    """
    for key, value in TEXT_BATCH_CONF.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    # Vectored I/O would load all texts in a row group into a single buffer.
    return spark.read.option("parquet.hadoop.vectored.io.enabled", False).parquet(path)


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def drop_null_doc_ids(docs: DataFrame) -> DataFrame:
    """Drop rows with a null ``doc_id``."""
    return docs.where(col("doc_id").isNotNull())


def document_key_columns() -> list[Column]:
    """Return expressions that compute the :data:`DOCUMENT_KEY` columns from an input row."""
    return [
        part.alias(name)
        for part, name in zip(_document_key_parts(), DOCUMENT_KEY, strict=True)
    ]


def texts(docs: DataFrame) -> DataFrame:
    """Select only ``(doc_id, version, text)``, dropping null ids and making null texts empty."""
    return drop_null_doc_ids(docs).select(
        *document_key_columns(), text_or_empty().alias("text")
    )


def annotate(docs: DataFrame, results: DataFrame, how: str = "left") -> DataFrame:
    """Join on the non-key columns of ``results``, which has one row per :data:`DOCUMENT_KEY`.

    The join is null-safe only to give each side a shuffle that adaptive query execution can split.
    ``results`` is never broadcast, because its arrays are far larger than their source files.
    """
    # Pad the join key names so they can't collide with the caller's columns. The keys are computed
    # before the shuffle, so the text is shuffled only if the output needs it.
    padding = "_" * max(map(len, docs.columns))
    left_keys, right_keys = (
        [f"{side}_{name}{padding}" for name in DOCUMENT_KEY]
        for side in ("our", "their")
    )
    result_cols = [name for name in results.columns if name not in DOCUMENT_KEY]
    keyed_docs = (
        drop_null_doc_ids(docs)
        .withColumns(dict(zip(left_keys, _document_key_parts(), strict=True)))
        .drop(*result_cols)
    )
    results = results.withColumnsRenamed(
        dict(zip(DOCUMENT_KEY, right_keys, strict=True))
    ).hint("merge")
    join_conditions = [
        col(left).eqNullSafe(col(right))
        for left, right in zip(left_keys, right_keys, strict=True)
    ]
    return keyed_docs.join(results, join_conditions, how).drop(*left_keys, *right_keys)


def with_computed_columns(
    df: DataFrame,
    compute: Callable[..., Columns],
    schema: str,
    *inputs: Column,
    chunk_size: int = arrays.CHUNK_BYTES,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``compute`` to Arrow arrays of the ``inputs``.

    Only the inputs leave the JVM. Each call receives about ``chunk_size`` of the first input.
    """

    def compute_in_chunks(*batch: pa.Array) -> Iterator[Columns]:
        for chunk in arrays.iter_slices(arrays.value_lengths(batch[0]), chunk_size):
            yield compute(*(column[chunk] for column in batch))

    return with_generated_columns(df, compute_in_chunks, schema, *inputs)


def with_generated_columns(
    df: DataFrame,
    generate: Callable[..., Iterator[Columns]],
    schema: str,
    *inputs: Column,
) -> DataFrame:
    """Like :func:`with_computed_columns`, but ``generate`` takes a batch and yields row chunks."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_batches(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            for columns in generate(*(batch if isinstance(batch, tuple) else [batch])):
                yield pa.record_batch(
                    list(columns), schema=arrow_schema
                ).to_struct_array()

    # Marked non-deterministic only so that a later filter doesn't make Spark run the UDF twice.
    udf_result = arrow_udf(process_batches, spark_schema).asNondeterministic()(*inputs)
    struct_col = spark_schema.names[0]
    return df.withColumn(struct_col, udf_result).withColumns(
        {name: col(struct_col)[name] for name in spark_schema.names}
    )


def checkpoint_to_parquet(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared scratch directory and read it back to truncate its lineage.

    Parquet is several times smaller than a Spark checkpoint and supports column pruning.
    """
    spark = df.sparkSession
    path = create_scratch_path(spark, label)
    df.write.parquet(path, mode="append")
    return spark.read.schema(df.schema).parquet(path)


def _document_key_parts() -> list[Column]:
    return [col("doc_id").cast("long"), F.hash(text_or_empty())]
