"""Test that long texts are read in batches of bounded size. All texts are synthetic."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, rpad

from tillhouse.llm.documents import (
    TEXT_BATCH_CONF,
    read_in_small_batches,
    with_generated_columns,
)
from tillhouse.session import settings

TEXT_BYTES = 100_000


@pytest.fixture
def long_texts(spark, tmp_path):
    """Yield the path to 30 MB of text in one Parquet file, with batch size settings unset."""
    path = str(tmp_path / "documents")
    text = rpad(col("id").cast("string"), TEXT_BYTES, " la").alias("text")
    spark.range(300, numPartitions=1).select(text).write.parquet(path)
    with settings(spark, TEXT_BATCH_CONF):
        for key in TEXT_BATCH_CONF:
            spark.conf.unset(key)
        yield path


def test_limits_batch_size_without_truncating_text(spark, long_texts):
    def measure_batch(texts):
        sizes = np.array([len(text) for text in texts.to_pylist()])
        yield sizes, np.full(len(sizes), sizes.sum())

    docs = read_in_small_batches(spark, long_texts)
    sizes_df = with_generated_columns(
        docs, measure_batch, "own long, batch long", col("text")
    )
    total_bytes, max_batch_bytes = sizes_df.agg(F.sum("own"), F.max("batch")).first()
    assert total_bytes == 300 * TEXT_BYTES
    assert max_batch_bytes <= (4 << 20) + TEXT_BYTES


def test_preserves_explicitly_configured_batch_size(spark, long_texts):
    spark.conf.set("spark.sql.parquet.columnarReaderBatchSize", "7")
    read_in_small_batches(spark, long_texts)
    assert spark.conf.get("spark.sql.parquet.columnarReaderBatchSize") == "7"
