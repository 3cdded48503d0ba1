"""Compact the small files produced by daily and late deliveries, without changing the data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    broadcast,
    col,
    expr,
    monotonically_increasing_id,
    unix_date,
)

from tillhouse.functions.columns import ceil_div, row_count
from tillhouse.operators.joins import lookup
from tillhouse.session import batched_partition_listing
from tillhouse.sources.scratch import materialise
from tillhouse.sources.tables import Table

TARGET_BYTES = 128 * 2**20
ROWS_PER_TASK = 5_000_000


def append_ingest_days(table: Table, df: DataFrame) -> None:
    """Append multiple ingest days in one write, with separate files per day as in daily appends."""
    day = unix_date("ingest_dt")
    rows_per_day = dict(df.groupBy(day).count().collect())
    if not rows_per_day:
        return
    tasks_per_day = -(-max(rows_per_day.values()) // ROWS_PER_TASK)
    day_index = (
        array_position(expr(f"array({', '.join(map(str, rows_per_day))})"), day) - 1
    )
    task_id = day_index * tasks_per_day + monotonically_increasing_id() % tasks_per_day
    with_task_id = df.withColumn("_task", task_id.cast("int"))
    table.append(
        with_task_id,
        lambda new_df: new_df.repartitionById(
            len(rows_per_day) * tasks_per_day, "_task"
        ),
    )


def get_partition_file_stats(table: Table) -> DataFrame:
    """Return the file count (``files``) and total size (``bytes``) of each partition."""
    aggregates = row_count().alias("files"), F.sum("length").alias("bytes")
    return table.files().groupBy(table.partition_by).agg(*aggregates)


def compact_table(table: Table, target_bytes: int = TARGET_BYTES) -> DataFrame:
    """Compact partitions with too many files for their size and return pre-compaction file stats.

    The rewrite is staged, so an interrupted run loses no data and is safe to retry.
    """
    table.recover()
    file_stats = materialise(get_partition_file_stats(table))
    compaction_plan = file_stats.withColumn(
        "needed", ceil_div(col("bytes"), target_bytes)
    )
    partition_cols = [table.partition_by]
    # Small enough to broadcast: one row per partition.
    target_counts = broadcast(
        compaction_plan.select(*partition_cols, col("needed").alias("_files"))
    )

    def repartition_to_target_files(df: DataFrame) -> DataFrame:
        file_index = monotonically_increasing_id() % col("_files")
        df = lookup(df, target_counts, partition_cols, match_nulls=True).withColumn(
            "_file", file_index
        )
        return df.repartition(*partition_cols, "_file")

    fragmented = table.partitions_of(compaction_plan.filter("files > needed"))
    table.rewrite(fragmented, lambda df: df, repartition_to_target_files)
    return file_stats


def compact_folder(
    spark: SparkSession,
    path: str,
    target_bytes: int = TARGET_BYTES,
    partition_by: str = "dt",
) -> DataFrame:
    """Run :func:`compact_table` on a partitioned Parquet directory, inferring its schema."""
    with batched_partition_listing(spark):
        schema = spark.read.option("mergeSchema", "true").parquet(path).schema
    return compact_table(Table(spark, path, schema, partition_by), target_bytes)
