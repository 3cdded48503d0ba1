"""Helpers for reading streaming sources and for starting and resuming queries."""

from __future__ import annotations

import threading
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tillhouse.session import settings
from tillhouse.sources.folders import Folder
from tillhouse.sources.live import MergeOnReadTable
from tillhouse.sources.scratch import staged
from tillhouse.sources.tables import Table

# RocksDB keeps state on disk rather than on the heap, and changelog checkpointing uploads only each
# batch's changes. Session windows are merged before the shuffle, so that a hot key sends one row
# per task instead of all its rows.
STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}
SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
NO_DATA_MICRO_BATCHES_KEY = "spark.sql.streaming.noDataMicroBatches.enabled"

# Serialize query starts: each one temporarily overrides the session config, and the first one
# initializes PySpark's foreachBatch callback server.
_STREAM_START_LOCK = threading.Lock()


class LateRowsError(RuntimeError):
    """Raised when a stream that requires date-ordered input drops rows behind its watermark."""


def await_stream(query: StreamingQuery, poll_seconds: int = 10) -> None:
    """Wait for the query to terminate. Stop it and raise if the watermark dropped any late rows."""
    terminated = False
    while not terminated:
        terminated = query.awaitTermination(poll_seconds)
        state_operators = (
            op for progress in query.recentProgress for op in progress.stateOperators
        )
        if num_dropped := sum(op.numRowsDroppedByWatermark for op in state_operators):
            query.stop()
            raise LateRowsError(
                f"{num_dropped} group(s) of rows came after their days were closed"
            )


@dataclass(frozen=True)
class StreamSource:
    """A streaming file source: its directory name, schema and the date column that orders its input."""

    name: str
    schema: StructType
    dated_by: str


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    max_files_per_batch: int | None = None,
) -> DataFrame:
    """Read a directory of Parquet files as a stream with an explicit schema."""
    Folder(spark, path).create()
    reader = spark.readStream.schema(schema)
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    return reader.parquet(path)


@dataclass(frozen=True)
class StreamRunConfig:
    """Checkpoint and trigger settings for a streaming query.

    If ``every`` is set (such as ``"1 minute"``), the query keeps running at that trigger interval.
    Otherwise it processes the available data and stops. Restarting with the same ``checkpoint``
    resumes the query.

    ``state_partitions`` is fixed on the first run. It defaults to the session's shuffle partition
    count if set, and otherwise to the default parallelism.
    """

    checkpoint: str
    every: str | None = None
    state_partitions: int | None = None
    batches_per_upkeep: int = 50

    def each_batch(
        self,
        stream_df: DataFrame,
        batch_handler: Callable[[DataFrame, int], None],
        output_mode: str = "update",
        upkeep: Callable[[], object] | None = None,
    ) -> StreamingQuery:
        """Materialize each micro-batch and pass it to ``batch_handler`` with its batch ID.

        The handler must be idempotent, as batches can be replayed. ``upkeep`` is a maintenance
        callback that runs periodically between batches, when nothing else is writing.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            # The query's own session disables AQE, so stage the batch in the caller's session.
            with staged(stream_df.sparkSession, batch_df) as staged_df:
                batch_handler(staged_df, batch_id)
            if upkeep and (batch_id + 1) % self.batches_per_upkeep == 0:
                upkeep()

        with _STREAM_START_LOCK:
            return self._start(
                stream_df,
                stream_df.writeStream.outputMode(output_mode).foreachBatch(
                    process_batch
                ),
            )

    def upsert_into(
        self, totals_df: DataFrame, table: MergeOnReadTable
    ) -> StreamingQuery:
        """Upsert the results of a streaming aggregation into a table.

        Changed keys are written with full totals rather than deltas, so replays are idempotent.
        """
        return self.each_batch(totals_df, table.record)

    def append_to(self, stream_df: DataFrame, table: Table) -> StreamingQuery:
        """Append finalized rows using Spark's file sink, whose log ensures exactly-once writes.

        Rows are finalized as the watermark advances, so no-data micro-batches must be enabled.
        """
        writer = stream_df.select(*table.schema.names).writeStream.partitionBy(
            table.partition_by
        )
        with _STREAM_START_LOCK, settings(
            stream_df.sparkSession, {NO_DATA_MICRO_BATCHES_KEY: "true"}
        ):
            return self._start(
                stream_df, writer.format("parquet").option("path", table.path)
            )

    def _start(self, stream_df: DataFrame, writer: DataStreamWriter) -> StreamingQuery:
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        spark = stream_df.sparkSession
        num_partitions = (
            self.state_partitions
            or spark.conf.get(SHUFFLE_PARTITIONS_KEY, None)
            or spark.sparkContext.defaultParallelism
        )
        with settings(
            spark, {**STATE_STORE_CONF, SHUFFLE_PARTITIONS_KEY: str(num_partitions)}
        ):
            return (
                writer.option("checkpointLocation", self.checkpoint)
                .trigger(**trigger)
                .start()
            )
