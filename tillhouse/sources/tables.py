"""Partitioned Parquet tables with partition-level updates.

A table is a plain Hive-style directory that any engine can read. It supports one writer at a time.
"""

from __future__ import annotations

import secrets
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import cached_property
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_and, col, lit
from pyspark.sql.types import StructType

from tillhouse.operators.joins import JoinKey, bloom_anti_join
from tillhouse.schemas import (
    BOOLEAN,
    LONG,
    STRING,
    conform_to_schema,
    require_columns,
    build_schema,
)
from tillhouse.session import (
    batched_partition_listing,
    parallel_writes,
    performance_settings,
)
from tillhouse.sources.folders import Folder, ManagedFolder
from tillhouse.sources.literals import create_empty_df, create_local_df

PartitionValue = str | None
Transform = Callable[[DataFrame], DataFrame]

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
STAGING_FOLDER = "_staged"
READY, PUBLISHED = "_READY-", "_PUBLISHED-"

# One marker is written for each name under which the table is registered in a catalog.
CATALOG_MARKER_PREFIX = "_DECLARED-"

# The metadata log in which Spark's streaming file sink records committed files.
SINK_LOG_FOLDER = "_spark_metadata"
SMALL_FILE_BYTES = 8 * 2**20


def as_dealt(rows: DataFrame) -> DataFrame:
    """Return ``rows`` unchanged. Pass as ``layout`` to write without repartitioning."""
    return rows


@dataclass(frozen=True)
class Table:
    """A Parquet directory with a fixed schema, partitioned by one date or integer column.

    A partition is identified by its value as a string (``"2026-03-01"``), or ``None`` for null.
    Only partition values are collected to the driver, never data rows. If ``divided_by`` lists
    subpartition columns, a write replaces only the subpartitions that it has rows for.
    ``file_options`` are passed to the Parquet writer.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: str = "dt"
    divided_by: tuple[str, ...] = ()
    file_options: tuple[tuple[str, str], ...] = ()

    @cached_property
    def _folder(self) -> Folder:
        return Folder(self.spark, self.path)

    def _partition_path(self, partition: PartitionValue) -> str:
        return (
            self._folder / f"{self.partition_by}={partition or NULL_PARTITION}"
        ).path

    def _partitions_named(self, folder_names: Iterable[str]) -> set[PartitionValue]:
        prefix = f"{self.partition_by}="
        values = [
            name.removeprefix(prefix)
            for name in folder_names
            if name.startswith(prefix)
        ]
        return {None if value == NULL_PARTITION else value for value in values}

    def partitions(self) -> set[PartitionValue]:
        """Return the existing partition values, using a single directory listing."""
        return self._partitions_named(self._folder.names())

    def partitions_of(self, rows: DataFrame) -> set[PartitionValue]:
        """Return the distinct partition values in ``rows``."""
        values_df = rows.select(self.partition_by).distinct()
        return {
            row[0] for row in values_df.select(values_df[0].cast("string")).collect()
        }

    def read(self, partitions: Iterable[PartitionValue] | None = None) -> DataFrame:
        """Read the whole table, or only ``partitions`` without listing files in the others."""
        if partitions is None:
            paths = [self.path] if self._folder.exists() else []
        else:
            paths = sorted(
                map(self._partition_path, self.partitions() & set(partitions))
            )
        if not paths:
            return create_empty_df(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        with batched_partition_listing(self.spark):
            return reader.parquet(*paths).select(*self.schema.names)

    def stored_columns(self) -> list[str]:
        """Return the columns in the latest partition's files, which may differ from the schema."""
        partitions = sorted(self.partitions(), key=lambda value: value or "")
        if not partitions:
            return self.schema.names
        reader = self.spark.read.option("basePath", self.path)
        return reader.parquet(self._partition_path(partitions[-1])).columns

    def files(self) -> DataFrame:
        """Return the partition value and ``length`` of each data file without opening it."""
        schema = build_schema([self.schema[self.partition_by]], length=LONG)
        if not self.partitions():
            return create_empty_df(self.spark, schema)
        with batched_partition_listing(self.spark):
            return conform_to_schema(
                self.spark.read.format("binaryFile").load(self.path), schema
            )

    def keep_visible_as(self, catalog_name: str) -> None:
        """Sync the named catalog table now and after every subsequent write by any job."""
        self._folder.mark(CATALOG_MARKER_PREFIX + quote(catalog_name, safe=""))
        self._announce()

    def append(self, rows: DataFrame, layout: Transform | None = None) -> None:
        """Append ``rows``. ``layout`` controls how they are distributed across write tasks."""
        self.recover()
        self._write(rows, "append", layout)
        self._announce()

    def replace_partitions(
        self,
        rows: DataFrame,
        also_clear: Iterable[PartitionValue] = (),
        layout: Transform | None = None,
    ) -> None:
        """Overwrite the partitions present in ``rows``.

        Partitions in ``also_clear`` that receive no rows are truncated. All others are untouched.
        """
        self.recover()
        self._replace(rows, set(also_clear), layout)

    def overwrite(self, rows: DataFrame) -> None:
        """Overwrite the whole table. Existing data is kept until the new rows are written."""
        self.recover()
        self._replace(rows, self.partitions())

    def upsert(
        self,
        rows: DataFrame,
        join_key: JoinKey,
        also_in: Iterable[PartitionValue] = (),
        *,
        partitions: set[PartitionValue] | None = None,
        stored_keys: DataFrame | None = None,
    ) -> None:
        """Upsert ``rows``, matching on ``join_key`` with null-safe equality.

        Only the partitions of ``rows`` and those in ``also_in`` are read and rewritten. If keys can
        move between partitions, pass their previous partitions in ``also_in``.

        ``rows`` is evaluated more than once unless the caller supplies both ``partitions``, which
        must cover all input rows, and ``stored_keys``, the input keys already in the table.
        """
        if partitions is None:
            partitions = self.partitions_of(rows)
        keys_df = rows if stored_keys is None else stored_keys
        self.rewrite(
            partitions | set(also_in),
            lambda existing_df: bloom_anti_join(
                existing_df, keys_df, join_key
            ).unionByName(self._conform(rows)),
        )

    def rewrite(
        self,
        partitions: set[PartitionValue],
        transform: Transform,
        layout: Transform | None = None,
    ) -> None:
        """Apply ``transform`` to the given partitions and overwrite them with the result.

        Unchanged rows have no other copy, and replacing partitions isn't atomic. The result is
        therefore fully staged first, so that :meth:`recover` can finish an interrupted publish.
        Each table has one staging directory, so the next rewrite clears a failed run's leftovers.
        """
        self._require_loose_files()
        self.recover()
        if not partitions:
            return
        existing_partitions = partitions & self.partitions()
        rows = self._conform(transform(self.read(existing_partitions)))
        if not existing_partitions:
            self._write(rows, "overwrite", layout)
            self._announce()
            return
        staging_folder = self._stage(rows, existing_partitions)
        ready_marker = READY + secrets.token_hex(8)
        staging_folder.mark(ready_marker)
        self._publish(staging_folder, layout)
        staging_folder.unmark(ready_marker)
        staging_folder.remove()

    def compact(self, max_small_files: int = 8) -> set[PartitionValue]:
        """Compact partitions with more than ``max_small_files`` small files and return them."""
        self._require_loose_files()
        small_files = (
            self.files()
            .filter(col("length") < SMALL_FILE_BYTES)
            .groupBy(self.partition_by)
        )
        fragmented = self.partitions_of(
            small_files.count().filter(col("count") > max_small_files)
        )
        self.rewrite(fragmented, lambda df: df)
        return fragmented

    def recover(self) -> None:
        """Complete any rewrite that was interrupted while publishing its staged partitions."""
        staging_root = self._folder / STAGING_FOLDER
        for token in (staging_root / "rows").markers(READY):
            if not (staging_root / f"{PUBLISHED}{token}").exists():
                self._publish(staging_root / "rows")
                staging_root.mark(f"{PUBLISHED}{token}")

    def _require_loose_files(self) -> None:
        if (self._folder / SINK_LOG_FOLDER).exists():
            raise ValueError(
                f"The files of {self.path} are fixed by the log of a streaming sink"
            )

    def _stage(self, rows: DataFrame, partitions: set[PartitionValue]) -> ManagedFolder:
        """Write ``rows`` to staging, plus one placeholder row per partition being replaced."""
        partitions_df = create_local_df(
            self.spark, [[value] for value in partitions], build_schema(name=STRING)
        )
        placeholders_df = conform_to_schema(
            partitions_df.coalesce(1).toDF(self.partition_by), self.schema
        )
        staged_df = rows.withColumn("_placeholder", lit(False)).union(
            placeholders_df.withColumn("_placeholder", lit(True))
        )
        path = (self._folder / STAGING_FOLDER / "rows").path
        staged_df.write.parquet(path, mode="overwrite")
        return ManagedFolder(self.spark, path)

    def _publish(self, staging_folder: Folder, layout: Transform | None = None) -> None:
        schema = build_schema(self.schema, _placeholder=BOOLEAN)
        staged_df = self.spark.read.schema(schema).parquet(staging_folder.path)
        partition_value = col(self.partition_by).cast("string")
        empty_flags_df = staged_df.groupBy(self.partition_by).agg(
            bool_and("_placeholder").alias("_empty")
        )
        self._write(staged_df.filter("NOT _placeholder"), "overwrite", layout)
        self._empty(
            row[0]
            for row in empty_flags_df.filter("_empty").select(partition_value).collect()
        )
        self._announce()

    def _replace(
        self,
        rows: DataFrame,
        also_clear: set[PartitionValue],
        layout: Transform | None = None,
    ) -> None:
        old_files = set(self.read(also_clear).inputFiles()) if also_clear else set()
        self._write(rows, "overwrite", layout)
        if old_files:
            # File names are unique per write, so a remaining old file means its partition received
            # no rows.
            stale_files = old_files.intersection(self.read(also_clear).inputFiles())
            self._empty(
                self._partitions_named(file.split("/")[-2] for file in stale_files)
            )
        self._announce()

    def _announce(self) -> None:
        """Register new partitions in the catalog and invalidate its cached file listings."""
        table_names = map(unquote, self._folder.markers(CATALOG_MARKER_PREFIX))
        for table_name in filter(self.spark.catalog.tableExists, table_names):
            with performance_settings(
                self.spark, {"spark.sql.hive.gatherFastStats": "false"}
            ):
                self.spark.catalog.recoverPartitions(table_name)

    def _empty(self, partitions: Iterable[PartitionValue]) -> None:
        """Truncate each partition by writing a zero-row file, which dynamic overwrite can't do."""
        for partition in partitions:
            empty_df = create_empty_df(self.spark, self.schema).drop(self.partition_by)
            empty_df.write.parquet(self._partition_path(partition), mode="overwrite")

    def _conform(self, rows: DataFrame) -> DataFrame:
        require_columns(rows.columns, self.schema.names, f"The input of {self.path}")
        return conform_to_schema(rows, self.schema)

    def _write(
        self, rows: DataFrame, mode: str, layout: Transform | None = None
    ) -> None:
        """Write ``rows``, rebalancing them into well-sized files unless ``layout`` is given.

        Rebalancing coalesces small partitions and splits skewed ones.
        """
        if layout:
            output_df = self._conform(layout(rows))
        else:
            output_df = self._conform(rows).hint("rebalance", self.partition_by)
        writer = output_df.write.partitionBy(self.partition_by, *self.divided_by)
        writer.option("partitionOverwriteMode", "dynamic").options(
            **dict(self.file_options)
        )
        if mode == "append":
            # A unique attempt ID prevents this write from committing files left by a failed one.
            writer.option("mapreduce.job.application.attempt.id", secrets.randbits(31))
        with parallel_writes(rows.sparkSession):
            writer.parquet(self.path, mode=mode)


def overwrite_table(rows: DataFrame, path: str, partition_by: str = "dt") -> Table:
    """Overwrite the table at ``path`` with ``rows`` and return it."""
    table = Table(rows.sparkSession, path, rows.schema.toNullable(), partition_by)
    table.overwrite(rows)
    return table
