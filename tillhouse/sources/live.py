"""Merge-on-read tables for streaming upserts, with write cost proportional to the changed rows.

Each micro-batch writes only its changed rows to a change log, tagged with its batch ID. Reads apply
the latest version of each key to the base table, and the log is periodically merged into it. Other
engines see only the base table, so they lag by up to one merge interval.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by
from pyspark.sql.types import StructType

from tillhouse.operators.joins import bloom_anti_join
from tillhouse.schemas import INT, LONG, build_schema
from tillhouse.sources.folders import Folder
from tillhouse.sources.scratch import staged
from tillhouse.sources.tables import PartitionValue, Table, as_dealt

MERGED_THROUGH_MARKER_PREFIX = "_MERGED_THROUGH-"


@dataclass(frozen=True)
class MergeOnReadTable:
    """A base table with one row per ``key``, plus a log of changes since the last merge.

    The change log is a ring buffer of ``batches_per_merge`` partitions, so that value must not
    change for the life of the table. A slot is reused only after its batch has been merged.
    """

    merged: Table
    key: Sequence[str]
    batches_per_merge: int = 50

    def record(self, changes_df: DataFrame, batch_id: int) -> None:
        """Write a batch's changed rows to the log. A replay overwrites the earlier attempt."""
        if batch_id - self._merged_through() > self.batches_per_merge:
            self.merge()
        batch_columns = {
            "batch_id": lit(batch_id),
            "slot": lit(batch_id % self.batches_per_merge),
        }
        self._log.replace_partitions(
            changes_df.withColumns(batch_columns), layout=as_dealt
        )

    def read(self) -> DataFrame:
        """Read the base table with unmerged changes applied."""
        return self._apply(self.merged.read(), self._changes()).select(
            *self.merged.schema.names
        )

    def merge(self) -> None:
        """Merge the change log into the affected base table partitions. This is idempotent."""
        with staged(self.merged.spark, self._changes()) as changes_df:
            max_batch_id = changes_df.agg(F.max("batch_id")).first()[0]
            if max_batch_id is not None:
                self.merged.rewrite(
                    self._touched(changes_df), lambda df: self._apply(df, changes_df)
                )
                self._folder.mark(f"{MERGED_THROUGH_MARKER_PREFIX}{max_batch_id}")

    def _change_schema(self) -> StructType:
        return self.merged.schema

    def _apply(self, base_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        return bloom_anti_join(base_df, changes_df, self.key).union(
            changes_df.select(base_df.columns)
        )

    def _touched(self, changes_df: DataFrame) -> set[PartitionValue]:
        return self.merged.partitions_of(changes_df)

    @cached_property
    def _folder(self) -> Folder:
        return Folder(self.merged.spark, self.merged.path) / "_changes"

    @cached_property
    def _log(self) -> Table:
        schema = build_schema(self._change_schema(), batch_id=LONG, slot=INT)
        return Table(self.merged.spark, (self._folder / "log").path, schema, "slot")

    def _merged_through(self) -> int:
        return max(
            map(int, self._folder.markers(MERGED_THROUGH_MARKER_PREFIX)), default=-1
        )

    def _changes(self) -> DataFrame:
        """Return the latest unmerged version of each key."""
        pending_df = self._log.read().filter(col("batch_id") > self._merged_through())
        # Per-column max_by uses hash aggregation for numbers and dates; a struct needs two sorts.
        value_columns = (name for name in pending_df.columns if name not in self.key)
        latest_values = (max_by(name, "batch_id").alias(name) for name in value_columns)
        return (
            pending_df.groupBy(*self.key).agg(*latest_values).select(pending_df.columns)
        )
