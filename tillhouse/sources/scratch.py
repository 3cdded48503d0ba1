"""Scratch storage for intermediate results that must survive executor loss.

All files go under the shared directory configured in ``spark.checkpoint.dir``. Only a local session
without that setting falls back to its own temporary directory.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources.folders import Folder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def ensure_checkpoint_folder(spark: SparkSession) -> Folder:
    """Return the checkpoint directory shared by all executors, configuring it if needed."""
    sc = spark.sparkContext
    path = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not path:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        fallback = Folder(spark, Path(tempfile.gettempdir()).as_uri()).new_child(
            "tillhouse"
        )
        fallback.remove_on_exit()
        path = fallback.path
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(path)
    return Folder(spark, path)


def create_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return the path of a new, empty shared directory that is deleted on application exit."""
    folder = ensure_checkpoint_folder(spark).new_child(prefix)
    folder.remove_on_exit()
    return folder.path


def materialise(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory, truncating the lineage."""
    ensure_checkpoint_folder(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` within a ``with`` block. Lost partitions are recomputed from lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def staged(spark: SparkSession, rows: DataFrame) -> Iterator[DataFrame]:
    """Materialise ``rows`` to a shared Parquet directory that is deleted when the block exits.

    The data is read back through ``spark``, which gives its planner accurate size statistics.
    """
    folder = ensure_checkpoint_folder(spark).new_child("staged")
    try:
        rows.write.parquet(folder.path, mode="append")
        yield spark.read.schema(rows.schema).parquet(folder.path)
    finally:
        folder.remove()
