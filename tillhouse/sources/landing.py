"""The landing zone: CSV deliveries under ``<bronze>/<dataset>/ingest_dt=<day>/``.

Point-of-sale headers drift, even between files from the same day. Spark's CSV reader would apply
the first header it finds to all files, so each file's header is read first. Files that share a
header are then read together by column position.
"""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from itertools import islice

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    bit_xor,
    col,
    collect_set,
    concat_ws,
    explode,
    floor,
    lit,
    regexp_extract,
    struct,
    transform,
    trim,
    xxhash64,
)

from tillhouse import schemas
from tillhouse.functions.text import csv_fields, normalise_header
from tillhouse.operators.joins import union_all
from tillhouse.schemas import conform_to_schema, build_schema
from tillhouse.session import run_concurrently, parallel_writes
from tillhouse.sources.folders import Folder
from tillhouse.sources.literals import create_empty_df
from tillhouse.sources.scratch import materialise

log = logging.getLogger(__name__)

ITEMS = "order_items"
OPTIONS = "order_item_options"
REQUIRED_COLUMNS = {
    ITEMS: schemas.REQUIRED_ITEM_COLUMNS,
    OPTIONS: schemas.REQUIRED_OPTION_COLUMNS,
}
RAW_SCHEMAS = {ITEMS: schemas.RAW_ITEMS, OPTIONS: schemas.RAW_OPTIONS}

# Accepted column names for the loyalty flag, in order of preference.
LOYALTY_HEADERS = ("is_loyalty_member", "is_loyalty")

FILE_KEY = ["dataset", "ingest_dt", "file_name"]
LINES_PER_FILE = 1_000_000

# Maximum number of file paths to broadcast when filtering a folder's rows by header layout.
MAX_BROADCAST_FILES = 200_000


class DeliveryRejectedError(ValueError):
    """Raised when the order lines for an ingest date can't be loaded."""


@dataclass(frozen=True)
class Delivery:
    """Raw order lines and options for one ingest date, as strings with standard column names."""

    items: DataFrame
    options: DataFrame


@dataclass(frozen=True)
class _CsvLayout:
    """A group of files in one folder that share a header.

    ``files`` is None if the group covers the whole folder.
    """

    dataset: str
    folder: Folder
    names: list[str]
    first_file: str
    files: DataFrame | None

    @property
    def repeated(self) -> list[str]:
        return sorted(name for name, count in Counter(self.names).items() if count > 1)

    @property
    def positions(self) -> dict[str, int]:
        """Column indexes by name, excluding duplicated names."""
        return {
            name: idx
            for idx, name in enumerate(self.names)
            if name not in self.repeated
        }

    def faults(self, *, strict: bool) -> list[str]:
        present = self.positions if strict else self.names
        missing = sorted(set(REQUIRED_COLUMNS[self.dataset]) - set(present))
        errors = {
            "missing columns": missing,
            "repeated columns": [] if strict else self.repeated,
        }
        return [
            f"{error} {', '.join(names)}" for error, names in errors.items() if names
        ]

    def records(self, *, strict: bool) -> DataFrame:
        positions = self.positions
        loyalty_headers = LOYALTY_HEADERS[:1] if strict else LOYALTY_HEADERS
        loyalty_positions = [
            positions[name] for name in loyalty_headers if name in positions
        ]
        target_columns = set(RAW_SCHEMAS[self.dataset].names) - {
            "ingest_dt",
            *LOYALTY_HEADERS,
        }
        source_positions = {
            name: idx for name, idx in positions.items() if name in target_columns
        }
        if loyalty_positions:
            source_positions["is_loyalty"] = loyalty_positions[0]
        positional_schema = build_schema(
            **{f"_c{idx}": schemas.STRING for idx in range(len(self.names))}
        )
        reader = _build_recursive_reader(self.folder.spark)
        df = reader.csv(
            self.folder.path, positional_schema, header=True, mode="PERMISSIVE"
        )
        if self.files is not None:
            df = df.withColumn("file", col("_metadata.file_path"))
            df = df.join(self.files, "file", "left_semi")
        return df.selectExpr(
            *(f"_c{idx} AS {name}" for name, idx in source_positions.items())
        )


def _build_recursive_reader(spark: SparkSession) -> DataFrameReader:
    return spark.read.option("recursiveFileLookup", "true")


def _get_partition_folder(
    spark: SparkSession, bronze: str, dataset: str, day: date
) -> Folder:
    return Folder(spark, bronze) / dataset / f"ingest_dt={day}"


def list_ingest_dates(spark: SparkSession, bronze: str) -> list[date]:
    """Return the ingest dates that have an items or options partition, oldest first."""
    names = {
        name
        for dataset in RAW_SCHEMAS
        for name in (Folder(spark, bronze) / dataset).names()
    }
    days = (
        name.removeprefix("ingest_dt=")
        for name in names
        if name.startswith("ingest_dt=")
    )
    return sorted(map(date.fromisoformat, days))


def compute_manifest_checksums(spark: SparkSession, bronze: str) -> dict[date, int]:
    """Return a checksum of file names, sizes and modification times for each ingest date.

    Only file metadata is read; no file is opened.
    """
    folders = [Folder(spark, bronze) / dataset for dataset in RAW_SCHEMAS]
    paths = [folder.path for folder in folders if folder.exists()]
    if not paths:
        return {}
    path_pattern = rf"/(?:{'|'.join(RAW_SCHEMAS)})/ingest_dt=([\d-]+)/.*"
    relative_path, day = (
        regexp_extract("path", path_pattern, group) for group in (0, 1)
    )
    checksum = bit_xor(xxhash64(relative_path, "length", "modificationTime"))
    files_df = _build_recursive_reader(spark).format("binaryFile").load(paths)
    checksums = dict(files_df.groupBy(day).agg(checksum).collect())
    return {
        day: checksums.get(day.isoformat(), 0)
        for day in list_ingest_dates(spark, bronze)
    }


def _read_headers(spark: SparkSession, folders: dict[str, Folder]) -> DataFrame:
    """Read the first non-blank line of each file. Each task opens one file and stops there."""
    header_session = spark.newSession()
    for setting in ("maxPartitionBytes", "openCostInBytes"):
        header_session.conf.set(f"spark.sql.files.{setting}", 2**40)
    text_dfs = [
        _build_recursive_reader(header_session)
        .text(folder.path)
        .filter(trim("value") != "")
        .select(lit(dataset).alias("dataset"), "_metadata.file_path", "value")
        for dataset, folder in folders.items()
    ]
    headers_rdd = union_all(text_dfs).rdd.mapPartitions(lambda lines: islice(lines, 1))
    return materialise(
        spark.createDataFrame(headers_rdd, "dataset string, file string, header string")
    )


def _detect_csv_layouts(
    spark: SparkSession, bronze: str, day: date, *, strict: bool
) -> list[_CsvLayout]:
    """Return one layout per dataset and distinct header for an ingest date.

    Only the distinct headers are collected to the driver, each with a sample path and file count.
    """
    folders = {
        dataset: _get_partition_folder(spark, bronze, dataset, day)
        for dataset in RAW_SCHEMAS
    }
    folders = {
        dataset: folder for dataset, folder in folders.items() if folder.exists()
    }
    if not folders:
        return []
    names = (
        csv_fields("header")
        if strict
        else transform(csv_fields("header"), normalise_header)
    )
    headers_df = _read_headers(spark, folders).withColumn("names", names)
    header_groups = sorted(
        headers_df.groupBy("dataset", "names")
        .agg(F.min("file"), F.count("*"))
        .collect()
    )
    layout_counts = Counter(group.dataset for group in header_groups)

    def build_layout(
        dataset: str, names: list[str], first_file: str, file_count: int
    ) -> _CsvLayout:
        if layout_counts[dataset] == 1:
            return _CsvLayout(dataset, folders[dataset], names, first_file, None)
        files_df = headers_df.filter(
            (headers_df.dataset == dataset) & (headers_df.names == lit(names))
        )
        files_df = files_df.select("file").hint(
            "broadcast" if file_count <= MAX_BROADCAST_FILES else "merge"
        )
        return _CsvLayout(dataset, folders[dataset], names, first_file, files_df)

    return [build_layout(*group) for group in header_groups]


def read_delivery(
    spark: SparkSession, bronze: str, day: date, *, strict: bool = False
) -> Delivery:
    """Read the delivery for one ingest date, parsing each file with its own header.

    By default, column names are normalised, ``is_loyalty`` is accepted as the loyalty flag, and
    option files with missing or duplicate columns are skipped. With ``strict``, names must match
    exactly, duplicate columns count as missing, and columns missing from an option file are null.

    Raises :class:`DeliveryRejectedError` if there is no item file or one has an invalid header.
    """
    accepted_dfs: dict[str, list[DataFrame]] = {ITEMS: [], OPTIONS: []}
    rejection_reasons = []
    for layout in _detect_csv_layouts(spark, bronze, day, strict=strict):
        errors = "; ".join(layout.faults(strict=strict))
        if errors and layout.dataset == ITEMS:
            rejection_reasons.append(f"{layout.first_file} has {errors}")
        elif errors and not strict:
            log.warning(
                "Ignoring the option files like %s: %s", layout.first_file, errors
            )
        else:
            accepted_dfs[layout.dataset].append(layout.records(strict=strict))
    if rejection_reasons or not accepted_dfs[ITEMS]:
        raise DeliveryRejectedError(
            f"{day} refused: {'; '.join(rejection_reasons) or 'no item file'}"
        )

    def union_and_conform(dataset: str) -> DataFrame:
        schema = RAW_SCHEMAS[dataset]
        df = union_all(accepted_dfs[dataset] or [create_empty_df(spark, schema)])
        return conform_to_schema(df.withColumn("ingest_dt", lit(day)), schema)

    return Delivery(union_and_conform(ITEMS), union_and_conform(OPTIONS))


def process_accepted_days[Result](
    spark: SparkSession, days: Sequence[date], process_day: Callable[[date], Result]
) -> dict[date, Result]:
    """Run ``process_day`` concurrently over ``days`` and return the results by date.

    Days with a rejected delivery are logged and skipped.
    """

    def try_process_day(day: date) -> Result | None:
        try:
            return process_day(day)
        except DeliveryRejectedError as error:
            log.warning("%s", error)
            return None

    results = zip(days, run_concurrently(spark, try_process_day, days), strict=True)
    return {day: result for day, result in results if result is not None}


def restore_landing_zone(
    archive_df: DataFrame, bronze: str, lines_per_file: int = LINES_PER_FILE
) -> None:
    """Write an archive of text lines to a new landing zone.

    ``archive_df`` has ``dataset``, ``ingest_dt``, ``file_name``, ``line_no`` and ``line_text``.
    Large files are split into parts that each repeat the header, so that no single task has to
    write an entire large file.
    """

    def restore_dataset(dataset: str) -> None:
        lines_df = archive_df.filter(col("dataset") == dataset).select(
            "ingest_dt",
            "file_name",
            floor(col("line_no") / lines_per_file).alias("part"),
            "line_no",
            "line_text",
        )
        part_headers_df = (
            lines_df.groupBy("ingest_dt", "file_name")
            .agg(
                F.min(struct("line_no", "line_text")).alias("header"),
                array_remove(collect_set("part"), F.min("part")).alias("later_parts"),
            )
            .select(
                "ingest_dt",
                "file_name",
                explode("later_parts").alias("part"),
                "header.*",
            )
        )
        (
            lines_df.unionByName(part_headers_df)
            .withColumn("file", concat_ws(".", "file_name", "part"))
            .repartition("ingest_dt", "file")
            .sortWithinPartitions("ingest_dt", "file", "line_no")
            .select("ingest_dt", "file", "line_text")
            .write.partitionBy("ingest_dt", "file")
            .text(f"{bronze}/{dataset}")
        )

    with parallel_writes(archive_df.sparkSession):
        run_concurrently(archive_df.sparkSession, restore_dataset, RAW_SCHEMAS)


def read_calendar_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a calendar CSV with a header row. Its eight columns are read by position as strings."""
    return spark.read.csv(path, schemas.RAW_CALENDAR, header=True, multiLine=True)


def write_calendar_file(calendar_df: DataFrame, path: str) -> None:
    """Write a raw calendar as CSV that round-trips through :func:`read_calendar_file`."""
    calendar_df.select(*schemas.RAW_CALENDAR.names).write.csv(
        path, header=True, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False
    )
