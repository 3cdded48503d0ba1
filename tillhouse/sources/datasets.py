"""Readers for the source tables, each stored as ``<data_dir>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.schemas import RAW_OPTIONS
from tillhouse.sources.folders import Folder
from tillhouse.sources.literals import create_empty_df


def _read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read raw order lines as strings, with the ingest date in ``ingest_dt``."""
    return _read_dataset(spark, data_dir, "order_items")


def order_item_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read raw line add-ons and discounts as strings, returning no rows if the table is missing."""
    if not Folder(spark, f"{data_dir}/order_item_options.parquet").exists():
        return create_empty_df(spark, RAW_OPTIONS)
    return _read_dataset(spark, data_dir, "order_item_options")


def order_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the historical order facts."""
    return _read_dataset(spark, data_dir, "order_history")


def bronze_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archived CSV source files, one row per text line."""
    return _read_dataset(spark, data_dir, "bronze_csv_lines")


def revenue_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the revenue extracts submitted for validation, identified by ``frame_name``."""
    return _read_dataset(spark, data_dir, "revenue_frames")


def quality_suites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the rule suites as JSON documents, each with the layer it validates."""
    return _read_dataset(spark, data_dir, "quality_suites")


def date_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw date dimension, with all columns as strings."""
    return _read_dataset(spark, data_dir, "date_dim")


def discount_trial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the randomised discount trial: assigned arm and revenue per customer and round."""
    return _read_dataset(spark, data_dir, "discount_trial")
