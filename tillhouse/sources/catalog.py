"""Registration of tables and report views in the Spark catalog."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillhouse.functions.columns import quote_identifier, row_count
from tillhouse.operators.joins import union_all
from tillhouse.session import batched_partition_listing
from tillhouse.sources.folders import Folder
from tillhouse.sources.scratch import materialise
from tillhouse.sources.tables import Table


def create_database(spark: SparkSession, database: str, location: str) -> None:
    """Create the database if it does not exist."""
    statement = (
        f"CREATE DATABASE IF NOT EXISTS {quote_identifier(database)} LOCATION :location"
    )
    spark.sql(statement, args={"location": location})


def create_external_table(table: Table, database: str, table_name: str) -> None:
    """Create an external table at ``table.path`` if it does not exist. No data is modified."""
    Folder(table.spark, table.path).create()
    table.spark.sql(
        f"CREATE TABLE IF NOT EXISTS {quote_identifier(database, table_name)} ({table.schema.toDDL()}) "
        f"USING parquet PARTITIONED BY ({quote_identifier(table.partition_by)}) LOCATION :location",
        args={"location": table.path},
    )


def register_tables(tables: Mapping[str, Table], database: str) -> None:
    """Register the tables and discover their partitions, both now and after each write."""
    for table_name, table in tables.items():
        create_external_table(table, database, table_name)
        table.keep_visible_as(quote_identifier(database, table_name))


def create_catalog_view(
    spark: SparkSession, database: str, view_name: str, query: str
) -> None:
    """Create or replace a catalog view. It stores no rows, and every session can read it."""
    spark.sql(
        f"CREATE OR REPLACE VIEW {quote_identifier(database, view_name)} AS {query}"
    )


def register_table_aliases(
    spark: SparkSession, database: str, table_names: Iterable[str]
) -> None:
    """Create temp views so this session can use unqualified names, re-resolved on each read."""
    for table_name in table_names:
        qualified_name = quote_identifier(database, table_name)
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY VIEW {quote_identifier(table_name)} AS SELECT * FROM {qualified_name}"
        )


def count_daily_rows(
    spark: SparkSession, database: str, table_names: Iterable[str]
) -> DataFrame:
    """Return a snapshot of row counts per table and ``dt``, as read through the catalog."""
    counts = [
        spark.table(quote_identifier(database, table_name))
        .groupBy(lit(table_name).alias("table_name"), "dt")
        .agg(row_count().alias("row_count"))
        for table_name in table_names
    ]
    with batched_partition_listing(spark):
        return materialise(union_all(counts))


def publish_temp_view(df: DataFrame, view_name: str) -> DataFrame:
    """Register a report over static files as a temp view and return the view as a DataFrame.

    Use :func:`create_catalog_view` for reports over tables that later loads modify.
    """
    df.createOrReplaceTempView(view_name)
    return df.sparkSession.table(view_name)
