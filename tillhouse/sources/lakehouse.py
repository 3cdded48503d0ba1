"""Paths and table definitions for each layer under a lakehouse's base directory."""

from __future__ import annotations

import hashlib
from dataclasses import dataclass, replace

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from tillhouse import schemas
from tillhouse.sources.scratch import create_scratch_path
from tillhouse.sources.tables import Table

# The two silver and two gold tables, in build order.
CORE_TABLES = (
    "silver_order_items",
    "silver_order_item_options",
    "fct_order",
    "fct_customer_day",
)

# The snapshot table is by far the largest. Its sorted amounts compress best without dictionary
# encoding.
SNAPSHOT_FILE_OPTIONS = (
    ("compression", "zstd"),
    ("parquet.compression.codec.zstd.level", "1"),
    ("parquet.enable.dictionary#ltv_to_date", "false"),
    ("parquet.enable.dictionary#aov_to_date", "false"),
)


@dataclass(frozen=True)
class Lakehouse:
    """A base directory containing the ``bronze/``, ``raw/``, ``silver/`` and ``gold/`` layers."""

    spark: SparkSession
    base: str

    @classmethod
    def scratch(cls, spark: SparkSession) -> Lakehouse:
        """Create an empty lakehouse in the shared scratch directory."""
        return cls(spark, create_scratch_path(spark, "lakehouse"))

    def path(self, relative_path: str) -> str:
        """Resolve a path relative to the base directory."""
        return f"{self.base.rstrip('/')}/{relative_path}"

    def table(
        self, relative_path: str, schema: StructType, partition_by: str = "dt"
    ) -> Table:
        """Return the table at a path relative to the base directory."""
        return Table(self.spark, self.path(relative_path), schema, partition_by)

    def inbox(self, name: str) -> str:
        """Return the Parquet input directory of the named streaming source."""
        return self.path(f"inbox/{name}")

    @property
    def database(self) -> str:
        """The default catalog database name, unique to this lakehouse."""
        return f"tillhouse_{hashlib.sha256(self.path('').encode()).hexdigest()[:12]}"

    @property
    def bronze(self) -> str:
        """The landing zone path for CSV deliveries."""
        return self.path("bronze")

    @property
    def raw_order_items(self) -> Table:
        """All delivered order lines as strings, partitioned by ingest date."""
        return self.table("raw/order_items", schemas.RAW_ITEMS, "ingest_dt")

    @property
    def raw_order_item_options(self) -> Table:
        """All delivered options as strings, partitioned by ingest date."""
        return self.table("raw/order_item_options", schemas.RAW_OPTIONS, "ingest_dt")

    @property
    def current_order_items(self) -> Table:
        """Typed order lines that have not been superseded by a later delivery."""
        return self.table("silver/current_order_items", schemas.CURRENT_ITEMS)

    @property
    def silver_order_items(self) -> Table:
        """Typed order lines."""
        return self.table("silver/order_items", schemas.SILVER_ITEMS)

    @property
    def silver_order_item_options(self) -> Table:
        """Typed options, partitioned by the date of their parent order line."""
        return self.table("silver/order_item_options", schemas.SILVER_OPTIONS)

    @property
    def calendar(self) -> Table:
        """The typed business calendar."""
        return self.table("silver/calendar", schemas.CALENDAR, "cal_year")

    @property
    def fct_order(self) -> Table:
        """The order fact table."""
        return self.table("gold/fct_order", schemas.FCT_ORDER)

    @property
    def fct_customer_day(self) -> Table:
        """The daily customer snapshot table."""
        table = self.table("gold/fct_customer_day", schemas.FCT_CUSTOMER_DAY)
        return replace(table, file_options=SNAPSHOT_FILE_OPTIONS)

    @property
    def core_tables(self) -> dict[str, Table]:
        """The core silver and gold tables, keyed by catalog name."""
        return {name: getattr(self, name) for name in CORE_TABLES}
