"""Erase the IDs of inactive customers once their retention period has expired."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, datediff, lit

from tillhouse.functions.columns import all_not_null, row_count, zero_if_null
from tillhouse.functions.dates import date_literal
from tillhouse.operators.joins import (
    matching,
    bloom_semi_join,
    union_all,
    bloom_anti_join,
)
from tillhouse.operators.skew import count_copies
from tillhouse.schemas import DATE, STRING, build_schema
from tillhouse.sources.lakehouse import Lakehouse
from tillhouse.sources.scratch import materialise
from tillhouse.sources.tables import Table

RETENTION_DAYS = 365

_CUSTOMER_KEY = ["customer_id"]


def get_customer_tables(house: Lakehouse) -> dict[str, Table]:
    """Return the silver and gold tables that are subject to customer ID erasure."""
    names = "fct_customer_day", "fct_order", "silver_order_items", "current_order_items"
    return {name: getattr(house, name) for name in names}


def erase_inactive_customers(
    house: Lakehouse, as_of: date | None, retention_days: int = RETENTION_DAYS
) -> DataFrame:
    """Erase customers whose last order was at least ``retention_days`` before ``as_of``.

    Their orders and lines are anonymised as guest purchases, preserving sales totals, and their
    snapshot rows are deleted. Only affected partitions are rewritten. Returns ``erased_rows`` per
    table and ``dt``.

    Erasure removes the data needed to identify these customers, so their IDs are first saved to a
    worklist. It is cleared last, which lets the next run resume an interrupted one. Deliveries, raw
    tables, panels and predictions are not modified: expire them within the retention period.
    """
    tables = get_customer_tables(house)
    for table in tables.values():
        table.recover()
    order_dfs = [tables[name].read() for name in ("fct_order", "silver_order_items")]
    worklist = house.table(
        "ledger/erasure", build_schema(customer_id=STRING, as_of=DATE), "as_of"
    )
    worklist.append(
        union_all([df.select("customer_id", "order_date") for df in order_dfs])
        .filter(all_not_null("customer_id"))
        .groupBy("customer_id")
        .agg(
            F.max("order_date").alias("last_order_date"),
            date_literal(as_of).alias("as_of"),
        )
        .filter(datediff("as_of", "last_order_date") >= retention_days)
    )
    ids_to_erase = worklist.read().select("customer_id")
    erased_counts = [
        _erase(
            table,
            ids_to_erase,
            (
                _delete_customer_rows
                if name == "fct_customer_day"
                else _anonymise_customer_rows
            ),
        ).withColumn("table_name", lit(name))
        for name, table in tables.items()
    ]
    worklist.overwrite(worklist.read([]))
    return union_all(erased_counts)


def build_erasure_report(
    tables: Mapping[str, Table], erased_counts: DataFrame
) -> DataFrame:
    """Return counts of erased rows, remaining rows and remaining customers per table and ``dt``."""
    remaining_counts = [
        table.read()
        .groupBy(lit(name).alias("table_name"), "dt")
        .agg(
            row_count().alias("row_count"),
            count_distinct("customer_id").alias("customers"),
        )
        for name, table in tables.items()
    ]
    aggregates = (
        zero_if_null(F.sum(c)).alias(c)
        for c in ("erased_rows", "row_count", "customers")
    )
    return (
        union_all([*remaining_counts, erased_counts])
        .groupBy("table_name", "dt")
        .agg(*aggregates)
    )


def _erase(
    table: Table, due: DataFrame, transform: Callable[[DataFrame, DataFrame], DataFrame]
) -> DataFrame:
    matched_counts = matching(
        count_copies(table.read().select("customer_id", "dt")), due, _CUSTOMER_KEY
    )
    erased_counts = materialise(
        matched_counts.groupBy("dt").agg(F.sum("copies").alias("erased_rows"))
    )
    table.rewrite(
        table.partitions_of(erased_counts),
        lambda existing_df: transform(existing_df, due),
    )
    return erased_counts


def _delete_customer_rows(rows: DataFrame, due: DataFrame) -> DataFrame:
    return bloom_anti_join(rows, due, _CUSTOMER_KEY)


def _anonymise_customer_rows(rows: DataFrame, due: DataFrame) -> DataFrame:
    return union_all(
        [
            _delete_customer_rows(rows, due),
            bloom_semi_join(rows, due, _CUSTOMER_KEY).drop("customer_id"),
        ]
    )
