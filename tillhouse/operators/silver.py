"""Parse and deduplicate raw text into typed silver order lines and options."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lag, struct

from tillhouse import schemas
from tillhouse.functions.columns import all_not_null
from tillhouse.functions.dates import utc_date
from tillhouse.functions.parsing import (
    parse_flag,
    parse_price,
    parse_quantity,
    parse_timestamp,
)
from tillhouse.operators.joins import lookup
from tillhouse.operators.skew import (
    HOT_KEY_THRESHOLD,
    count_copies,
    repeated,
    split_hot_groups,
)
from tillhouse.schemas import LINE_KEY, conform_to_schema, require_columns

# Parsers for the raw columns that have non-string target types.
ITEM_PARSERS = {
    "creation_time_utc": parse_timestamp,
    "item_price": parse_price,
    "item_quantity": parse_quantity,
    "is_loyalty": parse_flag,
}
OPTION_PARSERS = {"option_price": parse_price, "option_quantity": parse_quantity}

# Maps raw column names to silver column names.
ITEM_RENAMES = {
    "user_id": "customer_id",
    "creation_time_utc": "order_ts",
    "is_loyalty": "is_loyalty_member",
}

OPTION_KEY = [*LINE_KEY, "option_group_name", "option_name"]


def parse_items(raw_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Parse each raw row into the silver line columns, plus ``ingest_dt`` and the ``keep`` columns.

    Unparseable values and missing optional columns become null. Loyalty is read from
    ``is_loyalty_member`` if that column exists, otherwise from ``is_loyalty``.
    """
    require_columns(raw_df.columns, schemas.REQUIRED_ITEM_COLUMNS, "order_items")
    if "is_loyalty_member" in raw_df.columns:
        raw_df = raw_df.withColumn("is_loyalty", col("is_loyalty_member"))
    return (
        conform_to_schema(
            raw_df,
            schemas.build_schema(
                [*schemas.RAW_ITEMS, *(raw_df.schema[name] for name in keep)]
            ),
        )
        .withColumns({name: parse(name) for name, parse in ITEM_PARSERS.items()})
        .withColumnsRenamed(ITEM_RENAMES)
        .withColumns(dict.fromkeys(["order_date", "dt"], utc_date("order_ts")))
        .select(*schemas.SILVER_ITEMS.names, "ingest_dt", *keep)
    )


def parse_options(raw_df: DataFrame) -> DataFrame:
    """Parse each raw row into a typed option, with ``ingest_dt`` but no ``dt`` yet."""
    require_columns(
        raw_df.columns, schemas.REQUIRED_OPTION_COLUMNS, "order_item_options"
    )
    return conform_to_schema(raw_df, schemas.RAW_OPTIONS).withColumns(
        {name: parse(name) for name, parse in OPTION_PARSERS.items()}
    )


def assign_option_dates(options: DataFrame, lines: DataFrame) -> DataFrame:
    """Build silver options, setting ``dt`` to the line's earliest date or else ``ingest_dt``.

    Duplicates, which make up most options without ids, are collapsed for the join, then restored.
    """
    line_dates = lines.groupBy(*LINE_KEY).agg(F.min("order_date").alias("line_date"))
    return (
        lookup(count_copies(options), line_dates, LINE_KEY)
        .withColumn("dt", coalesce("line_date", "ingest_dt"))
        .select(*schemas.SILVER_OPTIONS.names, "copies")
        .transform(repeated)
    )


def _latest_delivery(
    raw_df: DataFrame, keys: Sequence[str], hot_above: int
) -> DataFrame:
    """Deduplicate rows and keep each key's latest ingest date, or all dates if an id is null."""
    regular_df, hot_df, hot_row_count = split_hot_groups(
        raw_df, ["order_id"], hot_above
    )
    latest_df = _latest_by_sorting(regular_df, keys)
    return (
        latest_df.unionByName(_latest_by_lookup(hot_df, keys))
        if hot_row_count
        else latest_df
    )


def _is_current(latest_ingest_dt: Column) -> Column:
    return ~all_not_null(*LINE_KEY) | (col("ingest_dt") == latest_ingest_dt)


def _latest_by_sorting(raw_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Select the latest distinct rows in one shuffle, which the later order aggregation reuses."""
    value_cols = [name for name in raw_df.columns if name not in keys]
    window = Window.partitionBy(*keys).orderBy(desc("ingest_dt"), *value_cols)
    is_duplicate = struct(*value_cols).eqNullSafe(lag(struct(*value_cols)).over(window))
    return (
        raw_df.repartition("order_id")
        .withColumn(
            "_keep", _is_current(F.max("ingest_dt").over(window)) & ~is_duplicate
        )
        .filter("_keep")
        .drop("_keep")
    )


def _latest_by_lookup(raw_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate, then select the latest rows with a join so oversized orders can span tasks."""
    latest_ingests = raw_df.groupBy(*keys).agg(F.max("ingest_dt").alias("_latest_day"))
    return (
        lookup(raw_df.distinct(), latest_ingests, keys, match_nulls=True)
        .filter(_is_current(col("_latest_day")))
        .drop("_latest_day")
    )


def current_items(raw_df: DataFrame, hot_above: int = HOT_KEY_THRESHOLD) -> DataFrame:
    """Return typed lines, keeping the most recently ingested version of each."""
    return parse_items(_latest_delivery(raw_df, LINE_KEY, hot_above))


def current_options(raw_df: DataFrame, hot_above: int = HOT_KEY_THRESHOLD) -> DataFrame:
    """Return typed options, keeping the most recently ingested version of each line option."""
    return parse_options(_latest_delivery(raw_df, OPTION_KEY, hot_above))
