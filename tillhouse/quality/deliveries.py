"""Audits of POS ingests: CSV headers, cast failures, and late, duplicate and orphaned rows."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_except,
    array_join,
    coalesce,
    col,
    collect_set,
    count_if,
    datediff,
    inline,
    lit,
    max_by,
    size,
    struct,
    transform,
    trim,
    when,
)

from tillhouse.functions.columns import (
    any_of,
    select_with_pushdown_barrier,
    all_not_null,
    row_count,
    sum_where,
)
from tillhouse.functions.money import (
    line_amount,
    money,
    option_amount,
    to_cents,
    total_or_zero,
)
from tillhouse.functions.text import (
    clean_name,
    csv_field_count,
    csv_fields,
    normalise_header,
)
from tillhouse.operators.joins import lookup, union_all
from tillhouse.operators.silver import ITEM_PARSERS, OPTION_PARSERS
from tillhouse.operators.skew import count_copies, repeated
from tillhouse.schemas import LINE_KEY
from tillhouse.sources.landing import (
    FILE_KEY,
    ITEMS,
    LOYALTY_HEADERS,
    OPTIONS,
    REQUIRED_COLUMNS,
)
from tillhouse.sources.scratch import materialise

Parsers = Mapping[str, Callable[[str], Column]]


def _build_cast_failure_conditions(
    raw_df: DataFrame, parsers: Parsers
) -> dict[str, Column]:
    """Map each typed column to a condition that is true when a non-null value parses to null."""
    return {
        name: col(name).isNotNull() & parse(name).isNull()
        for name, parse in parsers.items()
        if name in raw_df.columns
    }


def _audit_items_and_options(
    audit: Callable[[DataFrame, dict[str, Column]], DataFrame],
    items: DataFrame,
    options: DataFrame,
) -> DataFrame:
    datasets = ((ITEMS, items, ITEM_PARSERS), (OPTIONS, options, OPTION_PARSERS))
    return union_all(
        [
            audit(raw_df, _build_cast_failure_conditions(raw_df, parsers)).select(
                lit(name).alias("dataset"), "*"
            )
            for name, raw_df, parsers in datasets
        ]
    )


def count_cast_failures(items: DataFrame, options: DataFrame) -> DataFrame:
    """Count raw nulls and cast failures per dataset, ingest date and typed column."""

    def count_failures(
        raw_df: DataFrame, failure_conditions: dict[str, Column]
    ) -> DataFrame:
        column_stats = (
            struct(
                lit(name).alias("column_name"),
                row_count().alias("row_count"),
                count_if(col(name).isNull()).alias("missing"),
                count_if(cast_failed).alias("rejected"),
            )
            for name, cast_failed in failure_conditions.items()
        )
        daily_stats = raw_df.groupBy("ingest_dt").agg(
            array(*column_stats).alias("columns")
        )
        return daily_stats.select("ingest_dt", inline("columns"))

    return _audit_items_and_options(count_failures, items, options)


def find_rejected_rows(items: DataFrame, options: DataFrame) -> DataFrame:
    """Return raw item and option rows with cast failures, listed in ``rejected_columns``."""

    def filter_rejected(
        raw_df: DataFrame, failure_conditions: dict[str, Column]
    ) -> DataFrame:
        failed_columns = array(
            *(
                when(cast_failed, name)
                for name, cast_failed in failure_conditions.items()
            )
        )
        return raw_df.filter(any_of(failure_conditions.values())).withColumn(
            "rejected_columns", array_compact(failed_columns)
        )

    return _audit_items_and_options(filter_rejected, items, options)


def audit_csv_headers(csv_lines: DataFrame) -> DataFrame:
    """Check each archived CSV file for header drift, missing columns and wrong field counts."""
    # Pre-aggregate lines by field count, so later steps handle only a few rows per file.
    field_count = when(trim("line_text") != "", csv_field_count("line_text"))
    file_stats = (
        csv_lines.filter(col("dataset").isin(*REQUIRED_COLUMNS))
        .groupBy(*FILE_KEY, field_count.alias("width"))
        .agg(
            row_count().alias("lines"),
            F.min(struct("line_no", "line_text")).alias("first"),
        )
        .withColumn("header", F.min("first").over(Window.partitionBy(*FILE_KEY)))
        .withColumn("like_header", col("first") == col("header"))
        .groupBy(*FILE_KEY, csv_fields("header.line_text").alias("given"))
        .agg(
            sum_where(
                all_not_null("width"), col("lines") - col("like_header").cast("int")
            ).alias("records"),
            sum_where(all_not_null("width") & ~col("like_header"), "lines").alias(
                "ragged_records"
            ),
        )
        .withColumn("names", transform("given", normalise_header))
    )
    required_columns = coalesce(
        *(
            when(col("dataset") == dataset, lit(sorted(names)))
            for dataset, names in REQUIRED_COLUMNS.items()
        )
    )
    renamed_headers = F.filter("given", lambda name: name != normalise_header(name))
    loyalty_candidates = (
        when(array_contains("names", name), name) for name in LOYALTY_HEADERS
    )
    return file_stats.select(
        *FILE_KEY,
        size("names").alias("header_fields"),
        size(renamed_headers).alias("renamed_fields"),
        array_join(array_except(required_columns, "names"), ",").alias(
            "missing_columns"
        ),
        (size(array_distinct("names")) < size("names")).alias("has_clash"),
        coalesce(*loyalty_candidates).alias("loyalty_source"),
        "records",
        "ragged_records",
    ).withColumn("usable", (col("missing_columns") == "") & ~col("has_clash"))


def find_orphan_options(options: DataFrame, lines: DataFrame) -> DataFrame:
    """Return typed options with no matching order, order line or order ingest date."""
    # collect_set is safe here: its size is bounded by the number of calendar days.
    order_ingest_dates = lines.groupBy("order_id").agg(
        collect_set("ingest_dt").alias("order_days")
    )
    line_keys = lines.select(*LINE_KEY).distinct().withColumn("has_line", lit(True))
    reason = (
        when(col("order_days").isNull(), "no_order")
        .when(col("has_line").isNull(), "no_line")
        .when(~array_contains("order_days", col("ingest_dt")), "other_day")
    )
    option_amounts = options.select(
        *LINE_KEY, "option_name", "ingest_dt", money(option_amount()).alias("amount")
    )
    return (
        lookup(
            lookup(count_copies(option_amounts), line_keys, LINE_KEY),
            order_ingest_dates,
            ["order_id"],
        )
        .select(*option_amounts.columns, reason.alias("reason"), "copies")
        .filter(all_not_null("reason"))
        .transform(repeated)
    )


def late_arrival_report(lines: DataFrame) -> DataFrame:
    """Report late-arriving typed lines per order date, and the lines a daily overwrite would lose."""
    delay_days = datediff("ingest_dt", "order_date")
    return (
        select_with_pushdown_barrier(lines, "order_date", "ingest_dt")
        .filter(all_not_null("order_date"))
        .groupBy("order_date", "ingest_dt")
        .agg(row_count().alias("lines"))
        .groupBy("order_date")
        .agg(
            F.sum("lines").alias("line_count"),
            sum_where(delay_days > 0, "lines").alias("late_lines"),
            sum_where(delay_days < 0, "lines").alias("early_lines"),
            F.max(delay_days).alias("max_delay_days"),
            row_count().alias("ingest_days"),
            (F.sum("lines") - max_by("lines", "ingest_dt")).alias("displaced_lines"),
        )
    )


def audit_redelivered_lines(items: DataFrame) -> DataFrame:
    """Classify raw lines ingested more than once as exact duplicates, corrections or conflicts.

    A conflict is a line with more than one distinct version on its latest ingest date.
    """
    content_columns = [name for name in items.columns if name != "ingest_dt"]
    redelivery_type = (
        when(F.sum("versions") == 1, "repeat")
        .when(max_by("versions", "last_day") > 1, "conflict")
        .otherwise("correction")
    )
    # Staged aggregation combines duplicates before the first shuffle and versions before the last.
    return (
        items.filter(all_not_null(*LINE_KEY))
        .groupBy(*content_columns)
        .agg(
            row_count().alias("copies"),
            F.min("ingest_dt").alias("first_day"),
            F.max("ingest_dt").alias("last_day"),
        )
        .groupBy(*LINE_KEY, "last_day")
        .agg(
            F.sum("copies").alias("copies"),
            row_count().alias("versions"),
            F.min("first_day").alias("first_day"),
        )
        .groupBy(*LINE_KEY)
        .agg(
            F.sum("copies").alias("copies"),
            F.sum("versions").alias("versions"),
            F.min("first_day").alias("first_ingest_dt"),
            F.max("last_day").alias("last_ingest_dt"),
            redelivery_type.alias("kind"),
        )
        .filter("copies > 1")
    )


def find_customer_id_variants(lines: DataFrame) -> DataFrame:
    """Return customer IDs that differ from a more common ID only in case or surrounding spaces.

    IDs are matched exactly, so each variant counts as a separate, usually lapsed, customer.
    ``usual_id`` is the spelling with the most typed lines; ties go to the smallest ID.
    """
    id_stats = materialise(
        lines.groupBy("customer_id")
        .agg(
            row_count().alias("line_count"),
            to_cents(total_or_zero(line_amount())).alias("revenue_gross"),
        )
        .withColumn("folded", clean_name("customer_id"))
    )
    most_frequent_id = F.min(struct(-col("line_count"), "customer_id"))["customer_id"]
    canonical_ids = id_stats.groupBy("folded").agg(
        most_frequent_id.alias("usual_id"), row_count().alias("ids")
    )
    return (
        lookup(id_stats, canonical_ids.filter("ids > 1"), ["folded"], "inner")
        .filter(col("customer_id") != col("usual_id"))
        .select("customer_id", "usual_id", "line_count", "revenue_gross")
    )
