"""Customer segmentation, segment migration and projection reports."""

from __future__ import annotations

from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, date_sub, inline, lag, lit, struct

from tillhouse.functions.columns import (
    all_not_null,
    safe_divide,
    row_count,
    zero_if_null,
)
from tillhouse.functions.dates import date_literal
from tillhouse.functions.money import total
from tillhouse.marts.measures import max_value_subquery
from tillhouse.operators.joins import union_all
from tillhouse.operators.snapshots import LOOKBACK_DAYS, SEGMENT_RULES
from tillhouse.schemas import DOUBLE, INT, STRING, build_schema
from tillhouse.sources.literals import create_local_df


def _report_date(snapshots: DataFrame, as_of: date | None) -> Column:
    return date_literal(as_of) if as_of else max_value_subquery(snapshots, "dt")


def with_lookback_value(
    snapshots: DataFrame,
    col_name: str,
    as_of: date | None = None,
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Return the ``as_of`` snapshot (default latest) with a column's lookback value as ``earlier``.

    Both dates are pushed down as partition filters, so only two days of a stored table are read.
    """
    day = _report_date(snapshots, as_of)
    is_current = col("dt") == day
    is_prior = col("dt") == date_sub(day, lookback_days)
    # A customer has at most one row on each of the two days.
    lagged = lag(col_name).over(Window.partitionBy("customer_id").orderBy("dt"))
    return (
        snapshots.filter(is_current | is_prior)
        .withColumn("earlier", lagged)
        .filter(is_current)
    )


def customer_segmentation(
    snapshots: DataFrame, facts: DataFrame, as_of: date | None = None
) -> DataFrame:
    """Count customers by CLV band, RFM segment and whether they ever placed a loyalty order."""
    members = (
        facts.filter(all_not_null("customer_id") & col("is_loyalty_member"))
        .select("customer_id")
        .distinct()
        .withColumn("member", lit(True))
    )
    return (
        snapshots.filter(col("dt") == _report_date(snapshots, as_of))
        .join(members, "customer_id", "left")
        .groupBy(
            "clv_band", "rfm_segment", all_not_null("member").alias("is_loyalty_member")
        )
        .agg(row_count().alias("customer_count"))
    )


def segmentation_chart_series(segmentation: DataFrame) -> DataFrame:
    """Count customers by band and loyalty, by segment and loyalty, and in total (0 if empty)."""

    def build_series(name: str, label: Column, loyalty: Column) -> Column:
        return struct(
            lit(name).alias("series"), label.alias("label"), loyalty.alias("member")
        )

    loyalty = col("is_loyalty_member")
    overall = build_series("total", lit(None).cast("string"), lit(None).cast("boolean"))
    breakdowns = [
        build_series(name, col(name), loyalty) for name in ("clv_band", "rfm_segment")
    ]
    counts = segmentation.select(inline(array(*breakdowns, overall)), "customer_count")
    default_total = segmentation.sparkSession.range(1, numPartitions=1).select(
        inline(array(overall))
    )
    return (
        union_all([counts, default_total])
        .groupBy("series", "label", col("member").alias("is_loyalty_member"))
        .agg(zero_if_null(F.sum("customer_count")).alias("customer_count"))
    )


def segment_migration(
    snapshots: DataFrame, as_of: date | None = None, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Count customers by prior and current segment. New customers have a null ``from_segment``."""
    source_window = Window.partitionBy("from_segment")
    return (
        with_lookback_value(snapshots, "rfm_segment", as_of, lookback_days)
        .groupBy(
            col("earlier").alias("from_segment"), col("rfm_segment").alias("to_segment")
        )
        .agg(row_count().alias("customers"), total("revenue_30d").alias("revenue_30d"))
        .select(
            "from_segment",
            "to_segment",
            "customers",
            safe_divide("customers", F.sum("customers").over(source_window)).alias(
                "share_of_from"
            ),
            "revenue_30d",
        )
    )


def segment_projection(migration: DataFrame, periods: int = 12) -> DataFrame:
    """Project segment sizes with a Markov chain, using the transition rates in ``migration``.

    A segment with no outgoing transitions is an absorbing state. ``migration`` has at most 42 rows,
    one per segment pair, so it is collected and the 6x6 matrices are multiplied on the driver.
    """
    segments = list(SEGMENT_RULES)
    sizes = np.zeros(len(segments))
    transition_matrix = np.zeros((len(segments), len(segments)))
    for row in migration.collect():
        to_index = segments.index(row.to_segment)
        sizes[to_index] += row.customers
        if row.from_segment is not None:
            transition_matrix[segments.index(row.from_segment), to_index] = (
                row.share_of_from
            )
    transition_matrix += np.diag(~transition_matrix.any(axis=1))
    rows = [
        (period, segment, expected)
        for period in range(periods + 1)
        for segment, expected in zip(
            segments,
            sizes @ np.linalg.matrix_power(transition_matrix, period),
            strict=True,
        )
    ]
    schema = build_schema(period_no=INT, rfm_segment=STRING, expected_customers=DOUBLE)
    return create_local_df(migration.sparkSession, rows, schema)
