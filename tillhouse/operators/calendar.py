"""Parse and validate the business calendar, and classify its dates by day type."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    date_format,
    lit,
    month,
    nullif,
    weekofyear,
    when,
    year,
)

from tillhouse.functions.columns import all_not_null
from tillhouse.functions.dates import iso_weekday
from tillhouse.functions.parsing import (
    parse_day_first_date,
    parse_flag,
    parse_whole_number,
)

SATURDAY = 6


def parse_calendar(raw_df: DataFrame) -> DataFrame:
    """Parse every raw calendar row into typed columns and add a ``consistent`` flag.

    A row is consistent if its date attributes match its date and its holiday columns agree.
    """

    def empty_to_null(name: str):
        return nullif(col(name), lit("")).alias(name)

    def parse_boolean(name: str):
        return parse_flag(name, ("true",), ("false",)).alias(name)

    typed_df = raw_df.select(
        empty_to_null("date_key"),
        parse_day_first_date("date_key").alias("calendar_date"),
        *(
            parse_whole_number(name).alias(name)
            for name in ("cal_year", "cal_month", "cal_week")
        ),
        empty_to_null("day_of_week"),
        parse_boolean("is_weekend"),
        parse_boolean("is_holiday"),
        empty_to_null("holiday_name"),
    )
    calendar_date = col("calendar_date")
    is_consistent = (
        (col("cal_year") == year(calendar_date))
        & (col("cal_month") == month(calendar_date))
        & (col("cal_week") == weekofyear(calendar_date))
        & (col("day_of_week") == date_format(calendar_date, "EEEE"))
        & (col("is_weekend") == (iso_weekday(calendar_date) >= SATURDAY))
        & (col("is_holiday") == col("holiday_name").isNotNull())
    )
    return typed_df.withColumn("consistent", coalesce(is_consistent, lit(False)))


def day_types(calendar: DataFrame) -> DataFrame:
    """Return ``day_type`` and ``holiday_name`` per distinct ``calendar_date`` of a typed calendar.

    The result's size depends only on the calendar, so reports broadcast it.
    """
    is_holiday = col("is_holiday")
    return (
        calendar.filter(all_not_null("calendar_date"))
        .groupBy("calendar_date")
        .agg(
            when(bool_or(is_holiday), "holiday")
            .when(bool_or("is_weekend"), "weekend")
            .otherwise("weekday")
            .alias("day_type"),
            F.min(when(is_holiday, col("holiday_name"))).alias("holiday_name"),
        )
    )
