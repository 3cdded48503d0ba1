"""Lakehouse table schemas and schema enforcement helpers."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from tillhouse.functions.columns import quote_identifier

STRING = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampType()


def build_schema(
    base: Iterable[StructField] = (), /, **columns: DataType
) -> StructType:
    """Build a schema from the fields of ``base`` followed by the given nullable columns."""
    return StructType(
        [*base, *(StructField(name, data_type) for name, data_type in columns.items())]
    )


LINE_KEY = ["order_id", "lineitem_id"]

# Columns that a source file must have to be ingested.
REQUIRED_ITEM_COLUMNS = [
    "order_id",
    "lineitem_id",
    "restaurant_id",
    "user_id",
    "creation_time_utc",
    "item_price",
    "item_quantity",
]
REQUIRED_OPTION_COLUMNS = ["order_id", "lineitem_id", "option_price", "option_quantity"]

RAW_ITEMS = build_schema(
    **dict.fromkeys(REQUIRED_ITEM_COLUMNS, STRING),
    is_loyalty=STRING,
    item_category=STRING,
    item_name=STRING,
    app_name=STRING,
    currency=STRING,
    ingest_dt=DATE,
)

RAW_OPTIONS = build_schema(
    **dict.fromkeys(REQUIRED_OPTION_COLUMNS, STRING),
    option_name=STRING,
    option_group_name=STRING,
    ingest_dt=DATE,
)

SILVER_ITEMS = build_schema(
    order_id=STRING,
    lineitem_id=STRING,
    restaurant_id=STRING,
    customer_id=STRING,
    order_ts=TIMESTAMP,
    order_date=DATE,
    item_price=DOUBLE,
    item_quantity=INT,
    is_loyalty_member=BOOLEAN,
    item_category=STRING,
    item_name=STRING,
    app_name=STRING,
    currency=STRING,
    dt=DATE,
)

CURRENT_ITEMS = build_schema(SILVER_ITEMS, ingest_dt=DATE)

SILVER_OPTIONS = build_schema(
    order_id=STRING,
    lineitem_id=STRING,
    option_price=DOUBLE,
    option_quantity=INT,
    option_name=STRING,
    option_group_name=STRING,
    dt=DATE,
)

FCT_ORDER = build_schema(
    order_id=STRING,
    customer_id=STRING,
    restaurant_id=STRING,
    order_ts=TIMESTAMP,
    order_date=DATE,
    revenue_gross=DOUBLE,
    option_net=DOUBLE,
    revenue_net=DOUBLE,
    total_items=LONG,
    has_discount=BOOLEAN,
    is_loyalty_member=BOOLEAN,
    dt=DATE,
)

FCT_ORDER_LINE = build_schema(
    order_id=STRING,
    lineitem_id=STRING,
    order_date=DATE,
    item_name=STRING,
    units=LONG,
    revenue_gross=DOUBLE,
    option_rows=LONG,
    option_net=DOUBLE,
    revenue_net=DOUBLE,
    has_discount=BOOLEAN,
)

FCT_CUSTOMER_DAY = build_schema(
    customer_id=STRING,
    orders_to_date=INT,
    ltv_to_date=DOUBLE,
    aov_to_date=DOUBLE,
    orders_30d=INT,
    revenue_30d=DOUBLE,
    orders_90d=INT,
    revenue_90d=DOUBLE,
    days_since_last_order=INT,
    r=INT,
    f=INT,
    m=INT,
    rfm_segment=STRING,
    clv_band=STRING,
    dt=DATE,
)

DISCOUNT_TRIAL = build_schema(
    assignment_id=LONG,
    customer_id=STRING,
    assigned_date=DATE,
    offered=BOOLEAN,
    revenue_net=DOUBLE,
)

RAW_CALENDAR = build_schema(
    date_key=STRING,
    cal_year=STRING,
    cal_month=STRING,
    cal_week=STRING,
    day_of_week=STRING,
    is_weekend=STRING,
    is_holiday=STRING,
    holiday_name=STRING,
)

CALENDAR = build_schema(
    date_key=STRING,
    calendar_date=DATE,
    cal_year=INT,
    cal_month=INT,
    cal_week=INT,
    day_of_week=STRING,
    is_weekend=BOOLEAN,
    is_holiday=BOOLEAN,
    holiday_name=STRING,
    consistent=BOOLEAN,
)


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""

    def __init__(self, source_name: str, missing: Sequence[str]):
        super().__init__(f"{source_name} lacks required columns: {', '.join(missing)}")
        self.missing = list(missing)


def require_columns(
    columns: Iterable[str], required: Iterable[str], source_name: str
) -> None:
    """Raise :class:`MissingColumnsError` if any required column is missing."""
    missing = sorted(set(required) - set(columns))
    if missing:
        raise MissingColumnsError(source_name, missing)


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select, order and cast columns to match ``schema``, filling missing columns with null."""
    existing_columns = set(df.columns)

    def build_cast_expr(field: StructField) -> str:
        source = (
            quote_identifier(field.name) if field.name in existing_columns else "NULL"
        )
        return f"CAST({source} AS {field.dataType.simpleString()}) AS {quote_identifier(field.name)}"

    return df.selectExpr(*map(build_cast_expr, schema))
