"""Helpers for building column expressions."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    expr,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

ColumnOrName = Column | str


def column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def quote_identifier(*names: str) -> str:
    """Escape and backtick-quote each name, then join them into a qualified SQL identifier."""
    return ".".join("`{}`".format(name.replace("`", "``")) for name in names)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine ``conditions`` with OR, using a balanced tree to limit expression depth."""
    terms = list(conditions)
    if len(terms) <= 1:
        return terms[0] if terms else lit(False)
    middle = len(terms) // 2
    return any_of(terms[:middle]) | any_of(terms[middle:])


def all_not_null(*values: ColumnOrName) -> Column:
    """Return true where all values are non-null. Unlike ``dropna``, supports predicate pushdown."""
    return ~any_of(column(value).isNull() for value in values)


def select_with_pushdown_barrier(df: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Select expensive columns, such as parsed values, and block predicate pushdown past them.

    With a plain ``select``, Spark pushes filters below the projection and repeats the parsing.
    """
    return df.select(inline(array(struct(*columns))))


def row_count() -> Column:
    """Return a ``count(*)`` aggregate."""
    return expr("count(*)")


def zero_if_null(value: ColumnOrName) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def sum_where(condition: Column, value: ColumnOrName) -> Column:
    """Sum ``value`` over the rows matching ``condition``, returning 0 if there are none."""
    return zero_if_null(F.sum(when(condition, column(value))))


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide as doubles, returning null on division by zero and normalising -0.0 to 0.0."""
    return (
        try_divide(column(numerator).cast("double"), column(denominator).cast("double"))
        + 0.0
    )


def floor_div(numerator: Column, denominator: Column | int) -> Column:
    """Return the exact integer quotient of non-negative numbers, rounded down."""
    return call_function("div", numerator, lit(denominator))


def ceil_div(numerator: Column, denominator: Column | int) -> Column:
    """Return the exact integer quotient of non-negative numbers, rounded up."""
    return floor_div(numerator + denominator - 1, denominator)
