"""Exact money arithmetic on doubles.

Amounts are decimal numbers stored as the nearest double. Summing doubles accumulates rounding error
that depends on row order, and Spark's high-precision decimals are several times slower to sum. Each
amount is therefore split into whole units and micros (millionths), which are summed separately.
With up to six decimal places both parts are integers, which doubles add exactly up to 9e15: totals
are independent of partitioning, offsetting amounts sum to 0, and equal totals compare equal. Larger
amounts and those with more decimal places are summed with ordinary double precision. Only NaN and
infinity are treated as null. Totals are valid amounts and can be re-aggregated.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import add

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, rint, signum, when

from tillhouse.functions.columns import (
    ColumnOrName,
    column,
    quote_identifier,
    zero_if_null,
)

MICROS_PER_UNIT = 1e6

# Floating-point error tolerance in micros: a relative term of a few ULPs of the amount, plus an
# absolute term for residual error from earlier sums of typical prices.
_ERROR_PER_UNIT, _ERROR_FLOOR = 1e-9, 1e-6

# Doubles of this magnitude or greater have no fractional part.
_MAX_EXACT_INTEGER = 2.0**53


def _split_amount_sql(col_name: str) -> tuple[str, str]:
    """Return SQL for a column's whole units and micros, rounding micros if within tolerance."""
    value = quote_identifier(col_name)
    units = f"if(abs({value}) < double('inf'), rint({value}), NULL)"
    micros = f"(({value} - {units}) * {MICROS_PER_UNIT}D)"
    within_tolerance = f"abs({micros} - rint({micros})) <= abs({value}) * {_ERROR_PER_UNIT}D + {_ERROR_FLOOR}D"
    return units, f"if({within_tolerance}, rint({micros}), {micros})"


def _split_amount(value: ColumnOrName) -> tuple[Column, ...]:
    """Split into units and micros. Column names use SQL text, which is much faster to pass to Spark."""
    if isinstance(value, str):
        return tuple(map(expr, _split_amount_sql(value)))
    magnitude = F.abs(value)
    units = when(magnitude < math.inf, rint(value))
    micros = (value - units) * MICROS_PER_UNIT
    rounded = rint(micros)
    within_tolerance = (
        F.abs(micros - rounded) <= magnitude * _ERROR_PER_UNIT + _ERROR_FLOOR
    )
    return units, when(within_tolerance, rounded).otherwise(micros)


def _combine_amount(units: Column, micros: Column) -> Column:
    exact = (units * MICROS_PER_UNIT + micros) / MICROS_PER_UNIT
    return when(F.abs(units) < _MAX_EXACT_INTEGER, exact).otherwise(
        units + micros / MICROS_PER_UNIT
    )


def money(*amounts: ColumnOrName) -> Column:
    """Return the exact row-wise sum, or remove floating-point error from a single computed amount."""
    return (
        _combine_amount(
            *(
                reduce(add, parts)
                for parts in zip(*map(_split_amount, amounts), strict=True)
            )
        )
        + 0.0
    )


def total(amount: ColumnOrName, over: WindowSpec | None = None) -> Column:
    """Return the exact sum of non-null amounts over a group or window, or null if there are none."""
    if isinstance(amount, str) and over is None:
        return expr(total_sql(amount))
    sums = map(F.sum, _split_amount(amount))
    return _combine_amount(
        *(sums if over is None else (part.over(over) for part in sums))
    )


def total_sql(col_name: str) -> str:
    """Return the Spark SQL equivalent of :func:`total`, for use in catalog view definitions."""
    units, micros = (f"sum({part})" for part in _split_amount_sql(col_name))
    exact = f"({units} * {MICROS_PER_UNIT}D + {micros}) / {MICROS_PER_UNIT}D"
    return f"if(abs({units}) < {_MAX_EXACT_INTEGER}D, {exact}, {units} + {micros} / {MICROS_PER_UNIT}D)"


def subtotals_sql(col_name: str) -> str:
    """Return Spark SQL for partial sums of a column's units and micros, for re-aggregation."""
    units, micros = _split_amount_sql(col_name)
    units_alias, micros_alias = _subtotal_names(col_name)
    return f"sum({units}) AS {units_alias}, sum({micros}) AS {micros_alias}"


def grand_total_sql(col_name: str) -> str:
    """Like :func:`total_sql`, but sum :func:`subtotals_sql` output without intermediate rounding."""
    units, micros = (f"sum({part})" for part in _subtotal_names(col_name))
    exact = f"({units} * {MICROS_PER_UNIT}D + {micros}) / {MICROS_PER_UNIT}D"
    return f"if(abs({units}) < {_MAX_EXACT_INTEGER}D, {exact}, {units} + {micros} / {MICROS_PER_UNIT}D)"


def _subtotal_names(col_name: str) -> tuple[str, str]:
    return quote_identifier(f"{col_name}_units"), quote_identifier(
        f"{col_name}_millionths"
    )


def total_or_zero(amount: ColumnOrName) -> Column:
    """Return the exact sum of a group's non-null amounts, or 0 if there are none."""
    return zero_if_null(total(amount))


def total_where(condition: Column, amount: ColumnOrName) -> Column:
    """Return the exact sum over the rows matching ``condition``, or 0 if there are none."""
    return zero_if_null(
        _combine_amount(
            *(F.sum(when(condition, part)) for part in _split_amount(amount))
        )
    )


def whole_cents(amount: ColumnOrName) -> Column:
    """Convert an amount to a whole number of cents, rounding half away from zero."""
    value = column(amount)
    # Adding half a micro breaks half-cent ties away from zero and is too small to affect other values.
    return rint((value + signum(value) * (0.5 / MICROS_PER_UNIT)) * 100) + 0.0


def to_cents(amount: ColumnOrName) -> Column:
    """Round an amount to two decimal places, with ties rounded away from zero."""
    return whole_cents(amount) / 100


def line_amount() -> Column:
    """Return price times quantity of a parsed order line, for :func:`total` or :func:`money`."""
    return col("item_price") * col("item_quantity")


def option_amount() -> Column:
    """Return price times quantity of a parsed option, for :func:`total` or :func:`money`."""
    return col("option_price") * col("option_quantity")


def is_discount() -> Column:
    """Return whether a parsed option is a discount (has a negative price). Never null."""
    return coalesce(col("option_price") < 0, lit(False))
