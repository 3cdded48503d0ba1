"""Validation rules built as aggregate expressions, so they all run in a single table scan."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count_if, inline, lit, struct

from tillhouse.functions.columns import (
    any_of,
    all_not_null,
    quote_identifier,
    safe_divide,
    row_count,
    zero_if_null,
)
from tillhouse.functions.money import money

NET_TOLERANCE = 0.005


class DataQualityError(RuntimeError):
    """Raised when a table fails a check that is required for publishing."""


@dataclass(frozen=True)
class Rule:
    """A check's observed metric and pass condition. Both are null for an invalid rule."""

    check_name: str | None
    column_name: str | None
    observed: Column
    passed: Column

    def outcome(self, **labels: str | int) -> Column:
        """Return the rule's result as a struct, with ``labels`` as leading literal fields."""
        return struct(
            *(lit(value).alias(name) for name, value in labels.items()),
            lit(self.check_name).cast("string").alias("check_name"),
            lit(self.column_name).cast("string").alias("column_name"),
            self.observed.cast("long").alias("observed"),
            self.passed.cast("boolean").alias("passed"),
        )


def _quoted_col(column_name: str) -> Column:
    return col(quote_identifier(column_name))


def _build_no_violations_rule(
    check_name: str, column_name: str, is_violation: Column
) -> Rule:
    violation_count = count_if(is_violation)
    return Rule(check_name, column_name, violation_count, violation_count == 0)


def _is_out_of_range(
    value: Column, min_value: float | None, max_value: float | None
) -> Column:
    below_min = [] if min_value is None else [value < min_value]
    above_max = [] if max_value is None else [value > max_value]
    return any_of(below_min + above_max)


def invalid_rule(check_name: str | None) -> Rule:
    """Return a placeholder for a rule that cannot be evaluated."""
    return Rule(check_name, None, lit(None), lit(None))


def column_set(actual: Iterable[str], expected: Iterable[str]) -> Rule:
    """Require exactly the expected columns, in any order. Names are case-sensitive."""
    mismatch_count = len(set(actual) ^ set(expected))
    return Rule("column_set", None, lit(mismatch_count), lit(mismatch_count == 0))


def row_count_is(expected: float) -> Rule:
    """Require the row count to equal ``expected``."""
    return Rule("row_count", None, row_count(), row_count() == expected)


def not_null(column_name: str) -> Rule:
    """Require the column to have no nulls."""
    return _build_no_violations_rule(
        "not_null", column_name, _quoted_col(column_name).isNull()
    )


def null_ratio_between(
    column_name: str, min_ratio: float | None, max_ratio: float | None
) -> Rule:
    """Require the null ratio (0 for an empty table) to be within optional, inclusive bounds."""
    null_count = count_if(_quoted_col(column_name).isNull())
    null_ratio = zero_if_null(safe_divide(null_count, row_count()))
    return Rule(
        "null_share",
        column_name,
        null_count,
        ~_is_out_of_range(null_ratio, min_ratio, max_ratio),
    )


def null_ratio_at_most(column_name: str, max_ratio: Fraction) -> Rule:
    """Require a null ratio of at most ``max_ratio``. The comparison is exact at any table size."""
    null_count = count_if(_quoted_col(column_name).isNull())
    decimal_type = "decimal(19,0)"
    within_limit = (
        null_count.cast(decimal_type) * max_ratio.denominator
        <= row_count().cast(decimal_type) * max_ratio.numerator
    )
    return Rule("nulls", column_name, null_count, within_limit)


def in_range(
    column_name: str, min_value: float | None, max_value: float | None
) -> Rule:
    """Require non-null values to be within optional, inclusive bounds."""
    return _build_no_violations_rule(
        "range",
        column_name,
        _is_out_of_range(_quoted_col(column_name), min_value, max_value),
    )


def pair_equal(column_a: str, column_b: str) -> Rule:
    """Require two columns to be equal on every row, using null-safe equality."""
    return _build_no_violations_rule(
        "pair", column_a, ~_quoted_col(column_a).eqNullSafe(_quoted_col(column_b))
    )


def expected_net_revenue() -> Column:
    """Return the expected ``revenue_net``: gross revenue plus option revenue."""
    return money("revenue_gross", "option_net")


def violates_net_identity(tolerance: float = NET_TOLERANCE) -> Column:
    """Flag rows where net revenue is off by ``tolerance`` or more, or only one side is null.

    The result is never null. NaN and infinity give a null sum, so they are violations too.
    """
    is_mismatch = (
        F.abs(money("revenue_gross", "option_net", -col("revenue_net"))) >= tolerance
    )
    return coalesce(
        is_mismatch,
        all_not_null("revenue_net") | all_not_null("revenue_gross", "option_net"),
    )


def net_identity(tolerance: float = NET_TOLERANCE) -> Rule:
    """Require net revenue to equal gross revenue plus option revenue on every row."""
    return _build_no_violations_rule(
        "net_identity", "revenue_net", violates_net_identity(tolerance)
    )


def evaluate_outcomes(
    df: DataFrame, outcomes: Sequence[Column], group_by: Sequence[str] = ()
) -> DataFrame:
    """Return one row per :meth:`Rule.outcome` and group, computed in a single aggregation."""
    results = df.groupBy(*group_by).agg(array(*outcomes).alias("outcomes"))
    return results.select(*group_by, inline("outcomes"))


def evaluate(
    df: DataFrame, rules: Sequence[Rule], group_by: Sequence[str] = ()
) -> DataFrame:
    """Return ``check_name``, ``column_name``, ``observed`` and ``passed`` per rule and group."""
    return evaluate_outcomes(df, [rule.outcome() for rule in rules], group_by)


def raise_on_failures(results: DataFrame) -> None:
    """Raise :class:`DataQualityError` listing every evaluated rule that did not pass."""
    failures = [result.asDict() for result in results.collect() if not result.passed]
    if failures:
        raise DataQualityError(f"Failed checks: {failures}")
