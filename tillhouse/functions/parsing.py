"""Parse raw strings into typed columns. Spaces are trimmed and invalid values become null.

Spark's casts accept values that a POS system should not send (``1d``, ``NaN``, ``2026-3``), so each
value is validated against a regex first. Results don't depend on ANSI mode or the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, lit, lower, regexp_replace, trim, when

from tillhouse.functions.columns import ColumnOrName

# Accepted formats.
INTEGER_PATTERN = r"[+-]?\d+"
NUMBER_PATTERN = r"[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?"
ISO_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
DAY_FIRST_DATE_PATTERN = r"(\d\d)-(\d\d)-(?!0000)(\d{4})"
TIME_PATTERN = r"[T ]\d\d:\d\d:\d\d(?:\.\d+)?"
UTC_OFFSET_PATTERN = r"(?:Z|[+-]\d\d:\d\d)"

# Accepted boolean strings, in lowercase.
TRUE_VALUES = ("true", "t", "yes", "y", "1")
FALSE_VALUES = ("false", "f", "no", "n", "0")


def _is_full_match(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{pattern}\z")


def parse_price(text: ColumnOrName) -> Column:
    """Parse a finite double with optional sign, decimal point and exponent; -0.0 becomes 0.0."""
    trimmed = trim(text)
    value = trimmed.try_cast("double")
    return when(
        _is_full_match(trimmed, NUMBER_PATTERN) & (F.abs(value) < float("inf")),
        value + 0.0,
    )


def parse_quantity(text: ColumnOrName) -> Column:
    """Parse a number and truncate toward zero (``2.5`` becomes 2); null on 32-bit overflow."""
    trimmed = trim(text)
    return when(
        _is_full_match(trimmed, NUMBER_PATTERN),
        trimmed.try_cast("double").try_cast("int"),
    )


def parse_whole_number(text: ColumnOrName) -> Column:
    """Parse digits with an optional sign as an int."""
    trimmed = trim(text)
    return when(_is_full_match(trimmed, INTEGER_PATTERN), trimmed.try_cast("int"))


def parse_flag(
    text: ColumnOrName,
    true_words: tuple[str, ...] = TRUE_VALUES,
    false_words: tuple[str, ...] = FALSE_VALUES,
) -> Column:
    """Parse a boolean by matching the lowercased text against the given words."""
    normalised = lower(trim(text))
    return when(normalised.isin(*true_words), True).when(
        normalised.isin(*false_words), False
    )


def parse_timestamp(text: ColumnOrName) -> Column:
    """Parse an ISO date with an optional time (default midnight) and offset (default UTC)."""
    trimmed = trim(text)
    with_offset = (
        when(
            _is_full_match(
                trimmed, ISO_DATE_PATTERN + TIME_PATTERN + UTC_OFFSET_PATTERN
            ),
            trimmed,
        )
        .when(
            _is_full_match(trimmed, ISO_DATE_PATTERN + TIME_PATTERN),
            concat(trimmed, lit("Z")),
        )
        .when(
            _is_full_match(trimmed, ISO_DATE_PATTERN),
            concat(trimmed, lit("T00:00:00Z")),
        )
    )
    return with_offset.try_cast("timestamp")


def parse_day_first_date(text: ColumnOrName) -> Column:
    """Parse a ``dd-MM-yyyy`` date, returning null if it is invalid."""
    trimmed = trim(text)
    iso = regexp_replace(trimmed, DAY_FIRST_DATE_PATTERN, "$3-$2-$1")
    return when(_is_full_match(trimmed, DAY_FIRST_DATE_PATTERN), iso.try_cast("date"))
