"""Name normalisation and CSV line parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    lower,
    nullif,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    transform,
    translate,
    trim,
    when,
)

from tillhouse.functions.columns import ColumnOrName

# Matches a CSV field (optionally double-quoted, with backslash escapes) and its trailing comma.
CSV_FIELD_PATTERN = r'(?s)((?:"(?:[^"\\]++|\\.)*+")?+[^,]*+),'
QUOTED_FIELD_PATTERN = r'(?s)\A"(.*)"\z'


def clean_name(name: ColumnOrName) -> Column:
    """Trim and lowercase a menu, channel or option name, returning null if it is empty."""
    return nullif(lower(trim(name)), lit(""))


def normalise_header(name: ColumnOrName) -> Column:
    """Trim and lowercase a header name, and replace each space with an underscore."""
    return translate(lower(trim(name)), " ", "_")


def csv_field_count(line: ColumnOrName) -> Column:
    """Count the fields in a CSV line. Commas inside quotes are not treated as delimiters."""
    return regexp_count(concat(line, lit(",")), lit(CSV_FIELD_PATTERN))


def csv_fields(line: ColumnOrName) -> Column:
    """Split a CSV line with any number of fields into an array of unquoted values."""

    def unquote(field: Column) -> Column:
        unescaped = regexp_replace(
            regexp_extract(field, QUOTED_FIELD_PATTERN, 1), r'\\(["\\])', "$1"
        )
        return when(field.rlike(QUOTED_FIELD_PATTERN), unescaped).otherwise(field)

    return transform(
        regexp_extract_all(concat(line, lit(",")), lit(CSV_FIELD_PATTERN)), unquote
    )
