"""Column profiling of baseline data, and validation of other data against those profiles."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bool_and, col, count_if, inline, lit, struct
from pyspark.sql.types import NumericType, StructField

from tillhouse.functions.columns import safe_divide, row_count
from tillhouse.quality import rules

REVENUE_COLUMNS = ["revenue_gross", "option_net", "revenue_net"]


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with null statistics and numeric min/max, in a single scan."""

    def build_column_stats(field: StructField) -> Column:
        value = df[field.name]
        numeric_value = value if isinstance(field.dataType, NumericType) else lit(None)
        null_count = count_if(value.isNull())
        return struct(
            lit(field.name).alias("column_name"),
            row_count().alias("row_count"),
            null_count.alias("null_count"),
            safe_divide(null_count, row_count()).alias("null_rate"),
            F.min(numeric_value.cast("double")).alias("min_value"),
            F.max(numeric_value.cast("double")).alias("max_value"),
        )

    column_stats = array(*map(build_column_stats, df.schema))
    return df.agg(column_stats.alias("columns")).select(inline("columns"))


def rules_from_profile(profile: DataFrame) -> list[rules.Rule]:
    """Derive rules for exact row count, maximum null ratio and value range from a profile."""
    column_stats = profile.collect()
    derived_rules = [rules.row_count_is(column_stats[0].row_count)]
    for stats in column_stats:
        null_ratio = Fraction(stats.null_count, max(stats.row_count, 1))
        derived_rules.append(rules.null_ratio_at_most(stats.column_name, null_ratio))
        derived_rules.append(
            rules.in_range(stats.column_name, stats.min_value, stats.max_value)
        )
    return derived_rules


def validate_against_profile(
    df: DataFrame, profile: DataFrame, group_by: Sequence[str] = ()
) -> DataFrame:
    """Validate each group against a profile, and check net revenue if the revenue columns exist.

    ``frame_passed`` is true when every check in the group passes.
    """
    checks = rules_from_profile(profile)
    if set(REVENUE_COLUMNS) <= set(df.columns):
        checks.append(rules.net_identity())
    return rules.evaluate(df, checks, group_by).withColumn(
        "frame_passed", bool_and("passed").over(Window.partitionBy(*group_by))
    )


def validate_frames(frames: DataFrame, baseline_name: str = "baseline") -> DataFrame:
    """Profile the revenue frame named ``baseline_name`` and validate the others against it."""
    is_baseline = col("frame_name") == baseline_name
    profile = profile_columns(frames.filter(is_baseline).select(*REVENUE_COLUMNS))
    return validate_against_profile(
        frames.filter(~is_baseline), profile, ["frame_name"]
    )
