"""Gap filling for daily and monthly time series.

These windows run over data already aggregated to one row per key and day or month, so the size of
a window partition is bounded by the date range, regardless of order volume.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import coalesce, col, expr, lead, posexplode, sequence, when


def fill_gaps(
    df: DataFrame,
    keys: Sequence[str],
    date_col: str,
    unit: Literal["day", "month"] = "day",
    through: Column | None = None,
) -> DataFrame:
    """Return one row per key and day or month, with all other columns set to 0 on added rows.

    Each key's series starts at its first row and ends at ``through``, or its last row by default.
    """
    measures = [name for name in df.columns if name not in (*keys, date_col)]
    step = expr(f"INTERVAL 1 {unit}")
    next_date = lead(date_col).over(Window.partitionBy(*keys).orderBy(date_col))
    end_date = coalesce(next_date - step, col(date_col) if through is None else through)
    return (
        df.withColumn("_end", end_date)
        .select(
            *keys,
            *measures,
            posexplode(sequence(date_col, "_end", step)).alias("_step", date_col),
        )
        .select(
            *keys,
            date_col,
            *(
                when(col("_step") == 0, col(name)).otherwise(0).alias(name)
                for name in measures
            ),
        )
    )
