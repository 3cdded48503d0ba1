"""Replay historical data through a streaming job to bootstrap its table and state."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, percentile_approx

from tillhouse.functions.dates import date_literal
from tillhouse.schemas import conform_to_schema
from tillhouse.sources.lakehouse import Lakehouse
from tillhouse.sources.live import MergeOnReadTable
from tillhouse.sources.tables import Table
from tillhouse.streaming.catalogue import STREAMS, start_stream
from tillhouse.streaming.runs import StreamSource, await_stream


def _split_into_deliveries(
    df: DataFrame, source: StreamSource, num_deliveries: int
) -> list[DataFrame]:
    """Split rows into consecutive date ranges of similar row count, with null dates in the first."""
    df, date_col = conform_to_schema(df, source.schema), col(source.dated_by)
    quantiles = [i / num_deliveries for i in range(1, num_deliveries + 1)]
    end_dates = (
        df.agg(percentile_approx(date_col, quantiles, 100)).first()[0]
        or [None] * num_deliveries
    )
    end_dates = [date_literal(end) for end in end_dates]
    remaining_dfs = (
        df.filter((date_col > start) & (date_col <= end))
        for start, end in pairwise(end_dates)
    )
    return [df.filter(date_col.isNull() | (date_col <= end_dates[0])), *remaining_dfs]


def replay_history(
    house: Lakehouse,
    stream_name: str,
    history_dfs: Sequence[DataFrame],
    num_deliveries: int = 3,
) -> Table | MergeOnReadTable:
    """Replay ``history_dfs`` into the stream's sources, matched by position, and return its table.

    After each delivery, the stream resumes from its checkpoint, processes the available data and
    stops. For a merge-on-read table, the changelog is merged at the end.
    """
    stream = STREAMS[stream_name]
    deliveries_by_path = {
        house.inbox(source.name): _split_into_deliveries(df, source, num_deliveries)
        for source, df in zip(stream.inboxes, history_dfs, strict=False)
    }
    for i in range(num_deliveries):
        for path, delivery_dfs in deliveries_by_path.items():
            delivery_dfs[i].write.parquet(path, mode="append")
        await_stream(start_stream(house, stream_name))
    table = stream.table(house)
    if isinstance(table, MergeOnReadTable):
        table.merge()
    return table
