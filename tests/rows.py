"""Row builders with sensible defaults, so each test specifies only the relevant fields."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, date, datetime, time, timedelta
from pathlib import Path
from uuid import uuid4

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillhouse import schemas
from tillhouse.sources.literals import create_local_df
from tillhouse.sources.tables import Table


def day(number: int) -> date:
    """Return the date for a day number, where day 1 is 1 March 2026."""
    return date(2026, 2, 28) + timedelta(days=number)


def make_line(
    order_id, lineitem_id="l1", *, on=1, sent=None, price="10", **other
) -> dict:
    """Build a raw line item ordered on day ``on`` and ingested on day ``sent`` (default ``on``)."""
    return {
        "order_id": order_id,
        "lineitem_id": lineitem_id,
        "restaurant_id": "r1",
        "user_id": "c1",
        "creation_time_utc": on and f"{day(on)}T12:00:00Z",
        "item_price": price,
        "item_quantity": "1",
        "ingest_dt": day(sent or on),
        **other,
    }


def option(order_id, lineitem_id="l1", *, sent=1, price="-1", **other) -> dict:
    """Build a raw option row, which is a discount by default."""
    return {
        "order_id": order_id,
        "lineitem_id": lineitem_id,
        "option_price": price,
        "option_quantity": "1",
        "ingest_dt": day(sent),
        **other,
    }


def make_fact(order_id="o", *, customer="c1", on=1, net=10.0, **other) -> dict:
    """Build an order fact row without options."""
    order_date = None if on is None else day(on)
    return {
        "order_id": order_id,
        "customer_id": customer,
        "restaurant_id": "r1",
        "order_ts": order_date and datetime.combine(order_date, time(12, tzinfo=UTC)),
        "order_date": order_date,
        "revenue_gross": net,
        "option_net": 0.0,
        "revenue_net": net,
        "total_items": 1,
        "has_discount": False,
        "dt": order_date,
        **other,
    }


def make_df(schema: StructType, rows) -> DataFrame:
    """Create a DataFrame in the active session, filling missing columns with null."""
    values = [[row.get(name) for name in schema.names] for row in rows]
    return create_local_df(SparkSession.active(), values, schema)


def make_raw_items(*rows: dict) -> DataFrame:
    return make_df(schemas.RAW_ITEMS, rows)


def make_raw_options(*rows: dict) -> DataFrame:
    return make_df(schemas.RAW_OPTIONS, rows)


def facts(*rows: dict) -> DataFrame:
    return make_df(schemas.FCT_ORDER, rows)


def list_data_files(table: Table, partition: object = "*") -> set[Path]:
    """Return the data files of a table or one partition. Each write generates new file names."""
    return set(Path(table.path).glob(f"{table.partition_by}={partition}/*.parquet"))


def get_shuffle_write_bytes(spark: SparkSession) -> int:
    """Return the total shuffle bytes written by the application so far."""
    sc = spark.sparkContext._jsc.sc()
    sc.listenerBus().waitUntilEmpty()
    return sc.statusStore().executorSummary("driver").totalShuffleWrite()


@contextmanager
def scans(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is filled on exit with the block's non-zero input row counts per stage."""
    sc = spark.sparkContext
    job_group = uuid4().hex
    rows_read = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield rows_read
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stage_ids = filter(
        tracker.getStageInfo, {stage_id for job in jobs for stage_id in job.stageIds}
    )
    rows_read.extend(
        filter(
            None,
            (store.lastStageAttempt(stage_id).inputRecords() for stage_id in stage_ids),
        )
    )


class SimulatedCrashError(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopped_at(owner: object, name: str, call: int = 1) -> Iterator[None]:
    """Inject a crash into ``owner.name`` at call number ``call`` and assert the block raises."""
    original = getattr(owner, name)
    allowed_calls = iter(range(call - 1))

    def inject_failure(*args, **kwargs):
        if next(allowed_calls, None) is None:
            raise SimulatedCrashError("stopped by the test")
        return original(*args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(owner, name, inject_failure)
        with pytest.raises(Exception, match="stopped by the test"):
            yield
