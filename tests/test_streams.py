"""Tests that streaming output is independent of arrival order, batch size, failures and restarts."""

import re
from datetime import datetime
from pathlib import Path

import pytest

from tests.compare import assert_rows, assert_results_equal
from tests.rows import (
    day,
    make_fact,
    facts,
    list_data_files,
    make_df,
    make_line,
    option,
    make_raw_items,
    make_raw_options,
    get_shuffle_write_bytes,
    stopped_at,
)
from tillhouse.operators.facts import order_facts
from tillhouse.operators.silver import parse_items, parse_options
from tillhouse.schemas import FCT_ORDER, RAW_ITEMS, RAW_OPTIONS
from tillhouse.session import settings
from tillhouse.sources.folders import Folder, ManagedFolder
from tillhouse.sources.lakehouse import Lakehouse
from tillhouse.sources.live import MergeOnReadTable
from tillhouse.streaming import customers, lines, orders
from tillhouse.streaming.runs import (
    LateRowsError,
    StreamRunConfig,
    await_stream,
    read_parquet_stream,
)


class StreamingJobHarness:
    """A streaming job with one inbox per schema, restarted from its checkpoint for each run."""

    def __init__(self, house, start, table, *schemas):
        self.house = house
        self.start = start
        self.table = table
        self.inboxes = {
            house.path(f"inbox/{i}"): schema for i, schema in enumerate(schemas)
        }

    def run(self, *input_batches: list[dict]) -> None:
        """Append each batch to the inbox at the same position and process all available data."""
        for (path, schema), rows in zip(
            self.inboxes.items(), input_batches, strict=False
        ):
            if rows:
                make_df(schema, rows).coalesce(1).write.parquet(path, mode="append")
        streams = [
            read_parquet_stream(self.house.spark, *inbox)
            for inbox in self.inboxes.items()
        ]
        config = StreamRunConfig(self.house.path("checkpoint"), state_partitions=2)
        await_stream(self.start(*streams, self.table, config))

    def run_with_replay(self, *input_batches: list[dict]) -> None:
        """Simulate a crash between the table write and the batch commit, then restart the job."""
        with stopped_at(ManagedFolder, "remove"):
            self.run(*input_batches)
        self.run()


def test_deduplicates_lines_within_and_across_batches(house):
    job = StreamingJobHarness(
        house, lines.append_distinct_items, lines.distinct_items_table(house), RAW_ITEMS
    )
    undated = make_line(None, on=None, sent=1)
    job.run([make_line("o1"), make_line("o1"), undated])
    resent_lines = [
        make_line("o1", sent=300),
        make_line("o1", price="10.0"),
        {**undated, "ingest_dt": day(9)},
    ]
    # Rows with the same value in different columns are not duplicates.
    distinct_lines = [make_line("o2", item_name="x"), make_line("o2", app_name="x")]
    job.run_with_replay(resent_lines + distinct_lines)
    assert_rows(
        job.table.read().select("order_id", "item_price"),
        [("o1", 10.0), ("o1", 10.0), ("o2", 10.0), ("o2", 10.0), (None, 10.0)],
    )


def test_deduplication_shuffle_size_is_independent_of_table_size(spark, tmp_path):
    def measure_shuffle_bytes(num_existing_lines: int) -> int:
        house = Lakehouse(spark, str(tmp_path / str(num_existing_lines)))
        job = StreamingJobHarness(
            house,
            lines.append_distinct_items,
            lines.distinct_items_table(house),
            RAW_ITEMS,
        )
        job.run([make_line(f"o{i}") for i in range(num_existing_lines)])
        bytes_before = get_shuffle_write_bytes(spark)
        with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
            job.run([make_line("o1"), make_line("new")])
        shuffle_bytes = get_shuffle_write_bytes(spark) - bytes_before
        assert job.table.read().count() == num_existing_lines + 1
        return shuffle_bytes

    assert measure_shuffle_bytes(5_000) == pytest.approx(
        measure_shuffle_bytes(10), rel=0.2
    )


def test_maintenance_runs_at_configured_batch_interval(spark, house):
    inbox, events = house.inbox("order_items"), []
    for i in range(3):
        make_raw_items(make_line(f"o{i}")).write.parquet(inbox, mode="append")
    StreamRunConfig(house.path("checkpoint"), batches_per_upkeep=2).each_batch(
        read_parquet_stream(spark, inbox, RAW_ITEMS, max_files_per_batch=1),
        lambda _batch_df, _batch_id: events.append("batch"),
        upkeep=lambda: events.append("upkeep"),
    ).awaitTermination()
    assert events == ["batch", "batch", "upkeep", "batch"]


def test_hourly_sales_aggregate_late_lines_by_event_time(house):
    job = StreamingJobHarness(
        house, lines.maintain_hourly_sales, lines.hourly_sales_table(house), RAW_ITEMS
    )
    job.run([make_line("o1"), make_line("o2", on=300, restaurant_id=None, price="n/a")])
    end_of_hour_line = make_line(
        "o3", sent=301, creation_time_utc="2026-03-01T12:59:59.999Z", price="0.005"
    )
    job.run_with_replay([end_of_hour_line, make_line("o4", on=None, sent=301)])
    assert_rows(
        job.table.read().drop("dt"),
        [
            ("r1", datetime(2026, 3, 1, 12), 2, 2, 10.01),
            (None, datetime(2026, 12, 25, 12), 1, 1, 0.0),
        ],
    )


def test_options_apply_to_all_order_rows_regardless_of_arrival_time(house):
    table = orders.order_facts_table(house)
    job = StreamingJobHarness(
        house, orders.maintain_order_facts, table, RAW_ITEMS, RAW_OPTIONS
    )
    initial_lines = [
        make_line("split", on=1),
        make_line("split", "l2", on=None, sent=1),
        make_line("quiet", on=5),
    ]
    later_lines = [
        make_line("early", on=1),
        make_line("split", "l3", on=2),
        make_line(None),
        make_line(None),
    ]
    early_options = [option("early"), option("never"), option(None)]
    late_options = [option("split", price="2")]
    job.run(initial_lines, early_options)
    table.merge()
    unaffected_files = list_data_files(house.fct_order, day(5))
    job.run_with_replay([], late_options)
    job.run(later_lines, late_options)
    lines_df = make_raw_items(*initial_lines, *later_lines)
    options_df = make_raw_options(*early_options, *late_options, *late_options)
    expected_df = order_facts(parse_items(lines_df), parse_options(options_df))
    assert_results_equal(table.read(), expected_df)
    table.merge()
    assert_results_equal(house.fct_order.read(), expected_df)
    assert list_data_files(house.fct_order, day(5)) == unaffected_files


def test_late_option_rewrites_only_partitions_of_multi_day_order(house):
    table = orders.order_facts_table(house)
    job = StreamingJobHarness(
        house, orders.maintain_order_facts, table, RAW_ITEMS, RAW_OPTIONS
    )
    job.run(
        [
            *(
                make_line("spread", on=order_day, sent=9)
                for order_day in (1, 4, 9, None)
            ),
            make_line("quiet", on=5),
        ]
    )
    table.merge()
    unaffected_files = list_data_files(house.fct_order, day(5))
    job.run([], [option("spread", sent=20)])
    table.merge()
    expected = [*[("spread", 9.0)] * 4, ("quiet", 10.0)]
    assert_rows(house.fct_order.read().select("order_id", "revenue_net"), expected)
    assert list_data_files(house.fct_order, day(5)) == unaffected_files


def test_order_facts_stream_reads_input_once_and_uses_hash_aggregation(spark, house):
    items_path = house.inbox("order_items")
    options_path = house.inbox("order_item_options")
    make_raw_items(
        make_line("o1"), make_line("o1", "l2"), make_line("o2")
    ).write.parquet(items_path)
    query = orders.maintain_order_facts(
        read_parquet_stream(spark, items_path, RAW_ITEMS),
        read_parquet_stream(spark, options_path, RAW_OPTIONS),
        orders.order_facts_table(house),
        StreamRunConfig(house.path("checkpoint"), state_partitions=2),
    )
    await_stream(query)
    assert sum(batch.numInputRows for batch in query.recentProgress) == 3
    plan = query._jsq.explainInternal(False)
    assert set(re.findall(r"\w+Aggregate", plan)) == {"HashAggregate"}


def test_small_batch_write_size_is_independent_of_table_size(spark, tmp_path):
    def measure_bytes_written(num_existing_orders: int) -> int:
        house = Lakehouse(spark, str(tmp_path / str(num_existing_orders)))
        table = orders.order_facts_table(house)
        job = StreamingJobHarness(
            house, orders.maintain_order_facts, table, RAW_ITEMS, RAW_OPTIONS
        )
        job.run([make_line(f"o{i}") for i in range(num_existing_orders)])
        table.merge()
        files_before = set(Path(house.fct_order.path).rglob("*.parquet"))
        job.run([make_line("o1", "l2")], [option("o2")])
        return sum(
            f.stat().st_size
            for f in set(Path(house.fct_order.path).rglob("*.parquet")) - files_before
        )

    assert 0 < measure_bytes_written(10_000) <= 1.1 * measure_bytes_written(10)


def test_full_change_log_is_merged_before_its_directories_are_reused(house):
    table = MergeOnReadTable(house.fct_order, ["order_id"], batches_per_merge=2)
    batches = [
        facts(make_fact("often", net=float(i)), make_fact(f"o{i}")) for i in range(5)
    ]
    for batch_id, changes_df in enumerate(batches):
        if batch_id == 2:
            with stopped_at(Folder, "mark"):
                table.record(changes_df, batch_id)
        table.record(changes_df, batch_id)
    insert_only_rows = [(f"o{i}", 10.0) for i in range(5)]
    assert_rows(
        table.read().select("order_id", "revenue_net"),
        [*insert_only_rows, ("often", 4.0)],
    )
    assert_rows(
        table.merged.read().select("order_id", "revenue_net"),
        [*insert_only_rows[:4], ("often", 3.0)],
    )


def test_discount_join_handles_out_of_order_and_replayed_batches(house):
    table = orders.discount_matches_table(house)
    job = StreamingJobHarness(
        house, orders.match_discounts, table, RAW_ITEMS, RAW_OPTIONS
    )
    job.run(
        [make_line("o1", on=10), make_line("o2", on=300)],
        [option("o2", sent=300), option("o3", sent=1)],
    )
    job.run_with_replay([make_line("o1", on=10)], [option("o1", sent=10)] * 2)
    job.run([make_line("o3", on=2)])
    assert_rows(table.read().select("order_id"), [*[("o1",)] * 4, ("o2",), ("o3",)])


@pytest.mark.parametrize("lines_first", [True, False])
def test_discount_join_matches_within_three_days_regardless_of_stream_lag(
    house, lines_first
):
    table = orders.discount_matches_table(house)
    job = StreamingJobHarness(
        house, orders.match_discounts, table, RAW_ITEMS, RAW_OPTIONS
    )
    items = [
        *[make_line("o1", on=10)] * 3,
        make_line(None, on=10),
        make_line("o2", on=200),
    ]
    options = [
        *(option("o1", sent=ingest_day) for ingest_day in (6, 7, 13, 14, 200)),
        option("o1", sent=10, price="1"),
        option(None, sent=10),
    ]
    for input_batches in [(items, []), ([], options)][:: 1 if lines_first else -1]:
        job.run(*input_batches)
    assert_rows(table.read().select("option_ingest_dt"), [(day(7),), (day(13),)] * 3)


def test_customer_totals_include_late_orders(house):
    table = customers.customer_totals_table(house)
    job = StreamingJobHarness(
        house, customers.maintain_customer_totals, table, FCT_ORDER
    )
    job.run(
        [
            make_fact(on=9, restaurant_id=None),
            make_fact(on=9, restaurant_id="r9"),
            make_fact(customer=None),
        ]
    )
    job.run_with_replay(
        [make_fact(on=1, net=None, is_loyalty_member=True), make_fact(on=None)]
    )
    assert_rows(
        table.read().drop("bucket"),
        [("c1", 3, 20.0, 20 / 3, day(1), day(9), "r9", True)],
    )


def test_lapse_alert_is_emitted_after_inactivity_window_closes(house):
    table = customers.lapse_alerts_table(house)
    closed_days_schema = customers.CLOSED_DAYS_SCHEMA
    job = StreamingJobHarness(
        house, customers.raise_lapse_alerts, table, FCT_ORDER, closed_days_schema
    )
    initial_orders = [
        make_fact(customer=customer, on=1)
        for customer in ("silent", "in time", "too late")
    ]
    job.run([*initial_orders, make_fact(customer="other", on=46)])
    assert table.read().isEmpty()

    job.run(
        [make_fact(customer="in time", on=46), make_fact(customer="too late", on=47)]
    )
    expected_alerts = [("silent", day(46), 1), ("too late", day(46), 1)]
    assert_rows(
        table.read().select("customer_id", "alert_date", "orders"), expected_alerts
    )

    job.run([], [{"closed_day": day(91)}])
    expected_alerts += [("in time", day(91), 2), ("other", day(91), 1)]
    assert_rows(
        table.read().select("customer_id", "alert_date", "orders"), expected_alerts
    )

    with pytest.raises(LateRowsError):
        job.run([make_fact(customer="silent", on=2)])
