"""Tests for compaction, erasure and segment history: write scope, crash recovery and idempotency."""

from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests.awkward import write_tables
from tests.compare import assert_rows, assert_results_equal, run_sql
from tests.rows import (
    day,
    make_fact,
    facts,
    list_data_files,
    make_line,
    make_raw_items,
    get_shuffle_write_bytes,
    stopped_at,
)
from tillhouse import cli
from tillhouse.jobs import compaction, erasure, segment_history
from tillhouse.jobs.snapshots import build_snapshots
from tillhouse.operators import snapshots
from tillhouse.operators.silver import parse_items
from tillhouse.plans import loads, registry
from tillhouse.sources.lakehouse import Lakehouse
from tillhouse.sources.tables import Table


def test_compaction_recovers_from_crash_and_skips_compacted_partitions(house):
    table = house.silver_order_items
    rows = [
        make_line("o1", on=order_day, sent=ingest_day)
        for order_day in (1, None)
        for ingest_day in (1, 2, 2, 3, 4)
    ]
    lines_df = parse_items(make_raw_items(*rows, make_line("tidy", on=4)))
    compaction.append_ingest_days(table, lines_df)
    unaffected_files = list_data_files(table, day(4))
    partition_bytes = sum(f.stat().st_size for f in list_data_files(table, day(1)))
    assert len(list_data_files(table)) == 9

    compaction.compact_table(table, target_bytes=partition_bytes // 2 + 1)
    assert len(list_data_files(table, day(1))) <= 2
    compaction.append_ingest_days(table, lines_df.filter("order_id = 'o1'"))
    with stopped_at(Table, "_publish"):
        compaction.compact_table(table)
    assert cli.main(["compact", table.path]) == 0
    assert_results_equal(
        table.read(),
        lines_df.union(lines_df.filter("order_id = 'o1'")).drop("ingest_dt"),
    )
    compacted_files = list_data_files(table)
    assert len(compacted_files) == 3 and unaffected_files < compacted_files
    compaction.compact_table(table)
    assert list_data_files(table) == compacted_files


def test_compaction_report_counts_one_file_per_ingest_day_before_and_one_after(
    spark, awkward_dir
):
    expected_sql = f"""
        SELECT dt, count(DISTINCT ingest_dt) AS files_before, 1::BIGINT AS files_after,
               count(*) AS row_count, round(coalesce(sum(amount), 0), 2)::DOUBLE AS revenue_gross
        FROM ({registry.build_plan_sql("typed_lines")}) GROUP BY dt"""
    report_df = loads.silver_compaction(spark, awkward_dir)
    assert_results_equal(
        report_df.drop("bytes_before"), run_sql(expected_sql, awkward_dir)
    )


def test_resumed_erasure_covers_customers_whose_dated_orders_were_already_erased(house):
    orders_df = facts(
        make_fact(customer="due", on=35),
        make_fact(customer="kept", on=36),
        make_fact(customer="back"),
    )
    lines = make_line("o", on=None, sent=1, user_id="due"), make_line(
        "o", on=399, user_id="back"
    )
    house.fct_order.overwrite(orders_df)
    house.silver_order_items.overwrite(parse_items(make_raw_items(*lines)))
    build_snapshots(house.fct_customer_day, orders_df)
    unaffected_files = list_data_files(house.fct_order, day(36))
    with stopped_at(erasure, "_erase", call=3):
        erasure.erase_inactive_customers(house, day(400))
    assert cli.main(["erase", str(day(400)), "--base", house.base]) == 0

    files = set(Path(house.base).rglob("*.parquet"))
    remaining_ids = {
        customer
        for file in files
        for customer in pq.ParquetFile(file).read()["customer_id"].to_pylist()
    }
    assert remaining_ids == {None, "kept", "back"}
    assert_rows(house.fct_order.read().agg(F.sum("revenue_net")), [(30.0,)])
    files_after_erasure = list_data_files(house.fct_order)
    assert unaffected_files < files_after_erasure
    assert erasure.erase_inactive_customers(house, day(400)).isEmpty()
    assert list_data_files(house.fct_order) == files_after_erasure


def test_segment_history_does_not_shuffle_unchanged_days(spark, house):
    customer_ids = [f"c{i}" for i in range(2_000)]
    orders_df = facts(
        *(
            make_fact(customer=customer, on=order_day)
            for customer in customer_ids
            for order_day in (1, 400)
        )
    )
    table = segment_history.segment_history_table(house)
    bytes_before = get_shuffle_write_bytes(spark)
    segment_history.extend_segment_history(table, orders_df)
    assert get_shuffle_write_bytes(spark) - bytes_before < 5 * 2_000 * 400
    assert_rows(
        table.read().select(*segment_history.PERIODS.names),
        [(customer, day(1), None, "New", "Low", 1, 10.0) for customer in customer_ids],
    )


def test_segment_history_shuffles_less_than_full_snapshot_baseline(
    spark, house, monkeypatch
):
    rows = [
        make_fact(customer=f"c{i}", on=base_day + i % 7, net=i + base_day / 4)
        for i in range(3_000)
        for base_day in (1, 12, 25, 120)
    ]

    def build_and_measure_history(name: str):
        table = segment_history.segment_history_table(
            Lakehouse(spark, house.path(name))
        )
        bytes_before = get_shuffle_write_bytes(spark)
        segment_history.extend_segment_history(table, facts(*rows))
        return table.read(), get_shuffle_write_bytes(spark) - bytes_before

    optimised_df, optimised_bytes = build_and_measure_history("lean")
    original_fn = snapshots.snapshots_on
    monkeypatch.setattr(
        snapshots, "snapshots_on", lambda *args, **_: original_fn(*args)
    )
    baseline_df, baseline_bytes = build_and_measure_history("full")
    assert_results_equal(optimised_df, baseline_df)
    assert optimised_bytes < 0.8 * baseline_bytes


def test_segment_history_matches_reference_sql_on_nulls_duplicates_and_edge_cases(
    house, tmp_path
):
    orders_df = facts(
        *(
            make_fact(customer=f"c{n % 9}", on=n * n % 130, net=n / 8)
            for n in range(40)
        ),
        *[make_fact("twice", customer="", on=100, net=0.004)] * 2,
        *(make_fact(None, on=20, net=net) for net in (None, float("nan"), -50.0)),
        make_fact(customer=None, on=200),
        make_fact(customer="undated", on=None),
    )
    table = segment_history.segment_history_table(house)
    segment_history.extend_segment_history(table, facts())
    assert not table.partitions()
    segment_history.extend_segment_history(table, orders_df, days_per_step=100)
    orders_arrow = orders_df.replace(float("nan"), None).toArrow()
    data_dir = write_tables(tmp_path, {"order_history": orders_arrow})
    expected = run_sql(registry.build_plan_sql("customer_segment_history"), data_dir)
    assert_results_equal(table.read().select(*segment_history.PERIODS.names), expected)


def test_batched_segment_history_recovers_from_crash_and_is_idempotent(house):
    orders_df = facts(
        make_fact(customer="a"),
        make_fact(customer="b", on=3),
        *[make_fact(customer="b", on=5)] * 2,
    )
    table = segment_history.segment_history_table(house)
    with stopped_at(Table, "_publish"):
        segment_history.extend_segment_history(table, orders_df, days_per_step=2)
    segment_history.extend_segment_history(table, orders_df)
    files_before_rerun = list_data_files(table)
    segment_history.extend_segment_history(table, orders_df)
    assert list_data_files(table) == files_before_rerun
    assert_rows(
        table.read().select(*segment_history.PERIODS.names),
        [
            ("a", day(1), day(3), "New", "Low", 0, 0.0),
            ("a", day(3), None, "Potential", "Low", 0, 0.0),
            ("b", day(3), day(5), "New", "Low", 2, 20.0),
            ("b", day(5), None, "Potential", "Medium", 0, 0.0),
        ],
    )
