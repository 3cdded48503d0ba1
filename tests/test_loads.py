"""Tests for incremental loads: late and redelivered rows, batching, idempotency and recovery."""

from datetime import date

import pytest
from pyspark.sql.functions import col, lit

from tests.compare import assert_rows, assert_results_equal
from tests.rows import (
    day,
    make_fact,
    facts,
    list_data_files,
    make_line,
    option,
    make_raw_items,
    make_raw_options,
    scans,
    get_shuffle_write_bytes,
    stopped_at,
)
from tillhouse.jobs import daily_load, late_data
from tillhouse.marts.sales import location_monthly_sales
from tillhouse.schemas import FCT_ORDER, RAW_ITEMS
from tillhouse.session import settings
from tillhouse.sources.tables import Table

LINES = [
    make_line("quiet", on=1),
    make_line("moves", on=2),
    make_line("moves", on=3, sent=5, price="11"),
    make_line("gains", on=3),
    make_line("gains", on=3),
    make_line("gains", "l2", on=3, sent=5),
    make_line("clash", on=4, price="1"),
    make_line("clash", on=4, price="2"),
    make_line("undated", on=None, sent=2),
    make_line(None, on=4),
    make_line(None, on=4, sent=5),
    make_line(None, on=None, sent=2),
]
OPTIONS = [
    option("gains", sent=2),
    option("undated", sent=2, price="-2"),
    option("undated", sent=6, price="-3"),
    option(None, sent=6),
]
EXPECTED_FACTS = [
    ("quiet", day(1), 10.0),
    ("moves", day(3), 11.0),
    ("gains", day(3), 19.0),
    ("clash", day(4), 3.0),
    ("undated", None, 7.0),
    (None, day(4), 20.0),
    (None, None, 10.0),
]
BATCH_GROUPINGS = [[[1, 2, 3, 4], [5], [6], [5]], [[6, 5], [2], [4, 3, 1]]]


def filter_by_ingest_days(rows: list[dict], ingest_days: list[int]) -> list[dict]:
    return [row for row in rows if row["ingest_dt"] in map(day, ingest_days)]


def read_fact_summary(table: Table):
    return table.read().select("order_id", "dt", "revenue_net")


@pytest.mark.parametrize("runs", BATCH_GROUPINGS)
def test_merged_lines_are_independent_of_batch_order_and_grouping(house, runs):
    for batch_days in runs:
        late_data.merge_items(
            house.current_order_items,
            make_raw_items(*filter_by_ingest_days(LINES, batch_days)),
        )
    assert_rows(
        house.current_order_items.read().select("order_id", "dt", "item_price"),
        [
            ("quiet", day(1), 10.0),
            ("moves", day(3), 11.0),
            *[("gains", day(3), 10.0)] * 2,
            ("clash", day(4), 1.0),
            ("clash", day(4), 2.0),
            ("undated", None, 10.0),
            *[(None, day(4), 10.0)] * 2,
            (None, None, 10.0),
        ],
    )


@pytest.mark.parametrize("runs", BATCH_GROUPINGS)
def test_recomputed_facts_are_independent_of_batch_order_and_grouping(house, runs):
    ingested_days = []
    for batch_days in runs:
        ingested_days += batch_days
        first_day_files = list_data_files(house.fct_order, day(1))
        items_df = make_raw_items(*filter_by_ingest_days(LINES, ingested_days))
        options_df = make_raw_options(*filter_by_ingest_days(OPTIONS, ingested_days))
        late_data.recompute_days(
            house.fct_order, items_df, options_df, list(map(day, batch_days))
        )
        assert (
            1 in batch_days
            or list_data_files(house.fct_order, day(1)) == first_day_files
        )
    assert_rows(read_fact_summary(house.fct_order), EXPECTED_FACTS)


def test_catch_up_resumes_after_failure_and_rerun_is_noop(house):
    items_df = make_raw_items(*LINES)
    options_df = make_raw_options(*OPTIONS)
    ledger = daily_load.load_ledger_table(house)
    with stopped_at(Table, "append", call=2):
        daily_load.catch_up(house, items_df, options_df, days_per_step=2)
    assert ledger.read().count() == 2
    first_day_files = list_data_files(house.fct_order, day(1))

    assert daily_load.catch_up(house, items_df, options_df) == list(
        map(day, [3, 4, 5, 6])
    )
    assert list_data_files(house.fct_order, day(1)) == first_day_files
    assert_rows(
        ledger.read().drop("loaded_through"),
        [
            (day(1), "loaded", 1, 0, 1, 1, 10.0),
            (day(2), "loaded", 3, 2, 3, 2, 28.0),
            (day(3), "loaded", 2, 0, 1, 1, 20.0),
            (day(4), "loaded", 3, 0, 2, 1, 13.0),
            (day(5), "loaded", 3, 0, 3, 2, 31.0),
            (day(6), "no_items", 0, 2, 0, 0, 0.0),
        ],
    )
    sequential_table = house.table("one_by_one", FCT_ORDER)
    for ingest_day in range(1, 7):
        day_filter = col("ingest_dt") == day(ingest_day)
        daily_load.apply_daily_loads(
            sequential_table, items_df.filter(day_filter), options_df.filter(day_filter)
        )
    assert_results_equal(house.fct_order.read(), sequential_table.read())

    files_before_rerun = list_data_files(house.fct_order) | list_data_files(ledger)
    assert daily_load.catch_up(house, items_df, options_df) == []
    assert (
        list_data_files(house.fct_order) | list_data_files(ledger) == files_before_rerun
    )


EXISTING_FACTS = [
    *[make_fact("stays", on=-40)] * 2,
    make_fact("amended", on=-10),
    make_fact("amended", on=1),
    make_fact("neighbour", on=1),
    make_fact(None, on=1),
    make_fact("dated later", on=None),
]
INCOMING_FACTS = [
    make_fact("amended", on=2, net=5.0),
    make_fact("dated later", on=2),
    make_fact("new", on=40),
    make_fact(None, on=2),
]


def test_upsert_replaces_whole_orders_when_retried_after_failure(house):
    target = house.table("target", late_data.MERGED_FACTS)
    quarantine = house.table("quarantine", FCT_ORDER)
    target.overwrite(facts(*EXISTING_FACTS).withColumn("merge_action", lit("kept")))
    unaffected_files = list_data_files(target, day(-40))
    with stopped_at(Table, "_empty"):
        late_data.upsert_orders(target, facts(*INCOMING_FACTS), quarantine)
    late_data.upsert_orders(target, facts(*INCOMING_FACTS), quarantine)
    assert_rows(
        target.read().select("order_id", "dt", "merge_action"),
        [
            *[("stays", day(-40), "kept")] * 2,
            ("neighbour", day(1), "kept"),
            (None, day(1), "kept"),
            ("amended", day(2), "updated"),
            ("dated later", day(2), "updated"),
            ("new", day(40), "inserted"),
        ],
    )
    assert_rows(read_fact_summary(quarantine), [(None, day(2), 10.0)])
    assert list_data_files(target, day(-40)) == unaffected_files


@pytest.mark.parametrize(
    "stop",
    [
        (late_data, "_merge_orders"),
        (Table, "_empty"),
        (late_data, "location_monthly_sales"),
    ],
)
def test_retried_upsert_refreshes_monthly_sales_after_failure_at_any_step(house, stop):
    monthly_table = house.table("monthly", late_data.MONTHLY_SALES, "month")
    house.fct_order.overwrite(facts(*EXISTING_FACTS))
    monthly_table.overwrite(location_monthly_sales(facts(*EXISTING_FACTS)))
    january_files = list_data_files(monthly_table, "2026-01-01")
    upsert_args = (
        house.fct_order,
        facts(*INCOMING_FACTS),
        house.table("quarantine", FCT_ORDER),
        monthly_table,
    )
    with stopped_at(*stop):
        late_data.upsert_with_monthly_sales(*upsert_args)
    late_data.upsert_with_monthly_sales(*upsert_args)
    assert_rows(
        monthly_table.read().select("month", "revenue_net", "orders"),
        [
            (date(2026, 1, 1), 20.0, 2),
            (date(2026, 3, 1), 35.0, 4),
            (date(2026, 4, 1), 10.0, 1),
        ],
    )
    assert list_data_files(monthly_table, "2026-01-01") == january_files


def test_upsert_with_monthly_sales_scans_history_once(spark, house):
    monthly_table = house.table("monthly", late_data.MONTHLY_SALES, "month")
    house.fct_order.overwrite(
        facts(*(make_fact(f"old{n}", on=-40) for n in range(500)), make_fact("moves"))
    )
    changes_df = facts(
        *(make_fact(f"new{n}", on=2) for n in range(100)), make_fact("moves", on=2)
    )
    house.fct_order.append(facts(*[make_fact("neighbour")] * 7))
    quarantine = house.table("quarantine", FCT_ORDER)
    with scans(spark) as scan_row_counts:
        late_data.upsert_with_monthly_sales(
            house.fct_order, changes_df, quarantine, monthly_table
        )
    assert sum(row_count >= 500 for row_count in scan_row_counts) == 1
    assert scan_row_counts.count(101) <= 4
    assert_rows(monthly_table.read().select("month", "orders"), [(day(1), 108)])


@pytest.mark.parametrize("delivered", [True, False])
def test_monthly_sales_refresh_handles_duplicate_undated_and_mispartitioned_orders(
    house, delivered
):
    history = [
        *[make_fact("twice", on=-40)] * 2,
        make_fact("misfiled", on=-10, dt=day(70)),
        make_fact(None, on=-10, net=None, restaurant_id=None),
    ]
    changes = [
        *[make_fact("twice", on=None)] * 2,
        make_fact("misfiled", on=40, dt=day(2)),
        make_fact("", on=-10),
    ]
    monthly_table = house.table("monthly", late_data.MONTHLY_SALES, "month")
    house.fct_order.overwrite(facts(*history))
    monthly_table.overwrite(location_monthly_sales(facts(*history)))
    source_df = facts(*changes, make_fact(None)) if delivered else facts()
    quarantine = house.table("quarantine", FCT_ORDER)
    late_data.upsert_with_monthly_sales(
        house.fct_order, source_df, quarantine, monthly_table
    )
    expected_df = facts(*changes, history[-1]) if delivered else facts(*history)
    assert_results_equal(house.fct_order.read(), expected_df)
    assert_results_equal(monthly_table.read(), location_monthly_sales(expected_df))


def test_single_day_recompute_shuffle_size_does_not_grow_with_history(spark, house):
    def measure_shuffle_bytes(history_days: int) -> int:
        raw_table = house.table(f"raw{history_days}", RAW_ITEMS, "ingest_dt")
        history = [
            make_line(f"o{order_day}-{n}", on=order_day)
            for order_day in range(1, history_days + 1)
            for n in range(1000)
        ]
        raw_table.overwrite(make_raw_items(*history))
        fact_table = house.table(f"facts{history_days}", FCT_ORDER)
        fact_table.overwrite(
            late_data.current_order_facts(raw_table.read(), make_raw_options())
        )
        delivery = [
            make_line("o1-7", on=1, sent=99, price="3"),
            *(make_line(f"n{n}", on=99) for n in range(99)),
        ]
        raw_table.append(make_raw_items(*delivery))
        bytes_before = get_shuffle_write_bytes(spark)
        with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
            late_data.recompute_days(
                fact_table, raw_table.read(), make_raw_options(), [day(99)]
            )
        shuffle_bytes = get_shuffle_write_bytes(spark) - bytes_before
        assert_rows(
            read_fact_summary(fact_table).filter("revenue_net != 10"),
            [("o1-7", day(1), 3.0)],
        )
        return shuffle_bytes

    assert measure_shuffle_bytes(20) == pytest.approx(measure_shuffle_bytes(2), rel=0.2)
