"""Tests for loading CSV deliveries with schema drift, using synthetic files."""

from pathlib import Path

import pytest

from tests.compare import assert_rows, assert_results_equal, collect_rows, run_sql
from tests.rows import day, list_data_files, stopped_at
from tillhouse import cli
from tillhouse.jobs import nightly
from tillhouse.jobs.daily_load import load_day
from tillhouse.plans import loads, registry
from tillhouse.session import settings
from tillhouse.sources import datasets, landing
from tillhouse.sources.landing import ITEMS, OPTIONS, DeliveryRejectedError

HEADER = "order_id,lineitem_id,restaurant_id,user_id,creation_time_utc,item_price,item_quantity"
OPTION_HEADER = "order_id,lineitem_id,option_price,option_quantity"


def record(order_id: str, on: int = 1, price: str = "10") -> str:
    return f"{order_id},l1,r1,c1,{day(on)}T12:00:00Z,{price},1"


def write_landing_file(
    house, dataset: str, ingest_day: int, *lines: str, name: str = "a.csv"
) -> None:
    partition_dir = Path(house.bronze) / dataset / f"ingest_dt={day(ingest_day)}"
    partition_dir.mkdir(parents=True, exist_ok=True)
    (partition_dir / name).write_text("\n".join(lines), "utf-8")


def load(house, ingest_day: int = 1, **load_options):
    load_day(house.spark, house.base, day(ingest_day), **load_options)
    return house.fct_order.read()


def test_each_file_is_parsed_with_its_own_header(house):
    def reverse_fields(line: str) -> str:
        return ",".join(reversed(line.split(",")))

    spaced_header = HEADER.upper().replace("_", " ")
    write_landing_file(
        house,
        ITEMS,
        1,
        f"{HEADER},is_loyalty_member,is_loyalty",
        record("o1") + ",yes,no",
    )
    write_landing_file(
        house,
        ITEMS,
        1,
        f" Is Loyalty ,{spaced_header}",
        "n," + record("o2"),
        name="b b.csv",
    )
    write_landing_file(
        house,
        ITEMS,
        1,
        reverse_fields(HEADER),
        reverse_fields(record("o3", price='"7"')),
        name="c.csv",
    )
    assert_rows(
        load(house).select(
            "order_id", "revenue_net", "is_loyalty_member", "has_discount"
        ),
        [
            ("o1", 10.0, True, False),
            ("o2", 10.0, False, False),
            ("o3", 7.0, None, False),
        ],
    )


def test_load_handles_byte_order_marks_and_blank_lines(house):
    write_landing_file(house, ITEMS, 1, f"\ufeff{HEADER}\r", record("o1") + "\r", "\r")
    write_landing_file(house, ITEMS, 1, "", HEADER, "", record("o2"), name="b.csv")
    write_landing_file(house, ITEMS, 1, name="empty.csv")
    assert_rows(load(house).select("order_id", "total_items"), [("o1", 1), ("o2", 1)])


def test_file_split_across_partitions_drops_only_the_header(spark, house):
    write_landing_file(house, ITEMS, 1, HEADER, *(record(f"o{i}") for i in range(100)))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        items_df = landing.read_delivery(spark, house.bronze, day(1)).items
        assert items_df.rdd.getNumPartitions() > 5
        assert_rows(items_df.select("order_id"), [(f"o{i}",) for i in range(100)])


@pytest.mark.parametrize(
    ("header", "strict", "complaint"),
    [
        (HEADER.replace("user_id", "guest"), False, "missing columns user_id"),
        (f"{HEADER},Item Price", False, "repeated columns item_price"),
        (HEADER.replace("order_id", "ORDER_ID"), True, "missing columns order_id"),
        (f"{HEADER},item_price", True, "missing columns item_price"),
    ],
)
def test_delivery_with_any_invalid_item_header_is_rejected(
    house, header, strict, complaint
):
    write_landing_file(house, ITEMS, 1, HEADER, record("o1"))
    write_landing_file(house, ITEMS, 1, header, name="b.csv")
    with pytest.raises(DeliveryRejectedError, match=f"b.csv has {complaint}"):
        load(house, strict=strict)
    assert not list_data_files(house.fct_order)


def test_delivery_without_item_files_is_rejected(house):
    write_landing_file(house, OPTIONS, 1, OPTION_HEADER, "o1,l1,-1,1")
    with pytest.raises(DeliveryRejectedError, match="no item file"):
        load(house)


@pytest.mark.parametrize("strict", [False, True])
def test_option_file_without_quantity_column_is_loaded_only_in_strict_mode(
    house, strict
):
    write_landing_file(house, ITEMS, 1, HEADER, record("o1"))
    write_landing_file(house, OPTIONS, 1, OPTION_HEADER, "o1,l1,2,1")
    write_landing_file(
        house, OPTIONS, 1, "order_id,lineitem_id,option_price", "o1,l1,-1", name="b.csv"
    )
    assert_rows(
        load(house, strict=strict).select("option_net", "has_discount"), [(2.0, strict)]
    )


def test_load_overwrites_only_affected_partitions_and_is_idempotent(house):
    write_landing_file(house, ITEMS, 2, HEADER, record("o1", on=1), record("o2", on=2))
    write_landing_file(house, ITEMS, 3, HEADER, record("late", on=1))
    load(house, 2)
    unaffected_files = list_data_files(house.fct_order, day(2))
    for _ in range(2):
        assert_rows(load(house, 3).select("order_id"), [("late",), ("o2",)])
    assert list_data_files(house.fct_order, day(2)) == unaffected_files


def test_restore_landing_zone_preserves_records_when_splitting_files(
    spark, awkward_dir, tmp_path
):
    def restore_and_read_items(**restore_options):
        bronze_dir = str(tmp_path / str(len(restore_options)))
        landing.restore_landing_zone(
            datasets.bronze_csv_lines(spark, awkward_dir), bronze_dir, **restore_options
        )
        return landing.read_delivery(spark, bronze_dir, day(1)).items

    unsplit_df = restore_and_read_items()
    split_df = restore_and_read_items(lines_per_file=20)
    assert len(split_df.inputFiles()) > len(unsplit_df.inputFiles())
    assert_results_equal(split_df, unsplit_df)


def test_nightly_run_applies_corrections_resumes_and_retries_rejected_days(house):
    write_landing_file(house, ITEMS, 1, HEADER, record("o1"), record("o2"))
    write_landing_file(house, ITEMS, 2, "order_id", "o3")
    write_landing_file(
        house, ITEMS, 3, HEADER, record("o1", price="12"), record("late")
    )
    write_landing_file(house, OPTIONS, 3, OPTION_HEADER, "o2,l1,-1,1")
    assert nightly.run_nightly(house, through=day(2)) == ([day(1)], [day(2)])

    write_landing_file(house, ITEMS, 2, HEADER, record("o3", on=2))
    with stopped_at(nightly, "refresh_snapshots"):
        nightly.run_nightly(house)
    assert nightly.run_nightly(house) == ([day(2), day(3)], [])
    assert nightly.run_nightly(house) == ([], [])

    orders_df = house.fct_order.read().select("order_id", "revenue_net")
    assert_rows(orders_df, [("o1", 12.0), ("o2", 9.0), ("o3", 10.0), ("late", 10.0)])
    assert house.current_order_items.read().count() == 4
    assert house.fct_customer_day.read([str(day(2))]).first().ltv_to_date == 41.0


def test_correcting_future_order_date_removes_stale_snapshot(house):
    write_landing_file(house, ITEMS, 1, HEADER, record("misdated", on=90), record("o1"))
    nightly.run_nightly(house)
    write_landing_file(house, ITEMS, 2, HEADER, record("misdated", on=2))
    nightly.run_nightly(house)
    assert_rows(
        house.fct_customer_day.read().select("dt", "orders_to_date"), [(day(2), 2)]
    )


def test_new_or_modified_files_for_loaded_day_propagate_to_all_tables(house):
    write_landing_file(
        house,
        ITEMS,
        5,
        HEADER,
        record("o1"),
        record("withdrawn", on=4),
        record("", on=3),
    )
    write_landing_file(house, OPTIONS, 5, OPTION_HEADER, "o1,l1,-1,1", ",,2,1")
    nightly.run_nightly(house)
    write_landing_file(house, ITEMS, 5, HEADER, record("o1"))
    write_landing_file(house, ITEMS, 5, HEADER, record("late", on=2), name="b.csv")
    write_landing_file(house, OPTIONS, 5, OPTION_HEADER, "late,l1,-2,1", ",,2,1")
    with stopped_at(nightly, "touched_orders"):
        nightly.run_nightly(house)
    assert nightly.run_nightly(house).loaded == [day(5)]

    expected_orders = [("o1", day(1)), ("late", day(2))]
    assert_rows(
        house.fct_order.read().select("order_id", "revenue_net"),
        [("o1", 10), ("late", 8)],
    )
    assert_rows(
        house.silver_order_items.read().select("order_id", "dt"), expected_orders
    )
    assert_rows(
        house.current_order_items.read().select("order_id", "dt"), expected_orders
    )
    options_df = house.silver_order_item_options.read().select("order_id", "dt")
    assert_rows(options_df, [("late", day(2)), (None, day(5))])


def test_nightly_command_loads_valid_days_records_rejection_and_exits_nonzero(house):
    write_landing_file(house, ITEMS, 1, "order_id", "o1")
    write_landing_file(house, ITEMS, 2, HEADER, record("o2"))
    assert cli.main(["nightly", "--base", house.base]) == 1
    attempts_df = (
        nightly.nightly_ledger_table(house).read().select("ingest_dt", "status")
    )
    assert_rows(attempts_df, [(day(1), "refused"), (day(2), "loaded")])
    assert_rows(house.fct_order.read().select("order_id"), [("o2",)])


def test_nightly_facts_match_full_recompute_from_raw_tables(
    spark, house, awkward_dir, tmp_path
):
    landing.restore_landing_zone(
        datasets.bronze_csv_lines(spark, awkward_dir), house.bronze
    )
    nightly.ingest_days(house, landing.list_ingest_dates(spark, house.bronze))
    house.raw_order_items.read().write.parquet(f"{tmp_path}/{ITEMS}.parquet")
    house.raw_order_item_options.read().write.parquet(f"{tmp_path}/{OPTIONS}.parquet")
    expected = run_sql(
        registry.build_plan_sql("fct_order_late_recompute"), str(tmp_path)
    )
    assert collect_rows(expected)
    assert_results_equal(loads.fct_order_nightly(spark, awkward_dir), expected)
