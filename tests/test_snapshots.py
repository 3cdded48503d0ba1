"""Tests that every customer snapshot build path matches a reference implementation for each day."""

import math
from datetime import date
from fractions import Fraction
from random import Random

import pyarrow.parquet as pq
import pytest

from tests.compare import assert_rows
from tests.rows import day, make_fact, facts, list_data_files, get_shuffle_write_bytes
from tillhouse.jobs import snapshots as jobs
from tillhouse.operators import snapshots


def make_order_history() -> list[dict]:
    rng = Random(3)
    rows = [
        make_fact(
            customer=rng.choice(["shared", f"c{rng.randrange(25)}", f"c{i % 7}", None]),
            on=rng.choice([rng.randrange(1, 130), 10, 11, 40, 99, None]),
            net=rng.choice([10.0, 10.0, 0.1, 0.2, -0.3, 999.99, None]),
        )
        for i in range(150)
    ]
    return [*rows, *rows[:20], make_fact(customer="newcomer", on=133)]


HISTORY = make_order_history()


def compute_expected_snapshot(dt: date) -> list[tuple]:
    """Compute each customer's expected snapshot row for ``dt`` in plain Python."""
    orders = [
        row for row in HISTORY if row["customer_id"] and row["dt"] and row["dt"] <= dt
    ]

    def get_totals(customer: str, window_days: float) -> tuple[int, float]:
        amounts = [
            Fraction(str(row["revenue_net"] or 0))
            for row in orders
            if row["customer_id"] == customer and (dt - row["dt"]).days < window_days
        ]
        return len(amounts), float(sum(amounts))

    recency = {}
    for row in sorted(orders, key=lambda row: row["dt"]):
        recency[row["customer_id"]] = (dt - row["dt"]).days
    frequency = {customer: get_totals(customer, math.inf)[0] for customer in recency}
    ltv = {customer: get_totals(customer, math.inf)[1] for customer in recency}

    def get_bucket(metric: dict, customer: str, percentiles=(20, 40, 60, 80)) -> int:
        sorted_values = sorted(metric.values())
        cutoffs = (
            sorted_values[math.ceil(len(sorted_values) * p / 100) - 1]
            for p in percentiles
        )
        return sum(cutoff < metric[customer] for cutoff in cutoffs)

    return [
        (
            customer,
            *(frequency[customer], ltv[customer], ltv[customer] / frequency[customer]),
            *(*get_totals(customer, 30), *get_totals(customer, 90), recency[customer]),
            *(
                5 - get_bucket(recency, customer),
                1 + get_bucket(frequency, customer),
                1 + get_bucket(ltv, customer),
            ),
            ("Low", "Medium", "High")[get_bucket(ltv, customer, (50, 80))],
            dt,
        )
        for customer in recency
    ]


def assert_snapshots(df, day_numbers) -> None:
    expected = [
        row for number in day_numbers for row in compute_expected_snapshot(day(number))
    ]
    assert_rows(df.drop("rfm_segment"), expected)


@pytest.mark.parametrize(
    "numbers",
    [[100], [39, 40, 41], range(-2, 140), range(98, 104), [9, 10, 70, 101, 400]],
    ids=["one day", "a few days", "every day", "a late week", "scattered days"],
)
def test_snapshots_match_reference_implementation(spark, numbers):
    activity_df = snapshots.customer_activity(facts(*HISTORY))
    assert_snapshots(
        snapshots.snapshots_on(activity_df, list(map(day, numbers))), numbers
    )


def test_batched_backfill_overwrites_only_its_date_range(house):
    table = house.fct_customer_day
    jobs.build_snapshots(table, facts(*HISTORY))
    latest_files = list_data_files(table, day(133))
    jobs.backfill_snapshots(table, facts(*HISTORY), day(99), day(104), days_per_step=4)
    assert_snapshots(table.read(), [*range(99, 105), 133])
    assert list_data_files(table, day(133)) == latest_files


def test_backfill_writes_sorted_output_without_shuffling_daily_rows(spark, house):
    table, rng = house.fct_customer_day, Random(5)
    customer_ids = [rng.randbytes(8).hex() for _ in range(2_000)]
    orders_df = facts(
        *(
            make_fact(customer=customer, net=float(rng.randrange(50)))
            for customer in customer_ids
        )
    )
    bytes_before = get_shuffle_write_bytes(spark)
    jobs.backfill_snapshots(table, orders_df, day(1), day(96))
    shuffle_bytes = get_shuffle_write_bytes(spark) - bytes_before
    assert table.read().count() == 2_000 * 96
    assert shuffle_bytes < 8 * 2_000 * 96
    (file,) = list_data_files(table, day(50))
    values = pq.ParquetFile(file).read()["ltv_to_date"].to_pylist()
    assert values == sorted(values)


def test_backfill_splits_large_date_block_across_tasks(house, monkeypatch):
    table = house.fct_customer_day
    monkeypatch.setattr(snapshots, "DAILY_ROWS_PER_TASK", 100)
    jobs.backfill_snapshots(table, facts(*HISTORY), day(95), day(114))
    assert_snapshots(table.read(), range(95, 115))
    assert len(list_data_files(table, day(100))) > 1


def test_advance_writes_only_missing_and_cleared_partitions(house):
    table = house.fct_customer_day
    orders_df = facts(*HISTORY)
    jobs.build_snapshots(table, orders_df, [day(127), day(129), day(131)])
    table.replace_partitions(table.read([]), also_clear=[str(day(131))])
    existing_files = list_data_files(table, day(127)) | list_data_files(table, day(129))

    added_dates = jobs.advance_snapshots(table, orders_df)
    assert added_dates == list(map(day, [128, 130, 131, 132, 133]))
    assert_snapshots(table.read(), range(127, 134))
    all_files = list_data_files(table)
    assert existing_files < all_files
    assert jobs.advance_snapshots(table, orders_df) == []
    assert list_data_files(table) == all_files


def test_advance_reads_only_the_base_snapshot(house, monkeypatch):
    table = house.fct_customer_day
    base_dates = []
    original_fn = snapshots.carried_activity
    jobs.build_snapshots(table, facts(*HISTORY), [day(129), day(130), day(131)])
    for file in list_data_files(table, day(129)) | list_data_files(table, day(130)):
        file.write_text("made unreadable by the test")
    monkeypatch.setattr(
        snapshots,
        "carried_activity",
        lambda *args: base_dates.append(args[1]) or original_fn(*args),
    )
    jobs.advance_snapshots(table, facts(*HISTORY))
    assert base_dates == [day(131)]
    assert_snapshots(table.read([str(day(132)), str(day(133))]), [132, 133])


def test_advance_does_not_reuse_snapshot_after_facts_change(house):
    table = house.fct_customer_day
    jobs.build_snapshots(
        table, facts(*HISTORY, make_fact("later withdrawn", on=2)), [day(132)]
    )
    jobs.advance_snapshots(table, facts(*HISTORY))
    assert_snapshots(table.read([str(day(133))]), [133])


def test_advance_does_not_reuse_rounded_totals(house):
    table = house.fct_customer_day
    orders_df = facts(make_fact(on=1, net=0.004), make_fact(on=200, net=0.004))
    jobs.build_snapshots(table, orders_df, [day(199)])
    jobs.advance_snapshots(table, orders_df)
    assert_rows(
        table.read().select("dt", "ltv_to_date"), [(day(199), 0.0), (day(200), 0.01)]
    )
