"""Tests for restaurant and calendar reports, using synthetic orders and hand-computed results."""

import pytest

from tests.compare import assert_rows
from tests.rows import day, make_fact, facts, make_df
from tillhouse.marts import locations, sales
from tillhouse.quality.facts import find_low_volume_partitions
from tillhouse.schemas import CALENDAR

pytestmark = pytest.mark.usefixtures("spark")

# Day 1 is a Sunday.
NEW_YEAR = -58
MARCH = 1
APRIL = 32
NEXT_MARCH = 366


def make_restaurant_fact(restaurant_id, order_day=1, net=10.0, **overrides) -> dict:
    return make_fact(restaurant_id=restaurant_id, on=order_day, net=net, **overrides)


def calendar(holidays: dict[int, str], non_holidays: list[int]):
    rows = [
        {
            "calendar_date": day(day_number),
            "is_weekend": day_number % 7 < 2,
            "is_holiday": day_number in holidays,
            "holiday_name": holidays.get(day_number),
        }
        for day_number in [*holidays, *non_holidays]
    ]
    return make_df(CALENDAR, rows)


def test_daily_trend_fills_missing_days_and_resets_year_to_date_total():
    orders_df = facts(
        make_restaurant_fact("r", NEW_YEAR - 1),
        make_restaurant_fact("r", NEW_YEAR, 1.0),
        make_restaurant_fact("r", NEW_YEAR + 6, None),
        make_restaurant_fact(None),
    )
    assert_rows(
        locations.location_daily_trend(orders_df),
        [
            ("r", day(NEW_YEAR - 1), 1, 10.0, 10.0, 10.0, 10.0),
            ("r", day(NEW_YEAR), 1, 1.0, 11.0, 11.0, 1.0),
            *(("r", day(NEW_YEAR + n), 0, 0.0, 11.0, 11.0, 1.0) for n in range(1, 6)),
            ("r", day(NEW_YEAR + 6), 1, 0.0, 1.0, 11.0, 1.0),
        ],
    )


def test_monthly_ranking_allows_ties_and_growth_requires_exact_comparison_month():
    march_rows = (
        make_restaurant_fact("a"),
        make_restaurant_fact("b"),
        make_restaurant_fact("c", net=0.0),
    )
    orders_df = facts(
        *march_rows,
        make_restaurant_fact("a", APRIL, 15.0),
        make_restaurant_fact("c", APRIL, 5.0),
        make_restaurant_fact("a", NEXT_MARCH, 5.0),
    )
    assert_rows(
        locations.location_monthly_ranking(orders_df),
        [
            ("a", day(MARCH), 10.0, 1, 0.5, None, None),
            ("b", day(MARCH), 10.0, 1, 0.5, None, None),
            ("c", day(MARCH), 0.0, 3, 0.0, None, None),
            ("a", day(APRIL), 15.0, 1, 0.75, 0.5, None),
            ("c", day(APRIL), 5.0, 2, 0.25, None, None),
            ("a", day(NEXT_MARCH), 5.0, 1, 1.0, None, -0.5),
        ],
    )


def test_hourly_demand_profile_flags_all_tied_peak_hours():
    orders_df = facts(
        make_restaurant_fact("r", 1),
        make_restaurant_fact("r", 8),
        make_restaurant_fact("r", 2),
        make_restaurant_fact("r", 9, None),
        make_restaurant_fact("r", 3, None),
        make_restaurant_fact("r", None),
    )
    assert_rows(
        locations.hourly_demand_profile(orders_df),
        [
            ("r", 7, 12, 2, 20.0, 0.4, True),
            ("r", 1, 12, 2, 10.0, 0.4, True),
            ("r", 2, 12, 1, None, 0.2, False),
        ],
    )


def test_order_anomalies_require_more_than_three_deviations():
    sundays = [
        1 + 7 * week
        for week, order_count in enumerate([3, 5] * 4)
        for _ in range(order_count)
    ]
    baseline_rows = [
        make_restaurant_fact(restaurant_id, order_day)
        for restaurant_id in "ab"
        for order_day in sundays
    ]
    orders_df = facts(
        *baseline_rows,
        *[make_restaurant_fact("a", 57)] * 10,
        *[make_restaurant_fact("b", 57)] * 11,
        *[make_restaurant_fact("b", 56)] * 50,
    )
    assert_rows(
        locations.location_order_anomalies(orders_df), [("b", day(57), 11, 4.0, 3.5)]
    )


def test_location_switching():
    orders_df = facts(
        make_restaurant_fact("a", 1),
        make_restaurant_fact("b", 2),
        make_restaurant_fact("b", 2),
        make_restaurant_fact("a", 3),
        make_restaurant_fact(None, 4),
        make_restaurant_fact("a", customer="c2"),
    )
    assert_rows(locations.location_switching(orders_df), [("a", "b", 2, 1, 2, 1)])


def test_trade_areas_are_connected_components_with_at_least_five_switchers_per_edge():
    rows = [
        make_restaurant_fact(restaurant_id, order_day, customer=f"{pair}{i}")
        for pair, switcher_count in {"ab": 5, "bc": 5, "cd": 4}.items()
        for i in range(switcher_count)
        for order_day, restaurant_id in enumerate(pair)
    ]
    assert_rows(
        locations.location_trade_areas(
            facts(*rows, make_restaurant_fact("c", customer=None))
        ),
        [
            ("a", "a", 3, 50.0, 3),
            ("b", "a", 3, 100.0, 1),
            ("c", "a", 3, 100.0, 1),
            ("d", "d", 1, 40.0, 1),
        ],
    )


def test_new_location_does_not_affect_same_store_index():
    orders_df = facts(
        make_restaurant_fact("old", MARCH),
        make_restaurant_fact("old", APRIL),
        *[make_restaurant_fact("new", APRIL)] * 5,
    )
    assert_rows(
        locations.same_store_demand_index(orders_df),
        [(day(MARCH), 1, 1, 1.0), (day(APRIL), 2, 6, 1.0)],
    )


def test_holiday_day_type_takes_precedence_over_weekend():
    orders_df = facts(
        make_restaurant_fact("r", 1),
        make_restaurant_fact("r", 2),
        make_restaurant_fact("r", 2),
        make_restaurant_fact("r", 3),
        make_restaurant_fact("r", 7, None),
        make_restaurant_fact("r", 9),
        make_restaurant_fact("r", None),
    )
    assert_rows(
        sales.sales_by_day_type(orders_df, calendar({1: "Opening"}, [2, 3, 7])),
        [
            (day(MARCH), "holiday", 1, 1, 10.0, 10.0, 10.0),
            (day(MARCH), "weekday", 2, 3, 30.0, 10.0, 15.0),
            (day(MARCH), "weekend", 1, 1, None, None, None),
            (day(MARCH), "unknown", 1, 1, 10.0, 10.0, 10.0),
        ],
    )


def test_holiday_lift_baseline_uses_non_holidays_within_four_weeks():
    revenue_by_day = {1: 30.0, 8: 5.0, 15: 10.0, 29: 20.0, 36: 60.0, 2: 7.0}
    orders_df = facts(
        *(
            make_restaurant_fact("r", order_day, net)
            for order_day, net in revenue_by_day.items()
        )
    )
    assert_rows(
        sales.holiday_lift(
            orders_df, calendar({1: "First", 8: "Second", 2: "Alone", 3: "Closed"}, [])
        ),
        [
            (day(1), "First", 30.0, 2, 15.0, 2.0),
            (day(8), "Second", 5.0, 3, 30.0, 1 / 6),
            (day(2), "Alone", 7.0, 0, None, None),
        ],
    )


def test_sales_cube_distinguishes_null_keys_from_subtotals():
    cube_df = sales.sales_cube(
        facts(
            make_restaurant_fact("r", net=0.3),
            make_restaurant_fact(None, net=-0.1),
            make_restaurant_fact(None, net=-0.2, customer=None),
        )
    )
    assert cube_df.count() == 8 * 2 + 8
    assert_rows(
        cube_df.filter("rolled_up IN (11, 15)"),
        [
            (11, None, "r", None, None, 1, 1, 0.3, 0.3, 0.3),
            (11, None, None, None, None, 2, 1, -0.3, -0.3, -0.15),
            (15, None, None, None, None, 3, 1, 0.0, 0.0, 0.0),
        ],
    )


def test_partition_is_low_volume_only_below_a_quarter_of_trailing_average():
    daily_counts = [8] * 7 + [2, 1, 0, 9]
    orders_df = facts(
        *(
            make_fact(on=order_day)
            for order_day, count in enumerate(daily_counts, 1)
            for _ in range(count)
        )
    )
    assert_rows(
        find_low_volume_partitions(orders_df),
        [(day(9), 1, 50 / 7, "thin"), (day(10), 0, 43 / 7, "missing")],
    )
