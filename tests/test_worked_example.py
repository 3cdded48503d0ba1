"""End-to-end tests from raw input to dashboard views, with hand-computed results for four orders."""

from datetime import date

import pytest

from tests.compare import assert_rows
from tests.rows import make_line, option, make_raw_items, make_raw_options
from tillhouse.marts import churn, locations, loyalty, sales, segments
from tillhouse.operators import snapshots
from tillhouse.operators.facts import order_facts, single_grain_facts
from tillhouse.operators.silver import parse_items, parse_options
from tillhouse.quality.facts import find_grain_violations, build_revenue_bridge
from tillhouse.schemas import MissingColumnsError
from tillhouse.sources.scratch import materialise

FIELDS = (
    "restaurant_id",
    "user_id",
    "creation_time_utc",
    "item_quantity",
    "is_loyalty",
)
# o3 crosses midnight, o4 has no price, and the o9 option has no matching order.
LINES = [
    ("o1", "l1", "10.0", "r1", "c1", "2023-01-05T10:00:00.000Z", "2", "true"),
    ("o1", "l2", "5.0", "r1", "c1", "2023-01-05T10:05:00.000Z", "1", "true"),
    ("o2", "l3", "20.0", "r1", "c1", "2023-02-10T09:00:00.000Z", "1", "true"),
    ("o3", "l4", "8.5", "r2", "c2", "2023-01-31T23:59:59.000Z", "2", "false"),
    ("o3", "l5", "1.0", "r2", "c2", "2023-02-01T00:00:01.000Z", "1", "false"),
    ("o4", "l6", None, "r2", "c3", "2023-02-15T12:00:00.000Z", "1", None),
]
OPTIONS = [
    option("o1", "l1", price="1.0", option_quantity="2"),
    option("o1", "l2", price="-3.0"),
    option("o3", "l4", price="-0.5"),
    option("o9", "l99", price="-1.0"),
]
TODAY = date(2023, 2, 15)


@pytest.fixture(scope="module")
def typed(spark):
    rows = [
        make_line(
            order_id,
            line_id,
            price=price,
            **dict(zip(FIELDS, field_values, strict=True))
        )
        for order_id, line_id, price, *field_values in LINES
    ]
    return parse_items(make_raw_items(*rows)), parse_options(make_raw_options(*OPTIONS))


@pytest.fixture(scope="module")
def facts(typed):
    return materialise(order_facts(*typed))


@pytest.fixture(scope="module")
def days(facts):
    dates = snapshots.reporting_dates(facts)
    return materialise(
        snapshots.snapshots_on(snapshots.customer_activity(facts), dates)
    )


def test_split_order_repeats_option_totals_on_each_row(facts):
    assert_rows(
        facts.drop("customer_id", "restaurant_id", "order_ts", "dt"),
        [
            ("o1", date(2023, 1, 5), 25.0, -1.0, 24.0, 3, True, True),
            ("o2", date(2023, 2, 10), 20.0, 0.0, 20.0, 1, False, True),
            ("o3", date(2023, 1, 31), 17.0, -0.5, 16.5, 2, True, False),
            ("o3", date(2023, 2, 1), 1.0, -0.5, 0.5, 1, True, False),
            ("o4", TODAY, None, 0.0, None, 1, False, None),
        ],
    )
    assert_rows(find_grain_violations(facts), [("o3", 2, 2, 2, 1, -0.5)])


def test_single_grain_counts_options_once(typed):
    split_order_df = single_grain_facts(*typed).filter("order_id = 'o3'")
    assert_rows(
        split_order_df.select("dt", "option_net", "revenue_net"),
        [(date(2023, 1, 31), -0.5, 17.5)],
    )


def test_revenue_bridge_reconciles_source_amounts_to_fact_revenue(typed):
    amounts = [step.amount for step in build_revenue_bridge(*typed).collect()]
    assert amounts == [63.0, -2.5, 1.0, -0.5, 0.0, 61.0]


def test_sales_views(facts):
    expected_months = [
        (date(2023, 1, 1), 40.5, 2, 20.25),
        (date(2023, 2, 1), 20.5, 3, 20.5 / 3),
    ]
    assert_rows(sales.sales_trends_monthly(facts), expected_months, ordered=True)
    assert_rows(sales.recent_months(facts, months=1), expected_months[1:])
    assert_rows(
        sales.discount_effectiveness(facts),
        [(True, 43.0, 41.0, 3, 41 / 43), (False, 20.0, 20.0, 2, 1.0)],
    )


def test_null_loyalty_status_is_grouped_separately(facts):
    assert_rows(
        loyalty.loyalty_impact(facts, with_ltv=True),
        [
            (True, 44.0, 2, 22.0, 1.0, 44.0),
            (False, 17.0, 2, 8.5, 1.0, 17.0),
            (None, None, 1, None, 0.0, None),
        ],
    )


def test_location_scorecard(facts):
    assert_rows(
        locations.location_scorecard(facts),
        [("r1", 44.0, 2, 22.0, 1.0, 1 / 3), ("r2", 17.0, 3, 17 / 3, 0.5, 1.0)],
        ordered=True,
    )


def test_snapshots_exclude_customers_before_their_first_order(days):
    assert_rows(
        days.select(
            "dt", "customer_id", "ltv_to_date", "r", "f", "m", "rfm_segment", "clv_band"
        ),
        [
            (date(2023, 1, 16), "c1", 24.0, 5, 1, 1, "New", "Low"),
            (TODAY, "c1", 44.0, 4, 2, 4, "New", "Medium"),
            (TODAY, "c2", 17.0, 2, 2, 2, "Lost", "Low"),
            (TODAY, "c3", 0.0, 5, 1, 1, "New", "Low"),
        ],
    )


def test_customer_views(days, facts):
    assert_rows(
        segments.customer_segmentation(days, facts),
        [
            ("Medium", "New", True, 1),
            ("Low", "Lost", False, 1),
            ("Low", "New", False, 1),
        ],
    )
    assert_rows(
        churn.churn_indicators(days, facts, risk_days=14),
        [
            ("c1", TODAY, 5, 1, 20.0, 2, 44.0, False, 36.0, -1 / 6),
            ("c2", TODAY, 14, 2, 17.0, 2, 17.0, True, 1.0, None),
            ("c3", TODAY, 0, 1, 0.0, 1, 0.0, False, None, None),
        ],
    )


def test_parse_items_validates_required_columns_and_fills_optional_ones(spark):
    raw_df = make_raw_items(make_line("o1", is_loyalty="no"))
    with pytest.raises(MissingColumnsError, match="item_price, user_id"):
        parse_items(raw_df.drop("user_id", "item_price"))
    missing_optional_df = parse_items(raw_df.drop("is_loyalty", "currency"))
    assert_rows(
        missing_optional_df.select("is_loyalty_member", "currency"), [(None, None)]
    )
    both_flags_df = parse_items(raw_df.selectExpr("*", "'yes' AS is_loyalty_member"))
    assert both_flags_df.first().is_loyalty_member is True
