"""Tests for the customer reports on small synthetic inputs with hand-computed results."""

import math

import pytest

from tests.compare import assert_rows
from tests.rows import day, make_fact, facts, make_df
from tillhouse.marts import churn, customers, loyalty, segments, trials
from tillhouse.operators import snapshots
from tillhouse.schemas import DISCOUNT_TRIAL, FCT_CUSTOMER_DAY

pytestmark = pytest.mark.usefixtures("spark")

MARCH = day(1)
APRIL = day(32)
MAY = day(62)
JUNE = day(93)


def make_customer_fact(customer, on=1, net=10.0, member=None, **overrides) -> dict:
    return make_fact(
        customer=customer, on=on, net=net, is_loyalty_member=member, **overrides
    )


def two_snapshots():
    segments_by_day = {
        1: {"a": "New", "b": "New"},
        31: {"a": "New", "b": "Lost", "c": "New"},
    }
    rows = [
        {
            "customer_id": customer_id,
            "dt": day(day_number),
            "rfm_segment": segment,
            "clv_band": "Low",
            "revenue_30d": 1.5,
        }
        for day_number, customer_segments in segments_by_day.items()
        for customer_id, segment in customer_segments.items()
    ]
    return make_df(FCT_CUSTOMER_DAY, rows)


def test_chart_series_sum_to_same_total():
    counts = segments.customer_segmentation(
        two_snapshots(), facts(make_customer_fact("a", None, member=True))
    )
    assert_rows(
        segments.segmentation_chart_series(counts),
        [
            ("clv_band", "Low", True, 1),
            ("clv_band", "Low", False, 2),
            ("rfm_segment", "New", True, 1),
            ("rfm_segment", "New", False, 1),
            ("rfm_segment", "Lost", False, 1),
            ("total", None, None, 3),
        ],
    )


def test_segment_migration_and_projection():
    transitions = segments.segment_migration(two_snapshots())
    from_new = [("New", "New", 1, 0.5, 1.5), ("New", "Lost", 1, 0.5, 1.5)]
    assert_rows(transitions, [*from_new, (None, "New", 1, 1.0, 1.5)])
    assert_rows(
        segments.segment_projection(transitions, periods=2).filter(
            "expected_customers > 0"
        ),
        [
            (0, "New", 2),
            (0, "Lost", 1),
            (1, "New", 1),
            (1, "Lost", 2),
            (2, "New", 0.5),
            (2, "Lost", 2.5),
        ],
    )


def test_boundary_values_get_lower_severity_but_45_inactive_days_is_at_risk():
    orders = facts(
        *(
            make_customer_fact("a fifth less, 30 days apart", day_number, net)
            for day_number, net in [(70, 0.35), (100, 0.28)]
        ),
        *(
            make_customer_fact("half, 15 days apart", day_number, net)
            for day_number, net in [(60, 10.0), (75, 5.0)]
        ),
        *(
            make_customer_fact("under half, 31 days apart", day_number, net)
            for day_number, net in [(60, 10.0), (91, 4.99)]
        ),
        make_customer_fact("45 days idle", 55),
        make_customer_fact("44 days idle", 56, 7.0),
    )
    measures = snapshots.measures_on_dates(
        snapshots.customer_activity(orders), [day(70), day(100)]
    )
    assert_rows(
        churn.churn_severity_counts(churn.churn_indicators(measures, orders)),
        [
            (False, "amber", "none", 1, 0.63),
            (False, "none", "amber", 1, 15.0),
            (False, "red", "red", 1, 14.99),
            (True, "none", "red", 1, 10.0),
            (False, "none", "red", 1, 7.0),
        ],
    )


def test_churn_requires_order_gap_over_45_days():
    orders = facts(
        make_customer_fact("in time", 1),
        make_customer_fact("in time", 46),
        make_customer_fact("late", 1),
        make_customer_fact("late", 47),
        make_customer_fact("new", 130),
    )
    assert_rows(
        churn.churn_and_winback_monthly(orders),
        [
            (MARCH, 2, 0, 0, 2),
            (APRIL, 0, 1, 1, 2),
            (MAY, 0, 2, 0, 0),
            (JUNE, 0, 0, 0, 0),
            (day(123), 1, 0, 0, 1),
        ],
    )


def test_customer_survival():
    rows = [
        make_customer_fact("once", 1),
        make_customer_fact("gone", 45),
        make_customer_fact("gone", 55),
        make_customer_fact("idle", 46),
        make_customer_fact("idle", 56),
    ]
    rows += [
        make_customer_fact("long", 1),
        make_customer_fact("long", 100),
        make_customer_fact("member", 99, member=True),
    ]
    assert_rows(
        churn.customer_survival(facts(*rows)),
        [
            (False, 0, 4, 1, 0, 0.75),
            (False, 10, 3, 1, 1, 0.5),
            (False, 99, 1, 0, 1, 0.5),
            (True, 0, 1, 0, 1, 1.0),
        ],
    )


def test_loyalty_lifetime_value():
    non_members = [
        make_customer_fact(customer_id, net=net)
        for customer_id, net in zip("bcde", (None, 1.0, 2.0, 9.0), strict=True)
    ]
    orders = facts(
        make_customer_fact("a", None, member=True),
        make_customer_fact("a", member=False),
        *non_members,
        make_customer_fact(None),
    )
    assert_rows(
        loyalty.loyalty_lifetime_value(orders),
        [(True, 1, 2, 20.0, 10.0, 20.0, 20.0), (False, 4, 4, 12.0, 3.0, 3.0, 1.5)],
    )


def test_loyalty_windows_cover_1_to_90_days_before_and_after_signup():
    rows = [
        make_customer_fact("a", day_number, float(day_number))
        for day_number in (9, 10, 100, 101, 190)
    ] + [make_customer_fact("a", 100, member=True)]
    rows += [
        make_customer_fact("too recent", 1),
        make_customer_fact("too recent", 101, member=True),
        make_customer_fact("from the start", member=True),
    ]
    assert_rows(
        loyalty.loyalty_before_after(facts(*rows)), [(JUNE, 1, 1, 2, 10.0, 291.0)]
    )


def test_order_gaps():
    orders = facts(
        make_fact(None, on=1),
        make_fact("b", on=1),
        make_fact("a", on=8),
        make_fact("c", on=None),
        make_customer_fact(None),
    )
    assert_rows(
        customers.order_gaps(orders),
        [
            ("c1", 1, "b", day(1), None, None),
            ("c1", 2, None, day(1), day(1), 0),
            ("c1", 3, "a", day(8), day(1), 7),
        ],
    )


def test_cohort_retention_includes_months_without_orders():
    orders = facts(
        make_customer_fact("a", 1),
        make_customer_fact("a", 31),
        make_customer_fact("b", 2, None),
        make_customer_fact("a", 62),
        make_customer_fact("c", 70),
    )
    assert_rows(
        customers.cohort_retention(orders),
        [
            (MARCH, 0, 2, 2, 1.0, 20.0, 10.0),
            (MARCH, 1, 2, 0, 0.0, 0.0, 10.0),
            (MARCH, 2, 2, 1, 0.5, 10.0, 15.0),
            (MAY, 0, 1, 1, 1.0, 10.0, 10.0),
        ],
    )


def test_tied_customers_get_successive_percentiles():
    orders = facts(
        make_customer_fact("a", net=20.0),
        make_customer_fact("b"),
        make_customer_fact("c"),
        make_customer_fact(None, net=99.0),
    )
    assert_rows(
        customers.revenue_concentration(orders),
        [
            (34, 1, 20.0, 20.0, 0.5),
            (67, 1, 10.0, 10.0, 0.75),
            (100, 1, 10.0, 10.0, 1.0),
        ],
    )


def test_repeat_purchase_window_is_1_to_90_days_after_first_order():
    rows = [
        make_customer_fact("a", 1, has_discount=True),
        make_customer_fact("a", 1),
        make_customer_fact("a", 91),
        make_customer_fact("b", 1, has_discount=True),
    ]
    rows += [
        make_customer_fact("b", 92),
        make_customer_fact("c", 2),
        make_customer_fact("too recent", 3),
    ]
    assert_rows(
        customers.first_order_discount_return(facts(*rows)),
        [(MARCH, True, 2, 1, 0.5, 5.0), (MARCH, False, 1, 0, 0.0, 0.0)],
    )


def test_adjusting_for_pre_trial_spend_reduces_variance():
    history = facts(
        make_customer_fact("a", net=10.0),
        make_customer_fact("b", net=20.0),
        make_customer_fact("c", net=10.0),
        make_customer_fact("d", net=20.0),
        make_customer_fact("a", 5),
    )
    assignments = [
        (1, "a", True, 13.0),
        (2, "b", True, 23.0),
        (3, "c", False, 10.0),
        (4, "d", False, 20.0),
    ]
    rows = [
        (assignment_id, customer_id, day(5), arm, spend)
        for assignment_id, customer_id, arm, spend in assignments * 2
    ]
    rows += [(5, "A", day(33), True, 1.0), (6, "a", day(33), None, 1.0)]
    trial = make_df(
        DISCOUNT_TRIAL, (dict(zip(DISCOUNT_TRIAL.names, row)) for row in rows)
    )
    assert_rows(
        trials.trial_readout(trial, history),
        [
            *(
                (day(5), segment, 2, 2, 3.0, math.sqrt(50), 3.0, 0.0)
                for segment in ("All", "New")
            ),
            *(
                (day(33), segment, 1, 0, None, None, None, None)
                for segment in ("All", "Unknown")
            ),
        ],
    )
