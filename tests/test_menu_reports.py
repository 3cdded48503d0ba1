"""Tests for menu and delivery reports, using synthetic rows and hand-computed results."""

import math

import pytest

from tests.compare import assert_rows
from tests.rows import day, make_df, make_line, option, make_raw_items, make_raw_options
from tillhouse.marts import baskets, menu, prices
from tillhouse.operators.silver import parse_items, parse_options
from tillhouse.quality import deliveries
from tillhouse.schemas import DATE, LONG, STRING, build_schema

pytestmark = pytest.mark.usefixtures("spark")

MARCH, APRIL = day(1), day(32)


def make_item_line(
    item_name, price="10", quantity=1, order_id="o", **overrides
) -> dict:
    return make_line(
        order_id,
        item_name=item_name,
        price=price,
        item_quantity=str(quantity),
        **overrides,
    )


def lines(*rows):
    return parse_items(make_raw_items(*rows))


def options(*rows):
    return parse_options(make_raw_options(*rows))


def test_category_channel_sales():
    lines_df = lines(
        make_item_line("a", "10", 2, "o1", item_category=" Soups", app_name="App"),
        make_item_line("a", "5", -1, "o1", item_category="soups", app_name="app "),
        make_item_line("b", "5", 1, None, item_category=" "),
        make_item_line("c", "n/a", 3, on=None, sent=1),
    )
    assert_rows(
        menu.category_channel_sales(lines_df),
        [
            (MARCH, "soups", "app", 1, 1, 15.0, 0.75),
            (MARCH, None, None, 0, 1, 5.0, 0.25),
            (None, None, None, 1, 3, 0.0, None),
        ],
    )


def test_top_items_break_ties_by_name():
    lines_df = lines(
        make_item_line("b"),
        make_item_line("A", "5", 2),
        make_item_line("c", "30"),
        make_item_line("c", "30", -1),
        make_item_line("d", "n/a"),
    )
    assert_rows(
        menu.top_items_per_location(lines_df, size=2),
        [("r1", 1, "a", 2, 10.0), ("r1", 2, "b", 1, 10.0)],
    )


def test_option_attach_rates():
    rows = [
        make_line("o1", item_category="Wraps"),
        make_line("o1", item_category="Bowls"),
    ]
    rows += [
        make_line("o2", item_category="bowls"),
        make_line("o3", None, item_category="bowls"),
    ]
    egg_option = {"option_name": "Egg ", "price": "1.5"}
    options_df = options(
        option("o1", **egg_option),
        option("o1", **egg_option),
        option("o2", "l9", **egg_option),
    )
    assert_rows(
        menu.option_attach_rates(lines(*rows), options_df),
        [("bowls", None, "egg", 1, 2, 0.5, 3.0)],
    )


def test_discount_cost_by_offer():
    lines_df = lines(make_line("o1"), make_line("o1", "l2"), make_line("o2", price="0"))
    options_df = options(
        *[option("o1", option_name="Half")] * 2,
        option("o1", option_name="Staff", price="-5"),
        option("o2", option_name=""),
        option("o1", option_name="Egg", price="1"),
        option("unknown", option_name="Half"),
    )
    assert_rows(
        menu.discount_cost_by_offer(lines_df, options_df),
        [
            ("half", 2, 1, 2.0, 20.0, 0.1),
            ("staff", 1, 1, 5.0, 20.0, 0.25),
            (None, 1, 1, 1.0, 0.0, None),
        ],
    )


def test_price_history_spans_days_without_sales_and_breaks_ties_by_lower_price():
    daily_prices = [
        (1, "4"),
        (5, "4"),
        (5, "9"),
        (6, "5"),
        (6, "5"),
        (6, "4"),
        (7, "0"),
        (9, "4"),
    ]
    assert_rows(
        prices.item_price_history(
            lines(
                *(
                    make_item_line("a", price, on=order_day)
                    for order_day, price in daily_prices
                )
            )
        ),
        [
            ("r1", "a", day(1), day(6), 4.0, 2),
            ("r1", "a", day(6), day(9), 5.0, 1),
            ("r1", "a", day(9), None, 4.0, 1),
        ],
    )


def test_elasticity_is_minus_one_when_price_doubles_and_share_halves():
    rows = [
        make_item_line("moves", str(1 + week % 2), on=2 + 7 * week) for week in range(8)
    ]
    rows += [make_item_line("fixed", "3", 1, on=8 + 7 * week) for week in range(8)]
    rows += [make_item_line("seldom", "3", 2, on=2 + 7 * week) for week in (1, 3, 5, 7)]
    assert_rows(
        prices.item_price_elasticity(lines(*rows)),
        [("moves", 8, -1.0, math.log(0.5)), ("fixed", 8, None, None)],
    )


def test_price_volume_mix_reconciles_with_gross_sales():
    march_rows = [
        make_item_line("cheap", "1", 10),
        make_item_line("dear", "3", 10),
        make_item_line("gone", "5"),
        make_item_line("dear", "3", -1),
    ]
    april_rows = [
        ("cheap", "1", 10),
        ("dear", "4", 30),
        ("new", "7", 1),
        (None, "2", 1),
    ]
    lines_df = lines(*march_rows, *(make_item_line(*row, on=32) for row in april_rows))
    assert_rows(
        prices.price_volume_mix(lines_df),
        [(APRIL, 42.0, 40.0, 20.0, 30.0, 2.0, 5.0, 139.0)],
    )
    gross_sales_df = menu.category_channel_sales(lines_df).select(
        "month", "revenue_gross"
    )
    assert_rows(gross_sales_df, [(MARCH, 42.0), (APRIL, 139.0)])


def test_item_pairs_and_sets_require_minimum_support_of_five_baskets():
    orders = ["abc"] * 4 + ["abB", "ac", "a", "d"]
    lines_df = lines(
        *(
            make_item_line(item, order_id=f"o{n}")
            for n, items in enumerate(orders)
            for item in items
        )
    )
    assert_rows(
        baskets.item_pair_affinity(lines_df),
        [("a", "b", 5, 5 / 7, 1.0, 8 / 7), ("a", "c", 5, 5 / 7, 1.0, 8 / 7)],
    )
    min_support_sets = [
        (name, name.count("+") + 1, 5, 0.625) for name in ("b", "c", "a + b", "a + c")
    ]
    assert_rows(
        baskets.frequent_item_sets(lines_df), [("a", 1, 7, 0.875), *min_support_sets]
    )


def test_orphan_options():
    option_rows = [
        option("o1"),
        option("o1", "l2"),
        option("o1", sent=2, price="x"),
        *[option(None)] * 2,
    ]
    assert_rows(
        deliveries.find_orphan_options(
            options(*option_rows),
            lines(make_line("o1"), make_line("o1"), make_line(None)),
        ),
        [
            ("o1", "l2", None, day(1), -1.0, "no_line"),
            ("o1", "l1", None, day(2), None, "other_day"),
            *[(None, "l1", None, day(1), -1.0, "no_order")] * 2,
        ],
    )


def test_late_arrival_report():
    lines_df = lines(
        *(make_line("o", on=5, sent=ingest_day) for ingest_day in (4, 5, 5, 9)),
        make_line("o", on=None, sent=9),
    )
    assert_rows(deliveries.late_arrival_report(lines_df), [(day(5), 4, 1, 1, 4, 3, 3)])


def test_redelivered_line_audit():
    rows = [
        make_line("once"),
        make_line(None),
        make_line(None),
        make_line("same"),
        make_line("same", sent=3),
    ]
    rows += [
        make_line("fixed"),
        make_line("fixed", price="1"),
        make_line("fixed", sent=2),
    ]
    rows += [make_line("clash"), make_line("clash", price="10.0")]
    assert_rows(
        deliveries.audit_redelivered_lines(make_raw_items(*rows)),
        [
            ("same", "l1", 2, 1, day(1), day(3), "repeat"),
            ("fixed", "l1", 3, 2, day(1), day(2), "correction"),
            ("clash", "l1", 2, 2, day(1), day(1), "conflict"),
        ],
    )


def test_customer_id_variants():
    lines_df = lines(
        *(
            make_line("o", user_id=user_id)
            for user_id in ("ab", "ab", "AB", "c ", "c", "d", None)
        )
    )
    assert_rows(
        deliveries.find_customer_id_variants(lines_df),
        [("AB", "ab", 1, 10.0), ("c ", "c", 1, 10.0)],
    )


def test_csv_header_audit():
    files = {
        "good": [
            "Order Id,lineitem_id,option_price,option_quantity",
            'a,"b,c",1,1',
            "",
            "a,b",
        ],
        "bad": ["order_id,ORDER_ID,is_loyalty,option_price"],
    }
    schema = build_schema(
        dataset=STRING, ingest_dt=DATE, file_name=STRING, line_no=LONG, line_text=STRING
    )
    partition = "order_item_options", day(1)
    rows = [
        (*partition, file_name, line_no, text)
        for file_name in files
        for line_no, text in enumerate(files[file_name])
    ]
    assert_rows(
        deliveries.audit_csv_headers(
            make_df(schema, (dict(zip(schema.names, row)) for row in rows))
        ),
        [
            (*partition, "good", 4, 1, "", False, None, 2, 1, True),
            (
                *partition,
                "bad",
                4,
                1,
                "lineitem_id,option_quantity",
                True,
                "is_loyalty",
                0,
                0,
                False,
            ),
        ],
    )
