"""Generate source tables covering a wide range of edge cases and data quality issues.

All ids, names and corrupted values are synthetic test data.
"""

from __future__ import annotations

import json
from datetime import UTC, date, datetime, time, timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tillhouse import schemas

FIRST_INGEST_DATE = date(2026, 3, 1)
HISTORY_START = date(2024, 11, 20)
HISTORY_DAYS = 460

EDGE_CASE_TIMESTAMPS = [
    None,
    "",
    "unknown",
    "03/04/2026",
    "2026-02-30T10:00:00Z",
    "2026-03-02T24:00:00Z",
    "2026-3-2",
    "2026-03-02T10:00Z",
    "2026-03-02T10:00:00+0200",
    "2026-03-02\t",
    "2000-01-01T00:00:07.000Z",
    "2026-02-11T09:00:00Z",
]
PRICES = [
    "4.50",
    "4.50",
    "4.75",
    "9.99",
    "0.10",
    "0.20",
    "0",
    "1.005",
    " 3.3 ",
    "+.5",
    "1.25E+01",
]
BLANKS = [None, "", " "]
INVALID_NUMBERS = [
    *BLANKS,
    "n/a",
    "$4.99",
    "4,99",
    "NaN",
    "Infinity",
    "1e999",
    "1d",
    "0x10",
    "\t1",
]
QUANTITIES = [
    "1",
    "1",
    "1",
    "2",
    "3",
    "-1",
    "0",
    "2.5",
    "-0.5",
    " 1",
    "1e1",
    "40012345678905",
]
CORRECTIONS = [{}, {"item_price": "7"}, {"creation_time_utc": "2026-02-14"}]
HOLIDAYS = ['Day, "the" \\ first', " Fair\nDay "]
FLAGS = ["TRUE", "FALSE", "FALSE", " y ", "No", "0", "t", "maybe", "", None]
ITEMS = [
    "Fries",
    " fries ",
    "SHAKE",
    "Café",
    "Café",
    "柚子 Tea",
    "Wrap",
    "Soup",
    "",
    " ",
    None,
]


def _choose_with_probability(rng: Random, probability: float, value, default):
    return value if rng.random() < probability else default


def _add_duplicates_and_skew(
    rng: Random, rows: list[dict], hot_row: dict
) -> list[dict]:
    """Duplicate 10% of the rows, repeat ``hot_row`` to about 25% of the result, and shuffle."""
    rows = rows + rng.sample(rows, len(rows) // 10) + [hot_row] * (len(rows) // 3)
    rng.shuffle(rows)
    return rows


def _generate_raw_batches(
    rng: Random, n_orders: int, n_days: int
) -> tuple[list[dict], list[dict]]:
    def sample_number(valid_values: list[str]) -> str | None:
        return rng.choice(
            _choose_with_probability(rng, 0.1, INVALID_NUMBERS, valid_values)
        )

    def jitter_date(day: date, *offsets: int) -> date:
        return day + timedelta(
            days=_choose_with_probability(rng, 0.2, rng.choice(offsets), 0)
        )

    line_items, options = [], []
    for order_index in range(n_orders):
        day = FIRST_INGEST_DATE + timedelta(days=rng.randrange(0, n_days, 3))
        restaurant_id = rng.choice(["r1", "r1", "r2", "R2", "", None])
        customer_id = rng.choice(
            [None, "shared", "shared", "", *[f"c{rng.randrange(40)}"] * 4]
        )
        if customer_id and order_index % 9 == 0:
            customer_id = f" {customer_id}" if order_index % 2 else customer_id.upper()
        loyalty_flag = rng.choice(FLAGS)
        for line_index in range(rng.choice([1, 1, 2, 3, 6])):
            time_suffix = rng.choice(
                [
                    "T12:00:00.120Z",
                    "T23:30:00-07:00",
                    " 00:10:00+02:00",
                    "T08:59:59.999999",
                    "",
                ]
            )
            join_key = {
                "order_id": _choose_with_probability(
                    rng, 0.06, None, f"o{order_index}"
                ),
                "lineitem_id": _choose_with_probability(
                    rng, 0.06, None, f"l{line_index}"
                ),
            }
            line_item = {
                **join_key,
                "restaurant_id": _choose_with_probability(
                    rng, 0.03, "r3", restaurant_id
                ),
                "user_id": customer_id,
                "creation_time_utc": _choose_with_probability(
                    rng, 0.1, rng.choice(EDGE_CASE_TIMESTAMPS), f"{day}{time_suffix}"
                ),
                "item_price": sample_number(PRICES),
                "item_quantity": sample_number(QUANTITIES),
                "is_loyalty": _choose_with_probability(
                    rng, 0.1, rng.choice(FLAGS), loyalty_flag
                ),
                "item_category": rng.choice(["Sides", "sides ", "Drinks", "", None]),
                "item_name": rng.choice(ITEMS),
                "app_name": rng.choice(["Kiosk", " kiosk", "Web", "", None]),
                "currency": "USD",
                "ingest_dt": jitter_date(day, -3, 3, 30),
            }
            line_items.append(line_item)
            if rng.random() < 0.25:
                correction = rng.choice(CORRECTIONS)
                reingest_date = rng.choice(
                    [line_item["ingest_dt"], FIRST_INGEST_DATE + timedelta(n_days + 30)]
                )
                line_items.append(
                    {**line_item, **correction, "ingest_dt": reingest_date}
                )
            for _ in range(rng.choice([0, 1, 1, 3])):
                orphan_key = rng.choice(
                    [{"order_id": "unknown"}, {"lineitem_id": "unknown"}]
                )
                options.append(
                    {
                        **join_key,
                        **_choose_with_probability(rng, 0.08, orphan_key, {}),
                        "option_price": sample_number(
                            ["-0.30", "-1.00", "-0.00", "0.00", "0.10", "0.20"]
                        ),
                        "option_quantity": sample_number(QUANTITIES),
                        "option_name": rng.choice(
                            ["Coupon", "coupon ", "Cheese", "", None]
                        ),
                        "option_group_name": rng.choice(["Extras", "Promotion", None]),
                        "ingest_dt": jitter_date(
                            line_item["ingest_dt"], -4, -3, 3, 4, 60
                        ),
                    }
                )
    return line_items, options


def _generate_history(rng: Random) -> list[dict]:
    rows = []
    for customer_index in range(90):
        customer_id = f"c{customer_index}" if customer_index else ""
        day = HISTORY_START + timedelta(days=rng.randrange(0, HISTORY_DAYS, 5))
        for _ in range(rng.choice([1, 2, 8, 25])):
            gross = rng.choice(
                [10.0, 10.0, 8.0, 5.0, 0.1, 0.2, -0.3, -10.0, 0.0, 1.005, 999.99]
            )
            option_net = rng.choice([0.0, 0.0, 0.0, -0.1, 2.0])
            net = _choose_with_probability(
                rng, 0.1, rng.choice([None, 7.0, gross + 0.005]), gross + option_net
            )
            order_time = time(rng.choice([0, 12, 23]), tzinfo=UTC)
            row = {
                "order_id": _choose_with_probability(
                    rng, 0.1, f"o{rng.randrange(60)}", f"h{len(rows)}"
                ),
                "customer_id": _choose_with_probability(
                    rng, 0.25, "shared", customer_id
                ),
                "restaurant_id": f"r{customer_index % 3 * 4 + rng.randrange(3)}",
                "order_ts": datetime.combine(day, order_time),
                "order_date": day,
                "revenue_gross": gross,
                "revenue_net": net and round(net, 3),
                "total_items": rng.randrange(4),
                "is_loyalty_member": customer_index % 2 == 0 and rng.random() < 0.3,
                "dt": day.replace(day=day.day // 10 * 10 or 1),
            }
            row = {
                name: _choose_with_probability(rng, 0.04, None, value)
                for name, value in row.items()
            }
            rows.append(
                {**row, "option_net": option_net, "has_discount": option_net < 0}
            )
            day += timedelta(days=rng.choice([0, 1, 7, 15, 29, 30, 44, 45, 46, 90]))
            if (day - HISTORY_START).days > HISTORY_DAYS:
                break
    return rows


def _generate_csv_lines(rng: Random) -> list[dict]:
    def format_field(value: str | None) -> str:
        text = value or ""
        omit_quotes = "," not in text and '"' not in text and rng.random() < 0.8
        return text if omit_quotes else '"{}"'.format(text.replace('"', '\\"'))

    item_cols = schemas.REQUIRED_ITEM_COLUMNS
    option_cols = schemas.REQUIRED_OPTION_COLUMNS
    padded_cols = [f" {name.replace('_', ' ').title()} " for name in item_cols]
    # One (item file headers, option file headers) pair per ingest date.
    daily_headers = [
        (
            [
                [*item_cols, "is_loyalty_member"],
                ["a, note", *item_cols[::-1], "is_loyalty"],
            ],
            [option_cols[::-1]],
        ),
        (
            [[*padded_cols, "Is Loyalty"], item_cols],
            [[name.upper() for name in option_cols], option_cols],
        ),
        (
            [["is_loyalty_member", *item_cols, "is_loyalty"]],
            [option_cols[:3], [*option_cols, "option_price"]],
        ),
        ([item_cols, item_cols[:-1]], [option_cols]),
        ([[*item_cols, "Item Price"]], []),
        ([], [option_cols]),
    ]
    records = []
    for offset, headers in enumerate(daily_headers):
        datasets = zip(
            ("order_items", "order_item_options"),
            headers,
            _generate_raw_batches(rng, 15, 6),
        )
        for dataset, file_headers, rows in datasets:
            for file_index, header in enumerate(file_headers):
                column_names = [
                    name.strip().lower().replace(" ", "_") for name in header
                ]
                lines = [",".join(map(format_field, header))]
                for row in rows[file_index :: len(file_headers)]:
                    loyalty_flag = rng.choice(FLAGS)
                    values = {
                        **row,
                        "is_loyalty_member": loyalty_flag,
                        "a,_note": '6", hot',
                    }
                    fields = [format_field(values[name]) for name in column_names]
                    malformed_fields = rng.choice(
                        [fields[:-2], [*fields, "surplus"], []]
                    )
                    lines.append(
                        ",".join(
                            _choose_with_probability(
                                rng, 0.15, malformed_fields, fields
                            )
                        )
                    )
                records += [
                    {
                        "file_name": f"till {file_index}[a].csv",
                        "dataset": dataset,
                        "ingest_dt": FIRST_INGEST_DATE + timedelta(days=offset),
                        "line_no": 5 + 2 * line_index,
                        "line_text": line,
                    }
                    for line_index, line in enumerate(lines)
                ]
    rng.shuffle(records)
    return records


def _generate_calendar(rng: Random) -> list[dict]:
    rows = []
    for offset in range(20, HISTORY_DAYS + 40):
        day = HISTORY_START + timedelta(days=offset)
        is_holiday = rng.random() < 0.1
        row = {
            "date_key": f"{day:%d-%m-%Y}",
            "cal_year": str(day.year),
            "cal_month": f" {day.month} ",
            "cal_week": str(day.isocalendar().week),
            "day_of_week": f"{day:%A}",
            "is_weekend": str(day.weekday() >= 5),
            "is_holiday": str(is_holiday).upper(),
            "holiday_name": rng.choice(HOLIDAYS) if is_holiday else None,
        }
        corrupt_field = {
            rng.choice(list(row)[1:]): rng.choice(["", "1.0", "yes", "monday", "7"])
        }
        rows.append({**row, **_choose_with_probability(rng, 0.2, corrupt_field, {})})
        if rng.random() < 0.05:
            rows.append(
                {**row, "date_key": f" {row['date_key']}", "is_holiday": "true"}
            )
    return rows + [
        {**rows[0], "date_key": key} for key in ("", "31-02-2025", "1-1-2025")
    ]


def _generate_rule_suites() -> list[dict]:
    rule = {
        "expectation_type": "expect_column_values_to_not_be_null",
        "kwargs": {"column": "dt"},
    }
    suite_json = json.dumps({"expectations": [rule]})
    return [
        {"suite_name": f"{layer}_dates", "layer": layer, "suite_json": suite_json}
        for layer in ("raw", "silver", "gold")
    ]


def _generate_trial_assignments(rng: Random) -> list[dict]:
    return [
        {
            "assignment_id": assignment_id,
            "customer_id": _choose_with_probability(
                rng, 0.1, rng.choice([None, "C1"]), f"c{assignment_id % 100}"
            ),
            "assigned_date": date(2026, 1, 1)
            + timedelta(days=28 * (assignment_id // 100)),
            "offered": rng.choice([True, False] * 5 + [None]),
            "revenue_net": rng.choice([0.0, 0.0, 7.7, 12.5, 999.99, None]),
        }
        for assignment_id in range(203)
    ]


def generate_tables(seed: int) -> dict[str, pa.Table]:
    """Generate all source tables deterministically from ``seed``."""
    rng = Random(seed)
    line_items, options = _generate_raw_batches(rng, 200, 72)
    history = _generate_history(rng)
    revenue_rows = [
        {
            "frame_name": rng.choice(["baseline", "Baseline", "export", ""]),
            **{
                name: row[name]
                for name in ("revenue_gross", "option_net", "revenue_net")
            },
        }
        for row in history[:80]
    ]

    def build_skewed_table(rows: list[dict], schema) -> pa.Table:
        hot_row = next(row for row in rows if None not in row.values())
        return pa.Table.from_pylist(
            _add_duplicates_and_skew(rng, rows, hot_row), to_arrow_schema(schema)
        )

    return {
        "order_items": build_skewed_table(line_items, schemas.RAW_ITEMS),
        "order_item_options": build_skewed_table(options[::-1], schemas.RAW_OPTIONS),
        "order_history": build_skewed_table(history, schemas.FCT_ORDER),
        "bronze_csv_lines": pa.Table.from_pylist(_generate_csv_lines(rng)),
        "revenue_frames": pa.Table.from_pylist(revenue_rows),
        "quality_suites": pa.Table.from_pylist(_generate_rule_suites()),
        "date_dim": pa.Table.from_pylist(_generate_calendar(rng)),
        "discount_trial": build_skewed_table(
            _generate_trial_assignments(rng), schemas.DISCOUNT_TRIAL
        ),
    }


def write_tables(data_dir: Path, tables: dict[str, pa.Table]) -> str:
    """Write each table to ``data_dir`` as Parquet and return the directory path."""
    for name, table in tables.items():
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)
