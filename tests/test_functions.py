"""Tests for string parsing, money precision, UTC dates and CSV fields. Bad values are synthetic."""

import csv
import math
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal
from random import Random

import pytest
from pyspark.sql.functions import concat_ws, lit

from tests.compare import collect_rows
from tillhouse.functions import dates, money, parsing, text
from tillhouse.functions.columns import safe_divide
from tillhouse.schemas import DOUBLE, STRING, build_schema
from tillhouse.session import settings
from tillhouse.sources.literals import create_local_df

NOON = datetime(2026, 4, 24, 12)

VALID_INPUTS = {
    parsing.parse_price: {
        "4.99": 4.99,
        " -3 ": -3.0,
        "+.5": 0.5,
        "7.": 7.0,
        "4.9900E+00": 4.99,
    },
    parsing.parse_quantity: {
        "2.5": 2,
        "-2.9": -2,
        "1e2": 100,
        "2147483647.9": 2**31 - 1,
    },
    parsing.parse_whole_number: {" 07 ": 7, "-1": -1},
    parsing.parse_flag: {
        "TRUE": True,
        " y ": True,
        "1": True,
        "f": False,
        "No": False,
        "0": False,
    },
    parsing.parse_day_first_date: {"29-02-2024": date(2024, 2, 29)},
    parsing.parse_timestamp: {
        "2026-04-24T12:00:00.869Z": NOON.replace(microsecond=869_000),
        "2026-04-24T12:00:00.123456789Z": NOON.replace(microsecond=123_456),
        "2026-04-24T14:00:00+02:00": NOON,
        "2026-04-23T23:30:00-12:30": NOON,
        " 2026-04-24 12:00:00 ": NOON,
        "2026-04-24": NOON.replace(hour=0),
    },
}
INVALID_INPUTS = {
    parsing.parse_price: [
        "$4.99",
        "4,99",
        "(1.50)",
        "NaN",
        "Infinity",
        "1e999",
        "1d",
        "\t1",
        ".",
    ],
    parsing.parse_quantity: [
        "two",
        "x2",
        "2147483648",
        "40012345678905",
        "1e999",
        "1\n",
    ],
    parsing.parse_whole_number: ["1.0", "1e1", "2147483648"],
    parsing.parse_flag: ["maybe", "2", "on"],
    parsing.parse_day_first_date: ["29-02-2025", "1-1-2025", "2025-01-01"],
    parsing.parse_timestamp: [
        "04/24/2026",
        "2026-02-30",
        "2026-4-24",
        "2026-04-24T24:00:00Z",
        "2026-04-24T12:00Z",
        "2026-04-24T12:00:00 Europe/Paris",
        "2026-04-24Z",
    ],
}


def apply_column_function(spark, function, values, data_type=STRING) -> list:
    df = create_local_df(
        spark, [[value] for value in values], build_schema(value=data_type)
    )
    return [row[0] for row in collect_rows(df.select(function("value")), ordered=True)]


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("parse", VALID_INPUTS, ids=lambda parse: parse.__name__)
def test_parsers_convert_valid_input_and_return_null_otherwise(spark, parse, ansi):
    expected = {
        **VALID_INPUTS[parse],
        **dict.fromkeys([None, "", " ", *INVALID_INPUTS[parse]]),
    }
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert (
            dict(
                zip(
                    expected, apply_column_function(spark, parse, expected), strict=True
                )
            )
            == expected
        )


def test_negative_zero_is_normalized(spark):
    zeros = apply_column_function(spark, parsing.parse_price, ["-0.00"])
    zeros += apply_column_function(
        spark, lambda value: safe_divide(lit(0), value), [-5.0], DOUBLE
    )
    for function in (money.money, money.total, money.to_cents):
        zeros += apply_column_function(spark, function, [0.3 - 0.2 - 0.1], DOUBLE)
    assert [math.copysign(1, zero) for zero in zeros] == [1] * 5


def test_offsetting_amounts_sum_to_exactly_zero(spark):
    assert apply_column_function(
        spark, money.total, [0.1, 0.2, -0.3, 1e15, -1e15, None], DOUBLE
    ) == [0]


def test_totals_ignore_null_and_non_finite_values(spark):
    assert apply_column_function(
        spark, money.total, [math.nan, math.inf, None], DOUBLE
    ) == [None]
    assert apply_column_function(spark, money.total_or_zero, [None], DOUBLE) == [0]


def test_totals_include_very_large_and_very_small_amounts(spark):
    for amounts in ([1e22, 5.0], [1e308, -1e307], [4e-7], [4e-7, 4e-7, 1.0]):
        assert apply_column_function(spark, money.total, amounts, DOUBLE) == [
            pytest.approx(sum(amounts), 1e-14)
        ]


def test_half_cents_round_away_from_zero(spark):
    def round_to_cents(value):
        return money.to_cents(money.money(value)).cast("double")

    assert apply_column_function(
        spark, round_to_cents, [1.005, -1.005, 2.675, 0.004], DOUBLE
    ) == [1.01, -1.01, 2.68, 0.0]


@pytest.mark.parametrize("partitions", [1, 7])
def test_totals_and_rounding_match_decimal_arithmetic(spark, partitions):
    rng = Random(partitions)

    def generate_amounts() -> list[Decimal]:
        step = Decimal(rng.choice(["0.01", "0.005", "0.000001"]))
        small_amounts = [
            step * rng.randint(-(10**8), 10**8) for _ in range(rng.randint(1, 30))
        ]
        return [Decimal("3e15"), *small_amounts, Decimal("-3e15")]

    groups = {f"g{i}": generate_amounts() for i in range(300)}
    rows = [(key, float(amount)) for key, group in groups.items() for amount in group]
    totals_df = (
        create_local_df(spark, rows, build_schema(key=STRING, amount=DOUBLE))
        .repartition(partitions)
        .groupBy("key")
        .agg(money.total("amount"), money.to_cents(money.total("amount")))
    )
    assert collect_rows(totals_df) == [
        (
            key,
            float(sum(group)),
            float(sum(group).quantize(Decimal("0.01"), ROUND_HALF_UP)),
        )
        for key, group in sorted(groups.items())
    ]


def test_dates_and_hours_are_extracted_in_utc(spark):
    def format_utc_date_hour(value):
        timestamp = parsing.parse_timestamp(value)
        return concat_ws(" ", dates.utc_date(timestamp), dates.utc_hour(timestamp))

    timestamps = [
        "2026-03-01T00:00:00Z",
        "2026-03-01T23:59:59.9Z",
        "1969-12-31T23:59:59.5Z",
    ]
    assert apply_column_function(spark, format_utc_date_hour, timestamps) == [
        "2026-03-01 0",
        "2026-03-01 23",
        "1969-12-31 23",
    ]


def test_clean_name_trims_and_lowercases_without_unicode_normalization(spark):
    names = [" Fries ", "CAFE\u0301", "\tTea", "  ", None]
    assert apply_column_function(spark, text.clean_name, names) == [
        "fries",
        "cafe\u0301",
        "\ttea",
        None,
        None,
    ]


def test_csv_fields_match_python_csv_reader(spark):
    rng = Random(1)
    fields = ["", "a", " b ", '""', '"a,b"', '"6\\" sub"', '",\\","', "\u00e9"]
    lines = [",".join(rng.choices(fields, k=rng.randint(2, 6))) for _ in range(200)]
    expected = list(csv.reader(lines, escapechar="\\", doublequote=False))
    assert apply_column_function(spark, text.csv_fields, lines) == expected
    assert apply_column_function(spark, text.csv_field_count, lines) == list(
        map(len, expected)
    )


def test_csv_field_count_handles_very_long_quoted_fields(spark):
    long_field = 'a, \\"b\\" ' * 20_000
    assert apply_column_function(
        spark, text.csv_field_count, [f'1,"{long_field}",2']
    ) == [3]
