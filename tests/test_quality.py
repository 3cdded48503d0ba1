"""Test rule suites and baseline validation. The invalid suites are synthetic test data."""

import json

import pyarrow.parquet as pq
import pytest

from tests.compare import assert_rows
from tests.rows import day
from tillhouse.jobs import quality as jobs
from tillhouse.quality import profiles, rules, suites
from tillhouse.schemas import DOUBLE, INT, STRING, build_schema
from tillhouse.sources.literals import create_local_df

COLUMN_SET, ROW_COUNT, NOT_NULL, NULL_SHARE, RANGE, PAIR = suites.EXPECTATIONS

SAMPLE_ROWS = [("a", 1, 1.0), ("b", 5, 4.0), (None, None, None), ("b", None, 9.0)]
CASES = [
    (COLUMN_SET, {"column_set": ["unit.price", "name", "count"]}, "passed", 0),
    (COLUMN_SET, {"column_set": ["unit.price", "Name", "count"]}, "failed", 2),
    (COLUMN_SET, {"column_set": "name"}, "error", None),
    (ROW_COUNT, {"value": 4}, "passed", 4),
    (ROW_COUNT, {"value": 10**30}, "failed", 4),
    (ROW_COUNT, {}, "error", None),
    (NOT_NULL, {"column": "count"}, "failed", 2),
    (NOT_NULL, {"column": "COUNT"}, "error", None),
    (NULL_SHARE, {"column": "name", "max_value": 0.25}, "passed", 1),
    (NULL_SHARE, {"column": "name", "min_value": 0.3, "max_value": None}, "failed", 1),
    (RANGE, {"column": "count", "min_value": 1, "max_value": 5}, "passed", 0),
    (RANGE, {"column": "unit.price", "max_value": 3.5}, "failed", 2),
    (RANGE, {"column": "unit.price"}, "passed", 0),
    (RANGE, {"column": "name", "min_value": 0}, "error", None),
    (RANGE, {"column": "count", "min_value": "low"}, "error", None),
    (PAIR, {"column_A": "count", "column_B": "unit.price"}, "failed", 2),
    (PAIR, {"column_A": "name", "column_B": "name"}, "passed", 0),
    (PAIR, {"column_A": "name", "column_B": "count"}, "error", None),
    ("expect_the_unexpected", {}, "error", None),
    (None, None, "error", None),
]


def document(*cases: tuple) -> str:
    expectations = [
        {"expectation_type": rule_type, "kwargs": kwargs}
        for rule_type, kwargs, *_ in cases
    ]
    return json.dumps({"expectations": expectations})


@pytest.fixture
def layers(spark):
    schema = build_schema(name=STRING, count=INT, **{"unit.price": DOUBLE})
    return {"gold": create_local_df(spark, SAMPLE_ROWS, schema)}


def test_all_rules_run_despite_failures_and_errors(spark, layers):
    assert_rows(
        suites.run_suites(
            spark, [suites.Suite("all", "gold", document(*CASES))], layers
        ),
        [
            ("all", i, rule_type, *outcome)
            for i, (rule_type, _, *outcome) in enumerate(CASES, 1)
        ],
    )


def test_every_suite_reports_status_and_malformed_suites_fail(house, layers):
    malformed_docs = ["{", "[]", '{"expectations": 3}']
    rule_suites = [
        suites.Suite("sound", "gold", document(CASES[0], CASES[3])),
        suites.Suite("broken", "gold", document(*CASES[:3])),
        suites.Suite("misplaced", "platinum", document(CASES[0])),
        suites.Suite("empty", "gold", document()),
        *(suites.Suite(text, "gold", text) for text in malformed_docs),
    ]
    assert jobs.validate_layers(house, rule_suites, layers).count() == 6
    assert_rows(
        jobs.suite_results_table(house).read().drop("checked_on"),
        [
            ("sound", 2, 0, 0, "passed"),
            ("broken", 3, 1, 1, "failed"),
            ("misplaced", 1, 0, 1, "failed"),
            ("empty", 0, 0, 0, "passed"),
            *((text, 0, 0, 1, "failed") for text in malformed_docs),
        ],
    )


def evaluate_rule_row_by_row(
    rule_type: str, kwargs: dict, columns: dict[str, list]
) -> tuple[bool, int]:
    """Return whether a rule passes and its observed value. Raise if the rule is invalid."""
    row_count = len(next(iter(columns.values())))
    low = kwargs.get("min_value")
    high = kwargs.get("max_value")

    def is_in_range(value) -> bool:
        return (low is None or value >= low) and (high is None or value <= high)

    if rule_type == ROW_COUNT:
        return row_count == kwargs["value"], row_count
    if rule_type == NULL_SHARE:
        null_count = columns[kwargs["column"]].count(None)
        return is_in_range(null_count / row_count), null_count
    violations = {
        COLUMN_SET: lambda: len(set(columns) ^ set(kwargs["column_set"])),
        NOT_NULL: lambda: columns[kwargs["column"]].count(None),
        RANGE: lambda: sum(
            not is_in_range(v) for v in columns[kwargs["column"]] if v is not None
        ),
        PAIR: lambda: sum(
            a != b
            for a, b in zip(columns[kwargs["column_A"]], columns[kwargs["column_B"]])
        ),
    }[rule_type]()
    return violations == 0, violations


REVENUE_SCHEMA = build_schema(**dict.fromkeys(profiles.REVENUE_COLUMNS, DOUBLE))
BASELINE = [(12.0, 1.5, 13.5), (40.0, 4.0, 44.0), (25.0, -2.0, 23.0)]


@pytest.mark.parametrize(
    ("first_rows", "failures"),
    [
        ([(12.1, 1.6, 13.704)], []),
        ([BASELINE[0]] * 2, [("row_count", None)]),
        ([(11.0, 2.5, 13.5)], [("range", "revenue_gross")]),
        ([(12.0, 1.5, 13.505)], [("net_identity", "revenue_net")]),
        (
            [(12.0, None, 13.5)],
            [("nulls", "option_net"), ("net_identity", "revenue_net")],
        ),
    ],
)
def test_baseline_validation_fails_only_expected_checks(spark, first_rows, failures):
    profile = profiles.profile_columns(create_local_df(spark, BASELINE, REVENUE_SCHEMA))
    df = create_local_df(spark, [*first_rows, *BASELINE[1:]], REVENUE_SCHEMA)
    failed_df = profiles.validate_against_profile(df, profile).filter("NOT passed")
    assert_rows(failed_df.select("check_name", "column_name"), failures)


def test_validation_uses_the_latest_stored_profile(spark, house):
    df = create_local_df(spark, BASELINE, REVENUE_SCHEMA)
    with pytest.raises(LookupError):
        jobs.get_latest_profile(house, "revenue")
    jobs.store_profile(house, "revenue", df, day(2))
    jobs.store_profile(house, "revenue", df.limit(1), day(1))
    profile = jobs.get_latest_profile(house, "revenue")
    rules.raise_on_failures(profiles.validate_against_profile(df, profile))
    with pytest.raises(rules.DataQualityError, match="row_count"):
        rules.raise_on_failures(profiles.validate_against_profile(df.limit(2), profile))
