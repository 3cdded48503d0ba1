"""Rule suites stored as JSON: ``{"expectations": [{"expectation_type": ..., "kwargs": {...}}]}``."""

from __future__ import annotations

import json
import logging
import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_and, col, count, count_if, when
from pyspark.sql.types import NumericType, StructType

from tillhouse.operators.joins import union_all
from tillhouse.quality import rules
from tillhouse.schemas import INT, LONG, STRING, build_schema
from tillhouse.sources.literals import create_empty_df, create_local_df

log = logging.getLogger(__name__)

SUITE_RESULTS_SCHEMA = build_schema(
    suite_name=STRING,
    rule_no=INT,
    expectation_type=STRING,
    status=STRING,
    observed=LONG,
)


@dataclass(frozen=True)
class Suite:
    """A named JSON document of expectations and the layer it validates."""

    name: str
    layer: str
    document: str

    @property
    def expectations(self) -> list[Any] | None:
        """The suite's expectations, or None if the document is malformed."""
        try:
            entries = json.loads(self.document)["expectations"]
        except (ValueError, TypeError, KeyError):
            return None
        return entries if isinstance(entries, list) else None


class InvalidRuleError(ValueError):
    """Raised when a suite rule cannot be evaluated against its table."""


@dataclass(frozen=True)
class _RuleArguments:
    """A rule's arguments, validated against the table schema on access."""

    values: Mapping[str, Any]
    schema: StructType

    def column(self, key: str = "column") -> str:
        if self.values.get(key) not in self.schema.names:
            raise InvalidRuleError(f"{key} names no column: {self.values.get(key)!r}")
        return self.values[key]

    def numeric_column(self) -> str:
        if self._kind(self.column()) is not NumericType:
            raise InvalidRuleError(f"{self.column()} isn't numeric")
        return self.column()

    def like_columns(self) -> tuple[str, str]:
        column_a = self.column("column_A")
        column_b = self.column("column_B")
        if self._kind(column_a) != self._kind(column_b):
            raise InvalidRuleError(f"{column_a} and {column_b} are of unlike types")
        return column_a, column_b

    def names(self, key: str) -> list[str]:
        names = self.values.get(key)
        if not isinstance(names, list) or not all(
            isinstance(name, str) for name in names
        ):
            raise InvalidRuleError(f"{key} must be a list of names")
        return names

    def number(self, key: str) -> float:
        value = self.values.get(key)
        if (
            isinstance(value, bool)
            or not isinstance(value, int | float)
            or math.isnan(value)
        ):
            raise InvalidRuleError(f"{key} must be a number")
        return value if abs(value) < 2**63 else float(value)

    def bounds(self) -> list[float | None]:
        keys = ("min_value", "max_value")
        return [
            None if self.values.get(key) is None else self.number(key) for key in keys
        ]

    def _kind(self, column_name: str) -> Any:
        data_type = self.schema[column_name].dataType
        return NumericType if isinstance(data_type, NumericType) else data_type


# Maps each supported expectation type to its rule builder.
EXPECTATIONS: dict[str, Callable[[_RuleArguments], rules.Rule]] = {
    "expect_table_columns_to_match_set": lambda args: rules.column_set(
        args.schema.names, args.names("column_set")
    ),
    "expect_table_row_count_to_equal": lambda args: rules.row_count_is(
        args.number("value")
    ),
    "expect_column_values_to_not_be_null": lambda args: rules.not_null(args.column()),
    "expect_column_proportion_of_nulls_to_be_between": lambda args: rules.null_ratio_between(
        args.column(), *args.bounds()
    ),
    "expect_column_values_to_be_between": lambda args: rules.in_range(
        args.numeric_column(), *args.bounds()
    ),
    "expect_column_pair_values_to_be_equal": lambda args: rules.pair_equal(
        *args.like_columns()
    ),
}


def parse_expectation(expectation: Any, schema: StructType | None) -> rules.Rule:
    """Parse a suite entry into a rule named after its type, or a placeholder if it is invalid."""
    entry = expectation if isinstance(expectation, dict) else {}
    rule_type = entry.get("expectation_type")
    kwargs = entry.get("kwargs")
    rule_type = (
        rule_type
        if rule_type is None or isinstance(rule_type, str)
        else json.dumps(rule_type)
    )
    try:
        if schema is None:
            raise InvalidRuleError("unknown layer")
        if rule_type not in EXPECTATIONS:
            raise InvalidRuleError("unknown type")
        args = _RuleArguments(kwargs if isinstance(kwargs, dict) else {}, schema)
        return replace(EXPECTATIONS[rule_type](args), check_name=rule_type)
    except InvalidRuleError as error:
        log.warning("Can't run %s: %s", rule_type, error)
        return rules.invalid_rule(rule_type)


def load_suites(config_df: DataFrame) -> list[Suite]:
    """Load suites from a configuration table with ``suite_name``, ``layer`` and ``suite_json``."""
    return [
        Suite(*row)
        for row in config_df.select("suite_name", "layer", "suite_json").collect()
    ]


def read_suite_files(spark: SparkSession, path: str, layer: str) -> list[Suite]:
    """Read suites from a JSON file or directory, naming each suite after its file."""
    files = spark.read.text(path, wholetext=True).select("_metadata.file_name", "value")
    return [
        Suite(name.removesuffix(".json"), layer, text) for name, text in files.collect()
    ]


def run_suites(
    spark: SparkSession, suites: Iterable[Suite], layers: Mapping[str, DataFrame]
) -> DataFrame:
    """Return a status (passed, failed or error) per suite and rule, scanning each layer once."""
    outcomes_by_layer = defaultdict(list)
    for suite in suites:
        schema = layers[suite.layer].schema if suite.layer in layers else None
        for rule_no, expectation in enumerate(suite.expectations or [], start=1):
            outcome = parse_expectation(expectation, schema).outcome(
                suite_name=suite.name, rule_no=rule_no
            )
            outcomes_by_layer[suite.layer].append(outcome)
    empty_df = create_empty_df(spark, SUITE_RESULTS_SCHEMA)
    if not outcomes_by_layer:
        return empty_df
    results = [
        rules.evaluate_outcomes(layers.get(layer, empty_df), outcomes)
        for layer, outcomes in outcomes_by_layer.items()
    ]
    passed = col("passed")
    return union_all(results).select(
        "suite_name",
        "rule_no",
        col("check_name").alias("expectation_type"),
        when(passed, "passed")
        .when(~passed, "failed")
        .otherwise("error")
        .alias("status"),
        "observed",
    )


def summarise_suite_results(suites: Iterable[Suite], results: DataFrame) -> DataFrame:
    """Return one summary row per suite. A suite fails if any of its rules failed or errored.

    An empty suite passes. A malformed suite fails with a single error.
    """
    parse_statuses = [
        (suite.name, "error" if suite.expectations is None else "passed")
        for suite in suites
    ]
    parse_status_df = create_local_df(
        results.sparkSession,
        parse_statuses,
        build_schema(suite_name=STRING, status=STRING),
    )
    status = col("status")
    return (
        union_all([results, parse_status_df])
        .groupBy("suite_name")
        .agg(
            count("rule_no").alias("rules"),
            count_if(status == "failed").alias("failed"),
            count_if(status == "error").alias("errors"),
            when(bool_and(status == "passed"), "passed")
            .otherwise("failed")
            .alias("verdict"),
        )
    )
