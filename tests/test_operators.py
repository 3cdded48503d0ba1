"""Test skew-resistant operators against plain Python reference results, using a hot key."""

from collections import Counter
from itertools import combinations_with_replacement, groupby
from random import Random

import pytest
from pyspark.sql.functions import explode, lit

from tests.compare import assert_rows, assert_results_equal
from tests.rows import day
from tillhouse.operators import cooccurrence, joins, ordering, quantiles, silver
from tillhouse.operators.components import connected_components
from tillhouse.operators.series import fill_gaps
from tillhouse.operators.skew import split_hot_groups
from tillhouse.plans.inputs import raw_tables
from tillhouse.schemas import DATE, DOUBLE, INT, STRING, build_schema
from tillhouse.session import settings
from tillhouse.sources.literals import create_local_df

KEY_VALUE_SCHEMA = build_schema(key=STRING, value=INT)


def make_skewed_rows() -> list[tuple]:
    rng = Random(5)
    keys = ["hot"] * 150 + [None] * 60 + [f"k{rng.randrange(30)}" for _ in range(100)]
    return [(key, rng.choice([7, 7, rng.randrange(50)])) for key in keys]


def sorted_groups(rows: list[tuple]) -> dict:
    ordered = sorted(rows, key=lambda row: (str(row[0]), row[1]))
    return {
        key: [row[1] for row in group]
        for key, group in groupby(ordered, lambda row: row[0])
    }


@pytest.mark.parametrize("block_rows", [20, 1_000], ids=["split", "whole"])
def test_row_number_and_rank_do_not_depend_on_group_splitting(spark, block_rows):
    df = create_local_df(spark, make_skewed_rows(), KEY_VALUE_SCHEMA)
    groups = sorted_groups(make_skewed_rows())
    assert_rows(
        ordering.with_row_number(df, ["key"], ["value"], "value", block_rows),
        [
            (key, value, i + 1, values[i - 1] if i else None)
            for key, values in groups.items()
            for i, value in enumerate(values)
        ],
    )
    assert_rows(
        ordering.with_rank(df, ["key"], ["value"], "place", block_rows),
        [
            (key, value, group.index(value) + 1)
            for key, group in groups.items()
            for value in group
        ],
    )


def test_split_hot_groups_preserves_all_rows(spark):
    rows = make_skewed_rows()
    regular_df, hot_df, hot_row_count = split_hot_groups(
        create_local_df(spark, rows, KEY_VALUE_SCHEMA), ["key"], above=59
    )
    assert hot_row_count == 210
    assert_rows(hot_df, rows[:210])
    assert_rows(regular_df, rows[210:])


@pytest.mark.parametrize("hot_above", [0, 5])
def test_current_rows_do_not_depend_on_hot_key_threshold(spark, awkward_dir, hot_above):
    items_df, options_df = raw_tables(spark, awkward_dir)
    assert_results_equal(
        silver.current_items(items_df, hot_above), silver.current_items(items_df)
    )
    assert_results_equal(
        silver.current_options(options_df, hot_above),
        silver.current_options(options_df),
    )


def test_exact_quantiles_handle_ties_negatives_and_extreme_values(spark):
    rng = Random(8)
    values = {
        "spread": [rng.lognormvariate(0, 8) * rng.choice([1, -1]) for _ in range(300)],
        "close": [1000 + rng.randrange(9) / 100 for _ in range(300)],
        "zeros": [0.0] * 40 + [-0.01, 0.01, 1e21],
        "single": [3.0],
    }
    rows = [(key, value) for key, group in values.items() for value in group]
    percentiles = (1, 20, 50, 99, 100)
    actual_df = quantiles.exact_quantiles(
        create_local_df(spark, rows, build_schema(key=STRING, value=DOUBLE)),
        ["key"],
        "value",
        {f"p{pct}": quantiles.percentile_position(pct) for pct in percentiles},
    )
    expected = [
        (key, *(sorted(group)[(len(group) * pct - 1) // 100] for pct in percentiles))
        for key, group in values.items()
    ]
    assert_rows(actual_df, expected)


def test_connected_components_handle_long_chains_stars_and_cycles(spark):
    nodes = list(range(260))
    Random(2).shuffle(nodes)
    chain = nodes[:120]
    star = nodes[120:250]
    cycle = nodes[250:]
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((star[0], node) for node in star),
        *zip(cycle * 2, (cycle[1:] + cycle[:1]) * 2, strict=True),
        (999, 999),
    ]
    assert_rows(
        connected_components(
            create_local_df(spark, edges, build_schema(a=INT, b=INT)), "a", "b"
        ),
        [
            (node, min(component))
            for component in (chain, star, cycle)
            for node in component
        ],
    )


def test_cooccurrence_counts_match_brute_force(spark):
    rng = Random(4)
    menu = [f"item {i}" for i in range(40)] + ["é", "柚子"]
    baskets = [
        sorted(rng.sample(menu, rng.choice([0, 1, 2, 3, 42]))) for _ in range(120)
    ]
    df = spark.range(1).select(explode(lit(baskets)).alias("items")).repartition(3)
    pairs = Counter(
        pair for basket in baskets for pair in combinations_with_replacement(basket, 2)
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        counts_df = cooccurrence.count_cooccurrences(df)
        assert_rows(counts_df, [(*pair, count) for pair, count in pairs.items()])


def test_gaps_are_filled_with_zeros_per_key(spark):
    rows = [("a", day(1), 5), ("a", day(3), 6), ("b", day(4), 7)]
    series_df = create_local_df(
        spark, rows, build_schema(key=STRING, at=DATE, value=INT)
    )
    assert_rows(fill_gaps(series_df, ["key"], "at"), [*rows, ("a", day(2), 0)])
    assert_rows(
        fill_gaps(series_df, ["key"], "at", through=lit(day(4))),
        [*rows, ("a", day(2), 0), ("a", day(4), 0)],
    )


def test_joins_handle_null_keys_and_do_not_fan_out_on_duplicates(spark):
    df = create_local_df(
        spark, [("a", 1), ("a", 1), ("b", 2), (None, 3)], KEY_VALUE_SCHEMA
    )
    lookup_df = create_local_df(
        spark, [("a", "x"), (None, "y")], build_schema(key=STRING, note=STRING)
    )
    expected = [("a", 1, "x"), ("a", 1, "x"), ("b", 2, None)]
    assert_rows(joins.lookup(df, lookup_df, ["key"]), [*expected, (None, 3, None)])
    assert_rows(
        joins.lookup(df, lookup_df, ["key"], match_nulls=True),
        [*expected, (None, 3, "y")],
    )
    assert_rows(
        joins.matching(df, lookup_df.union(lookup_df), ["key"]),
        [("a", 1), ("a", 1), (None, 3)],
    )
    assert_rows(joins.not_matching(df, lookup_df, ["key"]), [("b", 2)])
