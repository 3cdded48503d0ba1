"""Test physical plan properties that determine scalability on a large cluster."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from tests.compare import assert_results_equal
from tests.rows import day, make_fact, facts
from tillhouse.jobs.late_data import current_order_facts
from tillhouse.jobs.snapshots import backfill_snapshots
from tillhouse.marts import churn, segments
from tillhouse.operators import joins
from tillhouse.operators.facts import (
    ORDER_GRAIN,
    line_totals,
    order_facts,
    single_grain_facts,
)
from tillhouse.operators.silver import current_items
from tillhouse.plans import inputs, registry
from tillhouse.quality import profiles
from tillhouse.session import settings
from tillhouse.sources.datasets import order_history, order_items

# Simulate a large cluster: disable auto-broadcast and make hot key partitions count as skewed.
SKEW_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "40",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
}


@pytest.fixture
def plan_of(spark, capsys):
    def explain(df) -> str:
        with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
            df.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    ("name", "columns", "shuffles"),
    [
        ("sales_trends_monthly", "order_date revenue_net", 1),
        ("location_performance", "restaurant_id revenue_net", 1),
        ("discount_effectiveness", "revenue_gross revenue_net has_discount", 1),
        ("loyalty_impact", "customer_id revenue_net is_loyalty_member", 2),
        ("location_retention", "customer_id restaurant_id order_date", 2),
        ("location_scorecard", "customer_id restaurant_id order_date revenue_net", 2),
    ],
)
def test_fact_views_use_single_column_pruned_scan(
    spark, sample_dir, plan_of, name, columns, shuffles
):
    plan = plan_of(registry.get_all_plans()[name](spark, sample_dir))
    (scanned_columns,) = re.findall(r"FileScan parquet \[(.*?)\]", plan)
    assert re.findall(r"(\w+)#", scanned_columns) == columns.split()
    assert plan.count("Exchange hashpartitioning") == shuffles
    assert not re.search("Join|Window|Python", plan)


def test_fact_build_aggregates_both_inputs_before_shuffle(spark, sample_dir, plan_of):
    plan = plan_of(
        order_facts(inputs.lines(spark, sample_dir), inputs.options(spark, sample_dir))
    )
    stages_with_scans = [
        stage for stage in plan.split("Exchange") if "FileScan" in stage
    ]
    assert len(stages_with_scans) == 2
    assert all("partial_sum" in stage for stage in stages_with_scans)
    assert not re.search("item_name|option_name|Python", plan)


def test_current_items_are_selected_and_aggregated_in_one_shuffle(
    spark, sample_dir, plan_of
):
    lines_df = current_items(order_items(spark, sample_dir))
    plan = plan_of(lines_df.groupBy(*ORDER_GRAIN).agg(*line_totals()))
    assert plan.count("Exchange") == plan.count("FileScan") == 1


@pytest.mark.parametrize(
    "name", ["top_items_per_location", "item_price_history", "late_arrival_report"]
)
def test_filters_do_not_reparse_typed_columns(spark, sample_dir, plan_of, name):
    plan = plan_of(registry.get_all_plans()[name](spark, sample_dir))
    assert "RLIKE" in plan
    assert not re.search(r"Filter .*RLIKE", plan)


def test_validation_rules_share_one_scan(spark, sample_dir, plan_of):
    history_df = order_history(spark, sample_dir)
    plan = plan_of(
        profiles.validate_against_profile(
            history_df, profiles.profile_columns(history_df)
        )
    )
    assert plan.count("FileScan") == 1


def test_customer_views_prune_snapshot_partitions(house, plan_of):
    orders_df = facts(make_fact(on=1), make_fact(on=5, is_loyalty_member=True))
    backfill_snapshots(house.fct_customer_day, orders_df)
    for view in (segments.customer_segmentation, churn.churn_indicators):
        for as_of in (None, day(3)):
            plan = plan_of(view(house.fct_customer_day.read(), orders_df, as_of))
            scans = re.findall(
                r"FileScan parquet \[customer_id.*PartitionFilters: \[(.*?)\]", plan
            )
            assert scans
            assert all(re.search(r"dt#\d+ = ", filters) for filters in scans)


@pytest.mark.parametrize("join", [joins.lookup, joins.matching, joins.not_matching])
def test_hot_key_triggers_aqe_skew_join(spark, plan_of, join):
    df = spark.range(60_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "id"
    )
    max_ids_df = df.groupBy("key").agg(F.max("id").alias("last_id"))
    with settings(spark, SKEW_JOIN_CONF):
        joined_df = join(df, max_ids_df, ["key"]).groupBy("key").agg(F.max(struct("*")))
        joined_df.toArrow()
        assert "skew=true" in plan_of(joined_df)


def test_distinct_semi_join_filters_and_deduplicates_before_shuffle(
    spark, sample_dir, plan_of
):
    keys_df = order_history(spark, sample_dir).select("order_id", "dt")
    with settings(spark, SKEW_JOIN_CONF):
        plan = plan_of(
            joins.distinct_semi_join(keys_df, facts(make_fact()), ["order_id"])
        )
    first_stage = next(stage for stage in plan.split("Exchange") if "FileScan" in stage)
    assert "BroadcastHashJoin" in first_stage and "HashAggregate" in first_stage


def test_fact_builds_use_minimum_shuffles_for_their_grain(spark, sample_dir, plan_of):
    typed_dfs = inputs.lines(spark, sample_dir), inputs.options(spark, sample_dir)
    with settings(spark, SKEW_JOIN_CONF):
        current_df = current_order_facts(*inputs.raw_tables(spark, sample_dir))
        plans = map(
            plan_of,
            [single_grain_facts(*typed_dfs), current_df, order_facts(*typed_dfs)],
        )
        assert [plan.count("Exchange") for plan in plans] == [2, 2, 3]


def test_hot_and_null_order_ids_bypass_shuffle_join(spark, awkward_dir, plan_of):
    typed_dfs = inputs.lines(spark, awkward_dir), inputs.options(spark, awkward_dir)
    with settings(spark, SKEW_JOIN_CONF):
        assert "BroadcastHashJoin" in plan_of(order_facts(*typed_dfs, hot_above=5))
    assert_results_equal(order_facts(*typed_dfs, hot_above=5), order_facts(*typed_dfs))
