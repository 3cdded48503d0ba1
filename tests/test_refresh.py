"""Test the full refresh, catalog registration and CLI on a small lakehouse."""

import json
from itertools import product
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from tests.awkward import write_tables
from tests.compare import assert_rows, assert_results_equal, collect_rows
from tests.rows import (
    day,
    make_fact,
    facts,
    list_data_files,
    make_line,
    option,
    make_raw_items,
    make_raw_options,
    scans,
    stopped_at,
)
from tillhouse import cli
from tillhouse.jobs import late_data, quality, refresh
from tillhouse.jobs.dashboard import VIEWS, build_dashboard_view, export_views
from tillhouse.jobs.snapshots import refresh_snapshots
from tillhouse.plans import loads, registry
from tillhouse.quality.rules import DataQualityError
from tillhouse.schemas import FCT_ORDER, MissingColumnsError
from tillhouse.sources.lakehouse import Lakehouse

LINES = [
    make_line("o1"),
    make_line("o2", on=40, user_id="c2"),
    make_line("o3", on=None, sent=40, price="free"),
]
OPTIONS = [option("o1"), option("o2", sent=40, option_quantity="x2")]


@pytest.fixture(scope="module")
def built(spark, tmp_path_factory):
    lakehouse = Lakehouse(spark, str(tmp_path_factory.mktemp("built")))
    lakehouse.raw_order_items.overwrite(make_raw_items(*LINES))
    lakehouse.raw_order_item_options.overwrite(make_raw_options(*OPTIONS))
    with stopped_at(refresh, "build_gold"):
        cli.main(["refresh", "--base", lakehouse.base])
    assert cli.main(["refresh", "--base", lakehouse.base]) == 0
    return lakehouse


def test_refresh_rerun_after_interruption_publishes_consistent_views(spark, built):
    totals = refresh.control_totals(refresh.publish_views(built)).collect()
    assert len(totals) == 7
    assert {row.revenue_net for row in totals} == {None, 19.0}
    assert (
        spark.sql("SELECT sum(customer_count) FROM customer_segmentation").first()[0]
        == 2
    )


def test_refresh_writes_nothing_when_input_column_is_missing(house):
    with pytest.raises(MissingColumnsError, match="option_price"):
        refresh.refresh_lakehouse(
            house, make_raw_items(*LINES), make_raw_options().drop("option_price")
        )
    assert not list_data_files(house.silver_order_items)


def test_table_checks_detect_revenue_mismatch_and_unexpected_columns(house):
    invalid_df = facts(make_fact(revenue_net=11.0)).withColumn(
        "note", lit("added by hand")
    )
    invalid_df.write.partitionBy("dt").parquet(house.fct_order.path)
    with pytest.raises(DataQualityError, match="column_set.*net_identity"):
        refresh.check_tables(house)


def test_every_input_fact_is_published_or_quarantined(house):
    df = facts(
        make_fact("sound"),
        *[make_fact("off", revenue_net=10.005, on=None)] * 2,
        make_fact(net=None),
    )
    quarantined_df = quality.publish_valid_facts(house, df)
    assert_rows(quarantined_df.select("order_id"), [("off",)] * 2)
    assert_rows(house.fct_order.read().union(quarantined_df), collect_rows(df))


def test_net_identity_check_handles_large_values_and_nan(house):
    valid_row = make_fact("sound", net=1e22)
    invalid_rows = [
        make_fact("huge", net=1e22, revenue_net=5e22),
        make_fact("no number", net=float("nan")),
    ]
    quarantined_df = quality.publish_valid_facts(house, facts(valid_row, *invalid_rows))
    assert_rows(quarantined_df.select("order_id"), [("huge",), ("no number",)])


def test_published_views_reflect_upserts_in_current_and_new_sessions(spark, house):
    refresh.refresh_lakehouse(
        house, make_raw_items(*LINES), make_raw_options(*OPTIONS)
    ).collect()
    changes_df = facts(
        make_fact("o2", on=2, net=1.0), make_fact("new", on=3, customer="c3", net=2.0)
    )
    late_data.upsert_orders(house.fct_order, changes_df, house.table("held", FCT_ORDER))
    refresh_snapshots(house.fct_customer_day, house.fct_order.read())
    for session, prefix in ((spark, ""), (spark.newSession(), f"{house.database}.")):
        trend_df = session.table(f"{prefix}sales_trends_monthly").select(
            "month", "revenue_net"
        )
        assert_rows(trend_df, [(day(1), 12.0), (None, None)])
        churn_df = session.table(f"{prefix}churn_indicators").select(
            "customer_id", "dt"
        )
        assert_rows(churn_df, [("c1", day(3)), ("c3", day(3))])


def run_view_export(lakehouse, orders_df, path):
    """Export the views over ``orders_df`` and return the output and per-stage input row counts."""
    lakehouse.fct_order.overwrite(orders_df)
    refresh_snapshots(lakehouse.fct_customer_day, orders_df)
    refresh.register_lakehouse(lakehouse, lakehouse.database)
    with scans(lakehouse.spark) as rows_read:
        export_views(lakehouse.spark.newSession(), lakehouse.database, str(path))
    return lakehouse.spark.read.parquet(str(path)), rows_read


def test_view_export_shares_fact_scans_and_leaves_no_persisted_rdds(
    spark, house, tmp_path
):
    initial_rdd_ids = set(spark.sparkContext._jsc.getPersistentRDDs())
    orders_df = facts(*[make_fact(is_loyalty_member=True)] * 500)
    _, rows_read = run_view_export(house, orders_df, tmp_path / "views")
    assert rows_read.count(500) == 3
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= initial_rdd_ids


EDGE_CASE_FACTS = [
    *[make_fact("twice", net=0.01, is_loyalty_member=True)] * 2,
    make_fact("vast", net=1e15, customer="c2"),
    make_fact("refund", net=-1e15, customer="c2", on=40),
    make_fact(None, on=9, is_loyalty_member=False),
    make_fact("undated", on=None),
    make_fact("only undated", on=None, customer="c3", net=float("nan")),
    make_fact(
        "unknown", customer=None, net=None, restaurant_id=None, has_discount=None
    ),
]


@pytest.mark.parametrize("rows", [EDGE_CASE_FACTS, []], ids=["odd", "empty"])
def test_exported_views_match_reports_on_edge_case_facts(house, tmp_path, rows):
    exported_df, _ = run_view_export(house, facts(*rows), tmp_path / "views")
    for name in VIEWS:
        report_df = build_dashboard_view(
            name, facts(*rows), house.fct_customer_day.read()
        )
        assert_results_equal(
            exported_df.filter(exported_df.view_name == name).select(report_df.columns),
            report_df,
        )


def test_cast_failures_are_quarantined_with_rejected_column_names(spark, house):
    for _ in range(2):
        quality.quarantine_rejects(
            house, make_raw_items(*LINES), make_raw_options(*OPTIONS)
        )
    quarantined_df = spark.read.parquet(house.path("quarantine/cast_rejects"))
    assert_rows(
        quarantined_df.select("dataset", "order_id", "rejected_columns"),
        [
            ("order_items", "o3", ["item_price"]),
            ("order_item_options", "o2", ["option_quantity"]),
        ],
    )


def test_reregistering_discovers_new_partitions_without_duplicates(spark, house):
    for rows in (
        [make_fact("first")],
        [make_fact("later", on=2), make_fact("undated", on=None)],
    ):
        house.fct_order.append(facts(*rows))
        assert cli.main(["register", "--base", house.base, "restaurants"]) == 0
    assert_rows(
        spark.table("restaurants.fct_order").select("order_id", "dt"),
        [("first", day(1)), ("later", day(2)), ("undated", None)],
    )


def test_cli_lists_and_runs_plans_and_exports_views(
    spark, built, sample_dir, tmp_path, capsys
):
    assert cli.main(["list"]) == 0
    plan_names = [line.split()[0] for line in capsys.readouterr().out.splitlines()]
    assert plan_names == list(registry.get_all_plans())
    assert cli.main(["run", "discount_effectiveness", "--data", sample_dir]) == 0
    assert "net_to_gross_ratio" in capsys.readouterr().out
    output_path = str(tmp_path / "export")
    assert (
        cli.main(
            [
                "view",
                "location_performance",
                "--base",
                built.base,
                "--output",
                output_path,
            ]
        )
        == 0
    )
    assert_rows(spark.read.parquet(output_path), [("r1", 19.0, 3, 19 / 3)])


def test_cli_fails_on_rejected_input_and_failed_checks(built, tmp_path: Path):
    def run_cli(*args: str) -> int:
        return cli.main([*args, "--base", built.base])

    def check_not_null(column: str) -> int:
        rule_type = "expect_column_values_to_not_be_null"
        rule = {"expectation_type": rule_type, "kwargs": {"column": column}}
        suite_path = tmp_path / f"{column}.json"
        suite_path.write_text(json.dumps({"expectations": [rule]}, indent=2))
        return run_cli("check", "fct_order", str(suite_path))

    assert run_cli("load-day", "2026-03-01") == 1
    assert [run_cli("profile", "fct_order"), run_cli("validate", "fct_order")] == [0, 0]
    assert [
        check_not_null("order_id"),
        check_not_null("order_date"),
        check_not_null("absent"),
    ] == [0, 1, 1]
