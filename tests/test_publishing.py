"""Test persisted dashboard panels and predictions, and their scheduled CLI commands."""

import pytest

from tests.compare import assert_rows, assert_results_equal
from tests.rows import day, make_fact, facts, make_line, make_raw_items
from tillhouse import cli
from tillhouse.jobs import predictions
from tillhouse.jobs.snapshots import build_snapshots
from tillhouse.marts import locations
from tillhouse.models import churn, value
from tillhouse.sources.datasets import order_history
from tillhouse.sources.lakehouse import Lakehouse
from tillhouse.streaming.lines import hourly_sales_table

ORDERS = [
    *(make_fact(f"o{i}", on=i) for i in range(100, 121)),
    make_fact("long ago", customer="idle", restaurant_id=None, on=1, net=5.0),
]


@pytest.fixture(scope="module")
def filled(spark, tmp_path_factory):
    lakehouse = Lakehouse(spark, str(tmp_path_factory.mktemp("filled")))
    lines = [
        make_line("o1", item_name="Soup"),
        make_line("o2", on=40, user_id="c2", item_name="Wrap"),
    ]
    lakehouse.raw_order_items.overwrite(make_raw_items(*lines))
    lakehouse.fct_order.overwrite(facts(*ORDERS))
    build_snapshots(lakehouse.fct_customer_day, lakehouse.fct_order.read())
    return lakehouse


def status(lakehouse: Lakehouse, *args: str) -> int:
    return cli.main([*args, "--base", lakehouse.base])


def test_published_panels_can_be_read_by_name(spark, filled):
    assert status(filled, "publish", "--database", "panels") == 0
    worklist_df = spark.table("panels.at_risk_worklist")
    assert_rows(
        worklist_df.select("customer_id", "at_risk_total", "as_of"),
        [("idle", 1, day(120))],
    )
    assert_results_equal(
        spark.table("panels.location_scorecard").drop("as_of"),
        locations.location_scorecard(facts(*ORDERS)),
    )


def test_sql_command_queries_tables_views_and_loaded_calendar(spark, filled, tmp_path):
    calendar_path = tmp_path / "calendar.csv"
    output_path = str(tmp_path / "result")
    calendar_path.write_text(
        "date_key,year,month,week,day_of_week,is_weekend,is_holiday,holiday_name\n"
        "01-03-2026,2026,3,9,Sunday,TRUE,TRUE,Opening Day\n"
    )
    query = """
        SELECT order_id, holiday_name, consistent, at_risk
        FROM fct_order JOIN calendar ON order_date = calendar_date
        JOIN churn_indicators USING (customer_id)"""
    assert status(filled, "load-calendar", str(calendar_path)) == 0
    assert status(filled, "sql", query, "--output", output_path) == 0
    assert_rows(
        spark.read.parquet(output_path), [("long ago", "Opening Day", True, True)]
    )


def test_compare_command_reports_mismatched_dates(spark, filled, tmp_path):
    other_path = str(tmp_path / "other")
    output_path = str(tmp_path / "differences")
    modified_rows = [
        make_fact("o100", on=100, net=None),
        *ORDERS[1:-1],
        ORDERS[1],
        make_fact(None, on=None),
    ]
    facts(*modified_rows).write.parquet(other_path)
    assert status(filled, "compare", filled.fct_order.path) == 0
    assert status(filled, "compare", other_path, "--output", output_path) == 1
    assert_rows(
        spark.read.parquet(output_path),
        [
            (None, 0, 1, 0, 0, 0.0, 10.0),
            (day(1), 0, 0, 1, 0, 5.0, 0.0),
            (day(100), 0, 0, 0, 1, 10.0, 0.0),
            (day(101), 0, 0, 0, 1, 10.0, 20.0),
        ],
    )


def test_predictions_are_stored_for_dates_after_latest_order(spark, filled):
    def read_predictions(name: str):
        return spark.read.parquet(filled.path(f"predictions/{name}"))

    assert status(filled, "predict") == 0
    assert_rows(
        read_predictions("sales"),
        [("r1", day(n), 10.0, day(120)) for n in range(121, 149)],
    )
    assert_rows(
        read_predictions("items"),
        [("c1", 1, "wrap", day(40)), ("c2", 1, "soup", day(40))],
    )
    active, inactive = read_predictions("customers").orderBy("customer_id").collect()
    assert active.churn_probability < 0.5 < inactive.churn_probability
    assert active.predicted_revenue > inactive.predicted_revenue


def test_customer_predictions_match_backtest_at_same_cutoff(spark, house, awkward_dir):
    history_df = order_history(spark, awkward_dir)
    predictions_df = predictions.predict_customers(
        house, history_df.filter(history_df.order_date <= day(-30))
    )
    cutoff = predictions_df.first().cutoff_date
    for predict in (churn.predict_churn, value.predict_value):
        backtest_df = predict(history_df, cutoff)
        assert_results_equal(predictions_df.select(*backtest_df.columns), backtest_df)


def test_backtest_command_stores_quality_metrics(filled):
    assert status(filled, "backtest") == 0
    metrics_df = predictions.quality_table(filled).read()
    assert {row.model for row in metrics_df.collect()} == set(predictions.BACKTESTS)
    assert_rows(
        metrics_df.filter("metric = 'model_fitted'").select("value"), [(0.0,), (0.0,)]
    )
    # The only customer seen before the 90-day holdout spent 5 shortly before it and 0 during it.
    assert_rows(
        metrics_df.filter("metric = 'absolute_error'").select("value"), [(5.0,)]
    )


def test_stream_command_processes_inbox_one_file_per_batch(house):
    for order_id in ("o1", "o2"):
        make_raw_items(make_line(order_id)).write.parquet(
            house.inbox("order_items"), mode="append"
        )
    assert status(house, "stream", "hourly_sales", "--max-files", "1") == 0
    assert_rows(
        hourly_sales_table(house).read().select("line_count", "revenue_gross"),
        [(2, 20.0)],
    )
