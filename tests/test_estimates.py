"""Tests that approximate aggregates stay within their error bounds of the exact results."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_results_equal, collect_rows, run_sql
from tillhouse.marts import estimates
from tillhouse.plans import estimates as plans
from tillhouse.plans import registry
from tillhouse.schemas import FCT_ORDER, conform_to_schema
from tillhouse.sources.datasets import order_history


@pytest.fixture(scope="module")
def crowded_dir(spark, tmp_path_factory) -> str:
    """Write skewed orders with enough distinct customers that no sketch is exact.

    One hot customer key accounts for a third of the orders.
    """
    orders = spark.range(150_000, numPartitions=5).selectExpr(
        """CASE WHEN id % 3 = 0 THEN 'shared' WHEN id % 10 = 1 THEN 'busy' || int(sqrt(id) / 8)
                ELSE pmod(hash(id), 60000) || '' END AS customer_id""",
        "int(log2(1 + pmod(hash(id, 1), 100))) AS restaurant_id",
        "date_add(DATE'2026-01-01', pmod(hash(id, 2), 60) + 200 * int(id % 7 = 0)) AS order_date",
        "round(exp(pmod(hash(id, 3), 100000) / 15000) - 2, 2) AS revenue_net",
        "id % 11 = 0 AS has_discount",
    )
    output_dir = tmp_path_factory.mktemp("crowded")
    conform_to_schema(orders, FCT_ORDER).write.parquet(
        f"{output_dir}/order_history.parquet"
    )
    return str(output_dir)


@pytest.fixture(params=["crowded", "awkward"])
def data_dir(request) -> str:
    return request.getfixturevalue(f"{request.param}_dir")


def assert_near_in_rank(
    estimate: float, sorted_values: list, quantile: float, relative_error: float
) -> None:
    min_rank = bisect_left(sorted_values, estimate) + 1
    max_rank = bisect_right(sorted_values, estimate)
    tolerance = relative_error * len(sorted_values) + 1
    assert min_rank <= max_rank, "the estimate is none of the values"
    assert min_rank - tolerance <= quantile * len(sorted_values) <= max_rank + tolerance


def assert_counts_close(pairs: list[tuple[int, int]]) -> None:
    errors = [(abs(estimate - exact), exact) for estimate, exact in pairs]
    assert all(error <= max(5, 0.1 * exact) for error, exact in errors)
    assert sum(error <= max(2, 0.05 * exact) for error, exact in errors) >= 0.95 * len(
        pairs
    )


def test_rfm_cut_points(spark, data_dir):
    query = f"{registry.build_plan_sql('customer_day_measures')} QUALIFY dt = max(dt) OVER ()"
    exact = {
        name: sorted(v) for name, v in run_sql(query, data_dir).to_pydict().items()
    }
    cut_points = plans.approx_rfm_cut_points(spark, data_dir).collect()
    assert (
        len({(row.measure, row.percent) for row in cut_points}) == len(cut_points) == 15
    )
    for row in cut_points:
        assert row.customers == len(exact[row.measure])
        assert_near_in_rank(row.cut_point, exact[row.measure], row.percent / 100, 0.001)


def test_order_value_quantiles(spark, data_dir):
    query = """SELECT restaurant_id, has_discount, count(*), list_sort(list(revenue_net))
                   FROM order_history WHERE revenue_net IS NOT NULL GROUP BY ALL"""
    estimated = collect_rows(plans.approx_order_value_quantiles(spark, data_dir))
    for estimated_row, exact_row in zip(
        estimated, collect_rows(run_sql(query, data_dir)), strict=True
    ):
        assert estimated_row[:3] == exact_row[:3]
        for estimate, quantile in zip(estimated_row[3:], (0.5, 0.9, 0.99), strict=True):
            assert_near_in_rank(estimate, exact_row[3], quantile, 0.002)


def test_customers_per_location(spark, data_dir):
    query = """
        SELECT restaurant_id, month, count(*), count(DISTINCT customer_id)
        FROM (SELECT *, date_trunc('month', order_date)::DATE AS month FROM order_history)
        WHERE restaurant_id || customer_id || month IS NOT NULL
        GROUP BY CUBE (restaurant_id, month)"""
    estimated = collect_rows(plans.approx_location_customers(spark, data_dir))
    exact = collect_rows(run_sql(query, data_dir))
    assert [row[:3] for row in estimated] == [row[:3] for row in exact]
    assert_counts_close(
        [
            (estimated_row[3], exact_row[3])
            for estimated_row, exact_row in zip(estimated, exact, strict=True)
        ]
    )


def test_rolling_active_customers(spark, data_dir):
    query = """
        WITH visits AS (
            SELECT DISTINCT customer_id, order_date FROM order_history
            WHERE customer_id || order_date IS NOT NULL),
        days AS (
            SELECT unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::DATE
                       AS dt
            FROM visits)
        SELECT dt, count(DISTINCT customer_id) FILTER (order_date > dt - 30) AS active_30d,
               count(DISTINCT customer_id) AS active_90d
        FROM days LEFT JOIN visits ON order_date BETWEEN dt - 89 AND dt GROUP BY dt"""
    estimated = collect_rows(plans.approx_rolling_active_customers(spark, data_dir))
    exact = collect_rows(run_sql(query, data_dir))
    assert [row[0] for row in estimated] == [row[0] for row in exact]
    for col_idx in (1, 2):
        pairs = [
            (estimated_row[col_idx], exact_row[col_idx])
            for estimated_row, exact_row in zip(estimated, exact, strict=True)
        ]
        assert_counts_close(pairs)
        assert all(estimate == 0 for estimate, exact_count in pairs if exact_count == 0)


def test_heavy_hitter_accounts_are_detected_with_exact_counts(spark, data_dir):
    query = """
        SELECT customer_id, count(*) AS orders, (sum(count(*)) OVER ())::BIGINT AS total_orders
        FROM order_history WHERE customer_id IS NOT NULL
        GROUP BY customer_id QUALIFY orders * 500 >= total_orders"""
    assert_results_equal(
        plans.approx_heavy_accounts(spark, data_dir), run_sql(query, data_dir)
    )


def test_distinct_counts_are_unaffected_by_duplicates_and_row_order(spark, crowded_dir):
    facts = order_history(spark, crowded_dir)
    shuffled = facts.union(facts).repartition(7, F.hash("revenue_net"))
    for report in (
        estimates.approx_location_customers,
        estimates.approx_rolling_active_customers,
    ):
        assert_results_equal(
            report(shuffled).drop("orders"), report(facts).drop("orders")
        )
