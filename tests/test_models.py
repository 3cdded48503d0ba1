"""Test that models outperform simple baselines on holdout data without data leakage."""

from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit

from tests.compare import assert_rows, assert_results_equal, run_sql
from tests.rows import day, make_fact, facts, make_df, make_line, make_raw_items
from tillhouse.models import churn, forecast, recommendations, uplift, value
from tillhouse.operators.silver import parse_items
from tillhouse.plans import inputs, models
from tillhouse.schemas import DISCOUNT_TRIAL
from tillhouse.sources.datasets import order_history


def split_orders(
    data_dir: str, key: str, holdout_days: int
) -> tuple[pd.DataFrame, pd.DataFrame]:
    """Split orders into training and holdout sets, adding ``age`` in days as of the cutoff."""
    query = f"""
        SELECT {key}, order_date, coalesce(revenue_net, 0) AS revenue,
               max(order_date) OVER () - {holdout_days} - order_date AS age
        FROM order_history WHERE {key} IS NOT NULL AND order_date IS NOT NULL"""
    orders = run_sql(query, data_dir).to_pandas()
    return orders[orders.age >= 0], orders[orders.age < 0]


def table(df, *index_cols: str) -> pd.DataFrame:
    return df.toArrow().to_pandas().set_index(list(index_cols)).sort_index()


def area_under_roc(scores: pd.Series, labels: pd.Series) -> float:
    n_pos = labels.sum()
    return (scores.rank()[labels].sum() - n_pos * (n_pos + 1) / 2) / (
        n_pos * (~labels).sum()
    )


def test_churn_model_beats_recency_baseline_and_is_calibrated(spark, sample_dir):
    train, holdout = split_orders(sample_dir, "customer_id", 45)
    recency = train.groupby("customer_id").age.min()
    predictions_df = models.churn_prediction(spark, sample_dir)
    result = table(predictions_df, "customer_id")
    assert list(result.index) == list(recency.index)
    assert (result.churned != result.index.isin(holdout.customer_id)).all()
    assert result.churn_probability.between(0, 1).all()
    auc = area_under_roc(result.churn_probability, result.churned)
    assert auc > area_under_roc(recency, result.churned)
    assert (
        (result.churn_probability - result.churned) ** 2
    ).mean() < result.churned.var(ddof=0)
    metrics = churn.churn_quality(predictions_df.withColumn("churn_fitted", lit(True)))
    assert metrics["area_under_roc"] == pytest.approx(auc, abs=0.002)


def test_value_model_beats_mean_baseline_and_identifies_top_customers(
    spark, sample_dir
):
    train, holdout = split_orders(sample_dir, "customer_id", 90)
    result = table(models.customer_value_prediction(spark, sample_dir), "customer_id")

    def sum_revenue(orders: pd.DataFrame) -> pd.Series:
        return (
            orders.groupby("customer_id")
            .revenue.sum()
            .reindex(result.index, fill_value=0)
        )

    def sum_top_quintile(scores: pd.Series) -> float:
        return actual[scores.nlargest(len(scores) // 5).index].sum()

    predicted = result.predicted_revenue
    actual = result.actual_revenue
    assert list(result.index) == sorted(set(train.customer_id))
    assert np.allclose(actual, sum_revenue(holdout), atol=0.005)
    assert (predicted >= 0).all()
    assert (predicted - actual).abs().mean() < (actual - actual.mean()).abs().mean()
    assert sum_top_quintile(predicted) >= 0.9 * sum_top_quintile(
        sum_revenue(train[train.age < 90])
    )


def test_forecast_beats_seasonal_naive_baseline(spark, sample_dir):
    train, holdout = split_orders(sample_dir, "restaurant_id", 28)
    daily = (
        pd.concat([train, holdout])
        .groupby(["restaurant_id", "order_date"])
        .revenue.sum()
    )
    cutoff = holdout.order_date.max() - timedelta(days=28)
    result = table(
        models.location_sales_forecast(spark, sample_dir), "restaurant_id", "sales_date"
    )
    baseline = [
        daily.get((restaurant, cutoff - timedelta((cutoff - date).days % 7)), 0)
        for restaurant, date in result.index
    ]
    actual = result.actual_revenue
    assert len(set(result.index)) == len(result) == 28 * train.restaurant_id.nunique()
    assert np.allclose(actual, [daily.get(key, 0) for key in result.index], atol=0.005)
    assert (result.forecast_revenue >= 0).all()
    assert ((result.forecast_revenue - actual) ** 2).mean() < (
        (actual - baseline) ** 2
    ).mean()


def test_clusters_are_compact_and_assign_customers_to_nearest_centroid(
    spark, sample_dir
):
    result = table(models.customer_clusters(spark, sample_dir), "customer_id")
    labels = result.pop("cluster_id")
    points = result / result.std(ddof=0)
    centroids = points.groupby(labels).mean()
    distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert list(centroids.index) == list(range(6))
    assert (distances.argmin(axis=1) == labels).mean() >= 0.95
    assert distances[np.arange(len(labels)), labels].sum() <= 0.3 * points.size


def test_recommendations_exclude_past_purchases_and_beat_popularity_baseline(
    spark, sample_dir
):
    purchases = (
        inputs.lines(spark, sample_dir)
        .selectExpr(
            "customer_id",
            "nullif(lower(trim(item_name)), '') AS item",
            "order_date > max(ingest_dt) OVER () - 28 AS later",
        )
        .dropna()
        .distinct()
        .collect()
    )
    train, holdout = (
        {row[:2] for row in purchases if row.later is flag} for flag in (False, True)
    )
    buyer_counts = pd.Series([item for _, item in train]).value_counts()
    popular_items = sorted(
        buyer_counts.index, key=lambda item: (-buyer_counts[item], item)
    )
    customers = {customer for customer, _ in train}
    baseline = {
        (customer, item)
        for customer in customers
        for item in [item for item in popular_items if (customer, item) not in train][
            :5
        ]
    }
    result = models.item_recommendations(spark, sample_dir).collect()
    recommended = {(row.customer_id, row.item) for row in result}
    assert (
        len(recommended)
        == len({row[:2] for row in result})
        == len(result)
        == len(baseline)
    )
    assert not recommended & train
    assert all(
        row.ordered_later == ((row.customer_id, row.item) in holdout) for row in result
    )
    assert len(recommended & holdout) > len(baseline & holdout)


def test_recommends_relevant_long_tail_items(spark):
    common = [
        (f"c{n}", f"common {item}")
        for item in range(2100)
        for n in range(item % 3, 18, 3)
    ]
    rare = [
        (f"fan {n}", f"rare {item}") for item in range(5) for n in range(5) if n != item
    ] * 8
    lines_df = parse_items(
        make_raw_items(
            *(make_line("o", user_id=c, item_name=i) for c, i in common + rare)
        )
    )
    top_df = recommendations.recommend_items(lines_df, day(1), size=1).where(
        "customer_id LIKE 'fan%'"
    )
    assert_rows(top_df, [(f"fan {n}", 1, f"rare {n}") for n in range(5)])


def test_recommendations_do_not_depend_on_page_size(spark):
    purchases = {
        "all": "abcdefgh",
        "most": "abcdf",
        "some": "abc",
        "few": "ab",
        "one": "a",
    }
    lines = [
        make_line("o", user_id=customer, item_name=item)
        for customer in purchases
        for item in purchases[customer]
    ]
    args = (
        parse_items(make_raw_items(*lines)),
        day(1),
        4,
        recommendations.PreferenceModel(passes=1),
    )
    paged_df = recommendations.recommend_items(*args, page_items=3)
    assert_results_equal(paged_df, recommendations.recommend_items(*args))
    assert_rows(
        paged_df.groupBy("customer_id").count(),
        [("most", 3), ("some", 4), ("few", 4), ("one", 4)],
    )


@pytest.mark.parametrize("customers", [4, 49, 50])
def test_models_fit_on_small_training_sets(spark, customers):
    rows = [
        make_fact(customer=f"c{n}", on=order_day)
        for n in range(customers)
        for order_day in (1, 100, 200)[: 1 + n % 3]
    ]
    assert churn.predict_churn(facts(*rows), day(200)).first().churn_fitted
    assert value.predict_value(facts(*rows), day(200)).first().value_fitted


@pytest.mark.parametrize("model", ["churn", "value", "forecast", "recommendations"])
def test_no_data_leakage_from_rows_after_cutoff(spark, awkward_dir, model):
    calendar_df = inputs.calendar(spark, awkward_dir)
    predict, read_input, cutoff = {
        "churn": (churn.predict_churn, order_history, day(-30)),
        "value": (value.predict_value, order_history, day(-30)),
        "forecast": (
            lambda df, cutoff: forecast.forecast_sales(df, calendar_df, cutoff),
            order_history,
            day(-30),
        ),
        "recommendations": (recommendations.recommend_items, inputs.lines, day(40)),
    }[model]
    df = read_input(spark, awkward_dir)
    assert not df.where(col("order_date") > cutoff).isEmpty()
    assert_results_equal(
        predict(df, cutoff), predict(df.where(col("order_date") <= cutoff), cutoff)
    )


def estimate_synthetic_uplift(effects: dict[str, float]) -> pd.DataFrame:
    """Estimate uplift on synthetic data where high spenders receive most of the discounts."""
    rng = np.random.default_rng(6)
    rows = []
    for i in range(800):
        segment = list(effects)[i % 2]
        is_high_spender = rng.random() < 0.5
        for visit in range(12):
            has_discount = bool(rng.random() < (0.7 if is_high_spender else 0.2))
            net = (
                20
                + 30 * is_high_spender
                + effects[segment] * has_discount
                + rng.normal(0, 2)
            )
            flags = {
                "has_discount": has_discount,
                "is_loyalty_member": segment == "member",
            }
            order_day = 50 * visit + int(rng.integers(15))
            rows.append(
                make_fact(
                    customer=f"{segment} {i}", on=order_day, net=round(net, 2), **flags
                )
            )
    return table(uplift.observed_uplift(facts(*rows)).estimates, "customer_id")


def test_uplift_rarely_recommends_offers_when_treatment_effect_is_zero(spark):
    result = estimate_synthetic_uplift({"member": 0.0, "other": 0.0})
    assert (result.expected_uplift.abs() < 4 * result.standard_error).all()
    assert result.standard_error.median() < 0.5
    assert result.worth_offering.mean() < 0.1


def test_uplift_recovers_treatment_effect_despite_confounding(spark):
    effects = {"member": 8.0, "other": -3.0}
    result = estimate_synthetic_uplift(effects)
    segment_means = result.groupby(lambda customer: customer.split()[0]).mean()
    assert len(result) == 800
    assert segment_means.expected_uplift.to_dict() == pytest.approx(effects, abs=1.0)
    assert segment_means.worth_offering.to_dict() == {"member": 1, "other": 0}


def test_trial_uplift_beats_constant_effect_baseline_on_holdout(spark):
    rng = np.random.default_rng(7)
    history = []
    trial_rows = []
    for i in range(600):
        customer_id, is_member, is_treated = (
            f"c{i}",
            i % 2 == 0,
            bool(rng.random() < 0.5),
        )
        order_days = rng.integers(1, 90, 3).tolist()
        history += [
            make_fact(customer=customer_id, on=order_day, is_loyalty_member=is_member)
            for order_day in order_days
        ]
        revenue = 30 + is_treated * (8 if is_member else -3) + rng.normal(0, 2)
        trial_rows.append(
            dict(
                zip(
                    DISCOUNT_TRIAL.names,
                    (i, customer_id, day(90), is_treated, revenue),
                    strict=True,
                )
            )
        )
    estimates_df, metrics = uplift.trial_uplift(
        facts(*history), make_df(DISCOUNT_TRIAL, trial_rows * 2)
    )
    targeted_df = estimates_df.where("worth_offering").select("customer_id")
    assert_rows(targeted_df, [(f"c{n}",) for n in range(0, 600, 2)])
    assert metrics["loss"] < metrics["constant_effect_loss"] < metrics["no_effect_loss"]
    assert metrics["effect_if_ranked_high"] == pytest.approx(8, abs=1)
