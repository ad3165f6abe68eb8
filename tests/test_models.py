"""Tests for model accuracy on holdout data and for data leakage."""

from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    connect_duckdb,
    get_executed_plan,
    create_df,
    collect_rows,
)
from tillflow.models import recommendations
from tillflow.models.cancellation import cancellation_risk
from tillflow.models.categories import predict_categories
from tillflow.models.demand import category_forecast
from tillflow.models.retention import churn_scores, spend_forecast
from tillflow.queries import models
from tillflow.queries.crosscheck import duckdb_sql
from tillflow.queries.shop import Shop

CUTOFF_DATE = date(2025, 7, 1)


def query_duckdb(export_dir, statement):
    connection = connect_duckdb(export_dir)
    for name in (
        "silver_orders",
        "silver_products",
        "enriched_order_items",
        "customer_rfm_scores",
    ):
        connection.sql(duckdb_sql(name)).create_view(name)
    connection.sql(
        "FROM silver_orders WHERE order_date IS NOT NULL AND total_amount IS NOT NULL"
    ).create_view("usable")
    return connection.sql(statement).fetchall()


def compute_roc_auc(scores, labels):
    positives = labels.sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (~labels).sum()
    )


def test_behaviour_clusters_explain_most_of_the_variance(spark, shop_export):
    result = models.customer_behaviour_clusters(spark, shop_export)
    expected = query_duckdb(
        shop_export,
        "SELECT customer_id, recency_days, frequency, monetary FROM customer_rfm_scores",
    )
    assert_same_rows(collect_rows(result.drop("cluster")), expected)

    pdf = result.toPandas()
    features = np.log1p(pdf[["recency_days", "frequency", "monetary"]].clip(lower=0))
    features = (features - features.mean()) / features.std()
    centroids = features.groupby(pdf.cluster).mean()
    squared_distances = (
        (features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3]
    assert (squared_distances.argmin(axis=1) == pdf.cluster).mean() > 0.98
    assert squared_distances.min(axis=1).sum() < 0.4 * (features**2).to_numpy().sum()


def test_churn_scores_rank_churned_customers_higher(spark, shop_export):
    result = models.customer_churn_scores(spark, shop_export)
    expected_sql = f"""SELECT customer_id, count(*) FILTER (order_date < '{CUTOFF_DATE}') AS past,
                          NOT bool_or(order_date - DATE '{CUTOFF_DATE}' BETWEEN 0 AND 179)
                   FROM usable GROUP BY 1 HAVING past > 0"""
    assert_same_rows(
        collect_rows(result.drop("churn_probability")),
        query_duckdb(shop_export, expected_sql),
    )
    pdf = result.toPandas()
    assert compute_roc_auc(pdf.churn_probability, pdf.churned) > 0.78
    assert pdf.churn_probability.mean() == pytest.approx(pdf.churned.mean(), abs=0.05)


def test_spend_forecast_approximates_actual_ranking_and_total(spark, shop_export):
    result = models.customer_value_forecast(spark, shop_export)
    expected_sql = f"""SELECT customer_id, (sum(amount) FILTER (days < 0))::DOUBLE AS past,
                          coalesce(sum(amount) FILTER (days BETWEEN 0 AND 179), 0)::DOUBLE
                   FROM (SELECT *, order_date - DATE '{CUTOFF_DATE}' AS days, total_amount::DECIMAL(18, 2) AS amount
                         FROM usable)
                   GROUP BY 1 HAVING past IS NOT NULL"""
    assert_same_rows(
        collect_rows(result.drop("predicted_value")),
        query_duckdb(shop_export, expected_sql),
    )
    pdf = result.toPandas()
    assert pdf.predicted_value.rank().corr(pdf.actual_value.rank()) > 0.45
    assert 0.7 < pdf.predicted_value.sum() / pdf.actual_value.sum() < 1.4


def test_cancellation_risk_beats_random_baseline(spark, shop_export):
    result = models.order_cancellation_risk(spark, shop_export)
    expected_sql = f"SELECT order_id, status IS NOT DISTINCT FROM 'CANCELLED' FROM usable WHERE order_date >= '{CUTOFF_DATE}'"
    assert_same_rows(
        collect_rows(result.drop("cancel_probability")),
        query_duckdb(shop_export, expected_sql),
    )
    pdf = result.toPandas()
    assert compute_roc_auc(pdf.cancel_probability, pdf.cancelled) > 0.65


def test_demand_forecast_beats_trailing_mean_baseline(spark, shop_export):
    daily_units_sql = """SELECT category, order_date, sum(quantity) FROM enriched_order_items
              WHERE category <> '' AND order_date IS NOT NULL AND quantity IS NOT NULL GROUP BY ALL"""
    daily_units = {
        (category, day): total
        for category, day, total in query_duckdb(shop_export, daily_units_sql)
    }
    trailing_mean = Counter()
    for (category, day), total in daily_units.items():
        trailing_mean[category] += (
            total / 28 if 1 <= (date(2025, 12, 4) - day).days <= 28 else 0
        )

    rows = collect_rows(models.category_demand_forecast(spark, shop_export))
    assert len(rows) == 28 * len(trailing_mean)
    assert all(
        actual == daily_units.get((category, day), 0)
        for category, day, actual, _ in rows
    )
    model_error = sum(abs(actual - predicted) for _, _, actual, predicted in rows)
    assert model_error < sum(
        abs(actual - trailing_mean[category]) for category, _, actual, _ in rows
    )


@pytest.mark.parametrize("export", ["shop_export", "hostile_export"])
def test_recommendations_are_unpurchased_complete_and_competitive_with_popularity_baseline(
    spark, request, export
):
    export_dir = request.getfixturevalue(export)
    first_purchases_sql = """SELECT customer_id, product_id, min(order_date) FROM enriched_order_items
                         WHERE product_id IS NOT NULL AND order_date IS NOT NULL GROUP BY ALL"""
    past_purchases = defaultdict(set)
    holdout_purchases = set()
    for customer, product, day in query_duckdb(export_dir, first_purchases_sql):
        if day < CUTOFF_DATE:
            past_purchases[customer].add(product)
        else:
            holdout_purchases.add((customer, product))
    popular_products = [
        product
        for product, _ in Counter(
            p for purchased in past_purchases.values() for p in purchased
        ).most_common()
    ]

    recs_by_customer = defaultdict(list)
    for customer, *entry in collect_rows(
        models.product_recommendations(spark, export_dir)
    ):
        recs_by_customer[customer].append(entry)
    assert set(recs_by_customer) <= set(past_purchases)

    hits = baseline_hits = 0
    for customer, purchased in past_purchases.items():
        eligible = [product for product in popular_products if product not in purchased]
        ranks, products, scores = (
            zip(*recs_by_customer[customer]) if eligible else ((), (), ())
        )
        assert list(ranks) == list(range(1, min(10, len(eligible)) + 1))
        assert len(set(products)) == len(products) and set(products) <= set(eligible)
        assert list(scores) == sorted(scores, reverse=True)
        hits += sum((customer, product) in holdout_purchases for product in products)
        baseline_hits += sum(
            (customer, product) in holdout_purchases for product in eligible[:10]
        )
    assert hits >= 0.9 * baseline_hits or baseline_hits < 100


def test_candidates_are_shuffled_once_and_chunking_preserves_recommendations(
    spark, many_tasks, monkeypatch
):
    orders = spark.range(60).selectExpr(
        "id AS order_id", "int(sqrt(id)) AS customer_id", "date'2025-01-01' order_date"
    )
    items = spark.range(180).selectExpr(
        "id % 60 AS order_id", "string(pmod(hash(id), 40)) AS product_id"
    )
    result = recommendations.recommend(items, orders, CUTOFF_DATE)
    assert get_executed_plan(result).partition("Union")[0].count("Exchange") == 1

    monkeypatch.setattr(recommendations, "_LARGE_CUSTOMER", 10)
    monkeypatch.setattr(recommendations, "_RANKS_PER_ROW", 4)
    assert collect_rows(
        recommendations.recommend(items, orders, CUTOFF_DATE)
    ) == collect_rows(result)
    assert len(collect_rows(result)) == 8 * 10


def test_predicts_categories_from_product_names(spark, shop_export):
    result = models.product_category_prediction(spark, shop_export)
    expected = query_duckdb(
        shop_export, "SELECT product_id, nullif(category, '') FROM silver_products"
    )
    assert_same_rows(collect_rows(result.drop("predicted_category")), expected)
    pdf = result.toPandas()
    assert pdf.predicted_category.isin(pdf.category.dropna()).all()
    assert (pdf.category == pdf.predicted_category)[pdf.category.notna()].mean() > 0.8


def test_category_prediction_excludes_own_label(spark):
    def predict(*products):
        catalog = create_df(
            spark, products, "product_id string, product_name string, category string"
        )
        return [row[2] for row in collect_rows(predict_categories(catalog))]

    other_products = [
        ("b", "Red KITE", "TOYS"),
        ("c", "Oat Flakes", "FOOD"),
        ("d", "Oat Bar", "FOOD"),
        ("e", "", ""),
    ]
    for own_label in ("TOYS", "FOOD", "UNIQUE", None):
        assert predict(("a", "Blue kite", own_label), *other_products)[0] == "TOYS"
    assert predict(*other_products)[-1] == "FOOD"
    assert predict(("a", "Kite", "TOYS"), ("b", "Lamp", None)) == [None, "TOYS"]


@pytest.mark.parametrize("model", [churn_scores, spend_forecast])
def test_customer_predictions_ignore_future_orders(spark, shop_export, model):
    orders = Shop(spark, shop_export).orders
    with_future, without_future = (
        model(df, CUTOFF_DATE)
        for df in (orders, orders.where(F.col("order_date") < CUTOFF_DATE))
    )
    prediction_col = with_future.columns[-1]
    assert collect_rows(with_future, "customer_id", prediction_col) == collect_rows(
        without_future, "customer_id", prediction_col
    )


def test_cancellation_risk_ignores_status_of_scored_orders(spark, shop_export):
    shop = Shop(spark, shop_export)
    masked_orders = shop.orders.withColumn(
        "status", F.when(F.col("order_date") < CUTOFF_DATE, F.col("status"))
    )
    with_status, without_status = (
        cancellation_risk(orders, shop.customers, CUTOFF_DATE)
        for orders in (shop.orders, masked_orders)
    )
    assert collect_rows(with_status.drop("cancelled")) == collect_rows(
        without_status.drop("cancelled")
    )


def test_demand_forecast_ignores_future_orders(spark, shop_export):
    shop = Shop(spark, shop_export)
    with_future, without_future = (
        category_forecast(shop.items, orders, shop.products, CUTOFF_DATE).drop(
            "actual_units"
        )
        for orders in (
            shop.orders,
            shop.orders.where(F.col("order_date") < CUTOFF_DATE),
        )
    )
    assert collect_rows(with_future) == collect_rows(without_future)


@pytest.mark.parametrize(
    ("query", "highest"),
    [
        (models.customer_behaviour_clusters, 3),
        (models.customer_churn_scores, 1),
        (models.order_cancellation_risk, 1),
        (models.customer_value_forecast, 1e30),
        (models.category_demand_forecast, 1e30),
    ],
)
def test_predictions_stay_in_range_on_dirty_data(spark, hostile_export, query, highest):
    predictions = [row[-1] for row in query(spark, hostile_export).collect()]
    assert predictions and all(0 <= prediction <= highest for prediction in predictions)
