"""Each model must recover a known pattern from synthetic data that includes nulls and extreme values."""

from datetime import date, timedelta
from decimal import Decimal

import pytest

from tests.support import RULES, create_df, collect_rows
from tillflow.models.cancellation import cancellation_risk
from tillflow.models.demand import category_forecast
from tillflow.models.recommendations import recommend
from tillflow.models.retention import churn_scores, spend_forecast
from tillflow.models.segments import behaviour_clusters

CUTOFF_DATE = date(2025, 7, 1)
ITEMS_SCHEMA = "order_id string, product_id string, quantity int"


def create_silver_orders(spark, rows):
    """Create silver orders o0, o1, ... from (customer, days after cutoff, amount, status), plus two invalid rows."""
    order_rows = [
        (
            f"o{index}",
            customer,
            None,
            CUTOFF_DATE + timedelta(days),
            Decimal(amount),
            status,
            None,
        )
        for index, (customer, days, amount, status) in enumerate(rows)
    ]
    invalid_rows = [
        ("undated", "", "", None, Decimal(1), None, 0),
        ("unpriced", " ", None, date.min, None, "", -1),
    ]
    base_schema = "order_id string, customer_id string, product_id string, order_date date, total_amount decimal(18,2)"
    return create_df(
        spark, order_rows + invalid_rows, f"{base_schema}, status string, quantity int"
    )


@pytest.fixture(scope="module")
def regulars_and_passers_by(spark):
    repeat_orders = [
        (f"regular{n}", days + n, 100, None)
        for n in range(30)
        for days in range(-720, 150, 30)
    ]
    one_time_orders = [
        (f"once{n}", -200 - 7 * n, -5 if n == 0 else 100, None) for n in range(60)
    ]
    return create_silver_orders(spark, repeat_orders + one_time_orders)


def test_churn_scores_separate_one_time_and_repeat_customers(regulars_and_passers_by):
    scores = collect_rows(
        churn_scores(regulars_and_passers_by, CUTOFF_DATE),
        "churned",
        "churn_probability",
    )
    assert len(scores) == 90
    assert all(
        probability == pytest.approx(int(churned), abs=0.1)
        for churned, probability in scores
    )


def test_spend_forecast_extrapolates_steady_spending(regulars_and_passers_by):
    forecasts = collect_rows(
        spend_forecast(regulars_and_passers_by, CUTOFF_DATE),
        "actual_value",
        "predicted_value",
    )
    assert all(
        predicted == pytest.approx(float(actual), rel=0.5, abs=20)
        for actual, predicted in forecasts
    )


@pytest.mark.parametrize(
    "days_of_history, of_each_kind", [(120, 100), (720, 10), (60, 3)]
)
def test_retention_models_train_on_short_history_or_few_customers(
    spark, days_of_history, of_each_kind
):
    step = days_of_history // 12
    day_offsets = range(-12 * step, 150, step)
    rows = [
        (f"regular{n}", days + n % step, 100, None)
        for n in range(of_each_kind)
        for days in day_offsets
    ]
    rows += [(f"once{n}", -(8 + n % 4) * step, 100, None) for n in range(of_each_kind)]
    orders = create_silver_orders(spark, rows)
    scores = collect_rows(
        churn_scores(orders, CUTOFF_DATE), "churned", "churn_probability"
    )
    assert all((probability > 0.5) == churned for churned, probability in scores)
    forecasts = collect_rows(
        spend_forecast(orders, CUTOFF_DATE)
        .groupBy()
        .sum("actual_value", "predicted_value")
    )
    assert forecasts[0][1] == pytest.approx(float(forecasts[0][0]), rel=0.7)


def test_retention_models_fall_back_to_prior_without_labels(spark):
    orders = create_silver_orders(spark, [("new", -1, 100, None)])
    assert collect_rows(
        churn_scores(orders, CUTOFF_DATE), "round(churn_probability, 9)"
    ) == [(0.5,)]
    assert collect_rows(spend_forecast(orders, CUTOFF_DATE), "predicted_value") == [
        (100.0,)
    ]


def test_cancellation_model_trains_on_twelve_orders(spark):
    rows = [
        (f"c{n % 3}", n - 12, 10, "CANCELLED" if n % 3 == 0 else None)
        for n in range(18)
    ]
    customers = create_df(spark, [], "customer_id string, country_code string")
    scores = collect_rows(
        cancellation_risk(create_silver_orders(spark, rows), customers, CUTOFF_DATE),
        "cancel_probability",
        "cancelled",
    )
    assert [cancelled for _, cancelled in scores] == [False] * 4 + [
        True
    ] * 2 and scores[3][0] < scores[4][0]


def test_clustering_recovers_four_customer_segments(spark):
    segments = {
        "fresh": (183, 1, 10),
        "lapsed": (-900, 1, 10),
        "big": (-900, 1, 10**9),
        "loyal": (183, 40, 1000),
    }
    rows = [
        (f"{segment}-{n}", days, amount + n, None)
        for segment, (days, count, amount) in segments.items()
        for n in range(10)
        for _ in range(count)
    ]
    clusters = behaviour_clusters(create_silver_orders(spark, rows), RULES)
    assignments = set(
        collect_rows(clusters, "substring_index(customer_id, '-', 1)", "cluster")
    )
    assert (
        sorted(cluster for _, cluster in assignments) == [0, 1, 2, 3]
        and len(dict(assignments)) == 4
    )


def test_country_cancellation_risk_generalizes_to_new_customers(spark):
    customer_rows = [(f"c{n}", "XX" if n % 4 == 0 else None) for n in range(300)]
    rows = [
        (f"c{n}", n - 200, n % 7 - 1, "CANCELLED" if n % 4 == 0 else None)
        for n in range(300)
    ]
    customers = create_df(
        spark, customer_rows, "customer_id string, country_code string"
    )
    scores = collect_rows(
        cancellation_risk(create_silver_orders(spark, rows), customers, CUTOFF_DATE),
        "cancelled",
        "cancel_probability",
    )
    assert len(scores) == 100
    assert all((probability > 0.5) == cancelled for cancelled, probability in scores)


def test_category_forecast_recovers_weekly_seasonality(spark):
    days = range(-728, 28)
    lines = [
        (f"o{index}", product, base_quantity * (1 + day % 7))
        for index, day in enumerate(days)
        for product, base_quantity in (
            ("kite", 1),
            ("oats", 3),
            ("unfiled", 9),
            (None, 9),
        )
    ]
    items = create_df(
        spark,
        [*lines, ("undated", "kite", 999), (None, "kite", 999), ("o5", "kite", None)],
        ITEMS_SCHEMA,
    )
    products = create_df(
        spark,
        [("kite", "TOYS"), ("oats", "FOOD"), ("unfiled", "")],
        "product_id string, category string",
    )
    orders = create_silver_orders(spark, [("c", day, 1, None) for day in days])
    forecasts = collect_rows(
        category_forecast(items, orders, products, CUTOFF_DATE),
        "actual_units",
        "predicted_units",
    )
    assert len(forecasts) == 56
    assert all(predicted == pytest.approx(actual) for actual, predicted in forecasts)


def test_co_purchased_product_outranks_best_seller(spark):
    baskets = (
        [["brush"], ["lamp", "lamp", None]]
        + [["brush", "paint"], ["lamp", "bulb"]] * 20
        + [["milk"]] * 60
    )
    items = create_df(
        spark,
        [
            (f"o{n}", product, 1)
            for n, basket in enumerate(baskets)
            for product in basket
        ],
        ITEMS_SCHEMA,
    )
    orders = create_silver_orders(
        spark, [(f"c{n}", -1, 1, None) for n in range(len(baskets))]
    )
    top_recommendations = dict(
        collect_rows(
            recommend(items, orders, CUTOFF_DATE).filter("list_position = 1"),
            "customer_id",
            "product_id",
        )
    )
    assert [top_recommendations[f"c{n}"] for n in range(3)] == ["paint", "bulb", "milk"]


def test_recommendations_are_personalized_without_basket_co_occurrence(spark):
    purchases = [
        ("new", "saddle"),
        *((f"rider{n}", product) for n in range(5) for product in ("saddle", "hay")),
    ]
    purchases += [
        (f"{product}{n}", product)
        for product, count in (("hay", 95), ("milk", 101))
        for n in range(count)
    ]
    items = create_df(
        spark,
        [(f"o{n}", product, 1) for n, (_, product) in enumerate(purchases)],
        ITEMS_SCHEMA,
    )
    recommendations = recommend(
        items,
        create_silver_orders(
            spark, [(customer, -1, 1, None) for customer, _ in purchases]
        ),
        CUTOFF_DATE,
    )
    assert collect_rows(
        recommendations.filter("customer_id = 'new'"), "list_position", "product_id"
    ) == [(1, "hay"), (2, "milk")]
