"""Model predictions, with actual outcomes where available."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from tillflow.models import (
    cancellation,
    categories,
    demand,
    recommendations,
    retention,
    segments,
)
from tillflow.queries.shop import RULES, START_OF_Q3_2025, Shop, query


@query
def customer_behaviour_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into four segments by recency, frequency and spend.

    Lifetime value thresholds alone cannot distinguish lapsed high spenders from active ones.
    """
    return segments.behaviour_clusters(Shop(spark, data_dir).orders, RULES)


@query
def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten new products to each customer, using a model trained on purchases up to mid-2025.

    Used to personalise the storefront and marketing emails.
    """
    shop = Shop(spark, data_dir)
    return recommendations.recommend(shop.items, shop.orders, START_OF_Q3_2025)


@query
def customer_churn_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each customer's probability of churn (no purchase for 180 days) as of mid-2025.

    Used to target retention offers at customers likely to churn.
    """
    return retention.churn_scores(Shop(spark, data_dir).orders, START_OF_Q3_2025)


@query
def customer_value_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each customer's spend over the 180 days from mid-2025.

    Lifetime value reflects only historical spend.
    """
    return retention.spend_forecast(Shop(spark, data_dir).orders, START_OF_Q3_2025)


@query
def order_cancellation_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the cancellation risk of each order from mid-2025 onwards.

    Reported revenue includes orders that may still be cancelled.
    """
    shop = Shop(spark, data_dir)
    return cancellation.cancellation_risk(shop.orders, shop.customers, START_OF_Q3_2025)


@query
def category_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast daily units per category for the last four weeks of the year.

    Supports inventory and staff planning.
    """
    shop = Shop(spark, data_dir)
    return demand.category_forecast(
        shop.items, shop.orders, shop.products, RULES.as_of - timedelta(weeks=4)
    )


@query
def product_category_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each product's category from its name to fill in missing labels and detect incorrect ones.

    Category reports depend on accurate labels.
    """
    return categories.predict_categories(Shop(spark, data_dir).products)
