"""Sketch-based approximate aggregations and a sample dataset for development."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.analytics import estimates
from tillflow.layers.gold import count_lines
from tillflow.queries.shop import Shop, query, write_and_read_back


@query
def approx_unique_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct buyers per month, per year and overall from stored monthly sketches.

    Unlike monthly counts, sketches can be merged without double-counting buyers.
    """
    sketches = estimates.monthly_buyer_sketches(Shop(spark, data_dir).orders)
    return estimates.buyers_by_period(
        write_and_read_back(sketches, estimates.MONTHLY_BUYER_SKETCHES)
    )


@query
def approx_clv_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate lifetime value quantiles per country to recalibrate the segment thresholds.

    Fixed thresholds become stale and suit some countries better than others.
    """
    shop = Shop(spark, data_dir)
    return estimates.lifetime_value_quantiles(shop.orders, shop.customers)


@query
def approx_frequent_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent products in the order lines, which cause join skew.

    Detects hot keys without computing exact counts for the whole catalog.
    """
    return estimates.dominant_products(Shop(spark, data_dir).items)


@query
def customer_sample_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all orders and lines for a deterministic 10% sample of buyers, and summarise them per buyer.

    Provides a small development dataset with the full history of each sampled buyer.
    """
    shop = Shop(spark, data_dir)
    orders = write_and_read_back(
        estimates.sample_buyers(shop.orders), estimates.SAMPLE_ORDERS
    )
    items = write_and_read_back(
        estimates.filter_items_by_orders(shop.items, orders),
        estimates.SAMPLE_ORDER_ITEMS,
    )
    return (
        orders.join(count_lines(items), "order_id", "left")
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("order_count"),
            F.sum(F.zeroifnull("line_count")).alias("line_count"),
            F.sum("total_amount").alias("revenue"),
        )
    )
