"""Filters and aggregations over the silver tables, shared by reports and models."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.operators.skew import salted_lookup


def filter_dated_orders(orders: DataFrame) -> DataFrame:
    """Return the orders whose date could be parsed."""
    return orders.filter("order_date IS NOT NULL")


def filter_priced_orders(orders: DataFrame) -> DataFrame:
    """Return the orders whose amount could be parsed."""
    return orders.filter("total_amount IS NOT NULL")


def units_by_period(
    items: DataFrame, orders: DataFrame, period: Column | str
) -> DataFrame:
    """Aggregate `units_sold` and `line_count` by product and `period`, an expression over the order date.

    Only line items with a product, a quantity and a dated order are included. Reports join products after
    this aggregation, which avoids skew because even a best seller has only one row per period.
    """
    valid_items = items.dropna(subset=["order_id", "product_id", "quantity"])
    return (
        salted_lookup(
            valid_items,
            filter_dated_orders(orders).select("order_id", "order_date"),
            "order_id",
            "inner",
        )
        .groupBy("product_id", period)
        .agg(F.sum("quantity").alias("units_sold"), F.count("*").alias("line_count"))
    )


def with_list_price_revenue(units: DataFrame, products: DataFrame) -> DataFrame:
    """Add `category` (null if empty) and `product_revenue` at list price, dropping products with no price."""
    priced_products = products.filter("price IS NOT NULL").selectExpr(
        "product_id", "nullif(category, '') AS category", "price"
    )
    return units.join(priced_products, "product_id").withColumn(
        "product_revenue", F.expr("units_sold * price")
    )


def product_revenue(items: DataFrame, products: DataFrame) -> DataFrame:
    """Compute all-time units and list-price revenue per priced product, ignoring line items with no quantity."""
    units = (
        items.filter("quantity IS NOT NULL")
        .groupBy("product_id")
        .agg(F.sum("quantity").alias("units_sold"))
    )
    return with_list_price_revenue(units, products)


def compute_rfm_metrics(orders: DataFrame, as_of: date) -> DataFrame:
    """Compute `recency_days`, `frequency` and `monetary` per buyer from orders with a date and an amount."""
    return (
        filter_dated_orders(filter_priced_orders(orders))
        .groupBy("customer_id")
        .agg(
            F.datediff(F.lit(as_of), F.max("order_date")).alias("recency_days"),
            F.count("*").alias("frequency"),
            F.sum("total_amount").alias("monetary"),
        )
    )
