"""Sampling and approximate aggregations using bounded-size sketches with known error."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.analytics.sales import filter_dated_orders, filter_priced_orders
from tillflow.functions.hashing import hash_to_unit_interval
from tillflow.operators.skew import salted_lookup
from tillflow.schemas import MONTH_COLUMNS, ORDER_ITEMS, SILVER_ORDERS, TableSpec

MONTHLY_BUYER_SKETCHES = TableSpec(
    "monthly_buyer_sketches",
    {
        "order_year": "string",
        "order_month": "string",
        "order_count": "bigint",
        "buyers": "binary",
    },
)
SAMPLE_ORDERS = TableSpec("sample_orders", SILVER_ORDERS.columns)
SAMPLE_ORDER_ITEMS = TableSpec("sample_order_items", ORDER_ITEMS.columns)

# 2^15 registers: at most 32 KB per month and a standard error of about 0.6%.
_SKETCH_LG_K = 15
_MERGE_GROUPS = 256


def monthly_buyer_sketches(orders: DataFrame) -> DataFrame:
    """Compute the exact order count and a HyperLogLog sketch of buyers for each month."""
    # Hash the ID first because the sketch ignores empty strings.
    buyer_sketch = F.hll_sketch_agg(F.xxhash64("customer_id"), _SKETCH_LG_K)
    return (
        filter_dated_orders(orders)
        .groupBy(*MONTH_COLUMNS)
        .agg(F.count("*").alias("order_count"), buyer_sketch.alias("buyers"))
    )


def buyers_by_period(sketches: DataFrame) -> DataFrame:
    """Estimate distinct buyers per month, per year and overall by merging the monthly sketches."""
    return (
        sketches.rollup(*MONTH_COLUMNS)
        .agg(
            F.sum("order_count").alias("order_count"),
            F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias("approx_customers"),
        )
        .selectExpr(
            "concat_ws('-', coalesce(order_year, 'all'), order_month) AS period",
            "CASE WHEN order_year IS NULL THEN 'all' WHEN order_month IS NULL THEN 'year' ELSE 'month' END"
            " AS period_level",
            "order_count",
            "approx_customers",
        )
    )


def lifetime_value_quantiles(
    orders: DataFrame,
    customers: DataFrame,
    percents: Sequence[int] = (25, 50, 75, 90, 99),
    accuracy: int = 1000,
) -> DataFrame:
    """Estimate lifetime value percentiles per country, with a relative rank error of at most 1/`accuracy`."""
    lifetime_values = (
        filter_priced_orders(orders)
        .groupBy("customer_id")
        .agg(F.sum("total_amount").cast("double").alias("value"))
    )
    quantiles = F.percentile_approx(
        "value", [percent / 100 for percent in percents], accuracy
    )
    return (
        lifetime_values.join(customers, "customer_id", "left")
        .groupBy("country_code")
        .agg(
            F.count("*").alias("customer_count"),
            F.map_from_arrays(F.lit(list(percents)), quantiles).alias("all"),
        )
        .select(
            "country_code",
            "customer_count",
            F.explode("all").alias("percent", "approx_value"),
        )
        .select("country_code", "percent", "customer_count", "approx_value")
    )


def dominant_products(items: DataFrame, share: float = 0.005) -> DataFrame:
    """Find heavy-hitter products in a single pass.

    Returns every product on at least `share` of the line items, and none on less than half that share.
    Each task builds a fixed-size frequent-items sketch. Sketches are merged in groups so that no single
    task receives them all, then the top-k counts are summed across groups. The combined error from
    sketching and top-k truncation is less than a tenth of `share`.
    """
    max_items_tracked = math.ceil(80 / share)
    top_k = math.ceil(20 / share)
    return (
        items.filter("product_id IS NOT NULL")
        .withColumn("merge_group", F.spark_partition_id() % _MERGE_GROUPS)
        .groupBy("merge_group")
        .agg(
            F.expr(
                f"approx_top_k(product_id, {top_k}, {max_items_tracked}) AS leaders"
            ),
            F.expr("count(*) AS lines"),
        )
        .withColumn("total_lines", F.expr("sum(lines) OVER ()"))
        .selectExpr("inline(leaders) AS (product_id, estimate)", "total_lines")
        .groupBy("product_id")
        .agg(
            F.sum("estimate").alias("approx_lines"),
            F.max("total_lines").alias("total_lines"),
        )
        .filter(F.col("approx_lines") >= 0.75 * share * F.col("total_lines"))
    )


def sample_buyers(orders: DataFrame, fraction: float = 0.1, seed: int = 0) -> DataFrame:
    """Sample a `fraction` of buyers and return all of their orders.

    Buyers are selected by a hash of the customer ID, so the sample is deterministic and sampled buyers
    remain in it as data is added.
    """
    return orders.filter(hash_to_unit_interval("customer_id", seed) < fraction)


def filter_items_by_orders(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Return the line items that belong to the given orders."""
    return salted_lookup(items, orders.select("order_id"), "order_id", "semi")
