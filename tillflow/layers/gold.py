"""Gold layer: the denormalised sales fact table and the three KPI tables.

The KPI tables are at order-line grain: an order's full amount is counted once per line, and orders
without lines are excluded. `tillflow.analytics` provides the same metrics at order grain.

The KPIs are equivalent to aggregating `enrich_lines`, but are computed without it. Silver keys are unique, so
each table pre-aggregates its lines to one row per key and joins only the tables it needs, avoiding join skew.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.functions.classes import clv_segment
from tillflow.functions.money import rounded_ratio
from tillflow.functions.text import empty_as_null
from tillflow.layers.silver import Sales, SilverTables
from tillflow.operators.ranking import top_n_per_group
from tillflow.operators.skew import hot_keys, null_safe_join, salted_lookup
from tillflow.rules import Rules
from tillflow.schemas import GOLD_TOP_PRODUCTS, MONTH_COLUMNS, ORDER_ITEMS
from tillflow.scratch import materialize
from tillflow.session import run_concurrently

TOP_PRODUCT_MAX_RANK = 50

_ORDER_FIELDS = (
    "customer_id",
    "order_date",
    *MONTH_COLUMNS,
    "total_amount",
    "status",
    "is_high_value",
)
_CUSTOMER_FIELDS = ("full_name", "email", "country_code")
_PRODUCT_FIELDS = ("product_name", "category", "price", "price_tier")

_LINE_REVENUE = "sum(total_amount * line_count)"
_PRICED_LINES = "sum(nvl2(total_amount, line_count, 0))"
_IDENTIFIED_LINES = "sum(if(has_id, line_count, 0))"


def enrich_lines(
    items: DataFrame, orders: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Left join order lines to their order, customer and product. Columns of an unmatched side are null."""
    # Join customers to orders rather than to the larger lines table, and join that result last,
    # to avoid shuffling its wide rows once per line.
    # The three hot-key scans each read a single column and run concurrently.
    product_lookup = products.select("product_id", *_PRODUCT_FIELDS)
    tasks = {
        "buyers": lambda: with_customer(
            orders.select("order_id", *_ORDER_FIELDS), customers, *_CUSTOMER_FIELDS
        ),
        "goods": lambda: salted_lookup(
            items.select(*ORDER_ITEMS.columns), product_lookup, "product_id"
        ),
        "hot_orders": lambda: hot_keys(items, "order_id"),
    }
    enriched_orders, enriched_items, hot_order_keys = run_concurrently(
        items.sparkSession, tasks
    ).values()
    return salted_lookup(
        enriched_items, enriched_orders, "order_id", hot=hot_order_keys
    ).select(*ORDER_ITEMS.columns, *_ORDER_FIELDS, *_CUSTOMER_FIELDS, *_PRODUCT_FIELDS)


def with_customer(orders: DataFrame, customers: DataFrame, *columns: str) -> DataFrame:
    """Add the given customer `columns` to each order. They are null if no customer matches."""
    hot_customer_keys = hot_keys(orders, "customer_id", unique="order_id")
    return salted_lookup(
        orders,
        customers.select("customer_id", *columns),
        "customer_id",
        hot=hot_customer_keys,
    )


def get_eligible_lines(silver: Sales | SilverTables, rules: Rules) -> DataFrame:
    """Return the lines included in gold, filtering out those whose order has an excluded status."""
    if not rules.excluded_statuses:
        return silver.items
    excluded_orders = silver.orders.filter(
        F.col("status").isin(*rules.excluded_statuses)
    )
    return salted_lookup(
        silver.items, excluded_orders.select("order_id"), "order_id", "anti"
    )


def count_lines(items: DataFrame) -> DataFrame:
    """Compute `line_count` per order_id. Lines with a null order_id form one group."""
    return items.groupBy("order_id").agg(F.count("*").alias("line_count"))


def build_sold_orders(items: DataFrame, orders: DataFrame, rules: Rules) -> DataFrame:
    """Return one row per eligible order_id in `items`, with its `line_count` and any matching order's columns."""
    return select_sold_order_columns(
        count_lines(items).join(orders, "order_id", "left"), rules
    )


def select_sold_order_columns(orders_with_counts: DataFrame, rules: Rules) -> DataFrame:
    """Filter out excluded statuses and select the monthly revenue and CLV inputs. Requires `line_count`."""
    if rules.excluded_statuses:
        orders_with_counts = orders_with_counts.filter(
            ~F.col("status").isin(*rules.excluded_statuses).eqNullSafe(True)
        )
    return orders_with_counts.selectExpr(
        "customer_id",
        "order_date",
        *MONTH_COLUMNS,
        "total_amount",
        "line_count",
        "order_id IS NOT NULL AS has_id",
    )


def monthly_revenue(sold_orders: DataFrame) -> DataFrame:
    """Aggregate revenue, line counts, distinct customers and order values by month.

    Takes the output of `build_sold_orders`. Orders without a date are grouped under a null month.
    """
    return (
        sold_orders.groupBy(*MONTH_COLUMNS)
        .agg(
            F.expr(_LINE_REVENUE).alias("total_revenue"),
            F.expr(_IDENTIFIED_LINES).alias("total_orders"),
            F.count_distinct("customer_id").alias("unique_customers"),
            rounded_ratio(_LINE_REVENUE, _PRICED_LINES).alias("avg_order_value"),
            F.max("total_amount").alias("max_order_value"),
        )
        .select("*", _gold_timestamp())
    )


def top_products(
    items: DataFrame, products: DataFrame, places: int = TOP_PRODUCT_MAX_RANK
) -> DataFrame:
    """Return the top products by revenue at current list prices. Ties are kept; unpriced products rank last.

    Ranking needs only sums, which benefit from partial aggregation before the shuffle. Distinct order
    counts do not, so they are computed afterwards for the top products only.
    """
    units = items.groupBy("product_id").agg(F.sum("quantity").alias("units_sold"))
    top_ranked = materialize(rank_top_products(units, products, places))
    order_counts = (
        null_safe_join(items, top_ranked, ["product_id"], "semi")
        .groupBy("product_id")
        .agg(F.count_distinct("order_id").alias("order_count"))
    )
    return null_safe_join(top_ranked, order_counts, ["product_id"]).select(
        *GOLD_TOP_PRODUCTS.columns
    )


def rank_top_products(
    units: DataFrame, products: DataFrame, places: int = TOP_PRODUCT_MAX_RANK
) -> DataFrame:
    """Compute revenue from `units_sold` and return the top-ranked products, preserving all `units` columns."""
    product_revenue = units.join(products, "product_id", "left").select(
        *units.columns,
        "product_name",
        # Empty and null categories map to the same partition directory.
        empty_as_null("category").alias("category"),
        "price_tier",
        F.expr("units_sold * price").alias("product_revenue"),
    )
    return top_n_per_group(
        product_revenue, [], "product_revenue", places, "revenue_rank"
    ).select("*", _gold_timestamp())


def customer_clv(
    sold_orders: DataFrame, customers: DataFrame, rules: Rules
) -> DataFrame:
    """Compute the lifetime value and segment of each customer.

    Takes the output of `build_sold_orders`. Unmatched orders are grouped under a null customer.
    """
    totals = sold_orders.groupBy("customer_id").agg(
        F.expr(_LINE_REVENUE).alias("lifetime_value"),
        F.expr(_IDENTIFIED_LINES).alias("total_orders"),
        rounded_ratio(_LINE_REVENUE, _PRICED_LINES).alias("avg_order_value"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )
    return with_contact_and_segment(totals, customers, rules)


def with_contact_and_segment(
    totals: DataFrame, customers: DataFrame, rules: Rules
) -> DataFrame:
    """Add contact details, the CLV segment and the gold timestamp to customer lifetime totals."""
    return totals.join(
        customers.select("customer_id", *_CUSTOMER_FIELDS), "customer_id", "left"
    ).select(
        "customer_id",
        *_CUSTOMER_FIELDS,
        *totals.columns[1:],
        clv_segment(F.col("lifetime_value"), rules).alias("clv_segment"),
        _gold_timestamp(),
    )


def _gold_timestamp() -> Column:
    return F.current_timestamp().alias("_gold_timestamp")
